"""Batch text generation with a caller-supplied language model.

The model is given as a *backend*: a picklable, zero-argument factory that
returns a function from a list of prompts (and generation parameters) to a
list of completions. Each Python worker builds the model once per partition
and feeds it Arrow batches of prompts, so the model loads once per task, not
once per row. Batches are bounded by bytes, so long prompts don't fill a
worker's memory. A failing call is caught per row and reported in ``error``;
one bad prompt never fails the job.

Generation is costly and not deterministic, so callers should write the
result (or checkpoint it) before using it twice: Spark may re-run a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torquelens.session import bound_arrow_batches, ship_package

# Sampling defaults for the enrichment stages.
DEFAULT_PARAMS = {"temperature": 0.1, "top_p": 0.75, "top_k": 40, "repeat_penalty": 1.1,
                  "max_tokens": 1024}
# Marker appended to each prompt; the model is asked to stop at it.
STOP_MARKER = " INST "

Backend = Callable[[], Callable[..., Sequence[str]]]


def generate(df: DataFrame, prompt_col: str, backend: Backend, params: dict | None = None,
             batch_size: int = 16) -> DataFrame:
    """Add ``completion`` and ``error`` columns: one model call per row.

    The model gets whole prompts. A call that raises gives a null completion and
    the error message.
    """
    params = {**DEFAULT_PARAMS, **(params or {}), "stop": [STOP_MARKER]}
    schema = T.StructType(df.schema.fields + [T.StructField("completion", T.StringType()),
                                              T.StructField("error", T.StringType())])

    def run(batches):
        model = backend()
        for batch in batches:
            completions, errors = [], []
            prompts = batch.column(prompt_col)
            for start in range(0, len(prompts), batch_size):
                chunk = [(p or "") + STOP_MARKER for p in prompts.slice(start, batch_size).to_pylist()]
                try:
                    out = list(model(chunk, **params))
                    if len(out) != len(chunk):
                        raise ValueError("backend returned a different number of completions")
                    completions += [None if o is None else str(o) for o in out]
                    errors += [None] * len(chunk)
                except Exception:
                    for p in chunk:
                        try:
                            completions.append(str(model([p], **params)[0]))
                            errors.append(None)
                        except Exception as exc:
                            completions.append(None)
                            errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(completions, pa.string()), pa.array(errors, pa.string())],
                                             schema.names)

    ship_package(df.sparkSession)
    bound_arrow_batches(df.sparkSession)
    return df.mapInArrow(run, schema)
