"""Scoring signal readings as they arrive, with a network fitted and saved beforehand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.operators import classifiers as clf
from torquelens.operators import features as fx
from torquelens.plans.features import signal_validation
from torquelens.plans.networks import SEED, SIGNAL_DIMS, SIGNAL_HIDDEN, SIGNAL_LABEL
from torquelens.plans.profiling import SIGNAL_READINGS
from torquelens.session import materialize, scratch_path
from torquelens.sources.tables import SCHEMAS, load_table, table_path


def fit_signal_scorer(signals: DataFrame, model_dir: str, hidden: Sequence[int] = SIGNAL_HIDDEN, max_iter: int = 100) -> None:
    """Fit a network on the train rows and save it with its scaling range to the new folder ``model_dir``."""
    rows = materialize(signal_validation(signals))
    train = rows.where(F.col("split") == "train")
    fx.minmax_range(train, SIGNAL_READINGS).write.parquet(f"{model_dir}/range")
    ranges = signals.sparkSession.read.parquet(f"{model_dir}/range")
    clf.mlp_fit(fx.scale_to_range(train, ranges), SIGNAL_LABEL, SIGNAL_DIMS, hidden, max_iter, SEED).save(model_dir)


def score_signals(signals: DataFrame, model_dir: str) -> DataFrame:
    """Score readings, from a table or a stream, with a saved network: (row_id, prediction, probabilities).

    A missing reading counts as the lowest of the rows that the network learned from.
    """
    spark = signals.sparkSession
    model = clf.MlpModel.load(spark, model_dir)
    scaled = fx.scale_to_range(signals, spark.read.parquet(f"{model_dir}/range"))
    return model.predict(scaled).select("row_id", F.col("prediction").cast("int").alias("prediction"), "probabilities")


def stream_signal_scores(spark: SparkSession, source_path: str, model_dir: str, out_dir: str,
                         max_files_per_trigger: int = 100) -> DataFrame:
    """Score all readings that have arrived below ``source_path`` since the last run; return all scores so far.

    ``out_dir`` keeps the scores and the stream's progress. The file sink lists
    the files of finished batches only, so a run that stops anywhere and starts
    again neither loses nor repeats a row. The model is loaded, never refitted.
    """
    readings = (spark.readStream.schema(SCHEMAS["signals"]).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(source_path))
    query = (score_signals(readings, model_dir).writeStream.format("parquet")
             .option("path", f"{out_dir}/scores").option("checkpointLocation", f"{out_dir}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("row_id bigint, prediction int, probabilities array<double>").parquet(f"{out_dir}/scores")


def signal_scoring_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save a network, then score all readings as a stream."""
    out_dir = scratch_path(spark, "signal_scores")
    fit_signal_scorer(load_table(spark, base_dir, "signals"), f"{out_dir}/model")
    return stream_signal_scores(spark, table_path(base_dir, "signals") + "*", f"{out_dir}/model", out_dir)
