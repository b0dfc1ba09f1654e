"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from torquelens.session import scratch_path


def stored(df: DataFrame, name: str, level: int = 3) -> DataFrame:
    """Write ``df`` once as Parquet to a new shared folder and read it back.

    Passes that follow see the same rows in the same files, and a lost executor
    costs a re-read instead of a recomputation. The folder stays for as long as
    results that read it may be evaluated; it lies under the checkpoint folder,
    whose owner clears it. ``level`` is that of the zstd compression.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
