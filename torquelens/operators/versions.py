"""Versioned rows: pick the current version of each key.

Raw feeds deliver the same business key several times (exact repeats and later
corrections). The current version is the row with the greatest version column.
It is an aggregate per column, so Spark combines map-side before the shuffle, a
hot key never gathers its rows into one task, and columns that a report doesn't
use are neither read nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(df: DataFrame, keys: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (null is the smallest).

    Rows equal in key and version must be copies (any one is returned).
    Timestamps are compared as microseconds, which lets Spark aggregate
    fixed-width columns by hash, without a sort.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = (F.coalesce(F.unix_micros(version), F.lit(-(1 << 63)))
             if isinstance(df.schema[version].dataType, T.TimestampType) else F.struct(version))
    newest = [F.max(version).alias(version) if c == version else F.max_by(c, order).alias(c)
              for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*newest).select(*df.columns)
