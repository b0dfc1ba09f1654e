"""Feature preparation: seeded splits, scaling, label and indicator encodings.

Random draws come from an MD5 hash of the seed and the row key, so a split
depends only on the key and the seed, never on partitioning or row order.
Scaling statistics are one aggregate over the fitting rows, attached to the
rows as a one-row broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquelens.operators.ordinal import dense_ordinal

_TWO_32 = float(2 ** 32)


def key_hash(key: str, seed: int = 42) -> F.Column:
    """First 8 hex digits of md5('<seed>:<key>') as an integer in [0, 2^32)."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def train_test_split(df: DataFrame, key: str, test: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Label each row 'test' when its key hash / 2^32 is below ``test``, else 'train'."""
    return df.withColumn(out, F.when(key_hash(key, seed) / _TWO_32 < test, F.lit("test"))
                         .otherwise(F.lit("train")))


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.3, seed: int = 42,
                     out: str = "split", buckets_bits: int = 16) -> DataFrame:
    """Per class, the round(test * n) rows (halves up) with the smallest key hash are test.

    Ties in the hash are broken by the key. The cut of each class is found
    without sorting the class in one task: rows are counted per class and hash
    bucket (the top ``buckets_bits`` bits of the hash), a running count over
    the buckets (a small table) locates the bucket holding the cut, and only
    the rows of that one bucket are ranked. A class holding a third of the
    table is therefore spread over many tasks like any other.
    """
    shift = 32 - buckets_bits
    h = key_hash(key, seed)
    rows = df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), shift))
    per_bucket = rows.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__nb"))
    w = Window.partitionBy(label).orderBy("__b")
    per_bucket = (per_bucket
                  .withColumn("__before", F.coalesce(F.sum("__nb").over(
                      w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("__n", F.sum("__nb").over(Window.partitionBy(label))))
    per_bucket = per_bucket.withColumn(
        "__k", F.floor(F.col("__n") * test + 0.5).cast("long"))
    rows = rows.join(F.broadcast(per_bucket.select(label, "__b", "__before", "__nb", "__k")),
                     [label, "__b"])
    boundary = (F.col("__before") < F.col("__k")) & (F.col("__before") + F.col("__nb") > F.col("__k"))
    inner = Window.partitionBy(label, "__b").orderBy("__h", key)
    rank = F.when(boundary, F.row_number().over(inner))
    is_test = (F.when(F.col("__before") + F.col("__nb") <= F.col("__k"), F.lit(True))
                .when(F.col("__before") >= F.col("__k"), F.lit(False))
                .otherwise(F.col("__before") + rank <= F.col("__k")))
    return (rows.withColumn(out, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
                .drop("__h", "__b", "__before", "__nb", "__k"))


def class_rank(df: DataFrame, key: str, label: str, seed: int = 42, out: str = "rank",
               buckets_bits: int = 16) -> DataFrame:
    """Add ``out``: each row's 0-based position within its class in (key hash, key) order.

    As in ``stratified_split``, rows are counted per class and hash bucket; a
    running count over that small table gives each bucket's offset, and rows
    are ranked only within their (class, bucket). No class is sorted in one
    task, however large it is.
    """
    shift = 32 - buckets_bits
    rows = df.withColumn("__h", key_hash(key, seed)).withColumn("__b", F.shiftright(F.col("__h"), shift))
    per_bucket = rows.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__nb"))
    w = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__before", F.coalesce(F.sum("__nb").over(w), F.lit(0)))
    inner = Window.partitionBy(label, "__b").orderBy("__h", key)
    return (rows.join(F.broadcast(per_bucket.select(label, "__b", "__before")), [label, "__b"])
                .withColumn(out, (F.col("__before") + F.row_number().over(inner) - 1).cast("long"))
                .drop("__h", "__b", "__before"))


def validation_split(df: DataFrame, key: str, split: str = "split", fraction: float = 0.25,
                     train_value: str = "train", val_value: str = "val") -> DataFrame:
    """Turn the last ``fraction`` of the training rows, ordered by ``key``, into validation rows.

    With n training rows the first floor((1 - fraction) * n) stay training.
    Positions come from a distributed dense ordinal, not a single-task window.
    """
    train = df.where(F.col(split) == train_value)
    n = train.count()
    keep = int((1.0 - fraction) * n)
    numbered = dense_ordinal(train, key, "__pos")
    train = numbered.withColumn(split, F.when(F.col("__pos") < keep, F.lit(train_value))
                                .otherwise(F.lit(val_value))).drop("__pos")
    return train.unionByName(df.where(F.col(split) != train_value))


def label_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """Code ``col`` 0..n-1 in ascending order of its distinct values (nulls stay null)."""
    codes = (df.select(col).where(F.col(col).isNotNull()).distinct()
               .withColumn(out, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int")))
    return df.join(F.broadcast(codes), col, "left")


def standardize(fit_df: DataFrame, df: DataFrame, cols: Sequence[str],
                out: str = "features") -> DataFrame:
    """z = (x - mean) / population deviation, with statistics from ``fit_df``; 0 if constant."""
    st = fit_df.agg(*[e for c in cols for e in (F.avg(c).alias(f"__m_{c}"),
                                                F.stddev_pop(c).alias(f"__s_{c}"))])
    z = [F.when(F.col(f"__s_{c}") > 0, (F.col(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}"))
          .otherwise(F.lit(0.0)) for c in cols]
    keep = [c for c in df.columns if c not in cols]
    return df.crossJoin(F.broadcast(st)).select(*keep, F.array(*z).alias(out))


def minmax_scale(fit_df: DataFrame, df: DataFrame, cols: Sequence[str],
                 out: str = "features") -> DataFrame:
    """(x - min) / (max - min) with min and max from ``fit_df``; x - min when they are equal."""
    st = fit_df.agg(*[e for c in cols for e in (F.min(c).alias(f"__lo_{c}"),
                                                F.max(c).alias(f"__hi_{c}"))])
    z = [F.when(F.col(f"__hi_{c}") > F.col(f"__lo_{c}"),
                (F.col(c) - F.col(f"__lo_{c}")) / (F.col(f"__hi_{c}") - F.col(f"__lo_{c}")))
          .otherwise(F.col(c) - F.col(f"__lo_{c}")).cast("double") for c in cols]
    keep = [c for c in df.columns if c not in cols]
    return df.crossJoin(F.broadcast(st)).select(*keep, F.array(*z).alias(out))


def minmax_range(fit_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Smallest and largest value of each column, to be stored and used on later rows: (column_name, low, high)."""
    row = fit_df.agg(*[e for c in cols for e in (F.min(c).cast("double").alias(f"{c}__low"),
                                                 F.max(c).cast("double").alias(f"{c}__high"))])
    return row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__low").alias("low"),
                                                  F.col(f"{c}__high").alias("high")) for c in cols])))


def scale_to_range(df: DataFrame, ranges: DataFrame, out: str = "features") -> DataFrame:
    """Scale as ``minmax_scale`` does, with a stored range; a missing value counts as the column's lowest.

    The range (one row per column) becomes part of the expression, so ``df`` may be a stream.
    """
    known = {r["column_name"]: (r["low"], r["high"]) for r in ranges.collect()}
    scaled = [F.coalesce((F.col(c) - low) / ((high - low) or 1.0), F.lit(0.0)).cast("double") for c, (low, high) in known.items()]
    return df.withColumn(out, F.array(*scaled))


def one_hot(df: DataFrame, col: str, width: int | None = None, out: str = "one_hot") -> DataFrame:
    """Indicator array for an integer label; width defaults to the largest label + 1."""
    if width is None:
        width = int(df.agg(F.max(col)).first()[0]) + 1
    idx = F.sequence(F.lit(0), F.lit(width - 1))
    return df.withColumn(out, F.transform(idx, lambda i: F.when(i == F.col(col), F.lit(1.0))
                                          .otherwise(F.lit(0.0))))


def flatten_image(pixels: F.Column, divisor: float = 255.0) -> F.Column:
    """2-D image rows to one row-major vector, each value divided by ``divisor``."""
    return F.transform(F.flatten(pixels), lambda v: v.cast("double") / divisor)


def argmax(values: F.Column) -> F.Column:
    """Zero-based position of the first largest element."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
