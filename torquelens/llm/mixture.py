"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquelens.llm.storage import stored
from torquelens.session import ship_package

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3.0
GROUP_ROWS = 1_000


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than space and the controls 9 to 13 (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """Short key that tells texts apart where ids repeat."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def source_targets(sizes: pd.DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: float = MAX_COPIES) -> pd.DataFrame:
    """Words to take from each source: shares of all words by weight, capped per source.

    ``sizes`` has one row per source (source, source_size). Sources in
    code-point order, null last, take the weights in turn. A target stops at
    ``max_copies`` times its source's size; what is cut off goes to the others
    by weight, until none is above its cap.
    """
    order = sorted(range(len(sizes)), key=lambda i: (pd.isna(sizes["source"].iloc[i]), str(sizes["source"].iloc[i])))
    out = sizes.iloc[order].reset_index(drop=True)
    size = out["source_size"].to_numpy(float)
    weight = np.array([weights[i % len(weights)] for i in range(len(out))], float)
    target, free, left = np.zeros(len(out)), size > 0, size.sum()
    while free.any():
        share = np.where(free, left * weight / weight[free].sum(), 0.0)
        over = free & (share > max_copies * size)
        if not over.any():
            target[free] = share[free]
            break
        target[over] = max_copies * size[over]
        left -= target[over].sum()
        free &= ~over
    return out.assign(target=target)


def _round_pairs(size: np.ndarray, part: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """Pivotal rounding of copy fractions, keeping the sum of size x fraction.

    The open item meets the next one; mass moves between the two, in a random
    direction with the odds that keep both expectations, until one of them is
    0 or 1. At most one fraction is left open.
    """
    part = part.copy()
    open_at = -1
    for i in range(len(part)):
        if not 0.0 < part[i] < 1.0:
            continue
        if open_at < 0:
            open_at = i
            continue
        a, b = open_at, i
        up = min((1 - part[a]) * size[a], part[b] * size[b])
        down = min(part[a] * size[a], (1 - part[b]) * size[b])
        move = up if luck[i] * (up + down) < down else -down
        x, y = part[a] + move / size[a], part[b] - move / size[b]
        part[a] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        part[b] = 0.0 if y < 1e-9 else 1.0 if y > 1 - 1e-9 else y
        open_at = a if 0.0 < part[a] < 1.0 else b if 0.0 < part[b] < 1.0 else -1
    return part


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_copies: float = MAX_COPIES, seed: int = 7) -> DataFrame:
    """How often to take each document so that sources meet their target weights.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target, copies and taken (size x copies). A document's expected copies are
    target / source_size; the whole part is always taken and the fraction is
    rounded by pivotal pairing, first in groups of about 1,000 documents of one
    source, then among the groups' single open fractions, level by level, until
    each source has one left, which a seeded draw settles. Groups start with
    their longest documents, so the last one left is short, and a source's taken
    words miss its target by less than that document. Draws depend on the seed
    and the rows alone, not on their order.

    Null or wordless texts have size 0 and are taken ``floor(target share)``
    times, adding no words; a null source is a source. Repeated rows count each.
    Only one row per source reaches the driver.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = stored(documents.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                                   word_count(F.col(text)).alias("size"), text_key(F.col(text)).alias("text_key"))
                  .withColumn("row", F.monotonically_increasing_id()), "mixture-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.count_if(F.col("size") > 0).alias("n")).toPandas()
    targets = source_targets(sizes, weights, max_copies)
    targets["share"] = np.where(targets["source_size"] > 0, targets["target"] / targets["source_size"].clip(lower=1), 0.0)
    targets["groups"] = np.ceil(targets["n"] / GROUP_ROWS).clip(lower=1).astype("int64")
    table = spark.createDataFrame(
        [(None if pd.isna(r.source) else str(r.source), int(r.source_size), float(r.target), float(r.share), int(r.groups))
         for r in targets.itertuples()],
        "source string, source_size long, target double, share double, groups long")
    shared = rows.join(table.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    luck = F.xxhash64(F.lit(seed), "doc_id", "size")
    part = F.col("share") - F.floor("share")
    level = (shared.where((F.col("size") > 0) & (part > 0))
             .select("source", "row", "size", part.alias("part"), luck.alias("luck"),
                     F.pmod(luck, "groups").alias("group")))

    def settle(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["size", "luck", "row"], ascending=False, kind="stable")
        draw = np.random.default_rng([seed, int(batch["luck"].iloc[0]) & 0xFFFFFFFF, len(batch)])
        batch["part"] = _round_pairs(batch["size"].to_numpy(float), batch["part"].to_numpy(float),
                                     draw.random(len(batch)))
        return batch

    schema = "source string, row long, size long, part double, luck long, group long"
    groups, settled = int(targets["groups"].max()) if len(targets) else 1, []
    while True:
        done = stored(level.groupBy("source", "group").applyInPandas(settle, schema), "mixture-rounding")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(done.where(~is_open))
        if groups <= 1:
            last = F.when(F.pmod("luck", F.lit(1 << 20)) / (1 << 20) < F.col("part"), 1.0).otherwise(0.0)
            settled.append(done.where(is_open).withColumn("part", last))
            break
        groups = -(-groups // GROUP_ROWS)
        level = done.where(is_open).withColumn("group", F.pmod("luck", F.lit(groups)))
    up = settled[0]
    for more in settled[1:]:
        up = up.unionByName(more)
    up = up.where(F.col("part") == 1).select("row", F.lit(1).alias("extra"))
    copies = (F.floor("share") + F.coalesce("extra", F.lit(0))).cast("long")
    return (shared.join(up, "row", "left")
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken"), "text_key"))


def take_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every input row as many times as ``mix_sources`` takes it.

    Rows that agree in id, source and text count as one with all their copies.
    """
    plan = mix_sources(documents, doc_id, text, source)
    copies = (plan.groupBy("doc_id", "source", "text_key").agg(F.sum("copies").alias("copies")).where("copies > 0"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(doc_id).alias("id"),
                            F.col(source).cast("string").alias("of"), text_key(F.col(text)).alias("key"))
    same = (F.col("id").eqNullSafe(F.col("doc_id")) & F.col("of").eqNullSafe(F.col("source"))
            & (F.col("key") == F.col("text_key")))
    return (rows.dropDuplicates(["id", "of", "key"]).join(copies, same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def document_mixture(documents: DataFrame) -> DataFrame:
    """Words that the mix takes from each document."""
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
