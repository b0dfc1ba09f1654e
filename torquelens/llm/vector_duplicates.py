"""Near-duplicate vectors by counting collisions on sorted random projections."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquelens.llm.components import connected_components
from torquelens.llm.storage import stored
from torquelens.llm.vector_search import unit, usable
from torquelens.session import ship_package

PROJECTIONS = 24
CELL_ROWS = 512
CHUNK_ROWS = 2048
MISSED = 0.002


def _window(distance: float) -> tuple[float, float, int]:
    """Reach along the sorted projection, half-width of the window that counts as a
    collision, and the collisions that a pair at ``distance`` needs.

    A projection on a normal direction separates the pair by a normal deviate
    times ``distance``. The window spans two deviations; the count is the
    largest that such a pair fails with a probability under ``MISSED``. A pair out
    of reach is never counted, so the reach is wider: it too misses ``MISSED`` at most.
    """
    reach = NormalDist().inv_cdf(1 - MISSED / 2) * distance
    hit = math.erf(2 / math.sqrt(2))
    failed, count = 0.0, 0
    while True:
        failed += math.comb(PROJECTIONS, count) * hit ** count * (1 - hit) ** (PROJECTIONS - count)
        if failed > MISSED:
            return reach, 2 * distance, count
        count += 1


def _tables(rows: int, min_cosine: float) -> tuple[int, int]:
    """Sign bits per cell and number of cell tables: about ``CELL_ROWS`` rows a cell,
    and a pair at ``min_cosine`` shares a cell in one table at least, but for ``MISSED``."""
    bits = max(0, math.ceil(math.log2(max(rows, 1) / CELL_ROWS)))
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, 1 if bits == 0 else math.ceil(math.log(MISSED) / math.log(1 - same))


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding",
                   seed: int = 5) -> DataFrame:
    """Link vectors with a cosine of ``min_cosine`` or more, and group them by links.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reached by links, its own included)
    and kept (vec_id = component_id). Null, zero and non-finite vectors link with
    nothing; vectors of different lengths neither. Rows with equal vec_id and
    vector are one vector.

    Vectors are dealt to cells by the signs of a few random projections, in
    several tables. Within a cell, vectors are sorted on one projection; a pair in
    each other's reach there is counted over all projections, and pairs with
    enough collisions are verified by their cosine. A cell beyond 2,048 rows is
    cut into chunks that meet pairwise, so memory is bounded whatever the skew.
    Pairs are counted where they are found, in the first table that joins them;
    only sums and one link per vector to its local group leave a task. Equal
    vectors are compared once, by the smallest id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(vectors.where(usable(F.col(embedding)) & F.col(vec_id).isNotNull())
                  .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
                  .dropDuplicates(["vec_id", "v"]), "vectors")
    classes = stored(rows.groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    bits, tables = _tables(classes.count(), min_cosine)
    reach, window, needed = _window(math.sqrt(2 - 2 * min_cosine))

    def cells(batches):
        for batch in batches:
            codes = np.zeros((len(batch), tables), np.int64)
            lengths = batch["v"].map(len).to_numpy()
            for size in np.unique(lengths):
                own = lengths == size
                x = unit(np.stack(batch["v"][own]).astype(float))
                random = np.random.default_rng([seed, size])
                signs = (x @ random.standard_normal((size, tables * bits)) > 0).reshape(len(x), tables, bits)
                codes[own] = signs @ (1 << np.arange(bits, dtype=np.int64)) * 65536 + size
            yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "v": batch["v"], "codes": list(codes)})

    coded = stored(classes.select("id", "copies", "v").mapInPandas(
        cells, "id long, copies long, v array<double>, codes array<long>"), "vector-cells")
    placed = coded.select("id", F.posexplode("codes").alias("table", "cell"))
    chunks = (placed.groupBy("table", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("table", "cell", F.ceil(F.col("n") / CHUNK_ROWS).cast("int").alias("chunks")))
    dealt = (coded.select("*", F.posexplode("codes").alias("table", "cell")).join(chunks, ["table", "cell"])
             .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("id", "copies", "v", "codes", "table", "cell", "chunk",
                     F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        table, _, low, high = key
        x = unit(np.stack(group["v"]).astype(float))
        directions = np.random.default_rng([seed, 1, x.shape[1]]).standard_normal((x.shape[1], PROJECTIONS))
        places = x @ directions
        order = np.argsort(places[:, 0], kind="stable")
        x, places = x[order], places[order].astype(np.float32)
        ids, copies, chunk = (group[c].to_numpy()[order] for c in ("id", "copies", "chunk"))
        codes = np.stack(group["codes"])[order][:, :table]
        ends = np.searchsorted(places[:, 0], places[:, 0] + np.float32(reach), side="right")
        links, root = np.zeros(len(x), np.int64), np.arange(len(x))
        for at in range(0, len(x), 128):
            rows_ = np.arange(at, min(at + 128, len(x)))
            span = slice(at, ends[rows_].max())
            hits = np.zeros((len(rows_), span.stop - at), np.uint8)
            for p in range(PROJECTIONS):
                hits += np.abs(places[rows_, p][:, None] - places[None, span, p]) <= window
            a, b = np.nonzero(hits >= needed)
            a, b = rows_[a], b + at
            fits = (a < b) & ((low == high) | (chunk[a] != chunk[b]))
            a, b = a[fits], b[fits]
            fits = np.einsum("ij,ij->i", x[a], x[b]) >= min_cosine
            a, b = a[fits], b[fits]
            fits = ~(codes[a] == codes[b]).any(axis=1)
            links += (np.bincount(a[fits], copies[b[fits]], len(x)) + np.bincount(b[fits], copies[a[fits]], len(x))).astype(np.int64)
            while len(a):
                low_root = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low_root)
                np.minimum.at(root, root[b], low_root)
                root = root[root]
                apart = root[a] != root[b]
                a, b = a[apart], b[apart]
        while (root != root[root]).any():
            root = root[root]
        some = (links > 0) | (root != np.arange(len(x)))
        return pd.DataFrame({"id": ids[some], "near": ids[root[some]], "links": links[some]})

    found = stored(dealt.groupBy("table", "cell", "low", "high").applyInPandas(compare, "id long, near long, links long"),
                   "vector-links")
    groups = connected_components(found, "id", "near").withColumnsRenamed({"node": "id"})
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (rows.join(classes, "v").join(links, "id", "left").join(groups, "id", "left")
             .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    known = known.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    own = vectors.select(F.col(vec_id).alias("vec_id"))
    return own.join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def vector_groups(embeddings: DataFrame) -> DataFrame:
    """Links and groups of all vectors at a cosine of 0.9."""
    return linked_vectors(embeddings)
