"""Nearest vectors by cosine over randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torquelens.session import ship_package

BLOCK = 2048
ERROR_WIDTH = 3.0
_BLOCK_TYPE = "ids binary, vectors binary, codes binary, factors binary, size int"


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or zero, every component a finite number."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def vector_matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all lists of one length, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bit per rotated component, and each code's inner product with its own vector."""
    turned = units @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, factors: np.ndarray, turn: np.ndarray,
             width: float = ERROR_WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of all queries with all codes, and the bound on each code's error.

    A query's sums over every pattern of eight components are looked up by the
    packed code bytes, so no code is unpacked.
    """
    turned = queries @ turn
    size = turned.shape[1]
    padded = np.pad(turned, ((0, 0), (0, -size % 8))).reshape(len(queries), -1, 8)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1.0
    table = np.einsum("qbi,pi->bpq", padded, signs)
    product = np.zeros((len(codes), len(queries)))
    for k in range(codes.shape[1]):
        product += table[k][codes[:, k]]
    error = width * np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors / np.sqrt(max(size - 1, 1))
    return (product / np.sqrt(size) / factors[:, None]).T, error


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest cosine for each row that ``is_query`` names.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision on the original vectors; ties go to the smaller vec_id. Every row
    but the query's own is a candidate. Null, zero and non-finite vectors take no
    part. Vectors are compared with those of equal length only. A repeated row
    (equal vec_id and vector) counts once.

    Vectors become one-bit codes after a random rotation. Blocks of queries meet
    blocks of codes; each block pair estimates all cosines from packed bits and
    reranks, by exact cosine, every vector whose error bound lets it reach the
    best ``k`` (a bound of three deviations, so a miss takes a one-in-hundreds
    error of a single code). Of equal vectors only the k + 1 smallest ids can
    appear in an answer, so only they are searched.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.where(usable(F.col(embedding)) & F.col(vec_id).isNotNull())
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"),
                    F.coalesce(is_query, F.lit(False)).alias("q"))
            .dropDuplicates(["vec_id", "v"]))
    order = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    seed = 11

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(lengths):
                own = batch.filter(pa.array(lengths == size))
                turn = turns.setdefault(int(size), rotation(int(size), seed))
                for at in range(0, own.num_rows, BLOCK):
                    part = own.slice(at, BLOCK)
                    x = vector_matrix(part.column(1))
                    codes, factors = encode(unit(x), turn)
                    packed = [part.column(0).to_numpy(), x, codes, factors]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for p in packed), pa.array([size], pa.int32())],
                        ["ids", "vectors", "codes", "factors", "size"])

    queries = rows.where("q").select("vec_id", "v").mapInArrow(block, _BLOCK_TYPE)
    candidates = (rows.withColumn("n", order).where(F.col("n") <= k + 1).select("vec_id", "v")
                  .mapInArrow(block, _BLOCK_TYPE))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, *packed = (batch.column(i)[row].as_py() for i in range(7))
                turn = rotation(size, seed)
                query_ids, ids = np.frombuffer(packed[0], np.int64), np.frombuffer(packed[2], np.int64)
                queries_, x = (unit(np.frombuffer(p, np.float64).reshape(-1, size)) for p in (packed[1], packed[3]))
                codes, factors = np.frombuffer(packed[4], np.uint8).reshape(len(ids), -1), np.frombuffer(packed[5])
                for at in range(0, len(query_ids), 256):
                    yield _best(query_ids[at:at + 256], queries_[at:at + 256], ids, x, codes, factors, turn, k)

    groups = max(1, rows.count() // (4 * BLOCK))
    candidates = candidates.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    queries = queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = (queries.select("size", "group", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
             .join(candidates, ["size", "group"]).select("size", "query_ids", "query_vectors", "ids", "vectors", "codes", "factors"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, codes: np.ndarray,
          factors: np.ndarray, turn: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's best ``k`` of one block."""
    guess, error = estimate(queries, codes, factors, turn)
    other = query_ids[:, None] != ids[None, :]
    guess[~other] = -np.inf
    first = np.argpartition(-guess, min(k, len(ids) - 1), axis=1)[:, :k + 1]
    known = np.einsum("qd,qkd->qk", queries, x[first])
    known[~np.take_along_axis(other, first, 1)] = -np.inf
    floor = np.sort(known, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(queries), -np.inf)
    q, c = np.nonzero(other & (guess + error[None, :] >= floor[:, None] - 1e-9))
    score = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 65536]], x[c[i:i + 65536]])
                            for i in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < k
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[q[top]]), pa.array(ids[c[top]]), pa.array(score[top])], ["query_id", "vec_id", "score"])


def nearest_vectors(embeddings: DataFrame) -> DataFrame:
    """The five nearest vectors of every row whose vec_id is divisible by 50."""
    return nearest(embeddings, F.col("vec_id") % 50 == 0)
