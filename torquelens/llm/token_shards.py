"""Training-order token shards: every sequence at a slot of a keyed permutation."""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquelens.llm.arrays import mix
from torquelens.llm.storage import stored
from torquelens.llm.tokens import RankTokenizer
from torquelens.session import scratch_path, ship_package

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
ZSTD_LEVEL = 9


def permuted(index: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """Slots of a keyed permutation of 0..n-1: a Feistel network over the next even
    power of two, applied again to values that fall outside (cycle-walking)."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")


def token_sequences(documents: DataFrame, ranks: str, length: int = SEQUENCE_TOKENS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Each task's documents as one stream of ids, cut into sequences of ``length``.

    Every document is closed by the end id (null and empty texts hold nothing
    else) and may go on in the next sequence. Only a task's last sequence can be
    short. Columns: doc_ids (documents with tokens in it), n_tokens, ids (16-bit,
    little-endian).
    """
    ship_package(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RankTokenizer(ranks)
        if encoder.end > 0xFFFF:
            raise ValueError("the vocabulary doesn't fit 16-bit ids")
        held, owners, size = [], [], 0

        def sequences(last: bool) -> pa.RecordBatch:
            nonlocal held, owners, size
            stream = np.concatenate(held)
            ends = np.cumsum([len(x) for x in held])
            count = -(-size // length) if last else size // length
            rows = []
            for k in range(count):
                lo, hi = k * length, min((k + 1) * length, size)
                first, final = np.searchsorted(ends, lo, side="right"), np.searchsorted(ends, hi, side="left")
                rows.append((owners[first:final + 1], hi - lo, stream[lo:hi].tobytes()))
            first = int(np.searchsorted(ends, count * length, side="right"))
            held, owners = ([], []) if count * length >= size else (
                [stream[count * length:ends[first]], *held[first + 1:]], owners[first:])
            size = max(size - count * length, 0)
            docs, n, ids = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.list_(pa.int64())), pa.array(n, pa.int32()), pa.array(ids, pa.binary())],
                ["doc_ids", "n_tokens", "ids"])

        for batch in batches:
            for owner, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(value.as_py() or ""), encoder.end).astype("<u2")
                held.append(ids)
                owners.append(owner)
                size += len(ids)
                if size >= 256 * length:
                    yield sequences(last=False)
        if size:
            yield sequences(last=True)

    return documents.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        cut, "doc_ids array<long>, n_tokens int, ids binary")


def write_shards(sequences: DataFrame, folder: str, pad: int, key: int = 1, length: int = SEQUENCE_TOKENS,
                 per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write sequences in training order as fixed-stride binary shards below ``folder``.

    The order is a permutation keyed by ``key``: slot s lies in shard
    s // per_shard at byte (s % per_shard) * 2 * length, so a reader starts or
    resumes anywhere with one seek. Each shard is a contiguous range of slots,
    sorted and streamed to a file by one task, under a name of its own until it
    is complete; a repeated task writes the same bytes. ``folder`` is any path
    that pyarrow's file systems can open on all executors. Returns one row per
    sequence: slot, shard, offset, n_tokens, ids_crc32, doc_ids.
    """
    spark = sequences.sparkSession
    ship_package(spark)
    rows = stored(sequences.withColumn("row", F.monotonically_increasing_id()), "sequences", ZSTD_LEVEL)
    part = F.shiftright("row", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("part")
    total = int(sizes["n"].sum())
    starts = dict(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=ZSTD_LEVEL)  # the shuffle's own codec hardly shrinks ids
        for batch in batches:
            row = batch.column(3).to_numpy()
            at = np.array([starts[int(p)] for p in row >> 33], np.int64) + (row & ((1 << 33) - 1))
            slot = permuted(at, total, key)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([codec.compress(ids, asbytes=True) for ids in batch.column(2).to_pylist()], pa.binary()), pa.array(slot),
                 pa.array(slot // per_shard)],
                ["doc_ids", "n_tokens", "ids", "slot", "shard"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        shard, out, name = -1, None, ""

        def close() -> None:
            if out is not None:
                out.close()
                store.move(name, f"{root}/shard-{shard:08d}.bin")

        for batch in batches:
            crc = []
            for packed, n, at in zip(*(batch.column(i).to_pylist() for i in (2, 1, 4)), strict=True):
                ids = pa.decompress(packed, 2 * n, codec="zstd", asbytes=True)
                if at != shard:
                    close()
                    shard, name = at, f"{root}/.{at:08d}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(name)
                out.write(ids + np.full(length - len(ids) // 2, pad, "<u2").tobytes())
                crc.append(zlib.crc32(ids))
            slot = batch.column(3).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), batch.column(4), pa.array(slot % per_shard * 2 * length), batch.column(1),
                 pa.array(crc, pa.int64()), batch.column(0)],
                ["slot", "shard", "offset", "n_tokens", "ids_crc32", "doc_ids"])
        close()

    dealt = (rows.select("doc_ids", "n_tokens", "ids", "row")
             .mapInArrow(number, "doc_ids array<long>, n_tokens int, ids binary, slot long, shard long")
             .repartitionById(max(1, -(-total // per_shard)), F.col("shard").cast("int")).sortWithinPartitions("slot"))
    written = stored(dealt.mapInArrow(
        write, "slot long, shard long, offset long, n_tokens int, ids_crc32 long, doc_ids array<long>"), "shard-index")
    store, root = _filesystem(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/index.json") as out:
        out.write(json.dumps({"sequences": total, "length": length, "per_shard": per_shard, "key": key}).encode())
    return written


def read_sequences(folder: str, start: int = 0) -> Iterator[np.ndarray]:
    """Sequences in training order from slot ``start`` on."""
    store, root = _filesystem(folder)
    with store.open_input_stream(f"{root}/index.json") as index:
        about = json.loads(index.read())
    stride, per_shard = 2 * about["length"], about["per_shard"]
    for shard in range(start // per_shard, -(-about["sequences"] // per_shard)):
        with store.open_input_file(f"{root}/shard-{shard:08d}.bin") as file:
            file.seek(max(0, start - shard * per_shard) * stride)
            while ids := file.read(stride):
                yield np.frombuffer(ids, "<u2")


def document_shards(documents: DataFrame, ranks: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents as shards; by default to a new folder in the session's shared storage."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = folder or scratch_path(documents.sparkSession, "token-shards")
    return write_shards(token_sequences(documents, ranks), folder, pad=RankTokenizer(ranks).end)
