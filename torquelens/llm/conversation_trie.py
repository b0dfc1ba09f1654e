"""Prefix trie of conversations, with totals of every subtree.

Conversations that open with the same turns share a path from the root, so a
trie shows how much of a corpus is common history, and what a prefix cache would
save. A node is known by a 128-bit hash of its turns. Totals travel from the
leaves to the root by time-forward processing: nodes are sorted by reverse level
order and each sends its totals ahead to its parent through a priority queue
that spills to disk. Subtrees of bounded width are processed side by side; the
few nodes above them follow, fed by the totals of the subtrees' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torquelens.llm.storage import stored

TOP_NODES = 4_096  # nodes above the subtrees, at most
QUEUE = 500_000  # messages that a queue holds in memory
ID_BLOCK = 4_096
NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples, smallest first, that keeps ``limit`` of them in memory and the rest in sorted runs."""

    def __init__(self, limit: int = QUEUE):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            run = tempfile.TemporaryFile()  # private to this task; it has no name and goes when the task ends
            self.heap.sort()
            for x in self.heap[self.limit // 2:]:
                pickle.dump(x, run)
            del self.heap[self.limit // 2:]
            run.seek(0)
            self.runs.append([pickle.load(run), len(self.runs), run])
            heapq.heapify(self.runs)

    def first(self) -> tuple | None:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        if not self.runs or self.heap and self.heap[0] <= self.runs[0][0]:
            return heapq.heappop(self.heap)
        run = self.runs[0]
        item = run[0]
        try:
            run[0] = pickle.load(run[2])
            heapq.heapreplace(self.runs, run)
        except EOFError:
            heapq.heappop(self.runs)[2].close()
        return item


def forwarded_totals(nodes: Iterable[tuple], limit: int = QUEUE) -> Iterator[tuple[int, int, int]]:
    """Subtree totals (children, leaves, saved tokens) of nodes in reverse level order.

    A node is (depth, node_a, node_b, parent_a, parent_b, own saved tokens, and
    the totals already received); nodes come deepest first, then by their hash,
    as messages leave the queue.
    """
    queue = SpillingQueue(limit)
    for depth, a, b, parent_a, parent_b, own, children, leaves, saved in nodes:
        here = (-depth, a, b)
        while (message := queue.first()) is not None and message[:3] <= here:
            _, _, _, more_leaves, more_saved = queue.pop()
            if message[:3] == here:  # others belong to parents outside this shard
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
        leaves, saved = max(leaves, 1), saved + own
        if depth:
            queue.push((1 - depth, parent_a, parent_b, leaves, saved))
        yield children, leaves, saved


def _with_totals(shard: DataFrame) -> DataFrame:
    """Run ``forwarded_totals`` over each partition of sorted nodes."""
    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, kept = [], []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kept.append(batch)
                sizes.append(batch.num_rows)
                yield from zip(*(batch.column(c).to_pylist() for c in ("depth", *NODE, *PARENT, "own", *TOTALS)), strict=True)
        totals, found = forwarded_totals(rows()), []
        for total in totals:
            found.append(total)
            if len(found) == sizes[0]:
                batch = kept.pop(0)
                sizes.pop(0)
                new = dict(zip(TOTALS, map(pa.array, zip(*found, strict=True)), strict=True))
                yield pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)],
                                                 batch.schema.names)
                found = []
    return shard.mapInArrow(forward, shard.schema)


def _level_order() -> list[Column]:
    return [F.desc("depth"), *map(F.asc, NODE)]


def _turn_nodes(turns: DataFrame) -> DataFrame:
    """Each turn with its node: the exclusive-or of the hashes of all turns so far, which hold their position."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    steps = (turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
             .where("conv_id is not null")
             .select("conv_id", F.row_number().over(order).alias("depth"), F.lead(F.lit(False), 1, True).over(order).alias("last"),
                     F.octet_length("text").cast("long").alias("n_bytes"), "turn", "role", "text"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    own = {c: F.xxhash64(F.lit(seed), "depth", "role", F.lit(seed), "text") for c, seed in zip(NODE, (11, 23), strict=True)}
    steps = steps.withColumns({f"own_{c}": h for c, h in own.items()}).withColumns(
        {c: F.bit_xor(f"own_{c}").over(so_far) for c in NODE})
    return steps.select("conv_id", "depth", "last", "n_bytes", *NODE,
                        *(F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(p) for c, p in zip(NODE, PARENT, strict=True)))


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node, in numeric order: (node_a, node_b, ends_sha256).

    Ids are first joined in blocks of 4,096 numbers; a task then hashes the
    blocks of its nodes as they stream by, so a node may have any number of ids.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, out = None, None, []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(out, pa.schema([(NODE[0], pa.int64()), (NODE[1], pa.int64()),
                                                              ("ends_sha256", pa.string())]))
        for part in batches:
            for a, b, text in zip(*(part.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if node == (a, b):
                    state.update(b",")
                else:
                    if node:
                        out.append({NODE[0]: node[0], NODE[1]: node[1], "ends_sha256": state.hexdigest()})
                    node, state = (a, b), hashlib.sha256()
                state.update(text.encode())
            if len(out) > 10_000:
                yield batch()
                out = []
        if node:
            out.append({NODE[0]: node[0], NODE[1]: node[1], "ends_sha256": state.hexdigest()})
        yield batch()
    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInArrow(digest, "node_a long, node_b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, top_nodes: int = TOP_NODES) -> DataFrame:
    """Build the trie of all conversations and total its subtrees: one row per node.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the conv_id
    of every conversation, those without turns included. Turns are ordered by
    ``turn``, null first, and where that repeats by role and text; null roles and
    texts count as empty. Rows without a conv_id are left out. No conversations
    give no nodes. Extra columns are ignored. A conversation is one sequence, so
    one task reads it in order, as a stream.

    A node at depth d stands for the first d turns of its members:
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    of the subtree), ``saved_tokens`` (bytes of text that need no second
    reading, over the subtree) and ``ends_sha256`` (digest of the members that
    end here).
    """
    steps = stored(_turn_nodes(turns), "turn-nodes")
    known = stored(conversations.select("conv_id").where("conv_id is not null").distinct(), "conversations")
    zero = [F.lit(0).cast("long").alias(c) for c in NODE]
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *zero, *(F.lit(None).cast("long").alias(c) for c in PARENT), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("n_bytes"),
        "conv_id", "n_convs")
    nodes = stored(steps.groupBy(*NODE, *PARENT, "depth", "n_bytes")
                   .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).unionByName(root), "trie-nodes")

    # The root and the nodes with most members lie on top. Each turn makes its conversation a member of one node,
    # so no more than ``top_nodes`` can exceed that share. Other nodes belong to the subtree below the last of them.
    members = nodes.agg(F.sum("n_convs")).first()[0] or 0
    on_top = (F.col("depth") == 0) | (F.col("n_convs") > members // top_nodes)
    top = F.broadcast(nodes.where(on_top).select(*NODE))
    subtree = F.min_by(F.struct(*NODE), "depth")
    subtrees = stored(steps.join(top, NODE, "left_anti").groupBy("conv_id").agg(subtree.alias("subtree")), "subtrees")
    own = ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("own")
    fields = ["depth", *NODE, *PARENT, "conv_id", "n_convs"]
    none = [F.lit(0).cast("long").alias(c) for c in TOTALS]
    below = (nodes.where(~on_top).join(subtrees, "conv_id").select(*fields, own, *none, "subtree")
             .repartition("subtree").sortWithinPartitions(*_level_order()))
    below = stored(_with_totals(below), "subtree-totals")

    is_root = (F.col("node_a") == F.col("subtree.node_a")) & (F.col("node_b") == F.col("subtree.node_b"))
    received = (below.where(is_root).groupBy(*(F.col(p).alias(c) for p, c in zip(PARENT, NODE, strict=True)))
                .agg(F.count(F.lit(1)).alias("n_children"), *(F.sum(c).alias(c) for c in TOTALS[1:])))
    above = (nodes.where(on_top).join(received, NODE, "left")
             .select(*fields, own, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in TOTALS))
             .repartition(1).sortWithinPartitions(*_level_order()))
    totals = stored(below.drop("subtree").unionByName(_with_totals(above)), "node-totals")

    with_turns = steps.where("last").select("conv_id", *NODE)
    turnless = known.join(with_turns.select("conv_id"), "conv_id", "left_anti").select("conv_id", *zero)
    ends = stored(_member_digests(with_turns.union(turnless)), "node-ends")
    parents = totals.select(*(F.col(c).alias(p) for c, p in zip(NODE, PARENT, strict=True)),
                            F.col("conv_id").alias("parent_conv_id"))
    empty = F.sha2(F.lit(""), 256)
    return (totals.join(parents, PARENT, "left").join(ends, NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", *TOTALS,
                    F.coalesce("ends_sha256", empty).alias("ends_sha256")))
