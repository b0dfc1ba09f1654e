"""Connected components and near-duplicate groups as DataFrame jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquelens.llm.storage import stored

SMALL_BUCKET = 8
BLOCK = 4096
HUBS = 32


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Union-find over an edge list: (node, component), component being the smallest node reached.

    Alternates two star steps: each node hands its larger neighbours to the
    smallest node it knows, then does so for its smaller ones. Every step is an
    aggregate and a join; the edges become one star per component after about
    the logarithm of its diameter in rounds. Nodes without edges, and edges from
    a node to itself or with a null end, don't appear.
    """
    pairs = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    pairs, before = stored(pairs, "links"), None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(small.union(low.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def shared_buckets(members: DataFrame) -> DataFrame:
    """The (bucket, item) rows whose bucket holds another item too, with the bucket's size n."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(members.join(sizes, "bucket"), "buckets")


def may_be_similar(a: str, b: str, min_similarity: float, words: int) -> Column:
    """Whether two sets can reach a Jaccard similarity, by size and parity bits; it is never wrong to say no.

    Columns ``a`` and ``b`` are structs of a set's size and its parity bits, an
    array of ``words`` longs: each element flips the bit its hash picks. Common
    elements flip the same bits, so bits that differ are no more than elements
    that do, and those are at most (1 - s) / (1 + s) of both sizes together.
    """
    size_a, size_b = F.col(a)["size"], F.col(b)["size"]
    differing = sum((F.bit_count(F.col(a)["bits"][i].bitwiseXOR(F.col(b)["bits"][i])) for i in range(words)), F.lit(0))
    most = (size_a + size_b) * ((1 - min_similarity) / (1 + min_similarity)) + 1e-6
    return (F.abs(size_a - size_b) <= most) & (differing <= most)


def similar_groups(shared: DataFrame, outlines: DataFrame, min_similarity: float, words: int,
                   verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Group items that share a bucket and pass ``verify``: (node, component).

    ``shared`` comes from ``shared_buckets``; ``outlines`` holds each item's
    outline for ``may_be_similar``. ``verify`` gets candidate pairs (a, b) and
    returns those that are links. In a bucket of up to eight items every pair is
    a candidate. In a larger one, all items are first held against its hub, the
    item that most others share buckets with, which joins large families at a
    few comparisons per item. Items that are not in their hub's group then meet
    those of other groups, in blocks of bounded size; only pairs whose outlines
    allow a link are made. No link between two groups is left out.
    """
    small = shared.where(F.col("n") <= SMALL_BUCKET)
    pairs = (small.select("bucket", F.col("item").alias("a"))
             .join(small.select("bucket", F.col("item").alias("b")), "bucket").where("a < b").select("a", "b"))
    large = shared.where(F.col("n") > SMALL_BUCKET)
    fame = large.groupBy("item").agg(F.sum("n").alias("fame"))
    large = stored(large.join(fame, "item"), "large-buckets")
    first = stored(large.groupBy("bucket").agg(F.max_by("item", F.struct("fame", "item")).alias("hub")), "hubs")
    stars = (large.join(first, "bucket").where("item <> hub")
             .select(F.least("item", "hub").alias("a"), F.greatest("item", "hub").alias("b")))
    links = stored(verify(pairs.union(stars).distinct()), "verified")
    groups = stored(connected_components(links), "groups")

    known = stored(large.select("item").distinct().join(outlines, "item"), "outlines")
    for some in (F.pmod(F.xxhash64("item"), F.col("n")) < HUBS, F.lit(True)):
        own = groups.withColumnsRenamed({"node": "item", "component": "group"})
        of_hub = groups.withColumnsRenamed({"node": "hub", "component": "hub_group"})
        members = (large.select("bucket", "item", "n").join(known.join(own, "item", "left"), "item")
                   .join(first.join(of_hub, "hub", "left"), "bucket")
                   .select("bucket", "item", "n", "outline", F.coalesce("group", "item").alias("group"),
                           F.coalesce("hub_group", "hub").alias("hub_group")))
        members = stored(members.withColumn("apart", F.col("group") != F.col("hub_group")), "open-buckets")
        new = stored(verify(_pairs_between_groups(members, some, min_similarity, words)), "verified")
        if not new.isEmpty():
            groups = stored(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                                 .union(new)), "groups")
    return groups


def _pairs_between_groups(members: DataFrame, some: Column, min_similarity: float, words: int) -> DataFrame:
    """Pairs (a, b) of a bucket that may be similar: one is apart from the hub's group, one meets ``some``."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    left = members.where("apart").select(
        "bucket", F.pmod(F.xxhash64("item", F.lit("block")), blocks).cast("int").alias("block"), F.col("item").alias("a"),
        F.col("outline").alias("outline_a"), F.col("group").alias("group_a"))
    right = members.where(some).join(left.select("bucket").distinct(), "bucket", "left_semi").select(
        "bucket", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("item").alias("b"),
        F.col("outline").alias("outline_b"), F.col("group").alias("group_b")).alias("right")
    left = left.alias("left")
    met = left.join(right, (F.col("left.bucket") == F.col("right.bucket")) & (F.col("left.block") == F.col("right.block"))
                    & (F.col("group_a") != F.col("group_b")) & may_be_similar("outline_a", "outline_b", min_similarity, words))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
