"""Fuzzy removal of repeated lines with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquelens.llm.components import shared_buckets, similar_groups
from torquelens.llm.storage import stored

SHINGLE_CHARS = 12
SIGNATURE = 4
MIN_SIMILARITY = 0.8
PARITY_LONGS = 4
# What a blank line may hold: tab to carriage return, space, next line, and the Unicode space separators.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                0x205F, 0x3000]))


def _shingles(line: Column) -> Column:
    """Hashes of the twelve characters from each word's start on, in lower case, without repeats.

    In a run of more than twelve characters without a blank, such as a URL or a
    Chinese sentence, every twelve characters in a row are a shingle too, so each
    character of a line counts.
    """
    pattern = F.lit(rf"(?s)(?=(\S.{{0,{SHINGLE_CHARS - 1}}}+))(?:\S{{1,{SHINGLE_CHARS}}}+(?:\s++|\z)|\S)")
    return F.array_distinct(F.transform(F.regexp_extract_all(F.lower(line), pattern, F.lit(1)),
                                        lambda shingle: F.xxhash64(shingle)))


def _buckets(signature: Column) -> Column:
    """Bands of a signature: each pair of its values, or all of them if they are fewer than four.

    Sets of fewer than four shingles are 0.8 alike only if they are equal.
    """
    pairs = [F.xxhash64(signature[i], signature[j]) for i in range(SIGNATURE) for j in range(i + 1, SIGNATURE)]
    return F.when(F.size(signature) < SIGNATURE, F.array(F.xxhash64(signature))).otherwise(F.array(*pairs))


def _parity_bits(shingles: Column) -> Column:
    """``PARITY_LONGS`` longs, in which each shingle flips the bit its hash picks."""
    def flipped(i: int) -> Column:
        return F.aggregate(shingles, F.lit(0).cast("long"), lambda bits, x: F.when(
            F.pmod(x, F.lit(PARITY_LONGS)) == i, bits.bitwiseXOR(F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.shiftright(x, 8).bitwiseAND(F.lit(63)).cast("int")))).otherwise(bits))
    return F.array(*(flipped(i) for i in range(PARITY_LONGS)))


def _document_key(doc_id: str, text: str) -> Column:
    """A key of id and text; the id's length goes first, so that no null id can pass for another document."""
    known = F.col(doc_id).cast("string")
    return F.unhex(F.md5(F.concat_ws("\n", F.coalesce(F.length(known), F.lit(-1)).cast("string"), known, F.col(text))))


def remove_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Keep one line of each group of near-identical lines in the whole corpus.

    Two lines are linked if their sets of character shingles have a Jaccard
    similarity of ``min_similarity`` or more; candidates come from MinHash
    signatures (the smallest four shingle hashes, two of which must agree, which
    finds 99% of pairs at 0.8), and groups are the components of the links. The
    line kept is that of the smallest doc_id, then the first in its text.

    Returns the input's columns with the remaining lines in ``text``, and
    n_lines and n_removed. Blank lines, of whatever white space, stay. Null and empty texts are returned
    as they are. Rows with equal id and text are one document: they get equal
    results. Input columns named n_lines or n_removed are replaced.
    """
    # The key is taken before the split, so that a text is hashed once and not for each of its lines.
    keyed = documents.select(F.col(doc_id).alias("doc_id"), _document_key(doc_id, text).alias("doc"), F.col(text).alias("text"))
    lines = (keyed.select("doc_id", "doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .withColumn("line", F.trim("line", F.lit(WHITE_SPACE))).where("line <> ''"))
    item = F.unhex(F.md5("line")).alias("item")
    places = stored(lines.select("doc_id", "doc", "pos", item,
                                 F.slice(F.sort_array(_shingles(F.col("line"))), 1, SIGNATURE).alias("signature")),
                    "lines")
    distinct = places.select("item", "signature").distinct()
    shared = shared_buckets(distinct.select("item", F.explode(F.array_distinct(_buckets(F.col("signature")))).alias("bucket")))
    candidates = shared.select("item").distinct()
    sets = stored(lines.select(item, "line").join(candidates, "item", "left_semi").distinct()
                  .select("item", _shingles(F.col("line")).alias("set")), "line-sets")

    def verify(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("set_a", "set_b"))
        return (pairs.join(sets.withColumnsRenamed({"item": "a", "set": "set_a"}), "a")
                .join(sets.withColumnsRenamed({"item": "b", "set": "set_b"}), "b")
                .where(common >= min_similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))

    outlines = sets.select("item", F.struct(F.size("set").alias("size"), _parity_bits(F.col("set")).alias("bits")).alias("outline"))
    groups = similar_groups(shared, outlines, min_similarity, PARITY_LONGS, verify).withColumnRenamed("node", "item")
    place = F.struct("doc_id", "doc", "pos")
    grouped = places.drop("signature").join(groups, "item", "left").select(
        "doc_id", "doc", "pos", F.coalesce("component", "item").alias("line_group"))
    repeated = (grouped.groupBy("line_group").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("kept"))
                .where("n > 1"))
    removed = (grouped.join(repeated, "line_group").where(~place.eqNullSafe(F.col("kept")))
               .groupBy("doc").agg(F.collect_set("pos").alias("removed")))
    own = F.col("row")[text]
    parts = F.split(own, "\n")
    left = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("removed", i)), "\n")
    hit = F.col("removed").isNotNull()
    new = {text: F.when(hit, left).otherwise(own), "n_lines": F.coalesce(F.size(parts), F.lit(0)),
           "n_removed": F.when(hit, F.size("removed")).otherwise(0)}
    others = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    return (documents.select(F.struct(*documents.columns).alias("row"), _document_key(doc_id, text).alias("doc"))
            .join(removed, "doc", "left")
            .select(*(new.get(c, F.col("row")[c]).alias(c) for c in [*others, "n_lines", "n_removed"])))


def documents_without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Each document with the lines that stay, and how many it had and lost."""
    return remove_repeated_lines(documents.select("doc_id", "text"))
