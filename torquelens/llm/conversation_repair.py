"""Cheapest repair of damaged conversations.

A conversation has to read: perhaps a system turn, then user and assistant in
alternation. Its turns reduce to a signature, one letter for each turn's role
and fault. Signatures that end alike share all that follows, so they form an
automaton that is built from the end: each suffix is one node, which knows for
every state of the grammar the least cost to go and the edit that leads there.
Nodes are worked out once for all conversations, however many share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquelens.llm.storage import stored

SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)  # the turn that may follow each state, but for system at the start
ENDS = (START, ASSISTANT)
ROLE_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
MUST_GO = "d"  # a signature's letter for turns to delete; others are s, u, a or x, as a capital if truncated
BLOCK = 4_096


def _after(state: int, letter: str) -> int | None:
    """The state after keeping a turn, or None where it may not stand."""
    role = ROLE_STATES.get(letter.lower())
    return role if role == DUE[state] or (state, role) == (START, SYSTEM) else None


def _settled(options: list[dict[str, float]]) -> tuple[tuple[float, ...], tuple[str, ...]]:
    """Add insertions to each state's options; give the least costs and, of equal ones, the first edit by letter."""
    costs = [min(o.values(), default=float("inf")) for o in options]
    for _ in costs:
        costs = [min(c, COST[INSERT] + costs[DUE[q]]) for q, c in enumerate(costs)]
    for q, o in enumerate(options):
        o[INSERT] = COST[INSERT] + costs[DUE[q]]
    return tuple(costs), tuple(min(o, key=lambda e: (o[e], e)) for o in options)


END = _settled([{"": 0} if q in ENDS else {} for q in range(4)])


def node_before(letter: str, follows: tuple) -> tuple:
    """The node of a suffix that starts with ``letter`` and goes on as ``follows``."""
    costs, options = follows[0], []
    extra = TRUNCATED_COST if letter.isupper() else 0
    for q in range(4):
        option = {DELETE: COST[DELETE] + costs[q]}
        if letter != MUST_GO:
            option[REROLE] = COST[REROLE] + extra + costs[DUE[q]]
            if (kept := _after(q, letter)) is not None:
                option[KEEP] = extra + costs[kept]
        options.append(option)
    return _settled(options)


def _audit(signature: str, nodes: list[tuple]) -> str:
    """Follow the best edits from the start; ``nodes[n]`` belongs to the suffix of n letters."""
    state, left, edits = START, len(signature), []
    while edit := nodes[left][1][state]:
        edits.append(edit)
        if edit == KEEP:
            state = _after(state, signature[len(signature) - left])
        elif edit != DELETE:
            state = DUE[state]
        left -= edit != INSERT
    return "".join(edits)


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """Solve distinct signatures: (signature, cost, audit).

    Signatures are sorted by their letters from the last to the first, so those
    that share an ending follow each other, and only the nodes in which one
    differs from the signature before are new.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, nodes = "", [END]
        for batch in batches:
            found = []
            for signature, ending in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shared = 0
                while shared < min(len(before), len(ending)) and before[shared] == ending[shared]:
                    shared += 1
                del nodes[shared + 1:]
                for letter in ending[shared:]:
                    nodes.append(node_before(letter, nodes[-1]))
                before = ending
                found.append((signature, nodes[-1][0][START], _audit(signature, nodes)))
            names = ["signature", "cost", "audit"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in found],
                                             pa.schema(zip(names, (pa.string(), pa.int64(), pa.string()), strict=True)))
    endings = signatures.select("signature", F.reverse("signature").alias("ending"))
    return (endings.repartitionByRange("ending").sortWithinPartitions("ending")
            .mapInArrow(solve, "signature string, cost long, audit string"))


def _faults(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and find every turn's first fault."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
            .withColumns({"position": F.row_number().over(order), "initial": F.left("role", F.lit(1)),
                          "first_of_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
            .withColumn("initials", F.concat(F.lag("initial").over(order), F.col("initial"))))
    words = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(words == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))
    known = F.when(F.col("initial").isin(*ROLE_STATES), F.col("initial")).otherwise("x")
    return rows.withColumn("fault", fault).withColumn(
        "letter", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def _reports(rows: DataFrame) -> DataFrame:
    """Faults and signature of each conversation; letters are joined in blocks, so a long one needs a byte a turn."""
    def count(condition) -> F.Column:
        return F.count_if(condition)
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "letter"))), lambda x: x["letter"]), "")
    sums = ["turns", "blank", "duplicate", "truncated", "illegal"]
    blocks = rows.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        letters.alias("letters"), F.min("turn").alias("low"), F.max("turn").alias("high"), count("first_of_turn").alias("turns"),
        *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(~F.col("initials").isin("su", "ua", "au")).alias("illegal"))
    signature = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "letters"))), lambda x: x["letters"]), "")
    return (blocks.groupBy("conv_id").agg(signature.alias("signature"), F.min("low").alias("low"), F.max("high").alias("high"),
                                          *(F.sum(c).alias(c) for c in sums))
            .withColumn("gaps", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0))))


def _edited(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply each conversation's edits to its turns, in order: (conv_id, position, role, text)."""
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, position, out = None, "", 0, START, 0, []

        def add(role: str, text: str) -> None:
            nonlocal position
            position += 1
            out.append({"conv_id": conv, "position": position, "role": role, "text": text})

        def insert() -> None:
            nonlocal at, state
            while audit[at:at + 1] == INSERT:
                at, state = at + 1, DUE[state]
                add(ROLE_NAMES[state], "")
        for batch in batches:
            for c, place, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "position", "role", "text")), strict=True):
                if place == 0:  # the edits come ahead of the turns
                    insert()
                    conv, audit, at, state, position = c, text, 0, START, 0
                    continue
                insert()
                if audit[at] == REROLE:
                    state = DUE[state]
                    add(ROLE_NAMES[state], text)
                elif audit[at] == KEEP:
                    state = ROLE_STATES[role[0]]
                    add(role, text)
                at += 1
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
        insert()
        yield pa.RecordBatch.from_pylist(out, schema)
    heads = audits.select("conv_id", F.lit(0).alias("position"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return (heads.union(rows.select("conv_id", "position", "role", "text")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "position")
            .mapInArrow(edit, "conv_id long, position long, role string, text string"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations at the least cost: their reports and their repaired turns.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    null first, and where that repeats by role and text; null roles and texts
    count as empty. Rows without a conv_id are left out, extra columns ignored;
    an empty table gives two empty ones. A conversation is one sequence, so one
    task reads it in order, as a stream.

    A turn's fault is the first that applies: blank, duplicate (role and text
    stood earlier) or truncated (no closing mark). Keeping a turn is free; a
    truncated one costs 1 unless deleted. Giving it the role user or assistant
    costs 2, inserting an empty turn 2, deleting one 3. Blank and duplicate
    turns must go. ``audit`` lists the cheapest edits by their initials, the
    first by letter where costs are equal.

    The reports hold conv_id, gaps (missing turn numbers), the number of
    blank, duplicate and truncated turns and of illegal role changes, cost and
    audit. Repaired turns are (conv_id, position, role, text); those of one
    conversation come from one task, in order.
    """
    rows = stored(_faults(turns), "turn-faults")
    reports = stored(_reports(rows), "conversation-faults")
    solved = stored(cheapest_edits(reports.select("signature").distinct()), "solved-signatures")
    reports = stored(reports.join(solved, "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), "repair-reports")
    return reports, _edited(rows, reports)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines of ``role:text``: (conv_id, repaired_sha256).

    Reads the turns as ``repair`` returns them, each conversation in one piece.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, out = None, None, []
        for batch in batches:
            for c, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "role", "text")), strict=True):
                if state is not None and c == conv:
                    state.update(b"\n")
                else:
                    if state is not None:
                        out.append({"conv_id": conv, "repaired_sha256": state.hexdigest()})
                    conv, state = c, hashlib.sha256()
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "repaired_sha256": state.hexdigest()}], schema)
    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")
