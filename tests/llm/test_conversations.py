"""Conversation trie and repair against plain versions over small tables."""

import hashlib
import heapq
import random
import re

from torquelens.llm import conversation_repair, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, position string, node_a string"


def in_order(rows):
    """Each conversation's (turn, role, text), in reading order."""
    found = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(t if known else None, r, x) for known, t, r, x in sorted(v)] for c, v in found.items()}


def made_up_turns(rng, conversations=90, length=7):
    """Made-up chats that share openings, with null, empty and repeated values and one long chat."""
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(0, length) if conv else 60):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            if turn == 0 and rng.random() < 0.3:
                role = "system"
            text = rng.choice(["Yes.", "No", "Why?", "ü ü.", "Go!\n"]) if turn else "Hello."
            rows.append((conv * 3, turn if rng.random() > 0.1 else None, role, text, "x", "y"))
    rows += [(3, 2, None, None, "x", "y"), (3, 2, "tool", " \t", "x", "y"), (None, 1, "user", "No owner.", "x", "y")]
    return rows + rng.sample(rows, 12)


def plain_trie(turns, conversations):
    members, ends = {}, {}
    for conv in conversations:
        path = [(r, t) for _, r, t in turns.get(conv, [])]
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(conv)
        ends.setdefault(tuple(path), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        below = [totals(c) for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(x for x, _ in below) or 1, sum(s for _, s in below) + own
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), *totals(node),
             hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, m in members.items()}


def test_trie_matches_a_dictionary_of_prefixes(spark):
    rows = made_up_turns(random.Random(4))
    df = spark.createDataFrame(rows, TURNS)
    known = spark.createDataFrame([(r[0],) for r in rows] + [(9_999,), (-5_000,)], "conv_id long")
    wanted = plain_trie(in_order(rows), sorted({r[0] for r in rows if r[0] is not None} | {9_999, -5_000}))
    for top_nodes in (1, 20, conversation_trie.TOP_NODES):  # few nodes on top, some, or all of them
        got = [tuple(r) for r in conversation_trie.prefix_trie(df, known, top_nodes).collect()]
        assert len(got) == len(wanted) and set(got) == wanted
    assert conversation_trie.prefix_trie(df.where("false"), known.where("false")).collect() == []
    assert len(conversation_trie.prefix_trie(df.where("false"), known).collect()) == 1


def test_queue_spills_and_keeps_order():
    rng = random.Random(2)
    queue, held, got = conversation_trie.SpillingQueue(limit=16), [], []
    for _ in range(3_000):
        if rng.random() < 0.7:
            held.append((rng.randrange(500), rng.random()))
            queue.push(held[-1])
        elif held:
            assert queue.first() == min(held)
            got.append(queue.pop())
            held.remove(got[-1])
    assert queue.runs and [queue.pop() for _ in sorted(held)] == sorted(held) and queue.first() is None


def plain_repair(turns):
    """Shortest path over (turns read, last role) with whole audits: the report of one conversation."""
    faults, seen = [], set()
    for _, role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else
                      "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, due[0], (*lines, f"{due}:")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, lines))
            if faults[i] in (None, "truncated"):
                extra = faults[i] == "truncated"
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, due[0], (*lines, f"{due}:{text}")))
                if role[:1] == due[0] or (role[:1] == "s" and last == ""):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_matches_shortest_paths(spark):
    rows = made_up_turns(random.Random(8), 160)
    reports, repaired = conversation_repair.repair(spark.createDataFrame(rows, TURNS))
    digests = dict(map(tuple, conversation_repair.conversation_digests(repaired).collect()))
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id, empty)) for r in reports.collect()}
    assert got == {c: plain_repair(t) for c, t in in_order(rows).items()}
    for conv, turns in in_order((r.conv_id, r.position, r.role, r.text) for r in repaired.collect()).items():
        assert re.fullmatch("s?(ua)+", "".join(r[0] for _, r, _ in turns)), conv
    reports, repaired = conversation_repair.repair(spark.createDataFrame([], TURNS))
    assert reports.collect() == repaired.collect() == []
