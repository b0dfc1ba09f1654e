"""Ticket jobs against brute-force Python versions of the same rules."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from torquelens.operators.generation import generate
from torquelens.plans import tickets as tk

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def join_tags(s):
    """Three quoted strings as the value of "tags" become one, with commas between them."""
    before, key, after = s.partition('"tags":')
    parts = after.split('"')
    listed = len(parts) > 6 and [p.strip() for p in parts[0:6:2]] == ["", ",", ","]
    if not (key and listed and all(parts[1:6:2])):
        return s
    return f'{before}{key} "{", ".join(parts[1:6:2])}"' + '"'.join(parts[6:])


def repair(c):
    s = c.replace('\\"', '"').replace("\n", "").replace("\r", "")
    i = s.find("{")
    s = s[i:] if i >= 0 else "{" + s.strip() + "}"
    s = join_tags(s)
    j = s.find("}")
    return s[:j + 1] if j >= 0 else s + "}"


def parse(c):
    if c is None:
        return False, {}
    try:
        d = json.loads(repair(c))
    except ValueError:
        return False, {}
    if not isinstance(d, dict) or not all(isinstance(v, str) for v in d.values()):
        return False, {}
    return True, d


def eta_days(eta):
    if eta is None:
        return None
    e = eta.lower()
    if "hour" in e:
        tok = e.split()[0] if e.split() else ""
        if not NUM.match(tok):
            return None
        h = float(tok)
        return "< 1 day" if h / 24 < 1 else f"{int(h / 24 + 0.99)} day"
    if e == "same day":
        return "< 1 day"
    return e.replace("business", "").replace("days", "").replace("day", "").strip() + " days"


def _latest(rows, stages):
    best = {}
    for r in rows:
        if r["stage"] in stages:
            k = (r["support_tick_id"], r["stage"])
            if k not in best or r["generated_at"] > best[k]["generated_at"]:
                best[k] = r
    return best


@pytest.fixture(scope="module")
def completions(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "ticket_completions.parquet"))


def test_completion_extract_matches_python(spark, sf_dir):
    got = {(r.support_tick_id, r.stage): r for r in tk.completion_extract_job(spark, sf_dir).collect()}
    want = _latest(_rows(sf_dir, "ticket_completions"), tk.JSON_STAGES)
    assert set(got) == set(want)
    for k, r in want.items():
        ok, d = parse(r["completion"])
        g = got[k]
        assert (g.parse_ok, g.category, g.tags, g.priority, g.eta) == (
            ok, d.get("Category"), d.get("tags"), d.get("priority"), d.get("ETA")), (k, r)
        assert g.raw == r["completion"]
    assert any(not g.parse_ok for g in got.values()) and any(g.parse_ok for g in got.values())


def test_repair_cases(spark):
    # Made-up completions, one per repair rule.
    cases = ['{\\"Category\\": \\"Billing\\"}', '  Sure! {"Category": "Billing"} More text.',
             '"Category": "Billing"', "{'Category': 'Billing'}", '{"tags": "a", "b", "c"}',
             '{"tags": "a", "b"}', '{"tags": {"primary": "x"}}', '{"priority": "High", "ETA": "ASAP"',
             '{"Category": "x"}\n{"Category": "y"}', "no object at all", '{"priority": 3}', "{}"]
    df = spark.createDataFrame([(c,) for c in cases], "completion string")
    got = [(r.parse_ok, r.category, r.tags, r.priority, r.eta)
           for r in tk.extract_fields(df).collect()]
    for c, g in zip(cases, got):
        ok, d = parse(c)
        assert g == (ok, d.get("Category"), d.get("tags"), d.get("priority"), d.get("ETA")), c


def test_eta_normalize_job(spark, sf_dir):
    got = {r.support_tick_id: (r.eta, r.eta_days) for r in tk.eta_normalize_job(spark, sf_dir).collect()}
    want = _latest(_rows(sf_dir, "ticket_completions"), ("priority",))
    for (tid, _), r in want.items():
        eta = parse(r["completion"])[1].get("ETA")
        assert got[tid] == (eta, eta_days(eta))


def test_reply_and_intake_oracles(spark, sf_dir):
    assert_same_rows(tk.reply_cleanup_job(spark, sf_dir), tk.REPLY_CLEANUP_SQL, sf_dir)
    assert_same_rows(tk.ticket_intake_job(spark, sf_dir), tk.TICKET_INTAKE_SQL, sf_dir)


def test_digest_oracle(spark, sf_dir):
    assert_same_rows(tk.ticket_digest_job(spark, sf_dir), tk.TICKET_DIGEST_SQL, sf_dir)


def test_prompts_keep_text(spark, sf_dir):
    intake = {r.support_tick_id: r for r in tk.ticket_intake_job(spark, sf_dir).collect()}
    prompts = tk.ticket_prompts_job(spark, sf_dir).collect()
    assert len(prompts) == sum(1 for r in intake.values() if not r.is_blank)
    for p in prompts:
        assert p.prompt is not None and intake[p.support_tick_id].text in p.prompt


def test_enriched_table_matches_stages(spark, sf_dir):
    enriched = {r.support_tick_id: r for r in tk.ticket_enriched_table_job(spark, sf_dir).collect()}
    intake = tk.ticket_intake_job(spark, sf_dir)
    assert len(enriched) == intake.count()
    ext = {(r.support_tick_id, r.stage): r for r in tk.completion_extract_job(spark, sf_dir).collect()}
    rep = {r.support_tick_id: r.response for r in tk.reply_cleanup_job(spark, sf_dir).collect()}
    for tid, r in enriched.items():
        c, t, p = (ext.get((tid, s)) for s in tk.JSON_STAGES)
        assert r.category == (c.category if c else None)
        assert r.tags == (t.tags if t else None)
        assert (r.priority, r.eta) == ((p.priority, p.eta) if p else (None, None))
        assert r.eta_days == eta_days(r.eta)
        assert r.response == rep.get(tid)
    dist = tk.ticket_distributions(spark.createDataFrame(list(enriched.values())))
    total = {(r.field, r.value): r.tickets for r in dist.collect()}
    for f in tk.DISTRIBUTION_FIELDS:
        assert sum(v for (ff, _), v in total.items() if ff == f) == sum(
            1 for r in enriched.values() if getattr(r, f) is not None)


def _echo_backend():
    # Made-up stand-in model for the test: a keyword rule, with one failing prompt.
    def model(prompts, **params):
        out = []
        for p in prompts:
            if "FAIL-ME" in p:
                raise RuntimeError("model crashed")
            if p.startswith("Give the priority"):
                out.append('{"priority": "High", "ETA": "2 days"}')
            elif p.startswith("List up to four"):
                out.append('Here: {"tags": "a, b"}')
            elif p.startswith("Classify"):
                out.append('{"Category": "Billing"}')
            else:
                out.append(": Dear customer, thanks.")
        return out
    return model


def test_generate_isolates_failures(spark):
    df = spark.createDataFrame([("a", "hello"), ("b", "FAIL-ME please"), ("c", "bye")],
                               "id string, prompt string")
    rows = {r.id: r for r in generate(df, "prompt", _echo_backend).collect()}
    assert rows["b"].completion is None and "model crashed" in rows["b"].error
    assert rows["a"].error is None and rows["a"].completion


def test_enrich_pipeline_with_stand_in(spark, tiny_dir):
    t = spark.read.parquet(os.path.join(tiny_dir, "tickets.parquet"))
    out = tk.enrich_tickets(t, _echo_backend).collect()
    intake = tk.ticket_intake(t)
    assert len(out) == intake.count()
    blank = {r[0] for r in intake.where("is_blank").select("support_tick_id").collect()}
    assert blank and {r["support_tick_id"] for r in out if r["category"] is None} == blank
    out = [r for r in out if r["support_tick_id"] not in blank]
    assert all(r.category == "Billing" and r.tags == "a, b" and r.eta_days == "2 days"
               and r.response == "Dear customer, thanks." for r in out)


def test_resume_queue_lists_first_unfinished_stage(spark, sf_dir):
    tickets, completions = (spark.read.parquet(os.path.join(sf_dir, f"{n}.parquet")) for n in ("tickets", "ticket_completions"))
    completions = completions.where("not (stage = 'tags' and support_tick_id like '%7')")  # some calls were never made
    queue = {r.support_tick_id: tuple(r)[1:] for r in tk.ticket_resume_queue(tickets, completions).collect()}
    calls = {}
    for r in {tuple(r.items()): r for r in _rows(sf_dir, "ticket_completions")}.values():
        if r["stage"] == "tags" and r["support_tick_id"].endswith("7"):
            continue
        calls.setdefault((r["support_tick_id"], r["stage"]), []).append(r)
    wanted = {}
    for key, text in {(r["support_tick_id"], r["support_ticket_text"]) for r in _rows(sf_dir, "tickets")}:
        for stage in tk.STAGES if (text or "").strip() else ():
            made = sorted(calls.get((key, stage), []), key=lambda r: r["generated_at"])
            last = made[-1] if made else {"completion": None, "error": None}
            if last["completion"] is None or stage != "response" and not parse(last["completion"])[0]:
                reason = "missing" if not made else "failed" if last["completion"] is None else "unparsed"
                wanted[key] = (stage, reason, last["error"], len(made))
                break
    assert queue == wanted and {r for _, r, _, _ in queue.values()} == {"missing", "failed", "unparsed"}


def _flaky_backend():
    """A made-up model that fails for one ticket the first time round, as long as no flag file exists."""
    model = _echo_backend()

    def call(prompts, **params):
        if any("zebra" in p for p in prompts) and not os.path.exists(os.environ["FLAG_FILE"]):
            raise RuntimeError("model crashed")
        with open(os.environ["FLAG_FILE"] + ".calls", "a") as log:
            log.write("call\n" * len(prompts))
        return model(prompts, **params)
    return call


def test_rerun_calls_the_model_only_where_needed(spark, tmp_path):
    flag = str(tmp_path / "flag")
    t = spark.createDataFrame([("a", "printer is broken", None), ("b", "zebra stripes on screen", None), ("c", " ", None)],
                              "support_tick_id string, support_ticket_text string, created_at timestamp")

    def backend():
        os.environ["FLAG_FILE"] = flag
        return _flaky_backend()

    def n_calls():
        return len(open(flag + ".calls").readlines())
    first = {r.support_tick_id: r for r in tk.resume_enrichment(t, str(tmp_path / "calls"), backend).collect()}
    assert first["a"].response and first["b"].category is None and first["c"].category is None and n_calls() == 4
    queue = tk.ticket_resume_queue(t, spark.read.parquet(str(tmp_path / "calls"))).collect()
    assert [(r.support_tick_id, r.next_stage, r.reason, r.calls) for r in queue] == [("b", "category", "failed", 1)]
    open(flag, "w").close()
    again = {r.support_tick_id: r for r in tk.resume_enrichment(t, str(tmp_path / "calls"), backend).collect()}
    assert again["b"].response == first["a"].response and n_calls() == 8  # only the failed ticket's four stages
    assert tk.ticket_resume_queue(t, spark.read.parquet(str(tmp_path / "calls"))).isEmpty()


def test_enriched_table_is_written_with_unparsed_answers(spark, tiny_dir, work_dir):
    t, c = (spark.read.parquet(os.path.join(tiny_dir, f"{n}.parquet")) for n in ("tickets", "ticket_completions"))
    written = tk.write_enriched(t, c, work_dir)
    assert written.count() == tk.ticket_intake(t).count()
    unparsed = spark.read.parquet(f"{work_dir}/unparsed").collect()
    assert unparsed and all(r.stage in tk.JSON_STAGES and not parse(r.raw)[0] for r in unparsed)


def test_model_calls_take_arrow_batches(spark):
    called = generate(spark.createDataFrame([("a",)], "prompt string"), "prompt", lambda: lambda prompts, **_: prompts)
    plan = called._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "MapInPandas" not in plan  # no pandas copy of each batch in every worker
    assert called.first()["error"] is None


def test_model_calls_bound_batches_of_long_prompts_by_bytes(spark):
    df = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("long text "), 5000).alias("prompt"))

    def sizes(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})
    called = generate(df, "prompt", lambda: lambda prompts, **_: ["ok"] * len(prompts))
    got = called.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in got) == 200
    assert max(r["bytes"] for r in got) < 5 << 20  # all prompts together have 10 MB
