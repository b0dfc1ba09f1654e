"""Order feed jobs: ingest, keyed upserts with restart, reference checks and audits."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from oracle import assert_same_rows
from torquelens.plans import ingest
from torquelens.sources.keyed_table import KeyedTable
from torquelens.sources.tables import SCHEMAS, load_table, table_path

CURRENT_SQL = """SELECT * FROM car_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1"""


def test_ingest_keeps_latest_and_quarantines(spark, sf_dir, work_dir):
    res = ingest.ingest_orders(spark, table_path(sf_dir, "car_orders"),
                               load_table(spark, sf_dir, "buyers"),
                               load_table(spark, sf_dir, "vehicles"), work_dir)
    assert_same_rows(res.current, CURRENT_SQL, sf_dir)
    assert res.counts["kept"] == res.current.count()
    assert res.counts["read"] == load_table(spark, sf_dir, "car_orders").count()
    assert res.counts["repeated"] > 0
    q = res.quarantine
    assert q.count() == res.counts["quarantined"] > 0
    assert q.where("reason = ''").count() == 0
    assert os.path.isdir(os.path.join(work_dir, "counts"))


def test_load_days_restart_gives_same_table(spark, sf_dir, work_dir):
    orders = load_table(spark, sf_dir, "car_orders")
    partial = ingest.apply_load_days(orders, work_dir, days_per_commit=200, stop_after=3)
    assert partial.count() < orders.select("order_id").distinct().count()
    assert_same_rows(ingest.apply_load_days(orders, work_dir, days_per_commit=200), CURRENT_SQL, sf_dir)
    entries = len(os.listdir(f"{work_dir}/log"))
    assert_same_rows(ingest.apply_load_days(orders, work_dir, days_per_commit=200), CURRENT_SQL, sf_dir)
    assert len(os.listdir(f"{work_dir}/log")) == entries  # nothing was applied again


def test_late_rows_of_an_applied_day_arrive(spark, tiny_dir, work_dir):
    orders = load_table(spark, tiny_dir, "car_orders").where("loaded_at < '2018-05-01'").cache()
    early = orders.where("hour(loaded_at) < 15")  # the feed as it was when the first run started
    assert ingest.apply_load_days(early, work_dir).count() == early.select("order_id").distinct().count()
    final = ingest.apply_load_days(orders, work_dir)
    assert sorted(final.collect()) == sorted(ingest.merge_latest(orders.limit(0), orders).collect())


def made_up_orders(spark, ids, day):
    row = {f.name: None for f in SCHEMAS["car_orders"]}
    rows = [tuple({**row, "order_id": str(i), "quantity": day, "loaded_at": dt.datetime(2020, 1, day)}.values()) for i in ids]
    return spark.createDataFrame(rows, SCHEMAS["car_orders"])


def test_merge_rewrites_only_touched_parts(spark, work_dir):
    table = KeyedTable(spark, work_dir, SCHEMAS["car_orders"], "order_id", "loaded_at", parts=8)
    assert table.merge(made_up_orders(spark, range(200), 1), {"a": 200}) == list(range(8))
    files = {p: set(os.listdir(f"{work_dir}/rows/{p}")) for p in os.listdir(f"{work_dir}/rows") if p.startswith("part=")}
    touched = table.merge(made_up_orders(spark, [7, 1_000], 2), {"b": 2})
    assert 0 < len(touched) <= 2
    for p, before in files.items():
        assert (set(os.listdir(f"{work_dir}/rows/{p}")) == before) == (int(p[5:]) not in touched)
    rows = {r.order_id: r.quantity for r in table.read().collect()}
    assert len(rows) == 201 and rows["7"] == rows["1000"] == 2 and rows["8"] == 1


def test_stopped_merge_is_completed(spark, work_dir, monkeypatch):
    table = KeyedTable(spark, work_dir, SCHEMAS["car_orders"], "order_id", "loaded_at")
    table.merge(made_up_orders(spark, range(50), 1), {"a": 50})

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(made_up_orders(spark, range(40, 60), 2), {"b": 20})
    opened = KeyedTable(spark, work_dir, SCHEMAS["car_orders"], "order_id", "loaded_at")
    assert opened.applied == {"a": 50, "b": 20}
    assert sorted(r.quantity for r in opened.read().collect()) == [1] * 40 + [2] * 20


def test_merge_is_idempotent(spark, sf_dir):
    orders = load_table(spark, sf_dir, "car_orders")
    once = ingest.merge_latest(orders.limit(0), orders)
    twice = ingest.merge_latest(once, orders)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_reference_check(spark, sf_dir):
    assert_same_rows(ingest.order_reference_check_job(spark, sf_dir),
                     ingest.ORDER_REFERENCE_CHECK_SQL, sf_dir)


def test_load_audit(spark, sf_dir):
    assert_same_rows(ingest.order_load_audit_job(spark, sf_dir), ingest.ORDER_LOAD_AUDIT_SQL,
                     sf_dir)


def test_table_shapes(spark, sf_dir):
    assert_same_rows(ingest.table_shapes(spark, sf_dir), ingest.TABLE_SHAPES_SQL, sf_dir)


def test_merges_write_no_more_than_a_few_times_their_rows(spark, work_dir, monkeypatch):
    table = KeyedTable(spark, work_dir, SCHEMAS["car_orders"], "order_id", "loaded_at", parts=1)
    written, place = [], KeyedTable._put_in_place

    def counted(self, staged, *how):
        written.append(self._stored(staged).count())
        place(self, staged, *how)
    monkeypatch.setattr(KeyedTable, "_put_in_place", counted)
    for day in range(1, 17):
        table.merge(made_up_orders(spark, [*range(10 * day, 10 * day + 10), 5], day), {str(day): 11})
    assert sum(written) < 4 * 16 * 11
    rows = {r.order_id: r.quantity for r in table.read().collect()}
    assert len(rows) == 161 and rows["5"] == 16 and rows["10"] == 1
