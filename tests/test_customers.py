"""Customer reports and the sales cube against DuckDB statements, on given and on odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from torquelens.plans import customers as cu
from torquelens.sources.tables import SCHEMAS, SalesTables

JOBS = [(cu.customer_order_profile_job, cu.CUSTOMER_ORDER_PROFILE_SQL), (cu.customer_retention_job, cu.CUSTOMER_RETENTION_SQL),
        (cu.maker_switching_job, cu.MAKER_SWITCHING_SQL), (cu.sales_cube_job, cu.SALES_CUBE_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_report_matches_its_statement(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.fixture(scope="module")
def few(spark):
    """Made-up orders: two on one day, a correction, an unknown vehicle, and missing prices and feedback."""
    def order(order_id, customer, product, day, price="10.00", feedback="Good", loaded=1):
        return {"order_id": order_id, "customer_id": customer, "product_id": product, "quantity": 2,
                "vehicle_price": price and Decimal(price), "order_date": dt.date(2020, *day), "customer_feedback": feedback,
                "loaded_at": dt.datetime(2021, 1, loaded)}
    orders = [order("b", 1, 1, (1, 5), feedback="Very Bad"), order("a", 1, 2, (1, 5), price=None), order("c", 1, 1, (8, 1), feedback="?"),
              order("d", 1, 99, (8, 2)), order("e", 2, 2, (5, 1), loaded=1), order("e", 2, 1, (5, 3), feedback=None, loaded=2)]

    def table(name, rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    return SalesTables(table("car_orders", orders), table("buyers", [{"customer_id": i, "customer_name": "n"} for i in (1, 2, 3)]),
                       table("vehicles", [{"product_id": 1, "vehicle_maker": "X"}, {"product_id": 2, "vehicle_maker": "Y"}]))


def test_profile_of_few_orders(few):
    got = {r.customer_id: r for r in cu.customer_order_profile(few).collect()}
    assert (got[1].orders, got[1].revenue, got[1].top_maker, got[1].avg_rating) == (4, 60, "X", pytest.approx(3.0))
    assert (got[2].orders, got[2].first_order_date, got[2].avg_rating) == (1, dt.date(2020, 5, 3), None)
    assert tuple(got[3]) == (3, None, 0, 0, None, None, None, None)


def test_switches_of_few_orders(few):
    got = {(r.vehicle_maker, r.next_maker): r for r in cu.maker_switching(few).collect()}
    assert {pair: (r.pairs, r.avg_days, r.avg_rating) for pair, r in got.items()} == \
        {("Y", "X"): (1, 0.0, 4.0), ("X", "X"): (1, 209.0, 1.0)}


def test_retention_of_few_orders(few):
    got = [tuple(r) for r in cu.customer_retention(few.orders).orderBy("cohort", "quarters_since").collect()]
    first, second = dt.date(2020, 1, 1), dt.date(2020, 4, 1)
    assert got == [(first, 0, 1, 1, 100.0, 20, 20), (first, 1, 1, 0, 0.0, 0, 20), (first, 2, 1, 1, 100.0, 40, 60),
                   (second, 0, 1, 1, 100.0, 20, 20), (second, 1, 1, 0, 0.0, 0, 20)]


def test_every_level_of_the_cube_adds_up(spark, sf_dir, few):
    levels = cu.sales_cube_job(spark, sf_dir).groupBy("level").agg(F.sum("orders"), F.sum("revenue")).collect()
    assert len(levels) == 16 and len({tuple(r)[1:] for r in levels}) == 1
    assert cu.sales_cube(SalesTables(few.orders.limit(0), few.buyers, few.vehicles)).isEmpty()


def test_tasks_of_the_cube_grow_with_the_orders(few, monkeypatch):
    monkeypatch.setattr(cu, "CUBE_TASK_ORDERS", 1)
    cube = cu.sales_cube(few)
    assert "REPARTITION_BY_NUM" in cube._jdf.queryExecution().executedPlan().toString()
    got = {r.vehicle_maker: (r.orders, r.revenue, r.customers, r.avg_rating) for r in cube.where("level = 'vehicle_maker'").collect()}
    assert got == {"X": (3, 60, 2, 1.0), "Y": (1, 0, 1, 4.0)}
