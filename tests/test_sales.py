"""Sales reports agree with independent DuckDB statements over the raw tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from torquelens.plans import sales
from torquelens.sources.tables import SalesTables

ORACLE_REPORTS = [
    "customers_by_state", "top_state_customer_share", "rating_by_quarter", "feedback_mix",
    "feedback_mix_cumulative", "top_makers_by_orders", "top_makers_by_customers",
    "preferred_maker_by_state", "preferred_maker_rows", "orders_by_quarter", "revenue_qoq",
    "revenue_order_trend", "discount_by_card_type", "ship_time_by_quarter", "revenue_by_state",
    "top_state_revenue_share", "order_features_fixed", "quarterly_overview",
    "quarterly_overview_fixed", "business_totals", "business_totals_fixed", "maker_consistency",
    "maker_consistency_fixed", "order_feature_correlation_fixed",
]


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return SalesTables.load(spark, sf_dir)


@pytest.mark.parametrize("name", ORACLE_REPORTS)
def test_report_matches_oracle(tables, sf_dir, name):
    sql = getattr(sales, name.upper() + "_SQL")
    assert_same_rows(getattr(sales, name)(tables), sql, sf_dir)


def test_replicated_correlation_matches_expanded_extract(spark, tiny_dir):
    t = SalesTables.load(spark, tiny_dir)
    assert_same_rows(sales.order_feature_correlation(t), sales.ORDER_FEATURE_CORRELATION_SQL,
                     tiny_dir, rel=1e-7, abs_tol=1e-7)


def test_product_rating_extract_matches_oracle(spark, tables, sf_dir, work_dir):
    out = os.path.join(work_dir, "features.parquet")
    sales.order_features(tables).write.parquet(out)
    con = duck(sf_dir)
    diff = con.sql(f"""
        SELECT count(*) FROM ((SELECT * FROM read_parquet('{out}/*.parquet')
                               EXCEPT ALL ({sales.ORDER_FEATURES_SQL}))
                              UNION ALL (({sales.ORDER_FEATURES_SQL})
                               EXCEPT ALL SELECT * FROM read_parquet('{out}/*.parquet')))
    """).fetchall()[0][0]
    assert diff == 0


def test_reports_sorted(tables):
    rows = sales.customers_by_state(tables).collect()
    counts = [r.customer_count for r in rows]
    assert counts == sorted(counts, reverse=True)
    mc = [r.total_revenue for r in sales.maker_consistency(tables).collect()
          if r.total_revenue is not None]
    assert mc == sorted(mc, reverse=True)


def test_approx_customers_within_error(tables, sf_dir):
    got = {r.vehicle_maker: r.approx_customers
           for r in sales.approx_customers_by_maker(tables).collect()}
    exact = dict(duck(sf_dir).sql(sales.APPROX_CUSTOMERS_BY_MAKER_SQL).fetchall())
    assert got.keys() == exact.keys()
    for maker, n in exact.items():
        assert abs(got[maker] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(tables, sf_dir):
    res = sales.approx_order_price_quantiles(tables).collect()
    con = duck(sf_dir)
    prices = con.sql(f"""WITH {sales._CUR} SELECT quarter_number, list(vehicle_price ORDER BY vehicle_price)
        FROM cur WHERE quarter_number IS NOT NULL AND vehicle_price IS NOT NULL GROUP BY 1""").fetchall()
    by_q = {q: [float(v) for v in vals] for q, vals in prices}
    assert len(res) == 5 * len(by_q)
    for r in res:
        vals = by_q[r.quarter_number]
        n = len(vals)
        ranks = [i for i, v in enumerate(vals) if v == float(r.price_q)]
        assert ranks, r
        assert min(abs(i - r.p * n) for i in ranks) <= 0.01 * n + 1


def test_partition_independence(spark, sf_dir):
    t = SalesTables.load(spark, sf_dir)
    shuffled = SalesTables(t.orders.repartition(13, F.rand(7)), t.buyers.repartition(3),
                           t.vehicles)
    a = sorted(map(tuple, sales.preferred_maker_by_state(t).collect()))
    b = sorted(map(tuple, sales.preferred_maker_by_state(shuffled).collect()))
    assert a == b


def test_matrix_is_zero_filled(tables):
    m = sales.preferred_maker_matrix(tables)
    rows = m.collect()
    assert rows and all(v is not None for r in rows for v in r)


def test_report_run_writes_every_report(spark, tiny_dir, work_dir):
    t = SalesTables.load(spark, tiny_dir)
    out = {r["report"]: r for r in sales.write_reports(t, work_dir).collect()}
    assert set(out) == set(sales.REPORTS)
    for name in ("customers_by_state", "revenue_qoq", "business_totals"):
        written = spark.read.parquet(out[name]["path"])
        direct = sales.REPORTS[name](t)
        assert written.count() == out[name]["rows"] == direct.count()
        assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
