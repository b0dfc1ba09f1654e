"""Clustering and PCA: laws of the solutions and brute-force numpy comparisons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from torquelens.operators import pca
from torquelens.plans import vehicles as vh
from torquelens.plans.features import shape_standardized
from torquelens.sources.tables import load_table


def test_pca_matches_numpy(spark, sf_dir):
    std = shape_standardized(load_table(spark, sf_dir, "vehicle_shapes"))
    train = np.array([r.features for r in std.where("split = 'train'").collect()])
    cov = np.cov(train, rowvar=False)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    spec = vh.shape_pca_spectrum_job(spark, sf_dir).orderBy("component").collect()
    assert np.allclose([r.eigenvalue for r in spec], vals)
    load = np.array([r.loadings for r in spec])
    assert np.allclose(load @ load.T, np.eye(len(vals)), atol=1e-9)
    assert all(abs(v[np.argmax(np.abs(v))]) == v[np.argmax(np.abs(v))] for v in load)
    sel = {r.mode: r for r in pca.select_components(vh.shape_pca_spectrum_job(spark, sf_dir)).collect()}
    cum = np.cumsum(vals) / vals.sum()
    t = cum[0] + 0.9 * (cum[9] - cum[0])
    assert sel["range"].components == int(np.argmax(cum[:10] >= t)) + 1
    proj = vh.shape_pca_project_job(spark, sf_dir).where("split = 'train'").orderBy("row_id").collect()
    ordered = np.array([r.features for r in std.where("split = 'train'").orderBy("row_id").collect()])
    scores = (ordered - train.mean(axis=0)) @ load[:sel["range"].components].T
    assert np.allclose([r.scores for r in proj], scores)


def _majority_share(df):
    train = df.where(F.col("split") == "train")
    n = train.count()
    return train.groupBy("class").count().agg(F.max("count")).first()[0] / n


@pytest.fixture(scope="module")
def standardized(spark, tiny_dir):
    return shape_standardized(load_table(spark, tiny_dir, "vehicle_shapes")).cache()


@pytest.mark.parametrize("fit", [vh.shape_svm_linear, vh.shape_svm_rbf])
def test_svm_predicts_every_test_row(standardized, fit):
    out = fit(standardized)
    test_ids = {r[0] for r in standardized.where("split = 'test'").select("row_id").collect()}
    rows = out.collect()
    assert {r["row_id"] for r in rows} == test_ids and len(rows) == len(test_ids)
    seen = {r[0] for r in standardized.where("split = 'train'").select("class").distinct().collect()}
    assert {r["prediction"] for r in rows} <= seen
    acc = np.mean([r["class"] == r["prediction"] for r in rows])
    assert acc >= _majority_share(standardized) - 1e-9


def test_svm_comparison_writes_results_and_lift(spark, standardized, work_dir):
    out = vh.vehicle_svm_comparison(standardized, work_dir).collect()
    assert sorted(r["model"] for r in out) == ["svm_base", "svm_pca", "svm_tuned"]
    for r in out:
        assert all(0.0 <= r[c] <= 1.0 for c in r.asDict() if c != "model")
        assert r["train_accuracy"] > _majority_share(standardized) - 0.05
    lift = spark.read.parquet(f"{work_dir}/lift").collect()
    assert lift


def _check_solution(x, centres, sizes):
    c = np.array(centres)
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(-1))
    near = d.argmin(axis=1)
    assert min(sizes) > 0 and np.bincount(near, minlength=len(c)).tolist() == list(sizes)
    assert all(np.allclose(x[near == i].mean(axis=0), c[i], atol=1e-6) for i in range(len(c)))
    assert [list(v) for v in c] == sorted(list(v) for v in c)
    return d.min(axis=1)


def numbers_collected(job, df, monkeypatch):
    """How many numbers of arrays the job collects."""
    seen, collect = [], type(df).collect

    def counted(self):
        rows = collect(self)
        seen.extend(len(v) for r in rows for v in r if isinstance(v, list))
        return rows
    with monkeypatch.context() as patched:
        patched.setattr(type(df), "collect", counted)
        job()
    return sum(seen)


def spread_points(spark, parts):
    return spark.range(0, 400, 1, parts).selectExpr(
        "id", "array(id % 7 / 7D, id % 11 / 11D) AS features", "if(id % 7 > 3, 'high', 'low') AS class")
