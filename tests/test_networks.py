"""Dense networks, early stopping and SMOTE on the signal and digit tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from torquelens.plans.features import signal_scaled
from torquelens.sources.tables import load_table
from torquelens.streaming import signals as streaming


@pytest.fixture(scope="module")
def scaled(spark, tiny_dir):
    return signal_scaled(load_table(spark, tiny_dir, "signals")).cache()


def test_class_rank_is_a_permutation_per_class(spark):
    from torquelens.operators.features import class_rank
    df = spark.createDataFrame([(i, i % 4) for i in range(400)], "id long, c int")
    rows = class_rank(df, "id", "c", 1, "r").collect()
    for c in range(4):
        assert sorted(r["r"] for r in rows if r["c"] == c) == list(range(100))


def test_saved_network_scores_a_stream_across_restarts(spark, tiny_dir, work_dir):
    signals = load_table(spark, tiny_dir, "signals")
    streaming.fit_signal_scorer(signals, f"{work_dir}/model", max_iter=30)
    parts = [signals.where(F.col("row_id") % 3 == i).coalesce(1) for i in range(3)]
    for i, part in enumerate(parts):  # a run after each arrival goes on where the last one ended
        part.write.mode("append").parquet(f"{work_dir}/source")
        scores = streaming.stream_signal_scores(spark, f"{work_dir}/source", f"{work_dir}/model", f"{work_dir}/out", 1)
        assert scores.count() == sum(p.count() for p in parts[:i + 1])
    found = {r.row_id: r for r in scores.collect()}
    rows = signals.collect()
    assert len(found) == len(rows) == scores.count()
    wanted = {r.row_id: r for r in streaming.score_signals(signals, f"{work_dir}/model").collect()}
    equal = {}
    for r in rows:
        assert found[r.row_id].probabilities == pytest.approx(wanted[r.row_id].probabilities)
        assert equal.setdefault(r[1:12], found[r.row_id].prediction) == found[r.row_id].prediction
        assert abs(sum(found[r.row_id].probabilities) - 1) < 1e-6
    most = max(np.bincount([r.signal_strength for r in rows]))
    assert sum(found[r.row_id].prediction == r.signal_strength for r in rows) >= most - 0.05 * len(rows)
