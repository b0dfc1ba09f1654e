"""Splits, scaling and encodings against DuckDB statements and plain Python."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from torquelens.operators import features as fx
from torquelens.plans import features as ft
from torquelens.plans import tickets as tk
from torquelens.plans.profiling import SHAPE_FEATURES, SIGNAL_READINGS, shape_impute_rounded_mean
from torquelens.sources.tables import load_table


@pytest.mark.parametrize("job, sql", [
    (ft.shape_train_test_split_job, ft.SHAPE_TRAIN_TEST_SPLIT_SQL),
    (ft.shape_label_encode_job, ft.SHAPE_LABEL_ENCODE_SQL),
    (ft.signal_stratified_split_job, ft.SIGNAL_STRATIFIED_SPLIT_SQL),
    (ft.signal_validation_split_job, ft.SIGNAL_VALIDATION_SPLIT_SQL),
    (ft.digit_split_audit_job, ft.DIGIT_SPLIT_AUDIT_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_job_returns_the_rows_of_its_statement(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


def test_label_codes_follow_byte_order_and_keep_nulls(spark):
    rows = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "c string")
    assert sorted(map(tuple, fx.label_codes(rows, "c", "code").collect()), key=str) == \
        [("B", 0), ("a", 1), ("b", 2), ("b", 2), (None, None)]


def test_stratified_split_rounds_halves_up_in_every_class(spark):
    rows = spark.createDataFrame([(i, i % 3) for i in range(15)] + [(99, 7)], "id long, cls int")
    tests = Counter(r.cls for r in fx.stratified_split(rows, "id", "cls", test=0.3).where("split = 'test'").collect())
    assert tests == {0: 2, 1: 2, 2: 2}          # 0.3 of five rows is 1.5, of one row 0.3


def test_shapes_are_scaled_with_the_training_rows_alone(spark, sf_dir):
    shapes = load_table(spark, sf_dir, "vehicle_shapes")
    filled = {r.row_id: [float(r[c]) for c in SHAPE_FEATURES] for r in shape_impute_rounded_mean(shapes).collect()}
    got = ft.shape_standardize_job(spark, sf_dir).collect()
    assert sorted(r.row_id for r in got) == sorted(filled)
    x = np.array([filled[r.row_id] for r in got])
    train = x[[r.split == "train" for r in got]]
    assert np.allclose([r.features for r in got], (x - train.mean(axis=0)) / train.std(axis=0))


def test_signals_are_scaled_to_the_range_of_the_training_rows(spark, sf_dir):
    readings = {r["row_id"]: [r[c] for c in SIGNAL_READINGS]
                for r in pq.read_table(os.path.join(sf_dir, "signals.parquet")).to_pylist()}
    got = ft.signal_minmax_scale_job(spark, sf_dir).collect()
    x = np.array([readings[r.row_id] for r in got], dtype=float)
    train = x[[r.split == "train" for r in got]]
    low, high = train.min(axis=0), train.max(axis=0)
    assert np.allclose([r.features for r in got], (x - low) / (high - low))


def test_constant_columns_scale_to_zero_or_to_their_distance(spark):
    fit = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    new = spark.createDataFrame([(5.0,), (8.0,)], "v double")
    assert [r.features for r in fx.standardize(fit, new, ["v"]).collect()] == [[0.0], [0.0]]
    assert [r.features for r in fx.minmax_scale(fit, new, ["v"]).collect()] == [[0.0], [3.0]]


def test_one_hot_is_as_wide_as_the_largest_label(spark, sf_dir):
    rows = ft.signal_one_hot_job(spark, sf_dir).collect()
    width = max(r.signal_strength for r in rows) + 1
    assert len(rows) == pq.read_metadata(os.path.join(sf_dir, "signals.parquet")).num_rows
    assert all(r.one_hot == [float(i == r.signal_strength) for i in range(width)] for r in rows)


def test_digit_images_are_flattened_row_by_row(spark, tiny_dir):
    images = {r["image_id"]: r for r in pq.read_table(os.path.join(tiny_dir, "digit_images.parquet")).to_pylist()}
    prepared = ft.digit_images_prepare_job(spark, tiny_dir).collect()
    brightest = {r.image_id: r for r in ft.digit_argmax_job(spark, tiny_dir).collect()}
    assert len(prepared) == len(brightest) == len(images)
    for r in prepared:
        image = images[r.image_id]
        flat = [value / 255.0 for line in image["pixels"] for value in line]
        assert (r.split, r.label) == (image["split"], image["label"]) and np.allclose(r.features, flat)
        assert brightest[r.image_id].argmax == flat.index(max(flat))
        assert brightest[r.image_id].max_value == pytest.approx(max(flat))


def test_images_of_another_shape_are_counted(spark, work_dir):
    def image(rows, columns):
        return [[0.0] * columns for _ in range(rows)]
    path = os.path.join(work_dir, "digit_images.parquet")
    spark.createDataFrame([(1, "train", image(32, 32), 3), (2, "train", image(31, 32), 3), (3, "val", image(32, 30), 3)],
                          "image_id long, split string, pixels array<array<float>>, label int").write.parquet(path)
    got = {r.split: r for r in ft.digit_split_audit_job(spark, work_dir).collect()}
    assert (got["train"].images, got["train"].bad_shape, got["val"].bad_shape) == (2, 1, 1)
    assert got["train"].split_share == pytest.approx(2 / 3)


def test_eta_by_category_counts_tickets_with_both(spark, sf_dir):
    enriched = tk.ticket_enriched_table_job(spark, sf_dir).select("category", "eta_days").collect()
    want = Counter((r.category, r.eta_days) for r in enriched if r.category is not None and r.eta_days is not None)
    got = tk.eta_by_category_job(spark, sf_dir)
    assert {(r.category, r.eta_days): r.tickets for r in got.collect()} == want and want
    assert got.where(F.col("tickets") < 1).isEmpty()
