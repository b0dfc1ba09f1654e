"""Feature tables for the three learning tasks: vehicle classes, signal strength, digits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.operators import features as fx
from torquelens.plans.profiling import (SHAPE_FEATURES, SIGNAL_READINGS, shape_impute_rounded_mean,
                                        signal_drop_duplicates)
from torquelens.session import scratch_path
from torquelens.sources.tables import load_table

SEED = 42


# --------------------------------------------------------------------------- vehicle shapes


def shape_split(shapes: DataFrame) -> DataFrame:
    """Seeded 80/20 train/test label per silhouette row."""
    return fx.train_test_split(shapes, "row_id", test=0.2, seed=SEED)


def shape_train_test_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shape_split(load_table(spark, base_dir, "vehicle_shapes")).select("row_id", "split")


SHAPE_TRAIN_TEST_SPLIT_SQL = """
SELECT row_id, CASE WHEN ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.2
  THEN 'test' ELSE 'train' END AS split FROM vehicle_shapes
"""


def shape_label_encode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shapes = load_table(spark, base_dir, "vehicle_shapes").select("row_id", "class")
    return fx.label_codes(shapes, "class", "class_code").select("row_id", "class", "class_code")


SHAPE_LABEL_ENCODE_SQL = """
SELECT row_id, class, (dense_rank() OVER (ORDER BY class) - 1)::INTEGER AS class_code FROM vehicle_shapes
"""


def shape_standardized(shapes: DataFrame) -> DataFrame:
    """Imputed silhouettes z-scored with the training rows' means and population deviations."""
    rows = shape_split(shape_impute_rounded_mean(shapes))
    train = rows.where(F.col("split") == "train")
    return fx.standardize(train, rows, SHAPE_FEATURES).select("row_id", "split", "class", "features")


def shape_standardize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shape_standardized(load_table(spark, base_dir, "vehicle_shapes"))


# --------------------------------------------------------------------------- signals

_SIGNAL_COLS = SIGNAL_READINGS + ("signal_strength",)


def signal_splits(signals: DataFrame) -> DataFrame:
    """Deduplicated signal rows with a class-stratified 70/30 train/test split."""
    return fx.stratified_split(signal_drop_duplicates(signals), "row_id", "signal_strength",
                               test=0.3, seed=SEED)


def signal_stratified_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return signal_splits(load_table(spark, base_dir, "signals")).select(
        "row_id", "signal_strength", "split")


SIGNAL_STRATIFIED_SPLIT_SQL = """
WITH d AS (SELECT min(row_id) AS row_id, signal_strength FROM signals
           GROUP BY s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, signal_strength),
h AS (SELECT *, ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 8))::BIGINT AS h FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY signal_strength ORDER BY h, row_id) AS rn,
        count(*) OVER (PARTITION BY signal_strength) AS n FROM h)
SELECT row_id, signal_strength, CASE WHEN rn <= floor(0.3 * n + 0.5) THEN 'test' ELSE 'train' END AS split
FROM r
"""


def signal_validation(signals: DataFrame) -> DataFrame:
    """Stratified splits with the last quarter of training rows (by row_id) as validation."""
    return fx.validation_split(signal_splits(signals), "row_id", fraction=0.25)


def signal_validation_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return signal_validation(load_table(spark, base_dir, "signals")).select("row_id", "split")


SIGNAL_VALIDATION_SPLIT_SQL = f"""
WITH s AS ({SIGNAL_STRATIFIED_SPLIT_SQL}),
t AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n
      FROM s WHERE split = 'train')
SELECT row_id, CASE WHEN pos < floor(0.75 * n) THEN 'train' ELSE 'val' END AS split FROM t
UNION ALL SELECT row_id, split FROM s WHERE split <> 'train'
"""


def signal_scaled(signals: DataFrame) -> DataFrame:
    """Deduplicated signal rows min-max scaled to the training rows' range."""
    rows = signal_validation(signals)
    train = rows.where(F.col("split") == "train")
    return fx.minmax_scale(train, rows, SIGNAL_READINGS).select(
        "row_id", "split", "signal_strength", "features")


def signal_minmax_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return signal_scaled(load_table(spark, base_dir, "signals"))


def signal_one_hot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    signals = load_table(spark, base_dir, "signals").select("row_id", "signal_strength")
    return fx.one_hot(signals, "signal_strength")


# --------------------------------------------------------------------------- digits


def digit_features(images: DataFrame) -> DataFrame:
    """Images flattened row by row into 1,024 values scaled to 0..1, with split and label."""
    return images.select("image_id", "split", "label",
                         fx.flatten_image(F.col("pixels")).alias("features"))


def write_digit_features(images: DataFrame, out_dir: str) -> DataFrame:
    """Write the flat features partitioned by split (so a split reads alone); read them back."""
    digit_features(images).write.mode("overwrite").partitionBy("split").parquet(out_dir)
    return (images.sparkSession.read.parquet(out_dir)
            .select("image_id", "split", "label", "features"))


def digit_images_prepare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_digit_features(load_table(spark, base_dir, "digit_images"),
                                scratch_path(spark, "digit_features"))


def digit_argmax_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = digit_features(load_table(spark, base_dir, "digit_images"))
    return feats.select("image_id", fx.argmax(F.col("features")).alias("argmax"),
                        F.array_max("features").alias("max_value"))


def digit_split_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images per split and label, split sizes and shares, and badly shaped images."""
    images = load_table(spark, base_dir, "digit_images")
    bad = (F.col("pixels").isNull() | (F.size("pixels") != 32)
           | F.exists("pixels", lambda r: r.isNull() | (F.size(r) != 32)))
    per = images.groupBy("split", "label").agg(F.count(F.lit(1)).alias("images"),
                                               F.count_if(bad).alias("bad_shape"))
    split_n = images.groupBy("split").agg(F.count(F.lit(1)).alias("split_images"))
    total = images.agg(F.count(F.lit(1)).alias("__all"))
    return (per.join(split_n, "split").crossJoin(F.broadcast(total))
               .select("split", "label", "images", "split_images",
                       (F.col("split_images") / F.col("__all")).alias("split_share"), "bad_shape"))


DIGIT_SPLIT_AUDIT_SQL = """
WITH t AS (SELECT split, label, count(*)::BIGINT AS images,
    count_if(len(pixels) <> 32 OR list_bool_or([len(r) <> 32 for r in pixels]))::BIGINT AS bad_shape
  FROM digit_images GROUP BY ALL),
s AS (SELECT split, count(*)::BIGINT AS split_images FROM digit_images GROUP BY split)
SELECT split, label, images, split_images,
  split_images / (SELECT count(*) FROM digit_images)::DOUBLE AS split_share, bad_shape
FROM t JOIN s USING (split)
"""
