"""Vehicle-class study on silhouette measurements: PCA and SVM classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.operators import classifiers as clf
from torquelens.operators import pca
from torquelens.plans.features import shape_standardized
from torquelens.sources.tables import load_table


def _standardized(spark, base_dir):
    return shape_standardized(load_table(spark, base_dir, "vehicle_shapes"))


def shape_pca_spectrum(std: DataFrame):
    """Spectrum of the training rows' z-scores, and their mean for centring."""
    return pca.spectrum(std.where(F.col("split") == "train"))


def shape_pca_spectrum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shape_pca_spectrum(_standardized(spark, base_dir))[0]


def shape_pca_select_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pca.select_components(shape_pca_spectrum_job(spark, base_dir))


def shape_pca_scores(std: DataFrame) -> DataFrame:
    """Every standardized row projected on the range-mode number of components."""
    spec, mean = shape_pca_spectrum(std)
    k = [r for r in pca.select_components(spec).collect() if r["mode"] == "range"][0]["components"]
    loadings = [r["loadings"] for r in spec.orderBy("component").limit(k).collect()]
    return pca.project(std, loadings, mean).select("row_id", "split", "class", "scores")


def shape_pca_project_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shape_pca_scores(_standardized(spark, base_dir))


# --------------------------------------------------------------------------- SVMs

SHAPE_DIMS = 18
RBF_GAMMA = 0.01


def _train_test(df: DataFrame):
    return df.where(F.col("split") == "train"), df.where(F.col("split") == "test")


def shape_svm_linear(std: DataFrame, c: float = 1.0) -> DataFrame:
    """One-versus-rest linear SVM on the standardized features; test-row predictions."""
    train, test = _train_test(std)
    model = clf.svm_fit(train, "class", c)
    return model.predict(test).select("row_id", "class", "prediction")


def shape_svm_linear_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shape_svm_linear(_standardized(spark, base_dir))


def shape_svm_rbf(std: DataFrame, c: float = 1.0, gamma: float = RBF_GAMMA) -> DataFrame:
    """Radial-kernel SVM, the kernel approximated by random Fourier features."""
    mapped = clf.rbf_features(std, SHAPE_DIMS, gamma)
    train, test = _train_test(mapped)
    model = clf.svm_fit(train, "class", c)
    return model.predict(test).select("row_id", "class", "prediction")


def shape_svm_rbf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shape_svm_rbf(_standardized(spark, base_dir))


def _pca_rows(std: DataFrame) -> DataFrame:
    return shape_pca_scores(std).withColumnRenamed("scores", "features")


def shape_svm_grid_search(std: DataFrame) -> DataFrame:
    """Five-fold stratified search over kernel, C and gamma on the PCA scores of train rows."""
    rows = _pca_rows(std)
    train = rows.where(F.col("split") == "train")
    dims = len(train.select("features").first()[0])
    return clf.grid_search(train, "row_id", "class", dims)


def shape_svm_grid_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shape_svm_grid_search(_standardized(spark, base_dir))


def vehicle_svm_comparison(std: DataFrame, results_dir: str) -> DataFrame:
    """Compare the base SVM, the SVM on principal components and the tuned SVM.

    All three use the closed-form least-squares SVM of the grid search, so the
    tuned model is the one whose cross-validated accuracy ranked best.

    Each model's train and test metrics are upserted by model name into a
    results table under ``results_dir``; the lift of each model over the base
    model per metric is written beside it. Returns the results table.
    """
    from torquelens.operators import metrics as mx

    spark = std.sparkSession
    pca_rows = _pca_rows(std).cache()
    try:
        dims = len(pca_rows.select("features").first()[0])
        grid = shape_svm_grid_search(std).where("is_best").first()
        scored = {}
        train, _ = _train_test(std)
        scored["svm_base"] = clf.ls_svm_fit(train, "class", "linear", 1.0, SHAPE_DIMS).predict(std)
        ptrain, _ = _train_test(pca_rows)
        scored["svm_pca"] = clf.ls_svm_fit(ptrain, "class", "linear", 1.0, dims).predict(pca_rows)
        tuned = clf.ls_svm_fit(ptrain, "class", grid["kernel"], grid["c"], dims, grid["gamma"])
        scored["svm_tuned"] = tuned.predict(pca_rows)
        path = f"{results_dir}/results"
        current = spark.createDataFrame([], "model string, " + ", ".join(
            f"{s}_{m} double" for s in ("train", "test") for m in mx.METRICS))
        for version, (name, df) in enumerate(scored.items()):
            board = mx.leaderboard(df.select("split", "class", "prediction",
                                             F.lit(name).alias("model")), "class", "prediction")
            current = mx.upsert(current, board, "model")
            current.write.mode("overwrite").parquet(f"{path}/v{version}")
            current = spark.read.parquet(f"{path}/v{version}")
        mx.metric_lift(current, "svm_base", ["svm_pca", "svm_tuned"]).write.mode(
            "overwrite").parquet(f"{results_dir}/lift")
    finally:
        pca_rows.unpersist()
    return current


def vehicle_svm_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from torquelens.session import scratch_path
    return vehicle_svm_comparison(_standardized(spark, base_dir),
                                  scratch_path(spark, "vehicle_svm"))
