"""Profiling and cleaning of the measurement tables (car specs, silhouettes, signals).

Summaries are single aggregates over the whole table; cleaning steps compute
their statistics in one aggregate and apply them row by row, attaching the
one-row statistics with a cross join (a broadcast of a single row), so the
data is never collected and never re-shuffled for the fill.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torquelens.functions.text import nan_to_null, strip_ws, to_number
from torquelens.operators.quantiles import box_stats, quantile_row
from torquelens.operators.stats import pearson_matrix
from torquelens.session import ship_package
from torquelens.sources.tables import load_table

SPEC_COLUMNS = ("mpg", "cyl", "disp", "hp", "wt", "acc", "yr", "origin")
BOX_COLUMNS = ("mpg", "disp", "hp", "wt", "acc")
SHAPE_FEATURES = tuple(f"f{i:02d}" for i in range(1, 19))
SIGNAL_READINGS = tuple(f"s{i:02d}" for i in range(1, 12))


def _stack(row_df: DataFrame, names, fields) -> DataFrame:
    """Turn a one-row aggregate with columns ``{name}__{field}`` into one row per name."""
    structs = [F.struct(F.lit(n).alias("column_name"),
                        *[F.col(f"`{n}__{f}`").alias(f) for f in fields]) for n in names]
    return row_df.select(F.inline(F.array(*structs)))


def coerced_specs(specs: DataFrame) -> DataFrame:
    """car_specs with hp parsed to a number and NaN turned into null."""
    return specs.select("pos", *[
        (to_number("hp") if c == "hp" else nan_to_null(c)).alias(c) for c in SPEC_COLUMNS])


# --------------------------------------------------------------------------- car specs


def car_specs_align(names: DataFrame, specs: DataFrame) -> DataFrame:
    """Pair the name file with the attribute file by position; clean horsepower text.

    A full outer join on ``pos`` keeps positions present in either file.
    """
    s = specs.select("pos", nan_to_null("mpg").alias("mpg"), "cyl", "disp",
                     to_number("hp").alias("hp"), "wt", "acc", "yr", "origin")
    return (names.select("pos", "car_name").join(s, "pos", "full")
                 .select("pos", "car_name", "mpg", "cyl", "disp", "hp", "wt", "acc", "yr", "origin"))


def car_specs_align_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return car_specs_align(load_table(spark, base_dir, "car_names"),
                           load_table(spark, base_dir, "car_specs"))


def impute_median(df: DataFrame, cols) -> DataFrame:
    """Replace nulls by the column's exact median (mean of the middle pair when even)."""
    filled = df.crossJoin(F.broadcast(quantile_row(df, cols, [0.5])))
    keep = [c for c in df.columns if c not in cols]
    return filled.select(*keep, *[F.coalesce(F.col(c), F.col(f"{c}__q")[0]).alias(c) for c in cols]
                         ).select(*df.columns)


def car_specs_clean(specs: DataFrame) -> DataFrame:
    """Unknown horsepower becomes missing, then missing numbers take the column median."""
    return impute_median(coerced_specs(specs), list(SPEC_COLUMNS))


def car_specs_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return car_specs_clean(load_table(spark, base_dir, "car_specs"))


CAR_SPECS_CLEAN_SQL = """
WITH c AS (SELECT pos, CASE WHEN isnan(mpg) THEN NULL ELSE mpg END AS mpg, cyl::DOUBLE AS cyl,
    CASE WHEN isnan(disp) THEN NULL ELSE disp END AS disp,
    CASE WHEN regexp_matches(trim(hp, ' \t\n\r'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN trim(hp, ' \t\n\r')::DOUBLE END AS hp,
    CASE WHEN isnan(wt) THEN NULL ELSE wt END AS wt, CASE WHEN isnan(acc) THEN NULL ELSE acc END AS acc,
    yr::DOUBLE AS yr, origin::DOUBLE AS origin FROM car_specs),
m AS (SELECT median(mpg) AS mpg, median(cyl) AS cyl, median(disp) AS disp, median(hp) AS hp,
    median(wt) AS wt, median(acc) AS acc, median(yr) AS yr, median(origin) AS origin FROM c)
SELECT pos, coalesce(c.mpg, m.mpg) AS mpg, coalesce(c.cyl, m.cyl) AS cyl,
  coalesce(c.disp, m.disp) AS disp, coalesce(c.hp, m.hp) AS hp, coalesce(c.wt, m.wt) AS wt,
  coalesce(c.acc, m.acc) AS acc, coalesce(c.yr, m.yr) AS yr, coalesce(c.origin, m.origin) AS origin
FROM c CROSS JOIN m
"""


def car_specs_invalid_cells(specs: DataFrame) -> DataFrame:
    """Cells that are not clean numbers: text with special characters, and NaN doubles.

    Scans the text column ``hp`` and every double column. ``bad_chars`` lists a
    text cell's characters other than ASCII letters, digits and white space,
    in order of first appearance; ``casts_to_number`` says whether the
    stripped text parses as a decimal number (false for NaN cells).
    """
    doubles = [f.name for f in specs.schema.fields if isinstance(f.dataType, T.DoubleType)]
    texts = [f.name for f in specs.schema.fields
             if isinstance(f.dataType, T.StringType)]
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                      F.lit(False).alias("is_nan")) for c in texts]
    cells += [F.struct(F.lit(c).alias("column_name"),
                       F.when(F.isnan(c), F.lit("NaN")).alias("value"),
                       F.isnan(F.col(c)).alias("is_nan")) for c in doubles]
    long = specs.select("pos", F.inline(F.array(*cells)))
    bad = F.array_join(F.array_distinct(
        F.regexp_extract_all(F.col("value"), F.lit(r"(?U)([^A-Za-z0-9\s])"), 1)), "")
    flagged = long.where(F.col("value").isNotNull()).select(
        "pos", "column_name", "value",
        F.when(F.col("is_nan"), F.lit("")).otherwise(bad).alias("bad_chars"),
        F.when(F.col("is_nan"), F.lit(False)).otherwise(to_number("value").isNotNull())
         .alias("casts_to_number"), "is_nan")
    return (flagged.where(F.col("is_nan") | (F.col("bad_chars") != ""))
                   .drop("is_nan"))


def car_specs_invalid_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return car_specs_invalid_cells(load_table(spark, base_dir, "car_specs"))


def five_number_summary(df: DataFrame, cols) -> DataFrame:
    """min, q1, median, q3, max per column; quartiles interpolate at p * (n - 1)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    row = df.agg(*aggs).crossJoin(quantile_row(df, cols, [0.25, 0.5, 0.75])).select(*[e for c in cols for e in (
        F.col(f"{c}__min"), F.col(f"{c}__q")[0].alias(f"{c}__q1"),
        F.col(f"{c}__q")[1].alias(f"{c}__median"), F.col(f"{c}__q")[2].alias(f"{c}__q3"),
        F.col(f"{c}__max"))])
    return _stack(row, cols, ("min", "q1", "median", "q3", "max"))


def car_specs_five_number_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return five_number_summary(coerced_specs(load_table(spark, base_dir, "car_specs")),
                               SPEC_COLUMNS)


def car_specs_box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whisker ends and outlier count of each attribute."""
    return box_stats(coerced_specs(load_table(spark, base_dir, "car_specs")), BOX_COLUMNS).drop("n", "mean")


def _bin(v: F.Column, lo: F.Column, hi: F.Column, bins: int) -> F.Column:
    """Equal-width bin 1..bins of v over [lo, hi]; the maximum falls in the last bin."""
    width = (hi - lo) / bins
    raw = F.floor((v - lo) / width) + 1
    # least() skips nulls, so a missing value is kept missing explicitly.
    binned = F.when(width > 0, F.least(raw, F.lit(bins))).otherwise(F.lit(bins))
    return F.when(v.isNotNull(), binned).cast("int")


def pair_density(df: DataFrame, cols, by: str, bins: int = 10) -> DataFrame:
    """Joint bin counts of every unordered column pair, per group.

    Each column is cut into equal-width bins over its global range; one row
    per group, pair and non-empty bin pair counts rows with both values.
    """
    rng = df.agg(*[e for c in cols for e in (F.min(c).alias(f"__lo_{c}"),
                                             F.max(c).alias(f"__hi_{c}"))])
    binned = df.crossJoin(F.broadcast(rng)).select(
        by, *[_bin(F.col(c), F.col(f"__lo_{c}"), F.col(f"__hi_{c}"), bins).alias(c) for c in cols])
    pairs = [F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                      F.col(a).alias("bin_x"), F.col(b).alias("bin_y"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    long = binned.select(by, F.inline(F.array(*pairs)))
    return (long.where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
                .groupBy(by, "col_x", "col_y", "bin_x", "bin_y")
                .agg(F.count(F.lit(1)).alias("rows")))


def car_specs_pair_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    # origin is a whole-number code: keep it integral as the grouping key.
    specs = coerced_specs(load_table(spark, base_dir, "car_specs"))
    return pair_density(specs.withColumn("origin", F.col("origin").cast("int")),
                        BOX_COLUMNS, "origin")


# --------------------------------------------------------------------------- silhouettes


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count (null, or NaN in floating columns) and percentage per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f"{f.name}__missing"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__missing").alias("missing"),
                        (F.col(f"{c}__missing") * 100.0 / F.col("__rows")).alias("missing_pct"))
               for c in df.columns]
    return row.select(F.inline(F.array(*structs)))


def shape_missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_profile(load_table(spark, base_dir, "vehicle_shapes"))


def impute_rounded_mean(df: DataFrame, cols) -> DataFrame:
    """Replace nulls by the column mean rounded to a whole number, halves to even."""
    means = df.agg(*[F.bround(F.avg(c), 0).alias(f"__m_{c}") for c in cols])
    filled = df.crossJoin(F.broadcast(means))
    return filled.select(*[F.coalesce(F.col(c), F.col(f"__m_{c}")).alias(c) if c in cols
                           else F.col(c) for c in df.columns])


def shape_impute_rounded_mean(shapes: DataFrame) -> DataFrame:
    return impute_rounded_mean(shapes, list(SHAPE_FEATURES))


def shape_impute_rounded_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shape_impute_rounded_mean(load_table(spark, base_dir, "vehicle_shapes"))


SHAPE_IMPUTE_ROUNDED_MEAN_SQL = "WITH m AS (SELECT " + ", ".join(
    f"round_even(avg({c}), 0) AS m_{c}" for c in SHAPE_FEATURES) + " FROM vehicle_shapes)" \
    " SELECT row_id, " + ", ".join(f"coalesce(s.{c}, m.m_{c}) AS {c}" for c in SHAPE_FEATURES) + \
    ", class FROM vehicle_shapes s CROSS JOIN m"


def shape_correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pearson_matrix(load_table(spark, base_dir, "vehicle_shapes"), SHAPE_FEATURES)


SHAPE_CORRELATION_MATRIX_SQL = (
    "WITH w AS (SELECT " + ", ".join(f"corr({b}, {a}) AS \"{a}|{b}\"" for a in SHAPE_FEATURES
                                     for b in SHAPE_FEATURES)
    + " FROM vehicle_shapes), l AS (UNPIVOT w ON COLUMNS(*) INTO NAME pair VALUE corr) "
    "SELECT split_part(pair, '|', 1) AS col_a, split_part(pair, '|', 2) AS col_b, "
    "CASE WHEN isnan(corr) THEN NULL ELSE corr END AS corr FROM l")


# --------------------------------------------------------------------------- signals


def describe(df: DataFrame, cols) -> DataFrame:
    """count, mean, sample std, min, quartiles (interpolated) and max per column."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    row = df.agg(*aggs).crossJoin(quantile_row(df, cols, [0.25, 0.5, 0.75])).select(*[e for c in cols for e in (
        F.col(f"{c}__count"), F.col(f"{c}__mean"), F.col(f"{c}__std"), F.col(f"{c}__min"),
        F.col(f"{c}__q")[0].alias(f"{c}__q1"), F.col(f"{c}__q")[1].alias(f"{c}__median"),
        F.col(f"{c}__q")[2].alias(f"{c}__q3"), F.col(f"{c}__max"))])
    return _stack(row, cols, ("count", "mean", "std", "min", "q1", "median", "q3", "max"))


def signal_describe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe(load_table(spark, base_dir, "signals"), SIGNAL_READINGS + ("signal_strength",))


SIGNAL_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max FROM signals"
    for c in SIGNAL_READINGS + ("signal_strength",))


def histogram(df: DataFrame, cols, bins: int = 10) -> DataFrame:
    """Equal-width bin counts from each column's min to max; all bins listed, empty ones 0.

    Value v falls in bin floor((v - min) / width) + 1 and the maximum in the
    last bin. Edges are min + i * width, the last edge being the maximum.
    """
    rng = df.agg(*[e for c in cols for e in (F.min(c).cast("double").alias(f"{c}__lo"),
                                             F.max(c).cast("double").alias(f"{c}__hi"))])
    ranges = _stack(rng, cols, ("lo", "hi"))
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("double").alias("v"))
                                        for c in cols])))
    counted = (long.join(F.broadcast(ranges), "column_name")
                   .where(F.col("v").isNotNull())
                   .groupBy("column_name", _bin(F.col("v"), F.col("lo"), F.col("hi"), bins)
                            .alias("bin"))
                   .agg(F.count(F.lit(1)).alias("rows")))
    grid = ranges.where(F.col("lo").isNotNull()).select(
        "column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (grid.join(counted, ["column_name", "bin"], "left")
                .select("column_name", "bin",
                        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                        F.when(F.col("bin") == bins, F.col("hi"))
                         .otherwise(F.col("lo") + F.col("bin") * width).alias("bin_end"),
                        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def signal_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(load_table(spark, base_dir, "signals"), SIGNAL_READINGS)


DENSITY_SCHEMA = T.StructType([T.StructField("column_name", T.StringType()),
                               T.StructField("grid_index", T.IntegerType()),
                               T.StructField("sum", T.DoubleType())])


def density_curve(df: DataFrame, cols, points: int = 100) -> DataFrame:
    """Gaussian kernel density of each column on an even grid from min to max.

    Bandwidth is s * n^(-1/5) (s the sample deviation). Each task sums the
    kernel over its rows for all grid points with numpy and emits one partial
    sum per column and grid point; Spark adds the partials. Only the grid and
    the per-column constants travel to the tasks.
    """
    cols = list(cols)
    st = df.agg(*[e for c in cols for e in (
        F.count(c).alias(f"{c}__n"), F.stddev_samp(c).alias(f"{c}__s"),
        F.min(c).cast("double").alias(f"{c}__lo"), F.max(c).cast("double").alias(f"{c}__hi"))]
                ).first()
    params = {}
    for c in cols:
        n, s, lo, hi = st[f"{c}__n"], st[f"{c}__s"], st[f"{c}__lo"], st[f"{c}__hi"]
        if n and s and s > 0:
            params[c] = (n, s * n ** (-0.2), lo, hi)

    def partial(batches):
        import numpy as np
        import pandas as pd
        sums = {c: np.zeros(points) for c in params}
        grids = {c: p[2] + np.arange(points) * (p[3] - p[2]) / (points - 1)
                 for c, p in params.items()}
        for pdf in batches:
            for c, (_, h, _, _) in params.items():
                v = pdf[c].to_numpy(dtype="float64", na_value=np.nan)
                v = v[~np.isnan(v)]
                for start in range(0, len(v), 4096):
                    z = (grids[c][:, None] - v[None, start:start + 4096]) / h
                    sums[c] += np.exp(-0.5 * z * z).sum(axis=1)
        frames = [pd.DataFrame({"column_name": c, "grid_index": np.arange(points, dtype="int32"),
                                "sum": s}) for c, s in sums.items()]
        if frames:
            yield pd.concat(frames, ignore_index=True)

    ship_package(df.sparkSession)
    sums = (df.select(*params).mapInPandas(partial, DENSITY_SCHEMA)
              .groupBy("column_name", "grid_index").agg(F.sum("sum").alias("sum")))
    consts = df.sparkSession.createDataFrame(
        [(c, float(p[0]), p[1], p[2], p[3]) for c, p in params.items()],
        "column_name string, n double, h double, lo double, hi double")
    return (sums.join(F.broadcast(consts), "column_name")
                .select("column_name", "grid_index",
                        (F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo"))
                         / (points - 1)).alias("x"),
                        (F.col("sum") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
                        .alias("density")))


def signal_density_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return density_curve(load_table(spark, base_dir, "signals"), SIGNAL_READINGS)


def first_copies(df: DataFrame, key: str, value_cols) -> DataFrame:
    """Smallest key of each set of rows equal in ``value_cols`` (one hash aggregate).

    Partial aggregation collapses a huge set of copies map-side, so even a set
    holding a third of the table costs one row per task before the shuffle.
    """
    return df.groupBy(*value_cols).agg(F.min(key).alias("first_" + key))


def duplicate_rows(df: DataFrame, key: str, value_cols) -> DataFrame:
    """Rows repeating an earlier row's values, each with the first occurrence's key.

    Rows are matched back to their set's first key with a null-safe equi-join;
    adaptive execution splits the partition of a very large set of copies.
    """
    firsts = first_copies(df, key, value_cols)
    cond = [df[c].eqNullSafe(firsts[c]) for c in value_cols]
    joined = df.join(firsts, cond)
    return (joined.where(df[key] != firsts["first_" + key])
                  .select(df[key].alias(key), firsts["first_" + key]))


def signal_duplicate_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_rows(load_table(spark, base_dir, "signals"), "row_id",
                          SIGNAL_READINGS + ("signal_strength",))


SIGNAL_DUPLICATE_ROWS_SQL = """
SELECT row_id, first_row_id FROM (
  SELECT row_id, min(row_id) OVER (PARTITION BY s01, s02, s03, s04, s05, s06, s07, s08, s09, s10,
    s11, signal_strength) AS first_row_id FROM signals) WHERE row_id <> first_row_id
"""


def drop_duplicates(df: DataFrame, key: str, value_cols) -> DataFrame:
    """Keep the row with the smallest key of each set of identical rows."""
    return (first_copies(df, key, value_cols).withColumnRenamed("first_" + key, key)
            .select(*df.columns))


def signal_drop_duplicates(signals: DataFrame) -> DataFrame:
    return drop_duplicates(signals, "row_id", SIGNAL_READINGS + ("signal_strength",))


def signal_drop_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return signal_drop_duplicates(load_table(spark, base_dir, "signals"))


SIGNAL_DROP_DUPLICATES_SQL = """
SELECT min(row_id) AS row_id, s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, signal_strength
FROM signals GROUP BY ALL
"""


def clip_outliers(df: DataFrame, cols, lo_q: float = 0.25, hi_q: float = 0.75,
                  k: float = 1.5) -> DataFrame:
    """Clip each column to [q_lo - k * IQR, q_hi + k * IQR] (quantiles interpolated)."""
    joined = df.crossJoin(F.broadcast(quantile_row(df, cols, [lo_q, hi_q])))
    out = []
    for c in df.columns:
        if c in cols:
            q1, q3 = F.col(f"{c}__q")[0], F.col(f"{c}__q")[1]
            iqr = q3 - q1
            out.append(F.least(F.greatest(F.col(c), q1 - k * iqr), q3 + k * iqr).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def signal_clip_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clip_outliers(load_table(spark, base_dir, "signals"), list(SIGNAL_READINGS))


SIGNAL_CLIP_OUTLIERS_SQL = "WITH q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in SIGNAL_READINGS
) + " FROM signals) SELECT row_id, " + ", ".join(
    f"least(greatest({c}, {c}_q1 - 1.5 * ({c}_q3 - {c}_q1)), {c}_q3 + 1.5 * ({c}_q3 - {c}_q1)) AS {c}"
    for c in SIGNAL_READINGS) + ", signal_strength FROM signals CROSS JOIN q"
