"""Next-month delivery forecast.

Feature table → training rows → reproducible 80/20 split → standardise +
random forest (Spark ML, 100 trees) → evaluation → next-month template →
predictions and roll-ups. Department and region history are computed with
one grouped aggregate each and joined back (adaptive execution broadcasts
them when they are small); global means are one-row aggregates.

The forecast month is always derived from an explicit ``as_of`` date: nothing
here reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelsight.functions import sqltext
from parcelsight.functions.columns import SEASON_MONTHS, exact_avg, first_digit_run, season_flag
from parcelsight.operators.common import attach_scalars

TARGET = "deliveries_count"
GROUP_KEYS = ["department_id", "parcel_type_id", "transport_body_type_id"]
SEASON_FLAGS = {"is_winter": "Winter", "is_spring": "Spring", "is_summer": "Summer",
                "is_autumn": "Autumn"}
FILLED_HISTORY = ["dept_avg_deliveries", "dept_std_deliveries", "dept_avg_processing_time",
                  "dept_avg_share", "region_avg_deliveries", "region_avg_processing"]

# The 19 model inputs, in model order.
FEATURES = ["department_id", "parcel_type_id", "transport_body_type_id", "start_month",
            "period_duration", "parcel_max_weight", "parcel_volume", "processing_time_hours",
            "is_main_office", "is_local_branch", "is_winter", "is_spring", "is_summer",
            "is_autumn", "dept_avg_deliveries", "dept_avg_processing_time", "dept_avg_share",
            "region_avg_deliveries", "region_avg_processing"]

# The extract's columns that the features are made of.
FEATURE_SOURCES = ["delivery_id", "department_id", "department_type", "department_region",
                   "parcel_type_id", "parcel_max_size", "parcel_max_weight",
                   "transport_body_type_id", "start_period_id", "start_month", "end_period_id",
                   "deliveries_count", "processing_time_hours", "deliveries_share_percentage"]

# Those that only name a forecast row.
LABEL_COLUMNS = ["department_number", "department_city", "parcel_type_name", "transport_type_name"]

FEATURE_COLUMNS = ["delivery_id", "department_id", "parcel_type_id", "transport_body_type_id",
                   "start_month", "deliveries_count", "period_duration", "is_main_office",
                   "is_local_branch", "parcel_volume", "dept_avg_deliveries",
                   "dept_std_deliveries", "dept_total_deliveries", "dept_avg_processing_time",
                   "dept_avg_share", "region_avg_deliveries", "region_avg_processing",
                   "is_winter", "is_spring", "is_summer", "is_autumn"]

TEMPLATE_COLUMNS = ["department_id", "parcel_type_id", "transport_body_type_id",
                    "department_number", "department_city", "department_region",
                    "parcel_type_name", "transport_type_name", "start_month", "start_year",
                    "period_duration", "processing_time_hours", "parcel_volume",
                    "dept_avg_deliveries", "is_winter", "is_spring", "is_summer", "is_autumn"]

MAIN_OFFICE = "Main Office"
LOCAL_BRANCH = "Local Branch"


def features(dp: DataFrame, main_office: str = MAIN_OFFICE,
             local_branch: str = LOCAL_BRANCH, history: DataFrame | None = None) -> DataFrame:
    """One row per periodic row with the forecast features; all extract columns kept.
    Department and region figures come from ``history``, by default the rows themselves."""
    d = F.col(TARGET)
    history = dp if history is None else history
    dept = (history.groupBy("department_id")
            .agg(F.avg(d).alias("dept_avg_deliveries"),
                 F.stddev_samp(d).alias("dept_std_deliveries"),
                 F.coalesce(F.sum(d), F.lit(0)).cast("bigint").alias("dept_total_deliveries"),
                 exact_avg("processing_time_hours").alias("dept_avg_processing_time"),
                 exact_avg("deliveries_share_percentage").alias("dept_avg_share")))
    region = (history.where(F.col("department_region").isNotNull()).groupBy("department_region")
              .agg(F.avg(d).alias("region_avg_deliveries"),
                   exact_avg("processing_time_hours").alias("region_avg_processing")))
    base = dp.select(
        "*",
        (F.col("end_period_id") - F.col("start_period_id") + 1).alias("period_duration"),
        F.coalesce((F.col("department_type") == main_office).cast("int"), F.lit(0))
        .alias("is_main_office"),
        F.coalesce((F.col("department_type") == local_branch).cast("int"), F.lit(0))
        .alias("is_local_branch"),
        F.coalesce(first_digit_run("parcel_max_size"), F.col("parcel_max_weight"))
        .alias("parcel_volume"),
        *[F.coalesce(season_flag("start_month", s), F.lit(0)).alias(flag)
          for flag, s in SEASON_FLAGS.items()])
    joined = base.join(dept, "department_id", "left").join(region, "department_region", "left")
    return joined.withColumns(_filled(joined, FILLED_HISTORY))


def _filled(rows: DataFrame, columns: list[str]) -> dict[str, Column]:
    """The columns as doubles, nulls as the column's mean.

    Exact means are slow to sum up, so only columns that have a null get one."""
    values = {c: F.col(c).cast("double") for c in columns}
    gaps = rows.agg(*[F.count_if(v.isNull()).alias(c) for c, v in values.items()]).first()
    missing = [c for c in columns if gaps[c]]
    if missing:
        means = rows.agg(*[exact_avg(values[c]).alias(c) for c in missing]).first()
        values |= {c: F.coalesce(values[c], F.lit(means[c]).cast("double")) for c in missing}
    return values


def prepared(feats: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Training rows: target present, 19 features as double, nulls → feature mean;
    ``extra`` columns are kept as they are."""
    kept = feats.where(F.col(TARGET).isNotNull())
    return kept.select("delivery_id", *[v.alias(c) for c, v in _filled(kept, FEATURES).items()],
                       *(extra or []), F.col(TARGET).alias("label"))


def split(prep: DataFrame, test_fraction: float = 0.2, seed: int = 42,
          buckets: int = 1 << 16) -> DataFrame:
    """Assign each row to train or test by a seeded hash of delivery_id.

    The cut is the exact ``test_fraction`` quantile of the hash buckets, so the
    test share is right to within one bucket at any size, repeated rows of an
    id fall on one side, and nothing depends on partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("delivery_id")), F.lit(buckets))
    hashed = prep.withColumn("_bucket", bucket)
    cut = hashed.agg(F.percentile("_bucket", test_fraction).alias("_cut"))
    return (attach_scalars(hashed, cut)
            .withColumn("is_test", F.col("_bucket") <= F.floor(F.col("_cut")))
            .drop("_bucket", "_cut"))


def forecast_pipeline(num_trees: int = 100, seed: int = 42, max_depth: int = 8,
                      inputs: list[str] = FEATURES) -> Pipeline:
    """Fill gaps with the training means → assemble → standardise (mean and unit
    variance) → random forest."""
    filled = [f"_filled_{c}" for c in inputs]
    return Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True,
                       withStd=True),
        RandomForestRegressor(featuresCol="_features", labelCol="label",
                              predictionCol="prediction", numTrees=num_trees, seed=seed,
                              # Keep each row's place in every tree, so that no pass has
                              # to walk all trees from their roots again.
                              maxDepth=max_depth, cacheNodeIds=True),
    ])


def fit(train: DataFrame, num_trees: int = 100, seed: int = 42, max_depth: int = 8,
        partitions: int = 64, inputs: list[str] = FEATURES) -> PipelineModel:
    """Fit the pipeline on training rows laid out in a fixed way (hash of the
    delivery id into ``partitions``, sorted within each), so that the forest's
    bootstrap samples, and thus the model, depend only on data and seed."""
    rows = (train.withColumn("label", F.col("label").cast("double"))
            .repartition(partitions, "delivery_id")
            .sortWithinPartitions("delivery_id", "label")
            .select("label", *inputs)
            # Every stage of the pipeline goes over them.  Memory is left to the forest,
            # which keeps several hundred bytes of every row for all its passes.
            .persist(StorageLevel.DISK_ONLY))
    try:
        return forecast_pipeline(num_trees, seed, max_depth, inputs).fit(rows)
    finally:
        rows.unpersist()


def evaluate(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    """One row: train/test sizes, R² on each side and test MAE, MSE, RMSE."""
    scored = model.transform(split_rows.withColumn("label", F.col("label").cast("double")))
    err = F.col("label") - F.col("prediction")
    side = (scored.groupBy("is_test")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                 F.sum(F.abs(err)).alias("sae"), F.avg("label").alias("mean_y"),
                 F.sum(F.col("label") * F.col("label")).alias("syy")))
    side = side.withColumn("sst", F.col("syy") - F.col("n") * F.col("mean_y") * F.col("mean_y"))
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))

    def pick(expr, test: bool):
        return F.max(F.when(F.col("is_test") == test, expr))

    return side.agg(
        F.coalesce(pick(F.col("n"), False), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(pick(F.col("n"), True), F.lit(0)).cast("bigint").alias("test_rows"),
        pick(r2, False).alias("train_r2"), pick(r2, True).alias("test_r2"),
        pick(F.col("sae") / F.col("n"), True).alias("mae"),
        pick(F.col("sse") / F.col("n"), True).alias("mse"),
        F.sqrt(pick(F.col("sse") / F.col("n"), True)).alias("rmse"))


def backtest(model: PipelineModel, past: DataFrame, unseen: DataFrame) -> DataFrame:
    """Forecast against delivered, per month of the ``unseen`` periodic rows.

    Nothing measured in these rows reaches the model: histories come from the
    ``past`` rows, and the department's past mean stands for the processing time.
    The baseline predicts the department's mean past deliveries."""
    target = F.col(TARGET)
    per_department = past.groupBy("department_id").agg(F.avg(target).alias("_own_mean"))
    rows = attach_scalars(unseen.join(per_department, "department_id", "left"),
                          past.agg(F.avg(target).alias("_all_mean")))
    known = features(rows, history=past).withColumn("processing_time_hours", F.col("dept_avg_processing_time"))
    scored = model.transform(known.select(
        "start_year", target.alias("actual"), F.coalesce("_own_mean", "_all_mean").alias("baseline"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    predicted = F.greatest(F.lit(0.0), F.col("prediction"))
    return scored.groupBy("start_year", F.col("start_month").cast("int").alias("start_month")).agg(
        F.count("*").alias("test_rows"), F.sum("actual").alias("actual_deliveries"),
        F.sum(predicted).alias("predicted_deliveries"),
        F.avg(F.abs(F.col("actual") - predicted)).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("baseline"))).alias("baseline_mae"))


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the fitted forest (19 numbers)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    return [(name, float(v)) for name, v in zip(FEATURES, values)]


def next_month(as_of: dt.date) -> tuple[int, int]:
    """(month, year) of the calendar month after ``as_of``."""
    return (1, as_of.year + 1) if as_of.month == 12 else (as_of.month + 1, as_of.year)


def template(feats: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (department, parcel type, transport): each column from the
    row with the smallest delivery_id where it is not null; month, year and
    season flags rewritten to the forecast month."""
    month, year = next_month(as_of)
    carried = ([c for c in TEMPLATE_COLUMNS if c not in GROUP_KEYS and c not in
                ("start_month", "start_year") and c not in SEASON_FLAGS]
               + [c for c in FEATURES if c not in TEMPLATE_COLUMNS])
    texts = [c for c in carried if dict(feats.dtypes)[c] == "string"]
    numbers = [c for c in carried if c not in texts]
    own_id = lambda c, i: F.when(F.col(c).isNotNull(), F.col(i))
    # Texts rarely differ within a group.  As group keys they let Spark aggregate the
    # rows by hash, which it cannot do with texts as aggregated values.
    combined = feats.groupBy(*GROUP_KEYS, *texts).agg(
        F.min("delivery_id").alias("_id"),
        *[F.min(own_id(c, "delivery_id")).alias(f"_id_{c}") for c in numbers],
        *[F.min_by(c, own_id(c, "delivery_id")).alias(c) for c in numbers])
    grouped = combined.groupBy(*GROUP_KEYS).agg(
        *[F.min_by(c, own_id(c, "_id")).alias(c) for c in texts],
        *[F.min_by(c, f"_id_{c}").alias(c) for c in numbers])
    season = next(s for s, ms in SEASON_MONTHS.items() if month in ms)
    return grouped.select(
        *GROUP_KEYS, *carried,
        F.lit(month).alias("start_month"), F.lit(year).alias("start_year"),
        *[F.lit(int(s == season)).alias(flag) for flag, s in SEASON_FLAGS.items()])


def predict(model: PipelineModel, tmpl: DataFrame) -> DataFrame:
    """Forecast per template row: non-negative rounded prediction and confidence."""
    inputs = tmpl.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                .alias(f"_f_{c}") for c in FEATURES])
    renamed = inputs.select(*[c for c in tmpl.columns if c not in FEATURES],
                            *[F.col(f"_f_{c}").alias(c) for c in FEATURES],
                            *[F.col(c).alias(f"_orig_{c}") for c in FEATURES
                              if c in tmpl.columns])
    scored = model.transform(renamed)
    p = F.col("prediction")
    unknown = F.lit("Unknown")
    return scored.select(
        F.col("_orig_department_id").alias("department_id"),
        F.col("_orig_parcel_type_id").alias("parcel_type_id"),
        F.col("_orig_transport_body_type_id").alias("transport_body_type_id"),
        F.coalesce(F.col("department_number"),
                   F.concat(F.lit("DEPT-"), F.col("_orig_department_id").cast("string")))
        .alias("department_number"),
        F.coalesce(F.col("department_city"), unknown).alias("department_city"),
        F.coalesce(F.col("department_region"), unknown).alias("department_region"),
        F.coalesce(F.col("parcel_type_name"), unknown).alias("parcel_type_name"),
        F.coalesce(F.col("transport_type_name"), unknown).alias("transport_type_name"),
        F.greatest(F.lit(0.0), F.rint(p)).cast("bigint").alias("predicted_deliveries"),
        F.col("_orig_start_month").cast("int").alias("forecast_month"),
        F.col("start_year").cast("int").alias("forecast_year"),
        F.when(p > 0, F.lit("medium")).otherwise(F.lit("low")).alias("confidence"))


def rollups(pred: DataFrame, top: int = 10) -> DataFrame:
    """Long form (section, rank, item, value): totals by region and parcel type,
    overall summary, and the ``top`` largest forecast rows."""
    def ranked(col: str, section: str) -> DataFrame:
        totals = pred.groupBy(col).agg(F.sum("predicted_deliveries").alias("value"))
        # One row per region / parcel type (fixed dimensions): a small window.
        w = Window.orderBy(F.col("value").desc(), F.col(col).asc_nulls_last())
        return totals.select(F.lit(section).alias("section"), F.row_number().over(w).alias("rank"),
                             F.col(col).alias("item"), "value")

    summary = pred.agg(F.coalesce(F.sum("predicted_deliveries"), F.lit(0)).alias("t"),
                       F.count(F.lit(1)).alias("r"),
                       F.count_distinct("department_id").alias("d"))
    items = [(1, "total_predicted", "t"), (2, "forecast_rows", "r"), (3, "departments", "d")]
    summary = summary.select(F.lit("summary").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(item).alias("item"),
                 F.col(c).cast("bigint").alias("value")) for rank, item, c in items])))
    order = [F.col("predicted_deliveries").desc()] + [F.col(k) for k in GROUP_KEYS]
    top_rows = pred.orderBy(*order).limit(top)
    top_rows = top_rows.select(F.lit("top").alias("section"),
                               F.row_number().over(Window.orderBy(*order)).alias("rank"),
                               F.col("department_number").alias("item"),
                               F.col("predicted_deliveries").alias("value"))
    out = (ranked("department_region", "region").unionByName(ranked("parcel_type_name",
                                                                    "parcel_type"))
           .unionByName(summary).unionByName(top_rows))
    return out.select("section", F.col("rank").cast("int").alias("rank"), "item",
                      F.col("value").cast("bigint").alias("value"))


def department_forecast(pred: DataFrame, roll: DataFrame,
                        department_id: int | None) -> DataFrame:
    """Forecast rows of one department, or the overall summary for 0 / None."""
    cols = ["department_id", "parcel_type_id", "transport_body_type_id", "department_number",
            "predicted_deliveries", "confidence"]
    if department_id:
        return pred.where(F.col("department_id") == F.lit(department_id)).select(*cols)
    return (roll.where(F.col("section") == "summary")
            .select(F.lit(None).cast("bigint").alias("department_id"),
                    F.lit(None).cast("int").alias("parcel_type_id"),
                    F.lit(None).cast("int").alias("transport_body_type_id"),
                    F.col("item").alias("department_number"),
                    F.col("value").alias("predicted_deliveries"),
                    F.lit(None).cast("string").alias("confidence")))


def baseline_by_region(tmpl: DataFrame) -> DataFrame:
    """Deterministic baseline: each template row predicts its department's
    historic mean (rounded half-to-even, at least 0); totals per region."""
    base = F.coalesce(F.greatest(F.lit(0.0), F.rint(F.col("dept_avg_deliveries"))), F.lit(0.0))
    return (tmpl.withColumn("_baseline", base.cast("bigint"))
            .withColumn("department_region",
                        F.coalesce(F.col("department_region"), F.lit("Unknown")))
            .groupBy("department_region")
            .agg(F.count(F.lit(1)).alias("forecast_rows"),
                 F.count_distinct("department_id").alias("departments"),
                 F.sum("_baseline").cast("bigint").alias("baseline_total")))


def baseline_top(tmpl: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` template rows with the largest baseline forecast (ties by
    department, parcel type, transport), ranked 1..top."""
    base = F.coalesce(F.greatest(F.lit(0.0), F.rint(F.col("dept_avg_deliveries"))), F.lit(0.0))
    rows = tmpl.select(*GROUP_KEYS,
                       F.coalesce(F.col("department_number"),
                                  F.concat(F.lit("DEPT-"), F.col("department_id").cast("string")))
                       .alias("department_number"),
                       base.cast("bigint").alias("baseline"))
    order = [F.col("baseline").desc()] + [F.col(k) for k in GROUP_KEYS]
    limited = rows.orderBy(*order).limit(top)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          *rows.columns)


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

_SEASON_SQL = {flag: f"coalesce(CAST(start_month IN ({', '.join(map(str, SEASON_MONTHS[s]))})"
                     f" AS INTEGER), 0)" for flag, s in SEASON_FLAGS.items()}

FEATURES_BASE_SQL = sqltext.with_dp(f"""
, dept AS (
  SELECT department_id, avg(deliveries_count) AS dept_avg_deliveries,
         stddev_samp(deliveries_count) AS dept_std_deliveries,
         CAST(coalesce(sum(deliveries_count), 0) AS BIGINT) AS dept_total_deliveries,
         {sqltext.xavg('processing_time_hours')} AS dept_avg_processing_time,
         {sqltext.xavg('deliveries_share_percentage')} AS dept_avg_share
  FROM dp GROUP BY department_id),
reg AS (
  SELECT department_region, avg(deliveries_count) AS region_avg_deliveries,
         {sqltext.xavg('processing_time_hours')} AS region_avg_processing
  FROM dp WHERE department_region IS NOT NULL GROUP BY department_region),
j AS (
  SELECT dp.*, end_period_id - start_period_id + 1 AS period_duration,
         coalesce(CAST(department_type = '{MAIN_OFFICE}' AS INTEGER), 0) AS is_main_office,
         coalesce(CAST(department_type = '{LOCAL_BRANCH}' AS INTEGER), 0) AS is_local_branch,
         coalesce(CAST(nullif(regexp_extract(parcel_max_size, '(\\d+)', 1), '') AS DOUBLE),
                  parcel_max_weight) AS parcel_volume,
         {', '.join(f'{expr} AS {flag}' for flag, expr in _SEASON_SQL.items())},
         dept.dept_avg_deliveries, dept.dept_std_deliveries, dept.dept_total_deliveries,
         dept.dept_avg_processing_time, dept.dept_avg_share,
         reg.region_avg_deliveries, reg.region_avg_processing
  FROM dp LEFT JOIN dept USING (department_id) LEFT JOIN reg USING (department_region)),
m AS (SELECT {', '.join(f'{sqltext.xavg(c)} AS m_{c}' for c in FILLED_HISTORY)} FROM j),
feats AS (
  SELECT j.* REPLACE ({', '.join(f'coalesce({c}, m_{c}) AS {c}' for c in FILLED_HISTORY)})
  FROM j, m)
""")

FORECAST_FEATURES_SQL = FEATURES_BASE_SQL + "SELECT " + ", ".join(FEATURE_COLUMNS) + " FROM feats"

FORECAST_PREPARED_SQL = (
    FEATURES_BASE_SQL + ", kept AS (SELECT * FROM feats WHERE deliveries_count IS NOT NULL),\n"
    "km AS (SELECT " + ", ".join(f"{sqltext.xavg(f'CAST({c} AS DOUBLE)')} AS m_{c}"
                                 for c in FEATURES)
    + " FROM kept)\n"
    "SELECT delivery_id, "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in FEATURES)
    + ", deliveries_count AS label FROM kept, km")


def forecast_template_sql(as_of: dt.date) -> str:
    """Reference statement of :func:`template` for a given ``as_of``."""
    month, year = next_month(as_of)
    season = next(s for s, ms in SEASON_MONTHS.items() if month in ms)
    carried = [c for c in TEMPLATE_COLUMNS if c not in GROUP_KEYS and c not in
               ("start_month", "start_year") and c not in SEASON_FLAGS]
    cols = ", ".join(f"arg_min({c}, CASE WHEN {c} IS NOT NULL THEN delivery_id END) AS {c}"
                     for c in carried)
    flags = ", ".join(f"{int(s == season)} AS {flag}" for flag, s in SEASON_FLAGS.items())
    return (FEATURES_BASE_SQL + ", g AS (SELECT " + ", ".join(GROUP_KEYS) + ", " + cols
            + " FROM feats GROUP BY " + ", ".join(GROUP_KEYS) + ")\n"
            "SELECT " + ", ".join(GROUP_KEYS[:1]) + ", " + ", ".join(GROUP_KEYS[1:]) + ", "
            + ", ".join(carried[:5]) + f", {month} AS start_month, {year} AS start_year, "
            + ", ".join(carried[5:]) + ", " + flags + " FROM g")


def forecast_baseline_by_region_sql(as_of: dt.date) -> str:
    return ("WITH t AS (" + forecast_template_sql(as_of) + ")\n"
            "SELECT coalesce(department_region, 'Unknown') AS department_region,"
            " CAST(count(*) AS BIGINT) AS forecast_rows,"
            " CAST(count(DISTINCT department_id) AS BIGINT) AS departments,"
            " CAST(sum(CAST(coalesce(greatest(0, round_even(dept_avg_deliveries, 0)), 0)"
            " AS BIGINT)) AS BIGINT) AS baseline_total"
            " FROM t GROUP BY coalesce(department_region, 'Unknown')")


def forecast_baseline_top_sql(as_of: dt.date) -> str:
    return ("WITH t AS (" + forecast_template_sql(as_of) + "),\n"
            "b AS (SELECT department_id, parcel_type_id, transport_body_type_id,"
            " coalesce(department_number, 'DEPT-' || CAST(department_id AS VARCHAR))"
            " AS department_number, CAST(coalesce(greatest(0, round_even(dept_avg_deliveries,"
            " 0)), 0) AS BIGINT) AS baseline FROM t)\n"
            "SELECT CAST(row_number() OVER (ORDER BY baseline DESC, department_id,"
            " parcel_type_id, transport_body_type_id) AS INTEGER) AS rank, * FROM b"
            " QUALIFY rank <= 10")
