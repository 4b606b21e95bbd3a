"""Forecast jobs: train and save the model, or load it, then forecast.

The fitted pipeline is saved in the warehouse's store (see
:class:`parcelsight.sources.store.Store`) and reused by later forecasts; a
forecast without a saved model trains one first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelsight.operators import forecast, labels
from parcelsight.sources import extracts
from parcelsight.sources.store import Store, new_stamp, stored_copy
from parcelsight.sources.warehouse import Warehouse

MODEL_NAME = "delivery_forecast"
TEXT_MODEL_NAME = "delivery_forecast_with_text"

# Parts that the training rows are dealt to.  The bootstrap samples, and so the
# forest, depend on it; large clusters may want more parts.
TRAIN_PARTITIONS = 64

_loaded: dict[str, PipelineModel] = {}


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return forecast.features(extracts.delivery_periodic(Warehouse(spark, root)))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    # Histories, gaps and cuts go over the rows several times, so their joins are done
    # once.  The copies hold only what the features are made of, and the features.
    rows = extracts.delivery_periodic(Warehouse(spark, root)).select(*forecast.FEATURE_SOURCES)
    features = forecast.features(stored_copy(rows, "forecast-rows")).select("delivery_id", forecast.TARGET, *forecast.FEATURES)
    return forecast.split(forecast.prepared(stored_copy(features, "forecast-features")))


def train(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """Fit scaler and forest on the training side, evaluate both sides, save.

    Returns the model and its one-row metrics (already computed).
    """
    rows = split_rows(spark, root)
    model = forecast.fit(rows.where(~F.col("is_test")), partitions=TRAIN_PARTITIONS)
    metrics = forecast.evaluate(model, rows).collect()
    path = Store(spark, root).model_path(MODEL_NAME)
    model.write().overwrite().save(path)
    _loaded[path] = model
    schema = "train_rows bigint, test_rows bigint, train_r2 double, test_r2 double, " \
             "mae double, mse double, rmse double"
    return model, spark.createDataFrame(metrics, schema)


def backtest_run(spark: SparkSession, root: str) -> DataFrame:
    """Train on the earlier years and compare the newest year's forecast with what
    was delivered, per month; no rows if there is only one year."""
    rows = extracts.delivery_periodic(Warehouse(spark, root)).where(F.col(forecast.TARGET).isNotNull())
    newest = rows.agg(F.max("start_year")).first()[0]
    past = rows.where(F.col("start_year") < F.lit(newest))
    if past.isEmpty():
        return spark.createDataFrame(
            [], "start_year int, start_month int, test_rows bigint, actual_deliveries bigint,"
                " predicted_deliveries double, model_mae double, baseline_mae double")
    model = forecast.fit(forecast.prepared(forecast.features(past)), partitions=TRAIN_PARTITIONS)
    return forecast.backtest(model, past, rows.where(F.col("start_year") == newest))


def save_text_model(store: Store, model: PipelineModel, codes: DataFrame) -> str:
    """Save a model with the codes of its text columns; both become visible together."""
    stamp = new_stamp()
    path = store.model_path(f"{TEXT_MODEL_NAME}/{stamp}")
    codes.write.parquet(f"{path}/codes")
    model.save(f"{path}/pipeline")
    store.commit("model", TEXT_MODEL_NAME, None, stamp, 0, 0)
    return stamp


def load_text_model(store: Store) -> tuple[PipelineModel, DataFrame]:
    """The newest saved model with text columns, and its codes."""
    stamp = store.newest_stamp("model", TEXT_MODEL_NAME)
    if stamp is None:
        raise LookupError(f"no saved model {TEXT_MODEL_NAME}")
    path = store.model_path(f"{TEXT_MODEL_NAME}/{stamp}")
    return PipelineModel.load(f"{path}/pipeline"), store.spark.read.parquet(f"{path}/codes")


def text_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Train on all years but the newest with text columns as inputs, save the model
    with their codes, and store its predictions for the newest year's rows.

    Returns every label's code and its number of training and new rows; no rows if
    there is only one year.
    """
    store = Store(spark, root)
    rows = extracts.delivery_periodic(Warehouse(spark, root)).where(F.col(forecast.TARGET).isNotNull())
    is_new = F.col("start_year") == F.lit(rows.agg(F.max("start_year")).first()[0])
    past = rows.where(~is_new)
    if past.isEmpty():
        return spark.createDataFrame([], "column_name string, label string, code int, is_known boolean,"
                                         " training_rows bigint, new_rows bigint")
    codes = labels.with_codes(labels.label_counts(rows, is_new)).checkpoint()
    keys = [k for k in labels.TEXT_COLUMNS if k not in forecast.FEATURES]
    inputs = forecast.FEATURES + labels.ALL_TEXT_COLUMNS
    training = labels.encoded(forecast.prepared(forecast.features(past), keys + labels.ALL_TEXT_COLUMNS), codes)
    save_text_model(store, forecast.fit(training, partitions=TRAIN_PARTITIONS, inputs=inputs), codes)

    model, codes = load_text_model(store)
    known = labels.encoded(forecast.features(rows.where(is_new), history=past), codes)
    scored = model.transform(known.select("delivery_id", F.col(forecast.TARGET).alias("actual_deliveries"),
                                          *[F.col(c).cast("double").alias(c) for c in inputs]))
    predicted = F.greatest(F.lit(0.0), F.col("prediction"))
    store.write_result("forecast_with_text", "forecast", scored.select(
        "delivery_id", "actual_deliveries", predicted.alias("predicted_deliveries")), new_stamp())
    return codes.select("column_name", "label", "code", (F.col("training_rows") > 0).alias("is_known"), "training_rows", "new_rows")


def load_or_train(spark: SparkSession, root: str) -> PipelineModel:
    path = Store(spark, root).model_path(MODEL_NAME)
    if path in _loaded:
        return _loaded[path]
    try:
        model = PipelineModel.load(path)
    except Exception:
        model, _ = train(spark, root)
    _loaded[path] = model
    return model


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each of the 19 features, ranked (ties by name)."""
    pairs = forecast.feature_importance(load_or_train(spark, root))
    ordered = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(name, value, i + 1) for i, (name, value) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def template(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    rows = extracts.delivery_periodic(Warehouse(spark, root)).select(*forecast.FEATURE_SOURCES, *forecast.LABEL_COLUMNS)
    return forecast.template(forecast.features(stored_copy(rows, "template-rows")), as_of)


def predictions(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return forecast.predict(load_or_train(spark, root), template(spark, root, as_of))


def next_month_run(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Forecast next month with the saved model (training one if none is
    saved), store predictions and roll-ups under a run stamp, and summarise."""
    store = Store(spark, root)
    stamp = new_stamp()
    pred = predictions(spark, root, as_of).persist()
    try:
        store.write_result("forecast_next_month", "forecast", pred, stamp)
        store.write_result("forecast_rollups", "forecast", forecast.rollups(pred), stamp)
        month, year = forecast.next_month(as_of)
        summary = pred.agg(F.count(F.lit(1)).alias("forecast_rows"),
                           F.count_distinct("department_id").alias("departments"),
                           F.coalesce(F.sum("predicted_deliveries"), F.lit(0))
                           .cast("bigint").alias("total_predicted")).collect()[0]
    finally:
        pred.unpersist()
    return spark.createDataFrame(
        [(month, year, summary["forecast_rows"], summary["departments"],
          summary["total_predicted"])],
        "forecast_month int, forecast_year int, forecast_rows bigint, departments bigint, "
        "total_predicted bigint")
