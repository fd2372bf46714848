"""Training, storing, applying and judging the high-value classifier.

Where the training rows don't have both classes, a query logs that and returns no rows.
"""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unwrap_udt

from txnlake import schema
from txnlake.errors import EmptyDay, Untrainable
from txnlake.lake import Lake
from txnlake.ml import evaluation, replay
from txnlake.ml.features import FeatureSpec, fit_encoding
from txnlake.ml.registry import CURRENT_SLOT
from txnlake.ml.scoring import PREDICTION_COLUMNS, PREDICTION_COLUMNS_SCHEMA, score
from txnlake.ml.training import fit
from txnlake.plans.models import (
    predict_day,
    rescore_all,
    score_requests,
    train_day,
    train_days,
)
from txnlake.queries.inputs import (
    create_history_lake,
    get_latest_landing_day,
    create_lake,
    read,
)
from txnlake.session import collect_distinct_days, create_local_df

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

# Without the amount, the label can't be read off a feature.
FEATURES_WITHOUT_AMOUNT = FeatureSpec(
    ("item_count",), ("payment_method", "country", "currency")
)

_TERM_SCHEMA = "term string, divisor double, weight double"
_SINGLE_DAY_TERMS_SCHEMA = f"{_TERM_SCHEMA}, model_dt string, training_rows bigint"
_DAILY_TERMS_SCHEMA = f"model_dt string, {_TERM_SCHEMA}, training_rows bigint"
_CONVERGED_TERMS_SCHEMA = (
    f"{_TERM_SCHEMA}, training_rows bigint, iterations int, objective double"
)


def empty_if_untrainable(columns: str) -> Callable[[Query], Query]:
    """Make a query return no rows, with the given columns, if its model can't be trained."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except (EmptyDay, Untrainable) as error:
                log.warning("%s has no model to work with: %s", query.__name__, error)
                return create_local_df(spark, [], columns)

        return guarded

    return decorate


def create_trained_lake(spark: SparkSession, data_dir: str) -> tuple[Lake, str]:
    """A lake over the history with a saved model, and its training day: the last landing day."""
    lake = create_history_lake(spark, data_dir)
    return lake, train_day(lake, get_latest_landing_day(lake.processed.read())).dt


@empty_if_untrainable(_SINGLE_DAY_TERMS_SCHEMA)
def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the latest day, and list the terms of the model as loaded back from storage."""
    lake, _ = create_trained_lake(spark, data_dir)
    model = lake.models.load()
    rows = ((*term, model.dt, model.training_rows) for term in model.terms())
    return create_local_df(spark, rows, _SINGLE_DAY_TERMS_SCHEMA)


def train_daily_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model for every landing day's date, and list all their terms."""
    lake = create_history_lake(spark, data_dir)
    models = train_days(
        lake, collect_distinct_days(lake.processed.read(), "ingest_dt")
    ).models.values()
    rows = (
        (model.dt, *term, model.training_rows)
        for model in models
        for term in model.terms()
    )
    return create_local_df(spark, rows, _DAILY_TERMS_SCHEMA)


@empty_if_untrainable(_CONVERGED_TERMS_SCHEMA)
def train_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit to convergence on the whole history; list the terms, passes used and final objective."""
    model = fit(read(spark, data_dir, "processed_history"))
    figures = (model.training_rows, model.iterations, model.objective)
    return create_local_df(
        spark, ((*term, *figures) for term in model.terms()), _CONVERGED_TERMS_SCHEMA
    )


@empty_if_untrainable(
    "item_count int, payment_method string, country string, currency string, row_count bigint, "
    "high_value_count bigint, high_value_score double, pred_is_high_value int"
)
def train_custom_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the amount, and score each combination of the loaded model's own features."""
    history = read(spark, data_dir, "processed_history")
    registry = create_lake(spark).models
    registry.save(fit(history, FEATURES_WITHOUT_AMOUNT))
    model = registry.load()
    combinations = history.groupBy(*model.spec.numeric, *model.spec.categorical).agg(
        count("*").alias("row_count"),
        count_if(model.spec.is_positive()).alias("high_value_count"),
    )
    return score(combinations, model).drop("model_dt")


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save models for the last two days; show their slots, the current one and an empty one."""
    lake = create_history_lake(spark, data_dir)
    days = collect_distinct_days(lake.processed.read(), "ingest_dt")[-2:]
    train_days(lake, days)
    return lake.models.describe([*days, CURRENT_SLOT, "missing"])


@empty_if_untrainable(
    "transaction_id string, ingest_ts timestamp, is_high_value int, amount_scaled double, "
    "item_count_scaled double, method_position int, country_position int, width int"
)
def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding on the latest day, and describe the label and vector of every row."""
    history = read(spark, data_dir, "processed_history")
    encoding = fit_encoding(
        history.filter(col("dt") == get_latest_landing_day(history))
    )
    methods, countries, end = encoding.offsets

    def first_entry(start: int, stop: int) -> str:
        return f"get(filter(entries, e -> e.position >= {start} AND e.position < {stop}), 0)"

    # A sparse vector lists its positions and a dense one doesn't. Neither is expanded here.
    entry = "struct(coalesce(vector.indices[n], n) AS position, x AS value)"
    entries = f"filter(transform(vector.values, (x, n) -> {entry}), e -> e.value <> 0)"
    vectors = encoding.vectorize(history).withColumn("vector", unwrap_udt("features"))
    return vectors.withColumn("entries", expr(entries)).selectExpr(
        "transaction_id",
        "ingest_ts",
        "is_high_value",
        f"coalesce({first_entry(0, 1)}.value, 0) AS amount_scaled",
        f"coalesce({first_entry(1, 2)}.value, 0) AS item_count_scaled",
        f"{first_entry(methods, countries)}.position AS method_position",
        f"{first_entry(countries, end)}.position AS country_position",
        "coalesce(vector.size, size(vector.values)) AS width",
    )


FEATURE_MATRIX_SQL = """
    SELECT transaction_id, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
        (amount >= 200)::INTEGER AS is_high_value,
        amount / if(amount_spread = 0, 1, amount_spread) AS amount_scaled,
        item_count / if(item_spread = 0, 1, item_spread) AS item_count_scaled,
        (1 + list_position(methods, payment_method))::INTEGER AS method_position,
        (1 + len(methods) + list_position(countries, country))::INTEGER AS country_position,
        (2 + len(methods) + len(countries))::INTEGER AS width
    FROM processed_history, (
        SELECT stddev_pop(amount) AS amount_spread, stddev_pop(item_count) AS item_spread,
            list(DISTINCT payment_method ORDER BY payment_method) AS methods,
            list(DISTINCT country ORDER BY country) AS countries
        FROM processed_history WHERE dt = (SELECT max(ingest_dt) FROM processed_history)
        HAVING count(*) > 0)"""


@empty_if_untrainable(schema.PREDICTIONS)
def batch_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the latest day, score it with the saved model, and read its predictions back."""
    lake, day = create_trained_lake(spark, data_dir)
    predict_day(lake, day, mirror=create_lake(spark))
    return lake.predictions.read()


@empty_if_untrainable(
    "dt string, country string, payment_method string, scored_rows bigint, "
    "high_value_count bigint, predicted_count bigint, mean_score double"
)
def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every stored day with the latest day's model, and summarise what was written."""
    lake, _ = create_trained_lake(spark, data_dir)
    rescore_all(lake)
    return evaluation.summarize_predictions(lake.predictions.read())


@empty_if_untrainable(f"request_id bigint, valid boolean, {PREDICTION_COLUMNS_SCHEMA}")
def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logged requests, and answer the valid ones with the latest day's model."""
    lake, _ = create_trained_lake(spark, data_dir)
    answers = score_requests(lake, read(spark, data_dir, "score_requests"))
    return answers.select("request_id", "valid", *PREDICTION_COLUMNS)


def score_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged request with the model that was current when it arrived."""
    models = replay.train_models_by_run(read(spark, data_dir, "processed_history"))
    answers = replay.score_as_of(read(spark, data_dir, "score_requests"), models)
    return answers.select(
        "request_id", "model_dt", "model_ts", "high_value_score", "pred_is_high_value"
    )


@empty_if_untrainable(
    "dt string, row_count bigint, positives bigint, true_positives bigint, "
    "false_positives bigint, accuracy double, brier double"
)
def evaluate_later_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the first day's model on every later day, to see whether it decays."""
    history = read(spark, data_dir, "processed_history")
    first_day = history.agg(F.min("ingest_dt")).first()[0]
    model = fit(history.filter(col("dt") == first_day))
    return evaluation.backtest(history.filter(col("dt") > first_day), model)


@empty_if_untrainable(
    "candidate int, c double, training_rows bigint, validation_rows bigint, "
    "log_loss double, best boolean"
)
def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare penalty strengths, training before the last landing day and validating from it on."""
    history = read(spark, data_dir, "processed_history")
    is_earlier = col("dt") < get_latest_landing_day(history)
    return evaluation.compare_strengths(
        history.filter(is_earlier), history.filter(~is_earlier)
    )
