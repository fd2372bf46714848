"""Model scoring for batch and streaming DataFrames using native column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, get, lit, when

from txnlake.ml.features import with_category_lookup
from txnlake.ml.model import LogisticModel
from txnlake.operators.requests import validate

DECISION_THRESHOLD = 0.5
PREDICTION_COLUMNS = ("model_dt", "high_value_score", "pred_is_high_value")
PREDICTION_COLUMNS_SCHEMA = (
    "model_dt string, high_value_score double, pred_is_high_value int"
)


def with_margin(
    df: DataFrame, models: Sequence[LogisticModel], model_index: Column | None = None
) -> DataFrame:
    """Add `margin`, the log-odds of being high-value, computed from the models' feature columns.

    `model_index` selects the model for each row; a null index means no model. All models must use
    the same feature lists.
    """

    def select_coefficient(values: list[float]) -> Column:
        return lit(values[0]) if model_index is None else get(lit(values), model_index)

    spec = models[0].spec
    margin = select_coefficient([model.intercept for model in models])
    joined_df = df
    for index, name in enumerate(spec.numeric):
        coefficients = [
            model.weights[index] / model.encoding.divisors[index] for model in models
        ]
        margin += select_coefficient(coefficients) * col(name)
    for index, name in enumerate(spec.categorical):
        weights = [
            {
                value: model.weights[pos]
                for value, pos in model.encoding.positions(index).items()
            }
            for model in models
        ]
        joined_df = with_category_lookup(
            joined_df, name, weights, f"_weight{index}", "double", model_index
        )
        margin += coalesce(f"_weight{index}", lit(0.0))
    return joined_df.select(*df.columns, margin.alias("margin"))


def with_prediction(df: DataFrame) -> DataFrame:
    """Replace `margin` with `high_value_score` and `pred_is_high_value`."""
    probability = 1 / (1 + exp(-col("margin")))
    prediction = (col("high_value_score") >= DECISION_THRESHOLD).cast("int")
    return (
        df.withColumn("high_value_score", probability)
        .withColumn("pred_is_high_value", prediction)
        .drop("margin")
    )


def score(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Add `PREDICTION_COLUMNS`: the model's training date, the score and the prediction."""
    dated_df = df.withColumn("model_dt", lit(model.dt).cast("string"))
    return with_prediction(with_margin(dated_df, [model]))


def validate_and_score_requests(
    requests_df: DataFrame, model: LogisticModel
) -> DataFrame:
    """Add `valid`, `errors` and `PREDICTION_COLUMNS`. Predictions are null for invalid requests."""
    scored_df = score(validate(requests_df), model)
    return scored_df.withColumns(
        {name: when(col("valid"), col(name)) for name in PREDICTION_COLUMNS}
    )
