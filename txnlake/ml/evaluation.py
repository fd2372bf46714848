"""Model evaluation on held-out data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    row_number,
    when,
)

from txnlake.ml.features import DEFAULT_FEATURES, FeatureSpec
from txnlake.ml.model import LogisticModel
from txnlake.ml.scoring import score, with_margin
from txnlake.ml.training import fit_regularization_path
from txnlake.schema import METRIC_KEYS

REGULARIZATION_STRENGTHS = (0.01, 0.1, 1.0, 10.0)


def backtest(
    df: DataFrame, model: LogisticModel, group_cols: Sequence[str] = ("dt",)
) -> DataFrame:
    """Score `df` and compute classification counts, accuracy and Brier score per group."""
    is_positive = model.spec.is_positive()
    predicted_positive = col("pred_is_high_value") == 1
    return (
        score(df, model)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            count_if(is_positive).alias("positives"),
            count_if(predicted_positive & is_positive).alias("true_positives"),
            count_if(predicted_positive & ~is_positive).alias("false_positives"),
            avg((predicted_positive == is_positive).cast("int")).alias("accuracy"),
            avg((col("high_value_score") - is_positive.cast("int")) ** 2).alias(
                "brier"
            ),
        )
    )


def compare_strengths(
    train_df: DataFrame,
    validation_df: DataFrame,
    strengths: Sequence[float] = REGULARIZATION_STRENGTHS,
    spec: FeatureSpec = DEFAULT_FEATURES,
) -> DataFrame:
    """Return the mean validation `log_loss` per candidate strength `c`, flagging the lowest as `best`.

    All candidates are trained in the same passes and evaluated in one pass over the validation data.
    """
    models = fit_regularization_path(train_df, strengths, spec)
    exploded_df = validation_df.select(
        "*", posexplode(lit(list(strengths))).alias("index", "c")
    )
    # Log loss is the softplus of the margin toward the wrong class, in a form that avoids overflow.
    error_margin = when(spec.is_positive(), -col("margin")).otherwise(col("margin"))
    loss = greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(error_margin)))
    # This window only processes one row per candidate.
    rank_window = Window.partitionBy("validation_rows").orderBy("log_loss", "c")
    return (
        with_margin(exploded_df, models, col("index"))
        .groupBy((col("index") + 1).alias("candidate"), "c")
        .agg(
            lit(models[0].training_rows).cast("bigint").alias("training_rows"),
            count("*").alias("validation_rows"),
            avg(loss).alias("log_loss"),
        )
        .withColumn("best", row_number().over(rank_window) == 1)
    )


def summarize_predictions(
    predictions: DataFrame,
    group_cols: Sequence[str] = METRIC_KEYS,
    spec: FeatureSpec = DEFAULT_FEATURES,
) -> DataFrame:
    """Return the row count, actual and predicted high-value counts, and mean score per group."""
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("scored_rows"),
        count_if(spec.is_positive()).alias("high_value_count"),
        F.sum("pred_is_high_value").alias("predicted_count"),
        avg("high_value_score").alias("mean_score"),
    )
