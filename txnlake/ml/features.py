"""Feature definitions, scaling and one-hot encoding for the classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    lit,
    stddev_pop,
)

from txnlake.errors import Untrainable
from txnlake.schema import HIGH_VALUE_THRESHOLD
from txnlake.session import create_lookup_df


@dataclass(frozen=True)
class FeatureSpec:
    """Feature columns and label definition. The label is 1 if the amount is at least `threshold`."""

    numeric: tuple[str, ...] = ("amount", "item_count")
    categorical: tuple[str, ...] = ("payment_method", "country")
    threshold: float = HIGH_VALUE_THRESHOLD
    label: str = "is_high_value"

    def is_positive(self) -> Column:
        return col("amount") >= self.threshold

    def with_label(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.label, self.is_positive().cast("int"))


DEFAULT_FEATURES = FeatureSpec()


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted encoding: numeric features divided by `divisors`, followed by one-hot indicators.

    Categories are sorted bytewise and none is dropped. An unseen value is encoded as all zeros.
    """

    spec: FeatureSpec
    divisors: tuple[float, ...]
    categories: tuple[tuple[str, ...], ...]

    @property
    def offsets(self) -> list[int]:
        """The start index of each categorical feature's indicators, followed by the vector length."""
        return list(accumulate(map(len, self.categories), initial=len(self.divisors)))

    @property
    def width(self) -> int:
        return self.offsets[-1]

    @property
    def terms(self) -> list[str]:
        """The feature names, in vector order."""
        pairs = zip(self.spec.categorical, self.categories)
        indicators = [f"{name}={value}" for name, values in pairs for value in values]
        return [*self.spec.numeric, *indicators]

    def positions(self, feature_idx: int) -> dict[str, int]:
        """Map each value of a categorical feature to its index in the feature vector."""
        values = self.categories[feature_idx]
        return {
            value: index
            for index, value in enumerate(values, start=self.offsets[feature_idx])
        }

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the label and `features`, a Spark ML vector."""
        encoded, input_cols = df, []
        for name, divisor in zip(self.spec.numeric, self.divisors):
            input_cols.append(f"_scaled_{name}")
            encoded = encoded.withColumn(input_cols[-1], col(name) / divisor)
        for name, values in zip(self.spec.categorical, self.categories):
            input_cols.append(f"_indicators_{name}")
            category_to_index = {value: index for index, value in enumerate(values)}
            # Unseen values get the last index, which the encoder drops.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
            encoded = with_category_lookup(
                encoded, name, [category_to_index], "_index", "int"
            ).withColumn("_index", coalesce("_index", lit(len(values))))
            encoded = encoded.withMetadata("_index", metadata)
            encoder = OneHotEncoder(
                inputCol="_index", outputCol=input_cols[-1], dropLast=True
            )
            encoded = encoder.fit(encoded).transform(encoded).drop("_index")
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded)
        return self.spec.with_label(assembled.select(*df.columns, "features"))


@dataclass(frozen=True)
class TrainingProfile:
    """The fitted encoding and summary statistics of a training set, computed in one pass."""

    encoding: FeatureEncoding
    means: tuple[float, ...]
    rows: int
    positives: int
    incomplete: int

    @property
    def obstacle(self) -> str | None:
        """The reason a classifier can't be fitted to this data, or None if it can."""
        if self.incomplete:
            return f"{self.incomplete} rows have a null or non-finite feature"
        if self.positives in (0, self.rows):
            return f"all {self.rows} rows are of one class"
        return None


def profile_groups(
    df: DataFrame, spec: FeatureSpec, group_key: Column
) -> dict[object, TrainingProfile]:
    """Profile each group of rows and fit its encoding, in a single aggregation.

    Divisors are population standard deviations, or 1 for a constant feature. The collected result
    has about one row per model coefficient.
    """
    numeric_cols = [f"x{index}" for index in range(len(spec.numeric))]
    categorical_cols = [f"c{index}" for index in range(len(spec.categorical))]
    features = df.select(
        group_key.alias("key"),
        spec.is_positive().alias("positive"),
        *(
            col(name).cast("double").alias(x)
            for name, x in zip(spec.numeric, numeric_cols)
        ),
        *(
            col(name).cast("string").alias(c)
            for name, c in zip(spec.categorical, categorical_cols)
        ),
    )
    invalid_conditions = [
        f"{name} IS NULL" for name in ("positive", *numeric_cols, *categorical_cols)
    ]
    invalid_conditions += [f"abs({x}) >= double('Infinity')" for x in numeric_cols]
    summary = features.groupingSets(
        [["key"], *(["key", c] for c in categorical_cols)], "key", *categorical_cols
    ).agg(
        (grouping_id() == 2 ** len(categorical_cols) - 1).alias("is_whole"),
        count("*").alias("rows"),
        count_if("positive").alias("positives"),
        expr(f"count_if({' OR '.join(invalid_conditions)})").alias("incomplete"),
        array(*map(avg, numeric_cols)).alias("means"),
        array(*map(stddev_pop, numeric_cols)).alias("deviations"),
    )
    summary_rows = summary.collect()

    categories_by_group = {
        row.key: {c: [] for c in categorical_cols}
        for row in summary_rows
        if row.is_whole
    }
    for row in summary_rows:
        for c in categorical_cols:
            if row[c] is not None:
                categories_by_group[row.key][c].append(row[c])
    return {
        row.key: TrainingProfile(
            FeatureEncoding(
                spec,
                tuple(stddev or 1.0 for stddev in row.deviations),
                tuple(
                    tuple(sorted(values))
                    for values in categories_by_group[row.key].values()
                ),
            ),
            tuple(row.means),
            row.rows,
            row.positives,
            row.incomplete,
        )
        for row in summary_rows
        if row.is_whole
    }


def fit_encoding(
    df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
) -> FeatureEncoding:
    """Fit scaling and category encoding to all the given rows."""
    profiles = profile_groups(df, spec, lit(0))
    if not profiles:
        raise Untrainable("there are no rows to fit an encoding to")
    return profiles[0].encoding


def with_category_lookup(
    df: DataFrame,
    feature_col: str,
    mappings: Sequence[dict],
    output_col: str,
    output_type: str,
    mapping_idx: Column | None = None,
) -> DataFrame:
    """Add `output_col` by looking up each row's category in a mapping; null if there is no match.

    With several mappings, `mapping_idx` selects the one that applies to each row.
    """
    entries = (
        (index, *entry)
        for index, mapping in enumerate(mappings)
        for entry in mapping.items()
    )
    lookup_df = create_lookup_df(
        df.sparkSession,
        entries,
        f"_table int, _category string, {output_col} {output_type}",
    )
    join_condition = col(feature_col).cast("string") == col("_category")
    if mapping_idx is not None:
        join_condition &= mapping_idx == col("_table")
    return df.join(lookup_df, join_condition, "left").drop("_table", "_category")
