"""Data contracts: rules that rows must satisfy before they are published.

    contract = Contract().expect_row_count(1).expect_in_set("currency", ["USD", "EUR"])
    contract.report(df, by=["ingest_dt"])    # one row per day and rule
    contract.enforce(df)                     # raises ContractViolationError

All rules are evaluated together in a single aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    struct,
)

from txnlake.errors import ContractViolationError
from txnlake.schema import FIELDS, TEXT_FIELDS


@dataclass(frozen=True)
class RowCount:
    """Require the row count to be within inclusive bounds. None means unbounded."""

    low: float | None
    high: float | None
    name = "row_count"

    def counted(self) -> Column:
        return lit(True)

    def accepts(self, observed: Column | int) -> Column | bool:
        high = math.inf if self.high is None else self.high
        return (observed >= (self.low or 0)) & (observed <= high)


@dataclass(frozen=True)
class ValueRule:
    """Base class for row-level rules. `counted` is true for rows that violate the rule."""

    field: str

    def accepts(self, observed: Column | int) -> Column | bool:
        return observed == 0


@dataclass(frozen=True)
class NotNull(ValueRule):
    """Require the field to be non-null. NaN and empty strings pass."""

    @property
    def name(self) -> str:
        return f"{self.field}_not_null"

    def counted(self) -> Column:
        return col(self.field).isNull()


@dataclass(frozen=True)
class InSet(ValueRule):
    """Require the field to exactly match one of the allowed values. Nulls pass."""

    allowed: tuple

    @property
    def name(self) -> str:
        return f"{self.field}_in_set"

    def counted(self) -> Column:
        value = col(self.field)
        return value.isNotNull() & ~value.isin(
            [item for item in self.allowed if item is not None]
        )


@dataclass(frozen=True)
class Between(ValueRule):
    """Require the field to be a number within inclusive bounds. Nulls pass; NaN always fails."""

    low: float | None
    high: float | None

    @property
    def name(self) -> str:
        return f"{self.field}_between"

    def counted(self) -> Column:
        value = col(self.field)
        is_violation = isnan(value)
        if self.low is not None:
            is_violation |= value < self.low
        if self.high is not None:
            is_violation |= value > self.high
        return value.isNotNull() & is_violation


Rule = RowCount | NotNull | InSet | Between


@dataclass(frozen=True)
class ValidationResult:
    """The number of rows checked and, if any rules failed, an error listing them in order."""

    rows: int
    violation: ContractViolationError | None


@dataclass(frozen=True)
class Contract:
    """An ordered list of rules. Each `expect_` method returns a copy with one rule appended."""

    rules: tuple[Rule, ...] = ()

    def expect_row_count(
        self, low: int | None = None, high: int | None = None
    ) -> Contract:
        return Contract((*self.rules, RowCount(low, high)))

    def expect_not_null(self, field: str) -> Contract:
        return Contract((*self.rules, NotNull(field)))

    def expect_in_set(self, field: str, allowed: Iterable) -> Contract:
        return Contract((*self.rules, InSet(field, tuple(allowed))))

    def expect_between(
        self, field: str, low: float | None, high: float | None
    ) -> Contract:
        return Contract((*self.rules, Between(field, low, high)))

    def broken(self, field: str | None = None) -> Column:
        """Return a predicate for rows that violate any value rule, limited to `field` if given."""
        is_violation = lit(False)
        for rule in self.rules:
            if isinstance(rule, ValueRule) and field in (None, rule.field):
                is_violation |= rule.counted()
        return is_violation

    def report(
        self, df: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
    ) -> DataFrame:
        """Return a validation report with one row per group and rule.

        The columns are `by` plus `rule_no`, `rule_name`, `observed`, `passed` and `all_passed`.
        `observed` is the row count for a row-count rule and the number of violations otherwise.
        `groups` holds the values of `by` to report, even if they have no rows.
        """
        results = [
            struct(
                lit(rule_no).alias("rule_no"),
                lit(rule.name).alias("rule_name"),
                *_rule_result_columns(rule, self.rules),
            )
            for rule_no, rule in enumerate(self.rules, start=1)
        ]
        return (
            _aggregate_rule_counts(df, self.rules, by, groups)
            .select(*by, array(*results).alias("results"))
            .withColumn("all_passed", array_min("results.passed"))
            .select(*by, inline("results"), "all_passed")
        )

    def check(
        self, df: DataFrame, by: str, groups: Iterable
    ) -> dict[object, ValidationResult]:
        """Return a validation result for each value of `by` in `groups`, including empty groups."""
        groups = list(groups)
        counts_df = _aggregate_rule_counts(
            df.filter(col(by).isin(groups)), self.rules, [by]
        )
        counts_by_group = {row[by]: row for row in counts_df.collect()}
        zero_counts = Row(size=0, counts=[0] * len(self.rules))
        return {
            group: self._outcome(counts_by_group.get(group, zero_counts))
            for group in groups
        }

    def enforce(self, df: DataFrame) -> None:
        """Raise a single `ContractViolationError` listing all failed rules, if any fail."""
        if violation := self._outcome(
            _aggregate_rule_counts(df, self.rules, []).first()
        ).violation:
            raise violation

    def _outcome(self, counts_row: Row) -> ValidationResult:
        failed = [
            f"{rule.name} ({observed} rows)"
            for rule, observed in zip(self.rules, counts_row.counts)
            if not rule.accepts(observed)
        ]
        violation = (
            ContractViolationError(f"failed rules: {'; '.join(failed)}")
            if failed
            else None
        )
        return ValidationResult(counts_row.size, violation)


# Allowed currencies and amount range for published data.
CURRENCIES = ("USD", "EUR", "GBP", "JPY")
MIN_AMOUNT, MAX_AMOUNT = 0.01, 999_999.0

STANDARD_CONTRACT = Contract(
    (
        RowCount(1, None),
        NotNull("amount"),
        NotNull("customer_id"),
        InSet("currency", CURRENCIES),
        Between("amount", MIN_AMOUNT, MAX_AMOUNT),
    )
)


def filter_conforming_rows(
    df: DataFrame, contract: Contract = STANDARD_CONTRACT
) -> DataFrame:
    """Return the rows that satisfy all value rules."""
    return df.filter(~contract.broken())


def filter_violating_rows(
    df: DataFrame, contract: Contract = STANDARD_CONTRACT
) -> DataFrame:
    """Return the rows that violate a value rule, with `bad_currency` and `bad_amount` flags."""
    flags = {f"bad_{field}": contract.broken(field) for field in ("currency", "amount")}
    return df.filter(contract.broken()).withColumns(flags)


def evaluate_declared_contracts(
    df: DataFrame, declarations: Sequence[Row], by: Sequence[str]
) -> DataFrame:
    """Evaluate user-defined contracts, declared as rows, in a single pass over the data.

    A declaration has `rule_id`, `contract_name`, `kind`, `field_name`, `min_value`, `max_value` and
    `allowed`. An invalid declaration is reported as failed with a null count instead of raising.
    """
    parsed_rules = [_parse_declared_rule(declaration) for declaration in declarations]
    unique_rules = list(dict.fromkeys(rule for rule in parsed_rules if rule))
    results = [
        struct(
            lit(declaration.rule_id).alias("rule_id"),
            lit(declaration.contract_name).alias("contract_name"),
            *_rule_result_columns(rule, unique_rules),
        )
        for declaration, rule in zip(declarations, parsed_rules)
    ]
    results_array = array(*results).cast(
        "array<struct<rule_id bigint, contract_name string, observed bigint, passed boolean>>"
    )
    contract_window = Window.partitionBy(*by, "contract_name")
    return (
        _aggregate_rule_counts(df, unique_rules, by)
        .select(*by, inline(results_array))
        .withColumn("contract_passed", F.min("passed").over(contract_window))
    )


def _parse_declared_rule(declaration: Row) -> Rule | None:
    kind = declaration.kind
    field = declaration.field_name
    if kind == "row_count":
        return RowCount(declaration.min_value, declaration.max_value)
    if kind == "not_null" and field in FIELDS:
        return NotNull(field)
    if kind == "in_set" and field in TEXT_FIELDS and declaration.allowed is not None:
        return InSet(field, tuple(declaration.allowed))
    if kind == "between" and field in FIELDS and field not in TEXT_FIELDS:
        return Between(field, declaration.min_value, declaration.max_value)
    return None


def _aggregate_rule_counts(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its row count (`size`) and an array of per-rule `counts`."""
    counts = array(*(count_if(rule.counted()) for rule in rules))
    counts_df = df.groupBy(*by).agg(count("*").alias("size"), counts.alias("counts"))
    if groups is None:
        return counts_df
    return groups.select(*by).distinct().join(counts_df, list(by), "left")


def _rule_result_columns(
    rule: Rule | None, rules: Sequence[Rule]
) -> tuple[Column, Column]:
    """Build the `observed` and `passed` columns for a rule given to `_aggregate_rule_counts`."""
    if rule is None:
        return lit(None).alias("observed"), lit(False).alias("passed")
    observed = expr(f"coalesce(counts[{rules.index(rule)}], 0)")
    return observed.alias("observed"), rule.accepts(observed).alias("passed")
