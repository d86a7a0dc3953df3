"""Declarative data quality rules. A rule passes when it has no violations."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.frames import stack_variants


class Rule(ABC):
    """A data quality check on a single column or a composite key."""

    name: ClassVar[str]
    column: str

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per violation."""


class RowRule(Rule):
    """A rule that is evaluated on each row independently."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails())


@dataclass(frozen=True)
class NotNull(RowRule):
    """Values must not be null. Empty strings pass."""

    name = "not_null"
    column: str

    def fails(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedRange(RowRule):
    """Values must be between ``least`` and ``greatest``, inclusive. Nulls pass."""

    name = "accepted_range"
    column: str
    least: float
    greatest: float

    def fails(self) -> Column:
        return ~F.col(self.column).between(self.least, self.greatest)


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Values must appear in ``accepted``, a single-column DataFrame of any size. Nulls pass."""

    name = "accepted_values"
    column: str
    accepted: DataFrame

    def violations(self, df: DataFrame, weight: str | None = None) -> DataFrame:
        """Return each invalid value with its ``row_count``, summing the ``weight`` column if given."""
        row_count = (F.sum(weight) if weight else F.count("*")).alias("row_count")
        value_counts_df = (
            df.filter(F.isnotnull(self.column)).groupBy(self.column).agg(row_count)
        )
        return value_counts_df.join(
            self.accepted.toDF(self.column).distinct(), self.column, "left_anti"
        )


@dataclass(frozen=True)
class UniqueCombination(Rule):
    """The combination of ``columns`` must be unique. Nulls compare as equal."""

    name = "unique_combination"
    columns: Sequence[str]

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate key with its ``row_count``."""
        key_counts_df = df.groupBy(*self.columns).agg(F.count("*").alias("row_count"))
        return key_counts_df.filter("row_count > 1")


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> list[int]:
    """Count each rule's violations in a single query. Row-level rules share one scan."""
    row_rule_aggs = {
        index: {"failures": F.count_if(rule.fails())}
        for index, rule in enumerate(rules)
        if isinstance(rule, RowRule)
    }
    count_dfs = (
        [df.select(stack_variants("rule_no", row_rule_aggs))] if row_rule_aggs else []
    )
    count_dfs += [
        rule.violations(df).select(F.lit(index), F.count("*"))
        for index, rule in enumerate(rules)
        if index not in row_rule_aggs
    ]
    if not count_dfs:
        return []
    return [
        failures for _, failures in sorted(reduce(DataFrame.union, count_dfs).collect())
    ]
