"""Row-level validation that rejects invalid rows with a reason, and table-level key integrity checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REASON = "reason"


class OnError(StrEnum):
    """How a load handles rows that violate a rule."""

    QUARANTINE = "quarantine"
    FAIL = "fail"


class DataQualityError(Exception):
    """Raised when data violates an enforced quality rule."""


@dataclass(frozen=True)
class Rule:
    """A rejection reason and the SQL predicate that matches invalid rows. A row passes if the predicate is null."""

    reason: str
    broken_when: str

    @property
    def verdict(self) -> str:
        """SQL expression that evaluates to the reason for an invalid row, and to null otherwise."""
        return f"IF({self.broken_when}, '{self.reason}', NULL)"


def required(*columns: str) -> tuple[Rule, ...]:
    """Build a not-null rule for each column. Empty strings pass."""
    return tuple(
        Rule(f"missing_{column.lstrip('_')}", f"`{column}` IS NULL")
        for column in columns
    )


def not_negative(*columns: str) -> tuple[Rule, ...]:
    return tuple(Rule(f"negative_{column}", f"`{column}` < 0") for column in columns)


def in_range(column: str, min_value: int, max_value: int) -> Rule:
    return Rule(
        f"{column}_out_of_range", f"`{column}` NOT BETWEEN {min_value} AND {max_value}"
    )


def check(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``reason`` column for the first rule each row violates, null for valid rows."""
    return df.selectExpr(
        "*", f"coalesce({', '.join(rule.verdict for rule in rules)}) AS {REASON}"
    )


def filter_accepted(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`check`, without the ``reason`` column."""
    return checked_df.filter(f"{REASON} IS NULL").drop(REASON)


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed :func:`check`, with their rejection reason."""
    return checked_df.filter(f"{REASON} IS NOT NULL")


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule. Unlike a filter on ``reason``, this allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"({rule.broken_when}) IS NOT TRUE" for rule in rules)
    )


def filter_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate a rule, with their reason. Null checks skip Parquet files that have no nulls."""
    return check(
        df.filter(" OR ".join(f"({rule.broken_when})" for rule in rules)), rules
    )


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule it violates, with the reason in the ``rule`` column."""
    reasons_sql = ", ".join(rule.verdict for rule in rules)
    return df.selectExpr(f"explode(array_compact(array({reasons_sql}))) AS rule", "*")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return df.groupBy(*key).agg(F.expr("count(*) AS row_count")).filter("row_count > 1")


def find_orphan_keys(
    child_df: DataFrame, fk_col: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null ``fk_col`` values that have no parent as ``missing_key``, with their ``child_rows`` count."""
    child_keys_df = child_df.groupBy(F.col(fk_col).alias("missing_key")).agg(
        F.expr("count(*) AS child_rows")
    )
    parent_keys_df = parent_df.selectExpr(f"`{parent_key}` AS missing_key")
    return child_keys_df.filter("missing_key IS NOT NULL").join(
        parent_keys_df, "missing_key", "left_anti"
    )


def fail_on_any(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with a sample row if ``violations_df`` is not empty."""
    sample_row = violations_df.first()
    if sample_row is not None:
        raise DataQualityError(f"{message}: {sample_row.asDict()}")
