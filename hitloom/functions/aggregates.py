"""Aggregates and ratios shared by the operators. All aggregates support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

REPORT_DECIMALS = 4


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def first_in_session(col_name: str) -> Column:
    """Return the first non-null value of a column, ordered by ``hit_number``."""
    return expr(f"min_by({col_name}, if({col_name} IS NULL, NULL, hit_number))")


def last_in_session(col_name: str) -> Column:
    """Return the last non-null value of a column, ordered by ``hit_number``."""
    return expr(f"max_by({col_name}, if({col_name} IS NULL, NULL, hit_number))")


def any_transaction() -> Column:
    """Return whether any hit in the group has a transaction."""
    return expr("coalesce(max(transactions), 0) > 0")


def has_multiple_values(col_name: str) -> Column:
    """Return whether the group has multiple distinct values, including null, without shuffling those values."""
    return expr(
        f"count({col_name}) > 0 AND (count({col_name}) < count(*) OR min({col_name}) != max({col_name}))"
    )
