"""Sums, ratios and conditional expressions with consistent null handling across reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

from tillworks.schemas import CENTS, MONEY_TOTAL


def money_sum(amount: Column | str, decimal_type: str = MONEY_TOTAL) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount), decimal_type)


def money_or_zero(amount: Column | str, decimal_type: str = MONEY_TOTAL) -> Column:
    """Cast an amount to `decimal_type`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(decimal_type)


def sum_counts(count: Column | str) -> Column:
    """Return the sum of the non-null counts, or 0 if there are none."""
    return count_or_zero(F.sum(count))


def count_or_zero(count: Column | str) -> Column:
    """Cast a count to bigint, replacing null with 0."""
    return coalesce(count, lit(0)).cast("bigint")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, in a type narrow enough to multiply two such values exactly."""
    return (amount * 100).cast(CENTS)


def divide_cents(cents: Column, divisor: Column) -> Column:
    """Divide integer cents by a positive integer and return an amount rounded half away from zero.

    Decimal division would round once to its own scale and again to cents; this rounds only once.
    The result is null if the divisor is 0.
    """
    rounded = call_function(
        "div", 2 * F.abs(cents) + divisor, 2 * nullif(divisor, lit(0))
    )
    return (when(cents < 0, -rounded).otherwise(rounded).cast(CENTS) / 100).cast(
        MONEY_TOTAL
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise` if none matches."""
    return coalesce(
        *[when(condition, label) for label, condition in rules.items()], lit(otherwise)
    )


def case_by_value(col_name: str, cases: Mapping[str, Column]) -> Column:
    """Return the expression mapped to the named column's value, or null for unmapped values."""
    return coalesce(
        *[when(col(col_name) == value, expr) for value, expr in cases.items()]
    )
