"""Predicates and type conversions for event fields."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def all_not_null(*columns: str) -> Column:
    """Return true where none of `columns` is null."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def is_non_empty(column: str) -> Column:
    """Return true where a string column is neither null nor empty. The result is never null."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def null_safe_equals(column: str, value: str) -> Column:
    """Return true where a column equals `value`. The result is never null, so negation is safe."""
    return F.col(column).eqNullSafe(value)


def parse_strict_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as a bigint if they fit `sql_type`, else return null.

    A plain cast would also accept padding, which indicates a misaligned field in a feed.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type)).cast("bigint")


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so it is evaluated once per row, however many downstream filters use it.

    Catalyst inlines an ordinary expression into each predicate that it pushes down, but it does not
    push down predicates on the output of a generator.
    """
    return F.explode(F.array(expr))
