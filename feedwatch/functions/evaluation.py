"""Helpers that prevent the optimizer from evaluating an expensive expression more than once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, get, transform


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters use the result instead of re-evaluating it.

    Predicate pushdown would inline the expression into every predicate that references the column,
    and filters, unlike projections, get no subexpression elimination. A generator blocks pushdown.
    """
    return rows.withColumn(name, array(value)).withColumn(name, explode_outer(name))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)
