"""Value formatting for alert messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    split,
    transform,
    trim,
)

# Placeholder that consumers of control events expect for null values.
UNSET = "None"


def format_value(value: Column) -> Column:
    """Cast a value to string, rendering null as the text ``None``."""
    return coalesce(value.cast("string"), lit(UNSET))


def format_list(items: Column) -> Column:
    """Format an array of strings as ``['a', None, 'b']``, without escaping."""
    quote = lit("'")
    quoted = transform(items, lambda item: concat(quote, item, quote))
    return concat(lit("["), array_join(quoted, ", ", UNSET), lit("]"))


def format_template(template: str, *values: Column) -> Column:
    """Fill a template's ``%s`` placeholders; the result is never null."""
    return format_string(template, *(format_value(value) for value in values))


def parse_address_list(text: Column) -> Column:
    """Split a comma- or semicolon-separated list into distinct lowercase addresses."""
    entries = transform(split(text, "[,;]"), lambda entry: lower(trim(entry)))
    return array_distinct(array_remove(entries, ""))
