"""Strict JSON parsing into ``VARIANT`` values, with typed accessors."""

import re
import secrets
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    get_json_object,
    isnotnull,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from feedwatch.functions.evaluation import let

# JSON key in a sender's notification that holds the file's extract timestamp.
EXTRACT_MEMBER = "extracttimestamp"

# Maps the prefix of a parsed value's Spark type name to its JSON type.
_JSON_TYPE_OF = {
    "OBJE": "object",
    "ARRA": "array",
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
}
JSON_TYPES = frozenset(_JSON_TYPE_OF.values())

_SENTINEL = secrets.token_hex(8)
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def parse_strict(json_text: Column) -> Column:
    """Parse exactly one standard JSON value with no duplicate keys; return null otherwise.

    ``try_parse_json`` stops after the first value and ignores trailing content. Parsing
    ``[json_text, sentinel]`` forces it to consume all input: the sentinel is the second element
    only if the input was one complete value. It is random, so the input cannot spoof it.
    """
    wrapped = try_parse_json(concat(lit("["), json_text, lit(f',{{"{_SENTINEL}":0}}]')))
    return let(
        wrapped,
        lambda pair: when(
            isnotnull(try_variant_get(pair, f"$[1].{_SENTINEL}", "variant")),
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


class JsonValue:
    """Typed accessors for a ``VARIANT`` column, where SQL null represents a missing value."""

    def __init__(self, variant: Column) -> None:
        self.variant = variant

    def member(self, name: str) -> "JsonValue":
        """Return the member with this exact name, or a missing value if this is not an object."""
        if re.fullmatch(r"\w+", name):
            return JsonValue(try_variant_get(self.variant, f"$.{name}", "variant"))
        return JsonValue(try_element_at(self.members, lit(name)))

    @cached_property
    def is_present(self) -> Column:
        """Whether the value exists. A JSON null counts as present."""
        return isnotnull(self.variant)

    @cached_property
    def members(self) -> Column:
        """The object as a map of variants; null for other types."""
        return try_variant_get(self.variant, "$", "map<string,variant>")

    @cached_property
    def elements(self) -> Column:
        """The array's elements as variants; null for other types."""
        return try_variant_get(self.variant, "$", "array<variant>")

    @cached_property
    def text(self) -> Column:
        """The unescaped string value; null for other types."""
        return when(
            self.has_type("string"), try_variant_get(self.variant, "$", "string")
        )

    @cached_property
    def number(self) -> Column:
        """The numeric value as a double; null for other types, which a plain cast would coerce."""
        return when(
            self.has_type("number"), try_variant_get(self.variant, "$", "double")
        )

    @cached_property
    def type_name(self) -> Column:
        """The JSON type name, one of ``JSON_TYPES``; null if the value is missing."""
        type_map = create_map(
            *(lit(text) for pair in _JSON_TYPE_OF.items() for text in pair)
        )
        return when(self.has_type("object"), "object").otherwise(
            type_map[self._spark_type]
        )

    def has_type(self, name: str) -> Column:
        """Check for one of ``JSON_TYPES``, or ``integer`` (a number with no fractional part)."""
        if name == "object":
            # Much cheaper than schema_of_variant, which would infer the type of every member.
            return isnotnull(try_variant_get(self.variant, "$", "struct<>"))
        if name == "integer":
            # A high-precision decimal would lose its fractional part when cast to double.
            is_decimal = self._spark_type == "DECI"
            has_fraction = is_decimal & ~schema_of_variant(self.variant).endswith(",0)")
            return ((self.number % 1 == 0) & ~has_fraction).eqNullSafe(True)
        return self._spark_type.isin(
            [key for key in _JSON_TYPE_OF if _JSON_TYPE_OF[key] == name]
        )

    @cached_property
    def _spark_type(self) -> Column:
        return substring(schema_of_variant(self.variant), 1, 4)


def string_member(json_text: Column, name: str) -> Column:
    """Extract a top-level member of well-formed JSON if it is a string; return null otherwise."""
    member = JsonValue(parse_strict(json_text)).member(name)
    return let(member.variant, lambda value: JsonValue(value).text)


def member_text(json_text: Column, name: str) -> Column:
    """Extract a top-level member as text: strings unchanged, other values as compact JSON.

    Returns null if the member is missing or null, or the input is not a well-formed JSON object.
    """

    def to_text(variant: Column) -> Column:
        value = JsonValue(variant)
        # VARIANT sorts keys and trims decimals, so extract non-string values from the raw JSON.
        # Numbers are temporarily quoted with sentinel markers to avoid conversion to double.
        quoted = regexp_replace(
            json_text, _NEXT_NUMBER, f'$1"<{_SENTINEL}$2{_SENTINEL}>"'
        )
        extracted = get_json_object(quoted, f"$['{name}']")
        unquoted = regexp_replace(extracted, f'"?<{_SENTINEL}|{_SENTINEL}>"?', "")
        return coalesce(value.text, when(~value.has_type("null"), unquoted))

    return let(JsonValue(parse_strict(json_text)).member(name).variant, to_text)
