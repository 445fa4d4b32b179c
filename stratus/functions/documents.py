"""Column expressions over landed forecast documents.

A body is parsed once into a VARIANT (`try_parse_json`); every field is then
read from the binary variant by path, which tells an absent key (SQL NULL)
from an explicit JSON null (`is_variant_null`) and from a value of the wrong
type (`try_variant_get` gives NULL). Everything stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_body(body: Column) -> Column:
    """The body as a VARIANT, NULL when its first JSON value does not parse."""
    return F.try_parse_json(body)


def is_blank(body: Column) -> Column:
    """True for an empty body or one made only of white space."""
    return body.rlike(r"^\s*\z")


def is_single_json_value(body: Column, parsed: Column) -> Column:
    """True when the body is exactly one JSON value with nothing after it.

    `try_parse_json` reads the first value and ignores what follows, so two
    wrapped array parses settle the rest: `[body]` must hold one element and
    `[body,0]` two. Trailing text either breaks one of them, adds elements, or
    closes the wrapper early, which changes one of the two counts.
    """
    one = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return parsed.isNotNull() & F.coalesce((one == 1) & (two == 2), F.lit(False))


def first_char(body: Column) -> Column:
    """First non-white-space character of the body."""
    return F.regexp_extract(body, r"^\s*(\S)", 1)


def is_object_text(body: Column) -> Column:
    """For a single valid JSON value: True when it is an object."""
    return first_char(body) == F.lit("{")


def field(parsed: Column, path: str) -> Column:
    """The value at a JSON path as a VARIANT; SQL NULL when the key is absent."""
    return F.variant_get(parsed, path, "variant")


def is_json_null(value: Column) -> Column:
    """True for an explicit JSON null (the key is present)."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_object(value: Column) -> Column:
    """True when a present, non-null VARIANT holds an object.

    Casting to a one-field struct reads a single key, so the test does not
    copy the object's members.
    """
    return F.try_variant_get(value, "$", "struct<_probe:variant>").isNotNull()


ABSENT, JSON_NULL, OBJECT, OTHER = 0, 1, 2, 3


def node_kind(value: Column) -> Column:
    """0 absent, 1 JSON null, 2 object, 3 any other value."""
    return (
        F.when(value.isNull(), F.lit(ABSENT))
        .when(F.is_variant_null(value), F.lit(JSON_NULL))
        .when(is_object(value), F.lit(OBJECT))
        .otherwise(F.lit(OTHER))
    )


def string_array(node: Column) -> Column:
    """A node's array of strings (JSON nulls become NULL); NULL if not an array."""
    return F.try_variant_get(node, "$", "array<string>")


def double_array(node: Column) -> Column:
    """A node's array of doubles (JSON nulls become NULL); NULL if not an array."""
    return F.try_variant_get(node, "$", "array<double>")


def double_value(parsed: Column, path: str) -> Column:
    """A number at a path as a double, NULL when absent, null or not a number."""
    return F.try_variant_get(parsed, path, "double")


def string_value(node: Column) -> Column:
    """A node holding a JSON string as text; NULL when absent, null or another type."""
    return F.when(F.schema_of_variant(node) == F.lit("STRING"), F.variant_get(node, "$", "string"))


def number(node: Column) -> Column:
    """A node holding a JSON number as a double; NULL when absent, null or another type."""
    return F.when(F.schema_of_variant(node).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(node, "$", "double"))
