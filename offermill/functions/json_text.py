"""Strict, standards-compliant JSON parsing and serialization."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from offermill.schemas import ddl

# The corrupt-record column and the end-of-object sentinel key. Both are randomized per process so
# that payload keys cannot collide with them, accidentally or maliciously.
_ERROR, END_KEY = (f"_{uuid.uuid4().hex[-16:]}" for _ in range(2))
_WHITE_SPACE = " \t\r\n"

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def append_end_key(text: Column) -> Column:
    """Insert the ``END_KEY`` sentinel before the last character if it is a closing brace.

    Spark ignores trailing content after an object. The sentinel is parsed as a top-level key only
    if the final brace is the one that closes the object.
    """
    as_bytes = text.cast("binary")
    unclosed = F.substring(as_bytes, 1, F.length(as_bytes) - 1).cast("string")
    with_sentinel = F.concat(unclosed, F.lit(f',"{END_KEY}":true}}'))
    return F.when(text.endswith("}"), with_sentinel).otherwise(text)


def parse_json_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse the given top-level fields into a struct. Validate it with ``is_cleanly_parsed``."""
    schema = ddl({**fields, END_KEY: "boolean", _ERROR: "string"})
    return F.from_json(append_end_key(text), schema, _STRICT_PARSE_OPTIONS)


def is_cleanly_parsed(parsed: Column) -> Column:
    """Return whether the input parsed as exactly one object matching the schema. Never null.

    Also false for an empty object or trailing whitespace; see ``is_json_object``.
    """
    return parsed[END_KEY].isNotNull() & parsed[_ERROR].isNull()


def is_json_object(text: Column) -> Column:
    """Return whether the text is a single well-formed JSON object with no trailing content."""
    return is_empty_object(text) | is_cleanly_parsed(
        parse_json_object(trim_json_whitespace(text), {})
    )


def is_empty_object(text: Column) -> Column:
    return trim_json_whitespace(text).rlike(rf"\A\{{[{_WHITE_SPACE}]*\}}\z")


def trim_json_whitespace(text: Column) -> Column:
    """Trim the leading and trailing whitespace that JSON allows around a value."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def to_json_object(
    fields: Mapping[str, Column], absent: Column | None = None
) -> Column:
    """Serialize fields as a single-line JSON object, keeping nulls and unescaped non-ASCII text.

    ``absent`` is a per-row array of keys to omit. Only rows with keys to omit are converted to a
    map, which allows those keys to be filtered out.
    """
    as_struct = F.struct(*[value.alias(name) for name, value in fields.items()])
    if absent is None:
        return F.to_json(as_struct, _KEEP_NULLS_OPTIONS)
    as_map = F.to_variant_object(as_struct).cast("map<string, variant>")
    filtered_map = F.map_filter(as_map, lambda key, _: ~F.array_contains(absent, key))
    return F.when(F.size(absent) > 0, F.to_json(filtered_map)).otherwise(
        F.to_json(as_struct, _KEEP_NULLS_OPTIONS)
    )


def to_json_string(text: Column) -> Column:
    """Serialize text as a quoted and escaped JSON string."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return F.when(F.abs(value) < float("inf"), value)
