"""Recover offers from messages that contain a malformed JSON object."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.json_text import is_json_object
from offermill.operators.parsing import parse_json
from offermill.schemas import OFFER_FIELDS
from offermill.workspace import ship_library

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
# Require a delimiter after a number, since it could otherwise be truncated.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=[^\w.+-])"
_KEY_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}(?:({_STRING_PATTERN})|(\w+)){_WHITESPACE_PATTERN}:",
    re.ASCII,
)
_VALUE_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}([{{\[]|{_STRING_PATTERN}|{_NUMBER_PATTERN}|(?:true|false|null)\b)",
    re.ASCII,
)

# Keyed by opening bracket: the end of an empty container, the end after a value, and the separator.
_EMPTY_CONTAINER_RES = {
    "{": re.compile(rf"{_WHITESPACE_PATTERN}\}}"),
    "[": re.compile(rf"{_WHITESPACE_PATTERN}\]"),
}
_CLOSING_BRACKET_RES = {
    "{": re.compile(rf"{_WHITESPACE_PATTERN},?{_WHITESPACE_PATTERN}\}}"),
    "[": _EMPTY_CONTAINER_RES["["],
}
_SEPARATOR_RES = {
    "{": re.compile(rf"{_WHITESPACE_PATTERN},|[ \t\r\n]"),
    "[": re.compile(f"{_WHITESPACE_PATTERN},"),
}


def salvage_offers(messages: DataFrame) -> DataFrame:
    """Return malformed JSON messages that start with ``{``, with their recoverable offer fields.

    ``whole`` indicates whether the closing brace was reached. Only these few malformed messages
    are passed to the Python UDF.
    """
    ship_library(messages.sparkSession)

    @F.arrow_udf("struct<json: string, whole: boolean>")
    def repair_json_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"json": pa.string(), "whole": pa.bool_()})
        return pa.array(
            [repair_json_object(text) for text in texts.to_pylist()], result_type
        )

    text = F.col("msg_value").cast("string")
    malformed_df = messages.filter(
        text.startswith("{") & F.is_valid_utf8(text) & ~is_json_object(text)
    )
    repaired_df = malformed_df.withColumn("mended", repair_json_udf(text)).select(
        *messages.columns, "mended.*"
    )
    return parse_json(repaired_df, "json", OFFER_FIELDS).drop("json", "defect")


def repair_json_object(text: str) -> tuple[str, bool]:
    """Return the leading parseable top-level members as JSON, and whether the object was closed.

    Tolerates a trailing comma before a closing brace, unquoted keys and whitespace in place of the
    comma between members, at any depth. Parsing stops at any other error. Values are never inferred.
    """
    tokens = []
    bracket_stack = []
    position = 0
    valid_token_count = 1
    while value_match := _VALUE_RE.match(text, position):
        tokens.append(value_match[1])
        position = value_match.end()
        closing_patterns = _CLOSING_BRACKET_RES
        if value_match[1] in _EMPTY_CONTAINER_RES:
            bracket_stack.append(value_match[1])
            closing_patterns = _EMPTY_CONTAINER_RES
        while closing_match := closing_patterns[bracket_stack[-1]].match(
            text, position
        ):
            tokens.append(closing_match[0][-1])
            position = closing_match.end()
            closing_patterns = _CLOSING_BRACKET_RES
            bracket_stack.pop()
            if not bracket_stack:
                return "".join(tokens), True
        if closing_patterns is _CLOSING_BRACKET_RES:
            valid_token_count = (
                len(tokens) if len(bracket_stack) == 1 else valid_token_count
            )
            if not (
                separator_match := _SEPARATOR_RES[bracket_stack[-1]].match(
                    text, position
                )
            ):
                break
            tokens.append(",")
            position = separator_match.end()
        if bracket_stack[-1] == "{":
            if not (key_match := _KEY_RE.match(text, position)):
                break
            tokens.append((key_match[1] or f'"{key_match[2]}"') + ":")
            position = key_match.end()
    return "".join(tokens[:valid_token_count]) + "}", False
