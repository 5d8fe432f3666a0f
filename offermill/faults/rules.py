"""Fault injection rules.

A rule takes the random generator and the table schema and returns replacement column values for
affected rows. It may also set the envelope columns ``absent_fields``, ``payload_kind`` and
``raw_bytes``. Rules are column expressions, so any number of them run in a single projection.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from offermill.faults.profile import DUPLICATE_RULE, KEEP
from offermill.functions.draws import SeededRandom
from offermill.functions.times import DAY, format_iso_timestamp
from offermill.operators.encoding import BYTES, TEXT
from offermill.schemas import DUPLICATE_SUFFIX, RECORD_FIELDS

FaultRule = Callable[[SeededRandom, StructType], Mapping[str, Column]]

# Severity settings for the built-in faults.
MISSING_FIELD_COUNT = 3
INFLATION_FACTORS = (100, 10_000)
FUTURE_DAYS_RANGE = (1, 3650)
GARBAGE_BYTES = 50

# A garbled name is this prefix plus five characters, each a lone surrogate with this probability.
GARBLED_PREFIX = "Товар"
GARBLED_LENGTH = 5
SURROGATE_SHARE = 0.3

# Common SQL injection and XSS payloads, which a consumer must treat as plain text.
INJECTION_PAYLOADS = (
    "'; DROP TABLE products; --",
    "' OR '1'='1",
    "'; SELECT * FROM users; --",
    "<script>alert('xss')</script>",
)

# A trailing comma, unquoted keys, a missing comma and an unclosed object.
MALFORMED_JSON_SAMPLES = (
    '{"sku": "A-1", "title": "Образец",}',
    '{sku: "A-2", title: "Образец"}',
    '{"sku": "A-3" "title": "Образец"}',
    '{"sku": "A-4", "title": "Образец"',
)


def set_columns(**values: Column | str) -> FaultRule:
    """Overwrite columns with Column or SQL expressions, e.g. ``set_columns(stock="0")``."""
    return lambda draws, schema: {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in values.items()
    }


def omit_random_fields(
    columns: Sequence[str], count: int = MISSING_FIELD_COUNT
) -> FaultRule:
    """Omit ``count`` columns, sampled uniformly without replacement."""

    def rule(draws, schema):
        hashed_fields = F.transform(
            F.lit(list(columns)),
            lambda name: F.struct(
                F.xxhash64(draws.bits("lost fields"), name), name.alias("name")
            ),
        )
        omitted_fields = F.slice(F.sort_array(hashed_fields), 1, count)["name"]
        return {"absent_fields": F.sort_array(omitted_fields)}

    return rule


def null_fields(columns: Sequence[str], absent: Sequence[str] = ()) -> FaultRule:
    """Set ``columns`` to null and omit the fields listed in ``absent``."""

    def rule(draws, schema):
        nulls = dict.fromkeys(columns, F.lit(None))
        return (
            {**nulls, "absent_fields": F.lit(sorted(set(absent)))} if absent else nulls
        )

    return rule


def add_quotes(columns: Sequence[str]) -> FaultRule:
    """Wrap each non-empty string in double quotes or, with equal probability, append two."""

    def quote(draws: SeededRandom, column: str) -> Column:
        text = F.col(column)
        template = F.when(draws.chance(f"wrap {column}", 0.5), '"%s"').otherwise('%s""')
        return F.when(text != "", F.printf(template, text)).otherwise(text)

    return lambda draws, schema: {column: quote(draws, column) for column in columns}


def negate(column: str) -> FaultRule:
    """Negate positive values. ``-abs`` would overflow on the minimum integer."""

    def rule(draws, schema):
        value = F.col(column)
        return {column: F.when(value > 0, -value).otherwise(value)}

    return rule


def inflate(column: str) -> FaultRule:
    """Multiply by a random factor from 100 to 10,000. Integer columns widen to 64 bits."""
    return lambda draws, schema: {
        column: F.col(column) * draws.integer(f"inflate {column}", *INFLATION_FACTORS)
    }


def postdate(column: str, start: str | None = None) -> FaultRule:
    """Set a timestamp, date or ISO string up to ten years after ``start`` (default: ``column``)."""
    start = start or column

    def rule(draws, schema):
        days = draws.integer(f"postdate {column}", *FUTURE_DAYS_RANGE)
        data_type = schema[column].dataType
        if not isinstance(schema[start].dataType, TimestampType):
            return {column: F.timestamp_add("DAY", days, start).cast(data_type)}
        # Add fixed-length days, since calendar days depend on DST in the session time zone.
        future_ts = F.timestamp_micros(F.unix_micros(start) + days * DAY)
        return {
            column: (
                format_iso_timestamp(future_ts)
                if isinstance(data_type, StringType)
                else future_ts
            )
        }

    return rule


def append_injection_payload(columns: Sequence[str]) -> FaultRule:
    """Append an injection payload to a randomly chosen non-null string column."""

    def rule(draws, schema):
        if non_string_cols := [
            c for c in columns if not isinstance(schema[c].dataType, StringType)
        ]:
            raise ValueError(
                f"cannot append text to {', '.join(non_string_cols)}: convert to text first"
            )
        non_null_cols = F.array_compact(
            F.array(*[F.when(F.isnotnull(c), c) for c in columns])
        )
        target_index = draws.integer(
            "attacked column", 1, F.greatest(F.size(non_null_cols), F.lit(1))
        )
        target_col = F.try_element_at(non_null_cols, target_index.cast("int"))
        payload = draws.choice("probe", INJECTION_PAYLOADS)
        return {
            c: F.concat(c, F.when(target_col == c, payload).otherwise(""))
            for c in columns
        }

    return rule


def corrupt_encoding(column: str) -> FaultRule:
    """Replace a string with a fixed prefix followed by control characters and lone surrogates.

    The result is intentionally invalid UTF-8: sanitize it or cast it to binary before it leaves
    Spark.
    """

    def random_char(draws: SeededRandom, position: int) -> Column:
        offset = draws.integer(f"character {position}", 0, 0x7FF)
        # U+D800 plus an 11-bit offset is encoded as ED A0+(high five bits) 80+(low six bits).
        surrogate = F.shiftleft(F.shiftright(offset, 6), 8) + offset % 0x40 + 0xEDA080
        is_surrogate = draws.chance(f"surrogate {position}", SURROGATE_SHARE)
        return F.unhex(F.hex(F.when(is_surrogate, surrogate).otherwise(offset % 0x20)))

    def rule(draws, schema):
        random_chars = [
            random_char(draws, position) for position in range(GARBLED_LENGTH)
        ]
        return {
            column: F.concat(F.lit(GARBLED_PREFIX.encode()), *random_chars).cast(
                "string"
            )
        }

    return rule


def mark_duplicate_id(column: str) -> FaultRule:
    """Append the duplicate suffix to an id. ``copy_from_previous_normal_row`` copies the values."""
    return lambda draws, schema: {column: F.concat(column, F.lit(DUPLICATE_SUFFIX))}


def replace_with_malformed_json(
    draws: SeededRandom, schema: StructType
) -> Mapping[str, Column]:
    """Replace the payload with malformed JSON."""
    text = draws.choice("broken json", MALFORMED_JSON_SAMPLES)
    return {"payload_kind": F.lit(TEXT), "raw_bytes": text.cast("binary")}


def replace_with_random_bytes(
    draws: SeededRandom, schema: StructType
) -> Mapping[str, Column]:
    """Replace the payload with random bytes."""
    return {
        "payload_kind": F.lit(BYTES),
        "raw_bytes": draws.binary("garbage", GARBAGE_BYTES),
    }


def build_offer_rules(time_col: str = "timestamp") -> dict[str, FaultRule]:
    """Return the built-in offer rules by name, using ``time_col`` as the event time column."""
    product_cols = ["product_id", "product_name", "category"]
    numeric_cols = ["price_rub", "stock", "seller_rating"]
    market_cols = ["marketplace", "user_region"]
    string_cols = [time_col, *product_cols, *market_cols, "session_id"]
    return {
        KEEP: set_columns(),
        "fault_missing_fields": omit_random_fields([*string_cols, *numeric_cols]),
        "fault_extra_quotes": add_quotes(["product_name", "category", "user_region"]),
        "fault_negative_price": negate("price_rub"),
        "fault_huge_price": inflate("price_rub"),
        "fault_future_timestamp": postdate(time_col, start="clock"),
        "fault_malformed_json": replace_with_malformed_json,
        DUPLICATE_RULE: mark_duplicate_id("record_id"),
        "fault_null_values": null_fields(
            [*product_cols, *numeric_cols, *market_cols], absent=["session_id"]
        ),
        "fault_sql_injection": append_injection_payload(string_cols),
        "fault_binary_garbage": replace_with_random_bytes,
        "fault_encoding_problem": corrupt_encoding("product_name"),
        "fault_empty_record": null_fields([], absent=[time_col, *RECORD_FIELDS]),
    }
