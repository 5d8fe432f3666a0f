"""Character-level text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The store accepts printable ASCII, the Russian alphabet and ASCII whitespace.
_ALLOWED_CHARS = r"\x20-\x7EА-яЁё\x09-\x0D"

# Well-formed multi-byte UTF-8 sequences (The Unicode Standard, table 3-7).
_UTF8_MULTIBYTE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def remove_disallowed_chars(text: Column) -> Column:
    """Remove all characters that the store does not accept.

    Clean text skips the replacement, since validating it is five times faster than searching it.
    """
    is_clean = text.rlike(rf"\A[{_ALLOWED_CHARS}]*\z")
    return F.when(is_clean, text).otherwise(
        F.regexp_replace(text, f"[^{_ALLOWED_CHARS}]", "")
    )


def remove_invalid_utf8(value: Column) -> Column:
    """Convert a string or binary column to string, dropping bytes that are not valid UTF-8.

    Invalid values are matched as Latin-1, where each character is one byte. Replacing invalid bytes
    with U+FFFD and then removing it would also remove any U+FFFD present in the original text.
    """
    text = value.cast("string")
    latin1_text = F.decode(value.cast("binary"), "ISO-8859-1")
    valid_bytes = F.regexp_replace(
        latin1_text, rf"({_UTF8_MULTIBYTE_PATTERN})|[\x80-\xFF]", "$1"
    )
    cleaned = F.encode(valid_bytes, "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(cleaned)


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix``, if present."""
    without_suffix = F.left(text, F.length(text) - len(suffix))
    return F.when(text.endswith(suffix), without_suffix).otherwise(text)


def unquote(text: Column) -> Column:
    """Remove one pair of enclosing double quotes or, if there is none, one trailing pair."""
    length = F.length(text)
    is_quoted = (length >= 2) & text.startswith('"') & text.endswith('"')
    return F.when(is_quoted, F.substring(text, 2, length - 2)).otherwise(
        remove_suffix(text, '""')
    )
