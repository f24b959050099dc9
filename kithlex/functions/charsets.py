"""Helpers for decoding UTF-8 or ISO-8859-1 bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Matches the three-byte UTF-8 byte-order mark at the start of a `to_byte_string` result.
_LEADING_BYTE_ORDER_MARK = r"\A\xef\xbb\xbf"


def decoded(data: Column) -> Column:
    """Decode bytes as UTF-8 if the whole value is valid, otherwise as ISO-8859-1."""
    fallback = F.decode(data.cast("binary"), LATIN_1)
    return F.coalesce(F.try_validate_utf8(data.cast("string")), fallback)


def detect_charset(data: Column) -> Column:
    """Return the name of the charset that `decoded` uses, or null for null input."""
    return F.when(F.is_valid_utf8(data.cast("string")), UTF_8).when(
        data.isNotNull(), LATIN_1
    )


def to_byte_string(data: Column | str) -> Column:
    """Map each byte to one character so string functions can split binary data losslessly."""
    return F.decode(data, LATIN_1)


def from_byte_string(byte_string: Column | str) -> Column:
    """Convert a `to_byte_string` result, or a substring of one, back to bytes."""
    return F.encode(byte_string, LATIN_1)


def strip_byte_order_mark(byte_string: Column) -> Column:
    """Remove the leading UTF-8 byte-order mark, if any, from a `to_byte_string` result."""
    return F.regexp_replace(byte_string, _LEADING_BYTE_ORDER_MARK, "")
