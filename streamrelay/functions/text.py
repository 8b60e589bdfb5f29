"""Text codecs of the relay, as built-in Spark expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of characters the relay cuts off the front of every value, and the
# longest remainder the bounded projection keeps.
PREFIX_LENGTH = 6
BOUNDED_LENGTH = 100
# Byte limit of one produce request on the sink side.
REQUEST_LIMIT_BYTES = 1_572_864


def decode_utf8(value: Column) -> Column:
    """Raw bytes to text; each maximal ill-formed subsequence becomes U+FFFD.

    NULL stays NULL.  A bare cast would keep broken bytes and ``decode`` would
    fail on them, so the cast is repaired with ``make_valid_utf8``.
    """
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(value.cast("string"))


def cut_prefix(text: Column, prefix_length: int = PREFIX_LENGTH) -> Column:
    """Text from code point ``prefix_length + 1`` to the end.

    Positional: no check that a prefix is there.  Shorter text gives ''.
    """
    return F.substr(text, F.lit(prefix_length + 1))


def cut_prefix_bounded(
    text: Column, prefix_length: int = PREFIX_LENGTH, length: int = BOUNDED_LENGTH
) -> Column:
    """At most ``length`` code points starting after the prefix."""
    return F.substring(text, prefix_length + 1, length)


def relay_json(text: Column, field: str = "value_string") -> Column:
    """Compact one-field JSON object; NULL text is written as JSON null.

    Spark's JSON writer escapes only the quote, the back-slash and U+0000 to
    U+001F (short forms for \\b \\f \\n \\r \\t, upper-case \\u00XX otherwise).
    """
    return F.to_json(F.struct(text.alias(field)), {"ignoreNullFields": "false"})


def relayed_value(value: Column, bounded: bool = False) -> Column:
    """The sink text the relay writes for a raw source value."""
    text = decode_utf8(value)
    cut = cut_prefix_bounded(text) if bounded else cut_prefix(text)
    return relay_json(cut)


def byte_length(value: Column) -> Column:
    """Byte length of a binary or string value, NULL counting as 0."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")


def sha256_hex(value: Column) -> Column:
    """Lower-case hex SHA-256 of bytes (strings hash their UTF-8 bytes)."""
    return F.sha2(value, 256)


def normalise_text(text: Column) -> Column:
    """Trim white space, collapse inner runs to one space and lower-case."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
