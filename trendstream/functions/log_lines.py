"""Column expressions for parsing log lines and extracting topics and hours.

A line has six unquoted, tab-separated fields: access time, user ID, topic, result rank,
click order and URL. Parsers return null for unparseable input instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendstream.functions.text import trim_blanks

FIELD_NAMES = ("access_time", "user_id", "topic", "result_rank", "click_order", "url")

# Sentinel hour for lines with the wrong field count, which are recorded with a weight of 0.
MALFORMED_HOUR = "default"


def decode(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid or truncated sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def split_fields(line: Column) -> Column:
    """Split a line into fields, ignoring trailing tabs. An empty line yields one empty field."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t")


def field(fields: Column, name: str) -> Column:
    """Return the raw value of a field in `FIELD_NAMES`, or null if the line has too few fields."""
    return F.get(fields, FIELD_NAMES.index(name))


def is_complete(fields: Column) -> Column:
    """Return whether the line has exactly six fields; false for a null line."""
    return F.array_size(fields).eqNullSafe(len(FIELD_NAMES))


def extract_raw_hour(fields: Column) -> Column:
    """Return the raw text before the first colon in `access_time`, or null if it has no colon."""
    access_time = field(fields, "access_time")
    return F.when(access_time.contains(":"), F.substring_index(access_time, ":", 1))


def clean_hour(raw_hour: Column) -> Column:
    """Strip prefixes such as whitespace, a byte-order mark or a date from a raw hour.

    The hour is neither padded nor range-checked, so `7`, `99` and the empty string are preserved.
    """
    return F.right(trim_blanks(raw_hour, leading_only=True), F.lit(2))


def extract_validated_hour(fields: Column) -> Column:
    """Return the cleaned hour of a complete line, or `MALFORMED_HOUR` for other non-null lines."""
    return F.when(is_complete(fields), clean_hour(extract_raw_hour(fields))).when(
        fields.isNotNull(), MALFORMED_HOUR
    )


def weight(fields: Column) -> Column:
    """Return the line's contribution to its validated hour's count: 1 if complete, else 0."""
    return is_complete(fields).cast("long")


def parse_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer; return null if invalid."""
    digits = F.regexp_extract(text, r"\A[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def parse_second_of_day(access_time: Column) -> Column:
    """Parse a trailing `HH:mm:ss` as seconds since midnight; return null if invalid."""
    time_suffix = F.right(trim_blanks(access_time), F.lit(len("HH:mm:ss")))
    hours, minutes, seconds = (
        F.substring(time_suffix, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return F.when(
        time_suffix.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"),
        (hours * 60 + minutes) * 60 + seconds,
    )
