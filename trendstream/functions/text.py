"""Text normalization for topics and URLs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# C0 control characters and space (U+0000 to U+0020).
_TRIM_CHARS = "".join(map(chr, range(0x21)))

# Matches a run of Han characters, or a run of non-Han letters, combining marks and digits.
_SEGMENT_PATTERN = r"\p{IsHan}+|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"


def trim_blanks(text: Column, *, leading_only: bool = False) -> Column:
    """Trim spaces and control characters (U+0000 to U+0020)."""
    trim = F.ltrim if leading_only else F.trim
    return trim(text, F.lit(_TRIM_CHARS))


def lower(text: Column) -> Column:
    """Lowercase text using Unicode rules, regardless of the executor locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_nfkc(text: Column) -> Column:
    """Normalize text to Unicode NFKC.

    Spark has no built-in equivalent, so this uses a pandas UDF. Apply it to distinct values to
    limit the overhead.
    """

    @F.pandas_udf("string")
    def nfkc(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFKC", value), na_action="ignore"
        )

    return nfkc(text)


def clean_topic(topic: Column) -> Column:
    """Normalize a topic's case, character width, brackets and whitespace."""
    return F.trim(
        F.regexp_replace(lower(normalize_nfkc(topic)), r"[\[\]+\x00-\x20]+", " ")
    )


def extract_search_terms(topic: Column) -> Column:
    """Split a topic on brackets, plus signs and whitespace into distinct lowercase terms."""
    terms = F.regexp_extract_all(lower(topic), F.lit(r"[^\[\]+\u3000\x00-\x20]+"), 0)
    return F.array_distinct(terms)


def completion(topic: Column) -> Column:
    """Format a topic as an autocomplete suggestion: lowercase, with brackets removed."""
    return lower(F.trim(F.translate(topic, "[]", "")))


def host(url: Column) -> Column:
    """Return a URL's lowercase host without scheme or port, or an empty string if it has none."""
    return F.regexp_extract(lower(F.trim(url)), r"\A(?:https?://)?([^/?#:]*)", 1)


def pieces(topic: Column) -> Column:
    """Segment a lowercased topic into Han character runs and non-Han words, preserving order."""
    return F.regexp_extract_all(lower(topic), F.lit(_SEGMENT_PATTERN), 0)


def is_han(segment: Column) -> Column:
    """Return whether a segment from `pieces` is Han text, which has no word delimiters."""
    return segment.rlike(r"\A\p{IsHan}")
