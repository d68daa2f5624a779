"""Tests for log line parsing and key extraction. The malformed lines are synthetic."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import create_df, line, make_record
from trendstream.functions import clock, log_lines
from trendstream.operators import counts
from trendstream.operators.parsing import with_fields, with_line
from trendstream.plans.ingest.archive import infer_view_timestamp
from trendstream.plans.ingest.lines import parse_records

# Each case is an input line and its expected topic, raw hour, validated hour and weight.
CASES = [
    (line(), "[a]", "07", "07", 1),
    (line(time="\ufeff07:00:01"), "[a]", "\ufeff07", "07", 1),
    (line(time=" 07:00:01 "), "[a]", " 07", "07", 1),
    (line(time="2024-01-01 07:00:01"), "[a]", "2024-01-01 07", "07", 1),
    (line(time="7:00:01"), "[a]", "7", "7", 1),
    (line(time="\x007:00:01"), "[a]", "\x007", "7", 1),
    (line(time="070001"), "[a]", None, None, 1),
    (line(time=":00:01"), "[a]", "", "", 1),
    (line(time="99:00:01"), "[a]", "99", "99", 1),
    ("07:00:01\tu\t[a]\t1\t1", "[a]", "07", "default", 0),
    (line() + "\tz", "[a]", "07", "default", 0),
    (line() + "\t", "[a]", "07", "07", 1),
    (line(url=""), "[a]", "07", "default", 0),
    (line(topic=""), "", "07", "07", 1),
    (line("[天气]", "08:00:01", rank="x"), "[天气]", "08", "08", 1),
    (line("[A]", "08:00:02"), "[A]", "08", "08", 1),
    ("07:00:01\tu", None, "07", "default", 0),
    ("", None, None, "default", 0),
    ("\t\t", None, None, "default", 0),
    (None, None, None, None, 0),
]


def create_records_df(spark, values):
    return create_df(
        spark, "log_records", [make_record(n, value) for n, value in enumerate(values)]
    )


def test_extracts_keys_from_each_line(spark):
    fields = F.col("fields")
    keys = with_fields(create_records_df(spark, [case[0] for case in CASES])).select(
        "line",
        log_lines.field(fields, "topic"),
        log_lines.extract_raw_hour(fields),
        log_lines.extract_validated_hour(fields),
        log_lines.weight(fields),
    )
    assert_rows_equal(keys, CASES)


def test_topic_and_hour_counts_apply_different_parsing_rules(spark):
    records = create_records_df(spark, [case[0] for case in CASES])
    assert_rows_equal(
        counts.topic_counts(records), [("[a]", 13), ("", 1), ("[A]", 1), ("[天气]", 1)]
    )
    assert_rows_equal(
        counts.hour_counts(records),
        [("07", 6), ("08", 2), ("7", 2), ("99", 1), ("", 1), ("default", 0)],
    )


def test_parses_only_signed_32_bit_ascii_integers(spark):
    cases = {"+3": 3, " -2\r": -2, "0" * 30 + "7": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(["2147483648", "1.0", "1e2", "１", "1 2", "+", ""])
    parsed = parse_records(
        create_records_df(spark, [line(rank=text) for text in cases])
    )
    assert_rows_equal(
        parsed.select("msg_offset", "result_rank"), enumerate(cases.values())
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.binary(max_size=8), min_size=40, max_size=40))
def test_decoding_replaces_invalid_utf8_like_python(spark, values):
    decoded = with_line(create_records_df(spark, values)).select("msg_offset", "line")
    assert_rows_equal(
        decoded, enumerate(value.decode(errors="replace") for value in values)
    )


def test_infers_view_timestamps_around_midnight(spark):
    cases = [
        ("23:59:58", datetime(2024, 6, 4, 0, 0, 2), datetime(2024, 6, 3, 23, 59, 58)),
        ("00:03:00", datetime(2024, 6, 3, 23, 58), datetime(2024, 6, 4, 0, 3)),
        (
            "00:03:01",
            datetime(2024, 6, 3, 23, 58, 0, 999_999),
            datetime(2024, 6, 3, 0, 3, 1),
        ),
        ("24:00:00", datetime(2024, 6, 3), None),
    ]
    inferred = [
        infer_view_timestamp(F.lit(time), clock.timestamp_literal(arrived_at))
        for time, arrived_at, _ in cases
    ]
    assert list(spark.range(1).select(inferred).first()) == [case[2] for case in cases]
