"""Small test tables. All users, topics, URLs and corrupted lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trendstream.sources.tables import SCHEMAS

# 23:30 on the eve of New York's DST transition, when clocks jump from 02:00 to 03:00.
START = datetime(2024, 3, 9, 23, 30)

_RESULT = pa.struct(
    {"result_rank": pa.int32(), "url": pa.string(), "clicked": pa.bool_()}
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array": pa.list_(_RESULT),
}

EDGE_CASE_TOPICS = [
    "[a]",
    "[A]",
    "[a] ",
    "a",
    "",
    "[ａ]",
    "[😀]",
    "[\uffef]",
    "[天气+预报]",
    "[天气\u3000预报]",
    '["x\\y"]',
    "[cafe\u0301]",
    "[café]",
    "[b b+b]",
    "[+]",
    "[" + "long " * 300 + "]",
]
EDGE_CASE_TIMES = [
    "\ufeff07:00:01",
    " 07:00:01 ",
    "\x017:00:01",
    "2024-01-01 23:59:59",
    "00:00:00",
    "7:00:01",
    "24:00:00",
    "99:00:01",
    ":00:01",
    "070001",
    "😀😀😀:00",
    "",
]
EDGE_CASE_NUMBERS = [
    "+3",
    " -2\r",
    "007",
    "1.0",
    "x",
    "",
    "2147483648",
    "-2147483648",
    "１",
    "1e2",
]
EDGE_CASE_URLS = [
    "HTTPS://A.test:80/x",
    " a.test ",
    "a.test?q=/",
    "http://",
    "www.a.test#x",
    "/x",
    "",
]


def at(seconds):
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def line(topic="[a]", time="07:00:01", rank="1", url="a.test/1"):
    return f"{time}\t0001\t{topic}\t{rank}\t1\t{url}"


def make_record(offset, value, seconds=0, feed="web", partition=0):
    """Build a `log_records` row."""
    encoded = value.encode() if isinstance(value, str) else value
    return (offset, partition, feed, at(seconds), None, encoded)


def view(
    view_id, seconds=0, user="u", topic="[a]", url="a.test/1", rank=1, order=1, delay=1
):
    """Build a `search_views` row; `seconds=None` sets `viewed_at` to null."""
    viewed_at = None if seconds is None else at(seconds)
    return (
        view_id,
        viewed_at,
        at((seconds or 0) + delay),
        user,
        topic,
        rank,
        order,
        url,
    )


def create_df(spark, table_name, rows):
    """Create a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_file(path, table_name, rows):
    """Write `rows` to a single Parquet file using the schema of `table_name`."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_data_folder(folder, tables):
    """Write one Parquet file per table to `folder`; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_file(
            Path(folder, f"{table_name}.parquet"),
            table_name,
            tables.get(table_name, []),
        )
    return folder


def read_rows(folder, table_name):
    """Read a table from a data folder as a list of dicts."""
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def generate_edge_case_tables(seed=0):
    """Generate tables with nulls, duplicates, ties, hot keys, malformed text and boundary timestamps."""
    rng = random.Random(seed)
    records = _generate_records(rng)
    topics = [*EDGE_CASE_TOPICS[:6], *(f"[t{number}]" for number in range(0, 60, 3))]
    hours = [time.partition(":")[0] for time in EDGE_CASE_TIMES] + [
        "07",
        "09",
        "default",
        None,
    ]
    categories = ["sport", "weather", "finance", None]
    return {
        "log_records": records,
        "search_views": _generate_views(rng),
        "log_file_lines": [
            (
                rng.choice(_FILE_NAMES),
                line_number,
                (row[5] or b"").decode(errors="replace"),
            )
            for line_number, row in enumerate(rng.choices(records, k=300))
        ],
        "offset_commits": [
            (
                rng.choice(["top_topics", "other"]),
                row[2],
                row[1],
                row[0],
                at(rng.randrange(3)),
            )
            for row in [*rng.choices(records, k=12), make_record(5, None, feed="gone")]
        ],
        "known_topics": [(topic,) for topic in topics],
        "topic_totals": [(topic, rng.choice([1, 1, 2, 2**31 - 1])) for topic in topics],
        "hour_snapshots": [
            (rng.choice(hours), rng.choice([1, 5, 9, None])) for _ in range(80)
        ],
        "stored_hour_views": [
            (rng.choice(hours), rng.choice([1, 5, None])) for _ in range(20)
        ],
        "stored_top_topics": [
            (rng.choice([*EDGE_CASE_TOPICS, None]), rng.choice([1, 5, None]))
            for _ in range(20)
        ],
        "topic_labels": [
            (
                label_id,
                _random_topic(rng),
                rng.choice(categories),
                at(_random_seconds(rng, days=9)),
            )
            for label_id in rng.sample(range(1000), 60)
        ],
        "search_impressions": _generate_impressions(rng),
    }


_FILE_NAMES = [
    "one/search.log.2024-03-09",
    "two/search.log.2024-03-09",
    "../_odd name:2024-03-10",
    "one/search.log.2024-02-30",
    "one/search.log",
]


def _random_topic(rng):
    return rng.choice(["[a]", rng.choice(EDGE_CASE_TOPICS), f"[t{rng.randrange(40)}]"])


def _random_seconds(rng, days):
    day = rng.choice([0, 0, rng.randrange(days)])
    return (
        day * 86400
        + rng.randrange(40) * 300
        + rng.choice([0, 0, 0, 1, -1, 60, 0.000001, 59.5])
    )


def _random_record_value(rng):
    payload = line(
        _random_topic(rng),
        rng.choice(["07:00:01", "23:35:00", rng.choice(EDGE_CASE_TIMES)]),
        rng.choice(["1", "1", rng.choice(EDGE_CASE_NUMBERS)]),
    ).encode()
    corrupted_payloads = [
        None,
        b"",
        b"\t\t",
        payload + b"\t",
        payload + b"\tmore",
        payload + b"\t\r",
        payload + b"\n",
        payload[: rng.randrange(30)],
        payload.replace(b"[", b"[\xff\xe6\xa6"),
        payload.replace(b"a.test/1", b""),
    ]
    return rng.choice(corrupted_payloads) if rng.random() < 0.3 else payload


def _generate_records(rng):
    records = []
    starting_offsets = [
        ("web", 0, 2**33),
        ("web", 1, 0),
        ("app", 0, 60),
        ("Web", 0, -3),
    ]
    for feed, partition, offset in starting_offsets:
        for _ in range(220):
            records.append(
                make_record(
                    offset,
                    _random_record_value(rng),
                    _random_seconds(rng, 2),
                    feed,
                    partition,
                )
            )
            offset += rng.choice([1] * 20 + [2, 65, 200])
    records += rng.choices(records, k=80)
    rng.shuffle(records)
    return records


def _generate_views(rng):
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    views = [
        view(
            view_id,
            maybe_null(_random_seconds(rng, 10)),
            maybe_null(
                rng.choice(
                    ["hot", f"{rng.randrange(12):04d}", "", f"u{rng.randrange(60)}"]
                )
            ),
            maybe_null(_random_topic(rng)),
            maybe_null(rng.choice([*EDGE_CASE_URLS, f"b.test/{rng.randrange(40)}"])),
            maybe_null(rng.choice([1, 1, 2, 3, 0, -1, 1000])),
            maybe_null(rng.choice([1, 1, 2, 3, 0])),
            delay=rng.choice([1, 0.5, -5, 1800, 3600, 200_000]),
        )
        for view_id in rng.sample(range(10_000), 900)
    ]
    # Rate boundary cases: 20 views in exactly 60s, 20 in just over 60s, and 19 plus a duplicate.
    for user_index, (user, last_time) in enumerate(
        [("robot", 90), ("quick", 90.5), ("echo", None)]
    ):
        times = [30 + 3 * step for step in range(19)] + (
            [last_time] if last_time else []
        )
        views += [
            view(20_000 + 100 * user_index + n, time, user)
            for n, time in enumerate(times)
        ]
    views += [views[-1], *rng.choices(views, k=60)]
    rng.shuffle(views)
    return views


def _generate_impressions(rng):
    sample_results = [
        None,
        (1, "a.test/1", True),
        (0, None, False),
        (None, "a.test/2", None),
    ]
    result_lists = [None, [], *(rng.choices(sample_results, k=2) for _ in range(9))]
    impressions = [
        (
            n,
            None,
            rng.choice([None, "", "u", "v"]),
            rng.choice([None, _random_topic(rng)]),
            None,
            results,
        )
        for n, results in enumerate(rng.choices(result_lists, k=300))
    ]
    return impressions + rng.choices(impressions, k=40)


def _to_arrow_table(table_name, rows):
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype.partition("<")[0]]) for column, dtype in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
