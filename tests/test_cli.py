"""End-to-end CLI tests, from argument parsing to published tables."""

import json
from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.samples import at, line, make_record, write_data_folder
from trendstream import cli
from trendstream.plans.ingest.archive import archive_table
from trendstream.plans.ingest.daily_tables import daily_hours_table
from trendstream.streaming import alerts, delivery, topics

VALID_ARGUMENTS = {
    "--interval": "4",
    "--input": "records",
    "--feeds": "web",
    "--checkpoint": "state",
    "--top": "20",
    "--table": "ranking",
}


@pytest.fixture
def data_dir(tmp_path):
    records = [
        make_record(n, line(topic)) for n, topic in enumerate(['a"\\', "天", "天", "z"])
    ]
    records.append(make_record(0, line("elsewhere"), feed="partner"))
    tables = {
        "log_records": records,
        "known_topics": [("z",)],
        "stored_hour_views": [("07", 99), (None, 1)],
        "offset_commits": [("old", "web", 0, 2, at(0))],
    }
    return write_data_folder(tmp_path / "data", tables)


@pytest.fixture(params=["folder", "database"])
def table(request, tmp_path, database_url):
    """Return a function that builds the CLI arguments for a folder or JDBC table."""
    if request.param == "folder":
        return lambda name: ["--table", str(tmp_path / name)]
    properties_path = tmp_path / "jdbc.properties"
    # Dummy credentials for testing only.
    properties_path.write_text("# login\nuser = tester\npassword = not-a-secret\n")
    jdbc_args = ["--jdbc-url", database_url, "--jdbc-properties", str(properties_path)]
    return lambda name: ["--table", name, *jdbc_args]


def run_job(name, data_dir, *args):
    source_args = [
        "--input",
        str(data_dir / "log_records.parquet"),
        "--feeds",
        "web,app",
    ]
    cli.main(
        [
            name,
            "--once",
            *source_args,
            "--checkpoint",
            str(data_dir.parent / name),
            *args,
        ]
    )


def read_stdout_rows(capsys):
    return [json.loads(row) for row in capsys.readouterr().out.splitlines()]


def report(capsys, *args):
    cli.main(["report", *args])
    return json.loads(capsys.readouterr().out)


@pytest.mark.parametrize(
    "change",
    [
        {"--interval": "0"},
        {"--interval": "soon"},
        {"--interval": None},
        {"--feeds": "web,"},
        {"--checkpoint": " "},
        {"--top": "20; DROP TABLE ranking"},
        {"--table": None},
        {"--kafka": "broker.test:9092"},
        {"--source-option": "maxFilesPerTrigger"},
        {"--jdbc-url": "jdbc:any", "--table": "a b"},
        {"--jdbc-properties": "missing.properties"},
    ],
)
def test_rejects_invalid_arguments(change):
    options = {
        name: value
        for name, value in (VALID_ARGUMENTS | change).items()
        if value is not None
    }
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["top-topics", *(f"{name}={value}" for name, value in options.items())]
        )
    assert exc_info.value.code == 2


def test_accepts_valid_arguments():
    args = [f"{name}={value}" for name, value in VALID_ARGUMENTS.items()]
    parsed = cli.build_parser().parse_args(["top-topics", *args])
    assert (parsed.interval, parsed.feeds, parsed.top) == (4, ["web"], 20)
    assert "top-topics" in cli.build_parser().format_help()


def test_top_topics_job_and_reports(spark, data_dir, table, capsys):
    run_job("top-topics", data_dir, "--top", "2", *table("ranking"))
    assert report(capsys, "total-topics", *table("ranking_topics")) == {
        "totalTopics": 3
    }
    assert report(capsys, "top-topics", "--date", "2024-06-07", *table("ranking")) == {
        "date": "2024-06-07",
        "topics": ["天", 'a"\\'],
        "topicsTimes": [2, 1],
    }
    report_date = date.fromisoformat(
        report(capsys, "top-topics", *table("ranking"))["date"]
    )
    assert abs((report_date - date.today()).days) <= 1


def test_hourly_jobs_and_report(spark, data_dir, table, capsys):
    import_args = [
        "import",
        "stored_hour_views",
        "--data",
        str(data_dir),
        *table("hourly"),
    ]
    cli.main(import_args)
    with pytest.raises(SystemExit, match="not empty"):
        cli.main(import_args)
    run_job("hour-views", data_dir, *table("hourly"))
    hourly = report(capsys, "hour-views", *table("hourly"))
    assert hourly == {"hourList": ["07", None], "topicNumList": [4, 1]}
    cli.main(["lookup-hour", "07", "default", *table("hourly")])
    assert [row["times"] for row in read_stdout_rows(capsys)] == [4, None]
    run_job("hour-history", data_dir, *table("history"))
    cli.main(["show", "hour-history", *table("history")])
    assert "|0|07|4|" in capsys.readouterr().out.replace(" ", "")


def test_dashboard_reports_are_printed_together(spark, data_dir, tmp_path, capsys):
    run_job("dashboard", data_dir, "--top", "1", "--table", f"{tmp_path}/board")
    cli.main(["report", "dashboard", "--table", f"{tmp_path}/board"])
    hourly, top, total = map(json.loads, capsys.readouterr().out.splitlines())
    assert (hourly["topicNumList"], top["topics"], total) == (
        [4],
        ["天"],
        {"totalTopics": 3},
    )


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "output")
    cli.main(
        [
            "query",
            "distinct_topic_count",
            "--data",
            str(data_dir),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).collect() == [(4,)]


def test_query_defaults_report_date_to_today_and_requires_cutoff(
    spark, data_dir, tmp_path
):
    cli.main(
        [
            "query",
            "report_top_topics",
            "--data",
            str(data_dir),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    report_date = date.fromisoformat(
        spark.read.parquet(f"{tmp_path}/out").first().report_date
    )
    assert abs((report_date - date.today()).days) <= 1
    with pytest.raises(SystemExit, match="needs --cutoff"):
        cli.main(["query", "forecast_hour_views", "--data", str(data_dir)])


def test_consumer_lag_includes_unsubscribed_feeds(spark, data_dir, tmp_path, capsys):
    run_job(
        "hour-views",
        data_dir,
        "--table",
        f"{tmp_path}/hours",
        "--commit-to",
        f"{tmp_path}/c",
    )
    cli.main(["lag", "--data", str(data_dir), "--commits", f"{tmp_path}/c"])
    lags = [
        (row["consumer_group"], row["feed"], row["unread"])
        for row in read_stdout_rows(capsys)
    ]
    assert lags == [("hour_views", "partner", 1), ("hour_views", "web", 0)]


def test_check_widths_uses_database_schema(
    spark, data_dir, database_url, run_sql, tmp_path, capsys
):
    run_sql("CREATE TABLE topics (topic VARCHAR(3), times BIGINT)")
    run_sql('CREATE TABLE hours ("hour" VARCHAR(10), times SMALLINT)')
    oversized_rows_path = f"{tmp_path}/misfits"
    jdbc_args = ["--jdbc-url", database_url]
    cli.main(
        [
            "check-widths",
            "--data",
            str(data_dir),
            "--misfits",
            oversized_rows_path,
            *jdbc_args,
        ]
    )
    width_checks = [
        (row["allowed"], row["must_widen"]) for row in read_stdout_rows(capsys)
    ]
    assert width_checks == [(10, False), (32767, False), (None, False), (3, True)]
    assert_rows_equal(
        spark.read.parquet(oversized_rows_path), [("topics", "elsewhere", 1)]
    )


def test_take_over_resumes_from_last_committed_offset(spark, data_dir, tmp_path):
    commit_args = [
        "--commits",
        f"{data_dir}/offset_commits.parquet",
        "--consumer-group",
        "old",
    ]
    retained_args = ["--retained", f"{data_dir}/log_records.parquet"]
    run_job(
        "take-over",
        data_dir,
        *commit_args,
        *retained_args,
        "--table",
        f"{tmp_path}/totals",
    )
    assert_rows_equal(
        topics.totals_table(spark, f"{tmp_path}/totals").read(), [("天", 1), ("z", 1)]
    )
    offsets_table = delivery.positions_table(spark, f"{tmp_path}/totals_positions")
    assert_rows_equal(offsets_table.read(), [("web", 0, 4)])


def test_new_topic_alerts_exclude_known_topics(spark, data_dir, tmp_path):
    known_topics_args = ["--known-topics", f"{data_dir}/known_topics.parquet"]
    run_job(
        "new-topic-alerts",
        data_dir,
        *known_topics_args,
        "--table",
        f"{tmp_path}/alerts",
    )
    alerts_df = alerts.new_topics_table(spark, f"{tmp_path}/alerts").read()
    assert_rows_equal(alerts_df.select("topic"), [('a"\\',), ("天",)])


def test_archive_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        cli.main(["archive", "--data", str(data_dir), "--table", f"{tmp_path}/archive"])
    assert archive_table(spark, f"{tmp_path}/archive").read().count() == 5


def test_outdated_lists_versions_from_earlier_runs(spark, data_dir, tmp_path, capsys):
    table_args = ["--table", f"{tmp_path}/hours"]
    cli.main(["import", "stored_hour_views", "--data", str(data_dir), *table_args])
    run_job("hour-views", data_dir, *table_args)
    cli.main(["outdated", "--keep", "1", *table_args])
    version_path, segment_path = capsys.readouterr().out.splitlines()
    assert (
        version_path.endswith("0000000001.json")
        and "segment=0000000001" in segment_path
    )


def test_backfill_populates_daily_table(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "search.log.2024-06-03").write_text(line())
    cli.main(["backfill", "--logs", f"{tmp_path}/logs", "--table", f"{tmp_path}/daily"])
    daily_table = daily_hours_table(spark, f"{tmp_path}/daily")
    assert_rows_equal(daily_table.read(), [(date(2024, 6, 3), "07", 1)])
