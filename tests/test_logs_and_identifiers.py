import pytest
from pyspark.sql import functions as F
from tidepool.operators import logs as L
from tidepool.plans import logs as LP
from tests.oracle import assert_same

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize(
    "job, sql",
    [
        (LP.parse_logs, LP.PARSE_LOGS_SQL),
        (LP.scrub_logs, LP.SCRUB_LOGS_SQL),
        (LP.classify_logs, LP.CLASSIFY_LOGS_SQL),
        (LP.run_outcomes, LP.RUN_OUTCOMES_SQL),
        (LP.log_level_counts, LP.LOG_LEVEL_COUNTS_SQL),
        (LP.app_error_counts, LP.APP_ERROR_COUNTS_SQL),
        (LP.run_time_span, LP.RUN_TIME_SPAN_SQL),
        (LP.app_uptime_by_day, LP.APP_UPTIME_BY_DAY_SQL),
        (LP.error_report, LP.ERROR_REPORT_SQL),
    ],
)
@pytest.mark.parametrize("which", ROOTS)
def test_jobs_match_sql(spark, data_root, job, sql, which):
    root = f"{data_root}/{which}"
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ROOTS)
def test_archive_and_retention_match_sql(spark, data_root, which, tmp_path):
    root = f"{data_root}/{which}"
    out = str(tmp_path / "archive")
    first = LP.archive_logs(spark, root, out_dir=out)
    assert_same(first, root, LP.ARCHIVE_LOGS_SQL)
    n_first = first.count()
    again = LP.archive_logs(spark, root, out_dir=out)
    assert again.count() == n_first
    # the first archive is gone
    assert spark.read.option("recursiveFileLookup", "true").schema("run_id long").parquet(f"{out}/archive-*").count() == n_first
    assert_same(LP.retain_latest_periods(spark, root, out_dir=out), root, LP.RETAIN_LATEST_PERIODS_SQL)


def test_retention_follows_new_log_files_and_skips_unfinished_archives(spark, sf0001, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "archive")
    logs = spark.read.parquet(f"{sf0001}/app_logs.parquet")
    first = logs.filter("run_id % 2 = 0")
    first.write.parquet(f"{root}/app_logs.parquet")
    # what an archive job leaves that ends before its data is written
    (tmp_path / "archive" / "_temporary").mkdir(parents=True)
    runs = LP.retain_latest_periods(spark, root, out_dir=out).select("run_id").distinct().count()
    assert runs > 0
    files = set((tmp_path / "archive").glob("archive-*/*/*.parquet"))
    # what an archive job leaves that ends while it writes a second archive
    (tmp_path / "archive" / "archive-1" / "_temporary").mkdir(parents=True)
    assert LP.retain_latest_periods(spark, root, out_dir=out).select("run_id").distinct().count() == runs
    assert set((tmp_path / "archive").glob("archive-*/*/*.parquet")) == files
    logs.filter("run_id % 2 = 1").write.mode("append").parquet(f"{root}/app_logs.parquet")
    assert_same(LP.retain_latest_periods(spark, root, out_dir=out), root, LP.RETAIN_LATEST_PERIODS_SQL)
    assert not files & set((tmp_path / "archive").glob("archive-*/*/*.parquet"))


def test_app_run_summary_laws(spark, odd_root):
    rows = LP.app_run_summary(spark, odd_root).collect()
    assert rows
    for r in rows:
        assert max(r.n_started, r.n_name_conflict, r.n_visitor_error) <= r.n_runs


def test_parse_small_case(spark):
    df = spark.createDataFrame(
        [(1, 1, "[2024-01-31T17:46:53+0000] [INFO] {app.py:_run:99} - up [1]"),
         (1, 2, "[2024-01-31T17:46:53+0200] [DEBUG] {app.py:_run:99} - low"),
         (1, 3, "[2024-02-30T17:46:53+0000] [INFO] {app.py:_run:99} - impossible date"),
         (1, 4, "[2024-01-31T17:46:53+0000] [info] {app.py:_run:99} - lower case"),
         (1, 5, "Traceback (most recent call last):"),
         (1, 6, "[2024-01-31T17:46:53-0500] [ERROR] {a.b.py:f:7} - trailing  ")],
        "run_id long, line_no long, line string",
    )
    rows = {r.line_no: r for r in L.parse_logs(df).collect()}
    assert set(rows) == {1, 3, 4, 5, 6}
    one = rows[1]
    assert (one.level, one.module, one.func, one.lineno, one.message) == ("INFO", "app", "_run", 99, "up [1]")
    assert rows[3].level is None and rows[4].level is None and rows[5].raw == "Traceback (most recent call last):"
    assert rows[6].message == "trailing  " and rows[6].module == "a.b"
    assert rows[6].ts.hour == 22


def test_scrub_and_outcome_small_case(spark):
    df = spark.createDataFrame(
        [(1, 1, 7, "native", "[I] [client/x.go:12] [ab] ok"),
         (1, 2, 7, "native", "[I] [proxy.go:3] start proxy success"),
         (1, 3, 7, "native", "[E] start error: proxy [a] already exists"),
         (1, 4, 7, "native", "[E] start new visitor connection error"),
         (2, 1, 8, "ssh", "frp (via SSH) banner"),
         (2, 2, 8, "ssh", "   "),
         (2, 3, 8, "ssh", "RemoteAddress: tcp://x"),
         (2, 4, 9, "ssh", "RemoteAddress: tcp://y"),
         (2, 4, 9, "ssh", "RemoteAddress: tcp://y")],
        "run_id long, line_no long, app_id long, source string, line string",
    )
    urls = spark.createDataFrame([(8, "https://a.example.com")], "app_id long, public_url string")
    scrubbed = L.scrub_logs(df, urls)
    lines = {(r.run_id, r.line_no): r.line for r in scrubbed.collect()}
    assert lines[(1, 1)] == "[I] [client] [ab] ok"
    assert lines[(2, 3)] == "RemoteAddress: https://a.example.com"
    assert lines[(2, 4)] == "RemoteAddress: tcp://y"
    assert (2, 1) not in lines and (2, 2) not in lines
    out = {r.run_id: r for r in L.run_outcomes(L.classify_logs(scrubbed)).collect()}
    assert (out[1].started, out[1].fatal, out[1].fatal_line_no, out[1].n_lines) == (True, "name_conflict", 3, 3)
    assert (out[2].started, out[2].fatal, out[2].n_lines) == (True, None, 2)


def test_archive_keeps_hours_apart_across_a_clock_change(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = [1793509200, 1793512800]  # 05:00 and 06:00 UTC on 2026-11-01, both 01:00 in New York
        records = spark.createDataFrame([(h,) for h in hours], "s long").selectExpr("timestamp_seconds(s + 5) AS ts", "s")
        stored = L.archive_logs(records, scratch + "/archive").selectExpr("unix_seconds(period_start)", "s").collect()
        assert sorted(map(tuple, stored)) == [(h, h) for h in hours]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_records_and_outcomes_across_line_groups(spark):
    # made-up output of one run: a parsed line, then a long traceback, with a fatal line far down
    head = "[2024-01-31T17:46:53+0000] [ERROR] {app.py:_run:99} - failed"
    lines = [(1, 0, "before"), (1, 1, head), *((1, n, f"  at {n}") for n in range(2, 9000)), (1, 9000, head)]
    parsed = L.parse_logs(spark.createDataFrame(lines, "run_id long, line_no long, line string"), "line", "DEBUG")
    starts = {r.line_no: r.record_no for r in L.record_starts(parsed, group=64).collect()}
    assert starts == {0: None, **{n: 1 for n in range(1, 9000)}, 9000: 9000}
    marked = [(1, n, 5, n == 63, "visitor_error" if n in (5000, 8000) else "name_conflict" if n == 7000 else None) for n in range(0, 9001, 1)]
    rows = spark.createDataFrame([*marked, *marked[:100]], "run_id long, line_no long, app_id long, started boolean, fatal string")
    assert [tuple(r) for r in L.run_outcomes(rows).collect()] == [(1, 5, True, "visitor_error", 5000, 5001)]
    assert L.run_outcomes(rows.filter("fatal is null")).first().n_lines == 8998


def test_outcomes_at_every_fatal_line_number(spark):
    # made-up runs: run n prints 200 lines, the first fatal one being line n
    lines = spark.range(128).selectExpr("id AS run_id", "explode(sequence(0L, 199L)) AS line_no", "1L AS app_id", "false AS started")
    rows = lines.selectExpr("*", "CASE WHEN line_no >= run_id THEN 'visitor_error' END AS fatal")
    got = {r.run_id: (r.fatal_line_no, r.n_lines) for r in L.run_outcomes(rows).collect()}
    assert got == {n: (n, n + 1) for n in range(128)}
