"""Log jobs over captured process output: scrub, classify, parse, run
outcomes, hourly archive, retention and the operator's summaries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import logs as L
from tidepool.plans.identifiers import validated_apps
from tidepool.plans.schemas import load
from tidepool.session import input_tag, job_dir
from tidepool.sources.files import files_state, read_line_files

BACKUP_COUNT = 3


def _scrubbed(spark: SparkSession, root: str) -> DataFrame:
    lines = load(spark, root, "app_logs").select("run_id", "line_no", "app_id", "source", "line")
    return L.scrub_logs(lines, load(spark, root, "app_registry"))


def _once(records: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each log line once.

    Lines equal in run and number are exact copies, so the parsed columns in
    use decide as well as the text, which need not be shuffled.
    """
    return records.select("run_id", "line_no", *columns).distinct()


def parse_logs(spark: SparkSession, root: str, min_level: str = "INFO") -> DataFrame:
    """Captured lines as typed records at or above ``min_level``, unparsed lines kept."""
    return L.parse_logs(load(spark, root, "app_logs"), "line", min_level)


def scrub_logs(spark: SparkSession, root: str) -> DataFrame:
    """Tunnel-client output with source tags masked, noise dropped and the address line rewritten."""
    return _scrubbed(spark, root)


def classify_logs(spark: SparkSession, root: str) -> DataFrame:
    """Scrubbed lines marked as start signals and fatal kinds."""
    return L.classify_logs(_scrubbed(spark, root))


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per run: started or not, first fatal kind and line, distinct lines read."""
    return L.run_outcomes(L.classify_logs(_scrubbed(spark, root)))


ARCHIVE_NOTE = "n long, state string, folder string"


def _newest_archive(spark: SparkSession, path: str) -> Row | None:
    """The last finished archive noted under ``path``: the state of its log files and its folder."""
    try:
        return spark.read.schema(ARCHIVE_NOTE).json(f"{path}/built_from").orderBy(F.desc("n")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _archive(spark: SparkSession, root: str, out_dir: str | None, reuse: bool) -> DataFrame:
    """The archive of the current log files: the last finished one if ``reuse`` and it is current, else a new one.

    Archives alternate between two folders. A new one is written beside the
    last, then noted in ``built_from`` with the state of the log files before
    they were read, and only then is the last one emptied. A run that ends
    early thus leaves the last archive as it was.
    """
    path = out_dir or job_dir(spark, "log_archive", input_tag(root))
    state = files_state(spark, f"{root.rstrip('/')}/app_logs.parquet")
    records, last = parse_logs(spark, root, "INFO"), _newest_archive(spark, path)
    if reuse and last and last.state == state:
        return L.read_archive(spark, f"{path}/{last.folder}", records.columns, records.schema.add(L.PERIOD_KEY, "long"))
    n = last.n + 1 if last else 0
    folder = f"archive-{n % 2}"
    archive = L.archive_logs(records, f"{path}/{folder}")
    spark.createDataFrame([(n, state, folder)], ARCHIVE_NOTE).write.mode("append").json(f"{path}/built_from")
    if last:
        L.archive_logs(records.limit(0), f"{path}/{last.folder}")
    return archive


def archive_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parsed records filed into hourly partitions under ``out_dir``, read back; replaces an earlier archive there."""
    return _archive(spark, root, out_dir, reuse=False)


def retain_latest_periods(spark: SparkSession, root: str, backup_count: int = BACKUP_COUNT,
                          out_dir: str | None = None) -> DataFrame:
    """Per run, archived records of its newest hour and the ``backup_count`` newest before it.

    A view of the stored archive. A new archive is written only where there is
    no finished one of the current log files.
    """
    return L.retain_latest(_archive(spark, root, out_dir, reuse=True), "run_id", "period_start", backup_count)


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per hourly period and level, every level included; repeats count once."""
    parsed = L.with_period(L.parse_logs(load(spark, root, "app_logs"), "line", "DEBUG"))
    return _once(parsed, "period_start", "level").groupBy("period_start", "level").agg(F.count(F.lit(1)).alias("n"))


def app_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """ERROR and CRITICAL records per app and UTC day, with the app's registered name."""
    parsed = L.parse_logs(load(spark, root, "app_logs"), "line", "ERROR", keep=["run_id", "line_no", "app_id"])
    errors = parsed.filter(F.col("level").isin("ERROR", "CRITICAL")).withColumn("day", L.utc_day(F.col("ts")))
    counts = _once(errors, "app_id", "day", "level").groupBy("app_id", "day").agg(
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(F.col("level") == "CRITICAL").alias("criticals"),
    )
    names = load(spark, root, "app_registry").select("app_id", "app_name")
    return counts.join(names, "app_id", "left").select("app_id", "app_name", "day", "errors", "criticals")


def app_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per app with runs: run counts by outcome beside its validated public name."""
    outcomes = run_outcomes(spark, root)
    per_app = outcomes.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("started")).alias("n_started"),
        F.count_if(F.col("fatal") == "name_conflict").alias("n_name_conflict"),
        F.count_if(F.col("fatal") == "visitor_error").alias("n_visitor_error"),
    )
    names = validated_apps(load(spark, root, "app_registry")).select("app_id", "final_name", "reject_reason")
    return per_app.join(names, "app_id", "left").select(
        "app_id", "final_name", "reject_reason", "n_runs", "n_started", "n_name_conflict", "n_visitor_error"
    )


def run_time_span(spark: SparkSession, root: str) -> DataFrame:
    """Per run: first and last time stamp of its parsed log records and how many there are.

    Every level counts; exact repeats count once; unparsed lines are left
    out, and runs without a parsed record have no row. ``span_seconds`` is
    how long the run was seen logging.
    """
    parsed = L.parse_logs(load(spark, root, "app_logs"), "line", "DEBUG", keep=["run_id", "line_no", "app_id"])
    spans = _once(parsed.filter(F.col("ts").isNotNull()), "app_id", "ts").groupBy("run_id").agg(
        F.min("app_id").alias("app_id"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return spans.withColumn("span_seconds", F.unix_seconds("last_ts") - F.unix_seconds("first_ts"))


def app_uptime_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per app and UTC day: runs that started, the share without a fatal line, and when they logged.

    A run counts on the day of its first parsed log line, and on a null day
    without one.
    """
    times = L.parse_logs(load(spark, root, "app_logs"), "line", "DEBUG", keep=["run_id"]).groupBy("run_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    runs = run_outcomes(spark, root).filter("started").join(times, "run_id", "left")
    return runs.groupBy("app_id", L.utc_day(F.col("first_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg(F.col("fatal").isNull().cast("int")).alias("ok_share"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def error_report(spark: SparkSession, root: str) -> DataFrame:
    """Errors grouped by the code line that raised them, with the newest one's text, traceback included."""
    parsed = L.parse_logs(load(spark, root, "app_logs"), "line", "DEBUG", keep=["run_id", "line_no", "app_id"])
    failed = F.col("level").isin("ERROR", "CRITICAL")
    newest = F.min(F.struct(-F.unix_micros("ts"), "run_id", "line_no"))
    report = parsed.filter(failed).groupBy("module", "func", "lineno").agg(
        F.count_distinct("run_id", "line_no").alias("n_records"), F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("app_id").alias("n_apps"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), newest.alias("newest"),
    )
    report = report.select("*", F.col("newest.run_id").alias("run_id"), F.col("newest.line_no").alias("record_no"))
    # of parsed lines, only errors' messages are shuffled
    text = F.when(F.col("level").isNull(), F.col("raw")).when(failed, F.col("message"))
    records = L.record_starts(parsed.select("run_id", "line_no", "level", text.alias("text")))
    lines = records.join(report.select("run_id", "record_no"), ["run_id", "record_no"], "left_semi")
    texts = lines.groupBy("run_id", "record_no").agg(F.array_sort(F.collect_set(F.struct("line_no", "text")))["text"].alias("texts"))
    return report.join(texts, ["run_id", "record_no"]).select(
        "module", "func", "lineno", "n_records", "n_runs", "n_apps", "first_ts", "last_ts", F.array_join("texts", "\n").alias("last_text")
    )


def load_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of ``<run_id>.log`` files as ``(run_id, line_no, line)`` rows, numbered from 1 per file."""
    return read_line_files(spark, folder, id_col="run_id")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL, over views named like the tables; the tests compare.

LOG_LINE_SQL = (
    "^\\[(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}[+-]\\d{4})\\] \\[(DEBUG|INFO|WARNING|ERROR|CRITICAL)\\] "
    "\\{([^:{}]*)\\.py:([^:{}]*):(\\d+)\\} - (.*)$"
)


def _parsed_sql(min_rank: int, extra: str = "") -> str:
    return f"""
WITH m AS (
  SELECT run_id, line_no, app_id, line,
    regexp_full_match(line, '(?s){LOG_LINE_SQL}') AS ok0,
    try_strptime(regexp_extract(line, '(?s){LOG_LINE_SQL}', 1), '%Y-%m-%dT%H:%M:%S%z') AS ts0
  FROM app_logs {extra}),
p AS (
  SELECT run_id, line_no, app_id,
    CASE WHEN ok0 AND ts0 IS NOT NULL THEN ts0 END AS ts,
    CASE WHEN ok0 AND ts0 IS NOT NULL THEN regexp_extract(line, '(?s){LOG_LINE_SQL}', 2) END AS level,
    CASE WHEN ok0 AND ts0 IS NOT NULL THEN regexp_extract(line, '(?s){LOG_LINE_SQL}', 3) END AS module,
    CASE WHEN ok0 AND ts0 IS NOT NULL THEN regexp_extract(line, '(?s){LOG_LINE_SQL}', 4) END AS func,
    CASE WHEN ok0 AND ts0 IS NOT NULL THEN TRY_CAST(regexp_extract(line, '(?s){LOG_LINE_SQL}', 5) AS INTEGER) END AS lineno,
    CASE WHEN ok0 AND ts0 IS NOT NULL THEN regexp_extract(line, '(?s){LOG_LINE_SQL}', 6) END AS message,
    line AS raw
  FROM m)
SELECT * FROM p
WHERE level IS NULL OR list_position(['DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL'], level) - 1 >= {min_rank}
"""


PARSE_LOGS_SQL = f"""
SELECT run_id, line_no, ts, level, module, func, lineno, message, raw FROM ({_parsed_sql(1)})
"""

SCRUB_LOGS_SQL = """
SELECT l.run_id, l.line_no, l.app_id, l.source,
  CASE
    WHEN l.source = 'native' THEN regexp_replace(l.line, '\\[[^\\[]*\\.go:\\d+\\]', '[client]', 'g')
    WHEN l.source = 'ssh' AND starts_with(l.line, 'RemoteAddress') AND r.public_url IS NOT NULL
      THEN 'RemoteAddress: ' || r.public_url
    ELSE l.line END AS line
FROM app_logs l LEFT JOIN app_registry r ON r.app_id = l.app_id
WHERE NOT (l.source = 'ssh' AND (contains(l.line, 'frp (via SSH)') OR regexp_full_match(l.line, '\\s*')))
"""

CLASSIFY_LOGS_SQL = f"""
SELECT run_id, line_no, app_id, source, line,
  contains(line, 'start proxy success') OR contains(line, 'start visitor success') OR contains(line, 'RemoteAddress') AS started,
  CASE WHEN regexp_matches(line, '(?s)start error: proxy.*already exists') THEN 'name_conflict'
       WHEN contains(line, 'start new visitor connection error') THEN 'visitor_error' END AS fatal
FROM ({SCRUB_LOGS_SQL})
"""

RUN_OUTCOMES_SQL = f"""
WITH c AS (SELECT DISTINCT run_id, line_no, app_id, started, fatal FROM ({CLASSIFY_LOGS_SQL})),
f AS (SELECT run_id, min(line_no) FILTER (WHERE fatal IS NOT NULL) AS cut FROM c GROUP BY run_id),
k AS (SELECT c.* , f.cut FROM c JOIN f USING (run_id) WHERE f.cut IS NULL OR c.line_no <= f.cut)
SELECT run_id, min(app_id) AS app_id, bool_or(started) AS started,
  max(CASE WHEN line_no = cut THEN fatal END) AS fatal, max(cut) AS fatal_line_no, count(*) AS n_lines
FROM k GROUP BY run_id
"""

ARCHIVE_LOGS_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS period_start, run_id, line_no, ts, level, module, func, lineno,
  message, raw FROM ({PARSE_LOGS_SQL})
"""

RETAIN_LATEST_PERIODS_SQL = f"""
WITH a AS ({ARCHIVE_LOGS_SQL}),
p AS (SELECT run_id, period_start, row_number() OVER (PARTITION BY run_id ORDER BY period_start DESC) AS r
      FROM (SELECT DISTINCT run_id, period_start FROM a WHERE period_start IS NOT NULL))
SELECT a.* FROM a JOIN p USING (run_id, period_start) WHERE p.r <= 4
"""

LOG_LEVEL_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS period_start, level, count(*) AS n
FROM ({_parsed_sql(0, "WHERE true QUALIFY row_number() OVER (PARTITION BY run_id, line_no) = 1")})
GROUP BY ALL
"""

APP_ERROR_COUNTS_SQL = f"""
SELECT e.app_id, r.app_name, e.day, e.errors, e.criticals FROM (
  SELECT app_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) FILTER (WHERE level = 'ERROR') AS errors,
    count(*) FILTER (WHERE level = 'CRITICAL') AS criticals
  FROM ({_parsed_sql(3, "WHERE true QUALIFY row_number() OVER (PARTITION BY run_id, line_no) = 1")})
  WHERE level IN ('ERROR', 'CRITICAL') GROUP BY ALL) e
LEFT JOIN app_registry r USING (app_id)
"""

RUN_TIME_SPAN_SQL = f"""
SELECT run_id, min(app_id) AS app_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_records,
  CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS span_seconds
FROM ({_parsed_sql(0, "WHERE true QUALIFY row_number() OVER (PARTITION BY run_id, line_no) = 1")})
WHERE ts IS NOT NULL GROUP BY run_id
"""

APP_UPTIME_BY_DAY_SQL = f"""
WITH t AS (SELECT run_id, min(ts) AS a, max(ts) AS b FROM ({_parsed_sql(0)}) GROUP BY run_id)
SELECT app_id, CAST(a AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_runs, avg(CAST(fatal IS NULL AS INTEGER)) AS ok_share,
  min(a) AS first_ts, max(b) AS last_ts
FROM ({RUN_OUTCOMES_SQL}) LEFT JOIN t USING (run_id) WHERE started GROUP BY ALL
"""

ERROR_REPORT_SQL = f"""
WITH l AS (
  SELECT *, max(CASE WHEN level IS NOT NULL THEN line_no END) OVER (PARTITION BY run_id ORDER BY line_no) AS head
  FROM ({_parsed_sql(0, "WHERE true QUALIFY row_number() OVER (PARTITION BY run_id, line_no) = 1")})),
r AS (
  SELECT run_id, head, string_agg(coalesce(message, raw), chr(10) ORDER BY line_no) AS text FROM l GROUP BY run_id, head),
e AS (SELECT l.*, r.text FROM l JOIN r ON r.run_id = l.run_id AND r.head = l.line_no WHERE level IN ('ERROR', 'CRITICAL'))
SELECT module, func, lineno, count(*) AS n_records, count(DISTINCT run_id) AS n_runs, count(DISTINCT app_id) AS n_apps,
  min(ts) AS first_ts, max(ts) AS last_ts, first(text ORDER BY ts DESC, run_id, line_no) AS last_text
FROM e GROUP BY module, func, lineno
"""
