"""The streaming jobs run over a table folder: each call starts from nothing
(fresh output and checkpoint under the shared folder), processes everything
that has arrived and returns the committed result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans.logs import LOG_LINE_SQL, SCRUB_LOGS_SQL
from tidepool.plans.schemas import load
from tidepool.session import fresh_name, job_dir
from tidepool.streaming import jobs as S


def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_pickup_hours(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per-hour pickup counts kept by a stream over the pickups files."""
    work = work_dir or job_dir(spark, "stream_pickup_hours", fresh=True)
    S.start_pickup_hours(spark, _source(root, "pickups"), f"{work}/counts", f"{work}/checkpoint")
    return S.read_pickup_hours(spark, f"{work}/counts")


def stream_feedback_append(spark: SparkSession, root: str, table: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Feedback appended by a stream to a table created if missing, stamped at processing time."""
    name = table or fresh_name("feedback_stream")
    work = work_dir or job_dir(spark, "stream_feedback_append", fresh=True)
    S.start_feedback_append(spark, _source(root, "feedback"), name, f"{work}/checkpoint")
    spark.catalog.refreshTable(name)
    return spark.table(name).select("email", "feedback", "datetime")


def stream_logs(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The log archive written by a stream over the log files."""
    work = work_dir or job_dir(spark, "stream_logs", fresh=True)
    S.start_log_archive(spark, _source(root, "app_logs"), load(spark, root, "app_registry"), f"{work}/archive",
                        f"{work}/checkpoint")
    return S.read_log_archive(spark, f"{work}/archive")


def stream_rotated_logs(spark: SparkSession, root: str, work_dir: str | None = None, seconds: int = 86400) -> DataFrame:
    """All captured output archived by the day of its collection, or by periods of other ``seconds``."""
    work = work_dir or job_dir(spark, "stream_rotated_logs", fresh=True)
    S.start_log_rotation(spark, _source(root, "app_logs"), load(spark, root, "app_registry"), f"{work}/archive",
                         f"{work}/checkpoint", seconds)
    return S.read_rotated_logs(spark, f"{work}/archive")


def stream_log_backups(spark: SparkSession, root: str, work_dir: str | None = None, at_time: str = "04:00",
                       zone: str = "America/New_York", backup_count: int = 3) -> DataFrame:
    """Every app's newest log periods, rotated at a local time of day, while an archive keeps all lines."""
    work = work_dir or job_dir(spark, "stream_log_backups", fresh=True)
    S.start_log_backups(spark, _source(root, "app_logs"), load(spark, root, "app_registry"), f"{work}/logs",
                        f"{work}/checkpoint", at_time, zone, backup_count)
    return S.read_log_backups(spark, f"{work}/logs")


def stream_run_outcomes(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per-run outcomes kept current by a stream over the log files."""
    work = work_dir or job_dir(spark, "stream_run_outcomes", fresh=True)
    S.start_run_outcomes(spark, _source(root, "app_logs"), load(spark, root, "app_registry"), f"{work}/groups",
                         f"{work}/outcomes", f"{work}/checkpoint")
    return S.read_run_outcomes(spark, f"{work}/outcomes")


ROTATED_LOGS_SQL = f"""
SELECT to_timestamp(floor(epoch(l.received_at) / 86400) * 86400) AS period_start, s.run_id, s.line_no, s.app_id, s.source,
  l.received_at, s.line
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, line_no) AS copy FROM ({SCRUB_LOGS_SQL})) s
JOIN (SELECT *, row_number() OVER (PARTITION BY run_id, line_no) AS copy FROM app_logs) l
  ON l.run_id = s.run_id AND l.line_no = s.line_no AND l.copy = s.copy
WHERE NOT (regexp_full_match(s.line, '(?s){LOG_LINE_SQL}') AND regexp_extract(s.line, '(?s){LOG_LINE_SQL}', 2) = 'DEBUG'
  AND try_strptime(regexp_extract(s.line, '(?s){LOG_LINE_SQL}', 1), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL)
"""

LOG_BACKUPS_SQL = f"""
WITH p AS (
  SELECT * REPLACE (((date_trunc('day', received_at AT TIME ZONE 'America/New_York' - INTERVAL 4 HOUR) + INTERVAL 4 HOUR)
    AT TIME ZONE 'America/New_York') AS period_start) FROM ({ROTATED_LOGS_SQL}))
SELECT app_id, period_start, run_id, line_no, source, received_at, line FROM p
QUALIFY dense_rank() OVER (PARTITION BY app_id ORDER BY period_start DESC) <= 4
"""
