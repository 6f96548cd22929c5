"""Streaming jobs: per-hour pickup counts, stamped feedback appends, the log
archive and per-run outcomes."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.times import parse_slash_datetime
from tidepool.operators import logs as L
from tidepool.plans.schemas import APP_LOGS, FEEDBACK, PICKUPS
from tidepool.sources.files import stream_parquet
from tidepool.sources.tables import STAMP_FORMAT, batch_folder, ensure_table
from tidepool.streaming.outcomes import read_run_outcomes, start_run_outcomes
from tidepool.streaming.rotation import read_log_backups, read_rotated_logs, start_log_backups, start_log_rotation
from tidepool.streaming.runs import finish, run

__all__ = [
    "start_pickup_hours", "read_pickup_hours", "start_feedback_append", "log_archive_rows", "start_log_archive",
    "read_log_archive", "start_run_outcomes", "read_run_outcomes", "start_log_rotation", "read_rotated_logs",
    "start_log_backups", "read_log_backups",
]


# --- pickups per hour --------------------------------------------------------

def start_pickup_hours(spark: SparkSession, source: str, out_path: str, checkpoint: str, trigger: str | None = None,
                       max_bytes_per_trigger: int = 4 << 30, wait: bool = True) -> StreamingQuery:
    """Keep per-hour pickup counts current in ``out_path``.

    The aggregation state (at most 24 keys) lives in the checkpoint; each
    micro-batch overwrites ``out_path`` with the complete counts, so a
    replayed batch writes the same result again.
    """
    rows = stream_parquet(spark, source, PICKUPS, max_bytes_per_trigger)
    counts = (
        rows.select(parse_slash_datetime("pickup_time").alias("ts"))
        .filter(F.col("ts").isNotNull())
        .groupBy(F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return finish(run(writer, trigger), wait)


def read_pickup_hours(spark: SparkSession, out_path: str) -> DataFrame:
    """The published counts with every hour 0-23 present."""
    spine = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    counts = spark.read.schema("hour int, n bigint").parquet(out_path)
    return spine.join(F.broadcast(counts), "hour", "left").select("hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


# --- feedback appends --------------------------------------------------------

def start_feedback_append(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: str | None = None,
                          max_bytes_per_trigger: int = 4 << 30, wait: bool = True) -> StreamingQuery:
    """Append arriving feedback to ``table`` (created if missing), stamped with the micro-batch time.

    ``current_timestamp()`` in a stream is the batch's processing time. Every
    batch has a subfolder of the table, named by checkpoint and batch, so a
    repeated batch replaces itself and no other rows. Spark's own table sink
    would hide all rows that it did not write.
    """
    ensure_table(spark, table, FEEDBACK)
    folder = f"{batch_folder(spark, table)}/stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"
    rows = stream_parquet(spark, source, FEEDBACK, max_bytes_per_trigger).select(
        "email", "feedback", F.date_format(F.current_timestamp(), STAMP_FORMAT).alias("datetime")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}-{batch_id}")
        spark.catalog.refreshTable(table)

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return finish(run(writer, trigger), wait)


# --- log archive -------------------------------------------------------------

def log_archive_rows(lines: DataFrame, registry: DataFrame, seconds: int = 3600) -> DataFrame:
    """Scrub, classify and parse (INFO and up) lines, with their period of ``seconds``.

    Works on a batch or a stream: every step is row-local except the join of
    address lines to the (static) registry.
    """
    scrubbed = L.scrub_logs(lines.select("run_id", "line_no", "app_id", "source", "line"), registry)
    classified = L.classify_logs(scrubbed)
    parsed = classified.select("*", *L.parse_log_fields(F.col("line"), include_raw=False))
    parsed = parsed.filter(F.col("level").isNull() | (L.level_rank(F.col("level")) >= L.LEVELS.index("INFO")))
    return parsed.select(
        L.hour_period(F.col("ts"), seconds).alias("period_start"),
        "run_id", "line_no", "app_id", "source", "ts", "level", "message", "line", "started", "fatal",
    )


def start_log_archive(spark: SparkSession, source: str, registry: DataFrame, archive_path: str, checkpoint: str,
                      trigger: str | None = None, max_bytes_per_trigger: int = 4 << 30, wait: bool = True,
                      seconds: int = 3600) -> StreamingQuery:
    """Continuously append scrubbed, classified, parsed lines to a folder partitioned by periods of ``seconds``.

    Stateless: each line is filed under its own period, late or not. The
    file sink's commit log makes every batch land exactly once.
    """
    lines = stream_parquet(spark, source, APP_LOGS, max_bytes_per_trigger)
    rows = log_archive_rows(lines, registry, seconds).withColumn(L.PERIOD_KEY, F.unix_seconds("period_start")).drop("period_start")
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", archive_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(L.PERIOD_KEY)
    )
    return finish(run(writer, trigger), wait)


LOG_ARCHIVE_SCHEMA = (
    "run_id bigint, line_no bigint, app_id bigint, source string, ts timestamp, level string, message string, "
    "line string, started boolean, fatal string, period_epoch bigint"
)


def read_log_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive as committed by the stream."""
    columns = ["run_id", "line_no", "app_id", "source", "ts", "level", "message", "line", "started", "fatal"]
    return L.read_archive(spark, archive_path, columns, LOG_ARCHIVE_SCHEMA)
