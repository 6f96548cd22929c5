"""Timed log rotation as a stream: captured lines filed by the period in which they were collected.

``start_log_rotation`` archives everything. ``start_log_backups`` also keeps a
log of each app with its newest periods alone, as rotation with a backup count
does. It appends new lines and rewrites only folders with expired periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators import logs as L
from tidepool.plans.schemas import APP_LOGS
from tidepool.sources.files import stream_parquet
from tidepool.streaming.runs import finish, run

LINE_COLUMNS = "run_id bigint, line_no bigint, app_id bigint, source string, received_at timestamp, line string"
_NAMES = [c.split()[0] for c in LINE_COLUMNS.split(", ")]


def rotated_lines(lines: DataFrame, registry: DataFrame, period: Column) -> DataFrame:
    """Scrubbed lines but for parsed DEBUG ones, with the start of their ``period`` in seconds since the epoch."""
    level = L.parse_log_fields(F.col("line"), include_raw=False)[1]
    scrubbed = L.scrub_logs(lines.select(*_NAMES), registry)
    return scrubbed.filter(~level.eqNullSafe("DEBUG")).select(F.unix_seconds(period).alias(L.PERIOD_KEY), *_NAMES)


def start_log_rotation(spark: SparkSession, source: str, registry: DataFrame, archive_path: str, checkpoint: str,
                       seconds: int = 86400, trigger: str | None = None, max_bytes_per_trigger: int = 4 << 30,
                       wait: bool = True) -> StreamingQuery:
    """Append arriving lines to a folder partitioned by periods of ``seconds``, aligned to the epoch in UTC.

    The file sink's commit log makes every batch land once, whatever stops and
    restarts there are.
    """
    if seconds < 1:
        raise ValueError("a period lasts one second at least")
    lines = stream_parquet(spark, source, APP_LOGS, max_bytes_per_trigger)
    rows = rotated_lines(lines, registry, L.hour_period(F.col("received_at"), seconds))
    writer = rows.writeStream.format("parquet").option("path", archive_path).option("checkpointLocation", checkpoint)
    return finish(run(writer.partitionBy(L.PERIOD_KEY), trigger), wait)


def read_rotated_logs(spark: SparkSession, archive_path: str) -> DataFrame:
    return L.read_archive(spark, archive_path, _NAMES, f"{LINE_COLUMNS}, {L.PERIOD_KEY} bigint")


def start_log_backups(spark: SparkSession, source: str, registry: DataFrame, path: str, checkpoint: str,
                      at_time: str = "00:00", zone: str = "UTC", backup_count: int = 3, trigger: str | None = None,
                      max_bytes_per_trigger: int = 4 << 30, wait: bool = True) -> StreamingQuery:
    """Archive arriving lines, and keep a log of each app's newest period and the ``backup_count`` before it.

    A period runs from ``at_time`` (hours and minutes) on one day in ``zone`` to
    the same on the next. Periods without lines do not count. Under ``path``,
    every batch has its own folder in ``archive``, from which the log in ``log``
    is brought up to date; a repeated batch replaces what it wrote before.
    """
    lines = stream_parquet(spark, source, APP_LOGS, max_bytes_per_trigger)
    rows = rotated_lines(lines, registry, L.day_period(F.col("received_at"), at_time, zone))
    log, stored = f"{path}/log", f"{LINE_COLUMNS}, {L.PERIOD_KEY} bigint, batch bigint"

    def replace(table: DataFrame) -> None:
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(L.PERIOD_KEY, "batch").parquet(log)

    def known(sess: SparkSession, batch_id: int) -> DataFrame:
        """The periods of each app after a batch, a few rows for each, and whether they have expired."""
        return sess.read.schema(f"app_id bigint, {L.PERIOD_KEY} bigint, expired boolean").parquet(f"{path}/periods-{batch_id % 2}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        batch.write.mode("overwrite").partitionBy(L.PERIOD_KEY).parquet(f"{path}/archive/batch={batch_id}")
        new = sess.read.schema(f"{LINE_COLUMNS}, {L.PERIOD_KEY} bigint").parquet(f"{path}/archive/batch={batch_id}")
        periods = new.select("app_id", L.PERIOD_KEY)
        if batch_id:
            periods = periods.unionByName(known(sess, batch_id - 1).filter("NOT expired").drop("expired"))
        newest = Window.partitionBy("app_id").orderBy(F.desc(L.PERIOD_KEY))
        ranked = periods.distinct().withColumn("expired", F.row_number().over(newest) > backup_count + 1)
        # batches take turns with two folders, so a repeated one finds what it found before
        ranked.write.mode("overwrite").parquet(f"{path}/periods-{batch_id % 2}")
        keys, expired = ["app_id", L.PERIOD_KEY], known(sess, batch_id).filter("expired").drop("expired")

        replace(new.join(expired, keys, "left_anti").withColumn("batch", F.lit(batch_id)))
        if not expired.isEmpty():
            lines = sess.read.schema(stored).parquet(log)
            folders = lines.join(expired, keys, "left_semi").select(L.PERIOD_KEY, "batch").distinct()
            left = lines.join(folders, [L.PERIOD_KEY, "batch"], "left_semi").join(expired, keys, "left_anti")
            # Spark replaces a folder only where it gets rows, so each gets one without values
            replace(left.unionByName(folders, allowMissingColumns=True))

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return finish(run(writer, trigger), wait)


def read_log_backups(spark: SparkSession, path: str) -> DataFrame:
    """All apps' logs: ``app_id``, ``period_start`` and the lines."""
    rows = L.read_archive(spark, f"{path}/log", _NAMES, f"{LINE_COLUMNS}, {L.PERIOD_KEY} bigint").filter("run_id IS NOT NULL")
    return rows.select("app_id", "period_start", "run_id", "line_no", "source", "received_at", "line")
