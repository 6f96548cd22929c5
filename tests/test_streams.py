"""Streams over a folder that receives the table in several files, stopped
and restarted part-way; the final result must equal the batch job."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidepool.operators import logs as L
from tidepool.plans import logs as LP
from tidepool.plans import pickups as PP
from tidepool.plans import streams as SP
from tidepool.plans.schemas import FEEDBACK, load
from tidepool.sources.tables import append_stamped, ensure_table
from tidepool.streaming import jobs as S
from tests.oracle import assert_same, rows_of


def _split(table_path, folder, parts, key):
    """Write a table as `parts` files in a shuffled arrival order."""
    t = pq.read_table(table_path)
    n = t.num_rows
    order = sorted(range(n), key=lambda i: (hash((key, i)) % 1000003, i))
    os.makedirs(folder, exist_ok=True)
    files = []
    for p in range(parts):
        idx = order[p::parts]
        f = os.path.join(folder, f"part-{p:03d}.parquet")
        pq.write_table(t.take(idx), f)
        files.append(f)
    return files


def _arrive(files, inbox, which):
    for f in which:
        shutil.copy(files[f], os.path.join(inbox, os.path.basename(files[f])))


def _multiset(df):
    from collections import Counter

    return Counter(rows_of(df))


@pytest.fixture()
def inbox(scratch):
    return os.path.join(scratch, "inbox")


def test_pickup_hours_stream_restarts(spark, odd_root, scratch, inbox):
    files = _split(f"{odd_root}/pickups.parquet", f"{scratch}/parts", 4, "p")
    os.makedirs(inbox)
    _arrive(files, inbox, [0, 1])
    S.start_pickup_hours(spark, inbox, f"{scratch}/out", f"{scratch}/ckpt")
    _arrive(files, inbox, [2, 3])
    S.start_pickup_hours(spark, inbox, f"{scratch}/out", f"{scratch}/ckpt")
    assert _multiset(S.read_pickup_hours(spark, f"{scratch}/out")) == _multiset(PP.pickups_by_hour(spark, odd_root))


def test_feedback_stream_appends_once(spark, odd_root, scratch, inbox):
    files = _split(f"{odd_root}/feedback.parquet", f"{scratch}/parts", 3, "f")
    os.makedirs(inbox)
    name = "feedback_stream_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    _arrive(files, inbox, [0])
    S.start_feedback_append(spark, inbox, name, f"{scratch}/ckpt")
    _arrive(files, inbox, [1, 2])
    S.start_feedback_append(spark, inbox, name, f"{scratch}/ckpt")
    S.start_feedback_append(spark, inbox, name, f"{scratch}/ckpt")
    spark.catalog.refreshTable(name)
    out = spark.table(name)
    src = spark.read.parquet(f"{odd_root}/feedback.parquet").select("email", "feedback")
    assert _multiset(out.select("email", "feedback")) == _multiset(src)
    assert out.filter(F.try_to_timestamp("datetime", F.lit("yyyy-MM-dd HH:mm:ss")).isNull()).count() == 0


def test_log_archive_stream_equals_batch(spark, odd_root, scratch, inbox):
    files = _split(f"{odd_root}/app_logs.parquet", f"{scratch}/parts", 5, "l")
    os.makedirs(inbox)
    registry = load(spark, odd_root, "app_registry")
    _arrive(files, inbox, [0, 1, 2])
    S.start_log_archive(spark, inbox, registry, f"{scratch}/archive", f"{scratch}/ckpt")
    _arrive(files, inbox, [3, 4])
    S.start_log_archive(spark, inbox, registry, f"{scratch}/archive", f"{scratch}/ckpt")
    got = S.read_log_archive(spark, f"{scratch}/archive")
    batch = S.log_archive_rows(load(spark, odd_root, "app_logs"), registry)
    assert _multiset(got) == _multiset(batch.select(*got.columns))


def test_rotation_and_backups_equal_sql_after_restarts(spark, odd_root, scratch, inbox):
    files = _split(f"{odd_root}/app_logs.parquet", f"{scratch}/parts", 5, "t")
    os.makedirs(inbox)
    registry = load(spark, odd_root, "app_registry")
    for new in ([0, 1], [2], [3, 4], []):
        _arrive(files, inbox, new)
        S.start_log_rotation(spark, inbox, registry, f"{scratch}/days", f"{scratch}/ckpt-days", max_bytes_per_trigger=1)
        S.start_log_backups(spark, inbox, registry, f"{scratch}/logs", f"{scratch}/ckpt-logs", "04:00", "America/New_York", max_bytes_per_trigger=1)
    assert_same(S.read_rotated_logs(spark, f"{scratch}/days"), odd_root, SP.ROTATED_LOGS_SQL)
    assert_same(S.read_log_backups(spark, f"{scratch}/logs"), odd_root, SP.LOG_BACKUPS_SQL)
    archived = spark.read.option("recursiveFileLookup", "true").schema("line string").parquet(f"{scratch}/logs/archive")
    assert archived.count() == S.read_rotated_logs(spark, f"{scratch}/days").count()


def test_daily_periods_follow_clock_changes(spark):
    # New York moves its clocks on 2026-03-08 and 2026-11-01
    from datetime import datetime, timedelta, timezone
    from zoneinfo import ZoneInfo

    zone = ZoneInfo("America/New_York")
    for at_time in ("00:00", "01:30", "02:30", "04:00"):
        h, m = map(int, at_time.split(":"))
        for first in (datetime(2026, 3, 6), datetime(2026, 10, 30)):
            starts = sorted((first + timedelta(days=d, hours=h, minutes=m)).replace(tzinfo=zone).timestamp() for d in range(-2, 6))
            times = [int(first.replace(tzinfo=timezone.utc).timestamp()) + 600 * k + 7 for k in range(500)]
            rows = spark.createDataFrame([(t,) for t in times], "t long").select("t", F.unix_seconds(L.day_period(F.timestamp_seconds("t"), at_time, "America/New_York")))
            assert {r[0]: r[1] for r in rows.collect()} == {t: int(max(s for s in starts if s <= t)) for t in times}


@pytest.mark.parametrize("lines_per_group", [8, 4096])
def test_run_outcomes_stream_equals_batch(spark, odd_root, scratch, inbox, lines_per_group):
    files = _split(f"{odd_root}/app_logs.parquet", f"{scratch}/parts", 4, "r")
    os.makedirs(inbox)
    registry = load(spark, odd_root, "app_registry")
    args = (f"{scratch}/groups", f"{scratch}/outcomes", f"{scratch}/ckpt")
    _arrive(files, inbox, [0, 1])
    mode = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(mode, "dynamic")  # the user's own choice, which the stream leaves alone
    first = S.start_run_outcomes(spark, inbox, registry, *args, buckets=8, lines_per_group=lines_per_group, max_bytes_per_trigger=1)
    assert spark.conf.get(mode) == "dynamic" and first.lastProgress.batchId >= 1  # one file a batch
    spark.conf.unset(mode)
    _arrive(files, inbox, [2, 3])
    S.start_run_outcomes(spark, inbox, registry, *args, buckets=8, lines_per_group=lines_per_group)
    S.start_run_outcomes(spark, inbox, registry, *args, buckets=8, lines_per_group=lines_per_group)
    got = S.read_run_outcomes(spark, f"{scratch}/outcomes")
    assert _multiset(got) == _multiset(LP.run_outcomes(spark, odd_root))


def test_feedback_stream_keeps_rows_of_other_appends(spark, odd_root, scratch, inbox):
    files = _split(f"{odd_root}/feedback.parquet", f"{scratch}/parts", 2, "f")
    name, one = "feedback_shared_test", spark.createDataFrame([("a@example.com", "fine", None)], FEEDBACK)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ensure_table(spark, name, FEEDBACK)
    append_stamped(one, name)
    n = spark.read.parquet(f"{odd_root}/feedback.parquet").count()
    os.makedirs(inbox)
    for k in range(2):
        _arrive(files, inbox, [k])
        S.start_feedback_append(spark, inbox, name, f"{scratch}/ckpt")
    append_stamped(one, name)
    assert spark.table(name).count() == n + 2
