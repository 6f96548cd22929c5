"""Per-run outcomes kept current by a stream, with bounded state.

A run's outcome needs its distinct lines up to its first fatal line, and a
late fatal line can shorten that prefix at any time. The stream therefore
keeps, per run and group of ``LINES_PER_GROUP`` consecutive line numbers,
a bitmap of the lines seen in Spark's state store (``applyInPandasWithState``):
a hot run is spread over many entries of half a kilobyte each, and repeats are
recognised however late they arrive.

Each micro-batch emits the summaries of the groups it changed; a
``foreachBatch`` stores them, so the batch is worked out once, merges them into a summary table (one row per group, about
one row per few thousand lines) and recomputes the outcomes of the runs in
the touched buckets from that small table. Both tables are partitioned by
run bucket and only touched buckets are overwritten, so a replayed batch
writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidepool.operators import logs as L
from tidepool.plans.schemas import APP_LOGS
from tidepool.sources.files import stream_parquet
from tidepool.streaming.runs import finish, run

LINES_PER_GROUP = 4096
RUN_BUCKETS = 64

GROUP_SUMMARY = (
    "run_id bigint, grp bigint, app_id bigint, n_lines bigint, fatal_key bigint, n_upto_fatal bigint, first_start bigint"
)
GROUP_STATE = "seen binary, app_id bigint, fatal_key bigint, first_start bigint"
OUTCOMES = "run_id bigint, app_id bigint, started boolean, fatal string, fatal_line_no bigint, n_lines bigint, bucket int"


def _summariser(lines_per_group: int):
    """Merges new lines into one group's state and emits the group's summary.

    ``fatal_key`` is ``line_no * 2 + kind`` of the group's first fatal line;
    ``n_upto_fatal`` counts the group's distinct lines up to that line.
    """

    def summarise(key, batches, state):
        import numpy as np
        import pandas as pd

        run_id, grp = key
        packed, *firsts = state.get if state.exists else (bytes(-(-lines_per_group // 8)), None, None, None)
        seen = np.unpackbits(np.frombuffer(packed, np.uint8), count=lines_per_group)

        for pdf in batches:
            seen[pdf["line_no"].to_numpy(np.int64) - grp * lines_per_group] = 1
            found = pdf["app_id"].min(), pdf["fatal_key"].min(), pdf["line_no"].where(pdf["started"]).min()
            firsts = [old if pd.isna(new) else int(new) if old is None else min(old, int(new)) for old, new in zip(firsts, found)]
        app_id, fatal_key, first_start = firsts
        upto = lines_per_group if fatal_key is None else fatal_key // 2 - grp * lines_per_group + 1
        state.update((np.packbits(seen).tobytes(), *firsts))
        yield pd.DataFrame({
            "run_id": [run_id], "grp": [grp], "app_id": [app_id], "n_lines": [int(seen.sum())],
            "fatal_key": [fatal_key], "n_upto_fatal": [int(seen[:upto].sum())], "first_start": [first_start],
        })

    return summarise


def outcomes_from_groups(groups: DataFrame, lines_per_group: int = LINES_PER_GROUP) -> DataFrame:
    """Run outcomes from group summaries (``GROUP_SUMMARY`` rows).

    Groups before the first fatal line's group count fully, that group
    counts its lines up to the fatal line, later groups not at all.
    """
    per_run = groups.groupBy("run_id").agg(
        F.min("fatal_key").alias("_fkey"), F.min("first_start").alias("_first_start"), F.min("app_id").alias("app_id")
    )
    fatal_line = F.floor(F.col("_fkey") / 2).cast("bigint")
    counted = groups.join(per_run.select("run_id", "_fkey"), "run_id").groupBy("run_id").agg(
        F.sum(
            F.when(F.col("_fkey").isNull(), F.col("n_lines"))
            .when(F.col("grp") < F.floor(F.floor(F.col("_fkey") / 2) / lines_per_group), F.col("n_lines"))
            .when(F.col("fatal_key") == F.col("_fkey"), F.col("n_upto_fatal"))
            .otherwise(F.lit(0))
        ).alias("n_lines")
    )
    kind = F.element_at(F.array(*[F.lit(k) for k in L.FATAL_KINDS]), (F.col("_fkey") % 2).cast("int") + 1)
    started = F.col("_first_start").isNotNull() & (F.col("_fkey").isNull() | (F.col("_first_start") <= fatal_line))
    return per_run.join(counted, "run_id").select(
        "run_id", "app_id", started.alias("started"), F.when(F.col("_fkey").isNotNull(), kind).alias("fatal"),
        fatal_line.alias("fatal_line_no"), F.col("n_lines").cast("bigint").alias("n_lines"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def start_run_outcomes(spark: SparkSession, source: str, registry: DataFrame, summary_path: str, out_path: str,
                       checkpoint: str, trigger: str | None = None, max_bytes_per_trigger: int = 4 << 30,
                       buckets: int = RUN_BUCKETS, lines_per_group: int = LINES_PER_GROUP,
                       wait: bool = True) -> StreamingQuery:
    """Start (and by default finish) the stream; see the module description."""
    lines = stream_parquet(spark, source, APP_LOGS, max_bytes_per_trigger)
    scrubbed = L.scrub_logs(lines.select("run_id", "line_no", "app_id", "source", "line"), registry)
    classified = L.classify_logs(scrubbed)
    code = F.when(F.col("fatal") == L.FATAL_KINDS[0], F.lit(0)).when(F.col("fatal") == L.FATAL_KINDS[1], F.lit(1))
    keyed = classified.select(
        "run_id", "line_no", "app_id", "started",
        (F.col("line_no") * 2 + code).alias("fatal_key"),
        F.floor(F.col("line_no") / lines_per_group).cast("bigint").alias("grp"),
    )
    summaries = keyed.groupBy("run_id", "grp").applyInPandasWithState(
        _summariser(lines_per_group), GROUP_SUMMARY, GROUP_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        bucket = F.pmod(F.xxhash64("run_id"), F.lit(buckets)).cast("int")
        rows = GROUP_SUMMARY + ", bucket int"

        def replace(table: DataFrame, path: str) -> None:
            table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

        batch.withColumn("bucket", bucket).write.mode("overwrite").parquet(f"{summary_path}__batch")
        fresh = sess.read.schema(rows).parquet(f"{summary_path}__batch")
        touched = F.col("bucket").isin([r.bucket for r in fresh.select("bucket").distinct().collect()])  # at most `buckets` values
        if _exists(sess, summary_path):
            stored = sess.read.schema(rows).parquet(summary_path).filter(touched)
            replace(stored.join(fresh.select("run_id", "grp"), ["run_id", "grp"], "left_anti").unionByName(fresh), summary_path)
        else:
            replace(fresh, summary_path)
        groups = sess.read.schema(rows).parquet(summary_path).filter(touched)
        replace(outcomes_from_groups(groups, lines_per_group).withColumn("bucket", bucket), out_path)

    writer = summaries.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return finish(run(writer, trigger), wait)


def read_run_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    df = spark.read.schema(OUTCOMES).parquet(out_path)
    return df.select("run_id", "app_id", "started", "fatal", "fatal_line_no", "n_lines")
