"""Process-output logs: scrubbing, classification, parsing, run outcomes,
time-partitioned archiving and retention.

Every step is a narrow column expression except where a grouping is the
point (run outcomes, retention, counts). A run may hold a large share of all
lines, so no step gathers a run's lines in one task: de-duplication shuffles
on ``(run_id, line_no)``, and per-run results come from partial
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.times import log_instant_from_text

# Levels in increasing severity.
LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]

# [time] [LEVEL] {module.py:func:lineno} - message
LOG_LINE = (
    r"(?s)^\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4})\] \[(DEBUG|INFO|WARNING|ERROR|CRITICAL)\] "
    r"\{([^:{}]*)\.py:([^:{}]*):(\d+)\} - (.*)\z"
)

# Tunnel-client source tags such as [client/control.go:414], and their mask.
SOURCE_TAG = r"\[[^\[]*\.go:\d+\]"
SOURCE_MASK = "[client]"
# ssh-mode banner marker and address line prefix.
SSH_BANNER = "frp (via SSH)"
ADDRESS_PREFIX = "RemoteAddress"
# Line contents that signal a started tunnel.
STARTED_MARKERS = ["start proxy success", "start visitor success", "RemoteAddress"]
# Fatal outcomes: a proxy name conflict, and a visitor connection error.
NAME_CONFLICT = r"(?s)start error: proxy.*already exists"
VISITOR_ERROR = "start new visitor connection error"

PARSED_COLUMNS = ["ts", "level", "module", "func", "lineno", "message", "raw"]


def level_rank(level: Column) -> Column:
    """0 for DEBUG up to 4 for CRITICAL; null for anything else."""
    return F.array_position(F.array(*[F.lit(v) for v in LEVELS]), level).cast("int") - 1


def parse_log_fields(line: Column, include_raw: bool = True) -> list[Column]:
    """The parsed fields of a log line, all null when the line does not follow the layout.

    One regular-expression test checks the layout and one replacement
    rewrites the line as its six groups joined by '{' (a character the
    first five groups cannot hold), so a split with a limit of six recovers
    them, the message last and whole. With ``include_raw`` the unchanged
    line is added as ``raw``.
    """
    groups = F.split(F.regexp_replace(line, LOG_LINE, "$1{$2{$3{$4{$5{$6"), r"\{", 6)

    def group(i: int) -> Column:
        return F.element_at(groups, i)

    ts = log_instant_from_text(group(1))
    ok = line.rlike(LOG_LINE) & ts.isNotNull()

    def field(i: int) -> Column:
        return F.when(ok, group(i))

    return [
        F.when(ok, ts).alias("ts"),
        field(2).alias("level"),
        field(3).alias("module"),
        field(4).alias("func"),
        field(5).try_cast("int").alias("lineno"),
        field(6).alias("message"),
    ] + ([line.alias("raw")] if include_raw else [])


def parse_logs(lines: DataFrame, line_col: str = "line", min_level: str = "INFO", keep: list[str] | None = None) -> DataFrame:
    """Typed log records at or above ``min_level``; lines off the layout are kept with null fields."""
    if min_level not in LEVELS:
        raise ValueError(f"min_level must be one of {LEVELS}")
    keep = ["run_id", "line_no"] if keep is None else keep
    parsed = lines.select(*keep, *parse_log_fields(F.col(line_col)))
    return parsed.filter(F.col("level").isNull() | (level_rank(F.col("level")) >= LEVELS.index(min_level)))


def _blank(line: Column) -> Column:
    return line.rlike(r"^\s*\z")


def scrub_logs(lines: DataFrame, addresses: DataFrame | None = None, line_col: str = "line", mode_col: str = "source",
               key: str = "app_id", address_col: str = "public_url") -> DataFrame:
    """Clean tunnel-client output per row mode.

    * ``native``: mask every ``[... .go:N]`` source tag as ``[client]``.
    * ``ssh``: drop banner and blank lines; an address line becomes
      ``RemoteAddress: <public address>`` (unchanged without an address).
    * anything else: unchanged.

    The address table joins by one plain left join, whatever its size, so a
    restarted stream has the plan that its checkpoint knows.
    """
    mode, line = F.col(mode_col), F.col(line_col)
    masked = F.when(mode == "native", F.regexp_replace(line, SOURCE_TAG, SOURCE_MASK)).otherwise(line)
    kept = lines.filter(~((mode == "ssh") & (line.contains(SSH_BANNER) | _blank(line))) | mode.isNull())
    if addresses is None:
        return kept.withColumn(line_col, masked)
    is_address = F.coalesce((mode == "ssh") & line.startswith(ADDRESS_PREFIX), F.lit(False))
    book = addresses.select(key, F.col(address_col).alias("_address")).filter(F.col("_address").isNotNull())
    rewritten_line = F.when(
        is_address & F.col("_address").isNotNull(), F.concat(F.lit(ADDRESS_PREFIX + ": "), F.col("_address"))
    ).otherwise(masked)
    return kept.join(book, key, "left").withColumn(line_col, rewritten_line).select(*kept.columns)


def classify_logs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``started`` (a start signal) and ``fatal`` (``name_conflict``, ``visitor_error`` or null)."""
    line = F.col(line_col)
    started = F.lit(False)
    for marker in STARTED_MARKERS:
        started = started | line.contains(marker)
    fatal = F.when(line.rlike(NAME_CONFLICT), F.lit("name_conflict")).when(line.contains(VISITOR_ERROR), F.lit("visitor_error"))
    return lines.withColumn("started", started).withColumn("fatal", fatal)


FATAL_KINDS = ["name_conflict", "visitor_error"]


def run_outcomes(classified: DataFrame, run_id: str = "run_id", line_no: str = "line_no") -> DataFrame:
    """Per run: did it start before or at its first fatal line, and how did it end.

    Returns ``(run_id, app_id, started, fatal, fatal_line_no, n_lines)``;
    exact repeats count once, and lines after the first fatal one are
    ignored.

    The lines are read once. Every 64 consecutive line numbers of a run become
    the bits of one long, which counts repeats once, and every 4,096 become a
    summary; only the summaries of a run meet in one task. The first fatal
    line's kind rides in the low bit of a minimum: ``line_no * 2 + kind``.
    """
    line, code = F.col(line_no), F.when(F.col("fatal") == FATAL_KINDS[0], 0).when(F.col("fatal") == FATAL_KINDS[1], 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), line.bitwiseAND(F.lit(63)).cast("int"))
    firsts = ["_fkey", "_start", "app_id"]
    words = classified.groupBy(run_id, F.shiftright(line, 6).alias("_word")).agg(
        F.bit_or(bit).alias("_bits"), F.min(line * 2 + code).alias("_fkey"), F.min(F.when(F.col("started"), line)).alias("_start"),
        F.min("app_id").alias("app_id"),
    )
    groups = words.groupBy(run_id, F.shiftright("_word", 6).alias("_group")).agg(
        F.collect_list(F.struct("_word", "_bits")).alias("_words"), *(F.min(c).alias(c) for c in firsts)
    )
    cut = F.shiftright("_fkey", 1)
    # the bits up to the fatal line's own; shifting down from all 64 fits a long at every line number
    upto = F.call_function("shiftrightunsigned", F.lit(-1).cast("bigint"), F.lit(63) - cut.bitwiseAND(F.lit(63)).cast("int"))

    def lines_read(n: Column, w: Column) -> Column:
        last = F.shiftright(cut, 6)
        bits = F.when(cut.isNull() | (w["_word"] < last), w["_bits"]).when(w["_word"] == last, w["_bits"].bitwiseAND(upto))
        return n + F.coalesce(F.bit_count(bits), F.lit(0))

    counted = groups.select(run_id, "_group", *firsts, F.aggregate("_words", F.lit(0), lines_read).alias("_n"))
    first_fatal = F.min("_fkey").over(Window.partitionBy(run_id))
    read = counted.withColumn("_end", F.shiftright(first_fatal, 13))
    runs = read.groupBy(run_id).agg(
        *(F.min(c).alias(c) for c in firsts),
        F.sum(F.when(F.col("_end").isNull() | (F.col("_group") <= F.col("_end")), F.col("_n"))).alias("n_lines"),
    )
    kind = F.element_at(F.array(*[F.lit(k) for k in FATAL_KINDS]), (F.col("_fkey") % 2).cast("int") + 1)
    started = F.col("_start").isNotNull() & (cut.isNull() | (F.col("_start") <= cut))
    return runs.select(
        run_id, "app_id", started.alias("started"), F.when(cut.isNotNull(), kind).alias("fatal"), cut.alias("fatal_line_no"), "n_lines",
    )


def record_starts(parsed: DataFrame, run_id: str = "run_id", line_no: str = "line_no", group: int = 4096) -> DataFrame:
    """Add ``record_no``: the number of the last parsed line of the run up to each line, null before the first one.

    A record is a parsed line and the unparsed ones after it, such as a
    traceback. Runs are worked through in groups of ``group`` line numbers;
    what a group takes over from earlier ones comes from a table with one row
    per group, so no task sorts a whole run.
    """
    rows = parsed.withColumn("_group", F.floor(F.col(line_no) / group))
    head = F.when(F.col("level").isNotNull(), F.col(line_no))
    so_far = Window.partitionBy(run_id, "_group").orderBy(line_no).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(run_id).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(run_id, "_group").agg(F.max(head).alias("_last"))
    before = last.select(run_id, "_group", F.max("_last").over(earlier).alias("_before"))
    found = rows.withColumn("_own", F.max(head).over(so_far)).join(before, [run_id, "_group"])
    return found.withColumn("record_no", F.coalesce("_own", "_before")).select(*parsed.columns, "record_no")


def hour_period(ts: Column, seconds: int = 3600, offset_seconds: int = 0) -> Column:
    """Start of the period containing ``ts``, periods aligned to the epoch (plus an offset), in UTC."""
    secs = F.unix_seconds(ts) - offset_seconds
    return F.timestamp_seconds(F.floor(secs / seconds) * seconds + offset_seconds)


def day_period(ts: Column, at_time: str = "00:00", zone: str = "UTC") -> Column:
    """Start of the period containing ``ts`` that runs from ``at_time`` on a day in ``zone`` to the same on the next.

    Periods follow the zone's clock changes, whatever the session's time zone. A
    time that a change leaves out is moved on by it, and of two the first counts.
    """
    hours, minutes = (int(part) for part in at_time.split(":"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch + F.make_dt_interval(secs=F.unix_seconds(ts)))
    day = (local - F.make_dt_interval(hours=F.lit(hours), mins=F.lit(minutes))).cast("date")

    def start(days: int) -> Column:
        begin = F.date_add(day, days).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours), mins=F.lit(minutes))
        at = F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, F.convert_timezone(F.lit(zone), F.lit("UTC"), begin)))
        return F.when(at <= ts, at)

    # next to a clock change the day may be off by one
    return F.greatest(start(-1), start(0), start(1))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def with_period(df: DataFrame, ts: str = "ts", seconds: int = 3600, out: str = "period_start") -> DataFrame:
    return df.withColumn(out, hour_period(F.col(ts), seconds))


# Partition column of the archive: the period's start in seconds since the epoch, which no time zone changes.
PERIOD_KEY = "period_epoch"


def archive_logs(records: DataFrame, path: str, ts: str = "ts", seconds: int = 3600) -> DataFrame:
    """File records into time partitions under ``path`` (replacing its content) and read them back.

    Each record goes under the start of its period; records without a time
    go under a null period. Before writing, rows are rebalanced by period:
    adaptive execution packs small periods into few tasks and splits a busy
    period over several, so the archive gets few files per period without
    one task writing a hot period alone.
    """
    staged = with_period(records, ts, seconds).withColumn(PERIOD_KEY, F.unix_seconds("period_start")).drop("period_start")
    staged.hint("rebalance", PERIOD_KEY).write.mode("overwrite").partitionBy(PERIOD_KEY).parquet(path)
    return read_archive(records.sparkSession, path, records.columns, staged.schema)


def read_archive(spark: SparkSession, path: str, columns: list[str], schema: T.StructType | str) -> DataFrame:
    """The archive's ``columns`` after ``period_start``."""
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(F.timestamp_seconds(PERIOD_KEY).alias("period_start"), *columns)


def retain_latest(df: DataFrame, source: str = "run_id", period: str = "period_start", backup_count: int = 3) -> DataFrame:
    """Rows in each source's newest period and its ``backup_count`` newest earlier periods.

    The ranking runs over the distinct ``(source, period)`` pairs only, a
    small table, and selects rows with a semi join; null periods are left
    out. Nothing is deleted.
    """
    periods = df.select(source, period).filter(F.col(period).isNotNull()).distinct()
    newest = Window.partitionBy(source).orderBy(F.col(period).desc())
    keep = periods.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= backup_count + 1).drop("_r")
    return df.join(keep, [source, period], "left_semi").select(*df.columns)
