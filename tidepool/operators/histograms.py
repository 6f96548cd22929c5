"""Equal-width histograms as one partial aggregation plus a bin spine.

Edges are ``lo + i * (hi - lo) / bins`` in double precision. A value falls in
the bin whose lower edge is the largest edge not above it, and the top edge
falls in the last bin. The bin index is first estimated by division and then
corrected by one step against the exact edges, so it agrees with the edge
list even where the division rounds the other way.

The data range, when not given, is a scalar subquery: Spark evaluates it
once and inlines it, so nothing is collected and no join to a one-row table
is needed. Counting is a ``groupBy(bin)`` whose partial aggregation leaves
at most ``bins`` rows per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.geometry import is_finite


def _check_bins(bins: int) -> None:
    if not isinstance(bins, int) or bins < 1:
        raise ValueError("bins must be a positive integer")


def edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    """The ``i``-th edge of ``bins`` equal-width bins over ``[lo, hi]``."""
    return lo + i.cast("double") * (hi - lo) / F.lit(float(bins))


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """The bin of ``v`` among ``bins`` equal-width bins over ``[lo, hi]``."""
    last = F.lit(bins - 1)
    guess = F.least(F.greatest(F.floor((v - lo) / (hi - lo) * F.lit(float(bins))).cast("int"), F.lit(0)), last)
    return (
        F.when(v < edge(lo, hi, guess, bins), guess - 1)
        .when((guess < last) & (v >= edge(lo, hi, guess + 1, bins)), guess + 1)
        .otherwise(guess)
    )


def _prepared(df: DataFrame, col: str, value_range) -> tuple[DataFrame, Column, Column, Column]:
    """Finite values, the bin range and the number of counted values.

    The range (when not given) and the count come from one aggregate used as
    a scalar subquery; a constant column widens by 0.5 each way.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(is_finite("v"))
    if value_range is not None:
        lo_v, hi_v = float(value_range[0]), float(value_range[1])
        if not lo_v < hi_v:
            raise ValueError("value_range must be increasing")
        values = values.filter((F.col("v") >= lo_v) & (F.col("v") <= hi_v))
        stats = values.agg(F.count(F.lit(1)).alias("n")).select(F.struct("n")).scalar()
        return values, F.lit(lo_v), F.lit(hi_v), stats["n"]
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    scalar = stats.select(F.struct("lo", "hi", "n")).scalar()
    lo, hi = scalar["lo"], scalar["hi"]
    same = lo == hi
    return values, F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi), scalar["n"]


def _spine(spark: SparkSession, bins: int, lo: Column, hi: Column) -> DataFrame:
    return spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        edge(lo, hi, F.col("id"), bins).alias("lo"),
        edge(lo, hi, F.col("id") + 1, bins).alias("hi"),
    )


def _counted(df: DataFrame, col: str, bins: int, value_range) -> tuple[DataFrame, Column]:
    _check_bins(bins)
    values, lo, hi, n = _prepared(df, col, value_range)
    counts = values.groupBy(bin_index(F.col("v"), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # the counts have at most `bins` rows, so broadcasting them is bounded
    hist = (
        _spine(df.sparkSession, bins, lo, hi)
        .join(F.broadcast(counts), "bin", "left")
        .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )
    return hist, n


def histogram(df: DataFrame, col: str, bins: int = 20, value_range: tuple[float, float] | None = None) -> DataFrame:
    """Counts per equal-width bin: ``(bin, lo, hi, n)``, every bin returned.

    Null, NaN and infinite values are ignored, and so are values outside
    ``value_range`` when one is given; otherwise the range is the data's.
    """
    return _counted(df, col, bins, value_range)[0]


def density_histogram(df: DataFrame, col: str, bins: int = 20, value_range=None) -> DataFrame:
    """The histogram normalised to unit area: ``density = n / (N * width)``.

    ``N`` comes from the same scalar aggregate as the range, so the data is
    scanned once for the range and once for the counts.
    """
    hist, total = _counted(df, col, bins, value_range)
    return hist.select(
        "bin", "lo", "hi",
        F.coalesce(F.try_divide(F.col("n").cast("double"), total * (F.col("hi") - F.col("lo"))), F.lit(0.0)).alias("density"),
    )


def hour_histogram(df: DataFrame, ts: str) -> DataFrame:
    """Rows per hour of the day, always 24 rows ``(hour, n)``; null times are left out."""
    # null times form a null-hour group that the join to the hour spine drops;
    # no filter, so the time expression is not copied into the scan
    counts = df.groupBy(F.hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    spine = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    # at most 24 count rows: a bounded broadcast
    return spine.join(F.broadcast(counts), "hour", "left").select(
        "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def linked_histograms(df: DataFrame, axes: Sequence[str], selected: Column, bins: int = 20) -> DataFrame:
    """Selected and unselected counts per axis and bin, on edges from all rows.

    ``selected`` is a boolean Column over ``df``. Each axis gets ``bins``
    bins spanning its own minimum to maximum (one scalar subquery for all
    axes). All axes are counted in one aggregation after an ``explode`` into
    ``(axis, value, lo, hi)`` rows. When no row or every row is selected,
    both counts are zero, as a linked view shows nothing to compare.
    """
    _check_bins(bins)
    spark = df.sparkSession
    pts = df.select(*[F.col(a).cast("double").alias(a) for a in axes], F.coalesce(selected, F.lit(False)).alias("_sel"))
    stats = pts.agg(
        *[F.struct(F.min(a).alias("lo"), F.max(a).alias("hi")).alias(a) for a in axes],
        F.count_if(F.col("_sel")).alias("_s"),
        F.count_if(~F.col("_sel")).alias("_u"),
    )
    scalar = stats.select(F.struct(*axes, "_s", "_u")).scalar()

    def axis_range(a: str) -> tuple[Column, Column]:
        lo, hi = scalar[a]["lo"], scalar[a]["hi"]
        same = lo == hi
        return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)

    ranges = {a: axis_range(a) for a in axes}
    long = pts.select(
        "_sel",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("axis"), F.col(a).alias("v"), ranges[a][0].alias("lo"), ranges[a][1].alias("hi"))
            for a in axes
        ])).alias("p"),
    ).select("_sel", "p.axis", "p.v", "p.lo", "p.hi")
    counts = long.groupBy("axis", bin_index(F.col("v"), F.col("lo"), F.col("hi"), bins).alias("bin")).agg(
        F.count_if(F.col("_sel")).alias("selected"),
        F.count_if(~F.col("_sel")).alias("unselected"),
    )
    axis_rows = F.array(*[F.struct(F.lit(a).alias("axis"), ranges[a][0].alias("lo"), ranges[a][1].alias("hi")) for a in axes])
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.explode(axis_rows).alias("a")).select(
        "a.axis", "bin",
        edge(F.col("a.lo"), F.col("a.hi"), F.col("bin"), bins).alias("lo"),
        edge(F.col("a.lo"), F.col("a.hi"), F.col("bin") + 1, bins).alias("hi"),
    )
    # at most len(axes) * bins count rows: a bounded broadcast
    joined = spine.join(F.broadcast(counts), ["axis", "bin"], "left").select(
        "axis", "bin", "lo", "hi",
        F.coalesce("selected", F.lit(0)).cast("bigint").alias("selected"),
        F.coalesce("unselected", F.lit(0)).cast("bigint").alias("unselected"),
    )
    # selected and unselected totals come from the same scalar aggregate as the ranges
    trivial = F.coalesce((scalar["_s"] == 0) | (scalar["_u"] == 0), F.lit(True))
    return joined.select(
        "axis", "bin", "lo", "hi",
        F.when(trivial, F.lit(0)).otherwise(F.col("selected")).cast("bigint").alias("selected"),
        F.when(trivial, F.lit(0)).otherwise(F.col("unselected")).cast("bigint").alias("unselected"),
    )


def cell_counts(df: DataFrame, axes: Sequence[str], by: Column, bins: int = 20) -> DataFrame:
    """Rows per combination of bins of all ``axes`` and the value of ``by``, as ``linked_histograms`` bins them.

    Returns ``<axis>_bin`` for each axis, ``by`` under its own name, ``<axis>_lo``
    and ``<axis>_hi`` for each axis, and ``n``. Null, NaN and infinite
    coordinates must be left out before.
    """
    _check_bins(bins)
    ends = df.select(F.struct(*[F.struct(F.min(F.col(a).cast("double")).alias("lo"), F.max(F.col(a).cast("double")).alias("hi")).alias(a) for a in axes])).scalar()
    ranges = {a: tuple(F.when(ends[a]["lo"] == ends[a]["hi"], ends[a][e] + d).otherwise(ends[a][e]) for e, d in (("lo", -0.5), ("hi", 0.5))) for a in axes}
    placed = df.select(*[bin_index(F.col(a).cast("double"), *ranges[a], bins).alias(f"{a}_bin") for a in axes], by)
    counts = placed.groupBy(*placed.columns).agg(F.count(F.lit(1)).alias("n"))
    edges = [edge(*ranges[a], F.col(f"{a}_bin") + step, bins).alias(f"{a}_{end}") for a in axes for step, end in ((0, "lo"), (1, "hi"))]
    return counts.select(*placed.columns, *edges, "n")


def linked_from_cells(cells: DataFrame, axes: Sequence[str], selected: Column, bins: int = 20) -> DataFrame:
    """``linked_histograms`` for a selection of whole cells, from their stored counts alone.

    ``selected`` is a condition on the columns of ``cell_counts``. The table has
    one row for each cell however many points there were.
    """
    chosen = F.coalesce(selected, F.lit(False))
    sides = F.explode(F.array(*[F.struct(F.lit(a).alias("axis"), *[F.col(f"{a}_{c}").alias(c) for c in ("bin", "lo", "hi")]) for a in axes]))
    long = cells.select(sides.alias("s"), F.when(chosen, F.col("n")).otherwise(0).alias("in"), F.when(chosen, 0).otherwise(F.col("n")).alias("out"))
    counts = long.groupBy("s.axis", "s.bin").agg(F.min("s.lo").alias("lo"), F.min("s.hi").alias("hi"), F.sum("in").alias("in"), F.sum("out").alias("out"))
    totals = cells.select(F.struct(F.sum(F.when(chosen, F.col("n"))).alias("in"), F.sum(F.when(~chosen, F.col("n"))).alias("out"))).scalar()
    both = totals["in"].isNotNull() & totals["out"].isNotNull()
    # bins without points lie between the ends of each axis, which the first and last bin know
    first, last = F.min_by(F.struct("bin", "lo"), "bin"), F.max_by(F.struct("bin", "hi"), "bin")
    ends = counts.groupBy("axis").agg(first.alias("a"), last.alias("b"))
    width = (F.col("b.hi") - F.col("a.lo")) / (F.col("b.bin") - F.col("a.bin") + 1)
    lo, hi = F.col("a.lo") - F.col("a.bin") * width, F.col("b.hi") + (bins - 1 - F.col("b.bin")) * width
    spine = ends.select("axis", lo.alias("l"), hi.alias("h"), F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = spine.join(counts, ["axis", "bin"], "left")
    return full.select(
        "axis", "bin", F.coalesce("lo", edge(F.col("l"), F.col("h"), F.col("bin"), bins)).alias("lo"),
        F.coalesce("hi", edge(F.col("l"), F.col("h"), F.col("bin") + 1, bins)).alias("hi"),
        *[F.when(both, F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(n) for c, n in (("in", "selected"), ("out", "unselected"))],
    )
