"""Dashboard operators: column clean-up, filters, selections and chart points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.geometry import in_box, in_polygon
from tidepool.functions.times import parse_iso_datetime, parse_slash_datetime


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide after lower-casing are an error."""
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after lower-casing: {df.columns}")
    return df.toDF(*names)


# Text layouts of times: M/d/yyyy H:mm:ss, and dates led by the year with an optional UTC time.
LAYOUTS = {"slash": parse_slash_datetime, "iso": parse_iso_datetime}


def parse_timestamp(df: DataFrame, col: str, out: str | None = None, layout: str = "slash") -> DataFrame:
    """Add (or replace) a ``timestamp_ntz`` column parsed from text in one of ``LAYOUTS``.

    Text that does not follow the layout, or names an impossible time, gives null.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    return df.withColumn(out or col, LAYOUTS[layout](F.col(col)))


def filter_hour(df: DataFrame, ts: str, hour: int = 17) -> DataFrame:
    """Rows whose time falls in one hour of the day, on any date."""
    if not 0 <= hour <= 23:
        raise ValueError("hour must be between 0 and 23")
    return df.filter(F.hour(F.col(ts)) == hour)


def series_for_key(df: DataFrame, key: str, value, x: str, y: str) -> DataFrame:
    """One key's ``(x, y)`` rows, not aggregated. ``value=None`` picks the smallest key.

    The smallest key is a scalar subquery, so the plan stays lazy and the
    equality filter still reaches the Parquet scan when a value is given.
    """
    if value is None:
        value_col = df.select(F.min(key)).scalar()
    else:
        value_col = F.lit(value)
    return df.filter(F.col(key) == value_col).select(x, y)


def distinct_values(df: DataFrame, col: str, order_by: str | None = None) -> DataFrame:
    """Each distinct value with the first ``order_by`` value it appears with and its row count."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if order_by:
        aggs.insert(0, F.min(order_by).alias(f"first_{order_by}"))
    return df.groupBy(col).agg(*aggs)


def cross_filter(df: DataFrame, selections: Sequence[Column], count_col: str | None = "n_selected") -> DataFrame:
    """Rows that satisfy every selection (AND); no selection keeps nothing.

    A null in a tested column fails that selection. ``count_col`` adds the
    number of kept rows to every row, computed as a scalar subquery rather
    than an unpartitioned window, so no single task sees all rows.
    """
    if not selections:
        kept = df.filter(F.lit(False))
    else:
        cond = reduce(lambda a, b: a & b, [F.coalesce(s, F.lit(False)) for s in selections])
        kept = df.filter(cond)
    if count_col:
        kept = kept.withColumn(count_col, kept.select(F.count(F.lit(1))).scalar())
    return kept


def linked_rows(df: DataFrame, key: str, selected: DataFrame) -> DataFrame:
    """All rows of ``df`` whose ``key`` occurs in ``selected``, the rows picked in another view.

    Keys are compared exactly. Each row comes once, however many selected rows have its key.
    """
    return df.join(selected.select(key), key, "left_semi").select(*df.columns)


def select_box(df: DataFrame, x: str, y: str, x_range, y_range, out: str = "inside") -> DataFrame:
    """Flag rows whose point lies in a rectangle, edges included."""
    return df.withColumn(out, in_box(x, y, x_range, y_range))


def select_lasso(df: DataFrame, x: str, y: str, polygon, out: str = "inside") -> DataFrame:
    """Flag rows whose point lies in a polygon by the even-odd rule."""
    return df.withColumn(out, in_polygon(x, y, polygon))


def scatter_points(
    df: DataFrame,
    x: str | None = None,
    y: str | None = None,
    size: str | None = None,
    color: str | None = None,
    size_max: float = 40.0,
    log_x: bool = False,
    log_y: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bubble-chart points: roles default to the first four columns.

    ``size`` becomes ``size_max * sqrt(v / max(v))`` with the maximum taken
    over the whole table as a scalar subquery; on a log axis a value that is
    not positive becomes null.
    """
    cols = df.columns
    x = x or cols[0]
    y = y or cols[1]
    size = size or cols[2]
    color = color or cols[3]

    def axis(c: str, log: bool) -> Column:
        v = F.col(c).cast("double")
        return F.when(v > 0, F.log10(v)) if log else v

    biggest = df.select(F.max(F.col(size).cast("double"))).scalar()
    return df.select(
        *keep,
        axis(x, log_x).alias("x"),
        axis(y, log_y).alias("y"),
        (F.lit(float(size_max)) * F.sqrt(F.try_divide(F.col(size).cast("double"), biggest))).alias("size"),
        F.col(color).alias("color"),
    )
