"""Ride-pickup dashboard jobs: typed load, hourly bar chart, map points,
selections and the histograms linked to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.geometry import in_box, in_polygon, is_finite
from tidepool.functions.times import parse_slash_datetime
from tidepool.operators.explore import cross_filter, filter_hour, lowercase_columns, select_box, select_lasso
from tidepool.operators.histograms import cell_counts, histogram, hour_histogram, linked_from_cells, linked_histograms
from tidepool.operators.regions import count_in_polygons
from tidepool.plans.schemas import PICKUPS, load
from tidepool.session import input_tag, job_dir, session_table_name
from tidepool.sources.csv import read_csv
from tidepool.sources.tables import read_parquet_table, snapshot_table, write_folder

# The map's rectangle selection, and the free-hand polygon as (lon, lat) vertices.
BOX_LAT = (41.28, 41.34)
BOX_LON = (-72.95, -72.88)
LASSO = [(-72.96, 41.27), (-72.86, 41.27), (-72.86, 41.36), (-72.92, 41.31), (-72.96, 41.36)]
# The latitude histogram's fixed range.
LAT_RANGE = (41.15, 41.55)


def typed_pickups(df: DataFrame) -> DataFrame:
    """Lower-case column names and add ``pickup_ts`` parsed from the text time."""
    df = lowercase_columns(df)
    return df.withColumn("pickup_ts", parse_slash_datetime("pickup_time"))


def _pickups(spark: SparkSession, root: str) -> DataFrame:
    return typed_pickups(load(spark, root, "pickups"))


def ingest_pickups(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw export into a typed table and set rows with unparseable times aside.

    Writes ``<out_dir>/pickups`` (typed rows) and ``<out_dir>/pickups_quarantine``
    (every raw value of the rest); a rerun replaces both. Returns the typed table.
    """
    out_dir = out_dir or job_dir(spark, "ingest_pickups", input_tag(root))
    df = _pickups(spark, root)
    good = df.filter(F.col("pickup_ts").isNotNull()).select("pickup_id", "pickup_ts", "lat", "lon", "base")
    bad = df.filter(F.col("pickup_ts").isNull()).drop("pickup_ts")
    write_folder(bad, f"{out_dir}/pickups_quarantine")
    return write_folder(good, f"{out_dir}/pickups")


def pickups_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per hour of the day, always 24 rows ``(hour, n)``."""
    return hour_histogram(_pickups(spark, root), "pickup_ts")


def pickups_at_hour(spark: SparkSession, root: str, hour: int = 17) -> DataFrame:
    """The map's points: pickups in one hour of the day, across all dates."""
    return filter_hour(_pickups(spark, root), "pickup_ts", hour).select("pickup_id", "pickup_ts", "lat", "lon")


def pickups_first_rows(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` pickups by key, typed; a top-k, not a full sort."""
    # a top-k straight off the scan: every task keeps its own first n rows
    first = read_parquet_table(spark, root, "pickups", PICKUPS).orderBy("pickup_id").limit(n)
    return typed_pickups(first).select("pickup_id", "pickup_ts", "lat", "lon", "base")


def snapshot_pickups(spark: SparkSession, root: str, table: str | None = None, limit: int = 100) -> DataFrame:
    """Create or replace ``table`` with the first ``limit`` pickups by key and return its rows.

    The default table is ``pickups_snapshot`` qualified by the session (see
    ``session_table_name``).
    """
    name = table or session_table_name(spark, "pickups_snapshot")
    return snapshot_table(read_parquet_table(spark, root, "pickups", PICKUPS), name, limit=limit, order_by="pickup_id")


def cross_filter_pickups(spark: SparkSession, root: str, hour: int = 17, box_lat=BOX_LAT, box_lon=BOX_LON) -> DataFrame:
    """Hour slider AND map rectangle, with the number of kept rows on every row."""
    df = _pickups(spark, root)
    kept = cross_filter(df, [F.hour("pickup_ts") == hour, in_box("lon", "lat", box_lon, box_lat)])
    return kept.select("pickup_id", "pickup_ts", "lat", "lon", "n_selected")


def box_select_pickups(spark: SparkSession, root: str, box_lat=BOX_LAT, box_lon=BOX_LON) -> DataFrame:
    """Every pickup flagged inside or outside the map rectangle."""
    df = load(spark, root, "pickups").select("pickup_id", "lat", "lon")
    return select_box(df, "lon", "lat", box_lon, box_lat)


def lasso_select_pickups(spark: SparkSession, root: str, polygon=LASSO) -> DataFrame:
    """Every pickup flagged inside or outside the free-hand polygon."""
    df = load(spark, root, "pickups").select("pickup_id", "lat", "lon")
    return select_lasso(df, "lon", "lat", polygon)


def lat_histogram(spark: SparkSession, root: str, bins: int = 20, value_range=LAT_RANGE) -> DataFrame:
    """Latitudes in equal-width bins over a fixed range."""
    return histogram(load(spark, root, "pickups"), "lat", bins, value_range)


def _map_points(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root, "pickups").select("lat", "lon")
    return df.filter(is_finite("lat") & is_finite("lon") & ~((F.col("lat") == 0.0) & (F.col("lon") == 0.0)))


def linked_pickup_histograms(spark: SparkSession, root: str, bins: int = 20, box_lat=BOX_LAT, box_lon=BOX_LON) -> DataFrame:
    """Longitude and latitude histograms split into box-selected and other points."""
    pts = _map_points(spark, root)
    return linked_histograms(pts, ["lon", "lat"], in_box("lon", "lat", box_lon, box_lat), bins)


def lasso_linked_histograms(spark: SparkSession, root: str, bins: int = 20, polygon=LASSO) -> DataFrame:
    """Longitude and latitude histograms split into lasso-selected and other points."""
    pts = _map_points(spark, root)
    return linked_histograms(pts, ["lon", "lat"], in_polygon("lon", "lat", polygon), bins)


def linked_histogram_store(spark: SparkSession, root: str, bins: int = 20, out_dir: str | None = None) -> DataFrame:
    """Pickup counts per pair of map bins and hour, stored and read back; a rerun replaces them.

    The table stays small however many pickups there are. ``linked_from_store``
    answers any selection of bins and hours from it.
    """
    df = _pickups(spark, root)
    usable = is_finite("lat") & is_finite("lon") & ~((F.col("lat") == 0.0) & (F.col("lon") == 0.0))
    cells = cell_counts(df.filter(usable), ["lon", "lat"], F.hour("pickup_ts").alias("hour"), bins)
    return write_folder(cells, out_dir or job_dir(spark, "linked_histogram_store", input_tag(root)))


def linked_from_store(store: DataFrame, selected: F.Column, bins: int = 20) -> DataFrame:
    """The linked longitude and latitude histograms for a condition on ``lon_bin``, ``lat_bin`` and ``hour``."""
    return linked_from_cells(store, ["lon", "lat"], selected, bins)


def saved_lasso_counts(spark: SparkSession, root: str, lassos: DataFrame) -> DataFrame:
    """Pickups inside each of many lassos ``(app_id, vertices)``, one row for each lasso."""
    return count_in_polygons(load(spark, root, "pickups"), lassos, "lon", "lat", "app_id")


def pickups_by_base_hour(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per dispatch base and hour of the day, the bar chart split by base.

    One row per (base, hour) with at least one parseable pickup. A base may
    hold a large share of all rows; partial aggregation keeps at most
    24 rows per base and task before the shuffle.
    """
    df = _pickups(spark, root)
    return (
        df.filter(F.col("pickup_ts").isNotNull())
        .groupBy("base", F.hour("pickup_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def read_pickup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Pickups from (gzip) CSV files with a header line, read with the declared types."""
    return read_csv(spark, path, PICKUPS)


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL, over views named like the tables; the tests compare.

PICKUP_TS_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(pickup_time, '^\\s+|\\s+$', '', 'g'), "
    "'\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(regexp_replace(pickup_time, '^\\s+|\\s+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END"
)

PICKUPS_BY_HOUR_SQL = f"""
WITH t AS (SELECT {PICKUP_TS_SQL} AS ts FROM pickups),
c AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1)
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(24) h(hour) LEFT JOIN c ON c.hour = h.hour
"""

PICKUPS_AT_HOUR_SQL = f"""
SELECT pickup_id, pickup_ts, lat, lon FROM (SELECT *, {PICKUP_TS_SQL} AS pickup_ts FROM pickups)
WHERE hour(pickup_ts) = 17
"""

INGEST_PICKUPS_SQL = f"""
SELECT pickup_id, pickup_ts, lat, lon, base FROM (SELECT *, {PICKUP_TS_SQL} AS pickup_ts FROM pickups)
WHERE pickup_ts IS NOT NULL
"""

PICKUPS_FIRST_ROWS_SQL = f"""
SELECT pickup_id, {PICKUP_TS_SQL} AS pickup_ts, lat, lon, base
FROM (SELECT * FROM pickups ORDER BY pickup_id LIMIT 10000)
"""

SNAPSHOT_PICKUPS_SQL = "SELECT * FROM pickups ORDER BY pickup_id LIMIT 100"

CROSS_FILTER_PICKUPS_SQL = f"""
WITH k AS (
  SELECT pickup_id, pickup_ts, lat, lon FROM (SELECT *, {PICKUP_TS_SQL} AS pickup_ts FROM pickups)
  WHERE hour(pickup_ts) = 17 AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN 41.28 AND 41.34 AND lon BETWEEN -72.95 AND -72.88)
SELECT *, (SELECT count(*) FROM k) AS n_selected FROM k
"""

BOX_SELECT_PICKUPS_SQL = """
SELECT pickup_id, lat, lon,
  coalesce(NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN 41.28 AND 41.34 AND lon BETWEEN -72.95 AND -72.88, false) AS inside
FROM pickups
"""


def _crossing_sql(ax: float, ay: float, bx: float, by: float) -> str:
    return (
        f"CASE WHEN (({ay} > lat) <> ({by} > lat)) AND lon < {ax} + (lat - ({ay})) * ({bx - ax}) / ({by - ay}) "
        "THEN 1 ELSE 0 END"
    )


_EDGES = [(LASSO[i], LASSO[(i + 1) % len(LASSO)]) for i in range(len(LASSO))]
LASSO_INSIDE_SQL = (
    "coalesce(NOT isnan(lat) AND NOT isnan(lon) AND ("
    + " + ".join(_crossing_sql(a[0], a[1], b[0], b[1]) for a, b in _EDGES if a[1] != b[1])
    + ") % 2 = 1, false)"
)

LASSO_SELECT_PICKUPS_SQL = f"SELECT pickup_id, lat, lon, {LASSO_INSIDE_SQL} AS inside FROM pickups"

LAT_HISTOGRAM_SQL = """
WITH v AS (SELECT lat AS x FROM pickups WHERE lat IS NOT NULL AND NOT isnan(lat) AND isfinite(lat)
             AND lat >= 41.15 AND lat <= 41.55),
e AS (SELECT CAST(i AS INTEGER) AS bin, 41.15::DOUBLE + i::DOUBLE * (41.55::DOUBLE - 41.15::DOUBLE) / 20.0 AS lo,
             41.15::DOUBLE + (i + 1)::DOUBLE * (41.55::DOUBLE - 41.15::DOUBLE) / 20.0 AS hi FROM range(20) r(i)),
b AS (SELECT (SELECT max(bin) FROM e WHERE e.lo <= v.x) AS bin FROM v)
SELECT e.bin, e.lo, e.hi, CAST(count(b.bin) AS BIGINT) AS n FROM e LEFT JOIN b ON b.bin = e.bin GROUP BY ALL
"""


def _linked_sql(selected: str) -> str:
    return f"""
WITH p AS (SELECT lon, lat, {selected} AS sel FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)),
l AS (SELECT 'lon' AS axis, lon AS v, sel FROM p UNION ALL SELECT 'lat', lat, sel FROM p),
r AS (SELECT axis, min(v) AS lo0, max(v) AS hi0 FROM l GROUP BY axis),
r2 AS (SELECT axis, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo0,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi0 FROM r),
e AS (SELECT axis, CAST(i AS INTEGER) AS bin, lo0 + i::DOUBLE * (hi0 - lo0) / 20.0 AS lo,
             lo0 + (i + 1)::DOUBLE * (hi0 - lo0) / 20.0 AS hi FROM r2, range(20) t(i)),
b AS (SELECT l.axis, l.sel, least((SELECT max(bin) FROM e WHERE e.axis = l.axis AND e.lo <= l.v), 19) AS bin FROM l),
c AS (SELECT e.axis, e.bin, e.lo, e.hi, count(b.bin) FILTER (WHERE b.sel) AS s, count(b.bin) FILTER (WHERE NOT b.sel) AS u
      FROM e LEFT JOIN b ON b.axis = e.axis AND b.bin = e.bin GROUP BY ALL),
t AS (SELECT count(*) FILTER (WHERE sel) AS ns, count(*) FILTER (WHERE NOT sel) AS nu FROM p)
SELECT axis, bin, lo, hi,
  CAST(CASE WHEN t.ns = 0 OR t.nu = 0 THEN 0 ELSE s END AS BIGINT) AS selected,
  CAST(CASE WHEN t.ns = 0 OR t.nu = 0 THEN 0 ELSE u END AS BIGINT) AS unselected
FROM c, t
"""


LINKED_PICKUP_HISTOGRAMS_SQL = _linked_sql(
    "coalesce(lat BETWEEN 41.28 AND 41.34 AND lon BETWEEN -72.95 AND -72.88, false)"
)

LINKED_HISTOGRAM_STORE_SQL = f"""
WITH p AS (SELECT lon, lat, {PICKUP_TS_SQL} AS ts FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)),
r AS (SELECT min(lon) AS x0, max(lon) AS x1, min(lat) AS y0, max(lat) AS y1 FROM p),
e AS (SELECT CAST(i AS INTEGER) AS bin, x0 + i::DOUBLE * (x1 - x0) / 20.0 AS lon_lo, x0 + (i + 1)::DOUBLE * (x1 - x0) / 20.0 AS lon_hi,
        y0 + i::DOUBLE * (y1 - y0) / 20.0 AS lat_lo, y0 + (i + 1)::DOUBLE * (y1 - y0) / 20.0 AS lat_hi FROM r, range(20) t(i)),
b AS (SELECT (SELECT max(bin) FROM e WHERE lon_lo <= lon) AS lon_bin, (SELECT max(bin) FROM e WHERE lat_lo <= lat) AS lat_bin,
        CAST(hour(ts) AS INTEGER) AS hour FROM p)
SELECT b.lon_bin, b.lat_bin, b.hour, x.lon_lo, x.lon_hi, y.lat_lo, y.lat_hi, count(*) AS n
FROM b JOIN e x ON x.bin = b.lon_bin JOIN e y ON y.bin = b.lat_bin GROUP BY ALL
"""
LASSO_LINKED_HISTOGRAMS_SQL = _linked_sql(LASSO_INSIDE_SQL)

PICKUPS_BY_BASE_HOUR_SQL = f"""
SELECT base, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n
FROM (SELECT base, {PICKUP_TS_SQL} AS ts FROM pickups) WHERE ts IS NOT NULL GROUP BY ALL
"""
