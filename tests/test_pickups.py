import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.plans import pickups as P
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.pickups_by_hour, P.PICKUPS_BY_HOUR_SQL),
        (P.pickups_at_hour, P.PICKUPS_AT_HOUR_SQL),
        (P.pickups_first_rows, P.PICKUPS_FIRST_ROWS_SQL),
        (P.cross_filter_pickups, P.CROSS_FILTER_PICKUPS_SQL),
        (P.box_select_pickups, P.BOX_SELECT_PICKUPS_SQL),
        (P.lasso_select_pickups, P.LASSO_SELECT_PICKUPS_SQL),
        (P.lat_histogram, P.LAT_HISTOGRAM_SQL),
        (P.linked_pickup_histograms, P.LINKED_PICKUP_HISTOGRAMS_SQL),
        (P.lasso_linked_histograms, P.LASSO_LINKED_HISTOGRAMS_SQL),
        (P.pickups_by_base_hour, P.PICKUPS_BY_BASE_HOUR_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pickup_jobs_match_sql(spark, data_root, job, sql, which):
    root = f"{data_root}/{which}"
    assert_same(job(spark, root), root, sql)


def test_ingest_splits_rows_and_rerun_replaces(spark, odd_root, scratch):
    out = f"{scratch}/ingest"
    first = P.ingest_pickups(spark, odd_root, out)
    assert_same(first, odd_root, P.INGEST_PICKUPS_SQL)
    again = P.ingest_pickups(spark, odd_root, out)
    quarantine = spark.read.parquet(f"{out}/pickups_quarantine")
    total = spark.read.parquet(f"{odd_root}/pickups.parquet").count()
    assert again.count() + quarantine.count() == total
    assert quarantine.columns == ["pickup_id", "pickup_time", "lat", "lon", "base"]


def test_snapshot_replaces_table(spark, odd_root):
    first = P.snapshot_pickups(spark, odd_root, table="snap_test").count()
    second = P.snapshot_pickups(spark, odd_root, table="snap_test")
    assert first == second.count() == 100
    assert_same(second, odd_root, P.SNAPSHOT_PICKUPS_SQL)


def test_pickups_by_hour_laws(spark, odd_root):
    rows = P.pickups_by_hour(spark, odd_root).collect()
    assert [r.hour for r in sorted(rows)] == list(range(24))
    at = {h: P.pickups_at_hour(spark, odd_root, hour=h).count() for h in (0, 17, 23)}
    by = {r.hour: r.n for r in rows}
    assert all(at[h] == by[h] for h in at)


def test_histogram_small_cases(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]] + [(None,), (float("nan"),)], "x double")
    from tidepool.operators.histograms import density_histogram, histogram

    rows = sorted(histogram(df, "x", 5).collect())
    assert [r.n for r in rows] == [2, 2, 1, 0, 1]
    assert [r.lo for r in rows] + [rows[-1].hi] == [0, 2, 4, 6, 8, 10]
    dens = sorted(density_histogram(df, "x", 5).collect())
    assert np.allclose([r.density for r in dens], [1 / 6, 1 / 6, 1 / 12, 0, 1 / 12])
    const = sorted(histogram(spark.createDataFrame([(7.0,), (7.0,)], "x double"), "x", 2).collect())
    assert [(r.lo, r.hi, r.n) for r in const] == [(6.5, 7.0, 0), (7.0, 7.5, 2)]
    with pytest.raises(ValueError):
        histogram(df, "x", 0)


def test_histogram_matches_numpy(spark, sf001):
    vals = [r.lat for r in spark.read.parquet(f"{sf001}/pickups.parquet").select("lat").collect()]
    arr = np.array([v for v in vals if v is not None and np.isfinite(v)])
    from tidepool.operators.histograms import histogram

    got = [r.n for r in sorted(histogram(spark.createDataFrame([(float(v),) for v in arr], "lat double"), "lat", 20).collect())]
    want, _ = np.histogram(arr, bins=20)
    assert got == list(want)


def test_linked_zero_when_all_or_none_selected(spark):
    from tidepool.operators.histograms import linked_histograms

    df = spark.createDataFrame([(0.0, 1.0), (1.0, 2.0), (10.0, 3.0)], "x double, y double")
    for sel in (F.lit(True), F.lit(False)):
        rows = linked_histograms(df, ["x", "y"], sel, 5).collect()
        assert len(rows) == 10 and all(r.selected == 0 and r.unselected == 0 for r in rows)
    rows = linked_histograms(df, ["x"], F.col("x") < 5, 5).collect()
    assert sorted((r.bin, r.selected, r.unselected) for r in rows) == [(0, 2, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 1)]


def test_lasso_triangle(spark):
    from tidepool.operators.explore import select_lasso

    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (3.0, 3.0), (2.0, 2.0), (None, 1.0), (float("nan"), 1.0)], "x double, y double")
    got = [r.inside for r in select_lasso(df, "x", "y", [(0, 0), (4, 0), (0, 4)]).collect()]
    assert got == [True, True, False, False, False, False]


def test_parse_times(spark):
    from tidepool.functions.times import parse_slash_datetime

    df = spark.createDataFrame(
        [(" 9/4/2026 7:03:09 ",), ("9/31/2026 1:00:00",), ("9/4/2026 24:00:00",), ("n/a",), ("",), (None,),
         ("2026-09-12T08:15:00",), ("9/4/2026 7:3:09",), ("12/30/2026 23:59:59",)], "t string")
    got = [r[0] for r in df.select(parse_slash_datetime("t")).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False, False, False, False, True]


def test_many_polygons_equal_one_at_a_time(spark):
    from tidepool.functions.geometry import in_polygon
    from tidepool.operators.regions import count_in_polygons

    r = np.random.default_rng(4)
    xy = np.concatenate([r.normal(size=(1500, 2)), r.integers(-4, 5, (300, 2)) / 2, [[np.nan, 0], [np.inf, 0]]])
    points = spark.createDataFrame([*map(tuple, xy.tolist()), (None, 1.0), *[(0.5, 0.5)] * 40], "x double, y double")
    shapes = [(r.normal(size=(int(r.integers(3, 9)), 2)) * 2.0 ** r.integers(-5, 4)).round(int(r.integers(0, 4))).tolist() for _ in range(40)]
    shapes += [[(0, 0), (1, 0), (1, 1), (0, 1)], [(0, 0), (1, 1)], [(0, 0)] * 4, [(-1, 0), (1, 0), (0, 0)]]
    polygons = spark.createDataFrame([(i, [tuple(map(float, p)) for p in s]) for i, s in enumerate(shapes)] + [(99, None)],
                                     "polygon_id long, vertices array<struct<x: double, y: double>>")
    got = {row.polygon_id: row.n_selected for row in count_in_polygons(points, polygons, "x", "y").collect()}
    flags = points.select(*[F.count_if(in_polygon("x", "y", s)).alias(str(i)) for i, s in enumerate(shapes) if len(s) > 2])
    want = {int(k): v for k, v in flags.first().asDict().items()}
    assert got == {**{i: 0 for i in range(len(shapes))}, **want, 99: 0} and sum(want.values()) > 3000


def test_many_polygons_are_never_broadcast(spark):
    from tidepool.operators.regions import count_in_polygons

    # squares of side 2 from (i, 0) on, with points in the middle of every unit square
    points = spark.range(1000).select((F.col("id") + 0.5).alias("x"), F.lit(0.5).alias("y"))
    corners = [F.struct((F.col("id") + a).cast("double").alias("x"), F.lit(float(b)).alias("y")) for a, b in ((0, 0), (2, 0), (2, 2), (0, 2))]
    counts = count_in_polygons(points, spark.range(1000).select(F.col("id").alias("polygon_id"), F.array(*corners).alias("vertices")), "x", "y")
    assert "Broadcast" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r.polygon_id: r.n_selected for r in counts.collect()} == {i: 2 if i < 999 else 1 for i in range(1000)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stored_cells_answer_selections(spark, data_root, tmp_path, which):
    from tidepool.operators.histograms import linked_histograms

    root = f"{data_root}/{which}"
    store = P.linked_histogram_store(spark, root, out_dir=str(tmp_path / "cells"))
    assert_same(store, root, P.LINKED_HISTOGRAM_STORE_SQL)
    points = P._map_points(spark, root)
    ends = store.agg(F.min("lon_lo").alias("a"), F.max(F.when(F.col("lon_bin") < 7, F.col("lon_hi"))).alias("b")).first()
    for cells, rows in ((F.col("lon_bin") < 7, F.col("lon") < ends.b), (F.lit(True), F.lit(True)), (F.lit(False), F.lit(False))):
        got = {(r.axis, r.bin): (round(r.lo, 9), round(r.hi, 9), r.selected, r.unselected) for r in P.linked_from_store(store, cells).collect()}
        want = {(r.axis, r.bin): (round(r.lo, 9), round(r.hi, 9), r.selected, r.unselected) for r in linked_histograms(points, ["lon", "lat"], rows).collect()}
        assert got == want and len(got) == 40
