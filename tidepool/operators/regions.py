"""Points counted inside many polygons at once.

Points are packed into tiles, each with a grid of its own whose cells hold about
one point. A polygon's count in a row of cells comes from running totals at the
cells where its edges pass; only the points in cells that an edge touches take the
exact test. So a polygon costs about the square root of the points around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.geometry import is_finite
from tidepool.operators.blocks import INNER_PARTS, block_pairs, spread_ranges

# Places in one tile, polygons in one block, and edges within rows of cells that are worked on together.
PLACES_PER_TILE = 1 << 19
POLYGONS_PER_BLOCK = 1 << 16
EDGE_ROWS = 1 << 18

# A tile: bounds of its columns and rows of cells, its places cell by cell with a
# running total of points before each, and the first place of every cell.
TILE = "columns binary, rows binary, xs binary, ys binary, totals binary, starts binary"
SHAPES = "sizes binary, vx binary, vy binary"


def _bounds(values: np.ndarray, parts: int) -> np.ndarray:
    """Ascending bounds of at most ``parts`` ranges with about equally many values."""
    ordered = np.sort(values)
    bounds = np.unique(ordered[np.linspace(0, len(ordered) - 1, parts + 1).astype(np.int64)])
    return bounds if len(bounds) > 1 else np.repeat(bounds, 2)


def _range_of(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The range that holds each value: -1 before the first, and their number from the last bound on."""
    return np.searchsorted(bounds, values, side="right") - 1


def _tile(places: pd.DataFrame) -> pd.DataFrame:
    x, y = places["x"].to_numpy(), places["y"].to_numpy()
    side = max(1, int(np.sqrt(len(places))))
    columns, rows = _bounds(x, side), _bounds(y, side)
    width, height = len(columns) - 1, len(rows) - 1
    cell = np.minimum(_range_of(rows, y), height - 1) * width + np.minimum(_range_of(columns, x), width - 1)
    order = np.argsort(cell, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=width * height))])
    totals = np.concatenate([[0], np.cumsum(places["n"].to_numpy()[order])])
    parts = columns, rows, x[order], y[order], totals.astype(np.int64), starts.astype(np.int64)
    return pd.DataFrame({field.split()[0]: [part.tobytes()] for field, part in zip(TILE.split(", "), parts)})


def _pack_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: list[pd.DataFrame] = []
    for pdf in batches:
        waiting.append(pdf)
        if sum(map(len, waiting)) >= PLACES_PER_TILE:
            yield _tile(pd.concat(waiting))
            waiting = []
    if sum(map(len, waiting)):
        yield _tile(pd.concat(waiting))


def _pack_polygons(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        vx, vy = (np.concatenate(rows[c].tolist()).astype(np.float64) for c in ("vx", "vy"))
        sizes = rows["vx"].map(len).to_numpy(dtype=np.int64)
        return pd.DataFrame({"ids": [rows["id"].to_numpy()], "sizes": [sizes.tobytes()], "vx": [vx.tobytes()], "vy": [vy.tobytes()]})

    waiting: list[pd.DataFrame] = []
    for pdf in batches:
        waiting.append(pdf)
        if sum(map(len, waiting)) >= POLYGONS_PER_BLOCK:
            yield block(pd.concat(waiting))
            waiting = []
    if sum(map(len, waiting)):
        yield block(pd.concat(waiting))


def _level_x(y: np.ndarray, ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Where edges meet the level ``y``, computed as ``in_polygon`` does."""
    return ax + (y - ay) * (bx - ax) / (by - ay)


class _Tile:
    def __init__(self, row):
        self.columns, self.rows, self.xs, self.ys = (np.frombuffer(b) for b in (row.columns, row.rows, row.xs, row.ys))
        self.totals, self.starts = np.frombuffer(row.totals, np.int64), np.frombuffer(row.starts, np.int64)
        self.width, self.height = len(self.columns) - 1, len(self.rows) - 1

    def edge_rows(self, ay: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first row of cells that each edge meets and how many it meets."""
        low, high = np.minimum(ay, by), np.maximum(ay, by)
        first, last = (np.clip(_range_of(self.rows, v), 0, self.height - 1) for v in (low, high))
        return first, np.where((high >= self.rows[0]) & (low <= self.rows[-1]), last - first + 1, 0)

    def count(self, owner: np.ndarray, edges: np.ndarray, first: np.ndarray, n: np.ndarray, x_range: np.ndarray) -> np.ndarray:
        """Points inside each polygon; edge ``i`` is of polygon ``owner[i]`` and meets ``n[i]`` rows from ``first[i]`` on."""
        edge, row = spread_ranges(first, n)
        group = owner[edge] * self.height + row
        order = np.argsort(group, kind="stable")
        edge, row, group = edge[order], row[order], group[order]
        ax, ay, bx, by = edges[:, edge]
        base = self.rows[row]
        # the columns that the edge may touch within the row, with a margin for rounding
        flat = ay == by
        ends = [np.where(flat, x, _level_x(np.clip(y, np.minimum(ay, by), np.maximum(ay, by)), ax, ay, bx, by))
                for x, y in ((ax, base), (bx, self.rows[row + 1]))]
        margin = 1e-12 * (np.abs(ax) + np.abs(bx)) + 1e-300
        left = np.maximum(_range_of(self.columns, np.minimum(*ends) - margin), 0)
        right = np.minimum(_range_of(self.columns, np.maximum(*ends) + margin), self.width - 1)
        # the column where it passes the row's lower bound; cells left of an odd number of these count as inside at first
        passes = (ay > base) != (by > base)
        column = np.where(passes, np.clip(_range_of(self.columns, np.where(passes, _level_x(base, ax, ay, bx, by), 0.0)), 0, self.width), 0)
        found = np.zeros(x_range.shape[1])
        at = np.flatnonzero(passes)
        at = at[np.argsort(group[at] * (self.width + 1) + self.width - column[at], kind="stable")]
        sign = 1 - 2 * ((np.arange(len(at)) - np.searchsorted(group[at], group[at])) % 2)
        start = row[at] * self.width
        before = self.totals[self.starts[start + column[at]]] - self.totals[self.starts[start]]
        found += np.bincount(owner[edge[at]], sign * before, len(found))
        # the points of touched cells are tested and put right
        which, touched = spread_ranges(left, np.maximum(right - left + 1, 0))
        cells = np.unique(group[which] * self.width + touched)
        cell_group, cell_column = cells // self.width, cells % self.width
        place = cell_group % self.height * self.width + cell_column
        cell, point = spread_ranges(self.starts[place], self.starts[place + 1] - self.starts[place])
        begin, end = (np.searchsorted(group, cell_group[cell], side=side) for side in ("left", "right"))
        tested, by_edge = spread_ranges(begin, end - begin)
        x, y = self.xs[point], self.ys[point]
        px, py = x[tested], y[tested]
        ax, ay, bx, by = ax[by_edge], ay[by_edge], bx[by_edge], by[by_edge]
        crossed = ((ay > py) != (by > py)) & (px < _level_x(py, ax, ay, bx, by))
        inside = np.bincount(tested[crossed], minlength=len(point)) % 2 == 1
        counted = np.bincount(tested[column[by_edge] > cell_column[cell][tested]], minlength=len(point)) % 2
        polygon = cell_group[cell] // self.height
        inside &= (x >= x_range[0, polygon]) & (x <= x_range[1, polygon])
        weight = self.totals[point + 1] - self.totals[point]
        return found + np.bincount(polygon, weight * (inside.astype(np.int64) - counted), len(found))


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for pair in pdf.itertuples(index=False):
            tile, sizes = _Tile(pair), np.frombuffer(pair.sizes, np.int64)
            ax, ay = np.frombuffer(pair.vx), np.frombuffer(pair.vy)
            first = np.cumsum(sizes) - sizes
            following = np.arange(1, len(ax) + 1)
            following[first + sizes - 1] = first
            edges = np.stack([ax, ay, ax[following], ay[following]])
            x_range = np.stack([np.fmin.reduceat(ax, first), np.fmax.reduceat(ax, first)])
            owner = np.repeat(np.arange(len(sizes)), sizes)
            # edges left of the tile cross nothing in it, and polygons left or right of it hold nothing of it
            near = np.isfinite(edges).all(axis=0) & (x_range[0, owner] <= tile.columns[-1]) & (x_range[1, owner] >= tile.columns[0])
            owner, edges = owner[near], edges[:, near]
            with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
                row, n = tile.edge_rows(edges[1], edges[3])
                met = n > 0
                owner, edges, row, n = owner[met], edges[:, met], row[met], n[met]
                kept, owner = np.unique(owner, return_inverse=True)
                # whole polygons, as many as make up the wanted number of edges in rows
                ends = np.cumsum(np.bincount(owner, n, len(kept)))
                cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(EDGE_ROWS, ends[-1], EDGE_ROWS)) + 1, [len(kept)]])) if len(kept) else []
                for lo, hi in zip(cuts[:-1], cuts[1:]):
                    part = slice(*np.searchsorted(owner, [lo, hi]))
                    counts = tile.count(owner[part] - lo, edges[:, part], row[part], n[part], x_range[:, kept[lo:hi]])
                    yield pd.DataFrame({"id": pair.ids[kept[lo:hi]], "n": counts.astype(np.int64)})


def count_in_polygons(points: DataFrame, polygons: DataFrame, x: str, y: str, polygon_id: str = "polygon_id",
                      vertices: str = "vertices", out: str = "n_selected") -> DataFrame:
    """``polygon_id`` and the number of ``points`` inside, for every row of ``polygons``, 0 included.

    ``vertices`` is an array of structs ``x``, ``y``, closed back to the first.
    Inside is what ``select_lasso`` flags; a polygon with fewer than three
    vertices holds nothing. Polygons may overlap. Their ids must be unique.
    """
    px, py = F.col(x).cast("double"), F.col(y).cast("double")
    places = points.filter(is_finite(px) & is_finite(py)).groupBy(px.alias("x"), py.alias("y")).agg(F.count(F.lit(1)).alias("n"))
    # strips of the plane, cut into tiles from bottom to top
    tiles = places.repartitionByRange(INNER_PARTS, "x", "y").sortWithinPartitions("y").mapInPandas(_pack_places, TILE)

    v = F.col(vertices)
    corners = [v.getField(c).cast("array<double>").alias(f"v{c}") for c in ("x", "y")]
    shapes = polygons.filter(F.size(v) > 2).select(F.col(polygon_id).alias("id"), *corners)
    id_type = shapes.schema["id"].dataType.simpleString()
    pairs = block_pairs(shapes, _pack_polygons, f"ids array<{id_type}>, {SHAPES}", tiles)
    counts = pairs.mapInPandas(_count_pairs, f"id {id_type}, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = polygons.select(F.col(polygon_id).alias("id")).join(counts, "id", "left")
    return found.select(F.col("id").alias(polygon_id), F.coalesce("n", F.lit(0)).cast("bigint").alias(out))
