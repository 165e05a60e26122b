"""Approximate 2D nearest neighbour search with a guaranteed error bound.

Candidate points are indexed in a hierarchical grid whose cell size grows eightfold per level. Each
cell stores its bounding box and one representative point. A query starts at the finest level with
a nearby point and descends only into cells whose bounding box could improve its best match by more
than the tolerance. The descent takes about four equi-joins, regardless of point count or density.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame

from understudy.functions.numbers import finite
from understudy.functions.sql import (
    aggregate,
    constant,
    ident,
    literal,
    union_all,
    with_columns,
)
from understudy.operators.joins import lookup_join
from understudy.session import map_concurrently
from understudy.sources.scratch import pin, pin_and_measure

_CELL_GROWTH_FACTOR = 8
# Put a high-cardinality join key first to speed up the join's sort.
_CELL_COLUMNS = ["cell_x", "cell_y", "level"]
_DISTANCE_EXPR = "hypot(x - near_x, y - near_y)"
_MATCH_COLUMNS = ["x", "y", "distance", "near_x", "near_y"]
_NEAREST_AGGS = (
    "min(distance) AS distance",
    "min_by(near_x, distance) AS near_x",
    "min_by(near_y, distance) AS near_y",
)


def find_nearest_points(
    df: DataFrame,
    candidates: DataFrame,
    coord_cols: Sequence[str],
    *,
    approx_factor: float = 1.1,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``near_x``, ``near_y`` and ``distance`` for each row's approximate nearest candidate.

    The distance is at most ``approx_factor`` times the true minimum, plus ``tolerance``. Rows and
    candidates are excluded unless both ``coord_cols`` are finite.
    """
    coord_exprs = [
        f"{finite(ident(name))} AS {axis}"
        for name, axis in zip(coord_cols, "xy", strict=True)
    ]
    (queries, (query_extent,)), (points, (point_extent,)) = map_concurrently(
        df.sparkSession,
        lambda input_df: pin_and_measure(
            input_df.selectExpr(*coord_exprs).dropna().distinct(),
            "max(greatest(abs(x), abs(y)))",
        ),
        (df, candidates),
    )
    # Points in the same level-0 cell are within tolerance. Powers of two keep division exact.
    min_cell_size = 2.0 ** math.floor(math.log2(tolerance / math.sqrt(2)))
    extent = max(query_extent or 0.0, point_extent or 0.0, min_cell_size)
    top_level = math.ceil(
        (math.log2(extent) - math.log2(min_cell_size) + 2)
        / math.log2(_CELL_GROWTH_FACTOR)
    )
    grid = _Grid(min_cell_size, top_level)

    cells = pin(grid.summarise(points))
    children = cells.selectExpr(
        "struct(*) AS child",
        "level + 1 AS level",
        *(
            f"{_floor_as_double(f'cell_{axis} / {_CELL_GROWTH_FACTOR}')} AS cell_{axis}"
            for axis in "xy"
        ),
    )
    initial_matches = _find_finest_level_matches(queries, cells, grid)
    matches = [initial_matches.select(_MATCH_COLUMNS)]
    # One level up, the four cells around a query contain every point closer than its initial match.
    to_refine = initial_matches.filter(f"distance > {literal(tolerance)}")
    frontier = grid.cells_around(
        to_refine.selectExpr("x", "y", "level + 1 AS level", "distance AS bound")
    )
    while True:
        visited, (open_cell_count,) = pin_and_measure(
            _descend(frontier, children, approx_factor, tolerance), "count_if(is_open)"
        )
        matches.append(visited.filter("distance = bound").select(_MATCH_COLUMNS))
        if not open_cell_count:
            break
        frontier = visited.filter("is_open").select("x", "y", "bound", *_CELL_COLUMNS)

    nearest = aggregate(union_all(matches), ["x AS _x", "y AS _y"], *_NEAREST_AGGS)
    with_join_keys = with_columns(
        df, _x=finite(ident(coord_cols[0])), _y=finite(ident(coord_cols[1]))
    )
    return lookup_join(with_join_keys, nearest, ["_x", "_y"]).select(
        *map(ident, df.columns), "near_x", "near_y", "distance"
    )


class _Grid:
    """A grid of square cells of size ``min_cell_size * 8**level``, for levels 0 to ``top_level``."""

    def __init__(self, min_cell_size: float, top_level: int) -> None:
        cell_sizes = list(
            accumulate(
                [_CELL_GROWTH_FACTOR] * (top_level + 1), mul, initial=min_cell_size
            )
        )
        self._side = f"{constant(cell_sizes, 'array<double>')}[level]"
        self.top_level = top_level

    def summarise(self, points: DataFrame) -> DataFrame:
        """Return each non-empty cell with its bounding box and a representative point."""
        return aggregate(
            _explode_levels(points, 0, self.top_level),
            [
                "level",
                *(
                    f"{_floor_as_double(f'{axis} / {self._side}')} AS cell_{axis}"
                    for axis in "xy"
                ),
            ],
            *(
                f"{agg}({axis}) AS {agg}_{axis}"
                for axis in "xy"
                for agg in ("min", "max")
            ),
            *(f"min_by({axis}, xxhash64(x, y)) AS near_{axis}" for axis in "xy"),
        )

    def cells_around(self, points: DataFrame) -> DataFrame:
        """Return the four cells at each point's ``level`` that cover half a cell width around it."""
        min_cell = {
            axis: _floor_as_double(f"{axis} / {self._side} - 0.5D") for axis in "xy"
        }
        return points.selectExpr(
            "*", "explode(array(0, 1, 2, 3)) AS corner"
        ).selectExpr(
            *points.columns,
            f"{min_cell['x']} + corner % 2 AS cell_x",
            f"{min_cell['y']} + corner DIV 2 AS cell_y",
        )


def _explode_levels(points: DataFrame, min_level: int, max_level: int) -> DataFrame:
    return points.selectExpr(
        "*", f"explode(sequence({min_level}, {max_level})) AS level"
    )


def _find_finest_level_matches(
    queries: DataFrame, cells: DataFrame, grid: _Grid
) -> DataFrame:
    """Find each query's finest ``level`` with a non-empty nearby cell, and its best match so far.

    Levels are searched in ranges that double in size. With dense points, nearly all queries match
    in the first range and never reach the coarse cells that they all share.
    """
    matches, min_level, num_levels = [], 0, 2
    while True:
        max_level = min(min_level + num_levels - 1, grid.top_level)
        probes = grid.cells_around(_explode_levels(queries, min_level, max_level))
        level_cells = cells.filter(f"level BETWEEN {min_level} AND {max_level}")
        joined = with_columns(
            lookup_join(probes, level_cells, _CELL_COLUMNS, "left"),
            distance=_DISTANCE_EXPR,
        )
        results, (unmatched_count,) = pin_and_measure(
            aggregate(
                joined,
                ["x", "y"],
                "min(if(distance IS NULL, NULL, level)) AS level",
                *_NEAREST_AGGS,
            ),
            "count_if(level IS NULL)",
        )
        matches.append(results.filter("level IS NOT NULL"))
        if not unmatched_count or max_level == grid.top_level:
            return union_all(matches)
        queries = results.filter("level IS NULL").select("x", "y")
        min_level = max_level + 1
        num_levels = 2 * num_levels


def _descend(
    frontier: DataFrame, children: DataFrame, approx_factor: float, tolerance: float
) -> DataFrame:
    """Search one level down, keeping each query's best match and any cells that may improve it."""
    axis_distances = ", ".join(
        f"greatest(child.min_{a} - {a}, {a} - child.max_{a}, 0D)" for a in "xy"
    )
    # Chebyshev distance prunes most cells and is much cheaper than Euclidean distance.
    may_improve = " AND ".join(
        f"{norm}({axis_distances}) * {literal(approx_factor)} + {literal(tolerance)} < bound"
        for norm in ("greatest", "hypot")
    )
    visited = (
        lookup_join(frontier, children, _CELL_COLUMNS)
        .filter(may_improve)
        .select("x", "y", "bound", "child", "child.near_x", "child.near_y")
    )
    with_distance = with_columns(visited, distance=_DISTANCE_EXPR)
    with_new_bound = with_columns(
        with_distance, bound="least(bound, min(distance) OVER (PARTITION BY x, y))"
    )
    return with_new_bound.selectExpr(
        "* EXCEPT (child)",
        *(f"child.{name}" for name in _CELL_COLUMNS),
        f"{may_improve} AS is_open",
    ).filter("is_open OR distance = bound")


def _floor_as_double(expr: str) -> str:
    """Build a ``floor`` expression of type double, as the built-in is limited to 64-bit integers."""
    return f"if(abs({expr}) < {2**53}D, double(floor({expr})), {expr})"
