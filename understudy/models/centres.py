"""Per-group k-means clustering of geographic points, fitted for all groups at once."""

from pyspark.sql import DataFrame

from understudy.errors import ConvergenceError
from understudy.functions.sql import aggregate, ident, literal, union_all, with_columns
from understudy.operators.geolocation import VALID_COORDINATES_EXPR
from understudy.operators.joins import HotKeys
from understudy.operators.ordering import with_running_totals
from understudy.sources.scratch import pin, pin_and_measure

# Side length, in degrees, of the grid cells used to pre-aggregate points for the warm start.
_CELL_DEGREES = 0.1
_AXES = ("lat", "lng")


def fit_kmeans(
    locations: DataFrame,
    group_col: str,
    centres: int = 3,
    tolerance: float = 0.005,
    max_steps: int = 500,
) -> DataFrame:
    """Return the centroids of each non-null group, with ``point_count`` and ``squared_error``.

    Each group is initialized by sorting its points by ``lat`` and ``lng`` and splitting them into
    equal-sized buckets; every iteration then reduces the error. Most iterations run on
    pre-aggregated grid cells. The final ones use all points, until each centroid is within
    ``tolerance`` degrees of its cluster mean. Raises :class:`ConvergenceError` if the centroids do
    not converge within ``max_steps``.
    """
    valid_locations = locations.filter(
        f"{ident(group_col)} IS NOT NULL AND {VALID_COORDINATES_EXPR}"
    )
    counts = aggregate(
        valid_locations, [f"{ident(group_col)} AS owner", "lat", "lng"], "count(*) AS n"
    )
    points = pin(with_running_totals(counts, ["owner"], ["lat", "lng"], ["n"]))
    cells = aggregate(
        points,
        ["owner", *(f"floor({axis} / {_CELL_DEGREES}D)" for axis in _AXES)],
        "sum(n) AS n",
        *(f"{_weighted_mean(axis, 'n')} AS {axis}" for axis in _AXES),
    ).select("owner", "n", *_AXES)
    warm_start = _run_lloyd_iterations(
        pin(cells), _init_centroids(points, centres), centres, tolerance, max_steps
    )
    initial_centroids = warm_start.selectExpr("owner", "moved AS centres")
    return (
        _run_lloyd_iterations(points, initial_centroids, centres, tolerance, max_steps)
        .selectExpr("owner", "posexplode(clusters) AS (position, cluster)")
        .selectExpr(
            f"owner AS {ident(group_col)}",
            "position + 1 AS centre_no",
            "cluster.centre.lat",
            "cluster.centre.lng",
            "cluster.point_count",
            "cluster.squared_error",
        )
    )


def _run_lloyd_iterations(
    points: DataFrame,
    initial_centroids: DataFrame,
    centres: int,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Run Lloyd's algorithm from ``initial_centroids``. Converged groups skip later iterations."""
    hot_keys = HotKeys(points, ["owner"])
    active_centroids = initial_centroids
    converged_dfs = []
    for _ in range(max_steps):
        step_df = _lloyd_step(
            hot_keys.join(points, active_centroids), centres, tolerance
        )
        step_df, (num_unconverged,) = pin_and_measure(
            step_df, "count_if(NOT is_settled)"
        )
        converged_dfs.append(step_df.filter("is_settled"))
        if not num_unconverged:
            return union_all(converged_dfs)
        active_centroids = step_df.filter("NOT is_settled").selectExpr(
            "owner", "moved AS centres"
        )
    raise ConvergenceError(f"some centres were still moving after {max_steps} steps")


def _init_centroids(points: DataFrame, centres: int) -> DataFrame:
    """Return each group's sorted ``centres``: the means of equal-sized buckets of its sorted points."""

    def bucket_start(bucket: str) -> str:
        return f"({bucket}) * (n_total DIV {centres}) + least({bucket}, n_total % {centres})"

    overlap_expr = f"least(n_before + n, {bucket_start('run + 1')}) - greatest(n_before, {bucket_start('run')})"
    weighted_points = with_columns(
        points.selectExpr("*", f"explode(sequence(0, {centres - 1})) AS run"),
        weight=overlap_expr,
    )
    mean_exprs = (f"{_weighted_mean(axis, 'weight')} AS {axis}" for axis in _AXES)
    bucket_means = aggregate(
        weighted_points.filter("weight > 0"), ["owner", "run"], *mean_exprs
    )
    return aggregate(
        bucket_means, ["owner"], "sort_array(collect_set(struct(lat, lng))) AS centres"
    )


def _lloyd_step(points: DataFrame, centres: int, tolerance: float) -> DataFrame:
    """Return each group's ``clusters``, updated centroids (``moved``) and ``is_settled`` flag."""
    distance_exprs = ", ".join(
        f"pow(lat - get(centres, {k}).lat, 2) + pow(lng - get(centres, {k}).lng, 2)"
        for k in range(centres)
    )
    distances_df = with_columns(points, distances=f"array({distance_exprs})")
    assigned = with_columns(
        distances_df,
        error="array_min(distances)",
        centre="element_at(centres, int(array_position(distances, array_min(distances))))",
    )
    clusters = aggregate(
        assigned,
        ["owner", "centre"],
        "sum(n) AS point_count",
        "sum(n * error) AS squared_error",
        f"struct({_weighted_mean('lat', 'n')} AS lat, {_weighted_mean('lng', 'n')} AS lng) AS mean",
        "struct(max_by(lat, error) AS lat, max_by(lng, error) AS lng) AS farthest",
        "count(*) > 1 AS can_split",
    )
    # If a group has too few centroids, add one at the farthest point of its highest-error cluster.
    needs_centroid = f"count(*) < {centres} AND bool_or(can_split)"
    new_centroid_expr = f"if({needs_centroid}, array(max_by(farthest, if(can_split, squared_error, NULL))), array())"
    shift_expr = "hypot(mean.lat - centre.lat, mean.lng - centre.lng)"
    return aggregate(
        clusters,
        ["owner"],
        "sort_array(collect_list(struct(centre, point_count, squared_error))) AS clusters",
        f"sort_array(array_union(collect_list(mean), {new_centroid_expr})) AS moved",
        f"""bool_and({shift_expr} <= if(can_split, {literal(tolerance)}, 0))
            AND NOT ({needs_centroid}) AS is_settled""",
    )


def _weighted_mean(value_col: str, weight_col: str) -> str:
    """Return a SQL weighted mean aggregate, clamped so that it is exact when all values are equal."""
    return f"least(greatest(sum({weight_col} * {value_col}) / sum({weight_col}), min({value_col})), max({value_col}))"
