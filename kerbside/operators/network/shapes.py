"""Route polylines for the map.

Each polyline is a single array value. Its points are collected in one
shuffle, then clipped and simplified within the row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.geo import metres_from_centre
from kerbside.functions.literals import literal
from kerbside.functions.numbers import integer, number
from kerbside.functions.text import is_not_blank, non_blank, trim_whitespace
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.settings import Zone

SIMPLIFY_TOLERANCE_DEGREES = 0.00005
_SIMPLIFY_BLOCK_SIZE = 128
_IS_VALID_POINT = " AND ".join(
    f"{name} IS NOT NULL" for name in ("shape_id", "sequence", "lon", "lat")
)


def _parse_points(feed_shapes: DataFrame) -> DataFrame:
    return feed_shapes.selectExpr(
        f"{non_blank('shape_id')} AS shape_id",
        f"{integer('shape_pt_sequence', 'BIGINT')} AS sequence",
        f"{number('shape_pt_lon')} AS lon",
        f"{number('shape_pt_lat')} AS lat",
    )


def index_points(feed_shapes: DataFrame) -> DataFrame:
    """Return each valid point, including duplicates, with its 1-based ``position`` in its shape."""
    position = "row_number() OVER (PARTITION BY shape_id ORDER BY sequence, lon, lat)"
    valid_points = _parse_points(feed_shapes).filter(_IS_VALID_POINT)
    return valid_points.selectExpr(
        "shape_id",
        f"{position} AS position",
        "sequence AS point_sequence",
        "lon",
        "lat",
    )


def build_polylines(
    feed_shapes: DataFrame, shape_ids: DataFrame | None = None
) -> DataFrame:
    """Collect each shape's valid ``points`` in route order, optionally only for ``shape_ids``."""
    points = _parse_points(feed_shapes)
    if shape_ids is not None:
        points = join_lookup(
            points, shape_ids.selectExpr("shape_id"), ["shape_id"], "left_semi"
        )
    # Skip invalid points inside the aggregate; a filter would parse each value twice.
    point = f"if({_IS_VALID_POINT}, struct(sequence, lon, lat), NULL)"
    return (
        points.groupBy("shape_id")
        .agg(expr(f"sort_array(collect_list({point})) AS ordered"))
        .filter("size(ordered) > 0")
        .selectExpr(
            "shape_id",
            "size(ordered) AS total_points",
            "transform(ordered, p -> struct(p.lon AS lon, p.lat AS lat)) AS points",
        )
    )


def clip_shapes(shapes: DataFrame, zone: Zone) -> DataFrame:
    """Clip each shape to its first run of points inside the map zone, plus the next point outside.

    Falls back to the full shape if fewer than two points would remain.
    """
    is_inside = (
        f"{metres_from_centre('p.lat', 'p.lon', zone)} <= {literal(zone.map_radius_m)}"
    )
    return (
        shapes.selectExpr("*", f"transform(points, p -> {is_inside}) AS inside")
        .selectExpr(
            "*",
            "nullif(array_position(inside, true), 0) AS entry",
            "slice(inside, entry, size(inside)) AS onward",
            "coalesce(nullif(array_position(onward, false), 0), array_size(onward), 0) AS passage",
        )
        .selectExpr(
            "shape_id",
            "total_points",
            "CAST(if(passage < 2, size(points), passage) AS INT) AS point_count",
            "passage < 2 AS used_full_shape",
            "if(passage < 2, points, slice(points, entry, passage)) AS points",
        )
    )


def simplify_shapes(
    shapes: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_DEGREES
) -> DataFrame:
    """Drop points within ``tolerance`` of the last retained point, preserving both endpoints.

    Spark copies the ``aggregate`` accumulator at every step, so it holds only the last retained
    point and a mask of one character per point. A nested ``aggregate`` over small blocks bounds
    the size of the mask copied for each point.
    """
    exceeds_tolerance = f"greatest(abs(p.lon - s.last.lon), abs(p.lat - s.last.lat)) > {literal(tolerance)}"
    block_aggregate = f"""aggregate(
        slice(points, block_start, {_SIMPLIFY_BLOCK_SIZE}),
        struct(before.last AS last, '' AS marks),
        (s, p) -> if({exceeds_tolerance},
            struct(p AS last, concat(s.marks, '+') AS marks),
            struct(s.last AS last, concat(s.marks, '-') AS marks)),
        s -> struct(s.last AS last, concat(before.marks, s.marks) AS marks))"""
    keep_mask = f"""aggregate(
        sequence(1, size(points), {_SIMPLIFY_BLOCK_SIZE}),
        struct(get(points, 0) AS last, '' AS marks),
        (before, block_start) -> {block_aggregate},
        s -> split(s.marks, ''))"""
    # Bind the mask to a lambda argument so it is evaluated once per shape, not once per point.
    simplified_points = f"""transform(array({keep_mask}),
        marks -> filter(points, (p, i) -> i = 0 OR marks[i] = '+'))[0]"""
    return (
        shapes.selectExpr("*", f"{simplified_points} AS spaced")
        .withColumn(
            "points",
            expr("""CASE WHEN size(points) <= 2 THEN points
                         WHEN element_at(spaced, -1) = element_at(points, -1) THEN spaced
                         ELSE concat(spaced, slice(points, -1, 1)) END"""),
        )
        .selectExpr("shape_id", "total_points", "size(points) AS point_count", "points")
    )


def find_shape_candidates(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct shapes used by trips on in-scope lines, per label and direction.

    A blank direction defaults to 0.
    """
    trip_shapes = trips.selectExpr(
        f"{trim_whitespace('route_id')} AS line_id",
        f"if({is_not_blank('direction_id')}, {integer('direction_id')}, 0) AS direction_id",
        f"{trim_whitespace('shape_id')} AS shape_id",
    ).filter("direction_id IN (0, 1)")
    labels = lines.filter("in_scope").selectExpr("line_id", "line_label")
    return (
        join_lookup(trip_shapes, labels, ["line_id"], "inner")
        .drop("line_id")
        .distinct()
    )


def select_route_shapes(
    feed_shapes: DataFrame, candidates: DataFrame, zone: Zone
) -> DataFrame:
    """Select the clipped, simplified candidate with the most points per label and direction."""
    simplified_shapes = simplify_shapes(
        clip_shapes(build_polylines(feed_shapes, candidates), zone)
    )
    return first_per_key(
        join_lookup(candidates, simplified_shapes, ["shape_id"], "inner"),
        ["line_label", "direction_id"],
        "point_count DESC, shape_id",
    ).selectExpr(
        "concat(line_label, '_', direction_id) AS shape_key",
        "line_label",
        "direction_id",
        "shape_id",
        "point_count",
        "points",
    )
