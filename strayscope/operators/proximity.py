"""Point-level single-linkage clustering with a distance threshold.

To avoid a pairwise join, points are binned into grid cells small enough that all points in a cell are
linked, and each cell is summarised by its bounding box. Neighbouring boxes are linked if a pair of
their extreme points is within the threshold, and pruned if the boxes themselves are farther apart.
The few undecided pairs that would merge different components are subdivided until they are resolved.
Each box is a single row regardless of skew, even if it holds a third of all points.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from math import floor, frexp, sqrt

from pyspark.sql import DataFrame

from strayscope.functions.expressions import (
    aggregate,
    double,
    add_prefix,
    quote,
    quoted,
    sq_distance,
    with_columns,
)
from strayscope.operators.graph import connected_components
from strayscope.operators.lookup import lookup_join, materialise
from strayscope.settings import XY
from strayscope.sources.workspace import materialize

_CELL_KEYS = ["_cell_x", "_cell_y"]
_SPLITS_PER_AXIS = 8

# A box is identified by its lowest point id and bounded by its four extreme points.
_BOX_AGGS = {
    "box": "min(id)",
    "n_points": "count(*)",
    "west": "min(x)",
    "west_y": "min_by(y, x)",
    "east": "max(x)",
    "east_y": "max_by(y, x)",
    "south_x": "min_by(x, y)",
    "south": "min(y)",
    "north_x": "max_by(x, y)",
    "north": "max(y)",
}
_EXTREME_POINT_COLUMNS = [
    ("west", "west_y"),
    ("east", "east_y"),
    ("south_x", "south"),
    ("north_x", "north"),
]

# Linked points are at most two cells apart. Using half of the offsets visits each pair of cells once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
]


def label_connected_points(
    points: DataFrame, key: str, max_sq_dist: float, features: Sequence[str] = XY
) -> DataFrame:
    """Label the connected components of 2D points, linking points within squared distance ``max_sq_dist``.

    Adds ``component_id`` (the lowest ``key`` in the component) and ``n_points`` (the component size).
    """
    if len(features) != 2 or not 0 < max_sq_dist < float("inf"):
        raise ValueError(
            "linking points takes two features and a positive, finite distance"
        )
    cell_exprs = {
        cell: _cell_index_expr(feature, sqrt(max_sq_dist))
        for cell, feature in zip(_CELL_KEYS, features, strict=True)
    }
    binned = with_columns(points, cell_exprs)
    x, y = quoted(features)
    members = binned.selectExpr(
        *_CELL_KEYS,
        f"bigint({quote(key)}) AS id",
        f"double({x}) AS x",
        f"double({y}) AS y",
    )

    boxes = materialize(aggregate(members, _CELL_KEYS, _BOX_AGGS))
    pairs = materialize(_compare_box_pairs(_join_neighbour_boxes(boxes), max_sq_dist))
    components = connected_components(
        _with_self_loops(pairs.where("is_linked"), boxes.select("box"))
    )

    candidates = pairs.where("NOT is_linked").select("a", "b")
    for side in "ab":
        candidates = lookup_join(
            candidates, components.toDF(side, f"{side}_component"), [side]
        )
    candidates = materialise(candidates.where("a_component != b_component"))
    if component_edges := _resolve_candidate_pairs(
        members, boxes, candidates, max_sq_dist
    ):
        edges = reduce(
            lambda acc, df: acc.union(df), component_edges, components.toDF("a", "b")
        )
        components = connected_components(edges)

    labelled = lookup_join(boxes, components.toDF("box", "component_id"), ["box"])
    sizes = aggregate(labelled, ["component_id"], {"n_points": "sum(n_points)"})
    cell_components = lookup_join(
        labelled.select(*_CELL_KEYS, "component_id"), sizes, ["component_id"]
    )
    return lookup_join(binned, cell_components, _CELL_KEYS).drop(*_CELL_KEYS)


def _cell_index_expr(feature: str, radius: float) -> str:
    """Return the SQL expression for a value's cell index. Cells are 0.65 to 0.7 times ``radius`` wide.

    The width is an integer multiple of a power of two, so rounding cannot put a value in the wrong cell.
    A value too large to index has no other double within ``radius``, so it gets its own cell, keyed by hash.
    """
    step_size = 2.0 ** (frexp(0.7 * radius)[1] - 5)
    steps_per_cell = floor(0.7 * radius / step_size)
    steps = f"floor({quote(feature)} / {double(step_size)})"
    return f"""IF(abs({quote(feature)}) < {double(step_size * 2**62)},
        ({steps} - pmod({steps}, {steps_per_cell})) DIV {steps_per_cell}, shiftright(xxhash64({quote(feature)}), 1))"""


def _join_neighbour_boxes(boxes: DataFrame) -> DataFrame:
    neighbour_keys = ", ".join(
        f"struct(a__cell_x + {dx} AS b__cell_x, a__cell_y + {dy} AS b__cell_y)"
        for dx, dy in _NEIGHBOUR_OFFSETS
    )
    exploded = _prefix_columns(boxes, "a").selectExpr(
        "*", f"inline(array({neighbour_keys}))"
    )
    return exploded.join(_prefix_columns(boxes, "b"), add_prefix("b_", _CELL_KEYS))


def _compare_box_pairs(
    pairs: DataFrame, max_sq_dist: float, *passthrough_cols: str
) -> DataFrame:
    """Return the box pairs ``(a, b)`` that may be linked, with ``is_linked`` set if their extreme points confirm it."""
    gaps = [
        "greatest(a_west - b_east, b_west - a_east, 0D)",
        "greatest(a_south - b_north, b_south - a_north, 0D)",
    ]
    sq_dist_exprs = [
        sq_distance(add_prefix("a_", a), add_prefix("b_", b))
        for a, b in product(_EXTREME_POINT_COLUMNS, repeat=2)
    ]
    candidates = pairs.where(
        f"{' + '.join(f'{gap} * {gap}' for gap in gaps)} <= {double(max_sq_dist)}"
    )
    return candidates.selectExpr(
        "a_box AS a",
        "b_box AS b",
        *passthrough_cols,
        f"least({', '.join(sq_dist_exprs)}) <= {double(max_sq_dist)} AS is_linked",
    )


def _resolve_candidate_pairs(
    members: DataFrame, boxes: DataFrame, candidates: DataFrame, max_sq_dist: float
) -> list[DataFrame]:
    """Subdivide boxes until every candidate pair is resolved, and return the edges found between components.

    A box with one distinct position has exact bounds, so a pair of such boxes is always resolved.
    """
    component_cols = ["a_component", "b_component"]
    component_edges, keys = [], _CELL_KEYS
    while not candidates.isEmpty():
        box_ids = candidates.selectExpr("explode(array(a, b)) AS box").distinct()
        bounds = lookup_join(boxes, box_ids, ["box"]).select(
            *keys, "box", "west", "east", "south", "north"
        )
        members = materialize(
            lookup_join(members, bounds, keys).selectExpr(
                "box AS parent",
                f"{_split_index_expr('x', 'west', 'east')} AS _cell_x",
                f"{_split_index_expr('y', 'south', 'north')} AS _cell_y",
                "id",
                "x",
                "y",
            )
        )
        keys = ["parent", *_CELL_KEYS]
        boxes = materialise(aggregate(members, keys, _BOX_AGGS))
        child_pairs = candidates.selectExpr(
            "a AS a_parent", "b AS b_parent", *component_cols
        )
        for side in "ab":
            child_pairs = child_pairs.join(
                _prefix_columns(boxes, side), f"{side}_parent"
            )
        pairs = materialise(
            _compare_box_pairs(child_pairs, max_sq_dist, *component_cols)
        )
        component_edges.append(
            materialise(pairs.where("is_linked").select(*component_cols).distinct())
        )
        candidates = materialise(
            lookup_join(pairs, component_edges[-1], component_cols, "left_anti")
        )
    return component_edges


def _split_index_expr(value: str, low: str, high: str) -> str:
    return f"IF({high} > {low}, floor(({value} - {low}) / ({high} - {low}) * {_SPLITS_PER_AXIS}), 0L)"


def _prefix_columns(boxes: DataFrame, prefix: str) -> DataFrame:
    return boxes.toDF(*add_prefix(f"{prefix}_", boxes.columns))


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(nodes.selectExpr("box AS a", "box AS b"))
