"""A small synthetic test dataset of edge-case rows."""

import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from strayscope.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
INVALID_POINTS = [
    (None, 0.5),
    (0.5, None),
    (None, None),
    (NAN, 0.5),
    (0.5, INF),
    (-INF, NAN),
]

# Synthetic CSV lines, deliberately malformed for testing.
LINES = [
    *[
        None,
        "",
        "  ",
        " \t ",
        ",",
        "7",
        "7,",
        ",7",
        '"",7',
        "7,  ",
        "x,y",
        "# note, 1",
        "#1,2",
    ],
    *[
        "+5,007",
        ".5,5.",
        "1E3,-1e-3",
        " 1.5 , 2.5 ",
        '"1.5"," 2.5"',
        '1,2,"three, 3",4',
        "1,2," + "z" * 5000,
    ],
    *[
        "NaN,1",
        "1,Infinity",
        "1e999,1",
        "5d,1",
        "1f,1",
        "0x1p3,1",
        '"1,5",2',
        '"1,5"',
        "1;2",
        "1\t,2",
        "NULL,null",
    ],
    *[
        "−1,2",
        "１,2",
        "1e,2",
        ".,2",
        "+,2",
        "1 2,3",
        "1_000,2",
        "1,2",
        "1,2",
        "1,2" + "," * 1_100_000,
    ],
    *["\x0c", "\x01", "\x00,\x1f", "\ufeff1,2", "\ufeff", "3,4", "\ufeff1,2"],
]

# Synthetic JSON payloads, deliberately malformed for testing.
PAYLOADS = [
    *[
        None,
        "",
        "5",
        "{}",
        '{"K": 1}',
        '{"k": "5"}',
        '{"k": true}',
        '{"k": null}',
        '{"k": [1]}',
        '[{"k": 1}]',
    ],
    *[
        '{"a": {"k": 1}}',
        '{"k": 1e999}',
        '{"k": NaN}',
        "{'k': 1}",
        '{"k": 01}',
        '{"k": 1} x',
        '{"k": 1, ',
    ],
    *['{"k": 1},{"k": 2}', '{"k": -1.5e1}', ' {"a": "}", "k": 7} '],
    *['{"k": 1}]', '{"k": 1}] junk', '{"k": 1},{"k": 2}]'],
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_ALL_SCHEMAS = SCHEMAS | {
    "wide_points": (
        "point_id bigint, f1 double, f2 double, f3 double, f4 double, f5 double, f6 double, f7 int, f8 double"
    ),
    "events": "event_id bigint, value double, props string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    centres = rng.uniform(0.1, 0.9, (9, 2))

    def sample_points(n: int) -> list[tuple[float, float, int]]:
        labels = np.where(rng.random(n) < 0.33, 0, rng.integers(0, 9, n))
        points = centres[labels] + rng.standard_t(3, (n, 2)) * 0.01
        return [
            (x, y, label)
            for (x, y), label in zip(points.tolist(), labels.tolist(), strict=True)
        ]

    def make_timestamp(hours: float) -> datetime.datetime:
        return datetime.datetime(2025, 3, 7) + datetime.timedelta(hours=float(hours))

    labelled = [(x, y, 10 * label - 20) for x, y, label in sample_points(700)]
    labelled += [(0.5, 0.0625, 101)] * 40 + [
        (0.375, 0.0625, 102),
        (0.625, 0.125, 103),
        (0.625, 0.0, 103),
    ]
    labelled += [(0.0671, 0.7103, 2**40), (0.0749, 0.7103, 2**40)] * 15 + [
        (0.3, 0.3, None)
    ]
    labelled += [(x, y, 0) for x, y in INVALID_POINTS] + [(NAN, NAN, 999)]
    clustered_points = [(3 * i - 50, *row) for i, row in enumerate(labelled)]

    plane_points = (
        [(100 * x, 10 * y + 2) for x, y, _ in sample_points(900)]
        + [(40.0, 5.0)] * 400
        + INVALID_POINTS
    )
    feed_ids = [
        None if i % 11 == 0 else 7 if i % 3 else 1000 + i // 40
        for i in range(len(plane_points))
    ]

    arrivals = []
    for i, (x, y) in enumerate(
        [(100 * x, 10 * y + 2) for x, y, _ in sample_points(300)]
        + [(1e6, -50.0), (50.0, 2.625)]
    ):
        received_hours = i * 0.3
        measured_at = (
            None
            if i % 17 == 0
            else make_timestamp(received_hours - [0, 1, 1.01, -0.1, 40][i % 5])
        )
        arrivals.append(
            (
                i,
                [None, 7, 7, 8][i % 4],
                measured_at,
                make_timestamp(received_hours),
                x,
                y,
            )
        )
    arrivals += [
        (900 + i, 9, make_timestamp(1), make_timestamp(1), x, y)
        for i, (x, y) in enumerate(INVALID_POINTS)
    ]
    arrivals += arrivals[::9] + [arrivals[300]] * 150

    edits = []
    for i, (x, y, label) in enumerate(sample_points(150)):
        point_id = 1 if i % 3 == 0 else int(rng.integers(-60, 200))
        values = (
            (None, None, None)
            if i % 4 == 0
            else (NAN if i % 13 == 0 else x, y, 10 * label - 20)
        )
        edits.append(
            (i, point_id, make_timestamp(rng.integers(0, 4)), i % 4 == 0, *values)
        )
    singleton_point_id = next(row[0] for row in clustered_points if row[3] == 102)
    edits += [
        (500, singleton_point_id, make_timestamp(0), True, None, None, None),
        (501, 9000, make_timestamp(0), False, 0.9, 0.9, 555),
    ]
    edits += [(502, 4, make_timestamp(9), False, 0.99, 0.01, -20), *edits[::7]]

    wide_points = rng.normal(size=(300, 6)) * [100, 1, 1e-4, 5, 1, 50] + [
        0,
        0,
        0,
        -40,
        0,
        1e5,
    ]
    wide_points = [(*row, int(abs(row[0])), 2.5) for row in wide_points.tolist()]
    wide_points += [
        (1e9, invalid, 0.0, 0.0, 0.0, 0.0, 0, 2.5) for invalid in (None, NAN, INF, -INF)
    ]
    wide_points += [(0.0,) * 6 + (None, 2.5), *wide_points[:5]]

    vectors = [
        ([*row[:63], 0.25], i % 3)
        for i, row in enumerate(rng.normal(size=(120, 64)).tolist())
    ]
    vectors += [
        ([9.0] * 63 + [0.25], 0),
        (vectors[0][0], 5),
        (vectors[0][0], None),
        (None, 1),
        ([1.0], 1),
    ]
    vectors += [([invalid] + [0.0] * 63, 1) for invalid in (None, NAN, INF)]

    events = [
        (i // 2, value, f'{{"k": {i % 50}}}')
        for i, value in enumerate(rng.exponential(50, 400).tolist())
    ]
    events += (
        [(1, 3.0, payload) for payload in PAYLOADS]
        + [(2, invalid, '{"k": 1}') for invalid in (None, NAN)]
        + events[:3]
    )

    lines = LINES + [f"{100 * x:.3f},{10 * y:.4f}" for x, y, _ in sample_points(400)]
    initial_centres = [(100 * x, 10 * y + 2) for x, y in centres.tolist()]
    return {
        "point_lines": [
            (i, 1, ["a.csv", "A.csv", "b c.csv"][i % 3], make_timestamp(i % 40), line)
            for i, line in enumerate(lines)
        ],
        "plane_points": [
            (5 * i, feed_id, *point)
            for i, (feed_id, point) in enumerate(
                zip(feed_ids, plane_points, strict=True)
            )
        ],
        "clustered_points": clustered_points,
        "point_arrivals": arrivals,
        "point_edits": edits,
        "point_reviews": [
            (
                i,
                3 * int(rng.integers(0, 300)) - 50,
                make_timestamp(i % 3),
                [True, False, False, None][i % 4],
                None,
            )
            for i in range(400)
        ],
        "wide_points": [(i, *row) for i, row in enumerate(wide_points)],
        "scale_bounds": [("y", 2.0, 12.0), ("X", 5.0, 6.0), ("x", 0.0, 100.0)],
        "start_centres": [
            (40 - i, *row)
            for i, row in enumerate(
                [*initial_centres, initial_centres[0], (9e3, -9e3), (NAN, 1.0)]
            )
        ],
        "cluster_groups": [
            (-20, 1),
            (-10, 1),
            (0, None),
            (10, 2),
            (20, 3),
            (101, 4),
            (102, 3),
            (103, 3),
            (777, 9),
        ],
        "events": events,
        "embeddings": [(i, *row) for i, row in enumerate(vectors)],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a Parquet file in ``data_dir``, with its rows shuffled."""
    for name, rows in tables.items():
        fields = [column.split() for column in _ALL_SCHEMAS[name].split(",")]
        shuffled = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
        columns = [
            pa.array([row[i] for row in shuffled], _ARROW_TYPES[sql_type])
            for i, (_, sql_type) in enumerate(fields)
        ]
        pq.write_table(
            pa.table(columns, [column for column, _ in fields]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
