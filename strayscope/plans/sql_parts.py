"""Common table expressions (CTEs) shared by the SQL versions of the queries.

These are naive, pairwise implementations written for clarity and meant for small datasets only.
"""

LABELLED_CTE = """labelled AS (
    SELECT * FROM clustered_points WHERE isfinite(x) AND isfinite(y) AND cluster_id IS NOT NULL)"""

BOUNDS_CTE = """bounds AS (
    SELECT x.min_value AS x_min, x.max_value AS x_max, y.min_value AS y_min, y.max_value AS y_max
    FROM scale_bounds x JOIN scale_bounds y ON x.feature = 'x' AND y.feature = 'y')"""

PLANE_CTE = """plane AS (SELECT * FROM plane_points WHERE isfinite(x) AND isfinite(y)),
bounds AS (SELECT min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max FROM plane)"""

ARRIVALS_CTE = "arrivals AS (SELECT DISTINCT * FROM point_arrivals WHERE isfinite(x) AND isfinite(y))"

EDITED_CTE = """last_edits AS (
    SELECT * FROM point_edits
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY edited_at DESC, edit_id DESC) = 1),
edited AS (
    SELECT point_id, x, y, cluster_id, edit_id AS last_edit_id FROM last_edits WHERE NOT is_delete
    UNION ALL
    SELECT point_id, x, y, cluster_id, NULL FROM clustered_points ANTI JOIN last_edits USING (point_id))"""


def build_query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by the final query that uses them."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def sq_dist(a: str, b: str) -> str:
    return f"({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y)"


def scaled_cte(name: str, source: str) -> str:
    """Build a CTE that min-max scales x and y in ``source`` using ``bounds``."""
    x, y = (
        f"(SELECT CASE WHEN {c}_max = {c}_min THEN 0.5 ELSE ({c} - {c}_min) / ({c}_max - {c}_min) END FROM bounds)"
        for c in "xy"
    )
    return (
        f"{name} AS MATERIALIZED (SELECT * REPLACE ({x} AS x, {y} AS y) FROM {source})"
    )


def unscaled_cte(name: str, source: str) -> str:
    """Build a CTE that converts x and y in ``source`` back to original units using ``bounds``."""
    x, y = (
        f"{c} * (SELECT {c}_max - {c}_min FROM bounds) + (SELECT {c}_min FROM bounds)"
        for c in "xy"
    )
    return f"{name} AS (SELECT * REPLACE ({x} AS x, {y} AS y) FROM {source})"


def centroids(
    source: str = "labelled", name: str = "centroids", by: str = "cluster_id"
) -> str:
    return f"""{name} AS MATERIALIZED (
    SELECT {by}, count(*) AS n_points, avg(x) AS x, avg(y) AS y FROM {source} GROUP BY {by})"""


def scored(source: str = "labelled", prefix: str = "", by: str = "cluster_id") -> str:
    """Build CTEs for ``centroids``, per-cluster ``stats`` and ``scored`` points, flagged at 5 standard deviations."""
    return f"""{centroids(source, f"{prefix}centroids", by)},
{prefix}distances AS MATERIALIZED (
    SELECT p.*, {sq_dist("p", "c")} AS sq_dist FROM {source} p JOIN {prefix}centroids c USING ({by})),
{prefix}stats AS MATERIALIZED (
    SELECT {by}, avg(sq_dist) AS mean_sq_dist,
        CASE WHEN stddev_pop(sq_dist) > 1e-9 * avg(sq_dist) THEN stddev_pop(sq_dist) ELSE 0 END AS std_sq_dist,
        mean_sq_dist + 5 * std_sq_dist AS sq_dist_limit
    FROM {prefix}distances GROUP BY {by}),
{prefix}scored AS (
    SELECT *, CASE WHEN std_sq_dist > 0 THEN (sq_dist - mean_sq_dist) / std_sq_dist ELSE 0 END AS z_score,
        (std_sq_dist > 0 AND sq_dist > sq_dist_limit)::INTEGER AS outlier
    FROM {prefix}distances JOIN {prefix}stats USING ({by}))"""


def nearest_centre_cte(
    name: str, points: str, centres: str, key: str = "cluster_id"
) -> str:
    """Build a CTE that adds ``nearest_id`` and ``nearest_sq_dist`` to ``points``, breaking ties by lowest id."""
    return f"""{name} AS MATERIALIZED (
    SELECT * EXCLUDE (best), best.id AS nearest_id, best.d AS nearest_sq_dist
    FROM (SELECT p.*, (SELECT min({{'d': {sq_dist("p", "c")}, 'id': c.{key}}}) FROM {centres} c) AS best
          FROM {points} p))"""


# Defines ``tested``: arrivals in original units, scored against the existing clusters.
SCORED_ARRIVALS_CTE = f"""{LABELLED_CTE}, {scored()}, {BOUNDS_CTE}, {ARRIVALS_CTE}, {scaled_cte("scaled_arrivals", "arrivals")},
{nearest_centre_cte("matched", "scaled_arrivals", "centroids")},
tested AS (
    SELECT a.*, s.cluster_id, m.nearest_sq_dist AS sq_dist, (m.nearest_sq_dist > s.sq_dist_limit)::INTEGER AS outlier
    FROM arrivals a JOIN matched m USING (arrival_id) JOIN stats s ON s.cluster_id = m.nearest_id)"""

# Single-linkage clustering of ``centroids``, one merge at a time. ``merges`` lists each cluster's group after
# every merge, ``cuts`` explodes those lists into rows, and ``macro`` cuts the dendrogram into at most five groups.
LINKAGE_CTE = f"""slots AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY cluster_id) AS slot FROM centroids),
pairs AS MATERIALIZED (
    SELECT a.slot AS slot_a, b.slot AS slot_b, {sq_dist("a", "b")} AS sq_dist
    FROM slots a JOIN slots b ON a.slot < b.slot),
merges(n_groups, labels, slot_a, slot_b, sq_dist) AS (
    SELECT count(*), list(slot ORDER BY slot), NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE FROM slots
    UNION ALL
    SELECT n_groups - 1, [if(l IN (la, lb), least(la, lb), l) FOR l IN labels], slot_a, slot_b, sq_dist
    FROM (SELECT m.n_groups, m.labels, p.*, m.labels[p.slot_a] AS la, m.labels[p.slot_b] AS lb
          FROM merges m JOIN pairs p ON m.labels[p.slot_a] <> m.labels[p.slot_b]
          ORDER BY p.sq_dist, p.slot_a, p.slot_b LIMIT 1)),
cuts AS MATERIALIZED (
    SELECT n_groups, slot, cluster_id, n_points,
        (dense_rank() OVER (PARTITION BY n_groups ORDER BY label) - 1)::INTEGER AS macro_id
    FROM (SELECT n_groups, unnest(labels) AS label, generate_subscripts(labels, 1) AS slot FROM merges)
    JOIN slots USING (slot)),
macro AS (SELECT cluster_id, macro_id FROM cuts WHERE n_groups = least(5, (SELECT count(*) FROM slots)))"""


def kmeans_cte(points: str, n_steps: int = 20) -> str:
    """Build CTEs that run k-means from ``centres_0``, with the final assignments in ``assigned``.

    Iteration i defines ``given_i`` (assignments), ``centres_i`` and ``moves_i`` (maximum centre shift).
    Once no centre shifts by more than 1e-4, the remaining iterations leave the centres unchanged.
    """
    ctes = ["moves_0 AS (SELECT true AS goes_on)"]
    for step in range(1, n_steps + 1):
        not_converged = f"(SELECT goes_on FROM moves_{step - 1})"
        ctes += [
            nearest_centre_cte(
                f"given_{step}", points, f"centres_{step - 1}", "centre_id"
            ),
            f"""centres_{step} AS MATERIALIZED (
    SELECT c.centre_id, coalesce(avg(g.x), c.x) AS x, coalesce(avg(g.y), c.y) AS y
    FROM centres_{step - 1} c LEFT JOIN (FROM given_{step} WHERE {not_converged}) g ON g.nearest_id = c.centre_id
    GROUP BY c.centre_id, c.x, c.y)""",
            f"""moves_{step} AS MATERIALIZED (
    SELECT sqrt(max({sq_dist("a", "b")})) AS max_move, max_move > 1e-4 AS goes_on
    FROM centres_{step} a JOIN centres_{step - 1} b USING (centre_id))""",
        ]
    return ",\n".join(
        [
            *ctes,
            nearest_centre_cte("assigned", points, f"centres_{n_steps}", "centre_id"),
        ]
    )


# K-means on the scaled plane points from the stored initial centres.
PLANE_KMEANS_CTE = f"""{PLANE_CTE}, {scaled_cte("points", "plane")},
{scaled_cte("centres_0", "start_centres WHERE isfinite(x) AND isfinite(y)")}, {kmeans_cte("points")}"""


def silhouettes_cte(source: str, group_col: str, label_col: str) -> str:
    """Build CTEs for the per-point ``silhouettes`` of ``source``, computed separately for each ``group_col`` value."""
    return f"""shapes AS (
    SELECT {group_col}, {label_col} AS label, count(*) AS n, avg(x) AS x, avg(y) AS y, var_pop(x) + var_pop(y) AS spread
    FROM {source} GROUP BY ALL),
gaps AS (
    SELECT {group_col}, p.{label_col}, p.point_id,
        min(({sq_dist("p", "s")} + spread) * n / (n - 1)) FILTER (label = p.{label_col} AND n > 1) AS own,
        min({sq_dist("p", "s")} + spread) FILTER (label <> p.{label_col}) AS other
    FROM {source} p JOIN shapes s USING ({group_col}) GROUP BY ALL),
silhouettes AS (
    SELECT *, CASE WHEN other IS NULL THEN NULL WHEN own IS NULL OR own = other THEN 0
        ELSE (other - own) / greatest(own, other) END AS silhouette
    FROM gaps)"""


def bin_index(value: str, n_bins: int) -> str:
    """Build an expression that assigns ``value`` to one of ``n_bins`` equal-width bins over its global range."""
    normalized = f"({value} - min({value}) OVER ()) / nullif(max({value}) OVER () - min({value}) OVER (), 0)"
    return f"least(floor(coalesce({normalized}, 0) * {n_bins}), {n_bins - 1})::INTEGER"


# ``fields`` holds the first two fields of each line as strings; ``parsed`` holds its status and numeric values.
PARSED_LINES_CTE = r"""quoted AS (
    SELECT *, regexp_full_match(coalesce(line_text, ''), '[ \t]*') AS is_blank,
        unnest(regexp_extract(line_text, '^("[^"]*"|[^,]*)(?:,("[^"]*"|[^,]*))?', ['a', 'b']))
    FROM point_lines),
fields AS (
    SELECT *, nullif(regexp_replace(a, '^"(.*)"$', '\1'), '') AS x_text,
        nullif(regexp_replace(b, '^"(.*)"$', '\1'), '') AS y_text
    FROM quoted),
numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END FOR t IN [x_text, y_text]] AS xy
    FROM fields),
parsed AS (
    SELECT line_id, file_name,
        CASE WHEN is_blank THEN 'blank'
            WHEN coalesce(trim(x_text, ' '), '') = '' OR coalesce(trim(y_text, ' '), '') = '' THEN 'incomplete'
            WHEN xy[1] IS NULL OR xy[2] IS NULL THEN 'not_numeric' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN xy[1] END AS x, CASE WHEN status = 'ok' THEN xy[2] END AS y
    FROM numbers)"""
