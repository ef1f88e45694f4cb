"""Incrementally update stored points and their outlier flags from a change log.

An edit is either a delete or a full-row upsert. For each point, the edit with the greatest
``(edited_at, edit_id)`` takes precedence, regardless of arrival order or batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from strayscope.functions.expressions import aggregate, is_finite
from strayscope.operators.lookup import to_local_df_if_small, lookup_join, materialise
from strayscope.operators.outliers import distance_stats, flag_outliers
from strayscope.operators.ranking import get_latest_rows
from strayscope.settings import CLUSTER_KEYS, N_STDEV, XY
from strayscope.sources.stored import KeyedTable, StoredTable
from strayscope.sources.workspace import materialize

_KEY = ["point_id"]
_POINT = [*_KEY, *XY, *CLUSTER_KEYS]
_VERSION = ["last_edited_at", "last_edit_id"]
_IS_USABLE = f"{is_finite(*XY)} AND cluster_id IS NOT NULL"
_FLAG_CHANGED = "coalesce(old_outlier, 0) != coalesce(outlier, 0)"
_FLAG_CHANGE_COLUMNS = [*_KEY, "old_outlier", "outlier AS new_outlier"]


class PointStore:
    """A table of labelled points. The cost of applying edits scales with batch size, not table size."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _KEY, _VERSION)

    def create(self, points_df: DataFrame) -> None:
        """Write the initial snapshot, unless it already exists."""
        self._table.replace(_with_null_version(points_df), "created")

    def apply(self, edits_df: DataFrame, batch: str | None = None) -> None:
        """Upsert a batch of edits idempotently. Replaying a named ``batch`` skips the write entirely."""
        self._table.upsert(_edits_to_versions(edits_df), batch, deleted="is_delete")

    def read(self) -> DataFrame:
        return self._table.read().select(*_POINT, "last_edit_id")


class FlagStore:
    """Valid points with their outlier flags, and the cluster statistics used to compute the flags."""

    def __init__(self, spark: SparkSession, path: str, n_stdev: float = N_STDEV):
        self._flags = KeyedTable(spark, f"{path}/flags", _KEY, _VERSION)
        self._stats = KeyedTable(spark, f"{path}/cluster_stats", CLUSTER_KEYS)
        self._changes = StoredTable(spark, f"{path}/changes")
        self._stat_changes = StoredTable(spark, f"{path}/stat_changes")
        self._n_stdev = n_stdev

    def create(self, points_df: DataFrame) -> None:
        """Flag outliers and write the initial snapshot, unless it already exists."""
        if not self._flags.exists():
            valid_df = _with_null_version(points_df).where(_IS_USABLE)
            stats = distance_stats(valid_df)
            self._stats.replace(stats)
            self._flags.replace(
                flag_outliers(valid_df, n_stdev=self._n_stdev, stats=stats)
            )

    def refresh(self, edits_df: DataFrame, batch: str) -> DataFrame:
        """Apply a named batch of edits and return the points whose outlier status changed.

        Previously applied edits are skipped. Only clusters affected by the remaining edits are recomputed,
        and only changed rows are written. Changes go to a write-ahead log first, so an interrupted
        refresh is completed by whichever refresh runs next.
        """
        commits = self._changes.commits()
        for last_commit in commits[-1:]:
            self._apply(last_commit.number, last_commit.label)
        if not self._changes.has(batch):
            stats, changes_df = self._test_again(edits_df)
            self._stat_changes.append(stats, f"{len(commits)}-{batch}")
            self._changes.append(
                changes_df.selectExpr("*", f"{len(commits)} AS refresh_no"), batch
            )
            self._apply(len(commits), batch)
        return (
            self._changes.read(batch)
            .where(_FLAG_CHANGED)
            .selectExpr(*_FLAG_CHANGE_COLUMNS)
        )

    def turned(self) -> DataFrame:
        """Return the points whose outlier status differs between the initial snapshot and the latest refresh."""
        changes_df = self._changes.read()
        history_df = lookup_join(
            changes_df, changes_df.where(_FLAG_CHANGED).select(*_KEY), _KEY, "left_semi"
        )
        agg_exprs = {
            "old_outlier": "min_by(old_outlier, refresh_no)",
            "outlier": "max_by(outlier, refresh_no)",
        }
        return (
            aggregate(history_df, _KEY, agg_exprs)
            .where(_FLAG_CHANGED)
            .selectExpr(*_FLAG_CHANGE_COLUMNS)
        )

    def flags(self) -> DataFrame:
        return self._flags.read().select(*_POINT, "outlier")

    def stats(self) -> DataFrame:
        return self._stats.read()

    def _apply(self, refresh_no: int, batch: str) -> None:
        """Apply a logged refresh to the statistics and flags tables, writing the flags last."""
        if not self._flags.has(batch):
            self._stats.upsert(
                self._stat_changes.read(f"{refresh_no}-{batch}"), batch, "is_gone"
            )
            changes_df = self._changes.read(batch).drop("old_outlier", "refresh_no")
            self._flags.upsert(
                changes_df.selectExpr("*", "outlier IS NULL AS is_gone"),
                batch,
                "is_gone",
            )

    def _test_again(self, edits_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Recompute the affected clusters and return their new statistics and the changed point rows."""
        edited_df = self._effective(edits_df)
        upserts_df = edited_df.where("is_usable")
        cluster_ids_expr = "explode(array(old_cluster_id, IF(is_usable, cluster_id, NULL))) AS cluster_id"
        affected = materialise(
            edited_df.selectExpr(cluster_ids_expr).dropna().distinct()
        )

        columns = [*_POINT, *_VERSION]
        unedited_df = _exclude_keys(
            lookup_join(self._flags.read(), affected, CLUSTER_KEYS),
            edited_df.select(*_KEY),
        )
        members_df = unedited_df.selectExpr(
            *columns, "outlier AS old_outlier", "false AS is_edited"
        ).unionByName(
            upserts_df.selectExpr(*columns, "old_outlier", "true AS is_edited")
        )
        stats = distance_stats(members_df)
        flagged_df = flag_outliers(members_df, n_stdev=self._n_stdev, stats=stats)
        deletes_df = edited_df.where("NOT is_usable").selectExpr(
            *columns, "old_outlier", "int(NULL) AS outlier"
        )
        changes_df = (
            flagged_df.where("is_edited OR outlier != old_outlier")
            .drop("is_edited")
            .unionByName(deletes_df)
        )
        new_stats = lookup_join(affected, stats, CLUSTER_KEYS, "left").selectExpr(
            "*", "n_points IS NULL AS is_gone"
        )
        return materialise(new_stats), changes_df

    def _effective(self, edits_df: DataFrame) -> DataFrame:
        """Return each point's latest edit, if newer than the stored version, with its previous cluster and flag."""
        latest = get_latest_rows(_edits_to_versions(edits_df), _VERSION, _KEY)
        stored = self._flags.read(deleted="is_gone").join(
            edits_df.select(*_KEY).distinct(), _KEY, "left_semi"
        )
        prior = stored.selectExpr(
            *_KEY,
            f"struct({', '.join(_VERSION)}) AS old_version",
            "IF(is_gone, NULL, cluster_id) AS old_cluster_id",
            "outlier AS old_outlier",
        )
        newer = latest.join(prior, _KEY, "left").where(
            f"coalesce(struct({', '.join(_VERSION)}) > old_version, true)"
        )
        is_usable_expr = f"coalesce(NOT is_delete AND {_IS_USABLE}, false) AS is_usable"
        return materialize(newer.selectExpr("*", is_usable_expr).drop("old_version"))


def _exclude_keys(points_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join on the keys. If they are too large to broadcast, materialize to avoid a shuffle on every scan."""
    if (local_keys_df := to_local_df_if_small(keys_df)) is not None:
        return points_df.join(broadcast(local_keys_df), _KEY, "left_anti")
    return materialize(points_df.join(keys_df, _KEY, "left_anti"))


def _with_null_version(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *_POINT,
        "CAST(NULL AS timestamp_ntz) AS last_edited_at",
        "bigint(NULL) AS last_edit_id",
    )


def _edits_to_versions(edits_df: DataFrame) -> DataFrame:
    return edits_df.selectExpr(
        *_POINT, "edited_at AS last_edited_at", "edit_id AS last_edit_id", "is_delete"
    )
