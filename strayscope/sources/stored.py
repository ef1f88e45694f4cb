"""Result tables with atomic commits, so readers never see partial writes.

A table is a directory of commits. Each commit is a regular Spark write to its own subdirectory and
becomes visible only once Spark writes the ``_SUCCESS`` marker. Nothing is overwritten or deleted, so an
interrupted write leaves the table unchanged. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strayscope.functions.expressions import quoted, with_columns
from strayscope.sources.files import glob

_LABEL_PATTERN = re.compile(r"[\w-]+")
_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)\.(?P<kind>snapshot|change)\.\w+(?:\.(?P<label>[\w-]+))?"
)
_FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true", "inferSchema": "true"}}
CHANGES_BEFORE_COMPACTION = 32


class Commit(NamedTuple):
    number: int
    is_snapshot: bool
    label: str
    path: str


class StoredTable:
    """A table that supports atomic replace and append.

    Writes with a ``label`` are idempotent, so a step or micro-batch can be retried safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ):
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"the file format must be one of {sorted(_FORMAT_OPTIONS)}, got {file_format!r}"
            )
        self.spark = spark
        self.path = path
        self._format = file_format
        self._options = _FORMAT_OPTIONS[file_format] | options
        self._schema = None
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first. Listing is incremental to keep long-running streams fast."""
        if not self._known:
            self._known = self._find("[0-9]*")
        while self._known and (
            new_commits := self._find(f"{self._known[-1].number + 1:010d}")
        ):
            self._known += new_commits
        return list(self._known)

    def live_commits(self) -> list[Commit]:
        """Return the latest snapshot and all subsequent changes. Earlier commits are superseded."""
        commits = self.commits()
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.is_snapshot), default=0
            ) :
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._commit(df, "snapshot", label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._commit(df, "change", label)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current table, or only the rows committed under ``label``."""
        if label is None:
            return self.read_commits(self.live_commits())
        return self.read_commits(
            [commit for commit in self.commits() if commit.label == label]
        )

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits as written."""
        if not commits:
            raise FileNotFoundError(f"no finished table at {self.path}")
        paths = [commit.path for commit in commits]
        df = self.spark.read.load(paths, self._format, self._schema, **self._options)
        self._schema = df.schema
        return df

    def _find(self, number_glob: str) -> list[Commit]:
        commits = []
        for marker in glob(self.spark, f"{self.path}/{number_glob}.*.*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            if match := _COMMIT_NAME_PATTERN.fullmatch(path.rpartition("/")[2]):
                commits.append(
                    Commit(
                        int(match["number"]),
                        match["kind"] == "snapshot",
                        match["label"] or "",
                        path,
                    )
                )
        return commits

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> None:
        if label is not None and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-', got {label!r}"
            )
        commits = self.commits()
        if any(commit.label == label for commit in commits):
            return
        commit_number = commits[-1].number + 1 if commits else 0
        # The random component keeps a retry from colliding with the partial output of a failed attempt.
        path = f"{self.path}/{commit_number:010d}.{kind}.{uuid.uuid4().hex[:8]}" + (
            f".{label}" if label else ""
        )
        writer = (df.coalesce(1) if df.isLocal() else df).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(path, self._format, **self._options)
        self._schema = df.schema


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    An upsert writes only the changed rows. Reads merge them with the latest snapshot, which periodic
    compaction refreshes. For each key, the version with the highest ``newest_by`` is kept, with ties going
    to the latest commit. Deletes are stored as tombstones, so a late-arriving older change cannot undo them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self._log = StoredTable(spark, path)
        self._key = quoted(key)
        self._newest_by = quoted(newest_by)

    def exists(self) -> bool:
        return self._log.exists()

    def has(self, label: str) -> bool:
        return self._log.has(label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table contents with ``df``, which must have unique keys."""
        self._log.replace(
            df.selectExpr("*", "-1L AS _commit", "false AS _deleted"), label
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, deleted: str | None = None
    ) -> None:
        """Insert or replace rows. A row deletes its key if the boolean column named by ``deleted`` is true.

        ``df`` may contain duplicate keys only if the table has ``newest_by``.
        """
        live_commits = self._log.live_commits()
        if len(live_commits) > CHANGES_BEFORE_COMPACTION:
            self.compact()
        commit_number = live_commits[-1].number + 1 if live_commits else 0
        changes = with_columns(
            df, {"_commit": f"{commit_number}L", "_deleted": deleted or "false"}
        )
        write = (
            self._log.append if live_commits or self._newest_by else self._log.replace
        )
        write(changes.drop(deleted) if deleted else changes, label)

    def compact(self) -> None:
        """Merge the accumulated changes into a new snapshot."""
        self._log.replace(self._current())

    def read(self, deleted: str | None = None) -> DataFrame:
        """Read the current rows. If ``deleted`` is given, include tombstones, flagged in a column of that name."""
        df = self._current().drop("_commit")
        return (
            df.withColumnRenamed("_deleted", deleted)
            if deleted
            else df.where("NOT _deleted").drop("_deleted")
        )

    def _current(self) -> DataFrame:
        live_commits = self._log.live_commits()
        if not live_commits or not live_commits[0].is_snapshot:
            return self._newest(self._log.read_commits(live_commits))
        snapshot = self._log.read_commits(live_commits[:1]).alias("stored")
        if len(live_commits) == 1:
            return snapshot
        changes = self._log.read_commits(live_commits[1:])
        changed_keys = changes.select(*self._key).distinct().alias("changed")
        join_condition = expr(
            " AND ".join(f"stored.{name} <=> changed.{name}" for name in self._key)
        )
        if self._newest_by:
            versioned_rows = snapshot.where(
                " OR ".join(f"{name} IS NOT NULL" for name in self._newest_by)
            )
            changes = changes.unionByName(
                versioned_rows.join(changed_keys, join_condition, "left_semi")
            )
        return snapshot.join(changed_keys, join_condition, "left_anti").unionByName(
            self._newest(changes)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key. Spark prunes older versions within each task before the shuffle."""
        order_by = ", ".join(f"{name} DESC" for name in [*self._newest_by, "_commit"])
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY {order_by})"
        return (
            with_columns(versions, {"_age": row_number_expr})
            .where("_age = 1")
            .drop("_age")
        )
