from types import SimpleNamespace

import pytest

from strayscope.operators.lookup import create_local_df
from strayscope.sources import stored
from strayscope.sources.stored import KeyedTable, StoredTable
from strayscope.sources.workspace import get_checkpoint_dir


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replace_overwrites_and_labelled_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(5, 7))
    table.replace(spark.range(2))
    for _ in range(2):
        table.append(spark.range(8, 9), "once")
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
        (8,),
    ]
    assert collect_sorted_rows(table.read("once")) == [(8,)]


def test_reader_sees_later_commits(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    writer = StoredTable(spark, str(tmp_path))
    assert not reader.exists()
    writer.append(spark.range(1))
    assert collect_sorted_rows(reader.read()) == [(0,)]
    writer.replace(spark.range(1, 2))
    writer.append(spark.range(2, 3))
    assert collect_sorted_rows(reader.read()) == [(1,), (2,)]


def test_replace_is_atomic_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(0, 9, 1, 3).selectExpr(
                "IF(id < 8, id, raise_error('stopped')) AS id"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.replace(spark.range(3, 4))
    assert (collect_sorted_rows(table.read()), collect_sorted_rows(snapshot_df)) == (
        [(3,)],
        [(0,)],
    )
    assert (tmp_path / "notes.txt").exists()


def test_csv_round_trip_preserves_float_precision(spark, tmp_path):
    values = [0.1 + 0.2, 1 / 3, -2.5e-300]
    StoredTable(spark, str(tmp_path), "csv").replace(
        create_local_df(spark, {"x": values})
    )
    assert sorted(
        row.x for row in StoredTable(spark, str(tmp_path), "csv").read().collect()
    ) == sorted(values)


def test_upsert_is_last_write_wins_and_supports_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        create_local_df(spark, {"key": [None, 1, 2], "value": ["a", "a", "a"]})
    )
    table.upsert(create_local_df(spark, {"key": [None, 3], "value": ["b", "b"]}))
    table.upsert(
        create_local_df(
            spark, {"key": [3, 2], "value": ["a", "c"], "gone": [False, True]}
        ),
        deleted="gone",
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "a"), (None, "b")]


def test_upsert_ignores_stale_versions_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "CHANGES_BEFORE_COMPACTION", 1)
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by=["version"])
    for keys, version, is_deleted in [
        ([1, 2, 3], 5, False),
        ([2], 9, True),
        ([1, 2], 4, False),
        ([3], 6, False),
    ]:
        changes_df = create_local_df(spark, {"key": keys}).selectExpr(
            "*", f"{version} AS version", f"{is_deleted} AS gone"
        )
        table.upsert(changes_df, deleted="gone")
    assert collect_sorted_rows(table.read()) == [(1, 5), (3, 6)]
    assert list(tmp_path.glob("*.snapshot.*"))


def test_checkpoint_dir_is_required_on_a_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(make_cluster_session({}))
