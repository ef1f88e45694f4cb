"""Test that results are unchanged when a task fails partway through and is retried."""

from itertools import count

import numpy as np
import pytest
from pyspark import TaskContext

from strayscope.llm import neighbours, pigeonhole, token_dataset
from strayscope.llm.components import component_roots
from strayscope.llm.queries import export_tokens
from tests.llm.corpus import documents, generate_text, collect_sorted_rows


@pytest.fixture
def fail_in(monkeypatch):
    """Patch a function to raise on each task's first attempt, following ``after`` successful calls in that attempt."""

    def inject_failure(module, name, after=0):
        original_func = getattr(module, name)
        call_counters = {}

        def fail_on_first_attempt(*args):
            context = TaskContext.get()
            if (
                context.attemptNumber() == 0
                and next(call_counters.setdefault(context.taskAttemptId(), count()))
                == after
            ):
                raise RuntimeError("this executor is lost")
            return original_func(*args)

        monkeypatch.setattr(module, name, fail_on_first_attempt)

    return inject_failure


def test_dataset_excludes_partially_written_token_files(
    spark, tmp_path, set_setting, fail_in
):
    set_setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    docs = documents(spark, [generate_text("ka", 40, seed) for seed in range(60)])
    expected = collect_sorted_rows(export_tokens(docs), "*")
    fail_in(token_dataset, "_ended", after=2)
    assert collect_sorted_rows(export_tokens(docs, str(tmp_path)), "*") == expected
    assert (
        len(list(tmp_path.glob("*.arrow")))
        > token_dataset.read_manifest(spark, str(tmp_path)).count()
    )


def test_retry_does_not_drop_or_duplicate_neighbours(spark, fail_in):
    vectors = np.random.default_rng(5).normal(size=(300, 8))
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    index = neighbours.build_index(df)
    expected = collect_sorted_rows(
        neighbours.nearest_neighbours(index, df, 3, tile_bytes=2_000), "*"
    )
    fail_in(neighbours, "_rerank", after=2)
    assert (
        collect_sorted_rows(
            neighbours.nearest_neighbours(index, df, 3, tile_bytes=2_000), "*"
        )
        == expected
    )


def test_retry_keeps_fingerprint_chain_in_one_component(spark, fail_in):
    chain_df = spark.range(20).selectExpr(
        "shiftleft(1L, int(3 * id)) - 1 AS fingerprint"
    )
    fail_in(pigeonhole, "_verified_links")
    assert (
        collect_sorted_rows(
            component_roots(pigeonhole.find_hamming_edges(chain_df, 3)), "root"
        )
        == [(0,)] * 19
    )
