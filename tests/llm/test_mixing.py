import re
from collections import Counter
from itertools import batched

import pyarrow as pa
import pytest

from strayscope.llm import queries
from strayscope.llm.apportionment import apportion_by_shard
from strayscope.llm.mixing import MixConfig, plan_mix
from strayscope.operators.lookup import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import physical_plan, run_sql, to_pandas

SMALL_BLOCKS = MixConfig(block_words=10, blocks_per_source=10, shard_blocks=100)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus that is skewed by source.

    It includes one dominant source, two sources too small to fill their weighted shares,
    one source with no words, and edge-case rows with a null source.
    """
    sources = ["hot"] * 300 + ["Z"] * 60 + ["few"] * 20 + ["é"] * 2 + ["🙂"] * 9
    texts = ["w " * (1 + i * 7 % 90) for i in range(len(sources))]
    rows = [
        *zip(range(len(texts)), texts, sources),
        (1000, "", "silent"),
        (None, "a b", "Z"),
        (5, texts[5], "hot"),
    ]
    ids, texts, sources = zip(
        *rows,
        *((2000 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        strict=True,
    )
    return with_conflicting_columns(documents(spark, texts, ids, source=sources))


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights[source] for source in sizes.keys() - capped_targets
        )
        if not (
            sources_over_cap := [
                source
                for source in sizes.keys() - capped_targets
                if scale * weights[source] > 3 * sizes[source]
            ]
        ):
            return {
                source: capped_targets.get(source, scale * weights[source])
                for source in sizes
            }
        capped_targets |= {source: 3 * sizes[source] for source in sources_over_cap}


def assert_valid_mix(rows, slack):
    source_sizes = Counter()
    sampled_words = Counter()
    partial_doc_counts = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        partial_doc_counts[row.source] += bool(row.size and row.taken % row.size)
    targets = reference_mix_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        assert (
            abs(sampled_words[row.source] - row.target) <= slack
            and partial_doc_counts[row.source] <= 2
        )


@pytest.mark.parametrize(
    "votes",
    [[53, 24, 23], [10, 10, 10, 10], [0.4] * 20 + [150.2, 0], [1e-9, 7], [33.3]],
)
def test_quotas_match_sequential_sainte_lague_apportionment(spark, votes):
    quotients = sorted(
        (-party_votes / (2 * seat + 1), party)
        for party, party_votes in enumerate(votes)
        for seat in range(200)
    )
    shards = batched([party for _, party in quotients[: round(sum(votes))]], 10)
    expected = sorted(
        (shard, *quota)
        for shard, seats in enumerate(shards)
        for quota in Counter(seats).items()
    )
    parties = {
        "party": range(len(votes)),
        "votes": pa.array(votes, pa.float64()),
        "max_seats": [999] * len(votes),
    }
    assert (
        collect_sorted_rows(
            apportion_by_shard(create_local_df(spark, parties), 10),
            "shard",
            "party",
            "quota",
        )
        == expected
    )


def test_sources_meet_capped_targets_within_tolerance(docs):
    mix = plan_mix(docs, queries.cycling_weights(docs), rules=SMALL_BLOCKS)
    rows = mix.documents.collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len(split_words(text)))
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    )
    assert_valid_mix(rows, slack=20)
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", physical_plan(mix.documents)
    )

    placements = to_pandas(mix.placements).fillna({"source": "~"})
    block_sizes = placements.groupby(
        ["shard", "source", "block", "epoch"]
    ).n_words.sum()
    quotas = (
        to_pandas(mix.quotas)
        .fillna({"source": "~"})
        .set_index(["shard", "source"])
        .n_blocks
    )
    assert block_sizes.groupby(["shard", "source"]).size().to_dict() == quotas.to_dict()
    assert (
        set(quotas.groupby("shard").sum()[:-1]) == {100}
        and block_sizes.max() == 10
        and (block_sizes == 10).mean() > 0.98
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, set_setting):
    def collect_sample(df, seed):
        mix = plan_mix(df, queries.cycling_weights(df), rules=MixConfig(seed=seed))
        return collect_sorted_rows(mix.documents, "doc_id", "taken")

    baseline = collect_sample(docs, 1)
    set_setting("spark.sql.shuffle.partitions", 13)
    assert collect_sample(docs.repartition(7), 1) == baseline != collect_sample(docs, 2)


def test_select_documents_upsamples_and_downsamples_whole_documents(spark):
    ids = [1, 1, None, *range(10, 22)]
    docs = with_conflicting_columns(
        documents(
            spark,
            ["a b c"] * 15,
            ids,
            source=["up"] * 3 + ["down"] * 9 + ["unlisted"] * 3,
        )
    )
    selected_df = plan_mix(
        docs, create_local_df(spark, {"source": ["up", "down"], "weight": [9, 1]})
    ).select_documents(docs)
    assert selected_df.columns == docs.columns
    counts = Counter(collect_sorted_rows(selected_df, "source", "doc_id"))
    assert (counts.pop(("up", 1)), counts.pop(("up", None))) == (6, 3)
    assert {source for source, _ in counts} == {"down"} and list(counts.values()) == [
        1
    ] * 6


def test_uses_only_positive_finite_weights(spark):
    weights = [
        ("a", 3.0),
        ("a", float("nan")),
        ("b", 2.0),
        ("c", float("inf")),
        ("d", None),
        ("e", -1.0),
    ]
    docs = documents(spark, ["w " * 10] * 5, source=list("abcde"))
    mix = plan_mix(docs, spark.createDataFrame(weights, "source string, weight double"))
    actual = collect_sorted_rows(mix.documents, "source", "target", "taken")
    assert actual == [
        ("a", 30, 30),
        ("b", 20, 20),
        ("c", 0, 0),
        ("d", 0, 0),
        ("e", 0, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    docs = documents(spark, texts, source=pa.array(["a"] * len(texts), pa.string()))
    mixed_df = plan_mix(docs, queries.cycling_weights(docs)).documents
    assert collect_sorted_rows(mixed_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0, 0)
    ] * len(texts)


def test_source_mix_query_meets_targets(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    docs = run_sql(medium_dir, "FROM documents").to_pylist()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    assert_valid_mix(rows, slack=50)
