import random
from itertools import product

import numpy as np
import pytest
import xxhash

from strayscope.kernels.links import connected_components
from strayscope.llm import queries
from strayscope.llm.components import component_roots
from strayscope.llm.pigeonhole import (
    allocate_thresholds,
    find_hamming_edges,
    choose_partition_count,
    plan_search,
)
from strayscope.llm.simhash import drop_near_duplicates, near_duplicate_groups
from strayscope.operators.lookup import create_local_df
from strayscope.settings import GROUP_ROWS, SMALL_TABLE_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import run_sql


def simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_groups(ids, fingerprints, max_distance=3):
    bits = np.asarray(fingerprints).view(np.uint64)
    src, dst = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return dict(
        zip(
            *connected_components(np.asarray(ids)[src], np.asarray(ids)[dst]),
            strict=True,
        )
    )


def make_skewed_fingerprints():
    """Generate a large group of fingerprints sharing a 40-bit prefix, plus near-duplicate chains and isolated values."""
    rng = random.Random(2)
    fingerprints = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))}
    fingerprints |= {0xF00DFACE12 << 24 | rng.getrandbits(24) for _ in range(1500)}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def test_thresholds_minimise_cost_with_full_recall():
    costs = np.random.default_rng(3).random((3, 4, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        total_costs = {
            allocation: sum(
                costs[part, t, row] for part, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_skewed_fingerprints_skip_shared_prefix_partitions(spark):
    fingerprints = make_skewed_fingerprints()
    plan = plan_search(create_local_df(spark, {"fingerprint": fingerprints}), 3)
    prefix_partitions = [
        i for i, partition in enumerate(plan.partitions) if partition.bits.min() >= 24
    ]
    thresholds = plan.thresholds(fingerprints)
    assert sorted(
        np.concatenate([partition.bits for partition in plan.partitions])
    ) == list(range(64))
    assert (
        len(prefix_partitions) == 2
        and (
            thresholds[prefix_partitions][
                :, fingerprints.view(np.uint64) >> 24 == 0xF00DFACE12
            ]
            == -1
        ).all()
    )
    assert thresholds[:, 0].tolist() == [0, 0, 0, 0]


def test_bit_partition_count_decreases_with_fingerprint_count():
    assert [choose_partition_count(n, 3) for n in (10**5, 10**8, 10**11)] == [4, 3, 2]


@pytest.mark.parametrize(
    ("max_distance", "n_parts", "tile_rows"),
    [(3, 4, 5), (3, 3, 1000), (3, 2, 50), (5, 7, 200)],
)
def test_hamming_edge_components_match_brute_force(
    spark, max_distance, n_parts, tile_rows
):
    fingerprints = make_skewed_fingerprints()
    df = create_local_df(spark, {"fingerprint": fingerprints})
    edges = find_hamming_edges(
        df, max_distance, n_parts=n_parts, tile_rows=tile_rows
    ).toArrow()
    components = connected_components(
        np.append(edges["a"], fingerprints), np.append(edges["b"], fingerprints)
    )
    assert dict(zip(*components, strict=True)) == brute_force_groups(
        fingerprints, fingerprints, max_distance
    )


def test_finds_component_roots_of_shuffled_chain_and_high_degree_star(spark, set_limit):
    set_limit(GROUP_ROWS, 100)
    chain = np.random.default_rng(4).permutation(24)
    edges = {
        "a": [*chain[1:], *[1000] * 300, 77, 77],
        "b": [*chain[:-1], *range(700, 1000), 77, 77],
    }
    expected = dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(701, 1001), 700)
    assert dict(component_roots(create_local_df(spark, edges)).collect()) == expected


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords ",
        "É a b c d",
        "é a b c d",
        generate_text("ka", 400_000, 0),
        "x",
        "no id",
    ]
    ids = [*range(13), None, None]
    docs = documents(spark, [*texts, texts[8]], [*ids, 8])
    actual = collect_sorted_rows(
        near_duplicate_groups(with_conflicting_columns(docs)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    expected_groups = [0, 0, 0, 3, 4, 5, 6, 7, 8, 8, 10, 11, 12, 3, None]
    assert {
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    } == set(zip(ids, map(simhash, texts), expected_groups))
    assert len(actual) == 16
    assert near_duplicate_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("small_rows", [2, 1000])
def test_deduplication_keeps_exactly_one_row_per_group(spark, set_limit, small_rows):
    set_limit(SMALL_TABLE_ROWS, small_rows)
    long_text = generate_text("ka", 3000, 1)
    unrelated_text = generate_text("öl", 50, 1)
    rows = [
        (5, long_text + " more"),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (3, unrelated_text),
        (None, "alone"),
        (None, "alone"),
    ]
    rows += [(9, None), (8, ""), *((100 + i, "a hot text") for i in range(300))]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *sorted(rows[2:5:2]),
        (8, ""),
        (100, "a hot text"),
        (None, "alone"),
    ]


def test_near_duplicate_documents_matches_brute_force(spark, medium_dir):
    ids, texts = (
        run_sql(medium_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
        .to_pydict()
        .values()
    )
    fingerprints = list(map(simhash, texts))
    expected_groups = brute_force_groups(ids, np.array(fingerprints, np.uint64))
    actual = collect_sorted_rows(
        queries.near_duplicate_documents(spark, medium_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{fingerprint:016x}", expected_groups[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints, strict=True)
    ]
