"""Exact Hamming-distance search using the generalised pigeonhole principle (Qin et al., 2018).

The 64 bits are split into ``m`` partitions, with thresholds that sum to ``max_distance - m + 1``.
Two fingerprints within ``max_distance`` are then within the threshold in at least one partition.
A threshold of -1 skips a partition. Thresholds are chosen per fingerprint to minimise the estimated
candidate count, which avoids the partitions in which its bit pattern is common.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strayscope.kernels.links import connected_components
from strayscope.llm.ragged import RaggedArray, slice_rows_by_size, lengths_to_offsets
from strayscope.llm.tasks import share, sum_arrays
from strayscope.operators.lookup import lookup_join, repartition_by_key
from strayscope.sources.workspace import materialize

N_BITS = 64

# Candidate counts are estimated from exact histograms over segments of at most this many bits.
_PIECE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 30
_PAIRS_PER_CHUNK = 1 << 20
_BUCKET = ["part", "signature"]


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions and its distance histograms.

    ``rings[segment, distance, value]`` is the fraction of fingerprints at that distance from the value.
    """

    bits: np.ndarray
    rings: np.ndarray

    def signatures(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints & _bit_mask(self.bits)

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the partition's bits."""
        return np.array(
            [
                _bit_mask(subset)
                for n in range(threshold + 1)
                for subset in combinations(self.bits, n)
            ]
        )

    def shares_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate selectivity per threshold from 0 (rows) and fingerprint (columns), assuming independent segments."""
        pmf = np.zeros((self.rings.shape[1], len(fingerprints)))
        pmf[0] = 1
        for segment, histograms in zip(_split_bits(self.bits), self.rings, strict=True):
            segment_pmf = histograms[:, _extract_bits(fingerprints, segment)]
            pmf = np.stack(
                [
                    (pmf[: distance + 1] * segment_pmf[distance::-1]).sum(axis=0)
                    for distance in range(len(pmf))
                ]
            )
        return pmf.cumsum(axis=0)


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and their statistics. Takes a few megabytes regardless of the number of fingerprints."""

    partitions: list[BitPartition]
    n_fingerprints: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost threshold for each partition (rows) and fingerprint (columns)."""
        costs = []
        for partition in self.partitions:
            n_probes = np.cumsum(
                [comb(len(partition.bits), n) for n in range(self.max_distance + 1)],
                dtype=float,
            )
            costs.append(
                self.n_fingerprints * partition.shares_within(fingerprints)
                + _PROBE_COST * n_probes[:, None]
            )
        return allocate_thresholds(np.stack(costs))

    def entries_and_probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry in every partition, and a probe for each bucket it must search."""

        def build_batch(
            part: int,
            signatures: np.ndarray,
            row_fingerprints: np.ndarray,
            is_probe: bool,
        ) -> pa.RecordBatch:
            tags = {
                "part": np.full(len(row_fingerprints), part, np.int32),
                "is_probe": np.full(len(row_fingerprints), is_probe),
            }
            return pa.record_batch(
                {**tags, "signature": signatures, "fingerprint": row_fingerprints}
            )

        for part, thresholds in enumerate(self.thresholds(fingerprints)):
            partition = self.partitions[part]
            signatures = partition.signatures(fingerprints)
            yield build_batch(part, signatures, fingerprints, False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                selected = thresholds == threshold
                flip_masks = partition.flips(threshold)
                for mask_chunk in np.array_split(
                    flip_masks,
                    ceil(selected.sum() * len(flip_masks) / _PAIRS_PER_CHUNK),
                ):
                    probes = signatures[selected, None] ^ mask_chunk
                    yield build_batch(
                        part,
                        probes.ravel(),
                        fingerprints[selected].repeat(len(mask_chunk)),
                        True,
                    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find minimum-cost thresholds by dynamic programming over ``costs[partition, threshold, fingerprint]``.

    A threshold ``t`` uses ``t + 1`` units of the budget; skipping a partition uses none and costs
    nothing. The budget equals the number of possible thresholds and must be fully allocated.
    """
    n_parts, budget, n_rows = costs.shape
    costs = np.pad(costs, ((0, 0), (1, 0), (0, 0)))
    min_costs = np.full((budget + 1, n_rows), np.inf)
    min_costs[0] = 0
    choices = np.zeros((n_parts, budget + 1, n_rows), np.int64)
    for part in range(n_parts):
        for units in reversed(range(budget + 1)):
            option_costs = costs[part, : units + 1] + min_costs[units::-1]
            choices[part, units], min_costs[units] = option_costs.argmin(
                axis=0
            ), option_costs.min(axis=0)
    allocated = np.zeros((n_parts, n_rows), np.int64)
    for part in reversed(range(n_parts)):
        allocated[part] = choices[
            part, budget - allocated.sum(axis=0), np.arange(n_rows)
        ]
    return allocated - 1


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Group bits into equal-width partitions, given the fraction of fingerprints with each pair of bits set.

    Each partition greedily adds the bit most correlated with its current bits. This confines skew to
    a few partitions, which threshold allocation can then avoid.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_corr, 0)
    unassigned, groups = list(range(N_BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> SearchPlan:
    """Build a search plan from all fingerprints: compute bit correlations, then per-partition histograms."""
    n_rows = max(fingerprints.count(), 1)

    def accumulate_cooccurrence(
        cooccurrence: np.ndarray, batch: pa.RecordBatch
    ) -> None:
        bits = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(N_BITS) & 1
        ).astype(np.float64)
        cooccurrence += bits.T @ bits

    cooccurrence = (
        sum_arrays(fingerprints, accumulate_cooccurrence, (N_BITS, N_BITS)) / n_rows
    )
    groups = group_correlated_bits(
        cooccurrence, n_parts or choose_partition_count(n_rows, max_distance)
    )
    segments = [segment for group in groups for segment in _split_bits(group)]

    def accumulate_histograms(histograms: np.ndarray, batch: pa.RecordBatch) -> None:
        for histogram, segment in zip(histograms, segments, strict=True):
            np.add.at(
                histogram, _extract_bits(batch["fingerprint"].to_numpy(), segment), 1.0
            )

    distance_histograms = np.zeros(
        (len(segments), max_distance + 1, 1 << _PIECE_BITS), np.float32
    )
    distance_histograms[:, 0] = (
        sum_arrays(
            fingerprints, accumulate_histograms, (len(segments), 1 << _PIECE_BITS)
        )
        / n_rows
    )
    for bit in range(_PIECE_BITS):
        distance_histograms[:, 1:] += distance_histograms[
            :, :-1, np.arange(1 << _PIECE_BITS) ^ 1 << bit
        ]
    group_histograms = np.split(
        distance_histograms,
        np.cumsum([len(_split_bits(group)) for group in groups])[:-1],
    )
    return SearchPlan(
        [BitPartition(*part) for part in zip(groups, group_histograms, strict=True)],
        n_rows,
        max_distance,
    )


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the minimum-cost partition count for uniformly distributed fingerprints.

    Larger datasets favour fewer, wider partitions.
    """

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        allocations = np.array_split(range(max_distance + 1), n_parts)
        n_probes = sum(
            comb(width, n) for units in allocations for n in range(len(units))
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    n_parts: int | None = None,
    tile_rows: int = 1_000,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must hold distinct signed 64-bit values in a ``fingerprint`` column. Skewed
    buckets are split into tiles of about ``tile_rows`` entries by ``tile_rows`` probes, which are
    distributed across tasks. Tasks verify their candidates and emit one edge per connected fingerprint,
    never all pairs. Neither ``n_parts`` nor ``tile_rows`` affects the components.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"the distance must be from 0 to {N_BITS - 1} bits, got {max_distance}"
        )
    fingerprints = fingerprints.select("fingerprint")
    plan = share(
        fingerprints.sparkSession, plan_search(fingerprints, max_distance, n_parts)
    )

    def generate_entries_and_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.value.entries_and_probes(batch["fingerprint"].to_numpy())

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = _verified_links(
                RaggedArray.of_lists(batch["entries"]),
                RaggedArray.of_lists(batch["probes"]),
                max_distance,
            )
            yield pa.record_batch(list(edges), names=["a", "b"])

    bucket_df = fingerprints.mapInArrow(
        generate_entries_and_probes,
        "part int, is_probe boolean, signature long, fingerprint long",
    )
    # A retried task may emit different but equivalent edges. Materialize to keep one complete attempt per task.
    return materialize(
        _tile_buckets(bucket_df, tile_rows).mapInArrow(
            verify_candidates, "a long, b long"
        )
    )


def _tile_buckets(df: DataFrame, tile_rows: int) -> DataFrame:
    """Tile buckets into ``entries`` and ``probes`` lists, with each entry-probe pair of a bucket in exactly one row."""
    tile_counts = df.groupBy(*_BUCKET).agg(
        expr(f"ceil(count_if(NOT is_probe) / {tile_rows}) AS n_across"),
        expr(f"ceil(count_if(is_probe) / {tile_rows}) AS n_down"),
    )
    joined_df = lookup_join(
        df, tile_counts.where("n_across > 1 OR n_down > 1"), _BUCKET, "left"
    ).fillna(1)
    replicated_df = joined_df.where("n_across > 0 AND n_down > 0").selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), IF(is_probe, n_down, n_across)) AS own",
        "explode(sequence(0L, IF(is_probe, n_across, n_down) - 1)) AS other",
    )
    tile_expr = "IF(is_probe, own * n_across + other, other * n_across + own) AS tile"
    partitioned_df = repartition_by_key(
        replicated_df.selectExpr(*_BUCKET, tile_expr, "is_probe", "fingerprint"),
        [*_BUCKET, "tile"],
    )
    tiles = partitioned_df.groupBy(*_BUCKET, "tile").agg(
        expr("collect_list(fingerprint) FILTER (WHERE NOT is_probe) AS entries"),
        expr("collect_list(fingerprint) FILTER (WHERE is_probe) AS probes"),
    )
    return tiles.where("array_min(entries) < array_max(probes)").select(
        "entries", "probes"
    )


def _verified_links(
    entries: RaggedArray, probes: RaggedArray, max_distance: int
) -> np.ndarray:
    """Return star edges for the candidate pairs within ``max_distance``.

    Each pair is found in both directions, so only the match probed by the larger fingerprint is kept.
    """
    tile_indices, edge_chunks = probes.owners, []
    for chunk in slice_rows_by_size(
        lengths_to_offsets(entries.lengths[tile_indices]), _PAIRS_PER_CHUNK
    ):
        candidates = entries.take(tile_indices[chunk])
        src = probes.values[chunk].repeat(candidates.lengths)
        dst = candidates.values
        is_match = (src > dst) & (
            np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        )
        edge_chunks.append(_to_star_edges(src[is_match], dst[is_match]))
    return _to_star_edges(*np.hstack(edge_chunks))


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    nodes, roots = connected_components(a, b)
    return np.stack([nodes, roots])[:, nodes != roots]


def _split_bits(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, ceil(len(bits) / _PIECE_BITS))


def _bit_mask(bits: np.ndarray) -> np.int64:
    return np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64)


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )
