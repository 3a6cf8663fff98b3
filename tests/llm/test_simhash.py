"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hourbook.llm import pigeonhole
from hourbook.llm.hamming import TileSize, find_spanning_edges
from hourbook.llm.pigeonhole import ProbePlan
from hourbook.llm.queries import simhash_groups
from hourbook.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    read_test_rows,
    plain_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import columns, data_dir, collect_sorted_tuples


def plain_simhash(text: str | None) -> int:
    words = plain_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits_by_position = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bits_by_position),
        2,
    )


def find_near_pairs(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    unsigned = values.view(np.uint64)
    left_indices, right_indices = np.nonzero(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    )
    return list(zip(left_indices.tolist(), right_indices.tolist()))


def find_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def generate_clustered_hashes(seed: int) -> np.ndarray:
    """Generate isolated hashes, a dense cluster, a long neighbor chain and a group sharing 44 bits."""
    rng = random.Random(seed)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(150)]
    values += [flip_bits(value, rng.randint(3, 6)) for value in values]
    values += [flip_bits(values[0], rng.randint(1, 4)) for _ in range(300)]
    values += [values[1] ^ rng.getrandbits(20) for _ in range(300)]
    for _ in range(60):
        values.append(flip_bits(values[-1], 4))
    return np.unique(np.array(values, np.uint64)).view(np.int64)


def make_probe_plan(
    values: np.ndarray, n_partitions: int, max_distance: int
) -> ProbePlan:
    partitions = pigeonhole.partition_bits(
        pigeonhole.bit_agreement(values), n_partitions
    )
    return ProbePlan(
        partitions, pigeonhole.histograms(values, partitions), max_distance
    )


def test_simhashes_match_reference_for_edge_cases_ties_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "five words make two shingles",
        "a b c d " * 9,
        generate_text(1, 20_000),
    ]
    actual = simhashes(pa.array([text or "" for text in texts]), 4).view(np.uint64)
    assert actual.tolist() == list(map(plain_simhash, texts))


def test_correlated_bits_share_a_partition():
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = [
        rng.getrandbits(64) & ~correlated_mask | correlated_mask * rng.getrandbits(1)
        for _ in range(2_000)
    ]
    agreement = pigeonhole.bit_agreement(np.array(values, np.uint64).view(np.int64))
    partitions = pigeonhole.partition_bits(agreement, 3)
    assert sorted(np.concatenate(partitions)) == list(range(64))
    assert set(range(0, 64, 4)) <= set(partitions[0])


def test_allocate_thresholds_minimizes_exact_search_cost():
    costs = np.random.default_rng(1).random((3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        alloc for alloc in product(range(-1, 5), repeat=3) if sum(alloc) == 4 - 3 + 1
    ]
    for index, actual in enumerate(pigeonhole.allocate_thresholds(costs).T):
        value_costs = costs[:, :, index]
        assert tuple(actual) == min(
            valid_allocations,
            key=lambda alloc: value_costs[range(3), np.add(alloc, 1)].sum(),
        )


def test_probe_plan_skips_skewed_bit_partition():
    values = np.random.default_rng(2).integers(0, 1 << 42, 50_000)
    thresholds = make_probe_plan(values, 3, 4).thresholds(values[:100])
    assert (thresholds[0] == -1).all()
    assert (thresholds.sum(axis=0) == 2).all()


def test_very_large_corpus_uses_fewer_bit_partitions():
    assert [
        pigeonhole.choose_partition_count(total, 4) for total in (0, 10**7, 10**10)
    ] == [3, 3, 2]


@pytest.mark.parametrize(("count", "distance"), [(3, 0), (3, 4), (3, 6), (2, 4)])
def test_probes_find_all_neighbors_within_hamming_distance(count, distance):
    values = generate_clustered_hashes(1)
    plan = make_probe_plan(values, count, distance)
    index_buckets, probe_buckets = (
        {value: set() for value in values.tolist()} for _ in range(2)
    )
    for buckets_by_value, batches in (
        (index_buckets, plan.entries(values)),
        (probe_buckets, plan.probes(values)),
    ):
        for buckets, batch_values in batches:
            for bucket, value in zip(buckets.tolist(), batch_values.tolist()):
                buckets_by_value[value].add(bucket)
    for left, right in find_near_pairs(values, distance):
        assert probe_buckets[values[left]] & index_buckets[values[right]]


@pytest.mark.parametrize("tile", [TileSize(), TileSize(entries=40, probes=400)])
def test_spanning_edges_yield_same_components_as_brute_force(spark, as_if_large, tile):
    values = generate_clustered_hashes(2)
    edges = collect_sorted_tuples(
        find_spanning_edges(columns(spark, value=np.tile(values, 2)), 4, tile)
    )
    nodes = values.tolist()
    pairs = [(nodes[left], nodes[right]) for left, right in find_near_pairs(values, 4)]
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, pairs
    )


def test_groups_and_deduplicates_edge_case_rows(spark, any_size):
    long_text = generate_text(1, 5_000)
    second_text = generate_text(2, 60)
    third_text = generate_text(3, 60)
    near_duplicate = (
        long_text.upper().replace("Ü", "ü").replace("É", "é") + " postscript"
    )
    rows = [
        (9, long_text),
        (4, near_duplicate),
        (None, long_text),
        (7, None),
        (8, " "),
        (None, third_text),
        (4, second_text),
    ]
    rows += [(20, "a third of all rows")] * 5
    docs = add_conflicting_columns(
        documents(spark, rows), "simhash", "identity", "leads", "component_id"
    )

    groups_df = near_duplicate_groups(docs).select("doc_id", "component_id")
    expected = [
        (None, None),
        (None, 4),
        (4, 4),
        (4, 4),
        (7, 7),
        (8, 7),
        (9, 4),
        *[(20, 20)] * 5,
    ]
    assert collect_sorted_tuples(groups_df) == expected

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_rows = {
        (None, third_text),
        (4, near_duplicate),
        (4, second_text),
        (7, None),
        (20, "a third of all rows"),
    }
    actual_rows = collect_sorted_tuples(deduped_df.select("doc_id", "text"))
    assert len(actual_rows) == len(expected_rows) and set(actual_rows) == expected_rows


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_matches_brute_force(spark):
    rows = read_test_rows("documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [plain_simhash(row["text"]) for row in rows]
    edges = [
        (ids[left], ids[right])
        for left, right in find_near_pairs(np.array(fingerprints, np.uint64), 4)
    ]
    component_ids = find_connected_components(ids, edges)
    assert len(set(component_ids.values())) < len(set(fingerprints))
    expected = sorted(
        (i, f"{value:016x}", component_ids[i]) for i, value in zip(ids, fingerprints)
    )
    assert collect_sorted_tuples(simhash_groups(spark, data_dir("sf0.01"))) == expected
