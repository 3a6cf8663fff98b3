"""Tests comparing the generic operators with plain joins, windows and brute-force results."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourbook.operators.chains import resolve_roots, sum_descendant_weights
from hourbook.operators.components import component_roots
from hourbook.operators.ordered import (
    along_groups,
    along_large_groups,
    group_sum,
    last_non_null,
    next_value,
    running_sum,
)
from hourbook.operators.quantiles import median, quantile, value_ranks
from hourbook.operators.skew import (
    SAMPLE_FRACTION,
    find_hot_keys,
    lookup_join,
    salted_join,
    skew_join,
)
from hourbook.session import overridden
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    columns,
    collect_sorted_tuples,
)

# Disable broadcast joins and AQE so results reflect the operator's own partitioning.
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_skewed_df(spark, num_rows=300_000):
    """Build a DataFrame in which a third of the rows are duplicates with key 0."""
    return spark.range(num_rows, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )


def get_max_partition_share(df):
    # Hash all columns so Spark cannot prune the computation under test.
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    counts = [count for _, count, _ in partition_sizes_df.collect()]
    return max(counts) / sum(counts)


def test_only_keys_that_would_overload_a_task_are_hot(spark):
    with overridden(spark, NO_BROADCAST_OR_AQE_CONF):
        assert [
            key
            for key, _ in collect_sorted_tuples(
                find_hot_keys(make_skewed_df(spark), ["key"])
            )
        ] == [{"key": 0}]
        assert find_hot_keys(spark.range(300_000), ["id"]) is None
        assert find_hot_keys(make_skewed_df(spark, 3_000), ["key"]) is None


def test_hot_key_detection_on_small_input_uses_explicit_task_count(spark):
    assert find_hot_keys(make_skewed_df(spark), ["key"]) is None
    assert find_hot_keys(make_skewed_df(spark), ["key"], tasks=1) is None
    assert [
        key
        for key, _ in collect_sorted_tuples(
            find_hot_keys(make_skewed_df(spark), ["key"], tasks=4)
        )
    ] == [{"key": 0}]


def test_hot_key_is_split_across_partitions(spark):
    lookup_df = spark.range(300_000).selectExpr("id AS key", "id AS value")
    indexed_df = make_skewed_df(spark).withColumn(
        "place", F.monotonically_increasing_id()
    )
    with overridden(spark, NO_BROADCAST_OR_AQE_CONF):
        assert (
            get_max_partition_share(
                make_skewed_df(spark).join(lookup_df, "key", "left")
            )
            > 0.4
        )
        for balanced_df in (
            lookup_join(make_skewed_df(spark), lookup_df, ["key"]),
            skew_join(
                lookup_df, make_skewed_df(spark).withColumn("found", F.lit(1)), ["key"]
            ),
            along_groups(indexed_df, ["key"], ["place"], rank=running_sum(F.lit(1))),
        ):
            assert get_max_partition_share(balanced_df) < 0.25


def test_salting_is_deterministic_across_task_retries(spark):
    """After executor loss, a retried task may receive its rows in a different order."""
    df = spark.range(60_000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    lookup_df = spark.range(2).selectExpr("id AS key", "id AS value")

    def get_partition_assignments(ascending):
        joined_df = lookup_join(
            df.sortWithinPartitions("id", ascending=ascending), lookup_df, ["key"]
        )
        return collect_sorted_tuples(
            joined_df.select("id", "value", F.spark_partition_id())
        )

    # A retry reuses the job's hot keys; sample all rows so both joins detect the same keys.
    with overridden(spark, NO_BROADCAST_OR_AQE_CONF | {SAMPLE_FRACTION[0]: "1"}):
        first_attempt = get_partition_assignments(True)
        assert len({partition_id for *_, partition_id in first_attempt}) == 8
        assert get_partition_assignments(False) == first_attempt


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, as_if_large, how):
    keys = ["hot"] * 50 + [None] * 30 + ["lone"] * 30 + list("abc")
    left = columns(
        spark, key=keys, part=[n % 2 for n in range(len(keys))], n=range(len(keys))
    )
    right = columns(
        spark, key=["hot", "hot", "a", None], part=[0, 1, 0, 0], value=[1, 2, 3, 4]
    )
    join_keys = ["key", "part"]
    assert_same_rows(
        lookup_join(left, right, join_keys, how), left.join(right, join_keys, how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_plain_join(spark, as_if_large, how):
    left_keys = (
        ["both"] * 20
        + ["left"] * 20
        + ["lone"] * 20
        + [None] * 20
        + ["right", "a", "b"]
    )
    right_keys = (
        ["both"] * 9 + ["right"] * 9 + ["unused"] * 9 + [None] * 9 + ["left", "a", "a"]
    )
    left = columns(spark, key=left_keys, n=[n % 7 for n in range(len(left_keys))])
    right = columns(
        spark, key=right_keys, value=[n % 2 or None for n in range(len(right_keys))]
    )
    assert_same_rows(skew_join(left, right, ["key"], how), left.join(right, "key", how))


def test_salted_join_splits_hot_key_when_right_side_is_small(spark):
    right = columns(spark, key=[0, 0, 1], value=[1, 2, 3]).hint("merge")
    with overridden(
        spark, NO_BROADCAST_OR_AQE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ):
        joined_df = salted_join(make_skewed_df(spark), right, ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_001 and max(partition_sizes) < 100_000


def test_split_groups_match_plain_window(spark):
    rng = random.Random(0)
    df = columns(
        spark,
        key=rng.choices(["hot", None, *"abcdefgh"], [20, 10, *[1] * 8], k=500),
        day=rng.choices([None, 1, 2], k=500),
        line=rng.sample(range(-(10**15), 10**15), 500),
        amount=rng.choices(range(-5, 9), k=500),
        note=rng.choices([None, "x", "y"], [40, 1, 1], k=500),
    )

    def compute_window_columns(window_operator=along_groups):
        return window_operator(
            df,
            ["key"],
            ["day", "line"],
            so_far=running_sum(F.col("amount")),
            in_all=group_sum(F.col("amount")),
            last_note=last_non_null(F.col("note")),
            next_line=next_value(F.col("line")),
        ).toArrow()

    expected = compute_window_columns()
    assert_same_rows(compute_window_columns(along_large_groups), expected)
    with overridden(spark, LARGE_DATA_CONF):
        assert find_hot_keys(df, ["key"]).count() == 2
        assert_same_rows(compute_window_columns(), expected)


def test_quantiles_are_exact(spark, any_size):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.choices(range(90), k=size))
        for size in (1, 2, 3, 4, 5, 200, 201)
    }
    keys, values = zip(
        *((size, value) for size, group in groups.items() for value in group)
    )
    ranks_df = value_ranks(columns(spark, key=keys, value=values), ["key"], "value")
    assert collect_sorted_tuples(
        ranks_df.groupBy("key").agg(median("value"), quantile("value", 0.75))
    ) == [
        (size, statistics.median(group), group[(3 * size + 3) // 4 - 1])
        for size, group in groups.items()
    ]


def make_test_hierarchies():
    """Build a long chain, cycles of length 1, 2 and 21 with tails, a wide tree and an isolated node."""
    parents = {f"chain{n}": f"chain{n + 1}" for n in range(37)}
    for length in (1, 2, 21):
        parents |= {
            f"loop{length}-{n}": f"loop{length}-{(n + 1) % length}"
            for n in range(length)
        }
        parents |= {f"tail{length}-{n}": f"tail{length}-{n + 1}" for n in range(3)}
        parents[f"tail{length}-3"] = f"loop{length}-0"
    return (
        parents
        | {f"team{n}": "lead" for n in range(40)}
        | {"lead": None, "alone": None}
    )


def get_ancestors(parents, node):
    path = [node]
    while (parent := parents.get(path[-1])) is not None and parent not in path:
        path.append(parent)
    return path


def test_resolve_roots_finds_root_or_detects_cycle(spark):
    parents = make_test_hierarchies()
    edges_df = columns(spark, node=list(parents), parent=list(parents.values()))
    expected = []
    for node in sorted(parents):
        path = get_ancestors(parents, node)
        has_root = parents.get(path[-1]) is None
        root, depth = (path[-1], len(path) - 1) if has_root else (None, None)
        expected.append((node, parents[node], root, depth))
    assert collect_sorted_tuples(resolve_roots(edges_df)) == expected


def test_sum_descendant_weights_counts_each_node_once(spark):
    parents = make_test_hierarchies()
    weights = {node: 3**i % 1009 for i, node in enumerate(parents)}
    expected = Counter()
    for node, weight in weights.items():
        expected.update(dict.fromkeys(get_ancestors(parents, node)[1:], weight))
    edges_df = columns(
        spark,
        node=list(parents),
        parent=list(parents.values()),
        weight=list(weights.values()),
    )
    assert collect_sorted_tuples(
        sum_descendant_weights(edges_df, ["weight"])
    ) == sorted(expected.items())


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [(n, n + 1) for n in range(60)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(299, n) for n in range(200, 300)] + [(500, 500)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    roots_df = component_roots(
        columns(spark, one=[a for a, _ in edges], other=[b for _, b in edges])
    )
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
