"""Test operators against brute-force results, including skewed keys and groups that span many partitions."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, lit, row_number, spark_partition_id

from tests.helpers import multiset, frame, rows, shuffled_bytes
from tracklake.operators import cleaning, communities, graphs, joins, picking
from tracklake.operators.neighbours import get_curve_count, nearest_neighbours
from tracklake.operators.ordering import RangePartitions, id_batches


def test_first_and_last_per_key_sort_nulls_first_and_keep_null_values(spark):
    df = frame(
        spark,
        "key string, rank int, value string",
        [("a", None, "x"), ("a", 2, None), (None, 1, "y")],
    )
    assert rows(picking.first_per_key(df, ["key"], ["rank"])) == multiset(
        ("a", None, "x"), (None, 1, "y")
    )
    assert rows(picking.last_per_key(df, ["key"], ["rank"], ["value"])) == multiset(
        ("a", None), (None, "y")
    )


def test_lookup_join_matches_mixed_integer_types_but_not_null_keys(spark):
    facts_df = frame(spark, "key int", [(1,), (None,)])
    lookup_df = frame(spark, "key bigint, value string", [(1, "x"), (None, "y")])
    assert rows(joins.lookup_join(facts_df, lookup_df, "key", "left")) == multiset(
        (1, "x"), (None, None)
    )


def test_lookup_join_uses_skew_join_between_aggregations(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = joins.lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
    totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
    assert len(totals_df.collect()) == 10_000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    left_df = spark.range(300).selectExpr(
        "IF(id < 200, 0, nullif(id % 20, 3)) AS key", "id DIV 2 AS one"
    )
    right_df = spark.range(150).selectExpr(
        "IF(id < 90, 0, id % 30) AS key", "id AS other"
    )
    joined_df = joins.tiled_join(left_df, right_df, "key", tile_rows=20)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_as_of_join_uses_latest_row_even_if_value_is_null(spark):
    days = [date(2025, 6, day) for day in range(1, 6)]
    facts_df = frame(
        spark,
        "key string, day date",
        [("a", d) for d in days] + [("a", days[2]), ("b", days[4])],
    )
    daily_df = frame(
        spark,
        "key string, day date, value int",
        [("a", days[1], 5), ("a", days[3], None)],
    )
    expected = [
        ("a", d, value) for d, value in zip(days, [None, 5, 5, None, None], strict=True)
    ]
    assert rows(joins.as_of_join(facts_df, daily_df, "key", "day")) == multiset(
        *expected, ("a", days[2], 5), ("b", days[4], None)
    )


@pytest.mark.parametrize("groups", [["key"], []], ids=["grouped", "global"])
def test_range_partitions_match_window_functions(spark, as_if_large, groups):
    df = spark.range(2000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id % 50 END AS key",
        "xxhash64(id) AS place",
        "nullif(id % 4, 0) AS value",
    )
    # The filter empties entire range partitions in the middle of the skewed group.
    predicate = "abs(place) > 4e18"
    partitions = (
        RangePartitions.of(df, groups, [desc("place")])
        .where(predicate)
        .with_row_number("number")
    )
    partitions = partitions.with_previous("before", "value").with_next("after", "value")
    window = Window.partitionBy(*groups).orderBy(desc("place"))
    window_columns = [
        row_number().over(window),
        lag("value").over(window),
        lead("value").over(window),
    ]
    assert rows(partitions.frame) == rows(
        df.where(predicate).select("*", *window_columns)
    )


@pytest.mark.parametrize(
    ("ids", "sizes"), [(0, []), (100, [100]), (101, [100, 1]), (450, [100] * 4 + [50])]
)
def test_id_batches(spark, as_if_large, ids, sizes):
    batches = sorted(
        rows(id_batches(spark.range(ids).selectExpr("string(id) AS id"), "id", 100))
    )
    assert [batch[:2] for batch in batches] == list(enumerate(sizes))
    assert [i for batch in batches for i in batch[2].split(",")] == sorted(
        map(str, range(ids))
    )


def test_conform_types_reports_failed_casts_and_keeps_original_values(spark):
    df = frame(spark, "a string, b string", [("1", "2.5"), ("x", ""), ("-", None)])
    result_df = cleaning.conform_types(df, {"a": "int", "b": "double"}, missing="-")
    assert rows(result_df, "a", "b", "bad_columns") == multiset(
        (1, 2.5, ""), (None, None, "a,b"), (None, None, "")
    )
    assert rows(result_df, "original.*") == rows(df)


@pytest.fixture(scope="module")
def family():
    """Return sets with exact and near duplicates, a universal set, an element in every set, and co-occurring elements."""
    rng = random.Random(3)
    sets_by_name = {"all": set(range(60))}
    for i in range(120):
        if i > 10 and rng.random() < 0.5:
            original = sets_by_name[f"s{rng.randrange(i)}"]
            sets_by_name[f"s{i}"] = original ^ set(
                rng.sample(range(1, 60), rng.randrange(5))
            )
        else:
            sets_by_name[f"s{i}"] = {0, *rng.sample(range(60), rng.randint(1, 30))}
    return {
        name: {
            element + 100 * replica
            for element in elements
            for replica in range(4 if element % 7 == 3 else 1)
        }
        for name, elements in sets_by_name.items()
    }


def make_memberships(spark, sets_by_name):
    return frame(
        spark,
        "name string, element int",
        [(name, e) for name, elements in sets_by_name.items() for e in elements],
    )


def test_connected_components_handle_long_chain_and_star(spark):
    chain = [(n, n + 1) for n in range(1000)]
    star = [(n, 3000) for n in range(2000, 2500)]
    edges_df = frame(
        spark, "a int, b int", [*chain, *star, (5001, 5000), (5000, 5001), (6000, 6000)]
    )
    components_df = graphs.assign_group_ids(graphs.connected_components(edges_df))
    assert rows(components_df, "group_id", "group_size") == {
        (0, 1001): 1001,
        (2000, 501): 501,
        (5000, 2): 2,
    }


def test_community_detection_finds_cliques_in_ring(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    bridges = [(clique[0], (clique[0] + 9) % 48) for clique in cliques]
    edges = [pair for group in (*cliques, *bridges) for pair in permutations(group, 2)]
    edges_df = frame(spark, "source int, target int", edges).withColumn(
        "weight", lit(1.0)
    )
    nodes_by_label = defaultdict(set)
    for node, label in rows(communities.modularity_communities(edges_df)):
        nodes_by_label[label].add(node)
    assert sorted(map(sorted, nodes_by_label.values())) == [
        list(clique) for clique in cliques
    ]


def test_community_detection_iterations_do_not_broadcast(spark, stored_frames):
    ring = [(node, (node + step) % 12) for node in range(12) for step in (1, -1)]
    edges_df = frame(spark, "source int, target int", ring).withColumn(
        "weight", lit(1.0)
    )
    assert communities.modularity_communities(edges_df).count() == 12
    assert stored_frames
    assert not any("Broadcast" in plan for _, plan in stored_frames)


def collect_neighbours(spark, vectors, **options):
    points_df = frame(
        spark,
        "id string, vector array<double>",
        [(str(i), list(v)) for i, v in enumerate(vectors)],
    )
    neighbours = defaultdict(list)
    for point_id, _, neighbour_id, distance in sorted(
        rows(nearest_neighbours(points_df, len(vectors), 5, **options))
    ):
        neighbours[int(point_id)].append((int(neighbour_id), distance))
    return neighbours


def test_ids_and_exact_vectors_are_not_shuffled_per_curve(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 128))
    points_df = frame(
        spark,
        "id string, vector array<double>",
        [(f"{i:0256d}", list(v)) for i, v in enumerate(vectors)],
    )
    assert shuffled_bytes(
        nearest_neighbours(points_df, 200, 5, curves=48)
    ) < 200 * 48 * (256 + 128 * 8)


def test_nearest_neighbours_meet_recall_threshold(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 9))
    vectors[:1300] = vectors[0]
    neighbours = collect_neighbours(spark, vectors, stretch=256)
    hits = 0
    for point_id, vector in enumerate(vectors):
        exact_distances = np.linalg.norm(vectors - vector, axis=1)
        neighbour_ids, distances = zip(*neighbours[point_id], strict=True)
        assert len({point_id, *neighbour_ids}) == 6
        assert (
            list(distances)
            == sorted(distances)
            == pytest.approx(exact_distances[list(neighbour_ids)])
        )
        hits += sum(np.array(distances) <= np.sort(exact_distances)[5] + 1e-12)
    assert hits >= 0.9 * 5 * len(vectors)


def test_curve_count_maintains_recall_in_high_dimensions(spark):
    rng = np.random.default_rng(3)
    vectors = (
        np.repeat(rng.normal(size=(500, 32)), 6, axis=0)
        + rng.normal(size=(3000, 32)) / 2
    )
    neighbours = collect_neighbours(
        spark, vectors, stretch=128, curves=get_curve_count(32)
    )
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors
    ]
    hits = sum(
        distance <= kth_distances[point_id] + 1e-12
        for point_id in neighbours
        for _, distance in neighbours[point_id]
    )
    assert hits >= 0.97 * 5 * len(vectors)


@pytest.mark.parametrize("points", [0, 1, 3, 6])
def test_nearest_neighbours_return_all_pairs_for_small_inputs(spark, points):
    neighbours = collect_neighbours(
        spark, np.random.default_rng(2).normal(size=(points, 2))
    )
    assert sum(map(len, neighbours.values())) == points * (points - 1)
