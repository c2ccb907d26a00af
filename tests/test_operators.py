"""Test the generic operators against brute-force results, using skewed data where one key has a third of the rows."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import graph, joins
from tallyhouse.operators.asof import AsOfTable
from tallyhouse.operators.dedupe import first_per_key, last_per_key
from tallyhouse.operators.frames import from_rows
from tallyhouse.operators.graph import connected_components, page_rank
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.ordered import with_row_number, build_ordered_groups
from tests.support import to_multiset, exact_page_rank, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_skewed_key(rng):
    return 0 if rng.random() < 1 / 3 else rng.choice([None, *range(1, 60)])


@pytest.fixture(scope="module")
def steps():
    """Return (key, position, value) rows with positions in widely separated clusters."""
    rng = random.Random(3)
    return [
        (
            generate_skewed_key(rng),
            rng.choice([-(10**18), 0, 10**18]) + n,
            rng.choice([None] * 20 + [-4, 1, 9]),
        )
        for n in range(3000)
    ]


@pytest.mark.parametrize("min_block_rows", [1, 40, 10_000])
def test_preceding_matches_reference_for_any_block_size(spark, steps, min_block_rows):
    expected, state = [], {}
    for key, position, value in sorted(steps, key=lambda row: row[1]):
        total, last, total_at_last = state.get(key, (0, None, None))
        expected.append((key, position, value, total, last, total_at_last))
        if value is not None:
            state[key] = (total + value, value, total)

    df = from_rows(spark, steps, "key int, position bigint, value int").repartition(5)
    result = (
        build_ordered_groups(df, ["key"], ["position"], min_block_rows)
        .preceding(sums={"total": F.col("value")}, lasts={"last": F.col("value")})
        .preceding(
            lasts={"total_at_last": F.when(F.isnotnull("value"), F.col("total"))}
        )
    )
    assert to_multiset(result.rows) == to_multiset(expected)


def test_largest_group_is_split_into_small_blocks(spark, steps):
    df = from_rows(spark, steps, "key int, position bigint, value int")
    block_sizes_df = (
        build_ordered_groups(df, ["key"], ["position"], min_block_rows=10)
        .blocked.groupBy("key", "_block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < len(steps) / 20


def test_with_row_number_follows_global_order(spark):
    df = with_row_number(
        spark.range(5000).withColumn("down", -F.col("id")), ["down"], "place"
    )
    assert to_multiset(df.select("id", "place")) == to_multiset(
        [(n, 5000 - n) for n in range(5000)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, session_with, steps, how):
    df = from_rows(spark, steps, "key int, position bigint, value int")
    lookup_df = from_rows(
        spark,
        [(key, f"n{key}") for key in [None, *range(0, 80, 2)]],
        "key int, name string",
    )
    with session_with(NO_BROADCAST_CONF):
        salted_df = joins.salted_join(df, lookup_df, ["key"], how, min_rows_per_salt=20)
        assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(spark, session_with):
    df = spark.range(60_000).withColumn(
        "key", F.greatest(F.col("id") - 20_000, F.lit(0))
    )
    lookup_df = spark.range(40_000).selectExpr("id AS key", "string(id) AS name")
    with session_with(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes_df = (
            joins.lookup_join(df, lookup_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 5


@pytest.mark.parametrize("threshold", ["-1", "1k", "10m"])
def test_detects_new_and_existing_keys_at_any_broadcast_threshold(
    spark, session_with, threshold
):
    with session_with({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        new_df = joins.anti_join_stored(
            spark.range(9_998, 10_002), spark.range(10_000), ["id"]
        )
        assert sorted(collect_tuples(new_df)) == [(10_000,), (10_001,)]
        marked_df = joins.mark_existing_keys(
            spark.range(9_999, 10_001), spark.range(10_000), ["id"], "known"
        )
        assert sorted(collect_tuples(marked_df)) == [(9_999, True), (10_000, False)]


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = from_rows(
        spark,
        [(1, 5, "b"), (1, 2, None), (1, 2, None), (2, 9, "c")],
        "key int, seq int, value string",
    )
    assert to_multiset(
        first_per_key(df, ["key"], "seq", n=F.count("*"))
    ) == to_multiset([(1, 2, None, 3), (2, 9, "c", 1)])
    assert to_multiset(last_per_key(df, ["key"], "seq")) == to_multiset(
        [(1, 5, "b"), (2, 9, "c")]
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 200, 1_000_000])
def test_all_as_of_join_strategies_match_linear_search(spark, max_broadcast_rows):
    rng = random.Random(4)

    def generate_date(max_offset_days):
        return date(1970, 1, 1) + timedelta(
            rng.randint(-max_offset_days, max_offset_days)
        )

    entries = {
        (generate_skewed_key(rng), generate_date(40)): rng.choice([None, 0, 1, 2])
        for _ in range(150)
    }
    rows = [
        (generate_skewed_key(rng), rng.choice([None] + [generate_date(60)] * 30))
        for _ in range(3000)
    ]

    def lookup_as_of(key, as_of_date):
        candidate_dates = [
            since
            for k, since in entries
            if key is not None and k == key and as_of_date and since <= as_of_date
        ]
        return (
            (max(candidate_dates), entries[key, max(candidate_dates)])
            if candidate_dates
            else (None, None)
        )

    entries_df = from_rows(
        spark,
        [(*key, value) for key, value in entries.items()],
        "key int, since date, value int",
    )
    history = AsOfTable(entries_df, "key", "since", max_broadcast_rows)
    result_df = history.attach(from_rows(spark, rows, "key int, day date"), "day")
    assert to_multiset(result_df) == to_multiset(
        [(*row, *lookup_as_of(*row)) for row in rows]
    )


def test_duplicate_as_of_entry_does_not_duplicate_rows_or_match_earlier_dates(spark):
    days = [date(2024, 1, n) for n in (1, 2, 3)]
    entries_df = from_rows(
        spark, [(1, days[1], 7)] * 2, "key int, since date, value int"
    )
    result_df = AsOfTable(entries_df, "key", "since").attach(
        from_rows(spark, zip([1] * 3, days), "key int, day date"), "day"
    )
    assert to_multiset(result_df.select("day", "value")) == to_multiset(
        list(zip(days, [None, 7, 7]))
    )


@pytest.mark.parametrize("edges_per_task", [0, 100, 10_000])
def test_connected_components_of_long_chain_star_and_self_loop(spark, edges_per_task):
    chain = random.Random(6).sample(range(1000), 600)
    edges = [
        *itertools.pairwise(chain),
        *[(5000, leaf) for leaf in range(2000, 2300)],
        (-7, -7),
    ]
    expected = [(node, min(chain)) for node in chain] + [
        (node, 2000) for node in (5000, *range(2000, 2300))
    ]
    components_df = connected_components(
        from_rows(spark, edges, "src bigint, dst bigint"), edges_per_task=edges_per_task
    )
    assert to_multiset(components_df) == to_multiset([*expected, (-7, -7)])


def test_small_graph_is_not_processed_in_single_task(spark, monkeypatch):
    max_partition_sizes = []
    original_map_batches = graph.map_batches

    def map_batches_spy(df, *args):
        max_partition_sizes.append(
            max(Counter(collect_tuples(df.select(F.spark_partition_id()))).values())
        )
        return original_map_batches(df, *args)

    monkeypatch.setattr(graph, "map_batches", map_batches_spy)
    components_df = connected_components(
        spark.range(0, 900, 1, 3).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert to_multiset(components_df) == to_multiset([(node, 0) for node in range(901)])
    assert max(max_partition_sizes) == 300


@pytest.mark.parametrize(
    "node_count, edges",
    [
        pytest.param(
            6,
            [(0, 1, 3), (1, 0, 1), (2, 0, 1), (2, 3, 5), (4, 2, 2)],
            id="cycle, dead end and lone node",
        ),
        pytest.param(500, [(0, 1, 1)], id="nearly all dead ends"),
        pytest.param(1, [], id="no edges"),
    ],
)
def test_page_rank_matches_exact_solution(spark, node_count, edges):
    nodes_df = spark.range(node_count).toDF("node")
    result_df = page_rank(
        nodes_df, from_rows(spark, edges, "src bigint, dst bigint, weight bigint")
    )
    scores = [score for _, score in sorted(collect_tuples(result_df))]
    np.testing.assert_allclose(
        scores, exact_page_rank(range(node_count), edges), rtol=1e-8
    )


def test_frequent_itemsets_match_brute_force_with_partitioned_counting(spark):
    rng = random.Random(7)
    baskets = [
        sorted(rng.sample([-(2**63), *range(7)], rng.randint(1, 6))) for _ in range(200)
    ]
    counts = Counter(
        subset
        for items in baskets
        for n in range(2, 7)
        for subset in itertools.combinations(items, n)
    )
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    itemsets_df = frequent_itemsets(
        from_rows(spark, basket_items, "basket int, item bigint"),
        min_count=12,
        counters_per_part=60,
    )
    assert sorted(collect_tuples(itemsets_df)) == sorted(
        (list(items), count) for items, count in counts.items() if count >= 12
    )


def test_frequent_itemsets_handles_more_frequent_items_than_counters(spark):
    basket_items_df = from_rows(
        spark, [(item // 2, item) for item in range(5)], "basket int, item bigint"
    )
    assert sorted(
        collect_tuples(
            frequent_itemsets(basket_items_df, min_count=1, counters_per_part=4)
        )
    ) == [([0, 1], 1), ([2, 3], 1)]


@pytest.mark.parametrize("slots", [2, joins.FILTER_SLOTS])
@pytest.mark.parametrize("key", [["id", "kind"], ["kind", "id"]])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, session_with, monkeypatch, slots, key
):
    monkeypatch.setattr(joins, "FILTER_SLOTS", slots)
    rows = [
        (row_id, kind)
        for row_id in (None, 2**63 - 1, -(2**63), 0, *range(-300, 300))
        for kind in ("a", "b", None)
    ]
    batch_keys = [(row_id, "a") for row_id in range(-400, 400, 5)]
    stored_df = from_rows(spark, rows, "id bigint, kind string")
    batch_df = from_rows(
        spark, [*batch_keys, *batch_keys, (None, "a"), (1, None)], "id int, kind string"
    )
    with session_with(NO_BROADCAST_CONF):
        assert (
            to_multiset([row for row in rows if row in batch_keys])
            <= to_multiset(joins.prefilter_by_batch_keys(stored_df, batch_df, key))
            <= to_multiset(rows)
        )
        unmatched_df = joins.exclude_batch_keys(stored_df, batch_df, key).select(
            "id", "kind"
        )
        assert to_multiset(unmatched_df) == to_multiset(
            [row for row in rows if row not in batch_keys]
        )


def test_duplicate_prefilter_keeps_all_rows_of_duplicate_keys(spark):
    key_counts = {
        -(2**63): 2,
        -33: 3,
        -1: 2,
        0: 2,
        31: 2,
        64: 3,
        65: 2,
        127: 1_025,
        2**63 - 1: 2,
    }
    duplicate_rows = [
        (key, "bet") for key, count in key_counts.items() for _ in range(count)
    ]
    unique_rows = [(key, "deposit") for key in key_counts] + [
        (key, "bet") for key in range(1, 31)
    ]
    df = from_rows(
        spark, duplicate_rows + unique_rows, "id bigint, kind string"
    ).repartition(3)
    assert to_multiset(
        joins.prefilter_duplicate_keys(df, ["id", "kind"])
    ) == to_multiset(duplicate_rows)
    assert (
        to_multiset(duplicate_rows)
        <= to_multiset(joins.prefilter_duplicate_keys(df, ["id", "kind"], max_words=2))
        <= to_multiset(df)
    )
