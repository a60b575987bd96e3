import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tastemesh.operators.groups import (
    find_hot_keys,
    with_window_columns,
    top_n_per_group,
)
from tastemesh.operators.joins import lookup_join
from tastemesh.operators.products import (
    expanding_join,
    sum_co_occurrences,
    join_and_aggregate,
)
from tests.helpers import assert_rows_equal, rows, table, session_with_limits

SCHEMA = "key bigint, serial bigint, value bigint"


def make_skewed_rows(seed, count=90):
    """Generate skewed data in which keys 0 and 1 each account for about a third of the rows."""
    rng = random.Random(seed)
    return [
        (rng.choice([0, 1, rng.randint(2, 20)]), n, rng.randint(0, 4))
        for n in range(count)
    ]


def groups_in_order(input_rows):
    groups = defaultdict(list)
    for row in sorted(input_rows, key=lambda row: (-row[2], row[1])):
        groups[row[0]].append(row)
    return groups.values()


def test_hot_keys_are_detected_only_above_threshold(spark, tight):
    assert find_hot_keys(table(spark, SCHEMA, make_skewed_rows(1)), ["key"]) is None
    hot_keys = find_hot_keys(table(tight, SCHEMA, make_skewed_rows(1)), ["key"])
    assert sorted(rows(hot_keys.table, "key")) == [(0,), (1,)]


def test_window_columns_match_sequential_reference(either):
    input_rows = make_skewed_rows(2)
    result_df = with_window_columns(
        table(either, SCHEMA, input_rows),
        ["key"],
        {"size": F.count("*")},
        [desc("value"), "serial"],
        running_sum="value",
        running_max="serial",
    )
    expected = [
        (
            row[1],
            len(group),
            n + 1,
            sum(r[2] for r in group[:n]),
            max(preceding_serials, default=None),
        )
        for group in groups_in_order(input_rows)
        for n, row in enumerate(group)
        for preceding_serials in [[r[1] for r in group[:n]]]
    ]
    assert_rows_equal(
        rows(result_df, "serial", "size", "position", "sum_before", "max_before"),
        expected,
    )


def test_assigns_global_row_numbers_without_partition_keys(either):
    result_df = with_window_columns(
        table(either, SCHEMA, make_skewed_rows(3)), [], order=["serial"]
    )
    assert_rows_equal(
        rows(result_df, "serial", "position"), [(n, n + 1) for n in range(90)]
    )


@pytest.mark.parametrize("count", [3, 5000])
def test_top_n_per_group(tight, count):
    input_rows = make_skewed_rows(4)
    result_df = top_n_per_group(
        table(tight, SCHEMA, input_rows), ["key"], [desc("value"), "serial"], count
    )
    expected = [
        (*r, n)
        for group in groups_in_order(input_rows)
        for n, r in enumerate(group[:count], 1)
    ]
    assert_rows_equal(rows(result_df, "key", "serial", "value", "rank"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(either, how):
    facts_df = table(either, SCHEMA, [*make_skewed_rows(5), (None, 99, 0)])
    lookup_df = table(
        either, "key bigint, label string", [(k, f"k{k}") for k in range(0, 30, 2)]
    )
    result_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert_rows_equal(rows(result_df), rows(facts_df.join(lookup_df, "key", how)))


def test_expanding_join_matches_native_join(either):
    left_df = table(
        either,
        SCHEMA,
        [*make_skewed_rows(6, 40), (0, 1, 1), (0, 1, 1), *[(50, 0, 0)] * 5],
    )
    right_df = table(
        either, "key bigint, other bigint, more bigint", make_skewed_rows(7, 30)
    )
    right_df = right_df.union(table(either, SCHEMA, [(60, n, 0) for n in range(5)]))
    result_df = expanding_join(left_df, right_df, ["key"], ["serial"])
    assert_rows_equal(rows(result_df), rows(left_df.join(right_df, "key")))


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"broadcast_bytes": 0},
        {"broadcast_bytes": 0, "tile_rows": 3, "task_rows": 150},
    ],
    ids=["broadcast", "packed", "packed_and_tiled"],
)
def test_join_and_aggregate_matches_native_join_and_group_by(spark, limits):
    session = session_with_limits(spark, **limits)
    input_rows = [
        (key, max(serial, 30), value) for key, serial, value in make_skewed_rows(8, 60)
    ]
    left_df = table(session, SCHEMA, input_rows)
    right_df = table(
        session, "key bigint, amount bigint, kind bigint", make_skewed_rows(9, 60)
    )
    agg_exprs = ["count(*) AS n", "sum(value * amount) AS total"]
    result_df = join_and_aggregate(
        left_df, right_df, ["key"], ["serial"], ["kind"], agg_exprs, "value != kind"
    )
    grouped = (
        left_df.join(right_df, "key").filter("value != kind").groupBy("serial", "kind")
    )
    assert_rows_equal(rows(result_df), rows(grouped.agg(*map(expr, agg_exprs))))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_hot_key_pairs_are_distributed_across_partitions(spark, broadcast_bytes):
    session = session_with_limits(
        spark, broadcast_bytes=broadcast_bytes, tile_rows=20, task_rows=10_000
    )
    members_df = table(
        session, "key bigint, member bigint", [(7, n) for n in range(400)]
    )
    pairs_df = sum_co_occurrences(members_df, "key", "member", ["count(*) AS n"])
    partition_sizes = [
        n for _, n in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400 * 399 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 6
