"""Tests for generic operators against brute-force results, including large-input code paths."""

from collections import Counter
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from breachbook.functions.parsing import parse_integer
from breachbook.operators import aggregates, filters, joins, ordering, ranking
from breachbook.operators.batches import split_by_time
from breachbook.operators.components import connected_components
from breachbook.operators.frequent import find_frequent_keys
from breachbook.sources.tables import read_table
from tests.comparison import assert_same_rows, physical_plan
from tests.samples import make_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 11 != 0, row_id % 301)
    return spark.range(0, 6000, 1, 4).select(
        row_id, key.alias("key"), (row_id * 37 % 50).alias("score")
    )


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_ranking_breaks_ties_by_smallest_label_with_nulls_last(spark):
    rows = [
        ("g", None, 5),
        ("g", "b", 5),
        ("g", "B", 5),
        ("g", "z", 1),
        ("g", "y", 1),
        ("g", "n", None),
    ]
    df = make_df(spark, rows, "key string, label string, score int")
    assert ranking.argmax_per_group(df, ["key"], "score", "label").collect() == [
        ("g", "B", 5)
    ]
    assert ranking.argmin_per_group(df, ["key"], "score", "label").collect() == [
        ("g", "y", 1)
    ]
    top_df = ranking.top_k_per_group(df, ["key"], "score", ["label"], 4)
    assert {row.rank: row.label for row in top_df.collect()} == {
        1: "B",
        2: "b",
        3: None,
        4: "y",
    }
    top_distinct_df = ranking.top_k_distinct_scores(df, ["key"], "score", ["label"], 2)
    assert {row.rank: row.label for row in top_distinct_df.collect()} == {
        1: "B",
        2: "y",
    }


def test_top_k_uses_two_window_passes_for_large_k(skewed):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
    top_df = ranking.top_k_per_group(skewed, ["key"], "score", ["id"], 1200)
    assert physical_plan(top_df).count("Window ") == 2
    assert_same_rows(top_df, skewed.withColumn("rank", rank).filter("rank <= 1200"))


def test_merged_partial_summaries_match_full_summary(skewed):
    def summarize(df):
        return aggregates.group_summary(
            df, ["key"], {"n": F.count("*"), "total": F.sum("score")}
        )

    partials = [
        summarize(skewed.filter(F.col("score").between(*bounds)))
        for bounds in [(0, 3), (4, 49)]
    ]
    assert_same_rows(aggregates.merge_summaries(partials, ["key"]), summarize(skewed))


def test_group_max_applies_optional_floor(spark):
    df = make_df(spark, [("a", -3), ("a", -2)], "key string, value int")
    assert aggregates.group_max(df, ["key"], "value").collect() == [("a", 0)]
    assert aggregates.group_max(df, ["key"], "value", floor=None).collect() == [
        ("a", -2)
    ]


def test_match_any_column_returns_one_row_per_match(spark):
    df = make_df(
        spark,
        [(1, "7", "7", 7), (2, " 7", None, 77)],
        "id int, a string, b string, c int",
    )
    matches_df = filters.match_any_column(df, "7", ["a", "b", "c"], keep=["id"])
    assert sorted(matches_df.collect()) == [(1, "a", "7"), (1, "b", "7"), (1, "c", "7")]


@pytest.mark.parametrize(
    ("bad", "message"), [("many", "invalid n: 'many'"), (None, "n: missing")]
)
def test_validation_applies_even_if_column_is_not_selected(spark, bad, message):
    df = make_df(spark, [("a", "1"), ("b", bad)], "key string, n string")
    parsers = {"n": parse_integer}
    assert filters.drop_unparsable_rows(df, parsers).select("key").collect() == [("a",)]
    with pytest.raises(PySparkException, match=message):
        filters.require_valid_rows(df, parsers).select("key").count()


def test_keys_sort_as_text_or_field_by_field(spark):
    years_df = make_df(spark, [(2025,), (None,), (21,), (1970,)], "year int")
    assert ordering.sort_by_key(years_df, "year").collect() == [
        (1970,),
        (2025,),
        (21,),
        (None,),
    ]
    pairs = [
        ("", "z"),
        ("a", "z"),
        ("a b", "a"),
        ("\N{FULLWIDTH TILDE}", ""),
        ("\N{FIRE}", None),
    ]
    pairs_df = make_df(spark, pairs[::-1], "a string, b string")
    assert ordering.sort_by_composite_key(pairs_df, ["a", "b"]).collect() == pairs


@pytest.mark.usefixtures("like_a_cluster")
def test_row_numbering_is_distributed_across_partitions(skewed):
    numbered_df = ordering.number_rows(skewed, ["key", "id"])
    expected = sorted(
        skewed.collect(), key=lambda row: (row.key is None, row.key, row.id)
    )
    assert numbered_df.collect() == [
        (*row, row_num) for row_num, row in enumerate(expected, 1)
    ]
    assert largest_task_share(numbered_df) < 0.4


@pytest.mark.usefixtures("like_a_cluster")
def test_chunked_scan_matches_single_window(skewed):
    value = F.when(F.col("score") > 20, F.col("score"))
    actual_df = ordering.scan_in_order(
        skewed,
        ["key"],
        ["id"],
        F.floor(F.col("id") / 700),
        {"sum": F.col("score")},
        {"next": value},
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("score").over(window),
            "sum_total": F.sum("score").over(Window.partitionBy("key")),
            "next": F.lead(value).over(window),
        }
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(400).select(
        (F.col("id") % 200).alias("key"), F.col("id").alias("extra")
    )
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], "id", how)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("like_a_cluster")
def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(301).toDF("key")
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.5
    assert largest_task_share(joins.lookup_join(skewed, lookup_df, ["key"], "id")) < 0.4


def test_fits_broadcast_accepts_only_small_tables(spark):
    def make_payload_df(num_rows):
        return spark.range(num_rows).select(
            F.struct(F.repeat(F.lit("x"), 2**20).alias("text")).alias("s")
        )

    assert joins.fits_broadcast(make_payload_df(3))
    assert not joins.fits_broadcast(make_payload_df(100))


@pytest.mark.parametrize("one_in", [1, 2, 25, 600])
def test_frequent_keys_are_exact(skewed, one_in):
    counts = Counter(row.key for row in skewed.collect())
    expected = {
        key: count for key, count in counts.items() if count * one_in >= counts.total()
    }
    assert dict(find_frequent_keys(skewed, ["key"], one_in).collect()) == expected


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(1).sample(range(150), 150)
    star = [(2000, node) for node in range(1000, 1100)]
    cycle = [(301, 300), (300, 302), (302, 301), (302, 301), (400, 400)]
    edges_df = make_df(
        spark, [*zip(chain, chain[1:]), *star, *cycle], "a bigint, b bigint"
    )
    expected = dict.fromkeys(range(1, 150), 0) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(
        (expected | {301: 300, 302: 300}).items()
    )


def test_split_by_time_covers_every_row_once_in_order(spark, odd_dir):
    updates_df = read_table(spark, odd_dir, "incident_updates")
    batches = split_by_time(updates_df, "received_at", 3)
    batch_timestamps = [
        sorted(row.received_at for row in batch.collect()) for batch in batches
    ]
    assert len(batch_timestamps) == 3 and all(batch_timestamps)
    assert sum(batch_timestamps, []) == sorted(
        row.received_at for row in updates_df.collect()
    )
