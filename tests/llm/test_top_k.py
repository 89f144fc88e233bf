"""Test tiled top-k search against brute-force pairwise scoring in plain Python."""

import math
import random
from operator import mul

import pytest
from pyspark.sql import functions as F

from breachbook.llm.top_k import quantize, top_k_search
from tests.comparison import physical_plan
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df


def make_quantized_vectors(spark, rows):
    embeddings_df = make_df(spark, rows, "vec_id long, embedding array<double>")
    return quantize(with_conflicting_columns(embeddings_df))


def brute_force_top_k(rows, k):
    valid_vectors = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in {
        vec_id: vector for vec_id, vector in valid_vectors if vec_id % 5 == 0
    }.items():
        scored = {
            (-sum(map(mul, query, candidate)), candidate_id)
            for candidate_id, candidate in valid_vectors
            if candidate_id != query_id
        }
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def run_top_k_search(spark, rows, k, **options):
    candidates_df = make_quantized_vectors(spark, rows)
    return top_k_search(
        candidates_df.filter(F.col("vec_id") % 5 == 0), candidates_df, k, **options
    )


@pytest.mark.parametrize(
    "options", [{}, {"block_values": 100, "fan_in": 2}], ids=["flat", "deep"]
)
def test_handles_ties_duplicates_and_edge_case_vectors(spark, options):
    rng = random.Random(4)
    rows = [
        (n, [0.02] * 4 if n % 3 == 0 else [rng.uniform(-0.04, 0.04) for _ in range(4)])
        for n in range(-20, 280)
    ]
    beyond_double_precision = [[3e7 + 0.1, 2.0], [3e7 + 0.2, 1.0]]
    edge_cases = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan],
        [-math.inf],
        *beyond_double_precision,
    ]
    rows += [
        *((300 + 5 * n, vector) for n, vector in enumerate(edge_cases)),
        (None, [9.0]),
        *rows[:9],
    ]
    result_df = run_top_k_search(spark, rows, 7, **options)
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(rows, 7))
    assert result_df.dtypes[1] == ("rank", "int")
    assert not any(
        plan_node in physical_plan(result_df)
        for plan_node in ("Broadcast", "Cartesian")
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_candidates_than_k(spark, count):
    rows = [(n, [-0.5 * n, 0.3]) for n in range(count)]
    assert sorted(run_top_k_search(spark, rows, 20).collect()) == sorted(
        brute_force_top_k(rows, 20)
    )


def test_scores_saturate_on_int64_overflow(spark):
    scores = run_top_k_search(
        spark, [(0, [1e30]), (1, [1e30]), (2, [-1e30])], 2
    ).collect()
    assert sorted(scores) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 1 - 2**63)]
