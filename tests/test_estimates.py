"""Compare the estimates with exact or brute-force reference implementations in plain Python."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from math import sqrt
from statistics import fmean, mean, variance

import numpy as np
import pytest
from pyspark.sql import functions as F

from breachbook.estimates import (
    adjustment,
    clipping,
    queries,
    resampling,
    sampling,
    sketches,
)
from breachbook.schema import PATTERN_FIELDS
from breachbook.sources.tables import read_incidents
from tests.comparison import physical_plan
from tests.samples import make_df, read_table_rows


def group_rows(
    rows: list[dict], keys: list[str], required_cols: list[str]
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        if all(row[name] is not None for name in required_cols):
            groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_quantiles_within_bounds(estimates: list, incidents: list[dict]) -> None:
    groups = group_rows(incidents, ["country", "year"], ["year", "financial_loss"])
    assert len(estimates) == len(groups)
    for country, year, count, *quantiles in estimates:
        losses = sorted(row["financial_loss"] for row in groups[country, year])
        assert count == len(losses) and quantiles == sorted(quantiles)
        for probability, loss in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(losses, loss) + 1
            max_rank = bisect_right(losses, loss)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_loss_quantiles(spark, any_dir):
    estimates = queries.approx_loss_quantiles(spark, any_dir).collect()
    assert_quantiles_within_bounds(estimates, read_table_rows(any_dir, "incidents"))


def test_quantiles_for_large_group_with_losses_beyond_double_precision(spark):
    loss = F.expr(
        "CAST(9999999999999999.99BD - (id * 7919 % 200003) * 0.01BD AS DECIMAL(18,2))"
    )
    incidents = spark.range(0, 200_000, 1, 8).select(
        F.lit("Orn").alias("country"),
        F.lit(2020).alias("year"),
        loss.alias("financial_loss"),
    )
    estimates = sketches.loss_quantiles(incidents).collect()
    assert_quantiles_within_bounds(estimates, incidents.toArrow().to_pylist())


def test_distinct_patterns(spark, any_dir):
    groups = group_rows(
        read_table_rows(any_dir, "incidents"), ["country"], list(PATTERN_FIELDS)
    )
    estimates = queries.approx_distinct_patterns(spark, any_dir).collect()
    assert len(estimates) == len(groups)
    for country, count, estimate in estimates:
        exact = len(group_rows(groups[(country,)], list(PATTERN_FIELDS), []))
        assert count == len(groups[(country,)])
        assert estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_pattern_sketches_have_bounded_size_and_ignore_duplicates(spark):
    incidents = spark.range(300_000).select(
        F.lit("Orn").alias("country"),
        (F.col("id") % 3).alias("year"),
        (F.col("id") % 100).cast("string").alias("attack_type"),
        (F.col("id") % 100_000 / 100)
        .cast("int")
        .cast("string")
        .alias("vulnerability_type"),
    )
    yearly_sketches = sketches.sketch_patterns(incidents)
    assert max(len(row.patterns) for row in yearly_sketches.collect()) < 17_000
    assert sketches.distinct_patterns(yearly_sketches).first()[2] == pytest.approx(
        100_000, rel=0.03
    )


def test_sample_is_stratified_weighted_and_uniform(spark, any_dir):
    strata = group_rows(read_table_rows(any_dir, "incidents"), ["country"], [])
    ids = {
        country: sorted(row["incident_id"] for row in rows)
        for (country,), rows in strata.items()
    }
    sample = queries.stratified_incident_sample(spark, any_dir).collect()

    assert Counter(row.country for row in set(sample)) == {
        c: min(len(v), 50) for c, v in ids.items()
    }
    assert all(row.stratum_size == len(ids[row.country]) for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(map(len, ids.values()))
    )
    relative_ranks = [
        (ids[row.country].index(row.incident_id) + 0.5) / row.stratum_size
        for row in sample
    ]
    assert abs(fmean(relative_ranks) - 0.5) <= 1.5 / sqrt(len(sample))


def test_sample_depends_on_seed_not_row_order(spark, odd_dir):
    def sample_ids(incidents, seed):
        sample = sampling.stratified_sample(
            incidents, ["country"], "incident_id", 5, seed
        )
        return {row.incident_id for row in sample.collect()}

    incidents = read_incidents(spark, odd_dir)
    assert (
        sample_ids(incidents, 1)
        == sample_ids(incidents.repartition(5), 1)
        != sample_ids(incidents, 2)
    )


def test_win_probabilities_match_per_incident_poisson_bootstrap(spark, any_dir):
    required_cols = ["country", "defense_mechanism", "resolution_hours"]
    rng = np.random.default_rng(5)
    resamples = 2000
    expected = {}
    for (country,), rows in group_rows(
        read_table_rows(any_dir, "incidents"), ["country"], required_cols
    ).items():
        defenses = sorted(group_rows(rows, ["defense_mechanism"], []).items())
        hours = [
            np.array([row["resolution_hours"] for row in group], float)
            for _, group in defenses
        ]
        means = np.full((len(defenses), resamples), np.inf)
        for group_means, group_hours in zip(means, hours):
            weights = rng.poisson(1, (resamples, len(group_hours)))
            np.divide(
                weights @ group_hours, weights.sum(1), group_means, where=weights.any(1)
            )
        wins = Counter(means.argmin(0)[np.isfinite(means.min(0))])
        for index, ((defense,), group) in enumerate(defenses):
            expected[country, defense] = (
                len(group),
                hours[index].mean(),
                wins[index] / resamples,
            )

    rows = queries.best_defense_confidence(spark, any_dir).collect()
    assert {row[:2]: row[2:4] for row in rows} == {
        key: value[:2] for key, value in expected.items()
    }
    errors = [abs(row.win_probability - expected[row[:2]][2]) for row in rows]
    assert max(errors) <= 0.25 and fmean(error <= 0.1 for error in errors) >= 0.97
    for group in group_rows([row.asDict() for row in rows], ["country"], []).values():
        assert sum(row["win_probability"] for row in group) <= 1


def test_win_probabilities_are_deterministic(spark, odd_dir):
    incidents = read_incidents(spark, odd_dir)
    first, second = map(
        resampling.win_probabilities, [incidents, incidents.repartition(5)]
    )
    assert set(first.collect()) == set(second.collect())


def assert_matches_reference_backfitting(
    adjusted: list, incidents: list[dict], sweeps: int
) -> None:
    factors = ["attack_type", "vulnerability_type", "defense_mechanism"]
    groups = {
        factor: group_rows(incidents, [factor], ["resolution_hours"])
        for factor in factors
    }
    grand_mean = fmean(
        row["resolution_hours"]
        for row in group_rows(incidents, [], ["resolution_hours"])[()]
    )
    effects = defaultdict(float)
    for factor in factors * sweeps:
        other_factors = [other for other in factors if other != factor]
        for (label,), rows in groups[factor].items():
            effects[factor, label] = fmean(
                row["resolution_hours"]
                - grand_mean
                - sum(effects[name, row[name]] for name in other_factors)
                for row in rows
            )
    assert len(adjusted) == len(groups["defense_mechanism"])
    for defense, *metrics in adjusted:
        hours = [
            row["resolution_hours"] for row in groups["defense_mechanism"][(defense,)]
        ]
        expected = [
            len(hours),
            fmean(hours),
            grand_mean + effects["defense_mechanism", defense],
        ]
        assert metrics == pytest.approx(expected, rel=1e-9)


def test_adjusted_hours(spark, any_dir):
    adjusted = queries.adjusted_defense_hours(spark, any_dir).collect()
    assert_matches_reference_backfitting(
        adjusted, read_table_rows(any_dir, "incidents"), sweeps=10
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_adjusted_hours_without_broadcasts(spark, odd_dir):
    adjusted = adjustment.adjusted_defense_hours(
        read_incidents(spark, odd_dir), sweeps=2
    ).collect()
    assert_matches_reference_backfitting(
        adjusted, read_table_rows(odd_dir, "incidents"), sweeps=2
    )


def test_adjustment_avoids_single_partition_shuffles_and_python_udfs(
    spark, odd_dir, monkeypatch
):
    plans, original_stage = [], adjustment.stage

    def record_plan_and_stage(df):
        plans.append(physical_plan(df))
        return original_stage(df)

    monkeypatch.setattr(adjustment, "stage", record_plan_and_stage)
    record_plan_and_stage(queries.adjusted_defense_hours(spark, odd_dir, sweeps=1))
    assert len(plans) > 2 and not re.search(
        "SinglePartition|Python|Arrow|Pandas", "".join(plans)
    )


def reference_clipped_stats(values: list[int]) -> tuple:
    retained, clip_rounds = list(map(Fraction, values)), 0
    while len(retained) > 1:
        mean_value, max_squared_deviation = mean(retained), 9 * variance(retained)
        inliers = [
            value
            for value in retained
            if (value - mean_value) ** 2 <= max_squared_deviation
        ]
        if len(inliers) == len(retained):
            break
        retained, clip_rounds = inliers, clip_rounds + 1
    return len(values), len(retained), float(mean(retained)), clip_rounds


def test_clipped_means(spark, any_dir):
    keys = ["country", "defense_mechanism"]
    groups = group_rows(
        read_table_rows(any_dir, "incidents"), keys, ["resolution_hours"]
    )
    expected = {
        key: reference_clipped_stats([row["resolution_hours"] for row in rows])
        for key, rows in groups.items()
    }
    rows = queries.clipped_mean_resolution(spark, any_dir).collect()
    assert len(rows) == len(expected) and {row[:2]: row[2:] for row in rows} == expected


def test_clipping_is_exact(spark):
    exactly_three_sigma = [-3, 3] + [0] * 17
    groups = {
        "on the bound": exactly_three_sigma,
        "on the bound, far from zero": [
            2_000_000_000 + value for value in exactly_three_sigma
        ],
        "just beyond": [*exactly_three_sigma, 0],
        "cascade": [1, 2] * 20 + [30, 900, -27_000, 2**31 - 1],
        None: [5],
        "equal": [7, 7, 7],
    }
    df = make_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "key string, x int",
    )
    result = clipping.sigma_clipped_means(df, ["key"], "x")
    assert {row.key: row[1:] for row in result.collect()} == {
        k: reference_clipped_stats(v) for k, v in groups.items()
    }
    assert [
        reference_clipped_stats(groups[key])[3]
        for key in ("on the bound", "just beyond", "cascade")
    ] == [0, 1, 4]


def test_clipping_bounds_stay_exact_beyond_38_digit_precision(spark):
    tail_count, magnitude = 10**13, 2 * 10**9
    counts = [
        (name, value, row_count)
        for name, zero_count in [
            ("on the bound", 16 * tail_count + 1),
            ("just beyond", 16 * tail_count + 2),
        ]
        for value, row_count in [
            (-magnitude, tail_count),
            (magnitude, tail_count),
            (0, zero_count),
        ]
    ]
    histogram = make_df(spark, counts, "group string, x int, rows long").withColumn(
        "kept", F.col("rows")
    )
    stats = clipping.compute_clipping_stats(histogram, F.col("x"), deviations=3)
    assert dict(stats.select("group", "high").collect()) == {
        "on the bound": magnitude,
        "just beyond": magnitude - 1,
    }
