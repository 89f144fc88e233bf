"""Test archive analysis behavior not covered by SQL definitions: files, parameters and bounds."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from breachbook.insights import distributions, queries, rules, trends, variance
from breachbook.schema import LABEL_FIELDS
from tests.comparison import assert_matches_definition
from tests.samples import list_part_files, make_table_df


@pytest.mark.usefixtures("like_a_cluster")
def test_listing_is_globally_sorted_across_part_files(spark, odd_dir, store):
    listing = queries.sort_by_composite_key(spark, odd_dir, store.root)
    assert_matches_definition(listing, queries.sort_by_composite_key, odd_dir)
    files = list_part_files(store.folder(queries.LISTING))
    positions = [
        position
        for file in files
        for position in pq.ParquetFile(file).read()["list_position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, listing.count() + 1))


@pytest.mark.parametrize(
    ("percent", "expected"),
    [(50, (1, 5, 5)), (51, (2, 6, 1)), (80, (4, 8, 1)), (100, (6, 10, 1))],
)
def test_loss_concentration_counts_tied_losses_individually(spark, percent, expected):
    losses = [{"financial_loss": Decimal(loss)} for loss in (5, 1, 1, 1, 1, 1, 0, -4)]
    row = distributions.loss_concentration(
        make_table_df(spark, "incidents", losses), percent
    ).first()
    assert row == (None, 6, 10, *expected)


def test_association_rules_allow_all_six_labels_with_inclusive_thresholds(spark):
    pattern = dict.fromkeys(LABEL_FIELDS, "x")
    rows = [pattern, pattern | {"country": ""}, {}, {}]
    mined_rules = rules.association_rules(
        make_table_df(spark, "incidents", rows), one_in=4
    ).collect()
    antecedent = "; ".join(
        f"{name}=x" for name in sorted(LABEL_FIELDS) if name != "country"
    )
    assert (antecedent, "country=x", 1, 0.5, 2.0) in mined_rules
    assert len(mined_rules) == 6 * (2**5 - 1)


def test_forecast_extrapolates_linear_trend_and_clamps_at_zero(spark):
    counts = {
        "rising": [1, 2, 3],
        "flat": [2, 2, 2],
        "falling": [9, 1, 0],
        "once": [0, 4, 0],
    }
    rows = [
        {"country": country, "year": year}
        for country, series in counts.items()
        for year, count in enumerate(series, 2020)
        for _ in range(count)
    ]
    forecast = trends.forecast_counts(
        make_table_df(spark, "incidents", rows), 2020, 2022
    )
    assert sorted(forecast.select("country", "slope", "forecast_count").collect()) == [
        ("falling", -4.5, 0),
        ("flat", 0, 2),
        ("rising", 1, 4),
    ]


@pytest.mark.parametrize("shift", [0, 2**62])
def test_explained_variance_is_shift_invariant(spark, shift):
    observations = [
        ("Orn", "Lure", 1),
        ("Orn", "Worm", 3),
        (None, "Flood", 5),
        (None, "Bomb", 7),
    ]
    rows = [
        {
            "country": country,
            "attack_type": attack_type,
            "affected_users": users + shift,
        }
        for country, attack_type, users in observations
    ]
    explained = variance.explained_variance(
        make_table_df(spark, "incidents", rows)
    ).collect()
    metrics = {row[:2]: row[2:] for row in explained}
    assert metrics["country", "affected_users"] == pytest.approx((4, 2, 0.8, 8))
    assert metrics["attack_type", "affected_users"] == (4, 4, 1, None)
    assert metrics["attack_source", "affected_users"] == (4, 1, 0, None)
    assert metrics["country", "financial_loss"] == (0, 0, None, None)
