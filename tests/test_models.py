"""Tests for model accuracy on holdout years and model behavior on edge-case rows."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from breachbook.errors import InvalidInputError
from breachbook.models import anomalies, peer_groups, queries, regression
from breachbook.models.persistence import load_model
from breachbook.schema import LABEL_FIELDS
from breachbook.sources.tables import read_incidents
from tests.comparison import assert_same_rows
from tests.samples import make_df, make_table_df, read_table_rows, write_tables


def archive(data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(read_table_rows(data_dir, "incidents")).astype(
        {"financial_loss": float}
    )


def join_scores_to_incidents(scores_df, expected: pd.DataFrame) -> pd.DataFrame:
    """Join scores to incidents, asserting that exactly the expected incidents were scored."""
    scores = scores_df.toPandas()
    assert sorted(scores.incident_id) == sorted(expected.incident_id)
    return scores.merge(expected, on="incident_id")


def test_predicted_hours_beat_median_baseline(spark, data_dir):
    incidents = archive(data_dir)
    scored = join_scores_to_incidents(
        queries.predict_resolution_hours(spark, data_dir),
        incidents.query("year >= 2024"),
    )
    holdout = scored.query("resolution_hours >= 0")
    median = incidents.query(
        "year < 2024 and resolution_hours >= 0"
    ).resolution_hours.median()
    mae = (holdout.predicted_hours - holdout.resolution_hours).abs().mean()
    assert mae <= 0.7 * (median - holdout.resolution_hours).abs().mean()


def test_predicted_hours_depend_only_on_label_fields(spark, odd_dir, store):
    predictions_df = queries.predict_resolution_hours(spark, odd_dir, store.root)
    scored = join_scores_to_incidents(
        predictions_df, archive(odd_dir).query("year >= 2024")
    )
    assert (
        np.isfinite(scored.predicted_hours).all() and scored.predicted_hours.min() >= 0
    )
    assert (
        scored.groupby(list(LABEL_FIELDS), dropna=False).predicted_hours.nunique().max()
        == 1
    )

    features_df = (
        read_incidents(spark, odd_dir)
        .where("year >= 2024")
        .select("incident_id", *LABEL_FIELDS)
    )
    assert_same_rows(
        regression.predict_hours(load_model(store), features_df), predictions_df
    )


def test_estimated_losses_beat_median_baseline(spark, data_dir):
    incidents = archive(data_dir)
    expected = incidents[incidents.financial_loss.isna() | (incidents.year >= 2024)]
    holdout = join_scores_to_incidents(
        queries.estimate_missing_loss(spark, data_dir), expected
    ).query("financial_loss >= 0")
    median = incidents.query(
        "year < 2024 and financial_loss >= 0"
    ).financial_loss.median()
    log_actual = np.log1p(holdout.financial_loss)
    log_mae = (np.log1p(holdout.estimated_loss) - log_actual).abs().mean()
    assert log_mae <= 0.6 * (np.log1p(median) - log_actual).abs().mean()


def test_stores_finite_loss_estimates_for_edge_case_incidents(spark, odd_dir, store):
    queries.estimate_missing_loss(spark, odd_dir, store.root)
    incidents = archive(odd_dir)
    expected = incidents[incidents.financial_loss.isna() | (incidents.year >= 2024)]
    estimates = join_scores_to_incidents(
        store.read(queries.LOSS_ESTIMATES_TABLE), expected
    ).estimated_loss
    assert np.isfinite(estimates).all() and estimates.min() >= 0


def test_predicted_sources_beat_majority_class_baseline(spark, data_dir):
    incidents = archive(data_dir)
    has_source = incidents.attack_source.fillna("") != ""
    expected = incidents[~has_source | (incidents.year >= 2024)]
    scored = join_scores_to_incidents(
        queries.attribute_attack_source(spark, data_dir), expected
    )
    holdout = scored[scored.attack_source.fillna("") != ""]
    majority_class = incidents[
        has_source & (incidents.year < 2024)
    ].attack_source.mode()[0]
    accuracy = (holdout.predicted_source == holdout.attack_source).mean()
    assert accuracy >= (holdout.attack_source == majority_class).mean() + 0.15
    assert holdout.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_edge_case_incidents_get_source_seen_in_training(spark, odd_dir):
    incidents = archive(odd_dir)
    has_source = incidents.attack_source.fillna("") != ""
    expected = incidents[~has_source | (incidents.year >= 2024)]
    scored = join_scores_to_incidents(
        queries.attribute_attack_source(spark, odd_dir), expected
    )
    assert set(scored.predicted_source) <= set(
        incidents[has_source & (incidents.year < 2024)].attack_source
    )
    assert scored.confidence.between(0, 1).all()


def test_models_train_on_single_incident(spark, tmp_path):
    training_row = {
        "year": 2020,
        "resolution_hours": 9,
        "financial_loss": Decimal(3),
        "attack_source": "Insider",
    }
    input_dir = write_tables(
        tmp_path,
        incidents=[
            {"incident_id": 1, **training_row},
            {"incident_id": 2, "year": 2024},
        ],
    )
    assert queries.predict_resolution_hours(spark, input_dir).first() == (
        2,
        pytest.approx(9),
    )
    assert queries.estimate_missing_loss(spark, input_dir).first() == (
        2,
        pytest.approx(3),
    )
    assert queries.attribute_attack_source(spark, input_dir).first() == (
        2,
        "Insider",
        1.0,
    )


def test_regressors_predict_zero_and_classifier_raises_without_training_data(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path, incidents=[{"incident_id": 2, "year": 2024}])
    assert queries.predict_resolution_hours(spark, input_dir).collect() == [(2, 0.0)]
    assert queries.estimate_missing_loss(spark, input_dir).collect() == [(2, 0.0)]
    with pytest.raises(InvalidInputError, match="known source"):
        queries.attribute_attack_source(spark, input_dir)


def test_peer_groups_are_compact_and_deterministic(spark, data_dir):
    incidents = archive(data_dir).dropna(subset=["country", "attack_type"])
    counts = pd.crosstab(incidents.country, incidents.attack_type)
    totals = counts.sum(axis=1)
    profiles = counts.div(totals, axis=0).loc[
        totals >= 30, counts.sum() * 100 >= len(incidents)
    ]

    clusters_df = queries.cluster_countries_by_attack_mix(spark, data_dir)
    clusters = clusters_df.toPandas().set_index("country").sort_index()
    assert clusters.incident_count.to_dict() == totals[totals >= 30].to_dict()
    assert set(clusters.cluster_id) <= set(range(6))
    inertia = (
        ((profiles - profiles.groupby(clusters.cluster_id).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert inertia <= 0.45 * ((profiles - profiles.mean()) ** 2).sum().sum()

    repartitioned_df = peer_groups.build_attack_profiles(
        read_incidents(spark, data_dir).repartition(3)
    )
    assert_same_rows(peer_groups.cluster_countries(repartitioned_df), clusters_df)


def test_peer_groups_do_not_depend_on_partitioning(spark, configure, data_dir):
    clusterings = set()
    for coalesce_enabled, num_partitions in [
        (True, 4),
        (False, 1),
        (False, 4),
        (False, 7),
    ]:
        configure("spark.sql.adaptive.coalescePartitions.enabled", coalesce_enabled)
        configure("spark.sql.shuffle.partitions", num_partitions)
        clusterings.add(
            frozenset(
                queries.cluster_countries_by_attack_mix(spark, data_dir).collect()
            )
        )
    assert len(clusterings) == 1


def test_clustering_logs_high_unexplained_variance(spark, caplog):
    rows = [(str(i), 30, profile) for i, profile in enumerate(np.eye(9).tolist())]
    profiles_df = make_df(
        spark, rows, "country string, incident_count long, profile array<double>"
    )
    assert peer_groups.cluster_countries(profiles_df, k=2).count() == 9
    assert "of the variance unexplained" in caplog.text


def test_max_sources_and_feature_threshold_are_configurable(spark, tmp_path):
    training_pairs = [("Orn", "Insider")] * 9 + [("Vale", "Gang")] * 6
    rows = [
        {"year": 2020, "country": country, "attack_source": source}
        for country, source in training_pairs
    ]
    input_dir = write_tables(
        tmp_path, incidents=[*rows, {"year": 2024, "country": "Vale"}]
    )

    def predict_source(**options):
        return (
            queries.attribute_attack_source(spark, input_dir, **options)
            .first()
            .predicted_source
        )

    assert predict_source() == "Gang"
    assert predict_source(max_sources=1) == predict_source(label_one_in=1) == "Insider"


@pytest.mark.parametrize("attack_types", [1, 600])
def test_identical_profiles_share_cluster_even_without_frequent_attack_type(
    spark, attack_types
):
    incidents_df = spark.range(600).select(
        (F.col("id") % 9).cast("string").alias("country"),
        (F.col("id") % attack_types).cast("string").alias("attack_type"),
    )
    clusters_df = peer_groups.cluster_countries(
        peer_groups.build_attack_profiles(incidents_df)
    )
    assert Counter(row.cluster_id for row in clusters_df.collect()) == {0: 9}


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    def make_normal_row(attack_type, hours):
        labels = dict.fromkeys(LABEL_FIELDS, attack_type)
        return labels | {
            "financial_loss": Decimal(1),
            "affected_users": 1000,
            "resolution_hours": hours,
        }

    fast_row = make_normal_row("Flood", 2)
    slow_row = make_normal_row("Backdoor", 500)
    outliers = [fast_row | {"resolution_hours": 500}, slow_row | {"country": "Flood"}]
    rows = [
        *outliers,
        fast_row | {"resolution_hours": None},
        *[fast_row, slow_row] * 100,
    ]
    incidents_df = make_table_df(
        spark, "incidents", [row | {"incident_id": n} for n, row in enumerate(rows)]
    )
    flagged_df = anomalies.score_incidents(incidents_df).where(
        "unusual_score > 0 OR main_reason IS NOT NULL"
    )
    assert {row.incident_id: row.main_reason for row in flagged_df.collect()} == {
        0: "resolution_hours",
        1: "country",
    }


def test_rare_labels_score_above_nulls_and_outliers_above_long_tail(spark):
    rng = np.random.default_rng(5)

    def sample_label(name):
        draw = rng.random()
        return (
            None if draw < 0.1 else f"{name} {rng.integers(3000) if draw < 0.15 else 0}"
        )

    normal_row = {
        "financial_loss": Decimal(1),
        "affected_users": 1000,
        "resolution_hours": 20,
    }
    background_rows = [
        normal_row | {name: sample_label(name) for name in LABEL_FIELDS}
        for _ in range(12_000)
    ]
    normal_row |= {name: f"{name} 0" for name in LABEL_FIELDS}
    variants = [
        normal_row,
        normal_row | {"country": None},
        normal_row | {"country": "never seen"},
    ]
    outliers = [
        normal_row
        | {
            "country": f"new {n}",
            "resolution_hours": 2 ** (9 + n),
            "affected_users": 9**n,
        }
        for n in range(10, 20)
    ]
    outliers.append(outliers[0] | {"attack_type": "without peers"})
    rows = [
        row | {"incident_id": n}
        for n, row in enumerate([*variants, *outliers, *background_rows])
    ]

    scored = anomalies.score_incidents(
        make_table_df(spark, "incidents", rows)
    ).toPandas()
    scores = scored.sort_values("incident_id").unusual_score.to_numpy()
    assert 0 == scores[0] < scores[1] < scores[2]
    assert scores[3 : 3 + len(outliers)].min() > np.quantile(scores, 0.99)


def test_every_incident_gets_finite_score(spark, any_dir):
    scores = join_scores_to_incidents(
        queries.unusual_incidents(spark, any_dir), archive(any_dir)
    ).unusual_score
    assert np.isfinite(scores).all() and scores.min() >= 0 and scores.nunique() > 100


@pytest.mark.parametrize("broadcast_bytes", [1, 50_000])
def test_scores_do_not_depend_on_broadcast_threshold(
    spark, odd_dir, monkeypatch, broadcast_bytes
):
    incidents_df = read_incidents(spark, odd_dir)
    expected = sorted(anomalies.score_incidents(incidents_df).collect())
    monkeypatch.setattr(anomalies, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert sorted(anomalies.score_incidents(incidents_df).collect()) == expected


@pytest.mark.parametrize("size", [1000, 4000])
def test_scoring_partition_size_stays_bounded_as_input_grows(spark, size):
    template_df = make_table_df(
        spark, "incidents", [{"incident_id": 0, "attack_type": "Flood"}]
    )
    incidents_df = (
        spark.range(size).toDF("incident_id").crossJoin(template_df.drop("incident_id"))
    )
    scored_df = anomalies.score_incidents(incidents_df, rows_per_task=100)
    partition_sizes = Counter(
        row[0] for row in scored_df.select(F.spark_partition_id(), "*").collect()
    )
    assert partition_sizes.total() == size and max(partition_sizes.values()) < 150


def test_rows_with_same_id_and_attack_type_are_scored_once_on_most_anomalous_features(
    spark,
):
    normal_row = {"attack_type": "Flood", "country": "Orn"}
    rows = [normal_row | {"incident_id": incident_id} for incident_id in range(50)]
    rows += [rows[0] | {"country": "Vale"}, rows[1], rows[2] | {"attack_type": None}]
    scored = anomalies.score_incidents(
        make_table_df(spark, "incidents", rows)
    ).collect()
    assert sorted(row.incident_id for row in scored) == sorted([*range(50), 2])
    assert {row.incident_id: row.main_reason for row in scored if row.main_reason} == {
        0: "country"
    }
