"""Test the twelve analyses against hand-computed results for thirteen incidents."""

import pytest
from pyspark.sql import functions as F

from breachbook.plans import analyses
from breachbook.sources.records import read_records
from breachbook.sources.tables import read_incidents
from tests.samples import GOLDEN_LINES, make_lines_df, make_table_df

TRENDS = [
    ("Brazil", "DDoS", 2015, 2017, 3, 2, 1, -50, "▼"),
    ("New Zealand", "Phishing", 2015, 2016, 3, 1, 2, 100, "▲"),
    ("UK", "DDoS", 2015, 2016, 2, 1, 1, 0, "▲"),
]

EXPECTED = {
    "incidents_by_country": [
        ("Brazil", 4),
        ("China", 1),
        ("New Zealand", 3),
        ("UK", 5),
    ],
    "incidents_by_attack_type": [
        ("DDoS", 5),
        ("Malware", 2),
        ("Phishing", 5),
        ("Ransomware", 1),
    ],
    "token_occurrences": [("Brazil", 4)],
    "max_affected_users_by_year": [(2015, 9000), (2016, 800), (2017, 500)],
    "resolution_by_vulnerability": [
        ("Social Engineering", 10, 3),
        ("Unpatched Software", 30, 1),
        ("Weak Passwords", 56, 2),
        ("Zero-day", 20, 7),
    ],
    "impact_by_industry": [
        ("Banking", 2637.5, 25.125),
        ("Education", 90, 3.5),
        ("IT", 1314, 20.7),
    ],
    "stats_by_country_attack": [
        ("Brazil", "DDoS", 70 / 3, 60, 3),
        ("Brazil", "Malware", 15, 40, 1),
        ("China", "Ransomware", 72, 0, 1),
        ("New Zealand", "Phishing", 23 / 3, 6, 3),
        ("UK", "DDoS", 40, 40, 2),
        ("UK", "Malware", 35, 60, 1),
        ("UK", "Phishing", 8.5, 12, 2),
    ],
    "resolution_by_defense_source": [
        ("AI-based Detection", "Nation-state", 8.5, 2),
        ("Antivirus", "Unknown", 43.75, 4),
        ("Encryption", "Hacker Group", 25, 2),
        ("Firewall", "Insider", 14, 5),
    ],
    "costliest_country_by_attack": [
        ("DDoS", "Brazil", 20),
        ("Malware", "UK", 60),
        ("Phishing", "UK", 6),
    ],
    "best_defense_by_country": [
        ("Brazil", "Encryption", 15),
        ("China", "Antivirus", 72),
        ("New Zealand", "Firewall", 5),
        ("UK", "AI-based Detection", 8.5),
    ],
    "top_patterns_by_year": [
        (2015, 1, "Phishing", "Social Engineering", 3, 10),
        (2015, 2, "DDoS", "Zero-day", 2, 15),
        (2015, 3, "Malware", "Zero-day", 2, 25),
        (2016, 1, "Phishing", "Zero-day", 2, 5),
        (2016, 2, "DDoS", "Zero-day", 1, 50),
        (2017, 1, "DDoS", "Weak Passwords", 1, 40),
        (2017, 2, "Ransomware", "Weak Passwords", 1, 72),
    ],
    "attack_trends": TRENDS,
}


@pytest.fixture(scope="module")
def golden(spark):
    return read_records(make_lines_df(spark, GOLDEN_LINES)).checkpoint()


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_matches_expected_rows(golden, name):
    assert sorted(getattr(analyses, name)(golden).collect()) == EXPECTED[name]


def test_compat_mode_drops_labels_with_spaces_and_tied_patterns(golden):
    assert sorted(analyses.top_patterns_by_year(golden, compat=True).collect()) == [
        (2015, 1, "DDoS", "Zero-day", 2, 15),
        (2016, 1, "Phishing", "Zero-day", 2, 5),
        (2016, 2, "DDoS", "Zero-day", 1, 50),
    ]
    assert sorted(analyses.attack_trends(golden, compat=True).collect()) == [
        TRENDS[0],
        TRENDS[2],
    ]


def test_analyses_respect_options(golden):
    assert analyses.top_patterns_by_year(golden, k=1).count() == 3
    assert analyses.attack_trends(golden, min_years=1).count() == 7
    assert analyses.token_occurrences(golden, "2016").collect() == [("2016", 3)]
    assert analyses.token_occurrences(golden, "Atlantis").collect() == []


def test_negative_max_affected_users_is_clamped_to_zero(spark):
    incidents_df = make_table_df(
        spark, "incidents", [{"year": 2020, "affected_users": -1}, {"year": 2021}]
    )
    assert analyses.max_affected_users_by_year(incidents_df).collect() == [(2020, 0)]


def test_counts_sum_to_total_and_results_are_independent_of_partitioning(
    spark, odd_dir
):
    incidents_df = read_incidents(spark, odd_dir).dropna(
        subset=["financial_loss", "resolution_hours"]
    )
    for analysis in [
        analyses.incidents_by_country,
        analyses.incidents_by_attack_type,
        analyses.resolution_by_vulnerability,
        analyses.stats_by_country_attack,
        analyses.resolution_by_defense_source,
    ]:
        rows = analysis(incidents_df).collect()
        assert sum(row.incident_count for row in rows) == incidents_df.count()
        assert set(
            analysis(incidents_df.repartition(7, F.col("incident_id"))).collect()
        ) == set(rows)
