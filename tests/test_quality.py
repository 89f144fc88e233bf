"""Tests for deduplication, label harmonization and spelling clusters, using synthetic typos."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from breachbook.quality import queries
from breachbook.quality.duplicates import (
    compute_content_digests,
    drop_duplicate_incidents,
)
from breachbook.quality.labels import build_label_mapping
from breachbook.quality.spelling import FUZZY_MATCH_FIELDS, cluster_spellings
from breachbook.schema import LABEL_FIELDS
from tests.comparison import assert_same_rows
from tests.samples import make_line_rows, make_table_df, read_table_rows


def test_digest_depends_on_line_order_and_duplicates_but_not_line_endings(spark):
    lines = [f"line {i % 7}" for i in range(90)]
    swapped = [*lines[:50], lines[51], lines[50], *lines[52:]]
    concatenated = [*lines[:-2], lines[-2] + lines[-1], ""]
    rows = (
        make_line_rows(lines, 1)
        + make_line_rows(lines, 2, "\r\n")
        + make_line_rows(swapped, 3)
    )
    rows += make_line_rows(lines + lines[-1:], 4) + make_line_rows(concatenated, 5)
    digests = dict(
        compute_content_digests(
            make_table_df(spark, "incident_lines", rows), 64, fan_in=4
        ).collect()
    )
    assert digests[1] == digests[2] and len(set(digests.values())) == 4


def test_deduplication_preserves_whole_rows_and_is_idempotent(spark, odd_dir, store):
    queries.dedupe_incidents(spark, odd_dir, store.root)
    deduped_df = store.read("incidents")
    source_rows = read_table_rows(odd_dir, "incidents")
    assert all(
        row in source_rows for row in deduped_df.drop("copies").toArrow().to_pylist()
    )
    assert sum(row.copies for row in deduped_df.collect()) == len(source_rows)
    assert (
        drop_duplicate_incidents(deduped_df).count()
        == deduped_df.count()
        < len(source_rows)
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_harmonized_incidents_use_canonical_labels(
    spark, configure, odd_dir, store, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    mapping_rows = queries.harmonize_labels(spark, odd_dir, store.root).collect()
    canonical_labels = {
        (row.field_name, row.label): row.canonical_label for row in mapping_rows
    }
    expected = [
        row | {name: canonical_labels.get((name, row[name])) for name in LABEL_FIELDS}
        for row in read_table_rows(odd_dir, "incidents")
    ]
    assert_same_rows(
        store.read("incidents"), make_table_df(spark, "incidents", expected)
    )


def test_lowercasing_uses_locale_independent_unicode_rules(spark):
    countries = ["ΟΔΟΣ", "οδος", "οδος", "οδοσ", "I", "i", "İ", "ı"]
    mapping_df = build_label_mapping(
        make_table_df(spark, "incidents", [{"country": name} for name in countries])
    )
    changed_labels = {
        row.label: row.canonical_label
        for row in mapping_df.filter("label != canonical_label").collect()
    }
    assert changed_labels == {"ΟΔΟΣ": "οδος", "i": "I"}


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:index] + longer[index + 1 :] for index in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def brute_force_clusters(incidents: list[dict]) -> list[tuple]:
    rows = []
    for name in FUZZY_MATCH_FIELDS:
        counts = Counter(row[name] for row in incidents if row.get(name))
        clusters = {label: {label} for label in counts}
        for first, second in combinations(counts, 2):
            if one_edit_apart(first, second):
                merged = clusters[first] | clusters[second]
                clusters.update(dict.fromkeys(merged, merged))
        for label, cluster in clusters.items():
            canonical_label = min(cluster, key=lambda member: (-counts[member], member))
            rows.append((name, label, counts[label], canonical_label, len(cluster)))
    return sorted(rows)


def test_spelling_clusters_match_brute_force(spark, any_dir):
    clusters = queries.label_spelling_clusters(spark, any_dir).collect()
    assert sorted(clusters) == brute_force_clusters(
        read_table_rows(any_dir, "incidents")
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_detects_edits_at_any_position_in_long_labels(spark):
    rng = Random(3)
    labels = ["a", "b", "ab", "ba", "\N{FIRE}", "abc", "cba", "xyzzy", "xzyzy"]
    for length in (47, 48, 49, 95, 96, 97, 200):
        for position in {0, 1, 46, 47, 48, 49, 95, 96, length - 1, length} & set(
            range(length + 1)
        ):
            for inserted, num_removed in [
                ("\N{FIRE}", 0),
                ("#", 1),
                ("", 1),
                ("##", 0),
                ("##", 2),
            ]:
                base = "".join(rng.choices("ab:\N{FIRE}", k=length))
                labels += [
                    base,
                    base[:position] + inserted + base[position + num_removed :],
                ]
    labels += ["chain" + "s" * length for length in range(60)]
    incidents = [
        {"country": label, "attack_source": "a"} for label in labels + labels[::9]
    ]
    clusters = cluster_spellings(make_table_df(spark, "incidents", incidents)).collect()
    assert sorted(clusters) == brute_force_clusters(incidents)
