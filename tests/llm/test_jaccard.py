"""Test the filtered Jaccard similarity join against brute-force pairwise comparison in Python."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from breachbook.llm.jaccard import (
    deduplicate_by_component,
    near_duplicate_components,
    similar_pairs,
)
from breachbook.llm.queries import near_duplicates
from breachbook.llm.ragged import Ragged
from breachbook.llm.shingles import (
    similarity_join_labels,
    rarest_prefixes,
    prefix_slack,
)
from tests.llm.corpus import documents, sort_null_safe, generate_words, generate_text
from tests.samples import read_table_rows


def build_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def components(labelled_sets, threshold_pct=80):
    roots = {label: label for label, _ in labelled_sets}
    for (a, set_a), (b, set_b) in combinations(labelled_sets, 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and 100 * overlap >= threshold_pct * len(set_a | set_b)
            and None not in (a, b)
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                label: min_root if root == max_root else root
                for label, root in roots.items()
            }
    return roots


def brute_force_clusters(rows):
    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    roots = components(shingle_sets)
    return sort_null_safe(
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingle_sets
    )


def generate_near_duplicates(count, seed):
    """Yield copies of a text with up to six words changed, so many pairs are near the threshold."""
    rng = random.Random(seed)
    for _ in range(count):
        words = generate_words(120, seed)
        for index in rng.sample(range(0, 120, 9), rng.randint(0, 6)):
            words[index] = rng.choice("xy")
        yield " ".join(words)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.sets(st.integers(-7, 7), min_size=1), min_size=1, max_size=30),
    st.sampled_from([1, 34, 50, 80, 100]),
    st.lists(st.integers(0, 3), min_size=1, max_size=9),
)
def test_filtered_join_matches_brute_force_for_any_frequencies(
    sets, threshold_pct, frequencies
):
    rows = Ragged.from_rows([np.array(sorted(tokens)) for tokens in sets], np.int64)
    labels = similarity_join_labels(
        rows, np.arange(len(sets)), np.array(frequencies, np.uint16), threshold_pct
    )
    assert dict(enumerate(labels)) == components(list(enumerate(sets)), threshold_pct)


@given(st.integers(1, 3000), st.integers(1, 100), st.floats(0, 1))
def test_prefix_overlap_of_similar_sets_exceeds_combined_slack(
    overlap, threshold_pct, split_ratio
):
    # Worst case: as many unshared tokens as the threshold allows, all rarer than the shared ones.
    unshared_tokens = np.arange(overlap - 100 * overlap // threshold_pct, 0)
    parts = np.split(unshared_tokens, [round(split_ratio * len(unshared_tokens))])
    sets = Ragged.from_rows(
        [np.append(part, np.arange(overlap)) for part in parts], np.int64
    )
    shared_prefix_tokens = np.intersect1d(
        *rarest_prefixes(sets, np.zeros(1, np.uint16), threshold_pct)
    )
    assert len(shared_prefix_tokens) > prefix_slack(sets.lengths, threshold_pct).sum()


def test_components_handle_edge_cases_transitive_matches_and_exact_threshold(
    spark, odd_rows
):
    numbers = list(map(str, range(200)))
    boundary_cases = [numbers[:14], numbers[:12], numbers[20:124], numbers[20:103]]
    chain = [
        generate_words(200, "chain")[shift : shift + 100] for shift in range(0, 100, 9)
    ]
    texts = [
        *map(" ".join, [*boundary_cases, *chain]),
        "ONE ",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "no id",
    ]
    rows = [
        *odd_rows,
        *enumerate(texts[::-1], 100),
        (51, generate_text(30_000, 1) + " more"),
    ]
    actual = near_duplicate_components(documents(spark, rows)).collect()
    assert sort_null_safe(actual) == brute_force_clusters(rows)


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_group_spanning_many_tiles_matches_brute_force(spark):
    texts = [
        *generate_near_duplicates(150, 7),
        *["a copy of a copy"] * 60,
        *(generate_text(50, n) for n in range(30)),
    ]
    rows = list(zip(random.Random(8).sample(range(1000), len(texts)), texts))
    actual = near_duplicate_components(
        documents(spark, rows), block_shingles=1000
    ).collect()
    assert sort_null_safe(actual) == brute_force_clusters(rows)


def test_pairs_include_exact_duplicates_and_all_similar_representatives(spark):
    rows = list(enumerate(generate_near_duplicates(60, 13)))
    sets = [build_shingles(text) for _, text in rows]
    duplicate_to_representative = {
        n: sets.index(shingles)
        for n, shingles in enumerate(sets)
        if sets.index(shingles) != n
    }
    expected = [(*pair, True) for pair in duplicate_to_representative.items()] + [
        (b, a, False)
        for a, b in combinations(
            sorted(set(range(60)) - duplicate_to_representative.keys()), 2
        )
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    actual = similar_pairs(documents(spark, rows), block_shingles=2000).collect()
    assert sorted(actual) == sorted(expected)


def test_near_duplicates_match_brute_force_on_generated_data(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert sort_null_safe(
        near_duplicates(spark, data_dir).collect()
    ) == brute_force_clusters(rows)


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(100, 9)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_by_component(docs_df)
    assert sort_null_safe(deduplicated_df.collect()) == sort_null_safe(
        docs_df.filter("NOT doc_id <=> 3").distinct().collect()
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []
