"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from starmart.llm import jaccard_candidates, jaccard_join, shingle_sets
from starmart.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
    with_link_counts,
)
from starmart.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_shingles,
    with_extra_columns,
)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["new"], [words[index], "more"]])
    return " ".join(words)


def make_near_duplicates():
    """Build near-duplicates around the threshold, an edit chain, a shared passage, and pairs at and just below 0.8."""
    rng = Random(5)
    base_texts = [generate_text(rng, 70) for _ in range(4)]
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(5))
        for base_text in base_texts
        for _ in range(25)
    ]
    texts.append(generate_text(rng, 80))
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = generate_text(rng, 40)
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(1, 16))}" for _ in range(20)
    ]
    texts += [
        " ".join(f"{letter}{n}" for n in range(size + 2))
        for letter, size in zip("aabb", (40, 50, 39, 50))
    ]
    return [
        *enumerate([*texts, EDGE_CASE_TEXTS[-1][:-50], "NO id at all"], 100),
        *EDGE_CASE_ROWS,
    ]


def brute_force_jaccard_join(rows, width):
    sets = [get_shingles(text, width) for _, text in rows]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    scored_pairs = (
        (a, b, overlap, Fraction(overlap, len(sets[a] | sets[b])))
        for a, b, overlap in overlaps
        if overlap
    )
    return sets, [link for link in scored_pairs if link[3] >= Fraction(4, 5)]


def min_doc_id(rows, indexes):
    return min(
        (rows[index][0] for index in indexes if rows[index][0] is not None),
        default=None,
    )


@pytest.fixture
def finely_cut(monkeypatch):
    """Lower the limits so a small corpus has many fragments, several tiles per bucket, and common and rare shingles."""
    monkeypatch.setattr(jaccard_candidates, "TILE_SETS", 4)
    monkeypatch.setattr(shingle_sets, "MAX_COMMON_SHINGLES", 100)
    return JoinSettings(shingle_words=3, fragment_shingles=2000, n_segments=3)


def test_connected_components_match_brute_force(spark, finely_cut):
    rows = make_near_duplicates()
    sets, links = brute_force_jaccard_join(rows, 3)
    components = [{index} for index in range(len(rows))]
    for a, b, *_ in links:
        merged = components[a] | components[b]
        for index in merged:
            components[index] = merged
    expected = [
        (doc_id, len(shingles), min_doc_id(rows, component))
        for (doc_id, _), shingles, component in zip(rows, sets, components)
    ]
    assert_rows_equal(
        find_similar_components(
            with_extra_columns(documents(spark, rows), "key", "size"), finely_cut
        ),
        expected,
    )


def test_pairs_and_overlaps_of_distinct_sets_match_brute_force(spark, finely_cut):
    rows = make_near_duplicates()
    sets, links = brute_force_jaccard_join(rows, 3)
    duplicate_groups = [
        [b for b, other in enumerate(sets) if a == b or shingles and shingles == other]
        for a, shingles in enumerate(sets)
    ]
    canonical_ids = [min_doc_id(rows, indexes) for indexes in duplicate_groups]
    pairs, members = find_similar_pairs(documents(spark, rows), finely_cut)
    expected = {
        (*sorted((canonical_ids[a], canonical_ids[b])), overlap, float(jaccard))
        for a, b, overlap, jaccard in links
        if jaccard < 1
    }
    assert any(link[3] == 0.8 for link in expected)
    assert_rows_equal(pairs, expected)
    assert_rows_equal(
        members,
        [
            (doc_id, len(shingles), canonical_id)
            for (doc_id, _), shingles, canonical_id in zip(rows, sets, canonical_ids)
        ],
    )


def test_link_counts_include_exact_duplicates_without_pairing_them(spark, finely_cut):
    rows = list(enumerate(text for _, text in make_near_duplicates()))
    _, links = brute_force_jaccard_join(rows, 3)
    expected = Counter(doc_id for link in links for doc_id in link[:2])
    link_counts = with_link_counts(
        *find_similar_pairs(documents(spark, rows), finely_cut)
    )
    assert_rows_equal(
        link_counts.select("doc_id", "n_links"),
        [(doc_id, expected[doc_id]) for doc_id, _ in rows],
    )


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    rng = Random(6)
    pair_counts = []
    original_links_among = jaccard_join._Corpus.links_among

    def spy_links_among(corpus, pairs):
        pair_counts.append(pairs.count())
        return original_links_among(corpus, pairs)

    monkeypatch.setattr(jaccard_join._Corpus, "links_among", spy_links_among)
    base_text = generate_text(rng, 300)
    rows = [
        *EDGE_CASE_ROWS,
        (100, base_text),
        *(
            (doc_id, apply_random_edits(rng, base_text, 1))
            for doc_id in range(101, 500)
        ),
    ]
    input_df = with_extra_columns(documents(spark, rows), "document", "first")
    deduplicated = drop_near_duplicates(input_df)
    assert deduplicated.columns == input_df.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        {*EDGE_CASE_ROWS, (100, base_text)} - {(4, "one")},
    )
    assert sum(pair_counts) < 3 * len(rows)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=0)


def test_deduplication_shuffles_texts_once(spark, nothing_is_small):
    def count_text_shuffles(node):
        children = node.children()
        is_text_shuffle = (
            node.nodeName() == "Exchange" and ":string" in node.schema().catalogString()
        )
        return is_text_shuffle + sum(
            count_text_shuffles(children.apply(index))
            for index in range(children.size())
        )

    texts = spark.range(30).selectExpr("id AS doc_id", "'word' || id % 3 AS text")
    deduplicated = jaccard_join.drop_near_duplicates(
        materialize(texts.union(texts), "texts")
    )
    assert (
        count_text_shuffles(
            deduplicated._jdf.queryExecution().executedPlan().initialPlan()
        )
        == 1
    )
    assert sorted(deduplicated.collect()) == [(0, "word0"), (1, "word1"), (2, "word2")]
