"""Tests for the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard_join, jobs
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.count_tree import CountTree, count_vectors
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from tallyhouse.llm.postings import find_shared_keys
from tallyhouse.llm.tiles import remaining_tiles
from tallyhouse.sources.storage import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    apply_random_edits,
    generate_words,
    shingle_set,
    split_words,
    run_reference_query,
    create_documents_df,
)
from tests.support import assert_same_rows


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def generate_near_duplicates(seed):
    """Generate chains and clusters of edited copies of varying length and similarity, some with boilerplate."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_words(rng, 25)
    for length in (3, 8, 12, 20, 40, 75, 150, 300, 700):
        variants = [generate_words(rng, length)]
        for _ in range(20):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants) or ["gone"],
                    rng.randint(0, 1 + length // 40),
                )
            )
        texts += [
            *variants,
            variants[0] + boilerplate,
            variants[0][: length * 9 // 10],
            boilerplate + generate_words(rng, 2),
        ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "percent", "tile_weight"),
    [(3, 90, 125_000), (5, 80, 2500), (1, 50, 5000), (2, 100, 125_000)],
)
def test_similarity_classes_match_brute_force(
    spark, like_a_cluster, width, percent, tile_weight
):
    texts = generate_near_duplicates(seed=percent)
    shingle_sets = {
        doc_id: shingle_set(split_words(text), width) for doc_id, text in texts.items()
    }
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in reference_connected_components(shingle_sets, edges).items()
    ]
    actual = similarity_classes(
        create_documents_df(spark, texts), width, percent / 100, tile_weight
    )
    assert sorted(actual.collect()) == sorted(expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, like_a_cluster):
    texts = generate_near_duplicates(seed=1)
    shingle_sets = {
        doc_id: frozenset(shingle_set(split_words(text), 5))
        for doc_id, text in sorted(texts.items())
    }
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    pairs = (
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_id_by_set, 2)
    )
    duplicate_pairs = [
        (min_id_by_set[shingles], doc_id, 1)
        for doc_id, shingles in shingle_sets.items()
        if min_id_by_set.get(shingles, doc_id) != doc_id
    ]
    actual = find_similar_pairs(create_documents_df(spark, texts), tile_weight=4000)
    assert sorted(actual.collect()) == sorted(
        [pair for pair in pairs if pair[2] >= 0.8] + duplicate_pairs
    )


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    words = [f"w{i}" for i in range(10)]
    texts = {7: words, 3: words[:8], 5: [*words[:7], "other"]}
    documents = create_documents_df(
        spark, {doc_id: " ".join(doc_words) for doc_id, doc_words in texts.items()}
    )
    assert sorted(
        index_by_doc_id(drop_near_duplicates(documents, width=1, threshold=0.8))
    ) == [3, 5]


def test_large_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    # Variants of a template: 1500 with one unique word, 1500 too dissimilar to match each other or the first group,
    # and one that matches only the unmodified template.
    template = [f"w{i}" for i in range(124)]
    tile_row_counts = []
    unique_word_counts = [0, *[1] * 1500, *[31] * 1500, 30]

    def spy_remaining_tiles(*args):
        tile_row_counts.append(remaining_tiles(*args).count())
        return remaining_tiles(*args)

    monkeypatch.setattr(jaccard_join, "remaining_tiles", spy_remaining_tiles)
    texts = (
        " ".join(template + [f"own{doc_id}x{n}" for n in range(count)])
        for doc_id, count in enumerate(unique_word_counts)
    )
    classes = (
        similarity_classes(create_documents_df(spark, texts), tile_weight=30_000)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in classes] == [
        doc_id * (count == 31) for doc_id, count in enumerate(unique_word_counts)
    ]
    assert sum(tile_row_counts) < len(unique_word_counts)


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 1500), st.integers(30, 99), st.floats(0, 1), st.integers())
def test_sets_at_threshold_meet_minimum_signature_overlap(
    n_shared, percent, split_ratio, seed
):
    n_different = n_shared * (100 - percent) // percent
    words = [f"{seed}w{i}" for i in range(n_shared + n_different)]
    split_index = round(split_ratio * n_different)
    texts = [" ".join(words[: n_shared + split_index]), " ".join(words[split_index:])]
    rule = jaccard_join._SimilarityRule.of(1, percent / 100)
    keys, doc_ids = rule.signatures(pa.record_batch({"doc_id": [0, 1], "text": texts}))
    overlap_by_size_class = Counter(
        key % 64
        for key in np.intersect1d(keys[doc_ids == 0], keys[doc_ids == 1]).tolist()
    )
    assert not n_different or any(
        count > 2**size_class // 8
        for size_class, count in overlap_by_size_class.items()
    )


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    rng = np.random.default_rng(0)
    hash_sets = [
        rng.integers(2**63, size=size, dtype=np.uint64)
        for size in rng.integers(50, 200, 150)
    ]
    hash_sets += [hashes[: len(hashes) * 19 // 20] for hashes in hash_sets]
    indices = np.arange(len(hash_sets))
    candidates = CountTree(count_vectors(hash_sets, 64), indices).candidates(
        indices, Fraction(9, 10)
    )
    pairs = {
        pair
        for left, right in candidates
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    }
    assert {(i, i + 150) for i in range(150)} <= pairs
    assert len(pairs) < 700


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (601, 600),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_shared_keys_are_found_within_and_across_batches(spark, like_a_cluster):
    rng = random.Random(0)
    keys_by_doc_id = {
        doc_id: [0, *(rng.randrange(400) for _ in range(rng.randrange(8)))][
            doc_id % 2 :
        ]
        for doc_id in range(90)
    }

    def build_postings(batch):
        pairs = [
            (int(key), row["doc_id"])
            for row in batch.to_pylist()
            for key in 2 * row["text"].split()
        ]
        return np.array([key for key, _ in pairs], np.uint64), np.array(
            [doc_id for _, doc_id in pairs], np.int64
        )

    doc_ids_by_key = {
        key: [doc_id for doc_id, keys in keys_by_doc_id.items() if key in keys]
        for key in range(400)
    }
    expected = [
        (key, doc_id, ids[0])
        for key, ids in doc_ids_by_key.items()
        if len(ids) > 1
        for doc_id in ids
    ]
    documents = create_documents_df(
        spark,
        {doc_id: " ".join(map(str, keys)) for doc_id, keys in keys_by_doc_id.items()},
    )
    assert (
        sorted(find_shared_keys(documents, build_postings, expected=0).collect())
        == expected
    )


def test_shared_keys_handle_same_lowest_doc_id_in_multiple_batches(
    spark, like_a_cluster
):
    def build_postings(batch):
        return np.array([1, *[2] * (len(batch) + 1)], np.uint64), np.array(
            [-1, -1, *batch["doc_id"].to_pylist()]
        )

    shared_keys = find_shared_keys(
        create_documents_df(spark, [""] * 50), build_postings, expected=0
    )
    assert set(shared_keys.collect()) == {(2, doc_id, -1) for doc_id in range(-1, 50)}


def test_job_matches_reference_query(spark, small_dir):
    assert_same_rows(
        jobs.near_duplicate_classes(spark, small_dir),
        run_reference_query("near_duplicate_classes", small_dir),
    )
