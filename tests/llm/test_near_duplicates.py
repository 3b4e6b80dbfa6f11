"""Test that near-duplicate clusters match brute force and that MinHash signatures are unbiased."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import create_documents_df, random_words, read_sample_column
from tests.support.results import collect_by_key
from voltlake.llm import bag_minhash
from voltlake.llm.bag_minhash import Bags, compute_signatures
from voltlake.llm.components import connected_components
from voltlake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from voltlake.llm.queries import near_duplicate_classes


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def brute_force_clusters(texts: dict) -> dict:
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    pairs = itertools.combinations(sorted(bags, key=sizes.get), 2)
    candidate_pairs = ((a, b) for a, b in pairs if 5 * sizes[a] >= 4 * sizes[b])
    edges = (
        (a, b) for a, b in candidate_pairs if weighted_jaccard(bags[a], bags[b]) >= 0.8
    )
    return reference_connected_components(bags, edges)


def make_near_duplicate_texts() -> dict:
    """Generate near-threshold variants, a chain of sliding windows, and texts sharing a passage."""
    rng = random.Random(1)
    base_words = random_words("base", 150)
    chain_words = random_words("drift", 400)
    texts = [chain_words[start : start + 100] for start in range(0, 300, 9)]
    for n in range(80):
        edit_positions = set(rng.sample(range(150), rng.randint(1, 5)))
        texts.append(
            [
                f"x{n}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            ]
        )
    texts += [
        random_words("passage", 70) + random_words(n, rng.randint(6, 40))
        for n in range(150)
    ]
    rng.shuffle(texts)
    return {n: " ".join(words) for n, words in enumerate(texts)}


@pytest.mark.parametrize(
    "one, other",
    [((1, 1, 1), (1, 1, 0)), ((7, 3, 1), (5, 6, 1)), ((900, 1, 40), (300, 2, 41))],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    weights = np.array([*one, *other])
    elements = np.array([11, 22, 33] * 2, np.uint64)
    bags = Bags(
        elements[weights > 0],
        weights[weights > 0],
        np.count_nonzero([one, other], axis=1),
    )
    left_signature, right_signature = compute_signatures(bags, 20_000)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.015
    )


def test_signature_is_independent_of_limit_and_batching(monkeypatch):
    texts = ["", "a b", "echo " * 500, " ".join(random_words(1, 300) * 3)]
    batched = compute_signatures(Bags.of_shingles(texts, 5), 64)
    monkeypatch.setattr(bag_minhash, "LIMIT_MARGIN", -3.5)
    unbatched = np.vstack(
        [compute_signatures(Bags.of_shingles([text], 5), 64) for text in texts]
    )
    assert np.isfinite(batched).all()
    np.testing.assert_allclose(unbatched, batched, rtol=1e-12)


def test_connected_components_of_shuffled_chain_and_star_graph(spark, either_path):
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_by_key(result_df, "node", "root") == {
        n: root for n, root in expected.items() if n != root
    }


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    actual = collect_by_key(
        near_duplicate_classes(spark, sample_dir), "doc_id", "class_id"
    )
    assert actual == brute_force_clusters(texts)


@pytest.mark.parametrize(
    "block_weight", [100_000, 1_500], ids=["whole buckets", "blocks"]
)
def test_hot_buckets_match_brute_force(spark, either_path, block_weight):
    texts = make_near_duplicate_texts()
    documents_df = create_documents_df(spark, list(texts.items()))
    result_df = find_near_duplicates(
        documents_df, SimilarityConfig(block_weight=block_weight)
    )
    assert collect_by_key(result_df, "doc_id", "class_id") == brute_force_clusters(
        texts
    )


def test_handles_edge_case_rows(spark, either_path):
    long_doc_words = random_words("long", 100_000)
    repeated_words = random_words("verse", 20)
    threshold_words = random_words("edge", 54)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "two words"),
        (4, "TWO\twords"),
        (5, "other words"),
        (5, "other words"),
        (None, "other words"),
        (6, " ".join(long_doc_words)),
        (7, " ".join(["changed", *long_doc_words[9000:]])),
        (8, " ".join(long_doc_words[:70_000])),
        # The same set of shingles, but with different counts.
        (9, " ".join(repeated_words * 2)),
        (10, " ".join(repeated_words * 6)),
        # Exactly at the threshold: 40 of 50 shingles.
        (11, " ".join(threshold_words)),
        (12, " ".join(threshold_words[:44])),
    ]
    expected_clusters = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (6, 6),
        (7, 6),
        (8, 8),
        (9, 9),
    ]
    expected_clusters += [(10, 10), (11, 11), (12, 11)]
    actual = sorted(
        map(tuple, find_near_duplicates(create_documents_df(spark, rows)).collect())
    )
    assert actual == [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected_clusters
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
