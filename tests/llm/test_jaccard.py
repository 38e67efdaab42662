"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from storylake.llm import jaccard, queries, shingles
from storylake.llm.jaccard import cluster_near_duplicates
from tests.llm.corpus import (
    index_by_first_column,
    documents,
    edited,
    generate_prose,
    load_sample_texts,
)


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width=5, threshold_pct=75):
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_pct * (
            len(set_a) + len(set_b) - overlap
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    }


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(
    spark, odd_texts
):
    words = [f"w{n}" for n in range(400)]
    chain = [" ".join(words[n : n + 60]) for n in range(0, 200, 6)]
    at_threshold = [" ".join(words[300:344]), " ".join(words[300:334])]
    below_threshold = [" ".join(words[350:395]), " ".join(words[350:384])]
    short_texts = ["one two", "ONE\ttwo", "two one", "École", "école"]
    texts = [
        *odd_texts,
        edited(odd_texts[-1], 1, 50),
        *chain,
        *at_threshold,
        *below_threshold,
        *short_texts,
    ]
    rows = dict(
        zip(random.Random(2).sample(range(-(2**62), 2**62, 2**50), len(texts)), texts)
    )
    assert index_by_first_column(
        cluster_near_duplicates(documents(spark, rows.items()))
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("width, percent", [(1, 75), (2, 50), (1, 100)])
def test_clusters_dense_overlaps_unresolved_by_leader_comparisons(
    spark, width, percent
):
    rng = random.Random(width)
    alphabet = "abcdefghijklmnopqr" if width == 1 else "abcde"
    rows = {
        n: " ".join(rng.choices(alphabet, k=rng.randint(1, 12))) for n in range(500)
    }
    result_df = cluster_near_duplicates(documents(spark, rows.items()), width, percent)
    assert index_by_first_column(result_df) == brute_force_clusters(
        rows, width, percent
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(7)
    rows = {
        n: " ".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for n in range(200)
    }
    first_id_by_set = {frozenset(text.split()): n for n, text in reversed(rows.items())}
    expected = [
        (*sorted([id_a, id_b]), len(set_a & set_b) / len(set_a | set_b))
        for (set_a, id_a), (set_b, id_b) in combinations(first_id_by_set.items(), 2)
        if 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    ]
    pairs_df, members_df = jaccard.find_similar_pairs(
        documents(spark, rows.items()), width=1
    )
    assert sorted(pairs_df.collect()) == sorted(expected)
    assert index_by_first_column(members_df) == {
        n: (first_id_by_set[frozenset(t.split())],) for n, t in rows.items()
    }


def test_large_cluster_requires_few_comparisons(spark, monkeypatch):
    source = generate_prose(3, 200)
    passage = generate_prose(4, 70)
    pair_counts = []
    rows = {n: edited(source, n, n % 9) for n in range(600)}
    rows |= {n: f"{generate_prose(n, 5 + n % 60)} {passage}" for n in range(600, 900)}
    original_verify = jaccard._GroupedPrefixJoin._verified

    def count_and_verify(self, pairs_df, sets_df):
        pair_counts.append(pairs_df.count())
        return original_verify(self, pairs_df, sets_df)

    monkeypatch.setattr(jaccard._GroupedPrefixJoin, "_verified", count_and_verify)
    assert index_by_first_column(
        cluster_near_duplicates(documents(spark, rows.items()))
    ) == brute_force_clusters(rows)
    assert sum(pair_counts) < 5 * len(rows)


def test_find_shared_shingles_is_exact_with_oversized_buckets(spark):
    rows = {
        n: f"{generate_prose(n % 40, 30)} {generate_prose(n, 10)} {generate_prose(0, 8)}"
        for n in range(120)
    }
    shingle_sets = {n: shingle_set(text) for n, text in rows.items()}
    doc_freq = Counter(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    docs_df = documents(spark, rows.items()).select("doc_id", "text")
    shared_df = shingles.find_shared_shingles(docs_df, 5, total=100, bucket_shingles=10)
    expected = {
        n: (sum(doc_freq[shingle] > 1 for shingle in doc_shingles),)
        for n, doc_shingles in shingle_sets.items()
    }
    assert index_by_first_column(shared_df.groupBy("doc_id").count()) == expected


@pytest.mark.parametrize(
    "rows, expected",
    [([], {}), ([(None, "a"), (2, "a"), (2, "a"), (3, "a")], {2: (1, 2), 3: (1, 2)})],
)
def test_handles_empty_tables_and_duplicate_rows(spark, rows, expected):
    assert (
        index_by_first_column(cluster_near_duplicates(documents(spark, rows)))
        == expected
    )


def test_query_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(load_sample_texts(spark, sample_dir))
    assert index_by_first_column(queries.near_duplicates(spark, sample_dir)) == expected
