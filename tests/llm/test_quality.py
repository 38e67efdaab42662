"""Test FTRL against a reference implementation, and the classifier on held-out documents."""

import math
import zlib

import numpy as np
from pyspark.sql.functions import col, when

from storylake.llm import quality, queries
from tests.llm.corpus import index_by_first_column, documents, generate_prose, table


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, label int")


def make_synthetic_corpus(ids):
    """Return (id, text) rows with clean prose for even ids and noisy uppercase for odd ids."""
    return [
        (
            n,
            (
                generate_prose(n, 60).upper().replace(" ", "!! ")
                if n % 2
                else generate_prose(n, 60)
            ),
        )
        for n in ids
    ]


def test_ftrl_updates_match_reference_implementation():
    params = quality.Hyperparameters(l1=0.3, l2=0.5)
    rng = np.random.default_rng(1)
    accumulators = np.zeros((2, 9))
    z = [0.0] * 9
    n = [0.0] * 9
    for _ in range(100):
        features, values, label = rng.permutation(9)[:4], rng.random(4), rng.integers(2)
        quality.apply_ftrl_update(accumulators, features, values, label, params)
        inverse_rates = [
            (params.beta + math.sqrt(n[i])) / params.alpha + params.l2 for i in range(9)
        ]
        w = [
            (math.copysign(0.3, z[i]) - z[i]) / inverse_rates[i] * (abs(z[i]) > 0.3)
            for i in range(9)
        ]
        p = 1 / (1 + math.exp(-sum(w[i] * x for i, x in zip(features, values))))
        for i, x in zip(features, values):
            g = (p - label) * x
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / params.alpha * w[i]
            )
            n[i] += g * g
    np.testing.assert_allclose(accumulators, [z, n])


def test_model_generalizes_is_partition_invariant_and_round_trips(
    spark, tmp_path, odd_texts
):
    rows = make_synthetic_corpus(range(200))
    labels = [(n, 1 - n % 2) for n in range(200)]
    model = quality.train(
        documents(spark, rows), make_labels_df(spark, labels), max_examples=150
    )
    dirty_docs_df = documents(spark, [*rows, *rows[:50], (None, "x")]).repartition(7)
    dirty_labels_df = make_labels_df(
        spark, [*labels, *labels[:9], (None, 1), (3, None), (999, 0)]
    )
    retrained = quality.train(dirty_docs_df, dirty_labels_df, max_examples=150)
    np.testing.assert_array_equal(retrained.weights, model.weights)

    model.save(spark, f"{tmp_path}/model")
    loaded = quality.QualityModel.load(spark, f"{tmp_path}/model")
    np.testing.assert_array_equal(loaded.weights, model.weights)
    scores = index_by_first_column(
        loaded.score(documents(spark, make_synthetic_corpus(range(200, 300))))
    )
    assert all((score < 0.5) == n % 2 for n, (score,) in scores.items())
    edge_case_rows = loaded.score(
        documents(spark, [(None, text) for text in odd_texts])
    ).collect()
    assert len(edge_case_rows) == len(odd_texts) and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = quality.train(documents(spark, []), make_labels_df(spark, []))
    scores_df = model.score(documents(spark, [(1, None), (2, "a b")]))
    assert index_by_first_column(scores_df) == {1: (0.5,), 2: (0.5,)}
    assert model.score(documents(spark, [])).count() == 0


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    scores = index_by_first_column(queries.document_quality(spark, sample_dir))
    assert all(
        row[0] == (zlib.crc32(str(n).encode()) % 3 == 1) for n, row in scores.items()
    )
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out = {
        row.doc_id: row.quality for row in labels_df.collect() if scores[row.doc_id][0]
    }
    assert np.mean([scores[n][2] == label for n, label in held_out.items()]) >= 0.93

    masked_quality = when(col("doc_id").isin(list(held_out)), 0).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", masked_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert (
        index_by_first_column(queries.compute_quality_scores(docs_df, str(tmp_path)))
        == scores
    )
