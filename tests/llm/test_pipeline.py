"""Test that each pipeline stage filters out exactly the documents it targets."""

import pytest

import corpus_pipeline
from storylake.sources.scratch import materialize
from tests.llm.corpus import documents, edited, generate_prose, table

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_prose(500, 30)
CLEAN_DOCS = {n: generate_prose(n, 150) for n in range(80)} | {
    80: generate_prose(80, 100_000),
    81: None,
}
NOISY_UPPERCASE_DOCS = {
    n: generate_prose(n, 150).upper().replace(" ", "!! ") for n in range(100, 120)
}
EXACT_DUPLICATES = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[2].replace(" ", "", 1), 202: ""}
NEAR_DUPLICATES = {300: edited(CLEAN_DOCS[3], 1, 2), 301: edited(CLEAN_DOCS[3], 2, 2)}
CONTAMINATED_DOCS = {
    400: f"{generate_prose(400, 90)} {BENCHMARK_ITEM} {generate_prose(401, 90)}"
}
ROWS = (
    CLEAN_DOCS
    | NOISY_UPPERCASE_DOCS
    | EXACT_DUPLICATES
    | NEAR_DUPLICATES
    | CONTAMINATED_DOCS
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | NOISY_UPPERCASE_DOCS]
    dirty_rows = [*ROWS.items(), (5, CLEAN_DOCS[5]), (None, generate_prose(600, 50))]
    documents(spark, dirty_rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_targeted_rows_and_leaves_others_unchanged(spark, corpus_dir):
    docs_df, expected = spark.read.parquet(f"{corpus_dir}/documents.parquet"), dict(
        ROWS
    )
    schema = docs_df.schema
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES,
        [NOISY_UPPERCASE_DOCS, EXACT_DUPLICATES, NEAR_DUPLICATES, CONTAMINATED_DOCS],
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected = {n: text for n, text in expected.items() if n not in dropped}
        assert docs_df.schema == schema
        assert sorted(docs_df.select("doc_id", "text").collect()) == sorted(
            expected.items()
        )


def test_pipeline_tokenizes_clean_documents(spark, corpus_dir):
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    has_tokens = {row.doc_id: row.n_tokens > 0 for row in encoded}
    assert has_tokens == {n: bool(text) for n, text in CLEAN_DOCS.items()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, corpus_dir, name, stage):
    assert stage(spark, documents(spark, []), corpus_dir).count() == 0
