"""Test that chunk-based deduplication matches exactly the texts equal up to whitespace."""

import duckdb
import pytest

from storylake.llm import queries, sql
from storylake.llm.exact_dedup import chunk_texts, exact_duplicates
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpus import index_by_first_column, documents, edited, generate_prose


def run_reference_sql(docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        return connection.sql(sql.EXACT_DUPLICATES).to_arrow_table()


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_handles_edge_case_texts_and_fingerprint_collisions(
    spark, odd_texts, fingerprint_bits
):
    whitespace_variants = [text.replace(" ", "\n ") for text in odd_texts if text]
    other_texts = [edited(generate_prose(1, 900), n, 1) for n in range(20)] + [
        generate_prose(n, 3) for n in range(20)
    ]
    texts = [
        *odd_texts,
        *whitespace_variants,
        *odd_texts,
        *other_texts,
        "a b",
        "a b",
        "ab ",
        odd_texts[-1] + "!",
    ]
    docs_df = documents(spark, enumerate(texts))
    assert_same_rows(
        exact_duplicates(docs_df, fingerprint_bits), run_reference_sql(docs_df)
    )


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    text = generate_prose(2, 20_000)
    chunked_df = chunk_texts(
        documents(spark, [(1, text), (2, "new " + text), (3, "x" * 300_000)])
    )
    chunks = {
        n: doc_chunks
        for n, (doc_chunks,) in index_by_first_column(
            chunked_df.select("doc_id", "chunks")
        ).items()
    }
    assert b"".join(chunks[1]) == text.replace(" ", "").encode()
    assert len(chunks[1]) > 40 and len(set(chunks[2]) - set(chunks[1])) <= 2
    assert max(map(len, chunks[3])) <= 2**16
    assert "Python" not in get_executed_plan(chunked_df)


def test_keeps_one_row_per_duplicate_group_and_ranks_null_ids_last(spark):
    docs_df = documents(spark, [(None, "a"), (7, "a"), (7, "a"), (None, "b")])
    result = exact_duplicates(docs_df).drop("text_sha256").collect()
    expected = [
        (None, 7, 3, False),
        (7, 7, 3, True),
        (7, 7, 3, False),
        (None, None, 1, True),
    ]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_query_on_sample_data(spark, sample_dir):
    expected = run_reference_sql(queries.read_table(spark, sample_dir, "documents"))
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)
