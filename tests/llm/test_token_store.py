"""Test that token ids round-trip losslessly through grammar compression and token files."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storylake.llm import grammar, queries, word_cache
from storylake.llm.token_file import TokenFileReader
from storylake.llm.token_store import read_document, read_token_store, write_token_store
from tests.llm.corpus import index_by_first_column, documents, load_sample_texts


def build_token_stream(texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    stream = {}
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        stream[doc_id] = (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    return stream


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1),
    st.integers(1, 30),
    st.data(),
)
def test_deserialized_grammar_expands_any_range_to_original_ids(
    pattern, num_repeats, data
):
    ids = np.array(pattern * num_repeats, "<u4")
    deserialized = grammar.Grammar.from_bytes(grammar.compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert deserialized.expand().tolist() == ids.tolist()
    assert deserialized.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_most_frequent_overlapping_pair_is_merged_first():
    ids = [n for k in range(10) for n in (1, 2, 3, 10 + k)]
    ids += [n for k in range(5) for n in (2, 3, 30 + k)]
    rules = grammar.compress(np.array(ids))
    assert list(zip(rules.lefts, rules.rights, rules.lengths)) == [
        (2, 3, 2),
        (1, 35, 3),
    ]


def test_repeats_compress_into_nested_rules():
    rules = grammar.compress(np.tile(np.random.default_rng(1).permutation(500), 40))
    assert len(rules.sequence) < 100 and rules.lengths.max() >= 250


def test_token_store_round_trips_edge_case_texts(
    spark, tmp_path, word_tokenizer, odd_texts
):
    rng = random.Random(1)
    fragments = [*" \t\n\n.,'sAΣ1é!́  漢", "  ", "<|endoftext|>"]
    texts = odd_texts + ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = dict(zip(rng.sample(range(-999, 999, 2), len(texts)), texts))
    store_dir = f"{tmp_path}/a b"
    write_token_store(
        documents(spark, rows.items()), store_dir, word_tokenizer, 2, shard_tokens=1000
    )
    expected = build_token_stream(rows, word_tokenizer)
    assert index_by_first_column(read_token_store(spark, store_dir)) == expected
    for doc_id in list(rows)[: len(odd_texts) : 3]:
        assert read_document(spark, store_dir, doc_id).tobytes() == expected[doc_id][2]
    with pytest.raises(KeyError):
        read_document(spark, store_dir, 0)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), store_dir, word_tokenizer, 2)


@pytest.mark.parametrize(
    "rows, texts", [([], {}), ([(None, "x"), (1, "a"), (1, "b"), (1, "b")], {1: "b"})]
)
def test_handles_empty_tables_and_duplicate_rows(
    spark, tmp_path, word_tokenizer, rows, texts
):
    write_token_store(documents(spark, rows), f"{tmp_path}/store", word_tokenizer, 2)
    stored_df = read_token_store(spark, f"{tmp_path}/store")
    assert index_by_first_column(stored_df) == build_token_stream(texts, word_tokenizer)


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(bytes(100)))


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 20)
    cache = word_cache.WordCache(
        lambda words: pa.array([bytes([len(w), 0, 0, 0]) for w in words])
    )
    for _ in range(3):
        ids, offsets = cache.encode(pa.array(["a bb  c", "", "bb a"]))
        assert (ids.tolist(), offsets.tolist()) == ([1, 4, 2, 2, 2], [0, 3, 3, 5])


def test_query_on_sample_data(spark, sample_dir, word_tokenizer):
    stream = build_token_stream(load_sample_texts(spark, sample_dir), word_tokenizer)
    expected = {
        doc_id: (start, n, zlib.crc32(ids))
        for doc_id, (start, n, ids) in stream.items()
    }
    assert (
        index_by_first_column(queries.token_store_round_trip(spark, sample_dir))
        == expected
    )
