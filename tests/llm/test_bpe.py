"""Test the backtracking BPE encoder and the decoder against the tokenizers library and naive BPE."""

import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from storylake.llm import bpe, queries
from tests.llm.corpus import index_by_first_column, documents, load_sample_texts, table


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def merge_in_order(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    encoder = bpe.BacktrackingEncoder(
        {token: i for i, token in enumerate(tokens)}, merges
    )
    for _ in range(200):
        word = "".join(rng.choices(tokens, k=rng.randint(0, 8)))
        assert [tokens[i] for i in encoder.encode(word)] == merge_in_order(word, merges)


def test_edge_case_texts_match_reference_and_round_trip(
    spark, byte_tokenizer, odd_texts
):
    rng = random.Random(1)
    fragments = [*" \t\n\n.,'sa1é!  ​漢", "  ", "'ll", "<|endoftext|>"]
    texts = odd_texts + ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts.append("".join(rng.choices("abcdefgh", k=50_000)))
    reference_tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected_ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    encoded_df = bpe.encode(documents(spark, enumerate(texts)), byte_tokenizer)
    assert index_by_first_column(encoded_df) == {
        i: (len(ids), pack_token_ids(ids)) for i, ids in enumerate(expected_ids)
    }
    decoded = index_by_first_column(
        bpe.decode(encoded_df, byte_tokenizer).select("doc_id", "text")
    )
    assert decoded == {i: (text or "",) for i, text in enumerate(texts)}


def test_decode_matches_reference_for_random_ids(spark, byte_tokenizer):
    rng = random.Random(2)
    reference_tokenizer = Tokenizer.from_file(byte_tokenizer)
    sequences = [rng.choices([*range(400), 50256, 60000], k=20) for _ in range(200)]
    rows = [
        (-1, None, "old"),
        *((i, pack_token_ids(ids), "old") for i, ids in enumerate(sequences)),
    ]
    encoded_df = table(spark, rows, "doc_id long, token_ids binary, text string")
    expected = dict(
        enumerate(
            zip(reference_tokenizer.decode_batch(sequences, skip_special_tokens=False))
        )
    )
    decoded_df = bpe.decode(encoded_df, byte_tokenizer).select("doc_id", "text")
    assert index_by_first_column(decoded_df) == expected | {-1: ("",)}


def test_encodes_rows_with_null_or_duplicate_ids(spark, byte_tokenizer):
    docs_df = documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
    assert [row.n_tokens for row in bpe.encode(docs_df, byte_tokenizer).collect()] == [
        2,
        2,
        2,
    ]
    assert queries.compute_round_trip_digests(documents(spark, [])).count() == 0


def test_rejects_unsupported_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        bpe.encode(documents(spark, []), word_tokenizer)


def test_round_trip_query_matches_reference_on_sample_data(
    spark, sample_dir, byte_tokenizer
):
    reference_tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = {}
    for doc_id, text in load_sample_texts(spark, sample_dir).items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(data).hexdigest() for data in (pack_token_ids(ids), text.encode())
        )
        expected[doc_id] = (len(ids), *digests)
    assert index_by_first_column(queries.bpe_round_trip(spark, sample_dir)) == expected
