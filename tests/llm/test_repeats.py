"""Test repeated-passage removal against brute force, and BWT merging against sorted suffixes."""

import random
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storylake.llm import bwt, queries
from storylake.llm.arrays import lengths_to_offsets
from storylake.llm.repeats import remove_repeats
from tests.llm.corpus import (
    index_by_first_column,
    documents,
    edited,
    generate_prose,
    load_sample_texts,
)

STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=30).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=5), min_size=1, max_size=4)


def brute_force_repeats(texts, window=100):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans, position = [], 0
        for is_removed, run in groupby(removal_mask):
            start = position
            position = position + len(list(run))
            spans += [(start, position)] * is_removed
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (len(data), spans, deduplicated)
    return result


@settings(deadline=None, database=None)
@given(SHARDS, st.integers(1, 40))
def test_bwt_merge_produces_sorted_suffixes_and_lcp_array(shards, depth):
    transforms = [
        bwt.transform(
            np.frombuffer(b"".join(shard), np.uint8),
            lengths_to_offsets(list(map(len, shard))),
        )
        for shard in shards
    ]
    strings = [string for shard in shards for string in shard]
    suffixes = [string[n:] for string in strings for n in range(len(string) + 1)]
    merged = bwt.merge(transforms, depth)
    lengths = np.array(list(map(len, strings)))
    positions = merged.positions(lengths_to_offsets(lengths + 1)[1:] - 1, lengths)
    prefixes = [suffixes[position][:depth] for position in positions[merged.interleave]]
    assert prefixes == sorted(suffix[:depth] for suffix in suffixes)
    assert merged.common.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def test_handles_edge_case_texts_duplicates_and_boundary_repeats(spark, odd_texts):
    source = generate_prose(1, 900)
    long_text = odd_texts[-1]
    ascii_text = source.replace("ç", "c")
    cross_chunk_text = long_text.encode()[2**20 - 300 : 2**20 + 300].decode(
        errors="ignore"
    )
    texts = [
        *odd_texts,
        *[
            ascii_text,
            ascii_text,
            edited(ascii_text, 2, 9),
            ascii_text + ascii_text,
            cross_chunk_text,
            long_text[-150:],
        ],
        *[
            f"<{ascii_text[50:149]}>",
            f"<{ascii_text[50:150]}>",
            "q" + ascii_text[:60],
            ascii_text[60:120] + "q",
        ],
        *[
            (random.Random(n).randbytes(n).hex() * 100)[: 100 + 2 * n]
            for n in range(1, 50)
        ],
    ]
    rows = dict(zip(random.Random(3).sample(range(-50, 50), len(texts)), texts))
    assert index_by_first_column(
        remove_repeats(documents(spark, rows.items()))
    ) == brute_force_repeats(rows)


@pytest.mark.parametrize("window", [8, 30, 100])
def test_skewed_anchors_and_small_shards_do_not_affect_results(spark, window):
    passage = generate_prose(4, 60)
    rng = random.Random(5)
    rows = {
        n: f"{generate_prose(n, n % 9)} {passage[n % 40 :]} {generate_prose(-n, n % 7)}"
        for n in range(150)
    }
    rows |= {n: "".join(rng.choices("ab", [9, 1], k=400)) for n in range(150, 170)}
    rows |= {n: "z" * (n - 75) for n in range(170, 200)}
    result_df = remove_repeats(
        documents(spark, rows.items()), window, 500, crowded_bytes=1000
    )
    assert index_by_first_column(result_df) == brute_force_repeats(rows, window)


def test_drops_null_ids_and_deduplicates_by_doc_id(spark):
    text = generate_prose(6, 80)
    rows = [(None, text), (1, text), (1, text), (1, None), (2, text)]
    assert index_by_first_column(
        remove_repeats(documents(spark, rows))
    ) == brute_force_repeats({1: text, 2: text})


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_on_sample_data(spark, sample_dir):
    expected = {
        doc_id: (
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in brute_force_repeats(
            load_sample_texts(spark, sample_dir)
        ).items()
    }
    assert (
        index_by_first_column(queries.repeated_passages(spark, sample_dir)) == expected
    )
