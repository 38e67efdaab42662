"""Test WAND retrieval against exhaustive scoring, and leak detection on synthetic documents."""

import numpy as np
import pytest

from storylake.llm import queries, wand
from storylake.llm.decontamination import completion_items, find_leaks, flag_documents
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    index_by_first_column,
    documents,
    edited,
    generate_prose,
    load_sample_texts,
    table,
)

# Synthetic benchmark items.
ITEMS = [
    (n, generate_prose(1000 + n, 12 + n), generate_prose(2000 + n, 6))
    for n in range(40)
]


def make_items_df(spark, rows):
    return table(spark, rows, "item_id long, question string, answer string")


def embed_in_prose(passage, seed):
    return f"{generate_prose(seed, seed % 130)} {passage} {generate_prose(-seed - 1, seed % 70)}"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 5])
def test_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(wand, "CURSORS_AT_ONCE", 2000)
    rng = np.random.default_rng(1)
    impacts = rng.random((150, 100)) * (rng.random((150, 100)) < 0.08)
    impacts /= impacts.sum(axis=0)
    query_matrix = rng.random((200, 150)) < rng.random((200, 1)) / 2
    terms, entries = np.nonzero(impacts)
    index = wand.BlockMaxIndex(
        terms.astype(np.uint64), entries, impacts[terms, entries]
    )
    query_ids, query_terms = np.nonzero(query_matrix)
    term_ids = index.term_numbers(query_terms.astype(np.uint64))
    hits = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    actual = {(q, e): score for batch in hits for q, e, score in zip(*batch)}
    scores = query_matrix @ impacts
    expected = {(q, e): scores[q, e] for q, e in np.argwhere(scores >= threshold)}
    assert actual == pytest.approx(expected)


def test_detects_leaks_at_any_position_without_false_positives(spark, odd_texts):
    long_item = (50, generate_prose(3000, 10), generate_prose(3001, 400))
    cjk_item = (51, "日本で一番高い山は何ですか", "富士山")
    (_, question, answer), long_text = ITEMS[30], odd_texts[-1]
    contaminated = {n: (embed_in_prose(f"{q} {a}", 7 * n), n) for n, q, a in ITEMS}
    contaminated |= {
        100: (f"{question} {answer}".upper().replace(" ", ",\n"), 30),
        101: (embed_in_prose(edited(f"{question} {answer}", 1, 2), 101), 30),
        102: (embed_in_prose(question, 102), 30),
        103: (f"{long_text} {question} {answer}", 30),
        104: (embed_in_prose(long_item[1], 104), 50),
        105: (embed_in_prose(long_item[2], 105), 50),
        106: ("問題：日本で一番高い山は何ですか？答え：富士山。", 51),
    }
    clean_texts = [
        *odd_texts,
        " ".join(sorted(question.split())),
        embed_in_prose(answer, 9),
    ]
    clean_texts += [generate_prose(n, 500) for n in range(50)]
    rows = [(n, text) for n, (text, _) in contaminated.items()] + list(
        enumerate(clean_texts, 200)
    )
    docs_df = documents(spark, rows)
    items_df = make_items_df(spark, [*ITEMS, long_item, cjk_item])
    leaks_df = find_leaks(docs_df, items_df)
    actual = index_by_first_column(leaks_df)
    assert {n: leak[0] for n, leak in actual.items()} == {
        n: i for n, (_, i) in contaminated.items()
    }
    assert (
        actual[100][1:] == (1, 1, 1)
        and actual[102][2:] == (1, 0)
        and actual[105][2:] == (0, 1)
    )
    flags = index_by_first_column(
        flag_documents(docs_df, leaks_df).select("doc_id", "contaminated")
    )
    assert flags == {n: (n in contaminated,) for n, _ in rows}
    assert_same_rows(find_leaks(docs_df, items_df, shard_words=700), leaks_df)


def test_handles_nulls_short_items_and_duplicate_rows(spark):
    question = generate_prose(1, 20)
    answer = generate_prose(2, 20)
    items = [(1, question, None)] * 2 + [
        (None, None, answer),
        (3, None, None),
        (4, "ba ko", ""),
    ]
    rows = [(1, question), (1, question), (None, question), (2, answer), (3, "ba ko")]
    leaks_df = find_leaks(documents(spark, rows), make_items_df(spark, items))
    assert index_by_first_column(leaks_df) == {
        1: (1, 1, 1, None),
        2: (None, 1, None, 1),
    }


@pytest.mark.parametrize(
    "rows, items", [([], ITEMS), ([(1, "text")], []), ([(1, None)], ITEMS)]
)
def test_empty_tables(spark, rows, items):
    assert find_leaks(documents(spark, rows), make_items_df(spark, items)).count() == 0


def test_completion_items_use_last_sentence_as_answer(spark):
    texts = [(1, "A. B?\nC d. "), (2, "Only one."), (3, None)]
    items_df = table(spark, texts, "item_id long, text string")
    expected = {1: ("A. B?\n", "C d. "), 2: ("Only one.", ""), 3: (None, None)}
    assert index_by_first_column(completion_items(items_df)) == expected


def test_query_on_sample_data(spark, sample_dir):
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = load_sample_texts(spark, sample_dir)
    exact_matches = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    snippets = [
        item[n : n + 40] for item in items for n in range(0, len(item) - 40, 20)
    ]
    partial_matches = {
        n for n, text in texts.items() if any(snippet in text for snippet in snippets)
    }
    flags = index_by_first_column(queries.benchmark_leaks(spark, sample_dir))
    assert flags.keys() == texts.keys()
    assert (
        set()
        < exact_matches
        <= {n for n, row in flags.items() if row[0]}
        <= partial_matches
    )
