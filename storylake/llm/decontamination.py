"""Detect training documents that contain benchmark items.

Each corpus passage is queried against a BM25 index of the items. Candidates that score above a
threshold are then verified by the document's n-gram overlap with the question and the answer. The
index is broadcast so that the search does not shuffle document text.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    substr,
)
from pyspark.sql.types import StructType

from storylake.llm import benchmark_index
from storylake.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from storylake.llm.benchmark_index import (
    ENTRY_WORDS,
    IndexShard,
    build_index_shards,
    tokenize_for_search,
)
from storylake.llm.documents import select_texts_with_unique_ids
from storylake.llm.runtime import map_batches, working_tables
from storylake.llm.words import TokenizedTexts, hash_strings, hash_ngrams
from storylake.sources.literals import create_literal_df
from storylake.sources.scratch import materialize

LEAK_SCHEMA = "doc_id long, item_id long, bm25_share double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    An item is a candidate if a passage scores at least ``bm25_share`` of the item's score against
    itself. A word of the item is covered if it is in an n-gram of ``run_words`` words that also
    occurs in the document; a shorter question or answer must match in full. A candidate is a leak
    if at least ``min_words`` words are covered and coverage reaches either ``item_overlap`` for the
    question and answer combined or ``question_overlap`` for the question alone. Items shorter than
    ``min_words`` are too generic to be evidence of contamination.
    """

    bm25_share: float = 0.35
    run_words: int = 5
    min_words: int = 8
    item_overlap: float = 0.5
    question_overlap: float = 0.8


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = benchmark_index.SHARD_WORDS,
) -> DataFrame:
    """Return one row per document and leaked item, with its match scores.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. Matching ignores case,
    punctuation and whitespace. Null texts, questions and answers are treated as empty, and an empty
    question or answer has a null overlap. Texts and items are never truncated. Duplicate items
    count once, items with a null id are reported with a null id, and documents are deduplicated by
    ``deduplicate_by_id``. The corpus is scanned once per ``shard_words`` words of benchmark text.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = documents.sparkSession
    texts = select_texts_with_unique_ids(documents).withColumn(
        "text", make_valid_utf8("text")
    )
    leak_dfs = [create_literal_df(spark, [], StructType.fromDDL(LEAK_SCHEMA))]
    with working_tables(spark) as store:
        for shard in build_index_shards(items, rule.min_words, store, shard_words):
            broadcast_shard = spark.sparkContext.broadcast(shard)
            search = partial(_search_batch, shard=broadcast_shard, rule=rule)
            leak_dfs.append(store(map_batches(texts, search, LEAK_SCHEMA)))
            broadcast_shard.destroy()
        return materialize(reduce(DataFrame.union, leak_dfs))


def flag_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, ``n_items`` count and best match for each ``doc_id``."""
    match = struct("bm25_share", "question_overlap", "answer_overlap", "item_id")
    summary = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max(match).alias("best")
    )
    doc_ids = documents.select("doc_id").dropna().distinct()
    return doc_ids.join(summary, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def completion_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer. The answer is the last sentence, if it has several."""
    question = regexp_extract("text", r"(?s)^.*[.?!]\s+(?=\S)|^.*", 0)
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _search_batch(batch: pa.RecordBatch, shard: Broadcast, rule: LeakRule):
    words = tokenize_for_search(batch["text"])
    items = shard.value.items
    vocab_hashes = hash_strings(words.vocabulary)
    leaks = []
    for doc, scores in _retrieve_candidates(
        words, vocab_hashes, shard.value, rule.bm25_share
    ).items():
        ngrams = _NgramIndex(
            vocab_hashes[words.indices[words.offsets[doc] : words.offsets[doc + 1]]]
        )
        for row, score in scores.items():
            question_mask, answer_mask = (
                ngrams.covers(
                    items[column][row].values.to_numpy().view(np.uint64), rule.run_words
                )
                for column in ("question", "answer")
            )
            item_mask = np.append(question_mask, answer_mask)
            overlaps = [
                mask.mean() if len(mask) else None
                for mask in (question_mask, answer_mask)
            ]
            if item_mask.sum() >= rule.min_words and (
                item_mask.mean() >= rule.item_overlap
                or (overlaps[0] or 0) >= rule.question_overlap
            ):
                ids = batch["doc_id"][doc].as_py(), items["item_id"][row].as_py()
                leaks.append((*ids, round(score, 6), *overlaps))
    return list(zip(*leaks)) or [()] * len(LEAK_SCHEMA.split(","))


def _retrieve_candidates(
    words: TokenizedTexts, vocab_hashes: np.ndarray, shard: IndexShard, threshold: float
) -> dict[int, dict[int, float]]:
    """Return the best passage score of each candidate, keyed by document index and then item row.

    Passages are sliding windows of ``2 * ENTRY_WORDS`` words with a stride of ``ENTRY_WORDS``, so
    any span that an index entry could match is fully contained in at least one passage.
    """
    lengths = np.diff(words.offsets)
    passage_counts = np.maximum(-(-lengths // ENTRY_WORDS) - 1, 1)
    terms = shard.index.term_numbers(vocab_hashes)[words.indices]
    known_positions = np.flatnonzero(terms >= 0)
    terms = terms[known_positions]
    doc_indices = lengths_to_parent_indices(lengths)[known_positions]
    strides = (known_positions - words.offsets[doc_indices]) // ENTRY_WORDS
    passages = lengths_to_offsets(passage_counts)[doc_indices] + strides
    is_leading = strides < passage_counts[doc_indices]
    is_trailing = strides > 0
    queries = np.append(passages[is_leading], passages[is_trailing] - 1)
    hits = shard.index.search(
        queries, np.append(terms[is_leading], terms[is_trailing]), threshold
    )

    passage_docs = lengths_to_parent_indices(passage_counts)
    best_scores = {}
    for passages, entries, scores in hits:
        for doc, row, score in zip(
            passage_docs[passages], shard.rows[entries], scores, strict=True
        ):
            doc_scores = best_scores.setdefault(doc, {})
            doc_scores[row] = max(doc_scores.get(row, 0), score)
    return best_scores


class _NgramIndex:
    """Sorted n-gram hashes for one document, computed lazily and cached per n-gram size."""

    def __init__(self, words: np.ndarray):
        self._words, self._by_width = words, {}

    def covers(self, query: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the words in ``query`` that are in an n-gram shared with the document."""
        width = min(ngram_size, len(query))
        if not 0 < width <= len(self._words):
            return np.zeros(len(query), bool)
        if width not in self._by_width:
            self._by_width[width] = np.sort(hash_ngrams(self._words, width))
        doc_ngrams = self._by_width[width]
        query_ngrams = hash_ngrams(query, width)
        matches = (
            doc_ngrams.take(np.searchsorted(doc_ngrams, query_ngrams), mode="clip")
            == query_ngrams
        )
        return np.convolve(matches, np.ones(width)) > 0
