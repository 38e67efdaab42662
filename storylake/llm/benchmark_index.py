"""A BM25 index of benchmark items, built in Spark and returned in shards of bounded size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    when,
)

from storylake.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from storylake.llm.runtime import map_batches
from storylake.llm.wand import BlockMaxIndex
from storylake.llm.words import TokenizedTexts, split_words
from storylake.operators.ordered import with_prefix_sums
from storylake.sources.scratch import Materializer

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
ENTRY_WORDS = 48
SHARD_WORDS = 2**19


class IndexShard(NamedTuple):
    """One index shard, where ``rows[n]`` maps entry ``n`` of ``index`` to its row in ``items``."""

    index: BlockMaxIndex
    rows: np.ndarray
    items: pa.Table


def tokenize_for_search(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric terms, or characters for scripts without spaces."""
    tokens = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(tokens.vocabulary, "NFKD"))
    cleaned = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " ")
    unspaced_script_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    subtokens = split_words(
        pc.replace_substring_regex(cleaned, unspaced_script_pattern, r" \0 ")
    )
    counts = np.diff(subtokens.offsets)[tokens.indices]
    indices = subtokens.indices[
        concat_ranges(subtokens.offsets[tokens.indices], counts)
    ]
    return TokenizedTexts(
        subtokens.vocabulary, indices, lengths_to_offsets(counts)[tokens.offsets]
    )


def build_index_shards(
    items: DataFrame,
    min_words: int,
    materialize: Materializer,
    shard_words: int = SHARD_WORDS,
) -> Iterator[IndexShard]:
    """Index all items with at least ``min_words`` words, yielding one shard at a time.

    A shard has at most ``shard_words`` words, excluding its last item. Term statistics are
    computed over the whole benchmark, so sharding does not affect scores.
    """
    text_columns = [
        coalesce(name, lit("")).alias(name) for name in ("question", "answer")
    ]
    distinct_df = items.select(
        col("item_id").cast("long").alias("item_id"), *text_columns
    ).distinct()
    schema = "item_id long, question array<long>, answer array<long>"
    hashed_df = map_batches(distinct_df, _hash_items, schema)
    word_count = size("question") + size("answer")
    numbered_df = hashed_df.filter(word_count >= min_words).withColumn(
        "row", monotonically_increasing_id()
    )
    offsets_df = with_prefix_sums(
        materialize(numbered_df), [], ["row"], words_before=word_count
    )
    items = materialize(
        offsets_df.withColumn("shard", floor(col("words_before") / shard_words))
    )
    postings = materialize(_postings(_entries(items, min_words)))
    for (shard,) in items.select("shard").distinct().collect():
        in_shard = col("shard") == shard
        yield _build_shard(
            items.filter(in_shard).toArrow(), postings.filter(in_shard).toArrow()
        )


def _hash_items(batch: pa.RecordBatch):
    tokenized = tokenize_for_search(batch["question"]), tokenize_for_search(
        batch["answer"]
    )
    return batch["item_id"], *(
        list_array(t.hashes().view(np.int64), t.offsets) for t in tokenized
    )


def _entries(items: DataFrame, min_words: int) -> DataFrame:
    """Split each item into index entries: overlapping windows short enough to fit in a passage.

    A question shorter than its answer is also indexed separately, so it can match on its own.
    """
    length = size("question")
    question_only = when(
        (length >= min_words) & (length < size("answer")), col("question")
    )
    views = array_compact(array(concat("question", "answer"), question_only))
    last_start = greatest(size("words") - ENTRY_WORDS, lit(0))
    starts = array_union(
        sequence(lit(0), last_start, lit(ENTRY_WORDS // 2)), array(last_start)
    )
    return (
        items.select("shard", "row", posexplode(views).alias("view", "words"))
        .withColumn("start", explode(starts))
        .withColumn("words", F.slice("words", col("start") + 1, ENTRY_WORDS))
        .withColumn("length", size("words"))
    )


def _postings(entries: DataFrame) -> DataFrame:
    """Compute each term's ``impact``: its BM25 score normalized by the entry's self-match score."""
    num_entries, mean_length = entries.agg(count("*"), avg("length")).first()
    entry_keys = ["shard", "length", "row", "view", "start"]
    term_freqs = (
        entries.select(*entry_keys, explode("words").alias("term"))
        .groupBy(*entry_keys, "term")
        .count()
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("entries"))
    idf = log1p((num_entries - col("entries") + 0.5) / (col("entries") + 0.5))
    length_norm = K1 * (1 - B + B * col("length") / lit(mean_length))
    score = idf * col("count") * (K1 + 1) / (col("count") + length_norm)
    impact = score / F.sum(score).over(Window.partitionBy(*entry_keys))
    return term_freqs.join(doc_freqs, "term").select(
        *entry_keys, "term", impact.alias("impact")
    )


def _build_shard(items: pa.Table, postings: pa.Table) -> IndexShard:
    # Similar-length entries have similar impacts, so ordering ids by length tightens block maxima.
    keys = np.column_stack(
        [postings[name] for name in ("length", "row", "view", "start")]
    )
    entries, entry_ids = np.unique(keys, axis=0, return_inverse=True)
    terms = postings["term"].to_numpy().view(np.uint64)
    index = BlockMaxIndex(terms, entry_ids.ravel(), postings["impact"].to_numpy())
    items = items.sort_by("row")
    return IndexShard(
        index, np.searchsorted(items["row"].to_numpy(), entries[:, 1]), items
    )
