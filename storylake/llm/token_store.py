"""Store a corpus as a single token stream in grammar-compressed files with random access.

A store is a directory with one file (see ``token_file``) per range of document ids. Its
``manifest``, a Parquet table that is written last, records each file's start offset in the stream.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from tokenizers import Tokenizer

from storylake.llm import runtime
from storylake.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from storylake.llm.documents import select_texts_with_unique_ids
from storylake.llm.token_file import TokenFileReader, TokenFileWriter
from storylake.llm.word_cache import (
    CUT_CHARACTERS,
    TOKEN_ID,
    WordCache,
    find_word_boundaries,
)
from storylake.operators.ordered import with_prefix_sums
from storylake.sources.scratch import materialize
from storylake.sources.storage import qualify_path
from storylake.sources.task_files import create_file, open_file

SHARD_TOKENS = 2**18
WORDS_PER_CALL = 64
FILE_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_tokens long"
PROBE_TEXT = "It's  one of 12 words, or; more: why?\nSo! It ends.\n\nHere. "


def write_token_store(
    documents: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    eos_token_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize full documents, append ``eos_token_id`` to each and write them in ``doc_id`` order.

    ``store_dir`` must not exist. Any ``tokenizers`` tokenizer that splits on word boundaries is
    supported; it is run without adding special tokens. Null or empty text is stored as just
    ``eos_token_id``, documents are deduplicated with ``deduplicate_by_id``, and empty input
    produces a store with no token files. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_word_splitting(tokenizer_json)
    definition = spark.sparkContext.broadcast(tokenizer_json)
    store_dir = runtime.create_output_dir(spark, store_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]):
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.repair"
        with create_file(f"{store_dir}/{filename}") as stream:
            writer = TokenFileWriter(stream, shard_tokens)
            for batch in chain([first_batch], batches):
                token_ids, offsets = _get_encoder(definition.value).encode(
                    batch["text"]
                )
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
                writer.add(
                    batch["doc_id"].to_numpy(), np.diff(offsets) + 1, ids_with_eos
                )
            file_stats = writer.finish()
        yield [[value] for value in (filename, *file_stats)]

    num_partitions = runtime.get_shuffle_partitions(spark)
    texts = select_texts_with_unique_ids(documents).repartitionByRange(
        num_partitions, "doc_id"
    )
    sorted_texts = texts.sortWithinPartitions("doc_id")
    files = runtime.map_partitions(sorted_texts, write_partition, FILE_SCHEMA)
    manifest = with_prefix_sums(
        materialize(files), [], ["first_doc_id"], start=col("n_tokens")
    )
    manifest.write.parquet(f"{store_dir}/manifest")


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset (``start``), ``n_tokens`` and ``token_ids``.

    Token ids are packed as little-endian unsigned 32-bit integers and include the EOS token.
    """

    def read_files(batches: Iterator[pa.RecordBatch]):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["path"]) as file:
                for doc_ids, offsets, token_ids in TokenFileReader(file).scan():
                    packed = binary_array(token_ids, offsets - offsets[0])
                    yield doc_ids, entry["start"] + offsets[:-1], np.diff(
                        offsets
                    ), packed

    entries = _read_manifest(spark, store_dir).repartitionByRange(
        runtime.get_shuffle_partitions(spark), "path"
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return runtime.map_partitions(entries, read_files, schema)


def read_document(spark: SparkSession, store_dir: str, doc_id: int) -> np.ndarray:
    """Read one document's token ids without decompressing others. Raises ``KeyError`` if absent."""
    in_range = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
    if entry := _read_manifest(spark, store_dir).filter(in_range).first():
        with open_file(entry.path) as file:
            reader = TokenFileReader(file)
            doc_index = np.searchsorted(reader.doc_ids, doc_id)
            if reader.doc_ids[doc_index] == doc_id:
                return reader.read(*reader.offsets[doc_index : doc_index + 2])
    raise KeyError(doc_id)


def _read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    entries = spark.read.schema(f"{FILE_SCHEMA}, start long").parquet(
        f"{store_dir}/manifest"
    )
    return entries.withColumn(
        "path", concat(lit(f"{qualify_path(spark, store_dir)}/"), "file")
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer with truncation, padding and post-processing disabled.

    Post-processing could add special tokens or trim token offsets.
    """
    config = json.loads(definition) | dict.fromkeys(
        ["truncation", "padding", "post_processor"]
    )
    return Tokenizer.from_str(json.dumps(config))


def _batch_words(words: list[str]) -> Iterator[list[str]]:
    """Yield batches of words that can be encoded as one string, which is faster than one by one."""
    batch = []
    for word in words:
        has_word_boundary = word[0] == " " and word[1:2].strip()
        if batch and (len(batch) == WORDS_PER_CALL or not has_word_boundary):
            yield batch
            batch = []
        batch.append(word)
    yield batch


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCache:
    tokenizer = _load_tokenizer(definition)

    def encode_words(words: list[str]) -> pa.Array:
        token_ids, token_starts, char_offset = [], [], 0
        for text in map("".join, _batch_words(words)):
            encoding = tokenizer.encode(text, add_special_tokens=False)
            token_ids += encoding.ids
            token_starts += [char_offset + start for start, _ in encoding.offsets]
            char_offset += len(text)
        offsets = np.searchsorted(
            token_starts, lengths_to_offsets(list(map(len, words)))
        )
        return binary_array(np.array(token_ids, TOKEN_ID), offsets)

    return WordCache(encode_words)


def _validate_word_splitting(definition: str) -> None:
    tokenizer = _load_tokenizer(definition)
    probe = flatten_bytes(pa.array([PROBE_TEXT]))
    words = [
        PROBE_TEXT[start:end] for start, end in pairwise(find_word_boundaries(*probe))
    ]
    added_tokens = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def pre_tokenize(*texts: str) -> list[str]:
        return [
            p
            for text in texts
            for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    splits_match = tokenizer.pre_tokenizer and pre_tokenize(*words) == pre_tokenize(
        PROBE_TEXT
    )
    if not splits_match or CUT_CHARACTERS & set(added_tokens):
        raise ValueError(
            "The tokenizer must split texts at white space and punctuation"
        )
