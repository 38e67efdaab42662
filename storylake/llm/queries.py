"""Queries that run each operator on its full input table, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from storylake.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_extraction,
    jaccard,
    quality,
    repeats,
    sharding,
    token_store,
    warc,
)
from storylake.sources.scratch import generate_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "size")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def warc_revisits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, then read and resolve them."""
    folder = folder or generate_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.resolve_revisits(warc.read_archives(spark, folder)).drop("url", "date")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the consensus DOM paths for its host."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    spans = col("removed")
    removed_bytes = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return compute_round_trip_digests(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, ignoring differences in whitespace."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report its best match."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.flag_documents(
        documents, find_benchmark_leaks(documents, data_dir)
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as compressed token ids, then read them back and summarize each one."""
    folder = folder or generate_scratch_path(spark, "tokens")
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER)
    documents = read_table(spark, data_dir, "documents")
    token_store.write_token_store(documents, folder, tokenizer_path, END_ID)
    stored = token_store.read_token_store(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    return compute_quality_scores(read_table(spark, data_dir, "documents"), data_dir)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def compute_quality_scores(documents: DataFrame, data_dir: str) -> DataFrame:
    """Train on the labels table; return ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    train_labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    model = quality.train(
        documents, train_labels.select("doc_id", col("quality").alias("label"))
    )
    return model.score(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def find_benchmark_leaks(documents: DataFrame, data_dir: str) -> DataFrame:
    """Find the benchmark items that appear in ``documents``."""
    benchmark = read_table(documents.sparkSession, data_dir, "benchmark")
    return decontamination.find_leaks(
        documents, decontamination.completion_items(benchmark)
    )


def compute_round_trip_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for byte-level BPE."""
    return bpe.round_trip(
        documents, _resolve_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _resolve_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
