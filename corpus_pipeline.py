"""Turn raw documents into verified token ids: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The four filter stages return the retained rows
unchanged and preserve all input columns, regardless of name. They use the document id as the key:
rows with a null id are dropped, and duplicate ids resolve to the row with the maximum text value.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storylake.llm import exact_dedup, jaccard, queries
from storylake.llm.documents import deduplicate_by_id
from storylake.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality classifier score of at least 0.5."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(
        docs, queries.compute_quality_scores(docs, sf_dir).filter(col("predicted") == 0)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(
        docs, exact_dedup.exact_duplicates(docs).filter(~col("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    docs = deduplicate_by_id(docs)
    clusters = jaccard.cluster_near_duplicates(docs)
    return _exclude_rejected(
        docs, clusters.filter(col("doc_id") != col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(docs, queries.find_benchmark_leaks(docs, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning its token count and digests of both forms."""
    return queries.compute_round_trip_digests(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, whose materialized size determines Spark's join strategy."""
    rejected_ids = materialize(rejected_df.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
