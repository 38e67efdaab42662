"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries, and every distinct chunk gets an id that is
verified against its bytes. Two texts are equal if they have the same list of chunk ids (the
``recipe`` column). Chunks are shuffled once, after map-side deduplication. Later stages shuffle the
id lists, which are about 1% of the text size, so no shuffled row ever holds a long document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    isnull,
    least,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from storylake.llm.documents import select_texts
from storylake.llm.runtime import working_tables
from storylake.operators.joins import salted_join
from storylake.sources.scratch import Materializer, materialize

WHITE_SPACE = "\t\n\v\f\r "

# Every eighth byte value marks a candidate boundary; some of these are common in any script.
ANCHOR_BYTE_VALUES = "".join(f"\\x{byte:02x}" for byte in range(4, 256, 8))
SEGMENT_PATTERN = f"(?s).{{1,32}}[^{ANCHOR_BYTE_VALUES}]{{0,224}}"
SEGMENTS_PER_CHUNK = 32
MAX_SEGMENTS_PER_CHUNK = 256


def exact_duplicates(documents: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared and hashed with ASCII whitespace removed; null and blank texts form one
    group. Exactly one row per group is marked as kept: the one with the most characters, with ties
    broken by smallest id, nulls last. Duplicate rows are each counted and returned.
    ``fingerprint_bits`` affects how many hash collisions must be resolved, but never the result.
    Other columns are ignored, and an empty input returns no rows.
    """
    with working_tables(documents.sparkSession) as store:
        encoded_df = _replace_chunks_with_ids(
            store(chunk_texts(documents, fingerprint_bits)), store
        )
        sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "row")
        groups = encoded_df.groupBy("recipe").agg(
            F.count("*").alias("group_size"), F.min(sort_key).alias("keeper")
        )
        result_df = salted_join(encoded_df, groups, "recipe", spread_by="row").select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("row") == col("keeper.row")).alias("kept"),
            "text_sha256",
        )
        return materialize(result_df)


def chunk_texts(documents: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Split each text's UTF-8 bytes into ``chunks`` of about 1 KB and compute ``fingerprints``.

    A regex splits the bytes into short segments at anchor bytes, and each segment's hash determines
    whether it ends a chunk. An edit therefore changes only nearby chunks.
    """
    stripped_text = col("text")
    for character in WHITE_SPACE:
        stripped_text = replace(stripped_text, lit(character))
    # Latin-1 maps each byte to one character, which lets the regex operate on bytes.
    as_bytes = decode(col("squeezed").cast("binary"), "ISO-8859-1")

    def compute_fingerprint(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - fingerprint_bits)

    return (
        select_texts(documents)
        .select(
            "doc_id", length("text").alias("n_chars"), stripped_text.alias("squeezed")
        )
        .withColumn("stretches", regexp_extract_all(as_bytes, lit(SEGMENT_PATTERN), 0))
        .withColumn("borders", _find_chunk_boundaries(col("stretches")))
        .withColumn("chunks", _build_chunks(col("stretches"), col("borders")))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_chars",
            sha2("squeezed", 256).alias("text_sha256"),
            "chunks",
            transform("chunks", compute_fingerprint).alias("fingerprints"),
        )
    )


def _find_chunk_boundaries(segments: Column) -> Column:
    """Return chunk boundaries as segment offsets: 0, then the exclusive end of each chunk."""

    def get_chunk_end(segment: Column, index: Column) -> Column:
        is_boundary = xxhash64(segment) % SEGMENTS_PER_CHUNK == 0
        return when(is_boundary | (index + 1 == size(segments)), index + 1)

    return concat(array(lit(0)), array_compact(transform(segments, get_chunk_end)))


def _build_chunks(segments: Column, boundaries: Column) -> Column:
    """Join segments into chunks, capping their length since periodic text may have no boundaries."""

    def split_range(end: Column, index: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            count = least(end - start, lit(MAX_SEGMENTS_PER_CHUNK))
            return encode(
                array_join(F.slice(segments, start + 1, count), ""), "ISO-8859-1"
            )

        starts = sequence(boundaries[index], end - 1, lit(MAX_SEGMENTS_PER_CHUNK))
        return transform(starts, build_chunk)

    return flatten(transform(F.slice(boundaries, 2, size(boundaries)), split_range))


def _replace_chunks_with_ids(chunked_df: DataFrame, store: Materializer) -> DataFrame:
    """Replace each row's chunks with ``recipe``, the list of their chunk ids.

    A chunk id is a fingerprint plus a variant: the chunk's rank among the distinct chunks with that
    fingerprint. The rare fingerprint collisions are detected by comparing the bytes of all chunks.
    """
    fingerprints = col("fingerprints")
    chunks = col("chunks")
    zipped = arrays_zip(fingerprints.alias("fingerprint"), chunks.alias("chunk"))
    exploded_df = chunked_df.select("row", posexplode(zipped)).select(
        "row", "pos", "col.*"
    )
    distinct_chunks = exploded_df.select("fingerprint", "chunk").distinct()
    collisions = store(
        distinct_chunks.groupBy("fingerprint").count().filter(col("count") > 1)
    )

    colliding_df = exploded_df.join(collisions, "fingerprint", "left_semi")
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    variants = (
        colliding_df.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    variants_by_position = (
        salted_join(colliding_df, variants, "fingerprint", "chunk", spread_by="row")
        .groupBy("row")
        .agg(map_from_entries(collect_list(struct("pos", "variant"))).alias("variants"))
    )

    def build_chunk_id(fingerprint: Column, position: Column) -> Column:
        variant_number = coalesce(try_element_at("variants", position), lit(0))
        return struct(fingerprint.alias("fingerprint"), variant_number.alias("variant"))

    chunk_ids = transform("fingerprints", build_chunk_id).alias("recipe")
    joined_df = chunked_df.join(store(variants_by_position), "row", "left")
    return joined_df.select("row", "doc_id", "n_chars", "text_sha256", chunk_ids)
