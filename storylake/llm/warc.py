"""Read and write WARC archives, deduplicating payloads with revisit records.

Only headers are shuffled by payload digest, and heavily skewed digests are salted. Payloads are
shuffled once, by page id, to the task that writes their archive.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from storylake.llm import runtime
from storylake.llm.documents import deduplicate_by_id
from storylake.llm.warc_format import Record, pack_record, parse_records
from storylake.operators.joins import salted_join
from storylake.sources.scratch import materialize
from storylake.sources.task_files import create_file, open_file

MIN_REVISIT_BYTES = 100
DEFAULT_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, record_id string, "
    "refers_to_record string, declared_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date_column: str | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    id is written as a response and the rest as revisits. ``html`` can be a string (stored as UTF-8)
    or binary, of any length; null is treated as empty. A null URL defaults to ``about:blank`` and a
    missing date to the time of the call. Pages are deduplicated with ``deduplicate_by_id``, and
    other columns are ignored.

    Returns each archive's ``path`` and its ``responses`` and ``revisits`` counts. Empty input
    produces an empty directory.
    """
    folder = runtime.create_output_dir(pages.sparkSession, folder)
    now = lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", lit(DEFAULT_URL)).alias("url"),
        (coalesce(date_column, now) if date_column else now).alias("date"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    captures = deduplicate_by_id(captures, "page_id", "payload")
    records = captures.repartition("page_id").join(
        materialize(find_revisits(captures, min_revisit_bytes)), "page_id", "left"
    )
    archive_stats = runtime.map_partitions(
        records.sortWithinPartitions("page_id"),
        lambda batches: _write_archive(batches, folder),
        "path string, responses long, revisits long",
    )
    return materialize(archive_stats)


def find_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``page_id`` and ``original`` header for each capture with a duplicate payload."""
    eligible = captures.filter(length("payload") >= min_revisit_bytes)
    headers = materialize(
        eligible.withColumn("digest", sha2("payload", 256)).drop("payload")
    )
    original = F.min(struct("page_id", "url", "date")).alias("original")
    digest_groups = headers.groupBy("digest").agg(original, count("*").alias("pages"))
    duplicate_digests = digest_groups.filter(col("pages") > 1)
    joined = salted_join(headers, duplicate_digests, "digest", spread_by="page_id")
    return joined.filter(col("page_id") != col("original.page_id")).select(
        "page_id", "original"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files in ``folder``.

    Files are streamed, so they can be of any size. Revisits have a null ``payload``. Records
    written by other tools use the hash of their record id as ``page_id``.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.load(folder).select("path")
    partitioned_paths = paths.repartitionByRange(
        runtime.get_shuffle_partitions(spark), "path"
    )
    records = runtime.map_partitions(partitioned_paths, _read_files, RECORD_SCHEMA)
    return records.withColumn("page_id", coalesce("page_id", xxhash64("record_id")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each record's payload metadata by joining revisits to responses on declared digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256 of the stored bytes),
    ``record_type``, ``refers_to``, ``url`` and ``date``. A revisit resolves to the matching
    response with the lowest page id. Unmatched revisits have null ``payload_bytes``,
    ``payload_digest`` and ``refers_to``.
    """
    headers = materialize(
        records.withColumns(
            {
                "payload_bytes": length("payload").cast("long"),
                "payload_digest": sha2("payload", 256),
            }
        ).drop("payload")
    )
    metadata = struct("page_id", "payload_bytes", "payload_digest")
    is_revisit = col("record_type") == "revisit"
    responses = headers.filter(~is_revisit)
    revisits = headers.filter(is_revisit)
    originals = responses.groupBy("declared_digest").agg(
        F.min(metadata).alias("content")
    )
    resolved = salted_join(
        revisits, originals, "declared_digest", spread_by="page_id", how="left"
    )
    return resolved.unionByName(responses.withColumn("content", metadata)).select(
        "page_id",
        "content.payload_bytes",
        "content.payload_digest",
        "record_type",
        when(is_revisit, col("content.page_id")).alias("refers_to"),
        "url",
        "date",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``date`` and binary ``html`` for every record.

    Revisits take their ``html`` from the original response, or null if it is missing. To rewrite
    any archives with deduplication, pass the rows with non-null ``html`` to ``write_archives``
    with ``date_column="date"``.
    """
    pages = resolve_revisits(records).withColumn(
        "holder", coalesce("refers_to", "page_id")
    )
    responses = records.filter(col("record_type") == "response")
    payloads = responses.select(
        col("page_id").alias("holder"), col("payload").alias("html")
    )
    restored = salted_join(pages, payloads, "holder", spread_by="page_id", how="left")
    return restored.select("page_id", "url", "date", "html")


def _write_archive(batches: Iterator[pa.RecordBatch], folder: str):
    captures = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_capture := next(captures, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(folder, filename),
        "WARC-Date": first_capture["date"],
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    num_responses = num_revisits = 0
    with create_file(f"{folder}/{filename}") as stream:
        stream.write(
            pack_record(
                warcinfo, b"software: storylake\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        for capture in chain([first_capture], captures):
            stream.write(_pack_capture(folder, **capture))
            num_responses += capture["original"] is None
            num_revisits += capture["original"] is not None
    yield [f"{folder}/{filename}"], [num_responses], [num_revisits]


def _pack_capture(
    folder: str,
    page_id: int,
    url: str,
    date: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    block = HTTP_HEADER % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(folder, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(folder, original["page_id"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return pack_record(fields, block)


def _make_record_id(folder: str, name: object) -> str:
    """Build a record id that is unique to ``folder`` and deterministic across tasks and retries."""
    return f"<{uuid5(NAMESPACE_URL, f'{folder}#{name}').urn}>"


def _read_files(batches: Iterator[pa.RecordBatch]):
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            for record in parse_records(file):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(record))
                    buffered_bytes += len(record.block) + sum(
                        map(len, record.fields.values())
                    )
                if buffered_bytes >= runtime.BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _record_to_row(record: Record) -> tuple:
    field_names = (
        "target-uri",
        "date",
        "type",
        "record-id",
        "refers-to",
        "payload-digest",
    )
    page_id = record.fields.get("warc-page-id", "")
    return (
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        *(record.fields.get(f"warc-{name}") for name in field_names),
        record.payload() if record.fields["warc-type"] == "response" else None,
    )
