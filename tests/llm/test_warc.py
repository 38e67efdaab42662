"""Test that archives are valid WARC, deduplicate large payloads, and round-trip every page."""

import gzip
import io

import duckdb
import pytest

from storylake.cli import main
from storylake.llm import queries, sql, warc
from storylake.llm.__main__ import JOBS
from storylake.llm.warc_format import parse_records
from tests.helpers import assert_same_rows
from tests.llm.corpus import index_by_first_column, pages

# Synthetic payload that mimics the header of another WARC record.
NESTED_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 3
)


def run_reference_sql(pages_df):
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.toArrow())
        return connection.sql(sql.WARC_REVISITS).to_arrow_table()


def make_external_warc_record(record_type, name, digest, payload):
    block = f"HTTP/1.0 200 OK\r\n\r\n{payload}"
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Target-URI:\r\n http://a.test/{name}\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path, odd_texts):
    payloads = [*odd_texts, NESTED_RECORD, "x" * 99, "x" * 100, "é" * 50] * 2 + [
        "hot " * 30
    ] * 200
    urls = [None, "", "http://a.test/é ü", "http://a.test/\r\nWARC-Type: revisit"]
    pages_df = pages(
        spark, [(50 - n, urls[n % 4], html) for n, html in enumerate(payloads)]
    )
    archive_dir = f"{tmp_path}/100% new"
    write_stats = warc.write_archives(pages_df, archive_dir).collect()
    records_df = warc.read_archives(spark, archive_dir)
    assert sum(row.responses + row.revisits for row in write_stats) == len(payloads)
    assert_same_rows(
        warc.resolve_revisits(records_df).drop("url", "date"),
        run_reference_sql(pages_df),
    )
    restored = index_by_first_column(
        warc.restore_pages(records_df).select("page_id", "html")
    )
    assert restored == {
        50 - n: ((html or "").encode(),) for n, html in enumerate(payloads)
    }


def test_revisit_references_original_response_and_has_no_payload(spark, tmp_path):
    rows = [(2, "http://a.test/2", "p" * 200), (1, "http://a.test/1", "p" * 200)]
    warc.write_archives(
        pages(spark, [*rows, *rows, (None, None, "lost")]), f"{tmp_path}/out"
    )
    archives = [io.BytesIO(path.read_bytes()) for path in (tmp_path / "out").iterdir()]
    records = [
        r
        for file in archives
        for r in parse_records(file)
        if "warc-page-id" in r.fields
    ]
    response, revisit = sorted(records, key=lambda record: record.fields["warc-type"])
    assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
    assert revisit.fields["warc-refers-to-target-uri"] == "http://a.test/1"
    assert (
        revisit.fields["warc-payload-digest"] == response.fields["warc-payload-digest"]
    )
    assert (response.payload(), revisit.payload()) == (b"p" * 200, b"")


def test_external_archives_are_rewritten_with_new_headers(spark, tmp_path):
    text = "t" * 150
    captures = [("response", name, "T", text) for name in "ab"] + [
        ("revisit", "c", "T", "")
    ]
    captures += [("revisit", "orphan", "U", ""), ("request", "ignored", "V", "")]
    (tmp_path / "old.warc").write_bytes(
        "".join(make_external_warc_record(*c) for c in captures).encode()
    )
    restored_df = warc.restore_pages(warc.read_archives(spark, str(tmp_path)))
    expected = {f"http://a.test/{name}": (text.encode(),) for name in "abc"}
    assert index_by_first_column(restored_df.select("url", "html")) == expected | {
        "http://a.test/orphan": (None,)
    }

    warc.write_archives(
        restored_df.dropna(subset="html"), f"{tmp_path}/new", date_column="date"
    )
    records = warc.read_archives(spark, f"{tmp_path}/new").collect()
    assert sorted(record.record_type for record in records) == [
        "response",
        "revisit",
        "revisit",
    ]
    assert {(r.date, r.record_id[:10]) for r in records} == {
        ("2020-01-01T00:00:00Z", "<urn:uuid:")
    }


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_rejects_truncated_record(pack):
    truncated = pack(
        make_external_warc_record("response", "a", "T", "payload").encode()[:-8]
    )
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records(io.BytesIO(truncated)))


def test_empty_table(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), f"{tmp_path}/out").count() == 0
    assert (
        warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out")).count() == 0
    )


def test_query_on_sample_data_via_cli(spark, sample_dir, tmp_path):
    output_args = ["--folder", f"{tmp_path}/archives", "--save", f"{tmp_path}/result"]
    main(["warc_revisits", "--data-dir", sample_dir, *output_args], JOBS)
    expected = run_reference_sql(queries.read_table(spark, sample_dir, "pages"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)
    assert list(tmp_path.glob("archives/*.warc.gz"))
