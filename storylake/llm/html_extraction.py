"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: its article may be shorter than an unmarked sidebar.
However, a host usually builds its pages from a few templates. Each page therefore votes for the
path of its highest-scoring container, the votes are aggregated per host, and a second pass extracts
the text at the consensus paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
)

from storylake.llm.html_scoring import Page
from storylake.llm.runtime import map_batches
from storylake.operators.joins import salted_join
from storylake.operators.ordered import top_per_group
from storylake.sources.scratch import materialize

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.1
BROADCAST_BYTES = 16 * 2**20
HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)"


def extract_main_text(
    pages: DataFrame,
    min_votes: int = MIN_VOTES,
    min_share: float = MIN_VOTE_SHARE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``path`` and ``by_consensus`` flag.

    The text is the article's blocks in document order, with character references decoded and
    whitespace collapsed to single spaces. Each page uses the first of its host's consensus paths
    that it contains. If there is none, such as when the URL is null, it falls back to its own best
    path. Null, empty and textless pages yield an empty string. Pages are never truncated, and every
    row is returned, including those with null or duplicate ids. Other columns are ignored, and an
    empty input returns no rows.

    Consensus paths are broadcast if they fit in ``broadcast_bytes``, to avoid shuffling the pages.
    Otherwise a salted join on host is used.
    """
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        lower(regexp_extract(coalesce("url", lit("")), HOST_PATTERN, 1)).alias("host"),
        coalesce("html", lit("")).cast("binary").alias("html"),
    )
    host_paths = materialize(find_consensus_paths(pages, min_votes, min_share))
    size_bytes = host_paths.agg(
        F.sum(octet_length(concat_ws(" ", "host", "paths")))
    ).first()[0]
    if (size_bytes or 0) <= broadcast_bytes:
        joined_df = pages.join(broadcast(host_paths), "host", "left")
    else:
        joined_df = salted_join(
            pages, host_paths, "host", spread_by="page_id", how="left"
        )
    schema = "page_id long, url string, text string, path string, by_consensus boolean"
    return map_batches(joined_df, _extract_batch, schema)


def find_consensus_paths(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each ``host``'s ``paths`` that meet both thresholds, ranked by votes, then by path."""
    best_paths = map_batches(
        pages.select("host", "html"), _select_best_paths, "host string, path string"
    )
    valid_paths = best_paths.filter((col("host") != "") & col("path").isNotNull())
    votes = materialize(
        valid_paths.groupBy("host", "path").agg(count("*").alias("votes"))
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    top_paths = top_per_group(
        votes, ["host"], [desc("votes"), "path"], int(1 / min_share) + 1
    )
    return (
        top_paths.join(host_totals, "host")
        .filter(col("votes") >= greatest(lit(min_votes), min_share * col("turnout")))
        .groupBy("host")
        .agg(sort_array(collect_list(struct("rank", "path")))["path"].alias("paths"))
    )


def _parse_pages(batch: pa.RecordBatch):
    return (Page(html.decode(errors="replace")) for html in batch["html"].to_pylist())


def _select_best_paths(batch: pa.RecordBatch):
    return batch["host"], [page.best_path() for page in _parse_pages(batch)]


def _extract_batch(batch: pa.RecordBatch):
    rows = []
    for page, host_paths in zip(
        _parse_pages(batch), batch["paths"].to_pylist(), strict=True
    ):
        consensus_path = page.first_present(host_paths or ())
        path = consensus_path or page.best_path()
        rows.append((page.text(path), path, consensus_path is not None))
    return batch["page_id"], batch["url"], *zip(*rows)
