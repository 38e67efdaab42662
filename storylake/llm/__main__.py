"""Expose the LLM queries as subcommands: ``python -m storylake.llm JOB --data-dir FOLDER``."""

from storylake.cli import main
from storylake.llm import queries

JOBS = {
    query.__name__: query
    for query in (
        queries.warc_revisits,
        queries.page_main_text,
        queries.repeated_passages,
        queries.bpe_round_trip,
        queries.near_duplicates,
        queries.exact_duplicates,
        queries.benchmark_leaks,
        queries.token_store_round_trip,
        queries.document_quality,
        queries.hilbert_shards,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
