"""DuckDB reference SQL for testing this package's queries. DuckDB sorts nulls last."""

_RUN_EPOCH_SECONDS = "epoch(left(run_ts, 19)::TIMESTAMP)::BIGINT"
_LATEST_FIRST = (
    'run_ts DESC, score DESC, descendants DESC, title DESC, url DESC, "by" DESC'
)

STORY_ROW_VALIDATION = f"""
WITH judged AS (
    SELECT run_date, id IS NULL AS no_id, title = '' AS no_title,
           coalesce("by", '') = '' AS no_author,
           coalesce(score, -1) < 0 OR coalesce(descendants, -1) < 0 OR kids_count <> len(kids)
               AS bad_counts,
           time IS NULL OR time > {_RUN_EPOCH_SECONDS} AS bad_time,
           no_id OR no_title OR no_author OR bad_counts OR bad_time AS rejected
    FROM stories
)
SELECT run_date, count(*) FILTER (NOT rejected) AS valid_rows,
       count(*) FILTER (rejected) AS rejected_rows, count(*) FILTER (no_id) AS no_id,
       count(*) FILTER (no_title) AS no_title, count(*) FILTER (no_author) AS no_author,
       count(*) FILTER (bad_counts) AS bad_counts, count(*) FILTER (bad_time) AS bad_time
FROM judged GROUP BY run_date
"""

SNAPSHOT_DEDUP_REWRITE = f"""
SELECT id, run_date, run_ts, score, descendants, title, url, "by" AS author,
       count(*) OVER (PARTITION BY id, run_date) AS copies
FROM stories WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY {_LATEST_FIRST}) = 1
"""

LOAD_LATENESS_AUDIT = f"""
WITH runs AS (
    SELECT run_date, run_ts, count(*) AS row_count, left(run_ts, 10) > run_date AS late,
           {_RUN_EPOCH_SECONDS} - epoch((run_date || ' 06:00:00')::TIMESTAMP)::BIGINT AS delay
    FROM stories GROUP BY run_date, run_ts
)
SELECT run_date, count(*) AS runs, count(*) FILTER (late) AS late_runs,
       sum(if(late, row_count, 0))::BIGINT AS late_rows,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds,
       coalesce(run_date::DATE - lag(run_date::DATE) OVER (ORDER BY run_date) - 1, 0)::INTEGER
           AS days_skipped_before
FROM runs GROUP BY run_date
"""

STORY_LATEST_UPSERT = f"""
SELECT id, run_date AS last_seen, run_ts, score, descendants, title, url, "by" AS author,
       min(run_date) OVER (PARTITION BY id) AS first_seen,
       max(score) OVER (PARTITION BY id) AS peak_score
FROM stories WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, {_LATEST_FIRST}) = 1
"""

STORY_EDIT_HISTORY = """
WITH days AS (
    SELECT id, run_date, title, url FROM stories WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, run_date ORDER BY run_ts DESC, title DESC, url DESC) = 1
),
edits AS (
    SELECT * FROM days WINDOW story AS (PARTITION BY id ORDER BY run_date)
    QUALIFY title IS DISTINCT FROM lag(title) OVER story OR url IS DISTINCT FROM lag(url) OVER story
)
SELECT id, (row_number() OVER story)::INTEGER AS version, title, url, run_date AS valid_from,
       lead(run_date) OVER story AS valid_to
FROM edits WINDOW story AS (PARTITION BY id ORDER BY run_date)
"""

DOMAIN_ROLLUP_REFRESH = """
SELECT run_date, domain, count(*) AS story_count, count(DISTINCT id) AS distinct_stories,
       sum(score)::BIGINT AS total_score, max(score) AS best_score,
       sum(descendants)::BIGINT AS total_comments
FROM stories WHERE domain <> '' GROUP BY ALL
"""
