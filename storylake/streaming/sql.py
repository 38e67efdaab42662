"""DuckDB reference queries used to test the final results of the streaming jobs.

Hit alerts have no reference query because the row that triggers an alert depends on arrival order.
"""

from storylake.plans.archive.sql import ARCHIVE_RECORDS_CTE
from storylake.plans.ingest.sql import TRANSFORM_STORIES

STREAM_STORY_INGEST = f"SELECT * EXCLUDE (type) FROM ({TRANSFORM_STORIES})"

STREAM_LIST_RESPONSE_JOIN = """
WITH ranked AS (
    SELECT list_id, feed_id, fetched_at AS listed_at, unnest(ids[:200]) AS item_id,
           generate_subscripts(ids[:200], 1)::INTEGER AS rank
    FROM rank_lists
)
SELECT DISTINCT list_id, rank, response_id, feed_id, item_id,
       epoch_us(fetched_at) - epoch_us(listed_at) AS wait_micros
FROM ranked JOIN item_responses USING (list_id, item_id)
WHERE status < 400 AND wait_micros BETWEEN 0 AND 3600000000
"""

STREAM_FETCH_ERROR_WINDOWS = """
SELECT time_bucket(INTERVAL 5 MINUTES, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (status IS NULL) AS timeouts, count(*) FILTER (status >= 400) AS http_errors,
       (timeouts + http_errors) / responses AS failure_rate
FROM (SELECT DISTINCT response_id, fetched_at, status FROM item_responses) GROUP BY window_start
"""

STREAM_DAILY_STATS = """
SELECT run_date, count(*) AS story_count, avg(score) AS avg_score, max(score) AS max_score,
       sum(descendants)::BIGINT AS total_comments,
       story_count - count(nullif(url, '')) AS missing_url,
       story_count - count(nullif("by", '')) AS missing_author,
       count(*) FILTER (score = 0) AS zero_score
FROM stories GROUP BY run_date
"""

STREAM_DOMAIN_WEEK_WINDOWS = """
SELECT domain, (run_date::DATE + ahead)::VARCHAR AS window_end, count(*) AS story_count,
       sum(score)::BIGINT AS total_score, max(score) AS best_score
FROM (SELECT *, unnest(range(7))::INTEGER AS ahead FROM stories WHERE domain <> '') GROUP BY ALL
"""

STREAM_STORY_TRACKER = """
SELECT id, min(run_date) AS first_seen, max(run_date) AS last_seen,
       count(DISTINCT run_date) AS days_seen, max(score) AS peak_score,
       first(run_date ORDER BY score DESC, run_date) FILTER (score IS NOT NULL) AS peak_date,
       first(score ORDER BY run_date DESC, score DESC) AS latest_score
FROM stories WHERE id IS NOT NULL GROUP BY id
"""

STREAM_OBJECT_CHANGES = f"""
WITH {ARCHIVE_RECORDS_CTE}
SELECT path, line_number, version_id, id, doc ->> 'title' AS title, score,
       doc ->> 'run_date' AS run_date
FROM heads JOIN records USING (version_id)
"""

STREAM_COMMENT_SESSIONS = """
WITH pauses AS (
    SELECT author, time, time - lag(time) OVER (PARTITION BY author ORDER BY time) AS pause
    FROM (SELECT DISTINCT id, "by" AS author, time FROM thread_comments)
    WHERE author <> '' AND time IS NOT NULL
)
SELECT author, min(time) AS start_time, max(time) AS end_time, count(*) AS comment_count
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY author ORDER BY time) AS session
    FROM pauses
)
GROUP BY author, session
"""

HIT_ROWS = "SELECT id, run_date, score, title FROM stories WHERE id IS NOT NULL AND score > 200"

REJECTED_RESPONSES = """
SELECT DISTINCT response_id, status, body FROM item_responses
WHERE status IS NULL OR status >= 400 OR len(json_keys(if(json_valid(body), body, '{}'))) = 0
"""
