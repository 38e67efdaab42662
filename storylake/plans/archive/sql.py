"""DuckDB reference queries that produce the expected results for this package's tests."""

# CTEs for data file ``versions``, the latest per path (``heads``), and every version's ``records``.
ARCHIVE_RECORDS_CTE = r"""
versions AS (
    SELECT *, year || '-' || month || '-' || day AS folder_date
    FROM (
        SELECT *, unnest(regexp_extract(
            path, '^s3://([^/]+)/raw/stories/year=(\d{4})/month=(\d\d)/day=(\d\d)/stories\.json$',
            ['bucket', 'year', 'month', 'day']))
        FROM lake_objects
    )
    WHERE try_cast(folder_date AS DATE) IS NOT NULL
),
heads AS (SELECT * FROM versions QUALIFY version_id = max(version_id) OVER (PARTITION BY path)),
lines AS MATERIALIZED (
    SELECT version_id, line_number::INTEGER AS line_number, if(json_valid(line), line, NULL) AS doc
    FROM (
        SELECT version_id, unnest(string_split(body, chr(10))) AS line,
               generate_subscripts(string_split(body, chr(10)), 1) AS line_number
        FROM versions
    )
),
records AS (
    SELECT *, (doc ->> 'id')::BIGINT AS id, (doc ->> 'score')::BIGINT AS score
    FROM lines WHERE json_type(doc) = 'OBJECT'
)"""

_VERSIONS_AS_OF_CTE = """
past_heads AS (
    SELECT * FROM versions WHERE written_at < TIMESTAMPTZ '2023-11-02 00:00:00+00'
    QUALIFY version_id = max(version_id) OVER (PARTITION BY path)
)"""

NDJSON_SCAN = f"""
WITH {ARCHIVE_RECORDS_CTE}
SELECT path, id, doc ->> 'title' AS title, doc ->> 'url' AS url, doc ->> 'domain' AS domain,
       doc ->> 'by' AS "by", score, (doc ->> 'descendants')::BIGINT AS descendants,
       (doc ->> 'kids_count')::BIGINT AS kids_count, (doc ->> 'kids')::BIGINT[] AS kids,
       doc ->> 'text' AS text, (doc ->> 'time')::BIGINT AS time, doc ->> 'type' AS type,
       doc ->> 'run_date' AS run_date, doc ->> 'run_ts' AS run_ts, year, month, day
FROM heads JOIN records USING (version_id)
"""

CATALOG_BOOTSTRAP = f"""
WITH {ARCHIVE_RECORDS_CTE}
SELECT year, month, day, count(doc) AS record_count, count(DISTINCT id) AS story_count,
       max(score) AS max_score
FROM heads LEFT JOIN records USING (version_id) WHERE body IS NOT NULL GROUP BY ALL
"""

CRAWL_NEW_PARTITIONS = f"""
WITH {ARCHIVE_RECORDS_CTE}, {_VERSIONS_AS_OF_CTE},
sightings AS (
    SELECT year, month, day, 1 AS crawl, NULL AS doc FROM past_heads WHERE body IS NOT NULL
    UNION ALL
    SELECT year, month, day, 2, doc
    FROM heads LEFT JOIN records USING (version_id) WHERE body IS NOT NULL
)
SELECT year, month, day, min(crawl) AS added_by, max(crawl) = 1 AS vanished,
       count(doc) AS record_count
FROM sightings GROUP BY ALL
"""

CRAWL_MERGE_NEW_COLUMNS = f"""
WITH {ARCHIVE_RECORDS_CTE},
live AS (SELECT folder_date, doc FROM heads JOIN records USING (version_id)),
entries AS (
    SELECT folder_date, e.key AS column_name,
           CASE WHEN e.type = 'NULL' THEN NULL
                WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN e.type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(e.type)
                WHEN regexp_full_match(e.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                ELSE 'number' END AS value_kind
    FROM live, json_each(doc) e
)
SELECT column_name, min(folder_date) AS first_date,
       CASE WHEN count(value_kind) = 0 THEN 'unknown'
            WHEN count(DISTINCT value_kind) = 1 THEN min(value_kind)
            WHEN bool_and(value_kind IN ('integer', 'number')) THEN 'number'
            ELSE 'mixed' END AS kind,
       count(value_kind) AS filled_rows,
       (SELECT count(*) FROM live) - count(value_kind) AS null_rows
FROM entries WHERE column_name NOT IN ('year', 'month', 'day') GROUP BY column_name
"""

ARCHIVE_COMPACTION = f"""
WITH {ARCHIVE_RECORDS_CTE}
SELECT year, month, day, count(DISTINCT path) AS source_files, count(*) AS record_count,
       count(DISTINCT id) AS story_count, coalesce(sum(score), 0)::BIGINT AS total_score,
       coalesce(sum(json_array_length(doc, '$.kids')), 0)::BIGINT AS total_kids,
       coalesce(sum((doc ->> 'views')::BIGINT), 0)::BIGINT AS total_views
FROM heads JOIN records USING (version_id) GROUP BY ALL
"""

LAKE_RESTORE_AS_OF = f"""
WITH {ARCHIVE_RECORDS_CTE}, {_VERSIONS_AS_OF_CTE}
SELECT p.path, p.version_id, count(doc) AS record_count,
       coalesce(sum(score), 0)::BIGINT AS total_score,
       CASE WHEN h.version_id = p.version_id THEN 'unchanged'
            WHEN h.body IS NULL THEN 'deleted' ELSE 'replaced' END AS since
FROM past_heads p JOIN heads h USING (path) LEFT JOIN records r ON r.version_id = p.version_id
WHERE p.body IS NOT NULL GROUP BY ALL
"""

OBJECT_VERSION_DIFF = f"""
WITH {ARCHIVE_RECORDS_CTE},
steps AS (
    SELECT version_id, path, body IS NULL AS is_deletion,
           lag(version_id) OVER (PARTITION BY path ORDER BY version_id) AS previous_version_id
    FROM versions QUALIFY previous_version_id IS NOT NULL
),
held AS (SELECT version_id, id, max(score) AS score FROM records WHERE id IS NOT NULL GROUP BY ALL),
held_before AS (
    SELECT s.version_id, id, score FROM steps s JOIN held ON held.version_id = previous_version_id
),
changes AS (
    SELECT version_id,
           CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed'
                WHEN a.score IS DISTINCT FROM b.score THEN 'rescored' ELSE 'unchanged' END AS change
    FROM held a FULL JOIN held_before b USING (version_id, id)
)
SELECT version_id, path, previous_version_id,
       count(*) FILTER (change = 'added') AS added,
       count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (change = 'rescored') AS rescored,
       count(*) FILTER (change = 'unchanged') AS unchanged, is_deletion
FROM steps LEFT JOIN changes USING (version_id) GROUP BY ALL
"""

MANIFEST_RECONCILIATION = f"""
WITH {ARCHIVE_RECORDS_CTE},
readable AS MATERIALIZED (SELECT manifest_id, body FROM run_manifests WHERE json_valid(body)),
claims AS (
    SELECT manifest_id, body ->> 's3_path' AS path,
           (body ->> 'record_count')::BIGINT AS claimed_count,
           (body ->> 'top_score')::BIGINT AS claimed_top
    FROM readable WHERE path IS NOT NULL
    QUALIFY manifest_id = max(manifest_id) OVER (PARTITION BY path)
),
actual AS (
    SELECT path, count(doc) AS actual_count, coalesce(max(score), 0) AS actual_top
    FROM heads LEFT JOIN records USING (version_id) WHERE body IS NOT NULL GROUP BY ALL
)
SELECT path, claimed_count, actual_count, claimed_top, actual_top,
       CASE WHEN actual_count IS NULL THEN 'no_file'
            WHEN manifest_id IS NULL THEN 'no_manifest'
            WHEN claimed_count IS DISTINCT FROM actual_count THEN 'count_differs'
            WHEN claimed_top <> actual_top THEN 'score_differs' ELSE 'ok' END AS verdict
FROM claims FULL JOIN actual USING (path)
"""

MISSING_LOAD_DAYS = f"""
WITH {ARCHIVE_RECORDS_CTE},
span AS (
    SELECT generate_series(min(folder_date)::DATE, max(folder_date)::DATE, INTERVAL 1 DAY) AS days
    FROM versions
),
expected AS (
    SELECT bucket, strftime(unnest((SELECT days FROM span)), '%Y-%m-%d') AS folder_date
    FROM (SELECT DISTINCT bucket FROM versions)
)
SELECT bucket, folder_date AS run_date,
       CASE WHEN path IS NULL THEN 'never_written' WHEN body IS NULL THEN 'deleted'
            ELSE 'empty' END AS reason
FROM expected LEFT JOIN heads USING (bucket, folder_date) ANTI JOIN records USING (version_id)
"""

ARCHIVE_VERSION_EXPIRY = """
WITH based AS (
    SELECT *, max(version_id) FILTER (written_at < TIMESTAMPTZ '2023-11-05 00:00:00+00')
                  OVER (PARTITION BY path) AS base
    FROM lake_objects
)
SELECT version_id, path,
       CASE WHEN version_id < base THEN 'expire_superseded'
            WHEN version_id = base AND body IS NULL THEN 'expire_marker'
            ELSE 'keep' END AS action,
       coalesce(strlen(body), 0) AS size_bytes
FROM based
"""
