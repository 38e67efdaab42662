"""DuckDB reference SQL for this package's queries, used to compute expected test results.

``run_ts`` depends on when the job runs, so the queries for cleaned stories omit it.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]+"

# ``doc`` is the response body if it is a single JSON object, otherwise null.
_RESPONSES_CTE = """
responses AS (
    SELECT DISTINCT response_id, list_id, item_id, run_date, status,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
               AS doc
    FROM item_responses
)"""

_URL_DOMAINS_CTE = r"""
authorities AS (
    SELECT url,
           regexp_extract(regexp_replace(url, '[\t\r\n]', '', 'g'),
                          '^[\x00-\x20]*([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2) AS found,
           string_split(if(contains(found, '[') = contains(found, ']'), found, ''), '.') AS labels
    FROM (SELECT DISTINCT doc ->> 'url' AS url FROM responses)
    WHERE url IS NOT NULL
),
url_domains AS (
    SELECT url,
           if(len(labels) > 1, labels[-2] || '.' || labels[-1], '') AS domain,
           if(len(labels) > 1, labels[-2] || '.' || labels[-1], labels[1]) AS domain_or_host
    FROM authorities
)"""

_CLEAN_STORIES_CTE = f"""{_RESPONSES_CTE}, {_URL_DOMAINS_CTE},
clean AS (
    SELECT response_id,
           (doc ->> 'id')::BIGINT AS id,
           regexp_replace(coalesce(doc ->> 'title', ''),
                          '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS title,
           if(json_exists(doc, '$.url'), doc ->> 'url', '') AS url,
           coalesce(d.domain, '') AS domain,
           if(json_exists(doc, '$.by'), doc ->> 'by', '') AS "by",
           if(json_exists(doc, '$.score'), (doc ->> 'score')::BIGINT, 0) AS score,
           if(json_exists(doc, '$.descendants'), (doc ->> 'descendants')::BIGINT, 0)
               AS descendants,
           coalesce(len((doc ->> 'kids')::BIGINT[]), 0) AS kids_count,
           coalesce((doc ->> 'kids')::BIGINT[], []) AS kids,
           regexp_replace(coalesce(doc ->> 'text', ''),
                          '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS text,
           (doc ->> 'time')::BIGINT AS time,
           doc ->> 'type' AS type,
           run_date
    FROM responses LEFT JOIN url_domains d ON d.url = (doc ->> 'url')
    WHERE status < 400 AND (doc ->> 'type') = 'story'
)"""

_RANKED_CTE = """
lists AS (
    SELECT * FROM rank_lists
    QUALIFY list_id = max(list_id) OVER (PARTITION BY feed_id, run_date)
),
ranked AS (
    SELECT feed_id, run_date, generate_subscripts(ids[:200], 1)::INTEGER AS rank, list_id,
           unnest(ids[:200]) AS item_id
    FROM lists
)"""

_LOADED_CTE = f"""{_CLEAN_STORIES_CTE}, {_RANKED_CTE},
fetched AS (
    SELECT ranked.*, response_id, status, doc
    FROM ranked LEFT JOIN (
        SELECT * FROM responses
        QUALIFY response_id = max(response_id) OVER (PARTITION BY list_id, item_id)
    ) USING (list_id, item_id)
),
loaded AS (
    SELECT clean.* EXCLUDE (response_id, run_date), fetched.run_date
    FROM fetched JOIN clean USING (response_id)
),
day_totals AS (
    SELECT run_date, count(type) AS record_count, coalesce(max(score), 0) AS top_score
    FROM (SELECT DISTINCT run_date FROM rank_lists) LEFT JOIN loaded USING (run_date)
    GROUP BY run_date
)"""

DAILY_STORY_LOAD = f"""
WITH {_LOADED_CTE}
SELECT *, '2024' AS year, '02' AS month, '15' AS day FROM loaded WHERE run_date = '2024-02-15'
"""

STORY_BACKFILL = f"WITH {_LOADED_CTE} SELECT * FROM day_totals"

DAY_RERUN_OVERWRITE = f"""
WITH {_LOADED_CTE},
reruns AS (SELECT unnest(['2024-02-10', '2024-02-11']) AS run_date)
SELECT run_date, count(*) AS record_count, coalesce(sum(score), 0)::BIGINT AS total_score,
       false AS rerun
FROM stories ANTI JOIN reruns USING (run_date) GROUP BY run_date
UNION ALL
SELECT run_date, count(type), coalesce(sum(score), 0)::BIGINT, true
FROM reruns LEFT JOIN loaded USING (run_date) GROUP BY run_date
"""

LOAD_RESUME_AFTER_STOP = f"""
WITH {_LOADED_CTE}
SELECT run_date, if(run_date < '2024-02-13', 1, 2) AS attempt,
       record_count AS lake_rows, record_count AS manifest_count
FROM day_totals
"""

TOP_RANKED_IDS = f"WITH {_RANKED_CTE} SELECT * FROM ranked"

RANK_MOVEMENT = f"""
WITH {_RANKED_CTE},
best AS (SELECT feed_id, run_date, item_id, min(rank) AS rank FROM ranked GROUP BY ALL),
steps AS (
    SELECT feed_id, run_date,
           lead(run_date) OVER (PARTITION BY feed_id ORDER BY run_date) AS next_date
    FROM lists
),
earlier AS (
    SELECT feed_id, next_date AS run_date, item_id, rank AS previous_rank
    FROM best JOIN steps USING (feed_id, run_date) WHERE next_date IS NOT NULL
)
SELECT feed_id, run_date, item_id, rank, previous_rank, previous_rank - rank AS places_gained,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM best FULL JOIN earlier USING (feed_id, run_date, item_id)
"""

ITEMS_FOR_IDS = f"""
WITH {_LOADED_CTE}
SELECT feed_id, run_date, rank, item_id, response_id,
       doc ->> 'type' AS type, doc ->> 'title' AS title
FROM fetched WHERE status < 400 AND len(json_keys(doc)) > 0
"""

TRANSFORM_STORIES = f"WITH {_CLEAN_STORIES_CTE} SELECT * FROM clean"

EXTRACT_DOMAIN = f"WITH {_RESPONSES_CTE}, {_URL_DOMAINS_CTE} SELECT * FROM url_domains"

FETCH_OUTCOME_AUDIT = f"""
WITH {_LOADED_CTE},
days AS (SELECT run_date, count(DISTINCT feed_id) AS feeds FROM rank_lists GROUP BY ALL)
SELECT run_date, feeds, count(rank) AS listed,
       count(rank) FILTER (response_id IS NULL) AS unanswered,
       count(response_id) FILTER (status IS NULL OR status >= 400) AS failed,
       count(*) FILTER (status < 400 AND coalesce(len(json_keys(doc)), 0) = 0) AS bad_body,
       count(*) FILTER (status < 400 AND len(json_keys(doc)) > 0
                        AND (doc ->> 'type') IS DISTINCT FROM 'story') AS not_story,
       count(*) FILTER (status < 400 AND (doc ->> 'type') = 'story') AS kept
FROM days LEFT JOIN fetched USING (run_date) GROUP BY ALL
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {_RESPONSES_CTE},
counted AS (SELECT * FROM responses WHERE status < 400 AND len(json_keys(doc)) > 0),
entries AS (SELECT run_date, e.key AS field, e.type AS kind FROM counted, json_each(doc) e),
days AS (SELECT run_date, count(*) AS items FROM counted GROUP BY ALL),
expected AS (
    SELECT field, first_date, unnest((SELECT list(run_date) FROM days)) AS run_date
    FROM (SELECT field, min(run_date) AS first_date FROM entries GROUP BY ALL)
)
SELECT run_date, field, count(*) FILTER (kind <> 'NULL') AS filled,
       count(*) FILTER (kind = 'NULL') AS explicit_null, items - count(kind) AS absent, first_date
FROM expected JOIN days USING (run_date) LEFT JOIN entries USING (run_date, field)
GROUP BY run_date, field, items, first_date
"""

LAKE_ROUNDTRIP = "SELECT * FROM stories"

FETCH_RETRY_AUDIT = f"""
WITH {_RESPONSES_CTE},
tries AS (
    SELECT run_date, list(coalesce(status < 400 AND len(json_keys(doc)) > 0, false)
                          ORDER BY response_id) AS good
    FROM responses GROUP BY run_date, list_id, item_id
)
SELECT run_date, count(*) AS fetches, count(*) FILTER (len(good) > 1) AS retried,
       count(*) FILTER (good[-1] AND NOT good[1]) AS recovered,
       count(*) FILTER (list_contains(good, true) AND NOT good[-1]) AS lost_by_retry,
       count(*) FILTER (NOT list_contains(good, true)) AS never_delivered,
       max(len(good)) AS most_attempts
FROM tries GROUP BY run_date
"""
