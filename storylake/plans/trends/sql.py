"""DuckDB reference SQL for testing this package's queries. DuckDB sorts nulls last."""

_CALENDAR_CTE = """
calendar AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS n,
           lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM stories)
)"""

_STORY_DAYS_CTE = """
story_days AS (
    SELECT id, run_date, max(score) AS score, max(descendants) AS comments
    FROM stories WHERE id IS NOT NULL GROUP BY ALL
)"""

SNAPSHOT_DAY_DIFF = f"""
WITH {_CALENDAR_CTE}, {_STORY_DAYS_CTE},
listed AS (
    SELECT id, n, min(n) OVER (PARTITION BY id) AS first_n
    FROM story_days JOIN calendar USING (run_date)
),
days AS (
    SELECT run_date, previous_date, count(today.id) AS total, count(before.id) AS stayed,
           count(*) FILTER (today.n = today.first_n) AS new_stories
    FROM calendar LEFT JOIN listed today USING (n)
    LEFT JOIN listed before ON before.id = today.id AND before.n = today.n - 1
    GROUP BY ALL
)
SELECT run_date, previous_date, new_stories, total - new_stories - stayed AS returned, stayed,
       lag(total, 1, 0) OVER (ORDER BY run_date) - stayed AS dropped
FROM days
"""

DAILY_TOP_ALL_DAYS = """
WITH best AS (
    SELECT * FROM stories WHERE id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY score DESC, title, domain) = 1
),
charts AS (
    SELECT run_date,
           (row_number() OVER (PARTITION BY run_date ORDER BY score DESC, id))::INTEGER AS rank,
           id, title, domain, score
    FROM best QUALIFY rank <= 10
)
SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date) AS days_in_chart FROM charts
"""

STORY_SCORE_GROWTH = f"""
WITH {_STORY_DAYS_CTE}
SELECT *, score_gain / (run_date::DATE - previous_date::DATE) AS score_gain_per_day
FROM (
    SELECT *, lag(run_date) OVER story AS previous_date,
           score - lag(score) OVER story AS score_gain,
           comments - lag(comments) OVER story AS comment_gain
    FROM story_days WINDOW story AS (PARTITION BY id ORDER BY run_date)
)
"""

STORY_LISTING_STREAKS = f"""
WITH {_CALENDAR_CTE}, {_STORY_DAYS_CTE}
SELECT id, min(run_date) AS start_date, max(run_date) AS end_date, count(*) AS days,
       max(score) AS peak_score, max(n) = (SELECT max(n) FROM calendar) AS ongoing
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY id ORDER BY n) AS streak
    FROM story_days JOIN calendar USING (run_date)
)
GROUP BY id, streak
"""

CALENDAR_ROLLUP = """
SELECT CASE grouping(year, month, day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, month, day, count(*) AS row_count, count(DISTINCT id) AS story_count,
       count(DISTINCT nullif("by", '')) AS author_count,
       count(DISTINCT nullif(domain, '')) AS domain_count, avg(score) AS avg_score
FROM stories GROUP BY ROLLUP (year, month, day)
"""

SCORE_PERCENTILES_BY_DAY = """
SELECT run_date, n AS scored_rows, scores[(50 * n + 99) // 100] AS p50,
       scores[(90 * n + 99) // 100] AS p90, scores[(99 * n + 99) // 100] AS p99
FROM (
    SELECT run_date, count(score) AS n, list(score ORDER BY score) AS scores
    FROM stories GROUP BY ALL
)
"""

POSTING_HOUR_PROFILE = """
SELECT isodow(submitted)::INTEGER AS weekday, hour(submitted)::INTEGER AS hour,
       count(*) AS story_count, avg(peak) AS avg_peak_score,
       count(*) FILTER (peak > 200) AS hit_count
FROM (
    SELECT make_timestamp(min(time) * 1000000) AS submitted, max(score) AS peak
    FROM stories WHERE id IS NOT NULL GROUP BY id
)
WHERE submitted IS NOT NULL GROUP BY ALL
"""

POST_KIND_STATS = """
SELECT year, month,
       CASE WHEN title GLOB '[Aa][Ss][Kk]:*' THEN 'ask'
            WHEN title GLOB '[Ss][Hh][Oo][Ww]:*' THEN 'show'
            WHEN url <> '' THEN 'link' ELSE 'text' END AS kind,
       count(*) AS row_count, count(DISTINCT id) AS story_count, avg(score) AS avg_score,
       avg(descendants) AS avg_comments,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS row_share
FROM stories GROUP BY year, month, kind
"""

# DuckDB lowercases per character, so handle Unicode's final sigma and dotted I explicitly.
TRENDING_TITLE_TERMS = r"""
WITH words AS (
    SELECT id, run_date, unnest(regexp_extract_all(title, '[\pL\pM\p{Nd}]+')) AS word FROM stories
)
SELECT lower(replace(
           regexp_replace(word, '([\p{Lu}\p{Ll}]\pM*)Σ(\pM*($|[\p{Lo}\p{Nd}]))', '\1ς\2', 'g'),
           'İ', 'i' || chr(775))) AS term,
       count(DISTINCT id) FILTER (run_date >= '2024-02-04') AS stories_this_week,
       count(DISTINCT id) FILTER (run_date BETWEEN '2024-01-28' AND '2024-02-03')
           AS stories_last_week,
       stories_this_week - stories_last_week AS week_delta
FROM words GROUP BY term HAVING stories_this_week >= 3 AND week_delta > 0
"""

URL_RESUBMISSIONS = """
SELECT rtrim(split_part(url, '#', 1), '/') AS link, count(DISTINCT id) AS submissions,
       count(DISTINCT nullif("by", '')) AS authors, min(id) AS first_id,
       min(run_date) AS first_seen, max(run_date) AS last_seen, max(score) AS best_score,
       first(id ORDER BY score DESC, id) FILTER (score IS NOT NULL) AS best_id
FROM stories WHERE id IS NOT NULL AND link <> '' GROUP BY link HAVING submissions >= 2
"""

DOMAIN_VELOCITY_HISTORY = f"""
WITH {_CALENDAR_CTE},
weeks AS (
    SELECT c.run_date AS as_of, domain,
           count(*) FILTER (s.run_date::DATE >= c.run_date::DATE - 7) AS stories_this_week,
           count(*) - stories_this_week AS stories_last_week,
           stories_this_week - stories_last_week AS week_delta
    FROM calendar c
    JOIN stories s ON s.run_date::DATE BETWEEN c.run_date::DATE - 14 AND c.run_date::DATE
    WHERE domain <> '' GROUP BY as_of, domain HAVING stories_this_week >= 3
)
SELECT as_of,
       (row_number() OVER (PARTITION BY as_of ORDER BY week_delta DESC, domain))::INTEGER AS rank,
       * EXCLUDE (as_of)
FROM weeks QUALIFY rank <= 20
"""

DOMAIN_SPIKE_DAYS = f"""
WITH {_CALENDAR_CTE},
days AS (
    SELECT domain, run_date, n, count(DISTINCT id) AS story_count
    FROM stories JOIN calendar USING (run_date) WHERE domain <> '' GROUP BY ALL
)
SELECT d.domain, d.run_date, d.story_count, coalesce(sum(e.story_count), 0) / 7 AS baseline
FROM days d LEFT JOIN days e ON e.domain = d.domain AND e.n BETWEEN d.n - 7 AND d.n - 1
WHERE d.n > 7 AND d.story_count >= 3
GROUP BY ALL HAVING 7 * d.story_count > 3 * coalesce(sum(e.story_count), 0)
"""

DOMAIN_SHARE_BY_MONTH = """
WITH peaks AS (
    SELECT year, month, domain, id, max(coalesce(score, 0)) AS score
    FROM stories WHERE id IS NOT NULL AND domain <> '' GROUP BY ALL
),
domains AS (
    SELECT year, month, domain, count(*) AS story_count, sum(score)::BIGINT AS total_score
    FROM peaks GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS rank,
       total_score / nullif(sum(total_score) OVER period, 0) AS share,
       sum(total_score) OVER ranking / nullif(sum(total_score) OVER period, 0) AS cumulative_share
FROM domains
WINDOW period AS (PARTITION BY year, month),
       ranking AS (PARTITION BY year, month ORDER BY total_score DESC, domain)
"""

AUTHOR_STORY_TOTALS = """
WITH peaks AS (
    SELECT "by" AS author, id, max(coalesce(score, 0)) AS score,
           max(coalesce(descendants, 0)) AS comments,
           min(run_date) AS first_date, max(run_date) AS last_date
    FROM stories WHERE id IS NOT NULL AND author <> '' GROUP BY ALL
)
SELECT author, count(*) AS story_count, sum(score)::BIGINT AS total_score,
       sum(comments)::BIGINT AS total_comments, median(score) AS median_score,
       first(id ORDER BY score DESC, id) AS best_id,
       min(first_date) AS first_seen, max(last_date) AS last_seen
FROM peaks GROUP BY author
"""

AUTHOR_TOP_DOMAIN = """
WITH pairs AS (
    SELECT "by" AS author, domain, count(DISTINCT id) AS pair_stories
    FROM stories WHERE id IS NOT NULL AND author <> '' AND domain <> '' GROUP BY ALL
)
SELECT *, pair_stories / sum(pair_stories) OVER (PARTITION BY author) AS author_share,
       pair_stories / sum(pair_stories) OVER (PARTITION BY domain) AS domain_share,
       count(*) OVER (PARTITION BY author) AS domain_count
FROM pairs QUALIFY row_number() OVER (PARTITION BY author ORDER BY pair_stories DESC, domain) = 1
"""

AUTHOR_COHORT_RETENTION = """
WITH active AS (
    SELECT DISTINCT "by" AS author, date_trunc('week', run_date::DATE)::DATE AS week
    FROM stories WHERE author <> ''
),
expected AS (
    SELECT author, cohort,
           unnest(generate_series(0, ((SELECT max(run_date)::DATE FROM stories) - cohort) // 7))
               ::INTEGER AS week_offset
    FROM (SELECT author, min(week) AS cohort FROM active GROUP BY ALL)
)
SELECT cohort::VARCHAR AS cohort_week, week_offset, count(*) AS cohort_size,
       count(week) AS active_authors, count(week) / count(*) AS retention
FROM expected e LEFT JOIN active a ON a.author = e.author AND week = cohort + 7 * week_offset
GROUP BY ALL
"""
