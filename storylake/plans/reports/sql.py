"""DuckDB reference SQL for testing this package's queries. DuckDB sorts nulls last."""

REGISTERED_TABLE_TOP10 = """
SELECT title, domain, "by" AS author, score, descendants AS comments
FROM stories WHERE (year, month, day) = ('2024', '02', '11')
ORDER BY score DESC, id, title, domain, author, comments LIMIT 10
"""

ADHOC_LAKE_SQL = """
SELECT strftime(run_date::DATE, '%a %d %b %Y') AS snapshot,
       DATE '2024-02-11' - run_date::DATE AS days_ago, domain,
       count(DISTINCT id) AS story_count, count(DISTINCT "by") FILTER ("by" <> '') AS authors,
       max(score) AS best_score
FROM stories WHERE domain <> '' AND run_date > '2024-01-28' GROUP BY ALL
"""

DAILY_TOP_BY_SCORE = """
SELECT id, title, url, domain, "by" AS author, score,
       descendants AS total_comments, kids_count AS direct_replies
FROM stories WHERE (year, month, day) = ('2024', '01', '15')
ORDER BY score DESC, id, title, url, domain, author, total_comments, direct_replies LIMIT 10
"""

DAILY_SNAPSHOT_STATS = """
SELECT run_date, count(*) AS story_count, avg(score) AS avg_score, max(score) AS max_score,
       sum(descendants)::BIGINT AS total_comments
FROM stories WHERE year || '-' || month IN ('2024-01', '2024-12')
GROUP BY ALL ORDER BY run_date DESC LIMIT 30
"""

TOP_DOMAINS_7D = """
SELECT domain, count(*) AS story_count, sum(score)::BIGINT AS total_score,
       avg(score) AS avg_score, max(score) AS best_score
FROM stories WHERE run_date >= '2024-02-04' AND domain <> ''
GROUP BY ALL ORDER BY total_score DESC, domain LIMIT 20
"""

SELF_POSTS = """
SELECT id, title, "by" AS author, score, descendants AS comments, run_date
FROM stories WHERE coalesce(url, '') = '' AND score > 100
ORDER BY score DESC, id, title, author, comments, run_date LIMIT 50
"""

PROLIFIC_AUTHORS = """
SELECT "by" AS author, count(*) AS stories_in_top, avg(score) AS avg_score,
       max(score) AS best_score, sum(descendants)::BIGINT AS total_comments_generated
FROM stories WHERE author <> '' AND score > 50
GROUP BY ALL ORDER BY stories_in_top DESC, author LIMIT 25
"""

AUTHOR_CONSISTENCY = """
SELECT "by" AS author, count(DISTINCT run_date) AS days_active, count(*) AS total_stories,
       avg(score) AS avg_score
FROM stories WHERE author <> ''
GROUP BY ALL HAVING days_active > 3 ORDER BY days_active DESC, author LIMIT 20
"""

SCORE_PER_COMMENT = """
SELECT id, title, domain, score, descendants AS comments,
       ((200 * score::HUGEINT + comments) // (2 * comments)) / 100 AS score_per_comment, run_date
FROM stories WHERE score > 200 AND comments > 0
ORDER BY score_per_comment DESC, id, title, domain, score, comments, run_date LIMIT 20
"""

REPLY_STRUCTURE = """
SELECT id, title, score, kids_count AS direct_replies, descendants AS total_tree,
       total_tree - direct_replies AS nested_comments, run_date
FROM stories WHERE total_tree > 50
ORDER BY direct_replies DESC, id, title, score, total_tree, run_date LIMIT 20
"""

SCORE_BUCKETS = """
WITH banded AS (
    SELECT descendants,
           len([edge FOR edge IN [50, 100, 200, 500, 1000] IF coalesce(score >= edge, true)])
               AS band
    FROM stories
)
SELECT ['0-49', '50-99', '100-199', '200-499', '500-999', '1000+'][band + 1] AS score_bucket,
       count(*) AS story_count, avg(descendants) AS avg_comments
FROM banded GROUP BY band ORDER BY band
"""

DOMAIN_VELOCITY = """
WITH weeks AS (
    SELECT domain,
           count(*) FILTER (run_date >= '2024-02-04') AS stories_this_week,
           count(*) FILTER (run_date BETWEEN '2024-01-28' AND '2024-02-03') AS stories_last_week,
           sum(score) FILTER (run_date >= '2024-02-04') AS points,
           count(score) FILTER (run_date >= '2024-02-04') AS scored
    FROM stories WHERE domain <> '' GROUP BY ALL
)
SELECT domain, stories_this_week, stories_last_week,
       stories_this_week - stories_last_week AS week_delta,
       sign(points) * ((20 * abs(points) + scored) // (2 * scored)) / 10 AS avg_score_this_week
FROM weeks WHERE stories_this_week >= 3 ORDER BY week_delta DESC, domain LIMIT 20
"""

DAILY_WINNER = """
WITH winners AS (
    SELECT * FROM stories WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date ORDER BY score DESC, id, title, domain, "by") = 1
)
SELECT run_date, title AS top_story, domain AS top_domain, "by" AS top_author, score AS top_score
FROM (SELECT DISTINCT run_date FROM stories) LEFT JOIN winners USING (run_date)
ORDER BY run_date DESC LIMIT 30
"""

FIELD_AUDIT = """
SELECT run_date, count(*) AS total,
       total - count(nullif(url, '')) AS missing_url,
       total - count(nullif("by", '')) AS missing_author,
       total - count(nullif(title, '')) AS missing_title,
       count(*) FILTER (score = 0) AS zero_score
FROM stories GROUP BY run_date ORDER BY run_date DESC
"""

DUPLICATE_IDS = """
SELECT id, count(DISTINCT run_date) AS run_dates, min(run_date) AS first_seen,
       max(run_date) AS last_seen, max(score) AS max_score
FROM stories GROUP BY ALL HAVING run_dates > 1 ORDER BY run_dates DESC, id LIMIT 20
"""

STANDARD_REPORTS = {
    "daily_top_by_score": DAILY_TOP_BY_SCORE,
    "daily_snapshot_stats": DAILY_SNAPSHOT_STATS,
    "top_domains_7d": TOP_DOMAINS_7D,
    "self_posts": SELF_POSTS,
    "prolific_authors": PROLIFIC_AUTHORS,
    "author_consistency": AUTHOR_CONSISTENCY,
    "score_per_comment": SCORE_PER_COMMENT,
    "reply_structure": REPLY_STRUCTURE,
    "score_buckets": SCORE_BUCKETS,
    "domain_velocity": DOMAIN_VELOCITY,
    "daily_winner": DAILY_WINNER,
    "field_audit": FIELD_AUDIT,
    "duplicate_ids": DUPLICATE_IDS,
}

# Excludes ``location``, which varies between runs.
DAILY_REPORT_BATCH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in STANDARD_REPORTS.items()
)

READER_ENTRIES = """
SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY score DESC, id) AS position,
       id, title, url, score
FROM (
    SELECT * FROM stories WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, run_date
        ORDER BY run_ts DESC, score DESC, descendants DESC, title DESC, url DESC) = 1
)
ORDER BY run_date, position
"""
