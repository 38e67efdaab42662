"""DuckDB reference queries for tests: the rows each model must cover and their ground truth."""

NEW_STORY_OUTCOMES = """
SELECT id, max(score) > 200 AS is_hit FROM stories WHERE id IS NOT NULL
GROUP BY id HAVING min(run_date) >= '2024-01-22' AND is_hit IS NOT NULL
"""

NEXT_DAY_SCORES = """
WITH days AS (SELECT id, run_date, max(score) AS score FROM stories WHERE score > 0 GROUP BY ALL)
SELECT a.id, a.run_date, a.score, b.score AS next_score
FROM days a JOIN days b ON b.id = a.id AND b.run_date::DATE = a.run_date::DATE + 1
WHERE a.run_date >= '2024-01-22'
"""

NEXT_DAY_STAYS = """
WITH days AS (SELECT DISTINCT id, run_date, run_date::DATE AS date FROM stories)
SELECT a.id, a.run_date, b.id IS NOT NULL AS stays
FROM days a LEFT JOIN days b ON b.id = a.id AND b.date = a.date + 1
WHERE a.id IS NOT NULL AND a.run_date >= '2024-01-22' AND a.date + 1 IN (SELECT date FROM days)
"""

TITLES_WITH_TERMS = r"""
SELECT id, min(title) AS title FROM stories WHERE id IS NOT NULL AND title <> ''
GROUP BY id HAVING regexp_matches(min(title), '[\pL\pM\p{Nd}]')
"""

AUTHOR_DOMAIN_LINKS = """
SELECT "by" AS author, domain, min(run_date) < '2024-01-22' AS in_training FROM stories
WHERE author <> '' AND domain <> '' GROUP BY ALL
"""

FINAL_WEEK_DOMAIN_STORIES = """
SELECT domain, count(DISTINCT id) AS actual FROM stories
WHERE run_date BETWEEN '2024-02-05' AND '2024-02-11' GROUP BY 1
"""
