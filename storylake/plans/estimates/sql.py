"""DuckDB reference queries that give the exact results used to test the estimates."""

EXACT_DAILY_REACH = """
SELECT run_date, count(*), count(DISTINCT id), count(DISTINCT nullif("by", '')),
       count(DISTINCT nullif(domain, ''))
FROM stories GROUP BY 1 ORDER BY 1
"""

COMMENTERS_BY_DATE = """
SELECT to_timestamp(time)::DATE::VARCHAR, list(DISTINCT "by")
FROM thread_comments WHERE time IS NOT NULL AND "by" <> '' GROUP BY 1
"""

SCORES_BY_DOMAIN = """
SELECT domain, list(score ORDER BY score)
FROM stories WHERE domain <> '' AND score IS NOT NULL GROUP BY 1
"""

ROWS_BY_DOMAIN = "SELECT domain, count(*) FROM stories WHERE domain <> '' GROUP BY 1"
