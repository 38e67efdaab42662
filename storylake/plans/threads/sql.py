"""DuckDB reference SQL for testing this package's queries."""

_COMMENTS_CTE = "comments AS (SELECT DISTINCT * FROM thread_comments)"

# Pairs each comment with itself and all its ancestors; ``paths`` keeps only the topmost one.
_ANCESTRY_CTE = f"""{_COMMENTS_CTE},
ancestry AS (
    SELECT id, id AS ancestor, parent AS above, 1 AS depth FROM comments
    UNION ALL
    SELECT a.id, c.id, c.parent, depth + 1 FROM ancestry a JOIN comments c ON c.id = above
),
paths AS (SELECT * FROM ancestry QUALIFY depth = max(depth) OVER (PARTITION BY id))"""

DIRECT_REPLY_JOIN = f"""
WITH {_COMMENTS_CTE},
listed AS (SELECT DISTINCT id, unnest(kids) AS reply FROM stories),
submissions AS (SELECT id, min(time) AS submitted FROM stories WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, count(reply) AS listed_replies, count(c.id) AS found_replies,
       count(DISTINCT nullif(c."by", '')) AS repliers,
       min(c.time) - submitted AS first_reply_seconds
FROM submissions s LEFT JOIN listed USING (id) LEFT JOIN comments c ON c.id = reply
GROUP BY s.id, submitted
"""

COMMENT_THREAD_ROOTS = f"""
WITH RECURSIVE {_ANCESTRY_CTE}
SELECT p.id, ancestor AS top_comment_id, s.id AS story_id, if(s.id IS NULL, NULL, depth) AS depth
FROM paths p LEFT JOIN (SELECT DISTINCT id FROM stories) s ON s.id = above
"""

THREAD_SIZE_CHECK = f"""
WITH RECURSIVE {_ANCESTRY_CTE}
SELECT above AS id, count(*) AS tree_size,
       count(*) FILTER (deleted IS NOT TRUE AND dead IS NOT TRUE) AS live_comments,
       max(depth) AS max_depth, count(DISTINCT nullif("by", '')) AS participants, reported,
       live_comments - reported AS difference
FROM paths JOIN comments USING (id)
JOIN (SELECT id AS above, max(descendants) AS reported FROM stories GROUP BY id) USING (above)
GROUP BY above, reported
"""

COMMENT_SUBTREE_SIZES = f"""
WITH RECURSIVE {_ANCESTRY_CTE}
SELECT ancestor AS id, count(*) - 1 AS subtree_size, max(depth) - 1 AS height,
       max(time) AS last_activity
FROM ancestry JOIN comments USING (id) GROUP BY ancestor
"""

THREAD_DISPLAY_ORDER = f"""
WITH RECURSIVE {_COMMENTS_CTE},
last_rows AS (
    SELECT id, kids FROM stories
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, run_ts DESC, kids DESC) = 1
),
walk AS (
    SELECT id AS story_id, id, kids, 0 AS depth, []::BIGINT[] AS route FROM last_rows
    UNION ALL
    SELECT story_id, c.id, c.kids, depth + 1,
           route || [coalesce(list_position(w.kids, c.id), 2147483647), c.id]
    FROM walk w JOIN comments c ON c.parent = w.id
)
SELECT story_id, row_number() OVER (PARTITION BY story_id ORDER BY route) AS position,
       id AS comment_id, depth
FROM walk WHERE depth > 0
"""

AUTHOR_REPLY_EDGES = f"""
WITH {_COMMENTS_CTE},
edges AS (
    SELECT c."by" AS replier, coalesce(p."by", s.author) AS recipient,
           count(s.id) AS story_replies, count(p.id) AS comment_replies,
           max(c.time) AS last_reply_time
    FROM comments c
    LEFT JOIN comments p ON p.id = c.parent
    LEFT JOIN (SELECT id, min(nullif("by", '')) AS author FROM stories GROUP BY id) s
        ON s.id = c.parent
    WHERE replier <> '' AND recipient <> '' AND replier <> recipient GROUP BY ALL
)
SELECT e.*, back.replier IS NOT NULL AS mutual
FROM edges e LEFT JOIN edges back ON back.replier = e.recipient AND back.recipient = e.replier
"""

AUTHOR_CONVERSATION_GROUPS = """
WITH RECURSIVE
answers AS (
    SELECT DISTINCT c."by" AS author, p."by" AS partner
    FROM thread_comments c JOIN thread_comments p ON p.id = c.parent
    WHERE author <> '' AND partner <> '' AND author <> partner
),
pairs AS (SELECT * FROM answers INTERSECT SELECT partner, author FROM answers),
reached AS (
    SELECT author, author AS origin FROM pairs GROUP BY author HAVING author < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN pairs USING (author) WHERE partner > origin
)
SELECT author, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, partners
FROM (SELECT author, min(origin) AS group_name FROM reached GROUP BY author)
JOIN (SELECT author, count(*) AS partners FROM pairs GROUP BY author) USING (author)
"""

REPLY_WEIGHTS = """
SELECT c."by" AS src, p."by" AS dst, count(DISTINCT c.id)
FROM thread_comments c JOIN thread_comments p ON p.id = c.parent
WHERE src <> '' AND dst <> '' AND src <> dst GROUP BY ALL
"""

UNFETCHED_REPLIES = """
WITH mentions AS (
    SELECT unnest(kids) AS id, id AS parent, NULL AS reply FROM stories
    UNION ALL SELECT unnest(kids), id, NULL FROM thread_comments
    UNION ALL SELECT parent, NULL, id FROM thread_comments
)
SELECT id, max(parent) AS listed_by, count(DISTINCT reply) AS waiting_replies
FROM mentions ANTI JOIN thread_comments USING (id) ANTI JOIN stories USING (id) GROUP BY id
"""
