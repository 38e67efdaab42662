"""Test batch reports and ad-hoc SQL on a registered lake table, and reader page rendering."""

import json
from datetime import date

import pytest
from pyspark.errors import ParseException

from storylake.plans.ingest.load import Lake
from storylake.plans.reports import adhoc, batch, library, queries, reader, sql
from storylake.plans.reports.narrow_copy import refresh_narrow_copy
from storylake.sources import catalog
from storylake.sources.tables import STORIES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    run_sql,
    story,
    collect_tuples,
    write_table,
)


@pytest.fixture(scope="module")
def table(spark, awkward_dir, tmp_path_factory):
    lake = Lake(
        spark,
        str(tmp_path_factory.mktemp("lake")),
        catalog.allocate_scratch_table_name(spark),
    )
    lake.publish(STORIES.read(spark, awkward_dir))
    return lake.table


def test_written_reports_match_reference_sql_after_rerun(
    spark, table, awkward_dir, tmp_path
):
    for as_of in ("2024-01-20", queries.AS_OF):
        period = batch.ReportPeriod(
            as_of, queries.SNAPSHOT_DATE, queries.YEAR, queries.MONTHS
        )
        outputs = batch.write_reports(spark, table, period, str(tmp_path)).collect()
    assert {row.report for row in outputs} == set(sql.STANDARD_REPORTS)
    for name, _, location in outputs:
        report = spark.read.parquet(location)
        assert_matches_sql(
            report, sql.STANDARD_REPORTS[name], awkward_dir, ordered=True
        )


def test_single_day_queries_prune_other_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), catalog.allocate_scratch_table_name(spark))
    lake.publish(
        make_dataframe(spark, STORIES, [story(1, "2024-01-01"), story(2, "2024-01-02")])
    )
    # Add a deliberately corrupt file so that any query scanning this partition fails.
    (tmp_path / "raw/stories/year=2024/month=01/day=01/trap.json.gz").write_text(
        "not gzip"
    )
    stories = catalog.read_table(spark, lake.table)
    with pytest.raises(Exception, match="trap.json.gz"):
        stories.count()

    assert len(library.get_headlines(stories, "2024-01-02").collect()) == 1
    for name in ("stories", lake.table, '"' + lake.table.replace(".", '"."') + '"'):
        query = f"SELECT id FROM {name} WHERE run_date >= DATE_FORMAT(CURRENT_DATE, '%Y-%m-%d')"
        result = queries.adhoc_lake_sql(
            spark, "unused", query, "2024-01-02", lake.table
        )
        assert collect_tuples(result) == [(2,)]


def test_republishing_is_idempotent_and_rejects_unrelated_tables(
    spark, table, tmp_path
):
    write_table(
        tmp_path,
        STORIES,
        [story(1, "2024-01-15"), story(2, queries.AS_OF, title="Late")],
    )
    kwargs = {
        "data_dir": str(tmp_path),
        "table": catalog.allocate_scratch_table_name(spark),
    }
    runs = [
        queries.daily_report_batch(spark, root=f"{tmp_path}/out", **kwargs)
        for _ in range(2)
    ]
    assert_same_rows(*runs)
    for day, title in [("2024-01-15", "A title"), (queries.AS_OF, "Late")]:
        top_df = queries.registered_table_top10(spark, day=day, **kwargs)
        assert collect_tuples(top_df.select("title")) == [(title,)]
    with pytest.raises(ValueError, match="is registered over"):
        queries.registered_table_top10(spark, str(tmp_path), table=table)


def test_narrow_copy_refreshes_only_changed_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), catalog.allocate_scratch_table_name(spark))
    root = f"{tmp_path}/copy"
    lake.publish(
        make_dataframe(spark, STORIES, [story(n, f"2024-01-0{n}") for n in (1, 2, 3)])
    )
    refresh_narrow_copy(spark, lake.table, root)
    mtimes_before = get_file_mtimes(f"{root}/days/year=2024/month=01/day=01")
    lake.publish(
        make_dataframe(spark, STORIES, [story(7, "2024-01-02")]), ["2024-01-03"]
    )
    assert sorted(
        collect_tuples(refresh_narrow_copy(spark, lake.table, root).select("id"))
    ) == [(1,), (7,)]
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(root).items()


@pytest.mark.parametrize(
    ("expression", "value"),
    [
        ("DATE_FORMAT(DATE_ADD('day', -3, CURRENT_DATE), '%Y-%m-%d')", "2024-02-29"),
        (
            "date_format(date_add('month', 1, current_date), 'Day %e of %M')",
            "Day 3 of April",
        ),
        (
            "date_format(TIMESTAMP '2024-01-02 15:04:05', '%yT%H:%i:%s %%d')",
            "24T15:04:05 %d",
        ),
        ("date_diff('day', DATE '2024-02-27', CURRENT_DATE)", 5),
        ("CURRENT_DATE", date(2024, 3, 3)),
        ("year(from_unixtime(1700000000))", 2023),
        (
            "'it''s \\d -- CURRENT_DATE' /* it's a comment */",
            "it's \\d -- CURRENT_DATE",
        ),
        ("'${spark.app.name}'", "${spark.app.name}"),
        ("CAST(strpos('abc', 'c') AS VARCHAR)", "3"),
        ("CAST(DATE_ADD('day', -7, CURRENT_DATE) AS VARCHAR)", "2024-02-25"),
        ("hour(date_add('hour', 2, TIMESTAMP '2024-01-02 15:04:05'))", 17),
        ("CAST(date_trunc('month', CURRENT_DATE) AS VARCHAR)", "2024-03-01"),
        (
            "date_format(date_trunc('hour', TIMESTAMP '2024-01-02 15:04:05'), '%e %T')",
            "2 15:00:00",
        ),
        ("split('a.b', '.')", ["a", "b"]),
        ("split('a|b', '|')[1]", "a"),
        ("DATE_FORMAT(DATE '2023-01-01', '%x-%v')", "2022-52"),
        ("day_of_week(date_parse('2024-03-03T10', '%Y-%m-%dT%H'))", 7),
        ("EXTRACT(DOW FROM CURRENT_DATE)", 7),
        ("CAST(7 AS DOUBLE) / NULLIF(2, 0)", 3.5),
        ("CAST(2.7 AS INTEGER)", 3),
        ("greatest(1, NULL)", None),
        ("(SELECT n FROM (VALUES (NULL), (2), (1)) AS t(n) ORDER BY n LIMIT 1)", 1),
        (
            "(SELECT n FROM (VALUES (NULL), (2)) AS t(n) ORDER BY n NULLS FIRST, 1 LIMIT 1)",
            None,
        ),
    ],
)
def test_supports_trino_expressions(spark, table, expression, value):
    query = f'SELECT {expression} AS "a ""b"""; -- end'
    result = adhoc.run_query(spark, table, query, "2024-03-03")
    assert (result.columns, collect_tuples(result)) == (['a "b"'], [(value,)])


@pytest.mark.parametrize(
    "expression",
    ["7 / 2", "SUM(score) / COUNT(*)", "repeat('a', 2)", "date_parse('1', '%Q')"],
)
def test_incompatible_expression_raises_dialect_error(spark, table, expression):
    with pytest.raises(adhoc.DialectError):
        adhoc.run_query(spark, table, f"SELECT {expression} FROM stories")


def test_unsupported_date_specifier_raises(spark, table):
    with pytest.raises(Exception, match="unsupported specifier"):
        adhoc.run_query(
            spark, table, "SELECT date_format(CURRENT_DATE, '%Q')"
        ).collect()


def test_supports_cross_join_unnest(spark, table, awkward_dir):
    query = "SELECT id, kid FROM stories CROSS JOIN UNNEST(kids) AS t(kid)"
    assert_matches_sql(adhoc.run_query(spark, table, query), query, awkward_dir)


def test_supports_cte_and_order_by(spark, table, awkward_dir):
    query = f"""
        WITH recent AS (
            SELECT * FROM {table}
            WHERE CAST(run_date AS DATE) >= DATE_ADD('week', -1, CURRENT_DATE)
        )
        SELECT domain, COUNT(*) AS story_count, SUM(score) AS total_score,
               AVG(score) AS avg_score, MAX_BY(score, score) AS best_score
        FROM recent GROUP BY 1 HAVING domain != '' ORDER BY 3 DESC, 1 LIMIT 20
    """
    result = adhoc.run_query(spark, table, query, queries.AS_OF)
    assert_matches_sql(result, sql.TOP_DOMAINS_7D, awkward_dir, ordered=True)


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE {}",
        "INSERT INTO {} SELECT * FROM stories",
        "SELECT 1; DROP TABLE {}",
    ],
)
def test_rejects_non_query_statements(spark, table, statement):
    with pytest.raises(ParseException):
        adhoc.run_query(spark, table, statement.format(table))


def test_reader_pages_contain_each_story_once_in_order(spark, data_dir):
    pages = reader.render_pages(
        STORIES.read(spark, data_dir), reader.STORIES_PLACEHOLDER, page_size=7
    )
    expected = run_sql(sql.READER_ENTRIES, data_dir)
    entries = []
    for _, page, story_count, html in sorted(collect_tuples(pages)):
        stories = json.loads(html)
        assert len(stories) == story_count
        assert {(entry["position"] + 6) // 7 for entry in stories} == {page}
        entries += [
            tuple(entry[name] for name in expected.column_names) for entry in stories
        ]
    assert entries == collect_tuples(expected)


def test_reader_escapes_script_tags_in_titles(spark):
    # Use a synthetic XSS payload as the title.
    stories = make_dataframe(
        spark, STORIES, [story(1, title="</script><script>alert(1)</script>")]
    )
    html = reader.render_pages(stories, reader.load_template()).first().html
    assert html.count("</script>") == 1 and "alert(1)" in html
