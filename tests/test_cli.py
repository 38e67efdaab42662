"""Tests for the CLI, covering loads, reports and ad-hoc SQL."""

import inspect
import re
from pathlib import Path

import pytest

from storylake.cli import REQUIRED_OPTIONS, build_parser, main
from storylake.functions.dates import utc_today
from storylake.plans.ingest.load import Lake
from storylake.registry import get_all_commands, get_all_queries
from storylake.sources.scratch import generate_unique_name
from storylake.sources.tables import STORIES
from tests.helpers import make_dataframe, story, collect_tuples


def test_every_query_has_a_subcommand_without_sample_date_defaults():
    parser = build_parser()
    for name, query in get_all_queries().items():
        required_options = set(REQUIRED_OPTIONS) & set(
            inspect.signature(query).parameters
        )
        date_args = [
            f"--{option.replace('_', '-')}=2030-01-01" for option in required_options
        ]
        options = parser.parse_args([name, "--data-dir", "tables", *date_args])
        assert options.job is query and not re.search("'202[34]", repr(options))
    assert (
        parser.parse_args(["daily_story_load", "--data-dir", "d"]).run_date
        == utc_today()
    )


def test_documented_jobs_match_registry():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`", docs, re.MULTILINE) == [
        *get_all_commands(),
        *get_all_queries(),
    ]


def test_options_are_parsed_as_their_parameter_types():
    parse = build_parser().parse_args
    assert parse("domain_spike_days --data-dir d --factor 2.5".split()).factor == 2.5
    assert parse("daily_snapshot_stats --data-dir d --months 02 03".split()).months == [
        "02",
        "03",
    ]
    with pytest.raises(SystemExit):
        parse("top_ranked_ids --data-dir d --top-n many".split())


def test_load_bootstrap_reports_and_sql_end_to_end(
    spark, awkward_dir, tmp_path, capsys
):
    stories_path = f"{tmp_path}/raw/stories"
    database = generate_unique_name("news")
    table_args = ["--table", f"{database}.stories"]
    load_args = [
        "--data-dir",
        awkward_dir,
        "--run-date",
        "2024-02-11",
        "--root",
        str(tmp_path),
    ]
    main(
        ["daily_story_load", *load_args, "--top-n", "5", "--save", f"{tmp_path}/loaded"]
    )
    main(["bootstrap", "--location", stories_path, "--database", database])
    main(
        [
            "reports",
            *table_args,
            "--as-of",
            "2024-02-11",
            "--output",
            f"{tmp_path}/reports",
        ]
    )
    main(
        [
            "sql",
            *table_args,
            "--query",
            "SELECT count(*) AS n FROM stories",
            "--save",
            f"{tmp_path}/n",
        ]
    )

    loaded_count = spark.read.parquet(f"{tmp_path}/loaded").count()
    assert loaded_count > 0
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/n")) == [(loaded_count,)]
    assert (
        spark.read.parquet(f"{tmp_path}/reports/field_audit").first().total
        == loaded_count
    )
    assert "daily_top_by_score" in capsys.readouterr().out


def test_resume_and_verify_support_custom_prefix(spark, awkward_dir, tmp_path):
    table_args = ["--table", f"{generate_unique_name('news')}.stories"]
    lake_args = [*table_args, "--root", str(tmp_path), "--prefix", "bronze/news"]
    main(["resume", *lake_args, "--data-dir", awkward_dir])
    # Add a synthetic file outside of any load so that its partition fails verification.
    (tmp_path / "bronze/news/year=2024/month=02/day=12/extra.json").write_text(
        '{"id": 1}'
    )
    main(["verify", *lake_args, "--save", f"{tmp_path}/verdicts"])
    consistency_by_date = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/verdicts")["run_date", "consistent"]
        )
    )
    assert consistency_by_date == {f"2024-02-{day}": day != 12 for day in range(10, 16)}


def test_front_page_paginates_all_stories_and_logs_empty_dates(spark, tmp_path, caplog):
    lake = Lake(spark, str(tmp_path), f"{generate_unique_name('news')}.stories")
    lake.publish(
        make_dataframe(spark, STORIES, [story(n, "2024-02-11") for n in range(450)])
    )
    for day in ("2024-02-10", "2024-02-11"):
        main(
            [
                "front_page",
                "--table",
                lake.table,
                "--day",
                day,
                "--output",
                f"{tmp_path}/{day}",
            ]
        )
    assert (
        not (tmp_path / "2024-02-10").exists()
        and "No stories yet for 2024-02-10" in caplog.text
    )

    positions, next_pages = [], ["page-1.html"]
    while next_pages:
        page = (tmp_path / "2024-02-11" / next_pages[0]).read_text(encoding="utf-8")
        positions += map(int, re.findall(r'"position":(\d+)', page))
        next_pages = re.findall(r'href="([^"]+)">Next', page)
    assert positions == list(range(1, 451))
