"""Render each day's stories as HTML pages for offline reading."""

from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    floor,
    format_string,
    lit,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from storylake.operators.latest import latest_per_key
from storylake.operators.ordered import with_prefix_sums
from storylake.plans.upkeep.cleaning import DEDUP_ORDER_COLUMNS
from storylake.schemas import STORY_SCHEMA
from storylake.sources.scratch import materialize
from storylake.sources.task_files import write_text_files

# Template placeholder for the page's stories as a JSON array.
STORIES_PLACEHOLDER = "__STORIES_DATA__"
# Optional placeholder for the previous/next links on exported pages.
PAGE_LINKS_PLACEHOLDER = "<!-- page links -->"
PAGE_SIZE = 200


def load_template(path: str | None = None) -> str:
    """Load a local template, or the bundled one that lists links with scores and comment counts."""
    source = (
        Path(path) if path else resources.files(__package__).joinpath("reader.html")
    )
    return source.read_bytes().decode()


def escape_json_for_script(json_text: Column) -> Column:
    """Escape "<" in JSON so that a title cannot close the enclosing script element."""
    return replace(json_text, lit("<"), lit("\\u003c"))


def filled(template: str, stories_json: Column, links: Column | None = None) -> Column:
    """Render ``template``. Raises ``ValueError`` if ``STORIES_PLACEHOLDER`` is missing."""
    if STORIES_PLACEHOLDER not in template:
        raise ValueError(f"The template does not contain {STORIES_PLACEHOLDER}")
    html = lit(template)
    if links is not None:
        html = replace(html, lit(PAGE_LINKS_PLACEHOLDER), links)
    return replace(html, lit(STORIES_PLACEHOLDER), stories_json)


def render_pages(
    stories: DataFrame, template: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Render each run date's deduplicated stories as ``html`` pages, highest score first.

    Pages are numbered from 1 and rows with a null id are dropped. Each story's JSON contains the
    lake columns and its ``position`` within the day. Stories are collected per page, so no task
    has to hold a whole day in memory.
    """
    html = filled(template, col("stories_json")).alias("html")
    return _paginate(stories, page_size).select("run_date", "page", "story_count", html)


def export_pages(
    day_stories: DataFrame, template: str, output_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write one day's pages as linked ``page-<n>.html`` files and return a manifest of them."""
    pages = materialize(_paginate(day_stories, page_size))
    page = col("page")
    link_template = '<a href="page-%d.html">{}</a>'
    links = concat_ws(
        " ",
        when(page > 1, format_string(link_template.format("Previous"), page - 1)),
        when(
            page < pages.count(), format_string(link_template.format("Next"), page + 1)
        ),
    )
    html = filled(template, col("stories_json"), links)
    location = write_text_files(
        pages, output_dir, format_string("page-%d.html", page), html
    )
    return pages.select("run_date", "page", "story_count", location.alias("location"))


def _paginate(stories: DataFrame, page_size: int) -> DataFrame:
    keys = ["id", "run_date"]
    valid_rows = stories.filter(col("id").isNotNull()).select(*STORY_SCHEMA.names)
    # Rank a narrow projection of the scores, then join the wide columns back.
    order_cols = DEDUP_ORDER_COLUMNS[: DEDUP_ORDER_COLUMNS.index("score") + 1]
    scores = latest_per_key(
        valid_rows.select(*keys, *order_cols), keys, order_cols
    ).select(*keys, "score")
    ranks = with_prefix_sums(scores, ["run_date"], [desc("score"), "id"], ahead=lit(1))
    ranked = latest_per_key(valid_rows, keys, DEDUP_ORDER_COLUMNS).join(
        ranks.drop("score"), keys
    )

    entry = struct((col("ahead") + 1).alias("position"), *STORY_SCHEMA.names)
    page_json = to_json(sort_array(collect_list(entry)), {"ignoreNullFields": "false"})
    page = (floor(col("ahead") / page_size) + 1).alias("page")
    return ranked.groupBy("run_date", page).agg(
        count("*").alias("story_count"),
        escape_json_for_script(page_json).alias("stories_json"),
    )
