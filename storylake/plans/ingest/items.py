"""Classify item fetch responses and clean the stories they contain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, when

from storylake.functions import json_objects, urls
from storylake.functions.text import stripped
from storylake.operators.latest import latest_per_key
from storylake.schemas import ITEM_SCHEMA, STORY_SCHEMA

# Possible fetch outcomes, in evaluation order.
OUTCOMES = ("unanswered", "failed", "bad_body", "not_story", "kept")
# Outcomes in which no item was returned.
FAILURE_OUTCOMES = OUTCOMES[:3]

MIN_ERROR_STATUS = 400


def is_successful() -> Column:
    """Return whether a response has a non-error ``status``. The result is never null."""
    return col("status").isNotNull() & (col("status") < MIN_ERROR_STATUS)


def with_outcome(
    responses: DataFrame, keys: Sequence[str] = tuple(ITEM_SCHEMA.names)
) -> DataFrame:
    """Parse ``keys`` from ``body`` into ``item``, and add ``outcome``, one of ``OUTCOMES``."""
    outcome = (
        when(col("response_id").isNull(), "unanswered")
        .when(~is_successful(), "failed")
        .when(col("item").isNull() | ~json_objects.has_any_key("body"), "bad_body")
        .when(json_objects.field("item", "type") == "story", "kept")
        .otherwise("not_story")
    )
    parsed = json_objects.with_json_object(responses, "body", "item", ["type", *keys])
    return parsed.withColumn("outcome", outcome)


def _join_latest_response(
    ranked_ids: DataFrame, responses: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    # Deduplicate retries and redeliveries first, so there is one response per join key.
    join_keys = ["list_id", "item_id"]
    projected = responses.select(*join_keys, "response_id", "status", *extra_columns)
    return ranked_ids.join(
        latest_per_key(projected, join_keys, ["response_id"]), join_keys, "left"
    )


def fetches(ranked_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each ranked position to its latest response, and add ``item`` and ``outcome``."""
    successful_body = when(is_successful(), col("body")).alias("body")
    return with_outcome(_join_latest_response(ranked_ids, responses, successful_body))


def get_fetch_outcomes(
    ranked_ids: DataFrame, responses: DataFrame, *text_fields: str
) -> DataFrame:
    """Like ``fetches``, but select only the item's ``text_fields`` to avoid shuffling bodies."""
    fields = (json_objects.field("item", key).alias(key) for key in text_fields)
    outcomes = _join_latest_response(
        ranked_ids, with_outcome(responses, text_fields), "outcome", *fields
    )
    return outcomes.fillna({"outcome": "unanswered"})


def with_story_columns(outcomes: DataFrame, run_ts: str) -> DataFrame:
    """Add the lake's story columns, derived from ``item``. Rows without a story get defaults.

    An absent URL, author, score or comment count gets a default, but explicit nulls are preserved
    so that audits can distinguish omitted fields from fields sent as null.
    """
    source_item = col("_given")

    def get_or_default(key: str, default: str | int) -> Column:
        return when(json_objects.has_key("item", key), source_item[key]).otherwise(
            default
        )

    kids = coalesce(source_item["kids"], array())
    story_columns = {
        **{key: source_item[key] for key in ("id", "time", "type")},
        **{key: stripped(source_item[key]) for key in ("title", "text")},
        **{key: get_or_default(key, "") for key in ("url", "by")},
        **{key: get_or_default(key, 0) for key in ("score", "descendants")},
        "domain": urls.domain(source_item["url"]),
        "kids": kids,
        "kids_count": size(kids).cast("bigint"),
        "run_ts": lit(run_ts),
    }
    typed_items = outcomes.withColumn(
        "_given", json_objects.as_struct("item", ITEM_SCHEMA)
    )
    return typed_items.withColumns(story_columns).drop("_given", "item")


def clean_stories(responses: DataFrame, run_ts: str) -> DataFrame:
    """Return one cleaned row, with its ``response_id``, for each distinct story response."""
    successes = responses.filter(is_successful()).select(
        "response_id", "run_date", "status", "body"
    )
    stories = with_outcome(successes.distinct()).filter(col("outcome") == "kept")
    return with_story_columns(stories, run_ts).select(
        "response_id", *STORY_SCHEMA.names
    )


def url_domains(responses: DataFrame) -> DataFrame:
    """Return each distinct URL in parseable bodies, with its domain under both bare-host rules."""
    parsed = json_objects.with_json_object(responses, "body", "item", ["url"])
    item_urls = parsed.select(json_objects.field("item", "url").alias("url")).dropna()
    url = col("url")
    return item_urls.distinct().withColumns(
        {"domain": urls.domain(url), "domain_or_host": urls.domain_or_host(url)}
    )
