"""Source audits: fetch outcomes for ranked ids, retry effectiveness and JSON schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
)

from storylake.functions import json_objects
from storylake.functions.numbers import zero_if_null
from storylake.plans.ingest import items, rankings
from storylake.sources.scratch import materialize


def count_outcomes_by_day(
    ranked_lists: DataFrame, responses: DataFrame, top_n: int = rankings.TOP_N
) -> DataFrame:
    """Count feeds, ranked positions and positions per fetch outcome for each run date."""
    outcome_counts = (
        items.get_fetch_outcomes(
            rankings.explode_ranked_ids(ranked_lists, top_n), responses
        )
        .groupBy("run_date")
        .agg(
            count("*").alias("listed"),
            *(count_if(col("outcome") == name).alias(name) for name in items.OUTCOMES),
        )
    )
    feed_counts = ranked_lists.groupBy("run_date").agg(
        count_distinct("feed_id").alias("feeds")
    )
    return feed_counts.join(outcome_counts, "run_date", "left").fillna(0)


def count_retries_by_day(responses: DataFrame) -> DataFrame:
    """Count retried fetches, and the items recovered or lost by retries, for each run date.

    The load uses only the latest response, so a retry that fails after a success loses the item.
    """
    fetch_keys = ["run_date", "list_id", "item_id"]
    is_delivered = ~col("outcome").isin(*items.FAILURE_OUTCOMES)
    fetches = (
        items.with_outcome(responses, keys=())
        .select(*fetch_keys, "response_id", is_delivered.alias("delivered"))
        .distinct()
        .groupBy(*fetch_keys)
        .agg(
            count("*").alias("attempts"),
            min_by("delivered", "response_id").alias("at_first"),
            max_by("delivered", "response_id").alias("at_last"),
            bool_or("delivered").alias("ever"),
        )
    )
    return fetches.groupBy("run_date").agg(
        count("*").alias("fetches"),
        count_if(col("attempts") > 1).alias("retried"),
        count_if(col("at_last") & ~col("at_first")).alias("recovered"),
        count_if(col("ever") & ~col("at_last")).alias("lost_by_retry"),
        count_if(~col("ever")).alias("never_delivered"),
        F.max("attempts").alias("most_attempts"),
    )


def profile_field_presence(responses: DataFrame) -> DataFrame:
    """Count the items in which each top-level key is populated, null or absent, per run date.

    Every observed key is reported for every date, so keys dropped by the source remain visible.
    """
    parsed = json_objects.with_json_object(
        responses.filter(items.is_successful()), "body", "item"
    )
    null_flags = transform(
        json_objects.extract_raw_members(col("body")),
        lambda member: struct(
            member.key.alias("key"), (member.value == "null").alias("is_null")
        ),
    )
    # Deduplicate redeliveries after projecting to keys and null flags, far smaller than the bodies.
    item_fields = parsed.dropna(subset="item").select(
        "response_id", "run_date", null_flags.alias("shape")
    )
    entries = item_fields.distinct().select(
        "run_date", posexplode("shape").alias("place", "entry")
    )
    field_counts = materialize(
        entries.groupBy("run_date", col("entry.key").alias("field")).agg(
            count_if(~col("entry.is_null")).alias("filled"),
            count_if(col("entry.is_null")).alias("explicit_null"),
            # Every item has exactly one first key, so these sum to the date's item count.
            count_if(col("place") == 0).alias("first_keys"),
        )
    )
    daily_totals = field_counts.groupBy("run_date").agg(
        F.sum("first_keys").alias("items")
    )
    daily_totals_array = daily_totals.agg(
        collect_list(struct("run_date", "items"))
    ).scalar()
    fields = field_counts.groupBy("field").agg(F.min("run_date").alias("first_date"))
    field_date_grid = fields.withColumn("days", daily_totals_array).select(
        "field", "first_date", inline("days")
    )
    filled_count = zero_if_null("filled")
    null_count = zero_if_null("explicit_null")
    return field_date_grid.join(field_counts, ["run_date", "field"], "left").select(
        "run_date",
        "field",
        filled_count.alias("filled"),
        null_count.alias("explicit_null"),
        (col("items") - filled_count - null_count).alias("absent"),
        "first_date",
    )
