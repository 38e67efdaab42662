"""Record fetches that returned no item. These failures do not stop the run."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storylake.operators.calendar import run_dates
from storylake.plans.ingest.items import FAILURE_OUTCOMES, get_fetch_outcomes
from storylake.schemas import BIGINT, INT, STRING, build_schema
from storylake.sources.day_table import DatePartitionedTable
from storylake.sources.scratch import materialize

log = logging.getLogger(__name__)

FAILED_FETCH_SCHEMA = build_schema(
    feed_id=BIGINT,
    run_date=STRING,
    rank=INT,
    item_id=BIGINT,
    response_id=BIGINT,
    status=INT,
    outcome=STRING,
)


def get_failure_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return the table of failed fetches under ``root``."""
    return DatePartitionedTable(spark, root, FAILED_FETCH_SCHEMA)


def write_failures(
    outcomes: DataFrame, failure_table: DatePartitionedTable, dates: Iterable[str]
) -> None:
    """Overwrite the partitions for ``dates`` with the failed fetches in ``outcomes``."""
    failure_dates = failure_table.replace(
        outcomes.filter(col("outcome").isin(*FAILURE_OUTCOMES)), dates
    )
    if failure_dates:
        log.warning(
            "Fetches failed on %s; see %s",
            ", ".join(sorted(failure_dates)),
            failure_table.root,
        )


def get_fetched_items(
    ranked_ids: DataFrame, responses: DataFrame, failure_table: DatePartitionedTable
) -> DataFrame:
    """Return positions with a fetched item of any type, and write the rest to ``failure_table``."""
    outcomes = materialize(get_fetch_outcomes(ranked_ids, responses, "type", "title"))
    write_failures(outcomes, failure_table, run_dates(outcomes))
    return outcomes.filter(~col("outcome").isin(*FAILURE_OUTCOMES)).select(
        "feed_id", "run_date", "rank", "item_id", "response_id", "type", "title"
    )
