"""Streaming jobs that process ranked lists and item responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when

from storylake.functions.dates import HOUR_SECONDS, utc_now
from storylake.operators.joins import salted_join
from storylake.plans.ingest import items, rankings
from storylake.schemas import (
    BIGINT,
    ID_ARRAY,
    INT,
    ITEM_RESPONSE_SCHEMA,
    STORY_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from storylake.sources.commits import AppendTable, MergeOnReadTable
from storylake.sources.day_table import DatePartitionedTable
from storylake.sources.ledger import CompactingAppendTable
from storylake.streaming.job import StreamJob, filter_unseen_rows

RESPONSE_ID = build_schema(response_id=BIGINT)


class StoryIngest(StreamJob):
    """Ingest responses into the lake exactly once, quarantining failed and malformed ones."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.lake = DatePartitionedTable(
            spark, f"{root}/stories", build_schema(RESPONSE_ID, STORY_SCHEMA)
        )
        self.rejects = DatePartitionedTable(
            spark, f"{root}/rejects", build_schema(ITEM_RESPONSE_SCHEMA, outcome=STRING)
        )
        self.seen = CompactingAppendTable(
            spark, f"{root}/seen", RESPONSE_ID, "response_id"
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.select(*ITEM_RESPONSE_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        classified_df = items.with_outcome(
            filter_unseen_rows(batch_df, self.seen, "response_id", batch_id)
        )
        is_failure = col("outcome").isin(*items.FAILURE_OUTCOMES)
        parsed_df = items.with_story_columns(classified_df, utc_now())
        parsed_df = parsed_df.withColumn(
            "body", when(is_failure, col("body"))
        ).persist()
        try:
            self.lake.append_once(batch_id, parsed_df.filter(col("outcome") == "kept"))
            self.rejects.append_once(batch_id, parsed_df.filter(is_failure))
            self.seen.append(batch_id, parsed_df)
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        return self.lake.read()


class FetchErrorWindows(StreamJob):
    """Track the source's timeouts, HTTP errors and failure rate in tumbling windows of fetch time."""

    counts = ("responses", "timeouts", "http_errors")

    def __init__(self, spark: SparkSession, root: str, window: str = "5 minutes"):
        super().__init__(spark, root)
        self.window = window
        seen_schema = build_schema(RESPONSE_ID, window_start=TIMESTAMP, status=INT)
        self.seen = CompactingAppendTable(
            spark, f"{root}/seen", seen_schema, "response_id"
        )
        window_schema = build_schema(
            window_start=TIMESTAMP, **dict.fromkeys(self.counts, BIGINT)
        )
        self.windows = MergeOnReadTable(
            spark, f"{root}/windows", window_schema, ["window_start"]
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        window_start = F.window("fetched_at", self.window)["start"]
        return responses_df.select(
            "response_id", window_start.alias("window_start"), "status"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = self.seen.append(
            batch_id, filter_unseen_rows(batch_df, self.seen, "response_id", batch_id)
        )
        batch_counts_df = unseen_df.groupBy("window_start").agg(
            count("*").alias("responses"),
            count_if(col("status").isNull()).alias("timeouts"),
            count_if(col("status") >= items.MIN_ERROR_STATUS).alias("http_errors"),
        )
        previous_counts_df = self.windows.read(before=batch_id).join(
            batch_counts_df, "window_start", "left_semi"
        )
        grouped_counts = previous_counts_df.unionByName(batch_counts_df).groupBy(
            "window_start"
        )
        self.windows.merge(
            batch_id,
            grouped_counts.agg(*(F.sum(name).alias(name) for name in self.counts)),
        )

    def result(self) -> DataFrame:
        failure_count = col("timeouts") + col("http_errors")
        return self.windows.read().withColumn(
            "failure_rate", failure_count / col("responses")
        )


class ListResponseJoin(StreamJob):
    """Join each list's top N items to successful responses fetched within ``max_wait_seconds``.

    Either side can arrive first or arbitrarily late, so both are stored. Each match is written
    exactly once, by the micro-batch that contains the later of its two rows.
    """

    list_schema = build_schema(
        list_id=BIGINT, feed_id=BIGINT, listed_at=TIMESTAMP, ids=ID_ARRAY
    )
    answer_schema = build_schema(
        RESPONSE_ID, list_id=BIGINT, item_id=BIGINT, fetched_at=TIMESTAMP
    )
    match_schema = build_schema(
        list_id=BIGINT,
        rank=INT,
        response_id=BIGINT,
        feed_id=BIGINT,
        item_id=BIGINT,
        wait_micros=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        top_n: int = rankings.TOP_N,
        max_wait_seconds: int = HOUR_SECONDS,
    ):
        super().__init__(spark, root)
        self.top_n = top_n
        self.max_wait_seconds = max_wait_seconds
        self.lists = CompactingAppendTable(
            spark, f"{root}/lists", self.list_schema, "list_id"
        )
        self.answers = CompactingAppendTable(
            spark, f"{root}/answers", self.answer_schema, "list_id"
        )
        self.matches = AppendTable(spark, f"{root}/matches", self.match_schema)

    def prepare(self, lists_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        top_n_df = rankings.truncate_to_top_n(lists_df, self.top_n).withColumnRenamed(
            "fetched_at", "listed_at"
        )
        successful_df = responses_df.filter(items.is_successful()).select(
            *self.answer_schema.names
        )
        return top_n_df.select(*self.list_schema.names).unionByName(
            successful_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_list = col("response_id").isNull()
        new_lists_df = self._admit(
            batch_df.filter(is_list), self.lists, "list_id", batch_id
        )
        new_responses_df = self._admit(
            batch_df.filter(~is_list), self.answers, "response_id", batch_id
        )
        lists_df = self.lists.near(new_responses_df, before=batch_id).unionByName(
            new_lists_df
        )
        previous_responses_df = self.answers.near(new_lists_df, before=batch_id)
        matches_df = self._match(lists_df, new_responses_df).union(
            self._match(new_lists_df, previous_responses_df)
        )
        self.matches.append(batch_id, matches_df)

    def result(self) -> DataFrame:
        return self.matches.read()

    @staticmethod
    def _admit(
        df: DataFrame, table: CompactingAppendTable, dedup_key: str, batch_id: int
    ) -> DataFrame:
        unseen_df = filter_unseen_rows(
            df.select(*table.schema.names), table, dedup_key, batch_id
        )
        return table.append(batch_id, unseen_df)

    def _match(self, lists_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        ranked_df = rankings.positions(lists_df)
        joined_df = salted_join(
            responses_df, ranked_df, "list_id", "item_id", spread_by="response_id"
        )
        wait_micros = unix_micros("fetched_at") - unix_micros("listed_at")
        matches_df = joined_df.filter(
            wait_micros.between(0, self.max_wait_seconds * 1_000_000)
        )
        return matches_df.withColumn("wait_micros", wait_micros).select(
            *self.match_schema.names
        )
