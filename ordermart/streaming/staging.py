"""Streaming jobs that stage a feed and track load metrics for all feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.feeds import FEEDS, ORDERS, Feed
from ordermart.operators.joins import union_all
from ordermart.plans.staging import has_key, is_valid, quarantined_rows, typed_rows
from ordermart.sources import files
from ordermart.sources.lake import Tables
from ordermart.sources.layer import Change
from ordermart.streaming.base import POLL_SECONDS, TableStream, trigger
from ordermart.streaming.versions import leading_versions, rows_of


class StagingStream(TableStream):
    """Maintains a feed's staging table, matching the batch result regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = ORDERS):
        super().__init__(spark, folder, {feed.staged_table: feed.staged_schema})
        self.feeds = (feed,)
        self.output = feed.staged_table
        self._feed = feed
        self._quarantine_folder = f"{folder}/{feed.quarantine_table}"

    def changes(self, raw: Tables) -> DataFrame:
        return leading_versions({self._feed: typed_rows(raw[self._feed], self._feed)})

    def apply(self, batch: DataFrame, change: Change) -> None:
        updated_keys = rows_of(batch.filter("NOT is_new"), self._feed).select(
            *self._feed.key
        )
        if not updated_keys.isEmpty():
            change.drop_rows(self.output, updated_keys)
        change.append(self.output, rows_of(batch, self._feed))

    def start(
        self, raw: Tables, poll_seconds: float | None = POLL_SECONDS
    ) -> list[StreamingQuery]:
        """Start or resume the staging query and a second query that quarantines invalid rows."""
        checkpoint = f"{self.layer.root}/_checkpoints/{self._feed.quarantine_table}"
        invalid_df = quarantined_rows(raw[self._feed], self._feed)
        writer = invalid_df.writeStream.format("parquet").trigger(
            **trigger(poll_seconds)
        )
        return [
            *super().start(raw, poll_seconds),
            writer.start(self._quarantine_folder, checkpointLocation=checkpoint),
        ]

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined so far, with their original values and rule violations."""
        reader = self.spark.read.schema(self._feed.quarantine_schema)
        return reader.parquet(files.escape_glob(self._quarantine_folder))


class LoadMonitor(TableStream):
    """Tracks daily counts of raw, missing-key and invalid rows for each feed."""

    feeds = FEEDS
    output = "daily_loads"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "feed string, load_date date, raw_rows bigint, keyless_rows bigint, "
            "invalid_rows bigint, last_loaded_at timestamp_ntz"
        )
        super().__init__(spark, folder, {self.output: schema})

    def changes(self, raw: Tables) -> DataFrame:
        validation_flags = union_all(
            df.select(
                F.lit(feed.name).alias("feed"),
                "loaded_at",
                (~has_key(feed)).alias("keyless"),
                (has_key(feed) & ~is_valid(feed)).alias("invalid"),
            )
            for feed, df in raw.items()
        )
        return validation_flags.groupBy(
            "feed", F.expr("date(loaded_at) AS load_date")
        ).agg(
            F.count("*").alias("raw_rows"),
            F.count_if("keyless").alias("keyless_rows"),
            F.count_if("invalid").alias("invalid_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def apply(self, batch: DataFrame, change: Change) -> None:
        change.replace(self.output, batch.hint("rebalance"))
