"""Route files in the landing folder to feeds and map their fields to columns."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import chain, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordermart.feeds import FEEDS, TRANSLATIONS, Feed
from ordermart.operators.joins import union_all
from ordermart.sources import files
from ordermart.sources.csv_records import csv_records
from ordermart.sources.literals import literal_rows
from ordermart.sources.scratch import materialize

# File name stems that map to a feed, in addition to the feed's own name.
DEFAULT_ALIASES = {f"shop_{feed.name}_dataset": feed.name for feed in FEEDS} | {
    "product_category_name_translation": TRANSLATIONS.name
}

# Limit the files per read, because Spark needs all their paths in a single list.
MAX_FILES_PER_BATCH = 10_000

SKIPPED = "skipped"
UNROUTED = "unrouted"
BROKEN = "broken"
LOADED = "loaded"
LISTING_SCHEMA = "path string, size bigint, modified bigint"
ROUTE_SCHEMA = f"{LISTING_SCHEMA}, stem string, feed string, refusal string"
RECORD_SCHEMA = (
    "path string, record_no bigint, fields array<string>, broken boolean, feed string"
)


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the `path`, `size` and `modified` time of every file under a folder."""
    entries = files.list_files(spark, folder)
    pages = []
    while len(page := list(islice(entries, files.PAGE_FILES))) == files.PAGE_FILES:
        pages.append(materialize(literal_rows(spark, LISTING_SCHEMA, page), "listing"))
    return union_all([*pages, literal_rows(spark, LISTING_SCHEMA, page)])


def route_files(
    listing: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Add each file's `stem` and `feed`, plus a `refusal` reason if it will not be read.

    The stem is the file name up to the first dot or colon; parent folders are ignored.
    """
    feed_names = {feed.name: feed.name for feed in FEEDS}
    feed_by_stem = {
        stem: feed_names.get(feed)
        for stem, feed in (feed_names | dict(aliases)).items()
    }
    feed_map = F.create_map(*map(F.lit, chain.from_iterable(feed_by_stem.items())))
    name = F.substring_index("path", "/", -1)
    stem = F.substring_index(F.substring_index(name, ".", 1), ":", 1)
    feed = F.try_element_at(feed_map, stem)
    is_hidden_or_non_csv = name.startswith(".") | ~name.endswith(".csv")
    rejection_reason = F.when(is_hidden_or_non_csv, SKIPPED).when(
        feed.isNull(), UNROUTED
    )
    return listing.withColumns(
        {"stem": stem, "feed": feed, "refusal": rejection_reason}
    )


def iter_file_batches(
    folder: str, routes: DataFrame, batch_size: int = MAX_FILES_PER_BATCH
) -> Iterator["Delivery"]:
    """Yield the files from `route_files` in batches, ordered by path. The last may be empty."""
    remaining = routes
    while True:
        batch = remaining.orderBy("path").limit(batch_size).collect()
        yield Delivery(routes.sparkSession, folder, batch)
        if len(batch) < batch_size:
            return
        remaining = routes.filter(F.col("path") > batch[-1].path)


def file_report(
    spark: SparkSession, folder: str, aliases: Mapping[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Report each landing file's feed, or the reason it would not be loaded."""
    batches = iter_file_batches(
        folder, route_files(list_landing_files(spark, folder), aliases)
    )
    return union_all(batch.file_report() for batch in batches).drop("size", "modified")


def header_drift(
    spark: SparkSession, folder: str, aliases: Mapping[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Report schema drift between landing file headers and the feeds' expected columns."""
    batches = iter_file_batches(
        folder, route_files(list_landing_files(spark, folder), aliases)
    )
    return union_all(batch.header_drift() for batch in batches)


class Delivery:
    """A batch of landing files from `route_files`. Each is parsed once, on first use."""

    def __init__(self, spark: SparkSession, folder: str, routes: Sequence[Row]):
        self.spark = spark
        self.folder = folder
        self.routes = routes
        self._readable = [file for file in routes if file.refusal is None]

    @property
    def feeds(self) -> list[Feed]:
        """The feeds with at least one readable file in this batch."""
        names = {file.feed for file in self._readable}
        return [feed for feed in FEEDS if feed.name in names]

    def file_report(self) -> DataFrame:
        """Return `path`, `stem`, `feed`, `status`, `record_count`, `size` and `modified` per file."""
        file_stats = self._records.groupBy("path").agg(
            F.bool_or("broken").alias("broken"),
            F.max("record_no").alias("record_count"),
        )
        return self._route_table.join(file_stats, "path", "left").selectExpr(
            "path",
            "stem",
            "feed",
            f"coalesce(refusal, if(broken, '{BROKEN}', '{LOADED}')) AS status",
            "coalesce(record_count, 0) AS record_count",
            "size",
            "modified",
        )

    def rows(self, feed: Feed) -> DataFrame:
        """Return a feed's records as string columns, with `source_path` and `record_no`.

        Fields are mapped by header name. Unknown ones are dropped; missing and empty ones are null.
        """
        records = self._records.filter(F.col("feed") == feed.name)
        header_positions = records.filter("record_no = 0").selectExpr(
            "path",
            *(
                f"int(array_position(fields, '{name}')) AS {name}"
                for name in feed.columns
            ),
        )
        value_exprs = [
            f"nullif(get(fields, {name} - 1), '') AS {name}" for name in feed.columns
        ]
        data_rows = records.filter("record_no > 0").join(
            F.broadcast(header_positions), "path"
        )
        return data_rows.selectExpr(*value_exprs, "path AS source_path", "record_no")

    def header_drift(self) -> DataFrame:
        """Classify loaded files' columns as bound, unknown or missing, and count non-empty values."""
        first_records = self._records.filter("record_no = 0 OR broken").drop("feed")
        headers = (
            self._route_table.join(first_records, "path", "left")
            .filter("refusal IS NULL AND broken IS NOT TRUE")
            .selectExpr("path", "feed", "coalesce(fields, array()) AS fields")
        )
        feed_columns = literal_rows(
            self.spark,
            "feed string, expected array<string>",
            [(feed.name, feed.columns) for feed in FEEDS],
        )
        column_positions = (
            headers.join(feed_columns, "feed")
            .withColumn("column_name", F.explode(F.array_union("fields", "expected")))
            .selectExpr("*", "int(array_position(fields, column_name)) AS position")
        )
        non_empty_counts = (
            self._records.filter("record_no > 0")
            .select("path", F.posexplode("fields").alias("index", "value"))
            .filter("value != ''")
            .groupBy("path", (F.col("index") + 1).alias("position"))
            .agg(F.count("*").alias("filled_values"))
        )
        return column_positions.join(
            non_empty_counts, ["path", "position"], "left"
        ).selectExpr(
            "path",
            "column_name",
            "feed",
            """CASE WHEN position = 0 THEN 'missing'
                    WHEN array_contains(expected, column_name) THEN 'bound'
                    ELSE 'unknown' END AS binding""",
            "nullif(position, 0) AS header_position",
            "coalesce(filled_values, 0) AS filled_values",
        )

    @cached_property
    def _route_table(self) -> DataFrame:
        return literal_rows(self.spark, ROUTE_SCHEMA, self.routes)

    @cached_property
    def _records(self) -> DataFrame:
        if not self._readable:
            return literal_rows(self.spark, RECORD_SCHEMA, [])
        with csv_records(
            self.spark, self.folder, [f.path for f in self._readable]
        ) as records:
            routed = records.join(
                F.broadcast(self._route_table.select("path", "feed")), "path"
            )
            return materialize(routed, "records", partition_by="feed")
