"""Table storage: a five-layer data lake, or a plain folder of raw tables."""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.feeds import FEEDS, Feed
from ordermart.sources import files
from ordermart.sources.layer import Layer
from ordermart.sources.scratch import new_scratch_path

Tables = Mapping[Feed, DataFrame]


class Lake:
    """The layers written by the jobs, in pipeline order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.raw = Layer(
            spark,
            f"{root}/raw",
            {feed.raw_table: feed.raw_schema for feed in FEEDS}
            | {schemas.FILE_LOG_TABLE: schemas.FILE_LOG_SCHEMA},
        )
        self.staging = Layer(
            spark,
            f"{root}/staging",
            {feed.staged_table: feed.staged_schema for feed in FEEDS}
            | {feed.quarantine_table: feed.quarantine_schema for feed in FEEDS}
            | {feed.intake_table: schemas.INTAKE_SCHEMA for feed in FEEDS},
        )
        self.warehouse = Layer(
            spark,
            f"{root}/warehouse",
            {table.name: table.schema for table in schemas.STAR_TABLES},
        )
        self.reports = Layer(
            spark,
            f"{root}/reports",
            schemas.REPORT_SCHEMAS,
            view_order=schemas.REPORT_ORDER,
        )
        self.documents = Layer(
            spark,
            f"{root}/documents",
            {schemas.DOCUMENTS_TABLE: schemas.DOCUMENT_SCHEMA},
        )

    @property
    def layers(self) -> tuple[Layer, ...]:
        return self.raw, self.staging, self.warehouse, self.reports, self.documents

    def register_views(self) -> None:
        """Register every table as a temporary view. Unwritten tables are empty."""
        for layer in self.layers:
            layer.register_views()

    def staged_tables(self) -> Tables:
        """Return the seven staging tables from a single snapshot."""
        snapshot = self.staging.snapshot()
        return {feed: snapshot.read(feed.staged_table) for feed in FEEDS}


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake under the session's checkpoint folder, for dry runs."""
    return Lake(spark, new_scratch_path(spark, "lake"))


class RawTables(Mapping[Feed, DataFrame]):
    """The raw tables of a lake, or of a folder containing `raw_<feed>.parquet` for each feed.

    Tables are opened lazily. If `loaded_before` is set, only rows loaded before that date are
    returned.
    """

    def __init__(
        self, spark: SparkSession, location: str, loaded_before: date | None = None
    ):
        self._spark = spark
        self._location = location
        self._loaded_before = loaded_before
        self._ingested = Lake(spark, location).raw.snapshot()

    def __getitem__(self, feed: Feed) -> DataFrame:
        if self._ingested.version:
            df = self._ingested.read(feed.raw_table)
        else:
            path = files.escape_glob(f"{self._location}/{feed.raw_table}.parquet")
            df = self._spark.read.schema(feed.raw_schema).parquet(path)
        if self._loaded_before:
            df = df.filter(
                f"loaded_at < TIMESTAMP_NTZ '{self._loaded_before.isoformat()}'"
            )
        return df

    def __iter__(self) -> Iterator[Feed]:
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)
