"""A set of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so data is never modified in place. A change writes new folders and
then commits one small manifest listing the parts of every table. Readers use the latest manifest,
so they never see files from a failed attempt. A layer supports one writer at a time.

Upserts and deletes are merge-on-read: only the affected rows or keys are written, as a mask, and
readers anti-join all earlier folders against its keys. Once the masks are larger than the rest of
a table, the table is rewritten, so the amortized cost is proportional to the data changed.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.sources import files
from ordermart.sources.keyed import BUCKET_COLUMN, prune_buckets, write_by_key
from ordermart.sources.scratch import COMPRESSION

MANIFEST_FOLDER = "_manifests"

# When frequent appends leave a table with more folders than this, the smaller half is compacted.
MAX_FOLDERS = 64

# Folder names are version, step within the change and a random suffix, so they sort in write order.
FOLDER_NAME_PATTERN = r"\d{10}-[0-9a-f]{12}"
FOLDER_NAME_LENGTH = 23


class Layer:
    """The tables under `root`, declared as a name-to-schema mapping. Unwritten tables are empty.

    Tables in `lookup_keys` are bucketed for lookups by the given column. Tables in `view_order`
    are exposed to SQL readers with the given ORDER BY expressions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        lookup_keys: Mapping[str, str] | None = None,
        view_order: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schemas = schemas
        self.lookup_keys = lookup_keys or {}
        self.view_order = view_order or {}
        self._known_version = 0

    def version(self) -> int:
        """Return the latest version, which is the number of commits so far."""
        folder = f"{self.root}/{MANIFEST_FOLDER}"
        version = self._known_version
        if version == 0 and files.exists(self.spark, folder):
            names = (
                name.removesuffix(".json") for name in files.walk(self.spark, folder)
            )
            version = max((int(name) for name in names if name.isdigit()), default=0)
        while files.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        self._known_version = version
        return version

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables at the latest version, isolated from later commits."""
        return Snapshot(self, **self._manifest())

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction and commit its writes atomically if the block exits without error."""
        change = Change(self, **self._manifest())
        yield change
        for table in self.schemas:
            change.tidy(table)
        manifest = {"version": change.version + 1, "parts": change.parts}
        manifest |= {"notes": change.notes, "masks": change.masks}
        files.create_text(
            self.spark, self._manifest_path(change.version + 1), json.dumps(manifest)
        )

    def register_views(self) -> None:
        """Register the latest committed version of every table as a temporary view."""
        snapshot = self.snapshot()
        for table in self.schemas:
            df = snapshot.read(table)
            if order := self.view_order.get(table):
                df = self.spark.sql(f"SELECT * FROM {{rows}} ORDER BY {order}", rows=df)
            df.createOrReplaceTempView(table)

    def new_folder(self, table: str, version: int, step: int) -> str:
        """Return a folder path for one write, relative to the root and unique across attempts."""
        return f"{table}/{version:010d}-{step:04x}{uuid.uuid4().hex[:8]}"

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old versions and failed attempts, for a retention job to delete.

        Nothing is deleted here: a slow reader or an open transaction may still be using them.
        """
        if not files.exists(self.spark, self.root):
            return []
        latest = self.snapshot()
        part_lists = [
            *latest.parts.values(),
            *(mask["parts"] for mask in latest.masks.values()),
        ]
        referenced = {_folder_of(part) for parts in part_lists for part in parts}
        existing = map(_folder_of, files.walk(self.spark, self.root))
        managed = {
            folder
            for folder in existing
            if re.fullmatch(rf"\w+/{FOLDER_NAME_PATTERN}", folder)
        }
        return [f"{self.root}/{folder}" for folder in sorted(managed - referenced)]

    def _manifest(self) -> dict[str, Any]:
        version = self.version()
        if version == 0:
            return {"version": 0, "parts": {}, "notes": {}}
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFEST_FOLDER}/{version:010d}.json"


class Snapshot:
    """One version of a layer.

    `parts` lists each table's folders, relative to the layer's root. `masks` holds the `key` and
    `parts` of each table's masks. `notes` holds small commit metadata, such as a batch id.
    """

    def __init__(
        self,
        layer: Layer,
        version: int,
        parts: dict[str, list[str]],
        notes: dict[str, Any],
        masks: dict[str, dict[str, list[str]]] | None = None,
    ):
        self.layer = layer
        self.spark = layer.spark
        self.version = version
        self.parts = parts
        self.notes = notes
        self.masks = masks or {}

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's data folders."""
        return [f"{self.layer.root}/{part}" for part in self.parts.get(table, [])]

    def read(self, table: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table. An unwritten table returns an empty DataFrame with its declared schema.

        For a table with a lookup key, pass `buckets` to prune the scan.
        """
        return self._unmasked(table, self.parts.get(table, []), buckets)

    def select_statement(self, table: str) -> str:
        """Return session-independent Spark SQL equivalent to `read`, in the table's view order."""
        schema = self.layer.schemas[table]
        if not self.parts.get(table):
            return empty_relation_sql(schema)
        columns = ", ".join(StructType.fromDDL(schema).names)
        folder_expr = _written_folder_sql(table)
        scans = [
            f"SELECT {columns}, {folder_expr} FROM {self._sql_name(p)}"
            for p in self.parts[table]
        ]
        statement = f"SELECT {columns} FROM ({' UNION ALL '.join(scans)}) stored"
        if mask := self.masks.get(table):
            scans = [
                f"SELECT {', '.join(mask['key'])}, {'_before' if _is_merged(part) else folder_expr}"
                f" FROM {self._sql_name(part)}"
                for part in mask["parts"]
            ]
            mask_subquery = (
                f"({' UNION ALL '.join(scans)}) mask({', '.join(mask['key'])}, _before)"
            )
            statement += f" ANTI JOIN {mask_subquery} ON {_mask_condition(mask['key'])}"
        order = self.layer.view_order.get(table)
        return f"{statement} ORDER BY {order}" if order else statement

    def _unmasked(
        self, table: str, parts: list[str], buckets: Collection[int] | None
    ) -> DataFrame:
        if table not in self.masks or not parts:
            return self._scan(table, parts, buckets)
        stored_df = self._scan(table, parts, buckets, aged=True).alias("stored")
        is_masked = F.expr(_mask_condition(self.masks[table]["key"]))
        live_df = stored_df.join(
            self._masked_keys(table, buckets).alias("mask"), is_masked, "left_anti"
        )
        return live_df.drop("_written", "_before")

    def _masked_keys(self, table: str, buckets: Collection[int] | None) -> DataFrame:
        """Return the masked keys. Each key's rows are hidden in folders older than `_before`."""
        mask = self.masks[table]
        mask_df = self._scan(table, mask["parts"], buckets, aged=True)
        return mask_df.selectExpr(
            *mask["key"], "coalesce(_before, _written) AS _before"
        )

    def _scan(
        self,
        table: str,
        parts: list[str],
        buckets: Collection[int] | None = None,
        aged: bool = False,
    ) -> DataFrame:
        schema = self.layer.schemas[table]
        if not parts:
            return self.spark.sql(empty_relation_sql(schema))
        extra_fields = ["_before string"] * aged + [f"{BUCKET_COLUMN} int"] * (
            buckets is not None
        )
        paths = (files.escape_glob(f"{self.layer.root}/{part}") for part in parts)
        df = self.spark.read.schema(", ".join([schema, *extra_fields])).parquet(*paths)
        df = df.selectExpr("*", _written_folder_sql(table)) if aged else df
        return df if buckets is None else prune_buckets(df, buckets)

    def _sql_name(self, part: str) -> str:
        path = files.escape_glob(
            files.qualify_path(self.spark, f"{self.layer.root}/{part}")
        )
        return "parquet.`" + path.replace("`", "``") + "`"


class Change(Snapshot):
    """A transaction on a layer. It reads its own writes; other readers see them only after commit.

    Different tables may be written from different threads.
    """

    def __init__(self, layer: Layer, **manifest: Any):
        super().__init__(layer, **manifest)
        self._steps = count()

    def clear(self, table: str) -> None:
        """Truncate a table."""
        self.parts[table] = []
        self.masks.pop(table, None)

    def add_folder(self, table: str) -> str:
        """Add a new folder to a table and return its path for the caller to write to."""
        self.parts.setdefault(table, []).append(self._new_part(table))
        return self.paths(table)[-1]

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows`, cast to the table's schema, and return them as read back from storage."""
        self._write(
            table, rows.selectExpr(*self._casts(table).values()), self.add_folder(table)
        )
        return self._scan(table, self.parts[table][-1:])

    def append_accepted(self, table: str, rows: DataFrame) -> DataFrame:
        """In one pass, append rows with a null `rejected` struct; return its fields for the rest."""
        folder = self.add_folder(table)
        flagged_df = rows.selectExpr(
            *self._casts(table).values(), "rejected", "rejected IS NULL AS kept"
        )
        flagged_df.write.parquet(folder, partitionBy="kept", compression=COMPRESSION)
        if files.exists(self.spark, f"{folder}/kept=true"):
            self.parts[table][-1] += "/kept=true"
        else:
            self.undo_append(table)
        schema = rows.select("rejected").schema.toDDL()
        if not files.exists(self.spark, rejected_path := f"{folder}/kept=false"):
            return self.spark.sql(empty_relation_sql(schema)).select("rejected.*")
        return (
            self.spark.read.schema(schema)
            .parquet(files.escape_glob(rejected_path))
            .select("rejected.*")
        )

    def undo_append(self, table: str) -> None:
        """Roll back the table's latest append, e.g. when it wrote no rows."""
        self.parts[table].pop()

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows`, which may be derived from the table itself."""
        self.clear(table)
        return self.append(table, rows)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Like `append`, but each row fully replaces any existing row with the same unique key."""
        appended_df = self.append(table, rows)
        if len(self.parts[table]) > 1:
            self._add_mask(table, key, self.parts[table][-1])
        return appended_df

    def drop_rows(self, table: str, keys: DataFrame) -> None:
        """Delete the rows that match a row of `keys` on all of its columns."""
        if self.parts.get(table):
            part = self._new_part(table)
            cast_exprs = map(self._casts(table).get, keys.columns)
            self._write(
                table, keys.selectExpr(*cast_exprs), f"{self.layer.root}/{part}"
            )
            self._add_mask(table, keys.columns, part)

    def tidy(self, table: str) -> None:
        """Compact a table if its masks are larger than its other data or it has too many folders."""
        if mask := self.masks.get(table):
            base_parts = set(self.parts[table]) - set(mask["parts"])
            if self._bytes(mask["parts"]) > self._bytes(base_parts):
                self.replace(table, self.read(table))
            elif len(mask["parts"]) > MAX_FOLDERS:
                grouped_keys = self._masked_keys(table, None).groupBy(mask["key"])
                mask["parts"] = [f"{self._new_part(table)}/merged"]
                merged_mask_df = grouped_keys.agg(F.max("_before").alias("_before"))
                self._write(
                    table, merged_mask_df, f"{self.layer.root}/{mask['parts'][0]}"
                )
        if len(parts := self.parts.get(table, [])) > MAX_FOLDERS:
            small_parts = sorted(parts, key=lambda part: self._bytes([part]))[
                : len(parts) // 2 + 1
            ]
            self.parts[table] = [part for part in parts if part not in small_parts]
            self.append(
                table, self._unmasked(table, small_parts, None).hint("rebalance")
            )

    def _add_mask(self, table: str, key: Sequence[str], part: str) -> None:
        mask = self.masks.setdefault(table, {"key": list(key), "parts": []})
        if mask["key"] != list(key):
            raise ValueError(
                f"the rows of {table} are replaced by {mask['key']}, not by {key}"
            )
        mask["parts"].append(part)

    def _new_part(self, table: str) -> str:
        return self.layer.new_folder(table, self.version + 1, next(self._steps))

    def _casts(self, table: str) -> dict[str, str]:
        fields = StructType.fromDDL(self.layer.schemas[table]).fields
        data_types = {field.name: field.dataType.simpleString() for field in fields}
        return {
            name: f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in data_types.items()
        }

    def _write(self, table: str, rows: DataFrame, folder: str) -> None:
        if key := self.layer.lookup_keys.get(table):
            write_by_key(rows, key, folder)
        else:
            rows.write.parquet(folder, compression=COMPRESSION)

    def _bytes(self, parts: Iterable[str]) -> int:
        return sum(
            files.size(self.spark, f"{self.layer.root}/{part}") for part in parts
        )


def empty_relation_sql(schema: str) -> str:
    """Build a SQL query that returns no rows, with the given schema."""
    return f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0"


def _written_folder_sql(table: str) -> str:
    """Build a SQL expression for the name of a row's source folder, aliased as `_written`."""
    relative_path = f"substring_index(_metadata.file_path, '/{table}/', -1)"
    return f"left({relative_path}, {FOLDER_NAME_LENGTH}) AS _written"


def _mask_condition(key: Sequence[str]) -> str:
    key_conditions = (f"stored.{column} = mask.{column}" for column in key)
    return " AND ".join([*key_conditions, "stored._written < mask._before"])


def _is_merged(mask_part: str) -> bool:
    return mask_part.endswith("/merged")


def _folder_of(part: str) -> str:
    return "/".join(part.split("/")[:2])
