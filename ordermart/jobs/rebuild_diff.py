"""Compare the insert-only warehouse with a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.jobs.warehouse import load_warehouse
from ordermart.operators.joins import union_all
from ordermart.plans.mart import StoredMart
from ordermart.schemas import (
    DIM_DATE,
    FACT_ITEMS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    STAR_TABLES,
    StarTable,
)
from ordermart.sources.lake import Lake, create_scratch_lake

WHOLE_ROW = "*"


def diff_against_rebuild(lake: Lake) -> DataFrame:
    """Return one row per stored value that differs from a full rebuild from the staging tables.

    Rows are matched by natural key, and foreign keys are compared by the parent's natural key. A
    row missing from one side is reported once, as column `*`. The rebuild uses a scratch lake.
    """
    rebuilt_lake = create_scratch_lake(lake.spark)
    load_warehouse(lake.staged_tables(), rebuilt_lake)
    marts = StoredMart(lake), StoredMart(rebuilt_lake)
    return union_all(_diff_table(table, *marts) for table in STAR_TABLES)


def _diff_table(table: StarTable, stored: StoredMart, rebuilt: StoredMart) -> DataFrame:
    """Diff one table. The join key is unique on both sides, so the join has no key skew."""
    columns = _compared_columns(table)
    joined = _select_comparison_values(stored, table, "stored").join(
        _select_comparison_values(rebuilt, table, "rebuilt"),
        ["record_id", "record_number"],
        "full",
    )
    is_matched = F.col("stored").isNotNull() & F.col("rebuilt").isNotNull()

    def build_values(side: str):
        presence = F.array(F.when(F.col(side).isNotNull(), "present"))
        values = F.array(*(F.col(side)[column].cast("string") for column in columns))
        return F.when(is_matched, values).otherwise(presence).alias(f"{side}_value")

    names = (
        F.when(is_matched, F.lit(columns))
        .otherwise(F.lit([WHOLE_ROW]))
        .alias("column_name")
    )
    unpivoted = F.inline(
        F.arrays_zip(names, build_values("stored"), build_values("rebuilt"))
    )
    return (
        joined.filter("NOT stored <=> rebuilt")
        .select(
            F.lit(table.name).alias("table_name"),
            "record_id",
            "record_number",
            unpivoted,
        )
        .filter("NOT stored_value <=> rebuilt_value")
    )


def _compared_columns(table: StarTable) -> list[str]:
    """Return the non-key columns, replacing arbitrary surrogate foreign keys with parent IDs."""
    parent_id_columns = {
        column: parent.natural_key[0]
        for column, parent in table.foreign_keys.items()
        if parent is not DIM_DATE
    }
    columns = (parent_id_columns.get(column, column) for column in table.columns[1:])
    return [column for column in columns if column not in table.natural_key]


def _select_comparison_values(
    mart: StoredMart, table: StarTable, side: str
) -> DataFrame:
    columns = _compared_columns(table)
    readers = {
        FACT_ORDERS: mart.orders,
        FACT_ITEMS: mart.items,
        FACT_PAYMENTS: mart.payments,
    }
    df = (
        readers[table](*table.natural_key, *columns)
        if table in readers
        else mart.dimension(table)
    )
    record_id, record_number, *_ = (*table.natural_key, "0")
    return df.selectExpr(
        f"string({record_id}) AS record_id",
        f"{record_number} AS record_number",
        f"struct({', '.join(columns)}) AS {side}",
    )
