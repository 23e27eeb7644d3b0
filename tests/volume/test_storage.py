from ordermart.sources.scratch import materialize


def test_tables_and_intermediate_results_use_zstd_compression(spark, messy_lake):
    tables = [
        messy_lake.staging.read("stage_orders"),
        messy_lake.warehouse.read("fact_orders"),
        materialize(spark.range(3), "numbers"),
    ]
    assert {path.split(".")[-2] for df in tables for path in df.inputFiles()} == {
        "zstd"
    }
