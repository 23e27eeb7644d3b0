from ordermart.operators.joins import lookup_join
from tests.volume.support import shuffled_bytes


def test_lookup_join_has_low_shuffle_overhead(spark):
    child_df = spark.range(100_000).selectExpr("id DIV 2 AS key", "id AS child")
    parent_df = spark.range(50_000).selectExpr("id + 1 AS key", "id AS parent")
    baseline = shuffled_bytes(spark, child_df.join(parent_df, "key").toArrow)
    assert (
        shuffled_bytes(spark, lookup_join(child_df, parent_df, "key").toArrow)
        < 1.2 * baseline
    )
