import pytest
from pyspark.sql import functions as F

from ordermart.feeds import FEEDS, SELLERS
from ordermart.jobs.staging import rebuild_staging
from ordermart.operators import sieve
from ordermart.sources.lake import RawTables
from tests.shops import LOAD_TIMES, write_raw_tables
from tests.support import rows
from tests.volume.support import synthetic_id, shuffled_bytes


def test_rows_with_unique_keys_are_not_shuffled(spark, lake, tmp_path):
    sellers = [
        (synthetic_id(n), "1", synthetic_id(-n, 100), "SP", LOAD_TIMES[1])
        for n in range(50_000)
    ]
    earlier_versions = [
        (seller_id, "1", "recife", "PE", LOAD_TIMES[0])
        for seller_id, *_ in sellers[:500]
    ]
    raw = RawTables(
        spark,
        write_raw_tables(
            tmp_path / "raw [1] 5%", {SELLERS: sellers + earlier_versions}
        ),
    )
    shuffle_size = shuffled_bytes(
        spark, lambda: rebuild_staging({SELLERS: raw[SELLERS]}, lake)
    )
    assert 0 < shuffle_size < 132 * len(sellers) / 4
    state_counts_df = lake.staged_tables()[SELLERS].groupBy("seller_state").count()
    assert rows(state_counts_df) == [("PE", 500), ("SP", 49_500)]


def test_bloom_filter_does_not_change_staging_output(
    spark, lake, messy, messy_lake, monkeypatch
):
    monkeypatch.setattr(sieve, "WORTHWHILE_BYTES", 0)
    rebuild_staging(RawTables(spark, messy), lake)
    for table in (
        name for feed in FEEDS for name in (feed.staged_table, feed.quarantine_table)
    ):
        assert rows(lake.staging.read(table)) == rows(messy_lake.staging.read(table))


@pytest.mark.parametrize("words", [1, 16, sieve.FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    hashes_df = spark.range(0, 2_000, 7).select(F.xxhash64("id"))
    candidates, unmatched = map(
        rows, sieve.sieve(spark.range(2_000), F.xxhash64("id"), hashes_df)
    )
    assert sorted(candidates + unmatched) == list(zip(range(2_000)))
    assert all(row_id % 7 for (row_id,) in unmatched)
