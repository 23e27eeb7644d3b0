from ordermart.feeds import SELLERS
from ordermart.jobs.staging import extend_staging
from ordermart.sources.lake import RawTables
from tests.shops import LOAD_TIMES, write_raw_file
from tests.support import rows
from tests.volume.support import synthetic_id, shuffled_bytes


def test_small_incremental_load_does_not_shuffle_staged_keys(spark, lake, tmp_path):
    def load(batch, state, ids):
        sellers = [
            (synthetic_id(n), "1", "recife", state, LOAD_TIMES[batch]) for n in ids
        ]
        write_raw_file(
            tmp_path / "raw_sellers.parquet" / f"{batch}.parquet", SELLERS, sellers
        )
        extend_staging({SELLERS: RawTables(spark, str(tmp_path))[SELLERS]}, lake)

    load(0, "SP", range(20_000))
    assert (
        shuffled_bytes(spark, lambda: load(1, "PE", range(19_990, 20_010)))
        < 32 * 20_000 / 4
    )
    state_counts_df = lake.staged_tables()[SELLERS].groupBy("seller_state").count()
    assert rows(state_counts_df) == [("PE", 10), ("SP", 20_000)]
