from ordermart.feeds import SELLERS
from ordermart.streaming.ingest import FolderWatcher
from tests.support import rows
from tests.volume.support import synthetic_id, shuffled_bytes


def test_backlog_is_ingested_in_one_batch_without_shuffling_file_contents(
    spark, lake, tmp_path
):
    ids = [synthetic_id(n) for n in range(24_000)]
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    for n in range(24):
        (landing_dir / f"sellers.{n}.csv").write_text(
            "\n".join(["seller_id", *ids[n::24]])
        )

    def ingest_backlog():
        FolderWatcher(
            str(landing_dir), lake, poll_seconds=None
        ).query.awaitTermination()

    assert shuffled_bytes(spark, ingest_backlog) < 32 * len(ids) / 4
    assert lake.raw.version() == 1
    assert rows(lake.raw.read(SELLERS.raw_table), "seller_id") == sorted(zip(ids))
