from pathlib import Path

import pytest

from ordermart.jobs.daily import run_daily
from ordermart.jobs.ingest import ingest_files
from ordermart.sources.lake import Lake, RawTables
from tests import shops
from tests.support import NO_RETRY, data_folder, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def lake(spark, tmp_path):
    """An empty lake whose path contains glob and URL special characters."""
    return Lake(spark, str(tmp_path / "lake [1] 5%"))


@pytest.fixture(scope="session")
def generated():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return shops.write_raw_tables(
        tmp_path_factory.mktemp("messy"), shops.generate_dirty_shop()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return shops.write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def messy_lake(spark, messy, tmp_path_factory):
    """A lake after one daily run on the dirty shop data. Tests must not modify it."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("messy-lake")))
    run_daily(RawTables(spark, messy), lake, retry=NO_RETRY)
    return lake


@pytest.fixture(scope="session")
def corner_lake(spark, tmp_path_factory):
    """A lake after ingestion and one daily run on the sample shop. Tests must not modify it."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("corner-lake")))
    ingest_files(
        shops.write_csv_files(tmp_path_factory.mktemp("drop"), shops.SAMPLE_SHOP), lake
    )
    run_daily(RawTables(spark, lake.root), lake, strict=True, retry=NO_RETRY)
    return lake


@pytest.fixture
def forget_last_commit():
    """A function that deletes a checkpoint's last commit to simulate a crash just before it."""

    def delete_last_commit(checkpoint: str) -> None:
        commits_dir = Path(checkpoint, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return delete_last_commit
