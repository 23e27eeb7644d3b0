import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ordermart.sources import layer as layer_module
from ordermart.sources.layer import Layer
from ordermart.sources.literals import literal_rows
from ordermart.sources.scratch import new_scratch_path
from tests.support import rows

SCHEMA = "id int, name string"


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(
        spark, str(tmp_path / "a {b} 1%"), {"left_table": SCHEMA, "right_table": SCHEMA}
    )


@pytest.fixture
def table(spark):
    return lambda *values: literal_rows(spark, SCHEMA, values)


def test_unwritten_tables_are_empty_with_declared_schema(layer):
    assert layer.read("left_table").dtypes == [("id", "int"), ("name", "string")]
    assert layer.read("left_table").isEmpty()


def test_multi_table_change_commits_atomically(spark, layer, table):
    with layer.change() as change:
        change.append("left_table", table((1, "a")))
        assert change.read("left_table").count() == 1
        assert layer.read("left_table").isEmpty()
        change.append("right_table", table((2, "b")))
    Layer(spark, layer.root, layer.schemas).register_views()
    assert rows(spark.sql("TABLE left_table UNION TABLE right_table")) == [
        (1, "a"),
        (2, "b"),
    ]


def test_failed_change_is_not_visible_to_readers(layer, table):
    with layer.change() as change:
        change.append("left_table", table((1, "a")))
    with pytest.raises(OSError, match="disk full"), layer.change() as change:
        change.replace("left_table", table((2, "b")))
        raise OSError("disk full")
    assert rows(layer.read("left_table")) == [(1, "a")]
    assert layer.unused_folders() == change.paths("left_table")


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(layer, table):
    with layer.change() as change:
        change.append("left_table", table((1, "a"), (2, "b")))
    snapshot_df = layer.read("left_table")
    with layer.change() as change:
        change.replace("left_table", snapshot_df.filter("id = 2"))
    assert (snapshot_df.count(), layer.read("left_table").count()) == (2, 1)


def test_concurrent_write_conflict_fails_later_commit(layer, table):
    with pytest.raises(FileExistsError), layer.change() as slow_writer:
        slow_writer.append("left_table", table((1, "slow")))
        with layer.change() as fast_writer:
            fast_writer.append("left_table", table((2, "fast")))
    assert rows(layer.read("left_table")) == [(2, "fast")]


def test_small_upsert_does_not_rewrite_existing_files(spark, layer, table):
    with layer.change() as change:
        change.append(
            "left_table", spark.range(0, 100_000, 1, 20).selectExpr("id", "'old' name")
        )
    before_df = layer.read("left_table")
    with layer.change() as change:
        change.upsert(
            "left_table", table(*((n, None) for n in range(7, 101_000, 1_000))), ["id"]
        )
        assert rows(layer.read("left_table").groupBy("name").count()) == [
            ("old", 100_000)
        ]
    after_df = layer.read("left_table")
    assert rows(after_df.groupBy("name").count()) == [(None, 101), ("old", 99_900)]
    assert rows(before_df.groupBy("name").count()) == [("old", 100_000)]
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    data_files = Path(layer.root).rglob("part-*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in data_files) == 100_101


@pytest.mark.parametrize(
    "lookup_keys", [{}, {"left_table": "id"}], ids=["plain", "keyed"]
)
def test_random_upserts_and_deletes_match_reference_dict(
    spark, layer, table, monkeypatch, lookup_keys
):
    monkeypatch.setattr(layer_module, "MAX_FOLDERS", 3)
    layer = Layer(spark, layer.root, layer.schemas, lookup_keys)
    rng = random.Random(3)
    expected = {n: rng.randbytes(200).hex() for n in range(200)}
    with layer.change() as change:
        change.append("left_table", table(*expected.items()))
    for version in range(5):
        with layer.change() as change:
            for step in range(2):
                ids = rng.sample(range(196, 203), 3)
                if rng.random() < 0.6:
                    expected |= dict.fromkeys(ids, f"{version}.{step}")
                    change.upsert(
                        "left_table", table(*((n, expected[n]) for n in ids)), ["id"]
                    )
                else:
                    expected = {n: name for n, name in expected.items() if n not in ids}
                    change.drop_rows(
                        "left_table", table(*((n, None) for n in ids)).select("id")
                    )
        assert rows(layer.read("left_table")) == sorted(expected.items())
    assert 0 < len(change.masks["left_table"]["parts"]) <= 3
    assert rows(spark.sql(change.select_statement("left_table"))) == sorted(
        expected.items()
    )


def test_oversized_delete_masks_trigger_compaction(layer, table):
    for version in range(3):
        with layer.change() as change:
            change.upsert(
                "left_table", table(*((n, str(version)) for n in range(50))), ["id"]
            )
    assert not change.masks and len(change.paths("left_table")) == 1
    assert rows(layer.read("left_table")) == [(n, "2") for n in range(50)]


def test_compaction_merges_only_small_folders(layer, table, monkeypatch):
    monkeypatch.setattr(layer_module, "MAX_FOLDERS", 3)
    with layer.change() as change:
        change.append("left_table", table(*((n, str(n)) for n in range(10, 2_000))))
    (large_folder,) = change.paths("left_table")
    for n in range(10):
        with layer.change() as change:
            change.append("left_table", table((n, str(n))))
    assert rows(layer.read("left_table")) == [(n, str(n)) for n in range(2_000)]
    assert large_folder in change.paths("left_table")
    assert len(change.paths("left_table")) <= 3


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")
