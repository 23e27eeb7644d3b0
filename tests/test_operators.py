"""Test generic operators against brute-force results, with skewed keys and many small partitions."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from ordermart.operators import cooccurrence
from ordermart.operators.components import connected_components
from ordermart.operators.constraints import (
    find_foreign_key_violations,
    find_unique_key_violations,
)
from ordermart.operators.dedup import deduplicate_by_key
from ordermart.operators.joins import lookup_join
from ordermart.operators.merge import with_surrogate_key
from ordermart.operators.quantiles import cumulative_counts, percentile
from ordermart.operators.ranking import top_rows_by_key, top_rows, with_running_totals
from ordermart.sources.literals import literal_rows
from tests.support import executed_plan, sort_rows, rows, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def grouped_values():
    rng = random.Random(1)
    return [
        (rng.choice(["hot"] * 6 + ["a", "", None]), n, rng.randint(-5, 40))
        for n in range(900)
    ]


def test_running_totals(spark, grouped_values):
    expected = []
    for group in {row[0] for row in grouped_values}:
        members = sorted(
            (r for r in grouped_values if r[0] == group), key=lambda r: (-r[2], r[1])
        )
        running_totals = list(accumulate(value for _, _, value in members))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(members, running_totals)
        ]
    df = literal_rows(spark, "g string, id int, v int", grouped_values)
    result = with_running_totals(
        df, [F.desc("v"), F.asc("id")], {"total": F.col("v")}, ["g"]
    )
    assert rows(result) == sort_rows(expected)


def test_percentiles(spark, grouped_values):
    groups = defaultdict(list)
    for group, _, value in grouped_values:
        groups[group].append(value)
    percents = (1, 50, 95, 100)
    expected = [
        (
            group,
            *(sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in percents),
        )
        for group, values in groups.items()
    ]
    df = literal_rows(spark, "g string, id int, v int", grouped_values)
    counts = cumulative_counts(df, "v", ["g"]).groupBy("g")
    assert rows(counts.agg(*(percentile("v", p) for p in percents))) == sort_rows(
        expected
    )


@pytest.mark.parametrize("limit", [0, 3, 600, 3_000, 5_000])
def test_top_rows(spark, limit):
    ids = spark.range(3_000, numPartitions=5).selectExpr("string(id) AS id")
    expected = list(enumerate(sorted(map(str, range(3_000)))[:limit], 1))
    assert rows(top_rows(ids, [F.col("id")], limit)) == expected
    assert rows(top_rows_by_key(ids, "id", limit)) == expected


def test_surrogate_keys_are_unique_and_exceed_existing_max(spark):
    keyed_df = with_surrogate_key(
        spark.range(1_000, numPartitions=7), "key", above=2**40
    )
    keys = [key for (key,) in rows(keyed_df, "key")]
    assert len(set(keys)) == 1_000
    assert min(keys) > 2**40


def test_finds_unique_and_foreign_key_violations(spark):
    df = literal_rows(spark, "id string", [("a",), ("b",), ("b",), (None,), ("",)])
    assert rows(find_unique_key_violations(df, ["id"])) == [(None, 1), ("b", 2)]
    assert rows(find_foreign_key_violations(df, df.filter("id = 'a'"), ["id"])) == [
        ("", 1),
        ("b", 2),
    ]


def test_lookup_join_splits_skewed_partition_with_deduplicated_parent(spark):
    child_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS payload"
    )
    versions_df = spark.range(10_000).selectExpr("id % 5000 AS key", "id")
    parent_df = deduplicate_by_key(versions_df, ["key"], ["id"])
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    def get_plan(joined_df):
        return executed_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.max("id"))
        )

    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_plan(child_df.join(parent_df, "key"))
        assert "skew=true" in get_plan(lookup_join(child_df, parent_df, "key"))


@pytest.mark.parametrize("seed", range(3))
def test_cooccurring_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(cooccurrence, "TILE_SIZE", 7)
    rng = random.Random(seed)
    groups = [
        rng.sample(range(80), size)
        for size in [50, 40, 40, *rng.choices(range(1, 6), k=90)]
    ]
    groups += [[100, 101], [100, 101], [102, 103], [104], [104]]
    counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    memberships = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    result = cooccurrence.find_cooccurring_pairs(
        literal_rows(spark, "g int, m int", memberships), "g", "m"
    )
    assert rows(result) == sorted(
        (*pair, count) for pair, count in counts.items() if count > 1
    )


def test_cooccurrence_avoids_pair_explosion_for_large_group(spark):
    large_group = spark.range(200_000).selectExpr("-1L AS g", "id AS m")
    small_groups = spark.range(200_000).selectExpr("id div 2 AS g", "id AS m")
    pairs = cooccurrence.find_cooccurring_pairs(
        large_group.union(small_groups), "g", "m"
    )
    assert rows(pairs.groupBy(F.expr("b - a"), "shared").count()) == [(1, 2, 100_000)]


def test_connected_components(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1_000, 1_400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2_999, leaf) for leaf in range(2_000, 2_200)),
        *(tuple(rng.sample(range(300), 2)) for _ in range(200)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    result = connected_components(
        literal_rows(spark, "a int, b int", edges + edges[:9])
    )
    assert rows(result) == sorted(
        (node, min(nodes)) for node, nodes in components.items()
    )
