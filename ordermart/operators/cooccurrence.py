"""Exact co-occurrence counts for member pairs that share at least two groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup_join
from ordermart.operators.merge import with_surrogate_key
from ordermart.sources.scratch import materialize

# Target members per tile. The self-join key is salted with the tile to spread out large groups.
TILE_SIZE = 128


def find_cooccurring_pairs(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return member pairs `a` < `b` with at least two groups in common, counted in `shared`.

    `memberships` must be deduplicated. It is read several times, so it should be materialized.

    Enumerating all pairs in a group is quadratic in its size, so candidates come from a prefix
    filter (Chaudhuri, Ganti and Kaushik, 2006) that excludes each member's largest group. Members
    that share two groups still co-occur in the smaller one, while a very large group generates few
    candidates because it is the largest for nearly all its members. The excluded groups are then
    counted by lookup, for candidate pairs only. No capping or sampling is applied.

    Groups and members get surrogate keys first, so a candidate is four integers regardless of the
    length of the original IDs.
    """
    edges, member_names = _encode_memberships(
        memberships.select(group_col, member_col).toDF("group", "name")
    )
    pairs = _candidate_pairs(edges.filter("group != largest"))
    for side, other_side in (("a", "b"), ("b", "a")):
        other_memberships = edges.selectExpr(
            f"group AS largest_{side}",
            f"member AS {other_side}",
            f"1 AS in_largest_{side}",
        )
        pairs = pairs.join(other_memberships, [f"largest_{side}", other_side], "left")
    shared_count_expr = """met + coalesce(in_largest_a, 0)
                    + if(largest_a = largest_b, 0, coalesce(in_largest_b, 0))"""
    pairs = pairs.selectExpr("a", "b", f"{shared_count_expr} AS shared").filter(
        "shared >= 2"
    )
    for pair_col in "ab":
        pairs = lookup_join(
            pairs, member_names.toDF(pair_col, f"name_{pair_col}"), pair_col
        )
    return pairs.selectExpr(
        "least(name_a, name_b) AS a", "greatest(name_a, name_b) AS b", "shared"
    )


def _encode_memberships(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode groups and members as integer surrogate keys, dropping single-member groups.

    Return the (`group`, `member`, `largest`) edges, where `largest` is the member's largest group,
    and a lookup table from `member` to its original `name`.
    """
    groups = materialize(with_surrogate_key(_sizes(memberships), "number"), "groups")
    with_sizes = lookup_join(memberships, groups, "group").selectExpr(
        "number AS group", "size", "name"
    )
    with_sizes = materialize(with_sizes, "sized-groups")
    largest_groups = with_sizes.groupBy("name").agg(
        F.max(F.struct("size", "group"))["group"].alias("largest")
    )
    members = materialize(with_surrogate_key(largest_groups, "member"), "members")
    edges = lookup_join(with_sizes, members, "name").select(
        "group", "member", "largest"
    )
    return materialize(edges, "memberships"), members.select("member", "name")


def _sizes(edges: DataFrame) -> DataFrame:
    """Return the size of each group that has at least two members."""
    return edges.groupBy("group").agg(F.count("*").alias("size")).filter("size >= 2")


def _candidate_pairs(prefix: DataFrame) -> DataFrame:
    """Generate candidate pairs with a salted self-join, counting their co-occurrences in `met`.

    `prefix` holds the edges that remain after excluding each member's largest group.
    """
    tiled = lookup_join(prefix, _sizes(prefix), "group").withColumn(
        "tiles", F.ceil(F.col("size") / TILE_SIZE)
    )
    left = tiled.selectExpr(
        "group",
        "explode(sequence(0, tiles - 1)) AS tile",
        "member AS a",
        "largest AS largest_a",
    )
    right = tiled.selectExpr(
        "group",
        "pmod(xxhash64(member), tiles) AS tile",
        "member AS b",
        "largest AS largest_b",
    )
    return (
        left.join(right, ["group", "tile"])
        .filter("a < b")
        .groupBy("a", "b", "largest_a", "largest_b")
        .agg(F.count("*").alias("met"))
    )
