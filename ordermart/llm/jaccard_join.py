"""Exact Jaccard similarity self-join on word n-grams, using a token-group matrix.

A document's tokens are its shingles. Two documents are linked if they meet the Jaccard threshold.

1. Cluster. Documents that share a MinHash band are compared with the most representative one, the
   leader, and verified matches form a cluster (the `family` column). A cluster is already
   connected, so its members are not compared again, however many duplicates it holds. This step
   only affects performance: later steps find any links it misses.
2. Prune. The matrix has an entry for each token in each cluster's union. Transposing it in packed
   form gives the number of tokens each cluster shares with any other. A document that needs a
   larger overlap cannot link outside its cluster. This resolves most of a corpus.
3. Verify. The remaining documents are stored in bounded-size groups, each within one cluster and
   with its token union. Prefix filtering looks up a document's rarest tokens in the matrix: a group
   with none of them cannot overlap enough. For the other groups, overlap with the union is an upper
   bound on overlap with any member, so members are compared only if it meets the threshold.

Every link is verified on the full sets and pruning uses only upper bounds, so the components match
an all-pairs comparison. Shingles are identified by 64-bit hashes, and equal sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    offsets,
    find_run_starts,
    split_batches,
)
from ordermart.llm.shingles import (
    hash_multipliers,
    compute_shingle_sets,
    extract_shingles,
)
from ordermart.llm.tables import (
    join_side_table,
    join_by_doc_id,
    deduplicate_by_id,
    only_ids,
    select_texts,
    without_ids,
)
from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup_join
from ordermart.sources.scratch import materialize

# LSH bands, with two MinHashes each. Documents that share a band are paired with a common leader.
BANDS = 4
# Total MinHashes per sketch, including extra ones used only for leader selection.
NUM_MINHASHES = 24
# Matrix entries that a task transposes at a time, and the average number of tokens per group.
CELLS_PER_BUCKET = 2_000_000
GROUP_TOKENS = 1 << 14
# Tokens in more clusters than this are also joined on set size, binned geometrically by this ratio.
CROWDED_TOKEN = 64
SIZE_CLASS_RATIO = 1.02

SKETCH_SCHEMA = "doc_id long, size long, digest binary, minima array<int>"
BLOCK_SCHEMA = "bucket int, runs binary, codes binary, shared_codes binary"
SHARED_COUNTS_SCHEMA = "bucket int, runs binary"
SHARED_TOTALS_SCHEMA = "family long, shared long"
# One record per cluster and block: `cells` counts its codes, and `shared` its known shared tokens.
# `owner` distinguishes the cluster's batches: it is a member's id minus the cluster id.
RUN_DTYPE = np.dtype(
    [("family", "<i8"), ("owner", "<i8"), ("shared", "<i4"), ("cells", "<i4")]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (`n`) and minimum Jaccard similarity for a link (`percent`)."""

    n: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.n < 1 or not 0 < self.percent <= 100:
            raise ValueError("n must be at least 1, and percent from 1 to 100")

    def reached(self, overlap: Column, union_size: Column) -> Column:
        """Check whether `overlap / union_size` meets the Jaccard threshold."""
        return 100 * overlap.cast("long") >= self.percent * union_size.cast("long")

    def links(self, left: Column, right: Column) -> Column:
        """Check whether two non-empty sets meet the Jaccard threshold."""
        overlap = F.size(F.array_intersect(left, right)).cast("long")
        total_size = F.size(left).cast("long") + F.size(right)
        return (100 + self.percent) * overlap >= self.percent * total_size


def find_similar_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles`, `component_id` and `set_id`.

    `component_id` is the smallest id in the connected component, and `set_id` is the smallest id
    with an identical shingle set. Either may be the document's own id.

    Texts that are null or have no words produce no shingles or links. Texts are never truncated.
    Rows with a null id are dropped, and rows sharing an id count as one document. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _find_components(
        deduplicate_by_id(select_texts(documents), "doc_id"), similarity
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the document-to-set mapping.

    Each link has a `set_id`, a larger `other_set_id` and their `jaccard` similarity. Each mapping
    row has a `doc_id`, its `set_id` and `n_links`, the number of other documents it is linked to.
    Unlike the component output, the link count is quadratic in the number of near-duplicates. Edge
    cases are handled as in `find_similar_components`.
    """
    texts = deduplicate_by_id(select_texts(documents), "doc_id")
    members = _assign_initial_clusters(texts, similarity)
    distinct_sets = members.filter("size > 0 AND doc_id = set_id")
    multi_set_clusters = distinct_sets.groupBy("family").count().filter("count > 1")
    clustered_docs = lookup_join(distinct_sets, multi_set_clusters, "family").select(
        "doc_id", "family"
    )
    candidate_docs = (
        _find_unresolved_sets(texts, members, similarity)
        .union(clustered_docs)
        .distinct()
    )
    links = materialize(
        _find_all_links(
            _build_shingle_sets(texts, candidate_docs, similarity), similarity
        ),
        "pairs",
    )
    return links, _count_links(members, links)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document, with all columns, per `find_similar_components` component."""
    documents = deduplicate_by_id(documents, "doc_id")
    duplicates = _find_components(select_texts(documents), similarity).filter(
        "doc_id != component_id"
    )
    return without_ids(
        documents, materialize(duplicates.select("doc_id"), "near-copies")
    )


def _find_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    members = _assign_initial_clusters(texts, similarity)
    unresolved_sets = _build_shingle_sets(
        texts, _find_unresolved_sets(texts, members, similarity), similarity
    )
    components = connected_components(
        _find_cross_cluster_links(unresolved_sets, similarity)
    )
    return join_side_table(
        members, components.toDF("family", "component"), "family", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, family) AS component_id",
        "set_id",
    )


def _assign_initial_clusters(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's `size`, `set_id` and `family` (the smallest id in its cluster)."""
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_minhash_sketches, similarity.n), SKETCH_SCHEMA
        ),
        "sketches",
    )
    set_ids = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    sketches = lookup_join(sketches, set_ids, "digest", "left").selectExpr(
        "doc_id", "size", "minima", "coalesce(set_id, doc_id) AS set_id"
    )
    sketches = materialize(sketches, "sets")
    pairs = _leader_pairs(sketches.filter("size > 0 AND doc_id = set_id"), similarity)
    links = _verify_pairs(texts, materialize(pairs, "pairs"), similarity)
    clusters = connected_components(links).toDF("set_id", "family")
    members = join_side_table(sketches, clusters, "set_id", "left").selectExpr(
        "doc_id", "size", "set_id", "coalesce(family, set_id) AS family"
    )
    return materialize(members, "families")


def _leader_pairs(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair likely matches with their LSH bucket's leader, at most once per document and band.

    The leader is the document with the highest `agreement`. Near-duplicates are closer to their
    shared content than to each other, so a central leader matches almost every document that has a
    match. An outlier would match none, leaving all their links to be found by pairwise comparison.
    """
    band_hashes = [
        F.xxhash64(F.lit(band), F.slice("minima", 2 * band + 1, 2))
        for band in range(BANDS)
    ]
    banded_sketches = join_side_table(
        sketches, materialize(_score_minhash_agreement(sketches), "agreement"), "doc_id"
    ).select(
        "doc_id",
        "size",
        "agreement",
        F.slice("minima", 1, 2 * BANDS).alias("minima"),
        F.explode(F.array(band_hashes)).alias("cell"),
    )
    sort_keys = (-F.col("agreement"), F.xxhash64("doc_id", "cell"))
    candidate = F.struct(*sort_keys, "doc_id", "size", "minima")
    leaders = banded_sketches.groupBy("cell").agg(
        F.min(candidate).alias("leader"), F.expr("count(*) AS n")
    )
    minhash_overlap = F.size(F.array_intersect("minima", "leader.minima"))
    size_cols = ("size", "leader.size")
    id_cols = ("doc_id", "leader.doc_id")
    return (
        lookup_join(banded_sketches, leaders.filter("n > 1"), "cell")
        .filter(
            (minhash_overlap >= BANDS)
            & similarity.reached(F.least(*size_cols), F.greatest(*size_cols))
        )
        .select(F.least(*id_cols).alias("low"), F.greatest(*id_cols).alias("high"))
        .filter("low != high")
        .distinct()
    )


def _score_minhash_agreement(sketches: DataFrame) -> DataFrame:
    """Sum each document's MinHash frequencies to estimate its total similarity to the corpus."""
    minhashes = sketches.select("doc_id", F.explode("minima").alias("minimum"))
    shared_minhashes = minhashes.groupBy("minimum").count().filter("count > 1")
    frequencies = lookup_join(minhashes, shared_minhashes, "minimum", "left")
    return frequencies.groupBy("doc_id").agg(
        F.expr("sum(coalesce(count, 1)) AS agreement")
    )


def _verify_pairs(
    texts: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (`low`, `high`) id pairs whose full shingle sets meet the Jaccard threshold."""
    joined = pairs
    tokens = extract_shingles(F.col("text"), similarity.n)
    for side in ("low", "high"):
        sets = only_ids(texts, pairs.select(side)).select("doc_id", tokens)
        joined = lookup_join(joined, sets.toDF(side, f"{side}_set"), side)
    return joined.filter(similarity.links(F.col("low_set"), F.col("high_set"))).select(
        "low", "high"
    )


def _find_unresolved_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `family` for sets with enough shared tokens to link across clusters."""
    total_tokens = members.agg(F.sum("size")).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(total_tokens // CELLS_PER_BUCKET + 1, shuffle_partitions)
    clustered_docs = members.filter("doc_id != family").select("doc_id", "family")
    blocks = (
        join_by_doc_id(texts, clustered_docs, keep_others=True)
        .withColumn("family", F.coalesce("family", "doc_id"))
        .mapInArrow(partial(_build_matrix_blocks, similarity.n, buckets), BLOCK_SCHEMA)
    )
    overlap_bounds = (
        blocks.groupBy("bucket")
        .applyInArrow(
            lambda bucket_blocks: _count_shared_cells(bucket_blocks, buckets),
            SHARED_COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_sum_shared_counts, SHARED_TOTALS_SCHEMA)
        .groupBy("family")
        .agg(F.max("shared").alias("shared"))
    )
    return (
        lookup_join(
            members.filter("size > 0 AND doc_id = set_id"), overlap_bounds, "family"
        )
        .filter(similarity.reached(F.col("shared"), F.col("size")))
        .select("doc_id", "family")
    )


def _build_shingle_sets(
    texts: DataFrame, candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's `tokens`, `size` and cluster `weight` (the sum of its set sizes)."""
    sets = join_by_doc_id(texts, materialize(candidate_docs, "wanted")).select(
        "doc_id",
        "family",
        extract_shingles(F.col("text"), similarity.n).alias("tokens"),
    )
    sets = materialize(
        sets.withColumn("size", F.size("tokens")), "wanted-sets", wide=True
    )
    weights = sets.groupBy("family").agg(F.sum("size").alias("weight"))
    return join_side_table(sets, materialize(weights, "weights"), "family")


def _prune_by_union_overlap(
    probes: DataFrame, sets: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join sets to the groups they probe, nulling `members` if the union overlap is too small."""
    queries = lookup_join(probes, sets.select("doc_id", "tokens"), "doc_id")
    overlap_bound = F.size(F.array_intersect("union", "tokens"))
    may_match = similarity.reached(
        overlap_bound, F.greatest(F.size("tokens"), "smallest")
    )
    joined = lookup_join(queries, groups, ["target", "part"])
    return joined.withColumn("members", F.when(may_match, F.col("members")))


def _find_all_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find each set's links by probing all groups in its own cluster and its candidate clusters."""
    groups = materialize(_build_cluster_groups(sets), "groups", wide=True)
    intra_cluster = sets.selectExpr("doc_id", "family", "family AS target")
    candidates = _generate_candidates(sets, groups, similarity).union(intra_cluster)
    probes = lookup_join(candidates, groups.select("target", "part"), "target")
    overlap = F.size(F.array_intersect("tokens", "member.tokens"))
    return (
        _prune_by_union_overlap(probes, sets, groups, similarity)
        .select(
            "doc_id", "family", "target", "tokens", F.explode("members").alias("member")
        )
        .filter("family != target OR doc_id < member.doc_id")
        .filter(similarity.links(F.col("tokens"), F.col("member.tokens")))
        .select(
            F.least("doc_id", "member.doc_id").alias("set_id"),
            F.greatest("doc_id", "member.doc_id").alias("other_set_id"),
            (overlap / (F.size("tokens") - overlap + F.size("member.tokens"))).alias(
                "jaccard"
            ),
        )
    )


def _count_links(members: DataFrame, links: DataFrame) -> DataFrame:
    doc_counts = (
        members.filter("size > 0").groupBy("set_id").agg(F.count("*").alias("copies"))
    )
    edges = links.selectExpr(
        "stack(2, set_id, other_set_id, other_set_id, set_id) AS (own, set_id)"
    )
    neighbor_counts = (
        lookup_join(edges, doc_counts, "set_id")
        .selectExpr("own AS set_id", "copies")
        .union(doc_counts)
    )
    link_counts = neighbor_counts.groupBy("set_id").agg(
        F.expr("sum(copies) - 1 AS n_links")
    )
    joined = lookup_join(members, link_counts, "set_id", "left")
    return joined.selectExpr("doc_id", "set_id", "coalesce(n_links, 0) AS n_links")


def _find_cross_cluster_links(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the pairs of clusters connected by at least one link between their sets."""
    groups = materialize(_build_cluster_groups(sets), "groups", wide=True)
    candidates = materialize(
        _generate_candidates(sets, groups, similarity), "candidates"
    )
    has_link = F.exists(
        "members.tokens", lambda member: similarity.links(member, F.col("tokens"))
    )

    def probe_groups(probes: DataFrame) -> DataFrame:
        matches = _prune_by_union_overlap(probes, sets, groups, similarity).filter(
            has_link
        )
        return materialize(matches.select("family", "target").distinct(), "links")

    # One link is enough to merge two clusters, so start with each target's first group and probe
    # its remaining groups only for cluster pairs that are still unlinked.
    parts = groups.select("target", "part")
    first_parts = parts.groupBy("target").agg(F.min("part").alias("part"))
    links = probe_groups(lookup_join(candidates, first_parts, "target"))
    unlinked = candidates.join(links, ["family", "target"], "left_anti")
    probes = materialize(
        lookup_join(unlinked, parts.subtract(first_parts), "target"), "visits"
    )
    return links if probes.isEmpty() else links.union(probe_groups(probes))


def _build_cluster_groups(sets: DataFrame) -> DataFrame:
    """Split each cluster (`target`) into groups (`part`) with their `members` and token `union`."""
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("weight") / GROUP_TOKENS))
    return (
        sets.groupBy(F.col("family").alias("target"), part.alias("part"))
        .agg(
            F.max("weight").alias("target_weight"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.collect_list(F.struct("doc_id", "tokens")).alias("members"),
        )
        .withColumn("union", F.array_distinct(F.flatten("members.tokens")))
    )


def _generate_candidates(
    sets: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set and its cluster with higher-weight clusters containing any of its prefix tokens.

    If a match can lack at most k of a set's tokens, it must contain one of the k + 1 rarest.
    Probing only higher-weight clusters means that the largest cluster issues no probes at all.
    """
    matrix = (
        groups.select("*", F.explode("union").alias("token"))
        .groupBy("token", "target", "target_weight")
        .agg(F.min("smallest").alias("smallest"), F.max("largest").alias("largest"))
    )
    matrix = materialize(matrix, "matrix")
    token_stats = matrix.groupBy("token").agg(
        F.count("*").alias("holders"),
        F.max("target_weight").alias("heaviest"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
    )
    token_stats = materialize(token_stats.filter("holders > 1"), "shared-tokens")
    postings = lookup_join(matrix, token_stats.select("token", "holders"), "token")
    prefix_tokens = _select_prefix_tokens(sets, token_stats, similarity)
    return (
        lookup_join(
            _explode_size_classes(prefix_tokens, "least", "most"),
            _explode_size_classes(postings, "smallest", "largest"),
            ["token", "size_class"],
        )
        .filter("weight < target_weight OR weight = target_weight AND family < target")
        .filter("smallest <= most AND largest >= least")
        .select("doc_id", "family", "target")
        .distinct()
    )


def _select_prefix_tokens(
    sets: DataFrame, token_stats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select each set's rarest shared tokens, with size bounds (`least`, `most`) for a match.

    The overlap of two sets is limited to their rarest shared token and the more frequent ones. The
    fewer of these there are, the smaller a match must be. Tokens with no feasible size are dropped.
    """
    tokens = sets.select(
        "doc_id", "family", "weight", "size", F.explode("tokens").alias("token")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "token")
    percent = similarity.percent
    return (
        lookup_join(tokens, token_stats, "token")
        .withColumn("overlap", F.row_number().over(frequency_window))
        .selectExpr(
            "*",
            f"greatest(smallest, ({percent}L * size + 99) DIV 100) AS least",
            f"least(largest, {100 + percent}L * overlap DIV {percent} - size) AS most",
        )
        .filter("least <= most AND weight <= heaviest")
        .select("doc_id", "family", "weight", "token", "holders", "least", "most")
    )


def _explode_size_classes(rows: DataFrame, min_col: str, max_col: str) -> DataFrame:
    """Explode size ranges by `size_class` to avoid an all-pairs join on boilerplate tokens."""
    classes = F.sequence(
        *(F.floor(F.log(SIZE_CLASS_RATIO, bound)) for bound in (min_col, max_col))
    )
    classes = F.when(F.col("holders") > CROWDED_TOKEN, classes).otherwise(F.lit([0]))
    return rows.withColumn("size_class", F.explode(classes)).drop("holders")


def _compute_minhash_sketches(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens, doc_offsets = compute_shingle_sets(batch["text"], n)
        sizes = np.diff(doc_offsets)
        signatures = np.zeros((len(batch), NUM_MINHASHES), np.int32)
        for column, multiplier in enumerate(hash_multipliers(NUM_MINHASHES, seed=1)):
            minhashes = np.minimum.reduceat(
                tokens * multiplier, doc_offsets[:-1][sizes > 0]
            )
            signatures[sizes > 0, column] = minhashes.astype(np.int32)
        digests = [
            xxhash.xxh3_128_digest(doc_tokens)
            for doc_tokens in np.split(tokens, doc_offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "minima": pa.array(list(signatures), pa.list_(pa.int32())),
            }
        )


def _build_matrix_blocks(
    n: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each text batch's matrix entries into one row per token bucket.

    A token is encoded as its bucket and a 32-bit code; collisions can only loosen an upper bound.
    Each batch emits a token once. Tokens shared by several clusters in the batch are counted
    map-side and emitted without an owner, so even a token in every document causes no bucket skew.
    """
    for batch in split_batches(batches):
        tokens, doc_offsets = compute_shingle_sets(batch["text"], n)
        clusters, first_row, cluster_idx = np.unique(batch["family"], True, True)
        order = np.argsort(tokens)
        tokens = tokens[order]
        token_clusters = np.repeat(cluster_idx, np.diff(doc_offsets))[order]
        starts = find_run_starts(tokens)
        if not len(starts):
            continue
        is_exclusive = np.minimum.reduceat(
            token_clusters, starts
        ) == np.maximum.reduceat(token_clusters, starts)
        distinct_tokens = tokens[starts]
        bucket = _hash_to_bucket(distinct_tokens, buckets)
        codes = distinct_tokens.astype(np.uint32)

        # Encode each run's bucket and cluster as a single integer key.
        token_idx = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(tokens))
        )
        shared_keys = np.unique(
            (token_idx * len(clusters) + token_clusters)[~is_exclusive[token_idx]]
        )
        shared_keys = bucket[shared_keys // len(clusters)] * len(
            clusters
        ) + shared_keys % len(clusters)
        exclusive_keys = (bucket * len(clusters) + token_clusters[starts])[is_exclusive]
        run_order = np.argsort(exclusive_keys)
        exclusive_keys = exclusive_keys[run_order]
        shared_keys = np.sort(shared_keys)
        keys = np.sort(np.concatenate([exclusive_keys, shared_keys]))
        keys = keys[find_run_starts(keys)]
        runs = np.zeros(len(keys), RUN_DTYPE)
        runs["family"] = clusters[keys % len(clusters)]
        runs["owner"] = (batch["doc_id"].to_numpy()[first_row] - clusters)[
            keys % len(clusters)
        ]
        runs["shared"] = np.diff(
            shared_keys.searchsorted(keys), append=len(shared_keys)
        )
        runs["cells"] = np.diff(
            exclusive_keys.searchsorted(keys), append=len(exclusive_keys)
        )

        bucket_edges = np.append(bucket[find_run_starts(bucket)], buckets)
        yield pa.record_batch(
            {
                "bucket": bucket_edges[:-1].astype(np.int32),
                "runs": to_binary_array(
                    runs, keys.searchsorted(bucket_edges * len(clusters))
                ),
                "codes": to_binary_array(
                    codes[is_exclusive][run_order],
                    bucket[is_exclusive].searchsorted(bucket_edges),
                ),
                "shared_codes": to_binary_array(
                    codes[~is_exclusive],
                    bucket[~is_exclusive].searchsorted(bucket_edges),
                ),
            }
        )


def _count_shared_cells(blocks: pa.Table, buckets: int) -> pa.Table:
    """Count the tokens each run shares with another cluster, within one token bucket.

    Runs with a nonzero count are returned in the same packed format, rebucketed by owner.
    """
    runs = _unpack_binary_column(blocks["runs"], RUN_DTYPE).copy()
    codes, shared_codes = (
        _unpack_binary_column(blocks[name], np.uint32)
        for name in ("codes", "shared_codes")
    )
    # Sort once on a packed (code, run index) key. Ownerless codes use the sentinel index len(runs).
    lengths = np.append(runs["cells"], len(shared_codes))
    run_idx = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
    cells = np.concatenate([codes, shared_codes]).astype(np.uint64) << 32 | run_idx
    cells.sort()
    counts = np.diff(find_run_starts(cells >> 32), append=len(cells))
    run_idx = cells[np.repeat(counts > 1, counts)].astype(np.uint32)
    counts = counts[counts > 1]
    starts = offsets(counts)[:-1]
    clusters = runs["family"].take(run_idx, mode="clip")
    is_shared = np.minimum.reduceat(clusters, starts) != np.maximum.reduceat(
        clusters, starts
    )
    is_shared |= np.maximum.reduceat(run_idx, starts) == len(runs)
    runs["shared"] += np.bincount(
        run_idx[np.repeat(is_shared, counts)], minlength=len(lengths)
    )[:-1]
    runs["cells"] = 0

    runs = runs[runs["shared"] > 0]
    owner_ids = (runs["family"] + runs["owner"]).view(np.uint64)
    bucket = _hash_to_bucket(owner_ids * hash_multipliers(1, seed=2), buckets)
    order = np.argsort(bucket, kind="stable")
    starts = find_run_starts(bucket[order])
    packed = to_binary_array(runs[order], np.append(starts, len(runs)))
    return pa.table({"bucket": bucket[order][starts].astype(np.int32), "runs": packed})


def _sum_shared_counts(credits: pa.Table) -> pa.Table:
    """Sum the counts of tokens shared with other clusters, per cluster and batch."""
    runs = _unpack_binary_column(credits["runs"], RUN_DTYPE)
    runs = runs[np.argsort(runs["family"] + runs["owner"])]
    starts = find_run_starts(runs["family"] + runs["owner"])
    shared_counts = np.add.reduceat(runs["shared"], starts, dtype=np.int64)
    return pa.table({"family": runs["family"][starts], "shared": shared_counts})


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket using its upper 32 bits, preserving sort order."""
    return ((hashes >> 32) * buckets >> 32).astype(np.int64)


def _unpack_binary_column(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return get_bytes_and_offsets(column.combine_chunks())[0].view(kind)
