"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

IDF weighting keeps shared boilerplate from inflating similarity. Documents with the same band key
land in the same LSH bucket, and are connected by an edge if their exact weighted Jaccard similarity
meets the threshold. Buckets are never exploded into candidate pairs:

1. Every member is compared with the bucket leader, which resolves a bucket of true duplicates in linear time.
2. If a bucket still spans several connected components, they are compared pairwise in size-bounded
   tiles, pruning members whose private weight (from shingles unique to them) rules out a match.

The resulting clusters are the same as those from an all-pairs comparison within each bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from adgauge.llm.documents import (
    select_group_representatives,
    filter_kept_rows,
    limit_arrow_batch_size,
    with_components,
)
from adgauge.llm.shingles import VECTORS_SCHEMA, build_tfidf_vectors
from adgauge.llm.text import sizes_to_offsets, row_sums
from adgauge.llm.weighted_minhash import WeightedMinHash
from adgauge.operators.skew import broadcast_if_small, with_group_aggregates
from adgauge.sources.files import Materializer, materialize, workspace

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# A pair with similarity 0.8 collides in at least one band with probability above 0.9996.
BANDS, ROWS = 20, 5
TILE_BYTES = 1 << 18
# Fixed per-member overhead used when sizing tiles, so that the member count per tile is also bounded.
MEMBER_BYTES = 2048
# Lets a similarity exactly at the threshold pass despite floating-point rounding.
ROUNDING_TOLERANCE = 1e-12


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster documents connected by a weighted Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``class_id`` (the minimum id in its cluster), ``class_size``,
    ``kept`` (true for one row per cluster), and the ``text_hash`` required by ``filter_kept_rows``.

    Texts that differ only in case or whitespace always share a cluster, as do all null, empty and blank
    texts. Duplicate rows are kept once, and a row with a null id is kept only if its cluster has no
    non-null id. Long texts are not truncated. Empty input returns no rows; other columns are ignored.
    """
    threshold -= ROUNDING_TOLERANCE
    with workspace(docs.sparkSession) as checkpoint, limit_arrow_batch_size(
        docs.sparkSession
    ):
        add_band_keys = partial(
            _add_band_keys, sampler=WeightedMinHash(bands, rows), threshold=threshold
        )
        banded_vectors = build_tfidf_vectors(
            docs,
            shingle_size,
            add_band_keys,
            f"{VECTORS_SCHEMA}, buckets array<bigint>",
        )
        metadata_cols = {
            "row": monotonically_increasing_id(),
            "bytes": length("shingles") + MEMBER_BYTES,
        }
        vectors = checkpoint(banded_vectors.withColumns(metadata_cols), "vectors")
        # Map all rows with the same word sequence to a single graph node.
        nodes = with_group_aggregates(
            vectors.drop("shingles", "weights"),
            ["words_digest"],
            {"node": F.min("row")},
            "row",
        )
        nodes = checkpoint(nodes, "nodes")

        members = checkpoint(_bucket_members(nodes), "members")
        edges = _verify_candidates(
            _build_leader_tiles(members, tile_bytes), vectors, threshold, checkpoint
        )
        unresolved = checkpoint(
            _find_unresolved_members(
                checkpoint(with_components(members, edges), "sorted_members"), threshold
            ),
            "doubtful",
        )
        if not unresolved.isEmpty():
            edges = edges.union(
                _verify_candidates(
                    _build_pairwise_tiles(unresolved, tile_bytes),
                    vectors,
                    threshold,
                    checkpoint,
                )
            )

        clusters = checkpoint(
            with_components(nodes.select("row", "doc_id", "text_hash", "node"), edges),
            "classes",
        )
        flagged = select_group_representatives(clusters, "component")
        result = flagged.selectExpr(
            "doc_id",
            "keep_id AS class_id",
            "group_size AS class_size",
            "kept",
            "text_hash",
        )
        return materialize(result, "near_duplicates")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, threshold))


def _add_band_keys(
    vectors: pa.Table, sampler: WeightedMinHash, threshold: float
) -> pa.Table:
    """Add LSH band keys. Rows with too little shared weight to match get null keys and a null vector."""
    shared = vectors["shared"].to_numpy()
    private = vectors["private"].to_numpy()
    is_candidate = (shared > 0) & (shared >= threshold * (shared + private))
    buckets = [None] * len(vectors)
    for row in np.flatnonzero(is_candidate):
        shingles, weights = _unpack_vector(vectors, row)
        if private[row]:
            # Represent all private shingles as one synthetic shingle unique to this text.
            private_shingle = np.frombuffer(
                vectors["words_digest"][row].as_py(), np.uint64, 1
            )
            shingles = np.append(shingles, private_shingle)
            weights = np.append(weights, private[row])
        buckets[row] = sampler.band_keys(shingles, weights)
    candidate_indices = pa.array(np.arange(len(vectors)), mask=~is_candidate)
    columns = dict(zip(vectors.column_names, vectors.columns))
    columns |= {
        name: vectors[name].take(candidate_indices) for name in ("shingles", "weights")
    }
    return pa.table({**columns, "buckets": pa.array(buckets, pa.list_(pa.int64()))})


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. The ``leader`` has the lowest private-to-shared weight ratio."""
    distinct_nodes = nodes.filter("node = row")
    members = distinct_nodes.select(
        "node", "shared", "private", "bytes", explode("buckets").alias("bucket")
    )
    bucket_aggs = {
        "leader": min_by("node", expr("(private / shared, node)")),
        "members": count("*"),
    }
    return with_group_aggregates(members, ["bucket"], bucket_aggs, "node").filter(
        "members > 1"
    )


def _build_leader_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Hash-partition each leader's followers into tiles, adding the leader to each tile as its probe."""
    followers = (
        members.filter("node <> leader").select("leader", "node", "bytes").distinct()
    )
    with_partition_counts = with_group_aggregates(
        followers, ["leader"], {"parts": ceil(F.sum("bytes") / tile_bytes)}, "node"
    )
    tiles = with_partition_counts.select(
        array("leader", _hash_partition_id("parts")).alias("tile"),
        "node",
        lit(False).alias("probe"),
    )
    return tiles.union(tiles.selectExpr("tile", "tile[0]", "true").distinct())


def _find_unresolved_members(members: DataFrame, threshold: float) -> DataFrame:
    """Return the followers that could still match another component in their bucket.

    ``outside`` flags those not in the leader's component. Pruning uses an upper bound on similarity: the
    intersection is at most either text's shared weight, and the union also includes both private weights.
    """
    leader_component_agg = {
        "led": F.max(when(col("node") == col("leader"), col("component")))
    }
    followers = with_group_aggregates(
        members, ["bucket"], leader_component_agg, "node"
    ).filter("node <> leader AND members > 2")
    followers = followers.withColumn("outside", col("component") != col("led"))
    min_private_aggs = {
        "least": F.min("private"),
        "least_outside": F.min(when(col("outside"), col("private"))),
    }
    min_other_private = when(col("outside"), col("least")).otherwise(
        col("least_outside")
    )
    is_candidate = col("shared") >= threshold * (
        col("shared") + col("private") + min_other_private
    )
    candidates = with_group_aggregates(
        followers, ["bucket"], min_private_aggs, "node"
    ).filter(is_candidate)
    return candidates.select("bucket", "node", "bytes", "outside")


def _build_pairwise_tiles(unresolved: DataFrame, tile_bytes: int) -> DataFrame:
    """Build tiles pairing each ``outside`` partition of a bucket with itself, later ones, and each inside partition."""
    is_outside = col("outside")
    bucket_aggs = {
        "outer": ceil(F.sum(when(is_outside, col("bytes"))) / tile_bytes),
        "inner": ceil(F.sum(when(is_outside, 0).otherwise(col("bytes"))) / tile_bytes),
        # Buckets from different bands often have the same members, so this fingerprint deduplicates their tiles.
        "membership": bit_xor(xxhash64("node", "outside")),
        "members": count("*"),
    }
    with_partition_counts = with_group_aggregates(
        unresolved, ["bucket"], bucket_aggs, "node"
    ).filter("members > 1 AND `outer` > 0")
    partitioned = with_partition_counts.withColumn(
        "part",
        when(is_outside, _hash_partition_id("outer")).otherwise(
            col("outer") + _hash_partition_id("inner")
        ),
    )
    paired_partitions = sequence(
        lit(0), col("outer") + when(is_outside, col("inner")).otherwise(0) - 1
    )
    tile_key = array("membership", least("part", "other"), greatest("part", "other"))
    replicated = partitioned.withColumn("other", explode(paired_partitions))
    return replicated.select(
        tile_key.alias("tile"), "node", expr("part <= other AS probe")
    ).distinct()


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("node"), num_partitions_col)


def _verify_candidates(
    tiles: DataFrame, vectors: DataFrame, threshold: float, checkpoint: Materializer
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all matching probe-member pairs in each tile."""
    non_null_vectors = vectors.filter(isnotnull("shingles"))
    node_vectors = non_null_vectors.selectExpr(
        "row AS node", "shingles", "weights", "shared + private AS total"
    )
    tile_vectors = node_vectors.join(
        broadcast_if_small(checkpoint(tiles, "tiles")), "node"
    )
    return checkpoint(
        tile_vectors.groupBy("tile").applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold), "a long, b long"
        ),
        "links",
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Find edges by comparing probes with non-probes, or with each other if the tile has only probes."""
    shingles, weights = zip(*(_unpack_vector(tile, row) for row in range(len(tile))))
    nodes, total_weights, is_probe = (
        tile[name].to_numpy() for name in ("node", "total", "probe")
    )
    vocabulary, vocab_indices = np.unique(np.concatenate(shingles), return_inverse=True)
    columns = np.split(vocab_indices, sizes_to_offsets(list(map(len, shingles)))[1:-1])

    targets = np.flatnonzero(~is_probe | is_probe.all())
    target_columns, target_weights = (
        np.concatenate([arrays[row] for row in targets])
        for arrays in (columns, weights)
    )
    target_offsets = sizes_to_offsets([len(columns[row]) for row in targets])
    roots = np.arange(len(tile))
    dense_probe = np.zeros(len(vocabulary))
    for probe in np.flatnonzero(is_probe):
        if (roots[targets] == roots[probe]).all():
            continue
        dense_probe[columns[probe]] = weights[probe]
        intersection = row_sums(
            np.minimum(dense_probe[target_columns], target_weights), target_offsets
        )
        dense_probe[columns[probe]] = 0
        matches = targets[
            intersection
            >= threshold
            * (total_weights[probe] + total_weights[targets] - intersection)
        ]
        roots[np.isin(roots, roots[matches])] = roots[probe]
    is_non_root = roots != np.arange(len(tile))
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _unpack_vector(
    rows: pa.Table | pa.RecordBatch, row: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles = rows["shingles"][row].as_buffer()
    weights = rows["weights"][row].as_buffer()
    return np.frombuffer(shingles, np.uint64), np.frombuffer(weights, np.float64)
