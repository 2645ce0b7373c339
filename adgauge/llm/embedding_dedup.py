"""Find near-duplicate embeddings with query-aware LSH collision counting (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. A vector collides
with a query when it falls in the window centred on that query. Cosine similarity is computed only for
pairs with enough collisions, and that minimum is derived from the binomial distribution and target recall.

Even distant vectors collide in many projections, so counting over the whole table would take quadratic
time. Collisions are therefore counted within cells (random-hyperplane LSH buckets), repeating with new
hyperplanes as often as the target recall requires. The number of cells grows with the table.

Hyperplanes cannot split a dense cluster of near-duplicates. However, vectors within half the threshold
angle of a pivot are guaranteed to match each other, so the links in such a clique are counted from its
size, and its members are compared only with vectors outside it.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import acos, ceil, comb, erf, log, log2, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from adgauge.llm.documents import (
    Columns,
    select_group_representatives,
    map_batches,
    with_components,
)
from adgauge.llm.text import to_list_array, to_ragged_array
from adgauge.operators.components import find_component_roots
from adgauge.operators.skew import broadcast_if_small, spread, with_group_aggregates
from adgauge.sources.files import Materializer, materialize, workspace

PROJECTIONS = 32
# Half-width of the collision window, in standard deviations of the projected distance of a pair at the threshold.
WINDOW = 1.7
CELL_VECTORS = 2048
QUERIES_PER_STEP = 128
# One pivot is sampled from each of the largest cells. Clusters without a pivot are compared in full, tile by tile.
MAX_PIVOTS = 1024


class SearchPlan(NamedTuple):
    """LSH parameters for cell assignment and collision counting."""

    threshold: float
    sign_bits: int
    repetitions: int
    half_window: float
    min_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        cell_vectors: int,
        seed: int,
    ) -> "SearchPlan":
        """Return the cheapest plan that achieves ``recall`` for pairs at ``threshold``, and higher for closer pairs."""
        max_miss_rate = (1 - recall) / 2
        sign_bits = ceil(log2(max(1, n_vectors / cell_vectors)))
        p_split = 1 - (1 - acos(threshold) / pi) ** sign_bits
        repetitions = ceil(log(max_miss_rate) / log(p_split)) if p_split else 1

        p_collision = erf(WINDOW / sqrt(2))
        pmf = [
            comb(PROJECTIONS, k)
            * p_collision**k
            * (1 - p_collision) ** (PROJECTIONS - k)
            for k in range(PROJECTIONS)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), max_miss_rate))
        return cls(
            threshold,
            sign_bits,
            repetitions,
            WINDOW * sqrt(2 - 2 * threshold),
            min_collisions,
            seed,
        )

    def cells(self, units: np.ndarray) -> np.ndarray:
        """Return each vector's cell id for each repetition. Vectors of different dimensions never share a cell."""
        planes = np.random.default_rng([self.seed, 0]).normal(
            size=(units.shape[1], self.repetitions * self.sign_bits)
        )
        signs = (units @ planes > 0).reshape(
            len(units), self.repetitions, self.sign_bits
        )
        return (
            signs @ (1 << np.arange(self.sign_bits)) | units.shape[1] << self.sign_bits
        )

    def cliques(self, units: np.ndarray, pivots: np.ndarray) -> pa.Array:
        """Return the index of the first pivot safely within half the threshold angle of each vector, or null."""
        is_near = units @ pivots.T > sqrt((1 + self.threshold) / 2) + 1e-9
        return pa.array(is_near.argmax(axis=1), mask=~is_near.any(axis=1))

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice of each query batch and a mask of the targets with at least ``min_collisions``."""
        directions = np.random.default_rng([self.seed, 1]).normal(
            size=(PROJECTIONS, queries.shape[1])
        )
        centres = directions @ queries.T
        projections = directions @ targets.T
        rank_type = np.min_scalar_type(len(targets))
        ranks = projections.argsort(axis=1).argsort(axis=1).astype(rank_type)
        projections.sort(axis=1)
        window_starts, window_ends = (
            np.array(
                [
                    projection.searchsorted(bound, side)
                    for projection, bound in zip(projections, bounds)
                ],
                rank_type,
            )[:, :, None]
            for bounds, side in (
                (centres - self.half_window, "left"),
                (centres + self.half_window, "right"),
            )
        )
        for start in range(0, len(queries), QUERIES_PER_STEP):
            batch = slice(start, start + QUERIES_PER_STEP)
            collisions = np.zeros((len(queries[batch]), len(targets)), np.uint8)
            for rank, low, high in zip(
                ranks, window_starts[:, batch], window_ends[:, batch]
            ):
                # Ranks below the window wrap around to large unsigned values, so one comparison checks both bounds.
                collisions += (rank - low < high - low).view(np.uint8)
            yield batch, collisions >= self.min_collisions


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    cell_vectors: int = CELL_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (true for one row per
    component). No pair below the threshold is linked, and one exactly at it is found with probability ``recall``.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, and
    neither are vectors of different dimensions. Identical vectors, including duplicate rows, are always
    linked and are searched only once. ``component_id`` is null only if every id in the component is null.
    Empty input returns no rows; other columns are ignored.
    """
    with workspace(vectors.sparkSession) as store:
        valid_embedding = when(_is_finite_nonzero(col("embedding")), col("embedding"))
        rows = vectors.select(
            col("vec_id").cast("bigint"), valid_embedding.alias("embedding")
        )
        rows = store(rows.withColumn("row", monotonically_increasing_id()), "rows")
        aggregates = {"node": F.min("row"), "copies": count("*")}
        grouped = with_group_aggregates(
            rows, ["embedding"], aggregates, spread_by="row"
        )
        grouped = store(grouped.withColumn("node", coalesce("node", "row")), "grouped")

        distinct = grouped.filter("node = row AND embedding IS NOT NULL").select(
            "node", "copies", "embedding"
        )
        plan = SearchPlan.calibrated(
            distinct.count(), threshold, recall, cell_vectors, seed
        )
        indexed = store(
            _with_computed_column(
                distinct, "cells array<bigint>", partial(_assign_cells, plan=plan)
            ),
            "placed",
        )
        indexed = _with_cliques(indexed, plan, 2 * cell_vectors, store)
        tiles = spread(_build_tiles(indexed, 2 * cell_vectors, store), "tile").groupBy(
            "tile"
        )
        tile_edges = tiles.applyInArrow(
            lambda tile: _search(tile, plan), "a bigint, b bigint, links bigint"
        )
        edges = store(tile_edges.union(_intra_clique_edges(indexed)), "found")

        link_counts = edges.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        annotated = grouped.drop("embedding").join(
            store(link_counts, "partners"), "node", "left"
        )
        labelled = store(with_components(annotated, edges.select("a", "b")), "linked")
        result = select_group_representatives(
            labelled, "component", "vec_id"
        ).selectExpr(
            "vec_id",
            "zeroifnull(links) + zeroifnull(copies - 1) AS n_links",
            "keep_id AS component_id",
            "kept",
        )
        return materialize(result, "embedding_duplicates")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _with_computed_column(
    vectors: DataFrame, column_ddl: str, compute: Callable[[np.ndarray], pa.Array]
) -> DataFrame:
    """Add the column declared in ``column_ddl`` by applying ``compute`` to matrices of unit vectors."""
    schema = StructType([*vectors.schema, *StructType.fromDDL(column_ddl)])

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                rows = batch.filter(dimensions == dimension)
                yield dict(
                    zip(
                        schema.names,
                        [
                            *rows.columns,
                            compute(
                                _l2_normalise(_to_scaled_matrix(rows["embedding"]))
                            ),
                        ],
                    )
                )

    return map_batches(vectors, process_partition, schema)


def _assign_cells(units: np.ndarray, plan: SearchPlan) -> pa.Array:
    return to_list_array(
        plan.cells(units).ravel(), np.arange(len(units) + 1) * plan.repetitions
    )


def _explode_cells(indexed: DataFrame) -> DataFrame:
    return indexed.select("*", posexplode("cells").alias("repetition", "cell"))


def _with_cliques(
    indexed: DataFrame, plan: SearchPlan, tile_size: int, store: Materializer
) -> DataFrame:
    """Add each vector's ``clique``, or null if it has none.

    Pivots are sampled from oversized cells, where a random member most likely belongs to the dense cluster.
    """
    sampled_node = min_by("node", xxhash64("repetition", "node")).alias("node")
    cells = (
        _explode_cells(indexed)
        .groupBy("repetition", "cell")
        .agg(count("*").alias("size"), sampled_node)
    )
    oversized = (
        cells.filter(col("size") > tile_size)
        .orderBy(desc("size"), "node")
        .take(MAX_PIVOTS)
    )
    if not oversized:
        return indexed.withColumn("clique", lit(None).cast("bigint"))
    pivots = (
        indexed.filter(col("node").isin([cell.node for cell in oversized]))
        .select("node", "embedding")
        .toArrow()
    )

    def assign_cliques(units: np.ndarray) -> pa.Array:
        same_dim_pivots = pivots.filter(
            pc.list_value_length(pivots["embedding"]).to_numpy() == units.shape[1]
        )
        if not len(same_dim_pivots):
            return pa.nulls(len(units), pa.int64())
        return (
            same_dim_pivots["node"]
            .combine_chunks()
            .take(
                plan.cliques(
                    units,
                    _l2_normalise(_to_scaled_matrix(same_dim_pivots["embedding"])),
                )
            )
        )

    return store(
        _with_computed_column(indexed, "clique bigint", assign_cliques), "cliques"
    )


def _intra_clique_edges(indexed: DataFrame) -> DataFrame:
    """Return the edges and link counts within cliques, in the same schema as ``_search``."""
    members = indexed.filter(isnotnull("clique")).select("node", "copies", "clique")
    annotated = with_group_aggregates(
        members, ["clique"], {"first": F.min("node"), "size": F.sum("copies")}, "node"
    )
    return annotated.selectExpr("node AS a", "first AS b", "size - copies AS links")


def _build_tiles(indexed: DataFrame, tile_size: int, store: Materializer) -> DataFrame:
    """Assign vectors to comparison tiles by cell, splitting oversized cells into parts to limit skew.

    The cell's largest clique forms the inner parts, which are compared only with the outer parts.
    Outer parts are also compared with each other.
    """
    members = _explode_cells(indexed)
    cell_key = ["repetition", "cell"]
    largest = F.max(when(isnotnull("clique"), struct("count", "clique"))).alias(
        "largest"
    )
    sizes = (
        members.groupBy(*cell_key, "clique")
        .count()
        .groupBy(*cell_key)
        .agg(F.sum("count").alias("size"), largest)
    )
    clique_size = zeroifnull("largest.count")
    oversized = sizes.filter(col("size") > tile_size).select(
        *cell_key,
        col("largest.clique").alias("inner_clique"),
        F.ceil(clique_size / tile_size).alias("inner_parts"),
        F.ceil((col("size") - clique_size) / tile_size).alias("outer_parts"),
    )
    is_inner = col("clique") == col("inner_clique")
    salt = xxhash64("node")
    n_inner = zeroifnull("inner_parts")
    n_outer = coalesce("outer_parts", lit(1))
    return (
        members.join(broadcast_if_small(store(oversized, "crowded")), cell_key, "left")
        .filter(n_outer > 0)
        .withColumn(
            "part",
            when(is_inner, n_outer + pmod(salt, n_inner)).otherwise(
                pmod(salt, n_outer)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
                )
            ),
        )
        .selectExpr(
            "array(repetition, cell, least(part, other), greatest(part, other)) AS tile",
            "part <= other AS is_query",
            "part >= other AS is_target",
            "slice(cells, 1, repetition) AS earlier_cells",
            *indexed.drop("cells").columns,
        )
    )


def _search(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    """Return each node ``a`` with new links in this tile, its local component root ``b`` and its link count."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    queries = np.flatnonzero(tile["is_query"])
    targets = np.flatnonzero(tile["is_target"])
    vectors = _to_scaled_matrix(tile["embedding"])
    units = _l2_normalise(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    earlier_cells = to_ragged_array(tile["earlier_cells"])[0].reshape(len(tile), -1).T
    cliques = pc.coalesce(tile["clique"], pa.array(~nodes)).to_numpy()

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for batch, is_candidate in plan.candidates(units[queries], units[targets]):
        is_candidate &= cliques[queries[batch], None] != cliques[targets]
        if len(queries) == len(targets) == len(tile):
            is_candidate &= queries[batch, None] < targets
        rows = queries[batch][is_candidate.any(axis=1)]
        columns = targets[is_candidate.any(axis=0)]
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        matches = np.nonzero(
            is_candidate[np.ix_(is_candidate.any(axis=1), is_candidate.any(axis=0))]
            & (cosines >= plan.threshold)
        )
        a, b = rows[matches[0]], columns[matches[1]]
        # Count each pair only in the first repetition where both vectors share a cell.
        for cells in earlier_cells:
            is_new = cells[a] != cells[b]
            a, b = a[is_new], b[is_new]
        np.add.at(link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])])
        roots = find_component_roots(np.column_stack([roots[a], roots[b]]), len(tile))[
            roots
        ]
    return pa.table({"a": nodes, "b": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two to avoid overflow or underflow in norms."""
    vectors = (
        to_ragged_array(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
