"""Vector index keyed by nearest pivot and distance to that pivot (Jagadish et al., 2005)."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.ragged import (
    to_binary_array,
    get_byte_buffers,
    to_list_array,
    find_run_starts,
)
from lakemill.llm.sampling import sample_distinct_keys
from lakemill.llm.search.annuli import (
    Vectors,
    score_upper_bound,
    search_annuli,
    squared_norms,
)
from lakemill.llm.tasks import Batches, Columns, map_batches, portions
from lakemill.operators.joins import lookup
from lakemill.operators.ordering import top_per_group
from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_to_parquet,
)

SEGMENT_BYTES = 8 << 20
ANNULUS_SIZE = 256
QUERIES_PER_BLOCK = 2048
_CLUSTERING_PASSES = 8
_NO_MIN_SCORE = -(2**63)
_MAX_SALTS = 256
_SALTED_PIVOT = ["pivot", "salt"]
_BOUND_COLUMNS = ("inner", "outer", "top_squared_norm")
_SEGMENT_SCHEMA = (
    "pivot int, inner double, outer double, top_squared_norm double, "
    "ids array<bigint>, distances array<double>, vectors array<binary>"
)


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Non-finite values become null."""
    scaled = F.transform(
        embedding.cast("array<double>"), lambda component: component * scale
    )
    return F.transform(
        scaled,
        lambda component: F.when(F.abs(component) < math.inf, F.floor(component)),
    )


@dataclass(frozen=True)
class PivotIndex:
    """Index of integer vectors, sorted by (pivot, distance) and split into size-bounded, single-pivot ``segments``.

    Input DataFrames need ``vec_id`` and ``vector`` columns; other columns are ignored. A row is skipped if its id,
    its vector or any component is null, or if its squared norm overflows a ``bigint``. Shorter vectors are
    zero-padded. Duplicate rows are kept, and an index built from an empty table returns no results.
    """

    pivots: np.ndarray
    segments: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 64,
        sample_size: int = 8192,
        segment_bytes: int = SEGMENT_BYTES,
        *,
        folder: str | None = None,
    ) -> PivotIndex:
        """Build an index over all valid rows.

        The pivots are k-means centroids fitted on at most ``sample_size`` rows. They affect speed but not results.
        Rows are range-partitioned by index key and id, so a skewed pivot or a heavily duplicated vector is split
        across partitions. Pass a new ``folder`` to persist the index beyond the current Spark application.
        """
        spark = vectors.sparkSession
        valid = _filter_valid_vectors(vectors)
        folder = folder or new_scratch_path(spark, "pivot-index")
        width = max(valid.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
        sampled = valid.join(
            F.broadcast(sample_distinct_keys(valid, "vec_id", sample_size)), "vec_id"
        )
        sample = (
            sampled.groupBy(F.xxhash64("vec_id").alias("draw"))
            .agg(F.min("vector"))
            .toArrow()
            .sort_by("draw")
        )
        centroids = _fit_kmeans(
            _as_matrix(sample[1].combine_chunks(), width).astype(float), pivots
        )

        def assign_pivots(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                matrix = _as_matrix(batch["vector"], width)
                distances = _pairwise_distances(matrix, centroids)
                yield distances.argmin(axis=1), distances.min(axis=1), batch[
                    "vec_id"
                ], _pack_vectors(matrix)

        def split_into_segments(batches: Batches) -> Iterator[Columns]:
            # Size segments by their in-memory footprint at search time: eight bytes per component.
            unpacked = (
                batch.set_column(
                    3, "vector", _as_binary(_unpack_vectors(batch["vector"], width))
                )
                for batch in batches
            )
            return (
                _build_segments(rows, width)
                for rows in portions(unpacked, "vector", segment_bytes)
            )

        keyed = map_batches(
            valid,
            assign_pivots,
            "pivot int, distance double, vec_id bigint, vector binary",
        )
        segments = map_batches(
            keyed.orderBy("pivot", "distance", "vec_id"),
            split_into_segments,
            _SEGMENT_SCHEMA,
        )
        stored = materialize_to_parquet(
            segments.withColumn("segment", F.monotonically_increasing_id()),
            f"{folder}/segments",
        )
        HadoopPath(spark, f"{folder}/pivots.json").create_text(
            json.dumps(centroids.tolist())
        )
        return cls(centroids, stored)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PivotIndex:
        """Load a previously built index from ``folder``."""
        pivots = json.loads(HadoopPath(spark, f"{folder}/pivots.json").read_text())
        return cls(np.array(pivots), spark.read.parquet(f"{folder}/segments"))

    def search(
        self,
        queries: DataFrame,
        count: int,
        annulus_size: int = ANNULUS_SIZE,
        block_size: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the exact top ``count`` matches for each query by inner product.

        The result has the columns ``query_id``, ``rank``, ``vec_id`` and ``score``. Rows with the query's own id
        are excluded, and ties are broken by lowest id.

        The first pass probes the segment where the query's own index key would fall, and uses the k-th best score
        there as a threshold. The second pass probes only segments whose upper bound reaches that threshold.
        Queries are shuffled in blocks of about ``block_size`` and never collected on one node, so their number is
        not limited.
        """
        if count < 1:
            raise ValueError("At least one result per query must be asked for")
        prepared = materialize(
            self._measured(_filter_valid_vectors(queries)), "queries"
        )
        num_blocks = max(math.ceil(prepared.count() / block_size), 1)
        num_salts = min(num_blocks, _MAX_SALTS)
        block = F.pmod(F.xxhash64("query"), F.lit(num_blocks))
        prepared = prepared.withColumns({"block": block, "salt": block % num_salts})
        # There are few pivots, so salt the join and replicate the small segment metadata to increase parallelism.
        salt = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("salt")
        metadata = self.segments.select("segment", "pivot", *_BOUND_COLUMNS, salt)
        upper_bound = score_upper_bound(
            *map(F.col, ("distance", "squared_norm", *_BOUND_COLUMNS)), F.greatest
        )

        candidates = (
            _explode_pivot_distances(prepared)
            .filter(F.col("distance") == F.col("nearest"))
            .join(metadata, _SALTED_PIVOT)
        )
        initial_probes = top_per_group(
            candidates, ["query"], [upper_bound.desc(), "segment"], 1, "choice"
        )
        initial_matches = self._visit(
            initial_probes.withColumn("floor", F.lit(_NO_MIN_SCORE)),
            count,
            annulus_size,
        )
        min_scores = initial_matches.groupBy("query").agg(
            F.when(F.count("*") == count, F.min("score")).alias("floor")
        )

        query_pivots = _explode_pivot_distances(
            lookup(prepared, min_scores, ["query"]).fillna({"floor": _NO_MIN_SCORE})
        )
        matches = self._visit(
            query_pivots.join(metadata, _SALTED_PIVOT).filter(
                upper_bound >= F.col("floor")
            ),
            count,
            annulus_size,
        )
        ranked = top_per_group(
            matches, ["query"], [F.desc("score"), "vec_id"], count, "rank"
        )
        return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")

    def _measured(self, queries: DataFrame) -> DataFrame:
        centroids = self.pivots

        def compute_distances(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                matrix = _as_matrix(batch["vector"], centroids.shape[1])
                distances = to_list_array(
                    _pairwise_distances(matrix, centroids).ravel(),
                    np.arange(len(batch) + 1) * len(centroids),
                )
                yield batch["vec_id"], _pack_vectors(matrix), squared_norms(
                    matrix
                ), distances

        schema = "query_id bigint, vector binary, squared_norm double, distances array<double>"
        return map_batches(queries, compute_distances, schema).withColumns(
            {
                "query": F.monotonically_increasing_id(),
                "nearest": F.array_min("distances"),
            }
        )

    def _visit(self, probes: DataFrame, count: int, annulus_size: int) -> DataFrame:
        """Search each segment with the query blocks that ``probes`` assigns to it."""
        unpack = partial(_unpack_vectors, width=self.pivots.shape[1])

        def search_segments(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for query_block, ids, vectors, distances in zip(*batch.columns):
                    query, query_id, vector, distance, min_score = (
                        query_block.values.flatten()
                    )
                    stored = Vectors(
                        ids.values.to_numpy(),
                        unpack(vectors.values),
                        distances.values.to_numpy(),
                    )
                    queries = Vectors(
                        query_id.to_numpy(), unpack(vector), distance.to_numpy()
                    )
                    query_idx, vec_ids, scores = search_annuli(
                        stored, queries, min_score.to_numpy(), count, annulus_size
                    )
                    yield query.take(query_idx), query_id.take(
                        query_idx
                    ), vec_ids, scores

        query_struct = F.struct("query", "query_id", "vector", "distance", "floor")
        blocks = probes.groupBy("segment", "block").agg(
            F.collect_list(query_struct).alias("visitors")
        )
        joined = blocks.join(self.segments, "segment").select(
            "visitors", "ids", "vectors", "distances"
        )
        return map_batches(
            joined,
            search_segments,
            "query bigint, query_id bigint, vec_id bigint, score bigint",
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**63 * (1 - 1e-9))
    )


def _explode_pivot_distances(queries: DataFrame) -> DataFrame:
    return queries.select(
        "*", F.posexplode("distances").alias("pivot", "distance")
    ).drop("distances")


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to ``width``.

    Truncation does not change scores, since the extra components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize rows using the smallest integer type that fits all values, to reduce shuffle size."""
    min_value = min(matrix.min(initial=0), ~matrix.max(initial=0))
    return _as_binary(matrix.astype(np.min_scalar_type(min_value)))


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Deserialize packed rows into a matrix, inferring each row's integer type from its byte length."""
    matrix = np.empty((len(vectors), width), np.int64)
    sizes = np.diff(get_byte_buffers(vectors)[1]) // width
    for size in np.unique(sizes):
        matrix[sizes == size] = (
            get_byte_buffers(vectors.filter(sizes == size))[0]
            .view(f"i{size}")
            .reshape(-1, width)
        )
    return matrix


def _pairwise_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            squared_norms(matrix)[:, None]
            + squared_norms(centroids)
            - 2 * (matrix @ centroids.T),
            0,
        )
    )


def _fit_kmeans(sample: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` k-means centroids, initialized from the first rows. Empty clusters are dropped."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:max_clusters]
    for _ in range(_CLUSTERING_PASSES):
        labels = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _build_segments(rows: pa.RecordBatch, width: int) -> Columns:
    starts = find_run_starts(rows["pivot"].to_numpy())
    matrix = _unpack_vectors(rows["vector"], width)
    offsets = np.append(starts, len(rows))
    distances = rows["distance"].to_numpy()
    top_squared_norms = np.maximum.reduceat(squared_norms(matrix), starts)
    list_columns = (
        to_list_array(values, offsets)
        for values in (rows["vec_id"], rows["distance"], _pack_vectors(matrix))
    )
    return (
        rows["pivot"].take(starts),
        distances[starts],
        distances[offsets[1:] - 1],
        top_squared_norms,
        *list_columns,
    )
