"""k-means clusters in exact integer arithmetic, with most distances left out by bounds.

Every vector remembers its nearest and second-nearest centroid, an upper bound on
the distance to the first, and a lower bound on that to all others. After centroids have moved, the
bounds alone settle most vectors. For the rest, the search starts from the
closer of the two remembered centroids and goes through that one's neighbours from near
to far. It ends as soon as the next neighbour is too far away to beat the second-best
centroid found so far, so the ball that is searched shrinks while it is searched. What is
compared are squared distances in integers; bounds only leave out what can't win, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import Generations
from orderlake.sources.tables import read_table

LARGEST = 1 << 26
SLACK = 1e-9
STATE = "vec_id long, vector array<int>, first int, second int, upper double, lower double"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x, kept within plus or minus ``LARGEST``: squared
    distances of up to 512 components then fit 64 bits."""
    bounded = lambda x: F.least(F.greatest(x, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
    return F.transform(vector, lambda x: F.floor(bounded(x.cast("double") * scale)).cast("int"))


def usable(vector: Column, components: int) -> Column:
    """Whether a vector has exactly ``components`` components, none of them null, NaN or infinite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == components) & F.forall(vector, finite), F.lit(False))


class Centroids:
    """Centroids of one round, with each one's neighbours from near to far."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.gaps = np.sqrt(np.stack([((points - p) ** 2).sum(axis=1) for p in points]).astype(np.float64))
        ranked = self.gaps.copy()
        np.fill_diagonal(ranked, -1.0)  # each leads its own list, also where others are equal to it
        self.near = np.argsort(ranked, axis=1, kind="stable")

    def squared(self, vectors: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to the centroid named beside it."""
        return ((vectors - self.points[which]) ** 2).sum(axis=1)

    def two_nearest(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Numbers of the nearest and second-nearest centroid of each vector, and both squared
        distances; of equally near ones, the smaller number comes first.

        ``first`` and ``second`` are two different centroids to start from."""
        to_first, to_second = self.squared(vectors, first), self.squared(vectors, second)
        swap = (to_second < to_first) | ((to_second == to_first) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        to_first, to_second = np.where(swap, to_second, to_first), np.where(swap, to_first, to_second)
        start, to_start = first.copy(), np.sqrt(to_first)
        open_ = np.arange(len(vectors))
        for rank in range(1, len(self.points)):
            other = self.near[start[open_], rank]
            ball = (to_start[open_] + np.sqrt(to_second[open_])) * (1 + SLACK)
            inside = self.gaps[start[open_], other] <= ball
            open_, other = open_[inside], other[inside]
            if not len(open_):
                break
            found = self.squared(vectors[open_], other)
            beats = lambda number, distance: (found < distance) | ((found == distance) & (other < number))
            best = beats(first[open_], to_first[open_])
            next_best = ~best & beats(second[open_], to_second[open_])
            at = open_[best]
            second[at], to_second[at] = first[at], to_first[at]
            first[at], to_first[at] = other[best], found[best]
            at = open_[next_best]
            second[at], to_second[at] = other[next_best], found[next_best]
        return first, second, to_first, to_second


def reassign(state: pa.RecordBatch, centroids: Centroids, moved: np.ndarray) -> dict[str, np.ndarray]:
    """Nearest and second-nearest centroid and both bounds of a batch of vectors, after
    the centroids have ``moved`` by these distances."""
    first, second, upper, lower = (state.column(c).to_numpy().copy() for c in ("first", "second", "upper", "lower"))
    if len(centroids.points) > 1:
        vectors = components_of(state)
        upper = (upper + moved[first]) * (1 + SLACK)
        lower = (lower - moved.max()) * (1 - SLACK)
        half_way = centroids.gaps[np.arange(len(moved)), centroids.near[:, 1]] / 2 * (1 - SLACK)
        safe = np.maximum(lower, half_way[first])
        doubtful = np.flatnonzero(upper >= safe)
        upper[doubtful] = np.sqrt(centroids.squared(vectors[doubtful], first[doubtful])) * (1 + SLACK)
        doubtful = doubtful[upper[doubtful] >= safe[doubtful]]
        found = centroids.two_nearest(vectors[doubtful], first[doubtful], second[doubtful])
        first[doubtful], second[doubtful] = found[:2]
        upper[doubtful], lower[doubtful] = np.sqrt(found[2]), np.sqrt(found[3])
    return {"first": first, "second": second, "upper": upper, "lower": lower}


def components_of(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of a matrix."""
    return batch.column("vector").flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)


def _next_state(state: DataFrame, centroids: Centroids, moved: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = reassign(batch, centroids, moved)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "vector": batch["vector"], **made})

    return state.mapInArrow(run, STATE)


def _last_clusters(state: DataFrame, centroids: Centroids, moved: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = reassign(batch, centroids, moved)["first"]
            distance = centroids.squared(components_of(batch), cluster)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    return state.mapInArrow(run, "vec_id long, cluster int, distance long")


def _means(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """floor(sum / count) of each centroid's vectors; one without vectors stays as it is."""
    sums = [F.sum(F.col("vector")[i]) for i in range(points.shape[1])]
    means = points.copy()
    for cluster, rows, *totals in state.groupBy("first").agg(F.count("*"), *sums).collect():
        means[cluster] = [total // rows for total in totals]
    return means


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The ``clusters`` vectors whose ids have the smallest SHA-256 together with the seed; all if there are fewer."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([row[0] for row in rows], dtype=np.int64)


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance (squared) of every usable vector, and the centroids, one per row.

    Components x count as the integers floor(``scale`` * x). Each round assigns all vectors and
    moves the centroids to their means; at the end all are assigned once more. Vectors of another length
    and those that are null or hold a null, NaN or infinite component are left out. Repeated rows count each,
    null ids stay null, other columns are left out, and a table without usable vectors gives no rows and no centroids.
    The driver sees one row per cluster; the workers get the centroids, whose number the caller sets."""
    vector = F.col("embedding")
    kept = embeddings.where(usable(vector, components))
    vectors = kept.select(F.col("vec_id").cast("long"), whole_numbers(vector, scale).alias("vector"))
    points = first_centroids(vectors, clusters, seed)
    if not len(points):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), points
    unknown = {"first": F.lit(0), "second": F.lit(min(1, len(points) - 1)), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    state, moved = vectors.withColumns(unknown), np.zeros(len(points))
    tables = Generations(embeddings.sparkSession, "clusters")
    for _ in range(rounds):
        state = tables.write(_next_state(state, Centroids(points), moved))
        before, points = points, _means(state, points)
        moved = np.sqrt(((points - before) ** 2).sum(axis=1).astype(np.float64))
    return tables.write(_last_clusters(state, Centroids(points), moved)), points


def clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the summed distances of its cluster and of all."""
    assigned, points = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = {cluster: int(distance) for cluster, distance in assigned.groupBy("cluster").agg(total).collect()}
    largest = (1 << 63) - 1
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]
    rows = [(c, min(d, largest), min(sum(sums.values()), largest), digests[c]) for c, d in sums.items()]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
