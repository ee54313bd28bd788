"""Near-duplicate embeddings: exact threshold pairs by cover trees.

Vectors of a label are divided into blocks of bounded size. The top level of the
search is a set of sampled centres per large label: a block's vectors lie within a known radius of its
centre, so a vector is sent only to blocks that can hold a partner. For each pair
of blocks that meet, one task builds their cover trees and walks them together.

Equal vectors count once, with a weight. Tasks return degrees and one link per
vector to its local group, never pairs. How many blocks must meet depends on the data: the
bounds prune well where vectors cluster and hardly at all where directions are
random and dimensions many.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.cover_tree import MARGIN, CoverTree, Links, link_close
from orderlake.llm.store import stored
from orderlake.sources.tables import read_table

MIN_COSINE = 0.93
BLOCK = 2048
MAX_CENTRES = 256


def _comparable() -> Column:
    """Whether a row's vector has a direction and a label."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & some, F.lit(False))


def _unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centres(vectors: DataFrame) -> dict[str, np.ndarray]:
    """For each space with over BLOCK vectors, a sample of them as centres: one per BLOCK
    vectors, at most MAX_CENTRES."""
    large = vectors.groupBy("space").agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK)
    order = Window.partitionBy("space").orderBy(F.xxhash64("first"), "first")
    drawn = vectors.join(large, "space").withColumn("place", F.row_number().over(order)).where(F.col("place") <= MAX_CENTRES)
    found = defaultdict(list)
    for row in drawn.where(F.col("place") <= F.ceil(F.col("rows") / BLOCK)).select("space", "embedding").collect():
        found[row["space"]].append(row["embedding"])
    return {space: _unit_vectors(pa.array(rows)) for space, rows in found.items()}


def _with_cells(vectors: DataFrame, centres: dict[str, np.ndarray]) -> DataFrame:
    """``vectors`` with cell (their nearest centre) and its distance."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, distances = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            spaces = np.array(batch.column("space").to_pylist(), dtype=object)
            for space in set(spaces) & centres.keys():
                rows = np.flatnonzero(spaces == space)
                apart = _apart(_unit_vectors(batch.column("embedding").take(pa.array(rows))), centres[space])
                cells[rows], distances[rows] = apart.argmin(axis=1), apart.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(distances)], [*batch.schema.names, "cell", "distance"])

    return vectors.mapInArrow(assign, vectors.withColumns({"cell": F.lit(0), "distance": F.lit(0.0)}).schema)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def _block_pairs(placed: DataFrame, centres: dict[str, np.ndarray], reach: float) -> DataFrame:
    """Each vector once for every pair of blocks that needs it: its own with
    itself, and with each block that may hold a vector within ``reach``."""
    cells: dict[str, list[tuple[int, int, float]]] = defaultdict(list)
    sizes = placed.groupBy("space", "cell").agg(F.count("*").alias("rows"), F.max("distance").alias("radius"))
    for row in sizes.join(placed.where("cell > 0 OR distance > 0").select("space").distinct(), "space").collect():
        cells[row["space"]].append((row["cell"], -(-row["rows"] // BLOCK), row["radius"]))
    layout = {}
    for space, found in cells.items():
        cell, parts, radius = (np.array(x) for x in zip(*sorted(found)))
        first = np.zeros(MAX_CENTRES + 1, np.int64)
        first[cell] = np.cumsum(parts) - parts
        count = np.ones(MAX_CENTRES + 1, np.int64)
        count[cell] = parts
        layout[space] = (first, count, np.repeat(cell, parts), np.repeat(radius, parts))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch.column("space").to_pylist(), dtype=object)
            rows, own, other = [np.flatnonzero(~np.isin(spaces, list(layout)))], [], []
            own.append(np.zeros(len(rows[0]), np.int64))
            other.append(own[0])
            for space in set(spaces) & layout.keys():
                first, count, block_cell, block_radius = layout[space]
                at = np.flatnonzero(spaces == space)
                cell = batch.column("cell").to_numpy()[at]
                block = first[cell] + batch.column("spread").to_numpy()[at] % count[cell]
                apart = _apart(_unit_vectors(batch.column("embedding").take(pa.array(at))), centres[space])
                meets = apart[:, block_cell] <= block_radius + reach + MARGIN
                meets[np.arange(len(at)), block] = True
                i, j = np.nonzero(meets)
                rows.append(at[i])
                own.append(block[i])
                other.append(j)
            rows, own, other = (np.concatenate(x) for x in (rows, own, other))
            kept = batch.select(["space", "first", "copies", "embedding"]).take(pa.array(rows))
            pair = [pa.array(np.minimum(own, other)), pa.array(np.maximum(own, other)), pa.array(own)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *pair], [*kept.schema.names, "low", "high", "block"])

    spread = placed.withColumn("spread", F.shiftrightunsigned(F.xxhash64("first", F.lit("block")), 1))
    vector = placed.schema["embedding"].dataType.simpleString()
    sent = f"space string, first long, copies long, embedding {vector}, low long, high long, block long"
    return spread.mapInArrow(send, sent)


def _link_blocks(cosine: float):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("first", "ascending")])
        blocks, first = table["block"].to_numpy(), table["first"].to_numpy()
        vectors = _unit_vectors(table["embedding"])
        links = Links(table["copies"].to_numpy())
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        split = int(np.searchsorted(blocks, high)) if low < high else 0
        if low == high or 0 < split < len(blocks):
            parts = [vectors[:split], vectors[split:]] if split else [vectors]
            link_close([CoverTree(p) for p in parts], [0, split][: len(parts)], links, cosine)
        linked = np.flatnonzero(links.degrees)
        found = [first[linked], links.degrees[linked], first[links.labels[linked]]]
        return pa.table([pa.array(x) for x in found], ["first", "degree", "group"])

    return link


def similar_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links (other vectors of its label with at least ``cosine``
    similarity), component_id (smallest vec_id reached over links) and kept
    (whether that is its own) of every row of (vec_id, label, embedding).

    Vectors that are null, zero, or hold null or non-finite numbers link with nothing, as
    do those without a label or id; so do vectors of different lengths. Repeated rows
    count as vectors of their own. An empty table gives no rows."""
    rows = vectors.select("vec_id", "label", "embedding").withColumn("comparable", _comparable())
    space = F.concat_ws("/", F.size("embedding"), F.col("label").cast("string")).alias("space")
    usable = rows.where("comparable").select("vec_id", space, "embedding")
    distinct = stored(
        usable.groupBy("space", "embedding").agg(F.min("vec_id").cast("long").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    centres = _centres(distinct)
    placed = stored(_with_cells(distinct, centres), "cells")
    pairs = _block_pairs(placed, centres, float(np.sqrt(2 - 2 * cosine)))
    found = stored(
        pairs.groupBy("space", "low", "high").applyInArrow(_link_blocks(cosine), "first long, degree long, group long"), "links"
    )
    degrees = found.groupBy("first").agg(F.sum("degree").alias("degree"))
    components = connected_components(found.select("first", "group")).withColumnRenamed("node", "first")
    classes = distinct.join(degrees, "first", "left").join(components, "first", "left").select(
        "space",
        "embedding",
        (F.coalesce("degree", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    linked = usable.join(classes, ["space", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT comparable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
