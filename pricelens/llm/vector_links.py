"""Exact similarity join of vectors: all pairs that reach a cosine, found by distances to a few pivots.

On the unit sphere a cosine is a distance, and distances obey the triangle inequality.  Each vector belongs to the cell of its
nearest pivot, and cells are stored in blocks of bounded size.  A block knows its radius around its own pivot and how near its
vectors come to every other.  Two blocks can hold a pair within the distance wanted only if each comes as near to the other's
pivot as the other's radius and that distance allow.  Such pairs of blocks are compared on their own, in any order and place.

A large group of near copies would still be compared with itself.  So the vectors within half the distance of their pivot form
the cell's core: they are all linked, and counting them is enough.  Pivots are chosen from a sample, those with the most
neighbours first, and moved to the middle of these neighbours.  The choice changes only the work, never the result.

Distances between vectors without any structure are all alike, so that nearly all blocks meet; then the work grows with the
square of the number of vectors.  What is moved and kept for each vector stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.jaccard import small
from pricelens.session import checkpoint_dir, ship_package

BLOCK = 16_384  # vectors
MOST_PIVOTS = 256
SAMPLE = 1024  # vectors from which pivots are chosen
ROWS = 512  # of a block that are compared at once
ERROR = 1e-6  # more than rounding can change a distance

BLOCKS = "length int, cell int, core boolean, block long, radius double, nearest array<double>, ids binary, copies binary, vectors binary"


def directions(vectors: np.ndarray) -> np.ndarray:
    """The rows as unit vectors in double precision."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors of equal ``length`` as rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = 1 + np.einsum("ij,ij->i", pivots, pivots) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, count: int, reach: float) -> np.ndarray:
    """The middle of the largest group of neighbours in the sample, then of the largest among the rest, and so on."""
    near = distances(sample, sample) <= reach
    free, pivots = np.ones(len(sample), bool), []
    while len(pivots) < count and free.any():
        neighbours = near & free
        group = neighbours[np.where(free, neighbours.sum(axis=1), 0).argmax()]
        pivots.append(sample[group].mean(axis=0))
        free &= ~group
    return np.array(pivots)


def merge_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give all members of groups that share an edge the least of their labels; a label is the number of a member."""
    while len(one):
        first, second = labels[one], labels[other]
        apart = first != second
        one, other, first, second = one[apart], other[apart], first[apart], second[apart]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels[:] = shorter


def compare(blocks: list[dict], length: int, kind: np.dtype, cosine: float) -> pa.Table:
    """For each vector with a link between two blocks, or inside a single one: the linked vectors' copies, and a root."""
    ids = [np.frombuffer(b["ids"], np.int64) for b in blocks]
    copies = [np.frombuffer(b["copies"], np.int64).astype(np.float64) for b in blocks]
    rows = [directions(np.frombuffer(b["vectors"], kind).reshape(-1, length)) for b in blocks]
    alone, first = len(blocks) == 1, len(ids[0])
    offset = 0 if alone else first
    ids, weights = np.concatenate(ids), np.concatenate(copies)
    links, labels = np.zeros(len(ids)), np.arange(len(ids))
    other = rows[-1]
    for at in range(0, first, ROWS):
        found = np.flatnonzero(rows[0][at : at + ROWS] @ other.T >= cosine)
        one, two = found // len(other) + at, found % len(other) + offset
        if alone:
            one, two = one[one < two], two[one < two]
        links += np.bincount(one, weights[two], len(ids)) + np.bincount(two, weights[one], len(ids))
        merge_labels(labels, one, two)
    linked = np.flatnonzero(links)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, ids)
    return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": least[labels[linked]]})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def with_cells(classes: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Add each vector's ``cell``, and whether it belongs to the ``core`` of it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            cell, core = np.zeros(len(lengths), np.int32), np.zeros(len(lengths), bool)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                away = distances(directions(matrix(batch["embedding"].take(pa.array(own)), length)), pivots[length])
                cell[own] = away.argmin(axis=1)
                core[own] = away.min(axis=1) <= reach / 2 - ERROR
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(core)], [*batch.schema.names, "cell", "core"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInArrow(place, f"{schema}, cell int, core boolean")


def stored_blocks(placed: DataFrame, pivots: dict[int, np.ndarray], kind: np.dtype) -> DataFrame:
    """The vectors in blocks, those of a core apart from the rest of their cell."""
    sizes = placed.groupBy("length", "cell", "core").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))

    def pack(table: pa.Table) -> pa.Table:
        length, cell = table["length"][0].as_py(), table["cell"][0].as_py()
        raw = matrix(table["embedding"], length).astype(kind)
        away = distances(directions(raw), pivots[length])
        row = {c: table[c][0].as_py() for c in ("length", "cell", "core", "block")}
        row |= {"radius": float(away[:, cell].max()), "nearest": away.min(axis=0).tolist()}
        row |= {"ids": table["id"].to_numpy().tobytes(), "copies": table["copies"].to_numpy().tobytes(), "vectors": raw.tobytes()}
        return pa.Table.from_pylist([row], pack_schema)

    pack_schema = pa.schema(
        [("length", pa.int32()), ("cell", pa.int32()), ("core", pa.bool_()), ("block", pa.int64()), ("radius", pa.float64())]
        + [("nearest", pa.list_(pa.float64())), ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary())]
    )
    # At most two rows for each pivot.
    dealt = placed.join(F.broadcast(sizes), ["length", "cell", "core"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    return dealt.drop("blocks").groupBy("length", "cell", "core", "block").applyInArrow(pack, BLOCKS)


def meeting_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """``pair`` and ``name``: the blocks to be compared with each other, or with themselves."""
    about = blocks.select("name", "length", "cell", "core", "radius", "nearest")
    visits = about.select("*", F.posexplode("nearest").alias("to", "away")).where("to <= cell")
    host = about.select(*(F.col(c).alias(f"host_{c}") for c in about.columns))
    limit = reach + ERROR
    meet = (
        (F.col("to") == F.col("host_cell"))
        & (F.col("length") == F.col("host_length"))
        & (F.col("away") <= F.col("host_radius") + limit)
        & (F.get("host_nearest", F.col("cell")) <= F.col("radius") + limit)
        & ((F.col("to") < F.col("cell")) | (F.col("name") >= F.col("host_name")) & ~(F.col("core") & F.col("host_core")))
    )
    both = F.array_distinct(F.array("host_name", "name"))
    return visits.join(host, meet).select(F.struct("host_name", "name").alias("pair"), F.explode(both).alias("name"))


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine, in double precision, is at least ``cosine`` > 0.

    Returns ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id``, the smallest ``vec_id`` that can be
    reached by links, itself included.  A vector that is null, empty or zero or holds a null, NaN or infinite component is
    linked with nothing, and neither are vectors of different lengths.  Equal vectors are linked; repeated rows count as
    vectors of their own.  Other columns are ignored, and an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    reach = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    classes = (
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"))
        .withColumn("length", F.size("embedding"))
        .checkpoint()
    )
    kind = np.dtype(np.float32 if classes.schema["embedding"].dataType.elementType.simpleString() == "float" else np.float64)
    pivots = {}
    for length, n in map(tuple, classes.groupBy("length").count().collect()):  # vectors of a table have few lengths
        sample = classes.where(F.col("length") == length).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toArrow()
        pivots[length] = choose_pivots(directions(matrix(sample["embedding"], length)), min(MOST_PIVOTS, 1 + n // BLOCK), reach)
    placed = with_cells(classes, pivots, reach).checkpoint()
    name = F.concat_ws("/", "length", "cell", "core", "block")
    blocks = stored_blocks(placed, pivots, kind).withColumn("name", name).checkpoint()

    def compared(table: pa.Table) -> pa.Table:
        return compare(table.to_pylist(), table["length"][0].as_py(), kind, cosine)

    data = blocks.select("name", "length", "ids", "copies", "vectors")
    pairs = meeting_blocks(blocks, reach).join(data, "name")
    found = pairs.groupBy("pair").applyInArrow(compared, "id long, links long, root long")
    inside = placed.where("core").select("length", "cell", "id", "copies")
    core = inside.groupBy("length", "cell").agg(F.min("id").alias("root"), F.sum("copies").alias("all"))
    # At most one row for each pivot.
    counted = inside.join(F.broadcast(core), ["length", "cell"]).select("id", (F.col("all") - F.col("copies")).alias("links"), "root")
    found = found.union(counted).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root")).toDF("id", "component")
    about = classes.select("embedding", "id", "copies").join(small(links), "id", "left").join(small(groups), "id", "left")
    return rows.join(about, "embedding", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
    )

