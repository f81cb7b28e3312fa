"""Near-duplicate links between embedding vectors, found by lattice hashing.

Random projections map each unit vector to points of the E8 lattice, in several
tables; it is filed under its own cell and the neighbouring cells that it lies
closest to. Vectors that share a cell are candidates, and the cosine decides.

Vectors within half of the allowed angle of their cell's centre are all linked
to each other. They form one class, which takes part in the search as a single
member, and classes far closer or far wider apart than the allowed angle are
judged as a whole. So a large group of near copies costs its size, not its
square, and still every vector gets its exact number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from math import acos

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstats.operators.graph import connected_components
from turnstats.session import cut_lineage

TABLES, HALVES, NEIGHBOURS, SCALE = 5, 2, 5, 0.6
CHUNK = 256
SLACK = 1e-7  # radians; closer decisions compare the vectors themselves


def lattice_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: from a cell to each of its neighbours."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(whole + half)


def nearest_cells(points: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """For each 8-dimensional point its nearest lattice point, then the closest neighbours of that.

    E8 is the integer points with an even sum, and the same shifted by a half.
    """

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(axis=1)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        near[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
        return near

    a, b = even(points), even(points - 0.5) + 0.5
    closer = ((points - a) ** 2).sum(axis=1) <= ((points - b) ** 2).sum(axis=1)
    home = np.where(closer[:, None], a, b)
    steps = lattice_steps()
    towards = np.argsort(-((points - home) @ steps.T), axis=1, kind="stable")[:, :neighbours]
    return np.concatenate([home[:, None], home[:, None] + steps[towards]], axis=1)


def cell_keys(unit: np.ndarray, table: int, seed: int = 7) -> np.ndarray:
    """Hashes of the cells of each unit vector in one table, its own cell first.

    A cell joins one E8 cell from each half of the projection; one half at a time moves to a neighbour.
    """
    rng = np.random.default_rng([seed, table])
    mix = rng.integers(1, 1 << 62, size=(HALVES, 8)) | 1
    parts = []
    for half in range(HALVES):
        plane = rng.normal(size=(unit.shape[1], 8)) * SCALE
        cells = (nearest_cells(unit @ plane) * 2).astype(np.int64)
        with np.errstate(over="ignore"):
            parts.append((cells * mix[half]).sum(axis=2))
    own = parts[0][:, :1] + parts[1][:, :1]
    return np.concatenate([own, parts[0][:, 1:] + parts[1][:, :1], parts[0][:, :1] + parts[1][:, 1:]], axis=1)


def _angle(a: str, b: str) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot)))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Adds `unit` (doubles) and `cells` to `row`, `label`, `vector`; leaves out vectors without a direction."""
    filed = vectors.select("row", "label", F.col("vector").cast("array<double>").alias("vector"))
    kind = filed.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch["vector"].value_lengths().fill_null(0))
            for width in np.unique(lengths[lengths > 0]).tolist():
                chosen = batch.filter(pa.array(lengths == width))
                values = np.asarray(chosen["vector"].flatten().fill_null(np.nan), float).reshape(-1, width)
                with np.errstate(all="ignore"):
                    largest = np.abs(values).max(axis=1, keepdims=True)
                    unit = values / largest
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                sound = np.isfinite(values).all(axis=1) & (largest[:, 0] > 0)
                if not sound.any():
                    continue
                unit, chosen = unit[sound], chosen.filter(pa.array(sound))
                cells = np.concatenate([cell_keys(unit, t) for t in range(TABLES)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [chosen["row"], chosen["label"], pa.array(np.full(len(unit), width, np.int32)),
                     pa.array(list(unit), pa.list_(pa.float64())), pa.array(list(cells), pa.list_(pa.int64()))],
                    ["row", "label", "width", "unit", "cells"],
                )

    return filed.mapInArrow(run, f"row long, label {kind}, width int, unit array<double>, cells array<long>")


def _classes(units: DataFrame, limit: float) -> tuple[DataFrame, DataFrame]:
    """(members, classes): each vector's class, and each class with its size, centre and radius."""
    home = ["label", "width", "home"]
    filed = units.withColumn("home", F.element_at("cells", 1))
    middle = filed.groupBy(*home).agg(Summarizer.mean(array_to_vector("unit")).alias("mean"))
    mean = vector_to_array("mean")
    norm = F.sqrt(F.aggregate(mean, F.lit(0.0), lambda s, x: s + x * x))
    middle = cut_lineage(middle.select(*home, F.transform(mean, lambda x: x / norm).alias("centre")))
    measured = cut_lineage(
        filed.join(middle, home).withColumn("off", _angle("unit", "centre"))
        .withColumn("close", F.coalesce(F.col("off") <= limit / 2 - SLACK, F.lit(False)))
    )
    close = measured.filter("close").groupBy(*home).agg(
        F.min("row").alias("class"), F.count(F.lit(1)).alias("size"), F.max("off").alias("radius"),
        F.first("centre").alias("centre"),
    )
    close = cut_lineage(close)
    keep = ["row", "label", "width", "unit", "cells"]
    grouped = measured.filter("close").join(close.select(*home, "class"), home).select(*keep, "class")
    alone = measured.filter("NOT close").select(*keep, F.col("row").alias("class"))
    single = alone.select("class", F.lit(1).cast("long").alias("size"), F.lit(0.0).alias("radius"), F.col("unit").alias("centre"))
    classes = close.select("class", "size", "radius", "centre").unionByName(single)
    return cut_lineage(grouped.unionByName(alone)), cut_lineage(classes)


def _compare_members(pairs: DataFrame, members: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Links between the vectors of two classes: `a`, `b`, `row`, `n`, for rows that have any."""
    share = F.pmod(F.xxhash64("row"), F.ceil(F.col("size") / CHUNK))
    chunks = members.join(classes.select("class", "size"), "class").groupBy("class", share.alias("share")).agg(
        F.collect_list(F.struct("row", "unit")).alias("held")
    )
    met = pairs.join(chunks.select(F.col("class").alias("a"), F.col("held").alias("left")), "a").join(
        chunks.select(F.col("class").alias("b"), F.col("held").alias("right")), "b"
    ).select("a", "b", "left", "right")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for a, b, left, right in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["left"], batch["right"], strict=True):
                sides = []
                for side in (left.values, right.values):
                    rows = np.asarray(side.field("row"))
                    sides.append((rows, np.asarray(side.field("unit").flatten()).reshape(len(rows), -1)))
                linked = sides[0][1] @ sides[1][1].T >= threshold
                for (rows, _), counts in zip(sides, (linked.sum(axis=1), linked.sum(axis=0)), strict=True):
                    out += [(a, b, int(rows[i]), int(counts[i])) for i in np.flatnonzero(counts)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["a", "b", "row", "n"])

    return met.mapInArrow(run, "a long, b long, row long, n long")


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """One row per vector: `vec_id`, `n_links`, `component_id` and `kept`.

    Vectors link if their labels are equal and not null and their cosine in
    double precision is at least `threshold` (above 0). Null and zero vectors,
    those with null or non-finite components, and vectors of different lengths
    link with nothing. `component_id` is the smallest id reachable over links;
    rows that repeat an id count as vectors of their own.
    """
    rows = cut_lineage(
        vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"),
                       F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    )
    limit = acos(threshold)
    members, classes = _classes(cut_lineage(unit_vectors(rows.filter("label IS NOT NULL"))), limit)

    filed = members.select("class", F.posexplode("cells").alias("at", "cell"), "label", "width")
    per_table = 1 + HALVES * NEIGHBOURS
    cell = F.xxhash64("cell", F.floor(F.col("at") / per_table), "label", "width")
    filed = cut_lineage(filed.select(cell.alias("cell"), "class").distinct())
    pairs = filed.alias("x").join(filed.alias("y"), "cell").filter("x.class < y.class").select(
        F.col("x.class").alias("a"), F.col("y.class").alias("b")
    ).distinct()
    side = lambda name: classes.select(F.col("class").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("size", "radius", "centre")])
    judged = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("apart", _angle("centre_a", "centre_b"))
    reach = F.col("radius_a") + F.col("radius_b")
    judged = judged.withColumn("all", F.col("apart") + reach <= limit - SLACK).filter(F.col("apart") - reach <= limit + SLACK)
    judged = cut_lineage(judged.select("a", "b", "size_a", "size_b", "all"))

    near = cut_lineage(_compare_members(judged.filter("NOT all").select("a", "b"), members, classes, threshold))
    links = judged.filter("all").select("a", "b").unionByName(near.select("a", "b").distinct())
    whole = judged.filter("all").select(
        F.explode(F.array(F.struct(F.col("a").alias("class"), F.col("size_b").alias("n")),
                          F.struct(F.col("b").alias("class"), F.col("size_a").alias("n")))).alias("x")
    ).groupBy("x.class").agg(F.sum("x.n").alias("more"))
    joined = connected_components(links.toDF("src", "dst")).toDF("class", "root")
    summed = cut_lineage(
        classes.select("class", "size").join(whole, "class", "left").join(joined, "class", "left")
        .select("class", F.coalesce("root", "class").alias("root"), (F.col("size") - 1 + F.coalesce("more", F.lit(0))).alias("base"))
    )
    own = near.groupBy("row").agg(F.sum("n").alias("n"))
    found = members.select("row", "class").join(summed, "class").join(own, "row", "left").select(
        "row", "root", (F.col("base") + F.coalesce("n", F.lit(0))).alias("links")
    )
    placed = rows.select("row", "vec_id").join(found, "row", "left").select(
        "vec_id", F.coalesce("root", "row").alias("root"), F.coalesce("links", F.lit(0)).alias("n_links")
    )
    placed = cut_lineage(placed)
    lowest = cut_lineage(placed.groupBy("root").agg(F.min("vec_id").alias("component_id")))
    return placed.join(lowest, "root").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )
