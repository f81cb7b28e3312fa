"""Compress vectors to a few bytes each with integer codebooks.

Components become whole numbers, so that every result is exact and does not depend
on how Spark splits the rows. A vector is cut into equal parts, and each part is
written as the number of the nearest entry in the codebook of its position.

The nearest entry is found by component sums: for parts of d components, the squared
difference of two sums, divided by d, is at most the squared distance. Entries lie
sorted by sum, and the search goes outward from a part's own sum until the sums alone
rule out the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.session import written_table

ROWS, STEP = 2048, 16  # parts that search together, and entries they compare at once


@dataclass
class Codebooks:
    """`entries[part][index]`: the whole-number components of one entry."""

    entries: np.ndarray

    def texts(self) -> Iterator[str]:
        """All components as decimal numbers, by part, entry and position."""
        return map(str, self.entries.ravel().tolist())


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `parts`, the nearest row of `book` and its squared distance; ties go to the lower index."""
    width = parts.shape[1]
    most = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    reach = width * (2 * most) ** 2  # no squared distance is larger
    if reach * width >= 1 << 62:
        raise ValueError("vector components are too large for exact distances")
    number = np.float64 if reach < 1 << 52 else np.int64  # both exact in their range
    by_sum = np.argsort(book.sum(1), kind="stable")
    sums, entries = book.sum(1)[by_sum], book[by_sum].astype(number)
    norms = (entries * entries).sum(1)
    heads = np.arange(0, len(book), STEP)
    low, high = sums[heads], sums[np.minimum(heads + STEP, len(book)) - 1]

    own = parts.sum(1)
    order = np.argsort(own, kind="stable")
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), ROWS):
        rows = order[start : start + ROWS]
        mine, total = parts[rows].astype(number), own[rows]
        square = (mine * mine).sum(1)
        best, found = np.full(len(rows), reach + 1, np.int64), np.full(len(rows), len(book))
        outward = np.maximum(np.maximum(low - total[-1], total[0] - high), 0)
        for block in np.argsort(outward, kind="stable"):
            if outward[block] ** 2 > width * best.max():
                break
            gap = np.maximum(np.maximum(low[block] - total, total - high[block]), 0)
            near = np.flatnonzero(gap * gap <= width * best)
            if not len(near):
                continue
            here = slice(heads[block], heads[block] + STEP)
            apart = square[near, None] - 2 * (mine[near] @ entries[here].T) + norms[here]
            least = apart.min(1)
            lowest = np.where(apart == least[:, None], by_sum[here], len(book)).min(1)
            least = least.astype(np.int64)
            better = (least < best[near]) | ((least == best[near]) & (lowest < found[near]))
            best[near[better]], found[near[better]] = least[better], lowest[better]
        index[rows], distance[rows] = found, best
    return index, distance


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as an array of rows, parts and components."""
    sizes = set(np.diff(np.asarray(column.offsets)).tolist())
    width, rest = divmod(min(sizes, default=0), parts)
    if len(sizes) > 1 or rest:
        raise ValueError(f"vectors must have one length that {parts} divides, not {sorted(sizes)}")
    return np.asarray(column.flatten(), np.int64).reshape(len(column), parts, width)


def whole_numbers(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Rows with a complete, finite vector, its components times `scale` rounded down, as `numbers`."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(vector.isNotNull() & finite).withColumn(
        "numbers", F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))))
    )


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch["numbers"], parts)
            for p in range(parts):
                index, _ = nearest_entries(vectors[:, p], books[p])
                count[p] += np.bincount(index, minlength=entries)
                np.add.at(sums[p], index, vectors[:, p])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"],
        )

    partial = rows.select("numbers").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    means = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
    )
    moved = books.copy()
    for part, entry, n, sums in means.collect():  # one row an entry at most
        moved[part, entry] = [total // n for total in sums]
    return moved


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that they refer to.

    Columns: `vec_id`, `label`, `code` (two hex digits for each part) and `error`
    (the squared distance between the vector and what its code stands for, in
    whole-number components). The codebooks start as the vectors with the smallest
    ids; equal ids go by their components, null ids last. Vectors that are null or
    hold null or non-finite components are left out, repeated rows count each, and
    other columns are ignored. An empty table gives no codes and empty codebooks.
    All vectors must have the same length.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook holds 1 to 256 entries")
    given = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = written_table(whole_numbers(given, "vector", scale).drop("vector"), "vector-numbers")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries).select("numbers").toArrow()
    books = _matrix(first["numbers"].combine_chunks(), parts).transpose(1, 0, 2)
    for _ in range(rounds if first.num_rows else 0):
        books = _moved(rows, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch["numbers"], parts)
            found = [nearest_entries(whole[:, p], books[p]) for p in range(parts)]
            digits = np.stack([index for index, _ in found], 1).astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(sum(d for _, d in found))],
                ["vec_id", "label", "code", "error"],
            )

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]
    return rows.mapInArrow(run, ", ".join([*kinds, "code string", "error long"])), Codebooks(books)
