"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints are cut into segments arranged in a ring. Two fingerprints within
`max_bits` differing bits must agree on two whole segments, which is how
candidates meet, and must have a start on the ring from which every chain of
consecutive segments stays within its proportional share of `max_bits`; pairs
that fail this are dropped before the full Hamming check.

Where very many fingerprints agree on two segments, comparing them pairwise
would grow with the square of their number. There each fingerprint is filed
under the points half of `max_bits` away instead: two fingerprints are within
`max_bits` exactly if they share such a point, and a point has few neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.operators.graph import connected_components
from turnstats.session import cut_lineage

BLOCK = 1 << 15  # shingles whose bits are counted at once
PAIRWISE = 64  # fingerprints compared pair by pair in one bucket; larger buckets go by shared points


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle is one shingle; without words it gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array(
            [digest(joined[a:b], seed) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=True)],
            np.uint64,
        )
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id`, `bits` (the fingerprint as a signed long) of every document."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words, seed) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return rows.mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ring(max_bits: int) -> list[int]:
    """Bit masks of the segments: two more than the bits that may differ."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]


def _chain_test(difference: str, ring: list[int], max_bits: int) -> str:
    """SQL condition: from some start, every chain of segments keeps its share of `max_bits`."""
    n = len(ring)
    starts = []
    for start in range(n):
        mask, steps = 0, []
        for length in range(1, n + 1):
            mask |= ring[(start + length - 1) % n]
            steps.append(f"bit_count(({difference}) & {_signed(mask)}L) <= {max_bits * length // n}")
        starts.append("(" + " AND ".join(steps) + ")")
    return "(" + " OR ".join(starts) + ")"


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, pairwise: int = PAIRWISE) -> DataFrame:
    """Links `src`, `dst` that connect the fingerprints (`bits`) within `max_bits` of each other.

    The links have the same connected components as all such pairs, and none
    joins fingerprints of different components.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    ring = _ring(max_bits)
    bands = [(a | b) for a, b in combinations(ring, 2)]
    filed = distinct.select(
        "bits",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("band"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("part"))
                      for i, m in enumerate(bands)])
        ).alias("at"),
    ).select("bits", "at.*")
    sizes = cut_lineage(filed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    met = cut_lineage(filed.join(sizes, ["band", "part"]))

    near = _chain_test("x ^ one", ring, max_bits)
    buckets = met.filter(F.col("n") <= pairwise).groupBy("band", "part").agg(F.collect_set("bits").alias("all"))
    pairs = buckets.select("all", F.explode("all").alias("one")).select(
        "one", F.explode(F.expr(f"filter(all, x -> x > one AND {near})")).alias("two")
    )

    crowded = met.filter(F.col("n") > pairwise)
    reach = (max_bits + 1) // 2
    moves = []
    for band, mask in enumerate(bands):
        free = [1 << i for i in range(64) if not mask >> i & 1]
        flips = [(sum(c), k) for k in range(reach + 1) for c in combinations(free, k)]
        moves += [(band, [_signed(f) for f, _ in flips], [k <= max_bits // 2 for _, k in flips])]
    steps = distinct.sparkSession.createDataFrame(moves, "band int, flips array<long>, inner array<boolean>")
    points = crowded.join(F.broadcast(steps), "band").select(
        "band", "bits", F.explode(F.arrays_zip("flips", "inner")).alias("move")
    ).select("band", "bits", F.col("bits").bitwiseXOR(F.col("move.flips")).alias("point"), "move.inner")
    around = points.groupBy("band", "point").agg(
        F.collect_set("bits").alias("all"), F.min(F.when(F.col("inner"), F.col("bits"))).alias("core")
    )
    stars = around.filter("size(all) > 1 AND core IS NOT NULL").select("core", F.explode("all").alias("other"))
    return (
        pairs.toDF("src", "dst").unionByName(stars.filter("core <> other").toDF("src", "dst")).distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (hex) and `component_id`.

    `component_id` is the smallest id reachable over links between fingerprints
    with at most `max_bits` differing bits. Null and empty texts have the
    fingerprint zero and link like any other. Repeated rows give repeated rows.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words, seed, id_col, text_col))
    first = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(fingerprint_links(first.select("bits"), max_bits))
    linked = linked.select(F.col("id").alias("bits"), F.col("component").alias("root"))
    roots = first.join(linked, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    lowest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(roots.join(lowest, "root").select("bits", "component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
