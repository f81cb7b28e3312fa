"""Pack tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut; all pieces are then packed like this:

* Large lengths are sorted and cut into groups with equally many pieces, and
  each length counts as the largest of its group. With so few sizes, good
  combinations for one sequence are found by dynamic programming, and the
  fullest is used as often as it can be, until no large piece is left.
* The real lengths take the places of the rounded ones, which leaves some room.
* Small pieces go, largest first, into the fullest sequence that has room.

The plan needs only how many pieces have each length. It is a list of runs of
equal sequences, whose size depends on the sequence length, not on the data.
Pieces find their place by their rank among the pieces of their length. Each task
numbers its own pieces, so the tokens stay where they are and only counts move.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.llm.tokens import WORD_BPE, distinct_pieces, text_slices, token_ids
from turnstats.session import written_table

GROUPS = 200


@dataclass
class Run:
    """`count` sequences from number `first` on, each filled up to `used`."""

    first: int
    count: int
    used: int


@dataclass
class Placing:
    """`count` sequences from `first` on hold `each` pieces of `length` from `offset` on."""

    length: int
    first: int
    count: int
    each: int
    offset: int


def _size_groups(lengths: list[int], counts: dict[int, int], groups: int) -> list[list[int]]:
    """Large lengths, longest first, in groups of nearly equal numbers of pieces."""
    total, seen, found = sum(counts[n] for n in lengths), 0, {}
    for n in sorted(lengths, reverse=True):
        found.setdefault(seen * groups // total, []).append(n)
        seen += counts[n]
    return list(found.values())


def _fullest(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many of each size fill `room` best, the larger first among equals, within what is left."""
    reach = np.zeros(room + 1, bool)
    reach[0] = True
    steps = []
    for size, n in zip(sizes, left, strict=True):
        new = np.full(room + 1, -1, np.int32)
        new[reach] = 0
        for k in range(1, min(n, room // size) + 1):
            moved = np.zeros(room + 1, bool)
            moved[size:] = (new[:-size] == k - 1)
            new[moved & (new < 0)] = k
        steps.append(new)
        reach = new >= 0
    at = int(np.flatnonzero(reach)[-1])
    taken = [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        taken[i] = int(steps[i][at])
        at -= taken[i] * sizes[i]
    return taken


def plan_packing(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Placing]:
    """Where the pieces of each length go. `counts`: pieces by length, from 1 to `capacity`."""
    left = {n: c for n, c in counts.items() if c}
    placed: list[Placing] = []
    runs: list[Run] = []
    made = 0

    large = [n for n in left if n > capacity // 8]
    classes = _size_groups(large, left, groups) if large else []
    sizes = [max(c) for c in classes]
    open_ = [sum(left[n] for n in c) for c in classes]
    while any(open_):
        pick = next(i for i, n in enumerate(open_) if n)  # the longest must go somewhere
        rest = [n - (i == pick) for i, n in enumerate(open_)]
        taken = _fullest(sizes, rest, capacity - sizes[pick])
        taken[pick] += 1
        times = min(open_[i] // k for i, k in enumerate(taken) if k)
        fresh = [Run(made, times, 0)]
        made += times
        for i, k in enumerate(taken):
            open_[i] -= k * times
            for _ in range(k):
                fresh = _fill(fresh, classes[i], left, placed)
        runs += fresh

    # Best fit: the fullest sequence with room is the run with the least room that suffices.
    by_room = sorted((capacity - r.used, r.first, r.count) for r in runs if r.used < capacity)
    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            at = bisect_left(by_room, (length,))
            if at == len(by_room):
                each = capacity // length
                count = -(-left[length] // each)
                by_room.append((capacity, made, count))
                made += count
            room, first, count = by_room.pop(at)
            each = min(room // length, left[length])
            times = min(count, left[length] // each)
            placed.append(Placing(length, first, times, each, capacity - room))
            left[length] -= times * each
            if room > each * length:
                insort(by_room, (room - each * length, first, times))
            if times < count:
                insort(by_room, (room, first + times, count - times))
    return placed


def _fill(runs: list[Run], lengths: list[int], left: dict[int, int], placed: list[Placing]) -> list[Run]:
    """Put one piece of a size group into every sequence of the runs, the longest pieces first."""
    out = []
    for run in runs:
        first, count = run.first, run.count
        while count:
            length = next(n for n in lengths if left[n])
            times = min(count, left[length])
            placed.append(Placing(length, first, times, 1, run.used))
            out.append(Run(first, times, run.used + length))
            left[length] -= times
            first, count = first + times, count - times
    return out


def token_pieces(
    docs: DataFrame, capacity: int = 2048, vocabulary: str = WORD_BPE, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Documents as token ids with `end_id` behind them, cut into pieces of `capacity` ids.

    Columns: `doc_id`, `piece`, `start`, `length`, `ids`, `ids_crc32` (CRC-32 of the ids
    as little-endian 32-bit integers), and `task` and `nth`: the task that made the
    piece, and its number among the task's pieces of that length. A null text
    counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, task = token_ids(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in (part for whole in batches for part in text_slices(whole)):
            words, order, starts = distinct_pieces(batch["text"])
            ids = pa.array([table[w] for w in words], pa.large_binary()).take(order)
            ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
            cuts = ends[starts] // 4
            stream = np.frombuffer(ids.buffers()[2] or b"", "<i4")[cuts[0] : cuts[-1]]
            stream = np.insert(stream, cuts[1:] - cuts[0], end_id)
            heads = cuts - cuts[0] + np.arange(len(cuts))
            sizes = np.diff(heads)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            by_length = np.argsort(length, kind="stable")
            sorted_ = length[by_length]
            nth = np.empty(len(row), np.int64)
            nth[by_length] = np.arange(len(row)) - np.searchsorted(sorted_, sorted_) + seen[sorted_]
            seen += np.bincount(length, minlength=capacity + 1)
            edges = np.append(heads[row] + start, len(stream))
            held = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(stream))
            data, edges = memoryview(np.ascontiguousarray(stream, "<i4")).cast("B"), (edges * 4).tolist()
            sums = [zlib.crc32(data[a:z]) for a, z in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), held,
                 pa.array(sums, pa.int64()), pa.array(np.full(len(row), task, np.int32)), pa.array(nth)],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "nth"],
            )

    return rows.mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids array<int>, ids_crc32 long, task int, nth long"
    )


def pack_sequences(
    docs: DataFrame, capacity: int = 2048, vocabulary: str = WORD_BPE, end_id: int = 0, groups: int = GROUPS,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True,
) -> DataFrame:
    """Every piece of every document with its token ids, its `sequence_id` and its `offset` there.

    Columns: `doc_id`, `piece`, `start`, `length`, `ids` (left out, and not read again,
    without `with_ids`), `ids_crc32`, `sequence_id`, `offset`. Sequences hold at most `capacity` ids without gaps. Null and empty
    texts give one piece with the end id alone; repeated rows are packed each.
    """
    pieces = written_table(token_pieces(docs, capacity, vocabulary, end_id, id_col, text_col), "pieces")
    # At most `capacity` rows for each task.
    counted = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).toArrow()
    length, task, n = (counted[c].to_numpy() for c in ("length", "task", "n"))
    by_key = np.lexsort((task, length))
    length, task, n = length[by_key], task[by_key].astype(np.int64), n[by_key]
    lengths, heads = np.unique(length, return_index=True)
    counts = dict(zip(lengths.tolist(), np.add.reduceat(n, heads).tolist() if len(n) else [], strict=True))
    before = np.cumsum(n) - n
    before -= before[np.searchsorted(length, length)] if len(n) else 0
    pieces = pieces if with_ids else pieces.drop("ids")
    return _seat(pieces, length << 32 | task, before, plan_packing(counts, capacity, groups))


def _seat(pieces: DataFrame, parts: np.ndarray, before: np.ndarray, placed: list[Placing]) -> DataFrame:
    """Turn each piece's rank within its length into its sequence and offset.

    `before`: how many pieces of a length earlier tasks have, for each length and task in `parts`.
    """
    placed = sorted(placed, key=lambda p: p.length)
    length, first, count, each, offset = (
        np.array([getattr(p, c) for p in placed], np.int64) for c in ("length", "first", "count", "each", "offset")
    )
    held = count * each
    total = np.cumsum(held) - held
    heads = np.searchsorted(length, length)
    rank = total - total[heads] if len(placed) else total
    width = np.int64(1) << 48  # more than the pieces of one length
    keys = length * width + rank
    columns = [c for c in pieces.columns if c not in ("task", "nth")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.asarray(batch["length"])
            place = before[np.searchsorted(parts, own << 32 | np.asarray(batch["task"]))] + np.asarray(batch["nth"])
            at = np.searchsorted(keys, own * width + place, side="right") - 1
            inside = place - rank[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(first[at] + inside // each[at]),
                 pa.array(offset[at] + inside % each[at] * own)], [*columns, "sequence_id", "offset"]
            )

    kinds = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return pieces.mapInArrow(run, f"{kinds}, sequence_id long, offset long")
