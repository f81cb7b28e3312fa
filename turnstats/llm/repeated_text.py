"""Remove long passages that other documents already hold, byte by byte.

A byte goes if it lies in a string of `length` bytes that also starts in a document
with a smaller id. As in building a suffix array by prefix doubling, positions are
named by strings of growing length: the names at a position and at an offset from it
give the name for the longer string (8, 16, 32 and then `length` bytes), and
positions whose name is unique drop out between the steps. Order does not matter
here, so names are hashes, which every task works out alike.

Most positions never become rows. Strings of `length` bytes are taken together as
long as the least name of 16 bytes inside them, their anchor, stays the same. Equal
strings have equal anchors, so:

1. A text that an earlier document has as a whole goes as a whole. It holds no string
   that the earlier one lacks, so the other steps leave it out.
2. The least name of 32 bytes in a string works like an anchor, but is rarely shared by
   chance. Where only one document holds it, the strings around it are ruled out.
3. The rest is compared in whole pieces. A piece that an earlier document holds goes
   as a whole; only its first copy has to be looked at more closely.
4. Where different pieces share an anchor, their strings are compared one by one.

Sets of names travel to the tasks as a filter of fixed size. It may let more through
than it should, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstats.llm.tokens import text_slices
from turnstats.session import passing_table, shuffles_cleared, written_table

ANCHOR = 16
AT_ONCE = 1 << 16  # positions named at once; their names fit in a processor's cache
PIECE = 48  # most strings in a piece; less than `length`, so that its first and last string cover it
FILTER_BITS = 29  # 64 MB at most; less text gets a smaller filter
LAST = np.iinfo(np.int64).max
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The names of two strings one after the other, from the names of both."""
    name = first * _ODD
    name ^= name >> np.uint64(32)
    name += second
    name *= _MIX
    name ^= name >> np.uint64(29)
    return name


def _least(names: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring names."""
    size = 1
    while size * 2 <= width:
        names = np.minimum(names[:-size], names[size:])
        size *= 2
    rest = width - size
    return np.minimum(names[: len(names) - rest], names[rest:]) if rest else names


@dataclass
class Pieces:
    """Pieces of texts: strings that follow each other and share an anchor.

    `row`: the text's row in the batch; `start`: the first string's place in the text;
    `count`: number of strings; `strings`: the names of all strings, of which a piece's begin at `at`.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    name: np.ndarray
    at: np.ndarray
    strings: np.ndarray

    def of(self, chosen: np.ndarray) -> Pieces:
        return Pieces(*(getattr(self, c)[chosen] for c in ("row", "start", "count", "anchor", "name", "at")), self.strings)

    def cut(self, most: int) -> Pieces:
        """The pieces cut into pieces of at most `most` strings, named anew."""
        times = -(-self.count // most)
        owner = np.repeat(np.arange(len(times)), times)
        step = (np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times)) * most
        count, at = np.minimum(self.count[owner] - step, most), self.at[owner] + step
        name = self.strings[at]
        if most > 1:
            name = joined(name, self.strings[at + count - 1]) + count.astype(np.uint64)
        return Pieces(self.row[owner], self.start[owner] + step, count, self.anchor[owner], name, at, self.strings)


def cut_pieces(texts: pa.Array, length: int, shared: NameFilter | None = None) -> Iterator[Pieces]:
    """Strings of `length` bytes of the texts (binary, not null), as pieces.

    With `shared`, those whose least name of 32 bytes is in it; without, all strings,
    and the least name of 32 bytes is their anchor.
    """
    _, places, chars = texts.buffers()
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    ends = np.frombuffer(places, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    chars = np.frombuffer(chars or b"", np.uint8)
    for first in range(int(ends[0]), int(ends[-1]) - length + 1, AT_ONCE):
        part = chars[first : min(first + AT_ONCE + length - 1, ends[-1])]
        names = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).astype(np.uint64)
        names = joined(names[:-8], names[8:])
        anchors = None if shared is None else _least(names, length - ANCHOR + 1)
        names = joined(names[:-16], names[16:])
        long_anchors = _least(names, length - 32 + 1)
        names = joined(names[: len(long_anchors)], names[length - 32 :])
        if shared is None:
            anchors, wanted = long_anchors, np.ones(len(names), bool)
        else:
            heads = np.flatnonzero(np.append(True, long_anchors[1:] != long_anchors[:-1]))
            wanted = np.repeat(shared.has(long_anchors[heads]), np.diff(np.append(heads, len(names))))
        # A piece ends where the anchor changes, a text begins, or a string is not wanted or would leave its text.
        change = np.ones(len(anchors), bool)
        np.not_equal(anchors[1:], anchors[:-1], out=change[1:])
        change[1:] |= wanted[1:] != wanted[:-1]
        near = slice(max(0, np.searchsorted(ends, first) - 1), np.searchsorted(ends, first + len(anchors) + length))
        for edge in (ends[near] - first, ends[near] - first - length + 1):
            change[edge[(edge >= 0) & (edge < len(anchors))]] = True
        at = np.flatnonzero(change)
        count = np.diff(np.append(at, len(anchors)))
        row = np.searchsorted(ends, first + at, side="right") - 1
        inside = wanted[at] & (first + at + length <= ends[row + 1])
        row, at, count = row[inside], at[inside], count[inside]
        yield Pieces(row, first + at - ends[row], count, anchors[at], at, at, names).cut(PIECE)


NOTHING = Pieces(*(np.zeros(0, t) for t in (np.int64,) * 3 + (np.uint64,) * 2 + (np.int64, np.uint64)))


def _signed(names: np.ndarray) -> pa.Array:
    return pa.array(names.view(np.int64))


def _half(names: np.ndarray) -> pa.Array:
    """The leading half of each name; beside a whole name it is enough to tell strings apart."""
    return pa.array((names >> np.uint64(32)).astype(np.uint32).view(np.int32))


class NameFilter:
    """A set of names as a bitmap over their leading bits, sent to each worker once.

    It may hold more names than it was given.
    """

    def __init__(self, spark: SparkSession, bitmap: np.ndarray):
        self.bitmap, self.shift = spark.sparkContext.broadcast(bitmap), np.uint64(62 - len(bitmap).bit_length())

    def has(self, names: np.ndarray) -> np.ndarray:
        at = names >> self.shift
        return (self.bitmap.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


KEPT = 3  # bytes of a name, after the bits of its group, that decide whether it is in a filter


def _blocks(names: np.ndarray, groups: int) -> pa.RecordBatch:
    """Sorted names, packed into one row for each group of leading bits."""
    edges = np.searchsorted(names >> np.uint64(64 - groups), np.arange((1 << groups) + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(edges))
    leading = (names << np.uint64(groups)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - KEPT :]
    packed = [leading[edges[g] : edges[g + 1]].tobytes() for g in full]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(packed, pa.binary())], ["part", "names"])


def filter_of(
    rows: DataFrame, names_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], least: int, bits: int, groups: int,
    parts_of: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: (batch,),
) -> NameFilter:
    """The names that at least `least` (1 or 2) documents have.

    `names_of` gives the names in a batch, or a part of it, and the document of each. Names meet by their
    first `groups` bits, at most twice from one batch, so a very common one stays small.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts_of(whole)):
            names, owner = names_of(batch)
            order = np.lexsort((owner, names))
            names, owner = names[order], owner[order]
            new = np.ones(len(names), bool)
            new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
            names = names[new]
            keep = np.ones(len(names), bool)
            keep[least:] = names[least:] != names[:-least]
            yield _blocks(names[keep], groups)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(part: int, held: list[bytes]) -> pa.RecordBatch:
            leading = np.frombuffer(b"".join(held), np.uint8).reshape(-1, KEPT)
            names = np.zeros((len(leading), 8), np.uint8)
            names[:, 8 - KEPT :] = leading
            names = np.sort(names.view("<u8").ravel())
            if least > 1:
                names = names[1:][names[1:] == names[:-1]]
            at = (names >> np.uint64(64 - bits + groups)).astype(np.int64)
            found = np.zeros(1 << (bits - groups), bool)
            found[at] = True
            packed = np.packbits(found, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed])], ["part", "names"])

        current, held = None, []
        for batch in batches:
            for part, names in zip(batch["part"].to_pylist(), batch["names"].to_pylist(), strict=True):
                if held and part != current:
                    yield marked(current, held)
                    held = []
                current = part
                held.append(names)
        if held:
            yield marked(current, held)

    schema = "part int, names binary"
    parts = rows.mapInArrow(pack, schema).repartition("part").sortWithinPartitions("part").mapInArrow(mark, schema)
    whole, size = np.zeros(1 << (bits - 3), np.uint8), 1 << (bits - groups - 3)
    found = parts.toArrow()  # 2 ** (bits - 3) bytes at most
    for part, marks in zip(found["part"].to_pylist(), found["names"].to_pylist(), strict=True):
        whole[part * size : (part + 1) * size] = np.frombuffer(marks, np.uint8)
    return NameFilter(rows.sparkSession, whole)


def in_document(name: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The name of something in a certain document."""
    return joined(name, ids.view(np.uint64))


def filter_size(texts: DataFrame, text_bytes: int, filter_bits: int) -> tuple[int, int]:
    """Bits of a filter for names from so much text, and of the groups in which it is built.

    More groups for more tasks, so that a group stays small.
    """
    bits = min(filter_bits, max(20, (text_bytes // 8).bit_length()))
    return bits, min(bits - 3, max(12, (texts.rdd.getNumPartitions() * 16).bit_length()))


class FirstTexts:
    """Tells texts that an earlier document has as a whole.

    `size`: for filters over the other texts. Texts below `length` bytes never count as copies, and a few copies may be missed.
    """

    def __init__(self, texts: DataFrame, length: int, filter_bits: int):
        size = F.octet_length("text")
        whole = texts.filter(size >= length).groupBy(F.md5("text")).agg(
            F.min("id").alias("first"), F.min("digest").alias("digest"), F.min(size).alias("n_bytes")
        )
        whole = written_table(whole.select("first", "digest", "n_bytes"), "first-texts")
        self.length, self.size = length, filter_size(texts, whole.agg(F.sum("n_bytes")).first()[0] or 0, filter_bits)

        def of_first(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            ids = np.asarray(batch["first"])
            return in_document(np.asarray(batch["digest"]).view(np.uint64), ids), ids

        self.firsts = filter_of(whole, of_first, 1, *self.size)

    def copies(self, batch: pa.RecordBatch) -> np.ndarray:
        names = in_document(np.asarray(batch["digest"]).view(np.uint64), np.asarray(batch["id"]))
        return ~self.firsts.has(names) & (np.asarray(pc.binary_length(batch["text"])) >= self.length)

    def others(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The rows that are no copies, in slices."""
        for part in text_slices(batch):
            yield part.filter(pa.array(~self.copies(part)))


def repeated_spans(texts: DataFrame, length: int, whole: FirstTexts) -> DataFrame:
    """Where documents repeat earlier ones: `id`, `digest`, `start`, `stop` (in bytes) of spans that may overlap.

    `texts`: rows of `id` (long), `digest` (long, tells rows with the same id apart) and `text` (binary, not null).
    Copies of whole texts are left out.
    """
    if length <= PIECE:
        raise ValueError(f"length must be above {PIECE}")
    anchors, size = None, whole.size

    def gathered(batch: pa.RecordBatch, choose: Callable[[Pieces, np.ndarray], Pieces], columns: tuple[str, ...]) -> list[np.ndarray]:
        """Columns of the chosen pieces of a batch."""
        ids = np.asarray(batch["id"])
        found = [choose(p, ids) for p in cut_pieces(batch["text"], length, anchors)] or [choose(NOTHING, ids)]
        return [np.concatenate([getattr(p, c) for p in found]) for c in columns]

    def names(choose: Callable[[Pieces, np.ndarray], Pieces], column: str) -> Callable:
        def of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            found, row = gathered(batch, choose, (column, "row"))
            return found, np.asarray(batch["id"])[row]

        return of

    def first_copies(choose: Callable[[Pieces, np.ndarray], Pieces]) -> DataFrame:
        """The least and the greatest id for each anchor and name of the chosen pieces."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for batch in batches for part in whole.others(batch)):
                anchor, name, row = gathered(batch, choose, ("anchor", "name", "row"))
                ids = np.asarray(batch["id"])[row]
                order = np.lexsort((ids, name, anchor))
                anchor, name, ids = anchor[order], name[order], ids[order]
                edge = np.ones(len(name) + 1, bool)
                edge[1:-1] = (name[1:] != name[:-1]) | (anchor[1:] != anchor[:-1])
                heads, tails = (edge[:-1], edge[1:]) if len(name) else (edge[:0], edge[:0])
                yield pa.RecordBatch.from_arrays(
                    [_half(anchor[heads]), _signed(name[heads]), pa.array(ids[heads]), pa.array(ids[tails])],
                    ["anchor", "name", "first", "last"],
                )

        found = texts.mapInArrow(run, "anchor int, name long, first long, last long")
        return found.groupBy("anchor", "name").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def open_pieces(p: Pieces, ids: np.ndarray) -> Pieces:
        return p

    anchors = filter_of(texts, names(open_pieces, "anchor"), 2, *size, whole.others)

    with passing_table(first_copies(open_pieces), "text-pieces") as pieces:
        mixed = pieces.groupBy("anchor").agg(F.min("name").alias("low"), F.max("name").alias("high")).filter("low <> high")

        def of_mixed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            half = np.asarray(batch["anchor"])
            return half.view(np.uint32).astype(np.uint64) << np.uint64(32), half

        def of_first(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            ids = np.asarray(batch["first"])
            return in_document(np.asarray(batch["name"]).view(np.uint64), ids), ids

        unclear, firsts = filter_of(mixed, of_mixed, 1, *size), filter_of(pieces, of_first, 1, *size)

        def open_strings(p: Pieces, ids: np.ndarray) -> Pieces:
            """Single strings of first copies whose anchor other pieces share."""
            p = p.of(unclear.has(p.anchor))
            return p.of(firsts.has(in_document(p.name, ids[p.row]))).cut(1)

        again = filter_of(texts, names(open_strings, "name"), 2, *size, whole.others)

        def repeated_strings(p: Pieces, ids: np.ndarray) -> Pieces:
            p = open_strings(p, ids)
            return p.of(again.has(p.name))

        known = pieces.unionByName(first_copies(repeated_strings)).filter("first < last").select("anchor", "name", "first")
        known = written_table(known, "repeated-text")
    shared = filter_of(known, lambda batch: (np.asarray(batch["name"]).view(np.uint64), np.asarray(batch["name"])), 1, *size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("anchor", "name", "row", "start", "count")
        for batch in (part for batch in batches for part in whole.others(batch)):
            for choose in (open_pieces, repeated_strings):
                anchor, name, row, start, count = gathered(batch, choose, columns)
                hit = shared.has(name)
                row, start = row[hit], start[hit]
                yield pa.RecordBatch.from_arrays(
                    [_half(anchor[hit]), _signed(name[hit]), batch["id"].take(pa.array(row)), batch["digest"].take(pa.array(row)),
                     pa.array(start), pa.array(start + count[hit] + length - 1)],
                    ["anchor", "name", "id", "digest", "start", "stop"],
                )

    found = texts.mapInArrow(run, "anchor int, name long, id long, digest long, start long, stop long")
    return found.join(known, ["anchor", "name"]).filter("id > first").select("id", "digest", "start", "stop")


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def remove_repeats(
    docs: DataFrame, length: int = 50, filter_bits: int = FILTER_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the bytes that earlier documents hold in strings of `length` bytes.

    Columns: `doc_id`, `n_bytes` (of the whole text), `removed` (spans of bytes, in
    order) and `kept` (the remaining bytes, which may end or begin inside a
    character). Ids are whole numbers. Null texts count as empty. Rows with the same
    id do not count as earlier than each other, and rows without an id come last.
    Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"),
        F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"),
    )
    with shuffles_cleared(docs.sparkSession):
        whole = FirstTexts(texts, length, filter_bits)
        spans = repeated_spans(texts.drop("doc_id"), length, whole)
        spans = spans.groupBy("id", "digest").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        spans = written_table(spans, "repeated-spans")
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in text_slices(batch)):
            removed, kept, sizes = [], [], []
            for text, copy, spans in zip(batch["text"], whole.copies(batch), batch["spans"].to_pylist(), strict=True):
                text = text.as_py()
                spans = [(0, len(text))] if copy else merged(spans or [])
                edges = [0, *(e for span in spans for e in span), len(text)]
                removed.append([{"start": a, "stop": b} for a, b in spans])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(text))
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return texts.join(spans, ["id", "digest"], "left").select("doc_id", "id", "digest", "text", "spans").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    )
