"""Toxicity scores by the nearest labelled examples.

Documents are TF-IDF vectors over all words of the labelled examples; a word
weighs more the more often toxic examples use it than chance would have it. An
inverted index over the examples keeps, per word and block of examples, the
largest weight. These bound what a block can reach, so a search visits only
blocks that may still hold one of the nearest examples, and its result is exact.
The examples vote with their cosine as weight. What a share of votes means as a
probability is learnt from the examples themselves, each judged by the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.session import cut_lineage

SAMPLE = 20_000  # labelled examples in the index, at most
LEAST_WEIGHT = 1e-3  # of a word that toxic examples use no more often than others
NEIGHBOURS = 40
TOGETHER = 128  # texts searched for at once
JUDGED = 4_000  # examples that the scale of the scores is learnt from, about
PRIOR = 1.0  # votes that the share of toxic examples among those without words counts for

_MARKS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, cut at everything that is no letter."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_MARKS).split()


def known_words(text: str | None, number: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the text's words, each once, and how often they occur; words without a number are left out."""
    own = words_of(text)
    words, counts = np.unique(np.fromiter(map(number.get, own, repeat(-1)), np.int32, len(own)), return_counts=True)
    first = int(len(words) > 0 and words[0] < 0)
    return words[first:], counts[first:]


def _within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse unit vectors.

    Rare words are added up from their postings. The most common words lie in
    dense blocks of examples, which are read only if their bounds require it.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], width: int, block: int = 64, common: int = 512):
        """`vectors`: word numbers and weights of each example, of length one."""
        lead = [int(w[np.argmax(v)]) for w, v in vectors]
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: (lead[i], len(vectors[i][0]), i)), np.int64)
        self.block, self.blocks = block, -(-len(vectors) // block)
        rows = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(vectors[i][0]) for i in self.order])
        words = np.concatenate([vectors[i][0] for i in self.order] or [np.zeros(0, np.int32)]).astype(np.int32)
        weights = np.concatenate([vectors[i][1] for i in self.order] or [np.zeros(0)]).astype(np.float32)
        frequent = np.argsort(-np.bincount(words, minlength=width), kind="stable")[:common]
        self.place = np.full(width, -1, np.int32)  # of common words in the dense blocks
        self.place[frequent] = np.arange(len(frequent))
        dense = self.place[words] >= 0
        self.dense = np.zeros((self.blocks, len(frequent), block), np.float32)
        self.dense[rows[dense] // block, self.place[words[dense]], rows[dense] % block] = weights[dense]
        self.tops = np.ascontiguousarray(self.dense.max(axis=2).T) if len(vectors) else np.zeros((len(frequent), 0), np.float32)
        words, rows, weights = words[~dense], rows[~dense], weights[~dense]
        by_word = np.argsort(words, kind="stable")
        self.rows, self.weights = rows[by_word], weights[by_word]
        self.starts = np.searchsorted(words[by_word], np.arange(width + 1))

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the `k` nearest examples with a cosine above zero."""
        return self.search([(words, weights)], k)[0]

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """What `nearest` gives, for many vectors at once."""
        if not self.blocks:
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        width = self.blocks * self.block
        query = np.repeat(np.arange(len(queries)), [len(w) for w, _ in queries])
        words, weights = (np.concatenate(x) for x in zip(*queries, strict=True))
        place = self.place[words]
        common = np.zeros((len(queries), self.dense.shape[1]), np.float32)
        common[query[place >= 0], place[place >= 0]] = weights[place >= 0]

        rare = place < 0
        starts = self.starts[words[rare]]
        sizes = self.starts[words[rare] + 1] - starts
        inside = _within(starts, sizes)
        cosine = np.bincount(
            np.repeat(query[rare] * width, sizes) + self.rows[inside],
            np.repeat(weights[rare], sizes) * self.weights[inside], len(queries) * width,
        ).astype(np.float32).reshape(len(queries), self.blocks, self.block)

        # What is added up so far never exceeds the cosine. So if k blocks reach a value, the k nearest do too.
        bounds = cosine.max(axis=2) + common @ self.tops + 1e-5
        first = np.zeros(bounds.shape, bool)
        most = min(self.blocks, k)
        np.put_along_axis(first, np.argpartition(-bounds, most - 1, axis=1)[:, :most], True, axis=1)
        self._visit(cosine, common, first)
        self._visit(cosine, common, (bounds >= self._reached(cosine, k)[:, None]) & ~first)
        found = []
        for own, limit in zip(cosine.reshape(len(queries), width), self._reached(cosine, k).tolist(), strict=True):
            near = np.flatnonzero(own >= max(limit - 1e-6, 1e-9))
            near = near[np.lexsort((near, -own[near].round(6)))[:k]]
            found.append((self.order[near], own[near].astype(float)))
        return found

    def _reached(self, cosine: np.ndarray, k: int) -> np.ndarray:
        """For each query, a value that at least `k` examples reach; zero if there are fewer blocks."""
        if self.blocks < k:
            return np.zeros(len(cosine), np.float32)
        return np.partition(cosine.max(axis=2), self.blocks - k, axis=1)[:, self.blocks - k]

    def _visit(self, cosine: np.ndarray, common: np.ndarray, chosen: np.ndarray) -> None:
        """Add the common words' part of the cosine in the chosen blocks of each query."""
        for b in np.flatnonzero(chosen.any(axis=0)):
            own = np.flatnonzero(chosen[:, b])
            cosine[own, b] += common[own] @ self.dense[b]


@dataclass
class ToxicityModel:
    """The number of each word, the words' weights, and the labelled examples."""

    number: dict[bytes, int]
    value: np.ndarray
    index: BlockMaxIndex
    toxic: np.ndarray
    ids: list
    prior: float
    scale: tuple = field(default=((0.0, 1.0), (0.0, 1.0)))  # vote shares and the probabilities they stand for

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]], but: list[int] | None = None) -> list[tuple[float, np.ndarray]]:
        """Weighted share of toxic neighbours, and the neighbours, of each vector; its example in `but` has no vote."""
        out = []
        for at in range(0, len(vectors), TOGETHER):
            for i, (near, cosine) in enumerate(self.index.search(vectors[at : at + TOGETHER], NEIGHBOURS + bool(but)), at):
                if but:
                    near, cosine = near[near != but[i]], cosine[near != but[i]]
                share = (float((cosine * self.toxic[near]).sum()) + PRIOR * self.prior) / (float(cosine.sum()) + PRIOR)
                out.append((share, near))
        return out

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Numbers and weights of a text's words, if the examples have any of them."""
        words, counts = known_words(text, self.number)
        return (words, weigh(counts, self.value[words])) if len(words) else None

    def score(self, texts: list[str | None]) -> list[tuple[float, list]]:
        """Probability that each text is toxic, and the ids of its nearest toxic examples."""
        vectors = [self.vector(text) for text in texts]
        voted = iter(self.votes([v for v in vectors if v]))
        out = []
        for v in vectors:
            share, near = next(voted) if v else (None, None)
            out.append((float(np.interp(share, *self.scale)), [self.ids[i] for i in near[self.toxic[near] == 1][:3]]) if v else (self.prior, []))
        return out


def weigh(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Weights of a document's words by their counts and values, scaled to length one."""
    weights = (1 + np.log(counts)) * values
    return (weights / np.linalg.norm(weights)).astype(np.float32)


def calibrate(shares: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from vote shares to probabilities: neighbouring shares are pooled until their toxic rates rise."""
    pools: list[list[float]] = []  # sum of shares, toxic ones, number
    for i in np.lexsort((toxic, shares)):
        pools.append([shares[i], toxic[i], 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    middle = np.array([0.0, *(s / n for s, _, n in pools), 1.0])
    rate = np.array([0.0, *((t + 0.5) / (n + 1) for _, t, n in pools), 1.0])
    return middle, np.maximum.accumulate(rate)


def strengths(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Standard deviations by which each word's toxic share lies above chance; below chance, the least weight.

    `toxic`, `clean`: how many examples of each kind hold the word.
    """
    n, used = n_toxic + n_clean, toxic + clean
    expected = used * n_toxic / n
    spread = np.sqrt(expected * n_clean / n * (1 - used / (n + 1)) + 0.5)
    return np.maximum((toxic - expected) / spread, 0) + LEAST_WEIGHT


def _number_words(examples: DataFrame) -> dict[bytes, int]:
    """A number for each different word of the examples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set().union(*(words_of(t.as_py()) for t in batch["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary())], ["word"])

    words = examples.select("text").mapInArrow(run, "word binary").distinct().toArrow()["word"].to_pylist()
    return {word: i for i, word in enumerate(sorted(words))}


def _example_words(examples: DataFrame, shared: Broadcast, kind: str) -> pa.Table:
    """`doc_id`, `label`, and the numbers of the different words of each example with their counts, in a fixed order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            held = [known_words(text, shared.value) for text in texts]
            marks = [zlib.crc32(b" ".join(words_of(text))) for text in texts]
            numbers = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["_label"], pa.array(marks, pa.int64()), pa.array([w for w, _ in held], numbers),
                 pa.array([c.astype(np.int32) for _, c in held], numbers)], ["doc_id", "label", "mark", "words", "counts"]
            )

    rows = examples.select("doc_id", "_label", "text").mapInArrow(
        run, f"doc_id {kind}, label int, mark long, words array<int>, counts array<int>"
    ).toArrow()
    keys = list(zip(map(str, rows["doc_id"].to_pylist()), rows["label"].to_pylist(), rows["mark"].to_pylist(), strict=True))
    return rows.take(pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64())).combine_chunks()


def _documents_holding(texts: DataFrame, shared: Broadcast) -> tuple[np.ndarray, int]:
    """How many of the texts hold each numbered word, and how many texts there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(len(shared.value), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                held[known_words(text.as_py(), shared.value)[0]] += 1
        words = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(words, -1), pa.int32()), pa.array(np.append(held[words], rows))], ["word", "n"]
        )

    found = texts.mapInArrow(run, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(len(shared.value) + 1, np.int64)  # the last one is for number -1, the texts themselves
    holding[found["word"].to_numpy()] = found["n"].to_numpy()
    return holding[:-1], int(holding[-1])


def fit_toxicity(whole: DataFrame, examples: DataFrame) -> ToxicityModel:
    """Learn from `examples` (`doc_id`, `text`, `_label`), with the word rarity of `whole`."""
    number = _number_words(examples)
    shared = whole.sparkSession.sparkContext.broadcast(number)
    holding, total = _documents_holding(whole.select("text"), shared)
    rows = _example_words(examples, shared, whole.schema["doc_id"].dataType.simpleString())
    label = rows["label"].to_numpy()
    sizes = np.asarray(pc.list_value_length(rows["words"]), np.int64)
    words, counts = (rows[c].combine_chunks().flatten().to_numpy() for c in ("words", "counts"))
    toxic = np.bincount(words, np.repeat(label, sizes), len(number))
    clean = np.bincount(words, minlength=len(number)) - toxic
    value = np.log((1 + total) / (1 + holding)) + 1
    if len(label):
        value *= strengths(toxic, clean, label.sum(), len(label) - label.sum())
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    vectors = [(words[a:z], weigh(counts[a:z], value[words[a:z]])) for a, z in zip(cuts, cuts[1:], strict=False) if z > a]
    plain, ids = label[sizes == 0], rows["doc_id"].filter(pa.array(sizes > 0)).to_pylist()
    del rows, words, counts  # the index needs this memory
    prior = (plain.sum() + 0.5) / (len(plain) + 10)
    model = ToxicityModel(number, value, BlockMaxIndex(vectors, len(number)), label[sizes > 0], ids, prior)
    if vectors:
        judged = range(0, len(vectors), 1 + len(vectors) // JUDGED)
        shares = np.array([share for share, _ in model.votes([vectors[i] for i in judged], list(judged))])
        model.scale = calibrate(shares, model.toxic[judged])
    return model


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> DataFrame:
    """`doc_id`, `score` (0 to 1) and `evidence` (ids of near toxic examples) of every document.

    Learns from at most `sample` labelled documents, chosen by a hash of their
    ids; word rarity is counted over all documents. A text without any word of
    the examples, such as a null or empty one, gets the share of toxic examples
    among those without words.
    """
    whole = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    chosen = cut_lineage(known.dropna().orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample))
    model = fit_toxicity(whole, whole.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = whole.schema["doc_id"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(batch.schema.field("doc_id").type))], ["doc_id", "score", "evidence"]
            )

    return whole.mapInArrow(vote, f"doc_id {kind}, score double, evidence array<{kind}>")
