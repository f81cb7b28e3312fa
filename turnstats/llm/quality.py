"""Text quality from document statistics, by boosted trees trained on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.llm.boosting import BoostedTrees, fit_trees

SAMPLE = 20_000  # labelled documents to train on, at most

_BYTE = np.arange(256)
_KINDS = np.stack(
    [
        (_BYTE >= 65) & (_BYTE <= 90),
        (_BYTE >= 97) & (_BYTE <= 122),
        (_BYTE >= 48) & (_BYTE <= 57),
        _BYTE >= 128,
        (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)),
        np.isin(_BYTE, list(b".,;:'\"-?()")),
        np.isin(_BYTE, list(b"#$%&*+<=>@[\\]^_`{|}~/")),
        _BYTE == ord("!"),
        _BYTE == ord("|"),
        _BYTE == ord("."),
        _BYTE == 10,
        _BYTE < 9,
    ],
    axis=1,
).astype(float)


def text_statistics(text: str | None) -> list[float]:
    """Shares of character kinds, word lengths and repetition in a whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS / max(len(data), 1)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = max(len(words), 1)
    counts = Counter(words)
    upper = kinds[0] / max(kinds[0] + kinds[1], 1e-9)
    return [
        *kinds.tolist(), upper, float(np.log1p(len(data))), float(np.log1p(len(words))), len(data) / n,
        len(counts) / n, max(counts.values(), default=0) / n, len(counts) / n**0.8,
        len(lines) / n, len(set(lines)) / max(len(lines), 1), max(map(len, words), default=0),
        sum(c for w, c in counts.items() if len(w) < 3) / n, sum(c for w, c in counts.items() if w[-1:].isalnum()) / n,
    ]


def train_quality(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> BoostedTrees:
    """Learn from at most `sample` labelled documents, chosen by a hash of their ids.

    `labels` holds the ids that may be learnt from. Null labels are left out;
    without any labelled document every score is one half.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    chosen = known.dropna().orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample)
    rows = docs.join(F.broadcast(chosen), docs[id_col] == F.col("_id")).select("_label", F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t.as_py()) for t in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_label"], pa.array(found, pa.list_(pa.float64()))], ["label", "x"])

    found = rows.mapInArrow(run, "label double, x array<double>").toArrow()
    if not found.num_rows:
        return fit_trees(np.zeros((1, 1)), np.array([0.5]))
    table = np.asarray(found["x"].combine_chunks().flatten()).reshape(found.num_rows, -1)
    order = np.lexsort(table.T)  # the same trees however the rows arrived
    return fit_trees(table[order], np.asarray(found["label"])[order])


def score_quality(
    docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id` and `score` (0 to 1) of every whole text. Null and empty texts are scored alike."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_statistics(t.as_py()) for t in batch["text"]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.predict(table))], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {kind}, score double")


def drop_rejected(docs: DataFrame, model: BoostedTrees, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents whose score is at least `least`, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_statistics(t.as_py()) for t in batch[text_col]])
            yield batch.filter(pa.array(model.predict(table) >= least))

    return docs.mapInArrow(run, docs.schema)
