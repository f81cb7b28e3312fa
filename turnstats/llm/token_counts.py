"""Exact token counts of texts and of all their prefixes.

A byte-pair encoding of a prefix ends in exactly one token that fits the
encoding of what precedes it. So the last token and the count at every position
follow from earlier positions, and one pass over a word answers any question
about its prefixes: how many tokens a cut text has, or where a budget ends.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.llm.tokens import KEPT, WORD_BPE, PieceTable, distinct_pieces, pieces_of, text_slices, vocabulary_path

END = "</w>"
PAIR_MEMORY = 500_000


def _symbols(token: str) -> list[str]:
    """The smallest units of a token: its characters, the last one with the word end if it has it."""
    if token.endswith(END) and len(token) > len(END):
        body = token[: -len(END)]
        return [*body[:-1], body[-1] + END]
    return list(token)


class PrefixCounts(PieceTable):
    """Token counts, from a table over the prefixes of each word."""

    combine = staticmethod(sum)

    def __init__(self, name: str = WORD_BPE, limit: int = KEPT):
        super().__init__(name, limit)
        with open(vocabulary_path(name), encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {tuple(m): i for i, m in enumerate(merges)}
        self.vocab = set(model["vocab"])
        self.fits: dict[tuple[str, str], bool] = {}

    def follows(self, before: str, token: str) -> bool:
        """Whether encoding both together gives these two tokens; with no `before`, the token alone."""
        known = self.fits.get((before, token))
        if known is None:
            parts = _symbols(before) + _symbols(token)
            while len(parts) > 1:
                ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:], strict=False)]
                at = min(range(len(ranks)), key=ranks.__getitem__)
                if ranks[at] == len(self.rank):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = parts == ([before, token] if before else [token])
            if len(self.fits) < PAIR_MEMORY:
                self.fits[before, token] = known
        return known

    def open_prefixes(self, word: str) -> tuple[list[str], list[int]]:
        """The last token and the number of tokens of every proper prefix, were the word to go on."""
        last, count = [""], [0]
        vocab, fits = self.vocab, self.fits
        for end in range(1, len(word)):
            for start in range(end):
                token = word[start:end]
                if token in vocab:
                    pair = (last[start], token)
                    if fits.get(pair) or (pair not in fits and self.follows(*pair)):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
        return last, count

    def of_word(self, word: str) -> int:
        last, count = self.open_prefixes(word)
        for start in range(len(word)):
            token = word[start:] + END
            if token in self.vocab and self.follows(last[start], token):
                return count[start] + 1
        raise ValueError(f"no encoding of {word!r}")

    def of_odd_piece(self, piece: str) -> int:
        if any(s in piece for s in self.special):
            return len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        plain = self.tokenizer.normalizer.normalize_str(piece)
        return sum(self.of_word(w) for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def cut(self, text: str | None, budget: int) -> int:
        """Code points of the text up to where a prefix first has more than `budget` tokens."""
        pieces = pieces_of(text or "")
        at, used = 0, 0
        for piece, running in zip(pieces, accumulate(map(self.__getitem__, pieces)), strict=True):
            if running > budget:
                inside = 0
                while inside < len(piece) and used + self[piece[: inside + 1]] <= budget:
                    inside += 1
                return at + inside if inside else max(at - 1, 0)
            at, used = at + len(piece) + 1, running
        return at - 1


@lru_cache(maxsize=2)
def prefix_counts(name: str = WORD_BPE) -> PrefixCounts:
    """The worker's shared table."""
    return PrefixCounts(name)


def count_tokens(
    docs: DataFrame, limit: int = 2048, vocabulary: str = WORD_BPE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_tokens`, `over_limit` and `limit_chars` of every document.

    Counts whole texts, without added special tokens; a null text counts as
    empty. `limit_chars` is how many code points of the text fit the limit.
    Repeated rows give repeated rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_counts(vocabulary)
        names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "limit_chars"]
        for batch in (part for whole in batches for part in text_slices(whole)):
            pieces, order, starts = distinct_pieces(batch["text"])
            each = np.fromiter(map(table.__getitem__, pieces), np.int64, len(pieces))
            running = np.concatenate(([0], np.cumsum(each[np.asarray(order)])))
            counts = running[starts[1:]] - running[starts[:-1]]
            fits = np.array(pc.fill_null(pc.utf8_length(batch["text"]), 0), np.int64)
            for i in np.flatnonzero(counts > limit):
                fits[i] = table.cut(batch["text"][int(i)].as_py(), limit)
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], sizes, pa.array(counts), pa.array(counts > limit), pa.array(fits)], names
            )

    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, limit_chars long")
