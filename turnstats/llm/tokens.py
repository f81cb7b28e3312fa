"""Tokenizer access for worker processes.

The vocabulary file is named by path, or by file name inside the folder that
the environment variable TOKENIZER_DIR gives on every worker.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
KEPT = 200_000  # words remembered by one worker
TEXT_BYTES = 6 << 20  # text handled at once

# Below this code point lower-casing and composition work character by character.
PLAIN = 0x250
_BY_KIND = {k: "".join(chr(c) for c in range(PLAIN) if unicodedata.category(chr(c))[0] == k) for k in "LN"}
_LETTER, _NUMBER = (re.escape(_BY_KIND[k]) for k in "LN")
# The vocabulary's own word pattern: English endings, letters, single digits, other marks.
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\s{_LETTER}{_NUMBER}]+")
NOT_PLAIN = re.compile(f"[^\x21-\x7e\xa1-{chr(PLAIN - 1)}]")


def vocabulary_path(name: str = WORD_BPE) -> str:
    """`name` itself if it is a path, else the file of that name in TOKENIZER_DIR."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(name: str = WORD_BPE) -> Tokenizer:
    """The tokenizer, loaded once per worker process, without truncation or padding."""
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def pieces_of(text: str) -> list[str]:
    """The text cut at spaces and line ends, which no token of a word-level vocabulary spans."""
    return text.replace("\n", " ").split(" ")


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about `most` bytes of text each; a longer text is a run of its own."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    group = (np.cumsum(size) - size) // most
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(size)]
    for a, b in zip(starts, starts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def distinct_pieces(texts: pa.Array) -> tuple[list[str], pa.Array, np.ndarray]:
    """The different pieces of all texts, the number of each piece in text order, and where each text starts."""
    spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    cut = pc.split_pattern(spaced, " ")
    coded = cut.flatten().dictionary_encode()
    lengths = np.asarray(pc.list_value_length(cut), np.int64)
    return coded.dictionary.to_pylist(), coded.indices, np.concatenate(([0], np.cumsum(lengths)))


class PieceTable(dict):
    """Something additive about the tokens of a text, remembered by piece and by word.

    Subclasses say what it is for one word, written in byte letters, and for a
    piece that only the tokenizer itself can split. The memory keeps the first
    `limit` words and a third as many pieces, among them the frequent ones; the
    rest is worked out anew.
    """

    def __init__(self, name: str = WORD_BPE, limit: int = KEPT):
        super().__init__()
        self.tokenizer, self.limit, self.words = load_tokenizer(name), limit, {}
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())

    def of_word(self, word: str):
        raise NotImplementedError

    def of_odd_piece(self, piece: str):
        raise NotImplementedError

    def combine(self, parts: list):
        raise NotImplementedError

    def _word(self, word: str):
        found = self.words.get(word)
        if found is None:
            found = self.of_word(word if word.isascii() else word.encode().decode("latin-1").translate(_byte_letters()))
            if len(self.words) < self.limit:
                self.words[word] = found
        return found

    def __missing__(self, piece: str):
        small = piece.lower()  # some letters leave the plain range with this, others enter it
        if piece.isascii() and piece.isalpha():
            found = self._word(small)
        elif NOT_PLAIN.search(piece) or NOT_PLAIN.search(small) or any(s in piece for s in self.special):
            found = self.of_odd_piece(piece)
        else:
            found = self.combine([self._word(w) for w in WORDS.findall(small)])
        if len(self) < self.limit // 3:
            self[piece] = found
        return found

    def of(self, text: str | None):
        """The value of a whole text; a null text counts as empty."""
        return self.combine(map(self.__getitem__, pieces_of(text or "")))


class TokenIds(PieceTable):
    """Token ids as little-endian unsigned 32-bit integers."""

    def of_word(self, word: str) -> bytes:
        return self.combine([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word)])

    def of_odd_piece(self, piece: str) -> bytes:
        return self.combine([i.to_bytes(4, "little") for i in self.tokenizer.encode(piece, add_special_tokens=False).ids])

    combine = staticmethod(b"".join)


@lru_cache(maxsize=2)
def token_ids(name: str = WORD_BPE) -> TokenIds:
    """The worker's shared table of token ids."""
    return TokenIds(name)
