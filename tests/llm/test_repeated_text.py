"""Removal of repeated passages against a plain version on made-up texts."""

import os
import random

import pytest

from turnstats.llm.repeated_text import remove_repeats
from turnstats.session import shared_dir


def _plain(rows, length):
    """(id, removed spans, kept bytes) for every row, string by string."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            first[data[s : s + length]] = min(first.get(data[s : s + length], 1 << 63), (1 << 62) if i is None else i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - length + 1):
            if first[data[s : s + length]] < ((1 << 62) if i is None else i):
                gone.update(range(s, s + length))
        starts = [b for b in sorted(gone) if b - 1 not in gone]
        stops = [b + 1 for b in sorted(gone) if b + 1 not in gone]
        out.append((i, len(data), list(zip(starts, stops, strict=True)), bytes(b for k, b in enumerate(data) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("filter_bits", [8, 20])
def test_removed_bytes(spark, filter_bits):
    """Also with a filter that lets nearly everything through."""
    rng = random.Random(filter_bits)
    words = ["".join(rng.choice("abcdeé日") for _ in range(rng.randrange(1, 8))) for _ in range(60)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passages = [say(rng.randrange(9, 60)) for _ in range(12)]
    rows = [(i, f"{say(rng.randrange(0, 30))} {rng.choice(passages)[rng.randrange(9):]}{say(rng.randrange(0, 30))}") for i in rng.sample(range(-50, 400), 150)]
    long = say(20_000)
    rows += [(900, long), (901, long[7:90_000] + "." + long[90_000:]), (902, None), (903, ""), (904, "x" * 49), (905, "x" * 50), (906, "x" * 200)]
    rows += [(907, "ab" * 300), (908, "ab" * 41 + "c" + "ab" * 99), (None, rows[0][1]), (None, rows[0][1]), (rows[3][0], rows[3][1]), (rows[4][0], rows[5][1])]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, id string, digest int")
    got = remove_repeats(df.repartition(5), filter_bits=filter_bits).collect()
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in got]
    assert sorted(got, key=repr) == _plain(rows, 50)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_passing_tables_leave_no_files(spark):
    passage = "a made-up passage that is long enough to be found again in another text"
    docs = spark.createDataFrame([(1, passage), (2, f"again {passage}"), (3, passage)], "doc_id long, text string")
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == {1: passage.encode(), 2: b"again ", 3: b""}
    assert not [name for name in set(os.listdir(folder)) - before if name.startswith("text-pieces")]
