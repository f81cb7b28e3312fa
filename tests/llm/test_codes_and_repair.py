"""Vector codes and turn repair against plain versions on small made-up rows."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from turnstats.llm.jobs import conversation_repairs
from turnstats.llm.turn_repair import cheapest_edits, repair_conversations
from turnstats.llm.vector_codes import compress_vectors, nearest_entries


def _squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("reach", [3, 1000, 1 << 24])
def test_nearest_entry_is_exact_with_ties(reach):
    rng = np.random.default_rng(reach)
    parts, book = rng.integers(-reach, reach, (3000, 3)), rng.integers(-reach, reach, (70, 3))
    index, distance = nearest_entries(parts, book)
    apart = ((parts[:, None] - book[None]) ** 2).sum(2)
    assert (index == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_vector_codes(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1, -0.3, 0.2, 0.9]) + rng.random() / 9 for _ in range(8)], rng.choice([None, 1, 2]), "clash")
            for i in rng.sample(range(900), 300)]
    odd = [(-1, None, 1, ""), (-2, [math.nan] * 8, 1, ""), (-3, [None] * 8, 1, ""), (-4, [math.inf] * 8, 1, ""), (-5, [0.0] * 8, 1, "")]
    rows += odd + rows[:4]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    codes, books = compress_vectors(df.repartition(7), parts=4, entries=16, rounds=3, scale=100)

    kept = [(i, [math.floor(100 * x) for x in v], label) for i, v, label, _ in rows if v and all(map(lambda x: x is not None and math.isfinite(x), v))]
    kept.sort(key=lambda r: r[:2])
    codes_of, errors = [""] * len(kept), [0] * len(kept)
    for p in range(4):
        cut = [v[2 * p : 2 * p + 2] for _, v, _ in kept]
        book = cut[:16]
        for step in range(4):
            near = [min(range(16), key=lambda e: (_squared(c, book[e]), e)) for c in cut]
            for e in range(16 if step < 3 else 0):
                own = [c for c, n in zip(cut, near, strict=True) if n == e]
                if own:
                    book[e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
        assert books.entries[p].tolist() == book
        codes_of = [c + f"{n:02x}" for c, n in zip(codes_of, near, strict=True)]
        errors = [e + _squared(c, book[n]) for e, c, n in zip(errors, cut, near, strict=True)]
    want = [(i, label, c, e) for (i, _, label), c, e in zip(kept, codes_of, errors, strict=True)]
    assert sorted((tuple(r) for r in codes.collect()), key=repr) == sorted(want, key=repr)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    codes, books = compress_vectors(empty)
    assert codes.collect() == [] and books.entries.size == 0


def _plain_edits(kinds):
    """Cheapest edits by trying every way, row by row."""
    moves = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, done) in list(ways.items()):
                for role in "ua":
                    if state in moves[role]:
                        to = moves[role][state]
                        ways[to] = min(ways.get(to, (math.inf, "")), (cost + 2, done + "I"))
        return ways

    ways = with_inserts({0: (0, "")})
    for kind in kinds:
        after = {}
        for state, (cost, done) in ways.items():
            steps = [(state, 3, "D")]
            if kind != "x":
                extra = kind.isupper()
                steps += [(moves[r][state], c + extra, e) for r, c, e in ((kind.lower(), 0, "K"), ("u", 2, "R"), ("a", 2, "R"))
                          if state in moves.get(r, {})]
            for to, more, letter in steps:
                after[to] = min(after.get(to, (math.inf, "")), (cost + more, done + letter))
        ways = with_inserts(after)
    return min(ways[s] for s in (0, 3) if s in ways)


def test_cheapest_edits_match_a_plain_search():
    rng = random.Random(5)
    rows = ["".join(rng.choices("suaoSUAOx", [2, 9, 9, 1, 1, 3, 3, 1, 2], k=rng.randrange(0, 14))) for _ in range(2000)]
    rows += ["ua" * 400, "u" * 301, "sua" * 50 + "x"]
    found = cheapest_edits(rows)
    assert {r: found[r] for r in rows} == {r: _plain_edits(r) for r in rows}


def test_repaired_conversations(spark):
    """Made-up turns: a clean one, one with every fault, one that loses all rows, and a null id."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 1, "user", "What now?"), (2, 1, "user", "What now?"), (2, 4, "user", "Tell me"), (2, 5, "assistant", " \n"),
        (2, None, None, "Odd."),
        (3, 7, "assistant", None),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits, turns = repair_conversations(df)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 3, *_plain_edits("ouxUx")), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: r.position):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[1] == ["system:Be brief.", "user:Hi!", "assistant:Hello."] and 3 not in texts
    assert [t.split(":")[0] for t in texts[2]] == ["user", "assistant"] * (len(texts[2]) // 2)
    known = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id long")
    for r in conversation_repairs(df, known).collect():
        assert r.repaired_sha256 == sha256("\n".join(texts.get(r.conv_id, [])).encode()).hexdigest()
        assert r.conv_id != 4 or (r.cost, r.audit) == (0, "")
    assert conversation_repairs(df, known).count() == 5


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string, audit string")
    assert [d.collect() for d in repair_conversations(empty)] == [[], []]
