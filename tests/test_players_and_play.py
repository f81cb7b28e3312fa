"""Player and play analyses against plain versions, on small made-up rows."""

import random
from collections import Counter
from datetime import datetime, timedelta
from functools import lru_cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.fixtures import moves_df
from turnstats.operators import (
    accounts, best_play, networks, outcomes, patterns, profiles, quality, reports,
)
from turnstats.operators.strengths import player_strengths
from turnstats.plans.record_feed import RecordFeed

START = datetime(2026, 1, 1, 3)
DECIDED = "game_id string, result string, winner string, loser string"


def _played(spark, seed, players=9, games=140):
    """Random decided games; player 0 is a house account that is in every third one."""
    rng = random.Random(seed)
    made = []
    for g in range(games):
        a, b = rng.sample([str(p) for p in range(players)], 2)
        a = "0" if g % 3 == 0 and b != "0" else a
        made.append((f"g{g}", *(("draw", None, None) if rng.random() < 0.2 else ("win", a, b)), a, b))
    decided = spark.createDataFrame([m[:4] for m in made], DECIDED)
    pairs = [(m[0], p) for m in made for p in m[4:]] + [("g0", None), ("open", "8"), ("open", "new")]
    return made, decided, spark.createDataFrame(pairs, "game_id string, player_id string")


def test_strengths_balance_every_players_scores(spark):
    made, decided, pairs = _played(spark, 1)
    found = {r.player_id: r for r in player_strengths(pairs, decided).collect()}
    games, surplus = Counter(), Counter()
    for _, result, winner, _, a, b in made:
        p, r = found[a].strength, found[b].strength
        score = 0.5 if result == "draw" else float(winner == a)
        games.update([a, b])
        surplus[a] += score - p / (p + r)
        surplus[b] += 1 - score - r / (p + r)
    assert {p: r.games for p, r in found.items()} == dict(games)
    for player, r in found.items():
        assert surplus[player] + 1 - 2 * r.strength / (r.strength + 1) == pytest.approx(0, abs=1e-8)


def test_strengths_of_nobody(spark):
    _, decided, pairs = _played(spark, 1)
    assert player_strengths(pairs, decided.limit(0)).collect() == []


def test_winning_cycles(spark):
    made, decided, _ = _played(spark, 2, players=12, games=200)
    won = Counter((m[2], m[3]) for m in made if m[1] == "win")
    beats = lambda a, b: won[a, b] > won[b, a]
    expected = Counter()
    for trio in combinations(sorted({p for m in made for p in m[4:]}), 3):
        a, b, c = trio
        if (beats(a, b) and beats(b, c) and beats(c, a)) or (beats(b, a) and beats(c, b) and beats(a, c)):
            expected.update(trio)
    assert expected and rows(networks.winning_cycles(decided)) == sorted(expected.items(), key=repr)


def test_player_cores(spark):
    rng = random.Random(3)
    met = [(f"g{i}", *rng.sample([str(int(rng.random() ** 2 * 40)) for _ in range(9)], 2)) for i in range(120)]
    pairs = [(g, p) for g, *two in met for p in two] + [("x", "alone"), ("x", None), ("x", None)]
    near = {}
    for g, p in pairs:
        near.setdefault(p, set()).update(q for h, q in pairs if h == g and q != p and None not in (p, q))
    near.pop(None)
    core, left, k = {}, dict(near), 0
    while left:
        low = [p for p in left if len(near[p] & left.keys()) <= k]
        for p in low:
            core[p] = k
            del left[p]
        k += not low
    got = networks.player_cores(spark.createDataFrame(pairs, "game_id string, player_id string"))
    assert rows(got) == sorted(((p, core[p], len(near[p])) for p in near), key=repr) and max(core.values()) > 2


def _close(a, b):
    """Whether one character inserted, removed or replaced makes the names equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_duplicate_accounts(spark):
    rng = random.Random(4)
    days = [datetime(1990, 1, d, h) for d in (1, 2) for h in (0, 9)] + [None]
    people = [(str(i), rng.choice(days), "".join(rng.choices("abÉ", k=rng.randrange(0, 6))), rng.choice(["x", "X", "xy", None]))
              for i in range(160)]
    found = accounts.duplicate_accounts(spark.createDataFrame(people, "player_id string, dob timestamp, first_name string, last_name string"))
    known = [(i, dob.date(), f"{first} {last}".lower()) for i, dob, first, last in people if dob and last]
    person = {i: i for i, *_ in known}
    links = [(a[0], b[0]) for a, b in combinations(known, 2) if a[1] == b[1] and _close(a[2], b[2])]
    for _ in known:
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
    sizes = Counter(person.values())
    expected = [(i, p, sizes[p]) for i, p in person.items() if sizes[p] > 1]
    assert rows(found) == sorted(expected, key=repr) and len({p for _, p, _ in expected}) > 3


LINES = [[4 * c + r for r in range(4)] for c in range(4)] + [[4 * c + r for c in range(4)] for r in range(4)]
LINES += [[5 * i for i in range(4)], [3 * i + 3 for i in range(4)]]


@lru_cache(maxsize=None)
def _value(position):
    """Value and best columns by plain recursion."""
    for line in LINES:
        if position[line[0]] != "." and len({position[i] for i in line}) == 1:
            return (1 if position[line[0]] == "1" else -1), []
    if "." not in position:
        return 0, []
    side = "12"[position.replace(".", "").__len__() % 2]
    after = {}
    for column in range(4):
        free = position.find(".", 4 * column, 4 * column + 4)
        if free >= 0:
            after[column + 1] = _value(position[:free] + side + position[free + 1 :])[0]
    value = (max if side == "1" else min)(after.values())
    return value, [c for c, v in after.items() if v == value]


def test_best_play_and_blunders(spark):
    """Games from some moves into the grid, among them turns out of order and unknown players."""
    rng = random.Random(6)
    cells, reached, tally = [], {}, {}
    for g in range(25):
        sides = rng.choice([["a", "b"], ["b", "a"], ["c", None], ["a", "a", "b"]])
        drops = [c for c in range(1, 5) for _ in range(4)]
        rng.shuffle(drops)
        position, over = "." * 16, False
        for n, column in enumerate(drops[: rng.randint(9, 16)], 1):
            player = sides[n % len(sides)]
            first = sides[1 % len(sides)]
            free = position.find(".", 4 * column - 4)
            cells.append((f"g{g}", n, player, column, free % 4 + 1))
            side = "1" if player == first else "2"
            after = position[:free] + side + position[free + 1 :]
            if not over:
                reached |= {position: None, after: None}
                value, best = _value(position)
                if player and side == "21"[n % 2]:
                    own = value if side == "1" else -value
                    marks = tally.setdefault(player, [0] * 5)
                    for i, hit in enumerate([True, own == 1, own == 1 and column not in best, own == 0, own == 0 and column not in best]):
                        marks[i] += hit
            position = after
            over = over or any(len({position[i] for i in line} - {"."}) == 1 and "." not in [position[i] for i in line] for line in LINES)
    board = spark.createDataFrame(cells, "game_id string, move_number int, player_id string, column_no int, row_no int")
    assert rows(best_play.position_values(board)) == sorted(((p, *_value(p)) for p in reached), key=repr)
    assert rows(best_play.player_blunders(board)) == sorted(((p, *t) for p, t in tally.items()), key=repr)


def test_frequent_move_patterns(spark):
    rng = random.Random(7)
    cells, decided, won, lost = [], [], [], []
    for g in range(150):
        columns = [rng.choice([1, 2, 2, 3, 4]) for _ in range(rng.randrange(2, 9))]
        cells += [(f"g{g}", n, "ab"[n % 2], c, 1) for n, c in enumerate(columns)]
        kind = g % 5
        decided.append((f"g{g}", "draw" if kind == 0 else "win", None if kind == 0 else "a", "b" if kind > 1 else None))
        if kind:
            won.append(columns[::2])
            lost += [columns[1::2]] if kind > 1 else []

    def inside(found, sequence):
        left = iter(sequence)
        return all(c in left for c in found)

    all_ = {p for s in won for n in range(1, len(s) + 1) for p in combinations(s, n)}
    counted = [(list(p), sum(inside(p, s) for s in won), sum(inside(p, s) for s in lost)) for p in all_]
    board = spark.createDataFrame(cells, "game_id string, move_number int, player_id string, column_no int, row_no int")
    got = patterns.frequent_move_patterns(board, spark.createDataFrame(decided, DECIDED), percent=5)
    expected = [c for c in counted if c[1] * 100 >= 5 * len(won)]
    assert rows(got) == sorted(expected, key=repr) and len(expected) < len(counted)


def _activity(spark, seed=8):
    """Rows of players over 40 loads, one of which has none."""
    rng = random.Random(seed)
    seen = [(str(int(rng.random() ** 2 * 60)), START + timedelta(days=int(rng.random() * 40), hours=9)) for _ in range(400)]
    seen = [(p, t) for p, t in seen if t.day != 9] + [(None, START + timedelta(days=3, hours=9))]
    loads = [START + timedelta(days=d, hours=9) for d in range(40)]
    return seen, loads, spark.createDataFrame(seen, "player_id string, create_timestamp timestamp")


def test_profile_as_of_game(spark):
    day = lambda d: START + timedelta(days=d)
    history = [("1", 1, day(2), day(5), "PT", "a"), ("1", 2, day(5), None, "JP", None), ("2", 1, day(9), None, "BR", "b")]
    history = spark.createDataFrame(
        history, "player_id string, version int, valid_from timestamp, valid_to timestamp, nationality string, email_address string"
    )
    played = {"early": 1, "first": 2, "then": 4, "change": 5, "late": 30}
    accepted = [(g, p, day(d + late)) for g, d in played.items() for p in ("1", "2", None, "3") for late in (0, p == "2")]
    got = profiles.profile_as_of_game(spark.createDataFrame(accepted, "game_id string, player_id string, create_timestamp timestamp"), history)
    none, pt, jp, br = (None,) * 3, (1, "PT", "a"), (2, "JP", None), (1, "BR", "b")
    ones = {"early": none, "first": pt, "then": pt, "change": jp, "late": jp}
    expected = [(g, p, day(d), *(ones[g] if p == "1" else br if (p, g) == ("2", "late") else none)) for g, d in played.items() for p in "123"]
    assert rows(got) == sorted(expected, key=repr)


def test_record_changes_match_records_after_every_load(spark):
    """Repeated games, late endings, second endings and unknown players over eight loads, taken one, two and five at a time."""
    rng = random.Random(9)
    staged = []
    for g in range(40):
        a, b = rng.sample("1234567", 2)
        result, load = rng.choice(["win", "draw", ""]), rng.randrange(8)
        game = [[str(g), a, "1", "2", ""], [str(g), b, "2", "3", ""], [str(g), rng.choice([a, b, None]), "3", "1", result]]
        staged += [[*row, START + timedelta(days=load)] for row in game]
        if g % 3 == 0:  # delivered again, at times with another ending
            game[2][4] = rng.choice([result, "draw", "draw"])
            staged += [[*row, START + timedelta(days=rng.randrange(load, 8))] for row in game]
    log = moves_df(spark, staged)

    def records(until):
        accepted = quality.accepted_moves(log.filter(F.col("create_timestamp") <= F.lit(until)))
        pairs = reports.player_game(accepted)
        decided = outcomes.decided_games(reports.game_summary(accepted, pairs))
        return {r.player_id: tuple(r)[1:] for r in outcomes.player_records(pairs, outcomes.player_outcomes(pairs, decided)).collect()}

    expected, before = [], {}
    for day in range(8):
        now = records(START + timedelta(days=day))
        for p in now:
            change = tuple(x - y for x, y in zip(now[p], before.get(p, (0,) * 4), strict=True))
            if any(change):
                expected.append((START + timedelta(days=day), p, *change))
        before = now
    feed = RecordFeed(spark)
    for first, last in ((0, 0), (1, 2), (3, 7)):
        feed.take(log.filter(F.col("create_timestamp").between(START + timedelta(days=first), START + timedelta(days=last))))
    assert rows(feed.changes()) == sorted(expected, key=repr)
    assert {r.player_id: tuple(r)[1:] for r in feed.records.collect()} == before
    assert any(min(c[2:]) < 0 for c in expected)
