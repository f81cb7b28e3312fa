"""Repair the turn structure of conversations with the cheapest edits.

A whole conversation reads: perhaps a system turn, then user and assistant in turn.
Rows are kept, given another role or deleted, and missing turns are inserted empty.

What one row can do is a small matrix: for each state before and after it, the cost
of the cheapest edits and their letters. Matrices multiply like numbers, with the
cheaper way in place of the sum. Conversations repeat the same runs of roles and
faults, so each run that recurs becomes a rule of a grammar (the most frequent
neighbours are joined again and again), and its matrix is worked out once for all
conversations that contain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstats.session import cut_lineage

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
TOGETHER = 1 << 16  # rows whose conversations share a grammar, or one longer conversation

# States: nothing yet, after a system, user or assistant turn. A conversation may end in the first or last.
STATES, ENDS = range(4), (0, 3)
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# What rows are to the grammar: role initials (o: any other), in capitals if truncated, x: must go.
KINDS = "suaoSUAOx"

# The letters of a way through several rows: a text, or two such ropes one after the other.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def spell(rope: Rope) -> str:
    """The letters of a rope."""
    found, open_ = [], [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            open_ += [part[1], part[0]]
    return "".join(found)


def cheaper(one: tuple[int, Rope] | None, two: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper way; of equally cheap ones that with the lesser letters."""
    if one is None or two is None:
        return one or two
    if one[0] != two[0]:
        return min(one, two, key=lambda way: way[0])
    return min(one, two, key=lambda way: spell(way[1]))


def product(a: Matrix, b: Matrix) -> Matrix:
    """What the rows of `a` and then those of `b` can do."""
    return [
        [reduce(cheaper, ((a[i][k][0] + b[k][j][0], (a[i][k][1], b[k][j][1])) for k in STATES if a[i][k] and b[k][j]), None)
         for j in STATES]
        for i in STATES
    ]


def inserts() -> Matrix:
    """Any number of inserted turns, none included."""
    ways: Matrix = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for _ in STATES:
        for i in STATES:
            for k in STATES:
                for role in "ua":
                    j = STEPS[role].get(k)
                    if ways[i][k] and j is not None:
                        more = (ways[i][k][0] + INSERT_COST, spell(ways[i][k][1]) + INSERT)
                        ways[i][j] = cheaper(ways[i][j], more)
    return ways


def of_row(kind: str) -> Matrix:
    """What can be done with one row, after any inserted turns."""
    ways: Matrix = [[(DELETE_COST, DELETE) if i == j else None for j in STATES] for i in STATES]
    if kind != "x":
        extra = TRUNCATED_COST if kind.isupper() else 0
        for letter, roles, cost in ((KEEP, kind.lower(), extra), (REROLE, "ua", REROLE_COST + extra)):
            for i, j in ((i, j) for role in roles for i, j in STEPS.get(role, {}).items()):
                ways[i][j] = cheaper(ways[i][j], (cost, letter))
    return product(inserts(), ways)


def find_rules(sequences: list[np.ndarray], kinds: int) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """The sequences with recurring neighbours joined, and the two symbols behind each new one.

    New symbols are numbered from `kinds` on. The most frequent pair is joined first, until
    none makes up a thousandth of what is left, which bounds the number of rules.
    """
    text = np.concatenate([np.append(s, -1) for s in sequences]) if sequences else np.zeros(0, np.int64)
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        symbols = kinds + len(rules)
        pair = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * symbols + text[1:], symbols**2)
        counts = np.bincount(pair, minlength=symbols**2 + 1)[:-1]
        top = int(counts.argmax())
        if counts[top] < max(2, len(text) // 1000):
            break
        at = np.flatnonzero(pair == top)
        run = at - np.arange(len(at))  # equal for places that follow each other, as in "aaa"
        at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
        text[at] = symbols
        text = np.delete(text, at + 1)
        rules.append(divmod(top, symbols))
    return np.split(text, np.flatnonzero(text < 0) + 1)[:-1], rules


def cheapest_edits(rows: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and letters of the cheapest edits for each different string of row kinds."""
    different = sorted(set(rows))
    numbers = str.maketrans({k: chr(i) for i, k in enumerate(KINDS)})
    coded = [np.frombuffer(r.translate(numbers).encode("latin-1"), np.uint8).astype(np.int64) for r in different]
    shorter, rules = find_rules(coded, len(KINDS))
    matrices = [of_row(kind) for kind in KINDS]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    last, found = inserts(), {}
    for text, symbols in zip(different, shorter, strict=True):
        parts = [matrices[s] for s in symbols if s >= 0] + [last]
        while len(parts) > 1:  # neighbours first, so that ropes stay shallow
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        cost, rope = reduce(cheaper, (parts[0][0][end] for end in ENDS))
        found[text] = cost, spell(rope)
    return found


def _turns(conversations: DataFrame) -> DataFrame:
    """Rows with what decides their order; null roles and texts become one space."""
    rows = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    return rows.withColumns({"head": F.left("text", F.lit(32)), "digest": F.md5("text")})


ORDER = ("turn", "role", "head", "digest")


def _fault_and_initial() -> tuple[Column, Column]:
    """The fault that a row shows on its own (b: blank, t: truncated, else -), and what its role counts as."""
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    return (
        F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
    )


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    Columns: `conv_id`; `gaps`, turn numbers missing between the first and last;
    `blank`, `duplicate` (role and text seen earlier) and `truncated` (no closing mark)
    rows, each counted by its first fault; `illegal`, neighbours whose roles cannot
    follow each other; `cost` and `audit`, one letter an edit: K keeps a row, R gives
    it the other role, D deletes it, I inserts an empty turn.

    Blank and repeated rows must go. Rows go by `turn`, null first, then by role and
    text. Null roles and texts count as one space, and null `conv_id`s as one
    conversation. Other columns are ignored; an empty table gives no rows. Only the kinds
    of a conversation's rows are held together, one letter each.
    """
    rows = _turns(conversations)
    fault, initial = _fault_and_initial()
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marks = rows.select("conv_id", *ORDER, fault.alias("own"), initial.alias("initial")).withColumn(
        "again", F.row_number().over(same) > 1
    )
    marks = marks.withColumn("fault", F.when(F.col("again") & (F.col("own") != "b"), "d").otherwise(F.col("own")))
    ordered = marks.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "again")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, faults, initials, gaps = [], [], [], []  # of the conversations whose rows have been read
        low = high = type_ = None
        held = different = 0

        def solved() -> pa.RecordBatch:
            marks, roles = ([bytes(x).decode() for x in column] for column in (faults, initials))
            kinds = [_kinds(*row) for row in zip(marks, roles, strict=True)]
            edits = cheapest_edits(kinds)
            illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(r, r[1:], strict=False)) for r in roles]
            counts = [[m.count(fault) for m in marks] for fault in "bdt"]
            columns = [gaps, *counts, illegal, [edits[k][0] for k in kinds]]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, type_), *(pa.array(c, pa.int64()) for c in columns), pa.array([edits[k][1] for k in kinds], pa.string())],
                ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
            )

        for batch in batches:
            type_ = batch["conv_id"].type
            for conv, turn, fault, initial in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not ids or conv != ids[-1]:
                    if held >= TOGETHER:
                        yield solved()
                        ids, faults, initials, gaps, held = [], [], [], [], 0
                    ids.append(conv)
                    faults.append(bytearray())
                    initials.append(bytearray())
                    gaps.append(0)
                    low, high, different = None, None, 0
                held += 1
                faults[-1] += fault.encode()
                initials[-1] += initial.encode()
                if turn is not None and turn != high:
                    low, high, different = turn if low is None else low, turn, different + 1
                    gaps[-1] = high - low + 1 - different
        if ids:
            yield solved()

    return ordered.select("conv_id", "turn", "fault", "initial").mapInArrow(run, f"conv_id {kind}, {REPORT}")


def _kinds(faults: str, initials: str) -> str:
    """What the rows of a conversation are to the grammar."""
    return "".join("x" if f in "bd" else i.upper() if f == "t" else i for f, i in zip(faults, initials, strict=True))


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: `conv_id`, `position` (from 0), `role`, `text`, `edit`.

    `audits`: what `audit_conversations` says about the same rows. Rows of a conversation
    lie together, in order. Texts stream by; only the audit of one conversation is held.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select("conv_id", "audit")
    both = turns.unionByName(edits, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, position, odd, out = None, "", 0, 0, 0, []

        def write(edit: str, role: str | None, text: str) -> None:
            nonlocal position
            out.append((conv, position, role or ("user", "assistant")[(position - odd) % 2], text, edit))
            position += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == INSERT:
                write(INSERT, None, "")
                at += 1

        def flush(type_: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 5
            types = [type_, pa.int64(), pa.string(), pa.string(), pa.string()]
            out.clear()
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["conv_id", "position", "role", "text", "edit"])

        type_ = None
        for batch in batches:
            type_ = batch["conv_id"].type
            for own, role, text, letters in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if letters is not None:  # a new conversation
                    insert()
                    conv, audit, at, position = own, letters, 0, 0
                    odd = (len(letters) - letters.count(DELETE)) % 2  # it begins with a system turn
                    continue
                insert()
                if audit[at] != DELETE:
                    write(audit[at], role if audit[at] == KEEP else None, text)
                at += 1
            yield flush(type_)
        if type_ is not None:
            insert()
            yield flush(type_)

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(
        run, f"conv_id {kind}, position long, role string, text string, edit string"
    )


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and the turns of the repaired conversations."""
    audits = cut_lineage(audit_conversations(conversations))
    return audits, repaired_turns(conversations, audits)
