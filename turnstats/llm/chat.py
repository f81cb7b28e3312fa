"""Chat conversations as training text, one example per assistant reply.

Each assistant turn becomes an example of its own: all turns before it as
context, and only the reply itself open to training. Turns after the last reply
give one more example without a trainable part, so nothing is lost.

Control strings of this and of other common templates are broken up by a
backslash where they occur inside texts, which can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = (START, BODY, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TO_ESCAPE = re.compile("|".join([r"\\", *map(re.escape, CONTROL)]))
ESCAPED = re.compile(r"\\(\\?)")
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.S)
BATCH_CHARS = 8 << 20

EXAMPLE = "conv_id {kind}, example int, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    """The text with backslashes doubled and control strings broken after their first character."""
    return TO_ESCAPE.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return ESCAPED.sub(r"\1", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted example."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def expand(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int, int]]:
    """(text, loss start, loss end) of each example of a conversation, in order."""
    written, since = "", 0
    for role, text in turns:
        head = f"{START}{escape(role)}{BODY}"
        body = escape(text)
        start = len(written) + len(head)
        written += f"{head}{body}{END}"
        since += 1
        if role == "assistant":
            since = 0
            yield written, start, start + len(body)
    if since:
        yield written, len(written), len(written)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a bounded number of characters; `size`: position of the text in a row."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 100 + (len(row[size]) if size is not None else 0)
        if chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Training examples: `conv_id`, `example`, `text`, `loss_start`, `loss_end`.

    Input rows are single turns with `conv_id`, `turn`, `role` and `text`. Turns
    go by `turn`, null first, then role and text; repeated rows are repeated
    turns. Null roles and texts count as empty. `loss_start` and `loss_end` are
    code points of `text`. Rows of a conversation lie together, in order.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()),
                        ("example", pa.int32()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examples() -> Iterator[tuple]:
            current, held, any_row = None, [], False
            for batch in batches:
                for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                    if any_row and conv != current:
                        yield from ((current, i, *e) for i, e in enumerate(expand(held)))
                        held = []
                    current, any_row = conv, True
                    held.append((role, text))
            if any_row:
                yield from ((current, i, *e) for i, e in enumerate(expand(held)))

        yield from _batches(examples(), schema, size=2)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, EXAMPLE.format(kind=kind)
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read from their text alone.

    Columns: `conv_id`, `n_turns`, `turns_sha256` (role, line end, text, line end
    of each turn), `loss_chars` and `loss_sha256` (all trainable text,
    unescaped), `formatted_chars` (of all examples). Takes the rows of
    `format_conversations` as they lie.
    """
    kind = examples.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()),
                        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def summary(conv: object, last: str, loss: object, loss_chars: int, chars: int) -> tuple:
        turns = parse_turns(last)
        whole = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode("utf-8", "surrogatepass"))
        return conv, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            state = None
            for batch in batches:
                for conv, example, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if example == 0:
                        if state:
                            yield summary(*state)
                        state = [conv, "", hashlib.sha256(), 0, 0]
                    part = unescape(text[start:end])
                    state[1] = text
                    state[2].update(part.encode("utf-8", "surrogatepass"))
                    state[3] += len(part)
                    state[4] += len(text)
            if state:
                yield summary(*state)

        yield from _batches(digests(), schema)

    return examples.mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
