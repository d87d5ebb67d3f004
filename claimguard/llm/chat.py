"""Training examples from conversations: one for each assistant turn.

Every assistant turn becomes an example of its own, with all earlier turns as
context and only that reply trainable.  Turns after the last reply, or a
conversation without any, make one more example with nothing to train on, so
that the examples together still hold the whole conversation.

Turns are marked as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``.  A bar is added after every ``<|`` inside a text, so a text
can never end its own turn or open another, and taking the bar away restores
it exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

EXAMPLES = "conv_id long, example int, formatted string, train_start int, train_end int"
SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
# Characters of examples that one batch holds before it is passed on.
BATCH_CHARS = 8_000_000


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def _head(role: str) -> str:
    return START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"


def _role(head: str) -> str:
    return unescape("\\".join(part.replace("\\n", "\n") for part in head.split("\\\\")))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for turn in formatted.split(END + "\n")[:-1]:
        head, _, text = turn.removeprefix(START).partition("\n")
        turns.append((_role(head), unescape(text)))
    return turns


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns in order to examples.  Holds one formatted conversation and one batch."""
    names = [f.split()[0] for f in EXAMPLES.split(", ")]
    out, held = [], 0
    conv, so_far, pieces, example, open_tail = None, "", [], 0, False

    def emit(start: int, end: int) -> None:
        nonlocal example, held
        out.append((conv, example, so_far, start, end))
        held += len(so_far)
        example += 1

    def flush() -> pd.DataFrame:
        nonlocal out, held
        done, out, held = pd.DataFrame(out, columns=names), [], 0
        return done.astype({"conv_id": "Int64"})

    begun = False
    for batch in batches:
        ids = [None if pd.isna(c) else int(c) for c in batch["conv_id"]]
        for c, role, text in zip(ids, batch["role"], batch["text"]):
            if not begun or c != conv:
                if open_tail:
                    so_far += "".join(pieces)
                    emit(0, 0)
                conv, so_far, pieces, example, begun = c, "", [], 0, True
            role, text = role or "", escape(text or "")
            head = _head(role)
            pieces.append(head + text + END + "\n")
            open_tail = role != TRAINED_ROLE
            if not open_tail:
                so_far += "".join(pieces)
                pieces = []
                end = len(so_far) - len(END) - 1
                emit(end - len(text), end)
            if held >= BATCH_CHARS:
                yield flush()
    if open_tail:
        so_far += "".join(pieces)
        emit(0, 0)
    if out:
        yield flush()


def chat_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, formatted, train_start, train_end``: an example per assistant turn.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are
    ignored.  Characters from ``train_start`` up to ``train_end`` are the ones
    to train on.  Turns with the same number follow each other by role and
    text, repeated rows stay repeated, a null text or role is empty, and rows
    without ``conv_id`` form one conversation.  Examples of a conversation
    come from one task, in order.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn")
        .mapInPandas(_expand, EXAMPLES)
    )


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.split()[0] for f in SUMMARY.split(", ")]
    conv, last, loss_chars, chars, loss = None, None, 0, 0, hashlib.sha256()
    rows = []

    def close() -> None:
        turns = read_turns(last)
        whole = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode())
        rows.append((conv, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars))

    for batch in batches:
        ids = [None if pd.isna(c) else int(c) for c in batch["conv_id"]]
        for c, text, start, end in zip(ids, batch["formatted"], batch["train_start"], batch["train_end"]):
            if last is None or c != conv:
                if last is not None:
                    close()
                conv, loss_chars, chars, loss = c, 0, 0, hashlib.sha256()
            trained = unescape(text[start:end])
            loss.update(trained.encode())
            loss_chars, chars, last = loss_chars + len(trained), chars + len(text), text
        if rows:
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
            rows.clear()
    if last is not None:
        close()
        yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def summarize_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say when read back: turns, trained text, size.

    ``examples`` comes straight from ``chat_examples``, whose order it uses.
    """
    return examples.mapInPandas(_read_back, SUMMARY)
