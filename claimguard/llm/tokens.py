"""Token ids of whole texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
from functools import cache

import tiktoken

# How a byte-level tokenizer splits a text before it joins bytes: English
# suffixes, letters, digits and other signs with the blank before them, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _letter_bytes() -> dict[str, int]:
    """The bytes a vocabulary's letters stand for: printable ones for themselves, those after 255 for the others."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """One encoder per Python worker and file.

    ``encode`` with ``allowed_special="all"`` gives the file's added tokens,
    such as an end-of-text mark, their own ids wherever a text contains them.

    The file's ids must follow the order of its merges, as they do in
    vocabularies of this kind: the id then tells which pair is joined first.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    added = {t["content"]: t["id"] for t in content.get("added_tokens") or []}
    ids = model["vocab"]
    joined = [ids["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in model["merges"]]
    if joined != sorted(joined):
        raise ValueError(f"ids in {path} do not follow the order of merges")
    letters = _letter_bytes()
    ranks = {bytes(letters[c] for c in word): i for word, i in ids.items() if word not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
