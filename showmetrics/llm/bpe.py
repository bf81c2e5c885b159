"""Byte-level BPE vocabularies from tokenizer files, opened once in each Python process."""

from __future__ import annotations

import base64
import json
from functools import cache

import numpy as np
import regex
import tiktoken

#: The split pattern of the public byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The library can't split runs of about a million blanks, so long ones are cut out before.
LONG_BLANKS = regex.compile(r"\s{65536,}")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in JSON vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a ``.tiktoken`` rank file or a byte-level BPE ``.json`` file.

    JSON vocabularies bring their special tokens along; rank files have none.
    """
    data = _read(path)
    if not path.endswith(".json"):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    described = json.loads(data)
    letters = _byte_letters()
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): rank
        for token, rank in described["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def _unsplit(path: str) -> tiktoken.Encoding:
    """The same vocabulary for texts that are one pre-token."""
    tokens = encoding(path)
    return tiktoken.Encoding(f"{path} unsplit", pat_str=r"[\s\S]+", mergeable_ranks=tokens._mergeable_ranks, special_tokens={})


def pretoken_ids(path: str, pretoken: str) -> np.ndarray:
    """Token ids of a text that the split pattern keeps in one piece."""
    return _unsplit(path).encode_to_numpy(pretoken, disallowed_special=())


def token_ids(path: str, text: str, special: bool = False) -> np.ndarray:
    """Token ids of a whole text; with ``special``, special tokens in it are read as such."""
    known = {"allowed_special": "all"} if special else {"disallowed_special": ()}
    tokens, parts, at = encoding(path), [], 0
    for run in LONG_BLANKS.finditer(text):
        # the last blank of a run belongs to what follows
        stop = run.end() if run.end() == len(text) else run.end() - 1
        parts += [tokens.encode_to_numpy(text[at : run.start()], **known), pretoken_ids(path, text[run.start() : stop])]
        at = stop
    parts.append(tokens.encode_to_numpy(text[at:], **known))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]
