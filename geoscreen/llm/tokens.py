"""Token ids of texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken

#: The public split pattern of this tokenizer family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for.

    Printable Latin-1 bytes stand for themselves; the others follow from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def _encoding(definition: bytes) -> tiktoken.Encoding:
    parsed, byte_of = json.loads(definition), _byte_of()
    added = {t["content"] for t in parsed["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in parsed["model"]["vocab"].items() if piece not in added}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Tokens:
    """Encodes texts as the given tokenizer file says, special tokens' names as ordinary text.

    The file is read once, where the job is planned, and travels with the job;
    tasks need no access to it.
    """

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.definition = f.read()

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text, followed by the id 0 that ends a document."""
        found = _encoding(self.definition).encode_ordinary(text or "")
        found.append(0)
        return np.array(found, np.uint32)
