"""A public byte-level BPE tokenizer, read on the Spark driver and used inside tasks."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import tiktoken

#: How byte-level BPE of this family cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """The tokenizer file writes each byte as one printable character: itself, or one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class ByteBpe:
    """Token bytes and their ids, small enough to broadcast; `encode` gives the ids of a text.

    A string that the file lists as an added token, such as ``<|endoftext|>``, is one token wherever it stands.
    """

    ranks: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Reads a ``tokenizers`` JSON file of a byte-level BPE whose ids follow the order of its merges."""
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        byte = _byte_of_char()
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        return cls({bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}, added)

    def __getstate__(self):
        return {"ranks": self.ranks, "added": self.added}

    def encode(self, text: str) -> np.ndarray:
        if "_encoding" not in self.__dict__:
            self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.added)
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4")
