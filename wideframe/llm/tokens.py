"""Byte-level BPE ids of whole texts, from a ``tokenizers`` JSON file.

The merges run in ``tiktoken``, which gives the same ids as ``tokenizers``
from the same vocabulary in about a quarter of the time.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts with a word or a run of white space this long go to ``tokenizers``,
#: whose splitter has no backtracking limit.
LONG_RUN = 50_000
_LONG = re.compile(rf"\S{{{LONG_RUN}}}|\s{{{LONG_RUN}}}")


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE files write byte b as a printable character: itself if printable, else 256 + its turn."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Encodes texts to ids; special tokens' strings in a text are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        special, byte = {t["content"] for t in data["added_tokens"]}, _byte_of_symbol()
        ranks = {bytes(byte[c] for c in piece): k for piece, k in data["model"]["vocab"].items() if piece not in special}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._path = path

    @cached_property
    def _plain(self) -> Tokenizer:
        """Loaded only where a text needs it."""
        plain = Tokenizer.from_file(self._path)
        plain.encode_special_tokens = True
        return plain

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if len(text) > LONG_RUN and _LONG.search(text):
            return np.asarray(self._plain.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.asarray(self._bpe.encode_ordinary(text), dtype="<u4")


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each worker process and file."""
    return ByteBpe(path)
