"""A published byte-level BPE vocabulary, in a form that can be sent to tasks."""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken

# How byte-level BPE vocabularies of the GPT-2 kind split a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer:
    """A byte-level BPE vocabulary from a tiktoken rank file, which is read where the job starts.

    A relative `path` is looked up in `folder`, by default the one that `TOKENIZER_DIR` names.
    """

    def __init__(
        self, path: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ):
        self.rank_file = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), path
        ).read_bytes()
        self.pattern = pattern

    def __getstate__(self) -> dict:
        return {"rank_file": self.rank_file, "pattern": self.pattern}

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = map(bytes.split, self.rank_file.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def size(self) -> int:
        """The first id that no token has."""
        return max(self._ranks.values()) + 1

    def _encoding(self, split: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=split, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _whole_texts(self) -> tiktoken.Encoding:
        return self._encoding(self.pattern)

    @cached_property
    def _shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """By token: the characters that begin in it, and those that it has a byte of."""
        begun, touched = np.zeros((2, self.size), np.int64)
        continuations = bytes(range(0x80, 0xC0))
        for token, rank in self._ranks.items():
            begun[rank] = len(token.translate(None, continuations))
            touched[rank] = 1 + len(token[1:].translate(None, continuations))
        return begun, touched

    def encode(self, text: str) -> np.ndarray:
        """The token ids of `text`. The strings of special tokens are ordinary text."""
        try:
            return self._whole_texts.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The built-in splitter runs out of stack on a million spaces in a row.
            single = self._encoding(r"(?s).+")
            pieces = regex.findall(self.pattern, text)
            return np.array(
                [token for piece in pieces for token in single.encode_ordinary(piece)]
            )

    def spans(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's half-open span of code points. Tokens may share a many-byte character."""
        begun, touched = self._shapes
        ends = np.cumsum(begun[tokens])
        return ends - touched[tokens], ends
