"""Published tokenizers whose tokens spell out a text's bytes, in a form that can be sent to tasks.

They encode a space followed by the text, which is how SentencePiece reads any text. No token of
theirs reaches across the space before a word, so a batch encodes each distinct word once.
"""

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken

from shoppulse.llm.tokenizer import SPLIT_PATTERN

# The bytes that byte-level BPE writes as themselves. The others take U+0100 onwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The first bytes in UTF-8 of all white space beyond ASCII.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# The splitter of tiktoken runs out of stack on a word much longer than this.
MAX_SPLIT_LENGTH = 100_000
# What SentencePiece writes for a space.
SPACE_MARK = "▁"


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two buffers of a whole array of large binaries or strings."""
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1)
    return bounds, np.frombuffer(content, np.uint8, bounds[-1])


def slice_bytes(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes between consecutive bounds as large binaries, without a copy."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_binaries(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The large binaries between consecutive bounds, each run joined into one."""
    offsets, content = offsets_and_bytes(parts)
    return slice_bytes(content, offsets[bounds])


class SpacePrefixedTexts:
    """Texts with a space in front, cut before each single space that surely starts a word.

    A null or empty text stays empty.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.whole = pa.array(
            [b" " + text if text else b"" for text in encoded], pa.large_binary()
        )
        text_starts, content = offsets_and_bytes(self.whole)
        is_cut = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[1:-1] == ord(" ")) + 1
        before = content[spaces - 1]
        after = content[spaces + 1]
        starts_word = (after > ord(" ")) & ~np.isin(after, MULTIBYTE_SPACE_LEAD_BYTES)
        is_cut[spaces] = (before != ord(" ")) & starts_word
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        words = slice_bytes(content, cuts).dictionary_encode()
        self.distinct: list[str] = words.dictionary.cast(pa.large_string()).to_pylist()
        self.order = words.indices
        self.bounds = np.searchsorted(cuts, text_starts)


class Vocabulary(ABC):
    """A tokenizer's file, which is read where the job starts.

    A relative `path` is looked up in `folder`, by default the one that `TOKENIZER_DIR` names.
    """

    def __init__(self, path: str, folder: str | None = None):
        self.file = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), path
        ).read_bytes()
        if not self._stops_at_words():
            raise ValueError(
                f"{path} is not a {type(self).__name__} that encodes word by word"
            )

    def __getstate__(self) -> dict:
        return {"file": self.file}

    @abstractmethod
    def _stops_at_words(self) -> bool:
        """Whether the tokens of a word do not depend on its neighbours."""

    @abstractmethod
    def _token_bytes(self) -> list[bytes]:
        """What each id stands for."""

    @abstractmethod
    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of texts that begin with a space."""

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each id."""
        return pa.array(self._token_bytes(), pa.large_binary())

    @property
    def id_type(self) -> np.dtype:
        """How an id is packed: in two bytes if all fit, and otherwise in four."""
        return np.dtype("<u2" if len(self.spellings) <= 1 << 16 else "<u4")

    def encode(self, texts: SpacePrefixedTexts) -> tuple[pa.Array, np.ndarray]:
        """Each text's packed ids, and whether their tokens give the text back."""
        words = pa.array(self._encode_words(texts.distinct), pa.list_(pa.int32())).take(
            texts.order
        )
        ids = words.flatten()
        bounds = words.offsets.to_numpy()[texts.bounds].astype(np.int64)
        is_exact = pc.equal(
            concat_binaries(self.spellings.take(ids), bounds), texts.whole
        )
        packed = slice_bytes(
            ids.to_numpy().astype(self.id_type), bounds * self.id_type.itemsize
        )
        return packed, np.asarray(is_exact)


class ByteLevelBpe(Vocabulary):
    """A byte-level BPE tokenizer of the GPT-2 kind, from a JSON file of the `tokenizers` library.

    Its ids must rise with its merges. They are then ranks, which tiktoken applies far faster.
    """

    def _stops_at_words(self) -> bool:
        settings = json.loads(self.file)
        splitter = settings["pre_tokenizer"] or {}
        model = settings["model"]
        if settings["normalizer"] or splitter.get("type") != "ByteLevel":
            return False
        merged = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        return splitter.get("use_regex", True) and merged == sorted(merged)

    def _token_bytes(self) -> list[bytes]:
        moved = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100))
        ids = json.loads(self.file)["model"]["vocab"]
        return [
            entry.translate(moved).encode("latin-1")
            for entry in sorted(ids, key=ids.get)
        ]

    def _encoding(self, split: str) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.spellings.to_pylist())}
        return tiktoken.Encoding(
            "", pat_str=split, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if max(map(len, words), default=0) <= MAX_SPLIT_LENGTH:
            return list(map(self._splitting.encode_ordinary, words))
        merge = self._encoding(r"(?s).+").encode_ordinary
        parts = (regex.findall(SPLIT_PATTERN, word) for word in words)
        return [[token for part in own for token in merge(part)] for own in parts]


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model, which itself puts a space before a text."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.file)

    def _stops_at_words(self) -> bool:
        return not any(b" " in piece.lstrip(b" ") for piece in self._token_bytes())

    def _token_bytes(self) -> list[bytes]:
        pieces = enumerate(self._model.id_to_piece(list(range(len(self._model)))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(number)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for number, piece in pieces
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return self._model.encode([word[1:] for word in words], num_threads=1)
