"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterflow.llm.arrays import (
    to_binary_array,
    classify_bytes,
    to_byte_buffer,
    split_batches,
)

_BATCH_BYTES = 4 << 20
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Texts are split where adjacent bytes share a flag bit: whitespace then non-whitespace, or a letter then punctuation.
_AT_BLANK, _AT_MARK = 1, 2
_LEFT_FLAGS = bytes(
    _AT_BLANK * (byte in b" \n") + _AT_MARK * bytes([byte]).isalpha()
    for byte in range(256)
)
_RIGHT_FLAGS = bytes(
    _AT_BLANK * (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    + _AT_MARK * (byte in b'!"#$%&()*,.:;?')
    for byte in range(256)
)
_SEPARATOR = b" ~"
_PROBE_TEXT = " It's  of the\n\nyear 2024,\t in Zürich   (ΟΔΟΣ) ́e.\r\n\n\nIn the   end, U.S. law... ends! \n"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


class TextEncoder:
    """Encodes whole texts and appends ``end_id`` to each, adding no other special tokens.

    Most tokenizers never merge across the last whitespace before a word, or between a letter and following punctuation.
    For those, texts are split at these boundaries and each distinct word is encoded once and cached, which gives the
    same ids several times faster. If this changes the ids of a probe text, the encoder falls back to whole texts.

    Broadcast the encoder so that executors need no vocabulary file and workers reuse the word cache across tasks.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self.dtype = f"<u{self.id_bytes}"
        self._end = end_id.to_bytes(self.id_bytes, "little")
        self._divider = self._ids(_SEPARATOR)
        self._known: dict[bytes, bytes] = {}
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.by_word = (
            self._encode_by_word(pa.array([probe]))[0].as_py()
            == self._ids(probe.encode()).tobytes()
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the non-null ``text`` column with a trailing binary ``ids`` column of packed ``dtype`` values."""
        # Spark allocates one core per task, so a thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            if self.by_word:
                ids = self._encode_by_word(batch["text"])
            else:
                ids = pa.array(
                    [
                        self._ids(text.encode()).tobytes()
                        for text in batch["text"].to_pylist()
                    ]
                )
            yield batch.drop_columns("text").append_column(
                "ids", pc.binary_join_element_wise(ids, self._end, b"")
            )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        boundary_flags = classify_bytes(data[:-1], _LEFT_FLAGS) & classify_bytes(
            data[1:], _RIGHT_FLAGS
        )
        # Ignore byte pairs that span two texts.
        boundary_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = boundary_flags & _AT_BLANK
        is_split[1:-1] |= boundary_flags == _AT_MARK
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = pc.dictionary_encode(to_binary_array(data, split_offsets))
        encoded = self._recall(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, word_offsets = to_byte_buffer(
            pa.array(encoded, pa.binary()).take(words.indices)
        )
        return to_binary_array(
            ids, word_offsets[np.searchsorted(split_offsets, offsets)]
        )

    def _recall(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        batchable = [i for i in cache_misses if _starts_with_whitespace(words[i])]
        for start in range(0, len(batchable), _WORDS_PER_CALL):
            indices = batchable[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                indices, self._encode_together([words[i] for i in indices])
            ):
                encoded[i] = ids
        for i in cache_misses:
            if encoded[i] is None:
                encoded[i] = self._ids(words[i]).tobytes()
        for i in cache_misses[: _MAX_CACHED_WORDS - len(self._known)]:
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[i]] = encoded[i]
        return encoded

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one call with a separator after each. Return an empty list if separators are ambiguous."""
        ids = self._ids(_SEPARATOR.join([*words, b""]))
        separator_idx = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(separator_idx) != len(words):
            return []
        offsets = np.concatenate([[0], separator_idx - np.arange(len(words))])
        return (
            to_binary_array(np.delete(ids, separator_idx), offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)


def _starts_with_whitespace(word: bytes) -> bool:
    return len(word) > 1 and _LEFT_FLAGS[word[0]] & _RIGHT_FLAGS[word[1]] == _AT_BLANK
