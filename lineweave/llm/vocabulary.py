"""A byte-level BPE vocabulary, and pre-tokenization of texts into words that can be encoded independently."""

from __future__ import annotations

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from lineweave.llm.batches import (
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
    to_binary_array,
    to_list_array,
)

DEFAULT_FILE = "byte_bpe_50k.json"

_WORDS_PER_CALL = 512
_CACHE_BYTES = 8 << 20

_OTHER, _ALPHANUMERIC, _STOP, _SPACE = range(4)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_KINDS[list(b".,;:!?")] = _STOP
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words, keeping leading whitespace, and return the words with each text's word offsets.

    Texts are split only where ``_find_safe_boundaries`` allows. The tokenizer makes any remaining splits
    within a word, so a text's token ids are the concatenation of its words' ids.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag the offsets, including the end, where the byte-level pre-tokenizer splits under every Unicode version.

    It always splits before ASCII whitespace that follows non-whitespace, and between an ASCII letter or
    digit and one of ``.,;:!?``.
    """
    kinds = _BYTE_KINDS[data]
    is_boundary = np.append(kinds >= _STOP, True)
    positions = np.flatnonzero(is_boundary[:-1])
    prev_kinds = kinds[positions - 1]
    after_space = (prev_kinds == _SPACE) | (
        _IN_WIDE_SPACE[data.take(positions - 2, mode="clip")] & (prev_kinds == _OTHER)
    )
    is_boundary[positions] = np.where(
        kinds[positions] == _SPACE, ~after_space, prev_kinds == _ALPHANUMERIC
    )
    return is_boundary


def concat_word_ids(
    ids_by_word: pa.ListArray, word_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the token ids of each text's words."""
    ids, offsets = flatten_lists(ids_by_word)
    return to_list_array(ids, offsets[word_offsets])


def ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each range of token ids as little-endian unsigned 32-bit integers."""
    return to_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)


@F.arrow_udf(BinaryType())
def id_bytes(ids: pa.Array) -> pa.Array:
    """Serialize a column of token id arrays as little-endian unsigned 32-bit integers; null becomes empty bytes."""
    return ids_to_bytes(*flatten_lists(ids))


class Vocabulary:
    """A byte-level BPE tokenizer in the ``tokenizers`` JSON format; ``pieces`` maps each token id to its bytes."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_independent_words(config)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        # Byte-level BPE represents printable bytes as themselves and the rest as code points starting at U+0100.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        bytes_by_id = {
            token_id: piece.translate(unicode_to_byte).encode("latin-1")
            for piece, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.pieces = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.binary(),
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file on the submitting machine. Defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word into token ids with the ``tokenizers`` library."""
        # Spark allocates one core to the task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The library is faster on one long text, so concatenate words separated by a safe boundary into chunks.
        data, offsets = flatten_bytes(words)
        is_chunk_start = ~_find_safe_boundaries(data)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = is_chunk_start[-1] = True
        chunks = (
            to_binary_array(data, offsets[is_chunk_start]).view(pa.string()).to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        # Tokens reproduce the input byte for byte, so their lengths determine where each word's ids end.
        token_byte_offsets = sizes_to_offsets(
            np.diff(flatten_bytes(self.pieces)[1])[ids]
        )
        return to_list_array(ids, np.searchsorted(token_byte_offsets, offsets))


class TextEncoder:
    """Tokenizes the texts of one task, caching the token ids of each distinct word.

    When the bounded cache is full, the newest half is evicted, since frequent words tend to appear early.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.string())
        self._ids = vocabulary.encode_words(self._words)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, appending ``end_id`` to each text if given."""
        words, word_offsets = split_words(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._vocabulary.encode_words(self._words[n_cached:])]
        )
        ids, offsets = flatten_lists(
            concat_word_ids(
                self._ids.take(dict_encoded.indices[n_cached:]), word_offsets
            )
        )
        while self._words.nbytes > _CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _require_independent_words(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer could encode a word differently depending on its context."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = model.get("type") == "BPE" and not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_plain_bpe
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space, affixes or dropout is supported"
        )
    words, _ = split_words(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    if len(words) > len(added_tokens) or any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    ):
        raise ValueError(
            "added tokens must be single words that match whatever stands around them"
        )
