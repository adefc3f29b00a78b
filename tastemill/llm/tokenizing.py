"""Document tokenization with the `tokenizers` library.

Each document's token ids are packed into one binary value of little-endian uint32s. Spark transfers
that much faster than an array, and it can be read with `numpy.frombuffer(ids, ID_TYPE)`.
"""

from __future__ import annotations

import json
import os
import string
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tastemill.llm.documents import DOC_ID, TEXT, sanitized_text
from tastemill.llm.tasks import (
    WordCache,
    WorkerSingleton,
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    split_fragments,
    limit_arrow_batch_size,
)

IDS = "ids"
ID_TYPE = np.dtype("<u4")

_WORDS_PER_BATCH = 512
_BYTE_LEVEL_SPACE = "Ġ"
# A space followed by Latin or Cyrillic letters that are normalized and lowercase to one character.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+$"
# The split pattern of tokenizers that mark word endings and drop whitespace.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The UTF-8 leading bytes of all whitespace and control characters.
_POSSIBLE_WHITESPACE_BYTES = bytes([*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
_PUNCTUATION = b",.;:!?"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return `doc_id` and `ids` for each input row: the text's token ids followed by `end_id`.

    There is no padding, truncation or other added token, so a null or empty text yields only
    `end_id`. Other columns are dropped. The tokenizer file is read only on the driver.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = WorkerSingleton(
        docs.sparkSession, _Encoder, Path(tokenizer_path).read_text("utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch[TEXT]):
                ids = encoder.get().encode(batch[TEXT][chunk])
                yield pa.record_batch({DOC_ID: batch[DOC_ID][chunk], IDS: ids})

    return (
        docs.select(
            F.col(DOC_ID).cast("long").alias(DOC_ID), sanitized_text().alias(TEXT)
        )
        .mapInArrow(encode_batches, f"{DOC_ID} long, {IDS} binary")
        .withColumn(IDS, F.concat(IDS, F.lit(struct.pack("<I", end_id))))
    )


def id_count(ids: Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def id_slice(ids: Column, start: Column, length: Column) -> Column:
    """Return `length` token ids from the zero-based index `start`."""
    width = ID_TYPE.itemsize
    return F.substring(
        ids, (start * width + 1).cast("int"), (length * width).cast("int")
    )


class WordBoundaries:
    """Finds the positions where a text can be split without changing its token ids.

    These are before the space or newline preceding a word, and between a letter and punctuation.
    This is proven safe only for the two common byte-level pre-tokenizers. Others get no splits.
    """

    def __init__(self, config: dict) -> None:
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self.is_safe = _splits_at_words(config) and not any(
            token.decode().isalpha() or set(token) & set(b" \n" + _PUNCTUATION)
            for token in added_tokens
        )
        self._starts_word = ~_byte_mask(
            _POSSIBLE_WHITESPACE_BYTES + bytes(token[0] for token in added_tokens)
        )
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._is_mark = _byte_mask(_PUNCTUATION).tobytes()

    def __call__(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which it is safe to split."""
        can_split = np.zeros(len(data), bool)
        if self.is_safe:
            space_indices = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            can_split[space_indices] = self._starts_word[data[space_indices + 1]]
            is_punctuation = np.frombuffer(
                data[1:].tobytes().translate(self._is_mark), bool
            )
            punctuation_indices = np.flatnonzero(is_punctuation) + 1
            can_split[punctuation_indices] = self._is_letter[
                data[punctuation_indices - 1]
            ]
        return can_split


class _Encoder:
    """Tokenizes each distinct word once, which is several times faster than encoding each text."""

    def __init__(self, content: str) -> None:
        tokenizer = _BatchTokenizer(content)
        self._cuts = tokenizer.cuts
        self._ids_of = WordCache(tokenizer.ids_of)

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = split_fragments(texts, self._cuts)
        ids, word_offsets = flatten_bytes(self._ids_of(words))
        return to_binary_array(ids, word_offsets[text_offsets])


class _BatchTokenizer:
    """Wraps a `Tokenizer` to encode many short texts in batches."""

    def __init__(self, content: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        config = json.loads(content)
        self.cuts = WordBoundaries(config)
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # Plain words can skip the regexes, which account for a third of the library's run time.
        keeps_spaces = isinstance(self._tokenizer.pre_tokenizer, ByteLevel)
        byte_level = ByteLevel(add_prefix_space=keeps_spaces, use_regex=False)
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        self._lowers = '"Lowercase"' in json.dumps(config["normalizer"])
        # Flag end-of-word tokens if the vocabulary marks them, and start-of-word tokens otherwise.
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._is_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, id_ in vocabulary.items():
            self._is_edge[id_] = (self._word_end or _BYTE_LEVEL_SPACE) in token

    def ids_of(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        is_plain = (
            np.array(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self.cuts.is_safe
        )
        chunks = [
            encode(subset[start : start + _WORDS_PER_BATCH])
            for encode, subset in (
                (self._one_by_one, words.filter(~is_plain)),
                (self._in_one_text, words.filter(is_plain)),
            )
            for start in range(0, len(subset), _WORDS_PER_BATCH)
        ]
        indices = (
            np.where(
                is_plain, (~is_plain).sum() + is_plain.cumsum(), (~is_plain).cumsum()
            )
            - 1
        )
        return pa.chunked_array(chunks, pa.binary()).combine_chunks().take(indices)

    def _in_one_text(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one text, then split the ids at each word's boundary token."""
        text = flatten_bytes(words)[0].tobytes().decode()
        ids = np.array(
            _ids(self._bare, [text.lower() if self._lowers else text])[0], ID_TYPE
        )
        boundaries = np.flatnonzero(self._is_edge[ids])
        if len(boundaries) != len(words):
            return self._one_by_one(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._word_end
            else np.append(boundaries, len(ids))
        )
        return to_binary_array(ids, offsets * ID_TYPE.itemsize)

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        ids = pa.array(
            _ids(self._tokenizer, words.to_pylist()), pa.large_list(pa.uint32())
        )
        return to_binary_array(
            np.array(ids.values, ID_TYPE), ids.offsets.to_numpy() * ID_TYPE.itemsize
        )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _splits_at_words(config: dict) -> bool:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def has_settings(step: dict, **settings: object) -> bool:
        return all(step.get(name) == value for name, value in settings.items())

    has_plain_tokens = all(
        has_settings(
            token, lstrip=False, rstrip=False, single_word=False, normalized=False
        )
        for token in config["added_tokens"]
    )
    normalizers = get_steps(config["normalizer"], "normalizers")
    *splitters, last_step = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    if not has_plain_tokens or not has_settings(
        last_step, type="ByteLevel", add_prefix_space=False
    ):
        return False
    if not splitters:
        return has_settings(last_step, use_regex=True) and not normalizers
    return all(
        has_settings(
            step,
            pattern={"Regex": _PRE_TOKENIZER_PATTERN},
            behavior="Removed",
            invert=True,
        )
        for step in splitters
    ) and all(
        step["type"] in ("NFC", "Lowercase")
        or has_settings(step, pattern={"Regex": r"\s+"}, content=" ")
        for step in normalizers
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
