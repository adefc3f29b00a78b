"""Count byte-pair encoding (BPE) tokens without materializing them.

A word starts as a linked list of symbols. A heap holds every adjacent pair that the vocabulary can
merge, and the lowest-ranked pair is merged until none is left. Each merge removes one symbol, so
the count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastemill.llm.documents import sanitized_text
from tastemill.llm.tasks import (
    WordCache,
    WorkerSingleton,
    bounded_slices,
    split_fragments,
    limit_arrow_batch_size,
    cumulative_offsets,
)
from tastemill.llm.tokenizing import WordBoundaries

# SentencePiece represents a space as this character. It is mapped back to a one-byte space here.
_SPACE_MARK = "▁"
_PROBE_INTERVAL = 64


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count with no special tokens added.

    The file must be a SentencePiece `.model` with byte fallback or a byte-level `tokenizers`
    `.json`. Any other model raises `ValueError`. Texts are split at boundaries that no merge can
    cross, and each worker keeps a bounded cache of per-word token counts.

    A null or empty text has 0 tokens. Rows are processed independently, without a shuffle.
    """
    bpe_class = {".model": _SentencePieceBpe, ".json": _ByteLevelBpe}.get(
        Path(tokenizer_path).suffix
    )
    if bpe_class is None:
        raise ValueError(f"{tokenizer_path} is neither a .model nor a .json file")
    content = Path(tokenizer_path).read_bytes()
    if not bpe_class(content).is_supported():
        raise ValueError(
            f"{tokenizer_path} is no plain byte-pair model that covers all bytes"
        )

    def build_counter(
        model: bytes,
    ) -> tuple[_SentencePieceBpe | _ByteLevelBpe, WordCache]:
        bpe = bpe_class(model)

        def count_word_tokens(words: pa.Array) -> pa.Array:
            return pa.array(
                map(bpe.count, words.cast(pa.string()).to_pylist()), pa.int64()
            )

        return bpe, WordCache(count_word_tokens)

    limit_arrow_batch_size(docs.sparkSession)
    counter = WorkerSingleton(docs.sparkSession, build_counter, content)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        bpe, count_cache = counter.get()
        totals = np.zeros(len(texts), np.int64)
        for chunk in bounded_slices(texts):
            words, offsets = split_fragments(bpe.prepare(texts[chunk]), bpe.may_cut)
            totals[chunk] = np.diff(
                cumulative_offsets(count_cache(words).to_numpy())[offsets]
            )
        return pa.array(totals)

    return docs.withColumn("n_tokens", count_tokens(sanitized_text()))


def count_merges(
    symbols: list[str], ranks: Mapping[str, float], separator: str = ""
) -> int:
    """Merge `symbols` in place, lowest rank first and leftmost on ties, and return the merge count.

    Each key in `ranks` is a pair of symbols joined by `separator`.
    """
    end, get_rank = len(symbols), ranks.get
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 1))
    pairs = enumerate(map(separator.join, pairwise(symbols)))
    heap = [
        (rank, left, pair)
        for left, pair in pairs
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, pair = heappop(heap)
        right = next_index[left]
        # An entry is stale if either of its symbols has been merged since it was pushed.
        if right == end or f"{symbols[left]}{separator}{symbols[right]}" != pair:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        previous = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following], next_index[right] = (
            following,
            left,
            end,
        )
        if previous >= 0:
            pair = f"{symbols[previous]}{separator}{merged}"
            if (rank := get_rank(pair)) is not None:
                heappush(heap, (rank, previous, pair))
        if following < end:
            pair = f"{merged}{separator}{symbols[following]}"
            if (rank := get_rank(pair)) is not None:
                heappush(heap, (rank, left, pair))
    return n_merges


class _SentencePieceBpe:
    """SentencePiece BPE: two symbols merge if they form a vocabulary piece, highest score first."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        self._is_plain = sum(map(processor.is_byte, ids)) == 256 and not any(
            map(processor.is_unused, ids)
        )
        self._ranks = {
            processor.id_to_piece(id_).replace(_SPACE_MARK, " "): -processor.get_score(
                id_
            )
            for id_ in ids
            if not any(is_special(id_) for is_special in special_checks)
        }
        # No merge can join two bytes that are never adjacent in any piece.
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._ranks for pair in pairwise(piece.encode())
        }:
            self._apart[pair] = False

    def is_supported(self) -> bool:
        """Check probe texts, as the library exposes neither model type nor user-defined pieces."""
        pieces = list(self._ranks)
        probes = [piece for piece in pieces if self._ranks[piece] == 0]
        probes.append("".join(pieces[::_PROBE_INTERVAL]))
        return self._is_plain and all(
            self.count(self._normalized(text)) == len(self._library.encode(text))
            for text in probes
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._normalized, texts.to_pylist()), pa.large_string())

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._apart.ravel()[(np.roll(data, 1).astype(np.uint16) << 8) | data]

    def count(self, word: str) -> int:
        # An out-of-vocabulary character falls back to one symbol per byte.
        n_extra_bytes = sum(
            len(char.encode()) - 1 for char in word if char not in self._ranks
        )
        return len(word) + n_extra_bytes - count_merges(list(word), self._ranks)

    def _normalized(self, text: str) -> str:
        return self._library.normalize(text).replace(_SPACE_MARK, " ")


class _ByteLevelBpe:
    """Byte-level BPE from `tokenizers`: each word's bytes are merged by a ranked list of pairs."""

    def __init__(self, model: bytes) -> None:
        config = json.loads(model)
        self.may_cut = WordBoundaries(config)
        self._library = Tokenizer.from_buffer(model)
        self._is_plain = self._plain(config)
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._ranks = {
            pair if isinstance(pair, str) else " ".join(pair): rank
            for rank, pair in enumerate(config["model"].get("merges", ()))
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def is_supported(self) -> bool:
        return self._is_plain

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def count(self, fragment: str) -> int:
        parts = self._added.split(fragment)
        words = [symbols for part in parts for symbols in self._words(part)]
        n_symbols = sum(map(len, words)) + len(parts) - 1
        return n_symbols - sum(
            count_merges(symbols, self._ranks, " ") for symbols in words
        )

    def _words(self, text: str) -> Iterator[list[str]]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text):
            yield [*word[:-1], word[-1] + self._word_end]

    @staticmethod
    def _plain(config: dict) -> bool:
        model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        token_options = ("lstrip", "rstrip", "single_word", "normalized")
        return (
            config["model"].get("type") == "BPE"
            and '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
            and not any(map(config["model"].get, model_options))
            and not any(
                token[name]
                for token in config["added_tokens"]
                for name in token_options
            )
        )
