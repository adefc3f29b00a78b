"""Canonical, length-limited Huffman coding for batches of documents."""

from __future__ import annotations

import numpy as np

from tastemill.llm.tasks import cumulative_offsets

# The decoder reads 32 bits from a byte boundary, and a code may begin at that byte's last bit.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` with the package-merge algorithm."""
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} ids cannot have codes of at most {max_bits} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    frequency_order = np.argsort(counts, kind="stable")
    leaves = counts[frequency_order]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[frequency_order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalHuffmanCode:
    """A Huffman codec built from code lengths, with codes assigned by length and then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids = ids[order]
        lengths = lengths[order].astype(np.int64)
        self._width = int(lengths.max(initial=1))
        spans = 1 << (self._width - lengths)
        # Decoding tables, indexed by the next `_width` bits. A code fills every entry it prefixes.
        self._id_at = np.repeat(ids, spans).astype(np.uint32)
        self._length_at = np.repeat(lengths, spans).astype(np.uint8)
        # Encoding tables, indexed by id. Codes are left-aligned in 64 bits.
        self._length_of = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._code_of = np.zeros(ids.max(initial=0) + 1, np.uint64)
        self._length_of[ids] = lengths
        self._code_of[ids] = cumulative_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the slices of `ids` delimited by `offsets`, MSB first, each padded to whole bytes.

        Returns the encoded bytes, the byte offsets delimiting the slices, and each id's start bit.
        """
        ids = ids.astype(np.intp)
        unpadded_offsets = cumulative_offsets(self._length_of[ids])
        byte_offsets = cumulative_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        padding = (8 * byte_offsets - unpadded_offsets[offsets])[:-1]
        start_bits = unpadded_offsets[:-1] + np.repeat(padding, np.diff(offsets))

        # Merge codes starting in the same 32-bit word into 64 bits. Overflow goes to the next word.
        word_idx = start_bits >> 5
        group_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
        shifted = self._code_of[ids] >> (start_bits & 31).view(np.uint64)
        merged = np.bitwise_or.reduceat(shifted, group_starts)
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_idx[group_starts]] = merged >> 32
        words[word_idx[group_starts] + 1] |= merged.astype(np.uint32)
        return words.astype(">u4").view(np.uint8), byte_offsets, start_bits

    def decode(
        self, data: np.ndarray, start_bits: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that begin at `start_bits` and contain `counts` ids each.

        Blocks are independent, so decoding is vectorized across them, with one lookup per id.
        """
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        words = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
        ids = np.empty((counts.max(initial=0), len(start_bits)), np.uint32)
        pos = start_bits.astype(np.int64)
        mask = (1 << self._width) - 1
        for step_ids in ids:
            lookahead = (
                words.take(pos >> 3, mode="clip") >> (32 - self._width - (pos & 7))
            ) & mask
            step_ids[:] = self._id_at[lookahead]
            pos += self._length_at[lookahead]
        return ids.T[np.arange(len(ids)) < counts[:, None]]
