"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fevertrace.llm.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SPACE_BYTE = ord(" ")
LANE_BYTES = 8
LANE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(LANE_BYTES + 1)], np.uint64)


def build_translation_table(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z and maps non-matching bytes to spaces."""
    lowered = [bytes([value]).lower() for value in range(256)]
    return b"".join(
        byte if re.fullmatch(word_byte_pattern, byte) else b" " for byte in lowered
    )


# Splits on ASCII whitespace.
WHITESPACE_SPLIT_TABLE = build_translation_table(rb"[^\x20\x09-\x0D]")
# Splits on any non-alphanumeric ASCII character.
ALPHANUMERIC_TABLE = build_translation_table(rb"[a-z0-9\x80-\xFF]")


def concat_texts(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes of all texts, each followed by a space, and the text offsets.

    Nulls are treated as empty texts.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    data = terminated.buffers()[2][: offsets[-1]].to_pybytes().translate(table)
    return np.frombuffer(data, np.uint8), offsets


def collapse_spaces_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask that keeps each word and exactly one trailing space."""
    mask = data != SPACE_BYTE
    mask[1:] |= mask[:-1].copy()
    return mask


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with each word stored as a byte range of ``data``.

    Text ``i`` starts at word ``offsets[i]`` and at byte ``text_starts[i]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes) -> "Words":
        """Tokenise texts, splitting on the bytes that the translation table maps to spaces."""
        data, text_starts = concat_texts(texts, table)
        boundaries = np.flatnonzero(np.diff(data != SPACE_BYTE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def squeezed(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by one space, and their byte offsets in the result."""
        collapsed = self.data[collapse_spaces_mask(self.data)]
        return collapsed.tobytes(), lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, reading its bytes in 8-byte lanes."""
        padded = np.concatenate([self.data, np.zeros(LANE_BYTES, np.uint8)])
        lane_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_lanes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return lane_view[starts] & LANE_MASKS[np.minimum(ends - starts, LANE_BYTES)]

        lengths = self.ends - self.starts
        hashes = mix64(read_lanes(self.starts, self.ends)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > LANE_BYTES)
        n_extra_lanes = (lengths[long_words] - 1) // LANE_BYTES
        word_idx = np.repeat(long_words, n_extra_lanes)
        lane_idx = concat_ranges(1, n_extra_lanes)
        extra_lanes = read_lanes(
            self.starts[word_idx] + lane_idx * LANE_BYTES, self.ends[word_idx]
        )
        lane_hashes = mix64(mix64(extra_lanes) + lane_idx.view(np.uint64))
        hashes[long_words] += list_sums(lane_hashes, lengths_to_offsets(n_extra_lanes))
        return mix64(hashes)


def iter_window_hashes(
    hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length up to ``max_length`` with the rolling hashes of that length."""
    windows = hashes
    yield 1, windows
    for length in range(2, max_length + 1):
        windows = windows[:-1] * GOLDEN_RATIO_64 + hashes[length - 1 :]
        yield length, windows


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, in order, and their offsets.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    lengths = np.minimum(words.counts, width)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    offsets = lengths_to_offsets(n_shingles)
    shingle_hashes = np.empty(offsets[-1], np.uint64)
    for length, windows in iter_window_hashes(words.hashes(), width):
        text_idx = np.flatnonzero(lengths == length)
        shingle_starts = concat_ranges(words.offsets[text_idx], n_shingles[text_idx])
        shingle_hashes[concat_ranges(offsets[text_idx], n_shingles[text_idx])] = (
            windows[shingle_starts]
        )
    return shingle_hashes, offsets
