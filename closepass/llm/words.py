"""Words of a block of texts, without a Python string for each."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closepass.llm.texts import PrefixHash, flat_texts

_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """The different words of a block of texts and where they occur."""

    data: np.ndarray
    start: np.ndarray  # of each different word
    end: np.ndarray
    word: np.ndarray  # of each occurrence, in order of the text
    text: np.ndarray
    hash: np.ndarray  # of each different word


def read_words(texts: pa.Array, lower: Callable[[pa.Array], pa.Array] = pc.utf8_lower) -> tuple[Words, int]:
    """Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case as ``lower`` has it."""
    data, offsets = flat_texts(lower(texts))
    # A blank before and after, and between texts, marks where words begin and end.
    padded = np.full(len(data) + len(offsets) + 1, 0x20, np.uint8)
    at = np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    padded[at] = np.where(_WORD_BYTE[data], data, 0x20)
    inside = np.concatenate([[False], padded != 0x20, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(offsets[1:] + np.arange(1, len(offsets)), start, "right")
    hashes = PrefixHash(padded).of(start, end)
    different, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    return Words(padded, start[first], end[first], word, text, different), len(offsets) - 1
