"""Split texts into the words (pre-tokens) that a byte-level BPE tokenizer encodes independently.

This is a vectorized equivalent of ``'s|'t|'re|'ve|'m|'ll|'d| ?L+| ?N+| ?O+|S+(?!not S)|S+`` for
letters L, numbers N, whitespace S and other characters O, applied to a whole chunk at a time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from quayside.llm.arrays import (
    code_point_offsets,
    slice_bytes,
    concat_ranges,
    get_utf8_buffers,
)

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    relevant_chars = normalizers.Replace(Regex(r"[^\p{L}\p{N}\s]+"), "").normalize_str(
        all_chars
    )
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            relevant_chars
        )
        classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


@dataclass(frozen=True)
class Pretokenizer:
    """Splits texts into words. ``special`` tokens are separate words wherever they occur."""

    classes: np.ndarray
    special: Sequence[bytes]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the bytes of all words and the n + 1 word offsets that delimit the n texts."""
        data, offsets = get_utf8_buffers(texts)
        char_offsets = code_point_offsets(data)
        special_starts, special_ends = np.searchsorted(
            char_offsets, self._special_spans(data, offsets)
        )
        is_boundary = np.zeros(len(char_offsets) + 2, bool)
        for boundaries in (
            np.searchsorted(char_offsets, offsets),
            special_starts,
            special_ends,
        ):
            is_boundary[boundaries] = True

        code_points = np.frombuffer(
            (data.tobytes().decode() + "\0\0\0").encode("utf-32-le"), "<u4"
        )
        is_word_start = self._word_starts(code_points, is_boundary)
        is_word_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        word_offsets = char_offsets[is_word_start[: len(char_offsets)]]
        return slice_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, spans = data.tobytes(), []
        if any(token in text for token in self.special):
            longest_first = sorted(self.special, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in zip(offsets, offsets[1:]):
                spans += [match.span() for match in pattern.finditer(text, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts. No rule crosses a text or special-token boundary."""
        classes = self.classes[code_points]
        is_word_start = is_boundary.copy()
        is_word_start[1:] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If it is " ", it prefixes the word.
        is_last_space = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:]
        )
        is_word_start[:-1] |= is_last_space
        is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        return is_word_start
