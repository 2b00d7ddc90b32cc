"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from txnrisk.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    mark_run_starts,
    lengths_to_offsets,
)

# The GPT-2 pre-tokenization regex, and the English contractions it splits into separate pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class PreTokenizer:
    """Splits texts into regex matches. `SPLIT_PATTERN` uses a vectorized fast path based on character classes."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        all_chars = (
            np.arange(len(self._classes), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for class_id, class_pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
        ):
            for match in regex.finditer(class_pattern, all_chars):
                self._classes[match.start() : match.end()] = class_id

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it. Texts must be non-null."""
        if self._pattern.pattern != SPLIT_PATTERN:
            token_lists = [
                [match[0] for match in self._pattern.finditer(text) if match[0]]
                for text in texts.to_pylist()
            ]
            flat_tokens = pa.array(
                [token for tokens in token_lists for token in tokens], pa.large_binary()
            )
            return flat_tokens, lengths_to_offsets(
                [len(tokens) for tokens in token_lists]
            )

        data, offsets = to_byte_buffer(texts)
        is_char_start = data >> 6 != 0b10
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        is_start[:-1][is_char_start] = self._piece_starts(
            code_points, is_start[:-1][is_char_start]
        )
        starts = np.flatnonzero(is_start)
        return from_byte_buffer(data, starts), starts.searchsorted(offsets)

    def _piece_starts(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        classes = self._classes[code_points]
        is_start = mark_run_starts(classes) | is_text_start
        is_space = classes == _SPACE
        # The last whitespace character before non-whitespace starts a new pre-token. A space prefixes what follows.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:]
        is_start[:-1] |= is_last_space
        is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            ends = matches + len(suffix) + 1
            is_start[matches + 1], is_start[ends[ends < len(code_points)]] = False, True
        return is_start
