"""Batch text encoding with the `tokenizers` library."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txnrisk.llm.arrays import to_byte_buffer, split_words

_MAX_CACHED_WORDS = 750_000
_MAX_CACHED_WORD_LENGTH = 32
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = '.,;:!?")#$%&*'


class WordCache:
    """Caches the packed token ids of words and calls `encode` only on cache misses."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._encode, self._known = encode, {}

    def packed(self, words: pa.Array) -> pa.LargeBinaryArray:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        dict_encoded = words.dictionary_encode()
        vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, vocabulary))
        missing_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        missing_words = [vocabulary[i] for i in missing_indices]
        for i, word, ids in zip(
            missing_indices, missing_words, self._encode(missing_words)
        ):
            packed_ids[i] = ids
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word] = ids
        return pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)


class TextEncoder:
    """Encodes texts into packed token ids.

    With `by_word`, each distinct word is tokenized only once. Use it for tokenizers that discard whitespace.
    """

    def __init__(self, by_word: bool, dtype: str, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._dtype = np.dtype(dtype)
        self._words, self._stems = WordCache(self._packed), WordCache(self._merged)
        self._spellings = self._letter_spellings() if by_word else None
        probes = [
            _LATIN_LETTERS,
            f"camelCase{_PUNCTUATION}",
            *(f"Word{mark}" for mark in _PUNCTUATION),
        ]
        if self._packed_words(pa.array(probes)).to_pylist() != list(
            self._packed(probes)
        ):
            self._spellings = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if not self._by_word:
            return self._unpacked(
                pa.array(self._packed(texts.to_pylist()), pa.large_binary())
            )
        vocabulary, word_indices, word_offsets = split_words(texts)
        ids, offsets = self._unpacked(self._packed_words(vocabulary).take(word_indices))
        return ids, offsets[word_offsets]

    def _packed_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode words. Plain words (letters, then optional punctuation) reuse the ids of their lowercased stem."""
        if not self._spellings:
            return self._words.packed(words)
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, f"^[{_LATIN_LETTERS}]+$")
        stem_ids = self._stems.packed(pc.if_else(is_plain, pc.ascii_lower(stems), ""))
        remainder_ids = self._words.packed(
            pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), words)
        )
        return pc.binary_join_element_wise(
            stem_ids, remainder_ids, pa.scalar(b"", pa.large_binary())
        )

    def _letter_spellings(self) -> dict[int, str] | None:
        """Build a translation table from each letter to its normalised, pre-tokenized form.

        Normalisation and pre-tokenization dominate the tokenizer's run time, and the table lets plain words skip both.
        Returns None if the tokenizer lacks either step, is case-sensitive, or has an added token that looks like a
        plain word.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_token_chars = [
            set(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(
                map(set(_LATIN_LETTERS + _PUNCTUATION).issuperset, added_token_chars)
            )
        ):
            return None
        char_map = {
            letter: "".join(
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(letter)
                )
            )
            for letter in _LATIN_LETTERS
        }
        is_case_insensitive = all(
            mapped == char_map[letter.lower()] for letter, mapped in char_map.items()
        )
        return str.maketrans(char_map) if is_case_insensitive else None

    def _merged(self, stems: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        for stem in stems:
            yield (
                self._pack(
                    [token.id for token in tokenize(stem.translate(self._spellings))]
                )
                if stem
                else b""
            )

    def _packed(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 256):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            ):
                yield self._pack(encoding.ids)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._dtype.char}", *ids)

    def _unpacked(self, packed: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(packed)
        return data.view(self._dtype), offsets // self._dtype.itemsize


def ignores_white_space(tokenizer_json: str) -> bool:
    probe = pa.array([" One two,  three's\tfour\n\n5 6\x0b\x0c\r\n( été ) "])
    full_text_ids, per_word_ids = (
        TextEncoder(by_word, "<u4", tokenizer_json).encode(probe)[0]
        for by_word in (False, True)
    )
    return np.array_equal(full_text_ids, per_word_ids)
