"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B), tracking token bytes."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnrisk.llm.arrays import from_byte_buffer, to_byte_buffer, lengths_to_offsets
from txnrisk.llm.text_encoder import WordCache

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + i: byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_PROBE_TEXTS = [
    " One two,  three's.\tfour...\n\n5,6 \n (été à  l'eau).\r\nx.y, <s> 한국 어 ",
    "a",
    "\n",
]


class TokenBatch(NamedTuple):
    """One tokenizer's concatenated token ids for a batch of texts, with the offset of each text."""

    ids: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> TokenBatch:
        lengths = np.diff(self.offsets)
        return (
            self
            if mask.all()
            else TokenBatch(
                self.ids[mask.repeat(lengths)], lengths_to_offsets(lengths * mask)
            )
        )


class TokenizerPair:
    """Runs both tokenizers once per distinct word, splitting texts at boundaries that no token of either can span."""

    def __init__(self, definitions: tuple[str, bytes]) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(definitions[0])
        self._b = SentencePieceProcessor(model_proto=definitions[1])
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        vocabs = [
            [
                self._a.id_to_token(n).translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                for n in range(self._a.get_vocab_size())
            ],
            [self._piece_bytes(token_id) for token_id in range(len(self._b))],
        ]
        self._spellings = [pa.array(vocab, pa.large_binary()) for vocab in vocabs]
        self.lengths = [pc.binary_length(vocab).to_numpy() for vocab in self._spellings]
        self._words, self._line_ids = WordCache(self._packed), len(self._b.encode("\n"))

        self._may_cut = _build_split_table(vocabs[1])
        probes = _prepend_space(pa.array(_PROBE_TEXTS))
        by_word = self._tokens(*self._cut(probes))
        by_text = self._tokens(probes, np.arange(len(probes) + 1))
        if not all(
            np.array_equal(actual.ids, expected.ids)
            for actual, expected in zip(by_word, by_text)
        ):
            self._may_cut[:] = False

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Encode each space-prefixed text with A and B. It gets no tokens if null, empty or either round trip fails."""
        prefixed_texts = _prepend_space(texts)
        batches, is_valid = (
            self._tokens(*self._cut(prefixed_texts)),
            pc.binary_length(prefixed_texts).to_numpy() > 1,
        )
        for (ids, offsets), vocab in zip(batches, self._spellings):
            data, token_offsets = to_byte_buffer(vocab.take(ids))
            is_valid &= pc.equal(
                from_byte_buffer(data, token_offsets[offsets]), prefixed_texts
            ).to_numpy(zero_copy_only=False)
        return [batch.only(is_valid) for batch in batches]

    def _cut(self, prefixed_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping leading separators, and return the words and each text's word offset."""
        data, offsets = to_byte_buffer(prefixed_texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        # All non-ASCII whitespace starts with one of these lead bytes, and a space after it may continue the token.
        is_start[2:] &= data[:-1] != 0xC2
        is_start[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return from_byte_buffer(data, starts), starts.searchsorted(offsets)

    def _tokens(self, words: pa.Array, word_offsets: np.ndarray) -> list[TokenBatch]:
        data, offsets = to_byte_buffer(self._words.packed(words))
        ids = data.view(np.int32)
        offsets = offsets[word_offsets] // 4
        a_idx = np.flatnonzero(ids >= 0)
        b_idx = np.flatnonzero(ids < 0)
        return [
            TokenBatch(ids.take(a_idx), a_idx.searchsorted(offsets)),
            TokenBatch(~ids.take(b_idx), b_idx.searchsorted(offsets)),
        ]

    def _packed(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's packed token ids: those from A, then the bitwise complements of those from B."""
        texts = [word.decode(errors="replace") for word in words]
        # B prepends a space to every input, so words without a leading space are encoded after a newline instead.
        space_flags = [text[0] == " " and len(text) > 1 for text in texts]
        b_encodings = self._b.encode(
            [
                text[1:] if has_space else f"\n{text}"
                for text, has_space in zip(texts, space_flags)
            ],
            num_threads=1,
        )
        for a_encoding, b_ids, has_space in zip(
            self._a.encode_batch_fast(texts, add_special_tokens=False),
            b_encodings,
            space_flags,
        ):
            yield array(
                "i",
                a_encoding.ids
                + [
                    ~token_id
                    for token_id in b_ids[0 if has_space else self._line_ids :]
                ],
            ).tobytes()

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )


def _prepend_space(texts: pa.Array) -> pa.Array:
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    return pc.binary_join_element_wise(
        space, texts.cast(pa.large_binary()).fill_null(empty), empty
    )


def _build_split_table(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that A's split pattern always separates and no piece of B contains."""
    can_split = np.zeros((256, 256), bool)
    can_split[0x21:, list(b" \n")] = True
    can_split[
        np.ix_([byte for byte in range(128) if chr(byte).isalnum()], list(b".,"))
    ] = True
    piece_bigrams = np.array(
        [pair for piece in pieces for pair in zip(piece, piece[1:])], int
    ).reshape(-1, 2)
    can_split[*piece_bigrams.T] = False
    return can_split.ravel() & (ord("\n") not in piece_bigrams)
