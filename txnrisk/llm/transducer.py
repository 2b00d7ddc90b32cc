"""State machines for byte-level BPE: a transducer that emits tokens and a streaming UTF-8 decoder."""

from __future__ import annotations

import math
import struct
from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.arrays import from_byte_buffer, to_byte_buffer

# Pending tokens that have not been emitted yet. The last one may still be extended.
Path = tuple[bytes, ...]

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
_END_SYMBOL = 256
_NUM_SYMBOLS = 257
_MAX_LOCKSTEP_LENGTH = 64


class MergeTransducer:
    """Encodes bytes in a single left-to-right pass, with the same output as lowest-rank-first BPE merging.

    A token sequence is the encoding of its bytes if and only if no merge would span two adjacent tokens. This defines a
    nondeterministic automaton, which is determinised lazily: a state is the set of candidate paths, and an arc emits
    their common prefix. The output delay depends on the vocabulary, not on the input.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 500_000) -> None:
        self._ranks = ranks
        self._max_arcs = max_arcs
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._prefixes = {
            prefix: prefix
            for token in ranks
            for end in range(len(token))
            if (prefix := token[: end + 1])
        }
        self._histories: dict[bytes, list[tuple[float, bytes, bytes]] | None] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return the token ids of one piece as little-endian 32-bit integers."""
        if piece in self._ranks and self._history(piece) is None:
            # This token is unreachable through merges, but can still match a whole piece.
            return self._packed((piece,))
        state, output = 0, []
        for symbol in (*piece, _END_SYMBOL):
            try:
                emitted, state = self._arcs[state + symbol]
            except KeyError:
                emitted, state = self._add_arc(state + symbol)
                (state,) = self._make_room([state])
            output.append(emitted)
        return b"".join(output)

    def encode_all(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode a batch of pieces in lockstep, so each distinct arc is looked up once per step."""
        data, offsets = to_byte_buffer(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_SYMBOL)
        symbol_offsets = offsets + np.arange(len(offsets))
        is_unbatched = (np.diff(offsets) > _MAX_LOCKSTEP_LENGTH) | pc.is_in(
            pieces, self._tokens
        ).to_numpy(zero_copy_only=False)
        outputs = [b"", *map(self.encode, pieces.filter(is_unbatched).to_pylist())]
        output_idx = np.zeros(len(symbols), np.int32)
        output_idx[symbol_offsets[:-1][is_unbatched]] = np.arange(1, len(outputs))

        positions = symbol_offsets[:-1][~is_unbatched]
        states = np.zeros(len(positions), np.int64)
        while len(positions):
            arc_keys, is_active = (
                pa.array(states + symbols[positions]).dictionary_encode(),
                symbols[positions] != _END_SYMBOL,
            )
            get_cached_arc, arc_idx = self._arcs.get, arc_keys.indices.to_numpy()
            arcs = [
                get_cached_arc(key) or self._add_arc(key)
                for key in arc_keys.dictionary.to_numpy().tolist()
            ]
            output_idx[positions] = len(outputs) + arc_idx
            outputs += [emitted for emitted, _ in arcs]
            targets = np.array(self._make_room([target for _, target in arcs]))
            positions = positions[is_active] + 1
            states = targets[arc_idx[is_active]]
        ids, output_offsets = to_byte_buffer(
            pa.array(outputs, pa.large_binary()).take(output_idx)
        )
        return from_byte_buffer(ids, output_offsets[symbol_offsets])

    def _forget(self) -> None:
        # State ids are multiples of the alphabet size, so `state + symbol` is a unique arc key.
        self._arcs: dict[int, tuple[bytes, int]] = {}
        self._numbers: dict[bytes, int] = {b"": 0}
        self._states: list[tuple[Path, ...]] = [((),)]

    def _make_room(self, states: list[int]) -> list[int]:
        """If the arc cache is full, clear it and retain only `states`. Return their ids, which may have changed."""
        if len(self._arcs) < self._max_arcs:
            return states
        retained_states = [self._states[state // _NUM_SYMBOLS] for state in states]
        self._forget()
        return list(map(self._state_of, retained_states))

    def _add_arc(self, arc_key: int) -> tuple[bytes, int]:
        state_idx, symbol = divmod(arc_key, _NUM_SYMBOLS)
        source_paths = self._states[state_idx]
        if symbol == _END_SYMBOL:
            arc = self._packed(source_paths[0]), 0
        else:
            byte = bytes((symbol,))
            paths = [
                (*path[:-1], extended)
                for path in source_paths
                if path and (extended := self._prefixes.get(path[-1] + byte))
            ]
            paths.append((*source_paths[0], self._prefixes[byte]))
            common_prefix = commonprefix([path[:-1] for path in paths])
            arc = self._packed(common_prefix), self._state_of(
                [path[len(common_prefix) :] for path in paths]
            )
        self._arcs[arc_key] = arc
        return arc

    def _state_of(self, paths: Sequence[Path]) -> int:
        """Get or create the state for these candidate paths. Its first path is the encoding if the piece ends here."""
        pending = b"".join(paths[0])
        if pending not in self._numbers:
            accepting_path = next(path for path in paths if self._may_end(path))
            self._numbers[pending] = len(self._states) * _NUM_SYMBOLS
            self._states.append(
                (
                    accepting_path,
                    *(path for path in paths if path is not accepting_path),
                )
            )
        return self._numbers[pending]

    def _may_end(self, path: Path) -> bool:
        """Check that the last part is a token and that no merge spans it and the previous token when both are replayed."""
        if path[-1] not in self._ranks or not (right := self._history(path[-1])):
            return False
        if len(path) == 1:
            return True
        left = self._history(path[-2])
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = (
                left[left_step],
                right[right_step],
            )
            boundary_rank = self._ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _history(self, token: bytes) -> list[tuple[float, bytes, bytes]] | None:
        """Return a token's merge steps as (next merge rank, first part, last part), or None if merges cannot form it."""
        if token not in self._histories:
            parts = [token[i : i + 1] for i in range(len(token))]
            steps = []
            while not steps or steps[-1][0] < math.inf:
                merges = (
                    (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                    for i in range(len(parts) - 1)
                )
                rank, i = min(merges, default=(math.inf, 0))
                steps.append((rank, parts[0], parts[-1]))
                if rank < math.inf:
                    parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._histories[token] = steps if len(parts) == 1 else None
        return self._histories[token]

    def _packed(self, tokens: Path) -> bytes:
        return struct.pack(f"<{len(tokens)}i", *map(self._ranks.__getitem__, tokens))


# Well-formed UTF-8 sequences: lead byte range, second byte range and sequence length.
_UTF8_SEQUENCES = (
    (0xC2, 0xDF, 0x80, 0xBF, 2),
    (0xE0, 0xE0, 0xA0, 0xBF, 3),
    (0xE1, 0xEC, 0x80, 0xBF, 3),
    (0xED, 0xED, 0x80, 0x9F, 3),
    (0xEE, 0xEF, 0x80, 0xBF, 3),
    (0xF0, 0xF0, 0x90, 0xBF, 4),
    (0xF1, 0xF3, 0x80, 0xBF, 4),
    (0xF4, 0xF4, 0x80, 0x8F, 4),
)
# A state is the number of remaining continuation bytes and the valid range of the next one.
_INITIAL_STATE = (0, 0, 0)
_STATE_BY_LEAD_BYTE = {
    byte: (length - 1, low, high)
    for first, last, low, high, length in _UTF8_SEQUENCES
    for byte in range(first, last + 1)
}


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, buffering an incomplete trailing character. Ill-formed bytes become U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        data = self._held + chunk
        (remaining, low, high), n_pending = _INITIAL_STATE, 0
        # UTF-8 is self-synchronising, so the last three bytes determine the final state.
        for byte in data[-3:]:
            if remaining and low <= byte <= high:
                remaining = remaining - 1
                low = 0x80
                high = 0xBF
                n_pending = n_pending + 1
            else:
                (remaining, low, high), n_pending = (
                    _STATE_BY_LEAD_BYTE.get(byte, _INITIAL_STATE),
                    1,
                )
        end = len(data) - (n_pending if remaining else 0)
        self._held = data[end:]
        return data[:end].decode(errors="replace")

    def close(self) -> str:
        pending, self._held = self._held, b""
        return "�" if pending else ""
