"""Block format for token files: token ids compressed by an adaptive context-mixing range coder.

Three predictions are mixed for every id. Order 0 uses the frequencies of all ids seen so far.
Orders 1 and 2 predict the id that usually followed the previous one and two ids, respectively. The
mixing weights are learned from the hit rate of earlier predictions with the same confidence.

A block is split into lanes of consecutive ids that advance in lockstep, so each step takes only a
few vectorized operations. Each lane has its own range coder, and all lanes update one shared model
that is reset for each block.

The layout is little-endian: the header defined below, a 16-bit word count per lane, then each
lane's 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from fareloom.llm.arrays import lengths_to_offsets

# Magic, CRC-32 of all subsequent bytes, CRC-32 of the ids as uint32, vocabulary size, id count.
_HEADER = struct.Struct("<4sIIIQ")
_MAGIC = b"FLT1"
_CHECKSUM_START_OFFSET = 8
_IDS_PER_LANE = 512

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
MAX_VOCABULARY_SIZE = 1 << (_FREQUENCY_BITS - 1)
_ORDER_2_SLOTS = 1 << 17

# A lane's range stays between 2**31 and 2**63, leaving the top bit of ``low`` free for a carry.
_FULL_RANGE = np.uint64(1 << 63)
_LEAST_RANGE = np.uint64(1 << 31)
_ONE = np.uint64(1)
_31 = np.uint64(31)
_32 = np.uint64(32)


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixer:
    """Adaptive model. The encoder and decoder both call ``predict`` then ``learn`` at each step."""

    def __init__(self, vocab_size: int, n_lanes: int) -> None:
        self._counts = np.zeros(vocab_size, np.int64)
        # One entry per context, packed as predicted id * 4 + confidence (0 to 3).
        self._table = np.zeros(_ORDER_2_SLOTS + vocab_size, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        # Hit counts per mixer state: neither prediction, order 1 only, order 2 only, both.
        self._outcomes = np.tile([4, 0, 0, 1], (32, 1))
        self._unseen: list[tuple[np.ndarray, np.ndarray]] = []
        self._step = 0

    def _refresh(self) -> None:
        """Update the order-0 frequencies and mixing weights, using integer math for portability."""
        if self._unseen:
            ids, outcomes = map(np.concatenate, zip(*self._unseen))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(outcomes, minlength=128).reshape(32, 4)
            self._unseen = []
        smoothed = 32 * self._counts + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - len(smoothed)
        self._frequencies = (1 + smoothed * remaining_mass // smoothed.sum()).astype(
            np.int32
        )
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_at = None
        hit_counts = 2 * self._outcomes.T[1:3] + self._outcomes.T[3]
        weights = (
            hit_counts * ((1 << _WEIGHT_BITS) - 1) // (2 * self._outcomes.sum(axis=1))
        )
        order0_weight = (1 << _WEIGHT_BITS) - weights.sum(axis=0)
        self._weights = np.vstack([weights << _FREQUENCY_BITS, order0_weight]).astype(
            np.int32
        )

    def predict(self) -> None:
        """Compute each lane's distribution: ``_scale`` times order 0, plus ``_mass`` per prediction."""
        if self._step & (self._step - 1) == 0:
            self._refresh()
        self._entries = self._table.take(self._contexts)
        self._guesses, self._trust = self._entries >> 2, (self._entries & 3).astype(
            np.int8
        )
        predictions_agree = (self._guesses[0] == self._guesses[1]).view(np.int8)
        self._situation = predictions_agree * 16 + self._trust[0] * 4 + self._trust[1]
        weights = self._weights.take(self._situation, axis=1)
        self._mass, self._scale = weights[:2], weights[2]

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracts the mass of the order-1 and order-2 predictions, then looks up the order-0 table.
        """
        if self._id_at is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = np.repeat(ids, self._frequencies)
        starts = self._scale * self._below.take(self._guesses)
        swapped = self._guesses[1] < self._guesses[0]
        starts[0] += self._mass[1] * swapped
        starts[1] += self._mass[0] * ~swapped
        mass_below = np.minimum(np.maximum(points - starts, 0), self._mass)
        return self._id_at.take(
            (points - mass_below[0] - mass_below[1]) // self._scale
        ).astype(np.int32)

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each of ``ids``, and update the model with them."""
        indices = ids.astype(np.intp)
        is_hit = self._guesses == ids
        mass_below = self._mass * (self._guesses < ids)
        hit_mass = self._mass * is_hit
        start = self._scale * self._below.take(indices) + mass_below[0] + mass_below[1]
        size = self._scale * self._frequencies.take(indices) + hit_mass[0] + hit_mass[1]

        # Confidence rises on a hit and falls on a miss; a miss at zero replaces the prediction.
        hits = is_hit.view(np.int8)
        confidence = np.minimum(self._trust + hits + hits - 1, 3)
        updated = self._entries + (confidence - self._trust)
        self._table[self._contexts.ravel()] = (
            updated + (confidence < 0) * ((ids << 2) - updated)
        ).ravel()
        self._unseen.append((indices, self._situation * 4 + hits[0] + hits[1] * 2))
        self._contexts[1] = (self._contexts[0] * 40503 + indices) & (_ORDER_2_SLOTS - 1)
        self._contexts[0] = indices + _ORDER_2_SLOTS
        self._step += 1
        return start.astype(np.uint64), size.astype(np.uint64)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` encoded as little-endian uint32."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps. The last lane is padded with id 0."""
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // max(n_lanes, 1))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ``ids`` as a block. Every id must be in ``[0, vocab_size)``."""
    if (
        vocab_size > MAX_VOCABULARY_SIZE
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocab_size
    ):
        raise ValueError(
            f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY_SIZE} entries"
        )
    n_lanes, n_steps = _get_lane_shape(len(ids))
    grid = np.pad(ids.astype(np.int32), (0, n_lanes * n_steps - len(ids))).reshape(
        n_lanes, n_steps
    )
    mixer = _ContextMixer(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, _FULL_RANGE)
    words = np.zeros((n_steps + 1, n_lanes), np.uint64)
    write_pos = np.arange(n_lanes)
    for column in np.ascontiguousarray(grid.T):
        mixer.predict()
        start, size = mixer.learn(column)
        unit = span >> _TOTAL_BITS
        low += unit * start
        span = unit * size
        renorm_lanes = np.flatnonzero(span < _LEAST_RANGE)
        renorm_low = low[renorm_lanes]
        pos = write_pos[renorm_lanes]
        words.ravel()[pos] = renorm_low >> _31
        write_pos[renorm_lanes] = pos + n_lanes
        low[renorm_lanes] = (renorm_low & (_LEAST_RANGE - _ONE)) << _32
        span[renorm_lanes] <<= _32
    words.put(write_pos, (low + _LEAST_RANGE - _ONE) >> _31)
    n_words = write_pos // max(n_lanes, 1) + 1
    words = words[: n_words.max(initial=0)]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _32
    stream = words.astype("<u4").T[np.arange(len(words)) < n_words[:, None]]

    header_fields = (ids_crc32(ids), vocab_size, len(ids))
    body = n_words.astype("<u2").tobytes() + stream.tobytes()
    block_crc = zlib.crc32(
        body,
        zlib.crc32(_HEADER.pack(_MAGIC, 0, *header_fields)[_CHECKSUM_START_OFFSET:]),
    )
    return _HEADER.pack(_MAGIC, block_crc, *header_fields) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode the ids in a block. Raises :class:`CorruptBlockError` if either checksum fails."""
    magic, block_crc, ids_crc, vocab_size, n_ids = _HEADER.unpack_from(
        block.ljust(_HEADER.size)
    )
    if magic != _MAGIC or zlib.crc32(block[_CHECKSUM_START_OFFSET:]) != block_crc:
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    n_lanes, n_steps = _get_lane_shape(n_ids)
    offsets = lengths_to_offsets(np.frombuffer(block, "<u2", n_lanes, _HEADER.size))
    stream = np.frombuffer(block, "<u4", offset=_HEADER.size + 2 * n_lanes)
    words = np.insert(stream, offsets[1:], 0).astype(np.uint64)
    read_pos = offsets[:-1] + np.arange(n_lanes) + 1
    code = (words[read_pos - 1] << _31) | (words[read_pos] >> _ONE)
    span = np.full(n_lanes, _FULL_RANGE)
    refills = ((words[:-1] & _ONE) << _31) | (words[1:] >> _ONE)

    mixer = _ContextMixer(vocab_size, n_lanes)
    grid = np.empty((n_steps, n_lanes), np.int32)
    for column in grid:
        mixer.predict()
        unit = span >> _TOTAL_BITS
        column[:] = mixer.find((code // unit).astype(np.int32))
        start, size = mixer.learn(column)
        code -= unit * start
        span = unit * size
        renorm_lanes = np.flatnonzero(span < _LEAST_RANGE)
        pos = read_pos[renorm_lanes]
        code[renorm_lanes] = (code[renorm_lanes] << _32) | refills[pos]
        read_pos[renorm_lanes] = pos + 1
        span[renorm_lanes] <<= _32
    ids = grid.T.ravel()[:n_ids]
    if ids_crc32(ids) != ids_crc:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return ids
