"""An adaptive range coder for blocks of token ids, run over many blocks at once.

A block names its distinct ids once and codes each token as a place among them. Three
predictions are mixed for every token: the token that last followed the two before it
(order 2), the one that last followed the token before it (order 1), and the
frequencies of the block so far (order 0). The weights of the first two adapt to how
often they were right in the same state of confidence. Every block starts anew and
has a checksum, so each one is decoded, or found damaged, by itself.

The model is sequential within a block but not between blocks: each step of the loops
below codes the next token of all blocks together.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Tokens of a block; the last block of a file may be shorter.
BLOCK_TOKENS = 4096
#: Blocks that are worked on at once.
LANES = 1024
#: Tokens, distinct ids, words of code and CRC-32 of a block's body.
HEADER = struct.Struct("<IIII")
TOTAL_BITS = 22
#: The most that order 1 and 2 can get together; the rest is enough for any id.
MOST = 31 << TOTAL_BITS - 5
LEAST_SPAN = np.uint64(1 << 32)
WORD, UNIT = np.uint64(32), np.uint64(TOTAL_BITS)
#: Contexts of order 2 in a block, by hash.
HASHED = 1 << 12
#: Tokens after which the weights adapt.
STEPS = 64
#: A context remembers in its lowest bits whether it was right the last time: order 1, order 2.
RIGHT = np.array([[1], [2]], np.uint16)
#: How often order 2, and only order 1, are taken to have been right in eight earlier cases of
#: each state. States are numbered by the two bits above, plus 4 where both name one token.
PRIOR = np.array([[1, 1], [1, 4], [4, 1], [5, 1], [2, 0], [4, 0], [5, 0], [7, 0]])


class Predictor:
    """What order 0 to 2 predict for the next token of each block."""

    def __init__(self, distinct: np.ndarray):
        self.lanes, self.width, self.distinct = len(distinct), int(distinct.max()) + 1, distinct
        lane = np.arange(self.lanes)
        self.base0 = lane * self.width
        self.base = np.stack([self.base0, self.lanes * self.width + lane * HASHED])
        #: The token that last followed each context, above the bits of ``RIGHT``.
        self.followers = np.zeros(self.lanes * (self.width + HASHED), np.uint16)
        self.states = lane * len(PRIOR)
        self.times = np.full(self.lanes * len(PRIOR), 8)
        self.right2, self.right1 = np.tile(PRIOR.T, self.lanes)

    def count(self, tokens: np.ndarray) -> None:
        """Order 0 from the tokens so far (a row for each step), with one for each distinct id."""
        counts = np.bincount((tokens + self.base0).ravel(), minlength=self.lanes * self.width).reshape(self.lanes, self.width)
        counts += np.arange(self.width) < self.distinct[:, None]
        ends = np.cumsum(counts, axis=1)
        self.total, longest = ends[:, -1].copy(), int(ends[:, -1].max())
        slots = np.zeros((self.lanes, longest), np.uint16)
        slots[np.arange(longest) < self.total[:, None]] = np.repeat(np.tile(np.arange(self.width, dtype=np.uint16), self.lanes), counts.ravel())
        self.counts, self.starts = counts.ravel(), (ends - counts).ravel()
        self.slots, self.first_slot = slots.ravel(), np.arange(self.lanes) * longest

    def weigh(self) -> None:
        """Share the total among order 2, order 1 (up to ``ahead``) and each count of order 0 (``unit``)."""
        self.share2 = self.right2 * MOST // (self.times + 1) + 1
        self.ahead = self.share2 + self.right1 * MOST // (self.times + 1) + 1
        self.unit = ((1 << TOTAL_BITS) - self.ahead) // np.repeat(self.total, len(PRIOR))

    def state(self, seen: np.ndarray) -> np.ndarray:
        guess, bits = seen >> 2, seen & RIGHT
        return self.states + (bits[..., 0, :] + bits[..., 1, :] + (guess[..., 0, :] == guess[..., 1, :]) * 4)

    def adapt(self, states: np.ndarray, right: np.ndarray) -> None:
        """Count how often each order was right in each state."""
        size, at = len(self.times), states.ravel()
        self.times += np.bincount(at, minlength=size)
        self.right2 += np.bincount(at[right[:, 1].ravel()], minlength=size)
        self.right1 += np.bincount(at[(right[:, 0] > right[:, 1]).ravel()], minlength=size)


def _mix(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """The hash of an order-2 context."""
    return (before * 5 + token * 9973) & (HASHED - 1)


def _recounted(step: int) -> bool:
    """Order 0 is counted anew whenever the number of tokens has doubled."""
    return step & (step - 1) == 0


def _code(tokens: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of code for equally long blocks (one a column), and how many each has."""
    length, lanes = tokens.shape
    model, lane = Predictor(distinct), np.arange(lanes)
    words = np.zeros((lanes, length + 2), np.uint32)
    used = np.zeros(lanes, np.int64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    before = np.concatenate([np.zeros((2, lanes), np.int64), tokens])

    def carry(over: np.ndarray) -> None:
        at, of = used[over] - 1, over
        while len(of):
            words[of, at] += np.uint32(1)
            more = words[of, at] == 0
            of, at = of[more], at[more] - 1

    for step in range(0, length, STEPS):
        if _recounted(step):
            model.count(tokens[:step])
        model.weigh()
        part = tokens[step:step + STEPS]
        last = before[step + 1:step + 1 + len(part)]
        contexts = model.base + np.stack([last, _mix(before[step:step + len(part)], last)], axis=1)
        seen, right, kept = np.empty(contexts.shape, np.uint16), np.empty(contexts.shape, bool), (part << 2).astype(np.uint16)
        for i in range(len(part)):
            model.followers.take(contexts[i], out=seen[i], mode="clip")
            np.equal(seen[i] >> 2, part[i], out=right[i])
            model.followers[contexts[i]] = right[i] * RIGHT + kept[i]
        states, at = model.state(seen), model.base0 + part
        share2, ahead, unit = model.share2[states], model.ahead[states], model.unit[states]
        begins = np.where(right[:, 1], 0, np.where(right[:, 0], share2, model.starts[at] * unit + ahead)).astype(np.uint64)
        sizes = np.where(right[:, 1], share2, np.where(right[:, 0], ahead - share2, model.counts[at] * unit)).astype(np.uint64)
        model.adapt(states, right)
        for begin, size in zip(begins, sizes):
            span >>= UNIT
            moved = span * begin + low
            if (over := moved < low).any():
                carry(np.flatnonzero(over))
            low = moved
            span *= size
            out = np.flatnonzero(span < LEAST_SPAN)
            words[out, used[out]] = low[out] >> WORD
            used[out] += 1
            low[out] <<= WORD
            span[out] <<= WORD
    # One more word names a number within the last interval; all after it are zero.
    final = low + (LEAST_SPAN - np.uint64(1))
    carry(np.flatnonzero(final < low))
    words[lane, used] = final >> WORD
    return words, used + 1


def _decode(words: np.ndarray, distinct: np.ndarray, length: int) -> np.ndarray:
    """The tokens that ``_code`` coded; ``words`` has a row for each block, with two zeros at its end at least."""
    lanes = len(words)
    model = Predictor(distinct)
    tokens = np.zeros((length, lanes), np.int64)
    place = np.arange(lanes) * words.shape[1] + 2
    code = words[:, 0] << WORD | words[:, 1]
    words, span = words.ravel(), np.full(lanes, ~np.uint64(0))
    before, contexts = np.zeros(lanes, np.int64), model.base.copy()
    for step in range(0, length, STEPS):
        if _recounted(step):
            model.count(tokens[:step])
        model.weigh()
        states, right = [], []
        for i in range(step, min(step + STEPS, length)):
            seen = model.followers.take(contexts)
            guess, state = seen >> 2, model.state(seen)
            share2, ahead, unit = model.share2.take(state), model.ahead.take(state), model.unit.take(state)
            span >>= UNIT
            value = (code // span).view(np.int64)
            slot = ((value - ahead) / unit).astype(np.int64)
            token = model.slots.take(model.first_slot + slot, mode="clip")
            hit2, hit = value < share2, value < ahead
            token = np.where(hit, np.where(hit2, guess[1], guess[0]), token).astype(np.int64)
            at = model.base0 + token
            begin = np.where(hit, np.where(hit2, 0, share2), model.starts.take(at) * unit + ahead)
            size = np.where(hit, np.where(hit2, share2, ahead - share2), model.counts.take(at) * unit)
            code -= span * begin.view(np.uint64)
            span *= size.view(np.uint64)
            more = np.flatnonzero(span < LEAST_SPAN)
            code[more] = code[more] << WORD | words[place[more]]
            span[more] <<= WORD
            place[more] += 1
            tokens[i] = token
            states.append(state)
            right.append(guess == token)
            model.followers[contexts] = right[-1] * RIGHT + (token << 2).astype(np.uint16)
            np.add(model.base[0], token, out=contexts[0])
            np.add(model.base[1], _mix(before, token), out=contexts[1])
            before = token
        model.adapt(np.array(states), np.array(right))
    return tokens


def encode_blocks(ids: np.ndarray) -> bytes:
    """Encoded blocks of ``BLOCK_TOKENS`` ids each; the last may be shorter."""
    whole = len(ids) // BLOCK_TOKENS * BLOCK_TOKENS
    parts = [ids[:whole].reshape(-1, BLOCK_TOKENS), ids[whole:].reshape(1, -1)]
    return b"".join(_encode_equal(part[at:at + LANES]) for part in parts if part.size for at in range(0, len(part), LANES))


def _encode_equal(ids: np.ndarray) -> bytes:
    lanes, length = ids.shape
    order = np.argsort(ids, axis=1, kind="stable")
    ordered = np.take_along_axis(ids, order, axis=1)
    new = np.ones(ids.shape, bool)
    new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    places = np.empty(ids.shape, np.int64)
    np.put_along_axis(places, order, np.cumsum(new, axis=1) - 1, axis=1)
    distinct = new.sum(axis=1)
    words, used = _code(np.ascontiguousarray(places.T), distinct)
    blocks = []
    for lane in range(lanes):
        alphabet = np.diff(ordered[lane][new[lane]].astype(np.int64), prepend=-1).astype("<u4").tobytes()
        body = zlib.compress(alphabet, 1) + words[lane, :used[lane]].astype("<u4").tobytes()
        blocks.append(HEADER.pack(length, len(body), int(used[lane]), zlib.crc32(body)) + body)
    return b"".join(blocks)


def block_ends(data: bytes) -> list[int]:
    """Where each whole block in ``data`` ends."""
    ends, at = [], 0
    while at + HEADER.size <= len(data):
        at += HEADER.size + HEADER.unpack_from(data, at)[1]
        if at > len(data):
            break
        ends.append(at)
    return ends


def decode_blocks(data: bytes) -> np.ndarray:
    """Ids of all blocks in ``data``; raises ``ValueError`` for a damaged block."""
    blocks, at = [], 0
    while at < len(data):
        if at + HEADER.size > len(data):
            raise ValueError("data ends inside a block")
        length, size, used, checksum = HEADER.unpack_from(data, at)
        body = data[at + HEADER.size:at + HEADER.size + size]
        if len(body) < size or zlib.crc32(body) != checksum:
            raise ValueError(f"the block at byte {at} is damaged")
        alphabet = np.cumsum(np.frombuffer(zlib.decompress(body[:size - 4 * used]), "<u4").astype(np.int64)) - 1
        blocks.append((length, alphabet.astype(np.uint32), np.frombuffer(body, "<u4", used, size - 4 * used)))
        at += HEADER.size + size
    ids = [np.zeros(0, np.uint32)]
    while blocks:
        length = blocks[0][0]
        equal = next((i for i, block in enumerate(blocks[:LANES]) if block[0] != length), min(len(blocks), LANES))
        group, blocks = blocks[:equal], blocks[equal:]
        words = np.zeros((equal, max(len(w) for _, _, w in group) + 2), np.uint64)
        distinct = np.array([len(a) for _, a, _ in group])
        alphabets = np.zeros((equal, int(distinct.max())), np.uint32)
        for row, (_, alphabet, code) in enumerate(group):
            words[row, :len(code)] = code
            alphabets[row, :len(alphabet)] = alphabet
        ids.append(np.take_along_axis(alphabets, _decode(words, distinct, length).T, axis=1).ravel())
    return np.concatenate(ids)
