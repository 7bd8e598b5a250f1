"""Whole texts encoded with a stored byte-level tokenizer of the tokenizers library.

The tokenizer's split pattern never joins a sign with white space that follows it, so a
text may be cut before each run of white space and its parts encoded one by one.
Most parts are frequent words, which are encoded once and remembered. New parts
are encoded together: each begins with white space, so none runs into the next.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Tokenizer

PARTS = re.compile(r"\s*\S+|\s+")
#: White space to Python, but ordinary signs to the tokenizer; texts with one are encoded uncut.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Bytes that a worker may spend on remembered parts; the memory starts anew when full.
REMEMBERED = 100 << 20
ENTRY = 200


def byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for.

    Printable Latin-1 signs stand for themselves, the other bytes in order for U+0100 and up.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PartTokens:
    """Encodes texts part by part as packed little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        signs, special = byte_signs(), tokenizer.get_added_tokens_decoder()
        #: The bytes that each id stands for.
        self.token_bytes = [b""] * tokenizer.get_vocab_size()
        for token, at in tokenizer.get_vocab().items():
            self.token_bytes[at] = token.encode() if at in special else bytes(signs[c] for c in token)
        self.lengths = np.array([len(token) for token in self.token_bytes])
        self.known, self.size = {}, 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, parts: set[str]) -> None:
        together = [part for part in parts if part[0].isspace() and not part[-1].isspace()]
        ids = self._ids("".join(together))
        ends = np.cumsum([len(part.encode()) for part in together], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right").tolist()
        packed = ids.tobytes()
        self.known.update((part, packed[4 * a:4 * b]) for part, a, b in zip(together, [0, *cuts], cuts))
        self.known.update((part, self._ids(part).tobytes()) for part in parts.difference(together))
        self.size += sum(map(len, parts)) + ENTRY * len(parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts, without special tokens around them."""
        parts = [[text] if SEPARATORS.search(text) else PARTS.findall(text) for text in texts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = set().union(*parts).difference(self.known)
        new.discard("")
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, found)) if text else b"" for text, found in zip(texts, parts)]


@functools.cache
def part_tokens(path: str, plain_specials: bool = False) -> PartTokens:
    """The tokenizer stored at ``path``, kept for all tasks of a worker.

    With ``plain_specials``, a special token's string inside a text is ordinary
    text; otherwise it becomes that token, as is the library's default.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return PartTokens(tokenizer)
