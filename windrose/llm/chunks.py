"""Tokenizing large corpora by their distinct words.

No token crosses the border between a word and the white space after it, so a
text's ids are those of its chunks (white space with the word behind it) in a
row. An encoder remembers the chunks it has seen and works only on new ones.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import chain

#: White space with all that follows it up to the next white space.
CHUNKS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: White space outside ASCII, and the chunks of a text that holds any.
_RARE = r"\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RARE_SPACE = re.compile(f"[{_RARE}]")
WIDE_CHUNKS = re.compile(rf"[ \t-\r{_RARE}]*[^ \t-\r{_RARE}]+|[ \t-\r{_RARE}]+")


class ChunkEncoder(ABC):
    """Turns texts into ids, written as little-endian unsigned 32-bit integers."""

    #: Known chunks are kept up to so many characters, with EACH more for every chunk, then forgotten all at once; the
    #: result doesn't depend on it.
    CACHE, EACH = 1 << 24, 20
    #: Characters of text worked on at a time.
    BATCH = 1 << 21

    def __init__(self) -> None:
        self.cache: dict[str, bytes] = {}
        self.held = 0

    def split(self, text: str) -> list[str]:
        """The chunks of a text that is not empty."""
        return (CHUNKS if text.isascii() or not RARE_SPACE.search(text) else WIDE_CHUNKS).findall(text)

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk on its own."""

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of every whole text; a missing text counts as empty."""
        for start, stop in batches(texts, self.BATCH):
            split = [self.split(text) if text else [] for text in texts[start:stop]]
            if self.held > self.CACHE:
                self.cache.clear()
                self.held = 0
            if new := list(set(chain.from_iterable(split)).difference(self.cache)):
                self.cache.update(zip(new, self.encode_chunks(new)))
                self.held += sum(map(len, new)) + self.EACH * len(new)
            for chunks in split:
                yield b"".join(map(self.cache.__getitem__, chunks))


def batches(texts: list[str | None], characters: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about so many characters together."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= characters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
