"""Token ids of texts, put together from the remembered ids of their pieces.

Byte-level vocabularies never merge across the start of a word: whatever comes before, a cut lies in
front of a space or line break that is followed by something other than white space. Nor do they merge
a letter with a digit or punctuation mark after it. A text is thus the sum of the pieces between such
cuts, mostly single words with the space before them, and as words repeat, most pieces are encoded once
per worker. Texts are handled a megabyte at a time, long ones in parts that end at cuts. There, short
pieces are told apart as whole numbers, so that only the distinct ones are looked up one by one.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd

#: Pieces remembered by a worker before it starts anew, and bytes of text handled together.
MAX_PIECES = 400_000
GROUP_BYTES = 1_000_000
#: First bytes of characters that can be white space beyond ASCII; no cut is made before them.
WIDE_SPACE_STARTS = (0xC2, 0xE1, 0xE2, 0xE3)
#: A cut lies before the first of two bytes if both have bit 1 here, and between them if both have bit 2.
_FIRST = np.array([1 if b in b" \n" else 2 if chr(b).isalpha() and b < 128 else 0 for b in range(256)], np.uint8)
_SECOND = np.array([(b > 32 and b not in WIDE_SPACE_STARTS) + 2 * (32 < b < 127 and not chr(b).isalpha())
                    for b in range(256)], np.uint8)
#: By length, the bytes of a 64-bit number that belong to a piece shorter than that.
_OWN_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)], np.uint64)


def cut_places(data: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``data`` (bytes of UTF-8 text), besides its start."""
    cuts = _FIRST[data[:-1]] & _SECOND[data[1:]]
    places = np.flatnonzero(cuts)
    return places + (cuts[places] == 2)


def parts_of(text: bytes, size: int = GROUP_BYTES) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes that end at cuts; longer where there is none."""
    start, end = 0, size
    while end < len(text):
        places = cut_places(np.frombuffer(text, np.uint8, min(size, len(text) - end), end))
        if len(places):
            end += int(places[0])
            yield text[start:end]
            start = end
        end += size
    yield text[start:]


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up; ``new`` lists those not dealt with yet."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class PieceMemo:
    """Encodes texts as ids and remembers the pieces; ``encode`` gives the ids of each piece of a list."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_pieces: int = MAX_PIECES):
        self.encode, self.max_pieces = encode, max_pieces
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.starts, self.lengths, self.pool = array("q", [0]), array("q", [0]), array("I", [0])
        self.numbers[b""] = 0

    def ids_of(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text (unsigned 32-bit), in order."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            data = text.encode()
            if group and size + len(data) > GROUP_BYTES:
                yield from self._ids_of_group(group)
                group, size = [], 0
            if len(data) > GROUP_BYTES:
                yield np.concatenate([ids for part in parts_of(data) for ids in self._ids_of_group([part])])
            else:
                group.append(data)
                size += len(data)
        if group:
            yield from self._ids_of_group(group)

    def _ids_of_group(self, group: list[bytes]) -> Iterator[np.ndarray]:
        joined = b"".join(group)
        data = np.frombuffer(joined, np.uint8)
        begins = np.cumsum([0, *map(len, group)])
        is_start = np.zeros(len(data) + 1, bool)
        is_start[cut_places(data)] = True
        is_start[begins[1:] - 1] = False  # what follows there is another text
        is_start[begins] = True
        starts = np.flatnonzero(is_start)
        which = self._numbers_of(joined, starts)
        self._learn()
        n_ids = np.frombuffer(self.lengths, np.int64)[which]
        ends = np.concatenate([[0], np.cumsum(n_ids)])
        places = np.repeat(np.frombuffer(self.starts, np.int64)[which] - ends[:-1], n_ids) + np.arange(ends[-1])
        ids = np.frombuffer(self.pool, np.uint32)[places]
        of_text = ends[np.searchsorted(starts, begins)]
        if len(self.numbers) > self.max_pieces:
            self.forget()
        for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
            yield ids[a:b]

    def _numbers_of(self, joined: bytes, starts: np.ndarray) -> np.ndarray:
        """The number of each piece between two ``starts``."""
        def looked_up(at: np.ndarray) -> np.ndarray:
            pieces = map(joined.__getitem__, map(slice, starts[at].tolist(), starts[at + 1].tolist()))
            return np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(at))

        lengths = np.diff(starts)
        which = np.empty(len(lengths), np.int64)
        is_short = lengths < 8
        which[~is_short] = looked_up(np.flatnonzero(~is_short))
        short, lengths = np.flatnonzero(is_short), lengths[is_short]
        eights = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined + bytes(8), np.uint8), 8)
        values = eights[starts[short]].view("<u8").ravel() & _OWN_BYTES[lengths] | lengths.astype(np.uint64) << np.uint64(56)
        codes, distinct = pd.factorize(values)
        first = np.empty(len(distinct), np.int64)
        first[codes] = short  # any place will do
        which[short] = looked_up(first)[codes]
        return which

    def _learn(self) -> None:
        """Encodes the new pieces."""
        pieces, self.numbers.new = self.numbers.new, []
        for ids in self.encode([piece.decode() for piece in pieces]) if pieces else ():
            self.starts.append(len(self.pool))
            self.lengths.append(len(ids))
            self.pool.extend(ids)
