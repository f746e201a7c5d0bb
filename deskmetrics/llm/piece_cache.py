"""Encoding text by its distinct short pieces.

Subword encoders work on words, and most words repeat.  Text is cut, with
numpy over whole batches, at places that no token can span; each distinct
piece is encoded once per worker and remembered in a hash table of bounded size.
The result equals encoding the whole text.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

SEGMENT_CHARS = 100_000
MOST_SLOTS = 1 << 20          # places of a table, unless a single text needs more
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_WORD_START = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
UNSURE, SPACE, LETTER, NUMBER, OTHER = range(5)


@functools.cache
def char_classes() -> np.ndarray:
    """Class of every code point; UNSURE where marks combine, where lower case
    or composition changes the class or where Unicode versions disagree, so
    that nothing is cut there."""
    kind = lambda category: LETTER if category[0] == "L" else NUMBER if category[0] == "N" else \
        UNSURE if category[0] == "M" or category in ("Cn", "Co", "Cs") else OTHER
    old = unicodedata.ucd_3_2_0
    out = np.full(0x110000, UNSURE, np.uint8)
    for c in range(0x30000):
        k = kind(unicodedata.category(chr(c)))
        if k != UNSURE and k == kind(old.category(chr(c))) and \
                all(kind(unicodedata.category(x)) == k for x in unicodedata.normalize("NFC", chr(c).lower())):
            out[c] = k
    out[0x1C:0x20] = UNSURE
    out[SPACES] = SPACE
    return out


def word_cuts(chars: np.ndarray) -> np.ndarray:
    """True before every character that surely starts a new word of the usual
    byte-level pattern (contractions, letters, numbers, other signs, spaces;
    one blank goes with the word after it; the last of several spaces stands
    apart from those before it)."""
    cls = char_classes()[chars]
    cut = np.zeros(len(chars), bool)
    if len(chars) < 2:
        return cut
    a, b = cls[:-1], cls[1:]
    blank = chars == 0x20
    cut[1:] = (a != b) & (a != UNSURE) & (b != UNSURE) & (chars[:-1] != 0x27) & ~blank[:-1]
    cut[1:-1] |= (b[:-1] == SPACE) & (cls[2:] != SPACE) & (cls[:-2] == SPACE)
    return cut


def pair_cuts(pieces: Iterator[str]) -> Callable[[np.ndarray], np.ndarray]:
    """Cuts between characters that stand side by side in no piece at all."""
    joined = np.zeros(1 << 22, bool)
    mix = lambda a, b: ((a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(42)
    pairs = np.array(sorted({(ord(x), ord(y)) for p in pieces for x, y in zip(p, p[1:])}), np.uint64).reshape(-1, 2)
    joined[mix(pairs[:, 0], pairs[:, 1])] = True

    def cuts(chars: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(chars), bool)
        cut[1:] = ~joined[mix(chars[:-1], chars[1:])]
        return cut
    return cuts


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    base = 0x5851F42D4C957F2D
    back = pow(base, -1, 1 << 64)
    size = 4 * SEGMENT_CHARS
    out = []
    for b in (base, back):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for every span of one array."""
    up, down = _powers() if len(codes) <= 4 * SEGMENT_CHARS else _long_powers(len(codes))
    terms = (codes.astype(np.uint64) + np.uint64(0x2545F491)) * np.uint64(0x9E3779B97F4A7C15)
    terms ^= terms >> np.uint64(29)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(terms * up[:len(codes)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[np.minimum(starts, len(down) - 1)])


def _long_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for p in _powers():
        q = np.full(n, p[1], np.uint64)
        q[0] = 1
        out.append(np.multiply.accumulate(q))
    return out[0], out[1]


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """Parts of a long text, cut before a blank between two plain words."""
    out, at = [], 0
    while len(text) - at > 2 * size:
        found = _WORD_START.search(text, at + size)
        if not found:
            break
        out.append(text[at:found.start()])
        at = found.start()
    return [*out, text[at:]] if out else [text]


class PieceCache:
    """Token ids (or, with ``count``, only their number) of many texts.

    ``cuts`` marks where pieces start; ``encode`` maps a list of pieces to a
    list of id lists, or of numbers.
    """

    def __init__(self, cuts: Callable, encode: Callable, count: bool = False, slots: int = 1 << 16):
        self.cuts, self.encode, self.count, self.slots = cuts, encode, count, slots
        self.clear()

    def clear(self) -> None:
        self._empty_table()
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = self.filled = 0

    def _empty_table(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.length = np.zeros(self.slots, np.int32)
        self.start = np.zeros(1 if self.count else self.slots, np.int64)

    def _grow(self) -> None:
        held = np.flatnonzero(self.keys)
        keys, length, start = self.keys[held], self.length[held], self.start if self.count else self.start[held]
        self.slots *= 2
        self._empty_table()
        slot = self._place(keys)
        self.length[slot] = length
        if not self.count:
            self.start[slot] = start

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash, or -1."""
        mask = np.uint64(self.slots - 1)
        slot = (hashes & mask).astype(np.int64)
        found = self.keys[slot]
        out = np.where(found == hashes, slot, -1)
        open_ = np.flatnonzero((found != hashes) & (found != 0))
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & (self.slots - 1)
            found = self.keys[slot]
            hit = found == hashes[open_]
            out[open_[hit]] = slot[hit]
            go_on = ~hit & (found != 0)
            open_, slot = open_[go_on], slot[go_on]
        return out

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        """A slot for each of some new hashes."""
        slot = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        todo = np.arange(len(hashes))
        while len(todo):
            free = self.keys[slot[todo]] == 0
            self.keys[slot[todo[free]]] = hashes[todo[free]]
            todo = todo[self.keys[slot[todo]] != hashes[todo]]
            slot[todo] = (slot[todo] + 1) & (self.slots - 1)
        return slot

    def _add(self, hashes: np.ndarray, values: list) -> None:
        slot = self._place(hashes)
        self.filled += len(hashes)
        if self.count:
            self.length[slot] = values
            return
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        ids = np.fromiter(chain.from_iterable(values), np.uint32, int(lengths.sum()))
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.length[slot] = lengths
        self.start[slot] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)

    def _run(self, texts: list[str]) -> tuple[np.ndarray | None, np.ndarray]:
        """Ids of all texts in a row and, per text, where they end."""
        joined = "".join(texts)
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        if not joined:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        cut = self.cuts(chars)
        cut[text_ends[text_ends > 0] - 1] = False  # cuts look ahead, here into the next text
        cut[text_ends[text_ends < len(chars)]] = True
        cut[0] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(chars))
        hashes = span_hashes(chars, starts, ends) | np.uint64(1)
        slot = self._find(hashes)
        missing = np.flatnonzero(slot < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.filled + len(new) > 0.6 * self.slots and self.slots >= MOST_SLOTS and self.filled:
                self.clear()
                return self._run(texts)
            while self.filled + len(new) > 0.6 * self.slots:
                self._grow()
            at = missing[first]
            self._add(new, self.encode([joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]))
            slot = self._find(hashes)
        lengths = self.length[slot].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(lengths)])
        text_token_ends = total[np.searchsorted(starts, text_ends)]
        if self.count:
            return None, text_token_ends
        take = np.arange(total[-1]) + np.repeat(self.start[slot] - total[:-1], lengths)
        return self.pool[take], text_token_ends

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray | int]:
        """The ids, or the number of tokens, of each text in order."""
        for group in _groups(texts):
            parts = segments(group[0]) if len(group) == 1 else group
            if len(group) == 1 and len(parts) > 1:
                results = [self._run([p]) for p in parts]
                yield int(sum(e[-1] for _, e in results)) if self.count else np.concatenate([i for i, _ in results])
                continue
            ids, ends = self._run(group)
            begin = 0
            for end in ends.tolist():
                yield end - begin if self.count else ids[begin:end]
                begin = end


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for t in texts:
        if group and size + len(t) > SEGMENT_CHARS:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group
