"""Suffix sorting by induction, with queues that move to disk.

All suffixes of a text follow from the order of a sample: the positions where
a rising run begins after a falling one.  The sample is sorted through the
names of the pieces between its positions, and two passes over per-symbol
queues then place every other suffix next to the one it extends.  A queue
entry carries the suffix and the length of the prefix it shares with the entry
before it, so common prefixes need no second look at the text.

The queue of the smallest symbol is always emptied first, and entries reach
each queue in order.  That makes the set of queues a priority queue whose parts
are plain files once they outgrow ``memory_bytes``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

SYMBOLS = 257
ENTRY = np.dtype([("at", np.int64), ("lcp", np.uint8)])
BLOCK = 1 << 18


class SpilledQueue:
    """A first-in first-out queue of suffix entries that moves to disk when it is large."""

    def __init__(self, memory_bytes: int):
        self.file = tempfile.SpooledTemporaryFile(max_size=memory_bytes)
        self.read_at = 0
        self.size = 0

    def push(self, at: np.ndarray, lcp: np.ndarray) -> None:
        entries = np.empty(len(at), ENTRY)
        entries["at"], entries["lcp"] = at, lcp
        self.file.seek(self.size * ENTRY.itemsize)
        self.file.write(entries.tobytes())
        self.size += len(at)

    def block(self, start: int, stop: int) -> np.ndarray:
        self.file.seek(start * ENTRY.itemsize)
        return np.frombuffer(self.file.read((stop - start) * ENTRY.itemsize), ENTRY)

    def pop(self) -> np.ndarray:
        """The next unread entries, at most one block."""
        stop = min(self.size, self.read_at + BLOCK)
        found = self.block(self.read_at, stop)
        self.read_at = stop
        return found

    def backwards(self) -> Iterator[np.ndarray]:
        """All entries from last to first, in blocks."""
        for stop in range(self.size, 0, -BLOCK):
            yield self.block(max(0, stop - BLOCK), stop)[::-1]

    def forwards(self) -> Iterator[np.ndarray]:
        for start in range(0, self.size, BLOCK):
            yield self.block(start, min(self.size, start + BLOCK))


def shared_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``depth``; end marks never match."""
    found = np.zeros(len(a), np.uint8)
    live = np.arange(len(a))
    for k in range(depth):
        x = text[np.minimum(a[live] + k, len(text) - 1)]
        live = live[(x == text[np.minimum(b[live] + k, len(text) - 1)]) & (x > 0)]
        if not len(live):
            break
        found[live] = k + 1
    return found


def rising(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; end marks count as rising."""
    after = np.append(text[1:], 0)
    differs = (text != after) | (text == 0)
    last = len(text) - 1
    # The next position that differs from its follower decides for the whole run before it.
    place = np.where(differs, np.arange(len(text)), last)
    decides = np.minimum.accumulate(place[::-1])[::-1]
    return ((text < after) | (text == 0))[decides]


class Pushes:
    """Sends the predecessors of sorted suffixes to their queues, with the prefix each shares with the entry before it."""

    def __init__(self, text: np.ndarray, queues: list[SpilledQueue], wanted: np.ndarray, depth: int):
        self.text, self.queues, self.wanted, self.depth = text, queues, wanted, depth
        self.since = np.zeros(SYMBOLS, np.uint8)

    def feed(self, at: np.ndarray, lcp: np.ndarray) -> None:
        """``lcp[k]`` is shared by suffix k and the one fed before it."""
        if not len(at):
            return
        least = int(lcp.min())
        before = at - 1
        chosen = np.flatnonzero((at > 0) & self.wanted[before])
        symbols = self.text[before[chosen]]
        order = np.argsort(symbols, kind="stable")
        chosen, symbols = chosen[order], symbols[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        untouched = np.ones(SYMBOLS, bool)
        for part in np.split(chosen, cuts) if len(chosen) else ():
            symbol = int(self.text[before[part[0]]])
            starts = np.concatenate(([0], part + 1))
            mins = np.minimum.reduceat(lcp, starts[starts < len(lcp)])
            shared = mins[: len(part)].copy()
            shared[0] = min(shared[0], self.since[symbol])
            self.queues[symbol].push(before[part], np.minimum(shared.astype(np.int64) + 1, self.depth) if self.queues[symbol].size else np.concatenate(([0], np.minimum(shared[1:].astype(np.int64) + 1, self.depth))))
            self.since[symbol] = mins[len(part)] if len(mins) > len(part) else self.depth
            untouched[symbol] = False
        self.since[untouched] = np.minimum(self.since[untouched], least)


def induce(text: np.ndarray, up: np.ndarray, sample: np.ndarray, shares: np.ndarray, depth: int, memory_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all suffixes in order from the sorted ``sample``, with the prefix each shares with the one before it."""
    per_queue = max(1 << 16, memory_bytes // (2 * SYMBOLS))
    falling = [SpilledQueue(per_queue) for _ in range(SYMBOLS)]
    pushes = Pushes(text, falling, ~up, depth)
    bounds = np.searchsorted(text[sample], np.arange(SYMBOLS + 1))
    for symbol in range(SYMBOLS):
        last = None
        queue = falling[symbol]
        while queue.read_at < queue.size:
            found = queue.pop()
            pushes.feed(found["at"], found["lcp"])
            last = found["at"][-1:]
        own = slice(bounds[symbol], bounds[symbol + 1])
        at, lcp = sample[own], shares[own].copy()
        if len(at):
            lcp[0] = shared_prefix(text, last, at[:1], depth)[0] if last is not None else 0
            pushes.feed(at, lcp)
    climbing = [SpilledQueue(per_queue) for _ in range(SYMBOLS)]
    pushes = Pushes(text, climbing, up & (text > 0), depth)
    carried = 0
    for symbol in range(SYMBOLS - 1, 0, -1):
        last = None
        queue = climbing[symbol]
        while queue.read_at < queue.size:
            found = queue.pop()
            pushes.feed(found["at"], found["lcp"])
            last = found["at"][-1:]
        first = True
        for found in falling[symbol].backwards():
            # Read backwards, an entry shares with its follower what the follower recorded.
            lcp = np.concatenate(([carried], found["lcp"][:-1])).astype(np.uint8)
            if first:
                lcp[0] = shared_prefix(text, last, found["at"][:1], depth)[0] if last is not None else 0
                first = False
            carried = found["lcp"][-1]
            pushes.feed(found["at"], lcp)
    ends = sample[: bounds[1]]
    yield ends, np.zeros(len(ends), np.uint8)
    for symbol in range(1, SYMBOLS):
        last = None
        for found in falling[symbol].forwards():
            yield found["at"], found["lcp"]
            last = found["at"][-1:]
        carried, first = 0, True
        queue = climbing[symbol]
        for stop in range(queue.size, 0, -BLOCK):
            start = max(0, stop - BLOCK)
            held = queue.block(start, min(queue.size, stop + 1))
            at = held["at"][: stop - start][::-1]
            follow = held["lcp"][1 : stop - start + 1]
            lcp = np.concatenate((follow, np.zeros(stop - start - len(follow), np.uint8)))[::-1].copy()
            if first:
                lcp[0] = shared_prefix(text, last, at[:1], depth)[0] if last is not None else 0
                first = False
            yield at, lcp


def sorted_sample(text: np.ndarray, up: np.ndarray, depth: int, memory_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the sample positions: name the pieces between them, then sort the much shorter text of names."""
    sample = np.flatnonzero(up & np.concatenate(([text[0] == 0], ~up[:-1] | (text[:-1] == 0) & (text[1:] == 0))))
    by_symbol = sample[np.argsort(text[sample], kind="stable")]
    in_sample = np.zeros(len(text), bool)
    in_sample[sample] = True
    # Induction from unsorted sample positions sorts the pieces that start there.
    pieces = np.concatenate([at[in_sample[at]] for at, _ in induce(text, up, by_symbol, np.zeros(len(sample), np.uint8), depth, memory_bytes)])
    rank_of = np.searchsorted(sample, pieces)
    length = np.append(np.diff(sample), 1)[rank_of] + 1
    length[text[pieces] == 0] = 1
    same = np.zeros(len(pieces), bool)
    same[1:] = (length[1:] == length[:-1]) & (text[pieces[1:]] > 0)
    live = np.flatnonzero(same)
    k = 0
    while len(live):
        equal = text[pieces[live] + k] == text[pieces[live - 1] + k]
        same[live[~equal]] = False
        live = live[equal]
        k += 1
        live = live[length[live] > k]
    names = np.empty(len(sample), np.int64)
    names[rank_of] = np.cumsum(~same) - 1
    step = 1
    while names.max() + 1 < len(names):
        # Twice as many names decide the order in each level.
        follow = np.append(names[step:], np.full(min(step, len(names)), -1))[: len(names)] + 1
        order = np.lexsort((follow, names))
        a, b = names[order], follow[order]
        fresh = np.concatenate(([False], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(fresh)
        step *= 2
    ordered = np.empty(len(sample), np.int64)
    ordered[names] = sample
    shares = np.zeros(len(sample), np.uint8)
    shares[1:] = shared_prefix(text, ordered[:-1], ordered[1:], depth)
    return ordered, shares


def suffix_order(text: np.ndarray, depth: int = 100, memory_bytes: int = 64 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of ``text`` in order, in blocks of positions and shared prefixes (at most ``depth``).

    ``text`` holds symbols 1 to 256 and the end mark 0, with which it must end.
    Suffixes are compared up to their next end mark; equal ones keep the order
    of their end marks.  ``depth`` is at most 255.
    """
    up = rising(text)
    sample, shares = sorted_sample(text, up, depth, memory_bytes)
    yield from induce(text, up, sample, shares, depth, memory_bytes)
