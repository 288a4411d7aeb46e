"""Find equal windows of bytes by induced suffix sorting.

Suffixes that begin a rising stretch after a falling one are sorted first. The
order of all others follows from them: the suffix before a sorted one goes to
the queue of its own first byte, together with the length of the prefix that it
shares with its predecessor there. Queues move to disk when they outgrow their
share of memory. Only the first ``WINDOW`` bytes matter here, so the starting
suffixes are compared on these alone.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

WINDOW = 50
BLOCK = 1 << 20
HELD = 64 << 20  # entries of a queue kept in memory


class SuffixQueue:
    """Suffixes by first byte, each list in the order of arrival, with the prefix shared with the one before.

    Bytes are taken out in one direction and nothing is added behind the
    current one, so arrival order within a byte is all the priority needed.
    """

    def __init__(self, held: int):
        self.blocks: list[list] = [[] for _ in range(256)]
        self.room, self.file = held, None

    def push(self, byte: int, positions: np.ndarray, shared: np.ndarray) -> None:
        if len(positions) > self.room:
            self.file = self.file or tempfile.TemporaryFile()
            at = self.file.seek(0, 2)
            self.file.write(positions.tobytes() + shared.tobytes())
            self.blocks[byte].append((at, len(positions)))
        else:
            self.room -= len(positions)
            self.blocks[byte].append((positions, shared))

    def pop(self, byte: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The suffixes of a byte, some at a time, among them those that are pushed meanwhile."""
        blocks, done = self.blocks[byte], 0
        while done < len(blocks):
            taken, size = [], 0
            while done < len(blocks) and size < BLOCK:
                taken.append(self._load(blocks[done]))
                size += len(taken[-1][0])
                done += 1
            yield tuple(np.concatenate(x) for x in zip(*taken, strict=True))

    def _load(self, block: tuple) -> tuple[np.ndarray, np.ndarray]:
        if not isinstance(block[0], int):
            return block
        self.file.seek(block[0])
        data = self.file.read(block[1] * 5)
        return np.frombuffer(data, np.int32, block[1]), np.frombuffer(data, np.uint8, block[1], block[1] * 4)


class _Minima:
    """Smallest value of any stretch of an array."""

    def __init__(self, values: np.ndarray, longest: int):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= longest:
            last, width = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-width], last[width:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), np.uint8)
        for k in np.unique(level):
            at = level == k
            values = self.levels[k]
            found[at] = np.minimum(values[first[at]], values[last[at] - (1 << int(k)) + 1])
        return found


def _induce(text: np.ndarray, seeds: dict[int, tuple[np.ndarray, np.ndarray]], rising: bool) -> SuffixQueue:
    """Order the suffixes that precede the seeds: larger ones while bytes rise, smaller ones while they fall."""
    queue = SuffixQueue(HELD)
    since = np.zeros(256, np.uint8)  # prefix shared by all suffixes seen since the last one put in each list

    def scan(positions, shared, byte, equal):
        for start in range(0, len(positions), BLOCK):
            at, common = positions[start:start + BLOCK], shared[start:start + BLOCK]
            before = text[at - 1]
            chosen = before > byte if rising else (before < byte) & (before > 0)
            if equal:
                chosen |= before == byte
            index = np.flatnonzero(chosen)
            target = before[index]
            order = np.argsort(target, kind="stable")
            index, target = index[order], target[order]
            first = np.concatenate(([True], target[1:] != target[:-1]))[:len(target)]
            begin = np.where(first, 0, np.concatenate(([0], index[:-1] + 1))[:len(index)])
            minima = _Minima(common, len(common))
            least = minima.between(begin, index)
            least[first] = np.minimum(least[first], since[target[first]])
            np.minimum(since, common.min(), out=since)
            ends = np.flatnonzero(np.concatenate((first[1:], [True]))[:len(first)])
            for a, b in zip(np.flatnonzero(first), ends + 1, strict=True):
                to, last = int(target[a]), int(index[b - 1])
                since[to] = common[last + 1:].min() if last + 1 < len(common) else WINDOW
                queue.push(to, (at[index[a:b]] - 1).astype(np.int32), np.minimum(least[a:b] + 1, WINDOW).astype(np.uint8))

    for byte in range(256) if rising else range(255, 0, -1):
        run, left, fresh = 0, 0, True
        for positions, shared in queue.pop(byte):
            if fresh:
                shared = np.concatenate((np.zeros(1, np.uint8), shared[1:]))
                fresh = False
            scan(positions, shared, byte, True)
            # The last suffix so far begins with the longest run of this byte.
            run = _run(text, int(positions[-1]), byte)
        if byte in seeds:
            positions, shared = seeds[byte]
            border = min(run, _run(text, int(positions[0]), byte)) if not fresh else 0
            scan(positions, np.concatenate((np.array([border], np.uint8), shared[1:])), byte, False)
    return queue


def _run(text: np.ndarray, position: int, byte: int) -> int:
    other = np.flatnonzero(text[position:position + WINDOW] != byte)
    return int(other[0]) if len(other) else WINDOW


def _sorted_starts(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``WINDOW`` bytes; also the prefix each shares with the one before."""
    words = np.ndarray((len(text) - 7,), ">u8", text, 0, (1,))
    order = starts[np.argsort(words[starts].astype(np.uint64), kind="stable")]
    shared = np.zeros(len(order), np.uint8)
    tied = np.concatenate(([False], np.ones(max(len(order) - 1, 0), bool)))
    for depth in range(0, WINDOW, 8):
        member = tied | np.concatenate((tied[1:], [False]))
        at = np.flatnonzero(member)
        if not len(at):
            break
        word = words[order[at] + depth].astype(np.uint64)
        if depth:
            resort = np.lexsort((word, np.cumsum(~tied)[at]))
            order[at], word = order[at][resort], word[resort]
        differ = np.concatenate((np.zeros(1, np.uint64), word[1:] ^ word[:-1]))
        equal = sum((differ < np.uint64(1 << bits)).astype(np.uint8) for bits in range(8, 64, 8)) + (differ == 0)
        inner = tied[at]
        shared[at[inner]] += equal[inner].astype(np.uint8)
        tied[at[inner]] = equal[inner] == 8
    return order.astype(np.int32), np.minimum(shared, WINDOW)


def _least(owners: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of neighbours that share a whole window, and the smallest owner of each."""
    first = shared < WINDOW
    first[:1] = True
    return np.cumsum(first) - 1, np.minimum.reduceat(owners, np.flatnonzero(first))


def earlier_elsewhere(text: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For every position: does its window of ``WINDOW`` bytes also start at a position with a smaller owner?

    ``text`` holds bytes from 1 up, with a 0 before, between and after its
    passages and ``WINDOW`` + 8 zeros at its end. Windows that reach over a 0
    have no meaningful answer.
    """
    owners = np.asarray(owners)
    change = np.flatnonzero(text[1:] != text[:-1])
    falls = text[change + 1] < text[change]
    # A byte's suffix falls if the next different byte is smaller.
    falling = np.zeros(len(text), bool)
    lengths = np.diff(np.concatenate(([-1], change)))
    falling[:change[-1] + 1] = np.repeat(falls, lengths)
    starts = np.flatnonzero(~falling[1:] & falling[:-1]) + 1
    order, shared = _sorted_starts(text, starts)

    def by_byte(positions, shared):
        cuts = np.searchsorted(text[positions], np.arange(257))
        return {b: (positions[cuts[b]:cuts[b + 1]], shared[cuts[b]:cuts[b + 1]]) for b in range(256) if cuts[b] < cuts[b + 1]}

    answer = np.zeros(len(text), bool)
    large = _induce(text, by_byte(order, shared), True)
    seeds, kept = {}, {}
    for byte in range(1, 256):
        if blocks := list(large.pop(byte)):
            positions, shared = (np.concatenate(x) for x in zip(*blocks, strict=True))
            group, least = _least(owners[positions], shared)
            if _run(text, int(positions[-1]), byte) == WINDOW:
                kept[byte] = positions[group == group[-1]], least[-1]
            answer[positions] = least[group] < owners[positions]
            seeds[byte] = positions[::-1], np.concatenate((np.zeros(1, np.uint8), shared[:0:-1]))
    small = _induce(text, seeds, False)
    for byte in range(1, 256):
        if blocks := list(small.pop(byte)):
            positions, shared = (np.concatenate(x) for x in zip(*blocks, strict=True))
            group, least = _least(owners[positions], shared)
            if byte in kept and _run(text, int(positions[-1]), byte) == WINDOW:
                # Windows of one repeated byte stand on both sides.
                others, other = kept[byte]
                least[-1] = min(least[-1], other)
                answer[others] = least[-1] < owners[others]
            answer[positions] = least[group] < owners[positions]
    return answer
