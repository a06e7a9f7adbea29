"""Prediction by partial matching over bytes, as a trie of weighted n-grams.

A text is coded byte by byte.  The trie holds how often each byte followed
each context of up to ``ORDER`` bytes, across the spaces between words.  A byte
that the longest known context has not seen is coded by an escape to the next
shorter context, where the bytes of the longer one are excluded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

ORDER = 5
START, STOP, END = b"\t", b" ", b"\n"
EMPTY = 1


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with their marks, and where each text starts.

    A text that ``END`` does not close, such as a word by itself, ends in ``STOP``.
    """
    marked = [START + text if text.endswith(END) else START + text + STOP for text in texts]
    starts = np.cumsum([0] + [len(text) for text in marked])
    return np.frombuffer(b"".join(marked), np.uint8), starts


def _ending(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each n-gram, or 0 where it is shorter."""
    top = np.int64(1) << (8 * size)
    return np.where(grams >= top, grams & (top - 1) | top, 0)


def longest_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the marked texts the longest n-gram that ends there, and where each text starts.

    An n-gram is its bytes as one number behind a leading 1.  It has one byte
    more than the longest context, or begins at the start of its text.
    """
    data, starts = _layout(texts)
    grams = np.full(len(data), np.int64(1) << (8 * (ORDER + 1)))
    for back in range(min(ORDER + 1, len(data))):
        grams[back:] |= data[: len(data) - back].astype(np.int64) << (8 * back)
    for size in range(1, ORDER + 1):
        at = starts[:-1] + size - 1
        at = at[at < starts[1:]]
        grams[at] = _ending(grams[at], size)
    return grams, starts


def count_grams(texts: list[bytes], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts and how often they occur, each text as often as counted."""
    grams, starts = longest_grams(texts)
    index, longest = pd.factorize(grams)
    times = np.bincount(index, np.repeat(np.array(counts, float), np.diff(starts)), len(longest))
    index, distinct = pd.factorize(np.concatenate([_ending(longest, size) for size in range(1, ORDER + 2)]))
    totals = np.bincount(index, np.tile(times, ORDER + 1), len(distinct)).astype(np.int64)
    return distinct[distinct > 0], totals[distinct > 0]


def needed_grams(grams: np.ndarray) -> np.ndarray:
    """All n-grams that coding the last bytes of ``grams`` looks up, and the empty one."""
    endings = [_ending(grams, size) for size in range(1, ORDER + 2)]
    found = pd.unique(np.concatenate([[EMPTY], *endings, *(ending >> 8 for ending in endings)]))
    return found[found > 0]


@dataclass
class Trie:
    """N-grams in order, with the sums that coding needs for each as a context.

    The last entry of every array but ``grams`` stands for the empty context.
    """

    grams: np.ndarray
    counts: np.ndarray
    followers: np.ndarray
    kinds: np.ndarray
    seen: np.ndarray
    excluded: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> Trie:
        """``grams`` must hold the beginning and the ending of each of its members."""
        order = np.argsort(grams)
        grams, counts = grams[order].astype(np.int64), counts[order].astype(float)
        n = len(grams)
        sizes = np.zeros(n, np.int64)
        for size in range(1, ORDER + 2):
            sizes[grams >> (8 * size) == 1] = size
        top = np.int64(1) << (8 * (sizes - 1))
        parent = np.where(sizes > 1, np.searchsorted(grams, grams >> 8), n)
        shorter = np.searchsorted(grams, (grams & (top - 1)) | top)
        coded = grams != (START[0] | 1 << 8)
        parent, weight = parent[coded], counts[coded]
        seen = np.bincount(parent, weight, n + 1)
        excluded = np.bincount(parent, np.where(sizes > 1, counts[np.minimum(shorter, n - 1)], 0)[coded], n + 1) if n else np.zeros(1)
        return cls(grams, counts, np.append(counts, seen[n]), np.bincount(parent, minlength=n + 1), seen, excluded)

    @classmethod
    def part(cls, grams: np.ndarray, counts: np.ndarray, kinds: np.ndarray, seen: np.ndarray, excluded: np.ndarray) -> Trie:
        """Some n-grams of a larger trie with their sums there; ``EMPTY`` is the empty context."""
        order = np.argsort(grams)
        order = np.append(order[grams[order] != EMPTY], order[grams[order] == EMPTY])
        if EMPTY not in grams:
            return cls.build(np.zeros(0, np.int64), np.zeros(0))
        counts, kinds, seen, excluded = (values[order].astype(float) for values in (counts, kinds, seen, excluded))
        return cls(grams[order[:-1]], counts[:-1], np.append(counts[:-1], seen[-1]), kinds, seen, excluded)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Places of n-grams in the trie, -1 where missing."""
        if not len(self.grams):
            return np.full(len(grams), -1)
        at = np.searchsorted(self.grams, grams)
        at[at == len(self.grams)] = 0
        return np.where(self.grams[at] == grams, at, -1)

    def code(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each n-gram's last byte after those before it."""
        logs = np.zeros(len(grams))
        open_, longer = np.ones(len(grams), bool), np.full(len(grams), -1)
        for size in range(ORDER, -1, -1):
            found = _ending(grams, size + 1)
            context = self.find(found >> 8) if size else np.full(len(grams), len(self.grams))
            now = np.flatnonzero(open_ & (context >= 0))
            own, symbol = context[now], self.find(found[now])
            barred = np.where(longer[now] >= 0, self.excluded[longer[now]], 0)
            all_ = self.followers[own] + self.kinds[own] - barred
            hit = symbol >= 0
            share = np.where(hit, self.counts[symbol] if len(self.counts) else 0, all_ - self.seen[own] + barred)
            logs[now] += np.log10(share / np.where(all_ > 0, all_, 1), where=all_ > 0, out=np.zeros(len(now)))
            open_[now[hit]] = False
            longer[now] = own
        logs[open_] -= np.log10(257 - self.kinds[-1])
        return logs

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 of each text's probability."""
        if not texts:
            return np.zeros(0)
        grams, starts = longest_grams(texts)
        logs = self.code(grams)
        logs[starts[:-1]] = 0
        return np.add.reduceat(logs, starts[:-1])
