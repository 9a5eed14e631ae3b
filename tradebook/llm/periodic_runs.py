"""Runs: stretches of a text whose words repeat with a fixed period, as in looping model output.

Only stretches whose eight-word windows all occur twice can hold a run. Of each such stretch a suffix
tree is grown, and one of its reversal; a tour of a tree's leaves turns the longest common extension
of two places into a range minimum, answered in constant time. Every run has a period that is a
Lyndon word, the longest one at its place under one of the two orders of the words, so extending
these in both directions finds all runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradebook.llm.rows import id_and_text, map_rows
from tradebook.llm.words import windows, word_hashes

#: A run has at least this many words and periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

RUNS = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_runs": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "period": pa.int64(),
        "exponent_milli": pa.int64(),
        "runs_sha256": pa.string(),
        "collapsed_sha256": pa.string(),
        "collapsed": pa.string(),
    }.items()
)


def suffix_tree(words: list[int], symbols: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's tree of ``words``, whose last symbol, 0, occurs nowhere else.

    Returns the child for every ``node * symbols + first word`` and where each node's edge begins and
    ends in ``words``. Node 0 is the root.
    """
    child, begin, end, link = {}, [0], [0], [0]
    node = edge = depth = pending = 0
    for i, word in enumerate(words):
        pending += 1
        unlinked = 0
        while pending:
            if not depth:
                edge = i
            key = node * symbols + words[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(begin)
                begin.append(i)
                end.append(len(words))
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                span = end[below] - begin[below]
                if depth >= span:
                    edge, depth, node = edge + span, depth - span, below
                    continue
                at = begin[below] + depth
                if words[at] == word:
                    if unlinked:
                        link[unlinked] = node
                    depth += 1
                    break
                fork = len(begin)
                begin += [begin[below], i]
                end += [at, len(words)]
                link += [0, 0]
                begin[below] = at
                child[key] = fork
                child[fork * symbols + words[at]] = below
                child[fork * symbols + word] = fork + 1
                if unlinked:
                    link[unlinked] = fork
                unlinked = fork
            pending -= 1
            if node:
                node = link[node]
            elif depth:
                depth, edge = depth - 1, i - pending + 1
    return child, begin, end


class CommonExtensions:
    """How many words two places of a text have in common from there on."""

    def __init__(self, words: np.ndarray):
        """``words`` are positive numbers; ``rank`` is the order of the suffixes, the empty one first."""
        symbols = int(words.max()) + 1
        text = [*words.tolist(), 0]
        child, begin, end = suffix_tree(text, symbols)
        edges = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(edges)
        below = np.fromiter(child.values(), np.int64, len(child))[order]
        parents = edges[order] // symbols
        first = np.searchsorted(parents, np.arange(len(begin) + 1)).tolist()
        below = below.tolist()
        # The tour keeps the leaves and the depth of the shallowest node between one leaf and the next.
        leaves, shallowest = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, above, low = stack.pop()
            depth = above + end[node] - begin[node]
            at, stop = first[node], first[node + 1]
            if at == stop:
                leaves.append(len(text) - depth)
                shallowest.append(low)
            else:
                stack += [(below[k], depth, depth) for k in range(stop - 1, at, -1)]
                stack.append((below[at], depth, low))
        self.rank = np.empty(len(text), np.int64)
        self.rank[leaves] = np.arange(len(text))
        self.least = [np.array(shallowest, np.int32)]
        while 2 << len(self.least) <= 2 * len(text):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For arrays of places, no place with itself."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        common = np.empty(len(a), np.int64)
        for k in np.unique(level):
            these = level == k
            common[these] = np.minimum(self.least[k][low[these]], self.least[k][high[these] - (1 << k)])
        return common


def next_lesser(rank: list[int]) -> list[int]:
    """For each place the next one of lower rank, or -1."""
    result, open_places = [-1] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            result[open_places.pop()] = i
        open_places.append(i)
    return result


def runs_of_stretch(words: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """Rows of start, length and period."""
    n = len(words)
    words = np.unique(words, return_inverse=True)[1] + 1
    ahead, behind = CommonExtensions(words), CommonExtensions(words[::-1])
    found = []
    for rank in (ahead.rank, -ahead.rank):
        after = np.array(next_lesser(rank.tolist())[:n])
        root = np.flatnonzero(after >= 0)
        period = after[root] - root
        before = behind(n - root, n - after[root])
        length = before + period + ahead(root, after[root])
        long = length >= np.maximum(least_words, least_periods * period)
        found.append(np.stack([root - before, length, period], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs as rows of start, length and period, by start and then period.

    ``words`` holds a number for each word. A run is as long as its period allows, and its period is
    the smallest one that it has.
    """
    if least_periods < 3:
        raise ValueError(f"runs of fewer than three periods aren't all found, asked for {least_periods}")
    size = least_words // least_periods  # each window of this size in a run occurs a period away too
    _, window, count = np.unique(windows(words, size), return_inverse=True, return_counts=True)
    repeated = np.concatenate([[False], count[window] > 1, [False]])
    borders = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2) + [0, size - 1]
    found = [np.empty((0, 3), np.int64)]
    for start, end in borders[borders[:, 1] - borders[:, 0] >= least_words]:
        found.append(runs_of_stretch(words[start:end], least_words, least_periods) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def described(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        text = text or b""
        runs = find_runs(word_hashes(text, lower=False))
        words = text.split()
        if len(runs):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        listed = runs.tolist()
        # Whole numbers compare exactly: a / b > c / d if a * d > c * b.
        best = None
        for run in listed:
            if best is None or run[1] * best[2] > best[1] * run[2]:
                best = run
        collapsed = b" ".join(words)
        yield (
            doc_id,
            len(listed),
            *(best or [None] * 3),
            best and 1000 * best[1] // best[2],
            hashlib.sha256("".join("%d,%d,%d\n" % tuple(run) for run in listed).encode()).hexdigest(),
            hashlib.sha256(collapsed).hexdigest(),
            collapsed.decode(errors="replace"),
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its periodic runs and its text with each run cut down to one period.

    Words are separated by spaces and the ASCII controls 9 to 13. A run has at least 24 words and three
    periods. ``start``, ``length``, ``period`` and ``exponent_milli`` (periods per run, times 1000) are
    those of the run with most periods; of equals, the first and then the one of shortest period. They
    are null without a run. ``collapsed`` holds the words that are left, joined by spaces; the digests
    are those of all runs, a line each, and of ``collapsed``. A null text has no words. Repeated rows
    stay, and rows without ``doc_id`` too.
    """
    return map_rows(id_and_text(docs), described, RUNS)
