"""Detection of periodic runs: stretches of words that repeat with a fixed period, as broken generators write them.

A run is a maximal stretch of words whose smallest period ``q`` fits into it at
least ``min_exponent`` times.  Runs are found by their roots.  Every run holds a
Lyndon word of length ``q`` (least of its rotations, under one of the two
alphabet orders) that is the longest one starting at its place.  So each place
gives two candidates, and a candidate is extended in both directions by the
longest common extension (LCE) of two places.

Extensions to the right come from the suffix tree of the words, those to the left from
the tree of the reversed words, both built by Ukkonen's algorithm.  The LCE of
two suffixes is the depth of their lowest common ancestor: the least depth on the
Euler tour between their leaves, which a table of minima answers in constant time.

Words ``q`` apart are equal in a run, so a window of words in it recurs after
``q`` places.  Trees are only built for stretches where windows recur that
closely; no run can lie elsewhere, or reach over the edge of such a stretch.

Documents are independent rows: nothing is shuffled.  Defined results for odd
input: null and blank texts have no words and no runs; repeated rows are handled
one by one; columns besides ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.columns import sha256_hex
from reelscope.llm.hashing import mix

MIN_LENGTH = 24
MIN_EXPONENT = 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Suffix tree of a list of numbers above 0, with constant-time longest common extensions."""

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        self._grow([*symbols, 0])
        suffixes, depths = self._tour(1)
        self.rank = np.empty(self.size + 1, dtype=np.int64)
        self.rank[suffixes] = np.arange(self.size + 1)
        self.minima = [np.array(depths, dtype=np.int32)]
        span = 1
        while 2 * span <= self.size + 1:
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-span], last[span:]))
            span *= 2

    def _grow(self, text: list[int]) -> None:
        """Ukkonen's algorithm: add the symbols one by one, following suffix links.

        A branch has its depth, the place of a suffix through it, and its children by
        symbol.  A leaf is just the number ``~suffix``: its edge runs to the end.
        """
        depth, place, link, children = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                own = children[node]
                if not length:
                    if symbol in own:
                        if unlinked:
                            link[unlinked] = node
                        edge, length = at, 1
                        break
                    own[symbol] = ~(at - waiting + 1)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    child = own[text[edge]]
                    above = depth[node]
                    if child >= 0:
                        width = depth[child] - above
                        if length >= width:
                            edge += width
                            length -= width
                            node = child
                            continue
                        suffix = place[child]
                    else:
                        suffix = ~child
                    met = text[suffix + above + length]
                    if met == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    branch = len(depth)
                    depth.append(above + length)
                    place.append(suffix)
                    link.append(0)
                    children.append({met: child, symbol: ~(at - waiting + 1)})
                    own[text[edge]] = branch
                    if unlinked:
                        link[unlinked] = branch
                    unlinked = branch
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.depth, self.children = depth, children

    def _tour(self, order: int) -> tuple[list[int], list[int]]:
        """Suffixes in lexicographic order, and the least depth met on the tour before each.

        With ``order`` -1 greater symbols come first; the end of the text always does.
        """
        depth, children = self.depth, self.children
        suffixes, depths = [], []
        todo = [(0, 0)]
        while todo:
            node, least = todo.pop()
            while node >= 0:
                own = children[node]
                symbols = sorted(own, reverse=order > 0)
                if order < 0 and not symbols[0]:
                    symbols.append(symbols.pop(0))
                here = depth[node]
                node = own[symbols.pop()]
                for symbol in symbols:
                    todo.append((own[symbol], here))
            suffixes.append(~node)
            depths.append(least)
        return suffixes, depths

    def ranks(self, order: int) -> list[int]:
        """Lexicographic rank of every suffix, under the plain (1) or the reversed (-1) order of symbols."""
        if order > 0:
            return self.rank.tolist()
        rank = [0] * (self.size + 1)
        for place, suffix in enumerate(self._tour(order)[0]):
            rank[suffix] = place
        return rank

    def lce(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from the places ``a`` and ``b`` on; the two must differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for used in np.unique(level):
            at = level == used
            table = self.minima[used]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(used))])
        return out


def longest_lyndon_words(rank: list[int]) -> list[int]:
    """End of the longest Lyndon word from every place: where the next smaller suffix starts."""
    ends, smaller = [0] * (len(rank) - 1), [len(rank) - 1]
    for at in range(len(rank) - 2, -1, -1):
        own = rank[at]
        while rank[smaller[-1]] > own:
            smaller.pop()
        ends[at] = smaller[-1]
        smaller.append(at)
    return ends


def all_runs(symbols: list[int]) -> np.ndarray:
    """Rows ``start, length, period`` of every maximal stretch that holds its smallest period twice or more."""
    n = len(symbols)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    place = np.arange(n)
    found = []
    for order in (1, -1):
        after = np.array(longest_lyndon_words(forward.ranks(order)), dtype=np.int64)
        period = after - place
        right = forward.lce(place, after)
        # Place i - 1 of the words is place n - i of the reversed ones.
        left = backward.lce(n - place, n - after)
        length = left + period + right
        runs = np.stack([place - left, length, period], axis=1)
        found.append(runs[length >= 2 * period])
    return np.unique(np.concatenate(found), axis=0)


def recurring_stretches(symbols: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` outside of which no run can lie, not even in part."""
    window = min_length - min_length // min_exponent
    if len(symbols) < min_length:
        return []
    hashes, width = mix(symbols.astype(np.uint64) + np.uint64(1)), 1
    while width < window:
        step = min(width, window - width)
        hashes, width = mix(hashes[:-step] * _FACTOR + hashes[step:]), width + step
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    start = order[:-1][same]
    if not len(start):
        return []
    by_place = np.argsort(start)
    start, distance = start[by_place], (order[1:][same] - start)[by_place]
    while len(start):
        # A run of period q holds at least (min_exponent - 1) * q - window + 1 neighbouring windows that recur within q places.
        block = np.cumsum(np.diff(start, prepend=start[0] - 1) != 1)
        longest = (np.bincount(block) + window - 1) // (min_exponent - 1)
        near = distance <= longest[block]
        if near.all():
            break
        start, distance = start[near], distance[near]
    if not len(start):
        return []
    first = np.flatnonzero(np.diff(block, prepend=-1))
    last = np.append(first[1:], len(start)) - 1
    reach = np.minimum(np.maximum.accumulate(start[last] + longest[block[last]] + window), len(symbols))
    cuts = np.flatnonzero(start[first[1:]] > reach[:-1])
    return list(zip(start[first[np.append(0, cuts + 1)]].tolist(), reach[np.append(cuts, len(first) - 1)].tolist()))


def word_runs(words: list[bytes], min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> list[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` of a list of words, by start, then period."""
    if len(words) < min_length:
        return []
    numbers: dict[bytes, int] = {}
    symbols = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    if len(numbers) == len(words):
        return []
    runs = []
    for start, end in recurring_stretches(np.array(symbols), min_length, min_exponent):
        found = all_runs(symbols[start:end])
        found = found[found[:, 1] >= np.maximum(min_length, min_exponent * found[:, 2])]
        runs.extend((start + s, length, period) for s, length, period in found.tolist())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stay when every run keeps only its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at:start]
            at = end
    return kept + words[at:]


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of every document, and its words without their repetitions."""
    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            runs, collapsed = [], []
            for text in part.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                found = word_runs(words, min_length, min_exponent)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(b" ".join(without_repetitions(words, found)))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its most repetitive run, and digests of all runs and of the collapsed text."""
    found = find_runs(docs)
    # Exponents are compared as exact fractions, by products.
    order = lambda a, b: (F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
                          .when(a["length"] * b["period"] < b["length"] * a["period"], 1)
                          .when((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"])), -1)
                          .when((a["start"] == b["start"]) & (a["period"] == b["period"]), 0).otherwise(1))
    best = F.get(F.array_sort("runs", order), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("bigint").alias("exponent_milli"),
        sha256_hex(listed).alias("runs_sha256"), sha256_hex(F.col("collapsed")).alias("collapsed_sha256"))
