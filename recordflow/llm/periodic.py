"""Runs of words that repeat with one period, and texts without the repetition.

A run is a stretch of words in which words `period` apart are the same, as long as it
can be, with a period as short as it can be.  Long ones come from stuck generators,
broken crawls and padded pages.

1. A run's three-word strings keep coming back at most one period later.  Stretches of
   a text in which they don't are left out; most texts have no other.
2. A suffix automaton holds the rest.  Its states, linked to their longest suffixes,
   form a tree in which every state remembers where its words ended last.
3. Words are then appended one by one.  Each recolours the path from its state to the
   root, as the access operation of a link-cut tree does: segments of one colour, kept
   by heavy path, are cut off and replaced by one.  If a segment's words ended `d` words
   ago and are at least `d` long, they touch their last occurrence: a square of period
   `d`, which is extended to its run.

Words are separated by white space (ASCII).  Defined cases: a null text counts as empty;
one without runs keeps all its words; each text is handled by itself, so rows may
repeat; an empty table gives an empty result; columns named `runs` or `collapsed` are
replaced.  A worker needs about half a kilobyte for each word of the longest stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from recordflow.llm.text_block import TextBlock, with_text_columns

RUN_TYPE = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
COLUMNS = StructType([StructField("runs", ArrayType(RUN_TYPE)), StructField("collapsed", StringType())])

#: Words of the strings that tell whether a stretch can hold a run.
GRAM = 3


class SuffixAutomaton:
    """States of a word sequence: the longest string of each, its link, and the state of every prefix."""

    def __init__(self, words: list[int]):
        follow, link, length, prefix = [{}], [-1], [0], []
        last = 0
        for word in words:
            state, at = len(length), last
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and word not in follow[at]:
                follow[at][word] = state
                at = link[at]
            if at >= 0:
                target = follow[at][word]
                if length[target] != length[at] + 1:
                    clone = len(length)
                    follow.append(follow[target].copy())
                    length.append(length[at] + 1)
                    link.append(link[target])
                    link[target] = clone
                    while at >= 0 and follow[at].get(word) == target:
                        follow[at][word] = clone
                        at = link[at]
                    target = clone
                link[state] = target
            last = state
            prefix.append(state)
        self.link, self.length, self.prefix = link, length, prefix

    def heavy_tops(self) -> list[int]:
        """The top state of every state's heavy path; a path goes on to the child with the most states below."""
        link, n = self.link, len(self.link)
        downwards = np.argsort(self.length, kind="stable").tolist()
        below, heavy = [1] * n, [0] * n
        for state in reversed(downwards[1:]):
            parent = link[state]
            below[parent] += below[state]
            if not heavy[parent] or below[state] > below[heavy[parent]]:
                heavy[parent] = state
        top = list(range(n))
        for state in downwards[1:]:
            if heavy[link[state]] == state:
                top[state] = top[link[state]]
        return top


def runs_of(words: list[int], shortest: int, exponent: int) -> list[tuple[int, int, int]]:
    """All runs of at least `shortest` words and `exponent` periods: start, length, period."""
    automaton = SuffixAutomaton(words)
    link, length, top = automaton.link, automaton.length, automaton.heavy_tops()
    colours: dict[int, list[tuple[int, int]]] = {}  # by heavy path: longest string and last end of each segment, the top one last
    found, known_until, n = [], {}, len(words)
    for end, state in enumerate(automaton.prefix):
        while state > 0:
            path, reach = top[state], length[state]
            segments = colours.setdefault(path, [])
            longest = 0
            while segments and longest < reach:
                longest, before = segments[-1]
                period = end - before
                if min(longest, reach) >= (exponent - 1) * period and known_until.get(period, -1) <= end:
                    first, stop = end - period, end + 1
                    while first > 0 and words[first - 1] == words[first - 1 + period]:
                        first -= 1
                    while stop < n and words[stop] == words[stop - period]:
                        stop += 1
                    known_until[period] = stop
                    if stop - first >= shortest:
                        found.append((first, stop - first, period))
                if longest <= reach:
                    segments.pop()
            segments.append((reach, end))
            state = link[path]
    return sorted(found)


def stretches(words: np.ndarray, docs: np.ndarray, exponent: int) -> list[tuple[int, int]]:
    """Ranges of words, apart from each other, outside of which no run can reach."""
    n = len(words) - GRAM + 1
    if n <= 0:
        return []
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    grams = (words[:n] * multiplier + words[1 : n + 1]) * multiplier + words[2 : n + 2]
    grams = (grams ^ (grams >> np.uint64(29))) * multiplier
    bits = np.uint64(int(n).bit_length())
    # The place in the low bits keeps equal strings in order; strings that differ only there count as equal, which adds work but loses nothing.
    order = np.sort(grams >> bits << bits | np.arange(n, dtype=np.uint64))
    place = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    again = np.flatnonzero(order[1:] >> bits == order[:-1] >> bits) + 1
    back = np.full(n, n, dtype=np.int64)
    back[place[again]] = place[again] - place[again - 1]
    at = np.flatnonzero((back < n) & (docs[:n] == docs[GRAM - 1 :]))
    at = at[docs[at] == docs[at - back[at]]]
    while True:
        # In a run of period q, at least (exponent - 1) * q - 2 strings in a row come back after q words or fewer.
        first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (docs[at[1:]] != docs[at[:-1]])])) if len(at) else at
        size = np.diff(np.append(first, len(at)))
        longest = (size + GRAM - 1) // (exponent - 1)
        fits = back[at] <= np.repeat(longest, size)
        if fits.all():
            break
        at = at[fits]
    out: list[tuple[int, int]] = []
    for start, end, reach in zip(at[first].tolist(), (at[first] + size + GRAM - 1).tolist(), longest.tolist()):
        start = max(start - reach, int(np.searchsorted(docs, docs[start])))
        while out and start < out[-1][1]:
            before = out.pop()
            start, end = min(start, before[0]), max(end, before[1])
        out.append((start, end))
    return out


def with_runs(docs: DataFrame, text: str = "text", shortest: int = 6, exponent: int = 4) -> DataFrame:
    """`docs` with `runs`, the array of (start, length, period) by start, then period, and `collapsed`.

    A run has at least `shortest` words and `exponent` periods, 3 or more.  `collapsed` has the text's
    words, joined by single spaces, without those that lie in a run after its first period.
    """
    if exponent < 3:
        raise ValueError("runs need at least three periods")

    def measure(block: TextBlock) -> dict[str, pa.Array]:
        begins, ends, owner = block.words
        first_word = np.searchsorted(owner, np.arange(len(block) + 1))
        hashes = block.hashes(begins, ends)
        keep = np.ones(len(owner), dtype=bool)
        found, run_docs = [], []
        for low, high in stretches(hashes, owner, exponent):
            doc = int(owner[low])
            names = np.unique(hashes[low:high], return_inverse=True)[1].tolist()
            for start, length, period in runs_of(names, shortest, exponent):
                keep[low + start + period : low + start + length] = False
                found.append((low + start - first_word[doc], length, period))
                run_docs.append(doc)
        runs = np.array(found, dtype=np.int64).reshape(-1, 3)
        items = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        offsets = pa.array(np.searchsorted(np.array(run_docs, dtype=np.int64), np.arange(len(block) + 1)).astype(np.int32))
        return {"runs": pa.ListArray.from_arrays(offsets, items), "collapsed": joined_words(block, begins[keep], ends[keep], owner[keep])}

    return with_text_columns(docs, text, measure, COLUMNS)


def joined_words(block: TextBlock, begins: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> pa.Array:
    """Every document's given words with one space between them."""
    inside = np.zeros(len(block.data) + 1, dtype=np.int8)
    inside[begins] += 1
    inside[ends] -= 1
    taken = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    spaced = np.flatnonzero(owner[1:] == owner[:-1])  # words with another one after them in their document
    taken[ends[spaced]] = True
    data = block.data.copy()
    data[ends[spaced]] = 32
    sizes = np.concatenate([[0], np.cumsum(block.count_in_documents(taken))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(block), pa.py_buffer(sizes), pa.py_buffer(data[taken]))
