"""Stretches of a text in which the same words come again and again.

A run is a stretch of words in which words ``period`` apart are equal, as long as
it can be. Runs are found while words are appended one by one. A suffix automaton
holds all parts of the text; its suffix links form a tree in which the way from a
word's state to the root has all parts that end at this word. Each part remembers
where it ended last. Appending a word recolours its way to the root, like the
access of a link-cut tree: the way falls into segments with the same last end, and
a segment whose parts are at least as long as the distance to that end shows a
square, that is, a repetition side by side. Squares at consecutive words are a run.

Most texts hardly repeat themselves. Words that lie in no repeated five words
can't belong to a run with four periods or more, so numpy picks out the stretches
in which runs are possible, and only those are appended to an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestead.llm.shingles import mixed, shingle_hashes, word_hashes
from homestead.shipping import ship_package

#: A run has at least this many words and periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
_GRAM = 5
_PORTION = 1 << 20
_NEVER = 1 << 60

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
_ARROW_RUN = pa.struct([(name, pa.int64()) for name in RUN.names])


def suffix_links(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of the words: length and link of each state, and the state of each prefix."""
    following, length, link, prefixes = [{}], [0], [-1], []
    last = 0
    for word in words:
        state = len(length)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            target = following[at][word]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(length)
                following.append(following[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = copy
                    at = link[at]
        prefixes.append(state)
        last = state
    return length, link, prefixes


def tops_of_paths(length: list[int], link: list[int]) -> list[int]:
    """The tree of links cut into downward paths: the top of each state's path.

    A path goes on to the child with most states below, so that the way from any
    state to the root changes paths only about as often as the logarithm of their number.
    """
    order = np.argsort(length, kind="stable").tolist()
    below, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order[1:]):
        up = link[state]
        below[up] += below[state]
        if not heavy[up] or below[state] > below[heavy[up]]:
            heavy[up] = state
    top = list(range(len(length)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def squares(words: list) -> Iterator[tuple[int, int]]:
    """Last word and period of every square whose period can't be split into shorter equal ones."""
    length, link, prefixes = suffix_links(words)
    top = tops_of_paths(length, link)
    segments: dict[int, list[tuple[int, int]]] = {}  # of each path, the highest one last: longest part, last end
    for end, state in enumerate(prefixes):
        while state > 0:
            path, longest, above = segments.setdefault(top[state], []), length[state], 0
            while path and above < longest:
                reach, before = path[-1]
                if end - before <= min(reach, longest):
                    yield end, end - before
                if reach <= longest:
                    path.pop()
                above = reach
            path.append((longest, end))
            state = link[top[state]]


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least two periods, by start and period."""
    latest: dict[int, list[int]] = {}
    found = []
    for end, period in squares(words):
        run = latest.get(period)
        if run and run[1] >= end - 1:
            run[1] = end
        else:
            latest[period] = run = [end - 2 * period + 1, end, period]
            found.append(run)
    return sorted((start, end - start + 1, period) for start, end, period in found)


def _stretches(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last of the neighbouring numbers in ``at``, and the stretch that each one is in."""
    new = np.append(True, np.diff(at) > 1)
    firsts = np.flatnonzero(new)
    return at[firsts], at[np.append(firsts[1:], len(at)) - 1], np.cumsum(new) - 1


def repeating_stretches(texts: list[bytes]) -> dict[int, list[tuple[int, int]]]:
    """For each text that may have runs, the first and last word of the stretches around them.

    Every five words of a run occur again at most one period away, which is a quarter of the run at most.
    """
    grams = [shingle_hashes(word_hashes(text), _GRAM) for text in texts]
    counts = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    row = np.arange(len(owner)) + owner * _GRAM  # leaves a gap between texts
    gram = np.concatenate([*grams, np.empty(0, np.uint64)]) ^ mixed(owner.astype(np.uint64))
    order = np.argsort(gram, kind="stable")
    apart = np.where(np.diff(gram[order]) == 0, np.diff(row[order]), _NEVER)
    nearest = np.empty(len(gram), np.int64)
    nearest[order] = np.minimum(np.append(apart, _NEVER), np.append(_NEVER, apart))[: len(gram)]
    at = np.flatnonzero(nearest < _NEVER)
    while len(at):
        first, last, stretch = _stretches(row[at])
        near = nearest[at] * LEAST_PERIODS <= (last - first + _GRAM)[stretch]
        if near.all():
            break
        at = at[near]
    out: dict[int, list[tuple[int, int]]] = {}
    if len(at):
        _, _, stretch = _stretches(row[at])
        firsts = np.flatnonzero(np.diff(stretch, prepend=-1))
        for a, b in zip(at[firsts], at[np.append(firsts[1:], len(at)) - 1]):
            out.setdefault(int(owner[a]), []).append((int(place[a]), int(place[b]) + _GRAM - 1))
    return out


def long_runs(words: list[bytes], stretches: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Start, length and period of the text's runs with enough words and periods."""
    found = []
    for first, last in stretches:
        for start, length, period in runs_of(words[first : last + 1]):
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.append((first + start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run has after its first period."""
    kept, upto = [], 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[upto:first]
        upto = max(upto, last)
    return kept + words[upto:]


def find_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """Runs of every whole text, and the text without repetitions.

    Returns the columns ``keep`` of ``docs`` with ``runs``, structs of start (number of
    the first word, from 0), length and period in words, ordered by start and
    period, and ``collapsed``, the words outside all runs and the first period of each
    run, joined by one space. Words end at ASCII white space, and letters count as
    they are. A run has six words and four periods at least, and its period is the
    smallest possible. Null text counts as empty. Rows are worked on singly, so
    repeated rows give the same.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = size = 0
            for i, length in enumerate(pc.binary_length(batch.column(0)).to_pylist()):
                size += length or 0
                if size >= _PORTION or i + 1 == batch.num_rows:
                    part = batch.slice(first, i + 1 - first)
                    texts = [(t or "").encode() for t in part.column(0).to_pylist()]
                    stretches = repeating_stretches(texts)
                    runs, collapsed = [], []
                    for number, text in enumerate(texts):
                        words = text.split()
                        runs.append(long_runs(words, stretches[number]) if number in stretches else [])
                        collapsed.append(b" ".join(without_repeats(words, runs[-1])))
                    rows = pa.array([[dict(zip(RUN.names, run)) for run in of] for of in runs], pa.list_(_ARROW_RUN))
                    texts = pa.array(collapsed, pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([*part.columns[1:], rows, texts], [*part.schema.names[1:], "runs", "collapsed"])
                    first, size = i + 1, 0

    schema = T.StructType([*(docs.schema[name] for name in keep), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return docs.select(F.col("text"), *(F.col(name) for name in keep)).mapInArrow(find, schema)
