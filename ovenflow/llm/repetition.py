"""Find stretches of text that repeat the same words over and over, and shorten them to one copy.

A run is a stretch of words in which words ``period`` apart are equal, as long as
possible and at least four periods long.  Periods up to three are found by comparing
neighbours.  Longer ones are sought at the scales 4, 8, 16 ...: a hash selects
positions by nothing but the words around them, so that a run that repeats with a
period between one and two scales holds selected positions exactly one period apart.
Two selected positions in a row with equal words after them therefore propose a
period, which is then followed word by word in both directions.  Where the
words repeat much faster than the scale, nothing can be selected; these regions are known
from the smaller scales.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many periods; the scales below are chosen for it.
LEAST_PERIODS = 4
#: Longest period found by comparing neighbours; the scales begin one above.
SHORT_PERIODS = 3
#: Texts are searched together until they have so many words.
BLOCK_WORDS = 500_000

RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit names evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and have ``sizes`` numbers."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal, looking at ever longer pieces."""
    at, size = 0, 32
    while at < len(a):
        differ = a[at : at + size] != b[at : at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return len(a)


def short_runs(ids: np.ndarray) -> np.ndarray:
    """Runs with periods up to ``SHORT_PERIODS``: rows of start, length and period."""
    found = []
    for period in range(1, SHORT_PERIODS + 1):
        equal = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        fits = length >= LEAST_PERIODS * period
        start, length = start[fits], length[fits]
        if period > 1:  # one repeated word also repeats after two and three
            same = np.all([ids[start] == ids[start + i] for i in range(1, period)], axis=0)
            start, length = start[~same], length[~same]
        found.append(np.column_stack([start, length, np.full(len(start), period)]))
    return np.concatenate(found)


def selected(names: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose own name, or the one a scale later, is the smallest between the two.

    ``periodic`` positions, whose words repeat much faster than ``scale``, take no part.
    """
    none = np.iinfo(np.uint64).max
    names = names.copy()
    names[periodic] = none
    lowest = window_minimum(names, scale + 1)
    return np.flatnonzero(((lowest == names[: len(lowest)]) | (lowest == names[scale:])) & (lowest != none))


def followed(ids: np.ndarray, positions: np.ndarray, periods: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    """The full runs of proposed periods: start, length, period."""
    order = np.lexsort((positions, periods))
    positions, periods = positions[order], periods[order]
    apart = (periods[1:] != periods[:-1]) | (positions[1:] - positions[:-1] > 2 * scale)
    first = np.flatnonzero(np.concatenate([[True], apart]))
    last = np.concatenate([first[1:], [len(positions)]]) - 1
    runs = []
    for start, end, period in zip(positions[first].tolist(), positions[last].tolist(), periods[first].tolist()):
        end += period
        end += matching(ids[end:], ids[end - period :][: len(ids) - end])
        start -= matching(ids[:start][::-1], ids[period : start + period][::-1])
        if end - start >= LEAST_PERIODS * period:
            runs.append((start, end - start, period))
    return runs


def find_runs(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts laid end to end, as rows of start, length and period, sorted.

    ``sizes`` holds the texts' numbers of words, longest first.  Before the first and after
    every text stands an id that occurs nowhere else.  Larger scales look at the
    long texts only.
    """
    runs = short_runs(ids)
    ends = np.cumsum(sizes + 1) + 1
    names = mixed(ids.astype(np.uint64) + np.uint64(1))
    scale = 1
    while True:
        texts = int(np.searchsorted(-sizes, -LEAST_PERIODS * scale, side="right"))
        if not texts:
            return np.unique(runs, axis=0)
        size = int(ends[texts - 1])
        names = names[: size - scale + 1]
        doubled = mixed(names[:-scale] * np.uint64(0xD1342543DE82EF95) + names[scale:])
        if scale > SHORT_PERIODS:
            start, length, period = runs[(runs[:, 2] <= scale // LEAST_PERIODS) & (runs[:, 1] >= scale) & (runs[:, 0] < size)].T
            positions = selected(names, spread(start, length - scale + 1), scale)
            context = doubled[positions]
            order = np.argsort(context, kind="stable")
            positions, context = positions[order], context[order]
            gap = positions[1:] - positions[:-1]
            again = (context[1:] == context[:-1]) & (gap <= 2 * scale)
            if again.any():
                runs = np.concatenate([runs, np.array(followed(ids, positions[:-1][again], gap[again], scale), dtype=np.int64).reshape(-1, 3)])
        names = doubled
        scale *= 2


def search_texts(texts: list[list[bytes]], least_words: int) -> Iterator[tuple[list[dict], bytes]]:
    """Runs and shortened text of each text, given as lists of words."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    ids = -np.arange(1, sizes.sum() + len(sizes) + 2)
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    for i, start in zip(order, starts.tolist()):
        words = texts[i]
        ids[start : start + len(words)] = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    runs = find_runs(ids, sizes)
    runs = runs[runs[:, 1] >= least_words]
    keep = np.ones(len(ids), dtype=bool)
    keep[spread(runs[:, 0] + runs[:, 2], runs[:, 1] - runs[:, 2])] = False
    place = np.searchsorted(starts, runs[:, 0], side="right") - 1
    of_text: dict[int, list[dict]] = defaultdict(list)
    for text, (start, length, period) in zip(place.tolist(), runs.tolist()):
        of_text[order[text]].append({"start": start - int(starts[text]), "length": length, "period": period})
    begin = dict(zip(order, starts.tolist()))
    for i, words in enumerate(texts):
        if i in of_text:
            kept = keep[begin[i] : begin[i] + len(words)]
            words = [words[k] for k in np.flatnonzero(kept).tolist()]
        yield of_text.get(i, []), b" ".join(words)


def find_repetition(docs: DataFrame, text_col: str = "text", least_words: int = 6) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    Words are what spaces and the control characters 9 to 13 separate.  ``runs`` lists
    every run of ``least_words`` or more words as ``start`` (number of its first word,
    from 0), ``length`` and ``period`` (its smallest), by start and period.
    ``collapsed`` is the text without the words that only repeat: of each run, its first
    period stays, unless another run repeats it.  The remaining words are joined by one space.

    Null, empty and blank texts have no runs and an empty ``collapsed``.  Whole texts
    are searched, each within one task, whose memory grows with its longest text.
    Repeated rows get equal results; an empty table gives an empty one; existing
    columns of the two names are replaced.
    """

    @F.pandas_udf(RESULT)
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[list[dict], bytes]] = []
            block: list[list[bytes]] = []
            words = 0
            for text in batch:
                block.append(text.split())
                words += len(block[-1])
                if words >= BLOCK_WORDS:
                    found += search_texts(block, least_words)
                    block, words = [], 0
            if block:
                found += search_texts(block, least_words)
            yield pd.DataFrame(found, columns=["runs", "collapsed"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return (
        docs.withColumn("_repetition", searched(text))
        .withColumns({"runs": F.col("_repetition.runs"), "collapsed": F.col("_repetition.collapsed").cast("string")})
        .drop("_repetition")
    )
