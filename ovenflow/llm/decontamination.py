"""Find benchmark questions and answers inside training documents.

The test items are cut into windows of consecutive words.  An Aho-Corasick
automaton over all windows scans each document; offsets of the matches are
mapped back to the words and characters of the original text.  A large
benchmark is dealt to several automata, whose findings are merged.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.modeling.util import broadcast_if_small
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

WINDOW_WORDS = 10
#: Bytes of item text that go into one automaton; it takes about 430 bytes of memory for each.
PART_BYTES = 1 << 20

#: UTF-8 bytes of a text to lower-case words parted by spaces: ASCII letters and digits and all else beyond ASCII are word characters.
_KEPT = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_NORMAL = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_NORMAL = bytes(_NORMAL[b] if _NORMAL[b] in _KEPT else 32 for b in range(256))

#: Hit passages: numbers of the first word and the one after the last, then code points, end exclusive.
RUNS = "array<struct<first:int,last:int,start:int,end:int>>"
RESULT = f"n_words long, items array<string>, runs {RUNS}"


def item_windows(text: bytes, size: int = WINDOW_WORDS) -> set[bytes]:
    """All windows of ``size`` consecutive words; a shorter item is one window, an empty one has none."""
    words = text.translate(_NORMAL).split()
    if not words:
        return set()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def bounded_parts(items: Iterator[tuple[str, bytes]], size: int, part_bytes: int) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """Deal items out to parts of about ``part_bytes``; longer items are cut so that no window is lost or added."""
    part, held = set(), 0
    for item, text in items:
        words = text.translate(_NORMAL).split()
        step = max(1, len(words) * part_bytes // (len(text) + 1))
        for begin in range(0, max(1, len(words) - size + 1), step):
            piece = b" ".join(words[begin : begin + step + size - 1])
            if part and held + len(piece) > part_bytes:
                yield tuple(sorted(part))
                part, held = set(), 0
            part.add((item, piece))
            held += len(piece)
    yield tuple(sorted(part))


@lru_cache(maxsize=1)
def load_automaton(items: tuple[tuple[str, bytes], ...], size: int):
    """The automaton over all items' windows, built once per Python worker; each window knows its items."""
    import ahocorasick

    load_automaton.cache_clear()  # lets the automaton before go, so that only one is in memory
    owners: dict[bytes, list[str]] = {}
    for item, text in items:
        for window in item_windows(text, size):
            owners.setdefault(window, []).append(item)
    automaton = ahocorasick.Automaton()
    for window, found in owners.items():
        automaton.add_word(f" {window.decode('latin-1')} ", (len(window), found))
    if owners:
        automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
    """Number of words, items found and hit passages of one text."""
    words = text.translate(_NORMAL).split()
    if not words or not len(automaton):
        return len(words), [], []
    line = f" {b' '.join(words).decode('latin-1')} "
    items: set[str] = set()
    ends, starts = [], []
    for end, (length, owners) in automaton.iter(line):
        items.update(owners)
        ends.append(end)
        starts.append(end - length)
    if not ends:
        return len(words), [], []
    # Offsets in the line to word numbers: the k-th word begins after the k-th space.
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.searchsorted(spaces, np.array(starts) - 1), 1)
    np.add.at(change, np.searchsorted(spaces, np.array(ends)), -1)
    hit = np.cumsum(change)[:-1] > 0
    # Word numbers to characters of the original: continuation bytes of UTF-8 are no characters.
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[0], (np.frombuffer(text.translate(_NORMAL), np.uint8) != 32).view(np.int8), [0]])
    edges = np.flatnonzero(np.diff(inside))
    char_at = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    first, last = runs[::2], runs[1::2]
    found = zip(first.tolist(), last.tolist(), char_at[edges[2 * first]].tolist(), char_at[edges[2 * last - 1]].tolist())
    return len(words), sorted(items), list(found)


def merged_runs(runs: F.Column) -> F.Column:
    """Passages that overlap or follow each other without a word between them become one."""

    def add(done: F.Column, run: F.Column) -> F.Column:
        before = F.get(done, F.size(done) - 1)
        longer = F.struct(
            before["first"].alias("first"),
            F.greatest(before["last"], run["last"]).alias("last"),
            before["start"].alias("start"),
            F.greatest(before["end"], run["end"]).alias("end"),
        )
        apart = F.coalesce(before["last"] < run["first"], F.lit(True))
        return F.when(apart, F.array_append(done, run)).otherwise(F.array_append(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), longer))

    return F.aggregate(F.array_sort(runs), F.array().cast(RUNS), add)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated`` to every row of ``docs``.

    ``items`` are the ids (as sorted strings) of the benchmark items with a
    window in the text, ``spans`` the hit passages as character offsets.

    A null text has no words.  Items without text or id are left out; items of
    one id count once; equal windows of several items count for each.  An empty
    benchmark finds nothing.  Existing columns of the five names are replaced.
    The documents are read once for every ``part_bytes`` of the benchmark.
    """
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")
    )
    spark = docs.sparkSession
    parts = bounded_parts(((r["item"], bytes(r["text"])) for r in items.toLocalIterator()), window_words, part_bytes)

    def scanned(part: tuple[tuple[str, bytes], ...]):
        sent = spark.sparkContext.broadcast(part)

        @F.pandas_udf(RESULT)
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            automaton = load_automaton(sent.value, window_words)
            for texts in batches:
                yield pd.DataFrame([scan(t, automaton) for t in texts], columns=["n_words", "items", "runs"])

        return found

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    result = docs.withColumn("_scan", scanned(next(parts))(text)).withColumns({"_items": F.col("_scan.items"), "_runs": F.col("_scan.runs")})
    # What the other parts find is kept by text, since rows need no id of their own.
    path = run_path(spark, "benchmark-parts")
    others = [
        write_parquet(
            docs.select(F.sha2(text, 256).alias("_text"), scanned(part)(text).alias("_scan"))
            .where(F.size("_scan.items") > 0)
            .select("_text", F.col("_scan.items").alias("_more_items"), F.col("_scan.runs").alias("_more_runs"))
            .dropDuplicates(["_text"]),
            f"{path}/{number}",
        )
        for number, part in enumerate(parts)
    ]
    if others:
        gathered = [F.flatten(F.collect_list(c)).alias(c) for c in ("_more_items", "_more_runs")]
        more = broadcast_if_small(reduce(DataFrame.union, others).groupBy("_text").agg(*gathered), 20_000)
        both = lambda a, b: F.when(F.col(b).isNull(), F.col(a)).otherwise(F.concat(a, b))
        result = (
            result.withColumn("_text", F.sha2(text, 256))
            .join(more, "_text", "left")
            .withColumns({"_items": F.array_sort(F.array_distinct(both("_items", "_more_items"))), "_runs": merged_runs(both("_runs", "_more_runs"))})
            .drop("_text", "_more_items", "_more_runs")
        )
    n_hit = F.aggregate("_runs", F.lit(0).cast("long"), lambda n, r: n + (r["last"] - r["first"]))
    spans = F.transform("_runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))
    return (
        result.withColumns({"n_words": F.col("_scan.n_words"), "n_hit": n_hit, "items": F.col("_items"), "spans": spans})
        .withColumn("contaminated", F.col("n_hit") > 0)
        .drop("_scan", "_items", "_runs")
    )
