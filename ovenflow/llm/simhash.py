"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in some blocks of bits, so only
fingerprints that share such blocks are compared.  The comparison is
bit-sliced: bit planes are stored vertically, carry-save counters add up the
differing bits of 64 pairs per machine word, and rows whose pairs all exceed the
radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.components import connected_components
from ovenflow.llm.groups import deal_tiles, local_roots, may_meet, whole_groups
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

SEED = 42
SHINGLES_AT_ONCE = 65_536
#: A long word with the lowest bit of each byte set.
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set; eight byte-wide counters share a word."""
    lanes = (hashes[:, None] >> _SHIFTS) & _LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64).T.ravel()


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash over the word shingles of a text (ASCII letters lower-cased); 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    n = len(words) - shingle_words + 1
    counts = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        part = words[i : i + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        counts += bit_counts(np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64))
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little", signed=True)


def within_radius(prints: np.ndarray, allowed: np.ndarray, radius: int) -> np.ndarray:
    """Which of the ``allowed`` pairs of 64-bit fingerprints differ in at most ``radius`` bits."""
    n = len(prints)
    pad = -n % 64
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes, alive = (
        np.ascontiguousarray(np.packbits(np.pad(x, ((0, 0), (0, pad))), axis=1, bitorder="little")).view(np.uint64)
        for x in (bits.T, allowed)
    )
    flips = np.where(bits, np.uint64(2**64 - 1), np.uint64(0))
    rows = np.arange(n)
    # The counters start so that they overflow at radius + 1.
    width = radius.bit_length()
    start = 2**width - 1 - radius
    counters = [np.full(alive.shape, 2**64 - 1 if start >> i & 1 else 0, np.uint64) for i in range(width)]
    for plane in range(64):
        if plane % 8 == 0:
            kept = alive.any(axis=1)
            if not kept.all():
                rows, alive, counters = rows[kept], alive[kept], [c[kept] for c in counters]
            if not len(rows):
                break
        carry = planes[plane][None, :] ^ flips[rows, plane][:, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        alive &= ~carry
    linked = np.zeros((n, n), bool)
    linked[rows] = np.unpackbits(alive.view(np.uint8), axis=1, bitorder="little")[:, :n]
    return linked


def link_fingerprints(prints: DataFrame, radius: int, tile_rows: int = 2048) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct ``fingerprint`` values, each with a ``node``.  Of
    ``radius + 2`` blocks of bits two such fingerprints share at least two;
    every choice of two blocks is one key.  Per group, as many links come
    back as join its members, not one for every pair.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen) for chosen in combinations(range(blocks), 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keyed = prints.select(
        "node",
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("band", "key"),
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, number in whole_groups(batches, ["band", "key", "tile_a", "tile_b"]):
            linked = within_radius(frame["fingerprint"].to_numpy().view(np.uint64), may_meet(number, frame), radius)
            some = linked.any(axis=1)
            if some.any():
                nodes = frame["node"].to_numpy()[some]
                roots = local_roots(linked[np.ix_(some, some)])
                other = roots != np.arange(len(roots))
                yield pd.DataFrame({"a": nodes[other], "b": nodes[roots[other]]})

    return deal_tiles(keyed, ["band", "key"], "fingerprint", tile_rows).mapInPandas(compared, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  ``fingerprint`` is a signed long.

    Null texts and texts without words have fingerprint 0 and are linked like
    any other.  Rows without id get a component but never name one: a group of
    such rows alone has a null one.  Rows that share an id share a row each.
    An empty table gives an empty one; further columns are ignored.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found = write_parquet(
        docs.select(F.col(id_col).cast("long").alias("_id"), fingerprints(text).alias("fingerprint")),
        run_path(spark, "fingerprints"),
    )
    # Copies meet here once; what follows sees distinct fingerprints only.
    prints = write_parquet(
        found.groupBy("fingerprint").agg(F.min("_id").alias("node")), run_path(spark, "distinct-fingerprints")
    )
    groups = connected_components(link_fingerprints(prints.where("node is not null"), radius))
    named = prints.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return found.join(named, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")
