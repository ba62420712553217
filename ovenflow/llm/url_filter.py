"""Judge urls by rules and by an exact list of hosts that costs no join.

The host list becomes a cascade of Bloom filters.  The first level holds the
listed hosts; the next holds the hosts of the corpus that the first wrongly
lets pass; the one after it the listed hosts that the second wrongly holds;
and so on until no mistake is left.  As every host of the corpus took part in
the making, the answer is exact for all of them, and the filters travel with the
plan as plain numbers.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

BITS_PER_KEY = 8
HASHES = 5
#: Keys of one level that may travel with the plan, at a byte each; a longer list is joined instead.
MAX_KEYS = 4_000_000


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits as longs, and the number that sets its hashes apart."""

    words: tuple[int, ...]
    salt: int

    def holds(self, key: F.Column) -> F.Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # computed once while planning
        found = F.lit(True)
        for bit in positions(key, 64 * len(self.words), self.salt):
            found = found & (F.getbit(words[F.floor(bit / 64).cast("int")], (bit % 64).cast("int")) == 1)
        return found


def positions(key: F.Column, n_bits: int, salt: int) -> list[F.Column]:
    return [F.pmod(F.xxhash64(key, F.lit(salt * HASHES + i)), F.lit(n_bits)) for i in range(HASHES)]


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (ASCII letters lower-cased) and path of a url; both empty where it is null or has no ``://``."""
    start = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def best_rule(rules: Sequence[Rule], host: F.Column, path: F.Column) -> F.Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def build_cascade(universe: DataFrame, listed: F.Column) -> list[Level] | None:
    """The levels that tell the ``listed`` keys of ``universe`` from all others.

    ``universe`` has one column ``key`` without repeats, and is read twice a
    level, so it should be a written table.  None: a level would exceed
    ``MAX_KEYS``.
    """
    levels: list[Level] = []
    held, others = universe.where(listed), universe.where(~listed)
    while True:
        n_keys = held.count()
        if n_keys == 0:
            return levels
        if n_keys > MAX_KEYS:
            return None
        n_words = n_keys * BITS_PER_KEY // 64 + 1
        bit = F.explode(F.array(*positions(F.col("key"), 64 * n_words, len(levels)))).alias("bit")
        filled = (
            held.select(bit)
            .groupBy(F.floor(F.col("bit") / 64).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits"))
        )
        words = [0] * n_words
        for r in filled.collect():
            words[r["word"]] = r["bits"]
        level = Level(tuple(words), len(levels))
        levels.append(level)
        held, others = others.where(level.holds(F.col("key"))), held


def in_cascade(levels: Sequence[Level], key: F.Column) -> F.Column:
    """Whether the key is listed: it is when it passes an odd number of levels in a row."""
    found = F.lit(len(levels) % 2 == 1)
    for i in range(len(levels) - 1, -1, -1):
        found = F.when(levels[i].holds(key), found).otherwise(F.lit(i % 2 == 1))
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: F.Column, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row of ``pages``.

    The longest rule that fits a url decides (of equally long ones the last by
    name).  Without one, hosts for which ``listed`` (a condition on the
    column ``key``) is true are blocked and all others allowed.

    Null urls and those without ``://`` have an empty host and path, and are
    judged like any other.  Repeated rows stay; an empty table gives an empty
    one; existing columns of the four names are replaced.
    """
    host, path = url_parts(F.col(url_col))
    universe = write_parquet(pages.select(host.alias("key")).distinct(), run_path(pages.sparkSession, "hosts"))
    listed = F.coalesce(listed, F.lit(False))
    levels = build_cascade(universe, listed)
    judged = pages.withColumns({"host": host, "path": path})
    if levels is None:
        judged = judged.join(universe.select(F.col("key").alias("host"), listed.alias("_listed")), "host", "left")
    else:
        judged = judged.withColumn("_listed", in_cascade(levels, F.col("host")))
    return (
        judged.withColumn("_rule", best_rule(rules, F.col("host"), F.col("path")))
        .withColumn("rule", F.col("_rule.rule"))
        .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("_listed"), "block").otherwise("allow")))
        .drop("_rule", "_listed")
    )
