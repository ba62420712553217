"""Near-duplicate groups equal those of comparing all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ovenflow.llm import groups, simhash


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def by_all_pairs(prints, radius):
    """Smallest id reachable, from comparing everything with everything."""
    ids = sorted(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_texts_and_groups(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "ABC", "x y"]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 300))] for _ in range(25)]
    texts = [" ".join(w) for w in base]
    for w in base[:12]:
        for _ in range(3):
            changed = list(w)
            changed[rng.randrange(len(w))] = "new"
            texts.append("\n".join(changed))
    texts += [None, "", " \t ", texts[0], texts[0], "one", "One", "word " * 70_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, fingerprint int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == by_all_pairs(prints, 2)


def test_links_in_a_large_group(spark):
    """Many fingerprints around one centre, dealt out in small tiles."""
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    prints = {}
    for i in range(400):
        p = centre if i % 3 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 5)):
            p ^= 1 << rng.randrange(64)
        if p not in prints.values():
            prints[i] = p
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in prints.items()]
    df = spark.createDataFrame(rows, "node long, fingerprint long")
    for radius in (1, 2, 3):
        links = simhash.link_fingerprints(df, radius, tile_rows=30)
        got = {i: i for i in prints} | {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
        assert got == by_all_pairs(prints, radius)


def test_bit_sliced_distances():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 130, np.uint64)
    prints[50:] = prints[0] ^ (np.uint64(1) << rng.integers(0, 64, 80).astype(np.uint64))
    allowed = rng.random((130, 130)) < 0.9
    for radius in (0, 1, 2, 3, 7):
        expected = (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius) & allowed
        assert (simhash.within_radius(prints, allowed, radius) == expected).all()


def test_components_of_a_long_path(spark):
    order = list(range(300))
    random.Random(2).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:]) if a % 7] + [(5, 5), (None, 3), (1000, 1001), (1001, 1000)]
    got = {r["node"]: r["component"] for r in simhash.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {i: i for i in range(300)} | {1000: 1000, 1001: 1000}
    for _ in range(300):
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    assert got == {n: r for n, r in root.items() if any(n in x and x[0] not in (None, x[1]) for x in links)}


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).collect() == []
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a"), (None, "b"), (4, "b")], empty.schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 4), (4, 4)]
