"""Links and groups of vectors equal those of comparing all with all."""

from __future__ import annotations

import numpy as np

from ovenflow.llm import embeddings


def plain(vectors, threshold=0.9):
    ids = sorted(vectors)
    rows = np.array([vectors[i] for i in ids], float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= threshold
    np.fill_diagonal(linked, False)
    root = np.arange(len(ids))
    for _ in ids:
        root = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
    return {i: (int(linked[k].sum()), ids[root[k]]) for k, i in enumerate(ids)}


def test_equals_comparing_all(spark):
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((1500, 16)).astype(np.float32)
    rows[300:700] = rows[0] + 0.1 * rng.standard_normal((400, 16))  # one large group
    rows[700:900] = rows[100:300] + 0.15 * rng.standard_normal((200, 16))  # pairs
    rows[900:930] = rows[5]  # copies
    vectors = {i: rows[i].tolist() for i in range(1500)}
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [None] + [1.0] * 15), (2004, [float("nan")] * 16), (2005, [float("inf")] * 16), (None, [1.0] * 16), (2006, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id int, embedding array<float>, n_links int")
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(df).collect()}
    assert len(got) == df.count()
    expected = plain(vectors)
    same = sum((got[i]["n_links"], got[i]["component_id"]) == e for i, e in expected.items())
    assert same >= 0.99 * len(expected)
    assert all(got[i]["n_links"] <= e[0] for i, e in expected.items())
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in odd)


def test_large_group_does_not_hide_missed_pairs(spark):
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((6000, 64)).astype(np.float32)
    rows[:600] = rows[0] + 0.1 * rng.standard_normal((600, 64))
    rows[3300:] = rows[600:3300] + 0.4 * rng.standard_normal((2700, 64))
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id int, embedding array<float>")
    got = {r["vec_id"]: r["n_links"] for r in embeddings.near_duplicate_vectors(df, tables=1).collect()}
    unit = rows[600:].astype(float) / np.linalg.norm(rows[600:].astype(float), axis=1, keepdims=True)
    pairs = np.flatnonzero((unit[:2700] * unit[2700:]).sum(axis=1) >= 0.9) + 600
    assert len(pairs) > 1000
    assert np.mean([got[i] == 1 for i in pairs.tolist()]) >= 0.96


def test_lists_enlarge_over_tiles(spark):
    rng = np.random.default_rng(7)
    rows = (np.ones(8) + 0.35 * rng.standard_normal((200, 8))).astype(np.float32)
    df = spark.createDataFrame([(i, r.tolist(), 1 + i % 3, 0) for i, r in enumerate(rows)], "node long, vector array<float>, copies long, component long")
    got = {r["node"]: r["links"] for r in embeddings.count_links(df.drop("component"), df.select("node", "component"), 0.9, tile_rows=30).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert got == dict(enumerate((linked @ (1 + np.arange(200) % 3)).tolist()))


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
