"""Differences between sources, whitening and near-duplicate vectors, each against a plain
computation over small rows that hold nulls, repeats, ties and odd values."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.llm import source_divergence, vector_graph, whitening

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {n: n + 32 for n in range(65, 91)}


def differences(rows, least):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = WORD.findall((text or "").translate(SMALL))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for other, s in counts if other == lang]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])[:50]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks,parts", [(1_000_000, 1000), (20, 2)])
def test_sources_differ_as_counted_word_by_word(spark, monkeypatch, blocks, parts):
    for name, value in (("LEAST_DOCUMENTS", 3), ("BLOCK_ENTRIES", blocks), ("ROW_SOURCES", parts), ("HELD_TERMS", 5)):
        monkeypatch.setattr(source_divergence, name, value)
    pick = random.Random(1)
    words = ["Été", "été", "a", "B", "b", "x1y", "日本", "don't", "Ünü", *(f"w{chr(97 + n)}" for n in range(26)), *(f"v{chr(97 + n)}" for n in range(26))]
    rows = [(pick.choice(["en", "fr"]), pick.choice("pqqqqqrs"), " ".join(pick.choices(words, k=pick.randrange(30)))) for _ in range(120)]
    rows += rows[:9] + [(None, "p", "a a a"), (None, None, None), ("en", None, "a b"), ("xx", "one", "rare"), ("fr", "empty", ""), ("en", "q", "a " * 50_000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, source string, text string, term string, at int")
    assert sorted(tuple(r) for r in source_divergence.source_divergence(docs).collect()) == differences(rows, 3)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_slices_of_a_spectrum_find_equal_and_missing_eigenvalues():
    pick = np.random.default_rng(2)
    for values in ([5, 3, 3, 3, 1, 0.5], [2, 2, 0, 0, 0, 0], [1, 1 - 1e-9, 0.3, 0.2, 0.1, 0], [0] * 6, [7, 0, 0, 0, 0, 0]):
        turned = np.linalg.qr(pick.normal(size=(6, 6)))[0]
        matrix = (turned * values) @ turned.T
        found, vectors = whitening.leading((matrix + matrix.T) / 2, 4)
        assert found == pytest.approx([v for v in values if v][:4], abs=1e-11)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10) and np.allclose(matrix @ vectors, vectors * found, atol=1e-10)
        assert [whitening.count_above(matrix, x) for x in (-1, 0.25, 4)] == [sum(v > x for v in values) for x in (-1, 0.25, 4)]


def test_whitened_vectors_have_exact_deviations(spark):
    pick = np.random.default_rng(3)
    vectors = (pick.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    vectors[:20] = vectors[0]
    rows = [(n, v.tolist(), 1) for n, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [float("nan")] * 6, 1), (902, [None] * 6, 1), (903, [1.0] * 5, 1), (904, [], 1), (905, [float("inf")] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int")
    found = whitening.whitened(table).orderBy("vec_id", "component").collect()
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    white = (x - fit.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [(r.vec_id, r.component) for r in found] == [(n, c) for n in range(200) for c in range(1, 5)]
    assert np.abs([r.whitened for r in found]) == pytest.approx(np.abs(white).ravel(), abs=1e-9)
    assert [r.deviation for r in found[::4]] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {len(fit)} and found[0].identity_error < 1e-9
    assert found[0].explained == pytest.approx(values[-1] / values.sum())
    huge = spark.createDataFrame([(n, [n * 1e12, 1.0]) for n in range(5)], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whitening.whitened(huge).collect()} == {None, 0}
    assert whitening.whitened(table.limit(0)).count() == whitening.whitened(table.limit(1)).count() == 0


def test_near_vectors_equal_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_graph, "RECALL", 1.0)  # the sample has all vectors here, so no link may be missing
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(600, 16)).astype(np.float32)
    vectors[100:300] = vectors[100] + pick.normal(size=(200, 16)) * 0.05  # a large group of near copies
    vectors[300:340] = vectors[300]
    vectors[340:380] = vectors[300] * 3
    vectors[400:450] = vectors[450:500] + pick.normal(size=(50, 16)) * 0.1
    labels = [None if n % 97 == 0 else n % 2 for n in range(600)]
    odd = [(700, None, 1), (701, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, [None] * 16, 1), (704, vectors[300][:15].tolist(), 0), (None, [1.0] * 16, 1)]
    rows = [(n, v.tolist(), label) for n, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as node", "2 as kind")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_graph.near_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    same = np.array([[a == b and a is not None for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(600, dtype=bool)
    component = np.arange(600)
    for _ in range(600):
        component = np.minimum(component, np.where(linked, component, 600).min(axis=1))
    assert len(got) == 605 and all(got[n] == (0, n, True) for n in range(700, 705))
    assert [got[n][0] for n in range(600)] == linked.sum(axis=1).tolist()
    assert [got[n][1] for n in range(600)] == component.tolist()
    assert all(kept == (n == smallest) for n, (_, smallest, kept) in got.items())
    assert vector_graph.near_vectors(table.limit(0)).count() == 0
