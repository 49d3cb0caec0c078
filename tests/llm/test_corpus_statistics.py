"""Collocations, source mixing and whitening against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tagfunnel.llm import collocations, mixing, whitening


def _phrase_rows() -> list[tuple]:
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(12)] + ["New", "YORK", "é", "İ", "\x85", "a-b", "'tis"]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(20)]
    texts += [t.replace(" w3", rng.choice([",", ". ", "\n", " \t ", ";;", "\x0b!"])) for t in texts]
    texts += ["new york city hall stands", "New  York City Hall stands!"] * 9 + ["to to to to to to"] * 3
    odd = [("en", None), ("en", ""), (None, "x y. x y"), (None, "x y"), ("und", " x y "), ("fr", " . ,"), ("", "b b b b b")]
    return [("en" if i % 3 else "de", t) for i, t in enumerate(texts)] + odd


def _plain_collocations(rows, least: int, top: int, percent: int) -> set[tuple]:
    counts, out = defaultdict(Counter), set()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                counts[lang if lang is not None else "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, seen in counts.items():
        n = sum(a for p, a in seen.items() if len(p) == 1)
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= percent * seen[q[i:j]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.mark.parametrize("least, top, percent", [(2, 10000, 100), (3, 15, 100), (2, 10000, 60)])
def test_collocations_equal_plain_counting(spark, least, top, percent):
    docs = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(_phrase_rows())],
                                 "id long, lang string, text string, word string")
    got = collocations.collocations(docs, min_count=least, top=top, percent=percent)
    assert {tuple(r) for r in got.collect()} == _plain_collocations(_phrase_rows(), least, top, percent)


def test_split_stripes_and_small_slices_count_the_same(spark, monkeypatch):
    """Prefixes with a large share of the words are counted in parts, texts in overlapping slices."""
    docs = spark.createDataFrame(_phrase_rows(), "lang string, text string")
    want = {tuple(r) for r in collocations.collocations(docs, min_count=2).collect()}
    monkeypatch.setattr(collocations, "HEAVY_SHARE", 10**9)
    assert {tuple(r) for r in collocations.collocations(docs, min_count=2).collect()} == want
    batches = docs.toArrow().cast(docs.select("lang", "text").toArrow().schema).to_batches()
    everything = type("Known", (), {"value": staticmethod(lambda ids: np.ones(len(ids), bool))})

    def counted(step):
        for limit, size in (("SLICE_WORDS", step), ("HELD_PHRASES", 2 * step), ("SLICE_BYTES", 8 * step)):
            monkeypatch.setattr(collocations, limit, size)
        clean = collocations._pieces(docs).toArrow().to_batches()
        found = Counter()
        for stripe in collocations._counted_phrases(everything, np.empty(0, np.uint64), 5)(iter(clean)):
            for r in stripe.to_pylist():
                found.update({(r["prefix"], w): c for w, c in zip(r["next"], r["count"])})
        return found

    assert batches and counted(7) == counted(1 << 20)


def test_phrases_of_a_large_batch_are_counted_in_little_memory():
    texts = [" ".join(f"{i:x}" for i in range(at, at + 10_000)) for at in range(0, 1_500_000, 10_000)]
    batch = pa.record_batch([["en"] * len(texts), texts], ["lang", "text"])
    everything = SimpleNamespace(value=lambda ids: np.ones(len(ids), bool))
    tracemalloc.start()
    try:
        stripes = collocations._counted_phrases(everything, np.empty(0, np.uint64), 5)(iter([batch]))
        assert sum(len(stripe.column("next").values) for stripe in stripes) == 3 * 1_500_000 - 150 * 9
        assert tracemalloc.get_traced_memory()[1] < 350e6
    finally:
        tracemalloc.stop()


def test_collocations_of_nothing(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(none).count() == 0


def _mix_rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    sizes = rng.lognormal(3, 1.2, 900).astype(int)
    rows = [(i, ["b", "a", "é", "Z", None][min(i % 9, 4)], " ".join(["w"] * n)) for i, n in enumerate(sizes)]
    return rows + [(2000, "a", None), (2001, "a", " \t\n"), (2002, "tiny", "one"), (2003, "void", ""), (0, "b", "x y"), (0, "b", "x y")]


@pytest.mark.parametrize("group_docs", [8192, 5])
def test_each_source_meets_its_target(spark, group_docs):
    rows = _mix_rows()
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    order = [*sorted((s for s in sizes if s is not None), key=str.encode), None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, target = set(), {}
    while True:  # share anew until no source is above three times its size
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")
    got = mixing.mix_sources(docs, group_docs=group_docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    source, words = {r[0]: r[1] for r in rows}, {r[0]: len((r[2] or "").split()) for r in rows}
    taken, cut = Counter(), Counter()
    for r in got:
        name = source[r.doc_id]
        assert (r.size, r.source_size, r.target) == (words[r.doc_id] if r.doc_id else r.size, sizes[name], pytest.approx(target[name]))
        assert 0 <= r.taken <= 3 * r.size
        taken[name] += r.taken
        cut[name] += bool(r.size and r.taken % r.size)
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-6 for s in order) and max(cut.values()) == 1
    again = mixing.mix_sources(docs.repartition(5), group_docs=group_docs).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_every_document_has_the_same_chance(spark):
    """Over many sources of equal make-up, small and large documents are taken equally often."""
    rows = [(s * 10 + i, f"s{s:04}", " ".join(["w"] * (1 + i * i))) for s in range(1500) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, weights=(3, 1)).where("target < source_size").toPandas()
    share = (got.taken / got["size"]).groupby(got.doc_id % 10).mean()
    assert np.allclose(share, got.target.iloc[0] / got.source_size.iloc[0], atol=0.06)


def _vector_rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    made = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(100 + i, made[3].tolist()) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    return rows + [(200, None), (201, []), (202, [None] + [1.0] * 4), (203, [nan] * 5), (204, [inf] * 5), (205, [0.0] * 5), (3, made[4].tolist())]


@pytest.mark.parametrize("weigh", [False, True])
def test_whitening_equals_plain_algebra(spark, weigh):
    usable = [(i, v) for i, v in _vector_rows() if v and None not in v and np.isfinite(v).all()]
    grid = [tuple(int(np.floor(64 * c)) + 1000000 for c in v) for _, v in usable]
    weights = Counter(grid) if weigh else dict.fromkeys(grid, 1)
    fit, w = np.array(list(weights), object), np.array(list(weights.values()), object)
    n, sums = int(w.sum()), (fit * w[:, None]).sum(axis=0)
    centred = (fit * n - sums).astype(float) / n
    values, axes = np.linalg.eigh((centred * w.astype(float)[:, None]).T @ centred / n)
    want = {(i, sum((n * a - s) ** 2 for a, s in zip(x, sums))): ((np.array(x, object) * n - sums).astype(float) / n) @ axes / np.sqrt(values)
            for (i, _), x in zip(usable, grid)}
    docs = spark.createDataFrame([(*r, 1) for r in _vector_rows()], "vec_id long, embedding array<double>, n int")
    got = whitening.whiten(docs, components=3, weigh_copies=weigh).toPandas()
    assert len(got) == 3 * len(usable) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    signs = {}
    for r in got.itertuples():
        value = want[r.vec_id, int(r.deviation)][-r.component]
        signs.setdefault(r.component, np.sign(value * r.whitened))
        assert r.whitened * signs[r.component] == pytest.approx(value, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())


def test_whitening_of_odd_tables(spark):
    def whitened(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()

    assert whitened([]) == [] and whitened([(1, None)]) == []
    same = whitened([(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert sorted((r.vec_id, r.component, r.n, int(r.deviation), r.whitened) for r in same) == \
        [(i, c, 1, 0, None) for i in (1, 2) for c in (1, 2)]
    flat = whitened([(1, [1.0, 2.0]), (2, [2.0, 2.0])])
    assert {(r.component, r.explained, r.whitened is None) for r in flat} == {(1, 1.0, False), (2, 0.0, True)}
    large = whitened([(1, [1e9, 0.0]), (2, [-1e9, 1.0])])
    assert {int(r.deviation) for r in large} == {(64 * 10**9 * 2) ** 2 + 64 ** 2}
    with pytest.raises(ValueError, match="components"):
        whitened([(1, [1.0]), (2, [1.0, 2.0])])
