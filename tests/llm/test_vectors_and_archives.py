"""Vector searches, WARC archives and the corpus pipeline against plain versions on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagfunnel.llm import forest, neighbours, warc


def _vectors() -> list[tuple]:
    """Clusters of close vectors, exact copies and odd vectors; ``vector`` is an extra column with a clashing name."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.05).tolist(), i % 3, "x") for i in range(240)]
    rows += [(300 + i, rows[5][1], 2, "x") for i in range(30)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return rows + [(400 + 20 * i, v, 1, None) for i, v in enumerate(odd)] + [(600, rows[5][1], None, "x")]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_vectors(), "vec_id long, embedding array<double>, label int, vector string")


def _usable():
    return [r for r in _vectors() if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]


def test_links_equal_all_cosines(vectors):
    rows = _usable()
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(near, False)
    reach = np.array([r[0] for r in rows])
    for _ in rows:
        reach = np.minimum(reach, np.where(near, reach, 10**9).min(axis=1))
    want = {r[0]: (0, r[0], True) for r in _vectors()}
    want |= {r[0]: (int(n), int(c), c == r[0]) for r, n, c in zip(rows, near.sum(axis=1), reach)}
    got = forest.link_similar(vectors, leaf=40, block=16)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == want
    assert forest.link_similar(vectors.where("false")).count() == 0


def test_crowded_leaves_are_parted_without_losing_links(spark):
    """Leaves of trees grown on a tiny sample are parted again; pairs of close vectors still meet in one of them."""
    rng = np.random.default_rng(8)
    base = rng.normal(size=(3000, 24))
    numbers = np.concatenate([base, base + rng.normal(size=base.shape) * 0.06])
    rows = spark.createDataFrame([(i, v.tolist(), "same") for i, v in enumerate(numbers)],
                                 "vec_id long, embedding array<double>, label string")
    units = numbers / np.linalg.norm(numbers, axis=1, keepdims=True)
    want = (units @ units.T >= 0.98).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in forest.link_similar(rows, leaf=50, block=64, sample=160).collect()}
    got = np.array([found[i] for i in range(len(numbers))])
    assert (got <= want).all() and want.sum() > 5000 and got.sum() >= 0.97 * want.sum()

    routed = rows.select("label", F.col("vec_id").alias("id"), F.col("embedding").alias("vector"),
                         F.array(F.lit(0).cast("long")).alias("leaves"), F.lit(0).cast("long").alias("leaf"))
    parted = forest.part_crowded_leaves(routed, 50, 0.98, 500)
    assert parted.groupBy("leaf").count().agg(F.max("count")).first()[0] <= 4 * 50
    assert parted.select("id").distinct().count() == len(numbers)
    assert parted.where("NOT array_contains(leaves, leaf)").isEmpty()


def test_vectors_of_different_lengths_are_refused(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0, 3.0], 0), (3, [1.0], 0)],
                                 "vec_id long, embedding array<double>, label int").coalesce(1)
    with pytest.raises(Exception, match="numbers in one column"):
        forest.link_similar(rows).collect()


def test_nearest_equal_all_products(vectors):
    rows = _usable()
    ids, numbers = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=7, block=32, shard=64).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {int(i) for i in ids if i % 20 == 0}
    for query, nearest in found.items():
        scores = numbers @ numbers[ids == query][0]
        scores[ids == query] = -np.inf
        assert np.allclose([s for _, s in nearest], np.sort(scores)[::-1][:7])
    few = vectors.where("vec_id in (0, 1, 2)")
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest_neighbours(vectors.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("shard", [40, 100_000])
def test_equal_products_go_by_smaller_id(spark, shard):
    rng = np.random.default_rng(4)
    numbers = {int(i): rng.integers(-3, 4, 4).tolist() for i in rng.permutation(300)}
    numbers = {i: v for i, v in numbers.items() if any(v)}
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in numbers.items()],
                                 "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=15, block=16, shard=shard).collect()
    want = set()
    for query in (i for i in numbers if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(v, numbers[query])), i) for i, v in numbers.items() if i != query)
        want |= {(query, rank, i, float(-s)) for rank, (s, i) in enumerate(scored[:15], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_products_beyond_doubles_are_ranked(spark):
    rows = spark.createDataFrame([(0, [1e200, 1e200]), (1, [1e200, 1.0]), (2, [-1e200, 1.0]), (3, [1e200, -1e200]),
                                  (4, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 4, 2, 3] and got[0].score == np.inf and got[1].score == 3e200


def test_archive_round_trip(spark, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>" * 40
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/ 3\n", long), (4, "u", None), (5, "u", "short"),
             (6, "u", "short"), (7, "u", long + "\r\n\r\n")]
    folder = f"{scratch_dir}/warc-{uuid.uuid4().hex}"
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    for page, _, html in pages:
        data, kept = (html or "").encode(), page not in (1, 2)
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("response", None) if kept else ("revisit", 3))
        assert got[page].payload == ((html or "") if kept else None)


def test_records_of_other_writers():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    assert [b for _, b in warc.parse_records(gzip.compress(record) + gzip.compress(record))] == [b"abcd"] * 2


def test_pipeline_keeps_one_clean_copy(spark, scratch_dir):
    """A made-up credential, a copy and junk texts go; every stage but the last keeps the columns."""
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    good = [" ".join(rng.choice(words, 60)) for _ in range(120)]
    texts = good + [good[0], good[1] + "\ntoken = 0123456789abcdef"] + [" ".join(w + "$$%" for w in t.split()) for t in good]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    folder = f"{scratch_dir}/corpus-{uuid.uuid4().hex}"
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int("$" not in t)) for i, t in enumerate(texts)], "doc_id long, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(left) == list(range(120)) and left[1] == good[1]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == set(left)


@pytest.mark.parametrize("rows", ["all", "none"])
def test_stages_leave_other_columns_alone(spark, scratch_dir, rows):
    """Columns named like those that the operators add or use inside keep their values, also with odd or no rows."""
    names = ["score", "n_lines", "n_dropped", "lines", "others", "dropped", "secrets", "kept", "component_id", "key", "id"]
    shared = "A line that three documents share"
    texts = [None, "", "\n", f"a\n{shared}", f"b\n{shared}", f"c\n{shared}"]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string") \
        .select(*[F.lit(f"own {name}").alias(name) for name in names], "text", "doc_id")
    docs = docs if rows == "all" else docs.where("false")
    folder = f"{scratch_dir}/corpus-{uuid.uuid4().hex}"
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert all(r[name] == f"own {name}" for r in out.collect() for name in names)
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() == docs.count()
