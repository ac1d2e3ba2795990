"""Classifiers on held-out documents, and vector operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoaudience.llm import language, quality, toxicity, vector_duplicates, vector_search
from geoaudience.sources.tables import read_table


def test_language_on_held_out_documents(spark, sf001):
    documents = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = language.run_language_identification(spark, sf001).join(documents, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_texts_without_letters(spark):
    rows = [(1, "guten tag und auf wiedersehen", "de"), (2, "good day and see you soon", "en"), (3, None, "de"), (5, "123 !?", None), (6, "", "en")]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [found[i].lang_pred for i in (3, 5, 6)] == ["und"] * 3
    assert {found[1].lang_pred, found[2].lang_pred} <= {"de", "en"}
    nothing = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.identify_languages(nothing).collect()] == ["und"]


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    found = toxicity.run_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert found[found.predicted == 1].toxic.mean() > 0.9
    assert found[found.toxic == 1].predicted.mean() > 0.5
    assert found.score.between(0, 1).all()


def test_rare_insults_tell_and_copies_of_one_text_do_not(spark):
    """All texts are made up for the test."""
    rng = np.random.default_rng(5)
    plain = ["".join(chr(97 + c) for c in rng.integers(0, 26, 7)) for _ in range(3000)]

    def text(*more: str) -> str:
        return " ".join([*rng.choice(plain, 12), *more])

    copied = text("quagmire")
    rows = [(text("blockhead"), 1) for _ in range(300)] + [(text("nincompoop"), 1) for _ in range(9)]
    rows += [(f"{copied} {copied[::-1]} {word}", 1) for word in plain[:40]] + [(text(), 0) for _ in range(1700)]
    rows += [(text("nincompoop"), None), (text("quagmire"), None)]
    df = spark.createDataFrame([(k, t, y) for k, (t, y) in enumerate(rows)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(df.drop("toxic"), df.select("doc_id", "toxic")).orderBy("doc_id").collect()
    assert found[-2].toxicity > toxicity.THRESHOLD and found[-2].toxic_evidence
    # Its evidence holds one of the copies at most.
    assert found[-1].toxicity < toxicity.THRESHOLD
    labels = dict(enumerate(y for _, y in rows))
    assert sum(labels[i] for i in found[-1].toxic_evidence) <= 2


def plain_votes(texts: list[str], toxic: dict[int, int], telling: set[str]) -> list[float]:
    """Scores from the cosines between every text and every example."""
    words = sorted({w for i in toxic for w in texts[i].split()})
    times = np.array([[t.split().count(w) for w in words] for t in texts], float)
    worth = np.log((1 + len(texts)) / (1 + (times > 0).sum(axis=0))) + 0.1
    worth *= [toxicity.EMPHASIS if w in telling else 1 for w in words]
    x = np.where(times > 0, 1 + np.log(np.maximum(1, times)), 0) * worth
    x /= np.maximum(1e-12, np.linalg.norm(x, axis=1, keepdims=True))
    cosines = x @ x[list(toxic)].T
    label, prior, scores = np.array(list(toxic.values())), sum(toxic.values()) / (len(toxic) + 10), []
    for row in cosines:
        best = np.argsort(-row, kind="stable")[: toxicity.NEIGHBOURS]
        votes = (row[best] > 0) / (1.05 - np.minimum(1, row[best]))
        scores.append((votes @ label[best] + prior) / (votes.sum() + 1))
    return scores


def test_toxicity_equals_a_vote_of_all_examples(spark):
    """All texts are made up for the test."""
    rng = np.random.default_rng(8)
    plain = ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(400)]
    texts = []
    for k in range(600):
        insult = ["blockhead"] * int(rng.integers(1, 3)) if k % 4 == 0 else []
        texts.append(" ".join([*rng.choice(plain, rng.integers(8, 40)), *insult]))
    toxic = {k: int(k % 4 == 0) for k in range(0, 600) if k % 3}
    texts += ["", "zzzzzzzz", "!?"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, toxicity string").repartition(4)
    labels = spark.createDataFrame([*toxic.items(), (0, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(df, labels).collect()}
    assert [found[k].toxicity for k in range(len(texts))] == pytest.approx(plain_votes(texts, toxic, {"blockhead"}))
    assert all(len(found[k].toxic_evidence) == toxicity.NEIGHBOURS for k in range(600))
    assert not found[600].toxic_evidence


def test_toxicity_without_labels_accuses_nobody(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, None), (None, "")], "doc_id long, text string")
    for labels in ([], [(1, None), (None, 1), (9, 1)], [(1, 0)]):
        found = toxicity.score_toxicity(df, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert len(found) == 3 and all(r.toxicity < toxicity.THRESHOLD for r in found)
    assert toxicity.score_toxicity(df.limit(0), df.limit(0).selectExpr("doc_id", "1 AS toxic")).count() == 0


def test_nearest_examples_are_exact():
    rng, terms = np.random.default_rng(0), 40
    vectors = []
    for _ in range(700):
        own = np.sort(rng.choice(terms, rng.integers(0, 6), replace=False))
        weights = rng.random(len(own)) + 0.1
        vectors.append((own, weights / max(1e-9, np.linalg.norm(weights))))
    index = toxicity.ExampleIndex(np.arange(700), rng.integers(0, 2, 700), vectors, terms)
    dense = np.zeros((700, terms))
    for k, (own, weights) in enumerate(vectors):
        dense[k, own] = weights
    for own, weights in vectors[:100]:
        if len(own):
            query = np.zeros(terms)
            query[own] = weights
            _, cosines = index.nearest(own, weights, 16)
            exact = np.sort(dense @ query)[::-1][:16]
            assert cosines == pytest.approx(exact[: len(cosines)])


def test_quality_keeps_good_and_drops_bad(spark, sf001):
    labels = read_table(spark, sf001, "labels").select("doc_id", "quality")
    kept = quality.run_quality(spark, sf001).select("doc_id", F.lit(1).alias("kept"))
    shares = {r.quality: r.share for r in labels.join(kept, "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.02


def test_quality_without_examples_keeps_all(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    assert quality.resample(documents, labels).count() == 3


def test_kth_largest(spark):
    values = sorted((float((k * 7919) % 1009) for k in range(5000)), reverse=True)
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 17, 2500, 5000):
        assert quality.kth_largest(df, "v", k, few=20) == values[k - 1]


def clustered(spark, count=900, size=16):
    """Vectors with copies, scaled copies and near copies, and unusable ones."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(count, size))
    for k in range(count // 3, count):
        x[k] = x[rng.integers(0, k)] * rng.choice([1.0, 1.0, 3.0]) + rng.choice([0.0, 0.04, 0.1]) * rng.normal(size=size)
    rows = [(k, [float(np.float32(v)) for v in x[k]], int(k % 2)) for k in range(count)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1)]
    rows += [(count + k, v, 1) for k, v in enumerate(odd)] + [(count + 10, rows[0][1], None)]
    return rows, spark.createDataFrame(rows, "id long, v array<float>, label int")


def test_near_equal_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 50)
    rows, df = clustered(spark)
    good = [r for r in rows[:900]]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(900)
    for a, b in zip(*np.nonzero(linked)):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    found = {r.id: (r.n_links, r.component_id) for r in vector_duplicates.near_equal_vectors(df, "id", "v", "label").collect()}
    assert len(found) == len(rows)
    assert [found[k] for k in range(900)] == list(zip(linked.sum(axis=1).tolist(), group.tolist()))
    assert all(found[k] == (0, k) for k in found if k >= 900)


def test_nearest_vectors_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "INDEX_ROWS", 200)
    rows, df = clustered(spark)
    x = np.array([r[1] for r in rows[:900]])
    ids = np.array([r[0] for r in rows[:900]] + [910])
    x = np.vstack([x, x[:1]])
    found: dict[int, list] = {}
    for r in vector_search.nearest_vectors(df, "id", "v", F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    hits = 0
    for k in range(0, 900, 20):
        score = x @ x[k]
        score[k] = -np.inf
        best = ids[np.lexsort((ids, -score))[:20]]
        assert len(found[k]) == 20
        assert [s for _, s in found[k]] == pytest.approx([float(score[np.flatnonzero(ids == i)[0]]) for i, _ in found[k]])
        hits += len(set(best.tolist()) & {i for i, _ in found[k]})
    assert hits / (45 * 20) > 0.9
    assert vector_search.nearest_vectors(df.limit(0), "id", "v", F.lit(True)).count() == 0


def recall_and_rows(spark, x: np.ndarray, exact: bool = False) -> float:
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "id long, v array<double>")
    found: dict[int, set] = {}
    for r in vector_search.nearest_vectors(df, "id", "v", F.col("id") % 20 == 0, exact=exact).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    hits = 0
    for k in range(0, len(x), 20):
        score = x @ x[k]
        score[k] = -np.inf
        assert len(found[k]) == 20
        hits += len(found[k] & set(np.argsort(-score)[:20].tolist()))
    return hits / len(range(0, len(x), 20)) / 20


def test_nearest_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(4000, 48))
    x *= rng.uniform(1, 2, (4000, 1)) / np.linalg.norm(x, axis=1, keepdims=True)
    assert recall_and_rows(spark, x) > 0.9
    assert recall_and_rows(spark, x[:1000], exact=True) == 1


def test_repeated_ids_take_one_rank(spark):
    rows = [(k, [1.0, k / 50]) for k in range(30)] + [(29, [1.0, 29 / 50])] * 40 + [(20, [1.0, 0.4])] * 3
    df = spark.createDataFrame(rows, "id long, v array<double>")
    found = vector_search.nearest_vectors(df, "id", "v", F.col("id") == 20).orderBy("rank").collect()
    assert [r.id for r in found] == [k for k in range(29, 8, -1) if k != 20]


def test_codes_within_a_radius_are_all_found():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, (500, 4), np.uint64)
    values[250:] = values[:250] ^ (np.uint64(1) << rng.integers(0, 60, (250, 4), np.uint64))
    index = vector_search.HashIndex(values)
    for query in values[:40]:
        for radius in (0, 4, 20, 110):
            assert index.within(query, radius).tolist() == np.flatnonzero(np.bitwise_count(values ^ query).sum(axis=1) <= radius).tolist()


def test_near_equal_vectors_whose_ids_repeat_or_are_missing(spark):
    one, two, three = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(5, one, 1), (5, one, 1), (5, [1.0, 0.01, 0.0], 1), (None, one, 1), (None, two, 1), (None, two, 1), (7, three, 1), (7, three, None), (None, None, 1), (3, [0.0] * 3, 1)]
    df = spark.createDataFrame(rows, "id long, v array<double>, label int")
    found = sorted(map(tuple, vector_duplicates.near_equal_vectors(df, "id", "v", "label").collect()), key=str)
    wanted = [(5, 3, 5)] * 3 + [(None, 3, 5)] + [(None, 1, None)] * 2 + [(7, 0, 7)] * 2 + [(None, 0, None), (3, 0, 3)]
    assert found == sorted(wanted, key=str)


def test_language_of_a_very_long_text_in_bounded_memory(spark):
    """The texts are made up for the test."""
    import tracemalloc

    import pyarrow as pa

    sets = language.gram_sets(pa.array(["guten tag und auf wiedersehen", "good day and see you soon"]))
    landmarks = language.Landmarks(sets)
    short, long = "good day, and see yöu soon. ", "good day, and see yöu soon. " * 400_000
    landmarks.kernel(pa.array(["x"]))
    tracemalloc.start()
    values = landmarks.kernel(pa.array(["", long, short * 40, None]))
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert used < 10 * len(long)
    assert values[1] == pytest.approx(values[2], abs=0.02) and not values[[0, 3]].any()
    assert len(language.pieces(pa.array(["a", long, "é" * 200_000, "", "b"]))[0]) > 40
    rows, parts = language.pieces(pa.array(["a", long, "é" * 200_000, "", "b"]))
    assert ["".join(t for r, t in zip(rows, parts.to_pylist()) if r == k) for k in range(5)] == ["a", long, "é" * 200_000, "", "b"]
    assert language.gram_sets(pa.array([long, "b"]))[0].tolist() == language.gram_sets(pa.array([short * 2]))[0].tolist()


def test_quality_model_on_held_out_documents(spark, sf01):
    labels = read_table(spark, sf01, "labels").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, sf01, "documents").select("doc_id", "text")
    kept = quality.resample(documents, labels.where(~held_out), ["doc_id"]).select("doc_id", F.lit(1).alias("kept"))
    rows = labels.where(held_out).join(kept, "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share"))
    shares = {r.quality: r.share for r in rows.collect()}
    assert shares[1] > 0.97 and shares[0] < 0.05
