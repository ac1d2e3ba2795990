"""License scans against a plain search for phrases, and notices with changed words."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from geoaudience.llm import licenses
from geoaudience.sources.tables import read_table


def plain_scan(text: str | None) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    starts, labels = [], set()
    for phrase in licenses.PHRASES:
        wanted = phrase.words.split()
        own = [k for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
        starts += own
        labels |= {phrase.label} if own else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def scanned(df) -> dict:
    rows = licenses.scan_licenses(df).collect()
    return {r.doc_id: r for r in rows}


def test_phrases_equal_a_plain_search(spark, sf001):
    documents = read_table(spark, sf001, "documents").select("doc_id", "text")
    found = scanned(documents)
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts.items():
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text)
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
    gpl = {i for i, t in texts.items() if "GNU General Public License" in (t or "")}
    assert gpl and all("gpl-3" in found[i].labels for i in gpl)


def test_odd_texts_and_changed_notices(spark):
    """All texts are made up for the test."""
    grant = next(t.words for t in licenses.NOTICES if t.words.startswith("permission is hereby"))
    changed = grant.replace("free of charge", "gratis").replace("software", "program").upper()
    rows = [
        (1, None), (2, ""), (3, "cc by"), (4, "CC BY-NC, cc by nc: cc/by/nc"), (4, "CC BY-NC, cc by nc: cc/by/nc"),
        (5, "x " * 5000 + changed + " y" * 50), (6, " ".join(grant.split()[::-1])), (7, "Under the MIT, license"),
        (8, "under the mit licensé"), (None, "apache license version 2.0"), (9, "under the " * 3000 + "mit license"),
    ]
    df = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, labels string")
    found = scanned(df)
    for doc_id, text in rows:
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text), doc_id
    assert licenses.scan_licenses(df).count() == len(rows)
    assert found[5].labels == "mit" and found[5].base_labels == "" and 0.8 <= found[5].license_score < 1
    assert found[6].labels == "" and found[6].license_score == 0 and found[4].license_score == 1
    assert licenses.scan_licenses(df.limit(0)).count() == 0
    spans = licenses.find_notices(df.where("doc_id = 5"), licenses.NOTICES).select("first_word", F.col("last_word")).first()
    assert tuple(spans) == (5000, 5000 + len(changed.split()) - 1)


def test_closest_span_counts_edits():
    rng = np.random.default_rng(0)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    for _ in range(150):
        words, template = rng.integers(0, 3, rng.integers(1, 9)), rng.integers(0, 3, 4)
        every = [distance(words[a:z].tolist(), template.tolist()) for a in range(len(words) + 1) for z in range(a, len(words) + 1)]
        edits, first, last = licenses.closest_span(words, template)
        assert edits == min(every) == distance(words[first : last + 1].tolist(), template.tolist())
