"""Spelling variants equal a comparison of every two words."""

from __future__ import annotations

import collections
import random
import re

from geoaudience.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts: list[str | None]) -> dict:
    runs = [re.sub("[A-Z]", lambda m: m.group().lower(), r) for t in texts for r in re.findall(spellings.LETTERS, t or "")]
    count = {w: n for w, n in collections.Counter(runs).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in count if one_edit(v, w)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}


def test_variants_equal_all_pairs(spark):
    """All words are made up for the test."""
    rng = random.Random(2)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 7))) for _ in range(60)]
    texts: list[str | None] = [None, "", "  ", "a" * 3000 + " " + "Émile ÉMILE émile " * 4]
    for _ in range(400):
        texts.append(", ".join(rng.choice(stems[: rng.randint(2, 60)]).replace("a", rng.choice("aaaA")) for _ in range(12)))
    texts += [f"tree{'s' * k} " * 3 * 2**k for k in range(7)]
    df = spark.createDataFrame([(t, k, "x") for k, t in enumerate(texts)], "text string, n long, word string").repartition(6)
    found = spellings.spelling_variants(df).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(texts)
    assert len(found) == len({r.word for r in found})
    assert next(r.root for r in found if r.word == "trees") == "treessssss"
    assert spellings.spelling_variants(df.limit(0)).count() == 0
