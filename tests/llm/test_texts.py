"""Near duplicates, mixing, sharding and encoding against brute force and round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from geoaudience.llm import linking, mixing, near_duplicates, sentence_pieces, sharding, token_files
from geoaudience.operators import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def corpus(spark, rows, extra=True):
    """Documents from (id, text, source), with a column whose name operators use inside."""
    df = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)
    return df.withColumn("slot", F.lit("mine")).withColumn("set_id", F.lit(7)) if extra else df


def varied_texts(count: int = 300, seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "bcdfghjklm" for b in ("a", "en", "ing", "é", "or,")]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 5, 40, 120, 400]))) for _ in range(count // 3)]
    texts: list[str | None] = list(base)
    while len(texts) < count - 6:
        own = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(rng.choice([" ", "\n", "  "]).join(own).upper() if rng.random() < 0.2 else " ".join(own))
    return texts + [None, "", " \t\n", "one", "ONE", "x " * 30_000]


def similar_groups(rows, words, percent):
    """Every pair compared."""
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))}
        sets[i] = shingles if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, words, percent):
    rows = list(enumerate(varied_texts(seed=words)))
    found = near_duplicates.near_duplicates(corpus(spark, [(i, t, "a") for i, t in rows]), words=words, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == similar_groups(rows, words, percent)


def test_similar_sets_always_share_a_key():
    import numpy as np

    rng = np.random.default_rng(5)
    for size in [1, 2, 7, 13, 40, 150, 900]:
        for _ in range(30):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            differ = int(15 / 185 * 2 * len(a)) // 2
            b = np.unique(np.concatenate((a[differ:], rng.integers(0, 1 << 63, differ, dtype=np.uint64))))
            both = len(np.intersect1d(a, b))
            assert 100 * both >= 85 * (len(a) + len(b) - both)
            assert np.intersect1d(near_duplicates.sketch_keys(a, 85), near_duplicates.sketch_keys(b, 85)).size


@pytest.mark.parametrize("percent", [40, 80, 85])
def test_bit_sketches_link_all_similar_sets(percent):
    import numpy as np

    rng = np.random.default_rng(percent)
    sets = []
    for size in [1, 1, 5, 60, 64, 65, 120, 500, 520]:
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        for differ in rng.integers(0, 1 + size // 2, 8):
            extra = rng.integers(0, 1 << 63, rng.integers(0, 1 + differ), dtype=np.uint64)
            sets.append(np.unique(np.concatenate((base[differ:], extra))))
    sets = [s for s in sets if len(s)]
    sketches = [near_duplicates.bit_sketch(s) for s in sets]
    names, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    group = list(range(len(sets)))
    for a, b in near_duplicates.sketch_links(names, sizes, sketches, percent):
        group = [group[a] if g == group[b] else g for g in group]
    for a, first in enumerate(sets):
        for b, second in enumerate(sets):
            both = len(np.intersect1d(first, second))
            if 100 * both >= percent * (len(first) + len(second) - both):
                assert group[a] == group[b]
    # Below a third apart, parities tell unrelated sets from similar ones; at 40 they hardly can.
    assert percent < 80 or len(set(group)) > 5


def test_near_duplicates_keep_repeated_and_null_ids(spark):
    text = "a b c d e f g h i j"
    found = near_duplicates.near_duplicates(corpus(spark, [(5, text, "a"), (5, text, "a"), (None, text, "a"), (2, None, "a")]))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in found.collect()) == [
        (False, 2, 2), (False, 5, 5), (False, 5, 5), (True, 0, 5),
    ]
    assert near_duplicates.near_duplicates(corpus(spark, []).limit(0)).count() == 0


def test_one_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(30)) for w in ("red", "green", "blue"))
    rows = [(5, one, "a"), (5, one, "a"), (3, one + " end", "a"), (None, one, "a")]
    rows += [(None, two, "a"), (None, two, "a"), (8, three, "a"), (8, three, "a"), (None, "", "a"), (None, None, "a"), (9, " ", "a")]
    kept = near_duplicates.keep_one_of_each(corpus(spark, rows)).select("doc_id", "text").collect()
    wanted = [(3, one + " end"), (None, two), (8, three), (None, ""), (None, None), (9, " ")]
    assert sorted(map(tuple, kept), key=str) == sorted(wanted, key=str)


def test_links_of_a_task_become_stars():
    links = [(5, 4), (4, 3), (3, 9), (8, 7), (9, 5), (6, 8), (2, 2)]
    assert sorted(linking.stars(links)) == [(4, 3), (5, 3), (7, 6), (8, 6), (9, 3)]
    chain = [(k, k + 1) for k in range(20_000)]
    assert sorted(linking.stars(chain)) == [(k, 0) for k in range(1, 20_001)]
    assert linking.stars([]) == []


def test_near_copies_are_grouped_in_one_round(spark, monkeypatch):
    looks, look = [], components._fingerprint
    monkeypatch.setattr(components, "_fingerprint", lambda edges: looks.append(1) or look(edges))
    # Each text differs from the next in one word, so that links lead from one end to the other.
    rows = [(k, " ".join(f"{'new' if w < k else 'old'}{w}" for w in range(60)), "a") for k in range(60)]
    found = near_duplicates.near_duplicates(corpus(spark, rows), words=1, percent=90)
    assert {r.component_id for r in found.collect()} == {0}
    # For each of the two graphs: before its first round and after it.
    assert len(looks) == 4


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    sources = ["b", "a", None, "é", "tiny", "empty"]
    rows = [(i, "w " * rng.randint(0, 50), sources[i % 4]) for i in range(400)] + [(900, "one two", "tiny"), (901, None, "empty")]
    found = mixing.mix_sources(corpus(spark, rows)).collect()
    assert len(found) == len(rows)
    total, by_source = sum(r.size for r in found), defaultdict(list)
    for r in found:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 3 * r.size
    for own in by_source.values():
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert own[0].target <= 3 * own[0].source_size
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(total)
    # By code point: a, b, empty, tiny, é, NULL with weights 1, 2, 3, 1, 2, 3.
    assert by_source["tiny"][0].target == 6
    assert by_source["b"][0].target == pytest.approx(2 * by_source["a"][0].target)
    assert sorted(map(tuple, mixing.mix_sources(corpus(spark, rows).repartition(5)).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert mixing.mix_sources(corpus(spark, []).limit(0)).count() == 0
    mixed = mixing.mixed_documents(corpus(spark, rows)).select("doc_id", "text", "slot").collect()
    assert {r.slot for r in mixed} == {"mine"} and max(sum(r.doc_id == 900 for r in mixed), 0) == 3


def test_mix_meets_its_targets_when_ids_repeat_or_are_missing(spark):
    rows = [(7, f"w{k} " * 10, "a") for k in range(60)] + [(None, f"v{k} " * 10, "b") for k in range(60)]
    mixed = mixing.mixed_documents(corpus(spark, rows)).select("doc_id", "text", "source").collect()
    # 1200 words are shared 1 : 2, and every document has ten.
    assert [sum(r.source == s for r in mixed) for s in "ab"] == [40, 80]
    assert len({r.text for r in mixed}) == 100


def test_shards_are_stable_and_gapless(spark):
    rows = [(i, "é" * (i % 5), "a") for i in range(3000)] + [(None, None, "a"), (7, "again", "a")]
    found = sharding.document_shards(corpus(spark, rows)).collect()
    assert len(found) == len(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, sharding.SHARDS)
    assert set(slots) == set(range(sharding.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    one = next(r for r in found if r.doc_id == 4)
    assert (one.size, one.text_crc32) == (9, zlib.crc32("éééé".encode()))
    heavy = spark.range(4000).select(sharding.rendezvous_shard(F.col("id"), {0: 3.0, 5: 1.0}).alias("s")).groupBy("s").count()
    assert {r.s: round(r["count"] / 1000) for r in heavy.collect()} == {0: 3, 5: 1}


ODD_TEXTS = [
    "Hello  world\n x", " a", "a ", "\tq▁r", "é́ﬁ Ａ", "", "   ", None, "日本語 <s> </s> <|endoftext|>", "a<|endoftext|><|endoftext|> b <|endoftext", "x <|endoftext|>|>\n", "a  b  c",
    "it's don't  'quoted' 3,141.59", "a\x00b", " " * 37, "x" * 3000, "😀😀 ok\r\n\r\n", "the the the. THE!! $$$%%%",
]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "ing", "\n", "é", "中", "0", "!", "T", "ß", "😀", "'s", " "]
    return ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]


def test_pieces_equal_the_library_and_decode_back(spark, odd_texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL)
    model = SentencePieceProcessor(model_file=path)
    df = corpus(spark, [(i, t, "a") for i, t in enumerate(odd_texts)])
    coded = sentence_pieces.encode_pieces(df, path, decoded="back")
    for r in sentence_pieces.decode_pieces(coded, path).collect():
        assert list(r.piece_ids) == model.encode(r.text or "")
        assert r.back == r.decoded == (r.text or "").replace("▁", " ")


def test_token_files_equal_the_library(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(corpus(spark, [(i, t, "a") for i, t in enumerate(odd_texts)]).repartition(7), str(tmp_path / "f"), path)
    keys = spark.range(len(odd_texts) + 50).select("id", token_files.document_key(F.col("id")).alias("key"))
    found = {r.id: r for r in keys.join(token_files.read_tokens(spark, str(tmp_path / "f"), keys), "key").collect()}
    assert set(found) == set(range(len(odd_texts)))
    start = 0
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END]
        assert bytes(found[i].ids) == b"".join(n.to_bytes(4, "little") for n in ids)
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        start += len(ids)


def test_short_pieces_are_encoded_together():
    """The library gets few long texts, and still every piece is encoded by itself."""
    import pyarrow as pa
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    texts = [" ".join(f"{word}a{word}" for word in range(i, i + 40)) for i in range(0, 2000, 40)]
    texts += ["", "a<|endoftext|>b  <|endoftext|><|endoftext|>", None, "new words, é中\n and  spaces "]
    # The second has names that another name overlaps, so that none can stand between two texts.
    overlapped = Tokenizer.from_str(tokenizer.to_str())
    overlapped.add_special_tokens([AddedToken("a<|", normalized=False)])
    for library, most in ((tokenizer, 200), (overlapped, 10_000)):
        encoder, given = token_files.Encoder(library.to_str()), []

        class Counting:
            def encode_batch_fast(self, texts, **options):
                given.extend(texts)
                return library.encode_batch_fast(texts, **options)

        encoder.tokenizer = Counting()
        for part in (texts[:50], texts[50:]):
            for ids, lengths in encoder.encode(pa.array(part)):
                want = [library.encode(t or "", add_special_tokens=False).ids for t in part]
                assert lengths.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])
        assert 0 < len(given) < most


def test_perfect_hash_fills_every_slot():
    import numpy as np

    for size in (1, 2, 3, 1000, 20_000):
        keys = np.random.default_rng(size).integers(0, 1 << 63, size, dtype=np.uint64)
        slots = token_files.find_slots(keys, token_files.perfect_hash(keys), size)
        assert sorted(slots.tolist()) == list(range(size))


def test_nothing_else_depends_on_this_part():
    """Nothing outside this part may depend on it."""
    root = Path(token_files.__file__).parents[1]
    for file in root.rglob("*.py"):
        if "llm" not in file.parts:
            assert "geoaudience.llm" not in file.read_text()
