"""Groups of documents whose shingle sets nearly agree, by a parity-sketch join.

Two sets A and B with Jaccard similarity of at least J differ in at most
(1 - J) / (1 + J) * (|A| + |B|) shingles.  A sketch deals a set's shingles over
words by their hash and XORs the hashes in each word.  A shingle that only one
of two sets has changes one word, so their sketches differ in no more words
than the sets differ in shingles.  With more words than that limit, two similar
sets agree in a word, and an equality join on (band, word, value) finds them.
How many words are needed depends on the sizes, so sets are put into size
bands, and each set is also sketched for the band of its smallest partners.

Sets that agree in a word gather around the first set with that value.  Many of
them only share a long passage.  So each set first brings a short bit sketch,
one parity bit for about each shingle: the Hamming distance of two of them is
never above the number of shingles in which the sets differ, so a pair beyond
the limit is out without a look at its texts.  Components of what is left hold
all similar pairs, and the exact similarity of the pairs in each is computed
from the texts.  Both comparisons run in tasks of bounded size and return one
link per set and not all pairs.  Equal sets are one node throughout.  Connected
components of the exact links give the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm.linking import Linked, stars
from geoaudience.llm.row_keys import ROW, with_row_keys
from geoaudience.llm.text import blocks, mix, ranges, spaces
from geoaudience.operators.components import connected_components
from geoaudience.operators.joins import broadcast_if_small
from geoaudience.session import new_run_dir
from geoaudience.sources.tables import read_table

# Bounds of one comparing task: bytes of texts or sketches, and sets, on either side.
TASK_BYTES = 8 << 20
TASK_SETS = 2000

_ODD = 0xD6E8FEB86659FD93


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z count as a-z, and words end at ASCII white space.  A text of fewer
    words has one shingle, its whole sequence; one without words has none.
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    for block in blocks(texts, spaces()):
        block = type(block)(lower[block.data], block.rows, block.starts, block.ends, block.first)
        hashes = block.words()
        count = max(0, len(hashes) - words + 1)
        shingles = np.zeros(count, np.uint64)
        for k in range(words):
            shingles = mix(shingles + hashes[k : k + count]) * np.uint64(_ODD)
        for first, end in zip(block.first[:-1], block.first[1:]):
            if end - first >= words:
                yield np.unique(shingles[first : end - words + 1])
            elif end > first:
                whole = np.full(1, end - first, np.uint64)
                for k in range(first, end):
                    whole = mix(whole + hashes[k]) * np.uint64(_ODD)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    total = np.array([len(shingles)], np.uint64) + mix(shingles).sum(dtype=np.uint64)
    return int(mix(total).view(np.int64)[0])


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of one set: a hash of (band, word, value) for each word.

    Band k holds sizes from (100 / percent) ** k up to the next power.  A pair
    meets in the band of its smaller set, so a set has keys for its own band
    and for the one below if partners can be there.  Words that got no shingle
    agree between many sets.  A few spare words make up for them, so that a
    similar pair still agrees in a filled word unless both sets have more
    empty words than spare ones; such sets get keys for the empty words too.
    """
    size, ratio = len(shingles), 100 / percent
    if not size:
        return np.zeros(0, np.int64)
    top = int(np.floor(np.log(size) / np.log(ratio) + 1e-9))
    low = int(np.floor(np.log(max(1.0, size / ratio - 1e-6)) / np.log(ratio) + 1e-9))
    keys = []
    for band in range(low, top + 1):
        largest = ratio ** (band + 1)
        differ = int((100 - percent) / (100 + percent) * largest * (1 + ratio) + 1e-6)
        spare = 0 if differ == 0 else 1 + differ // 25
        words = differ + 1 + spare
        seed = np.uint64((band + 1) * _ODD & (1 << 64) - 1)
        word = (mix(shingles + seed) >> np.uint64(32)) % np.uint64(words)
        order = np.argsort(word, kind="stable")
        word = word[order]
        begins = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        filled = word[begins]
        values = np.bitwise_xor.reduceat(shingles[order], begins)
        if words - len(filled) > spare:
            empty = np.setdiff1d(np.arange(words, dtype=np.uint64), filled)
            filled, values = np.concatenate((filled, empty)), np.concatenate((values, np.zeros(len(empty), np.uint64)))
        keys.append(mix(mix(values + seed) + filled))
    return np.concatenate(keys).view(np.int64)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """The parities of the set's shingles dealt over a power of two of bits, one a shingle at least."""
    width = max(64, 1 << (len(shingles) - 1).bit_length())
    bits = (mix(shingles ^ np.uint64(_ODD)) & np.uint64(width - 1)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=width) & 1).astype(np.uint8), bitorder="little").tobytes()


def _describe(words: int):
    """From rows whose last column is a text: the other columns and what its set looks like."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (set_id(s), len(s), bit_sketch(s) if len(s) else None)
                for s in shingle_sets(batch.column(batch.num_columns - 1), words)
            ]
            names, sizes, sketches = zip(*found) if found else ((), (), ())
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                names=[*batch.schema.names[:-1], "set_id", "n_shingles", "sketch"],
            )

    return run


def _keys(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                sets = [s for s in shingle_sets(batch.column(0).slice(at, 2000), words) if len(s)]
                keys = [sketch_keys(s, percent) for s in sets]
                names = np.repeat(np.array([set_id(s) for s in sets], np.int64), [len(k) for k in keys])
                yield pa.record_batch([np.concatenate([np.zeros(0, np.int64), *keys]), names], names=["key", "set_id"])

    return run


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From keys in order: each set that is not the first with its key, and that first one."""
    last_key, hub = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, sets = (batch.column(k).to_numpy() for k in (0, 1))
        new = np.concatenate(([keys[0] != last_key], keys[1:] != keys[:-1]))
        at = np.where(new, np.arange(len(keys)), -1)
        at = np.maximum.accumulate(at)
        hubs = np.where(at >= 0, sets[at], hub if hub is not None else 0)
        last_key, hub = keys[-1], hubs[-1]
        other = hubs != sets
        if other.any():
            pairs = np.unique(np.stack((hubs[other], sets[other]), axis=1), axis=0)
            yield pa.record_batch([pairs[:, 0].copy(), pairs[:, 1].copy()], names=["hub", "set_id"])


def links(names: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever sets of the list are similar, one per set at most."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(token, kind="stable")]
    held = np.bincount(token)
    first = np.cumsum(held) - held
    met, begin = Linked(len(sets)), 0
    for k, size in enumerate(sizes):
        own = token[begin : begin + size]
        begin += size
        shared = np.bincount(holders[ranges(first[own], held[own])], minlength=len(sets))[:k]
        alike = np.flatnonzero(100 * shared >= percent * (sizes[:k] + size - shared))
        if len(alike):
            met.add(k, alike)
    return [(int(names[a]), int(names[b])) for a, b in met.links]


def sketch_links(names: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever sets could be similar by their sizes and bit sketches."""
    order = np.argsort(sizes, kind="stable")
    names, sizes = names[order], sizes[order]
    widths = np.array([len(sketches[k]) for k in order])
    # Sketches of one width follow each other and form a table each.
    edges = [0, *(np.flatnonzero(widths[1:] != widths[:-1]) + 1).tolist(), len(widths)]
    tables = [
        np.frombuffer(b"".join(sketches[k] for k in order[a:z]), np.uint64).reshape(z - a, -1)
        for a, z in zip(edges[:-1], edges[1:])
    ]
    least = np.searchsorted(100 * sizes, percent * sizes)
    met, at = Linked(len(sizes)), 0
    for k in range(1, len(sizes)):
        at += k == edges[at + 1]
        own, alike = tables[at][k - edges[at]], []
        for t in range(at, -1, -1):
            low, high = max(edges[t], least[k]), min(edges[t + 1], k)
            if edges[t + 1] <= least[k]:
                break
            while len(own) > tables[t].shape[1]:
                own = own[: len(own) // 2] ^ own[len(own) // 2 :]
            apart = np.bitwise_count(tables[t][low - edges[t] : high - edges[t]] ^ own).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[low:high] + sizes[k])
            alike.append(low + np.flatnonzero(near))
        alike = np.concatenate(alike) if alike else np.zeros(0, np.int64)
        if len(alike):
            met.add(k, alike)
    return [(int(names[a]), int(names[b])) for a, b in met.links]


def _in_tasks(members: DataFrame, values: DataFrame, bulk: str) -> DataFrame:
    """The sets of each ``hub`` with their ``values``, laid out for comparing tasks.

    A group beyond the bounds of a task is cut into parts, and any two parts
    meet under ``(hub, i, j)``.  ``bulk`` names the column that takes the space.
    """
    size = members.join(values.select("set_id", F.octet_length(bulk).alias("bytes")), "set_id")
    parts = size.groupBy("hub").agg(
        F.greatest(F.ceil(F.sum("bytes") / TASK_BYTES), F.ceil(F.count("*") / TASK_SETS)).cast("int").alias("parts")
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    other = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
    )
    return (
        members.join(parts, "hub")
        .withColumn("own", own)
        .withColumn("other", F.explode(other))
        .select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id")
        .join(values, "set_id")
        .select("hub", "i", "j", *values.columns)
        .repartition("hub", "i", "j")
        .sortWithinPartitions("hub", "i", "j")
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one ``(hub, i, j)`` after the other."""
    last, rows = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
        cuts = [0, *(np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if tuple(ids[begin]) != last:
                if rows:
                    yield pa.Table.from_batches(rows)
                last, rows = tuple(ids[begin]), []
            rows.append(batch.slice(begin, end - begin))
    if rows:
        yield pa.Table.from_batches(rows)


def _linked(compare: Callable[[pa.Table], list[tuple[int, int]]]):
    """Apply ``compare`` to each group and link what it links, as stars, whose components take fewer rounds to find."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = stars([link for group in _groups(batches) for link in compare(group)])
        src, dst = zip(*found) if found else ((), ())
        yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return run


def similar_sets(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(src, dst)`` between the shingle sets of the one text column of ``texts``.

    They connect the same sets as all pairs of at least ``percent`` similarity.
    ``sets`` has ``text_id`` (the text's ``xxhash64``), ``set_id``,
    ``n_shingles`` and ``sketch`` of each text.
    """
    spark, text = texts.sparkSession, F.col(texts.columns[0])

    def stored(df: DataFrame, what: str) -> DataFrame:
        path = new_run_dir(spark, f"near-duplicate-{what}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    keys = texts.mapInArrow(_keys(words, percent), "key long, set_id long")
    pairs = stored(
        keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_hubs, "hub long, set_id long").distinct(),
        "candidates",
    )
    members = pairs.unionByName(pairs.select("hub", F.col("hub").alias("set_id")).distinct())
    met = broadcast_if_small(members.select("set_id").distinct())
    sketches = stored(
        sets.join(met, "set_id", "left_semi")
        .groupBy("set_id")
        .agg(*(F.min(c).alias(c) for c in ("text_id", "n_shingles", "sketch"))),
        "sketches",
    )

    def by_sketch(group: pa.Table) -> list[tuple[int, int]]:
        names, sizes = group["set_id"].to_numpy(), group["n_shingles"].to_numpy()
        return sketch_links(names, sizes, group["sketch"].to_pylist(), percent)

    def by_text(group: pa.Table) -> list[tuple[int, int]]:
        return links(group["set_id"].to_numpy(), list(shingle_sets(group["text"], words)), percent)

    near = _in_tasks(members, sketches.drop("text_id"), "sketch").mapInArrow(_linked(by_sketch), "src long, dst long")
    members = stored(connected_components(near).select(F.col("root").alias("hub"), F.col("node").alias("set_id")), "groups")
    wanted = broadcast_if_small(members.join(sketches, "set_id").select("text_id", "set_id"))
    compared = stored(
        texts.select(text.alias("text"), F.xxhash64(text).alias("text_id"))
        .join(wanted, "text_id")
        .groupBy("set_id")
        .agg(F.min("text").alias("text")),
        "texts",
    )
    return _in_tasks(members, compared, "text").mapInArrow(_linked(by_text), "src long, dst long")


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Each row's shingle count and group: ``(id, n_shingles, component_id)``.

    Rows link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    id that links lead to, the row's own included.  Rows without words, or
    with a NULL text, link with nothing.  Ids may repeat or be NULL: every row
    is kept, and groups are named by their smallest non-NULL id.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    stored = new_run_dir(spark, "near-duplicate-sets")
    documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_id"), F.col(text_column).alias("t")
    ).mapInArrow(
        _describe(words), f"id {id_type}, text_id long, set_id long, n_shingles long, sketch binary"
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)

    filled = rows.where("n_shingles > 0")
    found = similar_sets(documents.select(text_column), filled, words, percent)
    roots = connected_components(found).withColumnRenamed("node", "set_id")
    sets = filled.groupBy("set_id").agg(F.min("id").alias("least"))
    placed = sets.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(names, "root").select("set_id", "component_id")
    return (
        filled.join(named, "set_id")
        .select("id", "n_shingles", "component_id")
        .unionByName(rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
        .withColumnRenamed("id", id_column)
    )


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: its smallest ``doc_id``.

    Ids may repeat or be NULL: repeated rows are near duplicates like any
    others, and a row with a NULL id stays if its group has no other id.  Of
    rows with the same id, a hash of the text decides.  Rows without words are
    in no group and all stay.
    """
    rows = with_row_keys(documents, "near-duplicate-rows")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"), ROW)
    groups = near_duplicates(rows.withColumn("__name", name), id_column="__name", **options)
    path = new_run_dir(documents.sparkSession, "near-duplicate-firsts")
    groups.where(F.col(f"__name.{ROW}") == F.col(f"component_id.{ROW}")).select(f"__name.{ROW}").write.parquet(path)
    first = documents.sparkSession.read.parquet(path)
    return rows.join(broadcast_if_small(first), ROW, "left_semi").select(*documents.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups among ``documents``: shingles of four words, similarity 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)
