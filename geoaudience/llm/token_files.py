"""Token ids as raw binary shards, with an index from document keys to them.

The documents stand in ascending order of their ids.  A shard is one run of
token ids, two or four bytes each, in little-endian order; the index is cut
into buckets by a hash of the key.  In each bucket a minimal perfect hash gives
every key a slot of its own, with a fingerprint that tells unknown keys apart,
and the shard, offset and length of the document.  So a key is found with one
hash, one displacement and one slot, however many documents there are.

Shards and buckets are rows of Parquet tables, so any store that Spark writes
to can hold them, and a lost task leaves no half-written file.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.llm.text import Memory, blocks, mix, non_letters, ranges, spaces, spell_rows
from geoaudience.session import new_run_dir
from geoaudience.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END = 2
# Most ids of a shard, but for a longer document.
SHARD_IDS = 1 << 21
# About as many keys share an index bucket.
BUCKET_KEYS = 1 << 15
# Documents whose places in shards may be broadcast: some 50 MB.
BROADCAST_PLACES = 2_000_000
# Pieces of text whose ids a task remembers.
REMEMBERED = 1_000_000
# Pieces of text encoded as one, between special tokens.
JOINED = 50


def _keeps_apart(token, special) -> bool:
    """Whether a special token is found between any two texts, and changes neither."""
    name = token.content
    plain = not (token.lstrip or token.rstrip or token.single_word or token.normalized)
    # No other name may begin in the text before it, or reach into the text after it.
    others = [t.content for t in special if t.content != name]
    return plain and name[0] not in name[1:] and not any(name[0] in o[1:] or o.startswith(name) for o in others)


class Encoder:
    """Encodes columns of text, each distinct piece of text once.

    Byte-level tokenizers split texts into runs of letters, digits, symbols and
    white space first.  So no token reaches from an ASCII letter to an ASCII
    character of another kind, or from a symbol to white space, and texts are
    cut there.  The names of special tokens are found before that, so they are
    pieces of their own.  For the same reason such a name keeps pieces apart
    that are encoded as one text, which takes half the time.
    """

    def __init__(self, description: str) -> None:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        special = self.tokenizer.get_added_tokens_decoder()
        names = [t.content.encode() for t in special.values()]
        # The longest first, as one name may begin another.
        self.pattern = re.compile(b"|".join(map(re.escape, sorted(names, key=len, reverse=True)))) if names else None
        self.border = next((i for i, t in special.items() if _keeps_apart(t, special.values())), None)
        self.border_name = "" if self.border is None else special[self.border].content
        self.memory = Memory(REMEMBERED)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.border is not None and self.border_name not in texts:
            groups = (texts[i : i + JOINED] for i in range(0, len(texts), JOINED))
            joined = [self.border_name.join([*group, ""]) for group in groups]
            found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.int32) for e in found])
            inside = ids != self.border
            return ids[inside], np.diff(np.flatnonzero(~inside), prepend=-1) - 1
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    def _keep_whole(self, data: bytes, cut: np.ndarray) -> None:
        """Cut around the name of every special token, but not inside."""
        for found in self.pattern.finditer(data):
            cut[found.start() : found.end() + 1] = False
            cut[[found.start(), found.end()]] = True

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of texts: all ids, and the number of ids of each text."""
        for block in blocks(texts, spaces()):
            space, letter = spaces()[block.data], ~non_letters()[block.data]
            ascii = block.data < 128
            cut = np.zeros(len(space) + 1, bool)
            # After a character outside ASCII, which may be of any kind, there is no cut.
            cut[1:-1] = ascii[:-1] & (space[1:] & ~space[:-1] | letter[:-1] & ~letter[1:])
            if self.pattern:
                self._keep_whole(block.data.tobytes(), cut)
            cut[block.rows] = True
            edges = np.flatnonzero(cut)
            yield spell_rows(block, edges[:-1], edges[1:], self.memory, self._ids)


@lru_cache(maxsize=1)
def _encoder(description: str) -> Encoder:
    return Encoder(description)


def _shards(description: str, end: int, width: str):
    """From (doc_id, text) in order: shards of ids with their documents' keys and lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(description), TaskContext.get().partitionId(), 0
        keys, again, lengths, ids, total, last, times = [], [], [], [], 0, object(), 0

        def shard() -> pa.RecordBatch:
            payload = np.concatenate(ids).astype(width).tobytes()
            return pa.record_batch(
                [
                    pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([total], pa.int64()),
                    pa.array([payload], pa.binary()), pa.array([keys]), pa.array([again], pa.list_(pa.int32())),
                    pa.array([lengths], pa.list_(pa.int32())),
                ],
                names=["part", "number", "n_ids", "ids", "keys", "again", "lengths"],
            )

        for batch in batches:
            names, done = batch.column(0).to_pylist(), 0
            for flat, counts in encoder.encode(batch.column(1)):
                begin = 0
                for count in counts.tolist():
                    name, done = names[done], done + 1
                    # Rows that repeat a key are told apart by their number.
                    times, last = times + 1 if name == last else 0, name
                    if total and total + count + 1 > SHARD_IDS:
                        yield shard()
                        keys, again, lengths, ids, total, number = [], [], [], [], 0, number + 1
                    keys.append(name)
                    again.append(times)
                    lengths.append(count + 1)
                    ids += [flat[begin : begin + count], np.array([end], np.int32)]
                    begin, total = begin + count, total + count + 1
        if total:
            yield shard()

    return run


def _slot(keys: np.ndarray, seed: int | np.ndarray, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(seed).astype(np.uint64)) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Displacements that send ``n`` distinct 64-bit keys to the slots 0 to n - 1.

    Keys are dealt into small groups, and the largest groups look first for a
    seed that sends all their keys to free slots.  A single key takes the next
    free slot, stored as a negative number.
    """
    size = len(keys)
    groups = max(1, -(-size // 3))
    group = _slot(keys, 0, groups)
    order = np.argsort(group, kind="stable")
    counts = np.bincount(group, minlength=groups)
    first = np.cumsum(counts) - counts
    shift, free = np.zeros(groups, np.int64), np.ones(size, bool)
    for g in np.argsort(-counts, kind="stable"):
        if counts[g] < 2:
            break
        own = keys[order[first[g] : first[g] + counts[g]]]
        seeds = np.arange(1, 65)
        while True:
            slots = np.sort(_slot(own[None, :], seeds[:, None], size), axis=1)
            good = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if good.any():
                break
            seeds = seeds + 64
        shift[g] = seeds[np.argmax(good)]
        free[slots[np.argmax(good)]] = False
    single = np.flatnonzero(counts == 1)
    shift[single] = -1 - np.flatnonzero(free)[: len(single)]
    return shift


def find_slots(keys: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    own = shift[_slot(keys, 0, len(shift))]
    return np.where(own < 0, -1 - own, _slot(keys, np.maximum(own, 0), size))


def _index(table: pa.Table) -> pa.Table:
    """One index bucket from its (bucket, key, part, number, at, length) rows."""
    keys = table.column("key").to_numpy().view(np.uint64)
    if len(np.unique(keys)) != len(keys):
        raise ValueError("two documents have the same 64-bit key")
    shift = perfect_hash(keys)
    order = np.argsort(find_slots(keys, shift, len(keys)))
    packed = {c: [table.column(c).to_numpy()[order]] for c in ("part", "number", "at", "length")}
    fingerprints = (mix(keys[order]) >> np.uint64(32)).astype(np.int64)
    return pa.table({"bucket": table.column("bucket")[:1], "shift": [shift], "fingerprint": [fingerprints], **packed})


_INDEX = "bucket long, shift array<long>, fingerprint array<long>, part array<int>, number array<int>, at array<long>, length array<int>"


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end: int = END) -> None:
    """Encode ``text`` and write ``shards`` and ``index`` under ``folder``.

    ``tokenizer`` is the path of a byte-level tokenizer's description, read
    here and sent to the tasks.  Special tokens are not added, but their names
    in a text become their ids; ``end`` follows every document.  A
    NULL text is empty.  Rows that repeat a ``doc_id`` follow each other and
    are numbered from 0; a NULL id is a key like any other.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        description = file.read()
    width = "<u2" if max(_encoder(description).tokenizer.get_vocab_size(), end) < 1 << 16 else "<u4"
    kind = documents.schema["doc_id"].dataType.simpleString()
    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            _shards(description, end, width),
            f"part int, number int, n_ids long, ids binary, keys array<{kind}>, again array<int>, lengths array<int>",
        )
        .withColumn("width", F.lit(int(width[-1])))
        .write.parquet(f"{folder}/shards")
    )
    entries = (
        spark.read.parquet(f"{folder}/shards")
        .select("part", "number", "lengths", F.posexplode(F.arrays_zip("keys", "again")).alias("place", "entry"))
        .select("part", "number", F.xxhash64("entry.keys", "entry.again").alias("key"), "place", F.col("lengths")[F.col("place")].alias("length"))
    )
    before = Window.partitionBy("part", "number").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumn("at", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long")))
    counted = spark.read.parquet(f"{folder}/shards").agg(F.sum(F.size("keys"))).first()[0] or 0
    buckets = max(1, -(-counted // BUCKET_KEYS))
    (
        entries.withColumn("bucket", F.pmod("key", F.lit(buckets).cast("long")))
        .drop("place")
        .groupBy("bucket")
        .applyInArrow(_index, _INDEX)
        .withColumn("buckets", F.lit(buckets).cast("long"))
        .write.parquet(f"{folder}/index")
    )


def _look_up(key: tuple, asked: pa.Table, index: pa.Table) -> pa.Table:
    names = ["part", "number", "at", "length"]
    keys = asked.column("key").to_numpy().view(np.uint64)
    if index.num_rows and len(keys):
        own = {c: index.column(c)[0].values.to_numpy() for c in ["shift", "fingerprint", *names]}
        slots = find_slots(keys, own["shift"], len(own["at"]))
        known = own["fingerprint"][slots] == (mix(keys) >> np.uint64(32)).astype(np.int64)
        found = {c: own[c][slots[known]] for c in names}
    else:
        known, found = np.zeros(len(keys), bool), {c: np.zeros(0, np.int64) for c in names}
    return pa.table({"key": asked.column("key").filter(pa.array(known)), **found})


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From shards with lists of wanted (key, at, length): the ids of each, four bytes wide."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids = np.frombuffer(batch.column("ids")[row].as_buffer(), f"<u{batch.column('width')[row].as_py()}")
            wanted = batch.column("wanted")[row].values
            key, at, length = (wanted.field(c).to_numpy() for c in ("key", "at", "length"))
            data = ids[ranges(at, length)].astype("<u4")
            offsets = np.append(0, np.cumsum(length.astype(np.int64) * 4)).astype(np.int32)
            payload = pa.Array.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            start = at + batch.column("start")[row].as_py()
            yield pa.record_batch([pa.array(key), pa.array(start), pa.array(length.astype(np.int64)), payload], names=["key", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The documents with the given keys: ``key, start, n_tokens, ids``.

    ``keys`` has one 64-bit ``key`` per row, as :func:`document_key` makes it;
    unknown keys give no row.  ``start`` counts the ids of all documents
    before, and ``ids`` holds four bytes for each id.
    """
    index = spark.read.parquet(f"{folder}/index")
    first = index.select("buckets").first()
    shards = spark.read.parquet(f"{folder}/shards")
    asked = keys.select("key").withColumn("bucket", F.pmod("key", F.lit(first[0] if first else 1).cast("long")))
    places = asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
        _look_up, "key long, part int, number int, at long, length int"
    )
    # A shard's list is as long as the shard has documents.
    wanted = places.groupBy("part", "number").agg(F.collect_list(F.struct("key", "at", "length")).alias("wanted"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")).alias("start"))
    stored = new_run_dir(spark, "token-places")
    wanted.join(starts, ["part", "number"]).write.parquet(stored)
    lists = spark.read.parquet(stored)
    places = lists.agg(F.sum(F.size("wanted"))).first()[0] or 0
    lists = F.broadcast(lists) if places <= BROADCAST_PLACES else lists.hint("merge")
    return (
        shards.select("part", "number", "width", "ids")
        .join(lists, ["part", "number"])
        .select("width", "ids", "wanted", "start")
        .mapInArrow(_slices, "key long, start long, n_tokens long, ids binary")
    )


def document_key(document, again=None):
    """The key of a document id, and of its ``again``-th repetition."""
    return F.xxhash64(document, F.lit(0) if again is None else again)


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` and read every one back by its key."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    documents = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "token-files")
    write_token_files(documents, folder, tokenizer)
    entry = F.explode(F.arrays_zip("keys", "again")).alias("e")
    names = spark.read.parquet(f"{folder}/shards").select(entry).select(
        F.col("e.keys").alias("doc_id"), document_key(F.col("e.keys"), F.col("e.again")).alias("key")
    )
    read = read_tokens(spark, folder, names).select("key", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return names.join(read, "key").select("doc_id", "start", "n_tokens", "ids_crc32")
