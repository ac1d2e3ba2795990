"""Byte-pair encoding and decoding with a SentencePiece model.

A batch's distinct words are joined into one text with a suffix array, in which
a binary search finds all places of every piece of the vocabulary.  Each place
is an edge from where the piece begins to where it ends.  The edges are sorted
by their end and relaxed in that order: an edge is taken if the last piece of
the encoding up to its start stays apart from its own piece, that is, if byte
pair merges leave the two as they are when they stand alone.  Merges depend on
neighbours only, so an encoding is right exactly if all its neighbours stay
apart, and at every position exactly one edge qualifies.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm.text import Memory, as_text, blocks, mix, ranges, spell_rows
from geoaudience.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Pairs of pieces, as a power of two, whose relation a task remembers.
PAIR_BITS = 20
# Words whose pieces a task remembers.
REMEMBERED = 300_000
# Bytes of text that are cut into words at once, and words that share a suffix array.
BLOCK_BYTES = 1 << 20
WORDS = 30_000
# Rows that are normalised at once.
ROWS = 500

_NEVER = np.int32(1 << 30)
# Stands between words; no text has this code point, so no piece reaches over it.
_SEPARATOR = 0x110000


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Pieces:
    """A byte-pair model's vocabulary, and which pieces stay apart."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        size = len(self.model)
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(size)]
        self.names = [self.model.id_to_piece(i) for i in range(size)]
        self.plain = {n: i for i, n in enumerate(self.names) if not special[i]}
        scores = np.array([self.model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.byte_ids = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.unknown = size
        self.longest = max(map(len, self.plain))
        self.pieces = np.fromiter(self.plain.values(), np.int32, len(self.plain))
        self.lengths = np.array([len(name) for name in self.plain], np.int32)
        self.letters = np.zeros((len(self.plain), self.longest), np.uint32)
        self.letters[np.arange(self.longest) < self.lengths[:, None]] = _code_points("".join(self.plain))
        self._merges()
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self.apart = np.zeros(1 << PAIR_BITS, bool)

    def _merges(self) -> None:
        """How each piece grows when it stands alone: ranks of its merges, and its outer symbols before each."""
        joined = {}
        for name, piece in self.plain.items():
            for cut in range(1, len(name)):
                a, b = self.plain.get(name[:cut]), self.plain.get(name[cut:])
                if a is not None and b is not None:
                    joined[a, b] = piece
        width = self.longest + 1
        self.next_rank = np.full((len(self.names) + 1, width), _NEVER, np.int32)
        self.left = np.full((len(self.names) + 1, width), self.unknown, np.int32)
        self.right = self.left.copy()
        for name, piece in self.plain.items():
            symbols = [self.plain.get(c, self.unknown) for c in name]
            for step in range(width):
                self.left[piece, step], self.right[piece, step] = symbols[0], symbols[-1]
                found = [(self.rank[p], k, p) for k, pair in enumerate(zip(symbols, symbols[1:])) if (p := joined.get(pair)) is not None]
                if not found:
                    break
                rank, k, merged = min(found)
                self.next_rank[piece, step] = rank
                symbols[k : k + 2] = [merged]
        keys = np.array([a * (self.unknown + 1) + b for a, b in joined], np.int64)
        order = np.argsort(keys)
        self.joined = np.append(keys[order], np.iinfo(np.int64).max)
        self.joined_rank = np.append(self.rank[np.array(list(joined.values()))][order], _NEVER)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge two pieces side by side, best rank and leftmost first, and see if they ever join."""
        apart, left = np.ones(len(a), bool), np.arange(len(a))
        i, j = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        while len(left):
            key = self.right[a[left], i[left]].astype(np.int64) * (self.unknown + 1) + self.left[b[left], j[left]]
            at = np.searchsorted(self.joined, key)
            across = np.where(self.joined[at] == key, self.joined_rank[at], _NEVER)
            in_a, in_b = self.next_rank[a[left], i[left]], self.next_rank[b[left], j[left]]
            first = (in_a <= across) & (in_a <= in_b)
            joins = ~first & (across <= in_b)
            apart[left[joins & (across < _NEVER)]] = False
            i[left] += first
            j[left] += ~first & ~joins
            left = left[(np.minimum(in_a, in_b) < _NEVER) & ~joins]
        return apart

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`_stay_apart` with a memory of earlier pairs."""
        key = a.astype(np.int64) * (self.unknown + 1) + b
        at = (mix(key.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        known = self.pairs[at] == key
        result = self.apart[at]
        if not known.all():
            new, place = np.unique(key[~known], return_inverse=True)
            found = self._stay_apart(new // (self.unknown + 1), new % (self.unknown + 1))
            result[~known] = found[place]
            at = (mix(new.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
            self.pairs[at] = new
            # Of pairs that share a place the last one is kept in both tables.
            self.apart[at] = found
        return result

    def places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of every piece in a text of code points.

        The suffix array compares as many letters as fit into one number when
        only those that occur are numbered, seven or more for most alphabets;
        longer pieces are compared to their end where the array finds them.
        """
        n = len(text)
        occurs = np.zeros(_SEPARATOR + 1, bool)
        occurs[text] = True
        number = np.cumsum(occurs, dtype=np.int32)
        bits = int(number[-1]).bit_length()
        depth = min(self.longest, 62 // bits)
        ahead = np.append(number[text], np.zeros(depth, np.int32)).astype(np.int64)
        key = np.zeros(n, np.int64)
        for k in range(depth):
            key = key << bits | ahead[k : k + n]
        suffixes = np.argsort(key)
        key = key[suffixes]

        inside = np.arange(self.longest) < self.lengths[:, None]
        ids = np.flatnonzero((occurs[self.letters] | ~inside).all(axis=1))
        low = high = np.zeros(len(ids), np.int64)
        for k in range(depth):
            letter, own = number[self.letters[ids, k]].astype(np.int64), inside[ids, k]
            low = low << bits | np.where(own, letter, 0)
            high = high << bits | np.where(own, letter, (1 << bits) - 1)
        first = np.searchsorted(key, low)
        found = np.searchsorted(key, high, "right") - first
        starts = suffixes[ranges(first, found)].astype(np.int32)
        places = np.repeat(np.arange(len(ids)), found)
        long = np.flatnonzero(self.lengths[ids[places]] > depth)
        if len(long):
            good, padded = np.ones(len(starts), bool), np.append(text, np.zeros(self.longest, text.dtype))
            for k in range(depth, self.longest):
                piece = ids[places[long]]
                good[long] &= ~inside[piece, k] | (padded[starts[long] + k] == self.letters[piece, k])
            starts, places = starts[good], places[good]
        return starts, self.lengths[ids[places]], self.pieces[ids[places]]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids of words between which no merge reaches, and each word's number of them."""
        size = np.array([len(w) for w in words])
        text = _code_points("\0".join([*words, ""])).copy()
        begin = np.cumsum(size + 1) - size - 1
        text[begin + size] = _SEPARATOR
        starts, lengths, ids = self.places(text)
        covered = text == _SEPARATOR
        covered[starts[lengths == 1]] = True
        odd = np.flatnonzero(~covered).astype(np.int32)
        starts = np.concatenate((starts, odd))
        ends = np.concatenate((starts[: len(lengths)] + lengths, odd + 1))
        ids = np.concatenate((ids, np.full(len(odd), self.unknown, np.int32)))

        place = ends - np.repeat(begin, size + 1)[starts]
        order = np.argsort(place.astype(np.uint16) if size.max() < 1 << 16 else place, kind="stable")
        starts, ends, ids, place = starts[order], ends[order], ids[order], place[order]
        # The last piece of the encoding up to each position, and where it begins.
        last, back = np.full(len(text) + 1, -1, np.int32), np.zeros(len(text) + 1, np.int32)
        last[begin] = self.unknown
        cuts = np.append(np.flatnonzero(np.append(True, place[1:] != place[:-1])), len(place))
        for a, z in zip(cuts[:-1], cuts[1:]):
            before = last[starts[a:z]]
            taken = np.flatnonzero(before >= 0)
            taken = a + taken[self.stay_apart(before[taken], ids[a:z][taken])]
            last[ends[taken]], back[ends[taken]] = ids[taken], starts[taken]

        used, at, stop = np.zeros(len(text) + 1, bool), begin + size, begin
        while len(at):
            going = at > stop
            at, stop = at[going], stop[going]
            used[at] = True
            at = back[at]
        found = np.flatnonzero(used)
        pieces = last[found]
        unknown = np.flatnonzero(pieces == self.unknown)
        if len(unknown):
            # A character outside the vocabulary becomes its bytes.
            spelled = [self.byte_ids[list(chr(c).encode())] for c in text[found[unknown] - 1]]
            counts = np.ones(len(pieces), np.int64)
            counts[unknown] = [len(s) for s in spelled]
            pieces, found = np.repeat(pieces, counts), np.repeat(found, counts)
            pieces[pieces == self.unknown] = np.concatenate(spelled)
        return pieces, np.diff(np.searchsorted(found, np.append(begin, len(text)), "right"))


class Codec:
    """Encodes and decodes columns, each distinct word once."""

    def __init__(self, model: bytes) -> None:
        self.pieces = Pieces(model)
        self.memory = Memory(REMEMBERED)
        spelled = [bytes([int(n[3:5], 16)]) if self.pieces.model.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(self.pieces.names)]
        spelled = [b"" if self.pieces.model.is_control(i) else s for i, s in enumerate(spelled)]
        self.length = np.array([len(s) for s in spelled])
        self.first = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids of a column, and the number of ids of each text."""
        flats, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), ROWS):
            plain = self.pieces.model.normalize(as_text(texts.slice(at, ROWS)).to_pylist())
            self._encode(pa.array(plain, pa.large_string()), flats, counts)
        return np.concatenate(flats), np.concatenate(counts)

    def _encode(self, texts: pa.Array, flats: list[np.ndarray], counts: list[np.ndarray]) -> None:
        mark = np.frombuffer(SPACE.encode(), np.uint8)
        for block in blocks(texts, np.zeros(256, bool), BLOCK_BYTES):
            data = np.append(block.data, np.zeros(3, np.uint8))
            space = (data[:-3] == mark[0]) & (data[1:-2] == mark[1]) & (data[2:-1] == mark[2])
            cut = np.append(space, False)
            cut[3:-1] &= ~space[:-3]
            cut[block.rows] = True
            edges = np.flatnonzero(cut)
            ids, lengths = spell_rows(block, edges[:-1], edges[1:], self.memory, self._words)
            flats.append(ids)
            counts.append(lengths)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.pieces.encode_words(words[at : at + WORDS]) for at in range(0, len(words), WORDS)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([lengths for _, lengths in parts])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of consecutive runs of piece ids, without the space put before each text."""
        ends = np.append(0, np.cumsum(counts))
        parts = [
            self._decode(ids[ends[at] : ends[min(at + ROWS, len(counts))]], counts[at : at + ROWS])
            for at in range(0, len(counts), ROWS)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def _decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        length = self.length[ids]
        data = self.bytes[ranges(self.first[ids], length)]
        ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(counts))]
        keep = np.ones(len(data), bool)
        firsts = ends[:-1][ends[:-1] < ends[1:]]
        keep[firsts[data[firsts] == 0x20]] = False
        offsets = np.append(0, np.cumsum(keep))[ends].astype(np.int32)
        whole = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])
        try:
            return whole.cast(pa.string())
        except pa.ArrowInvalid:  # ids that do not spell whole characters
            return pa.array([t.decode("utf-8", "replace") for t in whole.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _read(model: str) -> bytes:
    with open(model, "rb") as file:
        return file.read()


def encode_pieces(
    documents: DataFrame, model: str, text: str = "text", out: str = "piece_ids", decoded: str | None = None
) -> DataFrame:
    """``documents`` with the piece ids of each text; a NULL text has none.

    ``model`` is the path of a byte-pair model, read here and sent to the
    tasks.  Texts are normalised as the model says.  With ``decoded``, that
    column gets the text that the ids spell, in the same pass.  Columns with
    the names of the new ones are replaced.
    """
    content = _read(model)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(content)
        ids, counts = codec.encode(texts)
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        spelled = codec.decode(ids, counts) if decoded else pa.nulls(len(texts), pa.string())
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
        return pa.StructArray.from_arrays([lists, spelled], names=["ids", "decoded"])

    coded = documents.withColumn("__coded", encode(text)).withColumn(out, F.col("__coded.ids"))
    return (coded.withColumn(decoded, F.col("__coded.decoded")) if decoded else coded).drop("__coded")


def decode_pieces(encoded: DataFrame, model: str, ids: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each list of piece ids spells; a NULL list spells nothing."""
    content = _read(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        counts = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
        return _codec(content).decode(lists.flatten().to_numpy(zero_copy_only=False), counts)

    return encoded.withColumn(out, decode(ids))


def run_sentence_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """The piece ids of all ``documents``, and the texts decoded from them."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(documents, model, decoded="decoded").drop("text")
