"""Language identification with a string kernel.

Two texts are as similar as the sets of byte n-grams (one to three bytes) that
occur in them: the size of the intersection over the geometric mean of the two
sizes.  A few labelled texts serve as Nystroem landmarks.  A text's kernel
values with the landmarks, whitened by the landmarks' own kernel matrix, are
its features, and one ridge regression per language scores them against the
rest.  Texts are scored in batches by matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm.samples import first_per_label, is_held_out
from geoaudience.llm.text import as_text, blocks, non_letters, ranges
from geoaudience.sources.tables import read_table

# Labelled texts per language: those that serve as landmarks, and all that the
# regressions are fitted to.
LANDMARKS = 48
EXAMPLES = 600
# Bytes of a text whose n-grams are compared at once.
SEGMENT = 1000
RIDGE = 1e-3
UNKNOWN = "und"

# Longer texts are cut into pieces of this many bytes, and segments compared this many at a time.
PIECE = 1 << 18
_TOGETHER = 1 << 9

_CODES = (1 << 8) + (1 << 16) + (1 << 24)


def _grams(texts: pa.Array, segment: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: the segments' rows, and each n-gram's segment and code.

    A segment is a text, or ``segment`` bytes of it.
    """
    done = 0
    for block in blocks(texts, non_letters(), lower=True):
        data, length = block.data.astype(np.int32), np.diff(block.rows)
        pieces = np.ones(len(length), np.int64) if segment is None else np.maximum(1, -(-length // segment))
        first = np.cumsum(pieces) - pieces
        owner = np.repeat(first, length)
        if segment is not None:
            owner += ranges(np.zeros(len(length), np.int64), length) // segment
        # Two or three bytes that reach into the next text are not n-grams.
        pair = owner[1:] == owner[:-1]
        triple = owner[2:] == owner[:-2]
        two = data[:-1] | data[1:] << 8
        codes = [data, (two + 256)[pair], ((two[:-1] | data[2:] << 16) + 256 + 65536)[triple]]
        rows = done + np.repeat(np.arange(len(length)), pieces)
        yield rows, np.concatenate([owner, owner[1:][pair], owner[2:][triple]]), np.concatenate(codes)
        done += len(length)


def gram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted n-gram codes that occur in each text."""
    sets: list[np.ndarray] = []
    row_of, parts = pieces(texts)
    for rows, owner, codes in _grams(parts):
        unique = np.unique(owner * _CODES + codes)
        cuts = np.searchsorted(unique, np.arange(len(rows) + 1) * _CODES)
        for row, a, b in zip(row_of[rows].tolist(), cuts[:-1], cuts[1:]):
            own = unique[a:b] % _CODES
            if row < len(sets):
                sets[row] = np.union1d(sets[row], own)
            else:
                sets.append(own)
    return sets


def pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The texts with long ones cut into pieces, between characters, and each piece's row."""
    texts = as_text(texts)
    length = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    if not len(texts) or length.max() <= PIECE:
        return np.arange(len(texts)), texts
    rows, parts, done = [np.zeros(0, np.int64)], [], 0
    for row in np.flatnonzero(length > PIECE):
        data, at = memoryview(texts[int(row)].as_buffer()), 0
        own = []
        while at < len(data):
            end = min(at + PIECE, len(data))
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            own.append(bytes(data[at:end]))
            at = end
        rows += [np.arange(done, row), np.full(len(own), row)]
        parts += [texts.slice(done, row - done), pa.array(own, pa.large_binary()).cast(pa.large_string())]
        done = int(row) + 1
    return np.concatenate([*rows, np.arange(done, len(texts))]), pa.concat_arrays([*parts, texts.slice(done)])


class Landmarks:
    """The kernel between any text and a fixed list of texts."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.codes, place = np.unique(np.concatenate(sets), return_inverse=True)
        self.holds = np.zeros((len(self.codes), len(sets)), np.float32)
        self.holds[place, np.repeat(np.arange(len(sets)), [len(s) for s in sets])] = 1
        self.holds /= np.sqrt(np.maximum(1, self.holds.sum(axis=0)))
        self._column = None

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """One row of kernel values per text; zeros for an empty one.

        A text's values are the mean over its segments, so a passage in
        another language counts by its length.  A segment's own size counts
        the n-grams that some landmark has too: the others say nothing about
        a language.
        """
        if self._column is None:
            self._column = np.full(_CODES, -1, np.int32)
            self._column[self.codes] = np.arange(len(self.codes))
        values = np.zeros((len(texts), self.holds.shape[1]), np.float32)
        segments = np.zeros(len(texts), np.int64)
        row_of, parts = pieces(texts)
        for rows, owner, codes in _grams(parts, SEGMENT):
            rows, column = row_of[rows], self._column[codes]
            segments += np.bincount(rows, minlength=len(texts))
            owner, column = owner[column >= 0], column[column >= 0]
            for first in range(0, len(rows), _TOGETHER):
                own = (owner >= first) & (owner < first + _TOGETHER)
                present = np.zeros((min(_TOGETHER, len(rows) - first), len(self.codes)), np.float32)
                present[owner[own] - first, column[own]] = 1
                size = np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))
                np.add.at(values, rows[first : first + _TOGETHER], present @ self.holds / size)
        return values / np.maximum(1, segments)[:, None].astype(np.float32)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(as_text(texts), r"\p{L}").to_numpy(zero_copy_only=False)


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", order: str = "doc_id") -> Callable:
    """Fit to at most ``EXAMPLES`` texts per language; returns ``texts -> (labels, scores)``.

    The driver gets the landmarks' n-gram sets and the examples' kernel
    values, whose sizes are bounded by the number of languages, not texts.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(order, text, label)
    sets = first_per_label(rows, label, order, LANDMARKS).select(text).mapInArrow(_as_sets, "codes array<int>").collect()
    if not sets:
        return lambda texts: ([UNKNOWN] * len(texts), np.zeros(len(texts)))
    landmarks = Landmarks(sorted((np.array(r.codes, np.int64) for r in sets), key=lambda s: (len(s), s.tobytes())))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = landmarks.kernel(batch.column(1))
            lists = pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))
            yield pa.record_batch([batch.column(0), lists], names=["label", "kernel"])

    examples = first_per_label(rows, label, order, EXAMPLES).select(F.col(label).alias("label"), text)
    fitted = sorted(examples.mapInArrow(values, "label string, kernel array<float>").collect(), key=lambda r: (r.label, r.kernel))
    names = sorted({r.label for r in fitted})

    own = landmarks.holds.T @ landmarks.holds
    power, axes = np.linalg.eigh(own.astype(np.float64))
    strong = power > 1e-6 * power.max()
    whiten = axes[:, strong] / np.sqrt(power[strong])
    x = np.array([r.kernel for r in fitted]) @ whiten
    y = np.array([[1.0 if r.label == n else -1.0 for n in names] for r in fitted])
    # Every language weighs the same, however many examples it has.
    weight = np.array([1 / sum(r.label == n for r in fitted) for n in names])[y.argmax(axis=1)][:, None]
    x1 = np.hstack([x, np.ones((len(x), 1))])
    solved = np.linalg.solve(x1.T @ (weight * x1) + RIDGE * np.eye(x1.shape[1]), x1.T @ (weight * y))
    weights, offset = (whiten @ solved[:-1]).astype(np.float32), solved[-1]

    def predict(texts: pa.Array) -> tuple[list[str], np.ndarray]:
        scores = landmarks.kernel(texts) @ weights + offset
        sure = 1 / (1 + np.exp(-4 * scores))
        best, letters = scores.argmax(axis=1), _has_letter(texts)
        share = sure[np.arange(len(best)), best] / np.maximum(sure.sum(axis=1), 1e-9)
        return [names[b] if ok else UNKNOWN for b, ok in zip(best, letters)], np.where(letters, share, 0.0)

    return predict


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array(gram_sets(batch.column(0)), pa.list_(pa.int32()))], names=["codes"])


def identify_languages(documents: DataFrame) -> DataFrame:
    """Each document's language and how sure it is: ``(doc_id, held_out, lang_pred, score)``.

    Learns from the documents' own ``lang`` where it is set, except on those
    held out.  A text that is NULL or has no letter is ``und`` with score 0,
    as is every text when no document has a language.
    """
    predict = fit(documents.where(~is_held_out()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch.column(2))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", is_held_out().alias("held_out"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def run_language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
