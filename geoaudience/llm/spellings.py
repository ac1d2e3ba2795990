"""Spelling variants: words one edit apart, gathered under their commonest form.

A word is marked with a terminator and rotated, so that any one of its letters
can come last.  In the sorted rotations, words that agree in all letters but
that last one follow each other: they share the prefix before it.  The prefix
itself, if it is a whole rotation, is the word without the letter.  One scan of
each such group therefore finds all replaced, added and missing letters, and
no word meets others than its neighbours.  A group holds one word per letter of
the alphabet at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoaudience.session import new_run_dir

# Runs of Latin letters, with the accented ones of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
# Words shorter or rarer than this are no words to correct.
LEAST_LENGTH = 5
LEAST_COUNT = 3
# How much commoner a form must be than its variant.
RATIO = 2

_END = "$"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; letters beyond ASCII stay as they are."""
    return F.when(text.rlike("[A-Z]"), F.translate(text, _CAPITALS, _CAPITALS.lower())).otherwise(text)


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts and their occurrences: ``(word, n)``."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    # Counted as written first, so that far fewer words are put into lower case.
    written = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count("*").alias("n"))
    return (
        written.groupBy(lower_ascii(F.col("run")).alias("word"))
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least_count)
    )


def _rotations(words: DataFrame) -> DataFrame:
    """Each word under every ``prefix`` that may hold neighbours.

    ``whole`` rows are full rotations; in the others the letter at one place
    comes last and is left out.  Leaving out any letter of a run of equal ones
    gives the same shorter word, so only the run's last is marked ``counts``.
    """
    word, at = F.col("word"), F.col("at")
    ends = F.concat(F.substring(word, at + 1, F.length(word)), F.lit(_END), F.substring(word, F.lit(1), at))
    placed = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(word))))
    whole = placed.select("word", "n", ends.alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("counts"))
    left_out = F.concat(F.substring(word, at + 2, F.length(word)), F.lit(_END), F.substring(word, F.lit(1), at))
    letter, following = F.substring(word, at + 1, F.lit(1)), F.substring(word, at + 2, F.lit(1))
    edited = placed.where(at < F.length(word)).select(
        "word", "n", left_out.alias("prefix"), F.lit(False).alias("whole"), (letter != following).alias("counts")
    )
    return whole.unionByName(edited)


def neighbours(words: DataFrame) -> DataFrame:
    """Words with others one edit away: ``(word, n_near, best)``.

    ``words`` has distinct ``word`` and ``n``.  ``n_near`` counts the other
    words, and ``best`` is the one of largest ``n``, or the first by code point
    of several, as ``struct<rarity, word>`` with ``rarity`` being minus ``n``.
    """
    group = Window.partitionBy("prefix")
    order = group.orderBy("rank")
    everyone = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = (
        _rotations(words)
        .withColumn("rank", F.struct((-F.col("n")).alias("rarity"), "word"))
        .select(
            "word",
            "whole",
            "counts",
            F.min("rank").over(order).alias("first"),
            F.lead("rank").over(order).alias("next"),
            F.col("rank"),
            F.count_if(~F.col("whole")).over(everyone).alias("edited"),
            F.count_if("whole").over(everyone).alias("shorter"),
            F.count_if("counts").over(everyone).alias("longer"),
        )
    )
    near = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.col("edited") - 1 + F.when(F.col("counts"), F.col("shorter")).otherwise(0)
    )
    best = F.when(F.col("first") == F.col("rank"), F.col("next")).otherwise(F.col("first"))
    return (
        scanned.select("word", near.alias("near"), best.alias("best"))
        .where(F.col("best").isNotNull())
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last: ``(word, root)`` for words that have a form.

    Every step at least doubles how far a word has come, and forms get commoner
    by a factor each time, so a handful of steps suffices.
    """
    spark = forms.sparkSession
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        path = new_run_dir(spark, "spelling-roots")
        links.join(onward, "root", "left").select(
            "word", F.coalesce("__next", "root").alias("root"), F.col("__next").isNotNull().alias("moved")
        ).write.parquet(path)
        links = spark.read.parquet(path)
        if not links.where("moved").limit(1).count():
            return links.select("word", "root")


def spelling_variants(
    documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """The words of ``documents`` and what they are variants of.

    Returns ``(word, form, root, n, n_near, form_n)``.  Words are runs of
    letters of at least ``least_length``, with A-Z in lower case, that occur at
    least ``least_count`` times.  A word's ``form`` is the commonest word one
    added, missing or replaced letter away, if that is at least ``ratio`` times
    as common; ``root`` is where the forms lead, the word itself without one.
    NULL and empty texts have no words; repeated rows count as often as they occur.
    """
    spark = documents.sparkSession
    counted, matched = (new_run_dir(spark, f"spelling-{what}") for what in ("words", "forms"))
    count_words(documents, least_length, least_count).write.parquet(counted)
    words = spark.read.parquet(counted)
    near = neighbours(words)
    is_form = -F.col("best.rarity") >= F.col("n") * ratio
    words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.rarity")).alias("form_n"),
    ).write.parquet(matched)
    forms = spark.read.parquet(matched)
    roots = _roots(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
