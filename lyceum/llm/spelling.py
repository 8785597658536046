"""Group spelling variants: words one edit apart, each tied to a much more frequent form.

Letters are hashed to a few symbols, which turns words into reduced words.  All
reduced words one edit away from a word's own are generated and joined with the
reduced vocabulary; pairs that meet are checked on the words themselves.  One
edit leaves a half of the word as it was, so the join also asks for that half to
be equal.  This keeps groups small where many words reduce to the same one.

A word is a longest run of letters a-z and U+00C0 to U+00FF, after A-Z became lower case.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyceum.session import checkpoint_root

LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
SYMBOLS = "0123"
#: Distinct words that a task counts before it passes its counts on.
_COUNTED = 1 << 18
#: Texts are read in slices of about this many characters, cut at the end of a word.
_SLICE = re.compile(f"(?s).{{1,65536}}[{LETTERS}]*")


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Each ``word`` of at least ``min_length`` letters with its number ``n`` of occurrences, if that is ``min_count`` or more.

    Tasks add up their words before any row is shuffled.
    """
    words = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def table(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                text = (value.as_py() or "").encode().lower().decode()
                for part in _SLICE.finditer(text):
                    seen.update(words.findall(part[0]))
                    if len(seen) > _COUNTED:
                        yield table(seen)
                        seen.clear()
        yield table(seen)

    counted = docs.select(F.col(text_col)).mapInArrow(apply, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def reduced(word: Column) -> Column:
    """The word with each letter replaced by its symbol."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[(ord(c) * 0x9E3779B1 >> 16) % len(SYMBOLS)] for c in LETTERS))


def _half(side: Column, size: Column) -> Column:
    """The first (side a) or last (side z) ``size`` letters of a word."""
    return F.when(side == "a", F.left("word", size)).otherwise(F.right("word", size))


def one_edit_away(words: DataFrame) -> DataFrame:
    """``key`` and word for each reduced word up to one edit away that does not sort before the word's own.

    Each key also holds the half that the edit leaves alone: half as many letters as the shorter word has.
    """
    symbols = "array(" + ", ".join(f"'{s}'" for s in SYMBOLS) + ")"
    # Edits at place i: before it, the first half is safe from i >= half on; otherwise the last half is.
    edits = F.expr(f"""array_distinct(flatten(transform(sequence(0, size), i -> concat(
        transform({symbols}, s -> concat(if(i >= size div 2, 'a', 'z'), left(code, i), s, substr(code, i + 1))),
        if(i < size, transform({symbols}, s -> concat(if(i >= size div 2, 'a', 'z'), left(code, i), s, substr(code, i + 2))), array()),
        if(i < size, array(concat(if(i >= (size - 1) div 2, 'a', 'z'), left(code, i), substr(code, i + 2))), array())))))""")
    shorter = F.least(F.length("edited") - 1, F.length("code"))
    return (words.select("word", reduced(F.col("word")).alias("code"), F.length("word").alias("size"))
            .select("word", "code", F.explode(edits).alias("edited")).where("substr(edited, 2) >= code")
            .select("word", F.xxhash64("edited", _half(F.left("edited", F.lit(1)), F.expr("0") + F.floor(shorter / 2).cast("int"))).alias("key")))


def reduced_vocabulary(words: DataFrame) -> DataFrame:
    """``key`` and word for each half that a word one edit away may share with it."""
    halves = F.expr("array_distinct(array((length(word) - 1) div 2, length(word) div 2))")
    return (words.select("word", F.explode(halves).alias("half"))
            .select("word", "half", F.explode(F.array(F.lit("a"), F.lit("z"))).alias("side"))
            .select("word", F.xxhash64(F.concat("side", reduced(F.col("word"))), _half(F.col("side"), F.col("half").cast("int"))).alias("key")))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair (word, near) of different words one inserted, deleted or replaced letter apart, both ways."""
    other = reduced_vocabulary(words).withColumnRenamed("word", "near")
    pairs = (one_edit_away(words).join(other, "key").where("word != near")
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "near"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def group_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """For each word: its form and root, its count, the number of near words, and the form's count.

    A word's ``form`` is its most frequent near word, of equals the first in code
    point order, if that occurs at least ``ratio`` (2 or more) times as often;
    ``root`` is the last form that is reached from form to form, or the word
    itself.  Null and empty texts have no words; an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form occurs at least twice as often as its variants")
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, text_col, min_length, min_count).checkpoint()
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    much = -F.col("best.col1") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(much, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(much, -F.col("best.col1")).alias("form_n")).checkpoint()

    # Counts grow by the ratio from form to form, which bounds the way to a root; each step doubles the way covered.
    most = words.agg(F.max("n")).first()[0] or 1
    up = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        onward = up.select(F.col("word").alias("root"), F.col("root").alias("further"))
        up = up.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return found.join(up, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
