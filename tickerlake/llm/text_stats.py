"""Counts that describe a text, as Spark expressions over the whole text.

A word is a run of characters other than the space and the control characters
tab to carriage return. A null text counts as one without words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]


def word_array(text: Column) -> Column:
    """The words of a text in order."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE + "+"))


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The beginning of a text up to the end of its n-th word, white space included."""
    ends = r"(?<=[^ \t-\r])(?=[ \t-\r])"
    return F.array_join(F.slice(F.split(text, ends), F.lit(1), n.cast("int")), "")


def matching_chars(text: Column, char_class: str) -> Column:
    """How many characters of a text belong to a class."""
    return (F.length(text) - F.length(F.regexp_replace(text, char_class + "+", ""))).cast("long")


# A window of three words becomes one long: the window's hash above, its position in the
# lowest `bits` bits. After sorting, equal windows are neighbours.
_WINDOWS = """if(size(words) < 3, cast(array() as array<bigint>), sort_array(transform(sequence(0, size(words) - 3),
    i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)))"""
_REPEATED = """transform(filter(windows, (x, i) ->
    (shiftrightunsigned(x, bits) = shiftrightunsigned(get(windows, i - 1), bits)
        and slice(words, cast(x & mask as int) + 1, 3) = slice(words, cast(get(windows, i - 1) & mask as int) + 1, 3))
    or (shiftrightunsigned(x, bits) = shiftrightunsigned(get(windows, i + 1), bits)
        and slice(words, cast(x & mask as int) + 1, 3) = slice(words, cast(get(windows, i + 1) & mask as int) + 1, 3))),
    x -> x & mask)"""
_COVERED = "size(array_distinct(concat(repeated, transform(repeated, p -> p + 1), transform(repeated, p -> p + 2))))"


def with_text_stats(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``df`` and the counts of its text column.

    n_words; word_chars, the characters in words; n_symbols, the characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, the words in three-word windows that the text holds more
    than once; n_upper, the upper-case letters; n_marks, the exclamation and
    question marks.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    worded = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = df.select(
        *keep,
        word_array(body).alias("words"),
        worded.alias("lines"),
        matching_chars(body, SYMBOLS).alias("n_symbols"),
        matching_chars(body, r"\p{Lu}").alias("n_upper"),
        matching_chars(body, "[!?]").alias("n_marks"),
    ).withColumn("bits", F.ceil(F.log2(F.size("words") + 2.0)).cast("int"))
    split = split.withColumn("mask", F.expr("shiftleft(1L, bits) - 1")).withColumn("windows", F.expr(_WINDOWS))
    return split.withColumn("repeated", F.expr(_REPEATED)).select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_COVERED).cast("long").alias("n_repeat_words"),
        "n_upper",
        "n_marks",
    )


def stat_rates(get: Callable) -> dict:
    """The word count and the other counts per word, from what ``get`` returns by name: columns or arrays."""
    words = get("n_words") + 1.0
    return {name: get(name) / words for name in STATS[1:]} | {"n_words": get("n_words") + 0.0}


def labelled_sample(stats: DataFrame, labels: DataFrame, rows: int) -> dict[str, np.ndarray]:
    """Counts and ``quality`` of at most ``rows`` labelled documents, those with the smallest hash of their ``id``.

    Of rows that share an id one counts. Only about as many rows as are wanted
    reach Spark's driver: those with a hash below a bound that follows from the number of labelled documents.
    """
    marked = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("id"), "quality").distinct()
    columns = [*STATS, "quality"]
    found = stats.select("id").join(marked.select("id"), "id").distinct().count()
    share = min(1.0, (rows + 5 * rows**0.5) / max(found, 1))
    likely = F.xxhash64("id") <= min(2**63 - 1, int(share * 2**64) - 2**63)
    joined = stats.select("id", *STATS).where(likely).join(marked.where(likely), "id")
    joined = joined.groupBy("id").agg(F.min(F.struct(*columns)).alias("row")).orderBy(F.xxhash64("id"), "id").limit(rows)
    table = np.array([tuple(r) for r in joined.select("row.*").collect()], dtype=float).reshape(-1, len(columns))
    return dict(zip(columns, table.T, strict=True))
