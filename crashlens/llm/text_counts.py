"""Counts over the words and lines of texts, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The runs of characters between white space, as an array. The text must not be null."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def characters_outside(text: Column, kept: str) -> Column:
    """Number of characters that are not in the regular expression class ``kept``."""
    return F.length(F.regexp_replace(text, f"[{kept}]+", "")).cast("long")


def characters_in(text: Column, wanted: str) -> Column:
    """Number of characters in the regular expression class ``wanted``."""
    return characters_outside(text, f"^{wanted}")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def add_repeated_window_words(df: DataFrame, words: str, out: str, width: int = 3) -> DataFrame:
    """Add ``out``: how many of a row's words stand in a window of ``width`` words that is found twice or more.

    Windows are compared by hashes of 64 bits less those that number the windows. A hash and its window's
    number share one integer; sorted integers bring equal hashes together. Rows whose hashes are all distinct are not sorted.
    """
    w, h, s, bits = F.col(f"`{words}`"), F.col("__hashes"), F.col("__sorted"), F.col("__bits")
    starts = F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0)))
    hashed = df.withColumn("__hashes", F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width)))))
    hashed = hashed.withColumn("__bits", F.length(F.bin(F.size(w))).cast("int"))
    numbered = F.transform(h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i))
    hashed = hashed.withColumn("__sorted", F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(numbered)))
    twins = F.filter(F.sequence(F.lit(0), F.size(s) - 2), lambda i: F.call_function("shiftright", F.get(s, i).bitwiseXOR(F.get(s, i + 1)), bits) == 0)
    placed = hashed.withColumn("__twins", F.when(s.isNotNull(), twins))
    number = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def shifted(neighbour: int, k: int) -> Column:
        return F.transform("__twins", lambda i: F.get(s, i + neighbour).bitwiseAND(number) + k)

    covered = F.array_distinct(F.flatten(F.array(*(shifted(n, k) for n in (0, 1) for k in range(width)))))
    return placed.withColumn(out, F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("__hashes", "__bits", "__sorted", "__twins")
