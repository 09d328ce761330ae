"""Words that differ by one letter, and for each word the common spelling it varies.

Of two words that differ by one edit, the longer one is cut into two halves. The
edit touches only one of them, so the other half stands in the shorter word as
well, at most one place away. Every word therefore offers its two halves, and
every word looks with all its pieces of such a length and place. Words that
meet are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
# A spelling counts as the form of another if it occurs this many times as often.
FORM_RATIO = 2
# Distinct words counted in a task before they are passed on.
HELD_WORDS = 150_000


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the letter runs of all texts, with A-Z in lower case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    held.update(RUN.findall(text))
                if len(held) >= HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    words = documents.select("text").mapInPandas(count, "word string, n long").where(F.char_length("word") >= min_letters)
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")
    return words.groupBy(lower).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters_odd(word: Column) -> Column:
    """One bit for each letter that occurs an odd number of times (letters may share a bit). An edit changes two at most."""
    bits = F.transform(F.split(word, ""), lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _piece(word: Column, start: Column, size: Column, half: int, letters: Column) -> Column:
    """Hash of a piece of a word, for the given half of words with that many letters."""
    return F.xxhash64(F.substring(word, start + 1, size), F.lit(half), letters)


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): each pair of ``words`` (word, n) once that differ by one inserted, deleted or replaced letter."""
    words = words.select("word", "n", F.char_length("word").alias("letters"), _letters_odd(F.col("word")).alias("odd"))
    word, letters, half = F.col("word"), F.col("letters"), F.floor(F.col("letters") / 2).cast("int")
    halves = F.array(_piece(word, F.lit(0), half, 0, letters), _piece(word, half, letters - half, 1, letters))
    offered = words.select(word.alias("a"), F.col("n").alias("n_a"), letters.alias("letters_a"), F.col("odd").alias("odd_a"), F.explode(halves).alias("piece"))

    def pieces(other: Column, number: int) -> Column:
        """All the word's pieces as long as this half of a word with ``other`` letters, up to one place away from it."""
        first = F.floor(other / 2).cast("int")
        start, size = (first, other - first) if number else (F.lit(0), first)
        places = F.filter(F.sequence(start - 1, start + 1), lambda p: (p >= 0) & (p + size <= letters))
        return F.transform(places, lambda p: _piece(word, p, size, number, other))

    looked = F.concat(*[pieces(other, number) for other in (letters, letters + 1) for number in (0, 1)])
    looking = words.select(word.alias("b"), F.col("n").alias("n_b"), letters.alias("letters_b"), F.col("odd").alias("odd_b"), F.explode(looked).alias("piece"))
    # The cheap test of the letters comes first, as most words that meet differ by more.
    near = (
        ((F.col("letters_a") > F.col("letters_b")) | (F.col("a") < F.col("b")))
        & (F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 2)
        & (F.levenshtein("a", "b", 1) == 1)
    )
    return offered.join(looking, (offered["piece"] == looking["piece"]) & near).select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word of ``forms`` (word, form). Every round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not step.where("moved").head(1):
            return reached
        reached = step.drop("moved")


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: float = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts with enough letters and occurrences.

    ``n`` is how often a word occurs and ``n_near`` how many words differ from it by one letter. Its form is the most
    frequent of those (ties: the first in code-point order) if that occurs at least ``form_ratio`` times as often, else null.
    ``root`` follows the forms to the last, and is the word itself where there is none. Null texts have no words.
    """
    words = stored(word_counts(documents, min_letters, min_count), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")).union(pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    often = -F.col("best.n") >= form_ratio * F.col("n")
    named = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.other")).alias("form"), F.when(often, -F.col("best.n")).alias("form_n")
    )
    named = stored(named, "spelling-forms")
    return named.join(_roots(named.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
