"""Language of a text by compression: the language whose sample text helps most to compress it.

For each language a dictionary of raw sample text is gathered from labelled
rows. A text is compressed once with each dictionary; the smallest result names
the language. If the runner-up comes too close, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bound of the training sample: snippets per language, and characters of each.
SNIPPETS = 256
SNIPPET_CHARS = 400
# Texts are compressed in blocks, so that the dictionary helps all along a long text.
BLOCK_BYTES = 4096
# Short matches (four bytes) are what tells languages apart in short texts. A
# close result is checked with the second, slower search.
_COMMON = {"min_match": 4, "window_log": 18, "hash_log": 16}
FAST = {**_COMMON, "strategy": zstandard.STRATEGY_GREEDY, "chain_log": 16, "search_log": 3}
THOROUGH = {**_COMMON, "strategy": zstandard.STRATEGY_BTLAZY2, "chain_log": 17, "search_log": 4}
# The runner-up must be larger by this share of the smallest result, and by a byte.
MIN_MARGIN = 0.01
UNDETERMINED = "und"

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters_only(text: str) -> bytes:
    """Lower-case UTF-8 with every run of ASCII non-letters as one space."""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())


def learn_dictionaries(labelled: DataFrame, snippets: int = SNIPPETS, snippet_chars: int = SNIPPET_CHARS) -> dict[str, bytes]:
    """A dictionary for each non-null ``lang`` of ``labelled`` (columns text, lang).

    At most ``snippets`` rows per language are used, chosen by a hash of their
    text, with ``snippet_chars`` characters from anywhere in each.
    """
    mark = F.xxhash64("text")
    start = F.pmod(F.shiftright(mark, 16), F.greatest(F.length("text") - snippet_chars, F.lit(0)) + 1) + 1
    cells = labelled.where("text is not null and lang is not null").select(
        "lang", F.pmod(mark, F.lit(snippets)).alias("cell"), mark.alias("mark"), F.substring("text", start.cast("int"), F.lit(snippet_chars)).alias("snippet")
    )
    sample: dict[str, list[bytes]] = {}
    for row in cells.groupBy("lang", "cell").agg(F.min_by("snippet", "mark").alias("snippet")).orderBy("lang", "cell").collect():
        sample.setdefault(row["lang"], []).append(letters_only(row["snippet"]))
    return {lang: b" ".join(parts) for lang, parts in sample.items()}


def _compressors(dictionaries: list[bytes], settings: dict) -> list[zstandard.ZstdCompressor]:
    parameters, out = zstandard.ZstdCompressionParameters(**settings), []
    for sample in dictionaries:
        # A dictionary needs eight bytes.
        dictionary = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        out.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
    return out


def _compare(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[int, float, bool]:
    """Number of the best dictionary, score, and whether the margin is narrow."""
    blocks = [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]
    sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])
    best = int(sizes.argmin())
    margins = np.delete(sizes, best) - sizes[best]
    score = 1 / (1 + np.exp(-margins / 4.0).sum())
    return best, float(score), bool((margins < max(1, MIN_MARGIN * sizes[best])).any())


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct (lang, score, rejected) for a text column.

    ``lang`` is ``und``, with score 0, if the text is null or has no letter, or
    if nothing was learned. ``score`` is 1 for a clear choice and 1 divided by the
    number of languages where all compress alike. Of languages that
    compress equally well, the first in alphabetical order is named. ``rejected``
    is true for ``und`` and wherever the margin to the runner-up is narrow.
    """
    names = sorted(dictionaries)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        samples = [dictionaries[name] for name in names]
        fast, thorough = _compressors(samples, FAST), _compressors(samples, THOROUGH)
        for texts in batches:
            yield pd.DataFrame([decide(t, fast, thorough) for t in texts], columns=["lang", "score", "rejected"])

    def decide(text: str | None, fast: list, thorough: list) -> tuple[str, float, bool]:
        if text is None or not names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        letters = letters_only(text)
        best, score, narrow = _compare(letters, fast)
        if narrow:
            best, score, narrow = _compare(letters, thorough)
        return names[best], score, narrow

    return classify(text)


def identified(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with a column ``identified`` (lang, score, rejected), learned from ``labelled``."""
    return documents.withColumn("identified", language(F.col("text"), learn_dictionaries(labelled)))


def with_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose language is clear, with all their columns; learns from their own labels.

    Texts that are null or have no letter are left out. If no document has both text and label, there is nothing to tell
    languages by, and all documents stay.
    """
    dictionaries = learn_dictionaries(documents)
    return documents.where(~language(F.col("text"), dictionaries)["rejected"]) if dictionaries else documents


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identified(documents, documents.where(~held_out))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("identified.lang").alias("lang_pred"), F.col("identified.score"), F.col("identified.rejected")
    )
