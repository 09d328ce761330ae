"""An n-gram language model as a trie in memory-mapped files, and text scores from it.

Level 1 of the trie lists the words with their counts, level k the k-grams. A
node is found by the place of its context in the level before and its last
word, so its key is relative to the context and the keys of a level are one
sorted row of numbers, stored in Elias-Fano form. Beside the keys lie quantised
probabilities. They are rounded down, and what a context has left over is what
the shorter context may share out, so that all words together have chance 1.
Levels are cut into parts that hold whole contexts, each built by one task.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import elias_fano
from careflow.llm.storage import shared_path
from careflow.llm.word_stream import END, token_chunks

ORDER = 3
# Weight of the shorter context, in occurrences of the longer one.
PRIOR = 4.0
# Steps of the stored log10 probabilities. The last code stands for none at all.
STEP = 0.05
SHARES = np.append(10.0 ** (-STEP * np.arange(255)), 0.0)
# Tokens counted together before they are shuffled.
RUN_TOKENS = 1_000_000
# Counts from here on are stored apart, so that each of the many small ones takes one byte.
LARGE = 255
# Tokens behind one part of a level. Larger corpora make more parts, not larger ones.
PART_TOKENS = 20_000_000
_PART_FIELDS = "part int, path string, width int, kind string, nodes long, bits long, large long, contexts long, total long"


def _local(path: str) -> Path:
    """A shared folder as this machine mounts it; memory mapping needs a real file."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError(f"the model needs a shared folder that every machine mounts, not {path}")
    return Path("/" + (rest if colon else path).lstrip("/"))


@dataclass
class Level:
    """One level of the trie: its parts by number, how many parts there are at most, and the number of contexts and words.

    The first level has no contexts; its keys are the hashes of the words.
    """

    parts: list[dict]
    split: int
    contexts: int = 0
    words: int = 0

    def __post_init__(self):
        self.first = np.zeros(self.split, np.int64)
        before = 0
        for part in self.parts:
            self.first[part["part"]] = before
            before += part["nodes"]
        self.nodes, self.total, self.files = before, sum(p["total"] for p in self.parts), None

    def keys(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part and key of nodes with these contexts (places in the level before) and last words."""
        split = np.uint64(self.split)
        dealt = context.astype(np.uint64) if self.contexts else word
        key = dealt // split * np.uint64(self.words) + word if self.contexts else dealt // split
        return (dealt % split).astype(np.int32), key

    def _open(self) -> None:
        """Map the files of all parts; nothing is read before it is needed."""
        self.files = {}
        for p in self.parts:
            data, at, arrays = np.memmap(p["path"], np.uint8, "r").view(np.ndarray), 0, []
            sizes = [(p["nodes"], p["kind"]), (p["bits"], "u8"), (p["bits"], "u8"), (p["nodes"], "u1"), (p["large"], "u8"), (p["large"], "u8"), (p["contexts"], "f4")]
            for count, kind in sizes:
                size = count * np.dtype(kind).itemsize
                arrays.append(data[at : at + size].view(kind))
                at += -(-size // 8) * 8
            self.files[p["part"]] = arrays

    def look_up(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each node its place, its value, and what its context leaves to the shorter one.

        The value is a count at the first level, else a probability. A node that is not in the trie has place -1 and value 0.
        """
        if self.files is None:
            self._open()
        place, value, left = np.full(len(word), -1), np.zeros(len(word), np.float64), np.ones(len(word))
        known = np.flatnonzero(context >= 0)
        part, key = self.keys(context[known], word[known])
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(self.split + 1))
        for p in self.parts:
            own = order[bounds[p["part"]] : bounds[p["part"] + 1]]
            if len(own):
                lower, bits, zeros, small, places, large, rest = self.files[p["part"]]
                distinct, back = np.unique(key[own], return_inverse=True)
                at = elias_fano.find(p["width"], lower, bits, zeros, distinct)[back]
                if self.contexts:
                    left[known[own]] = rest[context[known[own]] // self.split]
                own, at = known[own[at >= 0]], at[at >= 0]
                place[own] = at + self.first[p["part"]]
                if self.contexts:
                    value[own] = SHARES[small[at]]
                else:
                    counts = small[at].astype(np.int64)
                    counts[counts == LARGE] = large[np.searchsorted(places, at[counts == LARGE].astype(np.uint64))]
                    value[own] = counts
        return place, value, left


def _previous(values: np.ndarray, opening: np.ndarray, at_start: int) -> np.ndarray:
    """The value of the token before each token, and ``at_start`` for the first of a text."""
    out = np.roll(values, 1)
    out[opening] = at_start
    return out


def _traced(levels: list[Level], tokens: np.ndarray, row: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Follow the tokens of some texts through the trie.

    Returns for each level (value, left to the shorter context) of the n-gram that ends at each token; then the context places for
    one more level, and the word numbers. The end mark is the context of a text's first word.
    """
    opening = np.ones(len(tokens), bool)
    opening[1:] = row[1:] != row[:-1]
    distinct, back = np.unique(tokens, return_inverse=True)
    place, count, left = (x[back] for x in levels[0].look_up(np.zeros(len(distinct), np.int64), distinct))
    word, steps = place, [(count, left)]
    ends = np.flatnonzero(tokens == END)[:1]
    context = _previous(place, opening, int(place[ends[0]]) if len(ends) else -1)
    for level in levels[1:]:
        # An unknown word follows known contexts too, with nothing but their rest.
        place, share, left = level.look_up(context, np.where(word >= 0, word, level.words - 1).astype(np.uint64))
        steps.append((share, left))
        context = _previous(place, opening, -1)
    return steps, context, word


def _packed(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that the shuffle's compression removes the empty ones."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _build_level(texts: DataFrame, below: list[Level], folder: str, split: int, prior: float) -> Level:
    """Count the n-grams one longer than ``below`` has, and write them as the next level."""
    contexts, words = (below[-1].nodes, below[0].nodes + 1) if below else (0, 0)
    level = Level([], split, contexts, words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted runs of distinct keys with their counts, one row for each part."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, _, tokens, row in token_chunks(batch.column(0)):
                context, symbol = np.zeros(len(tokens), np.int64), tokens
                if below:
                    _, context, word = _traced(below, tokens, row)
                    known = (context >= 0) & (word >= 0)
                    symbol, context = word[known].astype(np.uint64), context[known]
                held.append(level.keys(context, symbol))
                if sum(len(part) for part, _ in held) >= RUN_TOKENS:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        part, key = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(split + 1))
        runs = {"part": [], "keys": [], "counts": []}
        for p in np.flatnonzero(np.diff(bounds)):
            distinct, times = np.unique(key[order[bounds[p] : bounds[p + 1]]], return_counts=True)
            runs["part"].append(int(p))
            runs["keys"].append(_packed(np.diff(distinct, prepend=np.uint64(0))))
            runs["counts"].append(_packed(times.astype(np.uint64)))
        return pa.RecordBatch.from_pydict(runs, schema=pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Merge the runs of each part, in order of part, and write its file."""
        part, keys, counts = None, [], []
        for batch in batches:
            for p, k, c in batch.itertuples(index=False):
                if part is not None and p != part:
                    yield written(part, keys, counts)
                    keys, counts = [], []
                part = p
                keys.append(np.cumsum(_unpacked(k), dtype=np.uint64))
                counts.append(_unpacked(c))
        if part is not None:
            yield written(part, keys, counts)

    def written(part: int, runs: list[np.ndarray], times: list[np.ndarray]) -> pd.DataFrame:
        key, times = np.concatenate(runs), np.concatenate(times)
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        key, times = key[starts], np.add.reduceat(times[order], starts)
        total, large, rest = int(times.sum()), np.flatnonzero(times >= LARGE), np.empty(0, np.float32)
        values = np.minimum(times, LARGE).astype(np.uint8)
        if below:
            context = (key // np.uint64(words)).astype(np.int64)
            first = np.flatnonzero(np.diff(context, prepend=-1))
            above = np.repeat(np.add.reduceat(times, first), np.diff(first, append=len(key)))
            values = np.minimum(np.ceil(-np.log10(times / (above + prior)) / STEP), 255).astype(np.uint8)
            rest = np.ones((contexts - part + split - 1) // split, np.float32)
            rest[context[first]] = np.nextafter((1 - np.add.reduceat(SHARES[values], first)).astype(np.float32), np.float32(0))
            large = large[:0]
        width, lower, bits, zeros = elias_fano.encode(key)
        path = _local(folder) / f"{uuid.uuid4().hex}.level"
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("wb") as out:
            for array in (lower, bits, zeros, values, large.astype(np.uint64), times[large].astype(np.uint64), rest):
                out.write(array.tobytes())
                out.write(b"\0" * (-array.nbytes % 8))
        row = (part, str(path), width, lower.dtype.str, len(key), len(bits), len(large), len(rest), total)
        return pd.DataFrame([row], columns=["part", "path", "width", "kind", "nodes", "bits", "large", "contexts", "total"])

    runs = texts.mapInArrow(count, "part int, keys binary, counts binary")
    made = runs.repartition(split, "part").sortWithinPartitions("part").mapInPandas(write, _PART_FIELDS)
    return Level([r.asDict() for r in made.collect()], split, contexts, words)


def learn(texts: DataFrame, order: int = ORDER, prior: float = PRIOR) -> list[Level]:
    """Levels of the trie for all n-grams up to ``order`` words of ``texts`` (one text column).

    Every n-gram counts; none is pruned. A level has as many parts as the session has shuffle
    partitions, or more for a large corpus. The driver holds only a line about each part.
    """
    spark = texts.sparkSession
    folder, split = shared_path(spark, "ngram-model"), max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    levels: list[Level] = []
    while len(levels) < order and (not levels or levels[0].nodes):
        levels.append(_build_level(texts, levels, folder, max(split, levels[0].total // PART_TOKENS if levels else 0), prior))
    return levels


def scored(documents: DataFrame, levels: list[Level]) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``documents``.

    Scores are log10 probabilities of the whole text with its end. ``base_score``
    uses single words with one added to each count; ``score`` mixes in the longer
    n-grams. A null text is scored as an empty one. A model of no text gives every word the same chance.
    """
    total, words = levels[0].total, levels[0].nodes

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, sizes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            base, full = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for first, rows, tokens, row in token_chunks(batch.column(1)):
                (count, _), *longer = _traced(levels, tokens, row)[0]
                chance = single = (count + 1) / (total + words + 1)
                for share, left in longer:
                    chance = share + left * chance
                here = slice(first, first + rows)
                sizes[here], known[here] = np.bincount(row, minlength=rows), np.bincount(row, count > 0, rows)
                base[here], full[here] = np.bincount(row, np.log10(single), rows), np.bincount(row, np.log10(chance), rows)
            trained = np.full(batch.num_rows, total, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (sizes, known, trained, base, full))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of the documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    levels = learn(documents.where(~held_out).select("text"))
    return scored(documents, levels).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
