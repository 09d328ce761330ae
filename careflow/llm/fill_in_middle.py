"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

A cut falls before a unit: a code point or a word. To find it without a scan
of the text for every cut, the text is divided into blocks of equal length. A
Fenwick tree over the blocks holds how many units and how many code points
each has. A descent from the largest step of the tree finds the block of a cut;
the place within the block is then counted out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
# Percent of texts that are left as they are, and of the others that put the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
BLOCK_BYTES = 4096
_MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class BlockCounts:
    """Finds cuts in a UTF-8 text. ``units`` is the number of its units, ``points`` of its code points."""

    def __init__(self, data: np.ndarray, unit: str = "code point", block_bytes: int = BLOCK_BYTES):
        self.block_bytes, self.length = block_bytes, len(data)
        self.opens_point = self.opens_unit = (data & 0xC0) != 0x80
        if unit == "word":
            blank = _BLANK[data]
            self.opens_unit = ~blank
            self.opens_unit[1:] &= blank[:-1]
        starts = np.arange(0, len(data), block_bytes)
        sums = np.zeros((len(starts) + 1, 2), np.int64)
        if len(data):
            sums[1:, 0] = np.add.reduceat(self.opens_unit, starts, dtype=np.int64)
            sums[1:, 1] = np.add.reduceat(self.opens_point, starts, dtype=np.int64)
            sums = np.cumsum(sums, axis=0)
        self.units, self.points = map(int, sums[-1])
        # Node k covers the blocks up to k that follow block k without its lowest bit.
        node = np.arange(len(sums))
        self.tree = (sums - sums[node & (node - 1)]).tolist()

    def cut(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before unit number ``unit``, counted from 0.

        What precedes the first unit belongs to it; a number past the last unit stands for the end of the text.
        """
        if unit <= 0:
            return 0, 0
        if unit >= self.units:
            return self.length, self.points
        block, points, step = 0, 0, 1 << (len(self.tree).bit_length() - 1)
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] <= unit:
                block += step
                unit -= self.tree[block][0]
                points += self.tree[block][1]
            step >>= 1
        at = block * self.block_bytes
        within = int(np.flatnonzero(self.opens_unit[at : at + self.block_bytes])[unit])
        return at + within, points + int(np.count_nonzero(self.opens_point[at : at + within]))


def _draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the document and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def transformed(documents: DataFrame, unit: str = "code point", seed: int = SEED) -> DataFrame:
    """(doc_id, n, form, output, prefix_chars, middle_chars) for every row of ``documents``.

    ``n`` is the number of units (``code point`` or ``word``) in the text. ``form`` is

    * ``psm``: prefix, suffix, middle, each after its mark;
    * ``spm``: suffix, prefix, middle;
    * ``plain``: the text as it is, and no lengths. So are empty texts and those that contain a mark.

    A null text counts as empty. Cuts and form depend on doc_id and ``seed``, so rows that repeat a doc_id are
    treated alike, as are all rows without one. An empty table gives an empty result.
    """
    if unit not in ("code point", "word"):
        raise ValueError(f"unknown unit: {unit}")

    def formed(doc_id: object, text: bytes) -> tuple[int, str, bytes, int | None, int | None]:
        counts = BlockCounts(np.frombuffer(text, np.uint8), unit)
        one, two, plain, order = _draws(doc_id, seed)
        if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in _MARKS):
            return counts.units, "plain", text, None, None
        (a, prefix_chars), (b, chars) = map(counts.cut, sorted((one % (counts.units + 1), two % (counts.units + 1))))
        prefix, suffix, middle = _MARKS[0] + text[:a], _MARKS[1] + text[b:], _MARKS[2] + text[a:b]
        suffix_first = order % 100 < SUFFIX_FIRST_PERCENT
        output = suffix + prefix + middle if suffix_first else prefix + suffix + middle
        return counts.units, "spm" if suffix_first else "psm", output, prefix_chars, chars - prefix_chars

    names = ["n", "form", "output", "prefix_chars", "middle_chars"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            rows = [formed(d, t.as_py()) for d, t in zip(batch.column(0).to_pylist(), texts, strict=True)]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", *names])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, output string, prefix_chars long, middle_chars long"
    return documents.select("doc_id", "text").mapInArrow(transform, schema)


def restored(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in fill-in-the-middle form, as digests of the output and of the text rebuilt from it."""
    made = transformed(spark.read.parquet(f"{folder}/documents.parquet"))
    digests = (F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
