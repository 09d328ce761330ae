"""Fill-in-the-middle texts on small made-up rows, against cuts counted out one by one."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.llm import fill_in_middle
from careflow.llm.fill_in_middle import BlockCounts

COLUMNS = "doc_id long, text string, n long, form string, output string"
ODD = [None, "", " ", "a", "é", "two words", " \n lead", "with <S> mark", "<P>", "a<", "<<P<S", "𝄞" * 50, "ab\0c", "é 𝄞x " * 9000]


def texts():
    rng = random.Random(4)
    return ODD + ["".join(rng.choices("ab é𝄞<>PSM\n", k=rng.randint(0, 80))) for _ in range(200)]


def plain_pieces(text, unit):
    if unit == "code point":
        return list(text)
    found = re.findall(r"[^ \t-\r]+[ \t-\r]*", text)
    return [text[: len(text) - len("".join(found))] + found[0], *found[1:]] if found else []


@pytest.mark.parametrize("unit", ["code point", "word"])
@pytest.mark.parametrize("block", [1, 3, 64])
def test_cuts_match_counting(unit, block):
    for text in filter(None, texts()[:80]):
        text = text[:200]
        pieces, counts = plain_pieces(text, unit), BlockCounts(np.frombuffer(text.encode(), np.uint8), unit, block)
        assert counts.units == len(pieces)
        for k in range(len(pieces)):
            before = "".join(pieces[:k])
            assert counts.cut(k) == (len(before.encode()), len(before))
        if pieces:
            assert counts.cut(len(pieces)) == (len(text.encode()), len(text))


@pytest.mark.parametrize("unit", ["code point", "word"])
def test_texts_are_rearranged_and_restored(spark, unit):
    rows = [(k, t, 0, "x", "y") for k, t in enumerate(texts())] + [(None, "no id at all", 0, "x", "y"), (3, "repeated id", 0, "x", "y")]
    made = fill_in_middle.transformed(spark.createDataFrame(rows, COLUMNS), unit)
    made = made.withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form")))
    found = made.collect()
    forms = set()
    for (doc_id, text, *_), row in zip(rows, found, strict=True):
        text = text or ""
        pieces = plain_pieces(text, unit)
        assert (row["doc_id"], row["n"], row["again"]) == (doc_id, len(pieces), text)
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(pieces) + 1) for x in h[:2])
        one, two = "".join(pieces[:a]), "".join(pieces[a:b])
        three = text[len(one + two) :]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", text, None, None)
        elif h[3] % 100 < 20:
            expected = ("spm", f"<S>{three}<P>{one}<M>{two}", len(one), len(two))
        else:
            expected = ("psm", f"<P>{one}<S>{three}<M>{two}", len(one), len(two))
        assert tuple(row[2:6]) == expected
        forms.add(row["form"])
    assert forms == {"plain", "psm", "spm"}


def test_empty_table_and_unknown_unit(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert fill_in_middle.transformed(empty).count() == 0
    with pytest.raises(ValueError, match="unknown unit"):
        fill_in_middle.transformed(empty, "line")
