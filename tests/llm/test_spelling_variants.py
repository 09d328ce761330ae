"""Spelling variants among made-up words, against comparing all words with each other."""

import random
import re
from collections import Counter

import pytest

from careflow.llm import spelling_variants

COLUMNS = "doc_id long, text string, word string, n string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts, min_letters=5, min_count=3, ratio=2):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None)
    return out


def texts():
    rng = random.Random(8)
    words = ["aaaaa", "aaaaaa", "ababab", "bababa", "ÀÉÎõü", "Àéîõü", "straße", "x" * 3000, "x" * 2999, "abcd", "abcde", "bcdea"]
    words += ["".join(rng.choices("abÉé", k=rng.randint(4, 9))) for _ in range(120)]
    for w in words[-120:]:
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1 :], w[:at] + "b" + w[at:], w[:at] + "a" + w[at + 1 :]]
    many = [w for w in words for _ in range(rng.choice([1, 2, 3, 4, 9, 30]))]
    rng.shuffle(many)
    return [None, "", "12 ~~", *(rng.choice([" ", "-", "1"]).join(many[k : k + 50]) for k in range(0, len(many), 50)), "Abcde abcde ABCDE É"]


def test_variants_match_comparing_all(spark):
    found = spelling_variants.spelling_variants(spark.createDataFrame([(k, t, "w", "n") for k, t in enumerate(texts())], COLUMNS)).collect()
    expected = plain_variants(texts())
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert len(found) == len(expected) > 100
    assert sum(v[1] != k and v[0] != v[1] for k, v in expected.items()) > 3  # some roots lie several steps away


@pytest.mark.parametrize("rows", [[], [(1, None, "w", "n")], [(1, "short few", "w", "n")]])
def test_no_words(spark, rows):
    assert spelling_variants.spelling_variants(spark.createDataFrame(rows, COLUMNS)).count() == 0
