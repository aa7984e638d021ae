"""Spelling variants against a comparison of all pairs, over made-up words."""

import random
from collections import Counter

import pytest

from tableferry.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    out, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[word] = [forms[word], None, n, len(near), counts.get(forms[word])]
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word][1] = root
    return {w: tuple(x) for w, x in out.items()}


@pytest.mark.parametrize("block", [3, 4096])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(3)
    words = [None, "", "abc", "aaaaa", "aaaaaa", "aaaaaaa"] * 4
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(4, 9)))
        for _ in range(5):
            words += [word] * rng.randint(1, 12)
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(["", "a", "b", "ÿ"]) + word[at + rng.randint(0, 1) :]
    found = spelling.variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == brute_force(words)
    assert len(found) == len({r.word for r in found})


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été, l'OEUVRE x2y\nžluť"), (2, None), (3, ""), (None, "a")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words(docs).collect()] == [
        (1, "Été"), (1, "l"), (1, "oeuvre"), (1, "x"), (1, "y"), (1, "lu"), (None, "a"),
    ]
    assert spelling.variants(spelling.words(docs.limit(0))).count() == 0
