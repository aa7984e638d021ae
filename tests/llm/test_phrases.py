"""Removal of repeated passages against brute force over small made-up texts."""

import random

import pytest

from tableferry.llm import phrases


def brute_force(docs):
    """``docs``: rows of id and text, each once; ids are distinct and may be None once, which comes last."""
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            window = tuple(words[p : p + 20])
            if window in seen:
                gone[p : p + 20] = [True] * 20
            seen.add(window)
        out[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


@pytest.mark.parametrize("runs", [2, 20_000])
def test_repeated_passages_match_brute_force(spark, monkeypatch, runs):
    monkeypatch.setattr(phrases, "ANCHOR_RUNS", runs)
    monkeypatch.setattr(phrases, "SHARD_RUNS", 50 * runs)
    rng = random.Random(4)
    prose = lambda n: rng.choices(["a", "A", "b", "Ée", "the", "of"], k=n)
    texts = [None, "", " \n\x1c 　 ", "x " * 19, "x " * 20, "x " * 21, "x " * 90, "a b " * 40]
    passage = prose(30)
    for _ in range(120):
        words = prose(rng.randint(0, 120))
        for source in (passage, (rng.choice(texts) or "").split(" ")):
            a, at = rng.randint(0, len(source)), rng.randint(0, len(words))
            words[at:at] = source[a : a + rng.randint(15, 60)] if source is not passage else passage
        texts += [rng.choice([" ", "\n", "\t "]).join(words)] * rng.choice([1, 1, 3])
    docs = [*enumerate(texts[:-1]), (None, texts[-1])]
    rng.shuffle(docs)
    found = phrases.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == brute_force(docs)
    assert len(found) == len(docs)


def test_repeated_and_missing_ids(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(25)) for c in "ab")
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (5, other), (5, f"{other} x")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in phrases.repeated_passages(docs).collect())
    assert found[:4] == [(0, 25), (0, 25), (4, 0), (4, 0)] and sorted(n for _, n in found[4:]) == [0, 25]
    assert phrases.repeated_passages(docs.limit(0)).count() == 0
