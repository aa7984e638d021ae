"""Language identification on held-out text, and top-k search against brute force."""

import random
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tableferry.llm import langid, topk


def test_languages_of_held_out_documents(spark, sf001):
    out = langid.predict_languages(spark, sf001).alias("p").join(
        spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id"
    )
    held = out.where("held_out and length(text) > 40").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"))
    accuracy, n = held.first()
    assert n > 100 and accuracy > 0.98
    assert out.where("score is null or score < 0 or score > 1").count() == 0


def test_code_lengths_match_a_plain_walk_of_the_tree():
    rng = random.Random(1)
    texts = {lang: [bytes(rng.choices(letters, k=60)) for _ in range(5)] for lang, letters in (("x", b"abc"), ("y", b"bcd "))}
    rows = []
    for lang, said in texts.items():
        grams, n = np.unique(langid._grams(said)[0], return_counts=True)
        rows.append(pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n}))
    model = langid.freeze(pd.concat(rows))

    def bits(lang, text):
        after = {}
        for said in texts[lang]:
            padded = b"\n" * langid.ORDER + said
            for i in range(langid.ORDER, len(padded)):
                for n in range(langid.ORDER + 1):
                    seen = after.setdefault(padded[i - n : i], {})
                    seen[padded[i]] = seen.get(padded[i], 0) + 1
        total, padded = 0.0, b"\n" * langid.ORDER + text
        for i in range(langid.ORDER, len(padded)):
            for n in range(langid.ORDER, -1, -1):
                seen = after.get(padded[i - n : i])
                if seen:
                    whole = sum(seen.values()) + len(seen)
                    if padded[i] in seen:
                        total -= np.log2(seen[padded[i]] / whole)
                        break
                    total -= np.log2(len(seen) / whole)
            else:
                total += 8
        return total

    asked = [b"abcabc", b"", b"dd c zz", b"a"]
    expected = [[bits(lang, t) for lang in ("x", "y")] for t in asked]
    assert np.allclose(model.code_lengths(asked), expected, rtol=1e-5)


def test_long_texts_are_scored_in_pieces_of_bounded_memory():
    rng = random.Random(2)
    said = [bytes(rng.choices(b"abcd ", k=300)) for _ in range(2)]
    grams = [np.unique(langid._grams([text])[0], return_counts=True) for text in said]
    model = langid.freeze(pd.concat([pd.DataFrame({"lang": lang, "gram": g.view(np.int64), "n": n}) for lang, (g, n) in zip("xy", grams)]))
    texts = [b"", bytes(rng.choices(b"abcde ", k=1_000_000)), b"ab", b"", bytes(rng.choices(b"abcde ", k=langid.PIECE)), b"c"]
    tracemalloc.start()
    found = model.code_lengths(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(texts[1])
    whole = [model._costs(langid._grams([t])[0]).sum(axis=0, dtype=np.float64) if t else np.zeros(2) for t in texts]
    assert np.allclose(found, whole, rtol=1e-9)


def test_texts_without_letters_are_undetermined(spark):
    docs = "text string, lang string, score string"
    seen = spark.createDataFrame([("the cat", "en", None), ("le chat", "fr", None), (None, "fr", None), ("x", None, None)], docs)
    out = langid.predict(seen.union(spark.createDataFrame([("12 !", None, None), ("", None, None)], docs)), langid.train(seen))
    assert out.where("lang_pred = 'und' and score = 0").count() == 3
    nothing = langid.train(seen.limit(0))
    assert {r.lang_pred for r in langid.predict(seen, nothing).collect()} == {"und"}


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "LEAST_SHARDS", 3)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(5)
    weights = rng.integers(-4, 9, (400, 12)) * (rng.random((400, 12)) < 0.4)
    weights[50:90] = weights[7]
    weights[200:230] = 0
    rows = [(i, [int(t) for t in np.flatnonzero(w)], [int(x) for x in w[w != 0]]) for i, w in enumerate(weights)]
    rows += [(None, [1], [1]), (900, None, [1]), rows[0]]
    items = spark.createDataFrame(rows, "id long, terms array<int>, weights array<long>")
    found = {}
    for r in topk.top_k(items, F.col("id") % 10 == 0, 6).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert len(found) == 40
    for q, best in found.items():
        scores = weights @ weights[q]
        expected = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:6]
        assert best == [(i, -s) for s, i in expected]


def test_few_and_unusable_vectors(spark):
    rows = [(0, [1.0, float("nan")]), (100, [0.5, -0.25]), (101, [1.0, 0.0]), (102, None), (103, [None, 1.0])]
    items = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in topk.top_k(items, F.col("id") % 100 == 0).collect()] == [(100, 1, 101, 512 * 1024)]
    assert topk.top_k(items.limit(0), F.col("id") % 100 == 0).count() == 0
