"""The bigram model against plain counting."""

import math
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tableferry.llm import ngram_lm


def test_rising_sequences_read_back():
    rng = np.random.default_rng(1)
    with tempfile.TemporaryFile() as file:
        for n, most in ((1, 1), (5, 3), (1000, 2**40), (3000, 2000), (500, 2**63), (64, 64)):
            values = np.sort(rng.integers(0, most, n, dtype=np.uint64))
            at = rng.permutation(n)
            assert (ngram_lm.Rising(values, file)[at] == values[at]).all()


def test_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "BATCH_DOCUMENTS", 40)
    rng = random.Random(6)
    texts = [" ".join(rng.choice("the The a cat dog sat ran far é".split()) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts += [None, " \n ", "wholly new words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = {i for i in range(len(texts)) if i % 4 == 1 or i == len(texts) - 1}
    fold = {i: i + 32 for i in range(65, 91)}
    said = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(fold)) + ["</s>"] for t in texts]
    words, after = Counter(), defaultdict(Counter)
    for i, tokens in enumerate(said):
        if i not in held:
            words.update(tokens)
            for a, b in zip(["</s>", *tokens], tokens):
                after[a][b] += 1
    size = sum(words.values()) + len(words) + 1
    rows = ngram_lm.score_texts(docs, ~F.col("doc_id").isin(list(held))).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        tokens = said[r.doc_id]
        base = sum(math.log10((words[t] + 1) / size) for t in tokens)
        score = 0.0
        for a, b in zip(["</s>", *tokens], tokens):
            n = sum(after[a].values()) if a in after else 0
            if n and after[a][b]:
                score += math.log10((after[a][b] - ngram_lm.DISCOUNT) / n)
            else:
                score += math.log10((words[b] + 1) / size) + (math.log10(ngram_lm.DISCOUNT * len(after[a]) / n) if n else 0)
        assert (r.held_out, r.n_tokens, r.n_known) == (r.doc_id in held, len(tokens), sum(words[t] > 0 for t in tokens))
        assert r.train_tokens == sum(words.values())
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert abs(r.score - score) <= 0.03 * len(tokens)


def test_shards_send_sums_of_their_own_documents_only():
    texts = [f"word{i}".encode() for i in range(3000)]
    sent = pd.DataFrame(list(ngram_lm._send(texts, np.ones(3000, bool), list(range(3000)), 0, 300)))
    score, size = ngram_lm._score(300), 0
    for shard, rows in sent[sent["kind"] == "pairs"].groupby("shard"):
        found = score((shard,), rows)
        size += found["data"][found["kind"] == "sums"].map(len).sum()
    # Each text has two contexts: its start and its word.
    assert size < 3000 * 2 * 60 + 300 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_lm.score_texts(docs, F.lit(True)).count() == 0
