"""Token alignment against the tokenizers' own libraries and a plain loop over the tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tableferry.llm import alignment
from tableferry.llm.bpe import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def expected():
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    byte = {c: i for i, c in enumerate(byte_characters())}

    def tokens(text):
        left = [(i, len(a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        spelled = b"".join(bytes(byte[c] for c in a.id_to_token(i)) for i, _ in left)
        own = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        if not text or not spelled == b"".join(x for _, x in own) == f" {text}".encode():
            return [], []
        return left, [(i, len(x)) for i, x in own]

    def align(text):
        placed = []
        for side in tokens(text or ""):
            end, out = 0, []
            for i, size in side:
                out.append((i, end, end + size))
                end += size
            placed.append(out)
        cuts = sorted({e for *_, e in placed[0]} & {e for *_, e in placed[1]})
        inside = lambda side, low, high: ",".join(str(i) for i, s, e in side if s >= low and e <= high)
        groups = ";".join("|".join(inside(side, low, high) for side in placed) for low, high in zip([0, *cuts], cuts))
        links = Counter((i, j) for i, s, e in placed[0] for j, t, f in placed[1] if s < f and t < e)
        return len(placed[0]), len(placed[1]), len(cuts), groups, links

    return align


def odd_texts():
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "\t", "\r\n", "naïve", "Straße", "日本語", "🎉", "▁", "<s>", "</s>", "<0x41>", "<|endoftext|>", "don't", "1234567", "...", "\x1c", "\x85", "　", "\xa0", "a" * 50, "\0", "{\r"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)]
    return [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "▁a", "a b", "a b", *made]


def test_alignment_matches_a_plain_loop(expected):
    texts = [t or "" for t in odd_texts()]
    files = [open(f"{FOLDER}/{name}", "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    *made, links = alignment.align_texts(texts, alignment.ByteLevel(files[0]), alignment.Pieces(files[1]))
    for text, *got, own in zip(texts, *made, links.to_pylist()):
        assert (*got, {(x["a"], x["b"]): x["n"] for x in own}) == expected(text), repr(text)


@pytest.mark.parametrize("pairs", [0, 4_000_000])
def test_support_is_counted_over_all_documents(spark, tmp_path, monkeypatch, expected, pairs):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", pairs)
    texts = [*enumerate(odd_texts()[:60]), (7, "a b"), (None, "a b")]
    spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as links", "2 as a").write.parquet(f"{tmp_path}/documents.parquet")
    aligned = [expected(t) for _, t in texts]
    counts = Counter(link for *_, links in aligned for link in links)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = []
    for (i, _), (n_a, n_b, n_groups, groups, links) in zip(texts, aligned):
        n_best = sum(n for k, n in links.items() if counts[k] == best[k[0]])
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        rows.append((i, n_a, n_b, n_groups, sum(links.values()), n_best, sum(n * counts[k] for k, n in links.items()), digest))
    found = alignment.aligned_documents(spark, str(tmp_path))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).count() == 0
