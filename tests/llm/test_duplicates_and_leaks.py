"""Near duplicates, benchmark leaks and boilerplate lines against brute force over small made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tableferry.llm import decontaminate, line_templates, near_dup

FOLD = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, lang string"


def prose(rng, n):
    return [rng.choice("lo ra mi Te no ka sé du pe ri".split()) + rng.choice("na to li ve gu sa".split()) for _ in range(n)]


def similar_documents():
    rng = random.Random(11)
    texts = [None, "", "  \n", "one two", "One  two", "one two three", "x " * 30000]
    for _ in range(12):
        base = prose(rng, rng.randint(30, 120))
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randint(0, 99))
            texts += [" ".join(copy)] * rng.randint(1, 2)
    rng.shuffle(texts)
    return texts


def groups(texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def test_near_duplicate_groups_match_brute_force(spark):
    texts = similar_documents()
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(groups(texts)))
    kept = near_dup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in found.values()}


def test_repeated_null_and_no_documents(spark):
    same = "a b c d e f g"
    docs = spark.createDataFrame([(None, same, ""), (3, same, ""), (3, same, ""), (2, same, ""), (9, "", "")], DOCS)
    found = sorted((r.doc_id or -1, r.component_id) for r in near_dup.near_duplicates(docs).collect())
    assert found == [(-1, None), (2, 2), (3, 2), (3, 2), (9, 9)]
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def leaks(text, items):
    words = WORD.findall((text or "").translate(FOLD))
    hit, ids = set(), set()
    for item_id, item in items:
        w = WORD.findall((item or "").translate(FOLD))
        size = min(10, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(str(item_id))
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def test_contamination_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)
    items = [(i, " ".join(prose(rng, rng.randint(10, 40)))) for i in range(30)]
    items += [(40, "Only-four words, here!"), (41, "nine " * 9), (42, None), (43, " ... "), (5, items[5][1]), (44, items[3][1])]
    texts = [None, "", "?!", "only four WORDS here", "nine " * 12, items[0][1]]
    for _ in range(150):
        text = prose(rng, rng.randint(0, 60))
        for _ in range(rng.randint(0, 2)):
            words = rng.choice(items)[1] or ""
            words = words.split()
            a = rng.randint(0, len(words))
            at = rng.randint(0, len(text))
            text[at:at] = words[a : a + rng.randint(7, 30)]
        texts.append(rng.choice([" ", ", ", "\n- "]).join(text).upper())
    spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = decontaminate.contamination(spark, str(tmp_path))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {i: leaks(t, items) for i, t in enumerate(texts)}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = decontaminate.drop_leaking(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet"))
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not leaks(t, items)[-1]}


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(4)
    line = lambda: " ".join(prose(rng, 12)) + "."
    copied = [line() for _ in range(5)]
    texts = []
    for i in range(60):
        lines = [line() for _ in range(4)]
        if i < 30:
            lines.insert(rng.randint(0, 4), f"Page {i * 37} of 900, printed by user {i} on request.")
        texts.append("\n".join(lines))
    texts += ["\n".join(copied)] * 40 + [None, "", "\n\n", "ok ok"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    out = {r.doc_id: r for r in line_templates.drop_boilerplate(docs.withColumn("n_dropped", F.lit("x"))).collect()}
    for i, text in enumerate(texts):
        kept = text and "\n".join(x for x in text.split("\n") if not x.startswith("Page"))
        assert out[i].text == kept and out[i].n_dropped == int(i < 30)
    assert line_templates.drop_boilerplate(docs.limit(0)).count() == 0


def cleaned(spark, texts):
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    return [r.text for r in line_templates.drop_boilerplate(docs).orderBy("doc_id").collect()]


def test_boilerplate_is_known_by_unrelated_documents_alone(spark):
    rng = random.Random(5)
    line = lambda n=12: " ".join(prose(rng, n)) + "."
    alone, footer, skewed = line(), [line() for _ in range(4)], line()
    own = [[line(), line(), line(), line()] for _ in range(90)]
    texts = ["\n".join([*x, "", alone, ""]) for x in own[:30]]
    texts += ["\n".join([*x, *footer]) for x in own[30:60]]
    texts += ["\n".join([*x[:2], skewed, *x[2:]]) for x in own[60:]]
    texts += ["\n".join([*own[60][:2], skewed, *own[60][2:]])] * 300
    article = [line(40) for _ in range(10)]
    edited = []
    for i in range(60):
        copy = [x.split(" ") for x in article]
        copy[rng.randrange(10)][rng.randrange(40)] = f"edit{prose(rng, 1)[0]}"
        edited.append("\n".join(" ".join(x) for x in copy))
    want = ["\n".join([*x, "", ""]) for x in own[:30]] + ["\n".join(x) for x in own[30:]] + ["\n".join(own[60])] * 300
    assert cleaned(spark, texts + edited) == want + edited


def test_lines_that_begin_alike_have_templates_of_their_own(spark):
    rng = random.Random(6)
    line = lambda n: " ".join(prose(rng, n))
    shared = [f"All of this page {line(9)}" for _ in range(3)]
    halves = [f"Sent to you by {line(8)}" for _ in range(2)]
    own = ["\n".join(line(12) for _ in range(3)) for _ in range(150)]
    texts = [f"{x}\n{shared[i % 3]}" for i, x in enumerate(own[:75])]
    # The less frequent line also holds a name, which differs.
    texts += [f"{x}\n{halves[0]} for anyone" if i % 5 < 3 else f"{x}\n{halves[1]} for name{line(1)}{'x' * i}" for i, x in enumerate(own[75:])]
    assert cleaned(spark, texts) == own


def test_long_lines_are_boilerplate_from_a_few_documents_on(spark):
    rng = random.Random(8)
    line = lambda n: " ".join(prose(rng, n))
    own = ["\n".join(line(12) for _ in range(3)) for _ in range(8)]
    long, short = line(60), line(3)
    texts = [f"{x}\n{long}" for x in own[:4]] + [f"{x}\n{short}" for x in own[4:]]
    assert cleaned(spark, texts + [texts[-1]] * 30) == own[:4] + texts[4:] + [texts[-1]] * 30


def test_short_lines_need_more_documents_and_numbers_stay(spark):
    rng = random.Random(9)
    own = [" ".join(prose(rng, 12)) for _ in range(180)]
    texts = [f"{x}\nRead more\n{i}" for i, x in enumerate(own[:40])]
    texts += [f"{x}\nSeldom seen" for x in own[40:50]] + [f"{x}\nTop" for x in own[50:120]] + [f"{x}\nOften" for x in own[120:]]
    want = [f"{x}\n{i}" for i, x in enumerate(own[:40])] + texts[40:50] + own[50:120] + texts[120:]
    assert cleaned(spark, texts) == want


def test_lines_that_begin_alike_are_texts_of_their_own(spark):
    rng = random.Random(10)
    opening = "In the matter of the appeal made by"
    own = ["\n".join(f"{opening} {' '.join(prose(rng, 30))}" for _ in range(6)) for _ in range(20)]
    footer = " ".join(prose(rng, 12))
    assert cleaned(spark, [f"{x}\n{footer}" for x in own]) == own
