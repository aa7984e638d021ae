"""Chat formatting, BPE and page text against independent results."""

import gc
import hashlib
import os
import random
import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableferry.llm import bpe, chat, html_text

TURNS = "conv_id long, turn int, role string, text string"


def test_chat_round_trip_keeps_every_turn(spark):
    # Made-up turns, some holding the template's control strings.
    said = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "\\<\\/s></s>\\"),
        (2, 0, "assistant", None),
        (2, None, None, "x"),
        (2, 0, "tool<<ROLE>>", "<<SYS>"),
        (2, 0, "tool<<ROLE>>", "<<SYS>"),
        (None, 0, "user", ""),
    ]
    out = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(said, TURNS))).collect()}
    assert [(t.role, t.text) for t in out[1]["turns"]] == [(r, t) for _, _, r, t in said[:2]]
    assert out[1]["learned"] == said[1][3]
    assert out[1]["valid_order"] and not out[2]["valid_order"] and not out[None]["valid_order"]
    assert [(t.role, t.text) for t in out[2]["turns"]] == [("", "x"), ("assistant", ""), ("tool<<ROLE>>", "<<SYS>")] + [
        ("tool<<ROLE>>", "<<SYS>")
    ]
    for mark in chat.Template().controls():
        assert not any(mark in s.text for s in out[1]["segments"] if s.loss)


def test_chat_digests_follow_the_turns(spark):
    said = [(5, 0, "user", "a"), (5, 1, "assistant", "bé"), (5, 2, "user", "c"), (5, 3, "assistant", None)]
    row = chat.conversation_digests(spark.createDataFrame(said, TURNS)).first()
    text = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in said)
    assert (row.n_turns, row.loss_chars) == (4, 2)
    assert row.turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256("bé".encode()).hexdigest()
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(bpe.tokenizer_path())


def odd_texts():
    rng = random.Random(7)
    letters = "abcdefgh étüñ 'sd 12½²Ⅷ \t\n\x1c\x85  .,!?-_<|> ΣΑς İKÅ é 日本 😀 ­"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(400)]
    return made + [None, "", " ", "<|endoftext|>Hi<|startoftext|>", "x" * 5000, "they'll we've I'M", "ab " * 3000]


def test_bpe_matches_the_tokenizers_library(spark, reference):
    texts = odd_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("decoded", F.lit(1))
    path = bpe.tokenizer_path()
    for row in bpe.decode(bpe.encode(df, path), path).collect():
        ids = reference.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids, texts[row.id]
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_encoders_go_with_their_tasks(spark):
    texts = spark.range(0, 16, 1, 16).select(F.concat(F.lit("text "), "id").alias("text"))
    assert bpe.encode(texts, bpe.tokenizer_path()).where("size(token_ids) > 1").collect()

    def left(batches):
        for _ in batches:
            yield pd.DataFrame({"n": [sum(type(x).__name__ == "Bpe" for x in gc.get_objects())]})

    assert sum(r.n for r in spark.range(0, 16, 1, 16).mapInPandas(left, "n long").collect()) == 0


def test_decoding_needs_no_python_object_for_each_token():
    tokens = pa.array([None, "a", "b</w>"])
    lists = pa.array([[1], None, [2, 1], []], pa.list_(pa.int32()))
    assert bpe._written(lists, tokens).to_pylist() == ["a", "", "b</w> a", ""]
    assert bpe._written(lists.slice(1, 2), tokens).to_pylist() == ["", "b</w> a"]
    with pytest.raises(KeyError):
        bpe._written(pa.array([[0]], pa.list_(pa.int32())), tokens)
    many = pa.array([np.ones(1_000_000, np.int32)])
    tracemalloc.start()
    try:
        assert len(bpe._written(many, tokens)[0].as_py()) == 1_999_999
        assert tracemalloc.get_traced_memory()[1] < 4_000_000
    finally:
        tracemalloc.stop()


def test_long_words_merge_like_short_ones():
    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        coder = bpe.Bpe(f.read())
    rng = random.Random(3)
    for _ in range(300):
        parts = [coder.vocabulary[c] for c in rng.choices("aeinrst", k=rng.randint(1, 150))]
        assert coder._merge_long(parts) == coder.merge(list(parts))


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>One<p>Two <b>bold</b>, three<br>four", "One\n\nTwo bold, three\nfour"),
        ("<title>t</title><script>if (a < b) '</p>'</script><p hidden>no</p><p style='display: none'>no</p>yes", "yes"),
        ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
        ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name       N\nlong name  1"),
        ("<table><tr><td>a<table><tr><td>b<td>c</table><td>d</table>", "a\n\nb  c\nd"),
        ("<pre> a\n  b</pre>", " a\n  b"),
        ("a<!-- <p>x</p> -->b <a href='>'>c</a> < d", "ab c < d"),
        ("</td></table><li>x</ul></p>", "- x"),
        ("<div>" * 20000 + "deep", "deep"),
        ("<html><head><title>t</title><body><p>Text", "Text"),
        ("<head><meta charset=utf-8><noscript><img src=a>no</noscript>\n<style>p {}</style><p>Text", "Text"),
        ("<head><title>t</title>\nText <b>on</b>", "Text on"),
        ("<p style='backface-visibility: hidden'>a<p style='overflow: hidden !important'>b", "a\n\nb"),
        ("<p class='nav hidden lg:block'>a<p title='the hidden cost'>b<p data-x='display: none'>c", "a\n\nb\n\nc"),
        ("<p HIDDEN=''>a</p><p style='color: red; Display:none!important'>b</p><p style=visibility:hidden>c</p>d", "d"),
        ("<div style='visibility:hidden'>a<p style='visibility: visible'>b</p>c</div>d", "b\n\nd"),
        ("a<i style='visibility:hidden'>b</i>c", "a c"),
        ("<dialog>a</dialog><dialog open>b</dialog>", "b"),
        ("<details>a<summary>b</summary><p>c<summary>d</summary></details><details open><summary>e</summary>f</details>", "b\ne\nf"),
        ("<table><tr><td>Name<td>Main Street 1<br>Town<td>x<tr><td>Long name<td>y<td>z</table>",
         "Name       Main Street 1  x\n           Town\nLong name  y              z"),
        (f"<table><tr><td>{'w' * 60}<td>1<tr><td>v<td>2</table>", f"{'w' * 60}  1\nv{' ' * 61}2"),
    ],
)
def test_page_text(page, text):
    assert html_text.extract(page) == text


def test_page_text_keeps_every_visible_word(spark, sf0001):
    pages = spark.read.parquet(os.path.join(sf0001, "pages.parquet"))
    out = html_text.extract_text(pages.withColumn("text", F.lit(0)))
    assert out.count() == pages.count()
    assert out.where("text is null or text rlike '</?(p|div|td)>'").count() == 0


def random_page(rng, depth=0, shown=True, visible=True):
    """A made-up page part and the words that a browser would show of it."""
    html, words = [], []
    for _ in range(rng.randint(1, 4)):
        if depth > 4 or rng.random() < 0.4:
            word = f"w{rng.randrange(10**6)}"
            html.append(f" {word} ")
            words += [word] * (shown and visible)
            continue
        tag = rng.choice(["div", "b", "section", "article", "dialog", "ul", "span"])
        attribute, gone, seen = rng.choice(
            [("", False, None), ("", False, None), (" hidden", True, None), (" style='visibility:hidden'", False, False), (" style='visibility:visible'", False, True)]
        )
        inner, found = random_page(rng, depth + 1, shown and not gone and tag != "dialog", visible if seen is None else seen)
        html.append(f"<{tag}{attribute}>{inner}</{tag}>")
        words += found
    return "".join(html), words


def test_page_text_is_what_random_pages_show():
    rng = random.Random(8)
    for _ in range(500):
        page, words = random_page(rng)
        assert html_text.extract(page).split() == words


def test_tables_take_memory_in_proportion_to_their_text():
    page = f"<table><tr><td>{'w' * 500_000}<td>1{'<tr><td>v<td>2' * 20_000}</table>"
    assert len(html_text.extract(page)) < 2 * len(page)


def test_deeply_nested_pages_take_time_in_proportion():
    start = time.process_time()
    assert html_text.extract("<div>" * 40_000 + "x" + "</div>" * 40_000) == "x"
    assert html_text.extract("<b><div>" * 20_000 + "y") == "y"
    assert time.process_time() - start < 10
