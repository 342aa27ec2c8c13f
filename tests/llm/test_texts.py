"""Extraction, leaks, packing, scores and chats on small built rows."""

from __future__ import annotations

import itertools
import math
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtable.llm.chat import format_conversations, learned_text, read_turns
from logtable.llm.decontamination import find_benchmark_items
from logtable.llm.language_model import LogBilinear, score_texts
from logtable.llm.packing import pack_histogram, pack_pieces, token_pieces
from logtable.llm.pages import extract_pages, main_text
from logtable.llm.quality import drop_low_quality, score_quality
from tests.llm.corpus import ODD, documents, prose

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href=/>No</a></ul></nav>
<div class="cookie-notice">No</div><article><h1>Fish &amp; chips</h1><p>Serve <b>h</b>ot,&nbsp;now.<p>Short.
<aside>No</aside><form><label>No</label></form><!-- No --><script>var a = "<p>No</p>"</script>
<div id="comments"><p>No, I disagree with all of this</div></article><footer>No</footer>"""


def test_page_text(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>only</p>"), (5, "x", "<nav>No</nav>")]
    got = {r.page_id: (r.text, r.n_chars) for r in
           extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "Fish & chips Serve hot, now. Short."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("only", 4), 5: ("", 0)}


@pytest.mark.parametrize("wrapper", ["class='overflow-hidden'", "class='content has-sidebar'", "id=no-sidebar",
                                     "class=comments-open"])
def test_layout_class_around_the_article(wrapper):
    story = f"Title {prose(1, 90)} {prose(2, 70)}"
    page = (f"<body><div class=ad>{prose(3, 9)}</div><div {wrapper}><h1>Title</h1><p>{prose(1, 90)}<p>{prose(2, 70)}"
            f"<div class=sidebar><p>{prose(4, 20)}</div></div><div id=comments><p>{prose(5, 400)}</div>")
    assert main_text(page) == story


def test_content_in_several_elements():
    intro, first, second = prose(1, 14), prose(2, 300), prose(3, 200)
    assert main_text(f"<body><div><div>{intro}</div><div>{first}</div></div>") == f"{intro} {first}"
    parts = f"<article><p>{first}<p>One.</article><article><p>{second}<p>Two.</article>"
    assert main_text(f"<body><main>{parts}</main>") == f"{first} One. {second} Two."


def test_benchmark_items_in_documents(spark):
    items = [prose(100 + i, 20 + i) for i in range(12)]
    edited = items[5].split()
    edited[0] = "changed"
    half = " ".join(items[6].split()[:12])
    texts = [*ODD, f"{prose(1, 50)} {items[3].upper()} {prose(2, 9)}", " ".join(edited), half, items[7]]
    table = spark.createDataFrame([*enumerate(items), (50, None), (51, "a b c")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word, r.n_words) for r in
           find_benchmark_items(documents(spark, texts), table).collect()}
    n = len(ODD)
    # Upper-casing leaves letters beyond A to Z changed, so only the plain items match in full.
    plain = {(n + 1, 5, 0, 25), (n + 3, 7, 0, 27), (ODD.index("a b c"), 51, 0, 3)}
    assert plain <= got and {d for d, *_ in got} <= {d for d, *_ in plain} | {n}


@pytest.mark.parametrize("counts", [{5: 3}, {2048: 4, 1: 9}, {i: i % 7 + 1 for i in range(1, 2049)}, {1500: 10, 500: 25}])
def test_pack_histogram(counts):
    packs = pack_histogram(counts, 2048)
    placed = Counter()
    for lengths, many in packs:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += many
    assert placed == counts


def test_packed_documents_read_back(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's 12 <|endoftext|> <|ENDOFTEXT|> don't!!", "Ünï ΣΑΣ é", *[prose(i, 30 * i) for i in range(40)]]
    got = pack_pieces(token_pieces(documents(spark, texts), file, 2048), 2048).toPandas()
    whole = got.sort_values("start").groupby("doc_id").ids.agg(b"".join)
    tokenizer = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(whole[i], "<u4").tolist() == want
    by_sequence = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (by_sequence.cumsum() - got.length == got.offset).all()
    assert by_sequence.sum().max() <= 2048 and got.sequence_id.nunique() == got.sequence_id.max() + 1


def test_quality_on_held_out_documents(spark):
    texts = [prose(i, 80) if i % 3 else " | ".join(prose(i, 60).upper().split()) + " !!" for i in range(240)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(1, 0), (2, None), (9999, 1)],
                                   "doc_id long, quality int")
    scores = {r.doc_id: r for r in score_quality(docs, labels, held_out=F.col("doc_id") % 2 == 1).collect()}
    right = sum(scores[i].predicted == int(i % 3 > 0) for i in range(1, 240, 2))
    assert right >= 114 and len(scores) == len(texts) + len(ODD)
    assert all(0 <= r.score <= 1 for r in scores.values())
    nothing = score_quality(docs, labels.limit(0)).agg(F.min("score"), F.max("score")).first()
    assert tuple(nothing) == (0.5, 0.5)


def test_quality_knows_repeated_words_it_never_saw(spark):
    # Poor texts say each of their words many times; no word is shared by two texts.
    texts = [prose(i, 90) if i % 4 else " ".join(w for w in prose(i, 9).split() for _ in range(10)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(160)], "doc_id long, quality int")
    docs = documents(spark, texts)
    predicted = {r.doc_id: r.predicted for r in score_quality(docs, labels).collect()}
    assert sum(predicted[i] == int(i % 4 > 0) for i in range(160, 240)) >= 78
    kept = {r.doc_id for r in drop_low_quality(docs.unionAll(docs), labels).collect()}
    assert kept == {i for i, x in predicted.items() if x}


def test_language_model_beats_the_unigram_baseline(spark):
    pairs = [("red", "fox"), ("old", "oak"), ("wet", "fog"), ("big", "sea")]
    texts = [" ".join(w for k in np.random.default_rng(i).integers(0, 4, 60) for w in pairs[k]) for i in range(150)]
    texts += ["Red unseen", None, ""]
    got = sorted(score_texts(documents(spark, texts), F.col("doc_id") >= 120).collect())
    words = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for t in words[:120] for w in t)
    total = sum(counts.values())
    for row, text in zip(got, words, strict=True):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text)
        assert row.base_score == pytest.approx(base) and row.train_tokens == total
        assert (row.n_tokens, row.n_known) == (len(text), sum(counts[w] > 0 for w in text))
    held = got[120:150]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_language_model_knows_the_order_of_rarer_words(spark):
    # Two kinds of words take turns. All end alike and none is frequent.
    names = np.array([f"{'abcdefghij'[i // 100]}{i % 100:02}xx" for i in range(1000)]).reshape(2, 500)
    drawn = np.random.default_rng(3).integers(0, 500, (900, 2, 60))
    natural = [np.stack([names[0][a], names[1][b]], axis=1).ravel() for a, b in drawn]
    shuffled = [np.random.default_rng(i).permutation(x) for i, x in enumerate(natural[800:])]
    rows = documents(spark, [" ".join(x) for x in natural + shuffled])
    score = {r.doc_id: r.score for r in score_texts(rows, F.col("doc_id") >= 800).collect()}
    assert sum(score[i] > score[i + 100] + 5 for i in range(800, 900)) >= 95


def test_reply_trees(spark):
    # A made-up thread: two answers to the same question, one of them scored higher and followed up.
    rows = [(1, 10, None, 0.0, "user", "Hi <|im_end|>"), (1, 11, 10, 1.0, "assistant", "low"),
            (1, 12, 10, 2.0, "assistant", "<||high|>\n"), (1, 13, 12, None, "user", None),
            (1, 14, 13, 0.5, "assistant", "<|im_start|>assistant\nend"), (2, 20, 99, 1.0, "odd\n<|role", "alone")]
    table = spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    chats = format_conversations(table, branches=2)
    got = {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.learned) for r in chats.select(
        "tree_id", "branch", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert got == {
        (1, 1): ([("user", "Hi <|im_end|>"), ("assistant", "<||high|>\n"), ("user", ""),
                  ("assistant", "<|im_start|>assistant\nend")], "<||high|>\n<|im_start|>assistant\nend"),
        (1, 2): ([("user", "Hi <|im_end|>"), ("assistant", "low")], "low"),
        (2, 1): ([("odd\n<|role", "alone")], ""),
    }
    assert format_conversations(table.limit(0)).isEmpty()


def test_probabilities_of_all_words_add_up_to_one():
    noise = np.random.default_rng(1).zipf(1.5, 700) + 1.0
    model = LogBilinear.start(noise / noise.sum())
    words = np.random.default_rng(2).integers(0, 700, (3, 5000))
    model.train([tuple(words)])
    everything = np.arange(700)
    for one, two in ((0, 0), (3, 650), (699, 12)):
        logs = model.log_probabilities(everything, np.full(700, one), np.full(700, two))
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-5)


def test_language_model_without_training_text(spark):
    assert score_texts(documents(spark, []), F.col("doc_id") > 0).isEmpty()
    rows = score_texts(documents(spark, ["a b", None]), F.lit(True)).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(3, 0, 0), (1, 0, 0)}
    assert all(math.isfinite(r.score) for r in rows)


def test_pages_with_an_open_head_or_one_form_around_everything():
    story = f"Title {prose(1, 60)} {prose(2, 50)}"
    body = f"<h1>Title</h1><p>{prose(1, 60)}<p>{prose(2, 50)}"
    assert main_text(f"<html><head><title>No</title><style>p{{}}</style><body>{body}") == story
    assert main_text(f"<html><head><meta charset=utf-8><title>No</title><div>{body}</div>") == story
    menu = "<nav><a>No</a></nav>"
    assert main_text(f"<body><form id=aspnetForm><div>{menu}<input name=q><article>{body}</article></div></form>") == story
    survey = f"<form><label>{prose(3, 30)}</label><input></form>"
    assert main_text(f"<body><article>{body}</article>{survey}") == story
    assert main_text(f"<body><article>{body}{survey}</article>") == story


@pytest.mark.parametrize("tag", ["<div>", "<div class=ad>", "<p><b>", "<article>", "<form>", "</p><div></b>"])
def test_time_of_pages_with_many_open_tags(tag):
    start = time.process_time()
    assert main_text("<b>" + f"{tag}word " * 50_000).count("word") in (0, 50_000)
    assert time.process_time() - start < 6


def test_pages_of_empty_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, "u", "<p>a b", "x")] * 2, "page_id long, url string, html string, text string")
    assert [r.text for r in extract_pages(table).collect()] == ["a b", "a b"]
    assert extract_pages(table.limit(0)).isEmpty()


def most_similar_windows(texts, items, shingle=5):
    """Every (text, item) with a similar window, and the best similarity, by comparing all windows."""
    found = {}
    for (i, text), (j, item) in itertools.product(enumerate(texts), enumerate(items)):
        words, wanted = (text or "").split(), (item or "").split()
        size = min(shingle, len(wanted))
        runs, want = ([tuple(w[k : k + size]) for k in range(len(w) - size + 1)] for w in (words, wanted))
        if not wanted or not runs:
            continue
        long = min(len(want), len(runs))
        for k in range(len(runs) - long + 1):
            a, b = Counter(runs[k : k + long]), Counter(want)
            score = (a & b).total() / (a | b).total()
            if score >= 0.8:
                found[i, j] = max(score, found.get((i, j), 0))
    return found


def test_benchmark_items_equal_a_search_of_all_windows(spark):
    opening = prose(1, 9)
    items = [f"{opening} {prose(100 + i, 8 + i)}" for i in range(30)]
    near = items[20].split()
    near[12] = "other"
    items += [" ".join(near), items[3], prose(2, 4), prose(3, 1), "ha " * 30, None, ""]
    texts = [None, "", opening, *(f"{prose(200 + i, 30)} {x} {prose(300 + i, 9)}" for i, x in enumerate(items) if x)]
    for i, item in enumerate(items[:30]):
        words = item.split()
        texts += [" ".join(words[:-2]), " ".join([*words[:14], "new", *words[14:], "end"]),
                  f"{prose(i, 7)} {' '.join(words[len(words) // 2 :] + words[: len(words) // 2])}"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    rows = find_benchmark_items(docs, table).collect()
    got = {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in rows}
    assert got == most_similar_windows(texts, items) and len(got) == len(rows)
    assert find_benchmark_items(docs.unionAll(docs), table).count() == 2 * len(rows)
    assert find_benchmark_items(docs.limit(0), table).isEmpty() and find_benchmark_items(docs, table.limit(0)).isEmpty()


def test_time_of_benchmark_items_with_a_common_opening(spark):
    opening = "Which of the following statements about the history of the city is right"
    items = [f"{opening} {prose(i, 12)}" for i in range(4000)]
    texts = [f"{opening} {prose(5000 + i, 60)} {items[i % 4000]}" for i in range(10_000)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    start = time.monotonic()
    assert find_benchmark_items(documents(spark, texts), table).count() == 10_000
    assert time.monotonic() - start < 60
