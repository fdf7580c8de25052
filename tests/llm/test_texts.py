"""Operators on single texts and pages, on small made-up rows."""

from __future__ import annotations

import os
import pydoc
import random
import re
import time
import zlib

import numpy as np
import pytest

from tillsight.llm import html, language, licenses, packing, quality, sentencepiece, sharding, spans

ODD = [None, "", " ", "\n\n", "a", "A  b\n\n c ", "日本語 🙂 é\x00", "word " * 5000]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up odd texts, with repeated rows and columns named like results."""
    rows = [(i % 7, t, None, "s", i) for i, t in enumerate(ODD + ODD[:3])]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passage_is_cut_from_later_documents(spark):
    passage = "The rain fell on the old town. Nobody had an umbrella that day. So all of them went home early.\n"
    rows = [(3, "Start here now. " + passage), (1, passage + "An end."), (2, "Nothing of this is anywhere else."), (4, passage)]
    found = {r.doc_id: r for r in spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[1].text == passage + "An end." and found[2].n_removed == 0
    assert found[3].text == "Start here now. " and found[4].text == "" and found[4].n_removed == 3


def test_passage_of_51_words_is_found_at_any_place_in_a_sentence():
    rng = random.Random(4)
    words = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]
    for ends in (0, 1, 4):
        for offset in range(40):
            passage = words(51)
            for _ in range(ends):
                passage[rng.randrange(51)] += "."
            one, other = (set(spans.run_hashes(" ".join(words(n) + passage + words(20)))) for n in (7, offset))
            assert one & other


def test_copy_without_punctuation_is_cut_whole(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(n))) for i, n in enumerate((33, 64, 65, 300))]
    docs = spark.createDataFrame(rows + [(i + 10, t) for i, t in rows], "doc_id int, text string")
    found = {r.doc_id: r.text for r in spans.drop_repeated_spans(docs).collect()}
    assert all(found[i] == t and found[i + 10] == "" for i, t in rows)


def test_copies_in_scripts_without_spaces_are_cut(spark):
    chinese = "昨天下了一整天的雨。街上没有一个人带着雨伞！大家都早早地回家了，对吧？"
    rng = random.Random(6)
    thai = "".join(rng.choice("กขคงจชซญดตถทนบปผพมยรลวสหอ") for _ in range(150))  # made up, not real words
    rows = [(1, chinese), (2, "我先说一句别的话。" + chinese), (3, thai), (4, "ฮฮฮฮฮ" + thai), (5, thai), (6, "今天天气很好。")]
    found = {r.doc_id: r.text for r in spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[1] == chinese and found[2] == "我先说一句别的话。" and found[5] == "" and found[6] == rows[5][1]
    assert found[3] == thai and len(found[4]) < 40


def test_sentences_give_the_text_back():
    for text in filter(None, ODD):
        assert "".join(spans.sentences(text)) == text
    assert [len(s.split()) for s in spans.sentences("w " * 40)] == [16, 16, 8]


def test_odd_texts_keep_their_rows(spark, odd):
    cut = spans.drop_repeated_spans(odd)
    assert cut.count() == odd.count() and cut.filter("text IS NULL").count() == odd.filter("text IS NULL").count()
    assert quality.judge(quality.measure(odd)).count() == odd.count()
    assert licenses.scan_licenses(odd).filter("n_words IS NULL").count() == 0
    for stage in (quality.keep_good_documents, language.keep_known_languages, spans.keep_first_passages):
        assert stage(odd).columns == odd.columns
        assert stage(odd.limit(0)).count() == 0


def test_pieces_decode_to_the_text_and_score_best():
    pieces = sentencepiece.Pieces(tokenizer("piece_bpe_32k.model"))
    ids = list(pieces.encode(ODD))
    assert [pieces.decode(i) for i in ids] == [t or "" for t in ODD]
    score = dict(zip(pieces.ids.tolist(), pieces.scores.tolist()))
    names = {pieces.text[i].decode(): s for i, s in score.items()}

    def best(word):  # every way to cut the word
        return max([names.get(word, -np.inf)] + [best(word[:i]) + names.get(word[i:], -np.inf) for i in range(1, len(word))])

    for word in (" hello", " token", " rainy"):
        found = np.frombuffer(pieces.search([word.replace(" ", sentencepiece.SPACE)])[0], np.int32)
        assert sum(score[i] for i in found.tolist()) == pytest.approx(best(word))


def test_pieces_of_whole_tables(spark, odd):
    rows = sentencepiece.encode_texts(odd, tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == odd.count() and all(r.decoded == r.text for r in rows)
    assert sentencepiece.encode_texts(odd.limit(0), tokenizer("piece_bpe_32k.model")).count() == 0


def test_every_document_has_the_ids_of_the_tokenizer(spark, tables_dir):
    from tokenizers import Tokenizer

    usual = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    words = ["ANKARALI\u0130,", "\u0130stanbul.", "\u0130", "\u0130!?", "\u039f\u0394\u039f\u03a3,", "word,,", "Stra\u00dfe;", "e\u0301.", "1st,", "\ufb01."]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-i, f"{w} next {w}") for i, w in enumerate(words, 1)], "doc_id long, text string"))
    found = {}
    for r in packing.pack_documents(docs, tokenizer("word_bpe_49k.json")).collect():
        found[r.doc_id, r.piece] = r.start, r.length, r.ids_crc32
    expected = {}
    for r in docs.collect():
        ids = np.array(usual.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[r.doc_id, piece] = start, len(part), zlib.crc32(part.tobytes())
    assert found == expected


def test_packing_holds_every_token_once(spark, odd):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(odd, tokenizer("word_bpe_49k.json"), capacity=64).collect()
    usual = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected = sum(len(usual.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd.collect())
    assert sum(r.length for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_new_shard_takes_rows_only_into_itself(spark, tmp_path):
    rows = sharding.write_shards(spark.range(3000).withColumnRenamed("id", "doc_id"), str(tmp_path / "s"), 5).collect()
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 450 < len(slots) < 750


def test_language_of_held_out_texts(spark, tables_dir):
    found = language.predict_languages(spark, tables_dir).filter("held_out")
    truth = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang").filter("lang IS NOT NULL")
    both = found.join(truth, "doc_id")
    assert both.filter("lang_pred = lang").count() > 0.95 * both.count()


def test_short_documents_keep_their_place(spark):
    prose = " ".join(pydoc.getdoc(f) for m in (os, random, re, pydoc) for f in vars(m).values() if callable(f))
    words = re.findall("[A-Za-z]+", prose)
    short = [" ".join(words[i : i + 10]) for i in range(0, 3000, 10)]
    rows = [(" ".join(words[3000:]), "en")] + [(t, None) for t in short] + [("word " * 50, None), ("12 34", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    kept = {r.text for r in language.keep_known_languages(docs).collect()}
    assert len(kept & set(short)) >= 0.98 * len(set(short))
    unlabelled = docs.selectExpr("text", "CAST(NULL AS STRING) AS lang")
    assert language.keep_known_languages(unlabelled).count() == len(rows) - 1


def test_license_phrases_and_their_places(spark):
    text = "Code under the MIT license. Text is CC-BY-NC, or see the Apache License, Version 2.0"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert sorted((p.start, p.label) for p in row.base_places) == [(1, "mit"), (7, "cc-by-nc"), (13, "apache-2")]


def test_license_texts_without_the_name_of_the_license(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\")",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "label string, text string")).collect()
    assert all({d.label for d in r.detections} == {r.label} for r in found)


def test_every_license_rule_is_reached(spark):
    rules = [(re.sub(r"\(\?:(\w+)[^)]*\)|\[(\w)\w*\]|(\w)\?", r"\1\2\3", p), label) for _, p, label, _ in licenses.signature_rules()]
    rows = licenses.scan_licenses(spark.createDataFrame(rules, "text string, label string"))
    assert rows.filter("size(detections) = 0").count() == 0


# Made-up pages, with and without marked main text.
MARKED = """<html><body><nav><a href=/>Home</a></nav><article><h1>Rain &amp; wind</h1><p>It  rained
all day.<p>Then <a href=x>more</a>.</article><footer>(c) us</footer></body></html>"""
UNMARKED = """<body><div id=menu><ul><li><a href=a>Home</a></ul></div><div class="post-content"><h1>Rain &amp; wind</h1>
<p>It rained all day.</p><div class=ad>Buy now</div></div><div id=comments><p>Great, thanks!</p></div></body>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame(
        [(i, h) for i, h in enumerate([MARKED, UNMARKED, None, "", "<![if x]>", "<script>var a = '<p>';"])], "page_id int, html string")
    found = html.extract_text(pages, html.learn_model(pages)).orderBy("page_id").collect()
    assert found[0].text == "Rain & wind\nIt rained all day.\nThen more."
    assert found[1].text.startswith("Rain & wind") and "Buy" not in found[1].text and "Great" not in found[1].text
    assert [r.text for r in found[2:]] == ["", "", "", ""]


def test_names_do_not_overrule_the_text_inside(spark, tables_dir):
    model = html.learn_model(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    text = "The rain fell on the old town all day, and nobody who walked there had brought an umbrella along. " * 3
    body = f"<p>{text}</p><p>{text}</p><p>{text}</p>"
    whole = "\n".join([text.strip()] * 3)
    inside = f'<article>{body}<section id="related-work"><h2 id="search">Earlier rain</h2>{body}</section><div class="ad">Buy now</div></article>'
    assert model.main_text(f"<body><nav><a href=a>Home</a></nav>{inside}</body>") == f"{whole}\nEarlier rain\n{whole}"
    wrapped = f'<div id="page-with-sidebar">{body}<div class="sidebar"><a href=a>Home</a></div></div>'
    assert model.main_text(f"<body>{wrapped}<footer>{text}</footer></body>") == whole


LONG = "The rain fell on the old town all day, and nobody who walked there had brought an umbrella along. "


@pytest.fixture(scope="module")
def page_model(spark, tables_dir):
    return html.learn_model(spark.read.parquet(f"{tables_dir}/pages.parquet"))


@pytest.mark.parametrize("outside", [
    '<section class="comments"><p>{0}</p><p>{0}</p></section>', '<div class="cookie-notice"><p>{0}</p></div>',
    '<div id="comments-list"><div><p>{0}</p></div></div>', "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul>"])
def test_comments_notices_and_menus_are_left_out(page_model, outside):
    around = outside.format(LONG * 3)
    article = f"<article><h1>Rain</h1><p>{LONG}</p></article>"
    assert page_model.main_text(f"<body>{around}{article}{around}</body>") == f"Rain\n{LONG.strip()}"
    inside = article.replace("</article>", around + "</article>")
    assert page_model.main_text(f"<body>{inside}</body>") == f"Rain\n{LONG.strip()}"


def test_short_lists_and_tables_of_an_article_are_kept(page_model):
    page = f"<article><p>{LONG}</p><ul><li>2 eggs</li><li>Flour</li></ul><table><tr><td>Oven<td>200</table><dl><dt>Time<dd>1 hour</dl></article>"
    expected = [LONG.strip(), "2 eggs", "Flour", "Oven", "200", "Time", "1 hour"]
    assert page_model.main_text(f"<body><nav><a href=a>Home</a></nav>{page}</body>").split("\n") == expected


def test_elements_end_where_html_implies_it(page_model):
    page = f"<article><p>{LONG}<ol><li>First step<li class=promo>Buy now<li>Second step</ol><p class=ad>Advert<p>{LONG}</article>"
    assert page_model.main_text(page).split("\n") == [LONG.strip(), "First step", "Second step", LONG.strip()]


def test_unclosed_elements_take_linear_time(page_model):
    start = time.perf_counter()
    page_model.main_text("<article>" + "<p>line <b>" * 20_000 + "</i>" * 20_000)
    assert time.perf_counter() - start < 10
