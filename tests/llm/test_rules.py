"""Quality and license rules against plain versions of them, on made-up texts."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest

from tillsight.llm import licenses, quality

ODD = [None, "", " \n\t", "a", "a a a a a a", "x y z x y z x y z", "# one $ two %\n\n# one $ two %\n# one", "日本語 🙂 é\x0b<b>"]


def counts(text):
    """Words, characters in them, symbols, repeated lines and words in repeated five-word windows."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["a ", "b ", "c\n", "d# ", "\n", "  "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert len(rows) == len(texts)
    assert [tuple(r[n] for n in names) for r in sorted(rows, key=lambda r: r.doc_id)] == list(map(counts, texts))


def test_limits_follow_the_habits_of_a_source(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))

    def text(prices):
        return " ".join(word() + (" $" if rng.random() < prices else "") for _ in range(100))

    rows = [(i, text(0), "en", "novels") for i in range(300)]
    rows += [(i, text(rng.uniform(0, 0.6)), "en", "shops") for i in range(300, 600)]
    rows += [(600, text(0.5), "en", "novels"), (601, text(0.5), "en", "shops"), (602, text(0.5), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    measured = quality.stored(quality.measure(docs), "measured")
    limits = {r.source: r for r in quality.adaptive_limits(measured).collect()}
    assert limits["shops"].max_symbol_rate > 2 * limits["novels"].max_symbol_rate
    assert limits["shops"].max_word_length != limits["novels"].max_word_length
    kept = {r.doc_id for r in quality.judge(measured).filter("kept").collect()}
    assert 600 not in kept and 601 in kept and len(kept) >= 595


def test_columns_named_like_measures_keep_their_values(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, text, "en", "s", 777, "yes", 0.5)],
        "doc_id int, text string, lang string, source string, N_words int, kept string, symbol_rate double")
    found = quality.keep_good_documents(docs)
    assert found.schema == docs.schema and found.collect() == docs.collect()


@pytest.mark.parametrize("text", [
    "The film took artistic license with the facts.", "Please cc by noon your manager.", "We sent CC 0 people.",
    "He was licensed to drive.", "A poetic licence."])
def test_everyday_sentences_name_no_license(spark, text):
    assert licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first().detections == []


@pytest.mark.parametrize("text,label", [
    ("Licensed under the Artistic License 2.0", "artistic"), ("released under the artistic license", "artistic"),
    ("Photo: CC BY 4.0", "cc-by"), ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
    ("https://creativecommons.org/publicdomain/zero/1.0/", "cc0"), ("licensed under CC BY", "cc-by")])
def test_second_signs_name_a_license(spark, text, label):
    found = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first().detections
    assert {d.label for d in found} == {label}


def test_thousands_of_mentions_in_one_text(spark):
    text = "under the MIT license, GPL v2 or " * 20_000
    start = time.perf_counter()
    found = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first().detections
    assert time.perf_counter() - start < 30
    assert Counter(d.label for d in found) == {"mit": 20_000, "gpl-2": 20_000}
    assert all(a.start < b.start and a.end < b.end for a, b in zip(found, found[1:]))
