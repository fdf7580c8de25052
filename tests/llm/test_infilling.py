"""Fill-in-middle texts against a plain version of the same rule, and restored exactly."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tillsight.llm.infilling import MOST_OFF, RankIndex, fill_in_middle, restored_text, unit_places

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")


def plainly(doc_id, text):
    """The same choices made unit by unit."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("values", [
    np.zeros(1, int), np.arange(100_000) * 7, np.cumsum(np.random.default_rng(1).zipf(1.6, 50_000) % 100_000),
    np.concatenate([np.arange(500), 10**9 + np.arange(500) ** 2]),
])
def test_the_index_finds_every_number_exactly(values):
    index = RankIndex.fit(values)
    assert (index[np.arange(len(values))] == values).all()
    assert np.abs(index.residuals.astype(int)).max() <= MOST_OFF


def test_even_text_needs_one_line():
    assert len(RankIndex.fit(unit_places("four word text here. " * 50_000)).firsts) == 1


def test_units_are_words_and_single_characters():
    for text in ("", "a", "Two words", "@[`{ az AZ", "na\u00efve \U0001f600x", "\u0131K\u212a", "12ab34\n\n"):
        assert unit_places(text).tolist() == [0, *(m.end() for m in UNIT.finditer(text))]


def test_all_forms_equal_the_plain_version_and_restore(spark):
    texts = [None, "", " ", "one", "with <P> marker", "<M>", "Ends with <", "na\u00efve \U0001f600 caf\u00e9\r\nline two.", "P>S>M> <<>>",
             "long words and, marks; " * 3000, "same", "same"]
    rows = [(i, texts[i % len(texts)], "x") for i in range(600)] + [(None, "no id", "x")]
    out = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    assert out.columns == ["doc_id", "text", "units", "form", "prefix_chars", "middle_chars", "infilling"]
    found = out.withColumn("restored", restored_text(out.infilling, out.form)).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[2:7] == plainly(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
