"""License scan by ordered signature rules.

A rule is a phrase of word patterns: a citation of a license by name, or words
of its text or standard header that other licenses lack. Rules run only where
their keyword occurs, and only on texts that can match one at all. Where
detections overlap, one that lies inside another is dropped; of two that cover
the same words, the rule of higher priority wins.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.tables import read_table

# What separates words: ASCII other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PART = 256  # detections of a text that are gone through at a time
# Phrases that always count, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names by which licenses are cited. Each word is a regular expression.
NAMES = {
    "mit": ("mit", "expat", "x11"),
    "apache-2": ("apache 2", "apache 2 0", "apache license version 2 0", "apache version 2"),
    "apache-1.1": ("apache 1 1", "apache license version 1 1"),
    "bsd-2-clause": ("bsd 2 clause", "simplified bsd", "freebsd"),
    "bsd-3-clause": ("bsd 3 clause", "new bsd", "modified bsd", "revised bsd"),
    "bsd": ("bsd",),
    "isc": ("isc",),
    "zlib": ("zlib", "zlib libpng"),
    "gpl-2": ("gnu general public license version 2", "gpl v?2", "gplv2", "gpl version 2"),
    "gpl-3": ("gnu general public license version 3", "gpl v?3", "gplv3", "gpl version 3"),
    "gpl": ("gnu general public license", "gnu gpl", "gpl"),
    "lgpl-2.1": ("gnu lesser general public license version 2 1", "lgpl v?2 1", "lgplv2 1"),
    "lgpl-3": ("gnu lesser general public license version 3", "lgpl v?3", "lgplv3"),
    "lgpl": ("gnu lesser general public license", "lgpl"),
    "agpl-3": ("gnu affero general public license version 3", "agpl v?3", "agplv3"),
    "agpl": ("gnu affero general public license", "agpl"),
    "mpl-2": ("mozilla public license version 2 0", "mozilla public license v?2 0", "mozilla public license v 2 0", "mpl 2 0"),
    "epl": ("eclipse public license", "epl 1 0", "epl 2 0"),
    "eupl": ("european union public licen[cs]e", "eupl"),
    "cddl": ("common development and distribution license", "cddl"),
    "artistic": ("artistic", "artistic license 2 0", "artistic 2 0"),
    "boost": ("boost software",),
    "unlicense": ("unlicense",),
    "wtfpl": ("wtfpl",),
    "ofl": ("sil open font license", "ofl 1 1"),
    "cc0": ("cc0", "cc 0", "cc 0 1 0", "creative commons zero"),
    "cc-by": ("cc by", "creative commons attribution"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial"),
    "cc-by-nc-sa": ("cc by nc sa", "creative commons attribution noncommercial sharealike"),
    "cc-by-nc-nd": ("cc by nc nd", "creative commons attribution noncommercial noderivatives"),
    "odbl": ("open database license",),
    "gfdl": ("gnu free documentation license", "gfdl"),
}
# A name with one of these words means a license wherever it stands.
TELLING = re.compile(r"licen|cc|gpl|unlicense|wtfpl|gfdl|creative")
# Names that ordinary sentences hold too ("cc by noon", "artistic license"). They
# count only where the text says that something is under that license.
EVERYDAY = {"artistic", "cc by", "cc 0"}
# How a text cites a license by name, and how sure that makes the detection.
CITATIONS = {
    "spdx license identifier {}": 1.0,
    "licen[cs]ed under the {}": 0.95,
    "licen[cs]ed under {}": 0.95,
    "under the terms of the {} licen[cs]e": 0.9,
    "under the {} licen[cs]e": 0.85,
    "{} licen[cs]e": 0.7,
}

# Words of the licenses themselves and of the headers they ask for.
TEXTS = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "isc": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    "0bsd": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software",),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer",
    ),
    "bsd-3-clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software",
        "nor the names of contributors may be used to endorse or promote products derived from this software",
    ),
    "bsd-4-clause": ("all advertising materials mentioning features or use of this software must display the following acknowledge?ment",),
    "zlib": (
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
    ),
    "apache-2": (
        "you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce",
        "apache license version 2 0 january 2004",
    ),
    "apache-1.1": ("products derived from this software may not be called apache nor may apache appear in their name",),
    "gpl-2": (
        "gnu general public license as published by the free software foundation either version 2 of the license",
        "gnu general public license version 2 as published by the free software foundation",
        "gnu general public license version 2 june 1991",
    ),
    "gpl-3": (
        "gnu general public license as published by the free software foundation either version 3 of the license",
        "gnu general public license version 3 as published by the free software foundation",
        "gnu general public license version 3 29 june 2007",
    ),
    "gpl": (
        "the licenses for most software are designed to take away your freedom to share and change it",
        "the gnu general public license is a free copyleft license for software and other kinds of works",
    ),
    "lgpl-2.1": (
        "gnu lesser general public license as published by the free software foundation either version 2 1 of the license",
        "gnu lesser general public license version 2 1 february 1999",
    ),
    "lgpl-3": (
        "gnu lesser general public license as published by the free software foundation either version 3 of the license",
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3",
    ),
    "agpl-3": (
        "gnu affero general public license as published by the free software foundation either version 3 of the license",
        "gnu affero general public license version 3 19 november 2007",
    ),
    "mpl-2": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "if a copy of the mpl was not distributed with this file you can obtain one at",
        "this source code form is incompatible with secondary licenses as defined by the mozilla public license",
    ),
    "mpl-1.1": ("the contents of this file are subject to the mozilla public license version 1 1",),
    "epl": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
        "the accompanying program is provided under the terms of this eclipse public license",
    ),
    "cddl": ("the contents of this file are subject to the terms of the common development and distribution license",),
    "boost": (
        "distributed under the boost software license version 1 0",
        "obtaining a copy of the software and accompanying documentation covered by this license",
        "unless such copies or derivative works are solely in the form of machine executable object code generated by a source language processor",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary",
    ),
    "wtfpl": ("you just do what the fuck you want to",),
    "ofl": (
        "this font software is licensed under the sil open font license version 1 1",
        "neither the font software nor any of its individual components in original or modified versions may be sold by itself",
    ),
    "cc-by": ("cc by [1234] 0", "creativecommons org licenses by"),
    "cc-by-sa": ("creativecommons org licenses by sa",),
    "cc-by-nd": ("creativecommons org licenses by nd",),
    "cc-by-nc": ("creativecommons org licenses by nc",),
    "cc-by-nc-sa": ("creativecommons org licenses by nc sa",),
    "cc-by-nc-nd": ("creativecommons org licenses by nc nd",),
    "cc0": (
        "creativecommons org publicdomain zero",
        "the person who associated a work with this deed has dedicated the work to the public domain",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders",
    ),
    "artistic": ("the copyright holder maintains some semblance of artistic control over the development of the package",),
    "gfdl": (
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    "odbl": ("this database is made available under the open database license",),
}


def signature_rules() -> list[tuple[str, str, str, float]]:
    """(keyword, phrase, label, priority) for every name in every citation and
    for the words of the licenses themselves."""
    rules = [(p.split()[1], p, label, 0.8) for p, label in BASE_PHRASES.items()]
    rules += [("domain", "(?:in|into|to) the public domain", "public-domain", 0.8)]
    for label, names in NAMES.items():
        for name in names:
            keyword = max(re.findall("[a-z0-9]+", name), key=len)
            everyday = name in EVERYDAY
            rules += [(keyword, c.format(name), label, sure) for c, sure in CITATIONS.items()
                      if not (everyday and c.startswith("{}"))]
            if TELLING.search(name) and not everyday:
                rules.append((keyword, name, label, 0.6))
    for label, phrases in TEXTS.items():
        rules += [(max(re.findall("[a-z0-9]+(?= |$)", p), key=len), p, label, 1.0) for p in phrases]
    return rules


def _can_match(text: Column) -> Column:
    """False only for texts that no rule matches. Every rule has `licen`, is a
    name or other short phrase, or needs its keyword."""
    short, keywords = {"licen[cs]"}, set()
    for keyword, phrase, _, _ in signature_rules():
        if "licen" not in phrase:
            if len(phrase.split()) <= 4:
                short.add(GAP.join(phrase.split()))
            else:
                keywords.add(keyword)
    least = sorted(p for p in short if not any(q != p and p.startswith(q) for q in short))
    held = lambda lower: reduce(or_, [F.contains(lower, F.lit(k)) for k in sorted(keywords)])
    return text.rlike("(?i)" + "|".join(least)) | F.exists(F.array(F.lower(text)), held)


def _pattern(phrase: str) -> str:
    """Matches `phrase` in text whose words carry their number, as in
    ` 0:under 1:the `. Groups 1 and 2 are the first and the last word's number."""
    *before, last = phrase.split()
    words = "".join(rf"\d+:{w} " for w in before)
    return rf"(?<= )(?=(\d+)){words}(\d+):{last}(?= )"


def _places(text: Column, pattern: Column | str) -> Column:
    """(start, end) word numbers of every match of a `_pattern`."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    ends = F.regexp_extract_all(text, pattern, F.lit(2))
    return F.transform(
        F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(1)).alias("start"), ends.alias("end")),
        lambda m: F.struct(m["start"].cast("long").alias("start"), m["end"].cast("long").alias("end")),
    )


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds to each row:

    - n_words: words of the text;
    - base_places: (start, end, label) of each place of a base phrase;
    - detections: (start, end, label, priority) left after suppression.

    A NULL or empty text has no words and empty arrays. Input columns of these
    names are replaced. Only A-Z are lower-cased.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))
    numbered = F.transform(words, lambda w, i: F.concat(i.cast("string"), F.lit(":"), w))
    rules = F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.lit(_pattern(p)).alias("pattern"),
                 F.lit(label).alias("label"), F.lit(priority).alias("priority"))
        for k, p, label, priority in signature_rules()
    ])
    body = F.col("_numbered")
    found = F.flatten(F.transform(
        F.filter(rules, lambda r: F.contains(body, r["keyword"])),
        lambda r: F.transform(_places(body, r["pattern"]), lambda m: F.struct(
            m["start"].alias("start"), (-m["end"]).alias("back"), (-r["priority"]).alias("rank"),
            r["label"].alias("label"))),
    ))
    base = F.concat(*[_labelled(_places(body, _pattern(p)), label) for p, label in BASE_PHRASES.items()])
    spans = "array<struct<start:bigint,end:bigint,label:string{}>>"
    return (
        docs.drop("n_words", "base_places", "detections")
        .withColumn("n_words", F.size(
            F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")).cast("long"))
        .withColumn("_numbered", F.when(
            _can_match(F.col(text)), F.concat(F.lit(" "), F.array_join(numbered, " "), F.lit(" "))))
        .withColumns({"_found": F.sort_array(found), "base_places": F.coalesce(base, F.array().cast(spans.format("")))})
        .withColumn("detections", F.coalesce(
            _outermost(F.col("_found")), F.array().cast(spans.format(",priority:double"))))
        .drop("_numbered", "_found")
    )


def _outermost(found: Column) -> Column:
    """Drops detections inside another. They are sorted by start, then the
    longest and the surest first, so one lies inside another exactly if it
    ends no later than some detection before it. Those kept are gathered in
    parts, as every addition copies the array that it extends."""
    spans = "array<struct<start:bigint,end:bigint,label:string,priority:double>>"

    def state(end: Column, kept: Column, kind: str) -> Column:
        return F.struct(end.alias("end"), kept.alias("kept")).cast(f"struct<end:bigint,kept:{kind}>")

    def add(a: Column, d: Column) -> Column:
        span = F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"),
                        (-d["rank"]).alias("priority"))
        return F.when(-d["back"] > a["end"], state(-d["back"], F.array_append(a["kept"], span), spans)).otherwise(a)

    def add_part(a: Column, start: Column) -> Column:
        return F.aggregate(
            F.slice(found, start, PART), state(a["end"], F.array(), spans), add,
            lambda part: state(part["end"], F.array_append(a["kept"], part["kept"]), f"array<{spans}>"))

    starts = F.when(F.size(found) > 0, F.sequence(F.lit(1), F.size(found), F.lit(PART)))
    return F.aggregate(starts, state(F.lit(-1), F.array(), f"array<{spans}>"), add_part, lambda a: F.flatten(a["kept"]))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document cites: words, places of the base phrases,
    labels of these and of all detections, and the surest detection's score."""
    base, found = F.col("base_places"), F.col("detections")

    def labels(*spans: Column) -> Column:
        named = F.concat(*[F.transform(s, lambda d: d["label"]) for s in spans])
        return F.array_join(F.sort_array(F.array_distinct(named)), ",")

    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["start"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(base, found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda d: d["priority"])), F.lit(0.0)).alias("score"),
    )
