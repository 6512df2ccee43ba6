"""Licence notices found by ordered signature rules.

The rules are regular expressions over a document's words, each written for one way in which a
licence is named or worded, and each gated by the words that every match holds: a pattern runs
only on documents that hold them.  Detections overlap ("apache license version 2 0" holds "apache license"); one that
lies inside another is dropped, and of two with the same span the rule with the better priority
wins.  Documents in which no rule
can match have only their words counted.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.columns import let

#: A word is a run of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose every occurrence is reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence families: label, keyword that gates the family, names, versions.
FAMILIES = (
    ("agpl", "affero", ("gnu affero general public license", "affero general public license"), ("1 0", "3 0", "3")),
    ("lgpl", "lesser", ("gnu lesser general public license", "lesser general public license"), ("2 1", "3 0", "3")),
    ("gpl", "gnu", ("gnu general public license", "gnu gpl"), ("1", "2 0", "2", "3 0", "3")),
    ("gfdl", "documentation", ("gnu free documentation license",), ("1 1", "1 2", "1 3")),
    ("apache", "apache", ("apache license", "apache software license", "apache public license"), ("1 0", "1 1", "2 0", "2")),
    ("mpl", "mozilla", ("mozilla public license",), ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", ("eclipse public license",), ("1 0", "2 0")),
    ("cddl", "distribution", ("common development and distribution license",), ("1 0", "1 1")),
    ("cpl", "common", ("common public license",), ("1 0",)),
    ("eupl", "european", ("european union public licence", "european union public license"), ("1 0", "1 1", "1 2")),
    ("bsl", "boost", ("boost software license",), ("1 0",)),
    ("osl", "open", ("open software license",), ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "academic", ("academic free license",), ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("artistic", "artistic", ("artistic license", "perl artistic license"), ("1 0", "2 0")),
    ("ofl", "license", ("sil open font license", "open font license"), ("1 0", "1 1")),
    ("psf", "python", ("python software foundation license",), ("2",)),
    ("cc-by-nc-sa", "cc", ("cc by nc sa",), ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "cc", ("cc by nc nd",), ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc", ("cc by nc",), ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc", ("cc by sa",), ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc", ("cc by nd",), ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc", ("cc by",), ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "commons", ("creative commons attribution",), ("2 0", "2 5", "3 0", "4 0")),
    ("cc0", "cc0", ("cc0",), ("1 0",)),
    ("mit", "license", ("mit license", "mit x11 license"), ()),
    ("mit", "licence", ("mit licence",), ()),
    ("isc", "isc", ("isc license",), ()),
    ("zlib", "zlib", ("zlib license", "zlib libpng license"), ()),
    ("unlicense", "unlicense", ("the unlicense",), ()),
    ("wtfpl", "wtfpl", ("wtfpl",), ("2",)),
)

#: Further licences, known by their titles alone: label and title.
TITLES = (
    ("gpl", "gnu library general public license"), ("sspl", "server side public license"), ("busl", "business source license"),
    ("elastic", "elastic license"), ("polyform", "polyform noncommercial license"), ("ms-pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license"), ("odbl", "open data commons open database license"), ("odbl", "open database license"),
    ("odc-by", "open data commons attribution license"), ("pddl", "open data commons public domain dedication and license"),
    ("rail", "responsible ai license"), ("rail", "open rail m license"), ("cpal", "common public attribution license"),
    ("rpl", "reciprocal public license"), ("spl", "sun public license"), ("ipl", "ibm public license"), ("npl", "netscape public license"),
    ("apsl", "apple public source license"), ("intel", "intel open source license"), ("nokia", "nokia open source license"),
    ("lpl", "lucent public license"), ("qpl", "q public license"), ("ruby", "ruby license"), ("tcl", "tcl tk license"), ("vim", "vim license"),
    ("sleepycat", "sleepycat license"), ("zpl", "zope public license"), ("ntp", "ntp license"), ("mulan", "mulan permissive software license"),
    ("blueoak", "blue oak model license"), ("upl", "universal permissive license"), ("ecl", "educational community license"),
    ("nasa", "nasa open source agreement"), ("watcom", "sybase open watcom public license"), ("vsl", "vovida software license"),
    ("efl", "eiffel forum license"), ("fair", "fair license"), ("frameworx", "frameworx open license"), ("multics", "multics license"),
    ("php", "php license"), ("aal", "attribution assurance license"), ("catosl", "computer associates trusted open source license"),
    ("apl", "adaptive public license"), ("postgresql", "postgresql license"), ("ncsa", "ncsa open source license"), ("json", "json license"),
    ("cecill", "cecill license"), ("openssl", "openssl license"), ("beerware", "beer ware license"), ("w3c", "w3c software notice and license"),
    ("cc-by-sa", "creative commons attribution sharealike"), ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike"), ("cc-by-nd", "creative commons attribution noderivatives"),
)

#: Sentences of licences and notices that do not name them: label, wording, confidence.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("mit", "this permission notice shall be included in all copies or substantial portions of the software", 1.0),
    ("mit", "the warranties of merchantability fitness for a particular purpose and noninfringement", 0.9),
    ("x11", "the name of the x consortium shall not be used in advertising", 1.0),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("isc", "the author disclaims all warranties with regard to this software", 0.9),
    ("curl", "permission to use copy modify and distribute this software for any purpose with or without fee", 0.9),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee", 0.9),
    ("hpnd", "permission to use copy modify distribute and sell this software and its documentation for any purpose", 0.9),
    ("bsd", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("bsd", "redistributions of source code must retain the above copyright notice", 1.0),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice", 1.0),
    ("bsd", "may be used to endorse or promote products derived from this software", 0.9),
    ("bsd", "all advertising materials mentioning features or use of this software must display", 1.0),
    ("bsd", "this software is provided by the copyright holders and contributors as is", 0.9),
    ("zlib", "altered source versions must be plainly marked as such", 1.0),
    ("zlib", "the origin of this software must not be misrepresented", 1.0),
    ("libpng", "the png reference library is supplied as is", 1.0),
    ("apache", "you may not use this file except in compliance with the license", 0.9),
    ("apache", "software distributed under the license is distributed on an as is basis", 0.9),
    ("apache", "licensed to the apache software foundation asf under one or more contributor license agreements", 1.0),
    ("apache", "for the specific language governing permissions and limitations under the license", 0.9),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", 0.9),
    ("gpl", "this program is free software you can redistribute it and or modify it", 0.9),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty", 0.9),
    ("gpl", "permitted to copy and distribute verbatim copies of this license document", 0.9),
    ("gpl", "of the license or at your option any later version", 0.8),
    ("gpl", "this license applies to any program or other work which contains a notice placed by the copyright holder", 0.9),
    ("lgpl", "this library is free software you can redistribute it and or modify it", 0.9),
    ("lgpl", "this license applies to any software library or other program which contains a notice", 0.9),
    ("gpl-exception", "as a special exception the copyright holders of this library give you permission to link", 0.9),
    ("agpl", "offer all users interacting with it remotely through a computer network", 0.9),
    ("mpl", "if a copy of the mpl was not distributed with this file", 1.0),
    ("mpl", "this source code form is incompatible with secondary licenses", 0.9),
    ("epl", "this program and the accompanying materials are made available under the terms", 0.8),
    ("cddl", "when distributing covered code include this cddl header in each file", 1.0),
    ("eupl", "licensed under the eupl", 1.0),
    ("cecill", "is governed by the cecill license under french law", 1.0),
    ("bsl", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", 1.0),
    ("unlicense", "this is free and unencumbered software released into the public domain", 1.0),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software", 1.0),
    ("cc0", "has waived all copyright and related or neighboring rights", 1.0),
    ("cc0", "has dedicated the work to the public domain by waiving all of his or her rights", 1.0),
    ("cc-by", "copy and redistribute the material in any medium or format", 0.8),
    ("cc-by", "you must give appropriate credit provide a link to the license and indicate if changes were made", 0.9),
    ("cc-by-sa", "you must distribute your contributions under the same license as the original", 0.9),
    ("cc-by-nc", "you may not use the material for commercial purposes", 0.9),
    ("cc-by-nd", "build upon the material you may not distribute the modified material", 0.9),
    ("ofl", "neither the font software nor any of its individual components", 1.0),
    ("ofl", "with reserved font name", 0.9),
    ("artistic", "to state the conditions under which a package may be copied", 0.9),
    ("artistic", "redistribute it and or modify it under the same terms as perl itself", 0.9),
    ("psf", "psf is making python available to licensee on an as is basis", 1.0),
    ("beerware", "you think this stuff is worth it you can buy me a beer in return", 1.0),
    ("json", "the software shall be used for good not evil", 1.0),
    ("openssl", "this product includes software developed by the openssl project", 1.0),
    ("openssl", "this product includes cryptographic software written by eric young", 1.0),
    ("php", "this product includes php software freely available from", 1.0),
    ("ncsa", "to deal with the software without restriction", 0.8),
    ("w3c", "by obtaining using and or copying this work you the licensee agree", 0.9),
    ("ijg", "this software is based in part on the work of the independent jpeg group", 1.0),
    ("freetype", "portions of this software are copyright the freetype project", 1.0),
    ("unicode", "obtaining a copy of the unicode data files and any associated documentation", 1.0),
    ("ms-pl", "this license governs use of the accompanying software if you use the software you accept this license", 0.9),
    ("elastic", "you may not provide the software to third parties as a hosted or managed service", 1.0),
    ("commons-clause", "the license does not grant to you the right to sell the software", 1.0),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms", 0.9),
    ("gfdl", "with no invariant sections no front cover texts and no back cover texts", 1.0),
    ("all-permissive", "are permitted in any medium without royalty provided the copyright notice and this notice are preserved", 1.0),
    ("public-domain", "dedicated to the public domain", 0.8), ("public-domain", "released into the public domain", 0.8),
    ("public-domain", "placed in the public domain", 0.8), ("public-domain", "this work is free of known copyright restrictions", 0.8),
    ("proprietary", "all rights reserved", 0.4),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited", 0.9),
    ("proprietary", "no part of this publication may be reproduced", 0.9),
    ("proprietary", "this software is proprietary and confidential", 0.9),
    ("proprietary", "without the prior written permission of the publisher", 0.8),
    ("proprietary", "subject to the terms of the end user license agreement", 0.8),
    ("proprietary", "you may not reverse engineer decompile or disassemble the software", 0.8),
)

#: Notices that vary in wording: label, words that each holds, pattern, confidence.
NOTICES = (
    ("bsd", "bsd", r"(?:[234] clause |new |simplified |modified )?bsd (?:[234] clause )?license", 0.9),
    ("php", "of the php license", r"subject to version [0-9]( [0-9]+)? of the php license", 1.0),
)
#: Strings of which every text with a match of these sentences and notices holds at least one.
NOTICE_ANCHORS = ("licen", "copyright", "software", "permi", "redistribut", "domain", "reserved", "material", "network", "distributed", "eupl", "cddl",
                  "perl", "stuff", "cover", "publi", "commons", "png", "program", "misrepresented", "altered", "package", "copying",
                  "waived", "waiving", "agreement", "consortium", "warrant", "contributor", "unicode")


@dataclass(frozen=True)
class Signature:
    """``pattern`` matches whole words in text whose words are joined by single spaces; every match
    holds the words of ``gate``, which are far cheaper to look for."""

    label: str
    gate: str
    pattern: str
    score: float


def _signatures() -> tuple[Signature, ...]:
    """All rules in order of priority: tags, versioned titles, stated grants, bare titles, sentences, notices."""
    versioned = [Signature(label, name, rf"{name} (?:version |v)?{version}", 1.0)
                 for label, _, names, versions in FAMILIES for name in names for version in versions]
    granted = [Signature(label, name, rf"(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?{name}", 0.95)
               for label, _, names, _ in FAMILIES for name in names]
    tagged = [Signature(label, "spdx license identifier", rf"spdx license identifier {label.replace('-', ' ')}(?: [0-9]+)*", 1.0)
              for label in dict.fromkeys(family[0] for family in FAMILIES)]
    bare = [Signature(label, name, name, 0.8) for label, _, names, _ in FAMILIES for name in names]
    titled = [Signature(label, title, title, 0.8) for label, title in TITLES]
    worded = [Signature(label, words, words, score) for label, words, score in SENTENCES]
    return (*tagged, *versioned, *granted, *bare, *titled, *worded, *(Signature(*notice) for notice in NOTICES))


SIGNATURES = _signatures()
#: Strings of which every text with a match holds at least one, whatever its case.
ANCHORS = tuple(dict.fromkeys([*("licen" if all("licen" in name for name in names) else gate for _, gate, names, _ in FAMILIES), *NOTICE_ANCHORS]))
_RULE = "array<struct<priority:int,gate:string,pattern:string,label:string,score:double>>"
_SPAN = "struct<start:int,until:int,priority:int,label:string,score:double>"


def _rule_table() -> Column:
    """The rules as one constant array, in order of priority."""
    rows = [{"priority": i, "gate": f" {r.gate} ", "pattern": f"(?<= )({r.pattern})(?= )", "label": r.label, "score": r.score}
            for i, r in enumerate(SIGNATURES)]
    return F.from_json(F.lit(json.dumps(rows)), _RULE)


def _spans(joined: Column, rule: Column) -> Column:
    """Every match of ``rule``; the text between matches and the matches themselves give places."""
    gaps = F.transform(F.call_function("split", joined, rule["pattern"], F.lit(-1)), lambda gap: F.length(gap))
    sizes = F.transform(F.regexp_extract_all(joined, rule["pattern"], F.lit(1)), lambda match: F.length(match))

    def place(gaps: Column, sizes: Column) -> Column:
        def step(acc: Column, pair: Column) -> Column:
            start = acc["at"] + pair["gap"]
            until = start + pair["size"]
            span = F.struct(start.alias("start"), until.alias("until"), rule["priority"].alias("priority"),
                            rule["label"].alias("label"), rule["score"].alias("score"))
            return F.struct(until.alias("at"), F.concat(acc["spans"], F.array(span)).cast(f"array<{_SPAN}>").alias("spans"))

        pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(sizes)), sizes,
                           lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return F.aggregate(pairs, start, step, lambda acc: acc["spans"])

    return let(gaps, lambda g: let(sizes, lambda z: F.when(F.size(z) > 0, place(g, z))))


def _outermost(spans: Column) -> Column:
    """``spans`` without those that lie inside another; equal spans keep the best priority."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .when(a["until"] != b["until"], b["until"] - a["until"])
                           .otherwise(a["priority"] - b["priority"]))
    start = F.struct(F.lit(0).alias("until"), F.array().cast(f"array<{_SPAN}>").alias("kept"))
    return F.aggregate(ordered, start, lambda acc, span: F.when(
        span["until"] > acc["until"],
        F.struct(span["until"].alias("until"), F.concat(acc["kept"], F.array(span)).cast(f"array<{_SPAN}>").alias("kept")),
    ).otherwise(acc), lambda acc: acc["kept"])


def _phrase_places(words: Column) -> Column:
    """Word positions, from 0, at which a phrase begins, with the phrase's label."""
    def places(phrase: list[str], label: str) -> Column:
        def here(i: Column) -> Column:
            found = F.lit(True)
            for k, word in enumerate(phrase):
                found = found & F.coalesce(F.get(words, i + k) == word, F.lit(False))
            return found

        return F.transform(F.filter(F.sequence(F.lit(0), F.size(words)), here),
                           lambda i: F.struct(i.cast("bigint").alias("word"), F.lit(label).alias("label")))

    return F.concat(*(places(phrase.split(" "), label) for phrase, label in PHRASES.items()))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns id, ``n_words``, ``places`` (word position and label of every phrase of ``PHRASES``)
    and ``detections`` (outermost signature matches: label, score and code-point span in the
    lower-cased words joined and surrounded by single spaces).  Both arrays are empty where
    nothing is found, as in a null or empty text.  Repeated rows are scanned one by one and an
    empty table gives an empty result.  Only the two named columns are looked at.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    gated = let(F.lower(F.col("text")), lambda low: F.exists(F.array(*map(F.lit, ANCHORS)), lambda anchor: F.contains(low, anchor)))
    words = F.regexp_extract_all(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), F.lit(f"({WORD})"), F.lit(1))
    scanned = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
               .select("id", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"),
                       F.when(gated, words).alias("words")))

    def detect(joined: Column) -> Column:
        rules = F.filter(_rule_table(), lambda rule: F.contains(joined, rule["gate"]))
        return _outermost(F.flatten(F.array_compact(F.transform(rules, lambda rule: _spans(joined, rule)))))

    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    places_type = "array<struct<word:bigint,label:string>>"
    return scanned.select(
        F.col("id").alias(id_col), "n_words",
        F.when(F.col("words").isNull(), F.array().cast(places_type)).otherwise(_phrase_places(F.col("words"))).alias("places"),
        F.when(F.col("words").isNull(), F.array().cast(f"array<{_SPAN}>")).otherwise(let(joined, detect)).alias("detections"))
