"""Licence recognition by sentences and ordered rules.

Texts seldom quote a licence as one block: headers are wrapped, commented
and mixed with other lines. So each sentence is normalised and mapped to the
known licence sentences in it, and the sequence of those names is matched against
rules in order. A rule consumes the names it matches, so a specific licence
(three BSD clauses) is found before a general one (two of them).

The work is a scan with built-in expressions. Texts without any licence word
are left after one plain search.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A normalised sentence needs one of these strings to be looked at. Each pattern below holds at least one.
LICENCE_WORDS = [
    "licen", "copyright", "warrant", "rights reserved", "redistribut", "permission is hereby", "public domain",
    "creative commons", "apache.org", "gnu.org", "liable", "endorse or promote", "permission to use", "any later version",
    "cc by", "cc-by", "cc0", "attribution-", "provided as is", "©", "c 19", "c 20", "gpl", "verbatim copies",
]
VERSION = r"(?:version |v)?"
# Words between two parts of one statement, without another licence or version among them.
SAME = r"(?:(?!general public license|version \d)[^|])*?"

# A short licence name is only taken for one inside an SPDX expression, or next to the word licence.
# Java needs the length of what it looks back at, so each number of names before it is written out.
SPDX_BEFORE = "|".join(r"[^ ]{1,40} (?:or|and|with) " * n for n in range(6))


def _short(name: str) -> str:
    beside = rf"\b{name} licen[cs]ed?\b|\blicen[cs]e(?:d under)?(?: the)? {name}\b"
    return rf"{beside}|\b{name}\b(?<=spdx-license-identifier (?:{SPDX_BEFORE}){name})"


def _gnu(name: str, words: str, short: str, versions: dict[str, str]) -> list[tuple[str, str]]:
    """Sentences that name a GNU licence by its words or its short form, with and without later versions."""
    later = r"(?:-or-later| or later| or any later version| or newer)"
    found = []
    for version, number in versions.items():
        full, brief = rf"\b{words}general public license\b", rf"\b{short}[- ]?{VERSION}{number}"
        found += [
            (f"{name}-{version}-later", rf"{full}{SAME}\b{VERSION}{number}\b{SAME}\bany later version\b|{brief}{later}\b"),
            (
                f"{name}-{version}",
                rf"{full}(?: as published by the free software foundation)?(?: either)? {VERSION}{number}\b|{brief}(?:-only)?(?![.\w])",
            ),
        ]
    return [*found, (f"{name}-any", rf"\b{words}general public license\b|\b{short}\b")]


# Name and pattern of each known sentence, most specific first. Patterns see
# lower-case words with single blanks and without punctuation other than . - and ©
# What a pattern has matched is replaced by its mark, which has a bar at either end,
# so a general pattern finds only what no specific one has taken.
SENTENCES = [
    ("mpl-secondary", r"\bmeans either the gnu general public license version 2\.0 the gnu lesser [^|]* or any later versions of those licenses\b"),
    ("cc-by-nc-sa", r"\b(?:cc[ -]by-nc-sa|attribution-noncommercial-sharealike)\b"),
    ("cc-by-nc-nd", r"\b(?:cc[ -]by-nc-nd|attribution-noncommercial-noderiv\w*)\b"),
    ("cc-by-nc", r"\b(?:cc[ -]by-nc|attribution-noncommercial)\b"),
    ("cc-by-sa", r"\b(?:cc[ -]by-sa|attribution-sharealike)\b"),
    ("cc-by-nd", r"\b(?:cc[ -]by-nd|attribution-noderiv\w*)\b"),
    ("cc-by", r"\b(?:cc[ -]by|creative commons attribution)\b"),
    ("cc0", r"\bcc0(?:-1\.0)?\b|\bcreative commons zero\b"),
    ("unlicense", r"\bfree and unencumbered software released into the public domain\b|\b(?:the )?unlicense\b"),
    ("public-domain", r"\b(?:dedicated to|released into|placed in|is in) the public domain\b"),
    ("isc-name", _short("isc")),
    ("mit-name", _short("mit")),
    ("bsd-3-name", r"\bbsd[- ]3[- ]clause\b|\b(?:3|three)[- ]clause bsd\b|\b(?:new|modified|revised) bsd license\b"),
    ("bsd-2-name", r"\bbsd[- ]2[- ]clause\b|\b(?:2|two)[- ]clause bsd\b|\bsimplified bsd license\b"),
    ("apache-2.0", rf"\bapache[- ]2\.0\b|\bapache license {VERSION}2(?:\.0)?(?![.\w])|apache\.org licenses license-2\.0"),
    ("mpl-2.0", rf"\bmozilla public license {VERSION}2\.0\b|\bmpl[- ]?{VERSION}2\.0\b"),
    *_gnu("agpl", "affero ", "agpl", {"3": r"3(?:\.0)?"}),
    *_gnu("lgpl", "(?:lesser|library) ", "lgpl", {"3": r"3(?:\.0)?", "2.1": r"2\.1", "2": r"2(?:\.0)?(?!\.)"}),
    *_gnu("gpl", "", "gpl", {"3": r"3(?:\.0)?", "2": r"2(?:\.0)?(?!\.)"}),
    ("gpl-or-later", r"\bor at your option any later version\b"),
    ("verbatim", r"\bpermitted to copy and distribute verbatim copies of this license document\b"),
    ("mit-grant", r"\bpermission is hereby granted free of charge to any person obtaining a copy of this software\b"),
    ("mit-notice", r"\bcopyright notice and this permission notice shall be included in all copies\b"),
    ("isc-grant", r"\bpermission to use copy modify and or distribute this software for any purpose\b"),
    ("bsd-grant", r"\bredistribution and use in source and binary forms with or without modification are permitted\b"),
    ("bsd-source", r"\bredistributions of source code must retain the above copyright notice\b"),
    ("bsd-binary", r"\bredistributions in binary form must reproduce the above copyright notice\b"),
    ("bsd-endorse", r"\bmay be used to endorse or promote products derived from\b"),
    ("warranty", r"\bprovided (?:by the copyright holders and contributors )?as is\b|\bwithout (?:any )?warrant\w+\b"),
    ("liability", r"\bin no event shall\b[^|]*?\bliable\b"),
    ("all-rights", r"\ball rights reserved\b"),
    ("copyright", r"^(?:copyright|c (?:19|20)\d\d\b|©)"),
]
UNKNOWN = "unknown"

# Licence and the sentence names that prove it, tried in this order. Each
# name stands in a sequence like " mit-grant mit-notice warranty ".
DOT = r"\."
_END = r"(?: warranty| liability)*(?= )"
GNU_LICENCES = [
    ("agpl", "3", "AGPL-3.0"), ("lgpl", "3", "LGPL-3.0"), ("lgpl", "2.1", "LGPL-2.1"), ("lgpl", "2", "LGPL-2.0"),
    ("gpl", "3", "GPL-3.0"), ("gpl", "2", "GPL-2.0"),
]


def _gnu_rules(name: str, version: str, licence: str) -> list[tuple[str, str]]:
    exact = f"{name}-{version.replace('.', DOT)}"
    return [
        (f"{licence}-or-later", rf" (?:{exact}-later|{exact} gpl-or-later){_END}"),
        (licence, rf" {exact}{_END}"),
    ]


# The full text of a GNU licence begins with its title and the leave to copy it. It names other
# licences, also as examples, so all that follows of this family belongs to the text.
_FULL_TEXT = r"(?: copyright)* verbatim(?: (?:a?gpl|lgpl|unknown|warranty|liability|copyright|public-domain)[^ ]*)*(?= )"
RULES = [
    *[(licence, f" {name}-{version.replace('.', DOT)}{_FULL_TEXT}") for name, version, licence in GNU_LICENCES],
    ("BSD-3-Clause", rf"(?: bsd-grant)?(?: bsd-source)(?: bsd-binary)(?: bsd-endorse){_END}"),
    ("BSD-2-Clause", rf"(?: bsd-grant)?(?: bsd-source)(?: bsd-binary){_END}"),
    ("MIT", rf"(?: mit-name)?(?: mit-grant)(?: mit-notice)?{_END}"),
    ("ISC", rf"(?: isc-name)?(?: isc-grant){_END}"),
    ("MIT", rf" mit-name{_END}"),
    ("ISC", rf" isc-name{_END}"),
    ("BSD-3-Clause", rf" bsd-3-name{_END}"),
    ("BSD-2-Clause", rf" bsd-2-name{_END}"),
    ("Apache-2.0", rf"(?: apache-2\.0)+{_END}"),
    ("MPL-2.0", rf"(?: mpl-2\.0| mpl-secondary)+{_END}"),
    *[rule for name, version, licence in GNU_LICENCES for rule in _gnu_rules(name, version, licence)],
    *[(name.upper(), rf" {name}-any(?: gpl-or-later)?{_END}") for name in ("agpl", "lgpl", "gpl")],
    ("Unlicense", rf"(?: unlicense)+{_END}"),
    ("Public-Domain", rf"(?: public-domain)+{_END}"),
    *[(f"CC-{name.upper()}", f" cc-{name}(?= )") for name in ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")],
    ("CC0-1.0", r" cc0(?= )"),
    ("All-Rights-Reserved", r"(?: copyright)* all-rights(?= )"),
]

# Sentences end at closing punctuation before white space, at blank lines and before list items.
# A line that starts anew in upper case after a full stop is covered by the first case.
SENTENCE_BREAK = r"(?<=[.!?;])\s+|\n\s*\n|\n(?=[ \t]*[*+•-][ \t]+\p{Lu})|(?<=:)\s*\n(?=[ \t]*(?:[*+•-]|\(?\w{1,3}[.)])[ \t])"
# A starred line below one that is no comment begins a list; other starred lines continue a comment.
LIST_START = r"(?m)^([ \t]*[^\s*/#;%-][^\n]*)\n(?=[ \t]*\*[ \t]+\p{Lu}|(?<=:\n)[ \t]*\*[ \t])"
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+)+"


def _normalised(sentence: Column) -> Column:
    # A plus sign after a version stands for later ones.
    later = F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", "-or-later")
    plain = F.regexp_replace(later, r"[^\p{L}\p{N}.©-]+", " ")
    return F.trim(F.regexp_replace(plain, r"\.(?= |$)", ""))


def _sentence_names(sentence: Column) -> Column:
    """Names of all known sentences in ``sentence``, in order of place."""
    for number, (_, pattern) in enumerate(SENTENCES, 1):
        sentence = F.regexp_replace(sentence, pattern, f"|{number}|")
    names = F.array(*[F.lit(name) for name, _ in SENTENCES])
    marks = F.array_distinct(F.regexp_extract_all(sentence, F.lit(r"\|(\d+)\|"), F.lit(1)))
    found = F.transform(marks, lambda mark: F.element_at(names, mark.cast("int")))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(UNKNOWN)))


def _mentions_licence(normalised: Column) -> Column:
    return reduce(or_, [normalised.contains(word) for word in LICENCE_WORDS])


def licence_sentences(text: Column) -> Column:
    """Names of the licence sentences of ``text`` in order; sentences without licence words are left out."""
    bare = F.regexp_replace(F.regexp_replace(text, LIST_START, "$1\n\n"), COMMENT_MARKS, "")
    relevant = F.filter(F.transform(F.split(bare, SENTENCE_BREAK), _normalised), _mentions_licence)
    named = F.flatten(F.transform(relevant, _sentence_names))
    return F.when(_mentions_licence(_normalised(bare)), named).otherwise(F.array().cast("array<string>"))


def match_rules(names: Column) -> Column:
    """Apply the rules in order to a sequence of sentence names: a struct (rest, found)."""
    rules = F.array(*[F.struct(F.lit(x).alias("licence"), F.lit(p).alias("pattern")) for x, p in RULES])
    start = F.struct(
        F.concat(F.lit(" "), F.array_join(names, " "), F.lit(" ")).alias("rest"),
        F.array().cast("array<string>").alias("found"),
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        hit = F.regexp_like(state["rest"], rule["pattern"])
        return F.when(
            hit,
            F.struct(
                F.regexp_replace(state["rest"], rule["pattern"], F.lit("")).alias("rest"),
                F.array_union(state["found"], F.array(rule["licence"])).alias("found"),
            ),
        ).otherwise(state)

    return F.when(F.size(names) > 0, F.aggregate(rules, start, apply_rule))


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentences``, ``licences``, ``unmatched`` and ``licensed`` to every row of ``docs``.

    ``sentences`` holds the names of the licence sentences in order,
    ``licences`` the recognised licences in rule order, and ``unmatched`` the
    names that no rule consumed (``unknown`` for wording outside the list).
    Null and empty texts have no sentences. Repeated rows get equal results,
    and input columns with the names of added ones are replaced.
    """
    added = ["sentences", "licences", "unmatched", "licensed"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    named = docs.select(*own, licence_sentences(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("sentences"))
    matched = named.withColumn("_match", match_rules(F.col("sentences")))
    empty = F.array().cast("array<string>")
    rest = F.filter(F.split("_match.rest", " "), lambda name: name != "")
    return matched.select(
        *own,
        "sentences",
        F.coalesce("_match.found", empty).alias("licences"),
        F.coalesce(rest, empty).alias("unmatched"),
        (F.size(F.coalesce("_match.found", empty)) > 0).alias("licensed"),
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated in every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return find_licences(docs).drop("text")
