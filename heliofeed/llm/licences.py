"""Licences of documents, recognised by their sentences.

A text is brought to a normal form in which wrapped lines are joined and the
ends of sentences are marked. Known licence sentences in it become identifiers.
A licence is found where its rule, an ordered list of identifiers, occurs in
the document's sequence of identifiers without another licence sentence in
between.

A licence is stated by name (``NAMES``), or by the sentences of its own text or
of its usual notice (``SENTENCES``). A GNU licence counts with or without "or
any later version"; a name without a needed version states no licence, and
neither does a sentence that negates it ("not licensed under").

The scan is one projection: no row leaves its task.

Defined results: a null or empty text has no licences; a licence that occurs
twice is listed once; repeated rows are scanned one by one; further columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks the end of a sentence in the normal form, between spaces.
END = "\x1e"


def _version(number: str) -> str:
    return rf"(?: version| ?v)? ?{number}(?:\.0)?\+?"


_GPL = "(?:general public license|gpl)(?: gnu gpl| l?gpl| agpl)?"
_GNU = {"agpl": f"(?:(?:gnu )?affero {_GPL}|(?:gnu )?agpl)", "lgpl": f"(?:(?:gnu )?(?:lesser|library) {_GPL}|(?:gnu )?lgpl)",
        "gpl": f"(?:gnu )?{_GPL}"}
_CC_KINDS = {"by": "", "by_sa": " (?:sa|share ?alike)", "by_nd": " (?:nd|no ?deriv(?:ative)?s?(?: works)?)",
             "by_nc": " (?:nc|non ?commercial)"}
_CC_KINDS |= {f"by_nc_{k}": _CC_KINDS["by_nc"] + _CC_KINDS[f"by_{k}"] for k in ("sa", "nd")}
_CC_VERSIONS = {"4.0": "", "3.0": "_3", "2.5": "_2.5", "2.0": "_2", "1.0": "_1"}

#: Names of licences as expressions over the normal form; the first that fits counts.
NAMES = {
    "apache_2": rf"apache(?: software)?(?: license)?{_version('2')}(?: license)?",
    **{kind + suffix: rf"(?:creative commons|cc)(?: cc)? (?:by|attribution){words}(?: license)?(?: version| v)? ?{version}"
                      r"(?: international| unported| generic)?(?: public)?(?: license)?"
       for version, suffix in _CC_VERSIONS.items() for kind, words in _CC_KINDS.items()},
    "cc0": r"(?:creative commons )?(?:cc0|cc zero)(?: 1\.0)?(?: universal)?",
    **{f"{family}_{number}": _GNU[family] + _version(number)
       for family, number in (("agpl", "3"), ("lgpl", "3"), ("lgpl", "2.1"), ("lgpl", "2"), ("gpl", "3"), ("gpl", "2"), ("gpl", "1"))},
    **_GNU,
    "mit": "(?:mit|expat)(?: open source| x11| expat)? license",
    "bsd_2": "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?",
    "bsd_3": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)(?: license)?",
    "mpl_2": f"(?:mozilla public license|mpl){_version('2')}",
    "mpl_1.1": f"(?:mozilla public license|mpl){_version('1.1')}",
    "isc": "isc license",
    "unlicense": "unlicense",
    "boost": f"boost software license{_version('1')}",
    "epl_2": f"(?:eclipse public license|epl){_version('2')}",
    "epl_1": f"(?:eclipse public license|epl){_version('1')}",
    "zlib": "zlib(?: libpng)? license",
}
#: Licence sentences in normal form, as expressions.
SENTENCES = {
    "all_rights": "all rights reserved",
    "mit_short": f"(?:licensed under|released under|spdx license identifier {END}) mit",
    "mit_licensed": "(?:is|are) mit licensed",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "mit_notice_next": "the above copyright notice and this permission notice including the next paragraph shall be "
                       "included in all copies or substantial portions of the software",
    "isc_short": f"(?:licensed under|released under|spdx license identifier {END}) isc",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided "
                 "that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
                  "the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display the following "
                       "acknowledge?ment",
    "bsd_endorse": "may (?:not )?be used to endorse or promote products derived from this software",
    "bsd_disclaimer": f"this software is provided by [^{END}]{{1,200}}?as is and any express(?:ed)? or implied warranties",
    "gnu_3": r"(?:either version 3|version 3 of the license)",
    "gnu_2.1": r"(?:either version 2\.1|version 2\.1 of the license)",
    "gnu_2": r"(?:either version 2|version 2 of the license)",
    "gnu_1": r"(?:either version 1|version 1 of the license)",
    "agpl_3_text": "gnu affero general public license version 3 19 november 2007",
    "lgpl_3_text": "gnu lesser general public license version 3 29 june 2007",
    "lgpl_2.1_text": r"gnu lesser general public license version 2\.1 february 1999",
    "lgpl_2_text": "gnu library general public license version 2 june 1991",
    "gpl_3_text": "gnu general public license version 3 29 june 2007",
    "gpl_2_text": "gnu general public license version 2 june 1991",
    "gpl_1_text": "gnu general public license version 1 february 1989",
    "apache_2_text": r"apache license version 2\.0 january 2004",
    "cc0_waiver": "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders",
    "cc0_notice": "has (?:waived all copyright and related or neighboring rights to|dedicated the work to the public domain)",
    "unlicense_text": "this is free and unencumbered software released into the public domain",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
                   "and accompanying documentation covered by this license",
    "epl_2_text": rf"eclipse public license v 2\.0 {END} the accompanying program",
    "epl_1_text": rf"eclipse public license v 1\.0 {END} the accompanying program",
    "zlib_source": "altered source versions must be plainly marked as such and must not be misrepresented as being the original "
                   "software",
    **{f"{kind}{suffix}_link": f"creativecommons org licenses {kind.replace('_', ' ')} {version}".replace(".", r"\.")
       for version, suffix in _CC_VERSIONS.items() for kind in _CC_KINDS},
}
_CC_LICENCES = tuple((f"CC-{kind.upper().replace('_', '-')}-{version}", (kind + suffix + form,))
                     for version, suffix in _CC_VERSIONS.items() for kind in _CC_KINDS for form in ("", "_link"))
_GNU_LICENCES = tuple((f"{family.upper()}-{number if '.' in number else number + '.0'}", names)
                      for family, numbers in (("agpl", ("3",)), ("gpl", ("1", "2", "3")), ("lgpl", ("2", "2.1", "3")))
                      for number in numbers
                      for names in ((f"{family}_{number}",), (f"{family}_{number}_text",), (family, f"gnu_{number}")))
_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
#: Licence and the sentences that state it, in order.
RULES = (
    ("Apache-2.0", ("apache_2",)),
    ("Apache-2.0", ("apache_2_text",)),
    ("BSD-2-Clause", ("bsd_2",)),
    ("BSD-2-Clause", (*_BSD, "bsd_disclaimer")),
    ("BSD-3-Clause", ("bsd_3",)),
    ("BSD-3-Clause", (*_BSD, "bsd_endorse")),
    ("BSD-4-Clause", (*_BSD, "bsd_advertising", "bsd_endorse")),
    ("BSL-1.0", ("boost",)),
    ("BSL-1.0", ("boost_grant",)),
    *_CC_LICENCES,
    ("CC0-1.0", ("cc0",)),
    ("CC0-1.0", ("cc0_waiver",)),
    ("CC0-1.0", ("cc0_notice",)),
    ("EPL-1.0", ("epl_1",)),
    ("EPL-1.0", ("epl_1_text",)),
    ("EPL-2.0", ("epl_2",)),
    ("EPL-2.0", ("epl_2_text",)),
    *_GNU_LICENCES,
    ("ISC", ("isc",)),
    ("ISC", ("isc_short",)),
    ("ISC", ("isc_grant",)),
    ("MIT", ("mit",)),
    ("MIT", ("mit_short",)),
    ("MIT", ("mit_licensed",)),
    ("MIT", ("mit_grant", "mit_notice")),
    ("MIT", ("mit_grant", "mit_notice_next")),
    ("MPL-1.1", ("mpl_1.1",)),
    ("MPL-2.0", ("mpl_2",)),
    ("Unlicense", ("unlicense",)),
    ("Unlicense", ("unlicense_text",)),
    ("Zlib", ("zlib",)),
    ("Zlib", ("zlib_source",)),
    ("all rights reserved", ("all_rights",)),
)
#: Every known sentence has one of these words; other texts are not normalised.
SIGNAL = r"(?i)licen[sc]e|reserved|permission|redistribution|software|\bunder\b|copyright|affirmer|altered source"

#: What leads to a name: a verb with at most eight words between, an identifier line, or another name just before.
_STATED = (r"(?:(?:(?:licensed|released|distributed|available|published|provided|covered|offered|issued|shared|to you"
           r"|(?:modify|redistribute) (?:it|them|this [a-z]+)) under|subject to|governed by) (?:(?!not )[a-z0-9.+]+ ){0,8}?"
           rf"|spdx license identifier {END} )")
_NEXT = r"\G (?:and|or|and or) (?:the )?"
_AFTER = r"(?![a-z0-9+]|\.[0-9])"
_ANY_NAME = f"(?:{'|'.join(NAMES.values())}){_AFTER}"
_ANY = (rf"(?<![a-z0-9.+])(?<!\bnot (?:be )?)(?:(?:{'|'.join(SENTENCES.values())}){_AFTER}|{_STATED}{_ANY_NAME})"
        f"|{_NEXT}{_ANY_NAME}")


def _normal(text: Column) -> Column:
    """Lower case, words between single spaces, ``END`` after sentences and at blank lines; dots only within numbers.

    A line labelled "License:" becomes an identifier line.
    """
    labelled = F.regexp_replace(F.lower(text), r"(?m)^([^a-z0-9\n]{0,9})licen[sc]e[ \t]*:[ \t]*(?=[a-z])", "$1spdx-license-identifier: ")
    marked = F.regexp_replace(labelled, r"(?<!\bv)[.:;!?][\"')]*\s+|\n[^a-z0-9\n]*\n|$", f" {END} ")
    undotted = F.regexp_replace(marked, r"(?<![0-9])\.|\.(?![0-9])", " ")
    return F.regexp_replace(F.regexp_replace(undotted, f"[^a-z0-9.+{END}]+", " "), "licence", "license")


def licence_sentences(text: Column) -> Column:
    """The identifiers of the licence sentences of a text, in order."""
    def name(found: Column) -> Column:
        return F.coalesce(*(F.when(found.rlike(f"^(?:{s})$"), F.lit(n)) for n, s in SENTENCES.items()),
                          *(F.when(found.rlike(f"^(?:{_STATED}|{_NEXT})(?:{s})$"), F.lit(n)) for n, s in NAMES.items()))

    names = F.transform(F.regexp_extract_all(_normal(text), F.lit(_ANY), F.lit(0)), name)
    return F.when(text.rlike(SIGNAL), names).otherwise(F.array().cast("array<string>"))


def find_licences(docs: DataFrame) -> DataFrame:
    """doc_id, licence_sentences in order, and the distinct licences in alphabetical order."""
    path = F.concat(F.lit(","), F.array_join("licence_sentences", ","), F.lit(","))
    found = F.array(*(F.when(F.contains(path, F.lit(f",{','.join(names)},")), F.lit(licence)) for licence, names in RULES))
    return docs.select(F.col("doc_id").cast("long"), licence_sentences(F.coalesce("text", F.lit(""))).alias("licence_sentences")) \
        .withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(found))))
