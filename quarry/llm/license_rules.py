"""Signature rules for licence notices.

Patterns read text as lower-case words joined by single blanks, where a word is
a run of letters and digits: "Apache-2.0" reads "apache 2 0".
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Label; words by which notices name the licence; its identifier in tags, as words.
NAMES = [
    ("0bsd", r"zero clause bsd", "0bsd"),
    ("afl-3.0", r"academic free license", "afl 3 0"),
    ("agpl-3.0", r"gnu affero general public license|affero gpl|agpl ?v?3", "agpl 3 0"),
    ("apache-1.1", r"apache software license version 1 1", "apache 1 1"),
    ("apache-2.0", r"apache (?:software )?license (?:version |v)?2(?: 0)?", "apache 2 0"),
    ("apsl-2.0", r"apple public source license", "apsl 2 0"),
    ("artistic-1.0", r"artistic license (?:version )?1(?: 0)?", "artistic 1 0"),
    ("artistic-2.0", r"artistic license (?:version )?2(?: 0)?", "artistic 2 0"),
    ("beerware", r"beer ?ware license", "beerware"),
    ("blueoak-1.0.0", r"blue oak model license", "blueoak 1 0 0"),
    ("bsd-1-clause", r"(?:1|one) clause bsd", "bsd 1 clause"),
    ("bsd-2-clause", r"(?:2|two) clause bsd|simplified bsd|freebsd license", "bsd 2 clause"),
    ("bsd-3-clause", r"(?:3|three) clause bsd|(?:new|modified|revised) bsd", "bsd 3 clause"),
    ("bsd-4-clause", r"(?:4|four) clause bsd|original bsd", "bsd 4 clause"),
    ("bsl-1.0", r"boost software license", "bsl 1 0"),
    ("busl-1.1", r"business source license", "busl 1 1"),
    ("cal-1.0", r"cryptographic autonomy license", "cal 1 0"),
    ("cc-by-2.0", r"cc by 2 0|creative commons attribution 2 0", "cc by 2 0"),
    ("cc-by-3.0", r"cc by 3 0|creative commons attribution 3 0", "cc by 3 0"),
    ("cc-by-4.0", r"cc by 4 0|creative commons attribution 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", r"cc by nc(?: 4 0)?|creative commons attribution non ?commercial", "cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", r"cc by nc nd(?: 4 0)?|creative commons attribution non ?commercial no ?deriv\w+", "cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", r"cc by nc sa(?: 4 0)?|creative commons attribution non ?commercial share ?alike", "cc by nc sa 4 0"),
    ("cc-by-nd-4.0", r"cc by nd(?: 4 0)?|creative commons attribution no ?deriv\w+", "cc by nd 4 0"),
    ("cc-by-sa-3.0", r"cc by sa 3 0|creative commons attribution share ?alike 3 0", "cc by sa 3 0"),
    ("cc-by-sa-4.0", r"cc by sa(?: 4 0)?|creative commons attribution share ?alike(?: 4 0)?", "cc by sa 4 0"),
    ("cc0-1.0", r"cc0|creative commons zero", "cc0 1 0"),
    ("cddl-1.0", r"common development and distribution license", "cddl 1 0"),
    ("cecill-2.1", r"cecill(?: license)?", "cecill 2 1"),
    ("cern-ohl-s-2.0", r"cern open hardware licen[cs]e", "cern ohl s 2 0"),
    ("cpal-1.0", r"common public attribution license", "cpal 1 0"),
    ("cpl-1.0", r"common public license", "cpl 1 0"),
    ("ecl-2.0", r"educational community license", "ecl 2 0"),
    ("efl-2.0", r"eiffel forum license", "efl 2 0"),
    ("epl-1.0", r"eclipse public license (?:version |v)?1(?: 0)?", "epl 1 0"),
    ("epl-2.0", r"eclipse public license (?:version |v)?2(?: 0)?", "epl 2 0"),
    ("eupl-1.2", r"european union public licen[cs]e", "eupl 1 2"),
    ("fsfap", r"fsf all permissive license", "fsfap"),
    ("ftl", r"freetype (?:project )?license", "ftl"),
    ("gfdl-1.3", r"gnu free documentation license", "gfdl 1 3"),
    ("gpl-2.0", r"gnu general public license (?:version |v)?2(?: 0)?|gpl ?v?2", "gpl 2 0"),
    ("gpl-3.0", r"gnu general public license (?:version |v)?3(?: 0)?|gpl ?v?3", "gpl 3 0"),
    ("hpnd", r"historical permission notice and disclaimer", "hpnd"),
    ("imagemagick", r"imagemagick license", "imagemagick"),
    ("ipl-1.0", r"ibm public license", "ipl 1 0"),
    ("isc", r"isc license", "isc"),
    ("jasper-2.0", r"jasper license", "jasper 2 0"),
    ("json", r"json license", "json"),
    ("lgpl-2.0", r"gnu library general public license", "lgpl 2 0"),
    ("lgpl-2.1", r"gnu lesser general public license (?:version |v)?2 1|lgpl ?v?2 1", "lgpl 2 1"),
    ("lgpl-3.0", r"gnu lesser general public license (?:version |v)?3(?: 0)?|lgpl ?v?3", "lgpl 3 0"),
    ("libpng-2.0", r"libpng license|png reference library", "libpng 2 0"),
    ("lppl-1.3c", r"latex project public license", "lppl 1 3c"),
    ("miros", r"miros licen[cs]e", "miros"),
    ("mit-0", r"mit no attribution", "mit 0"),
    ("mpl-1.1", r"mozilla public license (?:version |v)?1 1", "mpl 1 1"),
    ("mpl-2.0", r"mozilla public license(?: version| v)? 2(?: 0)?|mpl ?2 0", "mpl 2 0"),
    ("ms-pl", r"microsoft public license", "ms pl"),
    ("ms-rl", r"microsoft reciprocal license", "ms rl"),
    ("mulanpsl-2.0", r"mulan permissive software license", "mulanpsl 2 0"),
    ("nasa-1.3", r"nasa open source agreement", "nasa 1 3"),
    ("ncsa", r"university of illinois ncsa open source license|ncsa license", "ncsa"),
    ("nokia", r"nokia open source license", "nokia"),
    ("npl-1.1", r"netscape public license", "npl 1 1"),
    ("odbl-1.0", r"open database license", "odbl 1 0"),
    ("odc-by-1.0", r"open data commons attribution license", "odc by 1 0"),
    ("ofl-1.1", r"sil open font license", "ofl 1 1"),
    ("ogl-uk-3.0", r"open government licen[cs]e", "ogl uk 3 0"),
    ("openldap-2.8", r"openldap public license", "oldap 2 8"),
    ("openssl", r"openssl license", "openssl"),
    ("osl-3.0", r"open software license", "osl 3 0"),
    ("parity-7.0.0", r"parity public license", "parity 7 0 0"),
    ("pddl-1.0", r"public domain dedication and license", "pddl 1 0"),
    ("php-3.01", r"php license", "php 3 01"),
    ("polyform-nc", r"polyform noncommercial license", "polyform noncommercial 1 0 0"),
    ("postgresql", r"postgresql licen[cs]e", "postgresql"),
    ("psf-2.0", r"python software foundation license", "psf 2 0"),
    ("qpl-1.0", r"q public license", "qpl 1 0"),
    ("rpl-1.5", r"reciprocal public license", "rpl 1 5"),
    ("rpsl-1.0", r"realnetworks public source license", "rpsl 1 0"),
    ("ruby", r"ruby license", "ruby"),
    ("sgi-b-2.0", r"sgi free software license b", "sgi b 2 0"),
    ("sleepycat", r"sleepycat license", "sleepycat"),
    ("spl-1.0", r"sun public license", "spl 1 0"),
    ("sspl-1.0", r"server side public license", "sspl 1 0"),
    ("tcl", r"tcl tk license", "tcl"),
    ("ucl-1.0", r"upstream compatibility license", "ucl 1 0"),
    ("unicode-dfs", r"unicode license agreement", "unicode dfs 2016"),
    ("unlicense", r"the unlicense", "unlicense"),
    ("upl-1.0", r"universal permissive license", "upl 1 0"),
    ("vim", r"vim license", "vim"),
    ("w3c", r"w3c software notice and license", "w3c"),
    ("wtfpl", r"do what the fuck you want to public license", "wtfpl"),
    ("x11", r"x11 license", "x11"),
    ("xfree86-1.1", r"xfree86 license", "xfree86 1 1"),
    ("zlib", r"zlib license", "zlib"),
    ("zpl-2.1", r"zope public license", "zpl 2 1"),
]

#: Label; a word of the passage, which texts must hold to be searched; a passage of the licence's or the notice's own text.
PASSAGES = [
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the license"),
    ("artistic-2.0", "verbatim", r"everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("bsl-1.0", "organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("cc0-1.0", "waive", r"waive all copyright and related or neighboring rights"),
    ("copyright-notice", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
    ("gpl", "foundation", r"under the terms of the gnu (?:general )?public license as published by the free software foundation"),
    ("gpl-2.0-or-later", "later", r"either version 2 of the license or at your option any later version"),
    ("gpl-3.0-or-later", "later", r"either version 3 of the license or at your option any later version"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "obtaining", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("no-warranty", "warranty", r"(?:the )?software is provided as is without warranty of any kind"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "unauthorized", r"unauthorized copying of this file via any medium is strictly prohibited"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want", r"you just do what the fuck you want to"),
    ("zlib", "arising", r"in no event will the authors be held liable for any damages arising from the use of this software"),
]


@dataclass(frozen=True)
class Rule:
    """A pattern that runs only on texts holding ``keyword``; higher ``priority`` wins overlaps."""

    label: str
    priority: int
    confidence: float
    keyword: str
    pattern: re.Pattern


def _keyword(pattern: str) -> str:
    """The longest plain word that every match of ``pattern`` contains."""
    plain = re.sub(r"\(\?:[^()]*\)\??", " ", pattern)
    return max((w for w in plain.split() if w.isalnum()), key=len)


def build_rules() -> list[Rule]:
    """Tags beat passages, passages beat names, and names beat unversioned families."""
    rules = []
    for label, names, tag in NAMES:
        rules.append(Rule(label, 40, 1.0, "spdx", re.compile(
            rf"\bspdx license identifier {re.escape(tag)}\b(?: only| or later)?")))
        for name in re.split(r"\|(?![^()]*\))", names):
            rules.append(Rule(label, 20, 0.8, _keyword(name), re.compile(rf"\b(?:{name})\b")))
    for label, keyword, passage in PASSAGES:
        rules.append(Rule(label, 30, 0.9, keyword, re.compile(rf"\b{passage}\b")))
    for family in ("agpl", "apache", "bsd", "gpl", "lgpl", "mit", "mpl"):
        rules.append(Rule(family, 10, 0.6, family, re.compile(
            rf"\b(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of the )?{family}\b")))
    return rules
