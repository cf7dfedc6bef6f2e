"""Rules for detecting licence notices, listed in tie-breaking order.

Each pattern is a regular expression matched against a text's lowercased words, joined by single spaces.
Tokenisation strips punctuation, so `GPL-2.0+` becomes `gpl 2 0`. Patterns match whole words only. A rule
is evaluated only on texts that contain its keyword, so every match must contain that keyword.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """The confidence level of a match. When matches overlap, the higher priority takes precedence."""

    HINT = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    DENIAL = 5


class Rule(NamedTuple):
    """A licence detection rule. Unlabelled rules are not reported and only suppress overlapping matches."""

    label: str | None
    priority: Priority
    keyword: str
    pattern: str
    is_base: bool = False


HINT, NAME, VERSION, WORDING, DENIAL = Priority

# Every occurrence of these generic licence names is reported, regardless of overlapping matches.
BASE_RULES = (
    Rule("mit", NAME, "license", "mit license", is_base=True),
    Rule("apache", NAME, "apache", "apache license", is_base=True),
    Rule("gpl", NAME, "general", "general public license", is_base=True),
)

_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = "(?:of the license )?or (?:at your option )?(?:any )?(?:later|newer)"
_PUBLIC_DOMAIN_DEDICATION = (
    "(?:released|placed|dedicated|put) (?:in|into|to) the public domain"
)
_SPDX = "spdx license identifier"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

_SIGNATURES = {
    "mit": [
        (WORDING, "spdx", f"{_SPDX} mit"),
        (
            WORDING,
            "hereby",
            "permission is hereby granted free of charge to any person obtaining a copy",
        ),
        (
            WORDING,
            "substantial",
            "permission notice shall be included in all copies or substantial portions",
        ),
        (VERSION, "opensource", "opensource org licenses? mit"),
        (NAME, "licence", "mit licence"),
        (NAME, "under", f"{_LICENSED_UNDER}mit"),
        (NAME, "licensed", "mit licensed"),
        (NAME, "expat", f"expat {_LICENSE}"),
    ],
    "mit-0": [
        (WORDING, "spdx", f"{_SPDX} mit 0"),
        (VERSION, "attribution", "mit no attribution"),
    ],
    "x11": [
        (
            WORDING,
            "consortium",
            "the name of the x consortium shall not be used in advertising",
        ),
        (NAME, "x11", f"x11 {_LICENSE}"),
    ],
    "isc": [
        (WORDING, "spdx", f"{_SPDX} isc"),
        (
            WORDING,
            "hereby",
            "distribute this software for any purpose with or without fee is hereby granted provided",
        ),
        (NAME, "isc", f"isc {_LICENSE}"),
    ],
    "0bsd": [
        (
            WORDING,
            "hereby",
            "distribute this software for any purpose with or without fee is hereby granted",
        ),
        (VERSION, "bsd", "zero clause bsd|bsd zero clause"),
        (VERSION, "0bsd", "0bsd"),
    ],
    "apache": [
        (NAME, "apache", "apache (?:software license|(?:software )?licence)"),
        (NAME, "apache", "licensed to the apache software foundation"),
    ],
    "apache-1.0": [
        (VERSION, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0")
    ],
    "apache-1.1": [
        (WORDING, "spdx", f"{_SPDX} apache 1 1"),
        (VERSION, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ],
    "apache-2.0": [
        (WORDING, "spdx", f"{_SPDX} apache 2 0"),
        (
            WORDING,
            "governing",
            "see the license for the specific language governing permissions and limitations",
        ),
        (
            VERSION,
            "apache",
            f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
        ),
        (VERSION, "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
        (VERSION, "apache", f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2(?: 0)?"),
        (VERSION, "apache", "apache org licenses license 2 0"),
    ],
    "bsd": [
        (
            WORDING,
            "redistribution",
            "redistribution and use in source and binary forms with or without modification",
        ),
        (NAME, "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
        (NAME, "bsd", f"{_LICENSED_UNDER}bsd"),
    ],
    "bsd-2-clause": [
        (WORDING, "spdx", f"{_SPDX} bsd 2 clause"),
        (VERSION, "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
        (VERSION, "simplified", f"simplified bsd {_LICENSE}"),
        (VERSION, "freebsd", f"freebsd {_LICENSE}"),
    ],
    "bsd-3-clause": [
        (WORDING, "spdx", f"{_SPDX} bsd 3 clause"),
        (
            WORDING,
            "endorse",
            r"neither the names? of (?:\S+ ){1,16}?may be used to endorse or promote products",
        ),
        (VERSION, "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
        (VERSION, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ],
    "bsd-3-clause-clear": [
        (VERSION, "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear")
    ],
    "bsd-4-clause": [
        (
            WORDING,
            "advertising",
            "all advertising materials mentioning features or use of this software must display",
        ),
        (VERSION, "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
        (VERSION, "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ],
    "gpl": [
        (NAME, "licence", "general public licence"),
        (NAME, "gpl", f"gnu gpl|gpl {_LICENSE}d?"),
        (NAME, "gpl", f"{_LICENSED_UNDER}gpl"),
        (NAME, "gnu", f"gnu public {_LICENSE}"),
        (NAME, "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ],
    "gpl-1.0": [
        (VERSION, "general", f"general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}1"),
        (VERSION, "gplv1", "gplv1"),
    ],
    "gpl-2.0": [
        (WORDING, "spdx", f"{_SPDX} gpl 2 0"),
        (
            VERSION,
            "general",
            f"general public {_LICENSE} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}2",
        ),
        (VERSION, "gpl", f"gpl {_VERSION_PREFIX}2"),
        (VERSION, "gplv2", "gplv2"),
        (VERSION, "gpl2", "gpl2"),
    ],
    "gpl-2.0-or-later": [
        (WORDING, "spdx", f"{_SPDX} gpl 2 0 or later"),
        (
            VERSION,
            "general",
            f"general public {_LICENSE} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
        ),
        (VERSION, "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
        (VERSION, "gplv2", f"gplv2 {_OR_LATER}"),
    ],
    "gpl-3.0": [
        (WORDING, "spdx", f"{_SPDX} gpl 3 0"),
        (
            WORDING,
            "copyleft",
            "general public license is a free copyleft license for software",
        ),
        (
            VERSION,
            "general",
            f"general public {_LICENSE} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}3",
        ),
        (VERSION, "gpl", f"gpl {_VERSION_PREFIX}3"),
        (VERSION, "gplv3", "gplv3"),
        (VERSION, "gpl3", "gpl3"),
    ],
    "gpl-3.0-or-later": [
        (WORDING, "spdx", f"{_SPDX} gpl 3 0 or later"),
        (
            VERSION,
            "general",
            f"general public {_LICENSE} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
        ),
        (VERSION, "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
        (VERSION, "gplv3", f"gplv3 {_OR_LATER}"),
    ],
    "lgpl": [
        (NAME, "general", f"(?:lesser|library) general public {_LICENSE}"),
        (NAME, "lgpl", "lgpl"),
        (NAME, "lesser", "lesser gpl"),
    ],
    "lgpl-2.0": [
        (
            VERSION,
            "general",
            f"(?:lesser|library) general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?",
        ),
        (VERSION, "lgpl", f"lgpl {_VERSION_PREFIX}2"),
        (VERSION, "lgplv2", "lgplv2"),
    ],
    "lgpl-2.1": [
        (WORDING, "spdx", f"{_SPDX} lgpl 2 1"),
        (
            VERSION,
            "lesser",
            f"lesser general public {_LICENSE} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}2 1",
        ),
        (VERSION, "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
        (VERSION, "lgplv2", "lgplv2 1"),
    ],
    "lgpl-3.0": [
        (WORDING, "spdx", f"{_SPDX} lgpl 3 0"),
        (
            VERSION,
            "lesser",
            f"lesser general public {_LICENSE} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}3(?: 0)?(?: {_OR_LATER})?",
        ),
        (VERSION, "lgpl", f"lgpl {_VERSION_PREFIX}3"),
        (VERSION, "lgplv3", "lgplv3"),
    ],
    "agpl": [
        (NAME, "affero", f"affero (?:general public {_LICENSE}|gpl)"),
        (NAME, "agpl", "agpl"),
    ],
    "agpl-1.0": [
        (VERSION, "affero", f"affero general public {_LICENSE} {_VERSION_PREFIX}1")
    ],
    "agpl-3.0": [
        (WORDING, "spdx", f"{_SPDX} agpl 3 0"),
        (
            WORDING,
            "affero",
            "affero general public license is a free copyleft license for software",
        ),
        (
            VERSION,
            "affero",
            f"affero (?:general public {_LICENSE}|gpl) {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?(?: {_OR_LATER})?",
        ),
        (VERSION, "agpl", f"agpl {_VERSION_PREFIX}3"),
        (VERSION, "agplv3", "agplv3"),
    ],
    "gfdl": [
        (
            WORDING,
            "invariant",
            "with no invariant sections (?:with )?no front cover texts",
        ),
        (NAME, "documentation", f"free documentation {_LICENSE}"),
        (NAME, "gfdl", "gfdl"),
        (NAME, "fdl", "gnu fdl"),
    ],
    "gfdl-1.1": [
        (
            VERSION,
            "documentation",
            f"free documentation {_LICENSE} {_VERSION_PREFIX}1 1",
        )
    ],
    "gfdl-1.2": [
        (
            VERSION,
            "documentation",
            f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
        )
    ],
    "gfdl-1.3": [
        (
            VERSION,
            "documentation",
            f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
        )
    ],
    "classpath-exception": [(NAME, "classpath", "classpath exception")],
    "gcc-exception": [(NAME, "gcc", "gcc runtime library exception")],
    "llvm-exception": [(NAME, "llvm", "with llvm exceptions?")],
    "mpl": [
        (NAME, "mozilla", f"mozilla public {_LICENSE}"),
        (NAME, "mpl", f"{_LICENSED_UNDER}mpl|mpl {_LICENSE}d?"),
    ],
    "mpl-1.0": [
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0")
    ],
    "mpl-1.1": [
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
        (VERSION, "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ],
    "mpl-2.0": [
        (WORDING, "spdx", f"{_SPDX} mpl 2 0"),
        (WORDING, "mpl", "if a copy of the mpl was not distributed with this file"),
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2"),
        (VERSION, "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ],
    "epl": [(NAME, "eclipse", f"eclipse public {_LICENSE}")],
    "epl-1.0": [
        (VERSION, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
        (VERSION, "epl", f"epl (?:{_VERSION_PREFIX}1 0|v10)"),
    ],
    "epl-2.0": [
        (WORDING, "spdx", f"{_SPDX} epl 2 0"),
        (VERSION, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
        (VERSION, "epl", f"epl (?:{_VERSION_PREFIX}2 0|v20)"),
    ],
    "edl": [(NAME, "eclipse", f"eclipse distribution {_LICENSE}")],
    "cpl": [(NAME, "common", f"common public {_LICENSE}")],
    "cpal": [(NAME, "attribution", f"common public attribution {_LICENSE}")],
    "cddl": [
        (NAME, "distribution", f"common development and distribution {_LICENSE}"),
        (NAME, "cddl", "cddl"),
    ],
    "cddl-1.0": [(VERSION, "cddl", f"cddl {_VERSION_PREFIX}1 0")],
    "cddl-1.1": [(VERSION, "cddl", f"cddl {_VERSION_PREFIX}1 1")],
    "eupl": [
        (NAME, "european", f"european union public {_LICENSE}"),
        (NAME, "eupl", "eupl"),
    ],
    "eupl-1.1": [(VERSION, "eupl", f"eupl {_VERSION_PREFIX}1 1")],
    "eupl-1.2": [(VERSION, "eupl", f"eupl {_VERSION_PREFIX}1 2")],
    "cecill": [(NAME, "cecill", "cecill")],
    "cecill-b": [(VERSION, "cecill", "cecill b")],
    "cecill-c": [(VERSION, "cecill", "cecill c")],
    "artistic": [
        (
            NAME,
            "artistic",
            "(?:perl|clarified) artistic license|under the (?:terms of the )?artistic license",
        ),
        (WORDING, "perl", "under the same terms as perl itself"),
    ],
    "artistic-2.0": [
        (VERSION, "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0")
    ],
    "afl": [(NAME, "academic", f"academic free {_LICENSE}")],
    "osl": [(NAME, "software", f"open software {_LICENSE}")],
    "ecl": [(NAME, "educational", f"educational community {_LICENSE}")],
    "bsl-1.0": [
        (
            WORDING,
            "organization",
            "permission is hereby granted free of charge to any person or organization",
        ),
        (NAME, "boost", f"boost software {_LICENSE}"),
        (VERSION, "boost", "boost org license 1 0"),
    ],
    "zlib": [
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ],
    "libpng": [(NAME, "libpng", f"libpng {_LICENSE}")],
    "curl": [(NAME, "curl", f"curl {_LICENSE}")],
    "openssl": [
        (
            WORDING,
            "openssl",
            "this product includes software developed by the openssl project",
        ),
        (NAME, "openssl", f"openssl {_LICENSE}"),
    ],
    "python": [
        (NAME, "python", f"python software foundation {_LICENSE}"),
        (NAME, "psf", f"psf {_LICENSE}"),
    ],
    "php": [(NAME, "php", f"the php {_LICENSE}")],
    "ruby": [(NAME, "ruby", f"ruby (?:s )?{_LICENSE}|under the same terms as ruby")],
    "postgresql": [(NAME, "postgresql", f"postgresql {_LICENSE}")],
    "ncsa": [(NAME, "ncsa", f"ncsa (?:open source )?{_LICENSE}")],
    "upl": [(NAME, "permissive", f"universal permissive {_LICENSE}")],
    "blueoak": [(NAME, "oak", f"blue oak model {_LICENSE}")],
    "mulan": [(NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})")],
    "ms-pl": [(NAME, "microsoft", f"microsoft public {_LICENSE}")],
    "ms-rl": [(NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}")],
    "apsl": [(NAME, "apple", f"apple public source {_LICENSE}")],
    "ipl": [(NAME, "ibm", f"ibm public {_LICENSE}")],
    "npl": [(NAME, "netscape", f"netscape public {_LICENSE}")],
    "zpl": [(NAME, "zope", f"zope public {_LICENSE}")],
    "lppl": [(NAME, "latex", f"latex project public {_LICENSE}")],
    "openldap": [(NAME, "openldap", f"openldap public {_LICENSE}")],
    "sleepycat": [(NAME, "sleepycat", f"sleepycat (?:public )?{_LICENSE}")],
    "vim": [(NAME, "vim", f"vim {_LICENSE}")],
    "w3c": [
        (
            NAME,
            "w3c",
            f"w3c (?:software |document )(?:notice and |and document )?{_LICENSE}",
        )
    ],
    "unicode": [(NAME, "unicode", f"unicode (?:inc )?{_LICENSE}")],
    "ofl": [
        (
            WORDING,
            "font",
            "neither the font software nor any of its individual components",
        ),
        (NAME, "font", f"open font {_LICENSE}"),
    ],
    "ofl-1.1": [
        (VERSION, "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
        (VERSION, "ofl", f"ofl {_VERSION_PREFIX}1 1"),
    ],
    "cern-ohl": [(NAME, "cern", f"cern (?:ohl|open hardware {_LICENSE})")],
    "wtfpl": [(NAME, "wtfpl", "wtfpl")],
    "beerware": [
        (WORDING, "beer", f"beer ware {_LICENSE}|you can buy me a beer in return")
    ],
    "json": [(WORDING, "evil", "the software shall be used for good not evil")],
    "unlicense": [
        (
            WORDING,
            "unencumbered",
            "this is free and unencumbered software released into the public domain",
        ),
        (NAME, "unlicense", f"(?:the|{_SPDX}) unlicense|unlicense org"),
    ],
    "public-domain": [
        (NAME, "domain", _PUBLIC_DOMAIN_DEDICATION),
        (
            NAME,
            "domain",
            "this (?:work|file|code|text|image|book|software) is in the public domain",
        ),
        (VERSION, "domain", "public domain mark"),
        (NAME, "gemeinfrei", "(?:ist|sind) gemeinfrei"),
        (HINT, "domaine", "dans le domaine public"),
        (HINT, "dominio", "(?:de|en el) dominio público"),
    ],
    "cc0": [
        (
            WORDING,
            "waived",
            "has waived all copyright and related or neighbou?ring rights",
        ),
        (VERSION, "cc0", "cc0"),
        (VERSION, "commons", "creative commons zero"),
        (VERSION, "publicdomain", "creativecommons org publicdomain zero"),
    ],
    "cc": [
        (NAME, "commons", f"creative commons (?:public )?{_LICENSE}"),
        (
            NAME,
            "commons",
            "(?:licence|licencia|licenza|licença) (?:de )?creative commons|creative commons lizenz",
        ),
        (HINT, "reserved", "some rights reserved"),
    ],
    "cc-by": [
        (VERSION, "cc", "cc by"),
        (VERSION, "attribution", _CC),
        (VERSION, "creativecommons", "creativecommons org licenses by"),
        (
            VERSION,
            "commons",
            "creative commons (?:namensnennung|reconocimiento|atribución|paternité)",
        ),
    ],
    "cc-by-sa": [
        (VERSION, "cc", "cc by sa"),
        (VERSION, "attribution", f"{_CC} {_SA}"),
        (VERSION, "creativecommons", "creativecommons org licenses by sa"),
        (
            VERSION,
            "weitergabe",
            "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
        ),
        (
            VERSION,
            "partage",
            "(?:creative commons )?attribution partage dans les mêmes conditions",
        ),
    ],
    "cc-by-nd": [
        (VERSION, "cc", "cc by nd"),
        (VERSION, "attribution", f"{_CC} {_ND}"),
        (VERSION, "creativecommons", "creativecommons org licenses by nd"),
    ],
    "cc-by-nc": [
        (VERSION, "cc", "cc by nc"),
        (VERSION, "attribution", f"{_CC} {_NC}"),
        (VERSION, "creativecommons", "creativecommons org licenses by nc"),
        (
            VERSION,
            "namensnennung",
            "(?:creative commons )?namensnennung nicht ?kommerziell",
        ),
        (
            VERSION,
            "commons",
            "creative commons (?:reconocimiento|atribución) no ?comercial",
        ),
    ],
    "cc-by-nc-sa": [
        (VERSION, "cc", "cc by nc sa"),
        (VERSION, "attribution", f"{_CC} {_NC} {_SA}"),
        (VERSION, "creativecommons", "creativecommons org licenses by nc sa"),
    ],
    "cc-by-nc-nd": [
        (VERSION, "cc", "cc by nc nd"),
        (VERSION, "attribution", f"{_CC} {_NC} {_ND}"),
        (VERSION, "creativecommons", "creativecommons org licenses by nc nd"),
    ],
    "odbl": [
        (NAME, "database", f"open database {_LICENSE}"),
        (NAME, "odbl", "odbl"),
    ],
    "odc-by": [(NAME, "commons", f"open data commons attribution {_LICENSE}")],
    "pddl": [(NAME, "dedication", f"public domain dedication and {_LICENSE}")],
    "cdla-permissive": [
        (
            VERSION,
            "permissive",
            f"(?:cdla|community data {_LICENSE} agreement) permissive",
        )
    ],
    "cdla-sharing": [
        (VERSION, "sharing", f"(?:cdla|community data {_LICENSE} agreement) sharing")
    ],
    "ogl": [(NAME, "government", f"open government {_LICENSE}")],
    "etalab": [(NAME, "ouverte", "licence ouverte")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "free-art": [(NAME, "art", f"free art {_LICENSE}|licence art libre")],
    "openrail": [
        (NAME, "openrail", "openrail"),
        (NAME, "responsible", f"responsible ai {_LICENSE}"),
    ],
    "busl": [
        (NAME, "business", f"business source {_LICENSE}"),
        (VERSION, "busl", "busl 1 1"),
    ],
    "sspl": [
        (NAME, "server", f"server side public {_LICENSE}"),
        (NAME, "sspl", "sspl"),
    ],
    "elastic": [(NAME, "elastic", f"elastic {_LICENSE}")],
    "polyform": [
        (
            NAME,
            "polyform",
            "polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)",
        )
    ],
    "commons-clause": [(NAME, "commons", f"commons clause {_LICENSE} condition")],
    "hippocratic": [(NAME, "hippocratic", f"hippocratic {_LICENSE}")],
    "non-commercial": [
        (
            HINT,
            "only",
            f"for (?:personal |educational |research )?(?:and |or )?{_NC} (?:use|purposes) only",
        ),
        (
            HINT,
            "commercial",
            "not for commercial use|commercial use is (?:strictly )?(?:prohibited|forbidden)",
        ),
    ],
    "no-text-mining": [
        (
            NAME,
            "mining",
            "(?:all )?rights (?:are )?reserved including those for text and data mining",
        ),
        (
            NAME,
            "used",
            "(?:may|must|shall) not be used (?:to train|for training) (?:any )?(?:ai|artificial|machine)",
        ),
    ],
    "proprietary": [
        (
            WORDING,
            "reproduced",
            "no part of this (?:publication|book|document|work|website) may be reproduced",
        ),
        (
            WORDING,
            "copying",
            "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
        ),
        (
            WORDING,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            NAME,
            "proprietary",
            "proprietary and confidential|confidential and proprietary",
        ),
        (HINT, "agreement", f"end user {_LICENSE} agreement"),
    ],
    "all-rights-reserved": [
        (HINT, "reserved", "all rights (?:are )?reserved"),
        (HINT, "vorbehalten", "alle rechte vorbehalten"),
        (HINT, "droits", "tous droits r[ée]serv[ée]s"),
        (
            HINT,
            "reservados",
            "todos los derechos reservados|todos os direitos reservados",
        ),
        (HINT, "riservati", "tutti i diritti (?:sono )?riservati"),
        (HINT, "voorbehouden", "alle rechten voorbehouden"),
    ],
    None: [
        (DENIAL, "under", rf"(?:not|never|no longer) {_LICENSED_UNDER}(?:gnu )?\S+"),
        (DENIAL, "domain", f"(?:not|never) (?:been )?{_PUBLIC_DOMAIN_DEDICATION}"),
    ],
}

RULES = BASE_RULES + tuple(
    Rule(label, *signature)
    for label, signatures in _SIGNATURES.items()
    for signature in signatures
)
