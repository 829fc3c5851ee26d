"""Detection rules for licences and other terms of use, based on their published names, notices and wording.

Patterns match normalised text (lower-case, single-spaced, no punctuation), so "GPL-2.0" becomes "gpl 2 0". Capture
groups fill the label's placeholders, and unmatched groups default to 0. Labels use SPDX identifiers where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Every ``pattern`` match must contain one of the space-separated ``keywords`` as a whole word."""

    priority: int
    label: str
    keywords: str
    pattern: str


# Rule priorities, ordered from weakest to strongest evidence.
FAMILY, NAME, VERSION, WORDING, LINK, TAG = range(1, 7)

_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_VERSION_NUMBER = f"{_VERSION_PREFIX}([1-9])(?: ([0-9]))?"
_CC = f"(?:cc|creative commons?(?: {_LICENSE})?)"
_BY = f"(?:{_CC} )?attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives?)(?: works)?"
_SA = "share ?alike"
_PUBLIC = f"public {_LICENSE}"
_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_GPL = f"(?:gnu )?general {_PUBLIC}(?: gpl)?{_BY_FSF}"
_LGPL = f"(?:gnu )?(?:lesser|library) general {_PUBLIC}(?: lgpl)?{_BY_FSF}"
_AGPL = f"(?:gnu )?affero (?:gnu )?general {_PUBLIC}(?: agpl)?{_BY_FSF}"
_SPDX = f"spdx {_LICENSE} identifier"

# Four literal phrases that every report counts, even when a more specific rule also matches.
BASE_PHRASES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

_FAMILIES = (
    ("gpl", "general", f"general {_PUBLIC}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl"),
    ("gpl", "gnu", f"gnu {_PUBLIC}"),
    ("apache", "apache", f"apache (?:licence|licensed|software {_LICENSE})"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mit", "licence licensed style", f"mit (?:licence|licensed|style {_LICENSE})"),
    ("cc", "commons", f"creative commons(?: {_LICENSE})?"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("copyleft", "copyleft", f"copyleft(?: {_LICENSE})?"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("dual-license", "dual", f"dual {_LICENSE}d?"),
    ("open-source", "source", f"open source {_LICENSE}"),
)

_NAMES = (
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) (?:gnu )?general {_PUBLIC}",
    ),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "affero", f"(?:gnu )?affero (?:(?:gnu )?general {_PUBLIC}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "gfdl fdl", "gfdl|gnu fdl"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "pública", "licencia pública general(?: de gnu| gnu)?"),
    ("gpl", "öffentliche öffentlichen", "allgemeinen? öffentlichen? (?:gnu )?lizenz"),
    ("mit", "expat", f"expat {_LICENSE}|mit expat"),
    (
        "mit",
        "licence licencia licenza licença",
        "(?:licence|licencia|licenza|licença) mit",
    ),
    ("mit", "lizenz", "(?:der|die) mit lizenz"),
    ("apache", "apache", "(?:licence|licencia|licenza|licença) apache|apache lizenz"),
    ("cc-by", "attribution", f"{_CC} attribution"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc-by-sa", "attribution", f"{_BY} {_SA}"),
    ("cc-by-nc", "attribution", f"{_BY} {_NC}"),
    ("cc-by-nd", "attribution", f"{_BY} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"{_BY} {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"{_BY} {_NC} {_ND}"),
    ("cc-by", "namensnennung", f"{_CC} namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        f"(?:{_CC} )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", f"(?:{_CC} )?namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", f"(?:{_CC} )?namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "partage",
        f"(?:{_CC} )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{_CC} )?attribution pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-nd", "modification", f"(?:{_CC} )?attribution pas de modification"),
    ("cc-by", "atribución reconocimiento", f"{_CC} (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        f"(?:{_CC} )?(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        f"(?:{_CC} )?(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        f"(?:{_CC} )?(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
    ("cc0-1.0", "cc0 zero", f"cc0(?: 1 0)?|{_CC} zero"),
    ("cc-pdm-1.0", "mark", "public domain mark"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        "bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd",
    ),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("mit-0", "attribution", "mit no attribution"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware ware", f"beer ?ware {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC}"),
    ("npl", "netscape", f"netscape {_PUBLIC}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common {_PUBLIC}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    (
        "cddl",
        "cddl distribution",
        f"cddl|common development and distribution {_LICENSE}",
    ),
    ("eupl", "eupl union", f"eupl|european union {_PUBLIC}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|licence cecill"),
    ("cecill-b", "cecill", "(?:licence )?cecill b"),
    ("cecill-c", "cecill", "(?:licence )?cecill c"),
    ("artistic", "artistic", f"(?:perl )?artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft {_PUBLIC}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal {_PUBLIC}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm {_PUBLIC}"),
    ("spl-1.0", "sun", f"sun {_PUBLIC}"),
    ("sissl", "standards", f"sun industry standards source {_LICENSE}"),
    ("lpl", "lucent", f"lucent {_PUBLIC}"),
    ("qpl-1.0", "q", f"q {_PUBLIC}"),
    ("zpl", "zope", f"zope {_PUBLIC}"),
    ("erlpl-1.1", "erlang", f"erlang {_PUBLIC}"),
    ("oldap", "openldap", f"openldap {_PUBLIC}"),
    ("lppl", "latex", f"latex project {_PUBLIC}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("wxwindows", "wxwindows", f"wxwindows library {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ubuntu-font-1.0", "font", f"ubuntu font {_LICENSE}"),
    ("ipa", "font", f"ipa font {_LICENSE}"),
    ("odbl-1.0", "odbl database", f"odbl|open database {_LICENSE}"),
    ("odc-by-1.0", "odc commons", f"odc by|open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}"),
    ("etalab", "ouverte etalab", "licence (?:ouverte|etalab)"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("iodl", "italian", f"italian open data {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("tapr-ohl-1.0", "tapr", f"tapr open hardware {_LICENSE}"),
    ("shl", "solderpad", f"solderpad hardware {_LICENSE}"),
    ("sspl-1.0", "sspl server", f"sspl|server side {_PUBLIC}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail responsible", f"openrail|responsible ai {_LICENSE}"),
    ("eula", "eula agreement", f"eula|end user {_LICENSE} agreement"),
    ("crown-copyright", "crown", "crown copyright"),
    ("all-rights-reserved", "reserved", "all rights? (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e|É)serv(?:é|e|É)s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "(?:В|в)се права защищены"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:en el|de) dominio público"),
)

_VERSIONS = (
    ("agpl-{}.{}-or-later", "affero", f"{_AGPL} {_VERSION_NUMBER}{_OR_LATER}"),
    ("agpl-{}.{}", "affero", f"{_AGPL} {_VERSION_NUMBER}"),
    ("agpl-{}.{}", "agpl", f"agpl {_VERSION_NUMBER}"),
    ("agpl-3.0", "agplv3 agpl3", "agplv?3"),
    ("lgpl-{}.{}-or-later", "lesser library", f"{_LGPL} {_VERSION_NUMBER}{_OR_LATER}"),
    ("lgpl-{}.{}", "lesser library", f"{_LGPL} {_VERSION_NUMBER}"),
    ("lgpl-{}.{}", "lgpl", f"lgpl {_VERSION_NUMBER}"),
    ("lgpl-{}.{}", "lgplv2 lgplv3 lgpl2 lgpl3", "lgplv?([23])(?: ([01]))?"),
    ("gpl-{}.{}-or-later", "general", f"{_GPL} {_VERSION_NUMBER}{_OR_LATER}"),
    ("gpl-{}.{}", "general", f"{_GPL} {_VERSION_NUMBER}"),
    ("gpl-{}.0", "gnu", f"version ([123]) of the gnu general {_PUBLIC}"),
    ("gpl-{}.{}-or-later", "gpl", f"gpl {_VERSION_NUMBER}{_OR_LATER}"),
    ("gpl-{}.{}", "gpl", f"gpl {_VERSION_NUMBER}"),
    ("gpl-{}.0-or-later", "gplv2 gplv3 gpl2 gpl3", f"gplv?([23]){_OR_LATER}"),
    ("gpl-{}.0", "gplv2 gplv3 gpl2 gpl3", "gplv?([23])"),
    (
        "gfdl-{}.{}",
        "documentation gfdl",
        f"(?:gfdl|free documentation {_LICENSE}) {_VERSION_NUMBER}",
    ),
    ("apache-{}.{}", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_NUMBER}"),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?|under (?:the )?apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("cc-by-{}.{}", "cc attribution", f"(?:cc by|{_CC} attribution) {_VERSION_NUMBER}"),
    ("cc-by-sa-{}.{}", "cc attribution", f"(?:cc by sa|{_BY} {_SA}) {_VERSION_NUMBER}"),
    ("cc-by-nc-{}.{}", "nc attribution", f"(?:cc by nc|{_BY} {_NC}) {_VERSION_NUMBER}"),
    ("cc-by-nd-{}.{}", "cc attribution", f"(?:cc by nd|{_BY} {_ND}) {_VERSION_NUMBER}"),
    (
        "cc-by-nc-sa-{}.{}",
        "nc attribution",
        f"(?:cc by nc sa|{_BY} {_NC} {_SA}) {_VERSION_NUMBER}",
    ),
    (
        "cc-by-nc-nd-{}.{}",
        "nc attribution",
        f"(?:cc by nc nd|{_BY} {_NC} {_ND}) {_VERSION_NUMBER}",
    ),
    ("mpl-{}.{}", "mozilla mpl", f"(?:mpl|mozilla {_PUBLIC}) {_VERSION_NUMBER}"),
    ("epl-{}.{}", "eclipse", f"eclipse {_PUBLIC} {_VERSION_NUMBER}"),
    (
        "eupl-{}.{}",
        "eupl union",
        f"(?:eupl|european union {_PUBLIC}) {_VERSION_NUMBER}",
    ),
    (
        "cddl-{}.{}",
        "cddl distribution",
        f"(?:cddl|common development and distribution {_LICENSE}) {_VERSION_NUMBER}",
    ),
    ("cecill-{}.{}", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_NUMBER}"),
    ("artistic-{}.{}", "artistic", f"artistic {_LICENSE} {_VERSION_NUMBER}"),
    ("afl-{}.{}", "academic", f"academic free {_LICENSE} {_VERSION_NUMBER}"),
    ("osl-{}.{}", "software", f"open software {_LICENSE} {_VERSION_NUMBER}"),
    ("ecl-{}.{}", "educational", f"educational community {_LICENSE} {_VERSION_NUMBER}"),
    ("apsl-{}.{}", "apple", f"apple public source {_LICENSE} {_VERSION_NUMBER}"),
    ("zpl-{}.{}", "zope", f"zope {_PUBLIC} (?:zpl )?{_VERSION_NUMBER}"),
    (
        "lppl-{}.{}",
        "latex",
        f"latex project {_PUBLIC} (?:either )?{_VERSION_NUMBER}[a-c]?",
    ),
    ("ofl-{}.{}", "font", f"open font {_LICENSE} {_VERSION_NUMBER}"),
    ("ogl-uk-{}.{}", "government", f"open government licence {_VERSION_NUMBER}"),
    ("elastic-{}.{}", "elastic", f"elastic {_LICENSE} {_VERSION_NUMBER}"),
)

_WORDINGS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "isc",
        "fee",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or"
        " without fee",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "public-domain",
        "domain",
        "(?:released?|placed?|dedicated?)(?: this work| it)? (?:in|into|to) the public domain",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (?:u s|us|united states) (?:federal )?government",
    ),
    ("no-known-copyright", "restrictions", "no known copyright restrictions"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "no-reproduction",
        "reproduced",
        "no part of this [a-z]+ may be (?:used or |copied or )?reproduced",
    ),
    (
        "no-reproduction",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|use)(?: [a-z]+){0,8} prohibited",
    ),
    (
        "no-reproduction",
        "interdite",
        "(?:toute )?reproduction (?:est |même partielle est )?interdite",
    ),
    ("no-reproduction", "prohibida", "prohibida (?:su|la) reproducción"),
    (
        "no-reproduction",
        "nachdruck",
        "nachdruck (?:verboten|(?:auch auszugsweise )?nur mit genehmigung)",
    ),
    (
        "by-permission",
        "permission",
        "(?:reprinted|reproduced|republished) (?:with|by) (?:kind )?permission",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-text-mining",
        "mining",
        "(?:reserved including (?:those|rights)|may not be used) for text and data mining",
    ),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|artificial intelligence)",
    ),
)

_LINKS = (
    (
        "cc-by-{}.{}",
        "creativecommons",
        "creativecommons org licenses by ([1-4]) ([05])",
    ),
    (
        "cc-by-sa-{}.{}",
        "creativecommons",
        "creativecommons org licenses by sa ([1-4]) ([05])",
    ),
    (
        "cc-by-nc-{}.{}",
        "creativecommons",
        "creativecommons org licenses by nc ([1-4]) ([05])",
    ),
    (
        "cc-by-nd-{}.{}",
        "creativecommons",
        "creativecommons org licenses by nd ([1-4]) ([05])",
    ),
    (
        "cc-by-nc-sa-{}.{}",
        "creativecommons",
        "creativecommons org licenses by nc sa ([1-4]) ([05])",
    ),
    (
        "cc-by-nc-nd-{}.{}",
        "creativecommons",
        "creativecommons org licenses by nc nd ([1-4]) ([05])",
    ),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-{}.{}", "apache", "apache org licenses license ([12]) ([01])"),
    ("gpl-{}.0", "gpl", "gnu org licenses (?:old licenses )?gpl ([123]) 0"),
    ("lgpl-{}.{}", "lgpl", "gnu org licenses (?:old licenses )?lgpl ([23]) ([01])"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-{}-clause", "opensource", "opensource org licenses? bsd ([23]) clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-{}.{}", "mozilla", "mozilla org (?:en us )?mpl ([12]) ([01])"),
    ("epl-{}.0", "eclipse", "eclipse org legal epl v?([12]) ?0"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
)

_TAGS = (
    (
        "{}-{}.{}-or-later",
        "spdx",
        f"{_SPDX} (gpl|lgpl|agpl|gfdl) ([1-3]) ([0-3]) or later",
    ),
    ("{}-{}.{}", "spdx", f"{_SPDX} ([a-z][a-z0-9]*) ([0-9]) ([0-9])"),
    ("bsd-{}-clause", "spdx", f"{_SPDX} bsd ([1-4]) clause"),
    ("cc-by-{}.{}", "spdx", f"{_SPDX} cc by ([1-4]) ([05])"),
    ("cc-by-{}-{}.{}", "spdx", f"{_SPDX} cc by (sa|nc|nd) ([1-4]) ([05])"),
    ("cc-by-nc-{}-{}.{}", "spdx", f"{_SPDX} cc by nc (sa|nd) ([1-4]) ([05])"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("{}", "spdx", f"{_SPDX} (mit|isc|zlib|unlicense|0bsd|x11|ncsa|wtfpl|postgresql)"),
)

_TIERS = (
    (FAMILY, BASE_PHRASES),
    (FAMILY, _FAMILIES),
    (NAME, _NAMES),
    (VERSION, _VERSIONS),
    (WORDING, _WORDINGS),
    (LINK, _LINKS),
    (TAG, _TAGS),
)

# The base phrases come first, so their detections are those with ``rule < len(BASE_PHRASES)``.
RULES = tuple(
    Rule(priority, *signature)
    for priority, signatures in _TIERS
    for signature in signatures
)
