"""Licence detection rules: sentence patterns from common licence notices and their expected order."""

from __future__ import annotations

from typing import NamedTuple

# Prefilter for licensing sentences. Every sentence of a notice contains one of these stems in any spelling
# variant; a bare "or later" is only a clause and needs an accompanying stem. The stems are matched against
# raw text, so each space is expanded to match anything that normalisation collapses into a space.
LEGAL_STEMS = (
    "licen[cs]|copyright|©|rights|permission|warrant|redistribut|public domain|creative(?: )?commons"
    "|cc(?: )?by|cc0|gpl(?<=(?<![a-z0-9])[al]?gpl)|bsd|endorse or promote products"
    "|advertising materials mentioning|includes software developed by|commons clause"
    "|your option (?:any )?later|(?:under (?:the terms (?:and conditions )?of )?(?:the |an? )?"
    "|subject to the terms of the )(?:mit|isc|mpl|apache)(?![a-z0-9])"
).replace(" ", r"[\W_]++")

# A sentence containing one of these stems may restrict the grant in a neighbouring licensing sentence.
RESTRICTION_STEMS = (
    "commercial|(?:may|must|shall|do) not|cannot|not to be|prohibited|forbidden|allowed|permitted|only"
    "|proprietary|(?:released|distributed|published|offered) under|don t|banned|training|not for|must pay"
    "|consent|approval"
).replace(" ", r"[\W_]++")

# Map equivalent spellings to a canonical form, after a sentence is reduced to lowercase words and numbers.
NORMALISATION_RULES = {
    "licenc": "licens",
    r"\b(?:released|distributed|published|provided|available|offered) under\b": "licensed under",
    r"\bunder (?:the terms (?:and conditions )?of )?(?:the |an? )?": "under ",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\b(?:gnu )?([al]?gpl)v?(?=\d|\b) ?": "$1 ",
    r"\b(?:as published by the free software foundation )?(?:either )?(?:version |v ?)(?=\d)": "",
    r"\bcreative commons attribution\b": "cc by",
    r"\bnon commercial": "noncommercial",
    r"\bcc by noncommercial\b": "cc by nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

# Licence names that are also common words or abbreviations only match after one of these words.
_LICENSE_LIST_LOOKBEHIND = (
    r"(?<=\b(?:under|license|identifier|the|and|or|either|both|0) )"
)

# Licences that a single sentence can grant by name, mapped to (category, normalised name pattern).
# Ordered from most to least restrictive.
NAMED_LICENSES = {
    "CC-BY-NC-ND-4.0": ("noncommercial", "cc by nc nd 4"),
    "CC-BY-NC-SA-4.0": ("noncommercial", "cc by nc sa 4"),
    "CC-BY-NC-4.0": ("noncommercial", "cc by nc 4"),
    "CC-BY-ND-4.0": ("no_derivatives", "cc by nd 4"),
    "AGPL-3.0": ("copyleft", "agpl 3"),
    "GPL-3.0": ("copyleft", "gpl 3"),
    "GPL-2.0": ("copyleft", "gpl 2"),
    "CC-BY-SA-4.0": ("copyleft", "cc by sa 4"),
    "CC-BY-SA-3.0": ("copyleft", "cc by sa 3"),
    "LGPL-3.0": ("weak_copyleft", "lgpl 3"),
    "LGPL-2.1": ("weak_copyleft", "lgpl 2 1"),
    "MPL-2.0": ("weak_copyleft", "(?:mpl|mozilla public license) 2"),
    "Apache-2.0": ("permissive", "apache (?:software )?(?:license )?2"),
    "CC-BY-4.0": ("permissive", "cc by 4"),
    "CC-BY-3.0": ("permissive", "cc by 3"),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "MIT": ("permissive", f"{_LICENSE_LIST_LOOKBEHIND}mit"),
    "ISC": ("permissive", f"{_LICENSE_LIST_LOOKBEHIND}isc"),
    "CC0-1.0": ("public_domain", "cc0"),
    "Unlicense": ("public_domain", "unlicense"),
}

GRANT_PREFIX = "grants_"

_WORD = "(?: [a-z0-9]++)"
_NEGATION = "not|never|cannot|[a-z]{1,5}n t|neither|nor|none|nothing"
_LIST_START = r"(?: (?:either|both|of|the)\b)*+"
_GRANT = (
    "(?:licensed under|modify it under|subject to the terms of the|license(?: identifier)?)"
    f"{_LIST_START} (?:{'|'.join(pattern for _, pattern in NAMED_LICENSES.values())})"
)
# These words mark the following grant as past, future, hypothetical or about something else.
_NOT_IN_FORCE = "formerly|previously|used to be|will be|would|if|whether|unlike|rather than|instead of"
_DENIAL = f"(?:{_NEGATION}|no (?:longer|part|portion|file|code)s?|{_NOT_IN_FORCE}){_WORD}{{0,6}}? {_GRANT}"

# A sentence that matches this pattern grants every licence that it names.
GRANT_PATTERN = rf"^(?!.*\b{_DENIAL}\b).*\b{_GRANT}\b"

# Placeholder substituted for a matched licence name so that later patterns can refer to it.
NAME_PLACEHOLDER = "NAME"

_FORBIDDEN = "(?:prohibited|forbidden|banned|disallowed|not (?:allowed|permitted))"
_TERMINATED = "(?:revoked|withdrawn|rescinded|expire[sd]|no longer)"

# Sentence ids mapped to patterns searched for in normalised sentences. Each pattern consumes the words
# it matches, so order matters: standard notices first, then licence names, then warnings.
SENTENCE_PATTERNS = {
    "denies_grant": _DENIAL,
    "copyright": r"copyright (?:c )?\d{4}",
    "all_rights_reserved": "all rights reserved",
    "or_later": "or (?:at your option )?(?:any later version|later)",
    "gnu_no_warranty": "in the hope that it will be useful but without any warranty",
    "gnu_see_details": "see the [al]?gpl for more details",
    "gnu_copy": "you should have received a copy of the [al]?gpl",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "on an as is basis without warranties or conditions of any kind",
    "apache_see_details": "see the license for the specific language governing permissions",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc_as_is": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_acknowledgement": "this product includes software developed by",
    "bsd_no_endorsement": "may (?:not )?be used to endorse or promote products derived from this software",
    "bsd_as_is": "as is and any express(?:ed)? or implied warranties",
    "unencumbered": "free and unencumbered software released into the public domain",
    "any_purpose": "for any purpose commercial or noncommercial",
    "no_liability": f"in no event shall{_WORD}{{1,8}}? be liable",
    "see_license_file": f"see{_WORD}{{0,3}}? license(?: txt| md)? (?:file|for (?:more )?details)",
    **{
        f"{GRANT_PREFIX}{name}": pattern
        for name, (_, pattern) in NAMED_LICENSES.items()
    },
    f"{GRANT_PREFIX}GPL": "[al]?gpl",
    "commons_clause": "commons clause",
    "no_commercial_use": (
        f"noncommercial(?:ly)?|cc by nc|(?:{_NEGATION}|no){_WORD}{{0,8}}? commercial(?:ly)?"
        f"|commercial{_WORD}{{1,5}}? (?:{_FORBIDDEN}|requires?)"
    ),
    "restricts_use": (
        "(?:may|must|shall) not (?:be )?(?:used?|(?:re)?s(?:ell|old)|cop(?:y|ied)|modif(?:y|ied)"
        "|(?:re)?distributed?|reproduced?)|no (?:license|permission|rights?) (?:is|are) (?:given|granted)"
        f"|(?:do not|don t|{_FORBIDDEN} to) (?:copy|(?:re)?distribute|(?:re)?sell|use for)"
        "|may (?:only be used|be used only) (?:for|by)|not for (?:resale|(?:re)?distribution)"
        f"|no (?:ai|machine learning|model) training|must pay{_WORD}{{0,4}}? (?:fees?|royalt(?:y|ies))"
        f"|requires?{_WORD}{{0,3}}? written (?:consent|approval|permission)"
        "|(?:cannot|not to) be (?:(?:re)?distributed|(?:re)?sold|used for)"
        f"|(?:use|(?:re)?distribution|copying|reproduction|training){_WORD}{{0,9}}? {_FORBIDDEN}"
        "|(?:personal|research|academic|educational|evaluation|internal) (?:use|purposes) only"
        "|proprietary and confidential|(?:is|are|remains?) proprietary"
    ),
    "unknown_grant": f"(?:licensed under|license identifier){_LIST_START}(?! license\\b){_WORD}",
    "partial_grant": (
        "(?:only|portions?|parts|except(?! (?:where|as) otherwise)|excluding|apart from|other than)"
        f"(?={_WORD}{{0,12}}+ ID[0-9]++{NAME_PLACEHOLDER})"
    ),
    # A licence name followed by a condition or by an unrecognised licence.
    "qualifies_grant": (
        f"(?<={NAME_PLACEHOLDER})(?: (?:0|licenses?|international|unported|universal))*+ "
        f"(?:(?:and|or)(?: (?:and|or|the|an?|under|also|at your option)\\b)*+{_WORD}"
        "|with|except|excluding|but|plus|unless|provided|if|subject|as long"
        "|(?:only |solely )?for(?! (?:more )?(?:details|information))|only (?:if|when))"
        f"|(?<={NAME_PLACEHOLDER}){_WORD}{{0,8}}? "
        f"(?:{_NEGATION}|{_TERMINATED}|until|on (?:the )?condition|(?:applies|covers) only|only (?:applies|covers))"
    ),
    "ends_grant": f"(?:license|permission){_WORD}{{0,3}}? {_TERMINATED}",
}

# If any of these ids is not consumed by a rule, the text cannot be assumed free to use.
AMBIGUOUS_SENTENCE_IDS = (
    "denies_grant",
    "partial_grant",
    "qualifies_grant",
    "ends_grant",
    "unknown_grant",
    "mit_permission",
    "isc_permission",
    "bsd_permission",
)
FREE_CATEGORIES = ("permissive", "public_domain")


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it. Ids ending in "?" are optional."""

    license: str
    category: str
    sentences: str


_GNU_NOTICE = "gnu_no_warranty? gnu_see_details? gnu_copy?"


def _build_named_license_rules(name: str, category: str) -> list[LicenseRule]:
    grant_id = f"{GRANT_PREFIX}{name}"
    if "GPL" not in name:
        return [LicenseRule(name, category, grant_id)]
    return [
        LicenseRule(f"{name}-or-later", category, f"{grant_id} or_later {_GNU_NOTICE}"),
        LicenseRule(f"{name}-only", category, f"{grant_id} {_GNU_NOTICE}"),
    ]


_NAMED_RULES = [
    rule
    for name, (category, _) in NAMED_LICENSES.items()
    for rule in _build_named_license_rules(name, category)
]
_BSD_START = "all_rights_reserved? bsd_permission bsd_source bsd_binary"

# Each rule consumes the sentences it matches, and the first matching rule determines the primary licence.
RULES = (
    LicenseRule("Commons-Clause", "noncommercial", "commons_clause"),
    *(rule for rule in _NAMED_RULES if rule.category == "noncommercial"),
    LicenseRule("Noncommercial-Terms", "noncommercial", "no_commercial_use"),
    LicenseRule("Restricted-Terms", "restricted", "restricts_use"),
    *(
        rule
        for rule in _NAMED_RULES
        if rule.category not in ("noncommercial", *FREE_CATEGORIES)
    ),
    LicenseRule("GPL-Family", "copyleft", f"{GRANT_PREFIX}GPL"),
    LicenseRule(
        "BSD-4-Clause",
        "advertising_clause",
        f"{_BSD_START} bsd_advertising bsd_acknowledgement? bsd_no_endorsement bsd_as_is",
    ),
    *(rule for rule in _NAMED_RULES if rule.category in FREE_CATEGORIES),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_START} bsd_no_endorsement bsd_as_is"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_START} bsd_as_is"),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice mit_as_is"),
    LicenseRule("ISC", "permissive", "isc_permission isc_as_is"),
    LicenseRule("Unlicense", "public_domain", "unencumbered"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
)
