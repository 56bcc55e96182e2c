"""Sentence patterns for licence texts and notices, and the rules that map them to licences.

Patterns are matched against normalised sentences: lower-case letters and digits, with everything
else collapsed to single spaces and "licence" spelled "license". Licences use their SPDX names.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A sequence of sentence ids that identifies a licence. A ``?`` suffix marks an optional id."""

    licence: str
    terms: str
    sentences: str


# Case-insensitive prefilter. Every sentence a rule requires contains one of these keywords, so
# other sentences skip pattern matching.
KEYWORDS = (
    "advertising",
    "domain",
    "governed",
    "licen",
    "permission",
    "redistribution",
    "reserved",
    "terms",
    "under",
    "warrant",
)

_LICENSED_UNDER = (
    r"(?:\b(?:licensed|released|distributed|available|published|provided|shared|modify it) under"
    r"|\bsubject to the terms of|\bgoverned by|\bspdx license identifier|^license)\b.{0,120}?\b"
)
_GPL = r"(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)"
_VERSION_GAP = r"\D{0,80}"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_SA = r"(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"

# A negation overrides all other pattern matches in the same sentence.
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:licensed|released|distributed|available|published) under\b"

# Patterns by sentence id: licence text wording first, then notices that reference a licence.
SENTENCE_PATTERNS = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "as_is": r"software is provided\b.{0,80}\bas is\b.{0,80}\bwarrant",
    "bsd_grant": r"redistribution and use in source and binary forms\b.{0,60}\bare permitted",
    "bsd_source": r"redistributions of source code must retain the",
    "bsd_binary": r"redistributions in binary form must reproduce the",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"to endorse or promote products derived from\b.{0,60}\bpermission",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "mit_notice": _LICENSED_UNDER + r"mit\b",
    "isc_notice": _LICENSED_UNDER + r"isc\b",
    "bsd2_notice": _LICENSED_UNDER + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd3_notice": _LICENSED_UNDER
    + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
    "apache2_notice": _LICENSED_UNDER + r"apache (?:license )?(?:version |v ?)?2\b",
    "mpl2_notice": _LICENSED_UNDER
    + r"(?:mozilla public license|mpl) (?:version |v ?)?2\b",
    "agpl_notice": _LICENSED_UNDER + r"(?:affero general public license|agpl)",
    "lgpl_notice": _LICENSED_UNDER + _LGPL,
    "lgpl_version2": _LGPL + _VERSION_GAP + r"2 1\b",
    "lgpl_version3": _LGPL + _VERSION_GAP + r"3\b",
    "gpl_notice": _LICENSED_UNDER + _GPL,
    "gpl_version2": r"\b" + _GPL + _VERSION_GAP + r"2\b",
    "gpl_version3": r"\b" + _GPL + _VERSION_GAP + r"3\b",
    "or_later": r"(?:public license|gpl).{0,120}\bor (?:at your option )?(?:any )?later\b",
    "cc0_notice": _LICENSED_UNDER + r"(?:cc0|creative commons zero)\b",
    "cc_by_notice": _LICENSED_UNDER + _CC_BY + r"\b",
    "cc_non_commercial": rf"\b{_CC_BY} {_NC}\b",
    "cc_share_alike": rf"\b{_CC_BY} (?:{_NC} )?{_SA}\b",
    "cc_no_derivatives": rf"\b{_CC_BY} (?:{_NC} )?{_ND}\b",
    "cc_version3": rf"\b{_CC_BY}\D{{0,40}}3 0\b",
    "cc_version4": rf"\b{_CC_BY}\D{{0,40}}4 0\b",
    "public_domain": r"\b(?:dedicated to|released into|placed in|work is in) the public domain\b",
    "rights_reserved": r"\ball rights reserved\b",
}

# Licence categories, ordered from most to least restrictive.
LICENCE_TERMS = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
)

_CC_VARIANTS = (
    ("CC-BY-NC-ND", "non-commercial", "cc_non_commercial cc_no_derivatives"),
    ("CC-BY-NC-SA", "non-commercial", "cc_non_commercial cc_share_alike"),
    ("CC-BY-NC", "non-commercial", "cc_non_commercial"),
    ("CC-BY-ND", "no-derivatives", "cc_no_derivatives"),
    ("CC-BY-SA", "copyleft", "cc_share_alike"),
    ("CC-BY", "permissive", ""),
)
_CC_VERSIONS = {"-4.0": "cc_version4", "-3.0": "cc_version3", "": ""}
_BSD_BASE_SENTENCES = "rights_reserved? bsd_grant bsd_source bsd_binary"

# A rule consumes the sentences it matches, so longer rules must precede the rules they contain.
# Licence texts often start with "All rights reserved", which must not count as a separate licence.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_SENTENCES} bsd_advertising bsd_endorsement as_is?",
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", f"{_BSD_BASE_SENTENCES} bsd_endorsement as_is?"
    ),
    LicenceRule("BSD-2-Clause", "permissive", f"{_BSD_BASE_SENTENCES} as_is?"),
    LicenceRule("BSD-3-Clause", "permissive", "rights_reserved? bsd3_notice"),
    LicenceRule("BSD-2-Clause", "permissive", "rights_reserved? bsd2_notice"),
    LicenceRule("MIT", "permissive", "rights_reserved? mit_grant mit_condition as_is?"),
    LicenceRule("MIT", "permissive", "rights_reserved? mit_notice"),
    LicenceRule("ISC", "permissive", "rights_reserved? isc_grant as_is"),
    LicenceRule("ISC", "permissive", "rights_reserved? isc_notice"),
    LicenceRule("Apache-2.0", "permissive", "rights_reserved? apache2_notice"),
    LicenceRule("MPL-2.0", "copyleft", "rights_reserved? mpl2_notice"),
    LicenceRule("AGPL-3.0-or-later", "copyleft", "agpl_notice or_later"),
    LicenceRule("AGPL-3.0-only", "copyleft", "agpl_notice"),
    LicenceRule("LGPL-3.0-or-later", "copyleft", "lgpl_notice lgpl_version3 or_later"),
    LicenceRule("LGPL-3.0-only", "copyleft", "lgpl_notice lgpl_version3"),
    LicenceRule("LGPL-2.1-or-later", "copyleft", "lgpl_notice lgpl_version2 or_later"),
    LicenceRule("LGPL-2.1-only", "copyleft", "lgpl_notice lgpl_version2"),
    LicenceRule("LGPL", "copyleft", "lgpl_notice"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "gpl_notice gpl_version3 or_later"),
    LicenceRule("GPL-3.0-only", "copyleft", "gpl_notice gpl_version3"),
    LicenceRule("GPL-2.0-or-later", "copyleft", "gpl_notice gpl_version2 or_later"),
    LicenceRule("GPL-2.0-only", "copyleft", "gpl_notice gpl_version2"),
    LicenceRule("GPL", "copyleft", "gpl_notice"),
    *(
        LicenceRule(variant + suffix, terms, f"cc_by_notice {conditions} {version}")
        for variant, terms, conditions in _CC_VARIANTS
        for suffix, version in _CC_VERSIONS.items()
    ),
    LicenceRule("CC0-1.0", "permissive", "cc0_notice public_domain?"),
    LicenceRule("Unlicense", "permissive", "unlicense_grant public_domain"),
    LicenceRule("Public-Domain", "permissive", "public_domain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
