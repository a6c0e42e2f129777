"""Detect licence statements by sentence matching (German et al., 2010), using only Spark built-ins.

Each text is split into sentences. Those that contain a legal keyword are normalised and mapped to
known sentence IDs. The ID sequence is then matched against ordered rules, each of which consumes
the sentences it matches. This prevents a three-clause licence from also being reported as its
two-clause variant.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from feedlens.llm.steps import select_id_and_text

# Sentence ID for a licence grant that matches no other pattern.
UNKNOWN = "unknown"

# Placeholder for unmatched sentences in the ID sequence, so that rules can require adjacency.
_UNMATCHED_SENTENCE_ID = "-"

# A sentence must contain one of these keywords to count as part of a licence.
_LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "redistribut",
    "permission",
    "public domain",
    "creative commons",
    "under",
)

# A sentence ends at terminal punctuation or a line break, unless the line is wrapped, i.e. the
# next line starts in lower case, optionally after a comment marker.
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n(?![ \t#*/;%>-]*+\p{Ll})"

# Map equivalent spellings to a canonical form. Expects a lower-cased, single-spaced sentence.
_NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"\b(version|ver|v) ?(?=\d)", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(gnu )?(lesser|library) general public license|\bgnu lgpl", "lgpl"),
    (r"\b(gnu )?affero general public license|\bgnu agpl", "agpl"),
    (r"\b(gnu )?general public license|\bgnu gpl", "gpl"),
    (r"\bmozilla public license", "mpl"),
    (r"\bcreative commons( cc)?", "cc"),
    (r"(?<=cc )attribution", "by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(ative)?s", "nd"),
)

_GRANT_PATTERN = (
    r"(\b(licensed|released|distributed|available|published|provided|modify it) under"
    r"( the terms of)?|subject to the terms of|^(spdx )?license( identifier)?)( the| an?)? "
)
_FSF_CLAUSE_PATTERN = r"( as published by the free software foundation)?( either)?"

# Patterns for the normalised wording of known licences, keyed by sentence ID. A sentence gets
# the ID of the first pattern that matches.
SENTENCE_PATTERNS = {
    "apache_2": rf"{_GRANT_PATTERN}apache( software)?( license)? 2\b",
    "mit": rf"{_GRANT_PATTERN}mit\b",
    "isc": rf"{_GRANT_PATTERN}isc\b",
    "bsd_3": rf"{_GRANT_PATTERN}(bsd 3 clause|3 clause bsd)",
    "bsd_2": rf"{_GRANT_PATTERN}(bsd 2 clause|2 clause bsd)",
    "mpl_2": rf"{_GRANT_PATTERN}mpl 2\b",
    "agpl_3": rf"{_GRANT_PATTERN}agpl{_FSF_CLAUSE_PATTERN} 3\b",
    "lgpl_3": rf"{_GRANT_PATTERN}lgpl{_FSF_CLAUSE_PATTERN} 3\b",
    "lgpl_2_1": rf"{_GRANT_PATTERN}lgpl{_FSF_CLAUSE_PATTERN} 2 1\b",
    "gpl_3": rf"{_GRANT_PATTERN}gpl{_FSF_CLAUSE_PATTERN} 3\b",
    "gpl_2": rf"{_GRANT_PATTERN}gpl{_FSF_CLAUSE_PATTERN} 2\b",
    "cc_by_nc_nd_4": rf"{_GRANT_PATTERN}cc by nc nd 4\b",
    "cc_by_nc_sa_4": rf"{_GRANT_PATTERN}cc by nc sa 4\b",
    "cc_by_nc_4": rf"{_GRANT_PATTERN}cc by nc 4\b",
    "cc_by_nd_4": rf"{_GRANT_PATTERN}cc by nd 4\b",
    "cc_by_sa_4": rf"{_GRANT_PATTERN}cc by sa 4\b",
    "cc_by_sa_3": rf"{_GRANT_PATTERN}cc by sa 3\b",
    "cc_by_4": rf"{_GRANT_PATTERN}cc by 4\b",
    "cc_0": rf"{_GRANT_PATTERN}cc ?(0|zero)\b",
    "unencumbered": r"this is free and unencumbered software released into the public domain",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and( or)? distribute this software for any",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"^redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"^redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": r"be used to endorse or promote products derived from this software",
    "rights_reserved": r"\ball rights reserved$",
    UNKNOWN: rf"\blicensed under|{_GRANT_PATTERN}.*\b(license|[al]?gpl|cc by)\b|^spdx license identifier",
}

_NEGATION_PATTERN = r"\b(not|never|no longer|isn t) (\w+ )?(licensed|released|distributed|available) under"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence matching rule. `sentences` is a regex over sentence IDs joined by single spaces."""

    license: str
    category: str
    sentences: str


# The first clause follows a colon, so it may be part of the grant sentence.
_BSD_TWO_CLAUSE_PATTERN = "bsd_grant( bsd_source)? bsd_binary"

RULES = (
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_TWO_CLAUSE_PATTERN} bsd_endorse|bsd_3"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_TWO_CLAUSE_PATTERN}|bsd_2"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice|mit"),
    LicenseRule("MIT-0", "permissive", "mit_grant"),
    LicenseRule("ISC", "permissive", "isc_grant|isc"),
    LicenseRule("Apache-2.0", "permissive", "apache_2"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_2"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl_3"),
    LicenseRule("LGPL-3.0", "copyleft", "lgpl_3"),
    LicenseRule("LGPL-2.1", "copyleft", "lgpl_2_1"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_3"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_2"),
    LicenseRule("CC-BY-NC-ND-4.0", "restricted", "cc_by_nc_nd_4"),
    LicenseRule("CC-BY-NC-SA-4.0", "restricted", "cc_by_nc_sa_4"),
    LicenseRule("CC-BY-NC-4.0", "restricted", "cc_by_nc_4"),
    LicenseRule("CC-BY-ND-4.0", "restricted", "cc_by_nd_4"),
    LicenseRule("CC-BY-SA-4.0", "copyleft", "cc_by_sa_4"),
    LicenseRule("CC-BY-SA-3.0", "copyleft", "cc_by_sa_3"),
    LicenseRule("CC-BY-4.0", "permissive", "cc_by_4"),
    LicenseRule("CC0-1.0", "public_domain", "cc_0"),
    LicenseRule("Unlicense", "public_domain", "unencumbered"),
    LicenseRule("Unknown", "unknown", f"{UNKNOWN}|bsd_grant"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = _LEGAL_KEYWORDS,
) -> DataFrame:
    """Return `doc_id`, `licenses`, `category` and `sentence_ids` for each row of `docs`.

    `licenses` are in rule order, `sentence_ids` are in text order, and `category` is the most
    restrictive one matched. "All rights reserved" directly before a licence is treated as part of
    that licence. Sentences that only mention or negate a licence are ignored. A text that is null
    or has no licence statement gets empty lists and the category `none`. Requires no shuffle.
    """

    def get_sentence_id(sentence: Column) -> Column:
        # Bind the normalised text via a single-element array so that it is computed only once.
        normalised = array(_normalise_sentence(sentence))
        classified = transform(
            normalised, lambda text: _classify_sentence(text, sentence_patterns)
        )
        return when(_contains_any(sentence, keywords), classified[0]).otherwise(
            _UNMATCHED_SENTENCE_ID
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(
            state.rest, rule.pattern, lit(_UNMATCHED_SENTENCE_ID)
        )
        matched_rules = when(
            remaining != state.rest, array_append(state.found, rule.number)
        )
        return struct(
            remaining.alias("rest"), coalesce(matched_rules, state.found).alias("found")
        )

    # Drop fragments that contain no word, such as clause numbers.
    sentences = F.filter(
        split("text", _SENTENCE_END_PATTERN), lambda part: part.rlike(r"\p{L}{2}")
    )
    sentence_ids = when(
        _contains_any(col("text"), keywords), transform(sentences, get_sentence_id)
    )
    indexed_rules = [
        struct(
            lit(index).alias("number"),
            lit(rf"(?<!\S)(rights_reserved )?({rule.sentences})(?!\S)").alias(
                "pattern"
            ),
        )
        for index, rule in enumerate(rules)
    ]
    empty_array = array().cast("array<int>")
    initial_state = struct(
        array_join("ids", " ").alias("rest"), empty_array.alias("found")
    )
    known_ids = array_remove("ids", _UNMATCHED_SENTENCE_ID)
    matches = aggregate(array(*indexed_rules), initial_state, apply_rule).found
    matched_rules = when(size(known_ids) > 0, matches).otherwise(empty_array)
    license_names = lit([rule.license for rule in rules])
    category_ranks = lit([CATEGORIES.index(rule.category) for rule in rules])
    max_rank = array_max(transform("found", lambda index: category_ranks[index]))
    return (
        select_id_and_text(docs)
        .select("doc_id", coalesce(sentence_ids, array()).alias("ids"))
        .select("doc_id", known_ids.alias("sentence_ids"), matched_rules.alias("found"))
        .select(
            "doc_id",
            transform("found", lambda index: license_names[index]).alias("licenses"),
            coalesce(get(lit(list(CATEGORIES)), max_rank), lit("none")).alias(
                "category"
            ),
            "sentence_ids",
        )
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return lower(text).rlike(
        "|".join(keyword.replace(" ", r"\W+") for keyword in keywords)
    )


def _normalise_sentence(sentence: Column) -> Column:
    text = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in _NORMALISATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def _classify_sentence(
    normalised: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    sentence_id = when(normalised.rlike(_NEGATION_PATTERN), _UNMATCHED_SENTENCE_ID)
    for name, pattern in sentence_patterns.items():
        sentence_id = sentence_id.when(normalised.rlike(pattern), name)
    return sentence_id.otherwise(_UNMATCHED_SENTENCE_ID)
