"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, each normalised sentence is mapped to the ids of the licence
patterns it matches, and the resulting id sequence is matched against ordered rules.
Everything runs as column expressions in a single pass, without a shuffle.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from fevertrace.llm.columns import let, with_struct_fields
from fevertrace.llm.licence_rules import (
    NEGATION_PATTERN,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENCE_TERMS,
    LicenceRule,
)

# A single newline does not end a sentence: licence texts are hard-wrapped, often inside comments.
SENTENCE_END_PATTERN = r"(?<!\bv)[.!?]\s|\n[ \t\r#*/;-]*+\n"
LEGAL_WORDING_PATTERN = (
    r"\b(?:licensed? (?:under|to|agreement)|terms of (?:the|this) license)\b"
)
# Sentence ids for negations, legal wording that is not in the catalogue, and all other text.
DENIED = "denied"
UNKNOWN = "unknown"
PROSE = "prose"
UNSTATED = "unstated"


@dataclass(frozen=True)
class LicenceCatalogue:
    """Patterns by sentence id, ordered rules, and the keywords used to prefilter sentences."""

    sentences: Mapping[str, str]
    rules: Sequence[LicenceRule]
    keywords: Sequence[str]


COMMON_LICENCES = LicenceCatalogue(SENTENCE_PATTERNS, RULES, KEYWORDS)


def scan_licences(
    docs: DataFrame, catalogue: LicenceCatalogue = COMMON_LICENCES
) -> DataFrame:
    """Annotate documents with the licences detected in their ``text``.

    ``sentence_ids`` lists the recognised sentences in order. ``licences`` lists the distinct
    matched licences in order of appearance. Other prose between a rule's sentences breaks the
    match, and if two rules match the same sentences, the earlier takes precedence. ``terms`` is the
    most restrictive category among the matches, ``unknown`` if there is licence wording but no rule
    matches, or ``unstated`` if there is no licence wording.

    Texts are scanned in full, regardless of length. Null or empty texts get empty lists and
    ``unstated``. Duplicate rows get identical results, and empty input returns no rows.
    """
    return with_struct_fields(docs, _detect_licences(catalogue))


def filter_by_licence_terms(
    docs: DataFrame,
    terms: Collection[str],
    catalogue: LicenceCatalogue = COMMON_LICENCES,
) -> DataFrame:
    """Return the documents that ``scan_licences`` classifies as one of ``terms``, unchanged."""
    return docs.where(_detect_licences(catalogue).terms.isin(list(terms)))


def _detect_licences(catalogue: LicenceCatalogue) -> Column:
    text = col("text")
    keyword_pattern = "(?i)" + "|".join(map(re.escape, catalogue.keywords))

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = let(
            _normalise_sentence(sentence),
            lambda normalised: _match_sentence_ids(normalised, catalogue.sentences),
        )
        return when(sentence.rlike(keyword_pattern), matched_ids).when(
            sentence.rlike(r"\p{L}{2}"), PROSE
        )

    def build_result(id_sequence: Column) -> Column:
        sentence_ids = F.filter(
            split(id_sequence, " "), lambda sentence_id: ~sentence_id.isin("", PROSE)
        )
        matches = when(
            id_sequence.rlike(rf"\b(?!{PROSE}\b)\w"),
            _match_rules(id_sequence, catalogue.rules),
        )
        no_matches = array().cast("array<int>")
        return let(
            coalesce(matches, no_matches),
            lambda rule_indices: _summarise_matches(
                sentence_ids, rule_indices, catalogue.rules
            ),
        )

    id_sequence = array_join(
        transform(split(text, SENTENCE_END_PATTERN), classify_sentence), " "
    )
    return let(
        when(text.rlike(keyword_pattern), id_sequence).otherwise(""), build_result
    )


def _normalise_sentence(sentence: Column) -> Column:
    normalised = trim(regexp_replace(lower(sentence), "[^a-z0-9]+", " "))
    return replace(normalised, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids that match a normalised sentence, space-separated and in catalogue order."""
    pattern_matches = [
        when(sentence.rlike(pattern), sentence_id)
        for sentence_id, pattern in patterns.items()
    ]
    fallback_id = when(sentence.rlike(LEGAL_WORDING_PATTERN), UNKNOWN).otherwise(PROSE)
    matched_ids = let(
        concat_ws(" ", *pattern_matches),
        lambda ids: when(ids != "", ids).otherwise(fallback_id),
    )
    return when(sentence.rlike(NEGATION_PATTERN), DENIED).otherwise(matched_ids)


def _match_rules(id_sequence: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the matching rules' indices. Each rule in turn replaces its matches with its index."""
    remaining = concat(lit(" "), id_sequence)
    for rule_index, rule in enumerate(rules):
        pattern_parts = [
            rf"(?: {sentence_id.removesuffix('?')}\b)" + "?" * sentence_id.endswith("?")
            for sentence_id in rule.sentences.split()
        ]
        remaining = regexp_replace(remaining, "".join(pattern_parts), f" #{rule_index}")
    return regexp_extract_all(remaining, lit(r"#(\d+)")).cast("array<int>")


def _summarise_matches(
    sentence_ids: Column, rule_indices: Column, rules: Sequence[LicenceRule]
) -> Column:
    licence_names = lit([rule.licence for rule in rules])
    ranks = lit([LICENCE_TERMS.index(rule.terms) for rule in rules])
    min_rank = array_min(transform(rule_indices, lambda i: ranks[i]))
    strictest_terms = get(lit(list(LICENCE_TERMS)), min_rank)
    fallback_terms = when(size(sentence_ids) > 0, UNKNOWN).otherwise(UNSTATED)
    return struct(
        array_distinct(transform(rule_indices, lambda i: licence_names[i])).alias(
            "licences"
        ),
        coalesce(strictest_terms, fallback_terms).alias("terms"),
        sentence_ids.alias("sentence_ids"),
    )
