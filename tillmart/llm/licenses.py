"""Sentence-based license detection (based on German et al., 2010).

Text is split into sentences, and each sentence is normalised and mapped to the identifiers of the
known license patterns it matches. Rules are then applied in priority order, most specific first,
and each consumes the identifier sequence it matches. Matching ignores comment markers, line
wrapping, case and punctuation. An added, missing or reordered clause yields a different license
or no match.

Uses only built-in Spark functions, in a single pass with no shuffle. Texts with no legal keyword
short-circuit after one regex search.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillmart.llm.frames import let, literal_array

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
# Placeholders for unmatched sentences: UNKNOWN if the sentence has a legal keyword, PROSE otherwise.
UNKNOWN, PROSE = "?", "-"


class Rule(NamedTuple):
    """Maps consecutive `sentences`, given as space-separated identifiers, to a `license`."""

    sentences: str
    license: str
    category: str


class Catalogue(NamedTuple):
    """Regex patterns for normalised `sentences`, keyed by identifier, and `rules` in priority order.

    `cues` is a regex matching legal keyword prefixes. Every known sentence must contain one.
    """

    sentences: Mapping[str, str]
    rules: Sequence[Rule]
    cues: str


class _Grant(NamedTuple):
    """A sentence that grants a license by `name`, and the rules that start with it."""

    identifier: str
    name: str
    rules: Sequence[Rule]


_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!no longer )(?:licensed|released|distributed|published|available|provided|modify it)"
    r"(?: to you)? under(?: the terms of)?|governed by|subject to the terms of|license(?: identifier)?)(?: the| an?)?"
)

# Licenses granted by name: (SPDX identifier, normalised name pattern, category).
_NAMED_LICENSES = [
    ("MIT", r"(?:mit|expat)", "permissive"),
    ("ISC", r"isc", "permissive"),
    (
        "Apache-2.0",
        r"apache(?: software)?(?: license)? (?:version |v ?)?2",
        "permissive",
    ),
    ("BSD-2-Clause", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)", "permissive"),
    ("BSD-3-Clause", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)", "permissive"),
    ("BSL-1.0", r"(?:boost software license|bsl 1 0)", "permissive"),
    ("Zlib", r"zlib", "permissive"),
    ("MPL-2.0", r"(?:mozilla public license|mpl) (?:version |v ?)?2", "weak_copyleft"),
    ("EPL-2.0", r"(?:eclipse public license|epl) (?:version |v ?)?2", "weak_copyleft"),
    ("CC0-1.0", r"(?:cc0|creative commons (?:cc0|zero))", "public_domain"),
    ("Unlicense", r"unlicense", "public_domain"),
]
# GNU licenses: (abbreviation, prefix before "general public license", versions, category).
_GNU_LICENSES = [
    ("GPL", "", ["2.0", "3.0"], "copyleft"),
    ("LGPL", "(?:lesser|library) ", ["2.1", "3.0"], "weak_copyleft"),
    ("AGPL", "affero ", ["3.0"], "copyleft"),
]
# Long-form patterns for the Creative Commons conditions, and the category of each combination.
_CC_CONDITION_PATTERNS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": r"no ?deriv\w+(?: works)?",
    "SA": "share ?alike",
}
_CC_LICENSE_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
# Clauses from full license texts and from notices that do not name a license.
_CLAUSE_PATTERNS = {
    "copyright": r"copyright(?: c)? \d{4}",
    "reserved": r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "dedication": (
        r"(?<!not )(?:released into|dedicated to|placed in(?:to)?|(?:work|file|code) is in)"
        r" the public domain"
    ),
    "or-later": r"any later version|or later",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "no-warranty": r"is provided (?:by .{1,80} )?as is|without any warranty|on an as is basis",
}
_CLAUSE_RULES = [
    Rule(
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
        "BSD-4-Clause",
        "permissive",
    ),
    Rule(
        "bsd-grant bsd-source bsd-binary bsd-endorsement", "BSD-3-Clause", "permissive"
    ),
    Rule("bsd-grant bsd-source bsd-binary no-warranty", "BSD-2-Clause", "permissive"),
    Rule("mit-grant mit-notice no-warranty", "MIT", "permissive"),
    Rule("mit-grant no-warranty", "MIT-0", "permissive"),
    Rule("isc-grant no-warranty", "ISC", "permissive"),
    Rule("dedication", "LicenseRef-Public-Domain", "public_domain"),
]
_LEGAL_KEYWORD_PATTERN = (
    "(?:un)?licen[cs]|copyright|rights|rechte|droits|derechos|domain|permission|redistribution|advertising|endorse"
    r"|warrant|commons|cc[ -]?(?:by|0)|[al]?gpl|under\s+(?:the\s+)?(?:mit|isc|apache|bsd|[me]pl)"
)


def _named_grants() -> Iterator[_Grant]:
    for identifier, name_pattern, category in _NAMED_LICENSES:
        yield _Grant(identifier, name_pattern, [Rule(identifier, identifier, category)])


def _gnu_grants() -> Iterator[_Grant]:
    """Yield grants for each GNU license version ("or-later" and "only"), plus an unknown-version fallback."""
    version_prefix = r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
    for abbrev, prefix, versions, category in _GNU_LICENSES:
        name_pattern = rf"(?:gnu )?(?:{prefix}general public license(?: {abbrev.lower()})?+|{abbrev.lower()})"
        for version in versions:
            identifier = f"{abbrev}-{version}"
            version_pattern = version.removesuffix(".0").replace(".", " ")
            or_later_rule = Rule(
                f"{identifier} or-later", f"{identifier}-or-later", category
            )
            yield _Grant(
                identifier,
                name_pattern + version_prefix + version_pattern,
                [or_later_rule, Rule(identifier, f"{identifier}-only", category)],
            )
        identifier = f"LicenseRef-{abbrev}"
        known_majors = "|".join(version[0] for version in versions)
        yield _Grant(
            identifier,
            f"{name_pattern}(?!{version_prefix}(?:{known_majors}))",
            [Rule(identifier, identifier, category)],
        )


def _creative_commons_grants() -> Iterator[_Grant]:
    """Yield grants for versions 4.0 and 3.0 of each Creative Commons license, plus an unknown-version fallback."""
    condition_patterns = {
        abbrev: f" (?:{abbrev.lower()}|{long_form})"
        for abbrev, long_form in _CC_CONDITION_PATTERNS.items()
    }
    fallback_lookahead = (
        rf"(?!(?:{'|'.join(condition_patterns.values())}|(?: license)? [34] 0)\b)"
    )
    for conditions, category in _CC_LICENSE_CATEGORIES.items():
        name_pattern = "(?:cc|creative commons)" + "".join(
            condition_patterns[abbrev] for abbrev in conditions.split("-")
        )
        version_suffixes = {
            f"CC-{conditions}-{major}.0": f"(?: license)? {major} 0" for major in (4, 3)
        }
        for identifier, suffix in (
            version_suffixes | {f"LicenseRef-CC-{conditions}": fallback_lookahead}
        ).items():
            yield _Grant(
                identifier,
                name_pattern + suffix,
                [Rule(identifier, identifier, category)],
            )


def _build_default_catalogue() -> Catalogue:
    grants = [*_named_grants(), *_gnu_grants(), *_creative_commons_grants()]
    sentence_patterns = _CLAUSE_PATTERNS | {
        grant.identifier: f"{_GRANT_PATTERN} {grant.name}" for grant in grants
    }
    rules = [*_CLAUSE_RULES, *(rule for grant in grants for rule in grant.rules)]
    # "All rights reserved" directly before a grant is part of that notice; on its own it means proprietary.
    rights_reserved_rules = [
        rule._replace(sentences=f"reserved {rule.sentences}") for rule in rules
    ]
    ordered_rules = [
        rule for pair in zip(rights_reserved_rules, rules) for rule in pair
    ]
    return Catalogue(
        sentence_patterns,
        [
            *ordered_rules,
            Rule("reserved", "LicenseRef-All-Rights-Reserved", "proprietary"),
        ],
        _LEGAL_KEYWORD_PATTERN,
    )


DEFAULT_CATALOGUE = _build_default_catalogue()


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to lowercase, single-spaced words and numbers, using the US spelling of "license"."""
    words = trim(regexp_replace(lower(sentence), r"[^\pL\pN]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def sentence_identifiers(
    text: Column, catalogue: Catalogue = DEFAULT_CATALOGUE
) -> Column:
    """Return the text's space-separated sentence identifiers, or an empty string if it has no legal keyword."""
    keyword_pattern = rf"(?i)(?<![a-z])(?:{catalogue.cues})"

    def match_patterns(sentence: Column) -> Column:
        positions = [
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b"))
            for pattern in catalogue.sentences.values()
        ]
        matches = arrays_zip(
            array(*positions).alias("place"),
            lit(list(catalogue.sentences)).alias("identifier"),
        )
        return array_join(
            sort_array(F.filter(matches, lambda match: match["place"] > 0))[
                "identifier"
            ],
            " ",
        )

    def classify_sentence(sentence: Column) -> Column:
        identifiers = regexp_replace(
            let(_normalise_sentence(sentence), match_patterns), "^$", UNKNOWN
        )
        return when(sentence.rlike(keyword_pattern), identifiers).when(
            sentence.rlike(r"\pL\pL"), PROSE
        )

    sentences = split(text, r"(?<!\b[vV])\.\s|(?<![!?])[!?]\s|\n[^\pL\pN\n]*+\n")
    sequence = regexp_replace(
        array_join(transform(sentences, classify_sentence), " "),
        f"{PROSE}(?: {PROSE})++",
        PROSE,
    )
    return when(text.rlike(keyword_pattern), sequence).otherwise("")


def _match_rules(sequence: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules that match `sequence`. Each match consumes its sentences so later rules cannot reuse them."""

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("unclaimed"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = replace(acc["unclaimed"], rule["sentences"], lit(f"<{PROSE}>"))
        matched = array_append(acc["matched"], rule.dropFields("sentences"))
        return when(
            acc["unclaimed"].contains(rule["sentences"]), make_state(remaining, matched)
        ).otherwise(acc)

    rule_rows = [
        (
            f"<{rule.sentences.replace(' ', '><')}>",
            CATEGORIES.index(rule.category),
            rule.license,
        )
        for rule in rules
    ]
    delimited_sequence = concat(
        lit("<"), replace(sequence, lit(" "), lit("><")), lit(">")
    )
    no_matches = array().cast("array<struct<strictness:int,license:string>>")
    rule_array = literal_array(
        rule_rows, "sentences:string,strictness:int,license:string"
    )
    return when(sequence == "", no_matches).otherwise(
        aggregate(rule_array, make_state(delimited_sequence, no_matches), apply_rule)[
            "matched"
        ]
    )


def scan_licenses(
    documents_df: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Return one row per input row, with `doc_id` and the sorted `licenses` detected anywhere in its text.

    `license` and `category` describe the most restrictive match (ties go to the name that sorts last)
    and are null if nothing matches. `sentences` holds the identifier sequence, for inspecting sentences
    that no rule matched. Null or empty text yields no licenses. Duplicate rows and null IDs are scanned
    like any other row, and extra columns are ignored. Empty input returns an empty DataFrame.
    """
    # Explode a one-element array so the sequence is evaluated once per row instead of recomputed by the rules.
    sequence = explode(array(sentence_identifiers(col("text"), catalogue))).alias(
        "sentences"
    )
    matched_rules = _match_rules(col("sentences"), catalogue.rules)
    strictest_rule = array_max("rules")
    matched_df = documents_df.select("doc_id", sequence).withColumn(
        "rules", matched_rules
    )
    return matched_df.select(
        "doc_id",
        strictest_rule["license"].alias("license"),
        get(lit(list(CATEGORIES)), strictest_rule["strictness"]).alias("category"),
        sort_array(array_distinct("rules.license")).alias("licenses"),
        "sentences",
    )
