"""Detect secrets in text: high-recall regexes extract candidates, and a random forest filters out false positives.

Features cover a candidate's length, character class transitions, dictionary word coverage,
document path and surrounding keywords. The model is trained with MLlib on labelled findings
and then compiled to a single SQL expression, so a scan uses only built-in functions and runs
in one pass without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tillmart.llm.frames import bounded_sample, let
from tillmart.storage.scratch import materialize

REDACTED = "[SECRET]"
CONTEXT_CHARACTERS = 48

# Publicly documented credential formats. They determine a finding's kind and also serve as a model feature.
SECRET_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY",
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"gh[oprsu]_[A-Za-z0-9]{36}",
    "google_api_key": r"AIza[\w-]{35}",
    "slack_token": r"xox[abprs]-[\w-]{16}",
    "stripe_key": r"[rs]k_live_[A-Za-z0-9]{16}",
    "json_web_token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.",
}
# Words that commonly appear in identifiers, placeholders and sample values.
DICTIONARY = """
    access account admin api application auth base buffer build cache change client code config connection content
    context controller create data default demo dummy element enter env environ error event example factory fake false
    field file format function get handler here hidden index input insert instance item key list load local main
    manager message model module name none null number object optional page param password path placeholder private
    project provider read redacted replace request required response result sample secret server service session set
    settings source string system table test text the time token true type undefined update user value version view
    with your
""".split()

_SECRET_KEYWORDS = (
    r"pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer"
)
_IDENTIFIER_KEYWORDS = r"sha-?\d*|md5|hash|checksum|digest|commit|revision|integrity|etag|u?u?id|base64|fingerprint|public"
_PLACEHOLDER_KEYWORDS = r"example|sample|dummy|fake|placeholder|your|changeme|xxxx"
_ASSIGNMENT_OPERATOR = r"(?::=|=>|[:=])"
_ASSIGNMENT = rf"""["']?[ \t]*+{_ASSIGNMENT_OPERATOR}[ \t]*+["']?"""
# Whitespace used to align a value, matched at the end of the preceding context.
_ALIGNMENT_PADDING = (
    rf"""(?<![ \t])[ \t]{{2,}}+(?=(?:{_ASSIGNMENT_OPERATOR}[ \t]*+)?["']?\z)"""
)
_TOKEN_CHAR = r"[\w+/-]"

# The separator between a keyword and its value. The previous match may have consumed the keyword and the operator.
_SECRET_PREFIX = (
    rf"""(?:(?<=[A-Za-z])(?=["']?[ \t]*+[:=])(?<=(?i:{_SECRET_KEYWORDS})){_ASSIGNMENT}"""
    rf"""|(?<=[:=>])(?<=(?i:{_SECRET_KEYWORDS}){_ASSIGNMENT_OPERATOR})[ \t]*+["']?)"""
)
_KNOWN_SECRET = (
    rf"{SECRET_PATTERNS['private_key']}[A-Z ]{{0,8}}-----"
    rf"(?:[\w+/=\s:,\\-]{{0,16384}}?-----END [A-Z ]{{1,40}}-----|[\w+/=\r\n]*+)"
    rf"|(?={'|'.join(SECRET_PATTERNS.values())})[\w-]++(?:\.[\w-]{{8,}}+){{0,2}}"
)
# Matches a candidate. If it is assigned to a keyword, group 1 captures the prefix before the value.
_CANDIDATE = (
    rf"""({_SECRET_PREFIX})(?:{_KNOWN_SECRET}|(?![=>])[!-~&&[^"'`,;]]{{6,}}(?<![.)]))"""
    rf"|(?<![A-Za-z0-9])(?=[!-~]{{6}})(?:{_KNOWN_SECRET}"
    rf"|(?<=:)(?=[^\s/@:]{{3,128}}@\w)(?<=://[\w.%-]{{1,64}}:)[^@]+"
    rf"|(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})(?={_TOKEN_CHAR}*?(?:[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z])){_TOKEN_CHAR}++(?:==?(?![\w\"']))?"
    r")"
)


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Return the model features for a candidate `value`, its surrounding context and its document path."""
    length = greatest(F.length(value), lit(1))

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def contains_keyword(text: Column, keywords: str) -> Column:
        return text.rlike(rf"(?i)(?<![a-z])(?:{keywords})(?![a-z])")

    return {
        "length": length,
        "class_changes": match_rate(r"[a-z]+|[A-Z]+|\d+|[^A-Za-z\d]+"),
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "separators": match_coverage("[-_./]"),
        "hexadecimal": value.rlike("^[0-9A-Fa-f]+$"),
        "reference": value.rlike(r"^(?:\$[{(A-Z]|[<\[{]|%\()|^[A-Za-z_.]+[(\[]"),
        "known_format": value.rlike(f"^(?:{'|'.join(SECRET_PATTERNS.values())})"),
        "dictionary_coverage": match_coverage(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "sample_value": value.rlike(f"(?i){_PLACEHOLDER_KEYWORDS}"),
        "sample_path": contains_keyword(
            path, "tests?|specs?|docs?|examples?|fixtures?|readme"
        ),
        "settings_path": contains_keyword(
            path, "env|config|settings|secrets?|credentials|properties|ya?ml"
        ),
        "generated_path": contains_keyword(path, "lock|sum|min|map|svg"),
        "assigned": before.rlike(
            rf"(?i)(?:{_SECRET_KEYWORDS})(?:{_ASSIGNMENT}| | is )\z"
        ),
        "in_address": before.rlike(r"://[^\s/]+:\z") & after.startswith("@"),
        "named": before.rlike(
            rf"(?i)(?<![a-z])(?:{_IDENTIFIER_KEYWORDS})(?:[_ ]key)?\W{{1,4}}\z"
        ),
        "attached": before.rlike(r"[.:/?&]\w*=?\z") | after.rlike(r"^(?:\.\w|\()"),
        "secret_word_near": contains_keyword(before, _SECRET_KEYWORDS)
        | contains_keyword(after, _SECRET_KEYWORDS),
        "sample_word_near": contains_keyword(before, _PLACEHOLDER_KEYWORDS)
        | contains_keyword(after, _PLACEHOLDER_KEYWORDS),
    }


def _feature_array(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    def assemble_features(inputs: Column) -> Column:
        return array(
            *(
                feature.cast("double")
                for feature in extract_features(*(inputs[i] for i in range(4))).values()
            )
        )

    before = regexp_replace(before, _ALIGNMENT_PADDING, " ")
    input_cols = (
        value,
        right(before, lit(CONTEXT_CHARACTERS)),
        left(after, lit(CONTEXT_CHARACTERS)),
        path,
    )
    return let(
        array(*(coalesce(text, lit("")) for text in input_cols)), assemble_features
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of an MLlib debug string to nested SQL conditionals on the feature array `x`."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"


def _secret_type(value: Column) -> Column:
    return coalesce(
        *(
            when(value.rlike(f"^{pattern}"), kind)
            for kind, pattern in SECRET_PATTERNS.items()
        ),
        lit("generic"),
    )


def _extract_candidates(text: Column, path: Column) -> Column:
    """Split text into consecutive parts, each a plain-text `gap` followed by a candidate `value` with features `x`.

    The last part has a null value. Text without candidates, the common case, is searched only once.
    """

    def add_features(part: Column) -> Column:
        # A long identifier can be a candidate itself while still being the context for the value assigned to it.
        before = concat_ws("", when(part["adjoins"], part["previous"]), part["gap"])
        features = when(
            part["value"].isNotNull(),
            _feature_array(part["value"], before, part["next"], path),
        )
        return struct(
            part["gap"].alias("gap"), part["value"].alias("value"), features.alias("x")
        )

    def build_parts(regex_results: Column) -> Column:
        unmatched, matches, prefixes = (regex_results[i] for i in range(3))
        gaps = zip_with(
            unmatched, prefixes, lambda gap, prefix: concat_ws("", gap, prefix)
        )
        values = zip_with(
            matches, prefixes, lambda match, prefix: substr(match, F.length(prefix) + 1)
        )
        is_adjacent = transform(unmatched, lambda gap: gap == "")
        zipped = arrays_zip(
            gaps,
            values,
            F.slice(gaps, 2, size(unmatched)),
            array_prepend(matches, ""),
            is_adjacent,
        )
        part_schema = "struct<gap:string,value:string,next:string,previous:string,adjoins:boolean>"
        return transform(zipped.cast(f"array<{part_schema}>"), add_features)

    def with_matches(unmatched: Column) -> Column:
        search_text = when(size(unmatched) > 1, text).otherwise("")
        return array(
            unmatched,
            *(
                regexp_extract_all(search_text, lit(_CANDIDATE), group)
                for group in (0, 1)
            ),
        )

    return let(let(split(text, _CANDIDATE), with_matches), build_parts)


def _collect_findings(parts: Column, threshold: float) -> Column:
    def make_state(offset: Column, findings: Column) -> Column:
        return struct(offset.alias("read"), findings.alias("found"))

    def update_state(acc: Column, part: Column) -> Column:
        start = acc["read"] + F.length(part["gap"])
        length = F.length(part["value"])
        finding = struct(
            start, length, _secret_type(part["value"]), part["votes"]
        ).cast(finding_schema)
        findings = when(
            part["votes"] >= threshold, array_append(acc["found"], finding)
        ).otherwise(acc["found"])
        return make_state(start + length, findings)

    finding_schema = "struct<start:int,length:int,kind:string,votes:double>"
    return aggregate(
        parts,
        make_state(lit(0), array().cast(f"array<{finding_schema}>")),
        update_state,
    )["found"]


def _redact_parts(parts: Column, threshold: float) -> Column:
    def render_part(part: Column) -> Column:
        return concat_ws(
            "",
            part["gap"],
            when(part["votes"] >= threshold, REDACTED).otherwise(part["value"]),
        )

    return array_join(transform(parts, render_part), "")


@dataclass(frozen=True)
class SecretScanner:
    """Detect and redact secrets using a random forest compiled to SQL.

    `votes` is a SQL expression for the fraction of trees that classify the feature array `x` as a
    secret. Candidates scoring at least `threshold` are treated as secrets.

    Texts are scanned in full. Null or empty text has no secrets and is returned unchanged. Duplicate
    rows and null IDs get no special handling, and empty input produces empty output. `path` is the
    optional name of the document path column.
    """

    votes: str
    threshold: float = 0.5

    def scan(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Return `doc_id`, `n_candidates`, the detected `secrets` and `redacted_text` for each input row.

        Each secret has a zero-based `start` and a `length` in code points, a `kind` and its fraction of `votes`.
        """
        parts = col("parts")
        return self._judged(
            documents.select("doc_id", "text", *filter(None, [path])), path
        ).select(
            "row.doc_id",
            (size(parts) - 1).alias("n_candidates"),
            _collect_findings(parts, self.threshold).alias("secrets"),
            when(
                col("row.text").isNotNull(), _redact_parts(parts, self.threshold)
            ).alias("redacted_text"),
        )

    def redact(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Replace each secret in `text` with `REDACTED`, preserving all rows and columns regardless of column names."""
        text = when(
            col("row.text").isNotNull(), _redact_parts(col("parts"), self.threshold)
        )
        return (
            self._judged(documents, path)
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def _judged(self, documents: DataFrame, path: str | None) -> DataFrame:
        candidates = _extract_candidates(
            coalesce("text", lit("")), col(path) if path else lit("")
        )
        votes_sql = (
            f"if(part.x IS NULL, NULL, transform(array(part.x), x -> {self.votes})[0])"
        )
        scored_parts = expr(
            f"transform(parts, part -> struct(part.gap, part.value, {votes_sql} AS votes))"
        )
        return documents.select(
            struct("*").alias("row"), candidates.alias("parts")
        ).withColumn("parts", scored_parts)


def fit_scanner(
    findings: DataFrame,
    num_trees: int = 25,
    depth: int = 10,
    max_findings: int = 100_000,
) -> SecretScanner:
    """Train on at most `max_findings` reviewed findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    Unlabelled findings are ignored, and other nulls are treated as empty strings. If there are no labelled
    findings to train on, the scanner classifies every candidate as a secret.
    """
    features = _feature_array(col("value"), col("before"), col("after"), col("path"))
    labelled_df = materialize(
        findings.select("value", "before", "after", "path", "is_secret").dropna(
            subset="is_secret"
        )
    )
    sampled_df = bounded_sample(labelled_df, max_findings, *labelled_df.columns)
    training_df = materialize(
        sampled_df.select(
            features.alias("x"), col("is_secret").cast("double").alias("label")
        )
    )
    if training_df.isEmpty():
        return SecretScanner("1.0D")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=0
    )
    model = classifier.fit(
        training_df.select(array_to_vector(col("x")).alias("features"), "label")
    )
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return SecretScanner(f"({' + '.join(tree_exprs)}) / {num_trees}")
