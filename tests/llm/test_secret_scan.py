"""The scanner detects credentials and ignores similar non-secrets. All test values are synthetic, from a seeded generator."""

import string
from random import Random

import pytest
from pyspark.sql.functions import avg, sign, size

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, get_executed_plan, collect_sorted_rows
from tillmart.llm.secret_scan import REDACTED, fit_scanner
from tillmart.llm.starter_findings import generate_starter_findings

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def random_string(length, alphabet=MIXED, seed=0):
    return "".join(Random(f"{length} {seed}").choices(alphabet, k=length))


SECRETS = [
    ('token = "{}"', random_string(40, HEX), "generic"),
    ("password={}", random_string(18, HEX), "generic"),
    ("PASSWORD: {}.", "Tr0ub4dor&3x", "generic"),
    ('{{"apiKey":"{}"}}', random_string(32), "generic"),
    ("mysql://root:{}@db.invalid/x", random_string(14), "generic"),
    ("{}", "AKIA" + random_string(16, string.ascii_uppercase), "aws_access_key"),
    ("({})", "ghp_" + random_string(36), "github_token"),
    (
        "Bearer {}",
        f"eyJ{random_string(20)}.eyJ{random_string(50)}.{random_string(43)}",
        "json_web_token",
    ),
    (
        "{}",
        f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(1600)}\n-----END RSA PRIVATE KEY-----",
        "private_key",
    ),
]
NON_SECRETS = [
    f"commit {random_string(40, HEX)}",
    f"see {random_string(64, HEX)}",
    f'"integrity": "sha512-{random_string(86)}=="',
    "id 123e4567-e89b-12d3-a456-426614174000",
    "password=changeme",
    "api_key = 'YOUR_API_KEY_HERE'",
    "token: ${SERVICE_TOKEN}",
    "password = ********",
    "call createDefaultRequestHandlerFactory()",
    "https://site.invalid/docs/v2/getting-started-with-version3",
    "CIÓNMENTEADOCIÓNGACIÓNOS onestionerreingenthblewh 5927243074273351",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_scanner(generate_starter_findings(spark))


def embed_in_prose(line):
    return f"{prose(1, 40, 'fr')} 🙂 {line} {prose(2, 40)}"


def test_locates_secrets_and_ignores_non_secrets(spark, scanner):
    texts = [
        embed_in_prose(line)
        for line in [
            *(template.format(value) for template, value, _ in SECRETS),
            *NON_SECRETS,
        ]
    ]
    scanned_df = scanner.scan(create_documents_df(spark, texts).coalesce(1))
    scanned_by_id = collect_by_id(scanned_df)
    detected_secrets = [
        [
            (text[secret.start : secret.start + secret.length], secret.kind)
            for secret in scanned_by_id[doc_id].secrets
        ]
        for doc_id, text in enumerate(texts)
    ]
    assert detected_secrets == [[(value, kind)] for _, value, kind in SECRETS] + [
        []
    ] * len(NON_SECRETS)
    assert sum(row.n_candidates for row in scanned_by_id.values()) >= len(texts) - 1
    assert "Exchange" not in get_executed_plan(
        scanned_df
    ) and "Python" not in get_executed_plan(scanned_df)


def test_redacts_config_values_regardless_of_whitespace_padding(spark, scanner):
    # The password and config lines are synthetic test data.
    value = "Tr0ub4dor&3x"
    paddings = [" " * 5, "\t" * 6, " " * 60, " " * 50_000]
    templates = [
        "password{0}= {1}",
        "password:{0}{1}",
        '"password"{0}=>{0}"{1}"',
        "defaultServiceAccountPassword={0}{1}",
    ]
    texts = [
        embed_in_prose(template.format(padding, value))
        for template in templates
        for padding in paddings
    ]
    scanned_by_id = collect_by_id(
        scanner.scan(create_documents_df(spark, texts).coalesce(1))
    )
    for doc_id, text in enumerate(texts):
        assert [
            (secret.start, secret.length) for secret in scanned_by_id[doc_id].secrets
        ] == [(text.index(value), len(value))]
        assert scanned_by_id[doc_id].redacted_text == text.replace(value, REDACTED)


def test_predictions_match_labels_on_held_out_findings(spark, scanner):
    held_out_df = generate_starter_findings(spark, count=1500, first=1_000_000)
    documents_df = held_out_df.selectExpr(
        "is_secret AS doc_id", "before || value || after AS text", "path"
    )
    detection_rates = dict(
        scanner.scan(documents_df, "path")
        .groupBy("doc_id")
        .agg(avg(sign(size("secrets"))))
        .collect()
    )
    assert detection_rates[True] > 0.97 and detection_rates[False] < 0.03


def test_known_key_format_has_no_false_negatives(spark, scanner):
    keys = [f"AKIA{random_string(16, 'EGSTKY23', seed)}" for seed in range(1000)]
    scanned_df = scanner.scan(
        create_documents_df(spark, [f"an {key} of" for key in keys]).coalesce(1)
    )
    assert collect_sorted_rows(scanned_df.select("redacted_text").distinct()) == [
        (f"an {REDACTED} of",)
    ]


def test_redaction_changes_only_secrets_and_is_idempotent(spark, scanner):
    def build_text(make_value):
        return prose(3, 20_000) + "".join(
            f"\nsecret={make_value(seed)}" for seed in range(300)
        )

    def create_df_with_edge_cases(text):
        documents_df = create_documents_df(
            spark, [*EDGE_CASE_TEXTS, (None, text), (None, text)]
        ).drop("n_chars")
        return with_conflicting_columns(documents_df.coalesce(1))

    redacted_df = create_df_with_edge_cases(build_text(lambda seed: REDACTED))
    unredacted_df = create_df_with_edge_cases(
        build_text(lambda seed: random_string(24, seed=seed))
    )
    assert collect_sorted_rows(
        scanner.redact(unredacted_df.union(redacted_df), path="source")
    ) == collect_sorted_rows(redacted_df.union(redacted_df))


def test_scanner_learns_from_custom_findings(spark):
    labels_by_path = {"tests/keys.py": False, None: True}
    findings = [
        (random_string(30, seed=n), "key=", None, path, is_secret)
        for n in range(40)
        for path, is_secret in labels_by_path.items()
    ]
    scanner = fit_scanner(
        create_df(spark, [*findings, (None,) * 5], FINDINGS_SCHEMA), depth=12
    )
    documents = [
        (doc_id, f"key={random_string(30, seed=99)}", path)
        for doc_id, path in enumerate(labels_by_path)
    ]
    scanned_by_id = collect_by_id(
        scanner.scan(
            create_df(spark, documents, "doc_id long, text string, file string"),
            path="file",
        )
    )
    assert [bool(scanned_by_id[doc_id].secrets) for doc_id in range(2)] == list(
        labels_by_path.values()
    )


def test_flags_every_candidate_without_training_data(spark):
    scanned_df = fit_scanner(create_df(spark, [], FINDINGS_SCHEMA)).scan(
        create_documents_df(spark, NON_SECRETS[:1])
    )
    assert scanned_df.first().redacted_text == f"commit {REDACTED}"
