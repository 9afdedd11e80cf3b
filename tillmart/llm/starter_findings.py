"""Synthetic labelled findings for bootstrapping a secret scanner before any reviewed findings are available.

Spark derives every value from hashes of the row ID, so none is a real credential.
Each case combines value kinds with context templates and paths, and labels the result as secret or not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    initcap,
    inline,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    split,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tillmart.llm.secret_scan import DICTIONARY, REDACTED

# Context templates, with `@@` as the placeholder for the value.
_ASSIGNMENT_TEMPLATES = [
    'token = "@@"',
    "password=@@",
    "api_key: @@",
    '"client_secret": "@@",',
    "export SECRET_KEY='@@'",
    "DB_PASSWORD=@@\n",
    "Authorization: Bearer @@",
    "pwd: @@",
    "?access_token=@@",
    "the password is @@",
    "postgres://app:@@@db.invalid/shop",
]
_FREE_TEXT_TEMPLATES = [
    "@@",
    "use @@ to",
    "\n@@\n",
    '"@@"',
    "(@@)",
    "key and @@.",
    "@@ token",
]
_IDENTIFIER_TEMPLATES = [
    "commit @@",
    "md5 @@",
    "sha256: @@",
    'checksum = "@@"',
    '"integrity": "@@"',
    "ETag: @@",
    "request_id=@@",
    '"id": "@@"',
    "public_key: @@",
    "data:image/png;base64,@@",
    "https://cdn.invalid?v=@@",
    "@@.js",
]
_ORDINARY_PATHS = [
    "",
    "",
    "web",
    "src/client.py",
    "notes.txt",
    ".env",
    "config/app.yaml",
    "README.md",
    "tests/a.py",
]
_GENERATED_PATHS = [
    "package-lock.json",
    "go.sum",
    "static/app.min.js",
    "static/app.js.map",
    "img/logo.svg",
]

_RANDOM_KINDS = ["hexadecimal", "alphanumeric", "base64", "lower_alphanumeric"]
_KNOWN_FORMAT_KINDS = [
    "aws",
    "github",
    "google",
    "slack",
    "stripe",
    "web_token",
    "private_key",
]
_WORD_LIKE_KINDS = [
    "identifier",
    "slug",
    "file",
    "placeholder",
    "reference",
    "masked",
    "word",
    "sample_key",
]

# Each case is (value kinds, context templates, paths, is_secret).
_CASES = [
    (
        [*_RANDOM_KINDS, "letters", "password", "uuid"],
        _ASSIGNMENT_TEMPLATES,
        _ORDINARY_PATHS,
        True,
    ),
    (
        _KNOWN_FORMAT_KINDS,
        [
            *_ASSIGNMENT_TEMPLATES,
            *_FREE_TEXT_TEMPLATES,
            *_FREE_TEXT_TEMPLATES,
            *_IDENTIFIER_TEMPLATES,
        ],
        [*_ORDINARY_PATHS, *_GENERATED_PATHS],
        True,
    ),
    (["long_alphanumeric"], _FREE_TEXT_TEMPLATES, _ORDINARY_PATHS, True),
    (
        [*_RANDOM_KINDS, "long_alphanumeric", "uuid"],
        _IDENTIFIER_TEMPLATES,
        [*_ORDINARY_PATHS, *_GENERATED_PATHS],
        False,
    ),
    (
        [*_RANDOM_KINDS, "long_alphanumeric"],
        _FREE_TEXT_TEMPLATES,
        _GENERATED_PATHS,
        False,
    ),
    (["hexadecimal", "uuid", "coinage"], _FREE_TEXT_TEMPLATES, _ORDINARY_PATHS, False),
    (
        _WORD_LIKE_KINDS,
        [*_ASSIGNMENT_TEMPLATES, *_FREE_TEXT_TEMPLATES],
        _ORDINARY_PATHS,
        False,
    ),
]


def _random_int(low: int, high: int, salt: str) -> Column:
    return (pmod(xxhash64("id", lit(salt)), high - low + 1) + low).cast("int")


def _random_choice(choices: Sequence[str], salt: str) -> Column:
    return split(lit("|".join(choices)), r"\|")[_random_int(0, len(choices) - 1, salt)]


def _random_strings() -> dict[str, Column]:
    digest = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"\s", "")
    letters = lower(translate(base64, "+/=0123456789", ""))
    # Random keys can contain words or repeated characters, but too rarely for the model to learn that, so inject some.
    injected_substring = _random_choice(
        [*[""] * 12, "get", "key", "list", "777", "aabb", "theee"], "coincidence"
    )
    return {
        "digest": digest,
        "base64": base64,
        "mixed": overlay(translate(base64, "+/=", ""), injected_substring, 11),
        "syllables": regexp_replace(letters, "(.)(.)", "$1e$2"),
        "number": _random_int(1, 9999, "number"),
        "words": array(*(_random_choice(DICTIONARY, f"word {i}") for i in range(9))),
    }


def _values_by_kind() -> dict[str, Column]:
    """Return a value expression for each kind, built from the `_random_strings` columns."""
    digest, base64, mixed, syllables, number = map(
        col, ["digest", "base64", "mixed", "syllables", "number"]
    )
    word1, word2, word3 = (col("words")[i] for i in range(3))

    def truncate(
        text: Column, min_length: int, max_length: int | None = None
    ) -> Column:
        return left(text, _random_int(min_length, max_length or min_length, "length"))

    def fill_template(templates: Sequence[str], value: Column) -> Column:
        return replace(_random_choice(templates, "form"), lit("@@"), value)

    return {
        "hexadecimal": truncate(
            when(number % 5 == 0, upper(digest)).otherwise(digest), 12, 64
        ),
        "alphanumeric": truncate(mixed, 10, 40),
        "long_alphanumeric": truncate(
            when(number % 3 == 0, base64).otherwise(mixed), 28, 64
        ),
        "lower_alphanumeric": truncate(lower(mixed), 10, 40),
        "letters": truncate(translate(mixed, "123456789", ""), 16, 40),
        "base64": concat(
            truncate(base64, 22, 70), _random_choice(["", "=", "=="], "padding")
        ),
        "password": format_string(
            "%s%d%s",
            initcap(truncate(syllables, 5, 10)),
            number,
            _random_choice(["", "!", "#x"], "end"),
        ),
        "uuid": regexp_replace(
            truncate(digest, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ),
        "aws": format_string("AKIA%s", truncate(upper(mixed), 16)),
        "github": format_string("ghp_%s", truncate(mixed, 36)),
        "google": format_string("AIza%s", truncate(mixed, 35)),
        "slack": format_string("xoxb-%d%d-%s", number, number, truncate(mixed, 24)),
        "stripe": format_string("sk_live_%s", truncate(mixed, 24, 40)),
        "web_token": format_string(
            "eyJ%s.eyJ%s.%s",
            truncate(mixed, 17),
            truncate(reverse(mixed), 30, 60),
            truncate(mixed, 43),
        ),
        "private_key": fill_template(
            ["-----BEGIN PRIVATE KEY-----\n@@\n-----END PRIVATE KEY-----"],
            repeat(mixed, 4),
        ),
        "identifier": concat(
            word1,
            initcap(word2),
            initcap(word3),
            _random_choice(["", "", "2", "V1", "64"], "end"),
        ),
        "coinage": concat(
            truncate(syllables, 14, 24), initcap(truncate(reverse(syllables), 6, 12))
        ),
        "slug": format_string(
            "%s-%s_%s-v%d", word1, truncate(syllables, 4, 9), word3, number
        ),
        "file": format_string(
            "%s/%s%d/%s", word1, truncate(syllables, 4, 9), number, initcap(word3)
        ),
        "placeholder": fill_template(
            ["your_@@_here", "YOUR_API_KEY", "changeme", "<@@>", REDACTED], word1
        ),
        "reference": fill_template(
            ["${@@}", "$API_KEY", "os.environ[", "settings.@@", "{{@@}}"], word1
        ),
        "masked": fill_template(
            ["@@", "@@", "ghp_@@"],
            repeat(
                _random_choice(["x", "X", "*"], "end"), _random_int(6, 40, "length")
            ),
        ),
        "word": when(number % 2 == 0, word1).otherwise(concat_ws("_", word1, word2)),
        "sample_key": format_string("AKIA%sEXAMPLE", truncate(upper(mixed), 9)),
    }


def generate_starter_findings(
    spark: SparkSession, count: int = 8000, first: int = 0
) -> DataFrame:
    """Generate `count` deterministic findings in the `fit_scanner` input schema, from row IDs starting at `first`."""
    values = _values_by_kind()
    sampled_case = array(
        *(
            struct(
                _random_choice(kinds, "kind").alias("kind"),
                split(_random_choice(templates, "place"), "@@", 2).alias("place"),
                _random_choice(paths, "path").alias("path"),
                lit(is_secret).alias("is_secret"),
            )
            for kinds, templates, paths, is_secret in _CASES
        )
    )[_random_int(0, len(_CASES) - 1, "case")]
    leading_words, trailing_words = (
        array_join(F.slice("words", start, 3), " ") for start in (4, 7)
    )
    cases_df = spark.range(first, first + count, numPartitions=1).select(
        "id", inline(array(sampled_case))
    )
    return cases_df.withColumns(_random_strings()).select(
        coalesce(
            *(when(col("kind") == kind, value) for kind, value in values.items())
        ).alias("value"),
        concat_ws(" and ", leading_words, col("place")[0]).alias("before"),
        concat_ws(" and ", col("place")[1], trailing_words).alias("after"),
        "path",
        "is_secret",
    )
