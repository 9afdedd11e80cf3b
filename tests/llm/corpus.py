"""Helpers for building small test corpora. All texts, addresses and credentials in this directory are synthetic."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "en": "th er ing on an wh ble st ly ed ou sh".split(),
    "de": "sch ei ung keit ä ü ber zu ch pf tz ge".split(),
    "fr": "eau é ai ment qu oi è ier ç elle ou tre".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a b c a b c",
    "same\nsame\n \n \nsame \nsame",
    "tab\tand\x0bform\x0cfeed\r\nno\xa0break space \x85 \x1c here",
    "ÄÖÜ İstanbul ß 日本語。テキスト 🙂 “quoted” \x00 nul",
    "it's 3.14, isn't it.\nYes,no  two   spaces \n\n<|endoftext|> <b>#1</b> & 100% | $*",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    _salt _slice block count document draw epoch fill fingerprint first host key label measures member node open
    origin parts path position row rule scan score shard size targets verdict votes weight
""".split()


def prose(seed, words=120, lang="en"):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(f"{lang} {seed}")

    def generate_word():
        syllables = rng.choices(SYLLABLES[lang], range(12, 0, -1), k=rng.randint(1, 3))
        return (
            "".join(syllables) + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
        )

    return "".join(generate_word() for _ in range(words)).strip()


def create_documents_df(spark, texts, source="web"):
    """Create a documents DataFrame from (id, text) pairs or plain texts, which use their 0-based index as the id."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_df(
        spark,
        [(doc_id, text, "en", source, len(text or "")) for doc_id, text in pairs],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    extra_columns = [
        f"'kept' AS `{name}`"
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}
