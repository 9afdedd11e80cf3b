"""Tests for language identification from page text, falling back to markup and host when the text is inconclusive."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    SYLLABLES,
    collect_by_id,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    collect_sorted_rows,
    session_settings,
)
from tillmart.llm.language import (
    UNDETERMINED,
    declared_language,
    fit_text_model,
    identify_languages,
    extract_page_text,
)

EXAMPLES_SCHEMA = "text string, label string"


def make_html(text, declared_lang=None):
    opening_tag = f'<html lang="{declared_lang}">' if declared_lang else "<html>"
    return f"{opening_tag}<script>{prose(0, 300)}</script><nav>{prose(1, 300)}</nav><p>{text}</p></html>"


CASES = {
    "text outweighs markup and host": (
        "http://news.blatt.de/",
        make_html(prose(900, 40, "fr"), "de"),
        "fr",
    ),
    "markup outweighs the crawl": (
        "http://unseen.test/",
        make_html("2024", "fr-CA"),
        "fr",
    ),
    "host outweighs its domain": (
        "http://user@FR.paper.com:8080/",
        make_html("2024"),
        "fr",
    ),
    "domain outweighs its suffix": ("http://new.journal.com/", None, "fr"),
    "suffix outweighs the crawl": ("http://unseen.de/", "", "de"),
    "the crawl decides the rest": (None, None, "en"),
    "the whole of a long text counts": (
        None,
        make_html(prose(1, 9_000) + " " + prose(2, 30_000, "de"), "en"),
        "de",
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (prose(seed, lang=lang), lang) for lang in SYLLABLES for seed in range(20)
    ]
    return fit_text_model(
        create_df(
            spark, [*examples, (None, "en"), ("unlabelled", None)], EXAMPLES_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def identified(spark, model):
    sites = {
        "www.paper.com": ("en", 200),
        "fr.paper.com": ("fr", 30),
        "journal.com": ("fr", 30),
    }
    crawled_pages = [
        (
            f"http://{host}/{seed}",
            make_html(prose(100 + seed, 15, lang), lang if seed % 4 else None),
            lang,
        )
        for host, (lang, page_count) in (sites | {"news.blatt.de": ("de", 40)}).items()
        for seed in range(page_count)
    ]
    rows = list(enumerate([*CASES.values(), *crawled_pages]))
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            [(page_id, url, html) for page_id, (url, html, _) in rows],
            PAGES_SCHEMA,
        )
    )
    with session_settings(spark, LARGE_DATA_CONF):
        results_by_id = collect_by_id(identify_languages(pages_df, model))
    return [(results_by_id[page_id], expected) for page_id, (_, _, expected) in rows]


@pytest.mark.parametrize("case", CASES)
def test_language_signal_precedence(identified, case):
    page, expected = identified[list(CASES).index(case)]
    assert page.language == expected and 0.5 < page.confidence <= 1


def test_identifies_language_of_unseen_short_texts(identified):
    assert all(
        page.language == page.text_language == expected
        for page, expected in identified[len(CASES) :]
    )


def test_page_is_excluded_from_its_own_host_prior(spark, model):
    rows = [
        (0, "http://a.test/", make_html(prose(1, 50, "fr"))),
        (1, "http://b.test/", make_html(prose(1, 50, "de"))),
    ]
    result_df = identify_languages(create_df(spark, rows, PAGES_SCHEMA), model)
    assert collect_sorted_rows(result_df.select("language", "host_language")) == [
        ("de", "fr"),
        ("fr", "de"),
    ]


def test_extracts_text_and_declared_language_from_html(spark):
    html = """<META content='DE-at' http-equiv=content-language>ad<article>a&amp;<b>b<!-- c --></article>ad"""
    [(text, declared_lang)] = collect_sorted_rows(
        spark.range(1).select(
            extract_page_text(lit(html)), declared_language(lit(html))
        )
    )
    assert (text.split(), declared_lang) == (["a", "b"], "de")


def test_edge_case_and_duplicate_pages_are_undetermined_without_training_data(spark):
    pages_df = create_df(
        spark, [(None, text, text) for text in EDGE_CASE_TEXTS * 2], PAGES_SCHEMA
    )
    result_df = identify_languages(
        pages_df, fit_text_model(create_df(spark, [], EXAMPLES_SCHEMA))
    )
    assert collect_sorted_rows(result_df.select("language", "confidence")) == [
        (UNDETERMINED, 1.0)
    ] * 2 * len(EDGE_CASE_TEXTS)
