"""The longest matching URL rule applies, and blocks propagate to aliases unless they are explicitly allowed."""

from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import PAGES_SCHEMA, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillmart.llm.jobs import URL_RULES
from tillmart.llm.urls import extract_alias_targets, classify_urls, create_rule_table

URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "https://example.com/en",
    "https://EXAMPLE.com/en/a?b=/c#d",
    "https://example.com/EN/a",
    "https://m.www.example.com/en/",
    "https://notexample.com/en/",
    "https://example.com:80/en/",
    "https://example.com./en/",
    "https://example.com?next=/en/",
    "x?y=http://a.net/es/ftp://b.com/",
    "https://ÉX.net/fr/\n",
    "https://" + "a." * 5000 + "net/fr/" + "p" * 50_000,
]


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_rule_matching_agrees_with_brute_force(spark):
    rows = [*enumerate(URLS), (7, URLS[7]), (None, URLS[7])]
    pages_df = with_conflicting_columns(
        create_df(spark, [(*row, None) for row in rows], PAGES_SCHEMA)
    )
    classified_rows = collect_sorted_rows(
        classify_urls(pages_df, create_rule_table(spark, URL_RULES))
    )
    expected = [
        (page_id, *brute_force.match_url_rule(url, URL_RULES)) for page_id, url in rows
    ]
    assert sorted((row[:5] for row in classified_rows), key=repr) == sorted(
        expected, key=repr
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, as_if_huge):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "tie.test", "/"),
    ]
    cases = {
        "http://bad.test/1": (make_canonical_html("http://target.test/1"), "block"),
        "https://target.test/1#part": (None, "block"),
        "http://target.test/1?other": (None, "allow"),
        "http://short.test/a": (
            '<meta http-equiv="refresh" content="0; url=//hop0.test">',
            "block",
        ),
        "http://good.test/3": (make_canonical_html("http://bad.test/3"), "allow"),
        "http://bad.test/3": (None, "block"),
        "http://between.test/3": (make_canonical_html("http://bad.test/3"), "allow"),
        "http://loop.test/a": (make_canonical_html("b"), "allow"),
        "http://loop.test/b": (make_canonical_html("a"), "allow"),
        "http://tie.test/": (make_canonical_html("/"), "allow"),
        None: (make_canonical_html("http://bad.test/1"), "allow"),
    } | {
        f"http://mirror{i}.test/": (make_canonical_html("http://bad.test/hub"), "block")
        for i in range(100)
    }
    hops = [
        *(f"http://hop{i}.test/" for i in range(6)),
        "http://www.bad.test/never-fetched",
    ]
    pages_df = create_df(
        spark,
        [
            (page_id, url, html)
            for page_id, (url, (html, _)) in enumerate(cases.items())
        ],
        PAGES_SCHEMA,
    )
    redirects_df = create_df(
        spark, [*zip(hops, hops[1:]), (None, hops[0])], "url string, target string"
    )

    classified_rows = sorted(
        classify_urls(
            pages_df,
            create_rule_table(spark, [*rules, ("allow", "tie.test", "/")]),
            redirects_df,
        ).collect()
    )
    assert [row.verdict for row in classified_rows] == [
        verdict for _, verdict in cases.values()
    ]
    assert (
        classified_rows[3].rule,
        classified_rows[3].inherited_rule,
        classified_rows[3].alias_of,
    ) == (None, "bad.test/", "hop0.test/")


def test_extracts_and_resolves_alias_targets_across_html_variants(spark):
    cases = {
        "<LINK HREF='../up/./x?a=1&amp;b=2' REL=canonical>": [
            "https://site.test/up/x?a=1&b=2"
        ],
        make_canonical_html("/../root")
        + make_canonical_html("?page=2"): [
            "https://site.test/root",
            "https://site.test/dir/page?page=2",
        ],
        """<meta content="5;URL='http://other.test/'" http-equiv=Refresh>""": [
            "http://other.test/"
        ],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="canonical.css">': [],
        f"<!-- {make_canonical_html('a')} --><script>'{make_canonical_html('b')}'</script>"
        + "<link " * 20_000: [],
    }
    pages_df = create_df(
        spark,
        [
            (page_id, "http://site.test/dir/page?q", html)
            for page_id, html in enumerate(cases)
        ],
        PAGES_SCHEMA,
    )
    actual = collect_sorted_rows(
        pages_df.select("page_id", extract_alias_targets(col("url"), col("html")))
    )
    assert [targets for _, targets in actual] == list(cases.values())
