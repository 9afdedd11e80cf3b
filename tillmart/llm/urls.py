"""Filter URLs by host and path rules, and propagate blocks to their aliases.

Redirects and canonical links identify URLs that refer to the same page. Each connected component of
this link graph is an alias group, and a block on one member propagates to the others. Only built-in
Spark functions are used. HTML is scanned once, and only URLs are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillmart.llm.frames import literal_array
from tillmart.operators.components import connected_components
from tillmart.operators.skew import lookup_join
from tillmart.storage.scratch import materialize

# Maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_HOST_LABELS = 127
# Also matches comments and scripts, with an empty capture group, so that tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def extract_host(url: Column) -> Column:
    """Extract the host from the first `://` up to `/`, `?` or `#`, lowercasing A-Z; empty for null or no `://`."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty for null or no `://`."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `classify_urls` from (verdict, host, path) tuples."""
    return spark.range(1).select(
        inline(literal_array(rules, "verdict:string,host:string,path:string"))
    )


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query, dropping the scheme and fragment. Return null if it has no host."""
    query = regexp_extract(url, r"://[^?#]*([^#]*)", 1)
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return when(extract_host(url) != "", concat(extract_host(url), path, query))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against `base` to an absolute URL."""
    path, suffix = (
        regexp_extract(reference, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), lit("/"))
    merged = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .otherwise(
            concat(
                lit("https://"),
                extract_host(base),
                _remove_dot_segments(merged),
                suffix,
            )
        )
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return btrim(value, lit("\"' \t\r\n"))


def extract_alias_targets(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""

    def extract_reference(tag: Column) -> Column:
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""",
            1,
        )
        return when(
            _extract_attribute(tag, "rel").rlike(r"(?i)\bcanonical\b"),
            _extract_attribute(tag, "href"),
        ).when(lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)

    tags = F.filter(
        regexp_extract_all(html, lit(_LINK_OR_META_TAG)),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    references = F.filter(transform(tags, extract_reference), lambda ref: ref != "")
    return transform(
        references, lambda ref: _resolve_url(url, replace(ref, lit("&amp;"), lit("&")))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `ruling`, the longest matching rule and its verdict, to a materialized DataFrame with `host` and `path`."""
    num_labels = least(regexp_count("host", lit(r"\.")) + 1, lit(_MAX_HOST_LABELS))
    suffixes = transform(
        sequence(lit(1), num_labels),
        lambda n: call_function("substring_index", "host", lit("."), -n),
    )
    candidates = (
        urls.select("host", "path").distinct().withColumn("suffix", explode(suffixes))
    )
    valid_rules = rules.filter(
        col("verdict").isin("allow", "block") & (col("host") != "")
    )
    host_rules = valid_rules.select(
        lower("host").alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rule = concat("suffix", "prefix")
    rule_match = struct(
        length(rule).alias("length"),
        (col("verdict") == "allow").alias("allows"),
        rule.alias("rule"),
    )
    matches = lookup_join(candidates, host_rules, "suffix").filter(
        col("path").startswith(col("prefix"))
    )
    longest_matches = matches.groupBy("host", "path").agg(
        F.max(rule_match).alias("ruling")
    )
    return lookup_join(urls, longest_matches, ["host", "path"], "left")


def _url_columns(url: Column) -> list[Column]:
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _normalize_url(url).alias("address"),
    ]


def _group_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each linked `address` to its alias group's minimum address (`alias_of`) and blocking rule, if any."""
    source, target = (
        struct(*_url_columns(col(name))).alias(name) for name in ("url", "target")
    )
    links = materialize(
        links.select(source, target).filter(col("url.address") != col("target.address"))
    )
    components = connected_components(
        links.select(col("url.address").alias("a"), col("target.address").alias("b"))
    )
    nodes = materialize(links.select(inline(array("url", "target"))).distinct())
    members = materialize(
        _match_rules(nodes, rules)
        .join(components.withColumnRenamed("node", "address"), "address", "left")
        .select("address", coalesce("root", "address").alias("alias_of"), "ruling")
    )
    blocking_rule = when(~bool_or("ruling.allows"), F.min("ruling.rule"))
    group_rules = members.groupBy("alias_of").agg(blocking_rule.alias("inherited_rule"))
    return materialize(
        lookup_join(members.drop("ruling"), group_rules, "alias_of").distinct()
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the `host`, `path`, `rule` and `verdict` for each row of `pages` (`page_id`, `url`, `html`).

    Each row of `rules` (`verdict`, `host`, `path`) matches by path prefix on its host and all
    subdomains. Verdicts take precedence in this order:

    1. The verdict of the longest rule matching the page itself; allow wins ties.
    2. Allow, if a rule allows any of its aliases. A blocked page cannot taint a site by linking to it.
    3. Block, if a rule blocks any of its aliases. That rule is returned as `inherited_rule`.
    4. Allow by default.

    Aliases come from the HTML and from `redirects` (`url`, `target`), and may chain through URLs that
    were never fetched. `alias_of` identifies the alias group. A null or malformed URL has an empty host
    and path and no aliases, and is allowed. Null HTML has no links. Duplicate rows and null ids are
    classified normally, and other columns are ignored. Empty `pages` produces empty output, and empty
    `rules` allows all pages.
    """
    url = col("url")
    targets = extract_alias_targets(col("url"), col("html"))
    parsed = materialize(
        pages.select("page_id", "url", *_url_columns(url), targets.alias("targets"))
    )
    links = parsed.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    pages_with_rules = _match_rules(parsed.drop("url", "targets"), rules)
    inherited_rule = when(col("ruling").isNull(), col("inherited_rule"))
    is_allowed = coalesce("ruling.allows", inherited_rule.isNull())
    return lookup_join(
        pages_with_rules,
        _group_aliases(links, rules),
        "address",
        "left",
        skewed_like=parsed,
    ).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        when(is_allowed, "allow").otherwise("block").alias("verdict"),
        "alias_of",
        inherited_rule.alias("inherited_rule"),
    )
