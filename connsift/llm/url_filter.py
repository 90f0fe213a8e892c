"""URL allow and block rules that propagate blocks to a page's aliases, using only SQL functions.

Redirects and canonical links indicate that two URLs refer to the same page. Each connected component of
the link graph is a group of aliases. Blocking any URL in a component blocks the whole component, except
for URLs that a rule explicitly allows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from connsift.functions.expressions import array_of, quoted, unique_column_name
from connsift.functions.expressions import text as literal
from connsift.llm.components import connected_components
from connsift.operators.joins import join_lookup
from connsift.sources.storage import release, snapshot

# A rule allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains.
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = literal(r"://([^/?#]*)([^?#]*)([^#]*)")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANONICAL = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and ``blocked_by`` columns.

    ``rules`` follows ``RULE_SCHEMA`` and may be of any size. Rules containing a null are ignored, and a
    verdict other than ``allow`` or ``block`` raises an error. The longest matching rule takes precedence,
    with ties resolved to ``allow``.

    ``links`` has two columns of URLs that refer to the same page; they need not appear in ``pages``. A URL with
    no matching rule is blocked if a rule blocks any of its aliases, and ``blocked_by`` is the lexicographically
    smallest such rule. A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.

    URLs are never truncated. Duplicate pages are preserved, duplicate links and rules count once, and any
    input may be empty. Existing columns with the same names as the added columns are overwritten.
    """
    url_expr = f"string({quoted(url_col)})"
    links = snapshot(links.toDF("source", "target"))
    urls = pages.selectExpr(f"{url_expr} AS url").union(
        links.selectExpr("explode(array(source, target))")
    )
    rule_matches = snapshot(_best_matching_rules(urls, rules))
    aliases = connected_components(
        links.selectExpr(_address("source"), _address("target"))
    )
    direct_blocks = rule_matches.filter("best.verdict = 'block'").selectExpr(
        f"{_address('url')} AS node", "best.rule"
    )
    component_blocks = (
        join_lookup(direct_blocks, aliases, ["node"])
        .dropna()
        .groupBy("component")
        .agg(F.min("rule").alias("cause"))
    )
    alias_blocks = snapshot(
        join_lookup(aliases, snapshot(component_blocks), ["component"])
        .dropna()
        .select("node", "cause")
    )
    release(links)

    key_col, match_col, address_col, cause_col = (
        unique_column_name(name, pages.columns)
        for name in ("url", "best", "address", "cause")
    )
    keyed_df = pages.withColumns(
        {key_col: expr(url_expr), address_col: expr(_address(url_expr))}
    )
    joined_df = join_lookup(
        join_lookup(keyed_df, rule_matches.toDF(key_col, match_col), [key_col]),
        alias_blocks.toDF(address_col, cause_col),
        [address_col],
    )
    columns = {
        "host": _extract_host(key_col),
        "path": _extract_url_part(key_col, 2),
        "rule": f"{match_col}.rule",
        "verdict": f"coalesce({match_col}.verdict, IF({cause_col} IS NULL, 'allow', 'block'))",
        "blocked_by": f"IF({match_col} IS NULL, {cause_col}, NULL)",
    }
    return joined_df.withColumns(
        {name: expr(sql) for name, sql in columns.items()}
    ).drop(key_col, match_col, address_col, cause_col)


def extract_declared_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the ``source`` and absolute ``target`` URL of each canonical link and meta refresh redirect."""
    href_exprs = (
        f"regexp_extract_all({quoted(html_col)}, {literal(pattern)}, 1)"
        for pattern in (_CANONICAL, _REFRESH)
    )
    raw_links = pages.selectExpr(
        f"{quoted(url_col)} AS source",
        f"explode(concat({', '.join(href_exprs)})) AS href",
    )
    origin = "regexp_extract(source, '^[^:]*://[^/?#]*', 0)"
    absolute_url = f"""CASE
        WHEN href RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN href
        WHEN startswith(href, '//') THEN concat(substring_index(source, ':', 1), ':', href)
        WHEN startswith(href, '/') THEN concat({origin}, href)
        WHEN startswith(href, '?') THEN concat({origin}, {_extract_url_part("source", 2)}, href)
        WHEN startswith(href, '#') THEN source
        ELSE concat({origin}, '/', {_resolve_path(_extract_url_part("source", 2), "href")}) END"""
    return raw_links.selectExpr(
        "source", f"replace({absolute_url}, '&amp;', '&') AS target"
    )


def _resolve_path(base_path: str, relative_path: str) -> str:
    """Return SQL that resolves ``relative_path`` against the directory of ``base_path``."""
    base_dirs = f"regexp_extract_all({base_path}, '([^/]+)/', 1)"
    merge_expr = """CASE _step WHEN '.' THEN _steps WHEN '..' THEN slice(_steps, 1, greatest(size(_steps) - 1, 0))
        ELSE array_append(_steps, _step) END"""
    return f"array_join(aggregate(split({relative_path}, '/'), {base_dirs}, (_steps, _step) -> {merge_expr}), '/')"


def _extract_url_part(url: str, group: int) -> str:
    return f"coalesce(regexp_extract({url}, {_URL_PATTERN}, {group}), '')"


def _extract_host(url: str) -> str:
    return f"translate({_extract_url_part(url, 1)}, '{_UPPER}', '{_UPPER.lower()}')"


def _address(url: str) -> str:
    """Return SQL for the normalised URL that identifies a page (no scheme or fragment), or null if it has no host."""
    address = f"concat({_extract_host(url)}, '/', substr({_extract_url_part(url, 2)}, 2), {_extract_url_part(url, 3)})"
    return f"IF({_extract_url_part(url, 1)} = '', NULL, {address})"


def _best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``best`` rule for each distinct ``url`` that has a match, joining on every host suffix."""
    validated_verdict = "IF(verdict IN ('allow', 'block'), verdict, raise_error('unknown verdict: ' || verdict)) AS verdict"
    rules = snapshot(
        rules.select("verdict", "host", "path")
        .dropna()
        .selectExpr(validated_verdict, "host", "path")
    )
    max_labels = rules.selectExpr("coalesce(max(size(split(host, '[.]'))), 1)").first()[
        0
    ]
    suffixes = array_of(
        f"substring_index(whole_host, '.', -{count})"
        for count in range(1, max_labels + 1)
    )
    parsed_urls = urls.selectExpr(
        "url",
        f"{_extract_host('url')} AS whole_host",
        f"{_extract_url_part('url', 2)} AS whole_path",
    )
    candidates = join_lookup(
        parsed_urls.withColumn("host", expr(f"explode(array_distinct({suffixes}))")),
        rules,
        ["host"],
    )
    best_rule = expr(
        "min(struct(-length(host || path) AS rank, verdict, host || path AS rule)) AS best"
    )
    return (
        candidates.filter("whole_host != '' AND startswith(whole_path, path)")
        .groupBy("url")
        .agg(best_rule)
    )
