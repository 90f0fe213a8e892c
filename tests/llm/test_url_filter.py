import random

from pyspark.sql.functions import lit

from connsift.llm.components import connected_components
from connsift.llm.url_filter import RULE_SCHEMA, extract_declared_links, apply_url_rules
from connsift.sources.tables import create_small_dataframe
from tests.llm.texts import collect_sorted, brute_force_components, get_physical_plan

RULES = [
    ("allow", "example", "/"),
    ("block", "bad.example", "/"),
    ("block", "bad.example", "/"),
    ("allow", "bad.example", "/ok/"),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", None, "/"),
]
LINK_SCHEMA = "source string, target string"


def run_url_filter(spark, urls, links=(), rules=RULES):
    pages_df = create_small_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    )
    name_collision_df = pages_df.withColumns(
        {"verdict": lit(1), "_address": lit(2), "node": lit(3)}
    )
    return apply_url_rules(
        name_collision_df,
        create_small_dataframe(spark, rules, RULE_SCHEMA),
        create_small_dataframe(spark, links, LINK_SCHEMA),
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Bad.Example/A?x=/ok/#y": (
            "www.bad.example",
            "/A",
            "bad.example/",
            "block",
        ),
        "http://bad.example/ok/1": ("bad.example", "/ok/1", "bad.example/ok/", "allow"),
        "http://notbad.example/": ("notbad.example", "/", "example/", "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "a://É.test?u=http://bad.example/": ("É.test", "", None, "allow"),
        "http://x.test/"
        + "a\n" * 100_000: ("x.test", "/" + "a\n" * 100_000, None, "allow"),
        "bad.example/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, [*expected, None])
    rows = collect_sorted(result_df)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values(),
        expected[None],
    ]
    assert {(row["_address"], row.node) for row in rows} == {(2, 3)}
    assert "Python" not in get_physical_plan(result_df)


def test_block_propagates_to_aliases_unless_allowlisted(spark, as_if_large):
    links = [
        ("http://a.test/1", "http://good.example/"),
        ("https://good.example/#top", "http://hop.test"),
        ("http://bad.example/x", "http://HOP.test/"),
        ("http://bad.example/x", None),
        ("http://bad.example/x", "no scheme"),
        ("http://b.test/", "http://c.test/"),
    ]
    urls = [
        "https://a.test/1",
        "http://a.test/1?other",
        "http://good.example/",
        "http://b.test/",
        None,
        "no scheme",
    ]
    rows = collect_sorted(run_url_filter(spark, urls, links * 2))
    assert [(row.verdict, row.blocked_by) for row in rows] == [
        ("block", "bad.example/")
    ] + [("allow", None)] * 5


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []).collect() == []
    assert (
        run_url_filter(spark, ["http://bad.example/"], rules=[]).first().verdict
        == "allow"
    )


def test_extracts_canonical_and_meta_refresh_links(spark):
    expected_targets = {
        '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2">': "https://b.test/x?a=1&b=2",
        "<LINK href='/top' rel=canonical>": "http://a.test/top",
        '<link rel="canonical" href="//c.test/">': "http://c.test/",
        '<link rel="canonical" href="?p=2">': "http://a.test/d/e/page?p=2",
        '<meta content="0; URL=../next" http-equiv="refresh">': "http://a.test/d/next",
    }
    pages = [
        ("http://a.test/d/e/page?q", html)
        for html in [*expected_targets, '<link rel="icon" href="/i">', "", None]
    ]
    links = extract_declared_links(
        create_small_dataframe(spark, pages, "url string, html string")
    ).collect()
    assert sorted(row.target for row in links) == sorted(expected_targets.values())


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(60)] + [
        (500, node) for node in range(300, 700)
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(170)
    ]
    components_df = connected_components(
        create_small_dataframe(spark, [*edges, (1, None), (77, 77)], "a long, b long")
    )
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    assert dict(components_df.collect()) == brute_force_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
