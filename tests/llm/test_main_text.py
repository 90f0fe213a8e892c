"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest
from pyspark.sql.functions import lit

from connsift.llm.main_text import extract_main_text, main_text
from tests.llm.texts import collect_sorted, create_documents_df

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Nobody was hurt, officials said."
SECOND_PARAGRAPH = "Work on a new dyke, first planned a decade ago, is now to begin in spring. It will take three years."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>A much longer link, about something else.</a></ul>"
USER_COMMENT = "<p>I was there, and it was far worse than this, believe me. They never tell you the truth, do they?</p>"

LAYOUTS = {
    "semantic": f"""<head><title>Flood</title><style>p{{}}</style><script>x="</p><p>no"</script></head>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Flood</h1><p>By us</p></header>
        {BODY}<aside>{USER_COMMENT}</aside><section id="comments"><article>{USER_COMMENT * 9}</article></section></article>
        </main><form><p>Sign up, today.</p><textarea>{FIRST_PARAGRAPH}</textarea></form><footer>{SECOND_PARAGRAPH}</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div class="cookieBanner">{FIRST_PARAGRAPH}</div><div class="post">
        <h1>Flood</h1><div class="entry">{BODY}<div class="ad-slot">Buy it, now.</div></div></div>
        <div id="sidebar">{USER_COMMENT}</div></div>""",
    "meaningless names": f"""<div class="qa">{LINKS}</div><div class="qb">We use cookies.</div>
        <div class="qc"><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="qd">Buy it</div><p>Yes.<p>{SECOND_PARAGRAPH}</div>
        <div class="qe"><h3>Readers</h3><div class="qf"><p>So true.</p></div><div class="qf">{USER_COMMENT}</div></div>
        <div class="qg">&copy; Somebody</div>""",
    "boxes as paragraphs": f"""<div class="qa">{LINKS}</div><div class="qb"><h1>Flood</h1><div class="qc">{FIRST_PARAGRAPH}</div>
        <div class="qc">Yes.</div><div class="qc">{SECOND_PARAGRAPH}</div></div><div class="qd">All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>Flood</h1>{BODY}<tr><td class=qa>&copy; Somebody</table>",
    "sections": f"""<article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</p></section>
        <section><h2>Yes.</h2><p>{SECOND_PARAGRAPH}</p></section><p hidden>{FIRST_PARAGRAPH}</p></article><!-- <p>{SECOND_PARAGRAPH} -->""",
    "inside a form": f"<form action='a>b'><div><h1>Flood</h1>{BODY}</div><div class=footer>Bye, now.</div></form>",
    "no names at all": f"""<div><div>{LINKS}</div><div><h1>Flood</h1>{BODY}</div><div>{USER_COMMENT}</div>
        <div><p>&copy; Somebody</p></div></div>""",
    "line breaks": f"<div>{LINKS}</div><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}<br><br>Yes.<br> <br/>{SECOND_PARAGRAPH}</div></div>",
    "many comments": f"""<div class="qa"><h1>Flood</h1>{BODY}</div>
        <div class="qb">{f"<div><div>Somebody</div>{USER_COMMENT}</div>" * 40}</div>""",
    "boxed heading": f"""<div class="story"><div class="story-header"><h1>Flood</h1></div><p>{FIRST_PARAGRAPH}</p>
        <div class="qa"><h2>Yes.</h2></div><p>{SECOND_PARAGRAPH}</p></div><div class="qb"><h2>More</h2>{LINKS}</div>""",
    "linked paragraph": f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p><a href=x>Yes.</a><p>{SECOND_PARAGRAPH}</div><p><a href=y>Top</a>",
    "bare": f"<H1>Flood</H1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_keeps_short_blocks_between_paragraphs():
    short_blocks = "<h2>Plan</h2><ul><li>dig<li>build</ul><blockquote>Soon</blockquote><table><tr><td>3<td>years</table>"
    assert main_text(
        f"<div class=x><p>{FIRST_PARAGRAPH}{short_blocks}{LINKS}<p>{SECOND_PARAGRAPH}</div>"
    ).split("\n") == [
        FIRST_PARAGRAPH,
        "Plan",
        "dig",
        "build",
        "Soon",
        "3",
        "years",
        SECOND_PARAGRAPH,
    ]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p>  A&amp;B &lt;p&gt; caf&eacute;\n\t&#x1F600; un<b>broken</b>, <a href=x>linked</a><br>1 < 2 &amp;lt;"
    assert main_text(page) == "A&B <p> café 😀 unbroken, linked 1 < 2 &lt;"


@pytest.mark.parametrize(
    "junk",
    ["<div>" * 30_000, "<a " * 100_000, "<!--" * 100_000, "</p>" * 50_000, "<script>"],
)
def test_tolerates_malformed_html(junk):
    assert main_text(f"<p>{FIRST_PARAGRAPH}</p>{junk}") == FIRST_PARAGRAPH


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav><footer>{FIRST_PARAGRAPH}</footer>",
        BODY,
        BODY,
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
    ]
    pages_df = (
        create_documents_df(spark, pages)
        .withColumnRenamed("text", "html")
        .withColumn("text", lit(1))
    )
    body_text = ARTICLE.removeprefix("Flood\n")
    assert [row.text for row in collect_sorted(extract_main_text(pages_df))] == [
        "",
        "",
        "",
        body_text,
        body_text,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
