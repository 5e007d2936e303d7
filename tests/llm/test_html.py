"""Test main-text extraction on synthetic sites with known article text."""

import pyarrow as pa
import pytest

from starmart.llm import html_templates
from starmart.llm.html_templates import extract_page_text
from tests.llm.corpus import generate_text, with_clashing_columns


def create_pages_df(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def article(number, length=40):
    blocks = [generate_text(f"{number} {n}", length) for n in range(1 + number % 4)]
    return [
        generate_text(f"title {number}", 4),
        *blocks,
        *["A line that many share."] * (number % 3 == 0),
    ]


def to_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def labelled_page(number, blocks):
    """Build a page whose sections are identified by semantic markup."""
    return f"""<!DOCTYPE html><html><head><title>{blocks[0]}</title><script>a="</p>"</script></head>
        <body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
        <div class="cookieNotice">{generate_text(f"notice {number}", 9)}</div>
        <main><article><header><h1>{blocks[0]}</h1></header>{to_html_paragraphs(blocks[1:2])}
        <div class="ad-slot">{generate_text(f"ad {number}", 30)}</div>{to_html_paragraphs(blocks[2:])}
        <section id="comments"><p>{generate_text(f"comment {number}", 400)}</p></section></article>
        <aside>{generate_text(f"aside {number}", 500)}</aside><form><p>Sign up</p></form></main>
        <footer>&copy; Site</footer></body></html>"""


def anonymous_page(number, blocks):
    """Build a page whose sections can only be identified by comparing pages of the same site."""
    comments = "".join(
        f'<div class="k"><div class="k1">user{n}</div><p>{generate_text(f"c {number} {n}", 50)}</p></div>'
        for n in range(number % 5)
    )
    return f"""<body><div class="q1"><p>{generate_text("about us", 300)}</p></div>
        <div class="q2"><h2>{blocks[0]}</h2><div class="q5">Print this page</div>
        {to_html_paragraphs(blocks[1:])}<p>Thank you for reading.</p></div>
        <div class="q3"><p>{generate_text(f"teaser {number}", 25)}</p></div>
        <div class="q4">{comments}</div>"""


@pytest.fixture(scope="module")
def sites():
    """Return the URL, HTML and expected article text for each page."""
    specs = [
        (f"https://a.example/{n}", labelled_page, n, article(n)) for n in range(12)
    ]
    specs += [
        (f"HTTP://B.example:80/{n}", anonymous_page, n, article(n))
        for n in range(20, 35)
    ]
    specs += [("https://b.example/short", anonymous_page, 44, article(44, length=3))]
    specs += [
        (f"https://copies.example/{n}", labelled_page, n, article(4)) for n in range(12)
    ]
    specs += [
        (url, labelled_page, 7, article(7))
        for url in ("https://alone.example", "?", None)
    ]
    return [
        (url, render(seed, blocks), " ".join(blocks))
        for url, render, seed, blocks in specs
    ]


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_extracts_article_text_from_all_pages(
    spark, settings, sites, broadcast_threshold
):
    long_article = article(1, length=30_000)
    cases = [
        *sites,
        (
            "https://a.example/long",
            labelled_page(1, long_article),
            " ".join(long_article),
        ),
    ]
    cases += [
        ("https://a.example/none", html, "") for html in (None, "", "<nav>Home</nav>")
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_pages_df(
        spark, [(page_id, url, html) for page_id, (url, html, _) in indexed_cases]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        actual = [
            tuple(row) for row in html_templates.extract_main_text(pages_df).collect()
        ]
    expected = [(page_id, url, text) for page_id, (url, _, text) in indexed_cases]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_non_semantic_page_returns_boilerplate_without_template():
    assert extract_page_text(
        anonymous_page(44, article(44, length=3))
    ) == generate_text("about us", 300)


def test_empty_input_returns_no_rows(spark):
    assert html_templates.extract_main_text(create_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;amp; b&#33; &lt;p&gt;\n\t c&nbsp;d</p>", "a &amp; b! <p> c d"),
        ("<p>un<b>bro</b>ken<br>line<p>next", "unbroken line next"),
        ("<p title='a > b'>x <!-- <p>no</p> --> y < z", "x y < z"),
        ("<article><p><b>a<br><p>b</article><footer>c", "a b"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        (
            "<article><p>a <span class=ad>no <span>no</span></span>b<p hidden>no</article>",
            "a b",
        ),
        ("<form><div><h1>a</h1><p>b</p></div></form>", "a b"),
        (
            "<div class=has-sidebar><h1>a</h1><div class=body><p>b c</p></div></div>",
            "a b c",
        ),
        ("</div><P>a</P><STYLE>p {}</STYLE><script>never closed <p>no", "a"),
        ("<p>a</p><div class='cut", "a"),
        ("plain text", "plain text"),
        (
            "<main><section id=x><h1>a</h1><p>long text</section><section id=y><p>b",
            "a long text b",
        ),
        (
            "<h1>a</h1><div class=x><p>the story</div><div class=mainmenu>b c d e f g",
            "a the story",
        ),
        (
            "<div><div id=p>up</div><h1>a</h1><div id=q>b</div><div id=r><p>the first part</div>"
            "<div id=s><p>the rest</div><div id=t><p>no</div></div>",
            "a b the first part the rest",
        ),
        (
            "<table><tr><td><a href=x>Front page</a><td><h1>a</h1>b<br>c</table>",
            "a b c",
        ),
        (
            "<div class=x>menu</div><div class=y>one line<br>and more</div>",
            "one line and more",
        ),
        (
            "<article><p>a <a href=b>b</a><div><a href=c>Next story</a> <a href=d>Share</a>",
            "a b",
        ),
        (
            "<article><p>the story<div class=x>" + "<div class=y><p>hi</div>" * 2,
            "the story",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_text_from_markup(source, text):
    assert extract_page_text(source) == text
