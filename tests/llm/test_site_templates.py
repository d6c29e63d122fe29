import html
import re

import pytest

from herdflow.llm import queries, site_templates
from herdflow.llm.html_outline import Outline
from tests.llm.helpers import collect_by_id, generate_text, read_rows

LONG_TEXT = generate_text("long", 40)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        (
            "<P>a&amp;lt;b &#x1F600;\n\t c&nbsp;d<p>un<b>bro</b>ken<br>next",
            "a&lt;b 😀 c d\nunbroken\nnext",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>y',
            "y",
        ),
        (
            '<p title="a > b">x</p><a href=/x/>link</a> goes on and on',
            "x\nlink goes on and on",
        ),
        (
            "<header>h</header><nav>n</nav><p>x<aside>a</aside><form>f</form><footer>e",
            "x",
        ),
        (
            "<div>out</div><main><p>x</p><div class='ad slot'>buy</div><p hidden>no<p>y</main>",
            "x\ny",
        ),
        (
            f"<article><header><h1>t</h1></header><p>x</article><div id=comments>{LONG_TEXT}</div>",
            "t\nx",
        ),
        (
            f"<form><div class=has-sidebar><h1>t</h1><p>{LONG_TEXT}</div><div>rest</div></form>",
            f"t\n{LONG_TEXT}",
        ),
        (
            "<article><h1>t</h1><pre><i class=comment># c</i></pre></article><article>teaser",
            "t\n# c",
        ),
        (
            "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><table><tr><td>1<td>2</table>",
            "1\n2",
        ),
        ("<p>x</p></div></b><p>y<img src='cut", "x\ny"),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<a " * 20_000, "deep", id="very deep"
        ),
    ],
)
def test_extracts_main_text_from_single_page(page, text):
    assert Outline(page).main_text() == text


def test_template_subtree_removal_is_scoped_to_host(spark):
    boilerplate = generate_text("about", 30)
    quote = generate_text("quote", 10)
    articles = [[generate_text(i, 40), *([quote] if i < 3 else [])] for i in range(6)]

    def render_html(paragraphs, wrap_in_article=False):
        body = "".join(f"<p><b>Note:</b> {paragraph}</p>" for paragraph in paragraphs)
        inner_html = (
            f"<div class=x{len(body)}><p>{boilerplate}</p></div><div>{body}</div>"
        )
        return f"<article>{inner_html}</article>" if wrap_in_article else inner_html

    def render_text(paragraphs):
        return "\n".join(f"Note: {paragraph}" for paragraph in paragraphs)

    rows = [
        (i, f"http://Site.example:80/{i}", render_html(article))
        for i, article in enumerate(articles)
    ]
    rows += [
        (10 + i, "https://site.example/copy", render_html(articles[5]))
        for i in range(20)
    ]
    rows += [
        (40 + i, f"http://small.example/{i}", render_html(articles[3 + i], True))
        for i in range(3)
    ]
    rows += [
        (50, "http://other.example/", render_html(articles[5])),
        (51, None, render_html(articles[5])),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    actual = collect_by_id(site_templates.extract_text(pages_df), "page_id")
    assert [actual[i]["text"] for i in range(6)] == [
        render_text(article) for article in articles
    ]
    assert (actual[10]["text"], actual[10]["n_template_subtrees"]) == (
        render_text(articles[5]),
        2,
    )
    assert {actual[i]["text"] for i in (42, 50, 51)} == {
        f"{boilerplate}\n{render_text(articles[5])}"
    }


def extract_site(spark, html_pages):
    """Return the extracted text and removed subtree count for each page of a single host."""
    rows = [(i, f"http://site.example/{i}", page) for i, page in enumerate(html_pages)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    extracted = collect_by_id(site_templates.extract_text(pages_df), "page_id")
    return [
        (extracted[i]["text"], extracted[i]["n_template_subtrees"])
        for i in range(len(rows))
    ]


@pytest.mark.usefixtures("either_size")
def test_removes_section_specific_templates_within_host(spark):
    sections = ["news"] * 10 + ["shop"] * 10 + ["rare"] * 9
    pages = [
        f"<p>{generate_text(name, 30)}<p>{generate_text(i, 40)}"
        for i, name in enumerate(sections)
    ]
    actual = extract_site(spark, pages + pages[-1:])
    assert actual[:20] == [(generate_text(i, 40), 1) for i in range(20)]
    assert actual[20:29] == [
        (f"{generate_text('rare', 30)}\n{generate_text(i, 40)}", 0)
        for i in range(20, 29)
    ]
    assert actual[29] == actual[28]


def test_removes_rotating_blocks_and_keeps_shared_article_paragraphs(spark):
    articles = [
        [generate_text(i, 40), *([generate_text("quote", 10)] if i < 15 else [])]
        for i in range(30)
    ]
    pages = [
        f"<div>{generate_text(f'offer {i % 10}', 10)}</div><article><p>{'<p>'.join(paragraphs)}</article>"
        for i, paragraphs in enumerate(articles)
    ]
    assert extract_site(spark, pages) == [
        ("\n".join(paragraphs), 1) for paragraphs in articles
    ]


def test_block_frequency_includes_pages_with_duplicate_articles(spark):
    pairs = [
        (generate_text(i, 40), generate_text(f"offer {j}", 10))
        for i in range(3)
        for j in range(4)
    ]
    pages = [f"<div>{offer}</div><article>{text}</article>" for text, offer in pairs]
    assert extract_site(spark, pages) == [(text, 1) for text, _ in pairs]


def test_keeps_wrapped_article_repeated_across_pages(spark):
    posts_by_page = [
        [LONG_TEXT],
        *(
            [LONG_TEXT, generate_text(i, 40)] if i < 12 else [generate_text(i, 40)]
            for i in range(30)
        ),
    ]
    pages = [
        "".join(f"<div><article>{post}</article></div>" for post in posts)
        for posts in posts_by_page
    ]
    assert extract_site(spark, pages) == [
        ("\n".join(posts), 0) for posts in posts_by_page
    ]


def test_long_article_is_not_truncated():
    paragraphs = [generate_text(i, 20) for i in range(10_000)]
    assert Outline("<p>".join(paragraphs)).main_text() == "\n".join(paragraphs)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(queries.page_main_texts(spark, sample_dir), "page_id")
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        row = actual[page["page_id"]]
        assert (row["text"], row["n_chars"]) == (expected, len(expected))
