"""Tests for wrapper inference and main-text extraction on synthetic sites."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.llm import queries
from basketline.llm.html_extraction import extract_main_text, infer_wrappers
from basketline.llm.main_text import extract_article_text
from basketline.llm.wrappers import MAX_WRAPPER_NODES, Node, page_expression
from basketline.session import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = "We and our partners keep small files on your device. " * 12
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{advert}</aside><footer>Tags</footer></article>
        <section id=comments>{comments}</section></main><footer>{advert}</footer>""",
    "named boxes": """<div class="page has-sidebar"><div id=topMenu>{menu}</div>
        <div class=cookie-bar>{notice}</div><div class=post><h1>{title}</h1>
        <div class=post-body>{body}<div class=ad-slot>{advert}</div></div></div>
        <div class=sidebar><p>{advert}</p></div><form><p>{notice}</p></form></div>""",
    "meaningless names": """<div class=a>{menu}</div><div class=b><p>{notice}</p></div><div class=c>
        <div class=d><h1>{title}</h1><div class=e>Tell a friend.</div>{body}</div>
        <div class=f>{comments}</div></div><div class=g>{advert}</div>""",
    "no names": """<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div><p>{notice}</p></div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <td>{advert}</table>""",
    "flat": "{menu}<h1>{title}</h1>{body}{comments}<div class=z>{notice}</div>",
    "title apart": """<form><div class=t><h1>{title}</h1></div><div class=u>{advert}</div>
        <div class=v>{body}</div><div class=w>{menu}</div></form>""",
    "comments in the article": """<article><h1>{title}</h1><h4>3 comments</h4>{body}
        <div class=q><h3>Comments (3)</h3>{comments}</div></article>""",
    "labelled adverts": """<article><h1>{title}</h1><div><small>Advertisement</small><p>{advert}
        </div>{body}<div class=x>Sponsored: {advert}</div></article>""",
    "links in the article": """<article><h1>{title}</h1>{body}
        <div class=r><h3>{advert}</h3>{menu}</div></article>""",
    "teasers": """<div class=c><h1>{title}</h1>{body}</div><div class=t><article><h3>{advert}</h3>
        <p>{advert}</article><article><h3>{advert}</h3><p>{advert}</article></div>""",
    "misleading names": """<div class=content-sidebar-wrap><article class="post comments-open">
        <h1>{title}</h1>{body}</article></div><div class=comments>{comments}</div>
        <footer>{notice}{notice}</footer>""",
    "all in a form": "<form><div class=menu>{menu}</div><div><h2>{title}</h2>{body}</div></form>",
    "lesser title": "<nav>{menu}</nav><article><header><h2>{title}</h2></header>{body}</article>",
    "own header": "<nav>{menu}</nav><div class=c><header><h1>{title}</h1></header>{body}</div>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title = generate_text(seed, 5)
    paragraphs = [generate_text(100 * seed + i, 40) for i in range(2 + seed % 4)]
    comment_template = "<div class=k><div class=m>reader {}</div><p>{}</p></div>"
    parts = {
        "title": title,
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "menu": "<ul>"
        + f"<li><a href=/x>{generate_text(seed, 2)}</a>" * (3 + seed % 3)
        + "</ul>",
        "comments": "".join(
            comment_template.format(i, generate_text(-seed - i, 50))
            for i in range(seed % 7)
        ),
        "advert": generate_text(seed + 5000, 9),
        "notice": COOKIE_NOTICE,
    }
    return LAYOUTS[layout].format(**parts), "\n".join([title, *paragraphs])


def learn_page_wrapper(*pages: str) -> Node:
    wrapper, *other_expressions = map(page_expression, pages)
    for expression in other_expressions:
        wrapper.absorb(expression)
    return Node.from_json(wrapper.to_json())


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = learn_page_wrapper(
        "<h1>a</h1><p>b</p><dl><dt>c<dd>d</dl>",
        "<h1>e</h1><h2>f</h2><p>g<p>h<dl><dt>i<dd>j<dt>k<dd>l</dl>",
    )
    assert str(wrapper) == (
        "<body><h1>#text</h1>(<h2>#text</h2>)?(<p>#text</p>)+"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></body>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, expected = zip(*(make_page(layout, seed) for seed in range(1, 13)))
    wrapper = learn_page_wrapper(*pages)
    assert (
        tuple(extract_article_text(page_expression(page), wrapper) for page in pages)
        == expected
    )


@pytest.mark.parametrize("depth", [50, 1210])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_nested_in_many_unclosed_divs(layout, depth):
    pages, expected = zip(*(make_page(layout, seed) for seed in range(1, 13)))
    pages = ["<div>" * depth + page for page in pages]
    wrapper = learn_page_wrapper(*pages)
    assert (
        tuple(extract_article_text(page_expression(page), wrapper) for page in pages)
        == expected
    )


@pytest.mark.parametrize("box", ["form", "section class=content-sidebar-wrap"])
def test_separates_article_from_boilerplate_in_deeply_nested_page(box):
    opening_tags = "<div>" * 500
    closing_tags = "</div>" * 500
    article = f"<header><h1>Title</h1></header><nav>no</nav>{opening_tags}{generate_text(1, 40)}{closing_tags}"
    page = f"<p>no</p>{opening_tags}<{box}><p>no</p><article>{article}</article><aside>no</aside>"
    assert (
        extract_article_text(page_expression(page)) == f"Title\n{generate_text(1, 40)}"
    )


@pytest.mark.parametrize("length", [45, 70, 3000])
def test_nested_unclosed_divs_are_extracted_as_one_article(length):
    assert extract_article_text(page_expression("<div>x" * length)) == "\n".join(
        "x" * length
    )


def test_template_text_is_kept_without_wrapper():
    page, expected = make_page("meaningless names", 1)
    assert extract_article_text(page_expression(page)) == expected.replace(
        "\n", "\nTell a friend.\n", 1
    )


def test_keeps_content_headings_shared_by_all_articles():
    layout = """<article><h1>{}</h1><h2>Ingredients</h2><table><tr><th>Item<th>Amount
        <tr><td>{}</table><h2>Method</h2><p>{}<h3>Tell a friend</h3><div><a href=x>Mail</a></div>"""
    articles = [[generate_text(3 * seed + i, 9) for i in range(3)] for seed in range(6)]
    pages = [layout.format(*article) for article in articles]
    expected = "{}\nIngredients\nItem\nAmount\n{}\nMethod\n{}".format(*articles[0])
    assert (
        extract_article_text(page_expression(pages[0]), learn_page_wrapper(*pages))
        == expected
    )


def test_linked_site_name_is_not_used_as_title():
    page = f"<div><h1><a href=/>Site</a></h1></div><div><h2>Title</h2><p>{generate_text(1, 40)}</div>"
    assert (
        extract_article_text(page_expression(page)) == f"Title\n{generate_text(1, 40)}"
    )


def test_prose_about_comments_and_adverts_is_kept():
    lines = [
        "Title",
        "Comments on the law",
        "Advertisement is a trade.",
        "Outlook",
        "More.",
    ]
    page = "<h1>{}</h1><h2>{}</h2><p>{}<h2>Related</h2><p>no<h3>no</h3><h2>{}</h2><p>{}"
    assert extract_article_text(page_expression(page.format(*lines))) == "\n".join(
        lines
    )


@pytest.mark.parametrize(
    "page",
    [
        "<h1>Comments</h1><p>Short story.",
        "<h1>Comments</h1><div><div>Sponsored: soap</div><p>Short story.</div>",
        "<h1>Comments</h1><div><p class=ad>Advertisement<p>Short story.</div>",
        "<article><p>Advertisement<p>Comments<br>Short story.</article>",
        "<h3>Related</h3><p>no</p><main><p>Comments<p>Short story.</main>",
    ],
)
def test_boilerplate_label_does_not_remove_article(page):
    assert extract_article_text(page_expression(page)) == "Comments\nShort story."


def test_higher_level_heading_ends_related_section():
    page = "<h3>Related</h3><p>no</p><div><h2>Title</h2><p>Short story.</div>"
    assert extract_article_text(page_expression(page)) == "Title\nShort story."


@pytest.mark.parametrize(
    "story",
    [
        "<div><h1>{}</h1><p>{}</div><div class=ad>no</div><div><p>{}<p>{}</div>",
        "<h1>{}</h1><div class=p1>{}</div><div class=p2>{}</div><div class=p3>{}</div>",
        "<div class=entry-header><h1>{}</h1></div><div class=text>{}<br><br>{}<br><br>{}</div>",
        "<h2>{}</h2><p>{}<blockquote>{}</blockquote><table><tr><td>{}</table>",
        "<h1>{}</h1><section><p>{}</section><section><h2>{}</h2><p>{}</section>",
    ],
)
def test_extracts_article_split_across_elements(story):
    blocks = [
        generate_text(1, 5),
        generate_text(2, 60),
        generate_text(3, 30),
        generate_text(4, 40),
    ]
    page = f"<div class=x>Buy this today</div><div class=y>{story.format(*blocks)}</div><p>© Site"
    assert extract_article_text(page_expression(page)) == "\n".join(blocks)


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<title>T</title><script>var p = "</p><p>no";</script><ARTICLE><h1> A\n &amp;
        <i>B</i>&#x21; </h1><!-- <p>no</p> --><p title="a > b">un<b>believ</b>able 1 < 2<br>next
        <span hidden>no <span>no</span> no</span><button>no</button><p>see <a href=x>this</a> one
        <ul><li>x&lt;y&nbsp;z<li>&amp;amp;</ul><table><tr><td>1<td>2</table></div><h2>End"""
    lines = [
        "A & B!",
        "unbelievable 1 < 2",
        "next",
        "see this one",
        "x<y z",
        "&amp;",
        "1",
        "2",
        "End",
    ]
    assert extract_article_text(page_expression(page)) == "\n".join(lines)


def test_deep_wide_and_irregular_pages_lose_no_text():
    deep_page = (
        "<article>"
        + "<div>x" * 3000
        + "<nav>no</nav>"
        + "</div>" * 3000
        + "<p>y</article><p>no"
    )
    assert extract_article_text(page_expression(deep_page)) == "x\n" * 3000 + "y"
    class_names = generate_text(1, 3000).split()
    page = "".join(f"<p class={name}>{name}" for name in class_names)
    wrapper = page_expression(page)
    wrapper.trim()
    assert len(wrapper.walk()) == MAX_WRAPPER_NODES
    assert extract_article_text(page_expression(page), wrapper) == "\n".join(
        class_names
    )


TAGS = "<div> </div> <p> </p> <h1> <li> <td> <nav> </nav> <article> <br> < &#".split()
TAGS += "<h3> </h3> <ul> <tr> <th> <form> <header> </header> Comments Advert".split()
TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from([*TAGS, "<a href=x>", "<div class=a>", "a", "b c"]), max_size=40
)


@settings(max_examples=300, deadline=None)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=1, max_size=4))
def test_tag_soup_yields_non_empty_trimmed_lines(pages):
    wrapper = learn_page_wrapper(*pages)
    for page in pages:
        text = extract_article_text(page_expression(page), wrapper)
        assert all(line and line == line.strip() for line in text.splitlines())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_multiple_hosts_edge_cases_and_duplicates(spark):
    sites = [
        ("https://Hot.example/", "meaningless names", 40),
        ("http://u@b.example:80/", "flat", 4),
    ]
    cases = [
        (url, *make_page(layout, seed))
        for url, layout, n_pages in sites
        for seed in range(1, n_pages + 1)
    ]
    cases += [("//copies.example", "<p>the same page</p>", "the same page")] * 5
    cases += [
        (None, "bare text", "bare text"),
        ("", None, ""),
        ("x", "", ""),
        ("x", "<nav>a", ""),
    ]
    cases.append(("long.example", "<p>word " * 50_000, "\n".join(["word"] * 50_000)))
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    pages = with_conflicting_columns(create_small_df(spark, [*rows, rows[0]], SCHEMA))
    expected = [(page_id, text, "own") for page_id, (_, _, text) in enumerate(cases)]
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text", "host") == [
        expected[0],
        *expected,
    ]

    wrappers = collect_sorted_rows(infer_wrappers(pages))
    assert Node.from_json(dict(wrappers)["hot.example"]).pages == 41
    assert collect_sorted_rows(infer_wrappers(pages.repartition(3))) == wrappers


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_small_df(spark, [], SCHEMA)).collect() == []


def test_page_texts_query_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "inset",
    [
        '<div><a href="/next"><h3>Next story</h3><p>What it is all about.</p></a></div>',
        '<x-box class="promo"><p>Buy <span>one</span> now.</p><p>Or buy two.</p></x-box>',
        "<video><p>Your browser is old.</p><p>Download the film instead.</p></video>",
    ],
)
def test_drops_all_blocks_inside_link_or_excluded_element(inset):
    first = generate_text(1, 40)
    last = generate_text(2, 40)
    page = f"<article><h1>Title</h1><p>{first}</p>{inset}<p>{last}</p></article>"
    assert extract_article_text(page_expression(page)) == f"Title\n{first}\n{last}"


@pytest.mark.parametrize("unclosed", ['<a href="/">', '<span class="share">'])
def test_unclosed_inline_element_does_not_remove_article(unclosed):
    first = generate_text(1, 40)
    last = generate_text(2, 40)
    body = (
        f"{unclosed}<div></div><p>{first}</p><p>{last}</p><span></span><a name=end></a>"
    )
    page = f"<article><h1>Title</h1>{body}</article>"
    assert extract_article_text(page_expression(page)) == f"Title\n{first}\n{last}"


def test_keeps_heading_inside_link():
    body = '<p>First.</p><a href="#more"><h2>More</h2></a><p>Last.</p>'
    page = f"<article><h1>Title</h1>{body}</article>"
    assert extract_article_text(page_expression(page)) == "Title\nFirst.\nMore\nLast."
