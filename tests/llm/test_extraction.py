"""Tests for article text extraction, using synthetic HTML pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.extraction import extract_main_text, extract_article_text
from tallyhouse.sources.literal import create_dataframe
from tests.support import collect_rows

ONE, TWO, THREE = (
    f"Paragraph {n}, which is long enough to be prose, has commas, and goes on for a good while more."
    for n in "123"
)
LINKS = "".join(
    f'<li><a href="/{n}">A link with a long label, and a comma, number {n}</a>'
    for n in range(12)
)
NOISE = f"<p>{'Other words, and more of them, ' * 20}</p>"
MENU = "<div><a href=/>Home</a> <a href=/shop>Shop</a></div>"
TEASER = f"<article><h3><a href=/other>Another story</a></h3><p>{'Short, but tempting, ' * 8}</p></article>"
STORY = f"<p>{ONE}</p><p>{TWO}</p>"
TAG_SOUP = [
    markup
    for tag in (
        "a",
        "article",
        "br",
        "button",
        "div",
        "form",
        "h2",
        "li",
        "main",
        "nav",
        "p",
        "pre",
        "span",
        "td",
    )
    for markup in (
        f"<{tag} href=/>",
        f"</{tag}>",
        f"<{tag} class=post>",
        f"<{tag} id=left-sidebar>",
        f"<{tag} hidden>",
    )
]


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{NOISE}</{tag}>"
            for tag in ("nav", "footer", "aside", "form", "script", "style", "noscript")
        ),
        *(
            f"<div class='box {name}'>{NOISE}</div>"
            for name in ("ad", "cookie-notice", "leftSidebar", "share_bar")
        ),
        *(
            f"<div id={name}>{NOISE}</div>"
            for name in ("disqus_thread", "commentlist", "advertising", "gdpr")
        ),
        f"<ins class=adsbygoogle>{NOISE}</ins>",
        f"<div><h2>3 Comments</h2><article>{NOISE}</article><h2>Leave a reply</h2>{NOISE}</div>",
        f"<div>{TEASER * 3}</div>",
        f"<section id=comments><article>{NOISE}</article></section>",
        f'<div hidden>{NOISE}</div><span style="display: none">unseen</span><!-- {NOISE} -->',
        f"<ul>{LINKS}</ul>",
    ],
    ids=lambda html: html[:28],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(tag, furniture):
    article = f"<{tag}><p>{ONE}</p>{furniture}<p>{TWO}</p></{tag}>"
    page = (
        f"<body class='sidebar'><header>{NOISE}</header>{furniture}{article}{furniture}"
    )
    assert extract_article_text(page) == f"{ONE}\n{TWO}"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<div>Site</div><div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div>"
            f"<div><div><p>{THREE}</div></div><div>Buy</div></div>",
            ["Title", ONE, TWO, THREE],
        ),
        (
            f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<tr><td>Imprint</table>",
            [ONE, TWO],
        ),
        (
            f"<form><input><article><header><h1>Title</h1></header><section><p>{ONE}</section><p>End</article></form>",
            ["Title", ONE, "End"],
        ),
        (
            f"<div class='has-sidebar'><p><b>{ONE}<br><p>See <a href='>'>this</a>!<ul><li>a<li>b</ul></div>",
            [ONE, "See this!", "a", "b"],
        ),
        (
            "<title>No</title><script>x='</p>'</script><P>a <i>b</i>c\n &amp;lt; &#233;&#x8A9E; 1 < 2",
            ["a bc &lt; é語 1 < 2"],
        ),
        (
            f"<div id=content class='sidebar-left'><p>{ONE}</p><div class='post comment'>{NOISE}</div></div>",
            [ONE],
        ),
        ("just text", ["just text"]),
        (f"<nav>{ONE}</nav><ul>{LINKS}</ul>", []),
    ],
    ids=[
        "siblings",
        "table layout",
        "page in a form",
        "sloppy markup",
        "references",
        "names",
        "no markup",
        "no article",
    ],
)
def test_extracts_article_from_various_layouts(page, blocks):
    assert extract_article_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=layout-sidebar-right>{MENU}<div>{STORY}</div><div class=sidebar>{NOISE}</div></div>",
        f"<div class=content-sidebar-wrap><article>{STORY}</article><aside>{NOISE}</aside></div><footer>{NOISE}",
        f"<form>{MENU}<div id=content>{STORY}</div><button>Send</button></form>",
        f"<div class=header>{MENU}<article>{STORY}</article>",
        f"<body><nav>{MENU}<div class=post>{STORY}</div></body>",
        f"<div class=modal-open>{MENU}<main>{STORY}</main></div>",
    ],
    ids=lambda html: html[:28],
)
def test_preserves_article_nested_in_boilerplate_element(page):
    assert extract_article_text(page) == f"{ONE}\n{TWO}"


@pytest.mark.parametrize(
    "furniture",
    [
        f"<aside><article>{NOISE}</article></aside>",
        f"<div class=cookie-notice>{NOISE}<a href=/more>More</a></div>",
        f"<form>{NOISE}<button>Send</button></form>",
        f"<div id=comments>{MENU}{NOISE * 20}",
    ],
    ids=lambda html: html[:28],
)
def test_removes_boilerplate_even_when_it_dominates_the_page(furniture):
    assert extract_article_text(f"{MENU}{furniture}") == ""
    assert (
        extract_article_text(f"{MENU}<div>{STORY}</div>{furniture}") == f"{ONE}\n{TWO}"
    )


@pytest.mark.parametrize(
    ("article", "blocks"),
    [
        (
            f"<section>{STORY * 15}</section><section><p>{THREE}</section>",
            [*[ONE, TWO] * 15, THREE],
        ),
        (
            f"<div class=entry><div>Lead</div><div>{ONE * 30}</div><div>End</div></div>",
            ["Lead", ONE * 30, "End"],
        ),
        (
            f"<p>It reads<blockquote>{STORY * 4}</blockquote><ul><li>a</ul>",
            ["It reads", *[ONE, TWO] * 4, "a"],
        ),
        (
            f"{STORY}<pre><code>x = 1 <span class=comment># one</span></code></pre>",
            [ONE, TWO, "x = 1 # one"],
        ),
        (
            f"<h2 id=social-history class=section-header>Social history</h2>{STORY}",
            ["Social history", ONE, TWO],
        ),
        (
            f"<h2>Comments</h2><p>{ONE}<h2>Strings</h2><p>{TWO}",
            ["Comments", ONE, "Strings", TWO],
        ),
        (f"<p>{ONE}<div class=commentary>{TWO}</div><p>{THREE}", [ONE, TWO, THREE]),
        (
            f"{STORY}<button><div>Send</div></button>End<a href=/><div class=ad>Buy</a>Bye",
            [ONE, TWO, "End", "Bye"],
        ),
    ],
    ids=[
        "short section",
        "divs",
        "long quote",
        "code",
        "anchor",
        "chapter",
        "commentary",
        "text after furniture",
    ],
)
def test_preserves_all_article_content(article, blocks):
    assert extract_article_text(
        f"{MENU}<div>{article}</div><div>Imprint</div>"
    ) == "\n".join(blocks)


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "</p>",
        "<a href=x>",
        '<p a="',
        "<",
        "<!--",
        "<script>",
        "<b><li>",
        "<x ",
        "<nav><main>",
        "<h2>Comments",
    ],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    assert extract_article_text(
        f"<article><p>{ONE}</p></article>{piece * 100_000}"
    ).startswith((ONE, "<<<"))
    assert time.process_time() - start_time < 5


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TAG_SOUP), max_size=30))
def test_malformed_html_never_duplicates_or_reorders_words(tags):
    words = [
        int(word)
        for word in extract_article_text(
            "".join(f"{tag} {i} " for i, tag in enumerate(tags))
        ).split()
    ]
    assert words == sorted(set(words))


def test_decodes_numeric_character_references_of_any_length():
    assert extract_article_text(f"&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


def test_extracts_large_pages_in_full_and_treats_null_as_empty(spark):
    rows = [(f"<article>{f'<p>{ONE}' * 20_000}", "old"), (None, "old"), ("", None)]
    pages = create_dataframe(spark, rows, "html string, text string")
    assert collect_rows(extract_main_text(pages), "text") == [
        ("\n".join([ONE] * 20_000),),
        ("",),
        ("",),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
