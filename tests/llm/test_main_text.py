"""Tests for article extraction on synthetic pages, some of them deliberately malformed."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careratio.llm import queries
from careratio.llm.main_text import main_text
from careratio.sources.literals import create_local_dataframe
from tests.llm.corpus import prose

FIRST, SECOND, THIRD, NOISE = (" ".join(prose(seed, 60).split()) for seed in range(4))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>Ok.</p>"
ARTICLE_BLOCKS = ["Title", FIRST, SECOND, "Ok."]
LINKS = "".join(
    f"<li><a href='/{n}'>Another story, number {n}, to read</a>" for n in range(30)
)
COMMENTS = f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 20


@pytest.mark.parametrize(
    "page",
    [
        f"<nav><ul>{LINKS}</ul></nav><div class=ad>{NOISE}</div><article>{BODY}</article>",
        f"<header><h1>Site</h1></header><div id=story>{BODY}</div><footer>{NOISE}</footer>",
        f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>Printed today</div>",
        f"<div class=post>{BODY}</div><section id=comments>{COMMENTS}</section>",
        f"<article>{BODY}<div class=userComments>{COMMENTS}</div><ul>{LINKS}</ul></article>",
        f"<div class=cookie-notice><p>{NOISE}</div><main>{BODY}<aside>{NOISE}</aside></main>",
        f"<body class=sidebar><form><div class='page has-sidebar'>{BODY}</div></form></body>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}</table>",
        f"<head><title>No</title><style>p{{}}</style><script>t='</p>'</script>{BODY}<!-- <p>No -->",
        f"<article>{BODY}<form><p>{NOISE}<input></form><p hidden>No<p style='display: none'>No",
        f"<article><header><h1>Title</h1><p>By us</header><div><p>{FIRST}<p>{SECOND}</div>Ok.",
        f"<h1>Title</h1><div class=part><p>{FIRST}<p>{SECOND}</div><div class=part>Ok.</div>",
        f"<div><article>{BODY}</article></div><div class=x7><p>{NOISE}<p>{NOISE}<p>{NOISE}</div>",
        f"<div>{BODY}<ol class=commentlist>{f'<li><p>{NOISE}' * 9}</ol></div>",
        f"<div><div id=topbar>{NOISE}</div>{BODY}<div class=adslot>{NOISE}</div></div>",
        f"<div>{BODY}</div><div id=kommentare>{COMMENTS}</div>",
        f"<div>{BODY}</div><div><div><h3>20 Comments</h3></div>{COMMENTS}</div>",
        f"<main>{BODY}<section><h2>Comments</h2>{f'<p>{NOISE}' * 9}</section></main>",
        f"<article>{BODY}<div><h2>You may also like</h2><p>{NOISE}</div></article>",
        f"<article>{BODY}<section>{COMMENTS}</section></article>",
        f"<article><h1>Title</h1><article><p>{FIRST}<p>{SECOND}<p>Ok.</article></article>",
        f"<div class=commentary>{BODY}</div>",
        f"<form><div><a href=/>Home</a></div><div>{BODY.replace('h1', 'h2')}</div></form>",
        f"<div class=content-sidebar-wrap>{BODY.replace('h1', 'h2')}<aside>{NOISE}</aside></div>",
        f"<div class='post comments-open'>{BODY}</div><div id=comments>{COMMENTS}</div>",
        f"<article class=sponsored>{BODY}</article><footer>Imprint</footer>",
        f"<nav><ul><li><a href=/>Home<li><a href=/news>News<main>{BODY}</main>",
        f"<article><h1>Title</h1><div><a name=top><p>{FIRST}<p>{SECOND}<p>Ok.</div></article>",
        f"<div>{BODY}<h3>9 comments</h3>{f'<p>{NOISE}' * 9}</div>",
        f"<div>{BODY}<div>- Advertisement -</div><p>Read more: <a href=/>{NOISE}</a></div>",
        f"<div><p>We use cookies. {NOISE}</div><div>{BODY}</div><p>© 2026 A Made-up Site",
        f"<article>{BODY}<span class=sr-only>End of article</span></article>",
    ],
    ids=range(32),
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page).split("\n\n") == ARTICLE_BLOCKS


def test_includes_high_scoring_sibling_of_best_container():
    page = f"<div>{BODY * 2}</div><div><p>{THIRD}<p>{FIRST}</div><div><p>Share<p>Print</div>"
    assert main_text(page).split("\n\n") == [
        *ARTICLE_BLOCKS,
        *ARTICLE_BLOCKS,
        THIRD,
        FIRST,
    ]


def test_keeps_all_sections_with_nested_paragraphs():
    sections = [("One", FIRST), ("Two", SECOND), ("Three", THIRD)]
    page = "".join(
        f"<section><h2>{heading}</h2><div><p>{text}<p>{text}</div></section>"
        for heading, text in sections
    )
    expected = [block for heading, text in sections for block in (heading, text, text)]
    assert main_text(f"<div><h1>Title</h1>{page}</div>").split("\n\n") == [
        "Title",
        *expected,
    ]


def test_high_scoring_table_is_extracted_with_its_article():
    table = (
        f"<table><thead><tr><th>Head</thead><tbody>{f'<tr><td>{THIRD}' * 20}</table>"
    )
    assert main_text(f"<div>{BODY}{table}</div>").split("\n\n") == [
        *ARTICLE_BLOCKS,
        "Head",
        *[THIRD] * 20,
    ]


def test_keeps_article_content_that_resembles_boilerplate():
    blocks = [
        "Advertisement",
        THIRD,
        "Read more: it does you good.",
        "© 2026 The Author",
    ]
    page = f"<div>{BODY}<h2>{blocks[0]}</h2><p>{blocks[1]}<p>{blocks[2]}<p>{blocks[3]}</div>"
    assert main_text(page).split("\n\n") == [*ARTICLE_BLOCKS, *blocks]


@pytest.mark.parametrize("opening", ["form", "div class=sidebar-content-wrapper"])
def test_long_boilerplate_beside_short_article_is_not_treated_as_wrapper(opening):
    assert (
        main_text(f"<article><p>Ok.</article><{opening}><h2>More</h2><p>{NOISE}")
        == "Ok."
    )


def test_long_class_attribute_is_parsed_in_linear_time():
    assert main_text(f"<p class={'x-' * 200_000}>Ok.") == "Ok."


def test_keeps_article_section_titled_comments():
    page = f"<article>{BODY}<section><h2>Comments</h2><p>{THIRD}</section></article>"
    assert main_text(page).split("\n\n") == [*ARTICLE_BLOCKS, "Comments", THIRD]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp; c </p><p> </p>", "a b c"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy</p>", "<b> &amp; é😀 ©"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a> <button>No</button>end",
            "unbroken link end",
        ),
        ("<p><b>one<br>line<br><p>two<br> <br>three", "one line\n\ntwo\n\nthree"),
        ("<ul><li>a<li>b</ul><blockquote>c</blockquote>", "a\n\nb\n\nc"),
        ("<p>1 < 2 <![weird[ x ]]> <?php ?></span>done", "1 < 2 done"),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
        (
            "<h2 id=related-work>a</h2><pre>b <span class=comment># c</span></pre>",
            "a\n\nb # c",
        ),
    ],
    ids=range(8),
)
def test_normalizes_text_inside_blocks(markup, text):
    assert main_text(f"<article>{markup}</article>") == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <nav> <li> <td> <script> <!-- <![ <br> <svg> x , & <".split()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "]), max_size=30).map("".join))
def test_malformed_html_yields_normalized_nonempty_blocks(page):
    text = main_text(page)
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_query_handles_edge_cases_and_very_long_pages(spark, run_query):
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", f"<nav>{NOISE}</nav>", ""),
        (None, "u", "bare 😀", "bare 😀"),
        *[(4, "u", BODY, "\n\n".join(ARTICLE_BLOCKS))] * 2,
        (5, "u", "<div>" * 20_000 + "deep", "deep"),
        (6, "u", f"<p>{FIRST}" * 5000, "\n\n".join([FIRST] * 5000)),
    ]
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    result_df = run_query(
        queries.article_texts, pages=create_local_dataframe(spark, cases, schema)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
