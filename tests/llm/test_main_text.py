"""Tests for main-text extraction on synthetic pages with various layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import prose
from tickwright.llm.filters.main_text import extract_main_text, extract_article

BLOCKS = [
    "A headline",
    prose(1),
    "Yes.",
    "Part two",
    "an item",
    "another",
    prose(2),
    "a cell",
    "The end",
]
ARTICLE = "<h1>{}</h1><p>{}<p class=short>{}</p><h2>{}</h2><ul><li>{}<li>{}</ul><p>{}</p><table><tr><td>{}</table><p>{}"
BODY = ARTICLE.format(*BLOCKS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a></li>' for n in range(12))
    + "</ul>"
)
REPLIES = "".join(
    f"<div><div><b>Reader {n}</b></div><div><p>{prose(n, 25)}</p></div></div>"
    for n in range(4)
)
LONG_REPLIES = "".join(f"<article><p>{prose(n, 200)}</p></article>" for n in range(6))
SIGNED_REPLIES = "".join(
    f'<div class="r"><b>Reader {n}</b><p>{prose(n, 120)}</p></div>' for n in range(9)
)
UNSIGNED_REPLIES = "".join(f"<div><p>{prose(n, 200)}</p></div>" for n in range(9))
STORY = BODY.partition("</h1>")[2]

HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <li> <td> <h1> <h2> <b> </b> <br> <nav> <form> <main> <article> </article>".split(),
    *["<", ">", "x.", "Comments", "&", "<a href>", " "],
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}
        <aside>{prose(3)}</aside><form><label>Your name, please.</label><input></form></article>
        <section id="comments">{LONG_REPLIES}</section></main><footer>{prose(4, 300)}</footer>""",
    "named boxes": f"""<div class="cookieNotice">{prose(5)}</div><div class="page has-sidebar"><div class="post">
        {BODY}<div class="ad-slot">{prose(6)}</div></div><div id="sidebar"><p>{prose(7)}</p></div></div>""",
    "nameless boxes": f"""<div>{MENU}</div><div class="a"><p>{prose(5, 12)}</p></div><div class="b"><div class="c">
        {BODY}{MENU}</div><div class="d">{REPLIES}</div></div><div class="e">{prose(6, 15)}</div>""",
    "one table in a form": f"""<form><table><tr><td class="l">{MENU}<td class="m">{BODY}<td class="r">{prose(5, 8)}
        </table></form>""",
    "headline apart": f"""<div class="a"><a href="/">Site</a></div><div class="b"><h1>{BLOCKS[0]}</h1></div>
        <div class="c">{STORY}</div><div class="d">{prose(6, 10)}</div>""",
    "longer signed thread": f'<div class="a">{BODY}</div><div class="b"><h3>Readers say</h3>{SIGNED_REPLIES}</div>',
    "longer thread beside a marked article": f"<article>{BODY}</article><section>{UNSIGNED_REPLIES}</section>",
    "titled thread inside": f"<article>{BODY}<section><h3>9 Comments</h3>{UNSIGNED_REPLIES}</section></article>",
    "thread of nested articles": f"<article>{BODY}<section>{LONG_REPLIES}</section></article>",
    "long notice beside the main element": f'<main>{BODY}</main><div class="a"><p>{prose(5, 900)}</p></div>',
    "lone paragraph beside": f'<div><div class="a">{BODY}</div><div class="b"><p>{prose(5, 70)}</p></div></div>',
    "wrapper and longer comments": f'<div class="sidebar-layout">{BODY}</div><div id="comments">{LONG_REPLIES}</div>',
    "named header of a post": f'<div><div class="entry-header"><h1>{BLOCKS[0]}</h1></div><div>{STORY}</div></div>',
}
LAYOUTS_WITHOUT_HEADLINE = {
    "class that states": f'<article class="post comments-open">{STORY}</article><footer>{prose(5, 400)}</footer>',
    "wrapper": f'<div class="with-sidebar"><div class="a">{STORY}</div><div class="sidebar">{prose(5)}</div></div>',
    "page in a form": f"<form>{MENU}<div>{STORY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>T</title><style>p{}</style><script>if (a<b) x = "</p><p>no."</script></head>'
    assert (
        extract_article(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}").split(
            "\n\n"
        )
        == BLOCKS
    )


@pytest.mark.parametrize("layout", LAYOUTS_WITHOUT_HEADLINE)
def test_extracts_article_without_headline(layout):
    assert extract_article(LAYOUTS_WITHOUT_HEADLINE[layout]).split("\n\n") == BLOCKS[1:]


@pytest.mark.parametrize("tag", ["div", "td"])
def test_splits_paragraphs_on_double_line_breaks(tag):
    text_by_class = {
        "a": prose(5, 10),
        "b": f"{prose(1)}<br>\n<br/>{prose(2)}",
        "c": prose(6, 10),
    }
    page = "".join(
        f'<{tag} class="{name}">{text}</{tag}>' for name, text in text_by_class.items()
    )
    assert extract_article(page).split("\n\n") == [prose(1), prose(2)]


def test_long_sections_after_summary_are_not_treated_as_comments():
    blocks = [text for n in range(3) for text in (f"Part {n}", prose(n, 200))]
    sections = ("<section><div>{}</div><p>{}</p></section>" * 3).format(*blocks)
    page = f'<div class="a"><h1>A headline</h1><p>{prose(9, 20)}</p></div><div class="b">{sections}</div>'
    assert extract_article(page).split("\n\n")[-len(blocks) :] == blocks


def test_comment_section_ends_at_next_heading_of_same_level():
    page = f"<article>{BODY}<h2>Comments (1)</h2><h3>Reader</h3><p>{prose(3)}<h2>Notes</h2><p>{prose(4)}</article>"
    assert extract_article(page).split("\n\n") == [*BLOCKS, "Notes", prose(4)]


def test_threshold_controls_inclusion_of_second_column():
    page = f'<div class="a"><p>{prose(1)}<p>{prose(2)}</div><div class="b"><p>{prose(3)}</div>'
    assert [
        extract_article(page, threshold).count("\n\n") for threshold in (0.5, 0.95)
    ] == [2, 1]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p> Fish &amp;\n\tch<i>i</i>ps&nbsp;&lt;b&gt; &#233;&#x20AC;<br>1 < 2 </p>",
            "Fish & chips <b> é€ 1 < 2",
        ),
        (
            '<p title="a > b">One.<!-- <p>Two. --></p></div></b><p hidden>Three.<p>Four.',
            "One.\n\nFour.",
        ),
        ("<article><p><b>Open, <p>and cut off <a hre", "Open,\n\nand cut off"),
        ("Just text.", "Just text."),
        (
            '<nav>Home.</nav><div class="ad">Buy, now.</div><article></article><footer>Bye.</footer>',
            "",
        ),
        ("<div>" * 5000 + "Deep.", "Deep."),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=[
        "references",
        "hidden",
        "unclosed",
        "no tags",
        "only furniture",
        "deep",
        "overlong reference",
    ],
)
def test_handles_edge_case_markup(html, expected):
    assert extract_article(html) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, max_examples=300)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, small_blocks):
    paragraphs = [prose(n, 30) for n in range(3000)]
    rows = [
        (None, None),
        (2, ""),
        (3, "<p>😀."),
        (3, "<p>😀."),
        (4, "<p>".join(["", *paragraphs])),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    pages = pages.withColumns({"text": F.lit(1), "n_chars": F.lit("x")})
    long_text = "\n\n".join(paragraphs)
    assert collect_sorted_tuples(extract_main_text(pages)) == [
        (None, "", 0),
        (2, "", 0),
        *[(3, "😀.", 2)] * 2,
        (4, long_text, len(long_text)),
    ]
    assert collect_sorted_tuples(extract_main_text(pages.limit(0))) == []
