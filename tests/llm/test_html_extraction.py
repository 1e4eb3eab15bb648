"""Tests for HTML main-text extraction. The pages and reader comments in this file are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lotledger.llm.html_blocks import extract_blocks
from lotledger.llm.html_examples import generate_synthetic_pages, starter_labeller
from lotledger.llm.html_extraction import (
    BlockLabeller,
    _Pages,
    fit_labeller,
    train_labeller,
    with_main_text,
)
from lotledger.operators.relational import create_literal_df
from tests.llm.corpus import keeps_clashes, prose, add_conflicting_columns
from tests.support import get_sample_dir, read_table_rows

FIRST_PARAGRAPH = "The council met on Tuesday to decide what should become of the old harbour, and talked until late."
SECOND_PARAGRAPH = "Most members want to keep the cranes, although nobody could say who would pay for their upkeep."
LAYOUTS = [
    f"""<header><h1>The Daily Tide</h1><nav><a href=/>Home</a> <a href=/x>Sport</a></nav></header>
    <div id="cookie-notice">We use cookies. <button>Accept</button></div>
    <main><article><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">Boats at half price, this week only</div><p>{SECOND_PARAGRAPH}
    </article><section id="comments"><h3>2 comments</h3><p>I used to play there as a child and I miss it a lot.</p>
    </section></main><aside><p>Our reporter has covered the coast for twenty years and lives by the sea.</p></aside>
    <footer>&copy; The Daily Tide</footer>""",
    f"""<div class="topMenu"><a href=/>Start</a></div><div class="post"><h2>Harbour</h2><div>{FIRST_PARAGRAPH}</div>
    <div>{SECOND_PARAGRAPH}</div></div><div class="sidebar"><p>Rain is expected all along the coast for the rest of the week.</p>
    </div><form><label>Get our letter</label><input></form><div class="site-footer">Made in town since 1901</div>""",
    f"""<div><ul><li><a href=/>Home</a><li><a href=/a>Town</a><li><a href=/b>Weather</a></ul></div>
    <div><h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div>Copyright 2021. All rights reserved.</div>""",
    f"""<table><tr><td><a href=/>Home</a><br><a href=/a>Town</a><td><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
    <tr><td colspan=2>&copy; 1999 The Daily Tide</table>""",
    f"""<form id="form1"><div class="nav"><a href=/>Home</a> <a href=/a>Town</a></div><article><h1>Harbour</h1>
    <p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article><div class="footer">Made in town since 1901</div></form>""",
    f"""<main><article><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article><ol class="comment-list"><li>
    <article class="comment-body"><footer>Kim</footer><div class="comment-content">
    <p>I used to play there as a child and I miss it a lot.</div></article></ol></main>""",
]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d&nbsp;&amp;&#233;&lt;p&gt;<p>e</div>f",
            ["ab c d &é<p>", "ef"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c --><p><b>a<p>b',
            ["a", "b"],
        ),
        (
            "<p>a<script>x</script>b<span hidden>c</span></p><div style='display: none'><p>d</div>e",
            ["ab", "e"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("<![if x]>1 < 2<![bogus[ y ]]><p title='a>b'>c", ["1 < 2", "c"]),
    ],
)
def test_extracts_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in extract_blocks(page)] == blocks


@settings(max_examples=300)
@example(["&#", "9" * 5000])
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/!&#;-["= a9\x00\x1c',
                "<p>",
                "</p>",
                "<a",
                "<svg>",
                "</svg>",
                "<li>",
                "<![",
            ]
        )
    )
)
def test_extraction_handles_arbitrary_markup(fragments):
    (text,) = starter_labeller().main_texts(["".join(fragments)])
    assert text == " ".join(text.split())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in BlockLabeller.untrained(rng).weights.items()
    }
    labeller = BlockLabeller(
        {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    )
    pages = _Pages.of([extract_blocks(page) for page in LAYOUTS])
    is_main = rng.integers(2, size=pages.bounds[-1])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - is_main - labeller.chances(pages))).mean()

    for name, (rows, gradient) in labeller.gradients(pages, is_main).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        labeller.weights[name][rows] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        ), name


def test_block_labels_use_long_range_context_in_both_directions():
    filler = "<p>filler</p>" * 5
    examples = [
        (
            f"<{first_tag}>top</{first_tag}>{filler}<h2>it</h2>{filler}<{last_tag}>end</{last_tag}>",
            ["it"] * ((first_tag, last_tag) == ("h1", "h3")),
        )
        for first_tag in ("h1", "nav")
        for last_tag in ("h3", "nav")
    ]
    assert fit_labeller(examples, steps=300).main_texts(
        [page for page, _ in examples]
    ) == ["it", "", "", ""]


def test_extracts_main_text_from_handwritten_layouts_and_held_out_pages():
    assert starter_labeller().main_texts(LAYOUTS) == [
        f"Harbour {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ] * len(LAYOUTS)
    pages, main_blocks = zip(*generate_synthetic_pages(300, seed=1))
    actual = starter_labeller().main_texts(pages)
    assert sum(
        text == " ".join(blocks) for text, blocks in zip(actual, main_blocks)
    ) >= 0.95 * len(pages)


def test_extracts_main_text_from_sample_and_edge_case_pages(spark):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = [
        (row["html"], extract_article_text(row["html"]))
        for row in read_table_rows(get_sample_dir("sf0.01"), "pages")
    ]
    long_page = f"<nav><a href=/>Home</a></nav><article>{f'<p>{FIRST_PARAGRAPH}' * 8000}</article><footer>End</footer>"
    nested_page = f"<article>{'<div>' * 20_000}<p>{FIRST_PARAGRAPH}</article>"
    rows += [
        (None, ""),
        ("", ""),
        ("<script>x", ""),
        rows[0],
        (long_page, extract_article_text(long_page)),
        (nested_page, FIRST_PARAGRAPH),
    ]
    pages_df = add_conflicting_columns(
        create_literal_df(spark, rows, "html string, expected string"), "text"
    )
    actual = with_main_text(pages_df, starter_labeller()).collect()
    assert [row.text for row in actual] == [expected for _, expected in rows] and all(
        map(keeps_clashes, actual)
    )
    assert with_main_text(pages_df.limit(0), starter_labeller()).collect() == []


def test_trains_labeller_from_labelled_dataframe(spark):
    texts = [prose(random.Random(num_words), num_words) for num_words in range(1, 61)]
    examples = [
        (
            f"<nav><a href=/>{text[:9]}</a></nav><article><p>{text}</article><footer>End",
            [text],
        )
        for text in texts
    ]
    labelled_df = create_literal_df(
        spark, [*examples, (None, None)], "html string, main_blocks array<string>"
    )
    labeller = train_labeller(labelled_df, max_pages=40, steps=60)
    assert labeller.main_texts(
        [f"<nav><a href=/>Home</a></nav><article><p>{FIRST_PARAGRAPH}</p></article>"]
    ) == [FIRST_PARAGRAPH]
    with pytest.raises(ValueError):
        train_labeller(labelled_df, max_chars=0)
