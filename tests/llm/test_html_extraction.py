"""Test malformed HTML parsing, BiLSTM gradients and main text extraction on unseen layouts. All data is synthetic."""

from random import Random

import numpy as np
import pytest

from starmart.llm.bilstm import ForwardPass, init_weights
from starmart.llm.html_blocks import FEATURE_BITS, leaf_blocks
from starmart.llm.html_extraction import (
    extract_main_texts,
    train_block_labeller,
    with_main_text,
)
from starmart.llm.ragged import lengths_to_offsets
from starmart.operators.frames import create_literal_df
from tests.llm.corpus import generate_text, with_extra_columns

# In each layout, the numbered placeholders hold the main text in order, and `x` holds boilerplate.
LAYOUTS = [
    """<body class="has-sidebar"><div id="cookieNotice"><p>{x}<button>OK</button></div><header><h1>Site</h1></header>
    <nav><ul><li><a>Home<li><a>News</ul></nav><main><article><header><h1>{0}</h1></header><p>{1}<aside>{x}</aside>
    <div class="ad-slot">{x}</div><ul><li>{2}</ul></article><section class="user-comments"><article><p>{x}</article>
    <form><label>Name</label><textarea>{x}</textarea></form></section></main><footer><p>{x}</footer>""",
    '<div><a>Home</a> <a>About</a></div><div id="content"><h2>{0}</h2>{1}<br>{2}</div><div>{x}</div>',
    "<div><a>Home</a></div><div>{0}</div><div>{1}</div><p style='display: none'>{x}</p><div>{2}</div>",
    "<form><div role='navigation'>{x}</div><article><p>{0}<blockquote>{1}</blockquote><p>{2}</article></form>",
]

# In these layouts, no tag or name distinguishes the article from the surrounding notices, sidebars and comments.
NON_SEMANTIC_LAYOUTS = [
    """<div class="a1"><p>{x}</div><div class="a2"><a>Home</a> <a>News</a></div><div class="a3"><div class="b1">
    <h1>{0}</h1><p>{1}<p>{2}</div><div class="b2"><h3>About us</h3><p>{x}</div></div><div class="a4">{x}</div>""",
    """<div><ul><li><a>Home</a><li><a>Shop</a></ul></div><div><h1>{0}</h1><div><p>{1}<p>{2}</div></div><div>
    <h3>2 answers</h3><div><b>ann</b><p>{x}</div><div><b>bo</b><p>{x}</div></div><div>All rights reserved</div>""",
    """<table><tr><td colspan=3>{x}<tr><td><a>Home</a><br><a>Links</a><td><h1>{0}</h1>{1}<br><br>{2}
    <td><b>Offers</b><br>{x}<tr><td colspan=3>Last changed in May</table>""",
    "<main><div>{x}</div><article><h1>{0}</h1><p>{1}<p>{2}</article><div><h2>Letters</h2><p>{x}<p>{x}</div></main>",
]

EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "<nav><a>Only a menu</a></nav>": "",
    "plain  text\nwithout markup": "plain text without markup",
    "<article>" + "<div>" * 5000 + "deep \U0001f3b5": "deep \U0001f3b5",
    "<article>"
    + "<p>the same line" * 3000
    + "</article><footer>end": "\n".join(["the same line"] * 3000),
}


def pages(spark, htmls):
    return create_literal_df(
        spark, [(html,) for html in htmls], {"html": "string"}
    ).coalesce(2)


@pytest.fixture(scope="module")
def weights(spark):
    rng = Random(8)
    sample = [
        f"<article><p>{generate_text(rng, 80)}</article><footer>{generate_text(rng, 9)}"
        for _ in range(30)
    ]
    return train_block_labeller(pages(spark, [*sample, *EDGE_CASE_PAGES]))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p> a &amp;\n\t<b>b</b>c&nbsp;&#233; <p><i>d<br>e</p></span>f",
            ["a & bc é", "d", "e", "f"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>1 < 2 <a href='",
            ["a", "b", "c", "1 < 2"],
        ),
        ("<p>a <span class='ad'>b</span> c<![bogus]>", ["a", "b", "c"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
    ],
    ids=[
        "invisible",
        "spaces and references",
        "missing ends",
        "inline advert",
        "endless numbers",
    ],
)
def test_leaf_blocks(html, expected):
    assert [block.text for block in leaf_blocks(html)] == expected


def test_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_weights(3, 4, 2, rng).items()
    }
    offsets = lengths_to_offsets([2, 0, 5, 1, 5])
    inputs = rng.normal(size=(offsets[-1], 3))
    output_gradient = rng.normal(size=offsets[-1])
    forward_pass = ForwardPass(weights, inputs, offsets)
    assert forward_pass.logits[2:7] == pytest.approx(
        ForwardPass(weights, inputs[2:7], lengths_to_offsets([5])).logits
    )
    for name, gradient in forward_pass.gradients(output_gradient).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        logit_delta = (
            ForwardPass(
                weights | {name: weights[name] + perturbation}, inputs, offsets
            ).logits
            - forward_pass.logits
        )
        assert logit_delta @ output_gradient == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_extracts_main_text_from_unseen_layouts(weights):
    rng = Random(9)
    articles = [
        [generate_text(rng, rng.randrange(2, 120)) for _ in range(3)]
        for _ in range(100)
    ]
    boilerplate = (generate_text(rng, rng.randrange(3, 60)) for _ in articles)
    htmls = [
        layout.format(*blocks, x=filler)
        for layout, blocks, filler in zip(LAYOUTS * 25, articles, boilerplate)
    ]
    assert (
        np.mean(
            [
                text == "\n".join(blocks)
                for text, blocks in zip(extract_main_texts(weights, htmls), articles)
            ]
        )
        >= 0.97
    )


def test_extracts_main_text_from_non_semantic_layouts(weights):
    rng = Random(10)
    length_ranges = (range(3, 12), range(10, 120), range(10, 120))
    articles = [
        [generate_text(rng, rng.choice(lengths)) for lengths in length_ranges]
        for _ in range(100)
    ]
    boilerplate = (generate_text(rng, rng.randrange(3, 60)) for _ in articles)
    htmls = [
        layout.format(*blocks, x=filler)
        for layout, blocks, filler in zip(
            NON_SEMANTIC_LAYOUTS * 25, articles, boilerplate
        )
    ]
    assert (
        np.mean(
            [
                text == "\n".join(blocks)
                for text, blocks in zip(extract_main_texts(weights, htmls), articles)
            ]
        )
        >= 0.9
    )


def test_blocks_are_grouped_by_innermost_multi_block_container():
    blocks = leaf_blocks(
        "<div>ab</div><div><h1>cd</h1><div><p>efgh</div><ul><li>ij<li><a>link</a></ul></div>kl"
    )
    assert [block.group_weight for block in blocks] == [0.5, 1, 1, 1, 1, 0.5]
    assert [
        block.text for block in blocks if block.path & FEATURE_BITS["beside_headline"]
    ] == ["cd", "efgh", "ij", "link"]
    assert [
        block.text for block in blocks if block.path & FEATURE_BITS["changes_group"]
    ] == ["ab", "cd", "kl"]


def test_handles_edge_case_and_duplicate_pages(spark, weights):
    rows = with_main_text(
        with_extra_columns(pages(spark, [*EDGE_CASE_PAGES] * 2), "Text", "n_chars"),
        weights,
    ).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in EDGE_CASE_PAGES.values()
    ] * 2
    assert extract_main_texts(weights, ["", "<p>"]) == ["", ""]


def test_training_on_empty_input_returns_usable_labeller(spark):
    weights = train_block_labeller(pages(spark, []), n_composed=50)
    assert with_main_text(pages(spark, []), weights).isEmpty()
    assert extract_main_texts(
        weights, ["<nav>menu</nav><article><p>story</article>"]
    ) == ["story"]
