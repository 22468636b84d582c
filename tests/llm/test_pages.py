import re
from html import unescape
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import collect_by_id, prose
from tillwise.llm.pages.blocks import read_page
from tillwise.llm.pages.crf import LinearChainCRF, compute_marginals
from tillwise.llm.pages.extraction import (
    extract_main_text,
    leaf_blocks,
    train_extractor,
)
from tillwise.llm.pages.features import block_features
from tillwise.llm.pages.labelling import label_by_markup, generate_synthetic_page
from tillwise.llm.queries import page_main_texts, read_input
from tillwise.operators.rows import create_literal_table

# Synthetic article content and surrounding boilerplate.
FIRST = f"{prose(1, 40)}."
SECOND = f"{prose(2, 30)}."
ASIDE = f"{prose(3, 15)}."
STORY = f"<h1>A headline</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
MAIN = f"A headline {FIRST} Short. {SECOND}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/about">About us</a></ul>'
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{STORY}</article><section id=comments><article>"
    f"<p>{ASIDE}</p></article></section></main><aside><p>{ASIDE}</p></aside><footer>© Site</footer>",
    f'<div class="cookie-bar">{ASIDE}</div><div id="topMenu">{MENU}</div><div class="post has-comments">{STORY}'
    f'<div class="ad-slot">{ASIDE}</div></div><div class="comment"><div class="content">{ASIDE * 9}</div></div>',
    f"<div>{MENU}</div><div>{STORY}</div><div>© Site. All rights reserved.</div>",
    f"<table><tr><td>{MENU}<td>{STORY}<tr><td>© Site</table>",
    f"<form><nav>{MENU}</nav><article>{STORY}<label>Sign up</label></article><footer>{ASIDE}</footer></form>",
    f"<article><header>{STORY.replace('</h1>', '</h1></header><p hidden>Unseen</p>')}<footer>{MENU}</footer></article>",
    STORY,
]

# Hand-written layouts that mix real boilerplate with main content whose tags, classes or IDs suggest boilerplate.
ARTICLE = f"<article>{STORY}</article>"
FOOT = "<footer>© Site</footer>"
COMMENTS = f'<div class="comments"><h3>Replies</h3>{f"<div><div>Ann</div><p>{ASIDE * 3}</p></div>" * 4}</div>'
LAYOUTS += [
    f"<nav>{MENU}</nav>{body}{FOOT}"
    for body in (
        f'<div class="content-sidebar-wrap"><main>{ARTICLE}</main><aside><p>{ASIDE}</p></aside></div>',
        f'<div class="site-content right-sidebar">{ARTICLE}<div class="sidebar"><p>{ASIDE}</p></div></div>',
        f'<div class="page header-fixed"><header><h1>Site</h1></header>{ARTICLE}{COMMENTS}</div>',
        f'<article class="post comments-open">{STORY}{COMMENTS}</article>',
        f'<div class="widget-container">{ARTICLE}</div><div class="widget"><h3>About</h3><p>{ASIDE}</p></div>',
        "<article>"
        + STORY.replace("</h1>", '</h1><div class="widget-container">')
        + "</div></article>",
        f"<form>{ARTICLE}</form>",
        ARTICLE.replace(
            f"<p>{SECOND}</p>", f'<section id="discussion"><p>{SECOND}</p></section>'
        ),
        ARTICLE.replace("<h1>", '<h1 id="search-results">'),
        f'<div id="nav-drawer-shell"><div class="grid sidebar-first"><div class="entry">{STORY}</div></div></div>',
        f'<article>{STORY}<section id="comments"><h2>2 comments</h2><ol><li><p>{ASIDE}<li><p>{ASIDE}</ol></section>',
    )
]


def make_pages_df(session, html_pages):
    rows = [(page_id, None, html) for page_id, html in enumerate(html_pages)]
    return create_literal_table(
        session, rows, "page_id long, url string, html string"
    ).withColumn("text", lit("extra"))


@pytest.fixture(scope="module")
def model(session, corpus_dir) -> LinearChainCRF:
    return train_extractor(label_by_markup(read_input(session, corpus_dir, "pages")))


def test_extracts_article_from_every_corpus_page(session, corpus_dir):
    def extract_article(html: str) -> str:
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", html)[1]
                )
            ).split()
        )

    expected = {
        row.page_id: extract_article(row.html)
        for row in read_input(session, corpus_dir, "pages").collect()
    }
    actual = collect_by_id(page_main_texts(session, corpus_dir), "page_id")
    assert {page_id: (row.text, row.n_chars) for page_id, row in actual.items()} == {
        k: (t, len(t)) for k, t in expected.items()
    }


def test_extracts_article_from_unseen_layouts(session, model):
    actual = collect_by_id(
        extract_main_text(make_pages_df(session, LAYOUTS), model), "page_id"
    )
    assert {page_id: row.text for page_id, row in actual.items()} == dict.fromkeys(
        range(len(LAYOUTS)), MAIN
    )


def test_block_labels_are_accurate_on_unseen_random_layouts(model):
    is_correct = []
    for seed in range(300):
        html, main_blocks = generate_synthetic_page(
            prose(seed, 200).split(), Random(seed)
        )
        labels = model.decode(block_features(read_page(html)))
        is_correct += [label == (i in main_blocks) for i, label in enumerate(labels)]
    assert np.mean(is_correct) > 0.97


def test_extraction_handles_edge_case_pages(session, model):
    large_html = "<article>" + "<div>" * 3000 + "<p>A sentence.</p>" * 5000
    pages_df = make_pages_df(session, [None, "", f"<nav>{MENU}</nav>", large_html])
    rows = extract_main_text(pages_df.union(pages_df), model).collect()
    assert (
        sorted(row.text for row in rows)
        == [""] * 6 + [" ".join(["A sentence."] * 5000)] * 2
    )
    assert extract_main_text(make_pages_df(session, [])).count() == 0
    assert extract_main_text(make_pages_df(session, [None])).first().text == ""


def test_leaf_blocks_decodes_entities_and_strips_markup(session):
    html = (
        "<title>T</title><style>p{}</style><p>a<b>b</b> &amp;&#x41;&eacute;\n c<br>d<!-- no --><p>1 < 2"
        f"<script>x='</p>'</script>!<![odd]><div>&lt;i&gt;<button><p>Go</button><li>&#{'9' * 5000};&#{'0' * 5000}66;"
    )
    assert leaf_blocks(make_pages_df(session, [html])).first().blocks == [
        "ab &Aé c d",
        "1 < 2!",
        "<i>",
        "�B",
    ]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 6] * 5:
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        paths = list(product((0, 1), repeat=length))
        path_weights = np.exp(
            [
                scores @ path + sum(transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        crf = LinearChainCRF(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert (
            tuple(crf.decode([[str(i)] for i in range(length)]))
            == paths[path_weights.argmax()]
        )
        marginals, expected_transitions = compute_marginals(
            np.append(scores, [0, 0])[None], np.array([length]), transitions
        )
        assert np.allclose(
            marginals[0, :length], path_weights @ paths / path_weights.sum()
        )
        zero_to_one_counts = [list(pairwise(path)).count((0, 1)) for path in paths]
        assert np.isclose(
            expected_transitions[0, 1],
            path_weights @ zero_to_one_counts / path_weights.sum(),
        )


def test_decode_breaks_ties_in_favour_of_boilerplate():
    assert LinearChainCRF({"sure": 1.0}, [[0, 0], [0, 0]]).decode(
        [[], ["sure"], []]
    ) == [False, True, False]
