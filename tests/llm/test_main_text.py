"""Tests for leaf block parsing, the CRF and main text extraction on held-out pages. All pages are synthetic."""

import time
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from softbins.llm.crf import ChainModel, fit_chain_model, pair_marginals
from softbins.llm.main_text import extract_main_text, fit_extractor, label_pages
from softbins.llm.page_blocks import leaf_blocks
from softbins.llm.page_features import block_features
from softbins.llm.page_layouts import generate_synthetic_page
from tests.comparing import collect_sorted_rows
from tests.llm.samples import create_df, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"
A, B, C, D = (prose(seed, 45) for seed in range(4))
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"

HELD_OUT_PAGES = {
    f"""<header><h1>The Daily</h1>{MENU}</header><div class="cookie-banner"><p>{prose(5, 20)}</div><main><article>
    <header><h1>Fish &amp; chips</h1><p>By Kim</header><p>{A}<div class="ad-slot">Buy now.</div><h2>Why</h2><p>{B}
    <ul><li>Salt<li><a href=x>Vinegar</a></ul><form><p>Subscribe today.</p><button>Go</button></form><p>Ok.
    <footer>Filed under food.</footer></article><section id="comments"><article><p>{C}</article></section></main>
    <aside><p>{D}</aside><footer>© The Daily</footer>""": [
        "Fish & chips",
        A,
        "Why",
        B,
        "Salt",
        "Vinegar",
        "Ok.",
    ],
    f"""<body class="has-sidebar"><div id="nav">{MENU}</div><div id="content"><div class="post"><h2>Title</h2>
    <div class="entry-content">{A}<br><br>{B}<table><tr><td>1<td>2</table></div><div class="post-comments">
    <p>{C}</p><p>{D}</p></div></div></div><div id="sidebar"><p>{C}</div>""": [
        "Title",
        A,
        B,
        "1",
        "2",
    ],
    f"""<div class="x1">{MENU}</div><div class="x2"><h1>No hints</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>
    <div class="x3"><h3>More</h3>{MENU}</div><div class="x4">© 2020 Someone.</div>""": [
        "No hints",
        A,
        B,
        C,
    ],
    f"""<div>{MENU}</div><div>We use cookies to improve your visit.</div><div><h1>T</h1><p>{A}<h2>Sub</h2><p>{B}</div>
    <div><h3>2 replies</h3><div><b>Kim</b><p>{C}</div><div><b>Lee</b><p>{D}</div></div>""": [
        "T",
        A,
        "Sub",
        B,
    ],
    f"<div id=content>{MENU}<div><h1>Wrapped</h1><p>{A}<p>{B}</div><div><h3>Also</h3>{MENU}": [
        "Wrapped",
        A,
        B,
    ],
    f"<main><h1>Above</h1><div class=entry-content><p>{A}<p>{B}</div><p>Posted in news</main>": [
        "Above",
        A,
        B,
    ],
    f"<form><nav>{MENU}</nav><article><p>{A}</article></form>": [A],
    f"<p>{A}</p><p>{B}</p>": [A, B],
    f"<nav>{MENU}</nav><footer>Nothing here.</footer>": [],
}

STORY = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"
STORY_LINES = ["Title", A, B]
COMMENTS_SECTION = f'<section id="comments"><h2>Comments</h2><p>{C}</p><p>Thanks for this.</p></section>'
SIDEBAR = f'<div class="sidebar"><h3>About me</h3><p>{D}</p></div>'
LONG_PARAGRAPHS = f"<p>{prose(11, 150)}</p><p>{prose(12, 120)}</p>"
MISLEADING_PAGES = {
    f'<article class="post comments-open">{STORY}</article>{COMMENTS_SECTION}{SIDEBAR}': STORY_LINES,
    f'<article class="post comments-open"><p>{A}</p></article>': [A],
    f'<div class="content-sidebar-wrap"><article>{STORY}{COMMENTS_SECTION}</article>{SIDEBAR}</div>': STORY_LINES,
    f'<div class="layout sidebar-right"><div class="post">{STORY}</div>{COMMENTS_SECTION}{SIDEBAR}</div>': STORY_LINES,
    f'<div class="ad-free share-enabled">{SIDEBAR}<main>{STORY}</main></div>': STORY_LINES,
    f'<div class="content">{MENU}</div><div class="widget">{STORY}<p>{C}</p></div>': [
        *STORY_LINES,
        C,
    ],
    f'<article>{STORY}<h2 id="cookies">Cookies</h2><p>{C}</p></article>': [
        *STORY_LINES,
        "Cookies",
        C,
    ],
    f'<article>{STORY}<section id="related-posts"><h2>Related posts</h2>{MENU}</section></article>': STORY_LINES,
    f'<article>{STORY}<div class="share"><p>Tell your friends.</p></div><aside><p>{C}</aside></article>': STORY_LINES,
    f'<article>{STORY}</article><div class="comments"><h3>Comments</h3>{LONG_PARAGRAPHS}</div>': STORY_LINES,
    f'<article><h2>Title</h2><p>{A}</p></article><div id="sidebar">{LONG_PARAGRAPHS}</div>': [
        "Title",
        A,
    ],
} | {
    f"""<nav>{MENU}</nav><article>{STORY}<section id="{topic.lower().replace(" ", "-")}"><h2>{topic}</h2><p>{text}</p>
    </section>{COMMENTS_SECTION * with_replies}</article><footer>© Someone</footer>""": [
        *STORY_LINES,
        topic,
        text,
    ]
    for topic in (
        "Discussion",
        "Related work",
        "Binary search",
        "Results",
        "Side effects",
        "Legal history",
    )
    for text, with_replies in ((prose(7, 70), True), (prose(8, 14), False))
}

AD_TEXT = "Buy the best shoes in town today."
# Maps each HTML snippet, inserted between two article paragraphs, to the lines it should add to the extracted text.
INSERTED_HTML_CASES = {
    f'<ins class="adsbygoogle">{AD_TEXT}</ins>': [],
    f'<span class="advert">{AD_TEXT}</span>': [],
    f"<amp-ad><div>{AD_TEXT}</div></amp-ad>": [],
    f'<a class="promo" href=x><h3>Our offer</h3><p>{AD_TEXT}</a>': [],
    f'<div itemprop="comment"><p>{D}</p></div>': [],
    '<a id="comments"><amp-ad/></a>': [],
    '<pre><div><span class="comment">// one</span></div><div>go()</div></pre>': [
        "// one",
        "go()",
    ],
    f'<div><span class="alert">Note:</span> {D}</div>': [f"Note: {D}"],
    f"<section><header><h2>Part two</h2></header><p>{C}</p></section>": ["Part two", C],
    f"<blockquote><p>{C}</p><footer>The mayor</footer></blockquote>": [C, "The mayor"],
    f"<details><summary>Show proof</summary><p>{C}</p></details>": ["Show proof", C],
    "<dl><dt>Term</dt><dd>What it means.</dd></dl>": ["Term", "What it means."],
    "<figure><img src=x><figcaption>Photo © Kim</figcaption></figure>": ["Photo © Kim"],
    f"<h2 id=setup><a href=#setup>Setting up</a></h2><p>{C}</p><h6>Least</h6>": [
        "Setting up",
        C,
        "Least",
    ],
}
TEASERS = "".join(
    f"<article><h3><a href=x>Story {n}</a></h3><p>{prose(n, 15)}</p></article>"
    for n in range(3)
)
COMPOSED_PAGES = {
    f"<nav>{MENU}</nav><article><h1>Title</h1><p>{A}</p>{snippet}<p>{B}</p></article>": [
        "Title",
        A,
        *lines,
        B,
    ]
    for snippet, lines in INSERTED_HTML_CASES.items()
} | {
    f"""<site-header><h2>Site</h2>{MENU}</site-header><blog-post>{STORY}</blog-post><comment-list><p>{C}</p>
    </comment-list><app-sidebar><p>{D}</p></app-sidebar><site-footer><p>Made by us.</p></site-footer>""": STORY_LINES,
    f"<main><article>{STORY}</article><section><h2>More stories</h2>{TEASERS}</section></main>": STORY_LINES,
    f"<div>{MENU}</div><div>{STORY}<ul><li>One<li>Two</ul></div><div>© Someone</div>": [
        *STORY_LINES,
        "One",
        "Two",
    ],
    f"""<div role=main><div class=section>{STORY}<div class=admonition><p>Note</p><p>{C}</p></div><div class=highlight>
    <pre>x = 1</pre></div></div></div><div role=navigation>{MENU}</div>""": [
        *STORY_LINES,
        "Note",
        C,
        "x = 1",
    ],
}


def make_simple_page(seed):
    return f"<nav>{MENU}</nav><article><h1>{prose(seed, 4)}</h1><p>{prose(seed + 99)}</p></article><footer>©</footer>"


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        label_pages(
            create_df(
                spark, [(n, make_simple_page(n)) for n in range(30)], PAGES_SCHEMA
            )
        )
    )


def extract_text_lines(spark, model, pages):
    rows = collect_sorted_rows(
        extract_main_text(create_df(spark, enumerate(pages), PAGES_SCHEMA), model),
        "page_id",
        "text",
    )
    return [text.split("\n") if text else [] for _, text in rows]


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a\n <b>b</b>c&nbsp;&lt;d&#x3e; &amp;amp;<p>e<br>f<br> <br>g",
            ["a bc <d> &amp;", "e f", "g"],
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script ><STYLE>p{}</STYLE>a<!-- <p>no -->b",
            ["ab"],
        ),
        ("<div title='a>b'>1 < 2</span></div>x<div>y", ["1 < 2", "x", "y"]),
        (
            "<b><p>a</b>b</p><p hidden>no<p style='display: none'>no<p>c<svg/><select><option>no</select>",
            ["ab", "c"],
        ),
        (
            "<p style='DISPLAY : None'>no<p style=visibility:hidden>no<p style=backface-visibility:hidden>a",
            ["a"],
        ),
        (
            "<div>a <span class=ad>b</span> <x-menu>c<p>d</x-menu>e</div>",
            ["a b c", "d", "e"],
        ),
        ("a<script>never closed", ["a"]),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
    ],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_inline_element_hints_apply_only_to_fully_enclosed_blocks():
    html = "<div><ins class=ad>a</ins></div><div><ins class=ad>b</ins> c</div><p><b class=ad>d</b></p><a id=ad><p>e"
    has_hint = {block.text: any(block.box.hinted()) for block in leaf_blocks(html)}
    assert has_hint == {"a": True, "b c": False, "d": False, "e": False}


@given(
    st.lists(
        st.sampled_from(
            "<x-ad> </x-ad> <x-post> </x-post> <p> <div> </div> <li> <br> &nbsp; x".split()
        )
    )
)
def test_ancestor_element_ranges_contain_block_index(fragments):
    blocks = leaf_blocks("".join(fragments))
    assert all(
        element.first <= index < element.stop <= len(blocks)
        for index, block in enumerate(blocks)
        for element in block.box.hinted()
    )
    assert len(block_features(blocks)) == len(blocks)


@given(
    st.lists(
        st.sampled_from(
            "< > </ p li td tr div b a br svg script <!-- --> = ' \" &# x".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in leaf_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<a b='",
        *"<div>x <nav>x <b><p> </i> <!-- x<!----> <p><b>x</i> <x-ad>x <x-ad>x<hr>".split(),
    ],
)
def test_pathological_markup_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    block_features(leaf_blocks(piece * 50_000))
    assert time.process_time() - start_time < 10


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 7):
        emissions, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        scores = {
            labels: np.exp(
                emissions @ labels
                + sum(transitions[pair] for pair in pairwise((0, *labels)))
            )
            for labels in product((0, 1), repeat=length)
        }
        chain_model = ChainModel(
            dict(zip("012345", emissions.tolist())), transitions.tolist()
        )
        assert tuple(
            chain_model.decode(
                [[str(position), "unknown"] for position in range(length)]
            )
        ) == max(scores, key=scores.get)
        marginals = pair_marginals(
            np.append(emissions, [0, 0])[None],
            transitions,
            np.arange(length + 2)[None] < length,
        )
        expected = np.average(list(scores), axis=0, weights=list(scores.values()))
        assert marginals[0, :length, :, 1].sum(axis=1) == pytest.approx(expected)


def test_transitions_determine_label_when_features_are_ambiguous():
    sequences = [[["in"], ["?"], ["in"]], [["out"], ["?"], ["out"]]]
    labels = [[True] * 3, [False] * 3]
    assert (
        list(map(fit_chain_model(sequences * 5, labels * 5).decode, sequences))
        == labels
    )


def test_generalizes_to_unseen_layouts(spark, model):
    assert extract_text_lines(spark, model, HELD_OUT_PAGES) == list(
        HELD_OUT_PAGES.values()
    )


def test_text_and_structure_override_misleading_classes_and_ids(spark, model):
    assert extract_text_lines(spark, model, MISLEADING_PAGES) == list(
        MISLEADING_PAGES.values()
    )


def test_classifies_inline_and_custom_elements(spark, model):
    assert extract_text_lines(spark, model, COMPOSED_PAGES) == list(
        COMPOSED_PAGES.values()
    )


def test_held_out_accuracy(spark, model):
    pages = dict(
        generate_synthetic_page(prose(seed).split(), seed) for seed in range(300)
    )
    pairs = [
        (set(actual), set(text.split("\n")))
        for actual, text in zip(extract_text_lines(spark, model, pages), pages.values())
    ]
    n_correct = sum(len(actual & expected) for actual, expected in pairs)
    assert n_correct >= 0.95 * max(
        sum(len(actual) for actual, _ in pairs),
        sum(len(expected) for _, expected in pairs),
    )


def test_training_labels_determine_extracted_text(spark):
    footer_labels_df = create_df(
        spark,
        [(make_simple_page(n), "©") for n in range(20)],
        "html string, text string",
    )
    assert extract_text_lines(
        spark, fit_extractor(footer_labels_df), [make_simple_page(50)]
    ) == [["©"]]


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<div>" * 3000 + f"<p>{A}" * 3000
    rows = [
        (1, None),
        (2, ""),
        (None, make_simple_page(1)),
        (3, long_page),
        (3, long_page),
        (4, "<<<>"),
    ]
    pages = with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)).withColumn(
        "text", lit("old")
    )
    actual = collect_sorted_rows(
        extract_main_text(pages, fit_extractor(label_pages(pages))), "page_id", "text"
    )
    assert actual[:4] == [(1, ""), (2, ""), *[(3, "\n".join([A] * 3000))] * 2]
    assert actual[5:] == [(None, f"{prose(1, 4)}\n{prose(100)}")]


def test_empty_input_returns_no_rows(spark):
    pages = create_df(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages, fit_extractor(label_pages(pages))).collect() == []
