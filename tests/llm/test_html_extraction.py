"""Tests for main-text extraction from HTML. The pages defined here are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.sites import STYLES, SiteGenerator
from tillmark.llm import queries
from tillmark.llm.boosting import BoostedTrees
from tillmark.llm.dom import DomForest
from tillmark.llm.dom_features import PAGE_REGIONS, TreeAggregator, detect_page_regions
from tillmark.llm.html_extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    extract_text_batch,
)

LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About</a></ul>"
LAYOUTS = {
    "semantic tags": """<header><h1>Site</h1><nav>{links}</nav></header>
        <div class="cookie-notice"><p>{noise}</p><button>Agree</button></div>
        <main><article><header><h1>{title}</h1></header>
        {first}<aside>{noise}</aside>{rest}</article>
        <section id="comments"><h2>Comments</h2><article><p>{noise}</p></article></section>
        <form><label>Name</label><textarea>Write here</textarea></form></main>
        <aside><p>{noise}</p></aside><footer><p>{noise}</p></footer>""",
    "class names": """<div id="topNav">{links}</div><div class="wrap"><div class="post-body">
        <h1>{title}</h1>{first}<div class="ad slot">{noise}</div>{rest}</div>
        <div class="commentList"><div><p>{noise}</p></div><div><p>{noise}</p></div></div>
        <div class="sidebar"><p>{noise}</p></div></div><div class="site_footer">Imprint</div>""",
    "no names": """<div><div>{links}</div></div><div><div class="x1"><h1>{title}</h1>{first}{rest}
        </div><div class="x2"><h3>More</h3>{links}</div></div><div>All rights reserved</div>""",
    "table layout": """<table><tr><td>{links}<td><h1>{title}</h1>{first}{rest}</table>
        <div>All rights reserved</div>""",
    "misleading wrappers": """<form><div class="page has-sidebar"><nav>{links}</nav>
        <article class="post comments-open"><h1>{title}</h1>{first}{rest}</article>
        <aside><p>{noise}</p></aside></div></form>""",
}


def make_pages(spark, *pages):
    ids = pa.array([None] * len(pages), pa.int64())
    return spark.createDataFrame(
        pa.table({"page_id": ids, "html": pa.array(pages, pa.string())})
    )


@pytest.fixture(scope="module")
def model(spark) -> BoostedTrees:
    return fit_extractor(make_pages(spark))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p> a\n\t<b>b</b>c <i> d</i> </p>", ["a bc d"]),
        (
            "<P>&lt;b&gt; &amp;lt; &eacute;&#233;&#xE9; a&nbsp;b</P>",
            ["<b> &lt; ééé a\xa0b"],
        ),
        (
            "<p>one<br>two<p><b>three<div>four</div>five",
            ["one", "two", "three", "four", "five"],
        ),
        ('a<script>x = "</p><p>y"</script>b<!-- <p>c --><style>p {}</style>', ["ab"]),
        (
            "<title>t</title><p title='a > b' x=\"<\">1 < 2 > 0</span></div>",
            ["1 < 2 > 0"],
        ),
        ("<p>cut</p><a href=", ["cut"]),
        ("<p>cut</p><script>never closed", ["cut"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    forest = DomForest()
    forest.add_page(page)
    assert list(filter(None, forest.texts)) == blocks


def test_tokenizes_attributes_and_detects_hidden_elements():
    forest = DomForest()
    forest.add_page(
        "<div id=topNav class='a_b AD'><div hidden><div style='display: none'>"
        "<div style='overflow: hidden' aria-hidden=false data-id=menu>"
    )
    assert forest.names[1:] == [
        ("top", "nav", "a", "b", "ad"),
        ("hidden",),
        ("hidden",),
        (),
    ]


@pytest.mark.parametrize(
    "classes, parts",
    [
        ("post tag-social category-ads has-sidebar comments-enabled", ["article"]),
        ("commentlist", ["comments"]),
        ("rightsidebar adslot", ["sidebar", "advert"]),
        ("commentary research platform football", []),
    ],
)
def test_region_detection_matches_compound_classes_and_ignores_modifiers(
    classes, parts
):
    forest = DomForest()
    forest.add_page(f"<div class='{classes}'>text</div>")
    assert (
        list(
            itertools.compress(
                PAGE_REGIONS, detect_page_regions(forest, TreeAggregator(forest))[1]
            )
        )
        == parts
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(5, 4000)).astype(np.float32)
    labels = (features[0] > 0) ^ (features[3] > 0.5)
    trees = BoostedTrees.fit(
        features[:, :3000], labels[:3000], trees=30, feature_share=0.8
    )
    assert ((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.96


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_tree_consistent_labeling(seed):
    rng, forest = random.Random(seed), DomForest()
    path = [forest.add(-1, "body")]
    for _ in range(8):
        path = path[: rng.randint(1, len(path))]
        path.append(forest.add(path[-1], "div"))
    tree = TreeAggregator(forest)
    log_odds = np.array([rng.gauss(0, 1) for _ in range(9)])
    labelings = np.array(list(itertools.product([False, True], repeat=9)))
    consistent = labelings[(labelings <= labelings[:, tree.parents]).all(axis=1)]
    assert (
        decode(tree, log_odds).tolist()
        == consistent[(consistent @ log_odds).argmax()].tolist()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    rng = random.Random(0)
    title, first, *rest = [
        generate_text(rng, num_words) for num_words in (7, 60, 3, 45, 80)
    ]
    page = LAYOUTS[layout].format(
        links=LINKS,
        noise=generate_text(rng, 40),
        title=title,
        first=f"<p>{first}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in rest),
    )
    assert extract_text_batch([page], model) == ["\n".join([title, first, *rest])]


@pytest.mark.parametrize("style", STYLES)
def test_excludes_long_comment_threads_and_sidebars(model, style):
    generator = SiteGenerator(style, seed=1)
    pages, articles = zip(*(generator.page() for _ in range(200)))
    assert sum(map(str.__eq__, extract_text_batch(pages, model), articles)) >= 190


def test_query_extracts_article_from_every_sample_page(spark, large):
    expected = {}
    for page_id, url, page in queries.read_table(spark, large, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, texts))
        expected[page_id] = (url, text, len(text))
    assert {
        row.page_id: row[1:] for row in queries.page_texts(spark, large).collect()
    } == expected


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    line = generate_text(random.Random(0), 50)
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{line}' * 6000}</article>"
    nested_page = f"{'<div>' * 3000}<article><p>{line}</p></article>"
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "<script>" + "<" * 100_000,
        long_page,
        nested_page,
        nested_page,
    ]
    result = extract_main_text(
        with_conflicting_columns(make_pages(spark, *pages), "text"), model
    ).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "",
        "",
        "\n".join([line] * 6000),
        line,
        line,
    ]
    assert_conflicting_columns_preserved(result)
    assert extract_main_text(make_pages(spark), model).collect() == []
