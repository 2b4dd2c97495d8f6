import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from linkloom.llm import arrays, dom, queries
from linkloom.llm.block_features import extract_block_features
from linkloom.llm.crf import Chains, Crf, _Likelihood, fit_crf
from linkloom.llm.layouts import labelled_page
from linkloom.llm.main_text import (
    extract_main_text,
    fit_extractor,
    generate_layout_pages,
    self_labelled_pages,
)
from linkloom.plans.rows import create_small_df
from tests.comparing import collect_by_id, rows
from tests.llm.samples import generate_prose, read_table_rows, add_conflicting_columns

# Synthetic news page template with a placeholder for each region's tag and attributes.
NEWS_PAGE = """<!doctype html><title>Otters return to the river - Valley Post</title><body>
<{notice}>We use cookies to improve your experience. <a href=/ok>Accept</a></{notice}>
<{header}><h1><a href=/>Valley Post</a></h1><p>News from the valley since 1901</p></{header}>
<{menu}><a href=/a>Home</a> | <a href=/b>Local</a> | <a href=/c>Sport</a></{menu}>
<div><{article}><h1>Otters return to the river</h1><p>{0}<p>{1}<h2>What next</h2><p>{2}</{article}>
<{comments}><h3>2 comments</h3><div><p>{3}</div><div><p>{4}</div></{comments}>
<{sidebar}><h3>Most read</h3><ul><li><a href=/x>Bridge closed for repairs</a></ul></{sidebar}></div>
<{footer}>&copy; Valley Post. All rights reserved.</{footer}>"""
REGION_NAMES = {
    "notice": ("div role=dialog", "div class=cookieBar", "div class=k1"),
    "header": ("header", "div id=masthead", "div class=k2"),
    "menu": ("nav", "div class=main-menu", "div class=k3"),
    "article": ("article", "div class='post has-comments'", "div class=k4"),
    "comments": ("section id=comments", "div class=reader_comments", "div class=k5"),
    "sidebar": ("aside", "div class=sidebar", "div class=k6"),
    "footer": ("footer", "div class=site-footer", "div class=k7"),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_layout_pages(spark))


@pytest.fixture
def extract(spark, model):
    def extract_texts(sources):
        pages_df = create_small_df(
            spark, enumerate(sources), "page_id long, html string"
        )
        return list(
            collect_by_id(extract_main_text(pages_df, model).drop("html")).values()
        )

    return extract_texts


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c", "d", "e"]),
        ("x &lt;p&gt; &amp;amp;&nbsp;&#233; 1 < 2", ["x <p> &amp; é 1 < 2"]),
        ("<script>'</p><p>'</SCRIPT >a<!-- <p>no -->b<style>p{}</style>", ["ab"]),
        ("<div title='a>b'>a<p>b</p>c</i></div></div>d", ["a", "b", "c", "d"]),
        (
            "<p>a<svg><g/><text>no</text></svg>b<span hidden>no</span><button>no</button>",
            ["ab"],
        ),
        (
            "<ul><li>a<li><a>b</ul><table><tr><td>c<td>d<tr><td>e</table><p>f<a href='",
            [*"abcdef"],
        ),
        (f"a&#{'9' * 5000};<!-- never closed <p>", ["a�"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in dom.parse(source).blocks] == blocks


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 0, 1, 7])
    scores = rng.normal(size=13)
    relations = rng.integers(2, size=13)
    crf = Crf(
        {str(n): score for n, score in enumerate(scores)}, rng.normal(size=(2, 2, 2))
    )
    decoded = crf.decode(Chains(lengths, [[str(n)] for n in range(13)], relations))
    for indices in np.split(np.arange(13), np.cumsum(lengths)[:-1]):
        transitions = crf.transitions[relations[indices[1:]]]
        path_scores = {
            labels: scores[indices] @ labels
            + sum(matrix[pair] for matrix, pair in zip(transitions, pairwise(labels)))
            for labels in product((0, 1), repeat=len(indices))
        }
        assert tuple(decoded[indices]) == max(path_scores, key=path_scores.get)


def test_tie_break_excludes_later_block():
    crf = Crf({"x": 1.0}, np.array([[[0, 0], [0, -5.0]]]))
    chains = Chains(np.array([2, 1]), [["x"], ["x"], []], np.zeros(3, int))
    assert crf.decode(chains).tolist() == [True, False, False]


@pytest.mark.parametrize("chunk", [2, 500])
def test_gradient_matches_brute_force(monkeypatch, chunk):
    monkeypatch.setattr(arrays, "SCAN_CHUNK", chunk)
    rng = np.random.default_rng(0)
    lengths = np.array([5, 0, 1, 7])
    labels, relations, weights = *rng.integers(2, size=(2, 13)), rng.normal(size=13 + 8)
    feature_names = [str(n) for n in range(13)]

    def count_features(indices, path):
        pairs = zip(relations[indices[1:]], pairwise(path))
        transition_ids = [13 + 4 * relation + 2 * a + b for relation, (a, b) in pairs]
        return np.bincount([*indices[np.array(path, bool)], *transition_ids, 21])[:21]

    expected = 0
    for indices in np.split(np.arange(13), np.cumsum(lengths)[:-1]):
        all_counts = np.array(
            [
                count_features(indices, path)
                for path in product((0, 1), repeat=len(indices))
            ]
        )
        expected += count_features(indices, labels[indices]) - np.average(
            all_counts, 0, np.exp(all_counts @ weights)
        )
    likelihood = _Likelihood(
        Chains(lengths, [[n] for n in feature_names], relations),
        labels,
        feature_names,
        2,
    )
    np.testing.assert_allclose(
        likelihood.gradient(weights[:13], weights[13:]), expected, atol=1e-12
    )


def test_trains_on_pages_with_1000_blocks(spark):
    def generate_page(seed):
        lines = [f"{generate_prose(8, 1000 * seed + n)}." for n in range(900)]
        menu = "".join(f"<li><a href=/>{generate_prose(1, n)}</a>" for n in range(100))
        return f"<ul>{menu}</ul><div><p>{'<p>'.join(lines)}</div>", "\n".join(lines)

    train_df = create_small_df(
        spark, [generate_page(0), generate_page(1)], "html string, text string"
    )
    test_df = create_small_df(spark, [generate_page(2)[:1]], "html string")
    assert rows(extract_main_text(test_df, fit_extractor(train_df))) == [
        generate_page(2)
    ]


def test_duplicates_do_not_reduce_page_sample_size(spark):
    pages_df = spark.range(50_000).selectExpr(
        "concat('<article><p>Page ', least(id, 999)) AS html"
    )
    assert 150 < self_labelled_pages(pages_df, 200).count() < 250


def test_features_include_innermost_ancestor_when_deeply_nested():
    wrappers = "".join(f"<x-{n}>" for n in range(100))
    [features], _ = extract_block_features(
        dom.parse(f"{wrappers}<blockquote><p>Deep down.")
    )
    assert {name for name in features if name[:3] == "in="} >= {
        "in=other",
        "in=blockquote",
        "in=p",
    }
    assert len(features) < 40


def test_extraction_matches_reference_viterbi(extract, model):
    def extract_reference(source):
        page, paths = dom.parse(source), [(0, ())]
        for features, relation in zip(*extract_block_features(page)):
            emission, transitions = (
                sum(model.weights.get(f, 0) for f in features),
                model.transitions[relation],
            )
            paths = [
                max(
                    (
                        s + label * emission + (transitions[p[-1], label] if p else 0),
                        (*p, label),
                    )
                    for s, p in paths
                )
                for label in (0, 1)
            ]
        return "\n".join(
            block.text
            for block, is_content in zip(page.blocks, max(paths)[1])
            if is_content
        )

    sources = [labelled_page(seed)[0] for seed in range(20_000, 20_060)]
    assert extract(sources) == list(map(extract_reference, sources))


def test_crf_learns_labels_determined_only_by_transitions():
    flips = np.random.default_rng(0).integers(2, size=(200, 6))
    labels = (np.cumsum(flips, axis=1) % 2).astype(bool)
    features = [
        [f"starts {row[0]}"] if i == 0 else [] for row in labels for i in range(6)
    ]
    chains = Chains(np.full(200, 6), features, flips.ravel())
    assert (fit_crf(chains, labels.ravel(), 2).decode(chains) == labels.ravel()).all()


def test_extraction_is_accurate_on_held_out_layouts(extract):
    sources, expected = zip(*map(labelled_page, range(10_000, 10_300)))
    pairs = [
        (set(a.split("\n")), set(b.split("\n")))
        for a, b in zip(extract(sources), expected)
    ]
    correct_chars = sum(
        len(line) for predicted, gold in pairs for line in predicted & gold
    )
    assert correct_chars > 0.97 * sum(
        len(line) for predicted, gold in pairs for line in predicted | gold
    )


def test_extracts_article_with_semantic_tags_descriptive_classes_or_neither(extract):
    paragraphs = [
        f"{generate_prose(num_words, num_words)}." for num_words in (60, 45, 50, 25, 20)
    ]
    tag_variants = (
        dict(zip(REGION_NAMES, tags)) for tags in zip(*REGION_NAMES.values())
    )
    article = [
        "Otters return to the river",
        *paragraphs[:2],
        "What next",
        paragraphs[2],
    ]
    sources = [NEWS_PAGE.format(*paragraphs, **tags) for tags in tag_variants]
    assert extract(sources) == ["\n".join(article)] * 3


def test_edge_case_pages(extract):
    lines = [f"{generate_prose(12, seed)}." for seed in range(5_000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(lines)}"
    nested_page = "<div><b>" * 5_000 + f"<article><p>{lines[0]}"
    actual = extract(
        [None, "", "<nav><a href=/>Home</a></nav>", long_page, nested_page]
    )
    assert actual == ["", "", "", "\n".join(lines), lines[0]]


def test_duplicate_rows_conflicting_columns_and_empty_input(spark, model):
    pages_df = create_small_df(spark, [("<article><p>Just this.",)] * 2, "html string")
    actual = rows(
        extract_main_text(add_conflicting_columns(pages_df, "text page"), model).drop(
            "html"
        )
    )
    assert actual == [("Just this.", "mine")] * 2
    assert rows(extract_main_text(pages_df.limit(0), model)) == []
    untrained_model = fit_extractor(
        create_small_df(spark, [(None, "a")], "html string, text string")
    )
    assert (
        rows(extract_main_text(pages_df, untrained_model).select("text")) == [("",)] * 2
    )


def test_query_returns_article_text_for_each_page(spark, warehouse):
    expected = {}
    for page in read_table_rows(warehouse, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert collect_by_id(queries.page_texts(spark, warehouse)) == expected
