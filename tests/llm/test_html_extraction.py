"""Tests for sum-product inference, model training and article extraction on unseen layouts. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.dom import parse
from patronage.llm.html_extraction import (
    ContentModel,
    augment_with_layouts,
    sample_weakly_labelled_pages,
    train_content_model,
    with_main_text,
)
from patronage.llm.page_features import features
from patronage.llm.tree_model import Forest
from tests.llm.support import documents, sort_rows, prose, collect_sorted_rows

NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"
PAGE_TEMPLATES = [
    "<nav>{links}</nav><div class=ad>{short}</div><article>{article}</article><footer>&copy; {short}</footer>",
    "<header><h1>Site</h1>{links}</header><main>{article}<section id=comments><article><p>{long}</article></section>",
    "<body class=has-sidebar><div class='wrap with-sidebar'><div class=postContent>{article}</div>"
    "<div class=sidebar><p>{short}</div></div><div class='cookie-notice'><p>{short}</p></div>",
    "<form id=page><div>{links}</div><div class=x1>{article}</div><div><p>&copy; {short}</div></form>",
    "<table><tr><td>{links}<td>{article}<td><p>{short}</table>",
    "<div><div>{article}</div><div><div><p>{short}</p></div><div><p>{short}</p></div></div></div>",
    "<div>{links}</div>{article}<div><div><b>Ann</b><p>{long}</p></div><div><b>Bo</b><p>{long}</p></div></div>",
    "<div class=a1>{article}</div><div><article><p>{short}</article><article><a href=b>{short}</a></article></div>",
    "<article>{article}<aside><p>{long}</aside><form><label>Mail</label><input></form><div hidden>{short}</div>"
    "<div class=share>{links}</div><script>let a = '</p>{short}'</script></article><div><p>{long}</p></div>",
]


def page(template, seed):
    blocks = [prose(5, seed), prose(40, seed + 0.1), "Yes.", prose(60, seed + 0.2)]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    html = template.format(
        links=NAV_LINKS_HTML,
        article=article,
        short=prose(14, seed + 0.3),
        long=prose(200, seed + 0.4),
    )
    return html, "\n\n".join(blocks)


def pages(spark, rows):
    pages_df = documents(spark, rows).toDF("page_id", "html")
    return pages_df.selectExpr("*", "'mine' AS text", "'mine' AS shard")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *enumerate(page(PAGE_TEMPLATES[0], seed)[0] for seed in range(30)),
        (None, None),
        (3, ""),
    ]
    labelled = sample_weakly_labelled_pages(pages(spark, rows), max_pages=20)
    return train_content_model(augment_with_layouts(labelled, layouts=15), shards=2)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 3, 6, 6])
    depths = np.array([0, 1, 2, 2, 1, 3, 0, 1])
    forest = Forest(parents, depths, rng.integers(0, 2, 8), rng.normal(size=(8, 3)))
    weights = rng.normal(size=7)
    states = np.array(list(product([0.0, 1.0], repeat=8)))
    potentials = np.exp(
        [weights @ forest.statistics(state, state * state[parents]) for state in states]
    )
    node_marginals, edge_marginals = forest.marginals(weights)
    np.testing.assert_allclose(node_marginals, potentials @ states / potentials.sum())
    np.testing.assert_allclose(
        edge_marginals[depths > 0],
        (potentials @ (states * states[:, parents]) / potentials.sum())[depths > 0],
    )


def test_extracts_articles_from_unseen_layouts(spark, model):
    cases = [page(template, 100 + i) for i, template in enumerate(PAGE_TEMPLATES)]
    extracted = with_main_text(
        pages(spark, enumerate(html for html, _ in cases)), model
    )
    assert model != ContentModel()
    assert collect_sorted_rows(extracted, "page_id", "text") == list(
        enumerate(text for _, text in cases)
    )


def make_misleading_pages():
    """Yield (html, main text) pairs for pages with misleading or missing tag, class and id hints."""
    title = prose(5, "title")
    first = prose(40, "first")
    inner = prose(30, "own")
    last = prose(50, "last")
    fragments = [
        (
            f"<section id=discussion><h2>Discussion</h2><p>{inner}</section>",
            ["Discussion", inner],
        ),
        (
            f"<div id=related-work><h2 id=comments>Comments</h2><p>{inner}</div>",
            ["Comments", inner],
        ),
        (
            "<pre><code><span class=hljs-comment># add</span>\nx += 1</code></pre>",
            ["# add x += 1"],
        ),
        (
            "<p>Use <code>x <span class='token comment'># one</span></code>, then go.",
            ["Use x # one, then go."],
        ),
        (f"<div><p>{inner}</p></div>", [inner]),
        (f"<div class=box><div><p>{inner}</p></div></div>", [inner]),
        ("<div><button>Share</div>", []),
        (
            "<p>a <ruby>b<rt>c</rt></ruby> d <picture><img></picture>e <nobr>f</nobr> <x-y>g</x-y>",
            ["a bc d e f g"],
        ),
        (
            f"<p>{inner} <span class=ad>Buy it now</span> and on.</p>",
            [f"{inner} and on."],
        ),
        (f"<p>{inner}<svg><svg></svg><text>label</text></svg></p>", [inner]),
        (f"<b><p>{inner}</b> and on.</p>", [f"{inner} and on."]),
        (
            f"<section class=discussion><div><p>{inner}</div><div><p>{inner} too</div></section>",
            [],
        ),
    ]
    for tag in ("article", "div"):
        for fragment, blocks in fragments:
            html = f"<div>{NAV_LINKS_HTML}</div><{tag}><h1>{title}</h1><p>{first}</p>{fragment}<p>{last}</p></{tag}><div>Bye</div>"
            yield html, "\n\n".join([title, first, *blocks, last])
    yield f"<article><header><h1>{title}</h1><p>By Ann</header><p>{first}</article>", f"{title}\n\n{first}"


def test_trained_model_outperforms_priors_on_misleading_markup(spark, model):
    markups, texts = zip(*make_misleading_pages())
    trained, untrained = (
        [
            row.text
            for row in sorted(
                with_main_text(
                    pages(spark, enumerate(markups)), content_model
                ).collect()
            )
        ]
        for content_model in (model, ContentModel())
    )
    assert trained == list(texts)
    assert sum(actual != text for actual, text in zip(untrained, texts)) >= 4


def test_labelled_pages_override_priors(spark):
    def make_directory_page(seed):
        html, text = page(
            "<div><p><a href=a>Home</a><p><a href=b>About us</a></div><div>{article}</div>",
            seed,
        )
        return html, f"Home\n\nAbout us\n\n{text}"

    labelled = spark.createDataFrame(
        [*map(make_directory_page, range(10)), ("<p>unlabelled", None)],
        "html string, text string",
    )
    html, text = make_directory_page(99)
    trained_model = train_content_model(labelled.coalesce(1), shards=1, firmness=1e-4)
    assert with_main_text(pages(spark, [(1, html)]), trained_model).first().text == text


def test_handles_html_entities_whitespace_and_edge_cases(spark, model):
    long_text = prose(100_000, 0)
    cases = [
        (
            1,
            "<article><p> a&amp;lt;&#x41;&nbsp;\n <b>b</b>c<br>d<p><a href=x>e</a> f",
            "a&lt;A bc d\n\ne f",
        ),
        (
            1,
            "<div class='post has-comments'>one<br>two<br> <br>three</div>",
            "one two\n\nthree",
        ),
        (2, f"<article>{'<div>' * 3000}{long_text}", long_text),
        (3, "</div></p>just text", "just text"),
        (4, "<title>Only a title</title><!-- and a comment", ""),
        *[(None, html, "") for html in (None, None, "")],
    ]
    extracted = with_main_text(pages(spark, [case[:2] for case in cases]), model)
    assert collect_sorted_rows(extracted, "page_id", "text", "shard") == sort_rows(
        (page_id, text, "mine") for page_id, _, text in cases
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- = ' & &# ; x a p li td h1 span nav script class".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(parts):
    nodes = parse("".join(parts))
    assert all(node.depth == nodes[node.parent].depth + 1 for node in nodes[1:])
    assert np.isfinite(np.array(features(nodes), dtype=float)).all()


def test_empty_input_returns_prior_model_and_no_rows(spark):
    assert (
        train_content_model(sample_weakly_labelled_pages(pages(spark, [])))
        == ContentModel()
    )
    assert with_main_text(pages(spark, []), ContentModel()).collect() == []
