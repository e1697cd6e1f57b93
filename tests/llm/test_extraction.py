"""Test main text extraction on synthetic and sample pages with known article text."""

import re
import time
from collections import Counter
from html import unescape

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from cohortlens.llm import extraction
from cohortlens.llm.extraction import (
    TokenWeights,
    find_best_region,
    extract_main_text,
    fit_token_weights,
    main_text,
)
from cohortlens.llm.logistic import fit_logistic
from cohortlens.llm.page_features import Page
from tests.llm.corpus import create_dataframe, prose, with_conflicting_columns
from tests.llm.site_layouts import SITE_TEMPLATES, make_site_page
from tests.support import collect_as_map

PAGES_SCHEMA = "page_id bigint, url string, html string"


def words(seed, count):
    return " ".join(prose(seed, count).split())


def page(seed, wrapper_tag):
    """Return the HTML and main text of a page whose boilerplate has no identifying tags, classes or IDs."""
    blocks = [
        words(seed, 6),
        *(words(seed + n, 20 + 9 * n) for n in range(1, 2 + seed % 4)),
    ]
    menu = "".join(f'<li><a href="/{n}">{words(n, 2)}</a></li>' for n in range(6))
    article_html = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    boilerplate = f"<div><ul>{menu}</ul></div><div><div>{words(-seed, 5)}</div></div>"
    return (
        f"<body>{boilerplate}<{wrapper_tag}>{article_html}</{wrapper_tag}>{boilerplate}</body>",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [(n, None, page(n, "article")[0]) for n in range(60)] + [
        (60, None, None),
        (None, None, "<p>"),
    ]
    return fit_token_weights(
        create_dataframe(spark, rows, PAGES_SCHEMA), max_examples=50
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_is_maximum_subarray(scores):
    region, total = find_best_region(scores)
    boundaries = range(len(scores) + 1)
    assert (
        total
        == sum(scores[region.start : region.stop])
        == max(sum(scores[a:b]) for a in boundaries for b in boundaries)
    )


def test_words_score_positive_tags_negative_and_best_region_is_extracted(weights):
    html, text = page(6, "article")
    tokens = Page(html).tokens
    scores = weights.scores(Page(html))
    assert all(
        score < 0 if token.tag else score > 0 for token, score in zip(tokens, scores)
    )
    regions = [
        slice(start, stop) for stop in range(len(scores) + 1) for start in range(stop)
    ]
    best_region = max(regions, key=lambda region: sum(scores[region]))
    assert (
        "\n\n".join(token.text for token in tokens[best_region] if token.text)
        == main_text(Page(html), weights)
        == text
    )


def test_inverted_weights_break_extraction_despite_article_tag(weights):
    inverted = TokenWeights(
        {feature: -weight for feature, weight in weights.region.items()}, weights.inset
    )
    for html, text in (page(n, "article") for n in range(100, 120)):
        assert main_text(Page(html), weights) == text != main_text(Page(html), inverted)


def test_logistic_fit_recovers_training_log_odds():
    coefficients = fit_logistic(
        [["a"], ["a", "b"], ["c"]],
        np.array([10.0, 90, 1]),
        np.array([100.0, 100, 2]),
        ridge=1e-6,
    )
    assert coefficients == pytest.approx(
        {"a": -np.log(9), "b": 2 * np.log(9), "c": 0}, abs=1e-2
    )


@pytest.mark.parametrize("labelled_by", ["markup", "text"])
def test_fitted_weights_extract_unseen_pages_without_landmarks(
    spark, weights, labelled_by
):
    if labelled_by == "text":
        train_df = create_dataframe(
            spark,
            [(n, None, *page(n, "div")) for n in range(40)],
            f"{PAGES_SCHEMA}, gold string",
        )
        weights = fit_token_weights(train_df, label="gold", layouts=0)
    held_out_pages = {n: page(n, "div") for n in range(100, 160)}
    result_df = extract_main_text(
        create_dataframe(
            spark,
            [(n, None, html) for n, (html, _) in held_out_pages.items()],
            PAGES_SCHEMA,
        ),
        weights,
    )
    assert collect_as_map(result_df, "page_id", "text") == {
        n: text for n, (_, text) in held_out_pages.items()
    }


def test_extracts_held_out_sample_pages_with_and_without_landmarks(
    spark, sample_tables
):
    def get_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", " ", part)).split())
                    for part in blocks
                ),
            )
        )

    def count_words(texts):
        return Counter(
            (page_id, word) for page_id, text in texts.items() for word in text.split()
        )

    pages_df = spark.read.parquet(f"{sample_tables}/pages.parquet")
    fitted_weights = fit_token_weights(pages_df.filter("page_id % 2 = 0"))
    held_out_df = pages_df.filter("page_id % 2 = 1")
    expected = {
        page_id: get_article_text(markup)
        for page_id, markup in collect_as_map(held_out_df, "page_id", "html").items()
    }
    assert (
        collect_as_map(
            extract_main_text(held_out_df, fitted_weights), "page_id", "text"
        )
        == expected
    )

    no_landmarks_df = held_out_df.withColumn(
        "html", regexp_replace("html", "<(/?)(article|nav|footer|div)[^>]*>", "<$1div>")
    )
    actual_words = count_words(
        collect_as_map(
            extract_main_text(no_landmarks_df, fitted_weights), "page_id", "text"
        )
    )
    expected_words = count_words(expected)
    assert (actual_words & expected_words).total() > max(
        0.97 * actual_words.total(), 0.999 * expected_words.total()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text", "plain text"),
        ("<main>one<br>two<br/> <br/>three</main>", "one two\n\nthree"),
        (
            "<p>a &amp;&lt;b&gt; &#233;&#x1F642; &amp;amp; 1 < 2</p>",
            "a &<b> é🙂 &amp; 1 < 2",
        ),
        (
            "<ARTICLE><H1> T </H1><p><b>un<i>closed<br>line<p>\n next\t one </ARTICLE>",
            "T\n\nunclosed line\n\nnext one",
        ),
        (
            '<title>no</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<nav><a>Home</a></nav><footer>Small print</footer>", ""),
        ("<div>Some other words</div><article></article>", "Some other words"),
        (
            """<header><h1>Site</h1></header><div id="cookie-notice">We use many cookies here.</div><main><article>
            <header><h1>Title</h1></header><p>One.</p><div class="ad box">Buy now</div><aside><p>More</aside>
            <form><label>Mail</label><input></form><ul><li>a<li><a href=x>b</a></ul><p hidden>no</p><p class=promo>no
            <p>End.</p><section id="comments"><article><p>First comment</article></section></article>
            <div>Tags</div></main><div class="sidebar"><article>Teaser</article></div>""",
            "Title\n\nOne.\n\na\n\nb\n\nEnd.",
        ),
        (
            '<form><div class="has-sidebar"><div class="post"><p>Wrapped</div><p class="side">no</div></form>',
            "Wrapped",
        ),
        (
            "<article><table><tr><td>1<td>2</table><p>cut off <a href='x",
            "1\n\n2\n\ncut off",
        ),
    ],
)
def test_extracts_expected_text_from_html_snippets(weights, html, text):
    assert main_text(Page(html), weights) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<main>{story}</main>{teaser}",
        "<main>{story}{teaser}</main>",
        '{teaser}<div class="content">{story}</div>',
        "<div>{story}</div>{teaser}",
        "<form><div>{story}</div>{teaser}</form>",
        "{teaser}<form><main>{story}</main></form>",
    ],
)
def test_teaser_article_does_not_replace_main_content(weights, layout):
    blocks = [words(n, 100) for n in range(20)]
    content_html = "".join(f"<p>{block}</p>" for block in blocks)
    html = layout.format(
        story=content_html, teaser=f"<article><p>{words(99, 12)}</p></article>"
    )
    assert "\n\n".join(blocks) in main_text(Page(html), weights)


def test_keeps_long_text_next_to_landmark_but_drops_teaser(weights):
    first, rest = words(1, 300), words(2, 200)
    assert (
        main_text(Page(f"<article><p>{first}</article><div><p>{rest}</div>"), weights)
        == f"{first}\n\n{rest}"
    )
    assert (
        main_text(
            Page(f"<main><p>{first}</main><article><p>{words(3, 20)}</article>"),
            weights,
        )
        == first
    )


def test_fit_samples_labelled_pages_and_warns_if_none_exist(spark):
    unlabelled = [(n, None, f"<p>{words(1, 200)}</p>") for n in range(500)]
    labelled = (500, None, f'<p>Menu</p><article class="rare">{words(1, 50)}</article>')
    assert (
        fit_token_weights(
            create_dataframe(spark, [*unlabelled, labelled], PAGES_SCHEMA), None, 1, 0
        ).region["story rare"]
        > 0
    )
    with pytest.warns(UserWarning, match="No page is labelled"):
        assert fit_token_weights(
            create_dataframe(spark, unlabelled, PAGES_SCHEMA), layouts=0
        ) == TokenWeights({}, {})


def test_labels_match_reference_text_and_ignore_teaser_articles():
    labelled_page = Page(
        "<p>Menu</p><p>One <span class=ad>Buy</span>two</p><p>Three</p>"
    )
    runs = extraction.find_labelled_runs(labelled_page, "One two\n\nThree")
    assert [labelled_page.tokens[position].text for position in runs] == [
        "One ",
        "two",
        "Three",
    ]
    assert (
        extraction.find_article_runs(
            Page(f"<p>{words(1, 200)}</p><article>Teaser</article>")
        )
        == []
    )


TITLE = words(1, 5)
FIRST = words(2, 60)
SECOND = words(3, 70)
OTHER = words(4, 45)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{words(n, 2)}</a></li>' for n in range(20))
    + "</ul>"
)


@pytest.mark.parametrize("titled", [True, False])
@pytest.mark.parametrize(
    "html",
    [
        '<article class="post comments-open">{first}{second}</article>',
        '<article>{first}<section id="discussion">{second}</section></article>',
        '<article>{first}<section id="related-work">{second}</section></article>',
        '<article>{first}<section id="side-effects">{second}</section></article>',
        "<main>{menu}{first}{second}</main>",
        "<main>{first}{second}<div>{menu}</div></main>",
        '<article>{first}{second}</article><div id="userComments"><p>{other}</p><p>{other}</p></div>',
        '<article>{first}{second}</article><div id="comments">'
        + "<div><p>{other}</p></div>" * 30
        + "</div>",
        '<article>{first}<div class="adSlot">{other}</div>{second}</article>',
        "<article>{first}{second}</article><div>{other}</div>",
        "<div><p>{other}</p></div><article>{first}{second}</article><div><p>{other}</p></div>",
    ],
)
def test_extraction_does_not_rely_solely_on_class_id_or_landmark(weights, html, titled):
    first = f"<h1>{TITLE}</h1>" * titled + f"<p>{FIRST}</p>"
    actual = main_text(
        Page(
            html.format(
                first=first, second=f"<p>{SECOND}</p>", menu=MENU_HTML, other=OTHER
            )
        ),
        weights,
    )
    assert actual == "\n\n".join([TITLE] * titled + [FIRST, SECOND])


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_precision_and_recall_on_held_out_layouts(weights, site):
    actual_words = Counter()
    expected_words = Counter()
    for seed in range(30):
        html, text = make_site_page(site, seed)
        actual_words.update(
            (seed, word) for word in main_text(Page(html), weights).split()
        )
        expected_words.update((seed, word) for word in text.split())
    assert (actual_words & expected_words).total() > max(
        0.97 * actual_words.total(), 0.99 * expected_words.total()
    )


def test_extracts_entire_short_article_despite_longer_footer(weights):
    lines = [words(7, 8), words(8, 3)]
    html = f"<nav>{MENU_HTML}</nav><article><h1>{TITLE}</h1><p>{'<p>'.join(lines)}</article><footer>{OTHER}</footer>"
    assert main_text(Page(html), weights) == "\n\n".join([TITLE, *lines])


def test_preserves_code_comments_and_tables(weights):
    code = (
        '<pre><code>x = 1 <span class="hljs-comment"># start at one</span></code></pre>'
    )
    assert (
        main_text(Page(f"<article><p>{FIRST}</p>{code}</article>"), weights)
        == f"{FIRST}\n\nx = 1 # start at one"
    )
    table = "<table>" + "<tr><td>cell</td><td>12</td></tr>" * 6 + "</table>"
    actual = main_text(
        Page(f"<div><p>{words(5, 200)}</p>{table}<p>{SECOND}</p></div>"), weights
    )
    assert actual == "\n\n".join([words(5, 200), *["cell", "12"] * 6, SECOND])


@pytest.mark.parametrize(
    "part",
    [
        "<div>",
        "<b>",
        "</p>",
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "&",
        "<p =",
        "a ",
    ],
)
def test_pathological_markup_takes_linear_time(weights, part):
    start = time.process_time()
    main_text(Page(part * 40_000), weights)
    assert time.process_time() - start < 5


def test_decodes_character_references_of_any_length(weights):
    assert main_text(Page(f"&#{'0' * 5000}65; &#{'9' * 5000};"), weights) == "A \ufffd"


def test_handles_edge_case_rows(spark, weights):
    paragraphs = [words(n, 50) for n in range(3000)]
    cases = {
        None: "",
        "": "",
        "<p>🙂": "🙂",
        "<article><p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    rows = [
        (page_id, url, html)
        for html in cases
        for page_id, url in [(1, "u"), (1, "u"), (None, None)]
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, rows, PAGES_SCHEMA)
    ).selectExpr("*", "1 AS text", "2 AS n_chars")
    expected = Counter(
        (page_id, url, cases[html], len(cases[html])) for page_id, url, html in rows
    )
    assert Counter(extract_main_text(pages_df, weights).collect()) == expected
