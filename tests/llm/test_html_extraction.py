import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.html_extraction import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
    main_text,
)
from footfall.sources import load_table
from tests.llm.support import random_text, read_rows, with_extra_columns
from tests.support import make_df, rows

ARTICLE_BLOCKS = ["A headline", random_text(1, 60), "Yes.", random_text(2, 45)]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p>".format(*ARTICLE_BLOCKS)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(9))
BOILERPLATE_HTML = f"<p>{random_text(3, 200)}</p>"

LAYOUTS = {
    "sections": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article>{BOILERPLATE_HTML}</article></section></main>
        <aside><article>{BOILERPLATE_HTML}</article></aside><footer>{BOILERPLATE_HTML}</footer>""",
    "classes": f"""<div class="cookieNotice">{BOILERPLATE_HTML}</div><div class="page has-sidebar">
        <div class=story>{ARTICLE_HTML}</div><div class='side-bar widget'>{BOILERPLATE_HTML}</div></div>""",
    "no hints": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>Sign in now</div><div><div>{ARTICLE_HTML}</div></div>
        <div>Buy this</div><div><ul>{NAV_LINKS_HTML}</ul></div><div>All rights reserved</div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>Buy this<tr><td>Imprint</table>",
    "furniture inside": """<article><header><h1>{}</h1></header><div class="share">Share</div>
        <p>{}</p><div class="ad">Buy this</div><p>{}</p><form><label>Mail</label></form>
        <p hidden>Unseen</p><p>{}</p><footer>Filed under</footer></article>""".format(
        *ARTICLE_BLOCKS
    ),
    "all in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main>{BOILERPLATE_HTML}</form>",
    "marked article": f"""<nav>{NAV_LINKS_HTML}</nav><article class="post comments-open">{ARTICLE_HTML}</article>
        <div id="comments">{BOILERPLATE_HTML}</div><footer>Imprint</footer>""",
    "marked wrapper": f"""Skip to content<div class="layout sidebar-right"><article>{ARTICLE_HTML}</article>
        <aside>{BOILERPLATE_HTML}</aside></div>""",
    "marked wrapper only": f"""<div class="content sidebar-left">{ARTICLE_HTML}</div>
        <footer>All rights reserved</footer>""",
    "form around a div": f"""<form><ul class="menu">{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}</div>
        <div class="comments">{BOILERPLATE_HTML}</div><button>Send</button></form>""",
    "topical sections": """<article><h1>{}</h1><section id="related-work"><p>{}</p></section>
        <section id="discussion"><h2>{}</h2><p>{}</p></section>""".format(
        *ARTICLE_BLOCKS
    )
    + f'<section id="related">{NAV_LINKS_HTML}</section><section id="comments">{BOILERPLATE_HTML}</section>',
    "advert as article": f'<div>{ARTICLE_HTML}</div><div class="ad"><article>Buy this now</article></div>',
    "teaser as article": f"<div>{ARTICLE_HTML}</div><article>Read this next</article>",
    "comment as article": f"<article>{ARTICLE_HTML}<article>{BOILERPLATE_HTML}</article><article>Thanks</article>",
    "hidden article": f"<div hidden><article>{BOILERPLATE_HTML}</article></div><article>{ARTICLE_HTML}</article>",
    "cut off": f"<title>Title</title><script>'<p>' < 1</script><!-- {BOILERPLATE_HTML} -->{ARTICLE_HTML}<a href='",
}


@pytest.fixture(scope="module")
def weights(spark, sample_corpus):
    return fit_token_weights(label_by_markup(load_table(spark, sample_corpus, "pages")))


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5)))
def test_max_sum_subarray_matches_brute_force(scores):
    start, end = max_sum_subarray(scores)
    sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
    assert sum(scores[start:end]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert main_text(LAYOUTS[layout], weights).split("\n\n") == ARTICLE_BLOCKS


def test_training_improves_accuracy_on_unseen_pages_without_semantic_markup(
    weights, data_dir
):
    def accuracy(token_weights: TokenWeights) -> float:
        return sum(
            main_text(stripped_html, token_weights) == text
            for stripped_html, text in pages
        ) / len(pages)

    semantic_tag_pattern = r"(</?)(?:article|nav|footer|aside|header|main|div)\b[^>]*"
    html_docs = [
        page["html"] for page in read_rows(str(data_dir / "sf0.1"), "pages")[-300:]
    ]
    pages = [
        (re.sub(semantic_tag_pattern, r"\1div", html), main_text(html, weights))
        for html in html_docs
    ]
    assert accuracy(weights) >= 0.9 and accuracy(TokenWeights()) <= 0.5


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weights.of(feature) > 0) == feature.endswith("word")
        for feature in weights.seen
    )


def test_training_labels_determine_whether_region_crosses_tag(spark):
    def fit_weights(text: str) -> TokenWeights:
        examples = [(page, text)] * 200 + [
            (None, text),
            (page, None),
            (page, "not on the page"),
        ]
        return fit_token_weights(
            make_df(spark, "html string, main_text string", examples)
        )

    page = f"<div>{ARTICLE_BLOCKS[1]}</div><div>Two words</div>"
    for text in (ARTICLE_BLOCKS[1], f"{ARTICLE_BLOCKS[1]}\n\nTwo words"):
        assert main_text(page, fit_weights(text)) == text


def test_decodes_entities_and_normalizes_whitespace_per_block(weights):
    page = "<p> a&amp;b\n\t&#x1F511; &lt;p&gt; un<b>broken</b> one<br>two 1 < 2</p>\n<p title='>'>c"
    assert main_text(page, weights) == "a&b 🔑 <p> unbroken one two 1 < 2\n\nc"


def test_ties_resolve_to_first_region(weights):
    assert main_text("<div>one two</div><div>six ten</div>", weights) == "one two"


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<div>", "</div>", "<!--", "<svg", "&#99"]
)
def test_parses_adversarial_html_in_linear_time(weights, piece):
    assert main_text(
        f"<p>{ARTICLE_BLOCKS[1]}</p>{piece * 50_000}{'9' * 9_000}", weights
    ).startswith(ARTICLE_BLOCKS[1])


def test_handles_edge_case_rows_and_column_name_collisions(spark, weights):
    long_text = random_text(4, 250_000)
    html_docs = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        "plain é",
        "plain é",
        f"<p>{long_text}",
    ]
    pages = with_extra_columns(
        make_df(spark, "html string", [(html,) for html in html_docs]), "TEXT n_chars"
    )
    extracted = extract_main_text(pages, weights)
    assert extracted.columns == ["html", "a.b c", "text", "n_chars"]
    expected = [(0, "")] * 3 + [(7, "plain é")] * 2 + [(len(long_text), long_text)]
    assert rows(extracted, "n_chars", "text") == expected


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus"])
def test_extracts_exact_article_text_from_sample_pages(spark, request, corpus):
    def extract_article_text(html: str | None) -> str:
        inner_html = "".join(re.findall("(?s)<article>(.*)</article>", html or ""))
        blocks = re.split("</?(?:p|h1)>", re.sub("<br?>", " ", inner_html))
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    corpus_dir = request.getfixturevalue(corpus)
    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_rows(corpus_dir, "pages")
    }
    assert (
        dict(rows(queries.page_texts(spark, corpus_dir), "page_id", "text")) == expected
    )
