"""Tests for site style tree content extraction. All sites and pages here are synthetic."""

import html
import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from shelfproof.llm import queries
from shelfproof.llm.corpus import read_corpus
from shelfproof.llm.page_tree import PageTree
from shelfproof.llm.site_style import (
    extract_main_text,
    build_style_tree,
    compute_tree_roots,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_dataframe, stored


def pages(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "page_id BIGINT, url STRING, html STRING", rows)
    )


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<P>a\n <b>b</b>c&nbsp;&amp;lt; &#233;<p>d<br>e", ["a bc &lt; é", "d", "e"]),
        ('<script>x="</p><!--"</script>a<!-- <p>no -->b<style>p{}</STYLE >', ["ab"]),
        (
            '<div title="a>b" x=\'"\'>1 < 2 &lt;p&gt;</span></div></div>z',
            ["1 < 2 <p>", "z"],
        ),
        ("<title>t</title><ul><li>a<li>b</ul><svg/><p>cut <a hre", ["a", "b", "cut"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, ["deep"]),
    ],
    ids=["references", "hidden", "stray", "unclosed", "deep"],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in PageTree(source).blocks] == blocks


MENU_HTML = '<div class="m"><ul><li><a href="/">Home</a><li><a href="/{n}">Story {n}</a></ul></div>'
FOOTER_HTML = '<div class="f">All rights reserved by the owners of this site. Printed on request.</div>'
ARTICLE_HTML = "<h1>{title}</h1><p>{a}</p><p>{b}</p>"
COMMENTS_HTML = '<div class="c7"><div class="r"><p>{c}</p></div><div class="r"><p>{d} {c}</p></div></div>'
# Pairs of (layout template, expected article blocks).
LAYOUTS = [
    (f'<div class="post comments-open">{ARTICLE_HTML}</div>', "{title}|{a}|{b}"),
    (
        f'<div class="layout sidebar-left"><div class="w">About us</div><div>{ARTICLE_HTML}</div></div>',
        "{title}|{a}|{b}",
    ),
    (
        f'<article>{ARTICLE_HTML}<section id="related-work"><p>{{c}} {{a}} {{b}} {{d}}</p></section>'
        '<h2 id="social-impact">Social impact</h2><p>{d}</p></article>',
        "{title}|{a}|{b}|{c} {a} {b} {d}|Social impact|{d}",
    ),
    (
        f"<article>{ARTICLE_HTML}<table><tr><th>Year<th>Sum<tr><td>2020<td>{{n}}</table>"
        '<h2 class="sub">Sources</h2><ul><li><a href="/x">Annual report</a></ul></article>',
        "{title}|{a}|{b}|Year|Sum|2020|{n}|Sources|Annual report",
    ),
    (f"<article>{ARTICLE_HTML}</article>{COMMENTS_HTML}", "{title}|{a}|{b}"),
    (
        f'<div class="k"><div class="e">{ARTICLE_HTML}</div>{COMMENTS_HTML}</div>',
        "{title}|{a}|{b}",
    ),
    (
        '<div class="k"><div class="t"><h1>{title}</h1></div><div class="e"><p>{a}</p>'
        '<div class="z">Sign up for our weekly letter today</div><p>{b}</p></div></div>',
        "{title}|{a}|{b}",
    ),
    (
        '<div class="t"><h1>The site</h1></div><div class="e"><p>{a}<p>{b}</div>',
        "{a}|{b}",
    ),
    (
        f'<table><tr><td><a href="/">Up</a><td>{ARTICLE_HTML}<td>Our partners</table>',
        "{title}|{a}|{b}",
    ),
    (ARTICLE_HTML, "{title}|{a}|{b}"),
    (
        '<div><header><h1>{title}</h1></header><div class="e">{a}</div></div>',
        "{title}|{a}",
    ),
    (
        f'<div class="b">{ARTICLE_HTML}</div><div class="b"><p>{{c}}</p></div>',
        "{title}|{a}|{b}|{c}",
    ),
    (
        f'<main><section>{ARTICLE_HTML}<h2 id="menu">Menu</h2></section><section id="cookies">{{c}}'
        '</section><section>{d}</section><div class="w"><table><td>2020</table></div></main>',
        "{title}|{a}|{b}|Menu|{c}|{d}|2020",
    ),
]


def generate_site_pages(pages_per_site: int) -> list[tuple]:
    """Return (page ID, URL, HTML, expected text) rows, with one site per layout."""
    rows = []
    for site, (layout, article) in enumerate(LAYOUTS):
        for n in range(pages_per_site):
            sizes = {"title": 6, "a": 60, "b": 40, "c": 30, "d": 30}
            parts = {
                name: generate_text(f"{name} {n}", size) for name, size in sizes.items()
            } | {"n": n}
            source = (MENU_HTML + layout + FOOTER_HTML).format(**parts)
            text = article.format(**parts)
            rows.append(
                (
                    len(rows),
                    f"http://s{site}.example/{n}",
                    source,
                    text.replace("|", "\n"),
                )
            )
    return rows


def test_node_importance_matches_in_memory_reference(spark):
    rows = [row[:3] for row in generate_site_pages(4) + generate_site_pages(1)]
    occurrences = defaultdict(list)
    for _, url, source in rows:
        page = PageTree(source)
        for root in compute_tree_roots(page, url.split("/")[2]):
            for index, node in enumerate(page.nodes):
                blocks = [block for block in page.blocks if block.node == index]
                words = {
                    word for block in blocks for word in block.text.lower().split()
                }
                size = round(
                    sum(len(block.text) * (1 - block.linked) for block in blocks)
                )
                occurrences[root ^ node.path].append((words, node.style, size))
    actual = {
        row.node: row[1:]
        for row in build_style_tree(pages(spark, rows).repartition(5)).collect()
    }
    assert set(actual) == set(occurrences)
    for node, (words, styles, sizes) in (
        (node, zip(*entries)) for node, entries in occurrences.items()
    ):
        m, word_counts = len(styles), Counter(
            word for word_set in words for word in word_set
        )
        content = (
            1 - fmean(math.log(n, m) for n in word_counts.values())
            if word_counts
            else 0
        )
        presentation = -sum(
            n / m * math.log(n / m, m) for n in Counter(styles).values()
        )
        assert actual[node] == pytest.approx(
            (m, content, presentation, fmean(sizes)), abs=1e-8
        )


def test_varying_layout_has_nonzero_presentation_entropy(spark):
    bodies = ["<p>aa</p>", "<p>aa</p>", "<h2>bb</h2>", "<h2>cc dd</h2>"]
    rows = [
        (n, "http://a.example/", f"{n}<div>{body}</div>")
        for n, body in enumerate(bodies)
    ]
    tree_df = (
        build_style_tree(pages(spark, rows))
        .select("presentation", "content")
        .distinct()
    )
    assert_rows_equal(tree_df, [(0.0, 1.0), (0.5, 0.875)])


@pytest.mark.parametrize("trust_markup", [False, True])
def test_extracts_full_article_regardless_of_class_and_id_names(spark, trust_markup):
    rows = generate_site_pages(20)
    result_df = extract_main_text(
        pages(spark, [row[:3] for row in rows]), trust_markup=trust_markup
    )
    assert_rows_equal(
        result_df.select("page_id", "text"),
        [(page_id, text) for page_id, _, _, text in rows],
    )


def test_single_page_hosts_share_statistics_by_layout(spark):
    render_page = f'<div class="x">{generate_text("terms", 300)}</div><div class="y">{{}}</div>'.format
    rows = [
        (n, f"http://h{n}.example/", render_page(generate_text(n, 20)))
        for n in range(12)
    ]
    result_df = extract_main_text(pages(spark, rows), trust_markup=False).select(
        "page_id", "text"
    )
    assert_rows_equal(result_df, [(n, generate_text(n, 20)) for n in range(12)])


@pytest.mark.parametrize("broadcast_nodes", [0, 100])
def test_removes_site_boilerplate_without_markup_hints(spark, broadcast_nodes):
    notice = generate_text("notice", 200)
    layout = (
        '<div class="x"><div><a href="/{n}">next story {n}</a></div>'
        "<div>{notice}<div>{n}</div></div>"
        "<div><h1>Title {n}</h1><p>{body}</p><p>Said on every page.</p></div></div>Small print"
    )
    rows, expected = [], []
    for n in range(6):
        source = layout.format(n=n, notice=notice, body=generate_text(n, 30))
        rows.append(
            (n, f"https://{'A.example:80' if n % 2 else 'a.example'}/{n}", source)
        )
        expected.append((n, f"Title {n}\n{generate_text(n, 30)}\nSaid on every page."))
    rows.append(
        (
            9,
            "https://b.example/",
            f'<div class="x"><div></div><div>{notice}</div></div>',
        )
    )
    result_df = extract_main_text(
        pages(spark, rows), trust_markup=False, broadcast_nodes=broadcast_nodes
    )
    assert_rows_equal(result_df.select("page_id", "text"), [*expected, (9, notice)])


def test_removes_rotating_ads_on_large_site_without_markup_hints(spark):
    render_page = "<div>{}</div><div>{}</div>".format
    rows = [
        (
            n,
            "http://a.example/",
            render_page(generate_text(n % 40, 9), generate_text(n, 50)),
        )
        for n in range(200)
    ]
    result_df = extract_main_text(pages(spark, rows), trust_markup=False).select(
        "page_id", "text"
    )
    assert_rows_equal(result_df, [(n, generate_text(n, 50)) for n in range(200)])


def test_handles_edge_case_pages_and_boilerplate_markup(spark):
    single_page_html = """<body class="has-sidebar"><form><header><h1>Site</h1></header><nav>menu</nav>
        <div id="cookie-notice">notice</div>
        <article><header><h1><a href="/">Title 😀</a></h1></header>
        <p>one<div class="ad">buy</div><p hidden>no<p class="lead">two</article><aside>side</aside>
        <section class="comments"><article><p>a long comment</article></section>
        <form>Name<button>Go</button></form><footer>foot</footer></form>"""
    long_text = generate_text("long", 100_000)
    cases = [
        (1, "https://lone.example/", single_page_html, "Title 😀\none\ntwo"),
        (2, None, None, ""),
        (3, "not a url", "", ""),
        (None, None, f"<p>{long_text}", long_text),
        *[(4, "http://copies.example/", "<div>head</div><div>body</div>", "head\nbody")]
        * 5,
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_duplicate_pages_retain_page_specific_sections(spark):
    def build_story(name: str, ad_id: int = 0) -> tuple[str, str]:
        parts = [generate_text(f"{name} {n}", 30) for n in range(3)]
        sections = "".join(
            f'<section id="{name}-{c}">{p}</section>' for c, p in zip("abc", parts)
        )
        source = (
            f'<div class="ad">{ad_id}</div><article><h1>{name}</h1>{sections}</article>'
        )
        return source, "\n".join([name, *parts])

    stories = (
        [build_story("same")] * 9
        + [build_story("near", n) for n in range(3)]
        + list(map(build_story, "xyz"))
    )
    rows = [(n, "http://a.example/", source) for n, (source, _) in enumerate(stories)]
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert_rows_equal(result_df, [(n, text) for n, (_, text) in enumerate(stories)])


def test_retains_both_branches_tied_for_main_content(spark):
    render_page = (
        MENU_HTML + '<div class="l">{text}</div><div class="r">{text}</div>'
    ).format
    rows = [
        (n, "http://a.example/", render_page(n=n, text=generate_text(n, 30)))
        for n in range(5)
    ]
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert_rows_equal(
        result_df,
        [(n, f"{generate_text(n, 30)}\n{generate_text(n, 30)}") for n in range(5)],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def extract_article(source: str) -> str:
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<.*?>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in stored(sample, "pages")
    ]
    assert_rows_equal(
        queries.page_main_text(spark, sample).select("page_id", "text"), expected
    )
    tree_only_df = extract_main_text(
        read_corpus(spark, sample, "pages"), trust_markup=False
    )
    assert len(
        {*tree_only_df.select("page_id", "text").collect()} & {*expected}
    ) >= 0.99 * len(expected)
