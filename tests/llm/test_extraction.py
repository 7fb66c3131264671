"""Tests for wrapper induction and main-text extraction on synthetic HTML pages."""

from __future__ import annotations

from functools import reduce
from itertools import permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywick.llm import wrappers
from tallywick.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    extract_article_text,
)
from tallywick.llm.markup import parse_page
from tallywick.llm.wrappers import Term, generalise, build_page_expression
from tests.llm.texts import (
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
MARKUP_TOKENS = "<p> </p> <h2> <ul> <li> </ul> <pre> </pre> @ @".split()


def induce_wrapper(*pages: str) -> Term:
    return Term.from_json(
        reduce(
            generalise, (build_page_expression(parse_page(html))[0] for html in pages)
        ).to_json()
    )


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return a page with no semantic tags or class names, along with its expected article text."""
    blocks = [make_text(100 * page_id + i, 30) for i in range(1 + page_id % 4)]
    teaser = f"<div class=q7>{make_text(-page_id - 1, 6)}</div>" * (page_id % 2)
    html = (
        f"<div class=q1><a href=/>Home</a> <a href=/{page_id}>{make_text(page_id, 2)}</a></div>{teaser}"
        f"<div class=q2>{make_text(99, 150)}</div>"
        f"<div class=q3><h2>Title {page_id}</h2><p>{'<p>'.join(blocks)}<div class=q4>Tell your friends</div></div>"
    )
    return html, " ".join([f"Title {page_id}", *blocks])


def test_mismatches_generalise_to_slots_and_optional_or_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Shop</h1><dl><dt>a<dd>first price</dl>",
        "<h1>Shop</h1><h2>Sale</h2><dl><dt>b<dd>second price<dt>c<dd>3<dt>d<dd>4</dl>",
        "<h1>Shop</h1><dl><dt>e<dd>third price</dl><p>x<p>y",
    )
    assert str(wrapper) == (
        "<body><h1>CONSTANT</h1> (<h2>SLOT</h2>)? <dl>(<dt>SLOT</dt> <dd>SLOT</dd>)+</dl> (<p>SLOT</p>)*</body>"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("just  text &amp;lt; &#x1F600;\n1 < 2", "just text &lt; 😀 1 < 2"),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>c --><P ID='a>b'>un<b>bro</b>ken<br>next",
            "unbroken next",
        ),
        (
            "<header><h1>Site</h1></header><div class='cookie-bar'>We use cookies</div><main><article><header>"
            "<h1>T</h1></header><p>one <a href=x>link text</a><div class=adSlot>buy</div><ul><li>two<li>three</ul>"
            "<form>Mail</form><p hidden>no</article><section id=comments><article><p>a long comment of a reader"
            "</article></section></main><aside>more</aside><footer>end</footer>",
            "T one link text two three",
        ),
        (
            "<form><nav>menu</nav><div class='page has-sidebar'><h1>T</h1><div><p>body</div></div></form>",
            "T body",
        ),
        (
            "<h2>a</h2><p>b<p>c<h2>d</h2><p>e<table><tr><td>f<td>g<tr><td>h<td>i</table>",
            "a b c d e f g h i",
        ),
        ("<div>" * 5000 + "deep" + "<p a='" * 5000, "deep"),
        (
            "<article><h2 id=side-effects>Risks</h2><p>a<h3 class=section-header>Dose</h3><p>b"
            "<h4 class=comments-title>3 replies</h4></article>",
            "Risks a Dose b",
        ),
        (
            "<pre>x = 1 <span class=comment># why</span></pre><p>b <span class=share>Tweet</span>",
            "x = 1 # why b",
        ),
        (
            "<div class=site-header><h1>Site</h1></div><div class=post><div class=entry-header><h1>T</h1></div>"
            "<div class=entry-content><p>the long body of the post</div></div>",
            "T the long body of the post",
        ),
        (
            "<p>a <svg><svg/><svg></svg><text>axis</text></svg>b <video>no player</video><svg-icon>c</svg-icon>"
            "<script>w('<script>')</script><p style='DISPLAY: none'>no<p>d",
            "a b c d",
        ),
        ("<p>a " + "<video>" * 50_000 + "b<script>never closed<p>no", "a b"),
        (
            "<article class='post social category-ads'><h2>T</h2><p>a</article><div class=social>b</div>",
            "T a",
        ),
        (
            "<article><p>a <span class=search-term>b</span><section id=related-work><p>c</section>"
            "<div class=related-posts><p>no</div><div class=big-ad-2>no</div></article>",
            "a b c",
        ),
        (
            f"<main><div><p>{make_text(1)}</div><div><p>End.</p></div><div>P.S.</div></main>no",
            f"{make_text(1)} End. P.S.",
        ),
        (
            f"<div><p>{make_text(1)}</div><div class=x><p>End.</div><div class=share-this><p>no</div>",
            f"{make_text(1)} End.",
        ),
        (
            "<nav>no</nav><div class=notice><h2>Road closed</h2><p>until May</div>",
            "Road closed until May",
        ),
        (
            "<div class=ad><p>buy</div><article></article><footer><h4>About</h4><p>us</footer>",
            "",
        ),
    ],
    ids=(
        "plain markup furniture framed order broken headings code title media unclosed "
        "topics names siblings unmarked misnamed none"
    ).split(),
)
def test_extracts_article_from_single_page(html, expected):
    assert (
        extract_article_text(html)
        == extract_article_text(html, induce_wrapper(*[html] * 5))
        == expected
    )


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    "stamps", [["0", "1"], ["3", "4", "5", "6"], ["Mon", "Tue", "Wed"]]
)
def test_preserves_article_on_near_duplicate_pages(box, stamps):
    pages = [
        f"<div class=s>Fetched {timestamp}</div><{box}><h2>T</h2><p>{make_text(1)}</{box}>"
        for timestamp in stamps
    ]
    assert extract_article_text(pages[0], induce_wrapper(*pages)) == f"T {make_text(1)}"


@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_constant_text_only_inside_article(box):
    pages = [
        f"<p>Welcome<div class=x><h2>Popular</h2><ul><li><a href=/>{make_text(-seed, 2)}</a></ul></div><{box}>"
        f"<h2>Ingredients</h2><ul><li>{make_text(seed, 3)}</ul><h3>Method</h3><p>{make_text(seed, 9)}</{box}><p>Goodbye"
        for seed in range(1, 5)
    ]
    assert (
        extract_article_text(pages[0], induce_wrapper(*pages))
        == f"Ingredients {make_text(1, 3)} Method {make_text(1, 9)}"
    )


def test_collapses_long_repeats_and_aligns_distant_matches():
    record = "".join(
        f"<{tag}>x</{tag}>" for tag in ("h1", "h2", "h3", "h4", "h5", "h6", "pre")
    )
    (group,) = induce_wrapper(record * 3, record).body
    assert group.is_repeated and not group.is_optional and len(group.body) == 7
    extra_divs = "".join(
        f"<div class={name}></div>" for name in map("".join, product("bcfgh", repeat=3))
    )
    for pages in permutations([extra_divs + record, record]):
        assert [term.is_optional for term in induce_wrapper(*pages).body] == [
            True
        ] * 125 + [False] * 7


@given(st.lists(st.sampled_from("abc"), max_size=30), st.integers(1, 6))
@settings(deadline=None, database=None, max_examples=500)
def test_find_tandem_repeats_matches_brute_force(shapes, period):
    expected, start = [], 0
    while start < len(shapes):
        end = start + period
        while shapes[end : end + period] == shapes[start : start + period]:
            end += period
        expected += [(start, end)] * (end > start + period)
        start = end if end > start + period else start + 1
    assert list(wrappers._find_tandem_repeats(shapes, period)) == expected


def test_handles_host_with_multiple_templates_sidebars_and_comments():
    templates = [
        "<header><h1>Site</h1></header><main><article><h1>{title}</h1>{body}</article><div id=comments>{noise}</div>",
        "<div class=top>Since 1999</div><div class=a><h2>{title}</h2>{body}</div><div class=side-column>{noise}</div>",
        "<table><tr><td class=menu>{noise}<td><h1>{title}</h1><div class=b>{body}</div></table><footer>{noise}",
    ]
    articles = [
        [make_text(10 * seed + i, 12) for i in range(2 + seed % 4)]
        for seed in range(18)
    ]
    pages = [
        templates[seed % 3].format(
            title=title,
            body="<p>" + "<p>".join(body),
            noise=f"<p>{make_text(-seed - 1, 200)}</p>",
        )
        for seed, (title, *body) in enumerate(articles)
    ]
    assert [
        extract_article_text(page, induce_wrapper(*pages)) for page in pages
    ] == list(map(" ".join, articles))


@pytest.mark.parametrize("depth", [3, 58, 70, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    inner_html = (
        "<nav>menu</nav><form><article><header><h1>T</h1></header><p>one<div class=ad><div>buy</div>now</div>"
        f"<p hidden>no<p>{make_text(1)}</article></form><div id=comments>a comment</div><footer>end</footer>"
    )
    html = f"<div class=sidebar>{'<div>' * depth}a{'</div>' * depth}b</div>{'<div>' * depth}{inner_html}"
    assert (
        extract_article_text(html)
        == extract_article_text(html, induce_wrapper(html, html))
        == f"T one {make_text(1)}"
    )


@pytest.mark.parametrize("count", [70, 5000])
def test_extracts_full_article_from_unclosed_containers(count):
    blocks = [make_text(seed, 8) for seed in range(count)]
    html = "".join(f"<div>{block}</span>" for block in blocks) + "<footer>end</footer>"
    assert extract_article_text(html) == " ".join(blocks)


@given(st.lists(st.lists(st.sampled_from(MARKUP_TOKENS), max_size=40), max_size=4))
@settings(deadline=None, database=None, max_examples=300)
def test_alignment_keeps_every_block_once_and_in_order(layouts):
    pages = [
        [token.replace("@", f" w{i}x{j} ") for j, token in enumerate(layout)]
        for i, layout in enumerate(layouts)
    ]
    wrapper = induce_wrapper("", *map("".join, pages[1:]))
    for tokens in pages:
        assert extract_article_text("".join(tokens), wrapper).split() == [
            token.strip() for token in tokens if "w" in token
        ]


def test_wrapper_finds_article_when_single_page_extraction_fails(
    spark, nothing_fits_a_broadcast
):
    rows = [
        (
            page_id,
            f"https://User@Example.org:80/{page_id}",
            make_non_semantic_page(page_id)[0],
        )
        for page_id in range(24)
    ]
    assert extract_article_text(rows[0][2]) != make_non_semantic_page(0)[1]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    wrappers_df = infer_wrappers(pages_df)
    assert (
        collect_sorted_tuples(wrappers_df)
        == collect_sorted_tuples(infer_wrappers(pages_df.repartition(5)))
        and wrappers_df.first().host == "example.org"
    )
    assert collect_sorted_tuples(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == [(n, make_non_semantic_page(n)[1]) for n in range(24)]


@pytest.mark.parametrize("max_terms", [1, 12])
def test_low_max_terms_does_not_change_extracted_text(
    spark, nothing_fits_a_broadcast, max_terms
):
    rows = [
        (page_id, "//example.org", make_non_semantic_page(page_id)[0])
        for page_id in range(24)
    ]
    pages_df = table(
        spark,
        [*rows, (24, "//example.org", None), *[(25, None, "<p>a")] * 2],
        PAGES_SCHEMA,
    )
    texts_df = extract_main_text(pages_df, infer_wrappers(pages_df, max_terms))
    expected = [(page_id, make_non_semantic_page(page_id)[1]) for page_id in range(24)]
    assert collect_sorted_tuples(texts_df, "page_id", "text") == [
        *expected,
        (24, ""),
        (25, "a"),
        (25, "a"),
    ]


def test_max_terms_does_not_change_text_with_optional_leading_block(spark):
    rows, expected = [], []
    for n in range(12):
        lead, (title, subtitle, body) = [make_text(-n - 1, 9)] * (n % 2), (
            make_text(10 * n + i, 9) for i in range(3)
        )
        html = f"<h1>{title}</h1><h2>{subtitle}</h2><p>{body}</p><h3>More</h3><p>Tell your friends</p>"
        rows.append(
            (n, "//example.org", "".join(f"<p>{text}</p>" for text in lead) + html)
        )
        expected.append((n, " ".join([*lead, title, subtitle, body])))
    pages_df = table(spark, rows, PAGES_SCHEMA)
    for max_terms in (2000, 1):
        assert (
            collect_sorted_tuples(
                extract_main_text(pages_df, infer_wrappers(pages_df, max_terms)),
                "page_id",
                "text",
            )
            == expected
        )


@given(
    st.lists(
        st.lists(st.sampled_from([*MARKUP_TOKENS, "<div>", "</div>"]), max_size=40).map(
            "".join
        ),
        max_size=6,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_align_page_matches_same_text_as_full_alignment(pages):
    def get_matched_blocks(align, html: str) -> list:
        aligned = align(wrapper, build_page_expression(parse_page(html), pages=0)[0])
        return [(term.blocks, term.texts) for term in aligned.walk() if term.blocks]

    wrapper = induce_wrapper("", *pages[1:])
    assert all(
        get_matched_blocks(wrappers.align_page, html)
        == get_matched_blocks(generalise, html)
        for html in pages
    )


def test_infers_template_when_layouts_exceed_wrapper_capacity(spark):
    def make_page(page_id: int) -> str:
        suffix = "".join(chr(ord("a") + int(digit)) for digit in str(page_id))
        extra_divs = "".join(f"<div class=x{suffix}{i}></div>" for i in range(10))
        return f"<div class=frame{suffix[-1]}{page_id // 100}>{make_non_semantic_page(page_id)[0]}</div>{extra_divs}"

    pages_df = table(
        spark,
        [(page_id, "//example.org", make_page(page_id)) for page_id in range(300)],
        PAGES_SCHEMA,
    )
    texts_df = extract_main_text(
        pages_df, infer_wrappers(pages_df.where("page_id < 290"))
    )
    assert collect_sorted_tuples(texts_df, "page_id", "text") == [
        (page_id, make_non_semantic_page(page_id)[1]) for page_id in range(300)
    ]


def test_returns_text_for_every_edge_case_page(spark):
    blocks = [make_text(seed, 8) for seed in range(20_000)]
    large_html = "".join(f"<p class={block[:6]}>{block}" for block in blocks)
    rows = [
        (None, None, "<p>a"),
        (1, "no url", None),
        (2, "//h", ""),
        *[(3, "//h", "<p>b")] * 2,
        (4, "//h", large_html),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "text", "host", "wrapper", "id"
    )
    expected_texts = ["a", "", "", "b", "b", " ".join(blocks)]
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
