import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.boilerplate import select_content_blocks
from tallyhouse.llm.html_blocks import parse_page
from tallyhouse.llm.main_text import (
    extract_main_text,
    page_main_texts,
    compute_block_weights,
)
from tallyhouse.llm.suffix_array import count_streams_sharing_substring
from tallyhouse.llm.window_counts import (
    PACKED_WINDOWS_SCHEMA,
    AnchorFilter,
    compute_anchors,
    count_packed_windows,
    pack_windows,
    fill_missing_spreads,
)
from tallyhouse.llm.words import WordIndex
from tallyhouse.operators.frames import from_rows
from tallyhouse.operators.workers import ship_library
from tests.llm.corpus import generate_text, read_parquet_rows, with_conflicting_columns
from tests.support import to_multiset, stages_run, collect_tuples

# All pages and URLs in this module are synthetic test data.
PAGES_DDL = "page_id bigint, url string, html string"
MENU = generate_text(100, 12)
LEGAL = generate_text(101, 30)


def build_non_semantic_page(*paragraphs: str, year: int = 2020, aside: str = "") -> str:
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div class=a>{MENU}</div><div class=b>{body}</div><div class=c><p>{aside}<p>{LEGAL} {year}</div>"


def extract_main_texts(*pages: str) -> list[list[str]]:
    weighted_pages = compute_block_weights(
        [parse_page(page).blocks for page in pages], 8, {}
    )
    return [
        [block.text for block in page]
        for page in select_content_blocks(weighted_pages, 8)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=14), max_size=5), st.integers(1, 6))
def test_suffix_array_counts_match_brute_force(streams, length):
    def count_matching_streams(stream: str, position: int) -> int:
        starts = range(
            max(position - length + 1, 0), min(position, len(stream) - length) + 1
        )
        return max(
            (
                sum(stream[start : start + length] in other for other in streams)
                for start in starts
            ),
            default=1,
        )

    tokens = np.frombuffer("".join(streams).encode(), np.uint8)
    actual = count_streams_sharing_substring(
        tokens, np.repeat(np.arange(len(streams)), list(map(len, streams))), length
    )
    assert actual.tolist() == [
        count_matching_streams(stream, position)
        for stream in streams
        for position in range(len(stream))
    ]


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t<B>bo</b>ld<br>next<P>open",
            ["a &lt; b é bold", "next", "open"],
        ),
        (
            "<script>var a = '</p><p>x'</script><style>p{}</style>1 < 2<!-- <p>no -->!",
            ["1 < 2!"],
        ),
        (
            '<a title="a > b" href=x>link</a><div hidden>no</div><i style="display: none">no</i>',
            ["link"],
        ),
        (
            "<ul><li>one<li>two</ul></div></b><svg/>three<svg><text>no</svg><p class='cut",
            ["one", "two", "three"],
        ),
        ("<div>" * 20_000 + "deep&#" + "9" * 5_000 + ";", ["deep\ufffd"]),
    ],
    ids=["references", "raw text", "attributes", "unbalanced", "huge"],
)
def test_parses_page_into_text_blocks(page, texts):
    assert [block.text for block in parse_page(page).blocks] == texts


def test_removes_boilerplate_by_markup_for_single_page_host():
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieBar">Accept</div>
        <main><article class="post tag-ads"><header><h1>Headline</h1><p>Byline</p></header>
        <p>First <a href="/">linked</a><button>Copy</button></p><div class="ad-slot">Buy</div><p>Second</p>
        <section id="comments"><article><p>Nice</p></article></section></article><aside>More</aside></main>
        <form><p>Sign up</p></form><footer>Imprint</footer>"""
    assert extract_main_texts(page) == [["Headline", "First linked", "Second"]]
    assert extract_main_texts(
        "<form><nav>Home</nav><article><h1>Title</h1><p>Text</article></form>"
    ) == [["Title", "Text"]]


def test_removes_repeated_boilerplate_without_semantic_markup():
    articles = [
        [generate_text(seed, 25), generate_text(seed + 50, 3)] for seed in range(3)
    ]
    assert (
        extract_main_texts(
            *(
                build_non_semantic_page(*article, year=year)
                for year, article in enumerate(articles)
            )
        )
        == articles
    )


def test_keeps_duplicate_articles_and_quotations():
    articles = [
        [generate_text(seed, 25), generate_text(seed + 50, 25)] for seed in range(8)
    ]
    articles += [articles[0], [generate_text(20, 25), articles[1][0]]]
    assert (
        extract_main_texts(
            *(
                build_non_semantic_page(*article, year=year)
                for year, article in enumerate(articles)
            )
        )
        == articles
    )


def test_removes_unmarked_comments_but_keeps_article_sections_after_boilerplate():
    def build_page(seed: int) -> str:
        return f"""<div class=t><h1>{generate_text(seed, 4)}</h1></div><div class=u>{MENU}</div>
            <div class=v><p>{generate_text(seed + 10, 40)}</div><div class=w>{LEGAL}</div>
            <div class=v><p>{generate_text(seed + 20, 9)}</div>
            <div class=x><div><h3>What readers say</h3></div><div class=y><p>{generate_text(seed + 30, 30)}</div></div>"""

    expected = [
        [
            generate_text(seed, 4),
            generate_text(seed + 10, 40),
            generate_text(seed + 20, 9),
        ]
        for seed in range(3)
    ]
    assert extract_main_texts(*map(build_page, range(3))) == expected


LAYOUTS = {
    "columns": "<div class=a><p>{side}</div><div class=b>{title}{body}</div><div class=c><div><p>{comment}</div></div>",
    "ids only": "<div id=l>{side}</div><div id=t>{title}</div><div id=m>{body}</div><div id=r><p>{comment}</div>",
    "table": "<table><tr><td class=l><p>{side}<td class=m>{title}{body}<td class=r><p>{comment}</table>",
    "nested comments": "<div class='p post-{n}'>{title}{body}<div class=z><div class=y><p>{comment}</div></div></div>",
    "in a form": "<form><nav>{side}</nav><div>{title}{body}</div><div class=comments>{comment}</div></form>",
    "named after its sidebar": "<p>Skip<div class='sidebar-left'><aside>{side}</aside><div>{title}{body}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_unique_sidebars_and_comments_even_when_longer_than_article(layout):
    articles = [
        [generate_text(n, 3), generate_text(n + 10, size), generate_text(n + 20, size)]
        for n, size in enumerate([40, 60, 80, 50, 2])
    ]
    pages = [
        LAYOUTS[layout].format(
            n=n,
            title=f"<h1>{title}</h1>",
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            side=generate_text(n + 30, 15),
            comment=generate_text(n + 40, 45),
        )
        for n, (title, *paragraphs) in enumerate(articles)
    ]
    assert extract_main_texts(*pages) == articles


def test_keeps_body_text_after_lead_paragraph():
    title, lead, body, caption, last_paragraph = (
        generate_text(seed, size) for seed, size in enumerate([4, 30, 60, 5, 9])
    )
    header = f"<div class=a><h1>{title}</h1><p>{lead}</p>"
    figure = f"<div><div><p>{caption}</div></div>"
    assert extract_main_texts(
        f"{header}</div><div class=b><p>{body}{figure}<p>{last_paragraph}"
    ) == [[title, lead, body, caption, last_paragraph]]
    assert extract_main_texts(
        f"{header}<div class=b><p>{last_paragraph}</div></div>"
    ) == [[title, lead, last_paragraph]]


def test_prefers_article_with_headline_over_teasers_and_removes_link_lists():
    links = "<ul><li><a href=/a>One story</a><li><a href=/b>Another</a></ul>"
    page = f"<main><article><h1>Title</h1><p><a href=/c>Source</a><p>{MENU}{links}</article><article><p>{LEGAL}"
    assert extract_main_texts(page) == [["Title", "Source", MENU]]
    assert (
        extract_main_texts(f"<div><p>{LEGAL}</div><article><p>Teaser</article>")[0][0]
        == LEGAL
    )


def test_removes_notice_repeated_in_every_article():
    pages = [
        f"<article><p>{generate_text(seed, 25)}<p>{LEGAL}</p><div class=x>{MENU}</div></article>"
        for seed in range(6)
    ]
    assert extract_main_texts(*pages) == [
        [generate_text(seed, 25)] for seed in range(6)
    ]


@pytest.mark.parametrize("shard_bytes", [4_000, 1 << 20])
def test_skewed_host_output_is_independent_of_shard_count(spark, shard_bytes):
    pages = [
        build_non_semantic_page(
            generate_text(n, 25), aside=generate_text(200 + n // 2, 12), year=n
        )
        for n in range(60)
    ]
    rows = [
        (n, f"https://{'user@Big' if n % 2 else 'big'}.example:80/{n}", page)
        for n, page in enumerate(pages)
    ]
    extracted_df = extract_main_text(
        from_rows(spark, rows, PAGES_DDL), shard_bytes=shard_bytes
    )
    assert to_multiset(extracted_df.drop("url")) == to_multiset(
        [(n, generate_text(n, 25)) for n in range(60)]
    )


def test_aggregates_near_duplicate_blocks_and_body_votes_across_shards(spark):
    pages = [
        build_non_semantic_page(
            generate_text(n, 25), f"{generate_text(300, 20)} {n}", year=n
        )
        for n in range(8)
    ]
    pages.append(
        build_non_semantic_page(generate_text(8, 25), aside=generate_text(301, 90))
    )
    pages.append(f"<article><p>{generate_text(9, 25)}</p></article>")
    pages += [pages[0], pages[0], ""]
    rows = [(n, f"https://big.example/{n}", page) for n, page in enumerate(pages)]
    rows.append((13, "https://other.example/", f"<p>{generate_text(300, 20)}</p>"))
    expected = [
        *(generate_text(n, 25) for n in (*range(10), 0, 0)),
        "",
        generate_text(300, 20),
    ]
    for shard_bytes in (1 << 20, 1):
        extracted_df = extract_main_text(
            from_rows(spark, rows, PAGES_DDL), shard_bytes=shard_bytes
        )
        assert to_multiset(extracted_df.drop("url")) == to_multiset(
            list(enumerate(expected))
        )


@settings(max_examples=100, deadline=None)
@given(st.text("ab", max_size=60), st.integers(1, 9))
def test_equal_windows_have_equal_anchors(text, length):
    tokens = WordIndex([" ".join(text + text).encode()])
    starts = tokens.window_starts(length)
    windows = [(text + text)[start : start + length] for start in starts]
    assert len(set(zip(windows, compute_anchors(-5, tokens, starts, length)))) == len(
        set(windows)
    )


def test_anchor_filter_has_no_false_negatives_and_few_false_positives(spark):
    repeated_anchors, unseen_anchors = np.random.default_rng(2).integers(
        -(2**31), 2**31, (2, 2_000), np.int32
    )
    rows = [(anchor, 2) for anchor in repeated_anchors.tolist()]
    anchor_filter = AnchorFilter.of(
        from_rows(spark, rows, "window bigint, spread bigint")
    )
    assert (
        anchor_filter.passes(repeated_anchors).all()
        and anchor_filter.passes(unseen_anchors).mean() < 0.05
    )


def test_packed_window_page_counts_match_brute_force(spark):
    rng = np.random.default_rng(1)
    windows = rng.integers(-900, 900, (90, 30))
    shards = rng.choice([0, 3, 300, 70_000], 90)
    windows[:, :2] = 7
    page_indices, packed_rows = np.repeat(np.arange(10), 30), []
    for batch in np.split(np.arange(90), 9):
        packed_rows += pack_windows(
            5,
            windows[batch].ravel(),
            page_indices,
            shards[batch],
            np.ones(10),
            volume=6,
        )
    assert (
        sum(
            np.sum(np.frombuffer(packed_row[2], np.int64) == 7)
            for packed_row in packed_rows
            if packed_row[1] >= 0
        )
        == 9
    )
    ship_library(spark)
    counts_df = fill_missing_spreads(
        count_packed_windows(
            from_rows(spark, packed_rows, PACKED_WINDOWS_SCHEMA.toDDL())
        )
    )
    page_counts = {
        window: (windows == window).any(axis=1).sum() for window in windows.ravel()
    }
    expected = {
        (5, shard, window, page_counts[window])
        for shard, page_windows in zip(shards, windows)
        for window in page_windows
    }
    assert set(collect_tuples(counts_df)) == {row for row in expected if row[3] > 1}


def test_skewed_host_disk_usage_per_stage_is_below_html_size(spark):
    rows = [
        (
            n,
            f"https://big.example/{n}",
            build_non_semantic_page(generate_text(1_000 + n, 600)),
        )
        for n in range(300)
    ]
    with stages_run(spark) as stages:
        actual = to_multiset(
            extract_main_text(
                from_rows(spark, rows, PAGES_DDL), shard_bytes=50_000
            ).drop("url")
        )
    assert actual == to_multiset(
        [(n, generate_text(1_000 + n, 600)) for n in range(300)]
    )
    assert (
        max(stage.shuffled_bytes + stage.written_bytes for stage in stages)
        < sum(len(row[2]) for row in rows) * 0.7
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None),
        (2, "::", ""),
        (None, "a.example", "<nav>Home</nav>"),
        *2 * [(3, "b.example", long_text)],
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(from_rows(spark, rows, PAGES_DDL)).selectExpr(
            "*", "1 AS host"
        )
    )
    assert to_multiset(extracted_df.drop("url")) == to_multiset(
        [(1, ""), (2, ""), (None, ""), (3, long_text), (3, long_text)]
    )
    assert extract_main_text(from_rows(spark, [], PAGES_DDL)).collect() == []


def test_extracts_article_text_from_stored_pages(spark, medium):
    expected = []
    for row in read_parquet_rows(medium, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert to_multiset(page_main_texts(spark, medium)) == to_multiset(expected)
