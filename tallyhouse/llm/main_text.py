"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

The tags and words of a host's pages are concatenated, and a suffix array finds long substrings shared by distinct
pages. The ``boilerplate`` module then selects which blocks of each page to keep.

Hosts too large for a single suffix array are sharded. Token windows and votes for the body container are aggregated
across the whole host, so the output does not depend on the number of shards. Windows and pages are shuffled in
multiple passes, each of which frees its disk space before the next begins.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.boilerplate import (
    MIN_TEMPLATE_PAGES,
    WeightedBlock,
    needs_host_body_style,
    body_vote,
    select_content_blocks,
    select_page_content_blocks,
)
from tallyhouse.llm.html_blocks import Block, parse_page
from tallyhouse.llm.rows import flat_map_text_batches
from tallyhouse.llm.suffix_array import (
    count_streams_sharing_substring,
    max_covering_window_count,
)
from tallyhouse.llm.tables import read_table, working_space
from tallyhouse.llm.window_counts import (
    PACKED_WINDOWS_SCHEMA,
    AnchorFilter,
    compute_anchors,
    count_packed_windows,
    pack_windows,
    fill_missing_spreads,
)
from tallyhouse.llm.words import WordIndex, run_starts
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.workers import ship_library
from tallyhouse.sources.storage import materialize, scratch_folder

MIN_REPEAT_TOKENS = 8
SHARD_BYTES = 2 << 20
NUM_PASSES = 3
# A host with more than this fraction of all shards would overload one pass, so its windows are split across all passes.
LARGE_HOST_SHARE = 0.1
# A block still counts as repeated if up to this fraction of its words are page-specific, such as a date.
VARYING_SHARE = 0.2

_BYTES_PER_PAGE = 256
_BYTES_PER_ANCHOR = 20
_TEXTS_DDL = "page_id bigint, url string, text string"
_DRAFTS_DDL = f"{_TEXTS_DDL}, host bigint, content bigint, vote string, html string, weights string"
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
)


def extract_main_text(
    pages: DataFrame,
    min_repeat_tokens: int = MIN_REPEAT_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``, one block per line in page order.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages without a parseable host are grouped
    as one host. Identical HTML counts as one page, but every row is returned regardless of its id. Other columns are
    ignored. The HTML is shuffled once, and a task holds about ``shard_bytes`` of it at a time.
    """
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.xxhash64(
            F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
        ).alias("host"),
    )
    shard_counts = pages_with_host.groupBy("host").agg(
        F.ceil(F.sum(F.octet_length("html") + _BYTES_PER_PAGE) / shard_bytes).alias(
            "shards"
        )
    )
    split_hosts = materialize(shard_counts.filter("shards > 1"))
    ship_library(pages.sparkSession)

    def extract(rows: pa.Table) -> pa.Table:
        return _extract_host(rows, min_repeat_tokens)

    texts = (
        lookup_join(pages_with_host, split_hosts, ["host"], "left_anti")
        .groupBy("host")
        .applyInArrow(extract, _TEXTS_DDL)
    )
    if not (total_shards := split_hosts.agg(F.sum("shards")).first()[0]):
        return texts
    split_host_pages = lookup_join(pages_with_host, split_hosts, ["host"])
    return texts.union(
        _extract_split_hosts(
            split_host_pages, total_shards, shard_bytes, min_repeat_tokens
        )
    )


def compute_block_weights(
    pages: Sequence[Sequence[Block]],
    min_repeat_tokens: int,
    host_window_counts: Mapping[int, int],
    host_page_count: int = 0,
) -> list[list[WeightedBlock]]:
    """Compute the word count and document frequency of each block across a set of distinct pages.

    If ``pages`` is one shard of a host with ``host_page_count`` pages, ``host_window_counts`` maps each repeated
    window hash to the number of the host's pages that contain it.
    """
    tokens, page_indices = _tokenize_pages(pages)
    if host_page_count:
        starts, window_hashes = _hash_windows(tokens, page_indices, min_repeat_tokens)
        counts_by_start = np.ones(len(page_indices), np.int64)
        counts_by_start[starts] = list(
            map(host_window_counts.get, window_hashes.tolist(), repeat(1))
        )
        token_doc_freqs = max_covering_window_count(counts_by_start, min_repeat_tokens)
    else:
        token_doc_freqs = count_streams_sharing_substring(
            tokens.hashes, page_indices, min_repeat_tokens
        )
    word_counts = tokens.counts[1::2]
    sorted_freqs = np.sort(tokens.owners << 32 | token_doc_freqs) & 0xFFFFFFFF
    block_doc_freqs = sorted_freqs[
        tokens.bounds[1::2] + (word_counts * VARYING_SHARE).astype(np.int64)
    ]
    page_fractions = block_doc_freqs / (host_page_count or len(pages))
    blocks = (block for page in pages for block in page)
    weighted_blocks = map(
        WeightedBlock,
        blocks,
        word_counts.tolist(),
        block_doc_freqs.tolist(),
        page_fractions.tolist(),
    )
    return [list(islice(weighted_blocks, len(page))) for page in pages]


def _tokenize_pages(pages: Sequence[Sequence[Block]]) -> tuple[WordIndex, np.ndarray]:
    """Return the tokens and their page indices. Text 2i holds the tags before block i, and text 2i + 1 its words."""
    texts = (
        text
        for page in pages
        for block in page
        for text in (" <".join(["", *block.tags]), block.text)
    )
    tokens = WordIndex([text.encode() for text in texts])
    return (
        tokens,
        np.repeat(np.arange(len(pages)), [len(page) for page in pages])[
            tokens.owners // 2
        ],
    )


def _hash_windows(
    tokens: WordIndex, page_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every window of ``length`` tokens that lies within a single page."""
    starts = _window_starts(page_indices, length)
    return starts, tokens.window_hashes(length)[starts].view(np.int64)


def _window_starts(page_indices: np.ndarray, length: int) -> np.ndarray:
    end_pages = page_indices[length - 1 :]
    return np.flatnonzero(page_indices[: len(end_pages)] == end_pages)


def _extract_split_hosts(
    pages_with_host: DataFrame,
    total_shards: int,
    shard_bytes: int,
    min_repeat_tokens: int,
) -> DataFrame:
    shard_id = F.pmod(F.xxhash64("page_id", "url", "html"), "shards")
    sharded = pages_with_host.withColumns(
        {"shard": shard_id, "content": F.xxhash64("html")}
    )

    def extract(rows: pa.Table, window_counts: pa.Table) -> pa.Table:
        return _extract_shard(rows, window_counts, min_repeat_tokens)

    with working_space(pages_with_host.sparkSession) as scratch:
        content_counts = materialize(
            sharded.groupBy("host", "content").agg(F.count("*").alias("copies")),
            scratch,
        )
        page_counts = materialize(
            content_counts.groupBy("host").agg(F.count("*").alias("host_pages")),
            scratch,
        )
        with_copy_counts = lookup_join(
            sharded,
            materialize(content_counts.filter("copies > 1"), scratch),
            ["host", "content"],
            "left",
        )
        repeated_windows = _repeated_windows(
            with_copy_counts.fillna({"copies": 1}),
            total_shards,
            shard_bytes,
            min_repeat_tokens,
            scratch,
        )
        cogroup_inputs = lookup_join(sharded, page_counts, ["host"]), repeated_windows

        def run_extraction_pass(wave: int) -> DataFrame:
            rows, window_counts = (
                df.filter(_assign_pass("host", "shard") == wave).groupBy(
                    "host", "shard"
                )
                for df in cogroup_inputs
            )
            return materialize(
                rows.cogroup(window_counts).applyInArrow(extract, _DRAFTS_DDL),
                compression="zstd",
            )

        partial_results = union_by_name(map(run_extraction_pass, range(NUM_PASSES)))

    votes = (
        partial_results.filter("vote IS NOT NULL")
        .groupBy("host", "vote")
        .agg(F.count_distinct("content").alias("pages"))
    )
    top_styles = votes.groupBy("host").agg(
        F.max_by("vote", "pages").alias("usual_body"),
        F.max("pages").alias("most"),
        F.sum("pages").alias("total"),
    )
    majority_styles = top_styles.filter(
        (F.col("most") >= MIN_TEMPLATE_PAGES) & (2 * F.col("most") > F.col("total"))
    )
    pending = lookup_join(
        partial_results.filter("text IS NULL"),
        materialize(majority_styles),
        ["host"],
        "left",
    )
    finish = partial(_finish_pages, min_repeat_tokens=min_repeat_tokens)
    finished = flat_map_text_batches(
        pending, finish, _TEXTS_DDL, "html", "page_id", "url", "weights", "usual_body"
    )
    return (
        partial_results.filter("text IS NOT NULL")
        .select(*finished.columns)
        .union(finished)
    )


def _assign_pass(*columns: str, waves: int = NUM_PASSES) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(waves))


def _repeated_windows(
    sharded: DataFrame,
    total_shards: int,
    shard_bytes: int,
    length: int,
    parent_dir: str,
) -> DataFrame:
    """Return each repeated ``window`` per ``host`` and ``shard``, with its host-wide page count as ``spread``."""
    with scratch_folder(sharded.sparkSession) as scratch:

        def count_windows(
            pages: DataFrame, pack: Callable, *extra_cols: str
        ) -> DataFrame:
            pack_batch = partial(_pack_by_host, pack=partial(pack, length=length))
            packed_df = flat_map_text_batches(
                pages,
                pack_batch,
                PACKED_WINDOWS_SCHEMA,
                "html",
                "host",
                "shards",
                "copies",
                *extra_cols,
            )
            return materialize(count_packed_windows(packed_df), scratch)

        anchor_filter = AnchorFilter.of(count_windows(sharded, _pack_anchors))
        selectivity = (
            anchor_filter.fill
            + anchor_filter.occurrences
            * _BYTES_PER_ANCHOR
            / (total_shards * shard_bytes)
        )
        num_passes = min(max(math.ceil(NUM_PASSES * selectivity), 1), NUM_PASSES)
        with_pass_counts = sharded.withColumn(
            "waves",
            F.when(
                F.col("shards") > LARGE_HOST_SHARE * total_shards, num_passes
            ).otherwise(1),
        )

        def run_count_pass(wave: int) -> DataFrame:
            pages = with_pass_counts.filter(
                (F.col("waves") > 1) | (_assign_pass("host", waves=num_passes) == wave)
            )
            return count_windows(
                pages,
                partial(_pack_screened, screen=anchor_filter, wave=wave),
                "shard",
                "waves",
            )

        return materialize(
            fill_missing_spreads(union_by_name(map(run_count_pass, range(num_passes)))),
            parent_dir,
        )


def _pack_by_host(
    htmls: list[bytes], *columns: pa.Array, pack: Callable[..., Iterator[tuple]]
) -> dict:
    hosts, *extra_cols = (column.to_numpy() for column in columns)
    packed_rows = []
    for host in np.unique(hosts).tolist():
        row_indices = np.flatnonzero(hosts == host)
        packed_rows += pack(
            host,
            [_parse_blocks(htmls[i]) for i in row_indices],
            *(column[row_indices] for column in extra_cols),
        )
    return {
        name: [row[i] for row in packed_rows]
        for i, name in enumerate(PACKED_WINDOWS_SCHEMA.names)
    }


def _pack_anchors(
    host: int, pages: Sequence[Sequence[Block]], *extra_cols: np.ndarray, length: int
) -> Iterator[tuple]:
    shard_counts, copy_counts = extra_cols
    tokens, page_indices = _tokenize_pages(pages)
    starts = _window_starts(page_indices, length)
    anchors = compute_anchors(host, tokens, starts, length)
    anchor_pages = page_indices[starts]
    is_new = run_starts(anchors) | run_starts(anchor_pages)
    return pack_windows(
        host,
        anchors[is_new],
        anchor_pages[is_new],
        np.zeros_like(shard_counts),
        1 / copy_counts,
        shard_counts[0],
    )


def _pack_screened(
    host: int,
    pages: Sequence[Sequence[Block]],
    *extra_cols: np.ndarray,
    length: int,
    screen: AnchorFilter,
    wave: int,
) -> Iterator[tuple]:
    """Pack the windows that may repeat according to the anchor filter and are assigned to pass ``wave``."""
    shard_counts, copy_counts, shard_ids, pass_counts = extra_cols
    tokens, page_indices = _tokenize_pages(pages)
    starts, window_hashes = _hash_windows(tokens, page_indices, length)
    is_selected = screen.passes(compute_anchors(host, tokens, starts, length)) & (
        (window_hashes >> 48) % pass_counts[0] == wave % pass_counts[0]
    )
    return pack_windows(
        host,
        window_hashes[is_selected],
        page_indices[starts[is_selected]],
        shard_ids,
        1 / copy_counts,
        shard_counts[0] / pass_counts[0],
    )


def _extract_host(rows: pa.Table, min_repeat_tokens: int) -> pa.Table:
    pages, page_indices = _parse_distinct_pages(rows)
    texts = map(
        _join_block_text,
        select_content_blocks(
            compute_block_weights(pages, min_repeat_tokens, {}), min_repeat_tokens
        ),
    )
    return rows.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string()).take(page_indices)
    )


def _extract_shard(
    rows: pa.Table, window_counts: pa.Table, min_repeat_tokens: int
) -> pa.Table:
    """Return each row's ``vote`` with its ``text``, or with ``html`` and ``weights`` if it needs the host-wide vote."""
    pages, page_indices = _parse_distinct_pages(rows)
    host_window_counts = dict(
        zip(
            window_counts["window"].to_numpy().tolist(),
            window_counts["spread"].to_numpy().tolist(),
        )
    )

    def build_partial_result(page: Sequence[WeightedBlock]) -> dict:
        vote = json.dumps(style) if (style := body_vote(page)) else None
        if needs_host_body_style(page):
            return {
                "vote": vote,
                "weights": json.dumps([weighted_block[1:] for weighted_block in page]),
            }
        return {
            "vote": vote,
            "text": _join_block_text(
                select_page_content_blocks(page, None, min_repeat_tokens)
            ),
        }

    partial_results = list(
        map(
            build_partial_result,
            compute_block_weights(
                pages,
                min_repeat_tokens,
                host_window_counts,
                rows["host_pages"][0].as_py(),
            ),
        )
    )
    row_results = pa.Table.from_pylist(
        partial_results,
        pa.schema(dict.fromkeys(["vote", "weights", "text"], pa.string())),
    ).take(page_indices)
    html = pc.if_else(row_results["text"].is_null(), rows["html"], None)
    passthrough_cols = {
        name: rows[name] for name in ("page_id", "url", "host", "content")
    }
    return pa.table(
        {
            **passthrough_cols,
            **dict(zip(row_results.column_names, row_results.columns)),
            "html": html,
        }
    )


def _finish_pages(
    htmls: list[bytes],
    ids: pa.Array,
    urls: pa.Array,
    weights: pa.Array,
    body_styles: pa.Array,
    min_repeat_tokens: int,
) -> dict:
    texts = []
    for html, weights_json, style_json in zip(
        htmls, weights.to_pylist(), body_styles.to_pylist()
    ):
        page = [
            WeightedBlock(block, *block_weights)
            for block, block_weights in zip(
                _parse_blocks(html), json.loads(weights_json)
            )
        ]
        texts.append(
            _join_block_text(
                select_page_content_blocks(
                    page,
                    style_json and tuple(json.loads(style_json)),
                    min_repeat_tokens,
                )
            )
        )
    return {"page_id": ids, "url": urls, "text": texts}


def _parse_distinct_pages(rows: pa.Table) -> tuple[list[list[Block]], np.ndarray]:
    """Parse each distinct HTML value once, returning the parsed pages and each row's index into them."""
    htmls = rows["html"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    return [
        _parse_blocks(html) for html in htmls.dictionary.to_pylist()
    ], htmls.indices.to_numpy()


def _parse_blocks(html: bytes) -> list[Block]:
    return parse_page(html.decode(errors="replace")).blocks


def _join_block_text(blocks: Sequence[Block]) -> str:
    return "\n".join(block.text for block in blocks)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
