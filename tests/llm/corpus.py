"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from tallyhouse.operators.frames import from_rows

DOCUMENTS_DDL = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  padded \t and\r\nbroken\n\nlines  ",
    "no\u00a0break\u00a0  and\u2003 wide\u3000\u3000 spaces \x1c\x85 stay \u2028 in words",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301 ǅ ﬁ 数据处理 🙂🙂 \x00 nul\x00",
    "it's they'LL 'tis x'd 12,345.6 a<b>c #*$%&| 3×4÷2",
    "end<|endoftext|>start <|startoftext|> <|ENDOFTEXT|> <|endoftext|>",
    "x" * 5_000,
    "again " * 3_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of ``num_words`` random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def create_documents_df(spark, texts, partitions: int = 3):
    """Create a documents DataFrame from ``texts``, with zero-based IDs and a single source."""
    return from_rows(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_DDL,
    ).coalesce(partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns or need special handling, such as quoting."""
    column_names = "id tag row first count node fingerprint leaving matches wanted size rank copies target".split()
    return df.selectExpr(
        "*",
        *[f"'mine' AS {name}" for name in column_names],
        "map('a', 1) AS `dotted.name`",
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def brute_force_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    component_by_node = {}
    for root in sorted(nodes):
        queue = [] if root in component_by_node else [root]
        component_by_node.setdefault(root, root)
        for node in queue:
            neighbors = [
                other
                for other in nodes
                if other not in component_by_node and has_edge(node, other)
            ]
            component_by_node.update(dict.fromkeys(neighbors, root))
            queue += neighbors
    return component_by_node
