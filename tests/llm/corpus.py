"""Small synthetic corpora, edge-case rows, and pure-Python reference implementations of several operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotledger.operators.relational import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row id node cell block size group point tie key unit copies weight lot rank _own_0 odd.`name".split()


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\r\n",
        "x",
        "Ünï ÄÖ\xa0漢字 😀 \x00 end",
        "a" * 300_000,
        prose(random.Random(1), 120_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_literal_df(spark, records, DOCUMENTS_SCHEMA).repartition(partitions)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, *extra_columns], lit("mine"))
    )


def keeps_clashes(row) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_component_ids(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {
        node: min(component) if node is not None else None
        for node, component in components.items()
    }
