"""End-to-end tests for the pipeline and table-level jobs. The injected toxic text and credentials are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotledger.llm import queries
from lotledger.llm.frames import materialize
from lotledger.llm.secret_scan import REDACTION
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    make_edge_case_texts,
    prose,
    add_conflicting_columns,
    split_words,
)

SECRET = "5be81c0f93a74d26e0c1b7f4a8d39e62107cfd4b"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Return the output rows of each stage. IDs 0-199 are clean; IDs 1000 and above should be filtered out."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [prose(rng, rng.randint(80, 200), 500) for _ in range(200)]
    texts = dict(enumerate(clean_texts)) | dict(
        enumerate(make_edge_case_texts()[:6], 300)
    )
    texts[400] = f'{prose(rng, 50, 500)} token = "{SECRET}"'
    texts |= {1000 + i: f"{prose(rng, 100, 500)} you idiot" for i in range(40)}
    texts |= {
        2000: clean_texts[0],
        2001: clean_texts[1].upper(),
        2002: f"{clean_texts[2]} more",
    }
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 1000)}
        for doc_id in [*range(100), *range(1000, 1020)]
    ]
    pq.write_table(
        pa.Table.from_pylist([*labels, {"doc_id": 150, "toxic": None}]),
        data_dir / "labels.parquet",
    )

    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, rows[7], (None, "no id", "a")]),
        "rejected",
        "secrets",
        "redacted",
    )
    rows_by_stage = {"input": docs_df.collect()}
    for stage_name, run_stage in corpus_pipeline.STAGES:
        docs_df = materialize(run_stage(spark, docs_df, str(data_dir)))
        rows_by_stage[stage_name] = docs_df.collect()
    return rows_by_stage


def test_filter_stages_drop_only_toxic_and_duplicate_documents(stages):
    assert {
        row.doc_id for row in Counter(stages["input"]) - Counter(stages["toxicity"])
    } == set(range(1000, 1040))
    dropped = Counter(stages["toxicity"]) - Counter(stages["near_duplicates"])
    assert sorted(row.doc_id for row in dropped.elements()) == [7, 2000, 2001, 2002]


def test_redaction_changes_only_the_document_with_a_secret(stages):
    (redacted_row,) = Counter(stages["secrets"]) - Counter(stages["near_duplicates"])
    assert redacted_row.text.endswith(
        f'token = "{REDACTION}"'
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert len(stages["secrets"]) == len(stages["near_duplicates"])


def test_mixing_matches_source_weights_and_preserves_columns(stages):
    total_words = sum(len(split_words(row.text)) for row in stages["secrets"])
    words_by_source = Counter()
    for row in stages["mixing"]:
        words_by_source[row.source] += len(split_words(row.text))
    assert words_by_source == pytest.approx(
        {"a": total_words / 6, "b": total_words / 3, None: total_words / 2}, abs=100
    )
    assert set(stages["mixing"]) <= set(stages["secrets"]) and all(
        map(keeps_clashes, stages["mixing"])
    )
    assert stages["mixing"][0].__fields__ == stages["input"][0].__fields__


def test_packing_includes_every_sampled_row(stages):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    expected = Counter(
        (row.doc_id, *indexed_token)
        for row in stages["mixing"]
        for indexed_token in enumerate(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        )
    )
    assert expected == Counter(
        (chunk.doc_id, *indexed_token)
        for chunk in stages["packing"]
        for indexed_token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in stages["packing"])


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(pa.table({"doc_id": [1], "toxic": [1]}), tmp_path / "labels.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
