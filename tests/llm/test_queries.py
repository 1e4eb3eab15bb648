"""Test the jobs with production settings on sample tables extended with edge cases and synthetic duplicates."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lotledger.llm import queries, sql
from lotledger.llm.__main__ import main
from tests.llm.corpus import split_words
from tests.support import normalize_rows, connect, get_sample_dir, read_table_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = get_sample_dir("sf0.001")
    vectors = read_table_rows(sample_dir, "embeddings")[:20]
    extra_rows = {
        "documents": [
            {"doc_id": -1},
            {"doc_id": -2, "text": "", "source": "a"},
            {"doc_id": -3, "text": "Two words"},
        ],
        "pages": [
            {"page_id": -1, "url": url}
            for url in (None, "x://WWW.example.com/en/", "x://com")
        ],
        "embeddings": [
            {
                **row,
                "vec_id": 1000 * step + row["vec_id"],
                "embedding": [x + step / 60 for x in row["embedding"]],
            }
            for row in vectors
            for step in (1, 2)
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS, "pages"),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS, "documents"),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES, "embeddings"),
    ],
    ids=["urls", "texts", "vectors"],
)
def test_job_matches_reference_sql(spark, folder, job, statement, table):
    with connect(folder) as connection:
        connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        expected = connection.sql(statement)
        actual_df = job(spark, folder)
        assert actual_df.columns == expected.columns and normalize_rows(
            actual_df
        ) == normalize_rows(expected.fetchall())


def test_shard_manifest_is_balanced_and_colocates_duplicates(spark, folder):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(folder, "documents")
    }
    manifest = queries.document_shards(spark, folder).toPandas()
    expected = [
        [doc_id, len(text) + 8, zlib.crc32(text)] for doc_id, text in texts.items()
    ]
    assert sorted(manifest[["doc_id", "size", "text_crc32"]].values.tolist()) == sorted(
        expected
    )
    by_shard = manifest.groupby("shard")
    by_checksum = manifest.groupby("text_crc32")
    fits_half_a_shard = by_checksum["size"].sum() <= manifest["size"].sum() / 48
    assert (
        list(by_shard.groups) == list(range(24))
        and by_checksum.shard.nunique()[fits_half_a_shard].max() == 1
    )
    assert (
        by_shard["size"].sum() - manifest["size"].sum() / 24
    ).abs().max() <= by_checksum["size"].sum().max()


def test_source_mix_approximates_per_source_targets(spark, folder):
    word_counts = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows(folder, "documents")
    }
    mix = queries.source_mix(spark, folder).toPandas()
    by_source = mix.groupby("source", dropna=False)
    assert (
        dict(zip(mix.doc_id, mix["size"])) == word_counts
        and (mix.taken <= 3 * mix["size"]).all()
    )
    assert by_source.target.max().sum() == pytest.approx(sum(word_counts.values()))
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_packing_manifest_covers_all_tokens_with_matching_checksums(spark, folder):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    packed_counts = Counter()
    token_ids = {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for row in read_table_rows(folder, "documents")
    }
    for chunk in queries.packed_pieces(spark, folder).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_cli_writes_job_output(spark, folder, tmp_path):
    main(
        [
            "document_fingerprints",
            "--data-dir",
            folder,
            "--output-dir",
            str(tmp_path / "out.parquet"),
        ]
    )
    assert [len(row["fingerprint"]) for row in read_table_rows(tmp_path, "out")] == [
        70
    ] * 203
