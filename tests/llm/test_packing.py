import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotledger.llm import tokens
from lotledger.llm.packing import (
    Chunk,
    pack_harmonic_bins,
    assemble_sequences,
    pack_documents,
    compute_chunk_lengths,
)
from lotledger.llm.queries import TOKENIZER_FILE, resolve_tokenizer_path
from lotledger.llm.tokens import TokenEncoder
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"ab Z \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\x00.,'1é漢😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "\u0301",
    "<|endoftext|>",
]


@cache
def encoders(name: str) -> tuple[TokenEncoder, Tokenizer]:
    tokenizer_json = (
        Path(resolve_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=400)
@example(texts=["\n\n", "a"])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=8
    )
)
def test_cached_encoder_matches_reference_tokenizer(name, texts):
    actual = encoders(name)[0].encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        encode_token_ids(text, name) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 100)
    for seed in range(3):
        text = prose(random.Random(seed), 50)
        assert next(
            encoders(TOKENIZER_FILE)[0].encode(pa.array([text]))
        ).tolist() == encode_token_ids(text)


@pytest.mark.parametrize("slack", [0, 16, 1024])
def test_chunk_lengths_are_within_slack_of_slot_size(slack):
    for num_tokens in range(1, 2200):
        lengths = list(compute_chunk_lengths(num_tokens, 1024, slack))
        assert sum(lengths) == num_tokens and all(
            0 <= 1024 // (1024 // length) - length <= slack for length in lengths
        )
        assert len(lengths) <= num_tokens // 1024 + (1 if slack == 1024 else 4)


def test_class_k_bin_closes_at_k_chunks_and_partial_bins_are_merged():
    chunks = (
        Chunk(None, 0, length, length, b"")
        for length in (50, 33, 100, 30, 34, 26, 20, 45, 60)
    )
    bins = [
        [chunk.length for chunk in bin_chunks]
        for bin_chunks in pack_harmonic_bins(chunks, 100)
    ]
    assert bins == [[100], [50, 34], [33, 30, 26], [60], [45, 20]]


def test_chunks_cover_every_document_and_are_contiguous_within_sequences(spark):
    rng = random.Random(0)
    texts = [
        *make_edge_case_texts(),
        *(prose(rng, rng.randint(1, 700)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20])]
    packed_df = pack_documents(
        add_conflicting_columns(documents(spark, rows), "start", "offset"),
        resolve_tokenizer_path(),
    )
    chunks = packed_df.collect()
    tokens_by_doc = {doc_id: [*encode_token_ids(text), 0] for doc_id, text in rows}

    coverage = Counter()
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (
            np.frombuffer(chunk.ids, "<u4").tolist()
            == token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids)
        coverage.update(
            (chunk.doc_id, pos)
            for pos in range(chunk.start, chunk.start + chunk.length)
        )
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert coverage == Counter(
        (doc_id, pos) for doc_id, _ in rows for pos in range(len(tokens_by_doc[doc_id]))
    )
    assert coverage.total() / len(chunks_by_sequence) > 0.98 * 1024

    sequences = assemble_sequences(packed_df, pad_id=7).collect()
    assert len(sequences) == len(chunks_by_sequence)
    for sequence in sequences:
        sequence_chunks = chunks_by_sequence[sequence.sequence_id]
        assert [*sequence.offsets, sequence.tokens] == list(
            accumulate((chunk.length for chunk in sequence_chunks), initial=0)
        )
        padding = 0 if sequence.tokens.bit_count() == 1 else 1024 - sequence.tokens
        assert (
            padding >= 0
            and sequence.ids
            == b"".join(chunk.ids for chunk in sequence_chunks) + b"\7\0\0\0" * padding
        )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(doc_id, "word " * doc_id) for doc_id in range(200)]
    input_dfs = (
        spark.createDataFrame(data, "doc_id long, text string").coalesce(1)
        for data in (rows, rows[::-1], [])
    )
    forward_result, reversed_result, empty_result = (
        pack_documents(df, resolve_tokenizer_path()).collect() for df in input_dfs
    )
    assert forward_result == reversed_result and empty_result == []


def test_sequence_ids_are_unique_after_coalesce(spark):
    docs_df = documents(spark, ((doc_id, "word " * doc_id) for doc_id in range(60)))
    sequence_ids = (
        pack_documents(docs_df, resolve_tokenizer_path())
        .coalesce(1)
        .filter("offset = 0")
        .select("sequence_id")
        .collect()
    )
    assert len(set(sequence_ids)) == len(sequence_ids) >= 3
