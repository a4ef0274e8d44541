from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareloom.llm import queries, token_files
from fareloom.llm.json_tokenizer import JsonTokenizer
from fareloom.llm.piece_model import get_tokenizer_path
from fareloom.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return JsonTokenizer(get_tokenizer_path(queries.WORD_VOCABULARY_FILE))


def expected_documents(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_VOCABULARY_FILE))
    start = 0
    documents = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        documents.append((doc_id, start, len(ids), checksum, ids))
        start += len(ids)
    return documents


@settings(deadline=None, max_examples=25, database=None)
@given(
    st.lists(st.integers(0, 69_999) | st.integers(0, 2), max_size=40),
    st.integers(1, 40),
)
def test_block_encoding_round_trips(pattern, repeats):
    ids = np.array(pattern * repeats, np.int32)
    assert decode_block(encode_block(ids, 70_000)).tolist() == ids.tolist()


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids, 50_000)
    np.testing.assert_array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def test_each_context_order_improves_compression():
    rng, n = np.random.default_rng(0), 300_000
    assert bits_per_id(rng.integers(50_000, size=n)) > 15
    assert bits_per_id(rng.integers(16, size=n)) < 4.5
    # Order 1: every second ID depends on the previous ID. Order 2: every third on the previous two.
    a, b = rng.integers(16, size=(2, n))
    assert bits_per_id(np.column_stack([a, 100 + a]).ravel()) < 3.2
    assert bits_per_id(np.column_stack([a, 100 + b, 200 + 16 * a + b]).ravel()) < 4.5


def test_detects_corruption_at_any_offset():
    block = encode_block(np.arange(40) % 7, 10)
    for offset in range(len(block)):
        # Simulate corruption by truncating the block or flipping a bit.
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        encode_block(np.array([10]), 10)


def test_token_files_match_reference_tokenizer_in_document_order(
    spark, tmp_path, vocabulary
):
    rows = [
        *make_edge_case_rows(),
        (3, "a tie"),
        *[(500 - n, prose(n, 60, "bb")) for n in range(40)],
        (-7, "x"),
    ]
    path = str(tmp_path / "tokens")
    expected = expected_documents(rows)
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "ids", "shard", "start"
    )
    token_files.write_token_files(docs_df, path, vocabulary, 2, block_ids=1000)
    actual = token_files.read_token_files(spark, path).sort("start").collect()
    assert list(map(tuple, actual)) == expected

    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["block"].to_pylist()
    ]
    assert 1 < len(files) < len(blocks)
    token_stream = np.concatenate([decode_block(block) for block in blocks])
    assert token_stream.tolist() == [
        token for document in expected for token in document[-1]
    ]


@pytest.mark.parametrize(
    "bound, size", [("_MAX_REMEMBERED_BYTES", 6000), ("_SLOTS", 64)]
)
def test_cache_eviction_and_collisions_do_not_change_ids(
    monkeypatch, vocabulary, bound, size
):
    monkeypatch.setattr(token_files, bound, size)
    encode = token_files._CachingEncoder(vocabulary, 2)
    rows = [(n, prose(n)) for n in range(12)]
    actual = [
        encode(pa.record_batch({"doc_id": [n], "text": [t]}))["ids"][0].as_py()
        for n, t in rows
    ]
    assert actual == [document[-1] for document in expected_documents(rows)]


def test_empty_input_writes_no_blocks(spark, tmp_path, vocabulary):
    token_files.write_token_files(
        make_docs_df(spark, []), str(tmp_path / "none"), vocabulary, 2
    )
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_sample_corpus_round_trips(spark, sample_dir):
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    actual = queries.token_file_index(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == [
        document[:4] for document in expected_documents(rows)
    ]
