from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import queries
from fareloom.llm.merge_dropout import (
    decode_documents,
    encode_documents,
    make_merge_skip_fn,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

TEXTS_STRATEGY = st.lists(
    st.text() | st.text("the in\n.é漢😀▁"), min_size=1, max_size=4
)


def encode(model, texts: list[str], dropout: float):
    return model.encode(
        pa.array(texts),
        lambda sizes: make_merge_skip_fn(np.arange(len(texts)), sizes, dropout),
    )


def brute_force_encode(processor, text: str, dropout: float) -> list[int]:
    """Encode the whole text with BPE, scanning all adjacent pairs for the best merge at each step."""
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    should_skip = make_merge_skip_fn(np.arange(1), np.array([len(symbols)]), dropout)
    skipped = set()
    while True:
        candidates = [
            (-processor.get_score(piece_id), i, offset, piece_id)
            for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := processor.piece_to_id(left + right))
            and (offset, piece_id) not in skipped
        ]
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, i, offset, piece_id = min(candidates)
        if should_skip(np.array([offset]), np.array([piece_id]))[0]:
            skipped.add((offset, piece_id))
        else:
            symbols[i : i + 2] = [(offset, processor.id_to_piece(piece_id))]


@pytest.mark.parametrize("dropout", [0, 0.1, 0.5, 1])
def test_segmentation_matches_brute_force(piece_model, piece_library, dropout):
    text = prose(1, 25).replace("\n", "   ") + " " + "therein" * 12 + " " * 70
    token_ids = encode(piece_model, [text], dropout).values.tolist()
    assert token_ids == brute_force_encode(piece_library, text, dropout)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.sampled_from([0, 0.3, 1]))
def test_arbitrary_text_round_trips(piece_model, texts, dropout):
    decoded = piece_model.decode(encode(piece_model, texts, dropout))
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_merge_skip_rate_matches_dropout():
    should_skip = make_merge_skip_fn(np.array([-5, 7]), np.array([50_000, 50_000]), 0.1)
    assert should_skip(
        np.arange(100_000), np.full(100_000, 300)
    ).mean() == pytest.approx(0.1, abs=0.005)


def test_ids_match_sentencepiece_without_dropout(spark, piece_model, piece_library):
    for row in encode_documents(
        make_docs_df(spark, make_edge_case_rows()), piece_model, dropout=0
    ).collect():
        assert row.ids == piece_library.encode(row.text or "")


def test_edge_case_rows_round_trip(spark, piece_model, piece_library):
    rows = [*make_edge_case_rows(), (99, "a literal ▁ mark")]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "ids", "n_tokens", "decoded"
    )
    result = decode_documents(
        encode_documents(docs_df, piece_model, 0.3), piece_model
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.decoded == piece_library.decode(row.ids) == (row.text or "")
        assert row.n_tokens == len(row.ids)


def test_segmentations_vary_by_key_and_seed_but_not_by_partitioning(spark, piece_model):
    docs_df = make_texts_df(spark, [prose(0)] * 20)

    def collect_token_ids(df, seed: int) -> dict:
        return {
            doc_id: tuple(row["ids"])
            for doc_id, row in collect_by_doc_id(
                encode_documents(df, piece_model, seed=seed)
            ).items()
        }

    baseline = collect_token_ids(docs_df, 0)
    assert baseline == collect_token_ids(docs_df.repartition(5), 0)
    assert len({*baseline.values(), *collect_token_ids(docs_df, 1).values()}) == 40


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model, piece_library):
    lead_byte_id, word_id = piece_library.piece_to_id(["<0xC3>", "▁the"])
    id_lists = [None, [], [1, word_id, 2], [-1, None, 10**6, word_id], [lead_byte_id]]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded for row in decode_documents(encoded_df, piece_model).collect()
    ]
    assert decoded == ["", "", "the", "the", "�"]


def test_empty_input_returns_no_rows(spark, piece_model):
    encoded_df = encode_documents(make_docs_df(spark, []), piece_model)
    assert decode_documents(encoded_df, piece_model).collect() == []


def test_sample_corpus_is_encoded_losslessly(spark, sample_dir):
    lossless_counts = (
        queries.dropout_encodings(spark, sample_dir)
        .groupBy("lossless")
        .count()
        .collect()
    )
    assert dict(lossless_counts) == {
        True: queries.read_documents(spark, sample_dir).count()
    }
