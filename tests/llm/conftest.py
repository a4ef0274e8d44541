from __future__ import annotations

import pytest
import sentencepiece

from fareloom.llm.piece_model import SentencePieceModel, get_tokenizer_path
from fareloom.llm.queries import PIECE_VOCABULARY_FILE


@pytest.fixture(scope="session")
def piece_model() -> SentencePieceModel:
    return SentencePieceModel(get_tokenizer_path(PIECE_VOCABULARY_FILE))


@pytest.fixture(scope="session")
def piece_library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_VOCABULARY_FILE)
    )
