"""Small test corpora and DataFrame helpers. All texts are synthetic."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.queries import DOCUMENTS_SCHEMA

SYLLABLES = {
    "aa": "th er on an ing ed tion ble ly st wh ou".split(),
    "bb": "sch ung keit ß ü ä ch ver ge lich pf tz".split(),
    "cc": "ción ñ ado rr ll que mente í ó ja ez ue".split(),
    "dd": "ко ст ни ов ра ет жи ще ул мы".split(),
}


def prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 2])[0]
        words.append(
            (word.capitalize() if not words or "." in words[-1] else word) + separator
        )
    return "".join(words).strip()


LONG_TEXT = prose(-1, 40_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "  leading and trailing  \n\n",
    "12 345 6,789.0 #*$%&|<> ...",
    "no break em\u0085next line\x1fx\x00zero",
    "ÉCOLE École école İstanbul ΟΔΟΣ ﬁn STRASSE Straße",
    "漢字かな交じり文 😀👩‍👩‍👧 \U0010fffd",
    "it's IT'S don't 'tis a.b,c;d!e?f é. »,",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "a" * 300 + " " * 150 + "ab" * 90,
    "same line\nsame line\n\nsame line\r\nother",
    LONG_TEXT,
]

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [1.0, None],
    [None],
    [1.0, math.nan],
    [math.inf, 0.0],
    [1.0, -math.inf],
]


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create documents from ``(doc_id, text[, lang[, source]])`` tuples; omitted fields are null."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(2)


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_df(spark, list(enumerate(texts)))


def make_embeddings_df(spark: SparkSession, vectors: list[list | None]) -> DataFrame:
    """Create an embeddings DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA).coalesce(
        3
    )


def make_edge_case_rows() -> list[tuple]:
    """The odd texts, then a repeated row and a row without an id."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [*rows, rows[5], (None, "a row without an id")]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output and temp columns, plus a dotted name."""
    return docs.withColumns(
        {name: F.lit("clash") for name in (*names, "key", "count", "a.b")}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
