from __future__ import annotations

import pytest

from fareloom.llm import language, quality_classifier
from tests.llm.corpus import collect_by_doc_id, make_docs_df, make_edge_case_rows, prose

UNSEEN_DOCS = [
    (n, f"{prose(n, 30, 'aa')} {prose(n, n - 90, 'dd')}") for n in range(100, 140, 8)
]


def test_quality_model_scores_are_unchanged_after_save_and_load(
    spark, tmp_path, monkeypatch
):
    # The low-quality documents are synthetic.
    rows = [(n, prose(n).replace(" ", " " if n % 2 else "$$ ")) for n in range(40)]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(40)], "doc_id long, quality int"
    )
    trained_model = quality_classifier.train_quality_model(
        make_docs_df(spark, rows), labels_df
    )
    path = f"{tmp_path}/model"
    docs_df = make_docs_df(spark, [*make_edge_case_rows(), *rows[20:], *UNSEEN_DOCS])
    quality_classifier.save_quality_model(spark, trained_model, path)

    before, after = (
        collect_by_doc_id(quality_classifier.score_quality(docs_df, model))
        for model in (trained_model, quality_classifier.load_quality_model(spark, path))
    )
    assert before == after and after[20]["score"] < 0.5 < after[21]["score"]

    monkeypatch.setattr(
        quality_classifier, "STATISTICS", quality_classifier.STATISTICS[::-1]
    )
    with pytest.raises(ValueError, match="other statistics"):
        quality_classifier.load_quality_model(spark, path)


@pytest.mark.parametrize("names", [["aa", "bb", "dd"], []], ids=["three", "none"])
def test_language_model_predictions_are_unchanged_after_save_and_load(
    spark, tmp_path, names
):
    rows = [(n, prose(n, 60, name), name) for n, name in enumerate(names * 10)]
    trained_model = language.train_language_model(make_docs_df(spark, rows))
    language.save_language_model(spark, trained_model, f"{tmp_path}/model")
    loaded_model = language.load_language_model(spark, f"{tmp_path}/model")

    docs_df = make_docs_df(spark, [*make_edge_case_rows(), *UNSEEN_DOCS])
    before, after = (
        collect_by_doc_id(language.identify_languages(docs_df, model))
        for model in (trained_model, loaded_model)
    )
    assert loaded_model.languages == names and before == after
