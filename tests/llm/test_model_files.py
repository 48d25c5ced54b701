"""Test that fitted models give the same results after a save/load round trip."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm.boosting import fit_forest
from starhouse.llm.model_files import load_model, save_model
from starhouse.llm.pii import fit_tagger, tag_texts
from starhouse.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import random_text

ROWS = np.random.default_rng(0).random((200, 4))


@pytest.mark.parametrize("examples", [0, 200])
def test_forest_round_trip_preserves_predictions(spark, tmp_path, examples):
    forest = fit_forest(ROWS[:examples], ROWS[:examples, 0].round())
    path = f"{tmp_path}/model"
    save_model(spark, forest, path)
    assert np.array_equal(load_model(spark, path).predict(ROWS), forest.predict(ROWS))


def test_tagger_round_trip_preserves_spans(spark, tmp_path):
    examples = list(
        generate_synthetic_examples([random_text(n, 40) for n in range(40)], 40, 0)
    )
    tagger = fit_tagger(examples)
    texts = pa.array([text for text, _ in examples])
    save_model(spark, tagger, f"{tmp_path}/model")
    spans = tag_texts(texts, load_model(spark, f"{tmp_path}/model"))
    assert spans == tag_texts(texts, tagger)
    assert "name" in {span.kind for doc_spans in spans for span in doc_spans}


def test_non_model_file_is_not_overwritten_or_loaded(spark, tmp_path):
    non_model_path = tmp_path / "other.json"
    non_model_path.write_text("[]")
    with pytest.raises(FileExistsError):
        save_model(spark, fit_forest(ROWS[:0], np.zeros(0)), str(non_model_path))
    with pytest.raises(ValueError, match="no model"):
        load_model(spark, str(non_model_path))
