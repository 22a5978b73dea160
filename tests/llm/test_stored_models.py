"""Tests for saving and loading models."""

from dataclasses import astuple

import numpy as np
import pytest

from tallyforge.llm.lstm_crf import LstmCrf
from tallyforge.llm.pii import Tagger
from tallyforge.llm.quality import ImportanceModel
from tallyforge.llm.stored_models import load_model, save_model
from tallyforge.llm.toxicity import ToxicityModel

WEIGHTS = np.random.default_rng(0).random((4, 2, 3), np.float32)
MODELS = [
    Tagger(LstmCrf(*WEIGHTS)),
    ToxicityModel(WEIGHTS[0], -2.5),
    ImportanceModel(WEIGHTS[1]),
]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_model_round_trips_and_load_rejects_wrong_class(spark, tmp_path, model):
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    np.testing.assert_equal(
        astuple(load_model(spark, type(model), path)), astuple(model)
    )
    with pytest.raises(ValueError, match="not a LstmCrf"):
        load_model(spark, LstmCrf, path)
