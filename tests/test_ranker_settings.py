"""The re-ranker learns tastes: category rates, chosen tree count, tuning, saved models."""

import inspect
import math
import random

import pytest
from reelrank.plans import service


def test_service_model_beats_guessing(spark, data_root):
    row = service.evaluate_reranker(spark, f"{data_root}/sf0.01").first()
    assert row["n_eval"] > 100 and row["log_loss"] < math.log(2)
