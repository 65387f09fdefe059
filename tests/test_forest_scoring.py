"""Scoring lines with a fitted forest: right path lengths, and each line scored no more often than needed."""

import numpy as np
import pandas as pd
import pytest
from platewise.plans import model_jobs


def test_importance_scores_lines_once_and_once_for_each_feature(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    scored = spark.sparkContext.accumulator(0)
    apply = model_jobs.apply_detector

    def counted(lines, model):
        def count(batches):
            for pdf in batches:
                scored.add(len(pdf))
                yield pdf

        return apply(lines.mapInPandas(count, lines.schema), model)

    monkeypatch.setattr(model_jobs, "apply_detector", counted)
    assert model_jobs.permutation_importance(spark, data_dir).count() == 6
    assert scored.value == 7 * model_jobs.detector_inputs(spark, data_dir).count()
