"""Tests that models cover the expected rows, fit on training data only and beat simple baselines."""

from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from tests.support.plain_exports import select_columns

RESPONSE_COLUMNS = "exam_id row_no item_id"


def role(label, held_out: bool) -> str:
    return "open" if label is None else "test" if held_out else "train"


def without(rows: list[dict], column: str) -> list[dict]:
    return [{key: value for key, value in row.items() if key != column} for row in rows]


def split(rows: list[dict]) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = pd.DataFrame(rows)
    return df[df.role == "train"], df[df.role == "test"]


def mean_squared_error(test: pd.DataFrame, predicted) -> float:
    return ((test.share - predicted) ** 2).mean()


def test_essay_mark_model_beats_mean_baseline(run, sample_dir):
    train, test = split(run("suggest_essay_marks", sample_dir))
    assert mean_squared_error(test, test.predicted) <= 0.7 * mean_squared_error(
        test, train.share.mean()
    )


def test_unmarked_points_model_beats_item_mean_baseline(run, sample_dir):
    train, test = split(run("predict_unmarked_points", sample_dir))
    item_means = test.item_id.map(train.groupby("item_id").share.mean()).fillna(
        train.share.mean()
    )
    assert mean_squared_error(test, test.predicted) <= 0.95 * mean_squared_error(
        test, item_means
    )


def test_fail_risk_model_meets_auc_threshold(run, sample_dir):
    _, test = split(run("predict_fail_risk", sample_dir))
    risk_diffs = np.subtract.outer(
        test.risk[test.failed].to_numpy(), test.risk[~test.failed].to_numpy()
    )
    assert (1 + np.sign(risk_diffs).mean()) / 2 >= 0.65


def test_item_unit_model_meets_accuracy_threshold(run, sample_dir):
    _, test = split(run("suggest_item_units", sample_dir))
    assert (test.unit == test.predicted_unit).mean() >= 0.6


def test_candidate_profiles_form_compact_clusters(run, sample_dir):
    df = pd.DataFrame(run("candidate_profiles", sample_dir))
    features = df[["choice_share", "open_share", "skip_share"]]
    centroids = features.groupby(df.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    inertia = squared_distances[np.arange(len(df)), df.cluster].sum()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert inertia <= 0.36 * ((features - features.mean()) ** 2).to_numpy().sum()
    assert (squared_distances.argmin(axis=1) == df.cluster).mean() >= 0.95
