"""Compare leaf-wise boosting on bundled one-hot features with an exhaustive split search on dense columns."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tallywick.models import boosting
from tallywick.models.boosting import BoostingParams
from tallywick.models.bundling import BundledBinning
from tallywick.plans import salaries
from tests import brute_force as slow
from tests.tables import make_df_from_columns, frame, load, report

# Two categorical features (300 and 6 levels) with missing values, plus up to two of 10 tags in any combination.
DUMMIES, ROWS = 316, 3_000
COLUMNS = ["number", "title", "degree", "tag", "other_tag"]
RANDOM = np.random.default_rng(5)
TITLES = RANDOM.zipf(1.3, ROWS) % 300
DEGREES = RANDOM.integers(300, 306, ROWS)
ONE_HOT_INDICES = np.column_stack(
    [TITLES, DEGREES, RANDOM.integers(306, 316, (ROWS, 2))]
)
ONE_HOT_INDICES[RANDOM.random(ONE_HOT_INDICES.shape) < [0.05, 0.05, 0.5, 0.5]] = -1
X = np.column_stack([RANDOM.normal(size=ROWS), ONE_HOT_INDICES])
ONE_HOT_MATRIX = (ONE_HOT_INDICES[:, :, None] == np.arange(DUMMIES)).any(axis=1)
Y = (
    RANDOM.random(ROWS)
    < slow.sigmoid(X[:, 0] + ONE_HOT_MATRIX @ RANDOM.normal(0, 1.5, DUMMIES))
).astype(int)
BOOSTING_CONFIG = BoostingParams(
    stages=3, rate=0.5, max_depth=None, max_leaves=16, l1=0.3, l2=2, min_hessian=2
)


@pytest.fixture(scope="module")
def bundled(spark):
    df = make_df_from_columns(
        spark, key=np.arange(ROWS), y=Y, **dict(zip(COLUMNS, X.T))
    ).coalesce(2)
    binning = BundledBinning.fit(df, COLUMNS[:1], COLUMNS[1:], DUMMIES, bins=10)
    with binning.blocks(df, COLUMNS, key="key", y="y") as blocks:
        yield blocks, binning


def best_first_leaf_values(
    bins: np.ndarray, g: np.ndarray, h: np.ndarray
) -> np.ndarray:
    def soft_threshold_gradient(rows):
        return np.sign(g[rows].sum()) * max(abs(g[rows].sum()) - BOOSTING_CONFIG.l1, 0)

    def score(rows):
        return soft_threshold_gradient(rows) ** 2 / (h[rows].sum() + BOOSTING_CONFIG.l2)

    def find_best_split(rows):
        splits = [
            (rows[col <= cut], rows[col > cut])
            for col in bins[rows].T
            for cut in np.unique(col)[:-1]
        ]
        splits = [
            split
            for split in splits
            if min(h[child].sum() for child in split) >= BOOSTING_CONFIG.min_hessian
        ]
        best_split = max(splits, key=lambda split: sum(map(score, split)), default=())
        return sum(map(score, best_split)) - score(rows), best_split, rows

    leaves = [find_best_split(np.arange(len(g)))]
    values = np.zeros(len(g))
    while len(leaves) < BOOSTING_CONFIG.max_leaves and leaves[-1][0] > 1e-6:
        leaves = sorted(
            [*leaves[:-1], *map(find_best_split, leaves[-1][1])],
            key=lambda leaf: leaf[0],
        )
    for *_, rows in leaves:
        values[rows] = (
            -BOOSTING_CONFIG.rate
            * soft_threshold_gradient(rows)
            / (h[rows].sum() + BOOSTING_CONFIG.l2)
        )
    return values


def test_only_mutually_exclusive_features_are_bundled(bundled):
    _, binning = bundled
    bundles = binning.layout.column[1:]
    assert len(set(bundles)) <= 12
    assert all(
        ONE_HOT_MATRIX[:, bundles == bundle].sum(axis=1).max() <= 1
        for bundle in set(bundles)
    )
    assert (binning.apply(X)[:, 1:] == ONE_HOT_MATRIX).all()
    two_titles = binning.apply(np.array([[0.0, 1, 2, -1, -1]]))
    assert bundles[1] == bundles[2] and np.flatnonzero(two_titles[0, 1:]).tolist() == [
        1,
        2,
    ]


def test_high_pay_is_predicted_from_titles_and_degrees(spark, data_dir, tmp_path):
    result = frame(
        salaries.high_pay_classification(spark, data_dir, tmp_path), "serial_no"
    )
    records = slow.filter_finite_rows(
        load(data_dir, "salary_records"), ["salary", "years_experience"]
    )
    records = (
        records.drop_duplicates("serial_no")
        .sort_values("serial_no")
        .reset_index(drop=True)
    )
    assert (
        result.label.tolist()
        == (records.salary > records.salary.median()).astype(int).tolist()
    )
    test = result[~slow.assert_holdout(result.split, label=result.label)]
    assert slow.roc_auc(test.label, test.probability) >= 0.84
    assert report(tmp_path)["test_accuracy"] == pytest.approx(
        ((test.probability > 0.5) == test.label).mean()
    )
    group_keys = [
        records[name] for name in ["years_experience", *salaries.CATEGORICAL_COLUMNS]
    ]
    assert result.groupby(group_keys, dropna=False).probability.nunique().max() == 1
