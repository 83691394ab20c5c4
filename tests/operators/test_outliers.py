"""Test each sigma-clipping strategy against an exact-arithmetic reference."""

import random
from fractions import Fraction

import pytest

from serieslake.operators import outliers
from tests.brute_force.reports import clip
from tests.support.compare import assert_rows_equal

GROUPS = {
    "single": [4.0],
    "equal": [0.1] * 30,
    "one after another": [1.0, 2.0] * 15 + [50.0, 1e3, -1e5],
    "exactly on the limit": [0.0] * 17 + [-3.0, 3.0],
    "long tail": [random.Random(seed).paretovariate(1) for seed in range(60)],
}


@pytest.fixture
def rows(spark):
    values = [(name, value) for name, group in GROUPS.items() for value in group]
    return spark.createDataFrame(values, "name string, value double")


@pytest.mark.parametrize(
    "limit, too_large", [(60, set()), (59, {"long tail"}), (0, set(GROUPS))]
)
def test_only_groups_within_size_limit_are_clipped_in_memory(
    rows, monkeypatch, limit, too_large
):
    collected = set()
    clip_in_memory = outliers.clip_in_memory

    def spy_clip_in_memory(df, *args):
        collected.update(row.name for row in df.collect())
        return clip_in_memory(df, *args)

    monkeypatch.setattr(outliers, "MAX_VALUES_IN_MEMORY", limit)
    monkeypatch.setattr(outliers, "clip_in_memory", spy_clip_in_memory)
    inliers_by_group = {
        name: clip([*map(Fraction, group)]) for name, group in GROUPS.items()
    }
    expected = [
        (name, len(inliers), len(GROUPS[name]) - len(inliers), float(max(inliers)))
        for name, inliers in inliers_by_group.items()
    ]
    clipped = outliers.clip(rows, ["name"], sigmas=3)
    assert collected == set(GROUPS) - too_large
    assert_rows_equal(clipped.select("name", "kept", "dropped", "top.value"), expected)


def test_rejects_sigmas_below_one(rows):
    with pytest.raises(ValueError, match="less than one"):
        outliers.clip_in_memory(rows, ["name"], sigmas=0.5)
