"""The parameter search on a made-up loss surface: guided proposals, repeatable and resumable."""

import pytest

from wideframe.operators import tuning


def surface(p):
    """Best at many leaves and a feature fraction of 0.3; a bagging fraction near 0 is refused."""
    if p["bagging_fraction"] < 0.05:
        raise ValueError("refused")
    cv = 0.9 - abs(p["feature_fraction"] - 0.3) / 2 - (50 - p["num_leaves"]) / 200
    return cv, cv + 0.01


def test_later_trials_are_guided_by_earlier_ones():
    trials = tuning.search(surface, 100, seed=1)
    assert [t["trial_no"] for t in trials] == list(range(100)) and trials == tuning.search(surface, 100, seed=1)
    for t in trials:
        assert all(low <= t[k] <= high and (kind == "float" or t[k] % (2 if kind == "even" else 1) == 0)
                   for k, (low, high, kind) in tuning.SPACE.items())
        assert (t["status"] == "fail") == (t["bagging_fraction"] < 0.05) == (t["loss"] is None)
    mean = lambda part: sum(t["loss"] for t in part if t["loss"]) / sum(t["loss"] is not None for t in part)
    assert mean(trials[60:]) < mean(trials[:20]) - 0.05
