"""Sequential parameter search scored by penalised cross-validated AUC.

The space has nine parameters; ``num_leaves``, ``max_depth``,
``min_data_in_leaf``, ``max_bin`` and an even ``bagging_freq`` are whole
numbers, the regularisation and the two fractions lie in [0, 1].  The first
trials are drawn uniformly.  From then on, finished trials are split into the
good quarter and the others, and each parameter's density is estimated for
both.  A proposal is the one of some draws from the good density at which it
exceeds the other one most.

Trials run in batches of fixed numbers, fitted concurrently; each is a
distributed 3-fold cross-validation.  A proposal depends on the seed, its
trial number and the batches before it.  So a fixed seed repeats the search, and a
search that was stopped goes on as if it had not been.  Boosting has no
L1/L2 leaf penalties or bagging frequency here, so those three are sampled and
logged but do not change the fit.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import numpy as np

SPACE = {
    "num_leaves": (2, 50, "int"), "max_depth": (2, 10, "int"), "min_data_in_leaf": (1, 100, "int"),
    "max_bin": (100, 300, "int"), "bagging_freq": (0, 100, "even"),
    "lambda_l1": (0.0, 1.0, "float"), "lambda_l2": (0.0, 1.0, "float"),
    "feature_fraction": (0.0, 1.0, "float"), "bagging_fraction": (0.0, 1.0, "float"),
}
"""Search space: name -> (low, high, kind)."""

LEARNING_RATE = 0.2


def _cast(name: str, u: float) -> float:
    lo, hi, kind = SPACE[name]
    u = min(max(u, 0.0), 1.0)
    if kind == "int":
        return float(min(hi, lo + int(np.floor(u * (hi - lo + 1)))))
    if kind == "even":
        return float(2 * min(hi // 2, int(np.floor(u * (hi // 2 + 1)))))
    return float(lo + u * (hi - lo))


def _unit(name: str, v: float) -> float:
    lo, hi, _ = SPACE[name]
    return (v - lo) / (hi - lo) if hi > lo else 0.0


#: Trials drawn uniformly at first, draws for a proposal, and share of good trials.
UNIFORM, DRAWS, GOOD = 20, 24, 0.25


def _log_density(x: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Logarithm of each parameter's density at the rows of ``x``: bumps at the rows of ``seen`` and one for the whole range."""
    width = np.clip(seen.std(axis=0), 0.05, 0.3)
    bumps = np.exp(-0.5 * ((x[:, None] - seen) / width) ** 2) / width / np.sqrt(2 * np.pi)
    return np.log((bumps.sum(axis=1) + 1) / (len(seen) + 1))


def propose(seed: int, trial_no: int, finished: list[dict]) -> dict:
    """Parameters of a trial, given all trials that were finished with a loss before its batch."""
    rng = np.random.default_rng([seed, trial_no])
    if len(finished) < UNIFORM:
        return {name: _cast(name, rng.random()) for name in SPACE}
    ranked = sorted(finished, key=lambda t: (t["loss"], t["trial_no"]))
    units = np.array([[_unit(name, t[name]) for name in SPACE] for t in ranked])
    good, others = np.split(units, [max(2, int(GOOD * len(units)))])
    x = good[rng.integers(0, len(good), DRAWS)] + rng.normal(size=(DRAWS, len(SPACE))) * np.clip(good.std(axis=0), 0.05, 0.3)
    x = np.where((x < 0) | (x > 1), rng.random(x.shape), x)
    gain = (_log_density(x, good) - _log_density(x, others)).sum(axis=1)
    return {name: _cast(name, u) for name, u in zip(SPACE, x[gain.argmax()])}


def loss(cv: float | None, train: float | None) -> float | None:
    if cv is None or train is None:
        return None
    return (1 - cv) + 2 * abs(cv - train)


def search(score: Callable[[dict], tuple[float | None, float | None]], n_trials: int = 100, seed: int = 0,
           batch: int = 8, done: dict[int, dict] | None = None, given: dict[int, dict] | None = None,
           log: Callable[[dict], None] = lambda trial: None) -> list[dict]:
    """Trials 0 to ``n_trials`` - 1; ``score`` returns (cv_auc, train_auc) or raises ValueError for a rejected setting.

    ``done`` has the trials of an earlier part of the search, which stay as
    they are, and ``given`` the parameters of trials that it did not finish.
    ``log`` gets every new trial as soon as it ends.
    """
    trials, given, one_at_a_time = dict(done or {}), given or {}, Lock()

    def run(no: int, params: dict) -> dict:
        try:
            cv, train = score(params)
            trial = dict(params, trial_no=no, status="ok", cv_auc=cv, train_auc=train, loss=loss(cv, train))
        except ValueError:
            trial = dict(params, trial_no=no, status="fail", cv_auc=None, train_auc=None, loss=None)
        with one_at_a_time:  # writers of one table must not overlap
            log(trial)
        return trial

    for start in range(0, n_trials, batch):
        before = [t for no, t in trials.items() if no < start and t["loss"] is not None]
        new = {no: given.get(no) or propose(seed, no, before) for no in range(start, min(start + batch, n_trials)) if no not in trials}
        if new:
            with ThreadPoolExecutor(max_workers=len(new)) as pool:
                trials |= dict(zip(new, pool.map(run, new, new.values())))
    return [trials[no] for no in range(n_trials)]
