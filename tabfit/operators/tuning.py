"""Model selection: fit every candidate of a parameter grid on the fitting
rows, score it on the validation rows, pick the best, refit it.

The splits are keyed (see :mod:`tabfit.operators.prepare`), so the same rows
land on the same side however the data is partitioned. Fitting and scoring
rows are persisted once and shared by all candidates; candidates can run as
concurrent Spark jobs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tabfit.operators.evaluate import regression_metrics
from tabfit.operators.models import fit_linear
from tabfit.session import spread


def param_grid(**values: Sequence) -> list[dict]:
    """Cross product of parameter values; the last name varies fastest.
    An empty grid is one candidate with the defaults."""
    if not values:
        return [{}]
    names = list(values)
    return [dict(zip(names, combo)) for combo in itertools.product(*values.values())]


@dataclass
class Candidate:
    number: int
    params: dict
    metric: float
    is_best: bool = False


def pick_best(cands: list[Candidate], larger_is_better: bool) -> Candidate:
    """Best metric; ties go to the lower candidate number; NaN never wins."""
    valid = [c for c in cands if c.metric == c.metric] or cands
    if larger_is_better:
        best = max(valid, key=lambda c: (c.metric, -c.number))
    else:
        best = min(valid, key=lambda c: (c.metric, c.number))
    best.is_best = True
    return best


def search_linear(fit_rows: DataFrame, validation_rows: DataFrame, grid: Sequence[Mapping],
                  metric: str = "rmse", features_col: str = "features", label: str = "label",
                  parallelism: int = 4,
                  fit: Callable[..., object] | None = None) -> list[Candidate]:
    """Fit each linear-regression candidate on ``fit_rows`` and compute
    ``metric`` ('rmse' or 'r2') on ``validation_rows``. Both frames hold an
    assembled vector column ``features_col`` and ``label``."""
    fit = fit or fit_linear
    fit_rows = spread(fit_rows).persist(StorageLevel.MEMORY_AND_DISK)
    validation_rows = spread(validation_rows).persist(StorageLevel.MEMORY_AND_DISK)

    def run(i_params):
        i, params = i_params
        model = fit(fit_rows, None, label=label, features_col=features_col, **params)
        scored = model.transform(validation_rows)
        m = regression_metrics(scored, label, "prediction")[metric]
        return Candidate(number=i, params=dict(params), metric=m)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            cands = list(pool.map(run, enumerate(grid, start=1)))
    finally:
        fit_rows.unpersist()
        validation_rows.unpersist()
    pick_best(cands, larger_is_better=(metric == "r2"))
    return cands
