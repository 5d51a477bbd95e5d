"""Names of the complete jobs, for running them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabfit.plans import housing, ingest, orders, passengers, shop, sparse, tumor, visits, wholesale

_MODULES = (housing, passengers, wholesale, tumor, sparse, ingest, shop, visits, orders)

# Helpers in the plan modules that are not jobs over a tables folder.
_NOT_JOBS = {
    "usable_rows", "scaled_by_std", "raw_segments", "click_frame", "fit_click_model",
    "click_model", "visit_flags", "score_visits", "ols_summary", "order_frame",
    "customer_frame", "mixed_frame", "event_frame", "spend_frame", "blob_frame",
    "candidate_rows", "spend_lines", "measure_lines", "point_lines", "spend_files",
    "measure_files", "point_files", "read_table", "store_gap_filling_model",
}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, tables_dir), by name."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and not name.startswith("_") and name not in _NOT_JOBS
                    and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]):
                out[name] = fn
    return dict(sorted(out.items()))
