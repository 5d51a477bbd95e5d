"""Components of wide sparse tables and repeat orders against NumPy and pandas."""

import datetime as dt
import glob
import math
import os

import numpy as np
import pandas as pd
import pytest
from numeric import table
from tabfit.operators.features import independent_features


def _loadings(found, width):
    out = np.zeros((width, len(found.variances)))
    for r in found.loadings.collect():
        out[r["col"], r["component"]] = r["loading"]
    return out


def _standing(orders, cutoff):
    known = orders[orders["day"] < cutoff].groupby("o_custkey").agg(
        n_orders=("day", "size"), spent=("price", "sum"), newest=("day", "max"), oldest=("day", "min"))
    soon = orders.loc[(orders["day"] >= cutoff) & (orders["day"] < cutoff + pd.Timedelta(days=90)), "o_custkey"]
    return known.assign(recency_days=(cutoff - known["newest"]).dt.days, tenure_days=(cutoff - known["oldest"]).dt.days,
                        label=known.index.isin(soon).astype(int), cutoff=cutoff).reset_index()


def test_features_that_repeat_others(spark):
    rows = [(float(i), 2.0 * i + 1, 3.0, float(i % 4), i - 2.0 * (i % 4)) for i in range(20)]
    assert independent_features(spark.createDataFrame(rows, "a double, b double, c double, d double, e double"), list("abcde")) == ["a", "d"]
