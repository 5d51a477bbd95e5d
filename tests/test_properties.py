"""Property tests of the column expressions: many generated rows go through
one Spark job per example and are compared with plain Python."""

import datetime as dt
import hashlib

from hypothesis import given, settings, strategies as st

from tabfit.functions.columns import (epoch_seconds, keyed_bucket, l1_normalize, utc_hour,
                                      with_dense_array)

SETTINGS = settings(max_examples=8, deadline=None)

sparse_rows = st.lists(
    st.tuples(st.integers(1, 12),
              st.lists(st.tuples(st.integers(-2, 14), st.floats(-1e6, 1e6, allow_nan=False)),
                       max_size=8)),
    min_size=1, max_size=30)


@SETTINGS
@given(sparse_rows)
def test_dense_arrays_match_python(spark, rows):
    data = [([i for i, _ in entries], [v for _, v in entries], width) for width, entries in rows]
    df = spark.createDataFrame(data, "i array<int>, v array<double>, n int")
    got = [r.d for r in with_dense_array(df, "d", "i", "v", "n").collect()]
    for (idx, vals, width), dense in zip(data, got):
        expect = [0.0] * width
        seen = set()
        for i, v in sorted(zip(idx, vals), key=lambda p: (p[0], p[1])):
            if 1 <= i <= width and i not in seen:
                expect[i - 1] = v
                seen.add(i)
        assert dense == expect


@SETTINGS
@given(st.lists(st.lists(st.floats(-1e3, 1e3, allow_nan=False), min_size=1, max_size=6),
                min_size=1, max_size=30))
def test_l1_shares_sum_to_one_or_stay_zero(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "a array<double>")
    for src, r in zip(rows, df.select(l1_normalize("a").alias("s")).collect()):
        total = sum(abs(x) for x in src)
        if total == 0:
            assert r.s == src
        else:
            assert abs(sum(abs(x) for x in r.s) - 1.0) < 1e-9


@SETTINGS
@given(st.lists(st.integers(-2**62, 2**62), min_size=1, max_size=40))
def test_keyed_bucket_matches_md5(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r.b for r in df.select(keyed_bucket("k", "12345").alias("b")).collect()]
    assert got == [int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) % 10000 for k in keys]


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1)),
                min_size=1, max_size=30))
def test_time_features_match_python(spark, stamps):
    utc = [s.replace(tzinfo=dt.timezone.utc) for s in stamps]
    df = spark.createDataFrame([(s,) for s in utc], "t timestamp")
    got = df.select(utc_hour("t").alias("h"), epoch_seconds("t").alias("s")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for s, r in zip(utc, got):
        micros = (s - epoch) // dt.timedelta(microseconds=1)
        assert r.s == micros // 1_000_000
        assert r.h == s.hour
