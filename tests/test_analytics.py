"""Sketches, medians, regression, clustering and the classifier, checked by their laws."""

from __future__ import annotations

import collections
import math

import numpy as np
import pyarrow.parquet as pq

from delayline.jobs import reports
from delayline.schema import WEATHER_COLUMNS


def _facts(odd_dir, cols=None):
    return pq.read_table(f"{odd_dir}/delay_facts.parquet", columns=cols).to_pylist()


def _real(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def test_quantiles_within_rank_bounds(spark, odd_dir):
    groups = collections.defaultdict(list)
    for r in _facts(odd_dir, ["incident", "delay"]):
        if _real(r["delay"]):
            groups[r["incident"]].append(r["delay"])
    got = {r["incident"]: r for r in reports.approx_delay_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for label, values in groups.items():
        values.sort()
        n = len(values)
        assert got[label]["n_delay"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[label][col]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n, (label, q)


def test_distinct_vehicles_within_five_percent(spark, odd_dir):
    days = collections.defaultdict(set)
    counts = collections.Counter()
    for r in _facts(odd_dir, ["timestamp", "vehicle"]):
        if r["timestamp"] is not None:
            d = r["timestamp"].date()
            counts[d] += 1
            if r["vehicle"] is not None:
                days[d].add(r["vehicle"])
    got = {r["day"]: r for r in reports.approx_distinct_vehicles_daily(spark, odd_dir).collect()}
    assert set(got) == set(counts)
    for d, n in counts.items():
        assert got[d]["incidents"] == n
        exact = len(days[d])
        assert abs(got[d]["approx_vehicles"] - exact) <= 0.05 * exact


def test_heavy_vehicles(spark, odd_dir):
    c = collections.Counter(r["vehicle"] for r in _facts(odd_dir, ["vehicle"]) if r["vehicle"] not in (None, 0))
    n = sum(c.values())
    got = {r["vehicle"]: r["est_incidents"] for r in reports.approx_heavy_vehicles(spark, odd_dir).collect()}
    for v, k in c.items():
        if k >= 0.01 * n:
            assert v in got
        if k < 0.009 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - c[v]) <= 0.001 * n


def test_regression_matches_least_squares(spark, odd_dir):
    rows = [r for r in _facts(odd_dir, ["delay"] + WEATHER_COLUMNS)
            if all(_real(r[c]) for c in ["delay"] + WEATHER_COLUMNS)]
    x = np.array([[1.0] + [r[c] for c in WEATHER_COLUMNS] for r in rows])
    y = np.array([r["delay"] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r for r in reports.delay_weather_regression(spark, odd_dir).collect()}
    for term, b in zip(["intercept"] + WEATHER_COLUMNS, beta):
        assert got[term]["rows"] == len(rows)
        assert math.isclose(got[term]["coefficient"], b, rel_tol=1e-6, abs_tol=1e-6), term


def test_correlation_matches_numpy(spark, odd_dir):
    rows = _facts(odd_dir, ["delay"] + WEATHER_COLUMNS)
    got = {r["field"]: r for r in reports.delay_weather_correlation(spark, odd_dir).collect()}
    assert list(got) == WEATHER_COLUMNS
    for c in WEATHER_COLUMNS:
        pairs = [(r["delay"], r[c]) for r in rows if _real(r["delay"]) and _real(r[c])]
        assert got[c]["pairs"] == len(pairs)
        a = np.array(pairs)
        want = np.corrcoef(a[:, 0], a[:, 1])[0, 1]
        assert math.isclose(got[c]["correlation"], want, rel_tol=1e-9, abs_tol=1e-12)


def test_hotspots_are_a_kmeans_fixed_point(spark, odd_dir):
    pts = [(r["latitude"], r["longitude"]) for r in _facts(odd_dir, ["latitude", "longitude"])
           if _real(r["latitude"]) and _real(r["longitude"]) and -90 <= r["latitude"] <= 90
           and -180 <= r["longitude"] <= 180 and not (r["latitude"] == 0 and r["longitude"] == 0)]
    got = sorted(reports.incident_hotspot_clusters(spark, odd_dir).collect(), key=lambda r: r["cluster"])
    assert [r["cluster"] for r in got] == list(range(8))
    centers = np.array([[r["center_lat"], r["center_lon"]] for r in got])
    assert [tuple(c) for c in centers] == sorted(tuple(c) for c in centers)
    p = np.array(pts)
    d = ((p[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    owner = d.argmin(axis=1)
    assert sum(r["members"] for r in got) == len(pts)
    for k, r in enumerate(got):
        mine = p[owner == k]
        assert len(mine) == r["members"]
        assert np.allclose(mine.mean(axis=0), centers[k], atol=1e-6)


def test_classifier_beats_base_rate_on_held_out_rows(spark, odd_dir):
    scored = reports.severe_delay_classifier(spark, odd_dir).select("severe", "p_severe", "predicted_severe").collect()
    assert len(scored) > 100
    y = np.array([r["severe"] for r in scored], dtype=float)
    p = np.array([r["p_severe"] for r in scored])
    base = max(y.mean(), 1 - y.mean())
    acc = float(((p >= 0.5) == (y == 1)).mean())
    assert acc >= base - 0.01
    # Ranking quality: positives score above negatives more often than chance.
    pos, neg = p[y == 1], p[y == 0]
    if len(pos) and len(neg):
        auc = float((pos[:, None] > neg[None, :]).mean())
        assert auc > 0.5


def test_label_variants(spark, odd_dir):
    import unicodedata

    spellings = collections.defaultdict(set)
    rows = collections.Counter()
    for r in _facts(odd_dir, ["incident"]):
        s = r["incident"]
        if s is not None:
            k = unicodedata.normalize("NFC", s).strip().lower()
            spellings[k].add(s)
            rows[k] += 1
    want = {k: (len(v), rows[k]) for k, v in spellings.items() if len(v) > 1}
    got = {r["normalized"]: (r["variants"], r["rows"]) for r in reports.incident_label_variants(spark, odd_dir).collect()}
    assert got == want


def test_column_profile(spark, odd_dir):
    tab = pq.read_table(f"{odd_dir}/delay_facts.parquet").to_pandas()
    got = {r["column"]: r for r in reports.fact_column_profile(spark, odd_dir).collect()}
    assert list(got) == list(tab.columns)
    for c in tab.columns:
        s = tab[c]
        raw = pq.read_table(f"{odd_dir}/delay_facts.parquet", columns=[c]).column(0).to_pylist()
        non_null = sum(v is not None for v in raw)
        assert got[c]["non_null"] == non_null and got[c]["nulls"] == len(raw) - non_null
        nans = sum(1 for v in raw if isinstance(v, float) and math.isnan(v))
        assert got[c]["nans"] == nans
        vals = [v for v in raw if v is not None]
        distinct = len({("nan" if isinstance(v, float) and math.isnan(v) else v) for v in vals})
        assert got[c]["distinct_values"] == distinct, c
        if c in ("direction", "incident"):
            assert got[c]["max_chars"] == max(len(v) for v in vals)
        else:
            assert got[c]["max_chars"] is None
        numbers = [v for v in vals if isinstance(v, (int, float)) and not isinstance(v, bool)
                   and not (isinstance(v, float) and math.isnan(v))]
        if c in ("direction", "incident", "timestamp") or not numbers:
            assert got[c]["min_value"] is None and got[c]["max_value"] is None
        else:
            assert got[c]["min_value"] == min(numbers) and got[c]["max_value"] == max(numbers)
        del s


def test_saved_classifier_scores_new_rows(spark, odd_dir):
    from pyspark.ml import PipelineModel

    from delayline.operators import analytics
    from delayline.session import new_workspace
    from delayline.sources.tables import read_facts

    path = f"{new_workspace(spark, 'model-test')}/model"
    held_out = analytics.severe_delay_classifier(read_facts(spark, odd_dir), model_path=path)
    model = PipelineModel.load(path)
    fresh = analytics.severe_delay_features(read_facts(spark, odd_dir).limit(50))
    scored = analytics.score_severe_delay(model, fresh).collect()
    assert len(scored) == fresh.count() and all(0.0 <= r["p_severe"] <= 1.0 for r in scored)
    assert held_out.count() > 0


def test_severe_delay_model_is_fitted_on_parts_of_bounded_size(spark, monkeypatch):
    from pyspark.ml import Pipeline
    from pyspark.sql import functions as F

    from delayline.operators import analytics

    sizes = []
    monkeypatch.setattr(analytics, "FITTED_ROWS", 100, raising=False)
    monkeypatch.setattr(Pipeline, "fit", lambda self, train: sizes.extend(
        r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()))
    features = spark.range(0, 5000, 1, 1).selectExpr("double(id) AS temperature", "double(id % 24) AS hour", "'a' AS incident_key",
                                                     "'N' AS direction_key", "double(id % 2) AS label")
    analytics.fit_severe_delay_model(features)
    assert sum(sizes) == 5000 and max(sizes) <= 110
