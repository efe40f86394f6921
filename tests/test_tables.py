"""Jobs over the shared test tables, compared with their reference SQL in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from spendlens.plans import buying, customers, diagnostics, inputs, models, outlook, run, segments, tracking

TABLES = ("wholesale_accounts", "prior_segments", "context_codes", "spend_categories", "segment_rules",
          "invoice_lines", "new_accounts", "lineitem", "orders", "part", "customer", "nation", "region", "embeddings")

CASES = [
    (diagnostics.value_counts, diagnostics.VALUE_COUNTS_SQL),
    (diagnostics.validate_accounts, diagnostics.VALIDATE_ACCOUNTS_SQL),
    (diagnostics.scaler_fit, diagnostics.SCALER_FIT_SQL),
    (diagnostics.correlation_matrix, diagnostics.CORRELATION_MATRIX_SQL),
    (diagnostics.iqr_outliers, diagnostics.IQR_OUTLIERS_SQL),
    (diagnostics.feature_preparation, diagnostics.FEATURE_PREPARATION_SQL),
    (diagnostics.histogram, diagnostics.HISTOGRAM_SQL),
    (segments.cluster_sizes, segments.CLUSTER_SIZES_SQL),
    (segments.label_contingency, segments.LABEL_CONTINGENCY_SQL),
    (segments.bootstrap_weights, segments.BOOTSTRAP_WEIGHTS_SQL),
    (segments.read_aligned, segments.READ_ALIGNED_SQL),
    (inputs.annual_spend_rollup, inputs.ANNUAL_SPEND_ROLLUP_SQL),
    (inputs.spend_by_part_type, inputs.SPEND_BY_PART_TYPE_SQL),
    (tracking.drift_spend_change, tracking.DRIFT_SPEND_CHANGE_SQL),
    (buying.category_cross_sell, buying.CATEGORY_CROSS_SELL_SQL),
    (buying.account_order_activity, buying.ACCOUNT_ORDER_ACTIVITY_SQL),
    (buying.segment_seasonality, buying.SEGMENT_SEASONALITY_SQL),
    (buying.segment_trajectories, buying.SEGMENT_TRAJECTORIES_SQL),
    (customers.duplicate_customers, customers.DUPLICATE_CUSTOMERS_SQL),
    (customers.segment_retention, customers.SEGMENT_RETENTION_SQL),
    (customers.cross_sell_targets, customers.CROSS_SELL_TARGETS_SQL),
    (outlook.new_account_growth, outlook.NEW_ACCOUNT_GROWTH_SQL),
    (outlook.snapshot_readiness, outlook.SNAPSHOT_READINESS_SQL),
]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "as_integer_ratio"):
        f = float(v)
        return f if math.isfinite(f) else str(f)
    return str(v)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df, sql, con):
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = sorted((tuple(norm(r[names.index(c)]) for c in cols) for r in res.fetchall()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compare(job(spark, data_dir), sql, duck(data_dir))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_describe_raw_and_log_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = diagnostics.describe_features(spark, data_dir).filter("stage != 'scaled'")
    compare(got, diagnostics.DESCRIBE_RAW_LOG_SQL, duck(data_dir))


def test_annual_stream_equals_batch(spark, small_dir, tmp_path):
    from spendlens.plans import streams
    streamed = streams.annual_spend_stream(spark, small_dir, out_dir=str(tmp_path / "s1"))
    batch = inputs.annual_spend_rollup(spark, small_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))
    again = streams.annual_spend_stream(spark, small_dir, out_dir=str(tmp_path / "s1"))
    assert again.count() == batch.count()


def test_model_selection_on_small_tables(spark, small_dir):
    res = models.run_selection(spark, small_dir, models.Settings(n_init=4, replicates=6))
    row = res.decision.collect()[0]
    assert 2 <= row["selected_k"] <= 4
    assert res.summary.count() == 6
    grades = {r["k"]: r for r in models.grade_table(res.decision).collect()}
    assert grades[row["selected_k"]]["decision"] == "Selected"


def test_segment_overview_shares(spark, small_dir):
    rows = run.segment_overview(spark, small_dir).collect()
    assert len(rows) == 2 and sum(r["n"] for r in rows) > 0
    assert sum(r["pct"] for r in rows) == pytest.approx(100.0, abs=0.11)


def test_cached_selection_reuses_stored_decision(spark, small_dir, tmp_path, monkeypatch):
    store = str(tmp_path / "selection_cache")
    settings = models.Settings(n_init=3, replicates=4)
    first = models.cached_selection(spark, small_dir, store=store, settings=settings).collect()[0]

    def refit(*args, **kwargs):
        raise AssertionError("the stored decision should have been reused")

    monkeypatch.setattr(models, "run_selection", refit)
    again = models.cached_selection(spark, small_dir, store=store, settings=settings).collect()[0]
    assert again == first
    with pytest.raises(AssertionError):
        models.cached_selection(spark, small_dir, store=store, settings=models.Settings(n_init=2, replicates=4))


def test_invalid_rows_stop_or_quarantine(spark, small_dir):
    from spendlens.operators import quality
    from spendlens.sources.accounts import accounts
    raw = accounts(spark, small_dir)
    bad = quality.spend_violations(raw)
    if bad.count() == 0:
        pytest.skip("no invalid rows in these tables")
    with pytest.raises(quality.InvalidInputError):
        quality.enforce_valid(raw, bad, "raise")
    kept = quality.enforce_valid(raw, bad, "quarantine")
    assert kept.join(bad.select("account_id"), "account_id").count() == 0


def test_part_type_segments_shape(spark, small_dir):
    rows = models.part_type_segments(spark, small_dir, ks=(2, 3), n_init=3).collect()
    assert [r["k"] for r in rows] == [2, 3]
    assert all(-1.0 <= r["squared_silhouette"] <= 1.0 and len(r["sizes"]) == r["k"] for r in rows)


def test_drift_by_channel_adds_up(spark, small_dir):
    from spendlens.plans import tracking
    overall = {(r["prior_segment"], r["current_segment"]): r["n"]
               for r in tracking.segment_drift(spark, small_dir).collect()}
    split = {}
    for r in tracking.segment_drift_by_channel(spark, small_dir).collect():
        key = (r["prior_segment"], r["current_segment"])
        split[key] = split.get(key, 0) + r["n"]
    assert split == overall
