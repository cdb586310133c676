"""Estimating queries against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from lakeshift.plans import data
from lakeshift.plans.bulk_load import batch_failure_risk

from .conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_key_estimates_within_five_percent(spark, data_dir, folder):
    root = data_dir / folder
    exact = duck(root).execute("""
        SELECT 'SOURCE' AS side, manifest_id, count(DISTINCT rec_key) AS k, count(*) AS n FROM source_rows GROUP BY 2
        UNION ALL
        SELECT 'TARGET', manifest_id, count(DISTINCT rec_key), count(*) FROM target_rows GROUP BY 2""").df()
    want = {(r.side, r.manifest_id): (r.k, r.n) for r in exact.itertuples()}
    got = {(r["side"], r["manifest_id"]): (r["approx_keys"], r["rows"])
           for r in data.approx_distinct_keys(spark, str(root)).collect()}
    assert set(got) == set(want)
    for key, (k, n) in want.items():
        assert got[key][1] == n
        assert abs(got[key][0] - k) <= 0.05 * k, key


def test_failure_risk_scores_every_attempt(spark, data_dir):
    root = data_dir / "sf0.01"
    n = duck(root).execute("SELECT count(*) FROM transfer_attempts").fetchone()[0]
    rows = batch_failure_risk(spark, str(root)).collect()
    assert len(rows) == n
    assert len({(r["batch_id"], r["attempt"]) for r in rows}) == n
    assert all(0.0 <= r["failure_probability"] <= 1.0 for r in rows)
