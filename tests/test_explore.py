"""Listing statistics, sector and index jobs against result SQL on sf0.01."""

import math

import numpy as np
import pytest

from quantspark.operators import indexing as IX
from quantspark.plans import explore
from tests.oracle import duck_frame, mismatches

CASES = [
    ("derive_roe", explore.derive_roe, explore.DERIVE_ROE_SQL, ["ticker"]),
    ("ingest_sector_docs", explore.ingest_sector_docs, explore.INGEST_SECTOR_DOCS_SQL,
     ["ticker", "name", "sector_code"]),
    ("join_sectors", explore.join_sectors, explore.JOIN_SECTORS_SQL, ["ticker"]),
    ("sector_medians", explore.sector_medians, explore.SECTOR_MEDIANS_SQL, ["sector"]),
    ("sector_counts", explore.sector_counts, explore.SECTOR_COUNTS_SQL, ["market", "sector"]),
    ("pbr_histogram", explore.pbr_histogram, explore.PBR_HISTOGRAM_SQL, ["center"]),
    ("pbr_density", explore.pbr_density, explore.PBR_DENSITY_SQL, ["i"]),
    ("per_box_by_sector", explore.per_box_by_sector, explore.PER_BOX_BY_SECTOR_SQL, ["sector"]),
    ("pbr_roe_trend", explore.pbr_roe_trend, explore.PBR_ROE_TREND_SQL, ["market"]),
    ("roe_ranks", explore.roe_ranks, explore.ROE_RANKS_SQL, ["ticker"]),
    ("pbr_quantiles", explore.pbr_quantiles, explore.PBR_QUANTILES_SQL, ["p"]),
    ("index_weights", explore.index_weights, explore.INDEX_WEIGHTS_SQL, ["ticker"]),
    ("index_replication", explore.index_replication, explore.INDEX_REPLICATION_SQL, ["ticker"]),
    ("enhanced_index", explore.enhanced_index, explore.ENHANCED_INDEX_SQL, ["ticker"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, job, sql, key):
    actual = job(spark, sf_dir).toPandas()
    expected = duck_frame(sql, sf_dir)
    assert mismatches(actual, expected, key, rel=1e-6, abs_=1e-9) == []


def _expected_tilt(sf_dir):
    r = duck_frame(explore.PBR_RANKED_INDEX_SQL, sf_dir)
    z = -(r.pbr_rank - r.pbr_rank.mean()) / r.pbr_rank.std(ddof=1)
    raw = r.weight * z.map(lambda v: 0.5 * (1 + math.erf(v / math.sqrt(2))))
    r = r.assign(z=z, tilt_weight=raw / raw.sum())
    return r.assign(active=r.tilt_weight - r.weight)


def test_factor_tilt(spark, sf_dir):
    actual = explore.factor_tilt(spark, sf_dir).toPandas()
    assert mismatches(actual, _expected_tilt(sf_dir), ["ticker"], rel=1e-9, abs_=1e-12) == []


def test_cap_active_weights(spark, sf_dir):
    tilt = _expected_tilt(sf_dir)
    w, bench = tilt.tilt_weight.to_numpy(), tilt.weight.to_numpy()
    passes = 0
    while True:
        w = np.minimum(np.maximum(w, bench - 0.005), bench + 0.005)
        w = w / w.sum()
        passes += 1
        if passes == 100 or np.abs(w - bench).max() <= 0.005 + 1e-5:
            break
    expected = tilt.assign(bench=bench, weight=w, active=w - bench, iterations=passes)
    expected = expected[["ticker", "bench", "weight", "active", "iterations"]]
    actual = explore.cap_active_weights(spark, sf_dir).toPandas()
    assert mismatches(actual, expected, ["ticker"], rel=1e-9, abs_=1e-12) == []
    assert abs(actual.weight.sum() - 1) < 1e-12


def test_cap_active_on_built_weights(spark):
    # made-up weights: one name far above its benchmark, one far below.
    rows = [("A", 0.30, 0.40), ("B", 0.30, 0.20), ("C", 0.20, 0.20), ("D", 0.20, 0.20)]
    tilt = spark.createDataFrame(rows, "ticker string, weight double, tilt_weight double")
    out = IX.cap_active_weights(tilt, cap=0.01, tol=1e-9, max_iter=100).toPandas()
    assert abs(out.weight.sum() - 1) < 1e-12
    assert (out.active.abs() <= 0.01 + 1e-9).all() or (out.iterations == 100).all()
