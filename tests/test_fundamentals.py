"""Statement, valuation and fundamental-factor jobs against result SQL on sf0.01."""

import pytest

from quantspark.plans import fundamentals as FJ
from tests.oracle import duck_frame, mismatches

CASES = [
    ("ingest_snapshots", FJ.ingest_snapshots, FJ.INGEST_SNAPSHOTS_SQL, ["ticker"]),
    ("ingest_statements", FJ.ingest_statements, FJ.INGEST_STATEMENTS_SQL,
     ["ticker", "fiscal_year", "account"]),
    ("consolidate_statements", FJ.consolidate_statements, FJ.CONSOLIDATE_STATEMENTS_SQL,
     ["ticker", "fiscal_year"]),
    ("fundamental_ratios", FJ.fundamental_ratios, FJ.FUNDAMENTAL_RATIOS_SQL,
     ["ticker", "fiscal_year"]),
    ("f_score", FJ.f_score, FJ.F_SCORE_SQL, ["as_of", "ticker"]),
    ("f_score_distribution", FJ.f_score_distribution, FJ.F_SCORE_DISTRIBUTION_SQL,
     ["as_of", "f_score"]),
    ("build_valuation", FJ.build_valuation, FJ.BUILD_VALUATION_SQL, ["ticker"]),
    ("value_pbr", FJ.value_pbr, FJ.VALUE_PBR_SQL, ["ticker"]),
    ("value_composite", FJ.value_composite, FJ.VALUE_COMPOSITE_SQL, ["ticker"]),
    ("quality_composite", FJ.quality_composite, FJ.QUALITY_COMPOSITE_SQL, ["as_of", "ticker"]),
    ("magic_formula", FJ.magic_formula, FJ.MAGIC_FORMULA_SQL, ["as_of", "ticker"]),
    ("qvm_portfolio", FJ.qvm_portfolio, FJ.QVM_PORTFOLIO_SQL, ["as_of", "ticker"]),
    ("qvm_profile", FJ.qvm_profile, FJ.QVM_PROFILE_SQL, ["ticker", "indicator"]),
    ("trim_outliers", FJ.trim_outliers, FJ.TRIM_OUTLIERS_SQL, ["ticker"]),
    ("winsorize", FJ.winsorize, FJ.WINSORIZE_SQL, ["ticker"]),
    ("gpa_by_pbr_quintile", FJ.gpa_by_pbr_quintile, FJ.GPA_BY_PBR_QUINTILE_SQL, ["bucket"]),
    ("pbr_gpa_spearman", FJ.pbr_gpa_spearman, FJ.PBR_GPA_SPEARMAN_SQL, ["n"]),
    ("value_rank_correlations", FJ.value_rank_correlations, FJ.VALUE_RANK_CORRELATIONS_SQL,
     ["x", "y"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, job, sql, key):
    actual = job(spark, sf_dir).toPandas()
    expected = duck_frame(sql, sf_dir)
    assert mismatches(actual, expected, key, rel=1e-6, abs_=1e-9) == []
