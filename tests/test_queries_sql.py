"""Each named query equals its plain DuckDB statement over the same tables.

Run on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys), each with a fresh run so no written table is shared.
"""

from __future__ import annotations

import os

import pytest

from pricewake.plans import document_queries as documents
from pricewake.plans import feature_queries as features
from pricewake.plans import mart_queries as marts
from pricewake.plans import statements as sql
from pricewake.plans import refine_queries as refine
from pricewake.plans import study_queries as study
from pricewake.plans.run import Run
from tests.compare import check_query

CASES = {
    "silver_filings": (refine.silver_filings, sql.SILVER_FILINGS),
    "silver_bars": (refine.silver_bars, sql.SILVER_BARS),
    "bar_series": (refine.bar_series, sql.BAR_SERIES),
    "daily_close": (refine.daily_close, sql.DAILY_CLOSE),
    "fundamentals_ingest": (refine.fundamentals_ingest, sql.FUNDAMENTALS_INGEST),
    "sanitize_labels": (refine.sanitize_labels, sql.SANITIZE_LABELS),
    "merge_label_cache": (refine.merge_label_cache, sql.MERGE_LABEL_CACHE),
    "pending_labels": (refine.pending_labels, sql.PENDING_LABELS),
    "prepare_events": (refine.prepare_events, sql.PREPARE_EVENTS),
    "market_model": (study.market_model, sql.MARKET_MODEL),
    "abnormal_return_market": (study.abnormal_return_market, sql.ABNORMAL_RETURN_MARKET),
    "dynamic_threshold": (study.dynamic_threshold, sql.DYNAMIC_THRESHOLD),
    "reaction_target": (study.reaction_target, sql.REACTION_TARGET),
    "similar_event_mean": (study.similar_event_mean, sql.SIMILAR_EVENT_MEAN),
    "reaction_volatility": (study.reaction_volatility, sql.REACTION_VOLATILITY),
    "negative_count_12m": (study.negative_count_12m, sql.NEGATIVE_COUNT_12M),
    "category_speed_recovery": (study.category_speed_recovery, sql.CATEGORY_SPEED_RECOVERY),
    "temporal_split": (study.temporal_split, sql.TEMPORAL_SPLIT),
    "expanding_folds": (study.expanding_folds, sql.EXPANDING_FOLDS),
    "class_weights": (study.class_weights, sql.CLASS_WEIGHTS),
    "reaction_overview": (study.reaction_overview, sql.REACTION_OVERVIEW),
    "reaction_by_company": (study.reaction_by_company, sql.REACTION_BY_COMPANY),
    "category_reaction_study": (study.category_reaction_study, sql.CATEGORY_REACTION_STUDY),
    "top_categories": (study.top_categories, sql.TOP_CATEGORIES),
    "event_price_impact": (marts.event_price_impact, sql.EVENT_PRICE_IMPACT),
    "company_summary": (marts.company_summary, sql.COMPANY_SUMMARY),
    "price_series": (marts.price_series, sql.PRICE_SERIES),
    "company_filings": (marts.company_filings, sql.COMPANY_FILINGS),
    "latest_events": (marts.latest_events, sql.LATEST_EVENTS),
    "spread_sample": (marts.spread_sample, sql.SPREAD_SAMPLE),
    "dataset_profile": (marts.dataset_profile, sql.DATASET_PROFILE),
    "session_timing": (marts.session_timing, sql.SESSION_TIMING),
    "encode_categoricals": (marts.encode_categoricals, sql.ENCODE_CATEGORICALS),
    "fundamentals_asof": (features.fundamentals_asof, sql.FUNDAMENTALS_ASOF),
    "margin_trend": (features.margin_trend, sql.MARGIN_TREND),
    "sector_relative": (features.sector_relative, sql.SECTOR_RELATIVE),
    "peer_correlation": (features.peer_correlation, sql.PEER_CORRELATION),
    "peer_contagion": (features.peer_contagion, sql.PEER_CONTAGION),
    "flatten_filing_pages": (documents.flatten_filing_pages, sql.FLATTEN_FILING_PAGES),
    "filing_backfill": (documents.filing_backfill, sql.FILING_BACKFILL),
    "document_index": (documents.document_index, sql.DOCUMENT_INDEX),
    "match_documents": (documents.match_documents, sql.MATCH_DOCUMENTS),
    "missing_documents": (documents.missing_documents, sql.MISSING_DOCUMENTS),
    "labelling_summary": (documents.labelling_summary, sql.LABELLING_SUMMARY),
    "filing_versions": (documents.filing_versions, sql.FILING_VERSIONS),
    "filing_outcomes": (documents.filing_outcomes, sql.FILING_OUTCOMES),
    "event_study_curve": (study.event_study_curve, sql.EVENT_STUDY_CURVE),
}

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module", autouse=True)
def fresh_runs():
    Run.reset()
    yield
    Run.reset()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    query, statement = CASES[name]
    check_query(spark, query, statement, data_dir)
