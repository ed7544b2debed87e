"""Why a score is missing: one invented member per reason, each lacking what its ticker is named for."""

import datetime as dt

from pitlane.operators import audit

DAY, START, END = dt.date(2025, 6, 30), dt.date(2024, 1, 1), dt.date(2024, 12, 31)
KNOWN = dt.date(2025, 3, 1)
VALUES = {
    "fcf_yield_zscore": None, "issuer_ticker_count": 1, "ocf": 5.0, "capex": 1.0, "reported_shares_outstanding": 9.0,
    "sbc_zscore": None, "revenue": 50.0, "sbc": 2.0, "growth_score": None, "period_end_curr": END, "rev_growth_yoy": 0.1, "net_margin": 0.1,
    "quality_score": None, "ni_curr": 3.0, "ni_prev": 2.0, "sector": "TECH", "price": True,
}
RATIO = "invalid_ratio_or_normalization"


def fact(tag, unit="USD", start=START, end=END, value=1.0):
    return tag, unit, start, end, value, KNOWN, (end - start).days if start else None


OLD = dt.date(2023, 6, 30)
# What each member lacks, the facts that its issuer has, and the reasons that follow: cash flow, compensation, growth, quality.
MEMBERS = {
    "ALL": ({"fcf_yield_zscore": 1.0, "sbc_zscore": 1.0, "growth_score": 1.0, "quality_score": 1.0, "issuer_ticker_count": 2, "price": False}, [], ["available"] * 4),
    "RATIO": ({}, [], [RATIO] * 4),
    "CLASSES": ({"issuer_ticker_count": 2, "price": False}, [], ["multi_class_market_cap_unsupported", RATIO, RATIO, RATIO]),
    "PRICE": ({"price": False, "ocf": None}, [], ["missing_signal_price", RATIO, RATIO, RATIO]),
    "FLOWS": ({"ocf": None, "capex": None, "revenue": None, "sbc": None, "period_end_curr": None, "rev_growth_yoy": None, "ni_curr": None, "ni_prev": None}, [],
              ["missing_annual_ocf", "missing_annual_revenue", "missing_supported_annual_revenue", "missing_supported_current_quarter_income"]),
    "SUBSTITUTES": ({"ocf": None, "revenue": None, "rev_growth_yoy": None, "net_margin": None, "ni_curr": None},
                    [fact(audit.OCF_CONTINUING_TAG), fact(audit.GROSS_REVENUE_TAG), fact("NetIncomeLoss", start=OLD - dt.timedelta(90), end=OLD)],
                    ["continuing_operations_ocf_only", "gross_revenue_including_tax_only", "missing_comparable_revenue_pair", "stale_or_missing_current_quarter_income"]),
    "COMPANIONS": ({"capex": None, "sbc": None, "net_margin": None, "ni_prev": None}, [fact(audit.PRODUCTIVE_ASSETS_TAG), fact(audit.ALLOCATED_SBC_TAG)],
                   ["broader_productive_assets_only", "allocated_sbc_not_equivalent", "missing_same_period_income", "missing_prior_year_quarter_income"]),
    "NEITHER": ({"capex": None, "sbc": None, "reported_shares_outstanding": None, "ni_prev": 0.0}, [],
                ["missing_same_period_ppe_capex", "missing_same_period_reported_sbc", RATIO, "zero_prior_year_income_denominator"]),
    "SHARES": ({"reported_shares_outstanding": None, "sector": None}, [], ["missing_instant_shares", "missing_sector", "missing_sector", "missing_sector"]),
    "OLDSHARES": ({"reported_shares_outstanding": None}, [fact("CommonStockSharesOutstanding", "SHARES", None, OLD)], ["stale_instant_shares", RATIO, RATIO, RATIO]),
    "SECTOR": ({"sector": None, "rev_growth_yoy": None}, [], ["missing_sector"] * 4),
}


def test_the_first_reason_that_applies_is_given(spark):
    rows = {t: VALUES | lacks for t, (lacks, _, _) in MEMBERS.items()}

    def table(columns):
        kinds = {"issuer_ticker_count": "long", "sector": "string", "period_end_curr": "date"}
        schema = "ticker string, rebalance_date date, cik string, period_start_date date, period_end_date date, " + ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns)
        return spark.createDataFrame([(t, DAY, t, START, END, *(v[c] for c in columns)) for t, v in rows.items()], schema)

    schema = "cik string, metric_tag string, unit_of_measure string, period_start_date date, period_end_date date, metric_value double, available_date date, period_duration_days long"
    facts = spark.createDataFrame([(t, *f) for t, (_, has, _) in MEMBERS.items() for f in has], schema)
    bars = spark.createDataFrame([(t, DAY, 10.0, 10.0) for t, v in rows.items() if v["price"]], "ticker string, trade_date date, adjusted_close_price double, nominal_close_price double")
    scores = table(["sector", "growth_score", "quality_score"])
    out = audit.input_statuses(
        scores, scores, facts, facts, table(["fcf_yield_zscore", "issuer_ticker_count", "ocf", "capex", "reported_shares_outstanding"]).drop("cik"),
        table(["sbc_zscore", "revenue", "sbc"]).drop("cik"), table(["period_end_curr", "rev_growth_yoy", "net_margin"]), table(["ni_curr", "ni_prev"]), bars,
    )
    found = {r.ticker: [r.fcf_status, r.sbc_status, r.growth_status, r.quality_status] for r in out.collect()}
    assert found == {t: reasons for t, (_, _, reasons) in MEMBERS.items()}
