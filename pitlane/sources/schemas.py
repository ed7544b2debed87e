"""One explicit schema per raw input table; nothing is inferred at read time.

Timestamps land without a zone, so they are declared as TIMESTAMP_NTZ.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, F, L, T = StringType(), DateType(), DoubleType(), LongType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "company_facts": _schema(
        ("cik", S), ("tag", S), ("value", F), ("unit", S), ("form", S), ("fy", L), ("fp", S),
        ("period_start", D), ("period_end", D), ("filing_date", D),
    ),
    "fact_documents": _schema(("cik", S), ("fetched_at", T), ("body", S)),
    "price_bars": _schema(
        ("bar_date", D), ("open_price", F), ("high_price", F), ("low_price", F), ("close_price", F),
        ("adj_close", F), ("volume", L), ("dividends", F), ("stock_splits", F), ("ticker", S),
    ),
    "index_members": _schema(("Company", S), ("Ticker", S), ("CIK", S)),
    "ticker_directory": _schema(("fetched_at", T), ("body", S)),
    "sector_records": _schema(("ticker", S), ("sector", S), ("industry", S), ("fetched_at", T)),
    "membership_history": _schema(
        ("ticker", S), ("cik", S), ("company", S), ("valid_from", D), ("valid_to", D),
        ("membership_quality", S), ("identifier_quality", S), ("source_url", S),
    ),
    "identifier_registry": _schema(
        ("ticker", S), ("cik", S), ("company", S), ("valid_from", D), ("valid_to", D),
        ("source_url", S), ("identifier_quality", S),
    ),
    "member_lists": _schema(("list_path", S), ("revision_at", T), ("Symbol", S), ("Name", S)),
    "member_versions": _schema(
        ("version_id", S), ("Company", S), ("Ticker", S), ("CIK", S), ("updated_at", T),
        ("valid_from", T), ("valid_to", T),
    ),
    "refresh_ledger": _schema(("ticker", S), ("last_updated", D)),
    "fetch_log": _schema(
        ("run_date", D), ("source", S), ("entity", S), ("status", S), ("row_count", L),
        ("logged_at", T),
    ),
}
