"""Membership history upkeep: registry enrichment, archived-list backfill, type 2 versions of the
current list, and validation of history, registry and archived lists before they are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import clean_upper, empty_to_null, strip_leading_zeros
from pitlane.operators.documents import flatten_ticker_directory
from pitlane.policy import DEFAULT_POLICY, Policy

HISTORY_LABELS = ("effective", "monthly_observation")
SECURE_PREFIX = "https://"


def registry_windows(registry: DataFrame) -> DataFrame:
    return registry.select(
        "ticker",
        strip_leading_zeros("cik").alias("cik"),
        "valid_from",
        "valid_to",
        "identifier_quality",
    )


def enrich_membership_history(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill empty issuer ids from registry windows that wholly contain the membership window.

    The best containing window is found once per distinct (ticker, start, end) and joined back, so
    repeated rows stay repeated. A different existing id is flagged as a conflict, not replaced.
    """
    reg = registry_windows(registry).select(
        "ticker", F.col("cik").alias("_rcik"), F.col("valid_from").alias("_rvf"),
        F.col("valid_to").alias("_rvt"), F.col("identifier_quality").alias("_riq"),
    )
    keys = history.select("ticker", "valid_from", "valid_to").distinct()
    cand = keys.join(reg, "ticker").where(
        (F.col("_rvf") <= F.col("valid_from")) & (F.col("valid_from") < F.col("_rvt"))
        & F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("_rvt"))
    )
    w = Window.partitionBy("ticker", "valid_from", "valid_to").orderBy(F.col("_rvf").desc(), F.col("_rcik").asc())
    best = cand.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_rvf", "_rvt")
    j = history.join(best.withColumnRenamed("ticker", "_bt").withColumnRenamed("valid_from", "_bvf")
                     .withColumnRenamed("valid_to", "_bvt"),
                     (F.col("ticker") == F.col("_bt")) & (F.col("valid_from") == F.col("_bvf"))
                     & F.col("valid_to").eqNullSafe(F.col("_bvt")), "left")
    matched = F.col("_rcik").isNotNull()
    empty_id = F.col("cik").isNull() | (F.trim(F.col("cik")) == "")
    fill = matched & empty_id
    conflict = matched & ~empty_id & (strip_leading_zeros("cik") != F.col("_rcik"))
    return j.select(
        "ticker",
        F.when(fill, F.col("_rcik")).otherwise(F.col("cik")).alias("cik"),
        "company",
        "valid_from",
        "valid_to",
        "membership_quality",
        F.when(fill, F.col("_riq")).otherwise(F.col("identifier_quality")).alias("identifier_quality"),
        "source_url",
        F.coalesce(conflict, F.lit(False)).alias("conflict"),
    )


def _overlap_flags(df: DataFrame, key: str = "ticker") -> DataFrame:
    """Flag both rows of each consecutive pair (sorted by start, then end) where one ends after the
    next starts; an open end counts as ending after everything."""
    w = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last())
    nxt_from, prev_to = F.lead("valid_from").over(w), F.lag("valid_to").over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    ends_after_next = nxt_from.isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > nxt_from))
    prev_ends_after = has_prev & (prev_to.isNull() | (prev_to > F.col("valid_from")))
    return df.withColumn("_overlap", ends_after_next | prev_ends_after)


def _history_problems(history: DataFrame) -> tuple[DataFrame, dict]:
    """Membership history with its neighbours' facts, and the conditions that make a row invalid."""
    h = _overlap_flags(history).withColumn(
        "_dups", F.count(F.lit(1)).over(Window.partitionBy("ticker", "valid_from"))
    )
    return h, {
        "empty_ticker": F.col("ticker").isNull() | (F.col("ticker") == ""),
        "insecure_source": ~F.coalesce(F.col("source_url").startswith(SECURE_PREFIX), F.lit(False)),
        "missing_end": F.col("valid_to").isNull(),
        "empty_window": F.col("valid_to") <= F.col("valid_from"),
        "bad_label": ~F.coalesce(F.col("membership_quality").isin(*HISTORY_LABELS), F.lit(False)),
        "duplicate_key": F.col("_dups") > 1,
        "overlap": F.col("_overlap"),
    }


def history_violations(history: DataFrame) -> DataFrame:
    """Every problem of every membership-history row (a row can have several)."""
    return _problems(*_history_problems(history), ["ticker", "valid_from", "valid_to"])


def checked_history(history: DataFrame) -> DataFrame:
    """Every membership-history row with `is_valid`: whether it has none of the problems of `history_violations`."""
    h, checks = _history_problems(history)
    invalid = [F.coalesce(cond, F.lit(False)) for cond in checks.values()]
    return h.select(*history.columns, (~F.array_contains(F.array(*invalid), True)).alias("is_valid"))


def registry_violations(registry: DataFrame) -> DataFrame:
    """Empty windows, insecure sources and overlapping windows of one ticker in the registry."""
    r = _overlap_flags(registry.withColumn("normalised_cik", strip_leading_zeros("cik")))
    checks = {
        "empty_window": F.col("valid_from").isNull() | F.col("valid_to").isNull()
        | (F.col("valid_to") <= F.col("valid_from")),
        "insecure_source": ~F.coalesce(F.col("source_url").startswith(SECURE_PREFIX), F.lit(False)),
        "overlap": F.col("_overlap"),
    }
    return _problems(r, checks, ["ticker", "normalised_cik", "valid_from", "valid_to"])


def _problems(df: DataFrame, checks: dict, columns: list[str]) -> DataFrame:
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return df.select(*columns, F.explode(F.array_compact(arr)).alias("problem"))


def first_publications(lists: DataFrame, through) -> DataFrame:
    """Each archived list's first revision, usable from the next day, if usable by `through`."""
    first = lists.groupBy("list_path").agg(F.min("revision_at").alias("first_revision_at"))
    return first.withColumn("available", F.date_add(F.to_date("first_revision_at"), 1)).where(
        F.col("available") <= F.lit(through).cast("date")
    )


def first_revision_rows(lists: DataFrame, pubs: DataFrame) -> DataFrame:
    return lists.join(pubs, "list_path").where(F.col("revision_at") == F.col("first_revision_at"))


def observation_list_violations(lists: DataFrame, policy: Policy = DEFAULT_POLICY, through=None) -> DataFrame:
    """Archived lists too short or repeating a symbol; a row when no list is usable at all."""
    through = through or policy.as_of
    pubs = first_publications(lists, through)
    rows = first_revision_rows(lists, pubs)
    stats = rows.groupBy("list_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.countDistinct("Symbol").cast("bigint").alias("distinct_symbols"),
    )
    checks = {
        "too_few_rows": F.col("row_count") < policy.min_observation_list_size,
        "repeated_symbol": F.col("row_count") > F.col("distinct_symbols"),
    }
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    bad = stats.select("list_path", F.explode(F.array_compact(arr)).alias("problem"), "row_count", "distinct_symbols")
    none = pubs.agg(F.count(F.lit(1)).alias("_n")).where("_n = 0").select(
        F.lit(None).cast("string").alias("list_path"), F.lit("no_usable_list").alias("problem"),
        F.lit(None).cast("bigint").alias("row_count"), F.lit(None).cast("bigint").alias("distinct_symbols"),
    )
    return bad.unionByName(none)


def _member_ids(members: DataFrame) -> DataFrame:
    """One issuer id per cleaned current-member ticker (empty ids count as missing)."""
    return members.select(
        clean_upper("Ticker").alias("ticker"), empty_to_null(strip_leading_zeros("CIK")).alias("cik")
    ).groupBy("ticker").agg(F.max("cik").alias("cik"))


def backfill_membership_history(
    lists: DataFrame,
    members: DataFrame,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    through=None,
) -> DataFrame:
    """Dated observation windows from archived monthly lists, with issuer ids and enrichment.

    A list's window runs from the day after its first publication to the earliest of 40 days later,
    the next list's start and the day after `through`. The calendar of lists has one row per month.
    """
    through = through or policy.as_of
    pubs = first_publications(lists, through)
    nxt = F.lead("available").over(Window.orderBy("available", "list_path"))
    windows = pubs.withColumn(
        "valid_to",
        F.least(
            F.date_add("available", policy.observation_lifetime_days),
            F.coalesce(nxt, F.lit("9999-12-31").cast("date")),
            F.date_add(F.lit(through).cast("date"), 1),
        ),
    ).where(F.col("valid_to") > F.col("available"))
    rows = first_revision_rows(lists, pubs).join(windows.select("list_path", "valid_to"), "list_path")
    per_symbol = rows.groupBy("list_path", "available", "valid_to", clean_upper("Symbol").alias("ticker")).agg(
        F.max("Name").alias("company")
    )
    obs = per_symbol.join(_member_ids(members), "ticker", "left").select(
        "ticker",
        "cik",
        "company",
        F.col("available").alias("valid_from"),
        "valid_to",
        F.lit("monthly_observation").alias("membership_quality"),
        F.when(F.col("cik").isNotNull(), "current_mapping").otherwise("unmapped").alias("identifier_quality"),
        F.col("list_path").alias("source_url"),
    )
    return enrich_membership_history(obs, registry)


def member_version_history(versions: DataFrame, members: DataFrame, at) -> DataFrame:
    """Type 2 history of the current member list as of `at` (re-running with the same `at` is a no-op)."""
    at_ts = F.lit(at).cast("timestamp_ntz")
    capture = (
        members.select(clean_upper("Company").alias("Company"), clean_upper("Ticker").alias("Ticker"),
                       clean_upper("CIK").alias("CIK"))
        .groupBy("Ticker")
        .agg(F.max(F.struct("Company", "CIK")).alias("_c"))
        .select("Ticker", F.col("_c.Company").alias("_cap_company"), F.col("_c.CIK").alias("_cap_cik"))
    )
    closed = versions.where(F.col("valid_to").isNotNull())
    open_ = versions.where(F.col("valid_to").isNull()).join(capture, "Ticker", "left")
    same = F.col("_cap_company").isNotNull() & F.col("Company").eqNullSafe(F.col("_cap_company")) & F.col(
        "CIK"
    ).eqNullSafe(F.col("_cap_cik"))
    cols = ["version_id", "Company", "Ticker", "CIK", "updated_at", "valid_from", "valid_to"]
    open_out = open_.withColumn("valid_to", F.when(same, F.col("valid_to")).otherwise(at_ts)).select(*cols)
    surviving = open_.where(same).select("Ticker")
    new = capture.join(surviving, "Ticker", "left_anti").select(
        F.substring(F.sha2(F.concat_ws("|", F.col("Ticker"), at_ts.cast("string")), 256), 1, 20).alias("version_id"),
        F.col("_cap_company").alias("Company"),
        "Ticker",
        F.col("_cap_cik").alias("CIK"),
        at_ts.alias("updated_at"),
        at_ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    out = closed.select(*cols).unionByName(open_out).unionByName(new)
    return out.select(
        "Company", "Ticker", "CIK",
        *[F.col(c).cast("timestamp").alias(c) for c in ("updated_at", "valid_from", "valid_to")],
        "version_id",
    )


def refresh_index_members(
    lists: DataFrame, directory: DataFrame, registry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve the newest archived list to issuer ids: directory first, then the registry on as_of.

    No member is dropped; a member matched nowhere keeps a NULL id.
    """
    newest_path = lists.agg(F.max("list_path").alias("_p"))
    in_path = lists.join(F.broadcast(newest_path), F.col("list_path") == F.col("_p"))
    newest_rev = in_path.agg(F.max("revision_at").alias("_r"))
    rows = in_path.join(F.broadcast(newest_rev), F.col("revision_at") == F.col("_r"))
    symbols = rows.groupBy(clean_upper("Symbol").alias("Ticker")).agg(F.max(F.trim("Name")).alias("_name"))
    d = flatten_ticker_directory(directory).select(
        F.col("ticker").alias("Ticker"), F.col("cik").alias("_dcik"), F.col("title").alias("_dtitle"),
        F.lit(True).alias("_dir"),
    )
    as_of = F.lit(policy.as_of).cast("date")
    reg = registry_windows(registry).where((F.col("valid_from") <= as_of) & (as_of < F.col("valid_to")))
    w = Window.partitionBy("ticker").orderBy(F.col("valid_from").desc(), F.col("cik").desc())
    reg = reg.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        F.col("ticker").alias("Ticker"), F.col("cik").alias("_rcik")
    )
    j = symbols.join(d, "Ticker", "left").join(reg, "Ticker", "left")
    return j.select(
        F.when(F.col("_dir"), F.col("_dtitle")).otherwise(F.upper(F.col("_name"))).alias("Company"),
        "Ticker",
        F.when(F.col("_dir"), F.col("_dcik")).otherwise(F.col("_rcik")).alias("CIK"),
    )
