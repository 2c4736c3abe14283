"""Data quality checks for scanning errors and ingestion delays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, sha2

from stockflow.functions.times import format_month, whole_seconds_between
from stockflow.operators.documents import deduplicate_prefer_live
from stockflow.operators.filters import filter_not_null
from stockflow.operators.joins import join_skewed, join_intervals
from stockflow.operators.ordered import OrderedGroups, exact_quantiles, value_counts
from stockflow.sources.warehouse import Warehouse
from stockflow.stock.movements import distinct_postings
from stockflow.storage import materialize


def duplicate_scans(warehouse: Warehouse, within_seconds: int = 10) -> DataFrame:
    """Return repeat scans of the same goods within `within_seconds`, each linked to the first scan in its sequence."""
    keys = ["line_id", "site", "item_code", "qty", "zone_code"]
    postings = filter_not_null(
        distinct_postings(warehouse, *keys, "posted_at"), "line_id", "posted_at"
    )
    is_duplicate = f"posted_at - previous_at <= INTERVAL {within_seconds} SECONDS"
    scans = (
        OrderedGroups.of(postings, keys, ["posted_at", "posting_id"])
        .with_latest(previous_at="posted_at")
        .with_latest(
            first_scan=f"if({is_duplicate}, NULL, struct(posted_at, posting_id))"
        )
    )
    duplicates = scans.rows.filter(is_duplicate).withColumn(
        "gap_seconds", whole_seconds_between("previous_at", "posted_at")
    )
    return duplicates.selectExpr(
        "posting_id",
        "site",
        "line_id",
        "qty",
        "gap_seconds",
        "first_scan.posting_id AS first_posting_id",
    )


def mismatched_shifts(warehouse: Warehouse) -> DataFrame:
    """Return postings whose shift was not active at scan time, proposing the most recently started active shift."""
    postings = filter_not_null(
        distinct_postings(warehouse, "site", "posted_at", "shift_id"),
        "site",
        "posted_at",
    )
    postings = postings.withColumnRenamed("shift_id", "booked_shift_id")
    shifts = filter_not_null(warehouse["shifts"], "shift_id").drop("team_id")

    within_shift = "site = shift_site AND booked_shift_id = shift_id AND starts_at <= posted_at AND posted_at < ends_at"
    mismatched = postings.join(
        shifts.withColumnRenamed("site", "shift_site"), expr(within_shift), "left_anti"
    )
    mismatched = materialize(mismatched, "misbooked")

    shift_intervals = shifts.groupBy("site", "starts_at", "ends_at").agg(
        expr("min(shift_id) AS shift_id")
    )
    proposed_shifts = (
        join_intervals(
            mismatched, shift_intervals, ["site"], "posted_at", "starts_at", "ends_at"
        )
        .groupBy("posting_id")
        .agg(
            expr(
                "min(struct(posted_at - starts_at, shift_id)).shift_id AS proposed_shift_id"
            )
        )
    )
    known_shifts = shifts.selectExpr(
        "shift_id AS booked_shift_id", "true AS is_known"
    ).distinct()
    flagged = join_skewed(mismatched, known_shifts, ["booked_shift_id"], "left")
    return flagged.join(proposed_shifts, "posting_id", "left").selectExpr(
        *mismatched.columns,
        """CASE WHEN booked_shift_id IS NULL THEN 'missing'
                WHEN is_known THEN 'wrong_time' ELSE 'unknown' END AS problem""",
        "proposed_shift_id",
    )


def unusual_quantities(
    warehouse: Warehouse, max_deviations: int = 10, min_postings: int = 20
) -> DataFrame:
    """Detect posting quantity outliers per item using the median absolute deviation (MAD).

    Medians are used because they are robust to the outliers being detected.
    """
    item_keys = ["item_code"]
    postings = distinct_postings(warehouse, "item_code", "qty").filter(
        "item_code IS NOT NULL AND qty > 0"
    )
    postings = materialize(postings, "quantities")
    counts = value_counts(postings, item_keys, "qty")
    medians = exact_quantiles(
        counts, item_keys, {"median_qty": 0.5}, postings="sum(frequency)"
    )
    counts_with_median = join_skewed(
        counts, medians.filter(f"postings >= {min_postings}"), item_keys
    )
    mad_keys = [*item_keys, "median_qty"]
    item_stats = exact_quantiles(
        value_counts(
            counts_with_median, mad_keys, "abs(value - median_qty)", "frequency"
        ),
        mad_keys,
        {"mad_qty": 0.5},
    )
    postings_with_stats = join_skewed(
        postings, item_stats.filter("mad_qty > 0"), item_keys
    )
    return postings_with_stats.filter(
        f"abs(qty - median_qty) > {max_deviations} * mad_qty"
    ).selectExpr(
        *postings.columns,
        "double(median_qty) AS median_qty",
        "double(mad_qty) AS mad_qty",
        "double(qty - median_qty) / double(mad_qty) AS score",
    )


def arrival_delays(warehouse: Warehouse) -> DataFrame:
    """Return the distribution of movement ingestion delays in calendar days, per source and site."""

    def get_delays(table: str, source: str, time_col: str) -> DataFrame:
        with_delay = warehouse[table].selectExpr(
            "*", f"datediff(date(loaded_at), date({time_col})) AS days_late"
        )
        movements = deduplicate_prefer_live(
            with_delay, [f"{source}_id"], ["site", "days_late"]
        )
        return filter_not_null(movements, "site", "days_late").selectExpr(
            f"'{source}' AS source", "site", "days_late"
        )

    movements = get_delays("receipt_postings", "posting", "posted_at").unionByName(
        get_delays("picks", "pick", "picked_at")
    )
    counts = movements.groupBy("source", "site", "days_late").agg(
        expr("count(*) AS row_count")
    )
    return counts.selectExpr(
        "*",
        """sum(row_count) OVER (PARTITION BY source, site ORDER BY days_late)
           / sum(row_count) OVER (PARTITION BY source, site) AS cumulative_share""",
    )


def stratified_sample(
    warehouse: Warehouse, sample_size: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Sample the `sample_size` postings with the lowest salted hash per site and month, with sampling weights.

    The sample is deterministic for a given salt. Spark applies the rank limit inside each task
    before the shuffle, so a large stratum is never shuffled in full to a single partition.
    """
    postings = distinct_postings(warehouse, "site", "posted_at", "item_code", "qty")
    salted_hash = sha2(concat(lit(salt), col("posting_id").cast("string")), 256)
    hashed = filter_not_null(postings, "site", "posted_at").withColumns(
        {"month": format_month("posted_at"), "ticket": salted_hash}
    )
    strata = hashed.groupBy("site", "month").agg(expr("count(*) AS stratum_size"))
    return (
        hashed.selectExpr(
            "*", "row_number() OVER (PARTITION BY site, month ORDER BY ticket) AS draw"
        )
        .filter(f"draw <= {sample_size}")
        .join(strata, ["site", "month"])
        .select("posting_id", "site", "month", "item_code", "qty", "stratum_size")
        .selectExpr("*", f"stratum_size / least(stratum_size, {sample_size}) AS weight")
    )
