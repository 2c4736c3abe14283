"""Compare sketch estimates with exact results, using inputs large enough to force approximation."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from stockflow.sinks.writes import append_rows
from stockflow.sketches import estimates, queries
from tests.comparison import assert_matches_sql, connect

MONTHS = ["2026-01", "2026-02", "2026-04"]


@pytest.fixture(scope="module")
def sliding(spark):
    """Return 60,000 codes per month, half shared with the previous month. Site B duplicates site A's even codes."""
    codes_df = spark.range(180_000).selectExpr(
        "int(id div 60000) AS step", "id % 60000 + id div 60000 * 30000 AS code"
    )
    return codes_df.selectExpr(
        "explode(if(code % 2 = 0, array('A', 'B'), array('A'))) AS site",
        "string(code) AS code",
        f"CAST(array{tuple(MONTHS)}[step] AS timestamp_ntz) AS at",
    )


def test_stored_sketches_merge_without_double_counting_batches(
    spark, sliding, tmp_path
):
    lines_df = sliding.selectExpr(
        "'live' AS store", "site", "string(at) AS header_id", "code AS batch"
    )
    headers_df = sliding.selectExpr(
        "'live' AS store", "site", "string(at) AS header_id", "at AS created_at"
    ).distinct()
    table = estimates.batch_sketch_table(spark, str(tmp_path))
    for _ in range(2):
        append_rows(estimates.batch_sketches(lines_df, headers_df), table)

    actual = estimates.distinct_batch_estimates(table.read()).collect()
    assert len(actual) == 12
    for row in actual:
        assert row.line_rows == 2 * {"A": 60_000, "B": 30_000, None: 90_000}[
            row.site
        ] * (1 if row.month else 3)
        exact_count = (30_000 if row.site == "B" else 60_000) * (1 if row.month else 2)
        assert row.batch_estimate == pytest.approx(exact_count, rel=0.03)


def test_low_cardinality_batch_counts_are_exact_and_include_blanks(spark, messy_dir):
    reference_sql = """
        SELECT site, strftime(created_at, '%Y-%m') AS month, count(*) AS line_rows,
               count(DISTINCT batch) AS batch_estimate
        FROM receipt_lines JOIN receipt_headers USING (store, site, header_id)
        WHERE batch IS NOT NULL AND created_at IS NOT NULL
        GROUP BY CUBE (site, month)"""
    assert_matches_sql(
        queries.approx_distinct_batches(spark, messy_dir), reference_sql, messy_dir
    )


def test_overlap_covers_every_pair_of_months(sliding):
    actual = estimates.monthly_item_overlap(
        sliding.selectExpr("code AS item_code", "at AS posted_at")
    ).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(MONTHS, 2))
    for row in actual:
        union_size, intersection_size = (
            (120_000, 0) if row[:2] == (MONTHS[0], MONTHS[2]) else (90_000, 30_000)
        )
        assert row.either_items == pytest.approx(union_size, rel=0.03)
        assert row.shared_items == pytest.approx(
            intersection_size, abs=0.03 * union_size
        )


def test_frequent_items_returns_only_heavy_hitters(spark):
    item_expr = """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 100 = 1 THEN NULL WHEN id % 250 = 2 THEN 'too rare'
                   WHEN id % 4 = 3 THEN '' ELSE string(id) END AS item_code"""
    actual = estimates.frequent_items(
        spark.range(300_000).selectExpr("'A' AS site", item_expr)
    ).collect()
    assert {row.site_rows for row in actual} == {297_000}
    counts = {row.item_code: row.estimated_rows for row in actual}
    assert counts == pytest.approx({"": 75_000, "one percent": 3_000}, abs=150)


def test_delay_quantiles_are_within_rank_error(spark, large_dir):
    delays = defaultdict(list)
    reference_sql = """SELECT site, strftime(posted_at, '%Y-%m'), epoch(loaded_at) - epoch(posted_at) AS delay
               FROM receipt_postings WHERE site IS NOT NULL AND posted_at IS NOT NULL ORDER BY delay"""
    for site, month, delay in connect(large_dir).sql(reference_sql).fetchall():
        delays[site, month].append(delay)

    actual = queries.approx_load_delay_quantiles(spark, large_dir).collect()
    assert {row[:2]: row.row_count for row in actual} == {
        group: len(values) for group, values in delays.items()
    }
    for site, month, count, *quantiles in actual:
        for fraction, estimate in zip((0.5, 0.95, 0.99), quantiles):
            delays_in_tolerance = delays[site, month][
                math.floor((fraction - 0.001) * count)
                - 1 : math.ceil((fraction + 0.001) * count)
            ]
            assert delays_in_tolerance[0] <= estimate <= delays_in_tolerance[-1]
