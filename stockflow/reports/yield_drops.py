"""Root cause analysis of month-over-month drops in yield (good-stock share)."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from stockflow.functions.measures import QUANTITY_TOTAL, share
from stockflow.functions.times import month_sql
from stockflow.operators.joins import join_null_safe
from stockflow.storage import materialize

DIMENSIONS = (
    "company_id",
    "production_line",
    "team_code",
    "material_code",
    "process_class",
)

_ITEM = "material_code"
_NON_ITEM_DIMENSIONS = tuple(name for name in DIMENSIONS if name != _ITEM)
_SEGMENTS = [
    dims
    for size in range(1, len(DIMENSIONS) + 1)
    for dims in combinations(DIMENSIONS, size)
]
_PERIODS = {"current": "month = start", "previous": "month != start"}
_SUMS = ("made", "good", "squares")
_METRIC_COLUMNS = (
    "current_made",
    "previous_yield",
    "current_yield",
    "expected_yield",
    "lost_quantity",
    "excess_quantity",
    "score",
)
_YIELD_DROP = "(previous_yield - current_yield)"

# Each cell (one month and combination of all dimensions) explodes into up to 32 rows.
# A task should be able to sort its exploded rows in memory.
_CELLS_PER_TASK = 20_000


def yield_drop_causes(
    summary: DataFrame, top_n: int = 10, min_score: float = 2
) -> DataFrame:
    """Return the `top_n` segments that explain each month-over-month drop in yield.

    A segment is a combination of values for one or more `DIMENSIONS`. The `segment` column lists those
    dimensions, and the others are null. `lost_quantity` is the additional good stock the segment would
    have produced at its previous month's yield, and `explained_share` is that quantity as a fraction of
    the month's total loss. The share can exceed 1 if other segments improved.

    Segments are ranked by `excess_quantity`, their loss beyond the month's overall drop, so a large
    segment that only followed the trend does not rank first. `score` is that excess in standard errors
    and must reach `min_score` to filter out noise. A segment is also excluded if higher-ranked segments
    already account for most of its loss, so overlapping segments do not repeat the same cause.

    All rows are included, even net returns, so `previous_month_yield` and `month_yield` match the summary.
    Yield is null when there is no net production. If a segment's previous yield is missing, or outside
    [0, 1] because of returns, the previous month's overall yield is used as its baseline.
    """
    cells = (
        summary.withColumnRenamed("allow_val_range1", "process_class")
        .groupBy(expr("trunc(date(date), 'month') AS start"), *DIMENSIONS)
        .agg(
            expr("coalesce(sum(quantity), 0) AS made"),
            expr("coalesce(sum(c_lot_quantity), 0) AS good"),
            expr(
                "sum(pow(greatest(abs(quantity), abs(c_lot_quantity)), 2)) AS squares"
            ),
        )
    )
    cells = materialize(cells, "yield-cells")
    # Emit each cell twice: for its own month, and as the baseline for the next month.
    period_cells = cells.selectExpr(
        "*", "explode(array(start, add_months(start, 1))) AS month"
    )
    drop_months = broadcast(
        materialize(_months_with_yield_drop(period_cells), "yield-months")
    )
    num_partitions = max(
        cells.sparkSession.sparkContext.defaultParallelism,
        cells.count() // _CELLS_PER_TASK,
    )

    causes = _attribute_cells_to_segments(
        _best_candidates_per_cell(
            period_cells.join(drop_months, "month", "left_semi"),
            drop_months,
            min_score,
            num_partitions,
        )
    ).join(drop_months, "month")
    causes = causes.filter(
        "expected_yield * claimed_made - claimed_good >= lost_quantity / 2"
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY month ORDER BY excess_quantity DESC, cause)"
    )
    ranked = causes.selectExpr("*", f"{rank_sql} AS cause_rank")
    return ranked.filter(f"cause_rank <= {top_n}").selectExpr(
        f"{month_sql('month')} AS month",
        "cause_rank",
        *(f"cause.{name}" for name in ("segment", *DIMENSIONS)),
        f"CAST(current_made AS {QUANTITY_TOTAL}) AS quantity",
        "previous_yield",
        "current_yield",
        "lost_quantity",
        "lost_quantity / month_loss AS explained_share",
        "excess_quantity",
        "score",
        "previous_month_yield",
        "month_yield",
    )


def _cell_segments_sql(with_item: bool) -> str:
    """Build SQL for the array of a cell's segments with or without the item. Those with fewer dimensions sort first."""
    segments = []
    for dims in _SEGMENTS:
        if (_ITEM in dims) == with_item:
            fields_sql = ", ".join(
                name if name in dims else f"string(NULL) AS {name}"
                for name in DIMENSIONS
            )
            segments.append(
                f"struct({len(dims)} AS size, '{','.join(dims)}' AS segment, {fields_sql})"
            )
    return f"array({', '.join(segments)})"


def _period_sums(window: str = "") -> list[Column]:
    """Build the current and previous month's sums, as aggregate or window expressions."""
    return [
        expr(f"sum(if({condition}, {name}, NULL)) {window} AS {period}_{name}")
        for period, condition in _PERIODS.items()
        for name in _SUMS
    ]


def _period_yields() -> dict[str, Column]:
    return {
        f"{period}_yield": share(f"{period}_good", f"{period}_made")
        for period in _PERIODS
    }


def _months_with_yield_drop(cells: DataFrame) -> DataFrame:
    drop_months = (
        cells.groupBy("month")
        .agg(*_period_sums())
        .withColumns(_period_yields())
        .filter(f"{_YIELD_DROP} > 0")
    )
    return drop_months.selectExpr(
        "month",
        "previous_yield AS previous_month_yield",
        "current_yield AS month_yield",
        f"{_YIELD_DROP} AS month_fall",
        f"{_YIELD_DROP} * current_made AS month_loss",
        # Returns can push a yield outside [0, 1], so clamp it to keep the variance positive.
        "least(greatest((previous_yield + current_yield) / 2, 0.01), 0.99) AS usual_yield",
    )


def _with_candidate_segments(
    cells: DataFrame,
    segments_sql: str,
    keys: Sequence[str],
    drop_months: DataFrame,
    least: float,
) -> DataFrame:
    """Return one row per current-month cell and candidate segment (`suspect`) with a score >= `least`.

    All cells in a segment share `keys`, so input already partitioned by those keys needs no shuffle.
    """
    exploded = cells.selectExpr("*", f"explode({segments_sql}) AS cause").withColumn(
        "_hash", xxhash64("month", "cause")
    )
    # Put the hash first so the sort can usually distinguish segments with one numeric comparison.
    with_sums = exploded.select(
        "*", *_period_sums(f"OVER (PARTITION BY _hash, {', '.join(keys)}, cause)")
    )
    has_baseline = "previous_yield BETWEEN 0 AND 1"
    variance_factor = f"current_squares + if({has_baseline}, previous_squares * pow(current_made / previous_made, 2), 0)"
    scored = (
        with_sums.filter("month = start")
        .withColumns(_period_yields())
        .join(drop_months, "month")
        .selectExpr(
            "*",
            f"if({has_baseline}, previous_yield, previous_month_yield) AS expected_yield",
            "expected_yield * current_made - current_good AS lost_quantity",
            "lost_quantity - month_fall * greatest(current_made, 0) AS excess_quantity",
            f"try_divide(excess_quantity, sqrt(usual_yield * (1 - usual_yield) * ({variance_factor}))) AS score",
        )
    )
    candidate_sql = f"struct(-excess_quantity AS precedence, cause, {', '.join(_METRIC_COLUMNS)}) AS suspect"
    return scored.filter(f"score >= {least}").selectExpr(*cells.columns, candidate_sql)


def _best_candidates_per_cell(
    cells: DataFrame, drop_months: DataFrame, min_score: float, num_partitions: int
) -> DataFrame:
    """Return each cell's best item-level candidate and best non-item candidate as separate rows.

    Item-level segments are scored within partitions keyed by month and item, and the rest on totals
    across all items. This avoids shuffling a cell once for each of its segments.
    """
    cell_cols = ["month", *DIMENSIONS, "made", "good"]
    non_item_keys = ["month", *_NON_ITEM_DIMENSIONS]
    item_keys = ["month", _ITEM]
    best_candidate = expr("min(suspect) AS suspect")
    item_candidates = _with_candidate_segments(
        cells.repartition(num_partitions, *item_keys),
        _cell_segments_sql(True),
        item_keys,
        drop_months,
        min_score,
    )
    non_item_totals = cells.groupBy(*non_item_keys, "start").agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )
    non_item_candidates = _with_candidate_segments(
        non_item_totals, _cell_segments_sql(False), ["month"], drop_months, min_score
    )
    best_non_item = join_null_safe(
        cells.filter("month = start").select(*cell_cols),
        non_item_candidates.groupBy(*non_item_keys).agg(best_candidate),
        non_item_keys,
    )
    return (
        item_candidates.groupBy(*cell_cols)
        .agg(best_candidate)
        .unionByName(best_non_item)
    )


def _attribute_cells_to_segments(candidates: DataFrame) -> DataFrame:
    """Attribute each cell to its best candidate segment and return each segment's metrics and attributed totals."""
    cells = candidates.groupBy("month", *DIMENSIONS, "made", "good").agg(
        expr("min(suspect) AS suspect")
    )
    return cells.groupBy("month", expr("suspect.cause AS cause")).agg(
        expr("sum(made) AS claimed_made"),
        expr("sum(good) AS claimed_good"),
        *(expr(f"max(suspect.{name}) AS {name}") for name in _METRIC_COLUMNS),
    )
