"""Estimate each team's effect on the reject rate, controlling for its item mix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.operators.bounded import broadcast_if_small
from stockflow.operators.filters import filter_not_null
from stockflow.operators.joins import join_skewed
from stockflow.operators.lookups import flag_rejected_postings
from stockflow.sources.warehouse import Warehouse
from stockflow.stock.movements import distinct_postings
from stockflow.storage import materialize


def reject_counts(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Count the `postings` into flagged zones and the `rejects` among them, per team and item."""
    postings = distinct_postings(
        warehouse, "site", "zone_code", "owner_code", "shift_id", "item_code"
    )
    postings = filter_not_null(postings, "item_code")
    flagged_postings = flag_rejected_postings(
        postings, warehouse["zones"], rules.good_flag, rules.reject_flag
    )
    shift_teams = (
        filter_not_null(warehouse["shifts"], "team_id")
        .groupBy("shift_id")
        .agg(expr("min(team_id) AS team_id"))
    )
    return (
        join_skewed(flagged_postings, shift_teams, ["shift_id"])
        .groupBy("team_id", "item_code")
        .agg(expr("count(*) AS postings"), expr("count_if(is_reject) AS rejects"))
    )


def fit_team_factors(counts: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit each team's reject rate `factor`. Above 1 means more rejects than expected for its item mix.

    The model is rate = overall rate x item factor x team factor, fitted by alternating item and team
    updates. Add-one smoothing of observed and expected rejects shrinks factors with little data towards 1.
    An item has at most one row per team, so the number of teams bounds the size of its window partition.
    """
    counts = materialize(counts, "reject-counts")
    overall_rate, team_count = counts.selectExpr(
        "coalesce(sum(rejects) / sum(postings), 0)", "count(DISTINCT team_id)"
    ).first()
    counts_by_item = counts.repartition("item_code")

    def factor_sql(fixed_factor_col: str, window: str = "") -> str:
        return f"(1 + sum(rejects) {window}) / (1 + {overall_rate!r}D * sum(postings * {fixed_factor_col}) {window})"

    team_totals = counts.groupBy("team_id").agg(
        expr("sum(postings) AS postings"), expr("sum(rejects) AS rejects")
    )
    team_factors = team_totals.selectExpr("team_id", "1D AS factor")
    for _ in range(iterations):
        item_factors = counts_by_item.join(
            broadcast_if_small(team_factors, team_count), "team_id"
        )
        item_factors = item_factors.selectExpr(
            "*",
            f"{factor_sql('factor', 'OVER (PARTITION BY item_code)')} AS item_factor",
        )
        team_factors = item_factors.groupBy("team_id").agg(
            expr(f"{factor_sql('item_factor')} AS factor")
        )
    return team_totals.join(team_factors, "team_id")
