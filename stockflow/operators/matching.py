"""As-of and FIFO matching between two tables, without a per-group Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockflow.operators.joins import join_skewed
from stockflow.operators.ordered import OrderedGroups


def _semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return join_skewed(left, right.selectExpr(*keys).distinct(), keys, "left_semi")


def match_as_of(
    events: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Add a `source` struct to each event: the latest source with the same key at or before it, or null.

    Sources with the same time are resolved by the greatest `tiebreak_col`. The key, time and tiebreak
    columns must be present and non-null in both tables.
    """
    payload_cols = [
        column
        for column in sources.columns
        if column not in (*keys, time_col, tiebreak_col)
    ]
    candidates = _semi_join(sources, events, keys).selectExpr(
        *keys,
        time_col,
        tiebreak_col,
        "false AS _is_event",
        f"struct({', '.join([time_col, tiebreak_col, *payload_cols])}) AS _offer",
    )
    timeline = events.selectExpr("*", "true AS _is_event").unionByName(
        candidates, allowMissingColumns=True
    )
    matched = (
        OrderedGroups.of(timeline, keys, [time_col, "_is_event", tiebreak_col])
        .with_latest(source="_offer")
        .rows
    )
    return matched.filter("_is_event").selectExpr(*events.columns, "source")


def match_first_in_first_out(
    supplies: DataFrame,
    demands: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    qty_col: str,
) -> DataFrame:
    """Allocate supplies to demands in FIFO order within each key.

    Quantities must be positive decimals. The result has the keys, `demand_id`, `supply_id` and `matched`.
    A demand's unfulfilled remainder is returned as one row with a null `supply_id`.

    Cumulative sums map supplies and demands each to consecutive intervals starting at 0. Every overlap
    between a supply and a demand begins at an interval start, so two ordered passes find all allocations.
    """

    def conform_side(df: DataFrame, is_demand: bool) -> DataFrame:
        return df.selectExpr(
            *keys,
            f"{time_col} AS _time",
            f"{id_col} AS _id",
            f"{qty_col} AS _size",
            f"{is_demand} AS _is_demand",
        )

    timeline = conform_side(_semi_join(supplies, demands, keys), False).unionByName(
        conform_side(demands, True)
    )
    running_totals = OrderedGroups.of(
        timeline, keys, ["_time", "_id", "_is_demand"]
    ).with_sums(
        _supplied="if(_is_demand, NULL, _size)", _demanded="if(_is_demand, _size, NULL)"
    )
    intervals = running_totals.rows.selectExpr(
        "*", "if(_is_demand, _demanded_before, _supplied_before) AS _start"
    )
    intervals = intervals.filter("_start < _demanded_total").selectExpr(
        *keys,
        "_is_demand",
        "_start",
        "_supplied_total",
        "struct(_start + _size AS stop, _id AS id) AS _tile",
    )
    forward_filled = OrderedGroups.of(
        intervals, keys, ["_start", "_is_demand"]
    ).with_latest(
        _supply="if(_is_demand, NULL, _tile)", _demand="if(_is_demand, _tile, NULL)"
    )
    allocations = forward_filled.rows.selectExpr(
        *keys,
        """inline(array(
            struct(
                if(_is_demand, _tile, _demand).id AS demand_id,
                if(_is_demand, _supply, _tile).id AS supply_id,
                least(_tile.stop, coalesce(if(_is_demand, _supply, _demand).stop, 0)) - _start AS matched
            ),
            struct(
                _tile.id AS demand_id,
                NULL AS supply_id,
                if(_is_demand, _tile.stop - greatest(_start, _supplied_total), 0) AS matched
            )
        ))""",
    )
    return allocations.filter("matched > 0")
