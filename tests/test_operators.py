"""Tests comparing the distributed operators with pure Python reference implementations."""

import random
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate, product

import numpy as np
import pytest

from stockflow.operators.bounded import collect_bounded
from stockflow.operators.graph import connected_components, nearest_sources
from stockflow.operators.joins import join_intervals
from stockflow.operators.matching import match_as_of, match_first_in_first_out
from stockflow.operators.ordered import OrderedGroups, exact_quantiles, value_counts
from stockflow.operators.snapshots import merge_snapshots, snapshot_diff
from stockflow.operators.spelling import suggest_codes
from tests.comparison import assert_same_rows
from tests.tables import frame

EVENT_SCHEMA = "key string, time int, id int, size decimal(18,4)"


def generate_events(seed: int, count: int) -> list[tuple]:
    """Generate `EVENT_SCHEMA` rows with many tied times, skewed so that about half share one hot key."""
    rng = random.Random(seed)
    keys = [rng.choice(["hot", f"k{rng.randrange(60)}"]) for _ in range(count)]
    return [
        (key, rng.randrange(30), id_, Decimal(rng.randrange(1, 9)) / 2)
        for id_, key in enumerate(keys)
    ]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    return groups


def test_running_aggregates_carry_across_partitions(spark, many_partitions):
    # The skewed group has a null key and a long run of null values.
    rows = [
        (None if key == "hot" else key, time, id_, None if 5 < time < 25 else size)
        for key, time, id_, size in generate_events(1, 900)
    ]
    groups = OrderedGroups.of(frame(spark, EVENT_SCHEMA, rows), ["key"], ["time", "id"])
    actual_df = (
        groups.with_sums(sum="size")
        .with_latest(last="if(size IS NULL, NULL, struct(time, id))")
        .rows
    )

    expected = []
    for group in group_by_key(rows).values():
        sums = list(accumulate((row[3] or 0 for row in group), initial=0))
        last_ids = accumulate(
            group,
            lambda last, row: last if row[3] is None else row[2:3],
            initial=(None,),
        )
        expected += [
            (row[2], float(before), float(sums[-1]), *last)
            for row, before, last in zip(group, sums, last_ids)
        ]
    assert_same_rows(
        actual_df.selectExpr(
            "id", "double(sum_before)", "double(sum_total)", "last.id"
        ).collect(),
        expected,
    )


def test_exact_quantiles_match_numpy(spark, many_partitions):
    rows = [
        (key, time, id_, Decimal(id_ % 170) / 8)
        for key, time, id_, _ in generate_events(2, 500)
    ] + [("one", 0, 0, 7)]
    counts_df = value_counts(
        frame(spark, EVENT_SCHEMA, [*rows, ("hot", 0, 0, None)]), ["key"], "size"
    )
    quantiles = {"least": 0, "median": 0.5, "high": 0.9375, "most": 1}
    actual = [
        (key, *map(float, values))
        for key, *values in exact_quantiles(counts_df, ["key"], quantiles).collect()
    ]
    assert_same_rows(
        actual,
        [
            (key, *np.quantile([float(row[3]) for row in group], [*quantiles.values()]))
            for key, group in group_by_key(rows).items()
        ],
    )


def test_as_of_join_matches_latest_source_at_or_before_event(spark, many_partitions):
    events = generate_events(3, 400)
    sources = generate_events(4, 120)
    actual_df = match_as_of(
        frame(spark, EVENT_SCHEMA, events),
        frame(spark, EVENT_SCHEMA, sources),
        ["key"],
        "time",
        "id",
    )
    by_key = group_by_key(sources)
    expected = [
        (id_, next((s[2] for s in by_key[key][::-1] if s[1] <= time), None))
        for key, time, id_, _ in events
    ]
    assert_same_rows(actual_df.selectExpr("id", "source.id").collect(), expected)


def test_fifo_allocation_matches_reference_queue(spark, many_partitions):
    supplies = generate_events(5, 300)
    demands = generate_events(6, 330)
    actual_df = match_first_in_first_out(
        frame(spark, EVENT_SCHEMA, supplies),
        frame(spark, EVENT_SCHEMA, demands),
        ["key"],
        "time",
        "id",
        "size",
    )

    half_unit_counts = Counter()
    for key, group in group_by_key(demands).items():
        queue = deque(
            id_
            for _, _, id_, size in group_by_key(supplies)[key]
            for _ in range(int(size * 2))
        )
        half_unit_counts.update(
            (id_, queue.popleft() if queue else None)
            for _, _, id_, size in group
            for _ in range(int(size * 2))
        )
    assert_same_rows(
        actual_df.selectExpr("demand_id", "supply_id", "int(matched * 2)").collect(),
        [(*pair, count) for pair, count in half_unit_counts.items()],
    )


def test_interval_join_finds_intervals_of_any_length(spark):
    rng = random.Random(7)
    origin = datetime(1969, 12, 31, 23)
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 0.25, 1, 2, 4, 3600, 4096, 86400, 3e9)
    ]
    starts = [origin + rng.choice(offsets) for _ in range(80)]
    intervals = [("a", start, start + rng.choice(offsets)) for start in starts] + [
        ("a", None, origin),
        ("a", origin, None),
    ]
    points = [
        (rng.choice("aab"), origin + rng.choice(offsets) + rng.choice(offsets))
        for _ in range(80)
    ]
    actual_df = join_intervals(
        frame(spark, "key string, at timestamp_ntz", [*points, ("a", None)]),
        frame(spark, "key string, start timestamp_ntz, stop timestamp_ntz", intervals),
        ["key"],
        "at",
        "start",
        "stop",
    )
    expected = [
        (timestamp, start, stop)
        for (key, timestamp), (_, start, stop) in product(points, intervals[:80])
        if key == "a" and start <= timestamp < stop
    ]
    assert_same_rows(actual_df.select("at", "start", "stop").collect(), expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_code_suggestions_match_reference_edit_distance(spark):
    rng, long_code = random.Random(8), "AB" * 40
    codes = sorted(
        {"".join(rng.choices("AaB😀 ", k=rng.randrange(7))) for _ in range(400)}
    )
    known = rng.sample(codes, 90) + [long_code, long_code + "X"]
    unknown = [code for code in codes if code not in known] + [
        long_code[1:],
        long_code + "Y",
        long_code[2:] + "ZZ",
    ]
    actual_df = suggest_codes(
        frame(spark, "site int, code string", [(1, code) for code in unknown]),
        frame(
            spark,
            "site int, code string",
            [(1, code) for code in [*known, *known, None]] + [(2, unknown[0])],
        ),
        ["site"],
        "code",
    )

    expected = []
    for code in unknown:
        distances = [
            (edit_distance(code.strip().upper(), other.strip().upper()), other)
            for other in known
        ]
        candidates = [pair for pair in distances if pair[0] <= 1]
        expected.append((code, len(candidates), *min(candidates, default=(None, None))))
    assert_same_rows(
        actual_df.select(
            "code", "candidate_count", "distance", "suggested_code"
        ).collect(),
        expected,
    )


def test_connected_components_handles_long_chain_and_large_hub(spark):
    chain_edges = [
        (f"c{i + offset:03}", f"h{i}") for i in range(150) for offset in (0, 1)
    ]
    star_edges = [(f"s{i}", "everyone") for i in range(300)]
    rows = (
        chain_edges
        + star_edges
        + star_edges[:5]
        + [("alone", "own"), ("h1", "other"), ("pair", "other")]
    )
    components = defaultdict(set)
    for node, component in connected_components(
        frame(spark, "node string, hub string", rows)
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [
        {"h1", "pair"},
        set(dict(chain_edges)),
        set(dict(star_edges)),
    ]


def test_nearest_sources_prefers_fewest_hops_then_smallest_source_id(spark):
    hubs = ["za", "ab", "bc", "yc", "cd", "de", "ef", "fd", "pq"]
    memberships_df = frame(
        spark, "node string, hub string", [(node, hub) for hub in hubs for node in hub]
    )
    actual_df = nearest_sources(
        memberships_df, frame(spark, "node string", ["z", "y", "y", "x"])
    )
    assert (
        sorted("".join(map(str, row)) for row in actual_df.collect())
        == "a1z b2y c1y d2y e3y f3y x0x y0y z0z".split()
    )


def make_snapshot_dfs(spark, *snapshots: dict):
    return [
        frame(spark, "key string, value int", snapshot.items())
        for snapshot in snapshots
    ]


def test_snapshot_diff_distinguishes_null_values_from_missing_rows(spark):
    old_df, new_df = make_snapshot_dfs(
        spark,
        {"same": None, "gone": None, None: 1},
        {"same": None, "new": None, None: 2},
    )
    assert_same_rows(
        snapshot_diff(old_df, new_df, ["key"]).collect(),
        [
            ("gone", "removed", None, None),
            ("new", "added", None, None),
            (None, "changed", 1, 2),
        ],
    )


def test_three_way_merge_keeps_ours_on_conflict(spark):
    base = dict.fromkeys("abcdefg", 0)
    ours = {"a": 0, "b": 1, "c": 0, "d": None, "e": 1, "g": 0, "h": 1}
    theirs = {"a": 0, "b": 0, "c": 2, "d": None, "e": 2, "f": 2, "h": 2}
    assert_same_rows(
        merge_snapshots(
            *make_snapshot_dfs(spark, base, ours, theirs), ["key"]
        ).collect(),
        [
            ("a", "unchanged", True, 0),
            ("b", "ours", True, 1),
            ("c", "theirs", True, 2),
            ("d", "both", True, None),
            ("e", "conflict", True, 1),
            ("f", "conflict", False, None),
            ("g", "theirs", False, None),
            ("h", "conflict", True, 1),
        ],
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "numbers", bound=3)) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), "numbers", bound=3)
