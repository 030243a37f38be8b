"""Test the shared operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import operator
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, shiftright, timestamp_seconds

from tests.builders import timestamp_at, make_dataframe, epoch_micros_at
from tests.compare import to_row_multiset
from topicweir.functions.measures import max_measure, total
from topicweir.operators import graphs
from topicweir.operators.counting import count_records, select_distinct_values
from topicweir.operators.intervals import merge_intervals, flatten_intervals_by_max
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.operators.matching import match_globs, match_by_edit_distance
from topicweir.operators.ordered import with_as_of_aggregates, with_running_aggregates
from topicweir.operators.quantiles import exact_quantile
from topicweir.operators.timeline import Timeline


def generate_positions(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate random (group, position) pairs that have frequent ties and span many blocks."""
    rng = random.Random(seed)
    return [(rng.choice("aab"), 4096 * rng.randrange(-40, 40)) for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    keys = ["hot"] * 200 + [None] * 100 + [f"k{i}" for i in range(60)] * 2
    df = make_dataframe(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "k string, n int"
    )
    lookup_keys = ["hot", None, *(f"k{i}" for i in range(30, 90))]
    lookup_df = make_dataframe(
        spark, [(key, f"value of {key}") for key in lookup_keys], "k string, v string"
    )
    assert to_row_multiset(lookup_join(df, lookup_df, ["k"], how)) == to_row_multiset(
        df.join(lookup_df, ["k"], how)
    )


def test_lookup_size_estimate_includes_value_lengths(spark):
    rows = [("k", b"x" * 10_000, [{"text": "y" * 5000}] * 2), (None, None, None)]
    lookup = LookupTable(
        make_dataframe(spark, rows, "k string, v binary, a array<struct<text:string>>"),
        ["k"],
    )
    assert lookup.n_rows == 2
    assert 20_000 < lookup.n_bytes < 20_200


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("descending", [True, False])
def test_running_aggregates_accumulate_across_blocks(spark, inclusive, descending):
    rows = [
        (group, position, position % 97)
        for group, position in set(generate_positions(1, 200))
    ]
    result_df = with_running_aggregates(
        make_dataframe(spark, rows, "g string, p bigint, v bigint"),
        ["g"],
        ["p"],
        inclusive=inclusive,
        descending=descending,
        so_far=total("v"),
        peak=max_measure("v"),
    )
    expected = []
    for group, position, value in rows:
        group_rows = [(p, v) for g, p, v in rows if g == group]
        frame_values = [
            v for p, v in group_rows if precedes(p, position, inclusive, descending)
        ]
        aggregates = (
            (sum(frame_values), max(frame_values)) if frame_values else (None, None)
        )
        expected.append((group, position, value, *aggregates))
    assert to_row_multiset(result_df) == Counter(expected)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("descending", [True, False])
def test_as_of_aggregates_include_only_preceding_events(spark, inclusive, descending):
    probes = [*generate_positions(2, 80), ("a", None), ("c", 0)]
    events = generate_positions(3, 150)
    result_df = with_as_of_aggregates(
        make_dataframe(spark, probes, "g string, p bigint"),
        "p",
        make_dataframe(spark, [*events, ("a", None)], "g string, q bigint"),
        "q",
        ["g"],
        inclusive=inclusive,
        descending=descending,
        n=total(lit(1)),
    )

    def count_preceding_events(group, position):
        candidates = [q for g, q in events if g == group and position is not None]
        return (
            sum(precedes(q, position, inclusive, descending) for q in candidates)
            or None
        )

    assert to_row_multiset(result_df) == Counter(
        (*probe, count_preceding_events(*probe)) for probe in probes
    )


def precedes(left: int, right: int, inclusive: bool, descending: bool) -> bool:
    return (
        inclusive
        if left == right
        else (operator.gt if descending else operator.lt)(left, right)
    )


@pytest.mark.parametrize("instants", [[], [-1e9, 0, 5, 5, 10, 500, 501, 1e8]])
def test_timeline_lookups_match_linear_search(spark, either_size, instants):
    probe_times = [-2e9, -1, 0, 4.999999, 5, 5.000001, 400, 1e8, 2e8]
    timeline = Timeline(
        make_dataframe(spark, [(timestamp_at(t),) for t in instants], "t timestamp"),
        "t",
    )
    df = make_dataframe(
        spark, [(None,), *((timestamp_at(t),) for t in probe_times)], "x timestamp"
    )
    df = timeline.first_from(df, "x", "first")
    df = timeline.last_before(df, "x", "last")
    df = timeline.count_before(df, "x", "n")
    expected = [(None,) * 4]
    for t in probe_times:
        before = [epoch_micros_at(i) for i in instants if i < t]
        after = [epoch_micros_at(i) for i in instants if i >= t]
        expected.append(
            (
                epoch_micros_at(t),
                min(after, default=None),
                max(before, default=None),
                len(before),
            )
        )
    assert to_row_multiset(df) == Counter(expected)


def test_count_before_handles_large_timeline(spark):
    timeline = Timeline(
        spark.range(100_000).selectExpr("timestamp_seconds(5 * id) AS t"), "t"
    )
    df = spark.range(0, 499_995, 3).withColumn("x", timestamp_seconds("id"))
    assert (
        timeline.count_before(df, "x", "n").filter("n = ceil(id / 5)").count()
        == df.count()
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"),
            st.integers(0, 1),
            st.integers(-70, 200) | st.integers(-(2**63), 2**63 - 1),
        ),
        max_size=200,
    )
)
def test_duplicate_records_are_counted_once(spark, ids):
    df = make_dataframe(
        spark, ids + ids[::2], "topic string, partition_no int, record_offset bigint"
    )
    expected = Counter(topic for topic, _, _ in set(ids))
    assert to_row_multiset(count_records(df, ["topic"])) == Counter(expected.items())
    amounts_df = select_distinct_values(df, "amount", shiftright("record_offset", 7))
    assert to_row_multiset(amounts_df) == Counter(
        (*record, record[2] >> 7) for record in set(ids)
    )


@pytest.mark.parametrize(
    "quantile", [Fraction(1, 1000), Fraction(1, 2), Fraction(95, 100)]
)
def test_exact_quantile(spark, quantile):
    values = [*generate_positions(4, 500), ("single", 7)]
    value_counts = [(*value, count) for value, count in Counter(values).items()]
    histogram_df = make_dataframe(spark, value_counts, "g string, v bigint, n bigint")
    expected = []
    for _, group_rows in itertools.groupby(sorted(values), key=operator.itemgetter(0)):
        sorted_rows = list(group_rows)
        expected.append(sorted_rows[math.ceil(quantile * len(sorted_rows)) - 1])
    assert to_row_multiset(
        exact_quantile(histogram_df, ["g"], "v", "n", quantile)
    ) == Counter(expected)


def test_intervals_merge_when_they_overlap_or_touch(spark):
    intervals = [
        (0, 10),
        (0, 10),
        (10, 20),
        (21, 90_000),
        (40_000, 40_001),
        (90_000, 90_001),
    ]
    intervals_df = make_dataframe(
        spark, [*intervals, (90_002, 90_003)], "a bigint, b bigint"
    )
    merged_df = merge_intervals(intervals_df, [], "a", "b", n=total(lit(1)))
    assert to_row_multiset(merged_df) == Counter(
        [(0, 20, 3), (21, 90_001, 3), (90_002, 90_003, 1)]
    )


def test_flatten_intervals_takes_max_of_overlapping_values(spark):
    rng = random.Random(5)
    intervals = [
        (
            group,
            start,
            start + 4096 * rng.choice([1, 2, 3, 17, 50]),
            rng.randrange(1000),
        )
        for group, start in generate_positions(5, 90)
    ] + [("gap", 0, 1, 1), ("gap", 5, 6, 2)]
    result_df = flatten_intervals_by_max(
        make_dataframe(spark, intervals, "g string, a bigint, b bigint, v int"),
        "g",
        *"abv",
    )
    endpoints = {(group, point) for group, *bounds, _ in intervals for point in bounds}
    assert to_row_multiset(result_df) == Counter(
        (
            group,
            x,
            max(
                (v for g, a, b, v in intervals if g == group and a <= x < b),
                default=None,
            ),
        )
        for group, x in endpoints
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records one entry per graph algorithm iteration."""
    calls = []
    original_table = graphs.ScratchSpace.table
    monkeypatch.setattr(
        graphs.ScratchSpace,
        "table",
        lambda *args: calls.append(1) or original_table(*args),
    )
    return calls


def test_connected_components_of_long_shuffled_chain_star_and_cycle(spark, passes):
    chain = random.Random(6).sample(range(200), 200)
    star = [(399, leaf) for leaf in range(300, 399)]
    cycle = [(500, 501), (501, 502), (502, 500)]
    edges = [*itertools.pairwise(chain), *star, *cycle, *cycle, (900, 900)]
    expected = [(node, 0) for node in chain] + [(node, 300) for node in range(300, 400)]
    result_df = graphs.connected_components(
        make_dataframe(spark, edges, "a int, b int")
    )
    assert to_row_multiset(result_df) == Counter(
        [*expected, (500, 500), (501, 500), (502, 500)]
    )
    assert len(passes) <= 10


def test_find_nearest_roots_matches_breadth_first_search(spark, passes):
    rng = random.Random(7)
    nodes = [f"n{i}" for i in range(120)]
    roots = ["n1", "n1", "n2", "n30", "lonely"]
    edges = [(rng.choice(nodes), rng.choice([None, *nodes])) for _ in range(220)]
    edges += itertools.pairwise(["n1", *(f"c{i}" for i in range(300)), "c100"])
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("z", "n5"), ("n2", "n2")]

    visited = frontier = {root: (0, root) for root in roots}
    while frontier:
        candidates_by_node = defaultdict(list)
        for src, dst in edges:
            if src in frontier and dst and dst not in visited:
                candidates_by_node[dst].append((frontier[src][0] + 1, frontier[src][1]))
        frontier = {
            dst: min(candidates) for dst, candidates in candidates_by_node.items()
        }
        visited = visited | frontier

    result_df = graphs.find_nearest_roots(
        make_dataframe(spark, zip(roots), "r string"),
        make_dataframe(spark, edges, "a string, b string"),
    )
    assert to_row_multiset(result_df) == Counter(
        (node, *distance_and_root) for node, distance_and_root in visited.items()
    )
    assert len(passes) <= 15


def test_bidirectional_chain_runs_many_iterations_without_stalling_planner(
    spark, passes
):
    forward_edges = list(itertools.pairwise(str(i) for i in range(61)))
    edges_df = make_dataframe(
        spark,
        forward_edges + [edge[::-1] for edge in forward_edges],
        "a string, b string",
    )
    result_df = graphs.find_nearest_roots(
        make_dataframe(spark, [("0",)], "r string"), edges_df
    )
    assert to_row_multiset(result_df) == Counter((str(i), i, "0") for i in range(61))
    assert len(passes) > 25


def generate_words(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_intervals_propagate_through_long_chain_and_cycle(spark, passes):
    edges = [(f"n{n}", f"n{n + 1}") for n in range(200)] + [
        ("n200", "n150"),
        ("n7", None),
    ]
    intervals = [
        ("n0", timestamp_at(0), timestamp_at(10)),
        ("n100", timestamp_at(2), timestamp_at(5)),
        ("n180", timestamp_at(8), timestamp_at(20)),
    ]
    result_df = graphs.propagate_intervals(
        make_dataframe(
            spark, intervals, "node string, start timestamp, stop timestamp"
        ),
        make_dataframe(spark, edges, "origin string, target string"),
    )
    expected = [(f"n{n}", epoch_micros_at(0), epoch_micros_at(10)) for n in range(201)]
    assert to_row_multiset(result_df) == Counter(
        expected
        + [(f"n{n}", epoch_micros_at(8), epoch_micros_at(20)) for n in range(150, 201)]
    )
    assert len(passes) < 30


def test_globs_match_whole_names(spark):
    special_names = ["%", "_", "[a]", "(a", "a.b", "\\", "$1", "a\n", "😀"]
    names = generate_words("ab", 4) + special_names
    patterns = (
        generate_words("ab*?", 4)
        + special_names
        + [f"*{name}*" for name in special_names]
    )

    def matches(name: str, pattern: str) -> bool:
        regex = "".join(
            {"*": ".*", "?": "."}.get(char, re.escape(char)) for char in pattern
        )
        return bool(re.fullmatch(regex, name, re.DOTALL))

    result_df = match_globs(
        make_dataframe(spark, zip(names), "n string"),
        "n",
        make_dataframe(spark, zip(patterns), "p string"),
        "p",
    )
    pairs = itertools.product(names, patterns)
    assert to_row_multiset(result_df) == Counter(
        pair for pair in pairs if matches(*pair)
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def test_all_pairs_within_two_edits_are_found(spark):
    left_words = [*generate_words("a😀", 6), "z" * 5000]
    right_words = generate_words("ab😀", 4)
    result_df = match_by_edit_distance(
        make_dataframe(spark, zip(left_words), "l string"),
        "l",
        make_dataframe(spark, zip(right_words), "r string"),
        "r",
        2,
    )
    scored_pairs = [
        (*pair, edit_distance(*pair))
        for pair in itertools.product(left_words, right_words)
    ]
    assert to_row_multiset(result_df) == Counter(
        pair for pair in scored_pairs if pair[2] <= 2
    )
