"""Test the generic operators against brute-force reference implementations in plain Python."""

import itertools
import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, floor, isnull

from tests.builders import create_df
from tests.compare import bag_of, exact_pagerank, collect_rows
from viewlake.operators.components import connected_components
from viewlake.operators.joins import skew_aware_join
from viewlake.operators.json_records import (
    ALLOW_DUPLICATE_KEYS,
    with_json_fields,
    with_json_object,
)
from viewlake.operators.membership import bloom_semi_join
from viewlake.operators.overlap import top_k_similar_sets
from viewlake.operators.pagerank import pagerank
from viewlake.operators.ranking import exact_percentiles
from viewlake.operators.sequences import (
    forward_asof_join,
    with_next_row,
    with_row_number,
)
from viewlake.operators.sessions import with_sessions
from viewlake.session import session_settings


def make_skewed_rows(seed: int, count: int = 400) -> list[tuple[int, int, int]]:
    """Return (key, tick, row ID) tuples, with about half on one hot key and both positive and negative ticks."""
    rng = random.Random(seed)
    return [
        (rng.choice([0, rng.randrange(12)]), rng.randrange(-400, 400), row_id)
        for row_id in range(count)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [
        list(group) for _, group in itertools.groupby(sorted(rows), lambda row: row[0])
    ]


def test_with_next_row_crosses_bucket_boundaries(spark):
    rows = make_skewed_rows(1)
    events = create_df(spark, "key int, tick int, id int", rows)
    result = with_next_row(
        events, ["key"], ["tick", "id"], floor(col("tick") / 20), ["id"]
    )
    expected = {
        a[2]: b and b[2]
        for group in group_by_key(rows)
        for a, b in itertools.pairwise([*group, None])
    }
    assert dict(collect_rows(result, "id", "next.id")) == expected


def test_with_row_number_is_consecutive_across_buckets(spark):
    rows = make_skewed_rows(2)
    events = create_df(spark, "key int, tick int, id int", rows)
    result = with_row_number(
        events, "place", ["key"], ["tick", "id"], floor(col("tick") / 20)
    )
    expected = {
        row[2]: row_number
        for group in group_by_key(rows)
        for row_number, row in enumerate(group, 1)
    }
    assert dict(collect_rows(result, "id", "place")) == expected


def test_forward_asof_join_matches_earliest_candidate_within_tolerance(spark):
    rows = make_skewed_rows(3)
    candidates = make_skewed_rows(4)
    tolerance = 7
    matched = forward_asof_join(
        create_df(spark, "key int, tick int, id int", rows),
        create_df(spark, "key int, tick int, candidate int", candidates),
        "match",
        ["key"],
        "tick",
        tolerance,
    )

    def find_match(key: int, tick: int) -> int | None:
        matches = [
            row
            for row in candidates
            if row[0] == key and tick < row[1] <= tick + tolerance
        ]
        return min(matches)[2] if matches else None

    assert bag_of(matched, "id", "match.candidate") == Counter(
        (n, find_match(key, tick)) for key, tick, n in rows
    )


def test_with_sessions_starts_new_session_at_exact_gap(spark):
    rows, gap = make_skewed_rows(5), 6
    expected = Counter()
    for group in group_by_key(rows):
        sessions = [[group[0]]]
        for prev_row, row in itertools.pairwise(group):
            if row[1] - prev_row[1] >= gap:
                sessions.append([])
            sessions[-1].append(row)
        for session_number, session in enumerate(sessions, 1):
            expected.update(
                (*row, session_number, session[0][1], session[-1][1]) for row in session
            )
    assert (
        bag_of(
            with_sessions(
                create_df(spark, "key int, tick int, id int", rows),
                ["key"],
                "tick",
                gap,
            )
        )
        == expected
    )


def test_skew_aware_join_is_null_safe(spark):
    df = create_df(spark, "key string", [("a",), (None,), (None,), ("",)])
    key_counts = df.filter(~col("key").eqNullSafe("")).groupBy("key").count()
    assert bag_of(skew_aware_join(df, key_counts, ["key"], "left")) == {
        ("a", 1): 1,
        (None, 2): 2,
        ("", None): 1,
    }
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(df, create_df(spark, "key int", []), ["key"])


def test_exact_percentiles_use_nearest_rank(spark):
    rows = make_skewed_rows(6)
    df = create_df(
        spark, "key int, value int, id int", [*rows, (0, None, 0), (99, None, 0)]
    )
    result = exact_percentiles(
        df.groupBy("key", "value").count(),
        ["key"],
        "value",
        "count",
        {"a": 50, "b": 95},
    )
    expected = [
        (
            g[0][0],
            *[g[math.ceil(len(g) * percent / 100) - 1][1] for percent in (50, 95)],
        )
        for g in group_by_key(rows)
    ]
    assert bag_of(result) == Counter([*expected, (99, None, None)])


def test_connected_components_handles_long_chain_hub_and_cycles(spark):
    rng = random.Random(7)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(chain),
        *[(500, leaf) for leaf in range(400, 600)],
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    labels = {node: node for edge in edges for node in edge}
    for source, target in edges:
        edge_labels = {labels[source], labels[target]}
        labels = {
            node: min(edge_labels) if label in edge_labels else label
            for node, label in labels.items()
        }
    result = connected_components(create_df(spark, "one bigint, other bigint", edges))
    assert bag_of(result) == Counter(
        (node, label) for node, label in labels.items() if node != label
    )


def test_pagerank_converges_to_exact_solution(spark):
    rng = random.Random(8)
    pairs = {(rng.randrange(25), rng.randrange(5, 30)) for _ in range(200)}
    edges = [(source, target, rng.randint(1, 9)) for source, target in sorted(pairs)]
    scores = pagerank(create_df(spark, "source int, target int, weight bigint", edges))
    assert dict(collect_rows(scores)) == pytest.approx(exact_pagerank(edges), abs=1e-9)


def test_pagerank_converges_when_scores_oscillate_between_two_nodes(spark):
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 5), (3, 4, 1)]
    scores = pagerank(create_df(spark, "source int, target int, weight bigint", edges))
    assert dict(collect_rows(scores)) == pytest.approx(exact_pagerank(edges), abs=1e-9)


@pytest.mark.parametrize(
    ("hub_sets", "min_shared"), [(1_000, 2), (15, 2), (15, 1), (2, 1)]
)
def test_top_k_similar_sets_is_exact_with_and_without_masked_hubs(
    spark, hub_sets, min_shared
):
    rng, k = random.Random(9), 3
    sets = defaultdict(set)
    for member in range(60):
        for set_id in rng.sample(range(50), 30 if member < 8 else 3):
            sets[f"set {set_id}"].add(f"member {member}")
    expected = []
    for name, members in sets.items():
        candidates = [
            (
                -len(members & other_members) / len(members | other_members),
                other_name,
                len(members & other_members),
            )
            for other_name, other_members in sets.items()
            if other_name != name and len(members & other_members) >= min_shared
        ]
        for rank, (neg_jaccard, other_name, shared_count) in enumerate(
            sorted(candidates)[:k], 1
        ):
            expected.append(
                (name, len(members), rank, other_name, shared_count, -neg_jaccard)
            )
    pairs = create_df(
        spark,
        "set_id string, member string",
        [(name, m) for name, members in sets.items() for m in members],
    )
    assert bag_of(top_k_similar_sets(pairs, k, min_shared, hub_sets)) == Counter(
        expected
    )


def test_both_json_parsers_accept_only_one_complete_object(spark):
    # The malformed inputs are synthetic.
    valid = [
        '{"a": 1}',
        ' {"a": 1}\n',
        '{"a": 0, "a": 1}',
        '{"b": {"a": [2]}, "a": 1}',
        '{"A": 2, "a": 1}',
    ]
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1},{"a": 1}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": "\t"}',
        '[{"a": 1}]',
        '"{}"',
        '""',
        "1",
        "null",
        " ",
        "",
        None,
    ]
    df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    with session_settings(spark, ALLOW_DUPLICATE_KEYS):
        parsed = with_json_fields(
            with_json_object(df, "declared", col("text"), ["a"]), "found", col("text")
        )
        null_checks = [isnull("declared"), isnull("found")]
        results = collect_rows(
            parsed, "text", "declared.a", col("found")["a"].cast("string"), *null_checks
        )
    expected = [(text, "1", "1", False, False) for text in valid]
    assert results == expected + [(text, None, None, True, True) for text in invalid]


@pytest.mark.parametrize("most_words", [1, 1_000])
@pytest.mark.parametrize("wanted", [[], [None, 5, 5, -1], range(0, 3_000, 3)])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, wanted, most_words
):
    rows = [(key, f"text {key}") for key in [*range(3_000), 5, 6, None, None]]
    keys = create_df(spark, "key long", [(key,) for key in wanted])
    with patch("viewlake.operators.membership._MOST_WORDS", most_words):
        matched = bloom_semi_join(create_df(spark, "key long, text string", rows), keys)
    assert bag_of(matched) == Counter(row for row in rows if row[0] in wanted)
