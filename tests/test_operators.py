"""Tests comparing the generic operators with brute-force results on random rows with nulls, ties and hot keys."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.made_up import make_df
from wharfinger.operators import dedup, graph, history, joins, ranking
from wharfinger.operators.sessions import with_session_start
from wharfinger.operators.similarity import find_similar_texts
from wharfinger.session import checkpoint

OBSERVATIONS_SCHEMA = "key string, time timestamp_ntz, row_hash string"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def march_day(day: int) -> datetime:
    return datetime(2025, 3, day)


def test_both_dedup_strategies_treat_null_keys_as_equal(spark, chance):
    rows = [
        (chance.choice([None, "", "hot", "hot", str(i)]), chance.choice([None, "x"]), i)
        for i in range(200)
    ]
    expected = {row[:2]: row for row in reversed(rows)}.values()
    df = make_df(spark, rows, "a string, b string, place int").repartition(3)
    keys = ["a", "b"]
    assert_same_rows(dedup.first_per_key(df, keys, ["place"]), expected)
    assert_same_rows(
        dedup.drop_duplicate_rows(
            df, dedup.find_duplicate_keys(df, keys, "place"), keys, "place"
        ),
        expected,
    )


def test_dedup_keeps_unique_rows_despite_bloom_filter_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    rows = [(i % 150 or None, i) for i in range(200)]
    df = make_df(spark, rows, "key int, place int")
    duplicate_keys_df = dedup.find_duplicate_keys(df, ["key"], "place")
    assert joins.bloom_filter_rows(df, duplicate_keys_df, ["key"]).count() > 100
    assert_same_rows(
        dedup.drop_duplicate_rows(df, duplicate_keys_df, ["key"], "place"), rows[:150]
    )


def test_history_adds_version_per_change_and_leaves_missing_keys_open(spark):
    states_by_key = {"returns": "AABA", "vanishes": "A   ", "skips": " A B"}
    rows = [
        (key, march_day(day), state)
        for key, daily_states in states_by_key.items()
        for day, state in enumerate(daily_states, 1)
        if state != " "
    ]
    history_df = history.build_history(
        make_df(spark, rows, OBSERVATIONS_SCHEMA), "key", "time"
    )
    assert_same_rows(
        history_df.select(
            "key",
            "row_hash",
            F.day("valid_from").alias("opens"),
            F.day("valid_to").alias("closes"),
        ),
        [
            *[
                ("returns", "A", 1, 3),
                ("returns", "B", 3, 4),
                ("returns", "A", 4, None),
            ],
            *[
                ("vanishes", "A", 1, None),
                ("skips", "A", 2, 4),
                ("skips", "B", 4, None),
            ],
        ],
    )


def test_incremental_and_rewound_histories_match_full_rebuild(spark, chance):
    rows = [
        (str(key), march_day(day), chance.choice("AAB"))
        for key in range(40)
        for day in range(1, 5)
        if chance.random() < 0.7
    ]
    observations_df = make_df(spark, rows, OBSERVATIONS_SCHEMA)
    full_history_df = checkpoint(history.build_history(observations_df, "key", "time"))
    extended_df = merged_df = full_history_df.limit(0)
    for day in range(1, 5):
        snapshot_df = observations_df.filter(F.day("time") == day)
        extended_df = checkpoint(
            history.extend_history(extended_df, snapshot_df, "key", "time")
        )
        changed_df = history.detect_changed_entities(
            merged_df, snapshot_df, "key", "time"
        )
        merged_df = checkpoint(
            history.apply_changes(merged_df, snapshot_df, changed_df, "key")
        )
    assert_same_rows(extended_df, full_history_df)
    assert_same_rows(merged_df, full_history_df)

    cutoffs = {str(key): march_day(chance.randint(1, 4)) for key in range(30)}
    before_cutoff_df = make_df(
        spark,
        [row for row in rows if row[1] < cutoffs.get(row[0], datetime.max)],
        OBSERVATIONS_SCHEMA,
    )
    rewound_df = history.rewind_history(
        full_history_df,
        make_df(spark, list(cutoffs.items()), "key string, since timestamp_ntz"),
        "key",
    )
    assert_same_rows(rewound_df, history.build_history(before_cutoff_df, "key", "time"))


def test_as_of_join_matches_latest_fact_even_if_its_value_is_null(spark, chance):
    keys = ["hot", "hot", "other", None]
    facts = {
        (chance.choice(keys), chance.randrange(5, 30)): chance.choice([None, 1, 2])
        for _ in range(25)
    }
    rows = [
        (chance.choice([*keys, "unknown"]), chance.choice([None, *range(35)]))
        for _ in range(300)
    ]

    def get_latest_fact(key, time):
        latest_time = max(
            (
                since
                for fact_key, since in facts
                if None not in (key, time) and fact_key == key and since <= time
            ),
            default=None,
        )
        return latest_time, facts.get((key, latest_time))

    facts_df = make_df(
        spark,
        [(*key, value) for key, value in facts.items()],
        "key string, since int, value int",
    )
    time_bucket = F.expr("time div 3")
    joined_df = joins.as_of_join(
        make_df(spark, rows, "key string, time int"),
        facts_df,
        "key",
        "time",
        "since",
        time_bucket,
    )
    assert_same_rows(joined_df, [(*row, *get_latest_fact(*row)) for row in rows])


def test_session_ends_only_when_inactivity_exceeds_gap(spark, chance):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    expected = []
    first_event_times = {
        "across a clock change": datetime(2025, 3, 8, 20),
        "across 1970": datetime(1969, 12, 31, 20),
    }
    for key, event_time in first_event_times.items():
        session_start = event_time
        for _ in range(200):
            expected.append((key, event_time, session_start))
            idle_time = chance.choice(
                [
                    timedelta(0),
                    epsilon,
                    gap / 7,
                    gap - epsilon,
                    gap,
                    gap + epsilon,
                    gap * 3,
                ]
            )
            event_time += idle_time
            session_start = event_time if idle_time > gap else session_start
    events_df = make_df(
        spark, [row[:2] for row in expected], "key string, time timestamp_ntz"
    )
    assert_same_rows(with_session_start(events_df, "key", "time", gap), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = list(range(300))
    star = list(range(300, 400))
    cycle = [400, 401, 402]
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in star),
        *pairwise([*cycle, 400]),
        (500, 500),
        (501, None),
        (1, 0),
    ]
    components_df = graph.connected_components(make_df(spark, edges, "a int, b int"))
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in members_df.collect()) == [chain, star, cycle]


def test_tree_roots_resolves_any_depth_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    other_edges = [
        (0, None),
        (100, 100),
        (101, 100),
        (200, 201),
        (201, 200),
        (202, 201),
    ]
    expected_rooted = [(node, 0, node) for node in range(70)] + [
        (100, 100, 0),
        (101, 100, 1),
    ]
    expected_rootless = [(node, None, None) for node in (200, 201, 202)]
    assert_same_rows(
        graph.tree_roots(
            make_df(spark, chain_edges + other_edges, "node int, parent int")
        ),
        expected_rooted + expected_rootless,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similarity_join_matches_brute_force(spark, chance, threshold):
    texts = [
        "".join(chance.choices("abc", k=chance.randint(1, 9)))
        + chance.choice(["", "capital"])
        for _ in range(300)
    ]
    long_text = "".join(chance.choices("abcdefghij", k=3000))
    texts += [
        long_text[start:end]
        for start in (0, 9)
        for end in (30, 47, 50, 60, 66, 67, 75, 90, 3000)
    ]
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in sorted(texts)
        if len(text) > 2
    }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    ]
    actual_df = find_similar_texts(
        make_df(spark, [(text,) for text in [*texts, None]], "text string"),
        threshold,
        block_size=5,
    )
    assert_same_rows(actual_df, [pair for pair in scored_pairs if pair[2] >= threshold])


def test_global_positions_are_consecutive_across_partitions(spark, chance):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = chance.sample(range(10_000), 500)
    ranked_df = ranking.with_global_position(
        make_df(session, [(value,) for value in values], "value int"), [F.desc("value")]
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        ranked_df.select("position", "value"), enumerate(sorted(values, reverse=True))
    )


def test_explode_range_emits_every_position_across_blocks(spark):
    ranges = [("one", 4, 4), ("exact", 0, 5), ("ragged", 7, 20)]
    exploded_df = ranking.explode_range(
        make_df(spark, ranges, "name string, first long, last long"),
        "first",
        "last",
        block=3,
    )
    assert_same_rows(
        exploded_df,
        [
            (name, position)
            for name, first, last in ranges
            for position in range(first, last + 1)
        ],
    )


@pytest.mark.parametrize("sieve_words", [1, 1 << 19])
def test_wide_current_state_matches_current_state_regardless_of_bloom_filter_size(
    spark, chance, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", sieve_words)
    column_values = (
        [None, *"abcdefgh"],
        [None, march_day(1), march_day(2)],
        [None, "1", "2"],
        [None, "f", "g"],
        [None, 1, 2],
    )
    sort_keys = [tuple(map(chance.choice, column_values)) for _ in range(200)]
    schema = "key string, time timestamp_ntz, last_updated_datetime string, source_file string, row_idx long"
    df = make_df(
        spark,
        [(*sort_key, repr(sort_key)) for sort_key in sort_keys * 2],
        f"{schema}, value string",
    )
    assert_same_rows(
        dedup.wide_current_state(df, "key", "time"),
        dedup.current_state(df, "key", "time"),
    )
