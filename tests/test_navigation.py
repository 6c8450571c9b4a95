import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hitloom import schemas
from hitloom.functions.stages import Stage
from hitloom.operators import funnel, journeys, page_value, subjourneys
from hitloom.queries.inputs import table
from tests import builders
from tests.builders import event


def create_page_view_events(spark, **pages_by_session):
    """Create page view events for each session. Sessions whose ID starts with "buy" convert."""
    rows = (
        event(
            session_id,
            hit_number,
            page=page,
            transactions=int(session_id.startswith("buy")),
        )
        for session_id, pages in pages_by_session.items()
        for hit_number, page in enumerate(pages, 1)
    )
    return builders.make_df(spark, rows, schemas.EVENTS)


def test_touched_gated_and_ordered_funnels_differ_as_documented(spark, either_plan):
    events = create_page_view_events(
        spark,
        in_order=[
            "/BAGS",
            "/home",
            "/home",
            "/home",
            "/basket.html",
            "/signin.html",
            "/ordercompleted.html",
        ],
        backwards=["/signin.html", "/basket.html", "/store.html"],
        skipping=["/basket.html"],
    )
    assert [row.stage_count for row in funnel.touched_funnel(events).collect()] == [
        1,
        3,
        2,
        1,
    ]
    assert [row.stage_conversion for row in funnel.gated_funnel(events).collect()] == [
        0.6667,
        1.0,
        1.0,
        0.5,
    ]
    assert [row.ordered_count for row in funnel.ordered_funnel(events).collect()] == [
        2,
        1,
        1,
        1,
    ]


def test_journeys_accept_minimal_schema(spark):
    steps = [
        ("a", 2, "Quickview Click", "/x"),
        ("a", 1, "PAGE", "/x"),
        ("a", 3, "PAGE", "/basket.html"),
    ]
    steps += [
        ("b", 1, "PAGE", "/x"),
        ("b", 2, "Add to Cart", "/x"),
        ("c", 1, "PAGE", "/x"),
    ]
    events = builders.make_df(spark, (event(*step) for step in steps), schemas.EVENTS)
    events = events.select(
        "session_id", "hit_number", "event_name", "page_path", "transactions"
    )
    assert (
        min(journeys.event_sequences(events).collect()).journey_text
        == "PAGE → Quickview Click → PAGE"
    )
    assert [
        row.transition_probability
        for row in journeys.transition_frequencies(events).collect()
    ] == [1 / 3] * 3
    assert journeys.journey_patterns(events, min_sessions=2).collect() == []
    assert [row.stage_count for row in funnel.gated_funnel(events).collect()] == [
        1,
        1,
        0,
        0,
    ]


def test_one_hit_can_match_multiple_custom_stages(spark):
    stages = [
        Stage("help", page_fragments=("(faq)",)),
        Stage("contact", pages=("/(FAQ)/mail",)),
    ]
    events = create_page_view_events(spark, both=["/(FAQ)/mail"], neither=["/faq"])
    assert funnel.ordered_funnel(events, stages).select(
        "stage", "ordered_count"
    ).collect() == [
        ("help", 1),
        ("contact", 1),
    ]


def test_journey_patterns_include_large_sessions(spark, either_plan):
    events = create_page_view_events(
        spark, a=["/"] * 9, b=["/"] * 9, buy=["/"] * 9, loner=["/"] * 30
    )
    assert journeys.journey_patterns(events, min_sessions=3).collect() == [
        (" → ".join(["PAGE"] * 9), 9, 3, 1 / 3)
    ]


def test_subjourneys_match_brute_force_enumeration(spark, either_plan):
    rng = random.Random(11)
    sessions = [
        rng.choices("abcde", [20, 5, 2, 1, 1], k=rng.randint(1, 22)) for _ in range(30)
    ]
    rows = (
        event(f"s{n}", hit * 3, name)
        for n, names in enumerate(sessions)
        for hit, name in enumerate(names)
    )
    support = Counter(
        " → ".join(steps)
        for names in sessions
        for length in (2, 3, 4)
        for steps in set(combinations(names, length))
    )
    actual = subjourneys.frequent_subjourneys(
        builders.make_df(spark, rows, schemas.EVENTS), min_sessions=1, min_share=0.1
    )
    assert dict(actual.select("pattern", "sessions").collect()) == {
        p: n for p, n in support.items() if n >= 3
    }


def reference_conversion_probabilities(events):
    hits = events.toPandas().sort_values(["session_id", "hit_number"])
    converted = hits.groupby("session_id")["transactions"].max() > 0
    views = hits[(hits.event_type == "PAGE") & hits.page_path.notna()]
    page_index = {page: i for i, page in enumerate(views.page_path.unique())}
    coefficients = np.zeros((len(page_index), len(page_index)))
    conversions = np.zeros(len(page_index))
    for session_id, pages in views.groupby("session_id").page_path:
        indices = [page_index[page] for page in pages]
        np.add.at(coefficients, (indices, indices), 1)
        np.add.at(coefficients, (indices[:-1], indices[1:]), -1)
        conversions[indices[-1]] += converted[session_id]
    return (
        dict(zip(page_index, np.linalg.solve(coefficients, conversions))),
        views.page_path.value_counts().to_dict(),
    )


def assert_conversion_probabilities_match(events):
    actual, (probabilities, view_counts) = page_value.page_conversion_probability(
        events
    ).collect(), reference_conversion_probabilities(events)
    assert {row.page_path: row.conversion_chance for row in actual} == pytest.approx(
        probabilities, abs=1e-6
    )
    assert {row.page_path: row.views for row in actual} == view_counts


def test_conversion_probabilities_match_direct_solver(spark, folder):
    assert_conversion_probabilities_match(table(spark, folder, "processed_events"))


def test_conversion_probabilities_on_slow_mixing_markov_chains(spark):
    rng = random.Random(2)
    events = create_page_view_events(
        spark,
        buy_crawl=[f"/page/{number}" for number in range(1500)],
        buy_pendulum=["/left", "/right"] * 2000,
        buy_maze=[f"/maze/{rng.randrange(60)}" for _ in range(4000)],
        lost_in_maze=["/maze/1", "/page/700", "/maze/2"],
        reloads=["/status"] * 500,
    )
    assert_conversion_probabilities_match(events)


def test_conversion_probabilities_with_high_degree_pages_split_for_join(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(page_value, "LINKS_PER_PART", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    converted_sessions = {
        f"buy_{number}": ["/a", "/b", "/c", "/d"] for number in range(40)
    }
    assert_conversion_probabilities_match(
        create_page_view_events(
            spark, **converted_sessions, back=["/d", "/a"], away=["/e", "/b", "/b"]
        )
    )


def test_conversion_probabilities_are_empty_without_page_views(spark):
    assert (
        page_value.page_conversion_probability(
            create_page_view_events(spark, blind=[None])
        ).collect()
        == []
    )
