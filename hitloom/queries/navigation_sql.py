"""DuckDB SQL for the journey, transition and funnel queries."""

from hitloom.queries.intake_sql import BUILD_SESSIONS

STAGES = ("product_discovery", "add_to_cart", "checkout", "purchase")


def sequences_sql(events: str) -> str:
    """Return SQL that collects each session's event names in hit order."""
    return f"""
        SELECT session_id, list(event_name ORDER BY hit_number) AS event_sequence, count(*) AS journey_length,
            string_agg(event_name, ' → ' ORDER BY hit_number) AS journey_text
        FROM {events} GROUP BY session_id"""


def transitions_sql(
    events: str, step: str = "event_name", suffix: str = "event"
) -> str:
    """Return SQL that counts pairs of consecutive `step` column values within sessions."""
    return f"""
        SELECT from_{suffix}, {step} AS to_{suffix}, count(*) AS transition_count
        FROM (SELECT *, lag({step}) OVER (PARTITION BY session_id ORDER BY hit_number) AS from_{suffix} FROM {events})
        WHERE from_{suffix} IS NOT NULL GROUP BY ALL"""


EVENT_SEQUENCES = sequences_sql("processed_events")

ANALYZE_JOURNEYS = f"""
    SELECT journeys.*, user_id, session_start, session_end, event_count, converted, transaction_count, entry_page,
        exit_page, first_event, last_event, navigation_depth, unique_event_count AS unique_events
    FROM ({EVENT_SEQUENCES}) AS journeys JOIN ({BUILD_SESSIONS}) USING (session_id)"""

TRANSITION_COUNTS = transitions_sql("processed_events")

TRANSITION_FREQUENCIES = f"""
    SELECT *, transition_count / sum(transition_count) OVER () AS transition_probability
    FROM ({TRANSITION_COUNTS})"""

TOP_TRANSITIONS = f"""
    SELECT *, (row_number() OVER (ORDER BY transition_count DESC, from_event, to_event))::INT AS transition_rank
    FROM ({TRANSITION_COUNTS}) QUALIFY transition_rank <= 20"""

_PAGE_VIEWS = (
    "(FROM processed_events WHERE event_type = 'PAGE' AND page_path IS NOT NULL)"
)

PAGE_TRANSITIONS = f"""
    SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY from_page) AS share_of_from_page
    FROM ({transitions_sql(_PAGE_VIEWS, "page_path", "page")})"""

JOURNEY_PATTERNS = f"""
    SELECT journey_text AS journey_pattern, journey_length, count(*) AS sessions,
        avg(converted::INT) AS conversion_rate
    FROM ({ANALYZE_JOURNEYS}) GROUP BY ALL HAVING sessions >= 5"""

FREQUENT_SUBJOURNEYS = f"""
    WITH RECURSIVE visits AS ({BUILD_SESSIONS}),
    contained AS (
        SELECT session_id, [event_name] AS steps, min(hit_number) AS ends_at FROM processed_events GROUP BY ALL
        UNION ALL
        SELECT session_id, list_append(steps, event_name), min(hit_number)
        FROM contained JOIN processed_events USING (session_id)
        WHERE hit_number > ends_at AND len(steps) < 4 GROUP BY ALL)
    SELECT array_to_string(steps, ' → ') AS pattern, len(steps)::INT AS pattern_length, count(*) AS sessions,
        count(*) FILTER (converted) AS converted_sessions, avg(converted::INT) AS conversion_rate,
        conversion_rate / (SELECT nullif(avg(converted::INT), 0) FROM visits) AS lift
    FROM contained JOIN visits USING (session_id) WHERE len(steps) >= 2
    GROUP BY steps HAVING sessions >= 5 AND sessions * 100 >= (SELECT count(*) FROM visits)"""


def _stage_matches_sql(discovery_predicate: str) -> str:
    return f"""
        SELECT *,
            coalesce({discovery_predicate} OR event_name IN ('Product Click', 'Quickview Click'), false)
                AS product_discovery,
            coalesce(event_name = 'Add to Cart' OR page_path = '/basket.html', false) AS add_to_cart,
            coalesce(page_path IN ('/signin.html', '/myaccount.html?mode=billingaddress',
                '/myaccount.html?mode=vieworder', '/myaccount.html?mode=vieworderdetail'), false) AS checkout,
            coalesce(page_path = '/ordercompleted.html' OR transactions > 0, false) AS purchase
        FROM processed_events"""


# Path substrings that identify a catalog or search page.
_DISCOVERY_PATH_FRAGMENTS = (
    "/brand+redesign",
    "/store.html",
    "/asearch.html",
    "/apparel",
    "/bags",
    "/drinkware",
    "/electronics",
    "/accessories",
    "/office",
    "/shop+by+brand",
)
_SHOP_MATCHES = _stage_matches_sql(
    " OR ".join(
        f"contains(lower(page_path), '{fragment}')"
        for fragment in _DISCOVERY_PATH_FRAGMENTS
    )
)
_REPORT_MATCHES = _stage_matches_sql(
    "contains(page_path, 'brand+redesign') OR page_path IN ('/store.html', '/asearch.html')"
)

FUNNEL_STAGE_FLAGS = f"""
    SELECT *, (list_position([{", ".join(STAGES)}, false], false) - 1)::INT AS stages_passed
    FROM (SELECT session_id, {", ".join(f"bool_or({stage}) AS {stage}" for stage in STAGES)}
          FROM ({_SHOP_MATCHES}) GROUP BY session_id)"""

GATED_COUNTS = "count(*) AS sessions, " + ", ".join(
    f"count(*) FILTER (stages_passed >= {order}) AS {stage}"
    for order, stage in enumerate(STAGES, 1)
)


def _stage_rows_sql(count_template: str, source: str) -> str:
    stage_counts_sql = " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, {order} AS stage_order, {count_template.format(stage=stage, order=order)} AS stage_count"
        f" FROM {source}"
        for order, stage in enumerate(STAGES, 1)
    )
    return f"""
        SELECT *, coalesce(lag(stage_count) OVER (ORDER BY stage_order), everyone) AS base
        FROM (SELECT *, (SELECT count(DISTINCT session_id) FROM processed_events) AS everyone FROM ({stage_counts_sql}))"""


FUNNEL_GATED = f"""
    WITH flags AS ({FUNNEL_STAGE_FLAGS})
    SELECT stage, stage_order, stage_count,
        coalesce((20000 * stage_count + base) // nullif(2 * base, 0), 0) / 1e4 AS stage_conversion,
        coalesce((20000 * stage_count + everyone) // nullif(2 * everyone, 0), 0) / 1e4 AS cumulative_conversion,
        base - stage_count AS drop_off_count,
        coalesce((20000 * drop_off_count + base) // nullif(2 * base, 0), 0) / 1e4 AS drop_off_percent
    FROM ({_stage_rows_sql("count(*) FILTER (stages_passed >= {order})", "flags")})"""

FUNNEL_REPORT = f"""
    WITH hits AS ({_REPORT_MATCHES})
    SELECT stage, stage_order, stage_count, stage_count / nullif(base, 0) AS stage_conversion,
        stage_count / nullif(everyone, 0) AS cumulative_conversion, base - stage_count AS drop_off_count,
        drop_off_count / nullif(base, 0) AS drop_off_pct
    FROM ({_stage_rows_sql("count(DISTINCT session_id) FILTER ({stage})", "hits")})"""

_REACHED_IN_ORDER = ", ".join(
    f"""reached_{order} AS (
        SELECT session_id, min(hit_number) AS since FROM hits JOIN reached_{order - 1} AS earlier USING (session_id)
        WHERE {stage} AND hit_number >= earlier.since GROUP BY session_id)"""
    for order, stage in enumerate(STAGES, 1)
)

FUNNEL_IN_HIT_ORDER = f"""
    WITH hits AS ({_SHOP_MATCHES}),
    reached_0 AS (SELECT session_id, min(hit_number) AS since FROM hits GROUP BY session_id), {_REACHED_IN_ORDER}
    SELECT stage, ordered.stage_order, ordered.stage_count AS ordered_count, gated.stage_count AS gated_count,
        coalesce(ordered.stage_count / nullif(base, 0), 0) AS stage_conversion
    FROM ({_stage_rows_sql("(SELECT count(*) FROM reached_{order})", "range(1)")}) AS ordered
    JOIN ({FUNNEL_GATED}) AS gated USING (stage)"""

FUNNEL_BY_DATE_DEVICE = f"""
    SELECT session_date, device_type, {GATED_COUNTS}
    FROM ({FUNNEL_STAGE_FLAGS}) JOIN ({BUILD_SESSIONS}) USING (session_id) GROUP BY ALL"""

DROPOFF_EXIT_PAGES = f"""
    SELECT missed_stage, exit_page, sessions,
        (row_number() OVER (PARTITION BY missed_stage ORDER BY sessions DESC, exit_page))::INT AS page_rank,
        sessions / dropoffs AS share_of_dropoffs
    FROM (
        SELECT {list(STAGES)}[stages_passed + 1] AS missed_stage, exit_page, count(*) AS sessions,
            sum(count(*)) OVER (PARTITION BY stages_passed) AS dropoffs
        FROM ({FUNNEL_STAGE_FLAGS}) JOIN ({BUILD_SESSIONS}) USING (session_id)
        WHERE stages_passed < 4 GROUP BY stages_passed, exit_page)
    WHERE exit_page IS NOT NULL QUALIFY page_rank <= 10"""
