"""Compare every named query that has a SQL equivalent against DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from hitloom.queries import intake_sql, navigation_sql, visitors_sql
from hitloom.queries.catalog import discover_queries
from tests.compare import assert_same_rows, connect_duckdb
from tests.settings import plans_for_huge_data

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
} | {
    "stream_clean_hits": intake_sql.CLEAN_HITS,
    "stream_sessions": intake_sql.BUILD_SESSIONS,
    "stream_transitions": navigation_sql.TRANSITION_COUNTS,
    "stream_user_behavior": visitors_sql.USER_BEHAVIOR,
}

SIZE_SENSITIVE_QUERIES = """
    read_export_files faulty_sessions preprocess_export build_sessions refused_late_hits refresh_sessions
    audit_duplicates audit_hit_sequences analyze_journeys event_sequences transition_frequencies page_transitions
    journey_patterns frequent_subjourneys funnel_in_hit_order user_behavior prior_user_history modeling_dataset
    stream_transitions load_landing_folder modeling_dataset_from_profiles
""".split()
NON_EMPTY_QUERIES = """
    read_export_files malformed_export_lines load_landing_folder user_behavior feature_distributions modeling_dataset
    modeling_dataset_from_profiles
""".split()


def run_comparisons_concurrently(request, spark, input_dir):
    """Run the comparisons for the selected tests that use this fixture and return completed futures by query name.

    The queries are small, so they benefit from running concurrently.
    """

    def compare(name):
        assert_same_rows(
            QUERIES[name](spark, input_dir),
            connect_duckdb(input_dir).sql(SQL_STATEMENTS[name]).to_arrow_table(),
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.fixture(scope="module")
def on_shop_data(request, spark, small_data_dir):
    return run_comparisons_concurrently(request, spark, small_data_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    return run_comparisons_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def as_if_huge(request, spark, awkward_dir):
    with plans_for_huge_data(spark, heavy_rows=6):
        return run_comparisons_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_comparisons_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_duckdb_on_shop_data(on_shop_data, name):
    on_shop_data[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_duckdb_on_edge_cases(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_matches_duckdb_with_large_data_plans(as_if_huge, name):
    as_if_huge[name].result()
