"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from hitloom.operators import audit, cleaning, screening, users
from hitloom.queries import navigation, prediction, quality, traffic, unusual, visitors
from hitloom.queries.inputs import table
from hitloom.skew.heavy import SKEW_THRESHOLD_SETTING


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast joins and AQE disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"- Exchange (?:hash|range)partitioning", plan))


def get_scanned_columns(plan):
    return {
        field.split(":")[0]
        for scan in re.findall(r"ReadSchema: struct<(.+)>", plan)
        for field in scan.split(",")
    }


@pytest.mark.parametrize(
    ("operator", "source"),
    [
        (cleaning.clean_hits, "raw_hits"),
        (screening.judged_hits, "raw_hits"),
        (audit.visit_details, "raw_hits"),
        (users.prior_user_history, "session_history"),
        (users.user_behavior, "session_history"),
    ],
)
def test_core_operators_scan_and_shuffle_once(
    spark, data_dir, plan_of, operator, source
):
    plan = plan_of(operator(table(spark, data_dir, source)))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)


@pytest.mark.parametrize(
    ("operator", "source"),
    [
        (users.user_behavior, "session_history"),
        (users.prior_user_history, "session_history"),
    ],
)
def test_skewed_key_rows_are_read_from_materialized_copy(
    spark, data_dir, configure, plan_of, operator, source
):
    configure(SKEW_THRESHOLD_SETTING, 100)
    plan = plan_of(operator(table(spark, data_dir, source)))
    assert plan.count(f"{source}.parquet") == 1 and "heavy-rows" in plan


@pytest.mark.parametrize(
    "operator", [cleaning.clean_hits, cleaning.rejected_hits, screening.judged_hits]
)
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, small_data_dir, plan_of, operator
):
    code = plan_of(operator(table(spark, small_data_dir, "raw_hits")), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_funnel_prunes_columns_and_shuffles_once(spark, data_dir, plan_of):
    plan = plan_of(navigation.funnel_gated(spark, data_dir))
    assert (
        get_scanned_columns(plan)
        == {"session_id", "page_path", "event_name", "transactions"}
        and count_shuffles(plan) == 1
    )


def test_filters_are_pushed_down_to_scan(spark, data_dir, plan_of):
    assert "EqualTo(event_type,PAGE)" in plan_of(
        navigation.page_transitions(spark, data_dir)
    )
    assert "EqualTo(model," in plan_of(prediction.prediction_errors(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        quality.audit_session_quantiles,
        traffic.session_histograms,
        navigation.page_transitions,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_with_two_branches_scan_once(spark, data_dir, plan_of, query):
    assert plan_of(query(spark, data_dir)).count("FileScan") == 1


def test_scoring_and_splitting_do_not_shuffle(spark, data_dir, plan_of):
    for query in (unusual.robust_z_scores, prediction.stratified_split):
        assert count_shuffles(plan_of(query(spark, data_dir))) == 0


@pytest.mark.parametrize(
    "query",
    [
        navigation.transition_frequencies,
        navigation.dropoff_exit_pages,
        navigation.frequent_subjourneys,
        quality.audit_top_categories,
        traffic.device_overview,
        traffic.session_overview,
        traffic.exit_page_share,
        visitors.prior_user_history,
        unusual.outlier_users,
        prediction.model_metrics,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_cross_joins_and_single_partition_sorts(
    spark, small_data_dir, plan_of, query
):
    plan = plan_of(query(spark, small_data_dir))
    assert not re.search(r"Cartesian|NestedLoop|\bpercentile\(", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
