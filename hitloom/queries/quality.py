"""Data quality queries that profile a raw export before any filtering."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import audit, estimates
from hitloom.operators.quality import report_summary
from hitloom.plans.preprocess import report_quality
from hitloom.queries.inputs import new_output_dir, table, table_path
from hitloom.skew.heavy import find_skewed_keys


def _load_visit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = table(spark, data_dir, "raw_hits")
    return audit.visit_details(raw_df, find_skewed_keys(raw_df, audit.VISIT_KEY))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report and return its 12 summary counts, which account for every raw row."""
    output_tables = report_quality(
        spark, table_path(data_dir, "raw_hits"), new_output_dir(spark)
    )
    return report_summary(output_tables["quality_report"])


def audit_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and distinct values in each column."""
    return audit.column_profile(audit.value_counts(table(spark, data_dir, "raw_hits")))


def audit_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values of each low-cardinality categorical column."""
    return audit.top_categories(
        audit.value_counts(table(spark, data_dir, "raw_hits"), audit.CATEGORY_COLUMNS)
    )


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and rows that share a hit key."""
    return audit.duplicates(_load_visit_details(spark, data_dir))


def audit_shared_visit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit IDs shared by more than one user."""
    return audit.shared_visit_ids(
        audit.summarize_visits(table(spark, data_dir, "raw_hits"))
    )


def audit_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each session-level attribute, the sessions whose hits have conflicting values."""
    return audit.attribute_conflicts(
        audit.summarize_visits(table(spark, data_dir, "raw_hits"))
    )


def audit_hit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits with decreasing time offsets and sessions with repeated pages."""
    return audit.hit_sequences(_load_visit_details(spark, data_dir))


def audit_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles of session duration and event count."""
    return audit.session_quantiles(
        audit.summarize_visits(table(spark, data_dir, "raw_hits"))
    )


def audit_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, with counts of invalid dates and of hits whose UTC date differs from the source date."""
    return audit.date_coverage(table(spark, data_dir, "raw_hits"))


def audit_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's min and max, with counts of negative and unparsable values."""
    return audit.numeric_ranges(
        audit.value_counts(table(spark, data_dir, "raw_hits"), audit.NUMERIC_COLUMNS)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single scan, without shuffling the values."""
    return estimates.column_cardinality(table(spark, data_dir, "raw_hits"))
