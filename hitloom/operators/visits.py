"""Flatten nested visit records into the hit export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from hitloom import schemas

# Maps each export column to its SQL expression over a visit and its exploded hit.
_COLUMN_EXPRESSIONS = {
    "user_id": "full_visitor_id",
    "source_session_id": "CAST(visit_id AS STRING)",
    "event_date": "visit_date",
    "session_start_epoch": "visit_start_time",
    "hit_number": "hit.hit_number",
    "event_type": "hit.hit_type",
    "page_path": "hit.page.page_path",
    "event_category": "hit.event_info.event_category",
    "event_action": "hit.event_info.event_action",
    "event_label": "hit.event_info.event_label",
    "hit_time_ms": "hit.hit_time",
    "device_type": "device.device_category",
    "platform": "device.operating_system",
    "browser": "device.browser",
    "transactions": "totals.transactions",
}


def flatten_visits(visits: DataFrame) -> DataFrame:
    """Explode visits into one row per hit, repeating the visit-level fields.

    Values are not validated, and visits without hits are dropped.
    """
    schemas.require_columns(visits, schemas.VISITS.names, "the visits")
    hits = visits.withColumn("hit", explode("hits"))
    return hits.selectExpr(
        *(f"{expr} AS {name}" for name, expr in _COLUMN_EXPRESSIONS.items())
    )
