"""CSV ingestion for monthly route series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.regularity import frequency_report
from tidecast.operators.skew import join_lookup
from tidecast.plans.routes.panel import ROUTES, dated
from tidecast.sources.csv import read_csv
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import ROUTE_MONTHS


def ingest_routes(
    spark: SparkSession, months_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Read all rows and flag whether each route has exactly one passenger count per month.

    Exact duplicates count once in this check. Writes per-route data quality issues to ``frequency_report``,
    then writes and returns ``route_months``, whose ``is_regular=false`` partition serves as the quarantine.
    """
    outputs = OutputStore(spark, output_dir, "route-ingest")
    parsed_df = dated(read_csv(spark, months_csv, ROUTE_MONTHS.schema, multiline=True))
    report_df = outputs.table(
        "frequency_report", frequency_report(parsed_df.distinct(), ROUTES)
    )
    flagged_df = join_lookup(
        parsed_df,
        report_df.select("route_id", "is_regular"),
        ROUTES.keys,
        size=report_df.count(),
    )
    return outputs.table("route_months", flagged_df, ["is_regular"])
