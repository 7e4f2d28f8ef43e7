"""Exploratory churn analysis report: churn rates, churn drivers and early warning signals."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from holdfast.product import exploration
from holdfast.session import run_concurrently
from holdfast.sources.datasets import CUSTOMER_FEATURES, Dataset
from holdfast.sources.reports import REPORT_DECIMALS, round_floats, round_float_columns
from holdfast.sources.warehouse import Warehouse

# The human-readable report lists only the highest-churn plans. The summary table and JSON Lines output include all plans.
MAX_REPORTED_PLANS = 100
_ENGAGEMENT_DECIMALS = 2


def explore_churn(warehouse: Warehouse) -> DataFrame:
    """Summarise the latest features, overwrite the JSON report and its chart tables, and return the summary."""
    features = Dataset(warehouse, CUSTOMER_FEATURES).read()
    chart_tables = {
        "cohort_plan_churn": exploration.churn_by_cohort_and_plan(features),
        "cohort_trend": exploration.profile_cohorts(features),
        "retention_curve": exploration.retention_by_tenure(features),
        "segment_usage": exploration.profile_segments(features),
    }
    with warehouse.publish("reports", "exploration") as release:
        summary, _ = run_concurrently(
            warehouse.spark,
            lambda: release.write("summary", exploration.summarise_churn(features)),
            lambda: release.write_all(**chart_tables),
        )
        plan_churn = summary.filter("section = 'plan_churn'")
        other_sections = summary.filter("section <> 'plan_churn'")
        plan_churn_export = round_float_columns(
            plan_churn.selectExpr("item AS plan", "value AS churn_rate")
        )
        plan_churn_export.write.json(f"{release.path}/plan_churn")
        top_plans = plan_churn.orderBy(plan_churn.value.desc(), "item").take(
            MAX_REPORTED_PLANS
        )
        release.write_json(
            "summary", _build_summary_document(other_sections.collect() + top_plans)
        )
    return summary


def _build_summary_document(rows: Sequence[Row]) -> dict:
    """Build the human-readable summary, with each section sorted by descending absolute value."""
    sections = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (-abs(row.value or 0), row.item)):
        decimals = (
            _ENGAGEMENT_DECIMALS
            if row.item.startswith("avg_engagement")
            else REPORT_DECIMALS
        )
        sections[row.section][row.item] = round_floats(row.value, decimals)
    return {
        **sections["overall"],
        "plan_churn": sections["plan_churn"],
        "segment_counts": {
            segment: int(count) for segment, count in sections["segment_count"].items()
        },
        "largest_gaps": sections["top_driver"],
        "patterns": sections["pattern"],
        "early_warnings": [
            exploration.EARLY_WARNING_RULES[feature][1]
            for feature in sections["warning"]
        ],
    }
