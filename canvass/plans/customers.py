"""Reports for customers that own several organizations.

A customer's organizations are reported as one: in every table the customer takes the
organization's place, and the reports run on that. A response then counts with any
survey, segment and tag of its customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.joins import lookup_join
from canvass.operators.model import ORG
from canvass.plans.reports import REPORT_COLUMNS, segment_report
from canvass.sources.tables import SurveyTables

OWNED_TABLES = ("surveys", "segments", "filters", "responses")


def tables_by_customer(tables: SurveyTables, owners: DataFrame) -> SurveyTables:
    """The tables with ``organization_id`` replaced by the owning customer's id.

    ``owners`` has one row (organization_id, customer_id) per organization. Rows of
    organizations without owner, or without organization, get null and so match nothing.
    """
    owners = owners.select(ORG, "customer_id")

    def owned(name: str) -> DataFrame:
        table = tables.table(name)
        # There are no more organizations than surveys, segments or tags they need.
        joined = lookup_join(table, owners, ORG, "left", broadcast=tables.broadcastable("surveys"), salt_by="id")
        return joined.withColumn(ORG, F.col("customer_id")).select(table.columns)

    return tables.with_tables(**{name: owned(name) for name in OWNED_TABLES})


def customer_report(tables: SurveyTables, owners: DataFrame) -> DataFrame:
    """The segment report per customer: label-pair scores over all the customer's Scale
    cells, and ``customer_participation_rate`` over all its responses to the survey."""
    report = segment_report(tables_by_customer(tables, owners)).select(REPORT_COLUMNS).where(F.col(ORG).isNotNull())
    return report.withColumnsRenamed({ORG: "customer_id", "org_participation_rate": "customer_participation_rate"})
