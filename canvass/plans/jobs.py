"""Report jobs that write files: the weekly run for one organization and the export of
every organization.

Each report is materialised once as a parquet table in a fresh folder under the shared
checkpoint root; the CSV files, the manifest and the returned frame are then read from
that copy, so the plan runs once and a lost executor does not force a rerun of the
whole lineage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.expressions import BOOLEAN_VALUES, SCALE_VALUES
from canvass.operators.histograms import shares_of
from canvass.plans.customers import tables_by_customer
from canvass.plans.distributions import (
    BOOLEAN_ANSWER_COUNTS_SQL,
    BOOLEAN_ANSWER_SHARES_SQL,
    SCALE_ANSWER_COUNTS_SQL,
    SCALE_ANSWER_SHARES_SQL,
    answers_of_all_kinds,
    counts_of_kind,
)
from canvass.plans.reports import SEGMENT_REPORT_SQL, segment_report
from canvass.session import checkpoint_root, materialise
from canvass.sinks.csv_reports import (
    DISTRIBUTION_FILES,
    REPORT_ORDER,
    clear_organizations,
    csv_line,
    distribution_file_columns,
    distribution_file_frame,
    folders_of,
    replace_file_sets,
    report_file_columns,
    report_file_frame,
    write_csv,
    write_partitioned_by_organization,
)
from canvass.sources.tables import SurveyTables, read_parquet_tables

ORG = "organization_id"
DEFAULT_ORGANIZATION = 10007

EXPORT_REPORTS = ("segment_report", "boolean_counts", "boolean_shares", "scale_counts", "scale_shares")


def _materialise(df: DataFrame) -> DataFrame:
    return materialise(df, "report_tables")


def _distributions(tables: SurveyTables, organizations) -> dict[str, DataFrame]:
    """Counts and shares of both kinds, all from one materialised table."""
    out = {}
    answers = _materialise(answers_of_all_kinds(tables, organizations))
    for kind in ("boolean", "scale"):
        counts = counts_of_kind(answers, kind)
        values = BOOLEAN_VALUES if kind == "boolean" else SCALE_VALUES
        out[f"{kind}_counts"] = counts.drop("total")
        out[f"{kind}_shares"] = shares_of(counts, values, [ORG, "survey_id", "survey_day"])
    return out


def organization_report_run(
    tables: SurveyTables, organization_id: int, out_dir: str, zero_division: str = "inf"
) -> DataFrame:
    """Write one organization's weekly files and return its segment report rows.

    Files (each a CSV folder holding one file, replaced on every run):
    ``report.csv`` with display headers, and ``boolean_score.csv``,
    ``boolean_pct.csv``, ``scale_score.csv``, ``scale_pct.csv`` with the survey day,
    one column per answer value and the null bucket. An organization with no tags
    gets a header-only report.
    """
    out = out_dir.rstrip("/")
    orgs = [organization_id]
    report = _materialise(segment_report(tables, orgs, zero_division))
    write_csv(report_file_frame(report), f"{out}/report.csv")
    frames = _distributions(tables, orgs)
    for name, kind, measure in DISTRIBUTION_FILES:
        frame = frames[f"{kind}_{'counts' if measure == 'count' else 'shares'}"]
        write_csv(distribution_file_frame(frame, kind, measure), f"{out}/{name}.csv")
    return report


def run_organization_report_run(spark: SparkSession, path: str) -> DataFrame:
    """The weekly run for the default organization, written under the checkpoint root."""
    out = f"{checkpoint_root(spark)}/canvass/reports/organization_{DEFAULT_ORGANIZATION}"
    return organization_report_run(read_parquet_tables(spark, path), DEFAULT_ORGANIZATION, out)


def all_organizations_export(
    tables: SurveyTables,
    out_dir: str,
    organizations: Iterable[int] | None = None,
    reports: Iterable[str] = EXPORT_REPORTS,
) -> DataFrame:
    """Write the five reports for every organization (or the given ones) as CSV under
    ``out_dir/<report>/organization_id=<id>/`` and return the manifest: one row per
    organization and report with the number of data rows written.

    Only the organizations written are replaced; the others' folders stay as they
    were. An organization asked for by id that has no rows gets files with only a header.
    """
    out = out_dir.rstrip("/")
    wanted = list(reports)
    organizations = None if organizations is None else list(organizations)
    frames = _distributions(tables, organizations) if set(wanted) - {"segment_report"} else {}
    if "segment_report" in wanted:
        frames["segment_report"] = _materialise(segment_report(tables, organizations))
    manifest = None
    for name in wanted:
        done = frames[name]
        order = REPORT_ORDER if name == "segment_report" else ["survey_id"]
        write_partitioned_by_organization(done, f"{out}/{name}", order)
        if organizations is not None:
            clear_organizations(done, f"{out}/{name}", organizations)
        counts = done.groupBy(ORG).agg(F.count(F.lit(1)).alias("rows_written")).select(
            ORG, F.lit(name).alias("report"), "rows_written"
        )
        manifest = counts if manifest is None else manifest.unionByName(counts)
    return manifest


def run_all_organizations_export(spark: SparkSession, path: str) -> DataFrame:
    """Export every organization under the checkpoint root's export folder."""
    out = f"{checkpoint_root(spark)}/canvass/exports/all_organizations"
    return all_organizations_export(read_parquet_tables(spark, path), out)


def customer_deliveries(tables: SurveyTables, customers: DataFrame, owners: DataFrame, out_dir: str) -> DataFrame:
    """Write the five report files of every customer and return what was written:
    ``customer_id``, ``report`` and ``rows_written``, five rows per customer.

    ``customers`` has a ``customer_id`` per row, ``owners`` the ``customer_id`` of each
    ``organization_id``. The files, ``out_dir/customer_id=<id>/report=<name>/part-*``, are
    CSV with the columns of the weekly files. One without rows holds its header only. All
    are replaced together once the last is complete. A customer of an earlier run who is
    no longer among ``customers`` keeps files with only a header.
    """
    spark = tables.spark
    owned = tables_by_customer(tables, owners)
    frames = _distributions(owned, None)
    frames["segment_report"] = _materialise(segment_report(owned))
    shown = {"segment_report": report_file_columns()}
    for kind in ("boolean", "scale"):
        shown |= {f"{kind}_{measure}s": distribution_file_columns(kind, measure) for measure in ("count", "share")}

    # A header is a line without ids, so it is sorted before all others.
    none = [F.lit(None).cast("bigint").alias(c) for c in REPORT_ORDER]
    headers = F.array(*(F.struct(F.lit(name).alias("report"), F.lit(",".join(frames[name].select(columns).columns)).alias("line")) for name, columns in shown.items()))
    wanted = customers.select(F.col("customer_id").cast("bigint")).distinct()
    out = out_dir.rstrip("/")
    earlier = spark.createDataFrame([(int(i),) for i in folders_of(spark, out, "customer_id")], "customer_id bigint")
    lines = wanted.union(earlier).distinct().select("customer_id", F.inline(headers)).select("customer_id", "report", *none, "line")
    for name, columns in shown.items():
        ids = [F.col(c) if c in frames[name].columns else F.lit(None).cast("bigint").alias(c) for c in REPORT_ORDER]
        rows = frames[name].where(F.col(ORG).isNotNull())
        lines = lines.union(rows.select(F.col(ORG), F.lit(name), *ids, csv_line(*columns)))
    lines = _materialise(lines)
    replace_file_sets(lines, out, ["customer_id", "report"], REPORT_ORDER)
    written = lines.groupBy("customer_id", "report").agg((F.count("line") - 1).alias("rows_written"))
    return written.join(wanted, "customer_id", "left_semi")


# Reference SQL (DuckDB) for the tests: the rows the jobs return.

def _jobs_sql():
    one = f"SELECT * FROM ({SEGMENT_REPORT_SQL}) r WHERE organization_id = {DEFAULT_ORGANIZATION}"
    parts = [
        ("segment_report", SEGMENT_REPORT_SQL),
        ("boolean_counts", BOOLEAN_ANSWER_COUNTS_SQL),
        ("boolean_shares", BOOLEAN_ANSWER_SHARES_SQL),
        ("scale_counts", SCALE_ANSWER_COUNTS_SQL),
        ("scale_shares", SCALE_ANSWER_SHARES_SQL),
    ]
    manifest = "\nUNION ALL\n".join(
        f"SELECT organization_id, '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS rows_written "
        f"FROM ({sql}) x GROUP BY organization_id"
        for name, sql in parts
    )
    return one, manifest


ORGANIZATION_REPORT_RUN_SQL, ALL_ORGANIZATIONS_EXPORT_SQL = _jobs_sql()
