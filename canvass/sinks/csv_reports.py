"""CSV report files: the weekly five-file set for one organization, and the export of
all organizations into per-organization folders.

Text is written as UTF-8 with leading and trailing spaces kept, quotes doubled and
nulls blank. Doubles are printed by Spark (``Infinity``, ``1.0E-4``), so consumers
should parse values rather than compare bytes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.expressions import BOOLEAN_VALUES, SCALE_VALUES

ORG = "organization_id"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Display headers of the weekly report file, in column order.
REPORT_HEADERS = [
    ("prompt", "Question"),
    ("survey_day", "Date Asked"),
    ("filter_label", "Filter"),
    ("segment_label", "Segment"),
    ("avg_score_segment_filter", "Avg Score by Segment&Filter"),
    ("participation_rate", "Participation rate"),
    ("org_participation_rate", "Org Avg Participation Rate"),
]
REPORT_ORDER = ["survey_id", "filter_id", "segment_id"]

# The four distribution files of the weekly set: (file name, kind, counts or shares).
DISTRIBUTION_FILES = [
    ("boolean_score", "boolean", "count"),
    ("boolean_pct", "boolean", "share"),
    ("scale_score", "scale", "count"),
    ("scale_pct", "scale", "share"),
]


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def report_file_columns() -> list[Column]:
    """The columns of the weekly report file under their display headers."""
    return [F.col(c).alias(h) for c, h in REPORT_HEADERS]


def distribution_file_columns(kind: str, measure: str) -> list[Column]:
    """The columns of a distribution file: date, one per value, and ``nan`` for none."""
    values = BOOLEAN_VALUES if kind == "boolean" else SCALE_VALUES
    shown = [F.col(f"{measure}_{v}").alias(str(v)) for v in values]
    return [F.col("survey_day").alias("date"), *shown, F.col(f"{measure}_null").alias("nan")]


def report_file_frame(report: DataFrame) -> DataFrame:
    """The segment report as the weekly file shows it: display headers, ordered by
    survey, tag and segment id in one partition (one organization's aggregated cells)."""
    ordered = report.repartition(1).sortWithinPartitions(*REPORT_ORDER)
    return ordered.select(report_file_columns())


def distribution_file_frame(df: DataFrame, kind: str, measure: str) -> DataFrame:
    """A distribution as the weekly file shows it: date, one column per value, then the
    null bucket named ``nan``, ordered by survey id in one partition."""
    return df.repartition(1).sortWithinPartitions("survey_id").select(distribution_file_columns(kind, measure))


def write_partitioned_by_organization(df: DataFrame, path: str, order: list[str]) -> None:
    """Write ``df`` as CSV under ``path/organization_id=<id>/``, rows sorted within each
    file by ``order``; only the organizations present in ``df`` are replaced (dynamic
    partition overwrite).

    Rows are range-partitioned on (organization, order): small organizations share a
    task and get one file, while a very large organization is split over several tasks,
    each writing one sorted file of a contiguous key range.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (
            df.repartitionByRange(ORG, *order)
            .sortWithinPartitions(ORG, *order)
            .write.mode("overwrite")
            .partitionBy(ORG)
            .options(**CSV_OPTIONS)
            .csv(path)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def csv_line(*columns: Column) -> Column:
    """The columns of a row as one line of a CSV file."""
    return F.to_csv(F.struct(*columns), {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding")})


def replace_file_sets(lines: DataFrame, path: str, keys: list[str], order: list[str]) -> None:
    """Write the column ``line`` as text, one file in the folder of each set of ``keys``,
    and replace all those folders together.

    Spark writes the files aside and moves them into place when all are complete, so a run
    that fails leaves the earlier files as they were. ``order`` sorts the lines of a file,
    nulls first.
    """
    files = lines.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "line")
    files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).text(path)


def folders_of(spark: SparkSession, path: str, key: str) -> list[str]:
    """The values of ``key`` among the folders ``<key>=<value>`` of ``path``, if any."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return [n.removeprefix(f"{key}=") for n in names if n.startswith(f"{key}=")]


def clear_organizations(df: DataFrame, path: str, organizations: Iterable[int]) -> None:
    """Leave a file with only the header in the folders of the given organizations that
    have no row in ``df``, so that none keeps the rows of an earlier run."""
    present = {r[0] for r in df.where(F.col(ORG).isin(list(organizations))).select(ORG).distinct().collect()}
    for organization in sorted(set(organizations) - present):
        write_csv(df.drop(ORG).limit(0).repartition(1), f"{path}/{ORG}={organization}")
