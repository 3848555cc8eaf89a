"""Load the seven survey tables into a typed, validated parquet snapshot.

Each table is read from parquet, CSV or a JDBC database, checked against its declared
columns (a missing column fails the job), and every value is cast to its declared
type. A row is rejected when its key (the first column) is null or when a non-null
value cannot be read as the declared type; rejected rows go to a quarantine table with
the reason and their raw values as text. All other rows, repeats and dangling
references included, are written unchanged. The reports then read the snapshot with
``read_parquet_tables(spark, snapshot_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.session import materialise, new_run_folder
from canvass.sources.schemas import SCHEMAS, SPLIT_COLUMN, TABLE_NAMES


class MissingColumnError(ValueError):
    """A source table lacks a declared column."""


def read_source(
    spark: SparkSession,
    name: str,
    source: str,
    fmt: str = "parquet",
    jdbc_properties: dict[str, str] | None = None,
    jdbc_partitions: int = 8,
    jdbc_relation: str | None = None,
) -> DataFrame:
    """Read one table as stored (no casts). ``source`` is a folder holding
    ``<name>.parquet`` / ``<name>.csv`` files, or a JDBC URL.

    JDBC reads of large tables are split into ``jdbc_partitions`` range reads on the
    key column, between its minimum and maximum. ``jdbc_relation`` is a subquery to read
    in place of the whole table. CSV texts may hold quotes, commas and line ends, quoted
    the way the report files are.
    """
    if fmt == "parquet":
        return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    if fmt == "csv":
        return (
            spark.read.option("header", "true")
            .option("inferSchema", "false")
            .option("encoding", "UTF-8")
            .option("escape", '"')
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(f"{source.rstrip('/')}/{name}.csv")
        )
    if fmt == "jdbc":
        props = {"preferTimestampNTZ": "true", **(jdbc_properties or {})}
        key, relation = SPLIT_COLUMN[name], jdbc_relation or name
        bounds = (
            spark.read.options(**props)
            .jdbc(source, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {relation}) b")
            .first()
        )
        if bounds is None or bounds[0] is None or jdbc_partitions <= 1:
            return spark.read.options(**props).jdbc(source, relation)
        return spark.read.options(**props).jdbc(
            source, relation, column=key, lowerBound=int(bounds[0]),
            upperBound=int(bounds[1]) + 1, numPartitions=jdbc_partitions,
        )
    raise ValueError(f"unknown format {fmt!r}")


def validate(raw: DataFrame, name: str) -> DataFrame:
    """Cast ``raw`` to the declared schema and mark each row.

    Returns the declared columns plus ``_reason`` (null for good rows) and ``_raw``
    (the row's values as text, for the quarantine). Raises ``MissingColumnError`` when
    a declared column is absent.
    """
    schema = SCHEMAS[name]
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing column(s) {', '.join(missing)}")
    typed, reasons = [], []
    key = schema.fields[0].name
    for f in schema.fields:
        src = F.col(present[f.name.lower()])
        cast = src.try_cast(f.dataType)
        typed.append(cast.alias(f.name))
        reasons.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"unreadable {f.name}")))
    reason = F.coalesce(
        F.when(F.col(present[key.lower()]).isNull(), F.lit(f"null {key}")), *reasons
    )
    raw_text = F.to_json(F.struct(*[F.col(present[f.name.lower()]).cast("string").alias(f.name) for f in schema.fields]))
    return raw.select(*typed, reason.alias("_reason"), raw_text.alias("_raw"))


def survey_tables_load(
    spark: SparkSession,
    source: str,
    snapshot_dir: str,
    fmt: str = "parquet",
    jdbc_properties: dict[str, str] | None = None,
    jdbc_partitions: int = 8,
) -> DataFrame:
    """Load all seven tables into ``snapshot_dir/<name>.parquet`` and quarantine rejected
    rows in ``snapshot_dir/_rejected/<name>.parquet``.

    Returns one row per table: table_name, rows_read, rows_written, rows_rejected,
    counted from the written files.
    """
    out = snapshot_dir.rstrip("/")
    counts = None
    for name in TABLE_NAMES:
        raw = read_source(spark, name, source, fmt, jdbc_properties, jdbc_partitions)
        # The source is read once; both outputs come from the same staged rows.
        checked = materialise(validate(raw, name), "load")
        good = checked.where(F.col("_reason").isNull()).drop("_reason", "_raw")
        bad = checked.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.col("_raw").alias("raw_values")
        )
        good.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        bad.write.mode("errorifexists").parquet(f"{out}/_rejected/{name}.parquet")
        written = spark.read.parquet(f"{out}/{name}.parquet").select(F.lit(1).alias("w"), F.lit(0).alias("r"))
        rejected = spark.read.parquet(f"{out}/_rejected/{name}.parquet").select(F.lit(0).alias("w"), F.lit(1).alias("r"))
        row = written.unionByName(rejected).agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.sum("w").cast("long").alias("rows_written"),
            F.sum("r").cast("long").alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_rejected")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def run_survey_tables_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the parquet tables under ``path`` into a new snapshot folder."""
    return survey_tables_load(spark, path, new_run_folder(spark, "snapshot"))


# Reference SQL (DuckDB) for the tests: counts of a load of well-typed parquet tables,
# where only rows with a null key are rejected.
SURVEY_TABLES_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, "
    f"CAST(COUNT({SPLIT_COLUMN[name]}) AS BIGINT) AS rows_written, "
    f"CAST(COUNT(*) - COUNT({SPLIT_COLUMN[name]}) AS BIGINT) AS rows_rejected FROM {name}"
    for name in TABLE_NAMES
)
