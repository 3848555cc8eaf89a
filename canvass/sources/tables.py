"""The seven survey tables as one object, read from parquet or over JDBC."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from canvass.sources.load import read_source
from canvass.sources.schemas import DIMENSIONS, SCHEMAS, TABLE_NAMES

# Largest dimension (in rows) that joins may broadcast. Dimension rows are a few ids and
# a label, so a million rows stays well under the broadcast size limits; beyond it the
# joins switch to a salted shuffle join (see canvass.operators.joins).
BROADCAST_MAX_ROWS_CONF = "canvass.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
# Prompts may be long, so the texts of a broadcast dimension are bounded as well.
BROADCAST_MAX_TEXT_BYTES = 256 << 20
# Tag links that one task joins and groups at a time: with their responses some 200 MB.
LINKS_PER_TASK = 500_000


@dataclass
class SurveyTables:
    """The seven input tables, each a DataFrame with the declared schema."""

    questions: DataFrame
    survey_templates: DataFrame
    surveys: DataFrame
    segments: DataFrame
    filters: DataFrame
    responses: DataFrame
    filterships: DataFrame
    _rows: dict[str, int] = field(default_factory=dict, repr=False, compare=False)
    _text_bytes: dict[str, int] = field(default_factory=dict, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.responses.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def rows(self, name: str) -> int:
        """Exact row count of a table, counted once per object.

        The first request for a dimension counts all dimensions not yet counted in one
        job, which also adds up the bytes of their texts.
        """
        if name not in self._rows:
            names = [n for n in DIMENSIONS if n not in self._rows] if name in DIMENSIONS else [name]
            parts = [self.table(n).select(F.lit(n).alias("_table"), self._text_size(n).alias("_text")) for n in names]
            sizes = reduce(DataFrame.unionByName, parts).groupBy("_table").agg(F.count(F.lit(1)).alias("n"), F.sum("_text").alias("text"))
            counted = {r["_table"]: r for r in sizes.collect()}
            for n in names:
                self._rows[n] = counted[n].n if n in counted else 0
                self._text_bytes[n] = counted[n].text if n in counted else 0
        return self._rows[name]

    def _text_size(self, name: str) -> Column:
        """Bytes of a dimension row's texts."""
        texts = [f.name for f in self.table(name).schema.fields if isinstance(f.dataType, StringType)] if name in DIMENSIONS else []
        return sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(0)).cast("long")

    def broadcastable(self, name: str) -> bool:
        """True when the table's counted rows and the bytes of its texts allow
        broadcasting it (or a subset of it)."""
        if name not in DIMENSIONS:
            return False
        limit = int(
            self.spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS))
        )
        return self.rows(name) <= limit and self._text_bytes[name] <= BROADCAST_MAX_TEXT_BYTES

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """Deal rows that grow with the tag links over the tasks by key, LINKS_PER_TASK links
        to a task, so that a task's memory stays the same however many links there are.

        Where few links are stored, Spark's own choice keeps to that and is left alone.
        Both sides of a join must be dealt by the same keys.
        """
        tasks = math.ceil(self.rows("filterships") / LINKS_PER_TASK)
        return df if tasks <= self.spark.sparkContext.defaultParallelism else df.repartition(tasks, *keys)

    def with_tables(self, at_most: dict[str, int] | None = None, **frames: DataFrame) -> SurveyTables:
        """A copy with some tables replaced; counts of replaced tables are forgotten, unless
        ``at_most`` bounds them."""
        rows, text = ({k: v for k, v in sizes.items() if k not in frames} for sizes in (self._rows, self._text_bytes))
        rows |= at_most or {}
        return replace(self, _rows=rows, _text_bytes=text, **frames)

    def for_organizations(self, organization_ids: Iterable[int] | None) -> SurveyTables:
        """Restrict the tenant tables to some organizations (None keeps all).

        The predicate reaches the parquet scan or the JDBC query. Link rows carry no
        organization; the joins drop links whose response or tag is outside the set.
        """
        if organization_ids is None:
            return self
        ids = sorted({int(i) for i in organization_ids})
        keep = F.col("organization_id").isin(ids)
        return self.with_tables(
            surveys=self.surveys.where(keep),
            segments=self.segments.where(keep),
            filters=self.filters.where(keep),
            responses=self.responses.where(keep),
        )


def read_parquet_tables(spark: SparkSession, path: str) -> SurveyTables:
    """Read ``<path>/<table>.parquet`` for each table with its declared schema.

    Scans are lazy: a report reads only the tables and columns it uses.
    """
    frames = {
        name: spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")
        for name in TABLE_NAMES
    }
    return SurveyTables(**frames)


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    split: Iterable[str] = ("responses", "filterships"),
    organizations: Iterable[int] | None = None,
) -> SurveyTables:
    """Read the seven tables over JDBC and cast them to their declared schemas.

    The tables in ``split`` (the large ones) are read as ``num_partitions`` parallel
    range reads on their key column between its minimum and maximum; the others in one
    query. Timestamps are read as wall-clock TIMESTAMP_NTZ, and predicates on the
    result (tenant, link type) are pushed into the queries. With ``organizations``, the
    database returns only the tag links of those organizations' tags, and the tenant
    tables are restricted to them.
    """
    split = set(split)
    ids = None if organizations is None else sorted({int(i) for i in organizations})
    links_of = None
    if ids is not None:
        chosen = f"organization_id IN ({', '.join(map(str, ids))})" if ids else "1 = 0"
        links_of = f"(SELECT * FROM filterships WHERE filter_id IN (SELECT id FROM filters WHERE {chosen})) links"
    frames = {}
    for name in TABLE_NAMES:
        parts = num_partitions if name in split else 1
        df = read_source(spark, name, url, "jdbc", properties, parts, links_of if name == "filterships" else None)
        frames[name] = df.select(
            [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
        )
    return SurveyTables(**frames).for_organizations(ids)
