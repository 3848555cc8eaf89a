"""A stored copy of a live responses table, kept current without full reads.

Each extract reads only the rows changed since the extract before, and a little more for
changes that become readable late. The copy is kept in ranges of ids. An extract writes
the ranges with changes to a folder of its own and then adds one row to the log, which
says where every range lies and where the next extract starts. Until that row is written
nothing of the extract counts, so one that fails is simply run again.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions.expressions import wall_clock
from canvass.plans.incremental import RANGE_IDS
from canvass.sources.schemas import SCHEMAS

# How long after its time of change a row may become readable.
OVERLAP = timedelta(hours=1)
COLUMNS = SCHEMAS["responses"].fieldNames()
COPY_SCHEMA = T.StructType(
    [*SCHEMAS["responses"].fields, T.StructField("first_run", T.IntegerType()), T.StructField("changed_run", T.IntegerType())]
)
LOG_SCHEMA = (
    "run_number int, inserted bigint, updated bigint, stored_rows bigint, stored_submitted bigint, bookmark timestamp_ntz, "
    "ranges array<struct<id_range: bigint, run_number: int, stored: bigint, submitted: bigint>>"
)
COUNTS = ["run_number", "inserted", "updated", "stored_rows", "stored_submitted"]


class ResponseCopy:
    """The copy under ``path``, written by one extract at a time.

    ``path/ranges`` holds what each extract wrote and ``path/log`` one row per finished
    extract. Ranges that a later extract replaced stay, for readers that began before it.
    The driver handles one log entry per range of ``range_ids`` ids, never rows. Rows
    deleted from the live table stay in the copy.
    """

    def __init__(self, spark: SparkSession, path: str, overlap: timedelta = OVERLAP, range_ids: int = RANGE_IDS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.overlap = overlap
        self.range_ids = range_ids

    def log(self) -> DataFrame:
        """One row per finished extract."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def last(self) -> Row | None:
        """The log's row of the latest finished extract."""
        return self.log().orderBy(F.desc("run_number")).first()

    def _range_path(self, run_number: int, id_range: int | None = None) -> str:
        folder = f"{self.path}/ranges/run_number={run_number}"
        return folder if id_range is None else f"{folder}/id_range={id_range}"

    def _stored(self, ranges: list[Row]) -> DataFrame:
        paths = [self._range_path(r.run_number, r.id_range) for r in ranges]
        return self.spark.read.schema(COPY_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], COPY_SCHEMA)

    def read(self) -> DataFrame:
        """The responses as of the latest finished extract."""
        last = self.last()
        return self._stored(last.ranges if last else []).select(COLUMNS)

    def changes(self, live: DataFrame, bookmark: datetime | None) -> DataFrame:
        """The rows of the live table that an extract reads; a database applies the
        condition itself."""
        rows = live.select(COLUMNS)
        return rows if bookmark is None else rows.where(F.col("updated_at") > wall_clock(bookmark - self.overlap))

    def _merged(self, stored: DataFrame, changes: DataFrame, run_number: int) -> DataFrame:
        """One row per id: the live one, unless the stored one is newer. A live row equal to
        the stored one is no change."""
        row, no_row = F.struct(*COLUMNS), F.lit(None).cast(SCHEMAS["responses"])
        marked = stored.select("id", row.alias("old"), no_row.alias("new"), "first_run", "changed_run")
        none = F.lit(None).cast("int")
        marked = marked.union(changes.select("id", no_row, row, none, none))
        merged = marked.groupBy("id").agg(
            F.max("old").alias("old"), F.max_by("new", "new.updated_at").alias("new"),
            F.max("first_run").alias("first_run"), F.max("changed_run").alias("changed_run"),
        )
        newer = F.col("old").isNull() | ((F.col("new.updated_at") >= F.col("old.updated_at")) & ~F.col("new").eqNullSafe(F.col("old")))
        newer = F.col("new").isNotNull() & newer
        return merged.select(
            F.when(newer, F.col("new")).otherwise(F.col("old")).alias("row"),
            F.coalesce("first_run", F.lit(run_number)).alias("first_run"),
            F.when(newer, F.lit(run_number)).otherwise(F.col("changed_run")).alias("changed_run"),
        ).select("row.*", "first_run", "changed_run")

    def extract(self, live: DataFrame) -> Row:
        """Bring the copy up to date with ``live`` and return the new row of the log.

        The changed rows are read once and kept beside the ranges, so that all steps see the
        same state of a table that goes on changing.
        """
        last = self.last()
        run_number = last.run_number + 1 if last else 1
        known = {r.id_range: r for r in last.ranges} if last else {}
        id_range = F.floor(F.col("id") / self.range_ids).alias("id_range")
        read = f"{self.path}/changes/run_number={run_number}"
        self.changes(live, last.bookmark if last else None).where("id IS NOT NULL").write.mode("overwrite").parquet(read)
        changes = self.spark.read.schema(SCHEMAS["responses"]).parquet(read)
        touched = changes.groupBy(id_range).agg(F.max("updated_at").alias("latest")).collect()

        if touched:
            stored = self._stored([known[t.id_range] for t in touched if t.id_range in known])
            merged = self._merged(stored, changes, run_number).withColumn("id_range", id_range)
            written = self._range_path(run_number)
            merged.repartitionByRange("id_range", "id").write.mode("overwrite").partitionBy("id_range").parquet(written)
            new, changed = F.col("first_run") == run_number, F.col("changed_run") == run_number
            counts = self.spark.read.schema(merged.schema).parquet(written).groupBy("id_range").agg(
                F.count("id").alias("stored"), F.count("submitted_at").alias("submitted"),
                F.count_if(new).alias("inserted"), F.count_if(changed & ~new).alias("updated"),
            ).collect()
        else:
            counts = []
        place = Row("id_range", "run_number", "stored", "submitted")
        known |= {c.id_range: place(c.id_range, run_number, c.stored, c.submitted) for c in counts}
        entry = (
            run_number, sum(c.inserted for c in counts), sum(c.updated for c in counts),
            sum(r.stored for r in known.values()), sum(r.submitted for r in known.values()),
            max([t.latest for t in touched] + ([last.bookmark] if last and last.bookmark else []), default=None),
            [known[i] for i in sorted(known)],
        )
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return self.last()

    def history(self) -> DataFrame:
        """What each extract brought: ``run_number``, the ids new to the copy (``inserted``)
        and changed in it (``updated``), and its rows and submitted rows afterwards."""
        return self.log().select(COUNTS)
