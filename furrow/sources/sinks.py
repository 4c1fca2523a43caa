"""Table writers: versioned month tables with appends, whole replacements and range reloads; dry runs; report exports."""

from __future__ import annotations

import datetime
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.specs import conform
from furrow.sources.tables import Tables

SAVE_MODES = ("append", "replace")
PARTITION_COL = "price_month"


def run_token() -> str:
    """A fresh name for the folders one run writes, so runs never share or clear each other's output."""
    return uuid.uuid4().hex[:12]


class Written(NamedTuple):
    """What a write to a table did: rows written, those of them without a date, and the dates they span."""

    rows: int = 0
    undated: int = 0
    first: datetime.date | None = None
    last: datetime.date | None = None
    clipped: int = 0


class MonthTable:
    """A table in month folders, of which each write makes a new version.

    Every version is a short list of month folders.  A write puts its rows into folders of its own and then adds the new
    list, in one step; until then readers see the table as it was, also when the write breaks off.  Months that a write
    doesn't touch are listed again, not copied.  ``schema`` is written ``"name type, ..."``; ``date_col`` gives the month.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, date_col: str = "price_date"):
        self.spark, self.path, self.schema, self.date_col = spark, path.rstrip("/"), schema, date_col

    def _hadoop(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._hadoop(path)
        return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []

    def _version(self) -> tuple[int, list[str]]:
        """The number of the current version, and its folders as ``<write>/price_month=<month>``."""
        names = [n for n in self._children(f"{self.path}/versions") if n.isdigit()]
        if not names:
            return 0, []
        return int(names[-1]), [r[0] for r in self.spark.read.text(f"{self.path}/versions/{names[-1]}").collect() if r[0]]

    def _publish(self, number: int, folders: list[str]) -> None:
        draft = f"{self.path}/drafts/{run_token()}"
        self.spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1).write.text(draft)
        fs, source = self._hadoop(draft)
        _, target = self._hadoop(f"{self.path}/versions/{number:09d}")
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise RuntimeError(f"{self.path} was changed by another write; nothing was changed by this one")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The rows of the current version."""
        return self._read(self._version()[1])

    def _write(self, rows: DataFrame) -> tuple[Written, list[str]]:
        """Write rows by month, list the new folders and count what is in them.

        Rows are dealt by month first, large months over several tasks, so a task sorts no more than its share and writes few files.
        """
        folder, day = run_token(), F.col(self.date_col)
        (conform(rows, self.schema).withColumn(PARTITION_COL, F.trunc(day, "month")).hint("rebalance", PARTITION_COL)
         .sortWithinPartitions(PARTITION_COL).write.partitionBy(PARTITION_COL).parquet(f"{self.path}/{folder}"))
        new = [f"{folder}/{n}" for n in self._children(f"{self.path}/{folder}") if n.startswith(PARTITION_COL)]
        counts = F.count("*").alias("rows"), F.count_if(day.isNull()).alias("undated"), F.min(day).alias("first"), F.max(day).alias("last")
        return Written(**self._read(new).agg(*counts).first().asDict()), new

    def save(self, batch: DataFrame, mode: str = "append") -> Written:
        """Append a batch, or replace the whole table by it; an empty batch changes nothing, in either mode."""
        if mode not in SAVE_MODES:
            raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
        number, old = self._version()
        written, new = self._write(batch)
        if written.rows:
            self._publish(number + 1, (old if mode == "append" else []) + new)
        return written

    def reload(self, batch: DataFrame, start, end) -> Written:
        """Replace all rows dated from start to end, both included, by those of the batch.

        Old rows go also where the batch has nothing for their item or market; rows without a date stay.  Rows of the
        batch outside the range are left out and counted (clipped).  A batch without rows in the range changes nothing.
        """
        if str(start) > str(end):
            raise ValueError(f"reversed range: {start} > {end}")
        low, high = (F.lit(str(d)).cast("date") for d in (start, end))
        inside = F.coalesce(F.col(self.date_col).between(low, high), F.lit(False))
        number, old = self._version()
        written, new = self._write(batch.where(inside))
        written = written._replace(clipped=batch.where(~inside).count())
        if not written.rows:
            return written
        touched = [f for f in old if str(start)[:7] <= f.rsplit("=", 1)[1][:7] <= str(end)[:7]]
        kept = self._write(self._read(touched).where(~inside))[1] if touched else []
        self._publish(number + 1, [f for f in old if f not in touched] + kept + new)
        return written


# Reference SQL (DuckDB dialect): rows a reload of 2026-01-01..2026-03-31 would replace, per table.
RANGE_PREVIEW_SQL = """
SELECT 'price_obs' AS table_name, count(*)::BIGINT AS rows_in_range FROM price_obs
WHERE price_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
UNION ALL
SELECT 'shipment', count(*)::BIGINT FROM shipment WHERE price_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
UNION ALL
SELECT 'signal_log', count(*)::BIGINT FROM signal_log WHERE price_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
"""

def preview_range(tables: Tables, names: list[str], start: str, end: str, date_col: str = "price_date") -> DataFrame:
    """Rows each table would lose in a reload of [start, end]; absent tables count 0.  Writes nothing."""
    spark = tables.spark
    rows = []
    for name in names:
        if tables.exists(name):
            df = tables.read(name)
            n = df.filter(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))).count()
        else:
            n = 0
        rows.append((name, int(n)))
    return spark.createDataFrame(rows, "table_name string, rows_in_range bigint")


def export_reports(signals: DataFrame, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write signals as CSV with a header and each report as JSON records; one row per file written."""
    spark = signals.sparkSession
    out = []
    signals.write.option("header", True).csv(f"{out_dir}/latest_signals.csv")
    out.append(("latest_signals.csv", spark.read.option("header", True).csv(f"{out_dir}/latest_signals.csv").count()))
    for name, df in reports.items():
        df.write.json(f"{out_dir}/{name}.json")
        out.append((f"{name}.json", spark.read.json(f"{out_dir}/{name}.json").count()))
    return spark.createDataFrame(out, "file_name string, rows bigint")
