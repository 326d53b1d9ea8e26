"""Scans of the warehouse tables and the external feeds.

All readers take the location as an argument and apply the declared schema of
``loanwatch.schemas``; filters and column selections applied later reach the
Parquet or JDBC scan through Catalyst's pushdown.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwatch.functions.dates import add_months, as_month, month_from_key, months_apart
from loanwatch.operators.indicators import HOUSING_START
from loanwatch.schemas import INDICATORS, INPUT_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` with its declared schema."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class InputTables:
    """Lazily opened input tables of one warehouse folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def tables_at_close(tables: InputTables, as_of: date) -> InputTables:
    """The tables as they stood when the month ``as_of`` was closed.

    Of the snapshots, deliveries of months up to ``as_of`` that were loaded before the first day of the
    second month after it; of the other tables, what is dated up to the end of ``as_of``. Applications and
    their credit data are not dated by the loans' months and stay whole.
    """
    as_of, month = as_month(as_of), F.lit(as_month(as_of))
    seen = {
        "loan_snapshots": (F.col("month") <= month) & (F.col("loaded_at") < F.lit(add_months(as_of, 2)).cast("timestamp_ntz")),
        "bureau": F.col("record_date") <= F.last_day(month),
        "indicators": month_from_key("time") <= month,
        "housing": F.col("line_no") <= months_apart(HOUSING_START, as_of) + 1,
        **{name: F.col("month") <= month for name in ("exposure_history", "exposure_archive", "housing_revisions")},
    }
    return InputTables(tables.spark, tables.root, {name: getattr(tables, name).where(cond) for name, cond in seen.items()})


def inputs_version(spark: SparkSession, root: str) -> str:
    """A text that changes when any file of the input tables is added, removed or written again."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in INPUT_SCHEMAS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    marks = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    return "-".join(map(str, files.agg(F.count("*"), marks).first()))


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel JDBC scan of a warehouse table.

    Column names come in lower case, whatever the database returns.
    With ``partition_column`` the scan is split into ``num_partitions`` range
    queries, so that a large table is not pulled through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    rows = reader.load()
    return rows.toDF(*[c.lower() for c in rows.columns])


def read_indicator_csv(spark: SparkSession, path: str, encoding: str = "x-windows-949") -> DataFrame:
    """Read the macro-indicator CSV export with every column as text.

    The export is CP949 encoded; Java names that table ``x-windows-949``.
    Spark accepts such charsets only with ``spark.sql.legacy.javaCharsets``.
    """
    if encoding.lower() not in ("utf-8", "utf8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return (spark.read.schema(INDICATORS).option("header", "true")
            .option("encoding", encoding).csv(path))


def read_indicator_feed(spark: SparkSession, path: str, encoding: str = "x-windows-949") -> DataFrame:
    """Every data line of the delivered feed: its ``line``, the feed's columns as text, and ``reason``.

    ``reason`` is ``fields`` where a line does not have one field for each column, which leaves the columns
    NULL, else ``time`` where the month is not ``yyyymm``, else NULL. Values are kept as written: spaces,
    separators, and the difference between a missing (``,,``) and an empty (``""``) text.
    """
    if encoding.lower() not in ("utf-8", "utf8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    broken, names = "_broken", INDICATORS.names
    one_field = {"encoding": encoding, "sep": "\1", "quote": ""}  # the text reader knows no encodings
    lines = spark.read.schema("line string").options(**one_field).csv(path).select(F.regexp_replace("line", "\r$", "").alias("line"))
    schema = ", ".join([*(f"`{n}` string" for n in names), f"`{broken}` string"])
    options = {"columnNameOfCorruptRecord": broken, "nullValue": "\0", "emptyValue": "", "escape": '"', "maxCharsPerColumn": "-1"}
    read = lines.where(F.col("line") != ",".join(names)).withColumn("row", F.from_csv("line", F.lit(schema), options))
    whole = F.col(f"row.{broken}").isNull()
    reason = F.when(~whole, "fields").when(~F.coalesce(F.col("row.time"), F.lit("")).rlike("^[0-9]{4}(0[1-9]|1[0-2])$"), "time")
    return read.select("line", *[F.when(whole, F.col(f"row.{n}")).alias(n) for n in names], reason.alias("reason"))


def read_series_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an undated text series, one value per line.

    Returns the ``housing`` layout: ``line_no`` from 1 in file order and the
    raw ``line``. The file is read whole, so line numbers follow file order
    without a sort; a final line break does not add an empty line.
    """
    text = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.regexp_replace("value", "\r", ""), "\n$", "")
    lines = text.select(F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("int").alias("line_no"), "line")
