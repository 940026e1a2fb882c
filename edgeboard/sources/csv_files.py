"""CSV files with a header: the desk's exchange format for logs, boards and results.

Fields are double-quote quoted with quotes doubled inside, empty unquoted
fields are null, timestamps are ISO-8601 with offset and dates
``yyyy-MM-dd``. Text keeps leading and trailing blanks. Types come from a
declared schema, never from inference (ids such as ``007`` stay text if
declared text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}


# An empty field is null only if it isn't quoted, so the reader's mark for null is a
# character that text can't hold.
_READ = {**_COMMON, "nullValue": "\0"}


def read_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    """Read CSV file(s) whose columns are exactly those of ``schema``, in its order."""
    return spark.read.options(**_READ, mode="FAILFAST", multiLine=str(multi_line).lower(), enforceSchema="false").schema(schema).csv(path)


def read_named_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    """Read CSV file(s) whose columns may come in any order and number.

    The header says what each column is. Columns that ``schema`` declares get
    its type, others stay text, and absent ones are simply absent. All files of
    a folder must share one header. Without ``multi_line`` a large file is read
    by many tasks, and a field can't hold a line break.
    """
    declared = {f.name: f.dataType.simpleString() for f in spark.createDataFrame([], schema).schema}
    header = spark.read.options(**_READ).csv(path).columns
    named = ", ".join(f"`{name.replace('`', '``')}` {declared.get(name, 'string')}" for name in header)
    return read_csv(spark, path, named, multi_line)


def write_csv(frame: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write ``frame`` to a new folder of CSV parts at ``path``.

    With ``order_by`` the rows are range-partitioned and sorted on it, so the
    part files, read in name order, hold the rows in that order.
    """
    if order_by is not None:
        n = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        frame = frame.repartitionByRange(n, order_by).sortWithinPartitions(order_by)
    (
        frame.write.mode("errorifexists")
        .options(**_COMMON, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", emptyValue='""')
        .csv(path)
    )
