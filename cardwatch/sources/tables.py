"""Readers for the stored tables and the two daily extracts.

Extracts are read by column name with fixed types, never inferred, so long
numeric ids keep their leading zeros and digits. The batch date of a row is
taken from the date token in the name of the file it came in.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import token_date
from cardwatch.schemas import (
    BLACKLIST_EXTRACT_SCHEMA,
    BLACKLIST_PREFIX,
    TRANSACTION_EXTRACT_SCHEMA,
    TRANSACTIONS_PREFIX,
)
from cardwatch.sources.files import names_in, path_exists


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_token_date(source_file: str | Column, prefix: str) -> Column:
    """Batch date read from the ``DDMMYYYY`` token after ``prefix`` in a file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return token_date(F.regexp_extract(c, prefix + "([0-9]{8})", 1))


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Operation extract rows with the fixed schema and the file's batch date.

    Columns are picked by name and cast to their fixed types; values pass
    unchanged otherwise. ``batch_date`` is the date in ``source_file``.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTION_EXTRACT_SCHEMA.fields]
    return raw.select(file_token_date("source_file", TRANSACTIONS_PREFIX).alias("batch_date"), *cols)


def typed_blacklist(raw: DataFrame) -> DataFrame:
    """Blacklist extract rows with the fixed schema and the file's batch date."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in BLACKLIST_EXTRACT_SCHEMA.fields]
    return raw.select(file_token_date("source_file", BLACKLIST_PREFIX).alias("batch_date"), *cols)


#: So many folders can one task write side by side, without sorting its rows by folder first.
_OPEN_FOLDERS = 100
#: Bytes of a table that one task reads at a time where only a small part of it is wanted.
_PIECE = 16 * 1024 * 1024


#: Settings changed at the moment: how many blocks want each, and its value before.
_held: dict[str, list] = {}
_changing = threading.Lock()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Changes a session setting until the last block that wants it, on any thread, has ended."""
    with _changing:
        _held.setdefault(name, [0, spark.conf.get(name)])[0] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _changing:
            _held[name][0] -= 1
            if not _held[name][0]:
                spark.conf.set(name, _held.pop(name)[1])


@contextmanager
def read_in_small_pieces(spark: SparkSession) -> Iterator[None]:
    """Scans in this block give each task little of a table.

    The rows of one day often lie side by side. In pieces of the usual size a
    few tasks would get all of them, and the others none.
    """
    with _setting(spark, "spark.sql.files.maxPartitionBytes", str(_PIECE)):
        yield


@contextmanager
def folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this block keep a file open per folder.

    Otherwise Spark sorts each task's whole rows by folder, which spills where
    a task reads more than its memory holds. Tasks with more folders still sort.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    with _setting(spark, name, str(max(_OPEN_FOLDERS, int(spark.conf.get(name))))):
        yield


def write_staged(rows: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Writes typed extract rows partitioned by ``batch_date``.

    Dynamic partition overwrite replaces only the days present in ``rows``,
    so re-staging a day replaces that day and leaves the others alone.
    ``rows_per_file`` limits the rows of a file; 0 sets no limit.
    """
    with folders_side_by_side(rows.sparkSession):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", rows_per_file)
            .partitionBy("batch_date")
            .parquet(path)
        )


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """The completely written versions of a replaced table, oldest first."""
    return [n for n in names_in(spark, folder) if path_exists(spark, f"{folder}/{n}/_SUCCESS")]


def replace_table(rows: DataFrame, folder: str) -> None:
    """Makes ``rows`` the content of the table in ``folder``.

    They become its newest version once all are written, so a reader never
    meets half a table, and one that has begun keeps the version it began with.
    """
    before = _versions(rows.sparkSession, folder)
    number = int(before[-1].split("-")[0]) + 1 if before else 0
    rows.write.parquet(f"{folder}/{number:08d}-{uuid.uuid4().hex}")


def read_replaced(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table in ``folder`` as it was last replaced; empty if it never was."""
    versions = _versions(spark, folder)
    return spark.read.schema(schema).parquet(f"{folder}/{versions[-1]}") if versions else spark.createDataFrame([], schema)
