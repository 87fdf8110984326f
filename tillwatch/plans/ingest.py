"""Ingest the raw export into bronze and transform it into silver, as a full refresh or an incremental load.

A payment's ``txn_id`` combines its file number and line number. Each file is numbered once, in a log that is stored
next to bronze and survives overwrites, so ids are stable across later loads, reloads and streaming batches.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillwatch.operators.features import to_silver
from tillwatch.operators.quality import validate_lines
from tillwatch.schema import PAYMENT_COLUMNS, require_columns
from tillwatch.sources.csv_export import list_csv_files, parse_lines, read_csv_lines
from tillwatch.sources.files import FileNameLog, make_folder
from tillwatch.sources.scratch import stage
from tillwatch.sources.silver import add_load, write_silver
from tillwatch.sources.tables import local_table, replace_table, write_partitioned

# The lower bits of a txn_id hold the line number, which leaves room for 134 million files.
LINE_BITS = 36

_QUARANTINE_COLUMNS = (
    "file_name",
    "line_no",
    "line_text",
    "cells",
    "reason",
    "bad_column",
)


def load_bronze(spark: SparkSession, csv_path: str, bronze_path: str) -> DataFrame:
    """Overwrite bronze with the permissively parsed CSV files and return the written table."""
    names = list_csv_files(spark, csv_path)
    return _replace_bronze(
        parse_lines(read_csv_lines(spark, csv_path)), names, bronze_path
    )


def load_checked_bronze(
    lines: DataFrame, bronze_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite bronze with the valid lines and the quarantine table with the rest, and return the latter."""
    is_invalid = col("reason").isNotNull()
    validated = stage(
        validate_lines(lines).withColumn(
            "line_text", when(is_invalid, col("line_text"))
        )
    )
    _replace_bronze(validated.filter(~is_invalid), _file_names(validated), bronze_path)
    return replace_table(
        validated.filter(is_invalid).select(*_QUARANTINE_COLUMNS), quarantine_path
    )


def build_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, files: int | None = None
) -> DataFrame:
    """Rebuild silver from bronze and return the written table. ``files`` caps the number of files per day."""
    bronze = require_columns(
        spark.read.parquet(bronze_path), "txn_id", *PAYMENT_COLUMNS, source=bronze_path
    )
    return write_silver(to_silver(bronze), silver_path, files)


def append_export(
    spark: SparkSession, csv_path: str, bronze_path: str, silver_path: str
) -> list[str]:
    """Append export files that have not been loaded yet to bronze and silver, and return their names.

    Existing rows and corrections merged into silver are preserved. An interrupted load is retried in full.
    """
    make_folder(spark, silver_path)
    new_files = _loaded_files_log(spark, bronze_path).unseen(
        list_csv_files(spark, csv_path)
    )
    if new_files:
        _append_load(
            read_csv_lines(spark, csv_path, only=new_files),
            new_files,
            bronze_path,
            silver_path,
        )
    return new_files


def append_lines(lines: DataFrame, bronze_path: str, silver_path: str) -> None:
    """Like ``append_export``, but takes materialized ``file_name, line_no, line_text`` rows of complete files."""
    if new_files := _loaded_files_log(lines.sparkSession, bronze_path).unseen(
        _file_names(lines)
    ):
        _append_load(lines, new_files, bronze_path, silver_path)


def _loaded_files_log(spark: SparkSession, bronze_path: str) -> FileNameLog:
    """Return the log of the files in each completed load."""
    return FileNameLog(spark, f"{bronze_path}/_loads")


def _file_names(lines: DataFrame) -> list[str]:
    return sorted(
        row.file_name for row in lines.select("file_name").distinct().collect()
    )


def _replace_bronze(parsed: DataFrame, names: list[str], bronze_path: str) -> DataFrame:
    spark = parsed.sparkSession
    bronze = _with_ids_and_lineage(parsed, names, bronze_path).withColumn(
        "load_no", lit(1)
    )
    write_partitioned(bronze, bronze_path, "load_no", rebalance=False)
    if not spark.read.schema(bronze.schema).parquet(bronze_path).inputFiles():
        # Write an empty file so that downstream readers can infer the schema.
        replace_table(bronze.drop("load_no").limit(0), f"{bronze_path}/load_no=1")
    _loaded_files_log(spark, bronze_path).append(names)
    return spark.read.schema(bronze.schema).parquet(bronze_path)


def _append_load(
    lines: DataFrame, names: list[str], bronze_path: str, silver_path: str
) -> None:
    load_log = _loaded_files_log(lines.sparkSession, bronze_path)
    load_no = len(load_log.entries()) + 1
    bronze = replace_table(
        _with_ids_and_lineage(parse_lines(lines), names, bronze_path),
        f"{bronze_path}/load_no={load_no}",
    )
    add_load(to_silver(bronze), silver_path, load_no)
    load_log.append(names)


def _with_ids_and_lineage(
    parsed: DataFrame, names: Iterable[str], bronze_path: str
) -> DataFrame:
    """Return the given files' payments with ``txn_id`` and lineage columns, assigning numbers to new files."""
    spark = parsed.sparkSession
    file_log = FileNameLog(spark, f"{bronze_path.rstrip('/')}.files")
    if new_files := file_log.unseen(names):
        file_log.append(new_files)
    file_numbers = {name: number for number, name in enumerate(file_log.names(), 1)}
    id_offsets = [(name, file_numbers[name] << LINE_BITS) for name in names]
    with_offsets = parsed.join(
        local_table(spark, id_offsets, "file_name string, first_id bigint"), "file_name"
    )
    return with_offsets.selectExpr(
        "first_id + line_no AS txn_id", *PAYMENT_COLUMNS, "file_name", "line_no"
    )
