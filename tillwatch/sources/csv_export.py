"""The raw payment export: CSV files with a header line and the eleven payment columns.

The files are read as text and parsed line by line. Spark's CSV reader would skip a blank header and treat the
first payment as the header, and it does not expose source line numbers.
"""

import re
from collections.abc import Collection
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_csv,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    trim,
    url_decode,
)

from tillwatch.functions.cells import parse_cell
from tillwatch.schema import PAYMENT_COLUMNS, PAYMENT_SCHEMA
from tillwatch.sources import files
from tillwatch.sources.scratch import stage

_CELLS_DDL = ", ".join(f"{name} string" for name in PAYMENT_COLUMNS)

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}

# By default a file stream skips files modified over a week before the latest one, which can exclude moved files.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines, then add typed payment columns and a ``raw`` struct of their original text.

    Fields are mapped by position, regardless of the header. Empty, missing or malformed fields become null without
    affecting the rest of the row, and extra fields are dropped.
    """
    data_lines = lines.filter((col("line_no") > 1) & (trim("line_text") != ""))
    parsed = data_lines.withColumn(
        "raw", from_csv("line_text", _CELLS_DDL, _CSV_OPTIONS)
    ).select("*", "raw.*")
    return parsed.withColumns(
        {field.name: parse_cell(field) for field in PAYMENT_SCHEMA}
    )


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with the payment schema. See ``parse_lines`` for the parsing rules."""
    return parse_lines(read_csv_lines(spark, path)).select(*PAYMENT_COLUMNS)


def list_csv_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of an export's files, relative to the export directory."""
    depth = _folder_depth(spark, path)
    file_uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return sorted(
        unquote(urlparse(uri).path.split("/", depth + 1)[-1]) for uri in file_uris
    )


def read_csv_lines(
    spark: SparkSession, path: str, only: Collection[str] | None = None
) -> DataFrame:
    """Read an export as ``file_name, line_no, line_text``. If ``only`` is set, files not in it are never opened."""
    text_df = _with_file_metadata(spark.read.text(path, recursiveFileLookup=True), path)
    return number_lines(
        text_df if only is None else text_df.filter(col("file_name").isin(*only))
    )


def read_csv_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files arriving in a directory as text. Each micro-batch can be passed to ``number_lines``."""
    return _with_file_metadata(
        spark.readStream.options(**ALL_FILES_OPTIONS).text(
            folder, recursiveFileLookup=True
        ),
        folder,
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file of a text scan.

    Large files are split into blocks across tasks. Each task numbers its own lines, and the cumulative line counts
    of the blocks convert those numbers to positions in the file.
    """
    lines = stage(text_df.withColumn("serial", monotonically_increasing_id()))
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = stage(
        blocks.select("file_name", "block", (last_line_no - col("last")).alias("shift"))
    )
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def restore_csv_files(lines: DataFrame, folder: str) -> None:
    """Restore the exact original files from a ``file_name, line_no, line_text`` archive, adding them to ``folder``.

    Gaps in line numbers become blank lines. Each file gets its own partition directory; see ``archived_name``.
    """
    prev_line_no = lag("line_no", default=0).over(
        Window.partitionBy("file_name").orderBy("line_no")
    )
    blank_lines = repeat(lit("\n"), (col("line_no") - prev_line_no - 1).cast("int"))
    restored = lines.select(
        "file_name", concat(blank_lines, "line_text").alias("line_text")
    )
    restored.write.mode("append").partitionBy("file_name").text(folder)


def archived_name(file_name: Column) -> Column:
    """Extract the original file name from a path written by ``restore_csv_files``."""
    return _decode_path(
        regexp_extract(file_name, "^file_name=(?:__HIVE_DEFAULT_PARTITION__|(.*))/", 1)
    )


def _folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the export's base directory. ``path`` may be a directory, file or glob pattern."""
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    absolute_path = fs.makeQualified(hadoop_path).toUri().getPath()
    if files.is_file(spark, path):
        return absolute_path.count("/") - 1
    return re.split(r"[*?\[{]", f"{absolute_path.rstrip('/')}/")[0].count("/") - 1


def _with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    base_dir_pattern = (
        f"^[^/]*(//[^/]*)?+(/[^/]+){{{_folder_depth(text_df.sparkSession, path)}}}/"
    )
    return text_df.select(
        _decode_path(regexp_replace("_metadata.file_path", base_dir_pattern, "")).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))
