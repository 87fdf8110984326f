"""Column expressions and row helpers shared by all document operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

# Words are delimited by ASCII whitespace only.
SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Return the number of words in the document text."""
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return a composite document key that handles null and duplicate ids. Keys sort by id, nulls last."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    # Cast to the type the key has when read back from Parquet. Mismatched join key types would add a shuffle.
    return key.cast(
        "struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>"
    ).alias("key")


def uniform_draw(key: Column | str, seed: int) -> Column:
    """A pseudo-random number strictly between 0 and 1 that is the same in every run and every task attempt."""
    return (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / 2.0**52


def pack_row(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct and select ``extra_cols`` alongside it, avoiding name collisions."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any columns with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name.lower(): col(name) for name in result_cols}).values()
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key``. Spark drops duplicates within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")
