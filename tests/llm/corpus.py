"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.sources.tables import local_table

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

Document = tuple[int | None, str | None, str | None, str | None, int | None]

# Names that collide with the operators' own columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key size count batch lines dropped words found pieces serial rank window others file".split(),
    *"fingerprint component n_words kept n_dropped position epoch length offset Score".split(),
    "with.dot",
    "with space",
)


def make_random_text(seed: int, words: int = 60, alphabet: str = "aeioulnrst") -> str:
    """Generate random words, twelve per line."""
    rng = random.Random(seed)
    tokens = ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(words)]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, words, 12)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> Document:
    """Build one row of the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def table(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Build a documents DataFrame with three partitions."""
    return local_table(spark, rows, DOCUMENTS_DDL).repartition(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with ids starting at 0."""
    return table(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def make_edge_case_documents() -> list[Document]:
    """Build rows covering nulls in every column, empty and very long text, unusual whitespace, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "two\vWORDS",
        "Élan ÉLAN élan no break\x1cor\x85here 😀 中文",
        "12345 ... !!!",
        "<|endoftext|> stands in this text",
        "\n\nfooter\n  FOOTER \r\n",
        "x" * 30_000 + " " * 3000 + "y",
        make_random_text(1, words=60_000),
        *(f"{make_random_text(seed)}\nFooter" for seed in range(2, 14)),
    ]
    rows = [
        make_document(doc_id, text, source=("web", "books", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    duplicate = make_document(100, make_random_text(20), lang=None)
    return [
        *rows,
        duplicate,
        duplicate,
        make_document(100, make_random_text(21)),
        make_document(None, make_random_text(22)),
        (None,) * 5,
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, returning an empty string for null."""
    return (text or "").encode().lower().decode()
