"""Detect the license of every file in a directory tree using only built-in Spark functions.

Each line and paragraph of a file, plus the full text of a license file, is compared with the templates by cosine
similarity of sparse TF-IDF vectors. A file without its own notice inherits from the nearest ancestor folder with a
recognized license file. Term weights come only from the templates, so a file's result does not depend on the rest of
the corpus, and a header that appears in a third of the files is not down-weighted.

A null or empty text has no notice but can inherit one. A file with a null ``path`` neither inherits nor propagates a
license. Long texts are not truncated. Ties are broken by license and then path, in ascending order. Every row is
returned, even with a null or duplicate ``doc_id``. Other columns are ignored, and empty input produces an empty
result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    unhex,
    when,
)

from tillwatch.llm.documents import document_key, text_or_empty
from tillwatch.llm.license_notices import PROPRIETARY_LICENSE, STANDARD_NOTICES
from tillwatch.operators.joins import salted_left_join
from tillwatch.sources.scratch import stage

MIN_SIMILARITY = 0.75
SAMPLE_FILES = 1000

# Cap the total template size because the templates are broadcast.
MAX_TEMPLATE_CHARACTERS = 2**24

_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_.][^/]*)?$"

# A term is a word or a version number.
_TERM = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = STANDARD_NOTICES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """For each ``doc_id, path, text`` row, return the ``license``, the notice's ``similarity``, the ``license_path``
    of the file containing the notice, and an ``inherited`` flag. All four are null if no license is found.
    """
    vectors_df = _build_template_vectors(files_df.sparkSession, templates)
    key = document_key().withField("path", col("path")).alias("key")
    passages = _extract_candidate_passages(
        _select_prefilter_terms(files_df, vectors_df, min_similarity)
    ).alias("passages")
    folder = regexp_replace("path", "(^|/)[^/]*$", "").alias("folder")
    file_passages_df = stage(files_df.select(key, folder, passages))

    notices_df = stage(_find_best_matches(file_passages_df, vectors_df, min_similarity))
    inherited_df = salted_left_join(
        file_passages_df.drop("passages"),
        _resolve_folder_licenses(file_passages_df, notices_df),
        ["folder"],
        spread_by="key",
    )
    notice = coalesce("notice", "from_above")
    return inherited_df.join(notices_df.drop("folder"), "key", "left").select(
        "key.doc_id",
        "key.path",
        notice["license"].alias("license"),
        (1 - notice["distance"]).alias("similarity"),
        notice["path"].alias("license_path"),
        when(notice.isNotNull(), isnull("notice")).alias("inherited"),
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def _term_frequencies(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in each group's ``text``."""
    terms_df = df.select(
        *group_cols, explode(_extract_terms(col("text"))).alias("term")
    )
    return terms_df.groupBy(*group_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build L2-normalized TF-IDF vectors for the templates as ``template, license, term, idf, weight`` rows."""
    notices = [(name, text) for name, texts in templates.items() for text in texts]
    notices += [(name, f"SPDX-License-Identifier: {name}") for name in templates]
    if not 0 < sum(len(text) for _, text in notices) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates must hold from 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    notice_array = array(
        *(
            struct(lit(name).alias("license"), lit(text).alias("text"))
            for name, text in notices
        )
    )
    templates_df = (
        spark.range(1)
        .select(posexplode(notice_array).alias("template", "wording"))
        .select("template", "wording.*")
    )
    idf = 1 + log(
        (1 + len(notices)) / (1 + count("*").over(Window.partitionBy("term")))
    )
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    terms_df = _term_frequencies(templates_df, "template", "license").withColumn(
        "idf", idf
    )
    return stage(
        terms_df.select(
            "template", "license", "term", "idf", (weight / norm).alias("weight")
        )
    )


def _select_prefilter_terms(
    files_df: DataFrame, vectors_df: DataFrame, min_similarity: float
) -> list[str]:
    """Return the prefilter terms. A passage must contain at least one to reach ``min_similarity`` with any template.

    Cosine similarity is bounded by the norm of the template vector over the shared terms, so terms can be pruned while
    their cumulative norm stays below the threshold. No pruning order causes false negatives; the terms with the
    highest document frequency in a sample are pruned first.
    """
    sample_df = files_df.sample(
        min(1.0, SAMPLE_FILES / max(files_df.count(), 1)), seed=0
    )
    sampled_terms_df = sample_df.select(
        explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    doc_freq_df = (
        sampled_terms_df.join(broadcast(vectors_df), "term", "semi")
        .groupBy("term")
        .count()
    )
    pruning_window = Window.partitionBy("template").orderBy(
        desc("count"), "weight", "term"
    )
    cumulative_norm = sqrt(F.sum(col("weight") ** 2).over(pruning_window))
    norms_df = vectors_df.join(doc_freq_df, "term", "left").withColumn(
        "length", cumulative_norm
    )
    prefilter_df = norms_df.filter(col("length") >= min_similarity - 1e-6)
    return [row.term for row in prefilter_df.select("term").distinct().collect()]


def _extract_candidate_passages(prefilter_terms: Sequence[str]) -> Column:
    """Return the file's distinct passages that contain at least one prefilter term."""

    def has_prefilter_term(passage: Column) -> Column:
        return exists(_extract_terms(passage), lambda term: term.isin(prefilter_terms))

    text = text_or_empty()
    license_file_text = array(when(col("path").rlike(_LICENSE_FILE), text))
    # A line without letters or digits, such as an empty comment, ends a paragraph.
    paragraphs = split(text, r"\n[^\p{L}\p{N}\n]*+\n")
    passages = array_distinct(concat(split(text, "\n"), paragraphs, license_file_text))
    return when(has_prefilter_term(text), F.filter(passages, has_prefilter_term))


def _compute_cosine_similarities(
    passages_df: DataFrame, vectors_df: DataFrame
) -> DataFrame:
    """Compute the ``cosine`` similarity of each ``passage`` to every template that shares a term with its ``text``."""
    terms_df = _term_frequencies(passages_df.repartition("passage"), "passage")
    # Terms that appear in no template, such as author names, get the minimum possible IDF.
    weight = col("tf") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("passage")))
    return (
        terms_df.join(
            broadcast(vectors_df.select("term", "idf").distinct()), "term", "left"
        )
        .select("passage", "term", (weight / norm).alias("own"))
        .join(broadcast(vectors_df), "term")
        .groupBy("passage", "template", "license")
        .agg(F.round(F.sum(col("own") * col("weight")), 9).alias("cosine"))
    )


def _find_best_matches(
    file_passages_df: DataFrame, vectors_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best notice (the minimum in struct order) per matching file. Duplicate passages are scored once."""
    passages_df = file_passages_df.select(
        "key", "folder", explode("passages").alias("text")
    )
    passages_df = passages_df.withColumn("passage", unhex(md5("text")))
    similarities_df = _compute_cosine_similarities(
        passages_df.select("passage", "text").distinct(), vectors_df
    ).filter(col("cosine") >= min_similarity)
    is_proprietary = (col("license") == PROPRIETARY_LICENSE).alias("grants_nothing")
    match = struct(is_proprietary, (1 - col("cosine")).alias("distance"), "license")
    best_matches_df = stage(
        similarities_df.groupBy("passage").agg(F.min(match).alias("match"))
    )
    matched_df = salted_left_join(
        passages_df.drop("text"), best_matches_df, ["passage"], spread_by="key"
    ).filter(isnotnull("match"))
    notice = col("match").withField("path", col("key.path"))
    return matched_df.groupBy("key", "folder").agg(F.min(notice).alias("notice"))


def _resolve_folder_licenses(
    file_passages_df: DataFrame, notices_df: DataFrame
) -> DataFrame:
    """Return each folder covered by a license file, with the nearest such file's notice as ``from_above``."""
    licensed_folders_df = (
        notices_df.filter(col("key.path").rlike(_LICENSE_FILE))
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min("notice").alias("notice"))
    )
    depths = sequence(lit(0), size(split("folder", "/")))
    folders_df = stage(
        file_passages_df.select("folder").filter(isnotnull("folder")).distinct()
    )
    ancestors_df = folders_df.withColumn("depth", explode(depths)).withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    matched_df = salted_left_join(
        ancestors_df, licensed_folders_df, ["ancestor"], spread_by="folder"
    ).filter(isnotnull("notice"))
    return matched_df.groupBy("folder").agg(
        max_by("notice", "depth").alias("from_above")
    )
