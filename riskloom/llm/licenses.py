"""Detect the licence of each file using only built-in Spark functions.

Passages of a file are matched against licence templates by cosine similarity of sparse TF-IDF vectors. A file that
declares no licence inherits one from the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    log1p,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.functions import sql
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from riskloom.llm.tables import stored
from riskloom.sources.literal import create_local_dataframe
from riskloom.sources.workspace import materialize

MIN_SIMILARITY = 0.8
MAX_TEMPLATE_CHARS = 20_000_000
UNRECOGNISED = "NOASSERTION"

_FILE_KEY = ["file_path", "text_hash"]
_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:lesser|md|rst|txt))?$"
)
_TERM = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"
_COPYRIGHT_STATEMENT = r"copyright (?:\(c\)|©|[0-9]{4})[^\n]{0,200}?(?=all rights|licen[cs]ed|released|\. |\n|$)"
_NORMALISED_TEXT = f"regexp_replace(lower(text), {sql.text(_COPYRIGHT_STATEMENT)}, '')"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_COMMENT_BLOCK = r"(?md)^(?:[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?)++"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``license``, ``similarity``, ``origin`` and ``stated_in`` per row of ``doc_id``, ``path`` and ``text``.

    ``templates`` are (licence, text) pairs; there may be several per licence. Paths are slash-separated and start with
    the repository. ``origin`` is ``own``, ``inherited`` or, if the licence is null, ``none``. A licence file that
    matches no template is ``NOASSERTION`` and still overrides ancestor licences. Any licence takes precedence over a
    bare "all rights reserved"; ties are broken by highest similarity, then alphabetically by licence and path.

    A null or empty text declares no licence, and a null path inherits none. Texts are searched without truncation.
    Duplicate rows each get a result, extra columns are ignored, and empty input gives an empty result.
    """
    path = text_or_empty("path")
    text = text_or_empty("text")
    files = files.select(
        "doc_id",
        "path",
        path.alias("file_path"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        path.rlike(_LICENSE_FILE).alias("is_license_file"),
    )
    file_licenses = files.drop("text").join(
        _find_best_matches(files, templates, min_similarity), _FILE_KEY, "left"
    )
    declared = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    file_licenses = stored(
        file_licenses.withColumns(
            {"license": declared, "directory": _directory_parts(col("path"))}
        ).drop(*_FILE_KEY),
        "licenses",
    )

    has_own_license = col("license").isNotNull()
    resolved = when(has_own_license, _license_struct()).otherwise(col("inherited"))
    origin = (
        when(has_own_license, "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return file_licenses.join(
        _resolve_directory_licenses(file_licenses), "directory", "left"
    ).select(
        "doc_id",
        "path",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        origin.alias("origin"),
        resolved["path"].alias("stated_in"),
    )


def _extract_terms(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_TERM), 0)


def _license_struct() -> Column:
    return struct("license", "similarity", "path")


def _precedence_key(*tiebreakers: str) -> Column:
    fallback_rank = array_position(
        lit([ALL_RIGHTS_RESERVED, UNRECOGNISED]), col("license")
    )
    return struct(fallback_rank, -col("similarity"), "license", *tiebreakers)


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], max_idf: float
) -> DataFrame:
    """Build an inverted index of each term's ``idf`` across licences and its L2-normalised weight per template."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates are broadcast and may hold at most {MAX_TEMPLATE_CHARS} characters"
        )
    rows = [
        (template_id, name, text) for template_id, (name, text) in enumerate(templates)
    ]
    template_df = create_local_dataframe(
        spark, rows, "template int, license string, text string"
    ).coalesce(1)
    counts = template_df.select(
        "template",
        "license",
        explode(_extract_terms(expr(_NORMALISED_TEXT))).alias("term"),
    )
    counts = counts.groupBy("template", "license", "term").count()
    licenses_with_term = size(collect_set("license").over(Window.partitionBy("term")))
    weighted = _with_unit_weight(
        counts.withColumn("idf", max_idf - log1p(licenses_with_term)), "template"
    )
    postings = collect_list(
        struct("template", "license", col("weight").alias("template_weight"))
    )
    return materialize(weighted.groupBy("term", "idf").agg(postings.alias("postings")))


def _with_unit_weight(counts: DataFrame, *key_columns: str) -> DataFrame:
    """Add a ``weight`` column of ``idf * sqrt(count)``, L2-normalised within each ``key_columns`` group."""
    sq_weight = col("count") * col("idf") ** 2
    return counts.withColumn(
        "weight",
        sqrt(sq_weight / F.sum(sq_weight).over(Window.partitionBy(*key_columns))),
    )


def _candidate_passages(vocabulary: Sequence[str], min_similarity: float) -> Column:
    """Return a file's passages that could match. Uses SQL to send the thousands of terms to the JVM in one call.

    Out-of-vocabulary terms have the maximum idf, so the squared cosine is at most the fraction of known terms. A
    multi-line passage reaches that fraction only if one of its lines does, so most texts are tokenised only once.
    """
    n_known = f"size(filter(terms, term -> term IN ({', '.join(map(sql.text, vocabulary)) or 'NULL'})))"
    meets_threshold = (
        f"{n_known} >= {sql.number(min_similarity**2)} * greatest(size(terms), 1)"
    )
    is_candidate = f"exists(array(regexp_extract_all(passage, {sql.text(_TERM)}, 0)), terms -> {meets_threshold})"

    def filter_candidates(passages: str) -> str:
        return f"filter(array_distinct({passages}), passage -> {is_candidate})"

    paragraphs = f"split(wording, {sql.text(_PARAGRAPH_BREAK)})"
    comments = f"regexp_extract_all(wording, {sql.text(_COMMENT_BLOCK)}, 0)"
    multiline = filter_candidates(
        f"concat({paragraphs}, {comments}, array(if(is_license_file, wording, NULL)))"
    )
    lines = filter_candidates("split(wording, chr(10))")
    candidates = f"transform(array({lines}), found -> if(size(found) > 0, array_union(found, {multiline}), NULL))[0]"
    return expr(f"transform(array({_NORMALISED_TEXT}), wording -> {candidates})[0]")


def _find_best_matches(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return each file's best match across its lines, paragraphs, comment blocks and, for licence files, full text."""
    max_idf = 1 + math.log1p(len({name for name, _ in templates}))
    index = _build_template_index(files.sparkSession, templates, max_idf)
    candidates = _candidate_passages(
        [row.term for row in index.select("term").collect()], min_similarity
    )
    # Repartition by file so the aggregations below need no further shuffle.
    passages = (
        files.select(*_FILE_KEY, posexplode(candidates).alias("passage", "words"))
        .distinct()
        .repartition(*_FILE_KEY)
    )
    counts = passages.select(
        *_FILE_KEY, "passage", explode(_extract_terms("words")).alias("term")
    )
    counts = (
        counts.groupBy(*_FILE_KEY, "passage", "term")
        .count()
        .join(broadcast(index), "term", "left")
    )
    weighted = _with_unit_weight(counts.fillna({"idf": max_idf}), *_FILE_KEY, "passage")
    return (
        weighted.select(*_FILE_KEY, "passage", "weight", inline("postings"))
        .groupBy(*_FILE_KEY, "passage", "template", "license")
        .agg(
            F.round(F.sum(col("weight") * col("template_weight")), 9).alias(
                "similarity"
            )
        )
        .where(col("similarity") >= min_similarity)
        .groupBy(*_FILE_KEY)
        .agg(min_by(struct("license", "similarity"), _precedence_key()).alias("best"))
        .select(*_FILE_KEY, "best.*")
    )


def _directory_parts(path: Column) -> Column:
    """Return the directory components of a file path."""
    parts = split(path, "/")
    return F.filter(
        F.slice(parts, 1, size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _resolve_directory_licenses(file_licenses: DataFrame) -> DataFrame:
    """Resolve each directory's licence from the nearest licence file at or above it.

    Only distinct directories are exploded into their ancestors. The aggregates are materialised before they are
    joined, so adaptive query execution can split the skewed join partitions of a very large directory or repository.
    """
    best_match = min_by(_license_struct(), _precedence_key("path")).alias("statement")
    declared = stored(
        file_licenses.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_match),
        "stated",
    )
    prefixes = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    directories = file_licenses.select("directory").dropna().distinct()
    ancestors = directories.select(
        "directory", posexplode(prefixes).alias("depth", "ancestor")
    )
    nearest_license = max_by("statement", "depth").alias("inherited")
    return stored(
        ancestors.join(declared, "ancestor").groupBy("directory").agg(nearest_license),
        "inherited",
    )
