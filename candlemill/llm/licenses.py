"""Detect each file's licence from its own notice, falling back to the nearest licence file up the tree.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. The dot product is a join on term, so only terms present in a notice are processed. IDF is
based on how many licences use a term, not on the input files, so a file's result does not depend
on corpus statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from candlemill.errors import ConfigError
from candlemill.llm.frames import Workspace
from candlemill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from candlemill.operators.relational import sort_aggregate
from candlemill.runtime import create_local_df

_MAX_TEMPLATE_CHARS = 5_000_000
_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-._][^/]*)?$"
_SOURCE_FILE_PATTERN = r"(?i)\.(c|cc|cpp|cs|go|h|java|js|php|py|rb|rs|sh|ts)$"
# Every notice contains at least one of these keywords.
_LICENSE_KEYWORD_PATTERN = (
    "(?i)licen[cs]|rights|permission|redistribut|public domain|gpl|cc by|cc0"
)
# A paragraph ends at a line that is blank or contains only comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    files: DataFrame,
    min_similarity: float = 0.6,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Detect the licence for each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    Any line or paragraph containing a licence keyword is a candidate header, regardless of position.
    Licence files are also matched as a whole. Among multiple matches, a licence grant takes
    precedence over "all rights reserved", then the highest matched weight wins, then the first by
    name. A file without its own grant inherits from the nearest enclosing folder with a licence file.
    If that file is not recognized, the search stops there and the licence is unknown.

    Returns ``doc_id``, ``repo``, ``path``, ``license``, ``similarity``, ``origin`` (``header``,
    ``license_file``, ``inherited`` or ``none``) and ``license_path``, the file the result came from.
    ``templates`` are (licence, text) pairs totalling at most five million characters.

    Null text has no notice. Files with a null repo or path are excluded from inheritance in both
    directions. Each input row produces one output row, regardless of its id. Other columns are
    ignored. Empty input returns an empty result.
    """
    if sum(len(template_text) for _, template_text in templates) > _MAX_TEMPLATE_CHARS:
        raise ConfigError(f"the templates exceed {_MAX_TEMPLATE_CHARS} characters")
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    filename = try_element_at(path_parts, lit(-1))
    is_license_file = coalesce(
        filename.rlike(_LICENSE_FILE_PATTERN) & ~filename.rlike(_SOURCE_FILE_PATTERN),
        lit(False),
    )
    folder = when(
        col("repo").isNotNull(),
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))),
    )

    with Workspace(files.sparkSession) as workspace:
        parsed_files = files.select(
            "doc_id",
            "repo",
            "path",
            folder.alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_notices(col("text"), is_license_file).alias("notices"),
        )
        parsed_files = workspace.store(
            parsed_files.withColumn("file_no", monotonically_increasing_id())
        )
        notices = parsed_files.select("file_no", explode("notices").alias("text"))
        notices = notices.withColumn("notice", unhex(sha2("text", 256)))
        # Most headers are duplicates, so deduplicate them before scoring.
        distinct_notices = notices.drop("file_no").dropDuplicates(["notice"])
        notice_matches = workspace.store(
            _find_best_matches(workspace, distinct_notices, templates, min_similarity)
        )
        file_matches = (
            notices.join(notice_matches, "notice")
            .groupBy("file_no")
            .agg(F.min("match").alias("match"))
        )
        scored_files = workspace.store(
            parsed_files.drop("notices").join(file_matches, "file_no", "left")
        )
        joined_df = scored_files.join(
            _find_nearest_license_files(scored_files), ["repo", "folder"], "left"
        )

        own_match = col("match")
        nearest_file = col("above")
        is_overridable = own_match.isNull() | (
            own_match.reserves & ~nearest_file.match.reserves
        )
        is_inherited = (
            ~col("is_license_file") & nearest_file.isNotNull() & is_overridable
        )
        match = when(is_inherited, nearest_file.match).otherwise(own_match)
        origin = when(is_inherited, "inherited").when(
            col("is_license_file"), "license_file"
        )
        origin = origin.when(own_match.isNotNull(), "header")
        return workspace.keep(
            joined_df.select(
                "doc_id",
                "repo",
                "path",
                match.license.alias("license"),
                match.similarity.alias("similarity"),
                origin.otherwise("none").alias("origin"),
                when(is_inherited, nearest_file.path)
                .when(origin.isNotNull(), col("path"))
                .alias("license_path"),
            )
        )


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    def has_license_keyword(passage: Column) -> Column:
        return passage.rlike(_LICENSE_KEYWORD_PATTERN)

    full_text = array_compact(array(when(is_license_file, text)))
    passages = concat(
        split(text, "\n"), split(text, _PARAGRAPH_BREAK_PATTERN), full_text
    )
    return when(
        has_license_keyword(text),
        array_distinct(F.filter(passages, has_license_keyword)),
    )


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each unigram and bigram in each passage's ``text``."""
    words = regexp_extract_all(
        regexp_replace(lower("text"), "licence", "license"), lit(r"[\p{L}\p{N}]+"), 0
    )
    tokenized_df = passages.select(*keys, words.alias("words"))
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda first, second: concat(first, lit(" "), second)
    )
    terms = tokenized_df.select(
        *keys, explode(concat("words", bigrams)).alias("term")
    ).dropna(subset="term")
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _find_best_matches(
    workspace: Workspace,
    notices: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_similarity: float,
) -> DataFrame:
    """Return the most similar template per ``notice`` as a ``match`` struct, with fields in precedence order."""
    template_rows = [(index, *template) for index, template in enumerate(templates)]
    templates_df = create_local_df(
        notices.sparkSession,
        template_rows,
        "template_no int, license string, text string",
    ).coalesce(1)
    num_licenses = len({license for license, _ in templates})
    licenses_per_term = size(collect_set("license").over(Window.partitionBy("term")))
    template_terms = _compute_term_frequencies(
        templates_df, "template_no", "license"
    ).withColumn("idf", log((1 + num_licenses) / licenses_per_term))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template_no")))
    postings = workspace.store(
        template_terms.withColumns({"weight": weight, "norm": norm}).drop("tf")
    )

    notice_terms = _compute_term_frequencies(notices, "notice")
    terms_with_idf = notice_terms.join(
        broadcast(postings.select("term", "idf").distinct()), "term", "left"
    )
    # Out-of-vocabulary terms such as names and years carry no signal, so weight them like a fairly common term.
    vectors = terms_with_idf.withColumn("own", col("tf") * coalesce("idf", lit(1.0)))
    squared_weight = col("own") ** 2
    notice_window = Window.partitionBy("notice")
    vectors_with_norms = vectors.withColumns(
        {
            "own_norm": sqrt(F.sum(squared_weight).over(notice_window)),
            "known_norm": sqrt(
                F.sum(when(col("idf").isNotNull(), squared_weight)).over(notice_window)
            ),
        }
    )
    # The ratio of these norms is an upper bound on the cosine. Use it to skip prose that only mentions a licence.
    candidates = vectors_with_norms.filter(
        col("known_norm") >= min_similarity * col("own_norm")
    )
    shared_terms = candidates.join(broadcast(postings), "term")
    cosine = F.round(
        F.sum(col("own") * col("weight") / (col("own_norm") * col("norm"))), 9
    )
    scored_df = shared_terms.groupBy("notice", "template_no", "license", "norm").agg(
        cosine.alias("similarity")
    )

    match = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("reserves"),
        F.round(-col("similarity") * col("norm"), 6).alias("weakness"),
        "license",
        "similarity",
    )
    best_match = F.min(struct(-col("similarity"), match.alias("match")))["match"].alias(
        "match"
    )
    return (
        scored_df.filter(col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(best_match)
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the nearest licence file in or above each repo folder, as column ``above``.

    Ancestor paths are exploded per distinct folder rather than per file.
    """
    files_with_folder = files.filter(col("folder").isNotNull())
    candidate = struct(col("match").isNull().alias("unknown"), "match", "path")
    license_files = files_with_folder.filter("is_license_file").groupBy(
        "repo", col("folder").alias("ancestor")
    )
    license_files = license_files.agg(F.min(candidate).alias("file"))
    depths = explode(sequence(lit(0), size("folder"))).alias("depth")
    ancestors = (
        files_with_folder.select("repo", "folder").distinct().select("*", depths)
    )
    ancestor_licenses = ancestors.withColumn(
        "ancestor", F.slice("folder", 1, col("depth"))
    ).join(license_files, ["repo", "ancestor"])
    return sort_aggregate(
        ancestor_licenses, ["repo", "folder"], max_by("file", "depth").alias("above")
    )
