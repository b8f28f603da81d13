"""Per-file license detection using only built-in Spark functions.

A file's *notices* are matched to templates by cosine similarity of sparse TF-IDF vectors of word
unigrams and bigrams. A file without its own notice inherits from the nearest ancestor folder that
contains a license file. Texts are read once, and neither they nor the notice terms are shuffled.
Ancestors are expanded per folder rather than per file, and only the templates are broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyspan.functions.evaluation import bind_once
from tallyspan.joins import join_salted
from tallyspan.llm.license_templates import RESERVED_LICENSE_ID, TEMPLATES
from tallyspan.llm.tasks import sanitize_text
from tallyspan.storage.scratch import saved, staged

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]*?)?(\.(txt|md|rst|lesser))?\z"
)
# A line or sentence containing any of these keywords may be part of a notice.
_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "software",
    "endorse",
)
_HEADER = r"\A(?:[ \t]*+(?:#|//|/\*|\*|--|;|%|<!--)[^\n]*+\s*+)++"
_MAX_LINE_CHARS = 200


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `cosine`, `origin` and `license_path` for each file.

    `origin` is `own`, `inherited` or `none`. A license file that matches no template resolves to
    `NOASSERTION`, which is inherited instead of any license higher in the tree. When several
    notices, templates or license files in one folder match, a license grant takes precedence over
    "all rights reserved", then the highest cosine similarity. Ties are broken by identifier and
    path in ascending order.

    Null or empty text has no notice, and a null `path` inherits nothing. Each input row produces
    one output row, even if its id or path is null or duplicated. Other columns are ignored, and
    empty input returns an empty result.
    """
    path = col("path")
    flagged_files = files.select("doc_id", "path", sanitize_text()).withColumn(
        "is_license_file", coalesce(path.rlike(_LICENSE_FILE), lit(False))
    )
    file_notices = flagged_files.select(
        "doc_id",
        "path",
        "is_license_file",
        regexp_replace(concat(lit("/"), path), r"/+(?=/)|[^/]+\z", "").alias("folder"),
        _extract_notices(col("text"), col("is_license_file")).alias("notices"),
    )
    with staged(file_notices) as file_notices:
        file_matches = saved(_with_own_match(file_notices, templates, min_cosine))

    inherited_matches = _resolve_inherited_matches(file_matches)
    own = col("own")
    match = coalesce("own", "inherited")
    origin = (
        when(own.isNotNull(), "own")
        .when(match.isNotNull(), "inherited")
        .otherwise("none")
    )
    return join_salted(
        file_matches, inherited_matches, ["folder"], "row_hash", "left"
    ).select(
        "doc_id",
        "path",
        match["license"].alias("license"),
        (0 - match["negated_cosine"]).alias("cosine"),
        origin.alias("origin"),
        match["path"].alias("license_path"),
    )


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract candidate license notices from a text.

    Candidates are the header comment and the sentences containing a keyword, both individually and
    concatenated. For a license file, the full text and its first paragraph are used instead.
    """

    def has_keyword(fragment: Column) -> Column:
        return fragment.rlike(f"(?i){'|'.join(_KEYWORDS)}")

    def split_long_line(line: Column) -> Column:
        is_prose = length(line) > _MAX_LINE_CHARS
        sentences = F.filter(split(line, r"(?<=[.!?])\s+(?=\D)"), has_keyword)
        return when(is_prose, sentences).otherwise(array(line))

    def with_context(sentences: Column) -> Column:
        header = regexp_extract(text, _HEADER, 0)
        return concat(sentences, array(array_join(sentences, " "), header))

    hits = flatten(transform(F.filter(split(text, "\n"), has_keyword), split_long_line))
    title = split(btrim(text, lit(" \t\r\n")), r"\n\s*\n", 2)[0]
    notices = when(is_license_file, array(text, title)).otherwise(
        bind_once(hits, with_context)
    )
    return array_remove(array_distinct(notices), "")


def _compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram in `text`."""

    def with_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = zip_with(words, next_words, lambda x, y: concat(x, lit(" "), y))
        return concat(words, array_compact(bigrams))

    normalized_text = replace(lower("text"), lit("licence"), lit("license"))
    words = regexp_extract_all(normalized_text, lit(r"[\p{L}\p{N}]+"), 0)
    terms = texts.select(*keys, explode(bind_once(words, with_bigrams)).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index with `idf` across licenses and L2-normalized template weights."""
    template_structs = [
        struct(lit(name).alias("license"), lit(text).alias("text"))
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    exploded = spark.range(1, numPartitions=1).select(
        posexplode(array(*template_structs))
    )
    terms = _compute_term_weights(
        exploded.selectExpr("pos AS template", "col.*"), ["template", "license"]
    )
    n_licenses = size(collect_set("license").over(Window.partitionBy("term")))
    terms_with_idf = terms.withColumn("idf", 1 + log(len(templates) / n_licenses))
    weight = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        terms_with_idf.withColumn("weight", weight / l2_norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("postings"))
    )


def _find_best_templates(
    notices: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Find the best template per `wording`. Out-of-vocabulary terms get the minimum IDF of 1."""
    terms = _compute_term_weights(notices, ["wording", "notice"]).join(
        broadcast(index), "term", "left"
    )
    weight = col("tf") * coalesce("idf", lit(1.0))
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("wording", "notice")))
    similarities = (
        terms.withColumn("own_weight", weight / l2_norm)
        .select("wording", "notice", "own_weight", inline("postings"))
        .groupBy("wording", "notice", "template", "license")
        .agg(F.round(F.sum(col("own_weight") * col("weight")), 9).alias("cosine"))
    )
    candidates = similarities.filter(col("cosine") >= min_cosine).groupBy("wording")
    return candidates.agg(
        F.min(_match_struct(col("license"), col("cosine"))).alias("own")
    )


def _match_struct(name: Column, cosine: Column) -> Column:
    """Build a struct that sorts the best match first."""
    grants_nothing = name.isin(RESERVED_LICENSE_ID, UNRECOGNISED).alias(
        "grants_nothing"
    )
    return struct(
        grants_nothing, (0 - cosine).alias("negated_cosine"), name.alias("license")
    )


def _with_own_match(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float
) -> DataFrame:
    """Add `own`, the best match for a file's notices. Identical notice lists are scored once."""
    notices_hash = unhex(sha2(to_json("notices"), 256))
    hashed = files.withColumns(
        {"wording": notices_hash, "row_hash": xxhash64("doc_id", "path")}
    )
    exploded = hashed.select("wording", posexplode("notices").alias("notice", "text"))
    # Deduplication partitions by notice, so term counting and weighting need no further shuffle.
    notices = exploded.dropDuplicates(["wording", "notice"])
    best_matches = _find_best_templates(
        notices, _build_template_index(files.sparkSession, templates), min_cosine
    )
    fallback_match = _match_struct(lit(UNRECOGNISED), lit(0.0))
    own = coalesce("own", when(col("is_license_file"), fallback_match))
    matched = join_salted(
        hashed.drop("notices"), best_matches, ["wording"], "row_hash", "left"
    )
    return matched.withColumn("own", own.withField("path", col("path"))).drop("wording")


def _resolve_inherited_matches(file_matches: DataFrame) -> DataFrame:
    """Map each folder to the match of the nearest license file in it or in an ancestor."""
    folder_licenses = (
        file_matches.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min("own").alias("granted"))
    )
    folders = file_matches.select("folder").dropna().distinct()
    depths = sequence(lit(1), regexp_count("folder", lit("/")))
    ancestors = folders.withColumn("depth", explode(depths)).withColumn(
        "ancestor", concat(expr("substring_index(folder, '/', depth)"), lit("/"))
    )
    return (
        join_salted(ancestors, folder_licenses, ["ancestor"], "folder")
        .groupBy("folder")
        .agg(max_by("granted", "depth").alias("inherited"))
    )
