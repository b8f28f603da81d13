"""Cross-document line deduplication for boilerplate such as menus, footers and disclaimers.

Lines are shuffled as 128-bit hashes and positions. Each text is shuffled once, to join it with the
positions to drop. Counts use salted aggregation, so a very common line does not skew one task.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    collect_list,
    collect_set,
    equal_null,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tallyspan.functions.evaluation import evaluate_once
from tallyspan.joins import join_null_safe, with_group_totals
from tallyspan.llm.tasks import text_hash, sanitize_text
from tallyspan.llm.words import WHITESPACE
from tallyspan.storage.scratch import saved, staged


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40
) -> DataFrame:
    """Remove shared lines from each row's `text` and add `n_lines` and `n_dropped`.

    The deduplication key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a key has
    at least `min_chars` code points and appears in at least `min_docs` documents, only the document
    with the largest `doc_id` keeps it, including any repeats.

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same `doc_id` count as one document but are all returned; a null id sorts lowest. Other columns
    pass through, except that `n_lines` and `n_dropped` are overwritten. Empty input returns an
    empty result.
    """
    with staged(_build_line_keys(docs, min_chars)) as line_keys:
        line_counts = with_group_totals(
            line_keys,
            ["key"],
            "doc_id",
            n_docs=(F.sum, lit(1)),
            keeper=(F.max, "doc_id"),
        )
        removals = saved(
            line_counts.filter(
                (F.col("n_docs") >= min_docs) & ~equal_null("doc_id", "keeper")
            )
            .select("doc_id", inline("places"))
            .groupBy("doc_id", "text_hash")
            .agg(collect_list("position").alias("dropped"))
        )

    other_cols = [
        col
        for col in docs.columns
        if col.lower() not in ("text", "n_lines", "n_dropped")
    ]
    passthrough = struct(*(docs[f"`{col}`"] for col in other_cols)).alias("others")
    rows = docs.select("doc_id", text_hash(), sanitize_text(), passthrough)
    joined = join_null_safe(
        rows, removals.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )
    lines = F.col("lines")
    dropped_positions = coalesce("dropped", array())
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return joined.withColumn("lines", evaluate_once(split("text", "\n"))).select(
        "others.*",
        array_join(transform(kept_positions, lambda pos: lines[pos]), "\n").alias(
            "text"
        ),
        size(lines).cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
    )


def _build_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and hashed line key, with the positions where the key occurs."""
    lines = docs.select("doc_id", text_hash(), sanitize_text()).select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_lines = lines.withColumn(
        "line", evaluate_once(btrim("line", lit(WHITESPACE)))
    )
    key = unhex(substring(sha2(_ascii_lower(F.col("line")), 256), 1, 32))
    return (
        trimmed_lines.filter(length("line") >= min_chars)
        .groupBy("doc_id", key.alias("key"))
        .agg(collect_set(struct("text_hash", "position")).alias("places"))
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only.

    `lower` is much faster than `translate` but also changes non-ASCII letters, so it is used only
    for pure ASCII text.
    """
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
