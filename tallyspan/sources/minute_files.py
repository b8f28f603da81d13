"""Readers for raw clickstream data: per-minute JSON files at `<client>/<yyyy-MM-dd>/<name>`.

Event files must be at exactly that depth and have names that do not start with `.` or `_`. A file
containing a single JSON object yields one document, a single JSON array yields one per element,
and any other file yields one per non-blank line. Documents that are JSON objects are events; all
others are corrupt. Missing or wrongly typed fields become null and never cause an event to be dropped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    split,
    split_part,
    when,
)

from tallyspan import schemas
from tallyspan.functions.evaluation import evaluate_once
from tallyspan.functions.json_values import (
    parse_array_elements,
    parse_object_tokens,
    token_to_id,
    token_to_text,
    drop_json_fields,
)
from tallyspan.functions.times import parse_day, parse_instant, utc_literal
from tallyspan.settings import NO_FILE_AGE_LIMIT_OPTIONS
from tallyspan.sources.file_tree import FileTree
from tallyspan.sources.tables import is_packed, repartition_if_small

EVENT_FIELDS = ("account_id", "user_id", "module", "activity", "ts")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List `path`, `arrived_at` and `n_bytes` for all files, including empty and hidden ones.

    `root` is a directory tree or a Parquet table packed from one.
    """
    if is_packed(root):
        n_bytes = octet_length("content").cast("long").alias("n_bytes")
        return _read_packed(spark, root).select("path", "arrived_at", n_bytes)
    tree = FileTree(spark, root)
    top_level_files = [name for name in tree.entries("*") if not name.endswith("/")]
    return tree.read(
        top_level_files + tree.glob("*/*"), ["path", "arrived_at", "n_bytes"]
    )


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return each `client` and its directories' `event_date` (or null) without listing their files."""
    if is_packed(root):
        paths = _read_packed(spark, root)
    else:
        entries = [(entry,) for entry in FileTree(spark, root).entries("*/*")]
        paths = spark.createDataFrame(entries, "path STRING")
    folder = regexp_extract("path", "^[^/]+/([^/]*)/", 1).alias("folder")
    client_paths = paths.filter(col("path").rlike("^[^/]+/"))
    folders = client_paths.select(path_segment(1).alias("client"), folder).distinct()
    return folders.select("client", parse_day(col("folder")).alias("event_date"))


def read_files_in_range(
    spark: SparkSession, root: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read the raw files in the date directories from `first` to `last`, inclusive."""
    if is_packed(root):
        files = _read_packed(spark, root)
        if (first, last) != (date.min, date.max):
            files = _add_arrival_range_filter(
                files.filter(path_segment(2).between(str(first), str(last)))
            )
        return repartition_if_small(files)
    tree = FileTree(spark, root)
    return tree.read(
        list_day_folders_in_range(tree, first, last), ["path", "arrived_at", "content"]
    )


def list_day_folders_in_range(
    tree: FileTree, first: date = date.min, last: date = date.max
) -> list[str]:
    """List all clients' date directories from `first` to `last`, inclusive."""
    folders = tree.glob("*/????-??-??")
    return [
        folder
        for folder in folders
        if str(first) <= folder.partition("/")[2] <= str(last)
    ]


def stream_files(
    spark: SparkSession, packed_path: str, max_batch_files: int = 5_000
) -> DataFrame:
    """Stream minute files from a packed table, emitting each one once as it is added.

    Directory trees are not streamed directly because Spark would list the whole tree for every
    micro-batch and track every file name indefinitely.
    """
    if not is_packed(packed_path):
        raise ValueError(f"{packed_path} is no packed table; pack the tree first")
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_batch_files, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.schema(schemas.MINUTE_FILE).parquet(packed_path)


def path_segment(position: int) -> Column:
    """Return the `path` segment at the 1-based `position`, or an empty string if out of range."""
    return split_part("path", lit("/"), lit(position))


def with_path_columns(files: DataFrame) -> DataFrame:
    """Add the `client`, `event_date` and `is_event_file` columns derived from `path`."""
    event_date = parse_day(path_segment(2))
    is_visible_at_depth = col("path").rlike(r"^[^/]+/[^/]+/[^/._][^/]*\z")
    return files.withColumns(
        {
            "client": path_segment(1),
            "event_date": event_date,
            "is_event_file": is_visible_at_depth & event_date.isNotNull(),
        }
    )


def event_files(files: DataFrame) -> DataFrame:
    """Filter `files` to event files and add their `client` and `event_date`."""
    return with_path_columns(files).filter("is_event_file").drop("is_event_file")


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse event files into one row per document, with typed columns and an `is_corrupt` flag.

    `further_fields` holds the remaining event fields as a JSON object and is only computed if used.
    """
    documents = event_files(files).select(
        "path",
        "client",
        "event_date",
        posexplode(_split_documents(col("content"))).alias("position", "document"),
    )
    parsed = documents.filter(col("document").rlike(r"(?U)\S")).withColumn(
        "tokens", evaluate_once(parse_object_tokens(col("document"), EVENT_FIELDS))
    )
    tokens = col("tokens")
    extra_fields = drop_json_fields(col("document"), EVENT_FIELDS)
    return parsed.select(
        *documents.columns,
        tokens.isNull().alias("is_corrupt"),
        token_to_id(tokens["account_id"]).alias("account_id"),
        token_to_id(tokens["user_id"]).alias("user_id"),
        token_to_text(tokens["module"]).alias("module"),
        token_to_text(tokens["activity"]).alias("activity"),
        parse_instant(token_to_text(tokens["ts"])).alias("ts"),
        when(tokens.isNotNull(), extra_fields).alias("further_fields"),
    )


def filter_valid_events(documents: DataFrame) -> DataFrame:
    """Filter out corrupt documents."""
    return documents.filter(~col("is_corrupt"))


def parse_events(files: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parse `files` into events, keeping each event's source `path`.

    If provided, `observation` collects `n_documents` and `n_corrupt` in the same pass.
    """
    documents = parse_documents(files)
    if observation is not None:
        documents = documents.observe(
            observation,
            count("*").alias("n_documents"),
            count_if("is_corrupt").alias("n_corrupt"),
        )
    return filter_valid_events(documents).select("path", *schemas.EVENT_COLUMNS)


def _split_documents(content: Column) -> Column:
    """Split file content into an array of document strings, including blank lines.

    Most files are detected as JSON Lines without a trial parse: a single line parses the same
    either way, and a single JSON value cannot contain back-to-back objects.
    """
    may_be_single_object = btrim(content, lit("\r\n")).contains(
        "\n"
    ) & ~content.contains("}\n{")
    return coalesce(
        when(content.rlike(r"^\s*\["), parse_array_elements(content)).when(
            may_be_single_object
            & parse_object_tokens(content, EVENT_FIELDS).isNotNull(),
            array(content),
        ),
        split(replace(content, lit("\r\n"), lit("\n")), "\n"),
    )


def _add_arrival_range_filter(files: DataFrame) -> DataFrame:
    """Add a redundant `arrived_at` range filter to packed `files` for predicate pushdown.

    Parquet cannot skip data on a path substring, but it can on `arrived_at` because the table is
    appended in arrival order. Computing the range does not read the `content` column.
    """
    arrived_at = col("arrived_at")
    earliest, latest = files.agg(F.min(arrived_at), F.max(arrived_at)).first()
    if earliest is None:
        return files.limit(0)
    return files.filter(arrived_at.between(utc_literal(earliest), utc_literal(latest)))


def _read_packed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.MINUTE_FILE).parquet(root)
