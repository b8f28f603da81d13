"""Export results as CSV folders, `<client>/results/<as_of>/<measure>/<days_back>`.

Spark writes all folders under `_staging`, and each is then moved into place once. Any previous
export of the same run date is archived in `_superseded`. A client's export is complete once its
run date folder contains `_SUCCESS`. Empty results produce no folder.
"""

import re
from collections.abc import Callable, Sequence
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    replace,
    split_part,
    url_decode,
)

from tallyspan.schemas import RESULT_KEY
from tallyspan.settings import limit_listing_parallelism
from tallyspan.storage.files import Folder, literal_glob

_FOLDER_KEY = ("client", "as_of", "measure", "days_back")
_RECORD_SCHEMA = "account_id BIGINT, user_id BIGINT, module STRING, n BIGINT"
# RFC 4180 quoting; null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_UNSAFE_NAME_PATTERN = re.compile(r"^[._]|[%/:\x00-\x1f]")
_EMPTY_NAME = "%-"


def export_results(
    results: DataFrame,
    root: str,
    get_run_date: Callable[[str], date | None],
    one_file_each: bool = True,
) -> None:
    """Replace each client's export for its run date with that client's rows in `results`.

    With `one_file_each`, each folder gets a single sorted file, written by one task regardless of
    size. Otherwise each task writes its own partition, which avoids a shuffle.
    """
    export_reports(
        [results.select(*RESULT_KEY, "n")], root, get_run_date, one_file_each
    )


def export_reports(
    reports: Sequence[DataFrame],
    root: str,
    get_run_date: Callable[[str], date | None],
    one_file_each: bool = True,
) -> None:
    """Export like `export_results`, writing each report's non-folder-key columns as CSV fields."""
    exports = Folder(reports[0].sparkSession, root)
    export_id = uuid4().hex
    for index, report in enumerate(reports):
        _write_folders(
            report, f"{exports.path}/_staging/{export_id}/{index}", one_file_each
        )

    targets = {}
    for staged_path in exports.glob(f"_staging/{export_id}/*/folder=*"):
        client, *rest = unquote(staged_path.partition("/folder=")[2]).rsplit("/", 3)
        targets[staged_path] = "/".join([_encode_folder_name(client), "results", *rest])
    previous = (
        f"{folder}/{get_run_date(unquote(folder.partition('/')[0].removeprefix(_EMPTY_NAME)))}"
        for folder in exports.glob("*/results")
    )
    superseded = {
        old: f"_superseded/{export_id}/{old}" for old in previous if exports.exists(old)
    }
    exports.move_all(superseded)
    exports.move_all(targets)
    for run_folder in {target.rsplit("/", 2)[0] for target in targets.values()}:
        exports.create(f"{run_folder}/_SUCCESS", b"")


def read_exported(
    spark: SparkSession,
    root: str,
    as_of: date,
    measure_glob: str = "*",
    schema: str = _RECORD_SCHEMA,
) -> DataFrame:
    """Read back the rows exported for a run date and the measures matching `measure_glob`."""
    exports = Folder(spark, root)
    if folders := exports.glob(f"*/results/{as_of}/{measure_glob}/*"):
        paths = [literal_glob(f"{exports.path}/{folder}") for folder in folders]
        # A null marker that never occurs lets Spark distinguish empty strings from empty fields.
        options = _CSV_OPTIONS | {"multiLine": True, "nullValue": "\uffff"}
        with limit_listing_parallelism(spark):
            records = spark.read.schema(schema).options(**options).csv(paths)
        records = records.withColumn("file", col("_metadata.file_path"))
    else:
        records = spark.createDataFrame([], f"{schema}, file STRING")
    client, measure, days_back = (
        split_part("file", lit("/"), lit(position)) for position in (-6, -3, -2)
    )
    # The path is a URI, so the folder name is double-encoded; `+` is literal in both encodings.
    folder_name = url_decode(replace(client, lit("+"), lit("%252B")))
    return records.select(
        url_decode(replace(folder_name, lit(_EMPTY_NAME))).alias("client"),
        lit(as_of).alias("as_of"),
        measure.alias("measure"),
        days_back.cast("int").alias("days_back"),
        *records.columns[:-1],
    )


def summarize_exported_folders(
    spark: SparkSession, root: str, as_of: date
) -> DataFrame:
    """Return the row count and the sum of `n` for each folder exported for a run date."""
    folder = concat_ws("/", "client", lit("results"), "as_of", "measure", "days_back")
    return (
        read_exported(spark, root, as_of)
        .groupBy(*_FOLDER_KEY)
        .agg(count("*").alias("n_rows"), F.sum("n").alias("total"))
        .select(
            folder.alias("folder"), "client", "measure", "days_back", "n_rows", "total"
        )
    )


def _write_folders(report: DataFrame, path: str, one_file_each: bool) -> None:
    data_columns = [name for name in report.columns if name not in _FOLDER_KEY]
    df = report.select(concat_ws("/", *_FOLDER_KEY).alias("folder"), *data_columns)
    if one_file_each:
        n_tasks = report.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(n_tasks, "folder").sortWithinPartitions(
            "folder", *data_columns
        )
    df.write.partitionBy("folder").options(**_CSV_OPTIONS).csv(path)


def _encode_folder_name(client: str) -> str:
    """Percent-encode unsafe characters in `client` to prevent hidden folders and path traversal."""
    return (
        _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", client)
        or _EMPTY_NAME
    )
