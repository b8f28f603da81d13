"""Find and archive data that a warehouse no longer references.

Jobs never delete the output of earlier runs. The storage owner is responsible for purging, which
is the step that physically deletes expired and erased data.
"""

from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath
from uuid import uuid4

from tallyspan.storage.files import Folder
from tallyspan.storage.tables import Manifest, Table
from tallyspan.storage.warehouse import Warehouse


def archive_unused_folders(table: Table) -> None:
    """Move the table's unreferenced folders from `data` to `_replaced`.

    Tools that read `data` as plain Parquet then see only the current rows. This invalidates
    DataFrames read from an earlier version. Do not use on snapshots, which share their folders.
    """
    root = Folder(table.spark, table.root)
    used = {
        f"data/{name}"
        for names in table.manifest().partitions.values()
        for name in names
    }
    archive_dir = f"_replaced/{uuid4().hex}"
    root.move_all(
        {
            name: f"{archive_dir}/{name}"
            for name in _find_unused_folders(root, "data", used)
        }
    )


def list_obsolete_folders(warehouse: Warehouse, keep_snapshots: int = 2) -> list[str]:
    """List the folders that are safe to purge while no job is running.

    These are replaced, dropped or uncommitted table data, all but the latest `keep_snapshots`
    snapshots, and the staged and superseded CSV exports under the default export root.
    """
    if keep_snapshots < 1:
        raise ValueError("at least the latest snapshot must be kept")
    root = Folder(warehouse.spark, warehouse.root)
    spans = sorted(
        warehouse.finished_snapshots(), key=lambda span: span.end, reverse=True
    )
    snapshots = [f"snapshots/{span.name}" for span in spans]

    obsolete = snapshots[keep_snapshots:] + root.glob("exports/_{staging,superseded}/*")
    obsolete += root.glob("*/_replaced/*")
    write_dirs = root.glob("*/data/write=*") + root.glob("*/*/data/write=*")
    for table in {write_dir.partition("/data/write=")[0] for write_dir in write_dirs}:
        referencing_tables = (
            snapshots[:keep_snapshots] if table == "snapshots" else [table]
        )
        used = {
            f"{table}/data/{name}"
            for name in _list_referenced_folders(warehouse, referencing_tables)
        }
        obsolete += _find_unused_folders(root, f"{table}/data", used)
    return sorted(f"{root.path}/{name}" for name in obsolete)


def _find_unused_folders(root: Folder, data_dir: str, used: set[str]) -> Iterator[str]:
    """Yield the topmost folders under `data_dir`, excluding `used` folders and their ancestors."""
    ancestors = {data_dir} | {
        str(parent) for name in used for parent in PurePosixPath(name).parents
    }
    depth = max(name.count("/") for name in ancestors) - data_dir.count("/")
    for level in range(depth + 1):
        for name in root.glob(f"{data_dir}/write=*{'/*=*' * level}"):
            if name.rpartition("/")[0] in ancestors and not (
                name in used or name in ancestors
            ):
                yield name


def _list_referenced_folders(
    warehouse: Warehouse, tables: Iterable[str]
) -> Iterator[str]:
    for table in tables:
        manifest = Manifest.latest(
            Folder(warehouse.spark, f"{warehouse.root}/{table}/versions")
        )
        for names in manifest.partitions.values():
            yield from names
