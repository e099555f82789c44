"""Maintenance for tables with frequent appends."""

from tiffinhouse.sources import files
from tiffinhouse.sources.tables import Table


def compact(table: Table, small_bytes: int = 2**30) -> Table:
    """Compact the small folders left by frequent appends. Larger folders, table contents and notes are unchanged."""
    by_partition: dict[str, list[str]] = {}
    for folder in table.folders:
        if (
            files.get_folder_size(table.spark, files.join(table.path, folder))
            < small_bytes
        ):
            by_partition.setdefault(folder.partition("/")[2], []).append(folder)
    small_folders = [
        folder
        for folders in by_partition.values()
        if len(folders) > 1
        for folder in folders
    ]
    return (
        table.rewrite(small_folders, table.read(small_folders).hint("rebalance"))
        if small_folders
        else table
    )


def find_unreferenced_folders(table: Table) -> list[str]:
    """Return full paths of superseded and uncommitted writes, for a retention job to expire once no job uses them.

    A folder named in one of the table's notes counts as referenced.
    """
    referenced = {
        *table.folders,
        *table.noted_folders,
        *(note for note in table.notes.values() if isinstance(note, str)),
    }
    partially_referenced = {
        folder.partition("/")[0] for folder in referenced
    } - referenced
    candidates = []
    for name in files.list_names(table.spark, table.path):
        partitions = (
            files.list_names(table.spark, files.join(table.path, name))
            if name in partially_referenced
            else []
        )
        candidates += [files.join(name, partition) for partition in partitions] or [
            name
        ]
    return [
        files.join(table.path, folder)
        for folder in candidates
        if folder not in referenced
    ]
