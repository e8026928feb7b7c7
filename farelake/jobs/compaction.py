"""Compact the small files produced by late-arriving taps and streaming micro-batches."""

from __future__ import annotations

from farelake.sources.warehouse import PENDING, Warehouse


def compact(warehouse: Warehouse, max_folders: int = 8) -> dict[str, int]:
    """Rewrite day partitions that exceed ``max_folders``; return the number rewritten per table.

    Pending rows appended by streams are also merged in, so they no longer need a merge on read.
    Table contents do not change. If another job publishes the same table concurrently, one of the
    two fails and can safely be retried.
    """
    rewritten: dict[str, set[str]] = {}
    for table in warehouse.tables():
        if table.precedence and PENDING in warehouse.partitions(table):
            warehouse.publish(staged := warehouse.stage_settled(table))
            rewritten[table.name] = staged.partitions - {PENDING}
        days = [
            day
            for day, count in warehouse.partitions(table).items()
            if count > max_folders
        ]
        if days and (table.partition_day or days == [""]):
            warehouse.publish(warehouse.stage(table, warehouse.read(table, days), days))
            rewritten.setdefault(table.name, set()).update(days)
    return {name: len(days) for name, days in rewritten.items()}
