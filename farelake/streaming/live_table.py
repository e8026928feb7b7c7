"""Run streaming queries that write each micro-batch to the warehouse exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.jobs.erasure import apply_prior_erasures
from farelake.plans.bronze import BUS, SHELTER, SOURCE_TABLES, Feed, union_feeds
from farelake.plans.run import Run
from farelake.plans.silver import standardize
from farelake.schemas import Table
from farelake.sources.filesystem import Folder
from farelake.sources.warehouse import StagedWrite, Warehouse

_PROGRESS_KEY = "stream_batches"


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match the one used to build its table."""


@dataclass(frozen=True)
class LiveTable:
    """A table that is incrementally updated from a stream of taps.

    ``select`` transforms the input stream, which has the standardized tap schema but may contain
    duplicates. ``update`` stages the writes for one micro-batch of the transformed rows.
    """

    table: Table
    select: Callable[[DataFrame], DataFrame]
    update: Callable[[Warehouse, DataFrame, Run], Sequence[StagedWrite]]
    feeds: tuple[Feed, ...] = (BUS, SHELTER)

    def start(
        self,
        warehouse: Warehouse,
        input_dirs: Mapping[Feed, str],
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from each feed's input directory, resuming from the checkpoint.

        Runs a batch every ``trigger_interval``, such as ``"15 minutes"``. Without one, processes
        the available files and stops. Refresh the warehouse to see what has been published.
        """
        if missing := [feed.name for feed in self.feeds if feed not in input_dirs]:
            raise ValueError(
                f"{self.table.name} also needs the feed {', '.join(missing)}"
            )
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        streams = {
            feed: warehouse.spark.readStream.schema(SOURCE_TABLES[feed].ddl)
            .options(**options)
            .parquet(input_dirs[feed])
            for feed in self.feeds
        }
        taps = self.select(standardize(union_feeds(streams, keep_terminal=True)))
        sink_warehouse = warehouse.reopened()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            taps.writeStream.foreachBatch(
                lambda batch, batch_id: self.apply(sink_warehouse, batch, batch_id)
            )
            .option("checkpointLocation", self._checkpoint(warehouse))
            .outputMode("update")
            .trigger(**trigger)
            .start()
        )

    def apply(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch's changes together with its batch id and streaming query id.

        After a crash Spark replays the last batch; its id shows whether it was already committed.
        A new or restored checkpoint is rejected because its batch ids would refer to other files.
        """
        warehouse.refresh()
        checkpoint = Folder(warehouse.spark, self._checkpoint(warehouse))
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        stored_query_id, last_batch_id = warehouse.notes(_PROGRESS_KEY).get(
            self.table.name, (query_id, -1)
        )
        if stored_query_id != query_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise CheckpointMismatchError(
                f"{checkpoint.path} does not match the stored table"
            )
        if batch_id <= last_batch_id:
            # Already committed, but the batch must still be consumed to update Spark's state store.
            batch.write.format("noop").mode("append").save()
            return
        batch = apply_prior_erasures(warehouse, self.table, batch)
        staged_writes = self.update(warehouse, batch, Run(f"stream__{batch_id}"))
        warehouse.publish(
            *staged_writes,
            notes={_PROGRESS_KEY: {self.table.name: (query_id, batch_id)}},
        )

    def _checkpoint(self, warehouse: Warehouse) -> str:
        return f"{warehouse.root}/streams/{self.table.name}"
