"""Replay historical data through a streaming job to rebuild its output or test recovery."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, size

from tradebook.functions.literals import typed_literal
from tradebook.session import run_concurrently, settings
from tradebook.sources.folder import Folder
from tradebook.streaming.job import StreamingJob

DEFAULT_NUM_BATCHES = 3

# Returns a column that assigns a batch number to each row of a table.
BatchingStrategy = Callable[[DataFrame], Column]


def in_equal_ranges(batches: int, table: DataFrame) -> Column:
    """Assign batch numbers by splitting ``seq`` into ``batches`` consecutive, equal-width ranges."""
    min_seq, max_seq = table.agg(F.min("seq"), F.max("seq")).first()
    width = ((max_seq or 0) - (min_seq or 0) + 1) / batches
    return least(
        floor((col("seq").cast("double") - lit(min_seq)) / width), lit(batches - 1)
    )


def at_times(times: Sequence[datetime], clock: str, table: DataFrame) -> Column:
    """Assign batch numbers by the timestamp column ``clock``, with batch ``i`` ending at ``times[i]`` inclusive."""
    return _count_boundaries_below(
        typed_literal([time.isoformat() for time in times], "array<timestamp_ntz>"),
        col(clock),
    )


def at_times_in_order(
    times: Sequence[datetime], clock: str, table: DataFrame
) -> Column:
    """Like :func:`at_times`, but preserve ``seq`` order by moving rows with a lower ``seq`` into earlier batches."""
    max_seq_by_batch = dict(
        table.groupBy(at_times(times, clock, table)).agg(F.max("seq")).collect()
    )
    boundaries = accumulate(
        (max_seq_by_batch.get(batch_no, -(2**63)) for batch_no in range(len(times))),
        max,
    )
    return _count_boundaries_below(
        typed_literal(list(boundaries), "array<long>"), col("seq")
    )


def _count_boundaries_below(boundaries: Column, value: Column) -> Column:
    return size(F.filter(boundaries, lambda boundary: boundary < value))


class ReplaySource:
    """Exposes a stored table as a file stream, one batch at a time."""

    def __init__(self, table: DataFrame, folder: str):
        self.table = table
        self._folder = Folder(table.sparkSession, folder)
        self._inbox, self._ready = self._folder / "inbox", self._folder / "ready"
        self._inbox.create()
        self._staged = max(self._ready.names(), default="").removesuffix(".json")

    @property
    def has_begun(self) -> bool:
        """Whether staging has completed at least once."""
        return bool(self._staged)

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame with the table's schema."""
        reader = self.table.sparkSession.readStream.schema(self.table.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._inbox.path)

    def stage(self, strategy: BatchingStrategy) -> None:
        """Stage the table's undelivered rows, partitioned by batch. Call this only when no batches are pending."""
        new_rows = self.table
        if self.has_begun:
            reader = self.table.sparkSession.read.schema(self.table.schema).option(
                "recursiveFileLookup", "true"
            )
            new_rows = new_rows.exceptAll(reader.parquet(self._inbox.path))
        attempt = f"staged-{len(self._folder.names()):06d}"
        new_rows.withColumn("batch", strategy(new_rows)).write.partitionBy(
            "batch"
        ).parquet(f"{self._folder.path}/{attempt}")
        self._ready.write_json(f"{attempt}.json", {})
        self._staged = attempt

    def waiting(self) -> list[int]:
        """Return the numbers of the batches that are staged but not yet delivered."""
        return (
            list(map(int, (self._folder / self._staged).partition_values()))
            if self.has_begun
            else []
        )

    def deliver(self, batch_no: int) -> None:
        """Move batch ``batch_no`` into the stream's input directory, if it is pending for this source."""
        if batch_no in self.waiting():
            (self._folder / self._staged).move(
                f"batch={batch_no}", self._inbox, f"{self._staged}-{batch_no}"
            )


def replay(
    job: StreamingJob,
    *tables: DataFrame,
    batches: int | Sequence[BatchingStrategy] = DEFAULT_NUM_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream ``tables`` through ``job`` in arrival order and return its result.

    ``batches`` is either a number of equal-width ``seq`` ranges or one batching strategy per table. The query
    stops after each batch and resumes from its checkpoint for the next. Calling this again with the same root
    first finishes any interrupted replay and then streams the rows added to the tables since.

    Spark fixes the number of state partitions at a checkpoint's first batch. Set it with ``state_partitions``,
    which defaults to the session's number of shuffle partitions.
    """
    sources = [
        ReplaySource(table, f"{job.root}/replay/{index}")
        for index, table in enumerate(tables)
    ]
    writer = job.writer(*(source.stream() for source in sources)).trigger(
        availableNow=True
    )

    def run_query() -> None:
        with settings(
            job.spark,
            (
                {"spark.sql.shuffle.partitions": state_partitions}
                if state_partitions
                else {}
            ),
        ):
            query = writer.start()
        query.awaitTermination()

    def process_pending_batches() -> None:
        for batch_no in sorted(
            {batch_no for source in sources for batch_no in source.waiting()}
        ):
            for source in sources:
                source.deliver(batch_no)
            run_query()

    if any(source.has_begun for source in sources):
        run_query()
        process_pending_batches()
    strategies = (
        [partial(in_equal_ranges, batches)] * len(sources)
        if isinstance(batches, int)
        else batches
    )
    run_concurrently(
        job.spark,
        *(
            partial(source.stage, strategy)
            for source, strategy in zip(sources, strategies, strict=True)
        ),
    )
    process_pending_batches()
    return job.result()
