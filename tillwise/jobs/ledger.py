"""Track which delivered lines a table has ingested, so that each is processed exactly once.

A delivery may arrive in several files, days apart, through a batch load or a stream, so its lines are tracked by id.
A per-day row count and checksum identify the unchanged days, and only the remaining days are compared by id.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, coalesce, col, lit, xxhash64

from tillwise.operators.ingest import FEED_ORDER, delivery_days, is_delivered_on
from tillwise.sources.store import Change, Store


@dataclass(frozen=True)
class ProcessedLineTracker:
    """Tracks processed lines in a store, using a table of line ids and a checksum mark, both called ``name``."""

    name: str

    def pending_days(self, store: Store, feed_df: DataFrame) -> list[str]:
        """Return the delivery days with unprocessed lines in ``feed_df``, in ascending order."""
        checksums = store.mark(self.name, {})
        changed_days = {
            day
            for day, summary in _daily_checksums(feed_df).items()
            if summary != checksums.get(day)
        }
        tracked_days = sorted(changed_days.intersection(checksums))
        late_arrival_days = (
            delivery_days(self.unseen(store, feed_df, tracked_days))
            if tracked_days
            else []
        )
        return sorted(changed_days.difference(checksums).union(late_arrival_days))

    def unseen(
        self, store: Store, feed_df: DataFrame, days: Sequence[str]
    ) -> DataFrame:
        """Return the unprocessed lines delivered on ``days``.

        Lines above their day's high-water mark (the highest processed id) need no comparison. The rest are first
        anti-joined on ids alone, so that full rows are shuffled only for the days with missing lines.
        """
        lines_df = feed_df.where(is_delivered_on(days))
        tracked_days = sorted(store.mark(self.name, {}).keys() & days)
        if not tracked_days:
            return lines_df
        processed_df = store.read(self.name).where(is_delivered_on(tracked_days))
        max_ids_df = processed_df.groupBy("delivered_on").agg(
            F.max("line_id").alias("_highest_id")
        )
        lines_df = lines_df.join(broadcast(max_ids_df), "delivered_on", "left")
        is_above_max_id = coalesce(col("line_id") > col("_highest_id"), lit(True))
        missing_df = lines_df.where(~is_above_max_id).join(
            processed_df, list(FEED_ORDER), "left_anti"
        )
        missing_df = missing_df.where(is_delivered_on(delivery_days(missing_df)))
        return (
            lines_df.where(is_above_max_id)
            .unionByName(missing_df)
            .select(feed_df.columns)
        )

    def record(self, change: Change, lines_df: DataFrame) -> None:
        checksums = dict(change.store.mark(self.name, {}))
        for day, (count, checksum) in _daily_checksums(
            change.append(self.name, lines_df.select(*FEED_ORDER))
        ).items():
            previous_count, previous_checksum = checksums.get(day, (0, 0))
            checksums[day] = [previous_count + count, previous_checksum ^ checksum]
        change.mark(self.name, checksums)

    def forget(self, change: Change) -> None:
        change.withdraw(self.name)
        change.mark(self.name, {})


def _daily_checksums(lines_df: DataFrame) -> dict[str, list[int]]:
    """Return the row count and line id checksum for each day. With one row per day, the result is safe to collect."""
    daily_df = lines_df.groupBy("delivered_on").agg(
        F.count("*"), bit_xor(xxhash64("line_id"))
    )
    return {
        day.isoformat(): [count, checksum]
        for day, count, checksum in daily_df.collect()
    }
