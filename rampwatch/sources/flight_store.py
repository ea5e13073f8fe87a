"""The persisted flight table that updates are upserted into."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rampwatch.operators.frames import collect_distinct_days
from rampwatch.operators.updates import apply_updates, as_unrevised, latest_versions
from rampwatch.sources.day_tables import Days, DayTable
from rampwatch.sources.outputs import OutputFolder


@dataclass(frozen=True)
class FlightStore:
    """Flight records partitioned by day. Each tracks its latest update so stale updates cannot overwrite it."""

    table: DayTable

    @classmethod
    def within(cls, outputs: OutputFolder) -> "FlightStore":
        """Return the flight store in the given output folder."""
        return cls(DayTable(outputs.spark, outputs.path("flights")))

    def start_from(self, flights: DataFrame) -> None:
        """Seed the table with the original schedule if it does not exist yet."""
        if not self.table.exists():
            self.table.replace_days(as_unrevised(flights))

    def merge(self, updates: DataFrame) -> Days:
        """Upsert a batch and return the affected days. The day is part of the key, so no other partition is read."""
        days = collect_distinct_days(updates)
        if self.table.exists():
            self.table.rewrite_days(
                days, lambda existing: apply_updates(existing, updates)
            )
        else:
            self.table.replace_days(latest_versions(updates))
        return days
