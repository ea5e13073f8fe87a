"""Split flights by whole days to prevent leakage between training and test data.

Splits are computed from one entry per calendar day and applied as filters on the day column,
which are pushed down to the file scans.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from rampwatch.functions import literals
from rampwatch.functions.logic import case_when
from rampwatch.functions.times import date_filter
from rampwatch.operators.frames import with_columns, collect_distinct_days, aggregate_by
from rampwatch.schema import DAY

MAX_FOLDS = 5


@dataclass(frozen=True)
class TemporalSplit:
    """A split that trains on days up to and including ``cutoff`` and holds out later or null days."""

    cutoff: date

    @classmethod
    def halving(cls, days: Iterable[date | None]) -> "TemporalSplit":
        """Assign the earlier half of the distinct days to training, regardless of their flight counts."""
        sorted_days = sorted({day for day in days if day is not None})
        if len(sorted_days) < 2:
            raise ValueError(
                f"Splitting by date needs flights on at least two different days; found {len(sorted_days)}."
            )
        return cls(sorted_days[len(sorted_days) // 2 - 1])

    @classmethod
    def of(cls, flights: DataFrame) -> "TemporalSplit":
        """Split the distinct departure days of ``flights`` in half."""
        return cls.halving(collect_distinct_days(flights))

    @property
    def is_training(self) -> str:
        """SQL predicate that selects training rows."""
        return f"{DAY} <= {literals.date_literal(self.cutoff)}"

    @property
    def is_holdout(self) -> str:
        """SQL predicate that selects holdout rows."""
        return f"({DAY} > {literals.date_literal(self.cutoff)} OR {DAY} IS NULL)"

    def mark(self, flights: DataFrame) -> DataFrame:
        """Add ``dataset_split``: train or test."""
        return with_columns(
            flights, dataset_split=f"IF({self.is_training}, 'train', 'test')"
        )


@dataclass
class Fold:
    """The validation days of one cross-validation fold."""

    number: int
    days: list[date]
    flights: int = 0

    @property
    def contains(self) -> str:
        """SQL predicate that selects the fold's rows."""
        return date_filter(DAY, self.days)


def build_balanced_folds(
    daily_counts: Mapping[date | None, int],
    split: TemporalSplit,
    max_folds: int = MAX_FOLDS,
) -> list[Fold]:
    """Build folds of similar size by greedily assigning each training day, largest first, to the smallest fold."""
    training_days = [
        (count, day)
        for day, count in daily_counts.items()
        if day is not None and day <= split.cutoff
    ]
    if len(training_days) < 2:
        raise ValueError(
            f"Cross-validation needs at least two training days; found {len(training_days)}."
        )
    if max_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds; got {max_folds}.")
    folds = [
        Fold(number, []) for number in range(1, min(max_folds, len(training_days)) + 1)
    ]
    for count, day in sorted(training_days, reverse=True):
        smallest_fold = min(folds, key=lambda fold: fold.flights)
        smallest_fold.days.append(day)
        smallest_fold.flights += count
    return folds


def build_split_and_folds(
    flights: DataFrame, max_folds: int = MAX_FOLDS
) -> tuple[TemporalSplit, list[Fold]]:
    """Split the days in half and assign the earlier half to folds. Raise ``ValueError`` if there are too few days."""
    daily_counts = dict(aggregate_by(flights, [DAY], flights="count(*)").collect())
    split = TemporalSplit.halving(daily_counts)
    return split, build_balanced_folds(daily_counts, split, max_folds)


def add_fold_columns(training_df: DataFrame, folds: list[Fold]) -> DataFrame:
    """Add each training row's ``fold`` and that fold's size, ``fold_flights``."""
    return with_columns(
        training_df,
        fold=case_when((fold.contains, str(fold.number)) for fold in folds),
        fold_flights=case_when((fold.contains, f"{fold.flights}L") for fold in folds),
    )
