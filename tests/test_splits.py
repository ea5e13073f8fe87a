"""Test the temporal train/test split and cross-validation folds grouped by day."""

import pytest

from rampwatch.operators.splits import TemporalSplit, build_balanced_folds
from rampwatch.schema import SPLIT
from tests.support import collect_column
from tests.tables import day, make_flight, table


def test_cutoff_is_last_day_of_first_half():
    assert TemporalSplit.halving([None, *map(day, range(15))]).cutoff == day(6)
    assert TemporalSplit.halving([day(40), day(0), day(0), day(0)]).cutoff == day(0)


@pytest.mark.parametrize("days", [[], [None], [day(0), day(0), None]])
def test_split_requires_two_distinct_days(days):
    with pytest.raises(ValueError, match="at least two different days"):
        TemporalSplit.halving(days)


def test_flights_with_null_date_are_assigned_to_holdout(spark):
    flights_df = table(
        spark,
        "flight_level",
        [
            make_flight(number=n, day=flight_date)
            for n, flight_date in enumerate([day(0), day(1), None])
        ],
    )
    split = TemporalSplit.of(flights_df)
    assert collect_column(split.mark(flights_df), SPLIT) == ["train", "test", "test"]
    assert collect_column(flights_df.filter(split.is_holdout), "flight_number") == [
        1,
        2,
    ]


def test_days_are_assigned_to_smallest_fold_by_descending_count_then_date():
    flights_per_day = {
        day(0): 10,
        day(1): 4,
        day(2): 4,
        day(3): 3,
        day(4): 1,
        day(9): 99,
        None: 99,
    }
    folds = build_balanced_folds(flights_per_day, TemporalSplit(day(4)), max_folds=3)
    assert [fold.days for fold in folds] == [
        [day(0)],
        [day(2), day(3)],
        [day(1), day(4)],
    ]
    assert [fold.flights for fold in folds] == [10, 7, 5]


def test_fold_count_is_capped_at_training_day_count():
    assert (
        len(
            build_balanced_folds(
                {day(0): 1, day(1): 1, day(2): 1}, TemporalSplit(day(1))
            )
        )
        == 2
    )


def test_cross_validation_requires_two_training_days():
    with pytest.raises(ValueError, match="at least two training days"):
        build_balanced_folds({day(0): 5, day(1): 5, day(2): 5}, TemporalSplit(day(0)))
