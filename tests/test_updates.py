"""Test persisted tables under updates, reruns and interruptions."""

from dataclasses import replace

import pytest
from rampwatch.plans import updates_sql
from rampwatch.schema import DAY
from rampwatch.sources.feeds import read_table
from rampwatch.sources.flight_store import FlightStore
from tests.support import assert_matches_sql
from tests.tables import day, feeds, read_rows, table, update

SCHEMA = f"{DAY} date, name string, amount int"


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, outputs):
    update_rows = read_rows(odd_dir, "flight_updates")
    store = FlightStore.within(outputs)
    store.start_from(read_table(spark, odd_dir, "flight_level"))
    for batch in (
        update_rows[2::3],
        update_rows[::3],
        [],
        update_rows[1::3],
        update_rows[::3],
    ):
        store.merge(table(spark, "flight_updates", batch))
    assert_matches_sql(store.table.read(), updates_sql.UPSERT_FLIGHT_UPDATES, odd_dir)
