"""Traffic rollup tests for calls that span groups or contain edge-case rows. All attempts are synthetic."""

from datetime import timedelta

import pytest

from restframe.operators.traffic import traffic_rollup
from restframe.sources.tables import load
from tests.models import traffic as model
from tests.support.compare import assert_same_rows
from tests.support.tables import START, Tables, make_df, collect_sorted, write_table

DAY = START.date()


def attempt(call_id, attempt_number, method_id="depot.get", day_offset=0, **overrides):
    row = {
        "call_id": call_id,
        "attempt": attempt_number,
        "method_id": method_id,
        "sent_at": START + timedelta(days=day_offset),
    }
    return row | {"status": 200} | overrides


@pytest.fixture
def rollup_of(spark):
    return lambda *rows: collect_sorted(
        traffic_rollup(make_df(spark, "call_attempts", rows))
    )


@pytest.mark.parametrize(
    "numbers", [range(20), range(1000), range(500, 600), range(-5, 3)], ids=str
)
def test_counts_each_call_once_per_group(spark, tmp_path, numbers):
    # The depot service's methods are not contiguous when sorted by name.
    methods = ["depot", "depot-old.get", "depot.get", "depot.list", ""]
    rows = [
        attempt(
            call_id,
            n,
            methods[n % 5],
            n // 7,
            status=[200, 503, None][n % 3],
            elapsed_ms=n,
            body="é" * (n % 4),
        )
        for call_id in (1, 2)
        for n in numbers
    ]
    write_table(
        tmp_path / "call_attempts.parquet",
        "call_attempts",
        [*rows, *rows[::3], attempt(3, 0)],
    )
    rollup_df = traffic_rollup(load(spark, str(tmp_path), "call_attempts"))
    assert_same_rows(collect_sorted(rollup_df), model.traffic_rollup(Tables(tmp_path)))


def test_null_call_ids_are_excluded_from_call_count(rollup_of):
    rows = rollup_of(
        attempt(None, 0), attempt(None, 0), attempt(None, None), attempt(None, 1)
    )
    assert [row[4:] for row in rows] == [(3, 0, 1, 0, 0, None)] * 4


def test_distinct_rows_with_same_attempt_number_are_not_deduplicated(rollup_of):
    rows = rollup_of(
        *(
            attempt(1, n, status=status)
            for n in (0, None, 1)
            for status in (200, 204, 204, None)
        )
    )
    assert [row[4:] for row in rows] == [(9, 1, 3, 3, 0, None)] * 4


def test_null_methods_and_dates_are_distinct_from_subtotals(rollup_of):
    rows = rollup_of(
        attempt(1, 0, None, sent_at=None),
        attempt(1, 1, None, sent_at=None),
        attempt(1, 2),
        attempt(1, 3, sent_at=None),
    )
    assert [row[:6] for row in rows] == [
        (0, None, None, None, 4, 1),
        (1, None, None, None, 2, 1),
        (1, "depot", None, None, 2, 1),
        (2, None, None, None, 2, 1),
        (2, "depot", "depot.get", None, 2, 1),
        (3, None, None, None, 2, 1),
        (3, "depot", "depot.get", None, 1, 1),
        (3, "depot", "depot.get", DAY, 1, 1),
    ]


def test_empty_input_produces_no_grand_total(rollup_of):
    assert rollup_of() == []
