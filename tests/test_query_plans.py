"""Single-plan queries prune their scans, avoid unnecessary shuffles, and run entirely in the JVM."""

import re

import pytest

from restframe.queries.index import all_queries


@pytest.fixture
def plan_of(spark, datasets, capsys):
    def explain(name):
        all_queries()[name](spark, datasets["sf0.01"].folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "latency_percentiles",
            "call_id attempt method_id elapsed_ms",
            "IsNotNull(elapsed_ms)",
        ),
        (
            "traffic_forecast",
            "call_id attempt method_id sent_at",
            "LessThan(sent_at,2025-03-15T00:00)",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(plan_of, name, columns, pushed):
    plan = plan_of(name)
    assert (
        re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == columns.split()
    )
    assert pushed in re.search("PushedFilters: (.*)", plan)[1]


def test_rollup_shuffles_narrow_call_rows_before_expanding_grouping_sets(plan_of):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[[0-9]+\]: (.*)", plan_of("traffic_rollup")
    )
    shuffled_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    per_call_shuffles = [
        columns for columns in shuffled_columns if "call_id" in columns
    ]
    assert per_call_shuffles
    assert not any(
        columns & {"spark_grouping_id", "service", "body"}
        for columns in per_call_shuffles
    )
