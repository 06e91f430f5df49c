"""Compare query results with the expected rows from a reference model or SQL query."""

import json
from collections import Counter


def assert_same_rows(actual, expected):
    """Assert that rows match regardless of order, comparing doubles to 12 significant digits."""

    def count_rows(rows):
        return Counter(
            tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    examples = (
        f"extra {sorted(extra, key=repr)[:3]}, missing {sorted(missing, key=repr)[:3]}"
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} extra and {len(missing)} missing rows: {examples}"
