import json

import pytest
from restframe.operators.catalog import build_method_catalog
from restframe.operators.formats import negotiate_formats
from tests.support.descriptions import build_description
from tests.support.tables import make_call, make_df, collect_sorted


def make_get_calls(spark, *call_ids, **options):
    return make_df(
        spark,
        "api_calls",
        [make_call(n, "files.get", fileId=f"f{n}", **options) for n in call_ids],
    )


def test_zero_quality_excludes_format_only_when_enabled(spark, methods):
    calls_df = make_df(
        spark,
        "api_calls",
        [
            make_call(1, "files.export")
            | {"accept_header": "text/plain;q=0, application/*"}
        ],
    )
    assert collect_sorted(negotiate_formats(calls_df, methods), "best_type") == [
        "text/plain"
    ]
    assert collect_sorted(
        negotiate_formats(calls_df, methods, zero_refuses=True), "best_type"
    ) == ["application/pdf"]
