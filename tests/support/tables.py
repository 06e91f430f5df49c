"""Helpers for reading tables as Python rows and building small test tables."""

from collections import namedtuple
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from restframe.sources import tables

SCHEMAS = tables.SCHEMAS | {
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double",
}
START = datetime(2025, 3, 10)


class Tables:
    """Expose each table in a directory as an attribute holding a deduplicated list of named tuples."""

    def __init__(self, folder):
        self.folder = str(folder)

    def with_copies(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**values) for values in table.to_pylist()]

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        setattr(
            self,
            name,
            list({repr(row): row for row in self.with_copies(name)}.values()),
        )
        return getattr(self, name)


def make_arrow_table(name, rows):
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_call(
    call_id, method, body=None, batch=(None, None), account_id=1, **arguments
):
    """Build an `api_calls` row for a depot service method. `batch` is (batch_id, request_id)."""
    return {
        "call_id": call_id,
        "account_id": account_id,
        "queued_at": START + timedelta(seconds=call_id),
        "method_id": f"depot.{method}",
        "args": [{"arg": name, "vals": [value]} for name, value in arguments.items()],
        "body": body,
        "batch_id": batch[0],
        "request_id": batch[1],
    }


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted values if a single column is specified."""
    rows = sorted(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
