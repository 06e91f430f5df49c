"""Helpers for exporting orders to a shop service and reading them back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    to_json,
    zeroifnull,
)

from restframe.functions.arrays import or_empty
from restframe.jobs.collections import read_collection
from restframe.sources import recordings
from restframe.sources.descriptions import Method, find_methods

LIST_ORDERS = "shop.orders.list"
INSERT_ORDER = Method(
    "shop.orders.insert",
    "https://shop.example/v1/customers/{customerId}/orders",
    "POST",
)
BATCH_URL = "https://shop.example/batch"


def build_order_documents(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Serialize each order and its line items as a JSON `body`.

    A request needs all of an order's line items, so they must be collected into a single row.
    """
    finite_quantity = "if(abs(l_quantity) < double('inf'), l_quantity, NULL)"
    line_struct = expr(
        f"struct(l_linenumber AS line, l_partkey AS product, {finite_quantity} AS quantity)"
    )
    lines_by_order = line_items.groupBy("l_orderkey").agg(
        sort_array(collect_list(line_struct)).alias("lines")
    )
    orders_with_lines = orders.join(
        lines_by_order, col("o_orderkey") == col("l_orderkey"), "left"
    )
    document = expr("struct(o_orderkey AS id, o_orderstatus AS status, lines)")
    return orders_with_lines.withColumn("lines", or_empty("lines")).select(
        "o_orderkey",
        "o_custkey",
        array_size("lines").cast("bigint").alias("n_lines"),
        to_json(document, {"ignoreNullFields": "false"}).alias("body"),
    )


def compute_finished_order_totals(
    pages: DataFrame, descriptions: DataFrame, output_dir: str
) -> DataFrame:
    """Compute the count and total value of finished orders per priority from recorded order list pages."""
    scans = recordings.get_recorded_scans(pages)
    transport = recordings.replay_scans(pages)
    orders, _ = read_collection(
        scans, find_methods(descriptions, LIST_ORDERS), transport, output_dir
    )
    cents = F.round(col("item.total") * 100).cast("bigint")
    finished_orders = orders.where("item.status = 'F'")
    return finished_orders.groupBy(col("item.priority").alias("priority")).agg(
        count("*").alias("n_orders"), zeroifnull(F.sum(cents)).alias("total_cents")
    )
