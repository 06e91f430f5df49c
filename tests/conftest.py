import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import cloudpickle

import tests
from restframe.operators.catalog import build_method_catalog
from restframe.plans.lineage import materialize
from restframe.queries.index import all_queries
from restframe.session import build_session
from restframe.sources.store import open_table
from tests.support import awkward
from tests.support.descriptions import PINNED_SERVICES
from tests.support.tables import Tables, make_df

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.artifact.isolation.enabled": "false",
        # The edge-case tables include a DST transition in this zone. Results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("restframe-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def datasets(spark, data_root, tmp_path_factory):
    folders = {
        name: os.path.join(data_root, name) for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    folders |= {name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")}
    awkward.write_empty_tables(folders["empty"])
    awkward.write_tables(folders["awkward"], seed=1)
    return {name: Tables(folder) for name, folder in folders.items()}


@pytest.fixture(scope="session")
def result_of(request, spark, datasets):
    """Return a function that gets a query's result on a dataset as a list of dicts.

    Queries on small data spend most of their time waiting, so those used by the selected tests run concurrently.
    """

    def run_query(query, dataset):
        return (
            all_queries()[query](spark, datasets[dataset].folder).toArrow().to_pylist()
        )

    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_dataset_pairs = dict.fromkeys(
        (p["query"], p["dataset"])
        for p in test_params
        if {"query", "dataset"} <= p.keys()
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {pair: pool.submit(run_query, *pair) for pair in query_dataset_pairs}
    return lambda *pair: futures[pair].result() if pair in futures else run_query(*pair)


@pytest.fixture(scope="session")
def descriptions(spark):
    return make_df(spark, "pinned_services", PINNED_SERVICES)


@pytest.fixture(scope="session")
def methods(descriptions):
    return materialize(build_method_catalog(descriptions))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    """Return a function that reads a table written under `output` by name."""
    return lambda name: open_table(spark, f"{output}/{name}").read()
