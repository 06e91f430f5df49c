import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from restframe.llm import queries
from restframe.llm.pieces import load_vocabulary
from tests.llm import made_up


@pytest.fixture(scope="session")
def corpora(data_root, tmp_path_factory):
    """Return the directories of the provided, edge-case and empty corpora."""
    edge_case_dir = tmp_path_factory.mktemp("awkward-corpus")
    empty_dir = tmp_path_factory.mktemp("empty-corpus")
    made_up.write_tables(edge_case_dir, made_up.make_edge_case_tables())
    made_up.write_tables(empty_dir, dict.fromkeys(made_up.SCHEMAS, []))
    return {
        "given": os.path.join(data_root, "sf0.01"),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="session")
def table_of(corpora):
    return lambda corpus, name: pq.read_table(
        f"{corpora[corpus]}/{name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def outcome_of(request, spark, corpora):
    """Return a function that fetches a query's rows as dicts. Queries for the selected tests run concurrently up front."""

    def run_query(operator, corpus):
        return getattr(queries, operator)(spark, corpora[corpus]).toArrow().to_pylist()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    required_pairs = dict.fromkeys(
        (p["operator"], p["corpus"])
        for p in test_params
        if {"operator", "corpus"} <= p.keys()
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {pair: pool.submit(run_query, *pair) for pair in required_pairs}
    return lambda *pair: futures[pair].result() if pair in futures else run_query(*pair)


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts, with IDs from 0 and extra columns passed as lists."""

    def build(texts, **columns):
        rows = zip(range(len(texts)), texts, *columns.values())
        extra_fields = (
            f", {name} {'int' if name == 'label' else 'string'}" for name in columns
        )
        return spark.createDataFrame(
            list(rows), "doc_id bigint, text string" + "".join(extra_fields)
        ).coalesce(2)

    return build


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def vocabulary(model_file):
    return load_vocabulary(model_file)
