import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from restframe.jobs import media
from restframe.operators.uploads import (
    files_to_upload_objects,
    plan_resume_actions,
    split_media,
)
from restframe.sources.files import read_media_files, write_files
from restframe.sources.tables import load
from tests.models import media as models
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df, collect_sorted

PAYLOAD = bytes(range(246, 256))


def make_media_object(object_id=1, **overrides):
    defaults = {
        "method_id": "depot.files.insert",
        "file_name": "x",
        "resumable": True,
        "size_known": True,
        "chunk_size": 4,
    }
    return {"object_id": object_id, "payload": PAYLOAD, **defaults, **overrides}


def make_scripted_responder(*replies):
    return lambda request, _: (
        replies[request.step] if request.step < len(replies) else None
    )


def session_put_requests(requests):
    return [
        (request.uri, request.headers["content-range"], request.body)
        for request in requests
        if request.verb == "PUT"
    ]


def test_existing_file_is_not_overwritten(spark, output):
    def write(content):
        return write_files(
            spark.sql("SELECT 'a' AS name, 0 AS first_byte, ? AS content", [content]),
            output,
        ).collect()

    assert write(b"first") == write(b"first")
    with pytest.raises(PythonException, match="already holds"):
        write(b"second")
    assert [path.read_bytes() for path in Path(output).iterdir()] == [b"first"]


def read_downloaded_files(output):
    return {
        path.name: path.read_bytes()
        for path in Path(output, "objects").rglob("*")
        if path.is_file()
    }


def make_download_requests(spark, n=1):
    return spark.range(1, n + 1).selectExpr("id AS download_id", "'/full' AS uri")


def test_file_backed_and_inline_payloads_produce_same_chunks(spark, tmp_path):
    (tmp_path / ".hidden").write_bytes(PAYLOAD)
    (tmp_path / f".{'0' * 32}.partial").write_bytes(PAYLOAD)

    def collect_chunks_and_resume_actions(max_inline_bytes):
        objects_df = files_to_upload_objects(
            read_media_files(spark, str(tmp_path), max_inline_bytes), "m", chunk_size=4
        )
        step = {
            "object_id": objects_df.first().object_id,
            "step_no": 1,
            "phase": "chunk",
            "status": 308,
        }
        resume_actions_df = plan_resume_actions(
            objects_df, make_df(spark, "upload_log", [step | {"range_header": "0-2"}])
        )
        return collect_sorted(split_media(objects_df)), collect_sorted(
            resume_actions_df
        )

    chunks, resume_actions = collect_chunks_and_resume_actions(max_inline_bytes=5)
    assert [(row[4], row[6]) for row in chunks] == [
        ("bytes 0-3/10", PAYLOAD[:4]),
        ("bytes 4-7/10", PAYLOAD[4:8]),
        ("bytes 8-9/10", PAYLOAD[8:]),
    ]
    assert (chunks, resume_actions) == collect_chunks_and_resume_actions(
        max_inline_bytes=10
    )


def test_object_is_stored_in_blocks(spark, output, stored):
    log_df = make_df(
        spark,
        "download_log",
        [{"download_id": 1, "step_no": 0, "status": 200, "payload": PAYLOAD}],
    )
    assert collect_sorted(
        media.assemble_media(log_df, output, block_bytes=3), "sha256"
    ) == [hashlib.sha256(PAYLOAD).hexdigest()]
    assert collect_sorted(stored("objects"), "first_byte", "content") == [
        (n, PAYLOAD[n : n + 3]) for n in (0, 3, 6, 9)
    ]


def test_block_size_does_not_affect_assembled_media(spark, datasets, output):
    assembled_df = media.assemble_media(
        load(spark, datasets["awkward"].folder, "download_log"), output, block_bytes=3
    )
    assert_same_rows(assembled_df.collect(), models.assemble_media(datasets["awkward"]))


def test_split_and_assemble_round_trips_payloads(spark, datasets, output, stored):
    objects_df = load(spark, datasets["sf0.01"].folder, "media_objects").where(
        "size_known"
    )
    log_df = split_media(objects_df).selectExpr(
        *(
            "object_id AS download_id",
            "chunk_no AS step_no",
            "206 AS status",
            "content_range",
            "content AS payload",
        ),
        *("n_bytes AS content_length", "'' AS uri", "'' AS content_location"),
    )
    media.assemble_media(log_df, output)
    expected_df = objects_df.where(
        "resumable AND coalesce(chunk_size, 1) NOT IN (0, -2)"
    )
    assert collect_sorted(
        stored("objects"), "download_id", "content"
    ) == collect_sorted(expected_df, "object_id", "payload")
