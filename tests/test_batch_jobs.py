import json
import time
from restframe.operators.batching import assign_request_ids
from restframe.sources.recordings import replay_batches
from tests.support.tables import START, make_call, make_df, collect_sorted


def make_delete_calls(spark, batch_keys):
    return make_df(
        spark,
        "api_calls",
        [
            make_call(n, "files.delete", batch=key, fileId=f"f{n}")
            for n, key in enumerate(batch_keys)
        ],
    )


def make_batch_reply(batch_id, round_no, reply):
    reply_fields = {
        "status": reply.status,
        "content_type": reply.headers["content-type"],
        "body": reply.body.decode(),
    }
    return {
        "batch_id": batch_id,
        "round_no": round_no,
        "received_at": START,
        **reply_fields,
    }


def test_generated_ids_skip_explicit_ids_until_batch_is_full(spark):
    request_ids = [None, "3", None, "2", "3", None, "03", "1", None, "new"]
    assigned_df = assign_request_ids(
        make_delete_calls(spark, [(1, request_id) for request_id in request_ids]),
        size=5,
    )
    assert [
        row[1]
        for row in collect_sorted(
            assigned_df, "call_id", "coalesce(assigned_id, verdict)"
        )
    ] == [
        *("1", "3", "2", "duplicate_id", "duplicate_id", "4", "03"),
        *["batch_full"] * 3,
    ]
