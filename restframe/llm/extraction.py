"""Extract the main text of web pages by diffing each page against the nearest URL on the same host.

Pages with neighbouring paths usually share a template. Their lines are aligned by longest common
subsequence, and the shared lines are removed as boilerplate.

Diffing misses boilerplate that varies between pages, such as adverts and reader comments, and would remove a
paragraph that two articles happen to share. Markup therefore takes precedence wherever it classifies a line.
"""

import re
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lower,
    regexp_extract,
    size,
    struct,
    xxhash64,
)

from restframe.llm.frames import (
    Columns,
    add_computed_columns,
    null_safe_left_join,
    broadcast_if_small,
    unique_column_name,
    workspace,
)
from restframe.llm.page_lines import Line, extract_page_lines
from restframe.llm.ragged import Texts, hash_ranges, uint64_windows, lengths_to_offsets
from restframe.plans.lineage import materialize
from restframe.plans.ordered import highest, with_preceding_aggregates
from restframe.plans.tasks import Record, map_rows

# Pages are shuffled as one fingerprint per line: its hash, its byte length if it may be article text, and
# whether diffing is allowed to remove it.
_LINE_FINGERPRINT_DTYPE = np.dtype(
    [("hash", "<u8"), ("weight", "<u4"), ("undecided", "?")]
)
# A neighbour sharing at least this fraction of a page's text is a duplicate article and cannot reveal the template.
_MIRROR_THRESHOLD = 0.95
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column with each page's main text, with blocks separated by blank lines.

    `pages` must have `url` and `html` columns. Each host's pages are sorted by path. A page's nearest neighbour
    is whichever adjacent page shares more leading path segments; on a tie, a line must match both to be removed.
    Only line hashes are sorted, using range partitioning, so a large host is spread across many tasks.

    Null html produces empty text. Extraction relies on markup alone for a page that has no host, is the only
    page on its host or is adjacent only to its own duplicates. Duplicate rows get the same text.
    """
    page_id = xxhash64("url", "html")
    shared_col = unique_column_name(pages, "shared")
    with workspace(pages.sparkSession) as save_result:
        template_lines = save_result(
            _find_template_lines(pages, page_id).toDF("page", shared_col)
        )
    joined = null_safe_left_join(
        pages, broadcast_if_small(template_lines, size(shared_col)), page=page_id
    )
    return add_computed_columns(
        joined, [col("html"), col(shared_col)], _remove_template_lines, "text string"
    ).drop(shared_col)


def _find_template_lines(pages: DataFrame, page_id: Column) -> DataFrame:
    """Return the indices of the template lines to remove, for each page that has any."""
    url_parts = pages.select(
        "html",
        page_id.alias("page"),
        lower(regexp_extract("url", _URL, 1)).alias("host"),
        regexp_extract("url", _URL, 2).alias("path"),
    ).where("host != ''")
    fingerprints = materialize(
        add_computed_columns(
            url_parts, [col("html")], _fingerprint_lines, "outline binary"
        )
        .drop("html")
        .distinct()
    )
    previous_page = highest(struct("path", "page", "outline"))
    pairs = with_preceding_aggregates(
        fingerprints, ["host"], ["path", "page"], before=previous_page
    ).where("before IS NOT NULL")
    diffs = map_rows(
        pairs, _diff_page_pair, "page bigint, nearness int, lines array<int>"
    )
    diff_struct = struct("nearness", "lines")
    diffs_by_page = diffs.groupBy("page").agg(
        F.max(diff_struct).alias("near"), F.min(diff_struct).alias("far")
    )
    template_lines = expr(
        "if(near.nearness = far.nearness, array_intersect(near.lines, far.lines), near.lines)"
    )
    return diffs_by_page.select("page", template_lines.alias("lines")).where(
        size("lines") > 0
    )


def _parse_pages(pages: Texts) -> Iterator[list[Line]]:
    return (
        extract_page_lines(page.decode(errors="replace"))
        for page in pages.to_arrow().to_pylist()
    )


def _fingerprint_lines(pages: Texts) -> Columns:
    parsed = list(_parse_pages(pages))
    lines = [line for page in parsed for line in page]
    texts = Texts.of([line.text for line in lines])
    records = np.zeros(len(lines), _LINE_FINGERPRINT_DTYPE)
    records["hash"] = hash_ranges(
        uint64_windows(texts.data), texts.offsets[:-1], texts.offsets[1:]
    )
    records["weight"] = texts.lengths * [line.possible for line in lines]
    records["undecided"] = [line.possible and not line.certain for line in lines]
    return [
        Texts(
            records.view(np.uint8),
            lengths_to_offsets([len(page) for page in parsed])
            * _LINE_FINGERPRINT_DTYPE.itemsize,
        ).to_arrow()
    ]


def _diff_page_pair(pair: Record) -> Iterator[Record]:
    """Diff two adjacent pages and yield the candidate template lines of each, unless the other duplicates it."""
    pages = pair, pair["before"]
    page_fingerprints = [
        np.frombuffer(page["outline"], _LINE_FINGERPRINT_DTYPE) for page in pages
    ]
    segment_pairs = zip(*(re.split("[/?]", page["path"]) for page in pages))
    common_prefix_len = len(
        list(takewhile(lambda segments: segments[0] == segments[1], segment_pairs))
    )
    aligned = longest_common_subsequence(
        page_fingerprints[0]["hash"], page_fingerprints[1]["hash"]
    )
    for page, fingerprints, indices in zip(pages, page_fingerprints, aligned):
        if (
            fingerprints["weight"][indices].sum()
            < _MIRROR_THRESHOLD * fingerprints["weight"].sum()
        ):
            yield {
                "page": page["page"],
                "nearness": common_prefix_len,
                "lines": indices[fingerprints["undecided"][indices]].tolist(),
            }


def longest_common_subsequence(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one longest common subsequence in each input, using linear memory (Hirschberg, 1975)."""
    matches = []
    pending = [(list(enumerate(left.tolist())), list(enumerate(right.tolist())))]
    while pending:
        a, b = pending.pop()
        common = {value for _, value in a} & {value for _, value in b}
        a, b = [item for item in a if item[1] in common], [
            item for item in b if item[1] in common
        ]
        for _ in range(2):
            while a and b and a[-1][1] == b[-1][1]:
                matches.append((a.pop()[0], b.pop()[0]))
            a, b = a[::-1], b[::-1]
        if len(a) == 1:
            matches.extend(
                [(a[0][0], index) for index, value in b if value == a[0][1]][:1]
            )
        elif a and b:
            a_values = left[[index for index, _ in a]]
            b_values = right[[index for index, _ in b]]
            mid = len(a) // 2
            forward = _lcs_lengths(a_values[:mid], b_values)
            backward = _lcs_lengths(a_values[mid:][::-1], b_values[::-1])
            split = int((forward + backward[::-1]).argmax())
            pending += [(a[:mid], b[:split]), (a[mid:], b[split:])]
    return tuple(np.array(sorted(matches), np.int64).reshape(-1, 2).T)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row


def _remove_template_lines(pages: Texts, shared: pa.Array) -> Columns:
    def join_content_lines(lines: list[Line], excluded: set[int]) -> str:
        return "\n\n".join(
            line.text
            for index, line in enumerate(lines)
            if line.possible and index not in excluded
        )

    return [
        [
            join_content_lines(lines, set(excluded or ()))
            for lines, excluded in zip(_parse_pages(pages), shared.to_pylist())
        ]
    ]
