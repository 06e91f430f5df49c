"""Read files into media tables and write media tables back to files.

Tasks open files through PyArrow's file systems, so the folder must be accessible to PyArrow on the executors.
"""

import hashlib
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from restframe.functions import mime
from restframe.paths import Folder
from restframe.plans.lineage import materialize
from restframe.plans.tasks import (
    Record,
    columns_to_ddl,
    map_groups,
    map_rows,
    create_small_dataframe,
)

MAX_INLINE_BYTES = 256 * 1024 * 1024

_LISTING_FIELDS = "path string, size_bytes bigint, modified_at timestamp_ntz"
_PARTIAL_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.partial")
_URI_ORIGIN_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a fully qualified URI. The path is not percent-decoded."""
    origin = _URI_ORIGIN_PATTERN.match(uri)
    filesystem, root = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", origin[0]) + "/"
    )
    return filesystem, root.rstrip("/") + uri[origin.end() :]


def read_range(uri: str, offset: int, length: int) -> bytes:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_at(length, offset)


def with_content(ranges: DataFrame) -> DataFrame:
    """Add a `content` column with `n_bytes` bytes of the file at `path`, starting at `first_byte`.

    A file's ranges are distributed across tasks, so this scales to files of any size.
    """

    def read_content(row: Record) -> Iterator[Record]:
        yield {
            **row,
            "content": read_range(row["path"], row["first_byte"], row["n_bytes"]),
        }

    repartitioned = ranges.repartition(
        ranges.sparkSession.sparkContext.defaultParallelism, "path", "first_byte"
    )
    return map_rows(
        repartitioned,
        read_content,
        columns_to_ddl(ranges, *ranges.columns) + ", content binary",
    )


def _sha256(filesystem: fs.FileSystem, path: str) -> str:
    with filesystem.open_input_file(path) as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _list_directory(folder: Record) -> Iterator[Record]:
    """Yield a folder's entries, with no size for subfolders.

    Local listings are streamed, whereas PyArrow loads a remote listing fully into memory.
    """
    filesystem, path = _resolve_filesystem(folder["path"])
    if isinstance(filesystem, fs.LocalFileSystem):
        entries = (filesystem.get_file_info(entry.path) for entry in os.scandir(path))
    else:
        entries = filesystem.get_file_info(fs.FileSelector(path))
    for entry in entries:
        uri = f"{folder['path']}/{entry.base_name}"
        if entry.type == fs.FileType.Directory:
            yield {"path": uri}
        elif entry.is_file and not _PARTIAL_FILE_PATTERN.fullmatch(entry.base_name):
            yield {
                "path": uri,
                "size_bytes": entry.size,
                "modified_at": (entry.mtime_ns or 0) // 1000,
            }


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files, including empty and hidden ones, as `path`, `size_bytes` and `modified_at`.

    Folders at the same depth are listed in parallel. Only temporary files from `write_files` are excluded.
    """
    num_partitions = spark.sparkContext.defaultParallelism
    listings = []
    folders = create_small_dataframe(
        spark, [{"path": Folder(spark, folder).uri}], "path string"
    )
    while not folders.isEmpty():
        listings.append(
            materialize(map_rows(folders, _list_directory, _LISTING_FIELDS))
        )
        folders = (
            listings[-1]
            .where("size_bytes IS NULL")
            .select("path")
            .repartition(num_partitions, "path")
        )
    return reduce(DataFrame.union, listings).where("size_bytes IS NOT NULL")


def read_media_files(
    spark: SparkSession, folder: str, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Recursively read a folder into a media table. See `read_listed_files`.

    Spark's binaryFile source is not used because it skips empty files and fails on large ones.
    """
    return read_listed_files(list_files(spark, folder), max_inline_bytes)


def read_listed_files(
    listing: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Read files into a media table: `path`, `file_name`, `extension`, `mime_type`, `size_bytes`, `sha256`, `content`.

    `listing` has each file's fully qualified `path` and `size_bytes`. For a very large flat folder, build it
    from the object store's inventory. Files over `max_inline_bytes` are not inlined and have null `content`.
    Upload, split and resume operations read them from `path` in byte ranges, with the same results.
    """

    def read_file(entry: Record) -> Iterator[Record]:
        filesystem, path = _resolve_filesystem(entry["path"])
        if entry["size_bytes"] > max_inline_bytes:
            yield {**entry, "sha256": _sha256(filesystem, path)}
        else:
            with filesystem.open_input_file(path) as file:
                content = file.read()
            yield {
                **entry,
                "sha256": hashlib.sha256(content).hexdigest(),
                "content": content,
            }

    num_partitions = listing.sparkSession.sparkContext.defaultParallelism
    repartitioned = listing.select("path", "size_bytes").repartition(
        num_partitions, "path"
    )
    contents = map_rows(
        repartitioned,
        read_file,
        "path string, size_bytes bigint, sha256 string, content binary",
    )
    return contents.withColumn("file_name", substring_index("path", "/", -1)).select(
        "path",
        "file_name",
        mime.extension("file_name").alias("extension"),
        mime.guess_type("file_name").alias("mime_type"),
        *("size_bytes", "sha256", "content"),
    )


def write_files(blocks: DataFrame, folder: str, num_subfolders: int = 0) -> DataFrame:
    """Write one file per `name` from its (name, first_byte, content) blocks and return (name, path, sha256).

    Files are written lazily, when the result is evaluated. Blocks stream to a hidden temporary file that is
    renamed on completion, so a failed task never leaves a partial file at the final path. Existing files are
    never overwritten: identical content is accepted, and different content raises an error. With
    `num_subfolders`, files are hash-partitioned by name into that many subfolders, allowing parallel listing.
    """
    root = Folder(blocks.sparkSession, folder).uri
    filesystem, path = _resolve_filesystem(root)
    filesystem.create_dir(path)

    def write_file(sorted_blocks: Iterator[Record]) -> Iterator[Record]:
        first_block = next(sorted_blocks)
        name = first_block["name"]
        if posixpath.basename(name) != name or name in ("", ".", ".."):
            raise ValueError(f"not a plain file name: {name!r}")
        temp_path = f"{path}/.{uuid.uuid4().hex}.partial"
        digest = hashlib.sha256()
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for block in chain([first_block], sorted_blocks):
                file.write(block["content"])
                digest.update(block["content"])
        relative_path = (
            f"{zlib.crc32(name.encode()) % num_subfolders:x}/{name}"
            if num_subfolders
            else name
        )
        target_path = f"{path}/{relative_path}"
        if num_subfolders:
            filesystem.create_dir(posixpath.dirname(target_path))
        if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
            filesystem.move(temp_path, target_path)
        else:
            filesystem.delete_file(temp_path)
            if _sha256(filesystem, target_path) != digest.hexdigest():
                raise FileExistsError(
                    f"{root}/{relative_path} already holds something else"
                )
        yield {
            "name": name,
            "path": f"{root}/{relative_path}",
            "sha256": digest.hexdigest(),
        }

    file_blocks = blocks.select("name", "first_byte", "content")
    return map_groups(
        file_blocks,
        ["name"],
        ["first_byte"],
        write_file,
        "name string, path string, sha256 string",
    )
