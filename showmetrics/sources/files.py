"""Files written by Spark tasks, one for each row.

Tables of small documents (show documents, CSV uploads) leave Spark as one file per row.
Every task writes its own rows' files, so none passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


def _open(folder: str) -> tuple[FileSystem, str]:
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        folder = "file:///" + path.lstrip("/")
    return FileSystem.from_uri(folder)


class RowFileWriter(DataSourceArrowWriter):
    """Writes ``text`` to ``<folder>/<name>``; a repeated task writes the same files again."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = _open(self.folder)
        for batch in iterator:
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
                path = f"{root}/{name}"
                files.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with files.open_output_stream(path) as out:
                    out.write(text.encode())
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = _open(self.folder)
        files.create_dir(root, recursive=True)
        files.open_output_stream(f"{root}/_SUCCESS").close()


class RowFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "row_files"

    def writer(self, schema, overwrite: bool) -> RowFileWriter:
        return RowFileWriter(self.options["path"])


def write_row_files(rows: DataFrame, folder: str) -> None:
    """Write each row's ``text`` in UTF-8 as the file ``name`` (which may name folders) below ``folder``.

    The folder's ``_SUCCESS`` file comes last.  A null text makes an empty file.
    """
    rows.sparkSession.dataSource.register(RowFiles)
    named = rows.select("name", F.coalesce("text", F.lit("")).alias("text"))
    named.write.format("row_files").mode("append").save(folder)
