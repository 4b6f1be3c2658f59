"""Write one workbook per group to any file system, all or none of them.

Tasks write into a staging folder of the run. Only when every task has
succeeded are the workbooks moved to their final names, so a failed or
repeated task leaves nothing behind. Local folders, HDFS, S3, GCS and Azure
addresses work as they are; for others pass a function that opens them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from seatwise.sources.workbooks import MAX_SHEET_ROWS, encode_workbook, sheet_name, workbook_name

OpenFolder = Callable[[str], tuple[fs.FileSystem, str]]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the folder's name there."""
    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", path))


@dataclass
class Staged(WriterCommitMessage):
    """Names of the workbooks that one task has written."""

    names: list[str]


class WorkbookWriter(DataSourceArrowWriter):
    def __init__(self, path: str, key: str, opened: OpenFolder):
        self.path, self.key, self.opened = path, key, opened
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Staged:
        """Write the workbooks of one task, whose rows come sorted by group."""
        system, folder = self.opened(self.path)
        names, group, rows, columns = [], None, [], []
        # A folder for each attempt: one that failed or ran twice never meets another's files.
        attempt = f"{self.staging}/{uuid.uuid4().hex}"
        system.create_dir(f"{folder}/{attempt}")

        def finish() -> None:
            if rows:
                names.append(f"{attempt}/{workbook_name(group)}")
                with system.open_output_stream(f"{folder}/{names[-1]}") as out:
                    out.write(encode_workbook(columns, rows, sheet=sheet_name(group)))

        for batch in batches:
            columns = batch.schema.names
            for row in batch.to_pylist():
                if str(row[self.key]) != group:
                    finish()
                    group, rows = str(row[self.key]), []
                rows.append([row[c] for c in columns])
        finish()
        return Staged(names)

    def commit(self, messages: list[Staged | None]) -> None:
        system, folder = self.opened(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{folder}/{name}", f"{folder}/{name.rpartition('/')[2]}")
        self._clear(system, folder)

    def abort(self, messages: list[Staged | None]) -> None:
        self._clear(*self.opened(self.path))

    def _clear(self, system: fs.FileSystem, folder: str) -> None:
        """Remove the staging folder, which only this run writes to."""
        if system.get_file_info(f"{folder}/{self.staging}").type != fs.FileType.NotFound:
            system.delete_dir(f"{folder}/{self.staging}")


def workbook_format(opened: OpenFolder) -> type[DataSource]:
    """The data source ``workbooks``: option ``key`` names the column with one workbook per value."""
    class Workbooks(DataSource):
        @classmethod
        def name(cls) -> str:
            return "workbooks"

        def writer(self, schema, overwrite: bool) -> WorkbookWriter:
            return WorkbookWriter(self.options["path"], self.options["key"], opened)
    return Workbooks


def write_workbooks(df: DataFrame, out_dir: str, key: str = "contest_id", opened: OpenFolder = open_folder) -> DataFrame:
    """Write one workbook per value of ``key`` below ``out_dir``, in parallel, and report on every group.

    Returns (key, rows_written, status), status 'written' or 'too_many_rows':
    groups beyond the worksheet's row limit are counted first and never
    gathered. Rows are ordered by party and list position where there are any.
    An existing workbook of the same name is replaced once all new ones are complete.
    """
    spark = df.sparkSession
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    fits = F.col("rows") < MAX_SHEET_ROWS
    order = [key, *(c for c in ("party", "list_position") if c in df.columns)]
    spark.dataSource.register(workbook_format(opened))
    (df.join(counts.where(fits).select(key), key, "left_semi").select(*(F.col(f"`{c}`") for c in df.columns)).repartition(key)
     .sortWithinPartitions(*order).write.format("workbooks").option("key", key).mode("append").save(out_dir))
    return counts.select(key, F.when(fits, F.col("rows")).otherwise(0).alias("rows_written"),
                         F.when(fits, "written").otherwise("too_many_rows").alias("status"))
