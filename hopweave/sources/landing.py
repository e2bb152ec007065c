"""Replay archived rows as files in a landing folder, for reloads and backfills."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hopweave.sources.csv_export import read_lines
from hopweave.sources.storage import list_paths, make_folder, move_into
from hopweave.sources.tables import list_committed_folders, write_folder

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Readers strip a byte order mark at the start of a file, so prepend a blank line to preserve it.
_BOM_SAFE_LINE_SQL = rf"if(startswith(raw_line, '{_BYTE_ORDER_MARK}'), concat('\n', raw_line), raw_line) AS raw_line"


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write archived ``raw_line`` values as text, partitioned by ``file_name``.

    Each task writes its own part files, so a very large file is never written by a single task.
    """
    lines.selectExpr("file_name", _BOM_SAFE_LINE_SQL).write.partitionBy(
        "file_name"
    ).text(folder)


@dataclass(frozen=True)
class FileStreamReplay:
    """Replays a table as a file ``stream``, one batch of files (a delivery) at a time.

    The files are staged once. A replay in the same folder resumes where the previous one stopped.
    """

    stream: DataFrame
    waiting: str
    landed: str
    n_deliveries: int

    def deliveries(self) -> Iterator[int]:
        """Move each delivery to the landing folder with a single folder rename, then yield its index."""
        spark = self.stream.sparkSession
        for delivery in range(self.n_deliveries):
            for path in list_paths(spark, self.waiting, f"delivery={delivery}"):
                move_into(spark, path, self.landed)
            yield delivery


def replay_lines(lines: DataFrame, folder: str, n_deliveries: int) -> FileStreamReplay:
    """Replay archived lines as their source text files, splitting each file across the deliveries."""
    delivery_df = lines.selectExpr(
        f"pmod(line_no, {n_deliveries}) AS delivery", "file_name", _BOM_SAFE_LINE_SQL
    )
    staging_dir, landing_dir = _stage_files(
        delivery_df, folder, ["delivery", "file_name"], "text"
    )
    return FileStreamReplay(
        read_lines(lines.sparkSession.readStream, landing_dir),
        staging_dir,
        landing_dir,
        n_deliveries,
    )


def replay_rows(rows: DataFrame, folder: str, n_deliveries: int) -> FileStreamReplay:
    """Replay any table as Parquet files. Rows are distributed round-robin, so they arrive out of order."""
    delivery_df = rows.selectExpr(
        "*", f"pmod(monotonically_increasing_id(), {n_deliveries}) AS delivery"
    )
    staging_dir, landing_dir = _stage_files(
        delivery_df, folder, ["delivery"], "parquet"
    )
    reader = rows.sparkSession.readStream.schema(rows.schema).option(
        "recursiveFileLookup", "true"
    )
    return FileStreamReplay(
        reader.parquet(landing_dir), staging_dir, landing_dir, n_deliveries
    )


def _stage_files(
    rows: DataFrame, folder: str, partition_by: list[str], file_format: str
) -> tuple[str, str]:
    spark = rows.sparkSession
    landing_dir = f"{folder}/landed"
    make_folder(spark, landing_dir)
    staging_dir = list_committed_folders(spark, folder, "waiting").get(0)
    return (
        staging_dir
        or write_folder(rows, folder, "waiting", 0, partition_by, file_format),
        landing_dir,
    )
