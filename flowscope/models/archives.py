"""Saved MLlib pipelines archived in a table, with one row per file."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame

from flowscope.sources.filesystem import Folder


def restore_folder(files_df: DataFrame, path: str) -> None:
    """Write each row's ``file_bytes`` unchanged to its ``file_path`` under a new folder.

    Files are fetched one partition at a time. MLlib holds the whole model on the driver anyway.
    """
    spark = files_df.sparkSession
    with Folder(spark, path).writing() as staging_path:
        folder = Folder(spark, staging_path)
        for file_path, content in files_df.select(
            "file_path", "file_bytes"
        ).toLocalIterator():
            if ".." in PurePosixPath(file_path).parts:
                raise ValueError(f"{file_path!r} would lie outside the model's folder")
            # Hadoop writes its own checksum files.
            if not (
                file_path.endswith(".crc")
                and PurePosixPath(file_path).name.startswith(".")
            ):
                folder.child(file_path).write_bytes(content)
        if not folder.exists():
            raise LookupError("There are no files to restore")
