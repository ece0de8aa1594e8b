"""Delimited-text export."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A text file is read by one task, so no file gets more rows.
FILE_ROWS = 250_000


def export_csv(df: DataFrame, path: str) -> None:
    """Delimited text with a header row in a folder of part files, replacing earlier output.

    A file holds ``FILE_ROWS`` rows at most, so the files of a large table are many, not long.

    Values are written untrimmed, with quotes doubled. A null is nothing between
    two delimiters, an empty text a pair of quotes, so that
    :func:`aeroprism.sources.tables.read_delimited` can tell them apart.
    """
    (df.write.mode("overwrite")
       .options(header="true", maxRecordsPerFile=FILE_ROWS, escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
       .csv(path))
