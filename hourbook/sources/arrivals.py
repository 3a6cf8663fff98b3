"""Read a landing folder as a streaming file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.sources.files import literal_path
from hourbook.sources.layouts import Layout
from hourbook.sources.uploads import EmptyUploadError, Upload, conform_to_layout

# Cap the micro-batch size so a backlog is processed incrementally and progress survives a restart.
MAX_BATCH_BYTES = 64 * 1024**3


def read_upload_stream(
    spark: SparkSession, path: str, layout: Layout, max_files: int | None = None
) -> DataFrame:
    """Stream the files that land at `path`, conformed to the layout's column names and types.

    The format is inferred from existing files (see `Upload.stream`). If the folder is empty,
    Parquet files with the layout's column names are expected. Each micro-batch is limited to
    `max_files` files if given, otherwise to `MAX_BATCH_BYTES`.
    """
    rate_limit = ("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if max_files:
        rate_limit = ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.option(*rate_limit)
    try:
        return Upload(spark, path, layout.stamped()).stream(reader)
    except EmptyUploadError:
        folder = literal_path(str(path))
        stream_df = reader.load(
            folder, "parquet", layout.schema, recursiveFileLookup=True
        )
        return conform_to_layout(stream_df, layout)
