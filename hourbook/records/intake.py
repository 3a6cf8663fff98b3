"""CSV ingestion: valid uploads are stored unchanged, and malformed ones are rejected in full."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.hours import total
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.sources.csv_files import read_csv_files
from hourbook.sources.files import HadoopFileSystem, join_path
from hourbook.sources.layouts import EXPORT
from hourbook.sources.scratch import scratch_scope
from hourbook.sources.tables import Table, write_concurrently
from hourbook.sources.uploads import conform_to_layout

ACCEPTED = "accepted"

_LAYOUT = EXPORT.without("received_at")


class Intake:
    """Ingestion results for a folder of export uploads, each of which is a subfolder or a file.

    Attributes:
        entries: The rows of the accepted uploads, each with its `upload`.
        faults: Error report with `upload`, `file`, `fault` and `detail` for each malformed file.
        outcomes: Each `upload` with its `outcome`: "accepted", or its first malformed file's error.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.entries = Table(spark, join_path(folder, "entries"))
        self.faults = Table(spark, join_path(folder, "faults"))
        self.outcomes = Table(spark, join_path(folder, "outcomes"))

    def take_in(self, uploads_dir: str) -> None:
        """Validate every record of every file in one pass and overwrite the three tables."""
        root = HadoopFileSystem(self.spark).qualified(str(uploads_dir))
        files = HadoopFileSystem(self.spark).data_files(root)
        names = {file.path.removeprefix(f"{root}/").partition("/")[0] for file in files}
        all_uploads = self.spark.createDataFrame(
            pa.table({"upload": pa.array(names, pa.string())})
        )
        relative_path = F.substr("file", F.lit(len(root) + 2))
        upload = F.substring_index(relative_path, "/", 1).alias("upload")

        with scratch_scope(self.spark):
            parsed = read_csv_files(self.spark, files, _LAYOUT, root)
            first_error = F.min(F.struct("fault", "detail")).alias("first")
            errors = (
                parsed.faults.groupBy("file")
                .agg(first_error)
                .select(upload, "file", "first.*")
            )
            errors = materialize_if_large(errors, "broken-files")
            rejected = errors.groupBy("upload").agg(
                F.min_by("fault", "file").alias("outcome")
            )
            rejected = materialize_if_large(rejected, "refused-uploads")
            rows = conform_to_layout(parsed.rows, _LAYOUT, upload)
            write_concurrently(
                {
                    self.entries: lookup_join(rows, rejected, ["upload"], "left_anti"),
                    self.faults: errors,
                    self.outcomes: all_uploads.join(rejected, "upload", "left").fillna(
                        ACCEPTED
                    ),
                }
            )

    def summary(self) -> DataFrame:
        """Return each upload's outcome with its row, distinct logger and character counts."""
        char_count = sum(
            F.zeroifnull(F.length(name)).cast("long") for name in _LAYOUT.names
        )
        by_upload = self.entries.read().groupBy("upload")
        counts = by_upload.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("logged_by").alias("logger_count"),
            total(char_count).alias("char_count"),
        )
        return self.outcomes.read().join(counts, "upload", "left").fillna(0)
