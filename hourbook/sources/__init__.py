"""Read uploads and write sheets and tables on any file system accessible to Spark."""
