"""Reader for rotated web server log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DATE_FORMAT = "yyyy-MM-dd"
_DATED_NAME = "*[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def read_rolled_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return `log_date` and `line` for every line of the rotated log files under `log_dir`.

    A file counts as rotated once its name ends in a valid date. Active files are excluded during
    file listing, so they are never read. Leading byte-order marks are stripped from each line.
    """
    lines = spark.read.text(
        log_dir, recursiveFileLookup=True, pathGlobFilter=_DATED_NAME
    )
    date_suffix = F.right(F.col("_metadata.file_name"), F.lit(len(_DATE_FORMAT)))
    return lines.select(
        date_suffix.try_cast("date").alias("log_date"),
        F.ltrim("value", F.lit("\ufeff")).alias("line"),
    ).filter(F.col("log_date").isNotNull())
