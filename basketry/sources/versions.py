"""Which files of a source a job has read, so that it can tell new files from changed ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE = ["path", "length", "modificationTime"]
LOG_SCHEMA = "version int, path string, length long, modificationTime timestamp"


def files_of(spark: SparkSession, *tables: str) -> DataFrame:
    """path, length and modificationTime of the tables' files; their contents aren't read."""
    return spark.read.format("binaryFile").load(list(tables)).select(*FILE)


@dataclass(frozen=True)
class SourceState:
    """A source's files compared with those noted before in ``log``.

    ``version`` grows by one whenever a noted file has changed or gone, and stays where files were
    only added; ``added`` says whether there are any that the version doesn't have yet.
    """

    files: DataFrame
    log: str
    version: int
    added: bool

    def note(self) -> None:
        """Remember the files as read. Noting files twice does no harm."""
        if self.added:
            (self.files.select(F.lit(self.version).alias("version"), *FILE).coalesce(1)
             .write.mode("append").parquet(self.log))


def compare_source(spark: SparkSession, log: str, *tables: str) -> SourceState:
    """The state of ``tables`` against the log of files at the path ``log``."""
    files = files_of(spark, *tables)
    try:
        noted = spark.read.schema(LOG_SCHEMA).parquet(log)
        version = noted.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return SourceState(files, log, 0, True)
    latest = noted.where(F.col("version") == version).select(*FILE).distinct()
    both = latest.withColumn("noted", F.lit(1)).join(files.withColumn("found", F.lit(1)), FILE, "full")
    gone, added = both.agg(F.count_if(F.col("found").isNull()), F.count_if(F.col("noted").isNull())).first()
    return SourceState(files, log, version + 1, True) if gone else SourceState(files, log, version, added > 0)
