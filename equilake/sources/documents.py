"""Company-facts JSON files as landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_facts_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``CIK##########.json`` files as ``facts_documents`` rows.

    Each file is one document, read whole as text; the document id is a hash
    of the file path and the fetch time is the file's modification time.
    Parsing happens later, on executors, with the declared facts schema.
    """
    docs = (spark.read.option("wholetext", "true").option("pathGlobFilter", "*.json")
            .option("recursiveFileLookup", "true").text(folder))
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("document"),
    )
