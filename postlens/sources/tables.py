"""Reading the stored tables of a folder.

A folder holds one Parquet table per name (``labeled_posts.parquet``,
``unlabeled_posts.parquet``, ``post_lines.parquet``, ``unlabeled_lines.parquet``,
``score_requests.parquet``, ``param_choices.parquet``). Readers only name columns; Catalyst prunes the
scan to the columns a query uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LABELED_POSTS = "labeled_posts"
UNLABELED_POSTS = "unlabeled_posts"
POST_LINES = "post_lines"
UNLABELED_LINES = "unlabeled_lines"
SCORE_REQUESTS = "score_requests"
PARAM_CHOICES = "param_choices"

TABLE_NAMES = (LABELED_POSTS, UNLABELED_POSTS, POST_LINES, UNLABELED_LINES, SCORE_REQUESTS, PARAM_CHOICES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables whose rows carry text that every query cleans or parses row by row.
TEXT_TABLES = (LABELED_POSTS, UNLABELED_POSTS, POST_LINES, UNLABELED_LINES, SCORE_REQUESTS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if name in TEXT_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """The rows dealt round-robin over every core when the scan has fewer splits than cores.

    Cleaning and parsing run one task per split, and a table written as a
    single file with one row group is a single split: one core would clean
    it all. A scan that already has a split per core, as any large input
    does, is returned as it is and costs no shuffle. Column pruning and
    pushed filters still reach the scan below the exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` as a streaming DataFrame of its Parquet files.

    A table stored as a directory of part files streams from that directory;
    a table stored as one file streams from its folder, filtered to that file.
    New files that appear later are picked up by later micro-batches.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
