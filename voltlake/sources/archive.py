"""Readers for the Parquet tables of archived feeds and warehouse snapshots from earlier loads.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from voltlake.filesystem import Location
from voltlake.schemas import MESSAGES, SCHEMAS, to_ddl
from voltlake.session import configure_session

# Below this size per core, a table has too few input splits to keep the cluster busy.
SPLIT_BYTES = 128 * 1024 * 1024
BATCH_BYTES_PER_CORE = 8 * SPLIT_BYTES


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an archived table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(to_ddl(SCHEMAS[table_name]))
        .parquet(table_path(data_dir, table_name))
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived Kafka messages, partitioned so that decoding uses all cores."""
    return _repartition_for_parsing(read_table(spark, data_dir, MESSAGES), data_dir)


def create_stream_reader(spark: SparkSession, table_name: str) -> DataStreamReader:
    """Create a stream reader that uses the table's schema and accepts files of any age."""
    return (
        configure_session(spark)
        .readStream.schema(to_ddl(SCHEMAS[table_name]))
        .option("maxFileAge", "36500d")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, at_once: bool = False
) -> DataFrame:
    """Stream an archived table, including files added later, with no ordering guarantee.

    A backlog is split into micro-batches sized for the cluster, unless ``at_once`` is set.
    """
    reader = create_stream_reader(spark, table_name)
    if not at_once:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    path = table_path(data_dir, table_name)
    if Location(spark, path).is_file():
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path = table_path(data_dir, f"{{{table_name}}}")
    stream_df = reader.parquet(path)
    return (
        _repartition_for_parsing(stream_df, data_dir)
        if table_name == MESSAGES
        else stream_df
    )


def _repartition_for_parsing(messages_df: DataFrame, data_dir: str) -> DataFrame:
    """Repartition a log too small to use all cores, since parsing costs far more than a shuffle."""
    spark = messages_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        Location(spark, table_path(data_dir, MESSAGES)).size()
        >= num_cores * SPLIT_BYTES
    ):
        return messages_df
    return messages_df.repartition(num_cores, "kafka_partition", "kafka_offset")
