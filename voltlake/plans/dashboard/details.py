"""Detail tables that show individual fact rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import all_not_null
from voltlake.operators.ranking import PREVIEW_ROWS, take_numbered_rows
from voltlake.operators.timeline import with_sequence_number
from voltlake.schemas import FACT_METRICS, MINUTE
from voltlake.sources.star import read_facts

DISPLAY_COLUMNS = (MINUTE, "location_id", *FACT_METRICS)


def latest_facts(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the latest fact rows as a freshness check on the gold layer."""
    facts = read_facts(spark, data_dir).where(all_not_null(MINUTE))
    return take_numbered_rows(
        facts.select("fact_id", *DISPLAY_COLUMNS), rows, [MINUTE, "fact_id"]
    )


def fact_detail_page(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 17),
    end: datetime = datetime(2024, 2, 24),
    page_size: int = 1000,
) -> DataFrame:
    """Paginate the facts in ``[start, end)``, assigning each a page and line number."""
    facts = read_facts(spark, data_dir, start, end)
    row_offset = F.col("facts_before")
    return with_sequence_number(
        facts, [MINUTE, "fact_id"], "facts_before", after=-1
    ).select(
        "fact_id",
        (F.floor(row_offset / page_size) + 1).alias("page"),
        (row_offset % page_size + 1).cast("int").alias("line"),
        *DISPLAY_COLUMNS,
    )
