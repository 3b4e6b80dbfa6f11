"""Point-in-time lookups of the dimension versions in effect at each fact's minute.

A load assigns the versions that are current at load time, which is incorrect for late-arriving
facts. The correct version is the latest one effective as of the fact's minute. If it had already
expired, the lookup does not fall back to an older version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import all_not_null
from voltlake.operators.joins import join_dimension
from voltlake.operators.versions import join_as_of, null_if_expired
from voltlake.schemas import MINUTE
from voltlake.session import materialize
from voltlake.sources.star import read_facts, read_star_table


def fact_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the price version as of each fact's minute and flag foreign key mismatches.

    The lookup runs once per distinct minute rather than once per fact.
    """
    facts = read_facts(spark, data_dir)
    minutes = materialize(facts.where(all_not_null(MINUTE)).select(MINUTE).distinct())
    as_of_matches = join_as_of(
        minutes,
        read_star_table(spark, data_dir, "stored_prices"),
        [],
        MINUTE,
        "price_id",
    )
    effective_versions = as_of_matches.withColumn("version", null_if_expired(MINUTE))
    prices = materialize(
        effective_versions.select(MINUTE, "version.price_id", "version.price_value")
    )
    facts_with_price = join_dimension(
        facts.withColumnRenamed("price_id", "stored_id"), prices, MINUTE
    )
    key_differs = ~F.col("stored_id").eqNullSafe(F.col("price_id"))
    return facts_with_price.select(
        "fact_id", *prices.columns, key_differs.alias("key_differs")
    )


def fact_location_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the location version as of each fact's minute and flag foreign key mismatches.

    The zone is resolved through the fact's stored ``location_id``, so an orphaned key has no match.
    """
    locations = read_star_table(spark, data_dir, "stored_locations").where(
        all_not_null("grid_zone")
    )
    facts = read_facts(spark, data_dir).select("fact_id", MINUTE, "location_id")
    facts_with_zone = join_dimension(
        facts, locations.select("location_id", "grid_zone"), "location_id"
    )
    as_of_matches = join_as_of(
        materialize(facts_with_zone),
        locations,
        ["grid_zone"],
        MINUTE,
        "location_id",
        "fact_id",
    )
    return as_of_matches.withColumn("version", null_if_expired(MINUTE)).select(
        "fact_id",
        MINUTE,
        "grid_zone",
        "version.location_id",
        "version.location_name",
        (~F.col("location_id").eqNullSafe(F.col("version.location_id"))).alias(
            "key_differs"
        ),
    )
