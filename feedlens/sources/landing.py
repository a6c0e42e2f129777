"""Landing zone for polled listings, stored as JSON Lines and partitioned by UTC day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType

from feedlens.functions.times import utc_day
from feedlens.operators.skew import look_up
from feedlens.schemas import LISTING
from feedlens.session import build_file_stream_reader
from feedlens.sources.files import Folder

_LANDING_SCHEMA = StructType([*LISTING, StructField("fetched_day", DateType())])

_LISTING_KEY = ["post_id", "fetched_at"]

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}


def land_listings(listings_df: DataFrame, folder: str) -> None:
    """Append listings whose keys have not been landed yet, keeping duplicates within the input.

    Existing files are never rewritten, because downstream streams would reprocess them.
    """
    spark = listings_df.sparkSession
    new_df = listings_df.select(
        *LISTING.names, utc_day("fetched_at").alias("fetched_day")
    )
    if Folder(spark, folder).count("fetched_day=*"):
        date_range = new_df.agg(F.min("fetched_day"), F.max("fetched_day")).first()
        existing_df = scan_listings(spark, folder).filter(
            col("fetched_day").between(*date_range)
        )
        new_df = look_up(
            new_df,
            existing_df.select(_LISTING_KEY).distinct(),
            _LISTING_KEY,
            "left_anti",
        )
    new_df.write.options(**_JSON_OPTIONS).partitionBy("fetched_day").json(
        folder, mode="append"
    )


def scan_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed listings. Filtering on their `fetched_day` column prunes partitions."""
    return spark.read.schema(_LANDING_SCHEMA).options(**_JSON_OPTIONS).json(folder)


def stream_listings(
    spark: SparkSession, folder: str, at_once: bool = False
) -> DataFrame:
    """Stream the landed listings in file arrival order.

    Files within a load are not ordered by event time, so a job that limits its own load size
    should set `at_once` to read each load in a single micro-batch.
    """
    return (
        build_file_stream_reader(spark, at_once)
        .schema(_LANDING_SCHEMA)
        .options(**_JSON_OPTIONS)
        .json(folder)
    )
