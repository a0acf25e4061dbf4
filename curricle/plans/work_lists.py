"""Work lists of the plans, disciplines and registry ids to load from the other feeds.

All lists are derived from `listings`, the plan listing with the columns of stg.dir_disc. The staged versions and
their underlying usable polls produce the same lists, so either is valid input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, json_array_length

from curricle.functions.json_fields import distinct_ids
from curricle.operators.ranking import newest
from curricle.warehouse.tables import VERSION_ORDER


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each plan."""
    return newest(listings, ["constr_id"], VERSION_ORDER)


def listed_plans(listings: DataFrame) -> DataFrame:
    """Return the distinct `plan_id` values across all listings."""
    return listings.select(col("constr_id").alias("plan_id")).distinct()


def get_plans_with_directions(listings: DataFrame) -> DataFrame:
    """Return the `plan_id` of each plan whose latest listing has at least one direction."""
    with_directions = get_latest_listings(listings).where(
        json_array_length("dir_list") > 0
    )
    return with_directions.select(col("constr_id").alias("plan_id"))


def get_registry_ids(listings: DataFrame) -> DataFrame:
    """Return the distinct `ap_isu_id` values of the directions in the plans' latest listings."""
    return _ids(get_latest_listings(listings), "dir_list", "ap_isu_id", "ap_isu_id")


def listed_disciplines(listings: DataFrame) -> DataFrame:
    """Return the distinct discipline ids (`wp_id`) across all listings."""
    return _ids(listings, "disc_list", "id", "wp_id")


def listed_codes(listings: DataFrame) -> DataFrame:
    """Return the distinct `discipline_code` values across all listings, skipping non-integer codes."""
    return _ids(listings, "disc_list", "discipline_code", "discipline_code")


def _ids(
    listings: DataFrame, json_column: str, key: str, output_column: str
) -> DataFrame:
    return listings.select(
        explode(distinct_ids(json_column, key)).alias(output_column)
    ).distinct()
