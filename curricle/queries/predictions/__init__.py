"""Training and inference for the plan approval and teaching unit models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from curricle.models import approval, teaching_unit
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Warehouse


def predict_plan_approval(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2023, 5, 1),
    horizon: timedelta = timedelta(days=60),
) -> DataFrame:
    """Return the approval probability within the horizon and the actual outcome for plans unapproved at the cutoff."""
    return approval.run(
        Landing(spark, folder).usable(feeds.PLAN_DETAIL),
        Warehouse.scratch(spark),
        cutoff,
        horizon,
    )


def suggest_discipline_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each discipline's unit from its title and description, and include its actual unit, if any."""
    return teaching_unit.run(
        Landing(spark, folder).newest(feeds.DISCIPLINE, "wp_id"),
        Warehouse.scratch(spark),
    )
