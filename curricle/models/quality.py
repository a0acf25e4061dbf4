"""Record each model's evaluation metrics on held-out data."""

import logging

from pyspark.sql.functions import lit

from curricle.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "models.quality", "model string, metric string, value double, cases bigint"
)


def report_quality(
    warehouse: Warehouse,
    model: Table,
    metric: str,
    value: float | None,
    num_examples: int,
) -> None:
    """Log a metric and append it to `MODEL_QUALITY`. `value` is None if the metric is undefined for the examples."""
    logger.info("%s: %s is %s on %d cases", model.name, metric, value, num_examples)
    record = {
        "model": model.name,
        "metric": metric,
        "value": value,
        "cases": num_examples,
    }
    metric_df = warehouse.spark.range(0, 1, numPartitions=1).select(
        *(lit(v).alias(k) for k, v in record.items())
    )
    warehouse.append(MODEL_QUALITY, metric_df)
