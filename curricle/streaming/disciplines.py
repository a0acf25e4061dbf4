"""Live discipline tables. Their state never expires, so it is stored in the tables rather than in streaming state."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, least, struct
from pyspark.sql.streaming import StreamingQuery

from curricle.functions.json_fields import integer_field, text
from curricle.operators.joins import KeySet
from curricle.operators.nested import explode_json_array
from curricle.plans import staging
from curricle.sources import feeds
from curricle.streaming.follower import Follower
from curricle.warehouse import Table, Warehouse, tables

UNIT_DOCUMENTS = replace(tables.UNIT_DISC, name="live.unit_documents")
CURRENT_DISCIPLINES = Table(
    "live.disciplines",
    "wp_id bigint, discipline_code bigint, title string, status string, described boolean, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, fetch_id bigint, position int",
    key=("wp_id",),
)
# The first three columns define the sort order of observations.
_OBSERVATION_COLUMNS = (
    "last_seen",
    "fetch_id",
    "position",
    "discipline_code",
    "title",
    "status",
    "described",
)


def follow_unit_disciplines(runner: Follower) -> StreamingQuery:
    """Start a stream that appends each discipline document to `UNIT_DOCUMENTS` when it first appears in its unit."""
    return runner.follow("unit_disciplines", feeds.UNIT, store_unseen_documents)


def store_unseen_documents(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append the batch's new documents, comparing content hashes only for the units in the batch."""
    existing = warehouse.read(
        UNIT_DOCUMENTS,
        KeySet(batch.select(col("unit_id").alias("faculty_id")).distinct()),
    )
    documents = staging.unit_documents(feeds.UNIT.contents(batch))
    warehouse.append(
        UNIT_DOCUMENTS, documents.join(existing, "content_hash", "left_anti")
    )


def follow_current_disciplines(runner: Follower) -> StreamingQuery:
    """Start a stream that updates `CURRENT_DISCIPLINES` with each discipline's latest observation in any plan."""
    return runner.follow(
        "current_disciplines", feeds.PLAN_LIST, update_current_disciplines
    )


def update_current_disciplines(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert disciplines that are new, or have an earlier first or a later last observation in the batch."""
    observations = explode_json_array(
        feeds.PLAN_LIST.usable(batch).withColumnRenamed("fetched_at", "last_seen"),
        feeds.DISCIPLINES,
        wp_id=integer_field("id"),
        discipline_code=integer_field("discipline_code"),
        title=text("title"),
        status=text("status"),
        description=text("description"),
    )
    incoming = KeySet(
        observations.where(isnotnull("wp_id"))
        .withColumn("described", isnotnull("description"))
        .groupBy("wp_id")
        .agg(
            F.min("last_seen").alias("first"),
            F.max(struct(*_OBSERVATION_COLUMNS)).alias("last"),
        ),
        "wp_id",
    )
    existing = warehouse.read(CURRENT_DISCIPLINES, incoming).select(
        "wp_id",
        col("first_seen").alias("stored_first"),
        struct(*_OBSERVATION_COLUMNS).alias("stored_last"),
    )
    needs_upsert = (
        isnull("stored_first")
        | (col("first") < col("stored_first"))
        | (col("last") > col("stored_last"))
    )
    updates = (
        incoming.rows.join(existing, "wp_id", "left")
        .where(needs_upsert)
        .withColumns(
            {
                "first_seen": least("first", "stored_first"),
                "last": greatest("last", "stored_last"),
            }
        )
    )
    warehouse.upsert(
        CURRENT_DISCIPLINES, updates.select("wp_id", "first_seen", "last.*")
    )
