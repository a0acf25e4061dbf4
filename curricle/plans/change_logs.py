"""The three feeds that are staged as change-only histories.

Canonicalising JSON is by far the most expensive step of a load, and most polls repeat an earlier payload.
Payloads are therefore split off first: each distinct one is validated and hashed once, the polls are ordered
and compared as narrow rows, and the payload is joined back only to the rows that changed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from curricle.functions.scalars import as_integer, digest
from curricle.operators.joins import KeySet, semi_join, never_broadcast, anti_join
from curricle.operators.nested import validate_json, with_column_computed_once
from curricle.operators.timelines import Timeline, filter_changed_rows
from curricle.session import materialize, materialize_as_parquet
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, tables

# Rejection reason for an otherwise valid poll whose string key cannot be parsed as an integer.
NO_INTEGER_KEY = "no_integer_key"


@dataclass(frozen=True, eq=False)
class ChangeLog:
    """Configuration for staging a feed with one version per change to its JSON or the `compared` columns.

    `renames` maps feed column names to table column names. Set `key_is_text` if the source key is a string.
    """

    feed: feeds.Feed
    table: Table
    renames: Mapping[str, str]
    compared: tuple[str, ...] = ()
    key_is_text: bool = False

    @property
    def key(self) -> str:
        return self.table.key[0]

    @property
    def timeline(self) -> Timeline:
        return Timeline((self.key,), "update_ts", ("fetch_id",))

    @property
    def tracked(self) -> tuple[str, ...]:
        return (*self.compared, "content_hash")

    @property
    def landed_key(self) -> Column:
        """The key column in the landing schema, parsed as an integer if it is a string."""
        name = next(
            (source for source, target in self.renames.items() if target == self.key),
            self.key,
        )
        return as_integer(name) if self.key_is_text else col(name)

    def batch(self, landing: Landing, reused: bool = False) -> "PollBatch":
        """Read the feed's polls from a landing folder."""
        return PollBatch(self, landing.rows(self.feed), reused)

    def renamed(self, polls: DataFrame) -> DataFrame:
        """Rename the poll columns to match the target table."""
        return polls.withColumnsRenamed({**self.renames, "fetched_at": "update_ts"})


class PollBatch:
    """A batch of raw `polls` from a change log's feed, split into narrow rows and distinct JSON payloads.

    If `reused` is set, both are materialized so that several jobs can share them. Each poll then already carries its
    payload's validation error and content hash, so no job needs a join to separate valid from invalid polls.
    """

    def __init__(self, log: ChangeLog, polls: DataFrame, reused: bool = False):
        self.log, self._reused = log, reused
        json_columns = log.feed.json_columns
        text_hash = digest(*json_columns)
        payloads = with_column_computed_once(
            polls.select(*json_columns).distinct(), "text_hash", text_hash
        )
        validated_payloads = validate_json(
            payloads, json_columns, log.feed.shape, hash_values=True
        )
        if reused:
            validated_payloads = materialize_as_parquet(validated_payloads, "texts")
            payloads = validated_payloads.drop("fault", "content_hash")
        narrow_polls = with_column_computed_once(polls, "text_hash", text_hash).drop(
            *json_columns
        )
        validated_polls = narrow_polls.join(
            validated_payloads.drop(*json_columns), "text_hash"
        ).distinct()
        self._polls = materialize(validated_polls) if reused else validated_polls
        self._texts = payloads

    def observations(self, work_list: DataFrame | None = None) -> DataFrame:
        """Return the valid polls, deduplicated, with `text_hash` and `content_hash` in place of their JSON.

        If a single-column `work_list` is given, keep only the polls whose key is in it.
        """
        log = self.log
        narrow_polls = (
            log.renamed(self._usable().drop("load_date"))
            .withColumn(log.key, col("_key"))
            .drop("_key")
        )
        return (
            narrow_polls
            if work_list is None
            else semi_join(narrow_polls, work_list.toDF(log.key))
        )

    def versions(self, work_list: DataFrame | None = None) -> DataFrame:
        """Return each key's first observation and subsequent changes, considering only this batch."""
        return filter_changed_rows(
            self.observations(work_list), self.log.timeline, *self.log.tracked
        )

    def with_texts(self, observations: DataFrame, few: bool = False) -> DataFrame:
        """Join the raw JSON payloads, exactly as polled, back to the observations.

        Set `few` if only a small subset of the materialized payloads is likely needed, to filter before the shuffle.
        """
        return self.log.renamed(self._join_texts(observations, few))

    def unlisted(self, work_list: DataFrame) -> DataFrame:
        """Return the valid polls whose key is not in the work list, in their raw form."""
        return self._join_texts(
            anti_join(self._usable(), work_list.toDF("_key")), few=True
        )

    def rejected(self, with_texts: bool = True) -> DataFrame:
        """Return the rejected polls in their raw form, with the rejection `reason`."""
        polls_with_reason = self.log.feed.with_reason(self._polls.drop("content_hash"))
        invalid_key_reason = when(self.log.landed_key.isNull(), NO_INTEGER_KEY)
        rejected = polls_with_reason.withColumn(
            "reason", coalesce("reason", invalid_key_reason)
        ).where("reason IS NOT NULL")
        return (self._join_texts(rejected, few=True) if with_texts else rejected).drop(
            "text_hash"
        )

    def _usable(self) -> DataFrame:
        keyed_polls = self._polls.withColumn("_key", self.log.landed_key).dropna(
            subset=[self.log.feed.id_column, "_key"]
        )
        return keyed_polls.where("fault IS NULL").drop("fault")

    def _join_texts(self, polls: DataFrame, few: bool) -> DataFrame:
        payloads = self._texts
        if few and self._reused:
            join_keys = KeySet(polls, "text_hash")
            polls = join_keys.rows
            payloads = join_keys.cut(payloads) if join_keys.is_small else payloads
        return polls.join(never_broadcast(payloads), "text_hash")


PLAN_CONTENTS = ChangeLog(
    feeds.PLAN_LIST,
    tables.DIR_DISC,
    {
        "plan_id": "constr_id",
        feeds.DIRECTIONS: "dir_list",
        feeds.DISCIPLINES: "disc_list",
    },
)
PLAN_DETAILS = ChangeLog(
    feeds.PLAN_DETAIL,
    tables.OP_DIR,
    {
        "plan_id": "constr_id",
        "ap_isu_id": "isu_id",
        "on_check": "status",
        "laboriousness": "labor",
        feeds.DIRECTIONS: "dir_list",
    },
    compared=("status", "labor"),
)
ANNOTATIONS = ChangeLog(
    feeds.MARKUP, tables.DISC_ANNOT, {"wp_id": "constr_id"}, key_is_text=True
)
