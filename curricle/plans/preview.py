"""Warehouse tables computed directly from a landing folder, for queries that do not need a warehouse."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from curricle.functions.json_fields import hashed_field
from curricle.plans import dimensions, histories, staging, work_lists
from curricle.plans.change_logs import (
    ANNOTATIONS,
    PLAN_CONTENTS,
    PLAN_DETAILS,
    ChangeLog,
)
from curricle.plans.lineage import build_table
from curricle.session import in_parallel, materialize_as_parquet
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Table, tables


class Preview:
    """A read-only equivalent of a warehouse freshly loaded from `landing`, but without serial ids."""

    def __init__(self, landing: Landing):
        self.landing = landing
        self.spark = landing.spark
        self._tables: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._build(table)
        return self._tables[table]

    def keep(
        self,
        *shared_tables: Table,
        without: Mapping[Table, Sequence[str]] | None = None,
    ) -> "Preview":
        """Materialize tables in parallel for reuse, dropping the unused columns listed in `without`."""
        tasks = (
            partial(self._store, table, (without or {}).get(table, ()))
            for table in shared_tables
        )
        self._tables.update(zip(shared_tables, in_parallel(self.spark, *tasks)))
        if tables.DIR_DISC in shared_tables:
            self.listings = self._tables[tables.DIR_DISC]
        return self

    @cached_property
    def listings(self) -> DataFrame:
        """The plan listing for work lists. They need no history, so this avoids the cost of building one."""
        return PLAN_CONTENTS.renamed(self.landing.usable(feeds.PLAN_LIST))

    def discipline_states(self) -> DataFrame:
        """Return the discipline history with hashed descriptions, since the metrics do not need the full text."""
        staged = self.read(tables.DIR_DISC)
        history = tables.DISC.empty(self.spark)
        return histories.new_discipline_rows(
            staged, history, replay_days=True, description=hashed_field("description")
        )

    def _store(self, table: Table, without: Sequence[str]) -> DataFrame:
        return materialize_as_parquet(self.read(table).drop(*without), table.name)

    def _build(self, table: Table) -> DataFrame:
        landing = self.landing
        match table:
            case tables.DIR_DISC:
                return self._history(PLAN_CONTENTS)
            case tables.OP_DIR:
                return self._history(
                    PLAN_DETAILS, work_lists.listed_plans(self.listings)
                )
            case tables.DISC_ANNOT:
                return self._history(
                    ANNOTATIONS, work_lists.listed_codes(self.listings)
                )
            case tables.UNIT_DISC:
                return staging.unit_documents(landing.contents(feeds.UNIT))
            case tables.EVALUATION_TOOLS:
                return staging.evaluation_tools(landing.usable(feeds.TOOL_PAGE))
            case tables.UP_DESCRIPTION:
                work_list = work_lists.get_registry_ids(self.listings)
                return staging.plan_descriptions(
                    landing.usable(feeds.REGISTRY), work_list
                )
            case tables.WP_DETAIL:
                work_list = work_lists.listed_disciplines(self.listings)
                return staging.discipline_details(
                    landing.usable(feeds.DISCIPLINE), work_list
                )
            case tables.MY_UP:
                return histories.new_plan_rows(
                    self.read(tables.OP_DIR), table.empty(self.spark), replay_days=True
                )
            case tables.DISC:
                staged = self.read(tables.DIR_DISC)
                return histories.new_discipline_rows(
                    staged, table.empty(self.spark), replay_days=True
                )
            case tables.WP_UP:
                return dimensions.plan_disciplines(self.listings)
            case tables.WP_EDITOR:
                return dimensions.discipline_editors_from_polls(
                    landing.contents(feeds.UNIT)
                )
        return build_table(table, self)

    def _history(
        self, change_log: ChangeLog, work_list: DataFrame | None = None
    ) -> DataFrame:
        batch = change_log.batch(self.landing)
        return batch.with_texts(batch.versions(work_list)).drop("text_hash")
