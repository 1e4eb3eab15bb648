"""The contact table and its history, updated incrementally from the contact change feed."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import changes
from lotledger.operators.relational import join_on
from lotledger.schemas import CONTACT_FIELDS_SCHEMA, SCHEMAS
from lotledger.stores.tables import KeyedTable, StoredTable
from lotledger.workspace import run_concurrently

HISTORY_SCHEMA = (
    "contact_id bigint, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
    + CONTACT_FIELDS_SCHEMA
)


class ContactStore:
    """Merge-on-read store holding the initial contact snapshot and the latest update for each changed contact.

    A merge is a single commit to `winners`, so it is atomic and never rewrites the snapshot.
    Deletes are retained as tombstones so that an older update cannot restore a deleted contact.
    """

    def __init__(self, spark: SparkSession, path: str):
        update_schema = SCHEMAS["contact_updates"]
        self.loaded = StoredTable(spark, f"{path}/loaded", SCHEMAS["contacts"])
        self.winners = KeyedTable(
            spark,
            f"{path}/winners",
            update_schema,
            ["contact_id"],
            changes.UPDATE_ORDER,
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", update_schema, ["update_id"], ["received_at"]
        )

    def load(self, raw_contacts: DataFrame) -> None:
        """Load the initial contact snapshot unless it has already been loaded."""
        self.loaded.replace(raw_contacts, commit_no=0)

    def merge(self, updates: DataFrame, commit_no: int | None = None) -> None:
        valid = updates.filter(changes.is_valid_update())
        invalid = updates.filter(~changes.is_valid_update())
        run_concurrently(
            updates.sparkSession,
            [
                lambda: self.winners.upsert(valid, commit_no),
                lambda: self.quarantine.upsert(invalid, commit_no),
            ],
        )

    def read(self) -> DataFrame:
        return changes.apply_latest_updates(self.loaded.read(), self.winners.read())


class HistoryStore:
    """SCD Type 2 contact history. Versions are recomputed only for contacts with new updates."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = KeyedTable(
            spark,
            f"{path}/events",
            SCHEMAS["contact_updates"],
            ["contact_id", "changed_at"],
            ["update_id"],
        )
        self.versions = KeyedTable(
            spark, f"{path}/versions", HISTORY_SCHEMA, ["contact_id", "version_no"]
        )

    def record(self, raw_contacts: DataFrame, updates: DataFrame) -> None:
        """Apply updates of any age idempotently. A late-arriving update splits the validity period it falls into."""
        valid = updates.filter(changes.is_valid_update())
        self.events.upsert(valid)
        if self.versions.next_commit() == 0:
            self.versions.upsert(
                changes.build_contact_history(raw_contacts, self.events.read())
            )
            return
        affected_ids = valid.select("contact_id").distinct()
        affected_contacts = join_on(
            raw_contacts, affected_ids, ["contact_id"], "left_semi"
        )
        versions = changes.build_contact_history(
            affected_contacts, self.events.read(only=affected_ids)
        )
        self.versions.upsert(versions, replacing=self.versions.read(only=affected_ids))

    def read(self) -> DataFrame:
        return self.versions.read()
