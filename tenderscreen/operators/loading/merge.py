"""Validate staged rows and compute upserts for the five target tables.

Staged rows must already have the typed columns added by ``with_typed_values``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tenderscreen.functions.cleaning import is_inn
from tenderscreen.functions.columns import ID_SEPARATOR, is_true
from tenderscreen.functions.times import utc_text
from tenderscreen.operators.common.dedup import dedup_latest
from tenderscreen.operators.common.sieve import having_keys
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.operators.loading.cleaning import select_staged_columns, typed
from tenderscreen.schemas import EXPORT_FIELDS, EXPORT_KEYS

# Maps each foreign key to the flag column that `check_references` sets when its parent exists.
REFERENCE_FLAGS = {
    "procurement_id": "procurement_known",
    "participant_inn": "firm_known",
    "supplier_inn": "firm_known",
}


@cache
def has_valid_key(entity: str) -> Column:
    """Return whether a staged row has a valid primary key for the entity."""
    key = typed(EXPORT_KEYS[entity])
    return is_inn(key) if entity == "participants" else key.isNotNull()


@dataclass(frozen=True)
class MergeTarget:
    """A target table and the rules for merging staged rows into it."""

    name: str
    entity: str
    keys: list[str]
    fields: list[str]
    references: tuple[str, ...] = ()
    references_optional: bool = False
    null_keeps_stored: bool = False

    @property
    def loaded_fields(self) -> list[str]:
        """The staged fields written to the table."""
        return [*self.keys, *self.fields, "source_document_id"]

    def limited_to(self, fields: Collection[str]) -> MergeTarget:
        """Return a copy that updates only ``fields``. Other fields keep their stored values."""
        return replace(self, fields=[name for name in self.fields if name in fields])

    def accepted_keys(self, checked_df: DataFrame) -> DataFrame:
        """Return the key of each row that passes validation for this table."""
        return (
            checked_df.filter(self.accepts())
            .select(*map(typed, self.keys))
            .toDF(*self.keys)
        )

    def is_fed(self) -> Column:
        """Return whether a staged row belongs to this table's source entity."""
        return col("entity") == self.entity

    def is_orphan(self, foreign_key: str) -> Column:
        """Return whether a foreign key is unresolved. An optional one may be null, not blank."""
        is_unresolved = ~col(REFERENCE_FLAGS[foreign_key])
        return (
            is_unresolved & isnotnull(foreign_key)
            if self.references_optional
            else is_unresolved
        )

    def accepts(self) -> Column:
        """Return whether a checked row belongs to this table and passes all key checks."""
        reference_checks = [
            ~self.is_orphan(foreign_key) for foreign_key in self.references
        ]
        return reduce(
            and_, [self.is_fed(), *reference_checks, has_valid_key(self.entity)]
        )

    def row_key(self) -> Column:
        """Concatenate the key columns of a typed row into a single string."""
        return concat_ws(ID_SEPARATOR, *self.keys)


PROCUREMENTS = MergeTarget(
    "procurements",
    "procurements",
    ["procurement_id"],
    EXPORT_FIELDS["procurements"][1:],
)
PARTICIPANTS = MergeTarget(
    "participants",
    "participants",
    ["participant_inn"],
    ["participant_name", "ogrn", "legal_address"],
    null_keeps_stored=True,
)
PARTICIPATIONS = MergeTarget(
    "participations",
    "participants",
    ["procurement_id", "participant_inn"],
    ["role", "admitted", "rank", "final_price", "result"],
    references=("procurement_id",),
)
CONTRACTS = MergeTarget(
    "contracts",
    "contracts",
    ["contract_id"],
    EXPORT_FIELDS["contracts"][1:],
    references=("procurement_id", "supplier_inn"),
    references_optional=True,
)
BIDS = MergeTarget(
    "bids",
    "bids",
    ["bid_id"],
    EXPORT_FIELDS["bids"][1:],
    references=("procurement_id", "participant_inn"),
)
TARGETS = (PROCUREMENTS, PARTICIPANTS, PARTICIPATIONS, CONTRACTS, BIDS)

StoredRowsLookup = Callable[[str, DataFrame], DataFrame]
"""Takes a table name and keys, and returns a subset of the table that includes all matching rows."""


def _with_parent_exists_flag(
    staged_df: DataFrame,
    df: DataFrame,
    foreign_key: Column,
    parent: MergeTarget,
    lookup_stored: StoredRowsLookup,
) -> DataFrame:
    key = parent.keys[0]
    flag = REFERENCE_FLAGS[parent.keys[0]]
    referenced_keys_df = staged_df.select(foreign_key.alias(key)).dropna().distinct()
    stored_keys_df = (
        lookup_stored(parent.name, referenced_keys_df)
        .select(key)
        .join(referenced_keys_df, key, "left_semi")
    )
    parent_keys_df = (
        stored_keys_df.unionByName(parent.accepted_keys(staged_df))
        .distinct()
        .toDF("_parent")
    )
    parent_keys_df = parent_keys_df.withColumn(flag, lit(True))
    joined_df = lookup_join(
        df.withColumn("_parent", foreign_key), parent_keys_df, "_parent"
    )
    return joined_df.withColumn(flag, is_true(flag)).drop("_parent")


def check_references(
    staged_df: DataFrame, lookup_stored: StoredRowsLookup
) -> DataFrame:
    """Add the foreign key flags ``procurement_known`` and ``firm_known`` to each staged row.

    A parent is known if it is already stored or is accepted in the same load. Only referenced
    parents are looked up, so a small load does not shuffle the stored tables.
    """
    checked_df = _with_parent_exists_flag(
        staged_df, staged_df, typed("procurement_id"), PROCUREMENTS, lookup_stored
    )
    firm_inn = when(CONTRACTS.is_fed(), typed("supplier_inn")).otherwise(
        typed("participant_inn")
    )
    return _with_parent_exists_flag(
        staged_df, checked_df, firm_inn, PARTICIPANTS, lookup_stored
    )


def find_orphan_rows(checked_df: DataFrame) -> DataFrame:
    """Return rows rejected only for a missing parent, with the first missing key in ``awaited``."""
    missing_keys = []
    for target in (target for target in TARGETS if target.references):
        resolvable_checks = [
            ~target.is_orphan(field)
            | (
                typed(field).isNotNull()
                if field == "procurement_id"
                else is_inn(typed(field))
            )
            for field in target.references
        ]
        is_retryable = reduce(
            and_, resolvable_checks, target.is_fed() & has_valid_key(target.entity)
        )
        missing_keys += [
            when(is_retryable & target.is_orphan(f), typed(f))
            for f in target.references
        ]
    orphans_df = checked_df.withColumn("awaited", coalesce(*missing_keys)).dropna(
        subset="awaited"
    )
    return orphans_df.select("awaited", *select_staged_columns(checked_df).columns)


def get_matched_target_rows(
    target: MergeTarget, checked_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the stored rows matching an accepted key. Most loads match only a few."""
    return having_keys(stored_df, target.accepted_keys(checked_df).distinct())


def build_upsert_candidates(
    target: MergeTarget, checked_df: DataFrame, stored_df: DataFrame, now: datetime
) -> DataFrame:
    """Build one upsert candidate per accepted key, with any matching stored row in ``replaced``.

    Accepted rows are deduplicated by highest batch id, then row id. ``is_current`` is true unless
    the stored row is newer. Columns absent from the exports keep their stored values.
    """
    loaded_fields = target.loaded_fields
    version_columns = ["source_batch_id", "source_row_id"]
    accepted_df = checked_df.filter(target.accepts()).select(
        *map(typed, loaded_fields), "batch_id", "row_id"
    )
    latest_df = dedup_latest(
        accepted_df.toDF(*loaded_fields, *version_columns), target.keys, version_columns
    )
    matched_df = get_matched_target_rows(target, checked_df, stored_df).select(
        *target.keys, struct(*stored_df.columns).alias("replaced")
    )
    old_row = col("replaced")

    def merge_column(name: str) -> Column | str:
        if name == "updated_at":
            return lit(now).alias(name)
        if name in target.fields and target.null_keeps_stored:
            return coalesce(name, old_row[name]).alias(name)
        return (
            name if name in (*loaded_fields, *version_columns) else f"replaced.{name}"
        )

    is_current = array(*[old_row[name] for name in version_columns]) <= array(
        *version_columns
    )
    return latest_df.join(matched_df, target.keys, "left").select(
        *map(merge_column, stored_df.columns),
        "replaced",
        is_current.alias("is_current"),
    )


def get_changed_rows(candidates_df: DataFrame) -> DataFrame:
    """Return the candidates to insert or update, in the target table's schema."""
    return candidates_df.filter("is_current").drop("replaced", "is_current")


def find_overwritten_values(target: MergeTarget, candidates_df: DataFrame) -> DataFrame:
    """Return one row per stored value that the load would overwrite with a different value.

    Typed values are compared, so a reformatted amount or timestamp does not count as a change.
    """
    old_row = col("replaced")
    dtypes = dict(candidates_df.dtypes)

    def build_field_diff(name: str) -> Column:
        def to_string(value: Column) -> Column:
            return (
                utc_text(value) if dtypes[name] == "timestamp" else value.cast("string")
            )

        diff = struct(
            lit(name).alias("field_name"),
            to_string(old_row[name]).alias("old_value"),
            to_string(col(name)).alias("new_value"),
            when(old_row[name].isNull(), "filled")
            .when(isnull(name), "erased")
            .otherwise("changed")
            .alias("change_kind"),
        )
        return when(~old_row[name].eqNullSafe(col(name)), diff)

    return candidates_df.filter(col("is_current") & old_row.isNotNull()).select(
        lit(target.name).alias("table_name"),
        target.row_key().alias("row_key"),
        inline(array_compact(array(*map(build_field_diff, target.fields)))),
        old_row["source_batch_id"].alias("old_batch_id"),
        col("source_batch_id").alias("new_batch_id"),
        old_row["source_document_id"].alias("old_document_id"),
        col("source_document_id").alias("new_document_id"),
    )
