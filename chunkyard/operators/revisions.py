"""Deduplication and change detection for entities that are redelivered on every update."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from chunkyard.functions.rows import column, columns, concat_matching_names, row_digest
from chunkyard.functions.text_types import parse_timestamp


@dataclass(frozen=True)
class RevisionSpec:
    """A dataset of ``data_columns`` in which rows sharing a ``key`` are revisions of one entity.

    Revisions are ordered by the timestamp in the string column ``revised_at``. Missing or invalid
    timestamps all rank lowest, and a row id breaks ties. Rows with a null key belong to no entity.
    """

    key: str
    revised_at: str
    data_columns: Sequence[str]

    def keyless(self, df: DataFrame) -> DataFrame:
        """Return the rows with a null key."""
        return df.filter(column(self.key).isNull())

    def latest(self, df: DataFrame, row_id_col: str, *aggregates: Column) -> DataFrame:
        """Return each key's latest revision and its row id, plus ``aggregates`` over its revisions.

        Uses an aggregation rather than a window, so a hot key is reduced to one row per task
        before the shuffle.
        """
        revision = struct(*columns([*self._attributes, row_id_col]))
        latest_revision = max_by(
            revision, struct(self._rank, column(row_id_col))
        ).alias("_top")
        keyed_df = df.filter(column(self.key).isNotNull())
        latest_df = keyed_df.groupBy(column(self.key)).agg(latest_revision, *aggregates)
        return latest_df.select(
            column(self.key), "_top.*", *columns(latest_df.columns[2:])
        )

    def changes(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming rows to upsert, with an ``outcome`` of ``inserted`` or ``updated``.

        Both inputs must have one row per key. A row is an update if it differs from the existing
        row and is at least as recent. Only the key, timestamp and digest of existing rows are
        shuffled.
        """
        digest = row_digest(incoming_df, self.data_columns)
        existing_digests_df = existing_df.select(
            column(self.key), self._rank.alias("_rank"), digest.alias("_digest")
        )
        is_new = col("_digest").isNull()
        is_update = (self._rank >= col("_rank")) & (digest != col("_digest"))
        outcome = when(is_new, "inserted").otherwise("updated").alias("outcome")
        upserts_df = incoming_df.join(existing_digests_df, self.key, "left").filter(
            is_new | is_update
        )
        return upserts_df.select(*columns(self.data_columns), outcome)

    def diff(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return keys ``added``, ``removed`` or ``changed`` between two tables with unique keys."""
        values = struct(*columns(self._attributes))
        joined_df = old_df.select(column(self.key), values.alias("_old")).join(
            new_df.select(column(self.key), values.alias("_new")), self.key, "full"
        )
        before, after = col("_old"), col("_new")
        change_type = (
            when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
        )
        change_flags = {
            name: ~before[name].eqNullSafe(after[name]) for name in self._attributes
        }
        return joined_df.filter(~before.eqNullSafe(after)).select(
            column(self.key),
            change_type.alias("change_type"),
            when(change_type == "changed", concat_matching_names(change_flags)).alias(
                "changed_columns"
            ),
        )

    @property
    def _attributes(self) -> list[str]:
        return [name for name in self.data_columns if name != self.key]

    @property
    def _rank(self) -> Column:
        # Wrap in a struct so a null timestamp compares as the lowest value instead of as unknown.
        return struct(parse_timestamp(column(self.revised_at)).alias("time"))
