"""Apply a change data capture (CDC) feed of upserts and deletes, and diff table snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.frames import alias_columns, union_all, union_named
from facetry.functions.text import column
from facetry.operators.ordering import top_per_group
from facetry.operators.skew import lookup_join


@dataclass(frozen=True)
class ChangeFeed:
    """Definition of a CDC feed: its key column, ordering columns and delete flag.

    None of these columns may be null. The feed's other columns hold the row's new values.
    """

    key: str
    order: tuple[str, ...] = ("changed_at", "change_id")
    delete_flag: str = "is_delete"

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key. Each task drops older changes before the shuffle."""
        newest_first = [column(name).desc() for name in self.order]
        return top_per_group(changes, [self.key], newest_first, 1, "_place").drop(
            "_place"
        )

    def touched(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``changes``."""
        return lookup_join(
            rows, changes.select(self.key).distinct(), [self.key], "left_semi"
        )

    def merge(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, replacing all rows of each changed key with its latest change.

        Deletes are kept as tombstones, and changed rows keep their ordering columns, so the
        result can be merged with further changes even if they arrive out of order. Use ``live``
        to filter out the tombstones.
        """
        rows = union_all([rows, changes.limit(0)])
        was_changed = column(self.delete_flag).isNotNull()
        changed_keys = changes.select(self.key).distinct()
        unchanged = lookup_join(
            rows.filter(~was_changed), changed_keys, [self.key], "left_anti"
        )
        return unchanged.unionByName(
            self.winners(union_all([rows.filter(was_changed), changes]))
        )

    def live(self, merged: DataFrame) -> DataFrame:
        """Filter out tombstones and drop the delete flag."""
        return merged.filter(~column(self.delete_flag).eqNullSafe(True)).drop(
            self.delete_flag
        )


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return ``(key, change_kind, old_rows, new_rows)`` for keys whose sets of rows differ.

    The comparison is null-safe. Duplicates are counted, but do not by themselves make a key differ.
    """
    side = F.col("_side")
    per_row = (
        union_named({"old": old, "new": new}, "_side")
        .groupBy(*map(column, old.columns))
        .agg(
            *alias_columns(
                old_rows=F.count_if(side == "old"), new_rows=F.count_if(side == "new")
            )
        )
    )
    is_added = F.col("old_rows") == 0
    is_removed = F.col("new_rows") == 0
    per_key = per_row.groupBy(column(key)).agg(
        *alias_columns(old_rows=F.sum("old_rows"), new_rows=F.sum("new_rows")),
        F.bool_or(is_added | is_removed).alias("differs"),
    )
    change_kind = (
        F.when(is_added, "added").when(is_removed, "removed").otherwise("changed")
    )
    return per_key.filter("differs").select(
        column(key), change_kind.alias("change_kind"), "old_rows", "new_rows"
    )
