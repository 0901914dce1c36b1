"""Diffs and change data capture (CDC) between versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join

SIGN = "sign"


def compare_tables(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two versions of a table with a full outer join on its unique, non-null ``keys``.

    The ``before`` and ``after`` output columns hold the non-key columns as structs, null where the key is absent.
    ``change`` is ``new``, ``removed``, ``changed`` or ``same``.
    """
    values = F.struct(*(name for name in after.columns if name not in keys))
    old, new = F.col("before"), F.col("after")
    change_type = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    joined = before.select(*keys, values.alias("before")).join(
        after.select(*keys, values.alias("after")), list(keys), "full"
    )
    return joined.withColumn("change", change_type)


def snapshot_order(
    snapshots: DataFrame, group_cols: Sequence[str], version_col: str
) -> DataFrame:
    """List each group's versions with a one-based ``snapshot_no`` and the ``next_version``."""
    version_window = Window.partitionBy(*group_cols).orderBy(version_col)
    return (
        snapshots.select(*group_cols, version_col)
        .distinct()
        .withColumns(
            {
                "snapshot_no": F.row_number().over(version_window),
                "next_version": F.lead(version_col).over(version_window),
            }
        )
    )


def build_change_feed(
    snapshots: DataFrame,
    group_cols: Sequence[str],
    version_col: str,
    key_col: str,
    value_col: str,
) -> DataFrame:
    """Convert each group's full snapshots into a change feed of inserts, deletes, and update pre- and post-images.

    Each change has the version that introduced it and ``commit_no``, that version's sequence number in its group. Rows
    are compared only with the previous and next row for their key, so cost scales with rows, not keys times versions.
    """
    key_window = Window.partitionBy(*group_cols, key_col).orderBy("snapshot_no")
    snapshot_no = F.col("snapshot_no")
    history = lookup_join(
        snapshots,
        snapshot_order(snapshots, group_cols, version_col),
        [*group_cols, version_col],
        "inner",
    ).withColumns(
        {
            "_was_there": F.lag(snapshot_no)
            .over(key_window)
            .eqNullSafe(snapshot_no - 1),
            "_stays": F.lead(snapshot_no).over(key_window).eqNullSafe(snapshot_no + 1),
            "_old": F.lag(value_col).over(key_window),
        }
    )

    def build_change(
        change_type: str,
        condition: Column,
        image_col: str,
        commit_version_col: str = version_col,
        commit_no: Column = snapshot_no,
    ) -> Column:
        fields = [
            F.col(commit_version_col).alias(version_col),
            commit_no.alias("commit_no"),
            key_col,
            F.lit(change_type).alias("change_type"),
        ]
        return F.when(condition, F.struct(*fields, F.col(image_col).alias(value_col)))

    is_updated = F.col("_was_there") & ~F.col("_old").eqNullSafe(F.col(value_col))
    changes = F.array(
        build_change("insert", ~F.col("_was_there"), value_col),
        build_change("update_preimage", is_updated, "_old"),
        build_change("update_postimage", is_updated, value_col),
        build_change(
            "delete",
            ~F.col("_stays") & F.col("next_version").isNotNull(),
            value_col,
            "next_version",
            snapshot_no + 1,
        ),
    )
    return history.select(*group_cols, F.inline(changes)).filter(
        F.col("change_type").isNotNull()
    )


def _sum_signs(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*changes.drop(SIGN).columns).agg(
        F.sum(SIGN).cast("int").alias(SIGN)
    )


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows found only in ``after`` with ``SIGN`` 1, and those found only in ``before`` with ``SIGN`` -1."""
    changes = before.withColumn(SIGN, F.lit(-1)).unionByName(
        after.withColumn(SIGN, F.lit(1))
    )
    return _sum_signs(changes).filter(F.col(SIGN) != 0)


def net_rows(changes: DataFrame) -> DataFrame:
    """Return the distinct rows with more inserts than deletes in a log of :func:`signed_changes`."""
    return _sum_signs(changes).filter(F.col(SIGN) > 0).drop(SIGN)
