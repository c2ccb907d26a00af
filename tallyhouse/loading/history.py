"""SCD Type 2 history of player registration type and country, which the insert-only table does not track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ordered import build_ordered_groups
from tallyhouse.schema import PLAYER_FEED, PLAYERS
from tallyhouse.sources.storage import materialize, new_scratch_path, scratch_folder
from tallyhouse.sources.warehouse import Warehouse

TRACKED_COLUMNS = ["registration_type", "country"]


def write_history(players_df: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Write one row per player version, with its validity interval, to ``path``.

    The stored row is the first version and has a null ``valid_from``. A feed row starts a new version if it
    has no nulls and its registration type or country differs from the previous row.
    """
    spark = players_df.sparkSession
    attributes = F.struct(*TRACKED_COLUMNS)
    is_change = ~attributes.eqNullSafe(F.col("before"))
    # The stored row has a null seq_no, so it sorts first.
    records_df = union_by_name([players_df, feed.dropna().distinct()]).select(
        F.col("id").alias("player_id"),
        "seq_no",
        *TRACKED_COLUMNS,
        F.col("received_at").alias("valid_from"),
    )
    with scratch_folder(spark) as scratch_dir:
        changes_df = (
            build_ordered_groups(
                materialize(records_df, scratch_dir), ["player_id"], ["seq_no"]
            )
            .preceding(lasts={"before": attributes})
            .preceding(sums={"earlier_versions": is_change.cast("int")})
            .rows.filter(is_change)
        )
        version_no = (F.col("earlier_versions") + 1).alias("version_no")
        versions_df = materialize(
            changes_df.select("player_id", version_no, *TRACKED_COLUMNS, "valid_from"),
            scratch_dir,
        )
        end_times_df = versions_df.filter(F.col("version_no") > 1).selectExpr(
            "player_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
        )
        history_df = versions_df.join(end_times_df, ["player_id", "version_no"], "left")
        history_df = history_df.withColumn("is_current", F.isnull("valid_to"))
        history_df.write.parquet(path)
    return spark.read.schema(history_df.schema).parquet(path)


def player_history(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Write the history of each player's registration type and country to ``history_dir`` and read it back."""
    warehouse = Warehouse(spark, data_dir)
    path = history_dir or new_scratch_path(spark, "player-history")
    return write_history(warehouse.read(PLAYERS), warehouse.read(PLAYER_FEED), path)
