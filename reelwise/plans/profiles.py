"""Jobs that build user profiles from plays and query the profile store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.times import DEFAULT_AS_OF
from reelwise.operators import plays, profiles
from reelwise.operators.groups import (
    build_dense_index,
    repartition_for_fan_out,
    num_partitions_for_wide_rows,
)
from reelwise.operators.merging import upsert_by_key
from reelwise.plans.keywords import merged_keywords_stage
from reelwise.sources.scratch import materialize
from reelwise.sources.workspace import Workspace, once_per_run

__all__ = [
    "watch_scores",
    "user_item_scores",
    "user_profile",
    "user_info_cells",
    "profile_entries",
    "profile_rows",
    "profile_store_upsert",
    "user_keyword_interests",
    "user_index",
]


def watch_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Score each play by its watch ratio, with time decay."""
    ws = Workspace(spark, data_dir, out_dir)
    return plays.score_plays(ws.actions(), ws.items(), as_of)


def user_item_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate plays to the highest score and latest play time per user and item."""
    ws = Workspace(spark, data_dir, out_dir)
    return plays.aggregate_best_scores(ws.actions(), ws.items(), as_of)


def user_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Populate the profile store with the keywords and scores of each user's watched items."""
    return publish_profiles(Workspace(spark, data_dir, out_dir), as_of)


def user_info_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot each user's address into its two profile store cells."""
    users = Workspace(spark, data_dir, out_dir).read("user_info")
    return profiles.build_address_cells(profiles.deduplicate_addresses(users))


def profile_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the profile store into keywords and a score per user and item."""
    ws = Workspace(spark, data_dir, out_dir)
    cells = ws.cells("profile_cells").read()
    ws.quarantine("profile_cells").replace(profiles.find_malformed_entries(cells))
    return profiles.read_entries(cells)


def profile_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the profile store into one nested row per user."""
    ws = Workspace(spark, data_dir, out_dir)
    addresses = profiles.read_addresses(ws.cells("profile_cells").read())
    return profiles.nest_profiles(addresses, stored_entries(ws))


def profile_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert rebuilt profiles into the profile store and return its entries with their origin."""
    ws = Workspace(spark, data_dir, out_dir)
    cells = ws.cells("profile_cells").read()
    existing = profiles.read_entries(cells)
    updates = publish_profiles(ws, as_of).select(*existing.columns)
    keys = ["sn", "item_id"]
    num_partitions = num_partitions_for_wide_rows(
        spark, cells.count() + updates.count()
    )
    return upsert_by_key(
        *(
            repartition_for_fan_out(df, *keys, at_least=num_partitions)
            for df in (existing, updates)
        ),
        keys,
    )


def user_keyword_interests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top: int = profiles.TOP_INTERESTS,
) -> DataFrame:
    """Return each user's top interest keywords from the profile store."""
    cells = Workspace(spark, data_dir, out_dir).cells("profile_cells").read()
    return profiles.get_top_interests(profiles.read_entries(cells), top)


def user_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each profiled user a dense index for matrix factorisation."""
    cells = Workspace(spark, data_dir, out_dir).cells("profile_cells").read()
    return build_dense_index(
        profiles.read_entries(cells), "sn", "user_number", "entry_count"
    )


def publish_profiles(ws: Workspace, as_of: datetime) -> DataFrame:
    steps = merged_keywords_stage.read, _load_addresses, _report_unmatched
    keywords, addresses, _ = ws.side_by_side(*steps)
    scores = plays.aggregate_best_scores(ws.actions(), ws.items(), as_of)
    user_profiles = profiles.build_profiles(
        scores, keywords, addresses, plays.find_skewed_items(ws.actions())
    )
    user_profiles = ws.table("user_profile").replace(user_profiles)
    store = ws.cells("profile_cells", may_be_new=True)
    store.put(profiles.profile_cells(user_profiles), profiles.entry_key_columns())
    return user_profiles


@once_per_run
def stored_entries(ws: Workspace) -> DataFrame:
    return materialize(profiles.read_entries(ws.cells("profile_cells").read()))


@once_per_run
def stored_addresses(ws: Workspace) -> DataFrame:
    return materialize(profiles.read_addresses(ws.cells("profile_cells").read()))


def _load_addresses(ws: Workspace) -> DataFrame:
    return materialize(profiles.deduplicate_addresses(ws.read("user_info")))


def _report_unmatched(ws: Workspace) -> None:
    ws.report("user_profile", plays.count_unmatched(ws.actions(), ws.items()))
