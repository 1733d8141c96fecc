"""End-to-end refresh jobs: ingest a delivery of raw files and publish the downstream tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from reelwise.functions.times import DEFAULT_AS_OF
from reelwise.operators.features import PAIR
from reelwise.operators.feeds import get_latest_catalog_records
from reelwise.operators.groups import join_colocated
from reelwise.operators.keywords import diff_keywords
from reelwise.operators.merging import get_changed_rows
from reelwise.operators.plays import join_item_length
from reelwise.plans import ingest, keywords, profiles, ranking
from reelwise.sources.scratch import materialize
from reelwise.sources.workspace import DATABASE_SETTING, Workspace

__all__ = ["catalog_refresh_publish", "play_log_to_features"]

# Play logs start where user_action ends. By default, compute ages as of the end of their third day.
PLAY_LOG_AS_OF = DEFAULT_AS_OF + timedelta(days=3)


def catalog_refresh_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a catalog delivery, republish the keyword tables, and return the keyword changes.

    Publishes `keyword_idf`, `keyword_tfidf`, `keyword_textrank`, `item_keywords` and `item_profile`
    to the configured database, defaulting to the current one. The vocabulary is refitted, so items
    outside the delivery may also change. The result is a diff against the previously published item
    profiles; the first run publishes that baseline from the existing catalog. `delivery` is a
    directory of raw files to use instead of the feed. If no item changes, nothing is rebuilt.
    """
    database = _resolve_publish_database(spark, out_dir)
    ws = Workspace(spark, data_dir, out_dir, database)
    ws.check_inputs("item_info", "lexicon")
    previous_keywords, changed_items = ws.side_by_side(
        _read_published_keywords, partial(_find_changed_items, delivery=delivery)
    )
    if not changed_items.isEmpty():
        ingest.upsert_items(ws, changed_items)
    # A workspace tokenizes the catalog only once, so the updated catalog needs a new workspace.
    refreshed_ws = Workspace(spark, data_dir, ws.out_dir, database)
    return diff_keywords(
        previous_keywords, keywords.item_profile_stage.read(refreshed_ws)
    )


def play_log_to_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivery: str | None = None,
    as_of: datetime = PLAY_LOG_AS_OF,
) -> DataFrame:
    """Load a delivery of play logs, then refresh the profiles, dictionaries and feature store.

    Uses both historical and new plays. Returns the stored features with each pair's number of
    training `plays` and, as `new_plays`, how many of those came from play logs. `delivery` is a
    directory of raw files to load instead of the feed. Every step is idempotent, so an interrupted
    job can safely be rerun.
    """
    ws = Workspace(spark, data_dir, out_dir)
    ws.check_inputs("user_action", "user_info", "item_info", "profile_cells", "lexicon")
    load_logs = partial(ingest.load_play_log, delivery=delivery)
    ws.side_by_side(load_logs, keywords.merged_keywords_stage.read)
    profiles.publish_profiles(ws, as_of)
    ranking.dictionary_stage.store(ws)
    ranking.publish_feature_vectors(ws)

    features = join_colocated(
        ws.pair_table("feature_store").read(), _get_play_counts(ws), "item_id", "sn"
    )
    count_cols = [zeroifnull(name).alias(name) for name in ("plays", "new_plays")]
    return features.select(
        *PAIR, *count_cols, "vector_size", "indices", "feature_values"
    )


def _resolve_publish_database(spark: SparkSession, out_dir: str | None) -> str:
    if out_dir:
        return spark.conf.get(DATABASE_SETTING, None) or spark.catalog.currentDatabase()
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        raise ValueError(
            "pass out_dir: this catalog would outlast the files of a scratch folder"
        )
    return spark.catalog.currentDatabase()


def _read_published_keywords(ws: Workspace) -> DataFrame:
    """Snapshot the published keywords, even if an interrupted run has since changed the catalog."""
    profile_table = ws.table(keywords.item_profile_stage.name)
    if not profile_table.exists():
        keywords.item_profile_stage.store(ws)
    for stage in keywords.STAGES:
        ws.table(stage.name).published()
    return materialize(profile_table.published().select("item_id", "keywords"))


def _find_changed_items(ws: Workspace, delivery: str | None) -> DataFrame:
    incoming_items = materialize(
        get_latest_catalog_records(ingest.ingest_catalog_lines(ws, delivery))
    )
    return materialize(get_changed_rows(ws.items(), incoming_items, ["item_id"]))


def _get_play_counts(ws: Workspace) -> DataFrame:
    plays = (col("positives") + col("negatives")).alias("plays")
    logged_plays = join_item_length(ws.logged_actions(), ws.items())
    new_plays = logged_plays.groupBy(*PAIR).agg(count("*").alias("new_plays"))
    return (
        ranking.training_examples(ws).select(*PAIR, plays).join(new_plays, PAIR, "left")
    )
