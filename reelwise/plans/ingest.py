"""Jobs that ingest raw text files and audit and sample the input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, when, zeroifnull

from reelwise.functions.times import DEFAULT_AS_OF
from reelwise.operators import feeds, plays
from reelwise.operators.merging import upsert_by_key
from reelwise.operators.sampling import is_in_sample, sample_rows
from reelwise.sources.workspace import Workspace

__all__ = [
    "item_catalog_load",
    "item_catalog_upsert",
    "play_log_load",
    "play_log_remap",
    "labelled_points_load",
    "action_audit",
    "action_ages",
    "action_sample",
    "item_split",
]


def item_catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the catalogue export into `delivered_items`, handling commas in descriptions."""
    ws = Workspace(spark, data_dir, out_dir)
    return ws.table("delivered_items").insert_new(ingest_catalog_lines(ws), "line_no")


def item_catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed items into the catalogue used by downstream jobs."""
    ws = Workspace(spark, data_dir, out_dir)
    return upsert_items(ws, feeds.get_latest_catalog_records(ingest_catalog_lines(ws)))


def play_log_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Idempotently load raw play logs into `logged_actions`, partitioned by day.

    `delivery` is a directory of raw files to load instead of the feed. Downstream batch jobs read
    the loaded plays together with `user_action`.
    """
    return load_play_log(Workspace(spark, data_dir, out_dir), delivery)


def play_log_remap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Mask a play log for sharing: use random catalogue items and strip item names and sessions."""
    ws = Workspace(spark, data_dir, out_dir)
    masked_log = feeds.mask_play_log(ws.feed("play_log"), ws.items(), seed)
    ws.export_text("disguised_play_log", masked_log.select("rewritten_line"))
    return masked_log


def labelled_points_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load LIBSVM lines as labelled sparse vectors of the same size."""
    ws = Workspace(spark, data_dir, out_dir)
    points, rejected = feeds.parse_labelled_points(ws.lines_to_load("points"))
    ws.quarantine("points").insert_new(rejected, "line_no")
    points = ws.table("labelled_points").replace(points)
    size = points.agg(zeroifnull(F.max(array_max("indices")) + 1)).scalar()
    return points.select(
        "line_no", "label", size.alias("vector_size"), "indices", "feature_values"
    )


def action_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the plays that the profile and recall jobs would drop or misinterpret, by reason."""
    ws = Workspace(spark, data_dir, out_dir)
    return plays.audit_plays(ws.actions(), ws.items(), ws.read("user_info"))


def action_ages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Parse each play's time string into a timestamp and compute its age in days."""
    return plays.add_play_age(Workspace(spark, data_dir, out_dir).actions(), as_of)


def action_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Take a deterministic sample of plays for trial runs."""
    return sample_rows(Workspace(spark, data_dir, out_dir).actions(), size, seed)


def item_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_share: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Create a reproducible random train/test split of the catalogue."""
    split = when(is_in_sample(train_share, seed, "item_id"), "train").otherwise("test")
    return (
        Workspace(spark, data_dir, out_dir)
        .items()
        .select("item_id", split.alias("split_name"))
    )


def ingest_catalog_lines(ws: Workspace, delivery: str | None = None) -> DataFrame:
    items, rejected = feeds.parse_catalog(ws.lines_to_load("catalog", delivery))
    ws.quarantine("catalog").insert_new(rejected, "line_no")
    return items


def upsert_items(ws: Workspace, updates: DataFrame) -> DataFrame:
    return ws.catalog().rewrite(
        lambda existing: upsert_by_key(existing, updates, ["item_id"])
    )


def load_play_log(ws: Workspace, delivery: str | None = None) -> DataFrame:
    actions, rejected = feeds.parse_play_log(ws.lines_to_load("play_log", delivery))
    ws.quarantine("play_log").insert_new(rejected, "line_no")
    return ws.play_log().insert_new(actions, "line_no")


def find_new_items(ws: Workspace) -> DataFrame:
    """Return the feed items that are not yet in the catalogue."""
    feed_items = feeds.get_latest_catalog_records(
        feeds.parse_catalog(ws.feed("catalog")).accepted
    )
    return feed_items.join(ws.items().select("item_id"), "item_id", "left_anti")
