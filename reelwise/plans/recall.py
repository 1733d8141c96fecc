"""Jobs for batch recall (candidate generation) and recall store maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelwise.functions.times import DEFAULT_AS_OF
from reelwise.operators import factorization, recall
from reelwise.operators.best_items import TOP_ITEMS, best_items
from reelwise.operators.item_vectors import pack_vectors
from reelwise.operators.links import linked_pairs, read_links
from reelwise.operators.plays import get_partially_watched
from reelwise.operators.sampling import is_in_sample
from reelwise.operators.similarity import follow_close_pairs
from reelwise.plans.profiles import stored_entries
from reelwise.plans.similarity import item_vector_stage
from reelwise.sources.scratch import materialize
from reelwise.sources.workspace import Workspace
from reelwise.streaming.messages import parse_messages, score_qualifying_plays

__all__ = [
    "watched_pairs",
    "content_candidates",
    "content_recall",
    "text_to_recall",
    "als_factors",
    "als_holdout_error",
    "als_recall",
    "recall_history",
    "recall_pool",
    "user_recall_lookup",
    "recall_hit_rate",
    "recall_retention",
    "recall_history_repair",
]


def watched_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each identified user's unfinished items with a watch ratio above 0.1."""
    ws = Workspace(spark, data_dir, out_dir)
    return get_partially_watched(ws.actions(), ws.items())


def content_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each user's similar-item candidates and their evidence, before history filtering."""
    ws = Workspace(spark, data_dir, out_dir)
    links = materialize(read_links(ws.cells("similar_cells").read()).drop("written_at"))
    return recall.follow_links(_load_partially_watched(ws), recall.prepare_links(links))


def content_recall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Recommend stored neighbours of each user's watched items, excluding past recommendations."""
    return recall.collect_recommendation_lists(
        publish_content_recommendations(Workspace(spark, data_dir, out_dir), as_of)
    )


def text_to_recall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run content recall on item pairs computed from text, bypassing the similarity store."""
    ws = Workspace(spark, data_dir, out_dir)
    candidates = follow_close_pairs(
        _load_partially_watched(ws), pack_vectors(item_vector_stage.read(ws))
    )
    return _offer(ws, "text_to_recall", "content", candidates, as_of)


def als_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = factorization.RANK,
    iterations: int = factorization.ITERATIONS,
    regularization: float = factorization.REGULARIZATION,
    seed: int = 0,
) -> DataFrame:
    """Factorise the stored profile scores into user and item latent factors."""
    ratings = stored_entries(Workspace(spark, data_dir, out_dir))
    user_factors, item_factors = factorization.fit_factors(
        ratings, rank, iterations, regularization, seed
    )

    def label_factors(side: str, factors: DataFrame, id_col: str) -> DataFrame:
        entity = col(id_col).cast("string").alias("entity")
        return factors.select(
            lit(side).alias("side"), entity, "rating_count", "factors"
        )

    return label_factors("user", user_factors, "sn").union(
        label_factors("item", item_factors, "item_id")
    )


def als_holdout_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_share: float = 0.2,
    rank: int = factorization.RANK,
    iterations: int = factorization.ITERATIONS,
    regularization: float = factorization.REGULARIZATION,
    seed: int = 0,
) -> DataFrame:
    """Evaluate ALS hyperparameters on a holdout set of profile scores."""
    ratings = stored_entries(Workspace(spark, data_dir, out_dir))
    is_held_out = is_in_sample(holdout_share, seed, "sn", "item_id")
    train_ratings = ratings.filter(~is_held_out)
    factors = factorization.fit_factors(
        train_ratings, rank, iterations, regularization, seed
    )
    return factorization.holdout_error(
        train_ratings, ratings.filter(is_held_out), factors
    )


def als_recall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    top: int = TOP_ITEMS,
    rank: int = factorization.RANK,
    iterations: int = factorization.ITERATIONS,
    regularization: float = factorization.REGULARIZATION,
) -> DataFrame:
    """Recommend each profiled user's top predicted items, excluding past recommendations."""
    ws = Workspace(spark, data_dir, out_dir)
    return publish_als_recommendations(
        ws, as_of, top, rank=rank, iterations=iterations, regularization=regularization
    )


def recall_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the set of items already recommended to each user from the recall store."""
    return recall.read_history(
        Workspace(spark, data_dir, out_dir).cells("recall_cells").read()
    )


def recall_pool(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = recall.RETENTION_DAYS,
) -> DataFrame:
    """Merge the unexpired lists of all recall strategies into one candidate pool per user."""
    cells = Workspace(spark, data_dir, out_dir).cells("recall_cells").read()
    return recall.pool_candidates(cells, as_of, days)


def user_recall_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    users: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = recall.RETENTION_DAYS,
) -> DataFrame:
    """Look up the recommendation history and each strategy's unexpired candidates by user key.

    `users` is a comma-separated list of user IDs. It defaults to all users in the play messages.
    """
    ws = Workspace(spark, data_dir, out_dir)
    if users is None:
        requests = parse_messages(ws.read("watch_messages")).accepted
    else:
        requests = spark.createDataFrame(
            [(sn,) for sn in users.split(",")], "sn string"
        )
    return look_up_recommendations(ws, requests, as_of, days)


def recall_hit_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each recall strategy's hit rate against qualifying plays from the play stream."""
    ws = Workspace(spark, data_dir, out_dir)
    watches = score_qualifying_plays(
        parse_messages(ws.read("watch_messages")).accepted, ws.items()
    )
    return recall.compute_hit_rates(
        recall.pool_candidates(ws.cells("recall_cells").read(), as_of), watches
    )


def recall_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = recall.RETENTION_DAYS,
) -> DataFrame:
    """Purge expired recall lists from the recall store, keeping the history."""
    store = Workspace(spark, data_dir, out_dir).cells("recall_cells")
    return store.rewrite(lambda cells: recall.drop_expired_lists(cells, as_of, days))


def recall_history_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill recommendations missing from the history after an interrupted write."""
    store = Workspace(spark, data_dir, out_dir).cells("recall_cells")
    snapshot = store.current()
    missing = materialize(recall.find_missing_from_history(store.read(snapshot)))
    with store.lease():
        if concurrent_writes := store.added_since(snapshot):
            missing = materialize(
                recall.exclude_previously_recommended(missing, concurrent_writes)
            )
        store.add_versions(
            recall.build_list_cells(missing, [recall.HISTORY_FAMILY]), as_of
        )
    return missing


def look_up_recommendations(
    ws: Workspace,
    requests: DataFrame,
    as_of: datetime,
    days: int = recall.RETENTION_DAYS,
) -> DataFrame:
    """Return one row per distinct ``sn`` in ``requests`` by exact match in the shared recall store.

    The first request copies the store's dump into buckets. After that, a lookup for a few users
    reads only their buckets and, from later writes, only the row groups that may contain them.
    """
    store = ws.cells("recall_cells")
    users, _ = ws.side_by_side(
        lambda _: materialize(requests.select("sn").distinct()),
        lambda _: store.take_in_dump(),
    )
    return recall.collect_user_lists(users, store.look_up(users), as_of, days)


def publish_content_recommendations(ws: Workspace, as_of: datetime) -> DataFrame:
    links = recall.prepare_links(
        materialize(linked_pairs(ws.cells("similar_cells").read()))
    )
    return _offer(
        ws,
        "content_recall",
        "content",
        recall.linked_items(_load_partially_watched(ws), links),
        as_of,
    )


def publish_text_recommendations(
    ws: Workspace,
    similar_pairs: DataFrame,
    as_of: datetime,
    write_id: str | None = None,
) -> DataFrame:
    """Publish content recommendations from similar item pairs computed by the caller."""
    candidates = recall.follow_links(
        _load_partially_watched(ws), recall.prepare_links(similar_pairs)
    )
    return _offer(ws, "text_to_recall", "content", candidates, as_of, write_id)


def publish_als_recommendations(
    ws: Workspace, as_of: datetime, top: int = TOP_ITEMS, **settings: float
) -> DataFrame:
    candidates = best_items(
        factorization.fit_factors(stored_entries(ws), **settings), top
    )
    return _offer(ws, "als_recall", "als", candidates, as_of)


def _offer(
    ws: Workspace,
    table_name: str,
    strategy: str,
    candidates: DataFrame,
    as_of: datetime,
    write_id: str | None = None,
) -> DataFrame:
    """Store and publish the candidates that are not in the recommendation history.

    The lists and their history are written to the recall store atomically. After an interruption,
    either both are committed, so a rerun finds nothing new, or neither is. Other jobs can keep
    publishing while candidates are computed: the lease is held only for the final check against
    concurrent writes and the commit.
    """
    store = ws.cells("recall_cells")
    output_table = ws.table(table_name)
    if store.written(write_id):
        return output_table.read()
    snapshot = store.current()
    recs = output_table.replace(
        recall.exclude_previously_recommended(candidates, store.read(snapshot))
    )
    with store.lease():
        if concurrent_writes := store.added_since(snapshot):
            recs = output_table.replace(
                recall.exclude_previously_recommended(recs, concurrent_writes)
            )
        cells = recall.build_list_cells(recs, [strategy, recall.HISTORY_FAMILY])
        store.add_versions(cells, as_of, write_id)
    return recs


def _load_partially_watched(ws: Workspace) -> DataFrame:
    return materialize(get_partially_watched(ws.actions(), ws.items()))
