"""Jobs for word vectors, keyword-based item vectors, item similarity and PageRank."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from reelwise.operators import word_vectors
from reelwise.operators.buckets import projection_buckets
from reelwise.operators.item_vectors import (
    pack_vectors,
    vectors_as_json,
    compute_keyword_weights,
)
from reelwise.operators.keywords import (
    merge_keywords,
    textrank_keywords,
    tfidf_keywords,
)
from reelwise.operators.links import link_address, link_cells, linked_pairs, read_links
from reelwise.operators.merging import upsert_by_key
from reelwise.operators.pagerank import ITERATIONS, page_rank, build_transition_edges
from reelwise.operators.segmentation import segment_items
from reelwise.operators.similarity import RADIUS, close_pairs, coverage
from reelwise.plans.ingest import find_new_items
from reelwise.plans.keywords import (
    catalog_words,
    merged_keywords_stage,
    tfidf_stage,
    vocabulary_stage,
)
from reelwise.sources.scratch import materialize
from reelwise.sources.stages import stage
from reelwise.sources.workspace import Workspace

__all__ = [
    "word_vector_training",
    "item_vectors",
    "item_vector_json",
    "similar_items",
    "similar_items_exact",
    "similar_items_coverage",
    "new_item_similars",
    "similar_links",
    "similar_store_upsert",
    "pagerank",
    "watch_transition_pagerank",
]


def word_vector_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dimensions: int = word_vectors.DIMENSIONS,
    window: int = word_vectors.WINDOW,
    min_count: int = word_vectors.MIN_COUNT,
    epochs: int = word_vectors.EPOCHS,
    blocks: int = word_vectors.BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """Train word vectors on the catalog and store them as `word_model` for downstream jobs."""
    ws = Workspace(spark, data_dir, out_dir)
    model_params = {"dimensions": dimensions, "window": window, "min_count": min_count}
    return store_word_model(ws, **model_params, epochs=epochs, blocks=blocks, seed=seed)


def item_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store sparse item vectors from keywords, TF-IDF scores and word vectors."""
    return item_vector_stage.store(Workspace(spark, data_dir, out_dir))


def item_vector_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export item vectors as tab-separated lines of item ID and JSON."""
    ws = Workspace(spark, data_dir, out_dir)
    vectors = vectors_as_json(
        item_vector_stage.read(ws), vocabulary_stage.read(ws).count()
    )
    ws.export_text(
        "item_vector_json", vectors.select(concat_ws("\t", "item_id", "vector_json"))
    )
    return vectors


def similar_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius: float = RADIUS,
    seed: int = 0,
) -> DataFrame:
    """Run an approximate random-projection search and publish the pairs to the similarity store."""
    ws = Workspace(spark, data_dir, out_dir)
    vectors = pack_vectors(item_vector_stage.read(ws))
    pairs = close_pairs(vectors, radius, bucket=partial(projection_buckets, seed=seed))
    return publish_similar_pairs(ws, ws.table("similar_items").replace(pairs))


def similar_items_exact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius: float = RADIUS,
) -> DataFrame:
    """Find and store every item pair whose vector distance is less than the radius."""
    return exact_pairs_stage.store(Workspace(spark, data_dir, out_dir), radius=radius)


def similar_items_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius: float = RADIUS,
    seed: int = 0,
) -> DataFrame:
    """Measure the recall of the approximate search by distance band."""
    vectors = pack_vectors(item_vector_stage.read(Workspace(spark, data_dir, out_dir)))
    return coverage(vectors, partial(projection_buckets, seed=seed), radius)


def new_item_similars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius: float = RADIUS,
) -> DataFrame:
    """Match new items to similar existing ones without refitting the vocabulary or word vectors."""
    ws = Workspace(spark, data_dir, out_dir)
    new_vectors, existing_vectors = ws.side_by_side(
        _build_new_item_vectors, item_vector_stage.read
    )
    return close_pairs(
        pack_vectors(new_vectors), radius, against=pack_vectors(existing_vectors)
    )


def similar_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the similarity store as typed links, keeping the latest version of each."""
    return read_links(Workspace(spark, data_dir, out_dir).cells("similar_cells").read())


def similar_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius: float = RADIUS,
) -> DataFrame:
    """Upsert recomputed pairs into the similarity store and return all links with their origin."""
    ws = Workspace(spark, data_dir, out_dir)
    existing_links = read_links(ws.cells("similar_cells").read())
    new_links = publish_similar_pairs(ws, exact_pairs_stage.store(ws, radius=radius))
    return upsert_by_key(existing_links, new_links, ["item_id", "similar_id"])


def pagerank(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Rank items by PageRank over the links in the similarity store."""
    cells = Workspace(spark, data_dir, out_dir).cells("similar_cells").read()
    return page_rank(linked_pairs(cells).toDF("source", "target"), iterations)


def watch_transition_pagerank(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Rank items by PageRank over the transitions between each user's consecutive plays."""
    actions = Workspace(spark, data_dir, out_dir).actions()
    return page_rank(build_transition_edges(actions), iterations)


def store_word_model(ws: Workspace, **settings: int) -> DataFrame:
    vectors = word_vectors.train_word_vectors(catalog_words(ws), **settings)
    return ws.table("word_model").replace(vectors)


def load_word_model(ws: Workspace) -> DataFrame:
    """Load the word vectors last trained in this workspace, falling back to the input model."""
    model_table = ws.table("word_model")
    return model_table.read() if model_table.exists() else ws.read("word_model")


@stage("item_vectors", merged_keywords_stage, "word_model")
def item_vector_stage(ws: Workspace) -> DataFrame:
    merged_keywords = merged_keywords_stage.read(ws)
    tfidf_scores = tfidf_stage.read(ws)
    return compute_keyword_weights(
        merged_keywords, tfidf_scores, vocabulary_stage.read(ws), load_word_model(ws)
    )


@stage("similar_items_exact", item_vector_stage)
def exact_pairs_stage(ws: Workspace, radius: float = RADIUS) -> DataFrame:
    return close_pairs(pack_vectors(item_vector_stage.read(ws)), radius)


def publish_similar_pairs(ws: Workspace, pairs: DataFrame) -> DataFrame:
    ws.cells("similar_cells", may_be_new=True).put(link_cells(pairs), link_address())
    return pairs


def _build_new_item_vectors(ws: Workspace) -> DataFrame:
    words = materialize(segment_items(find_new_items(ws), ws.read("lexicon")))
    vocabulary = vocabulary_stage.read(ws)
    tfidf_scores = materialize(tfidf_keywords(words, vocabulary))
    merged_keywords = merge_keywords(tfidf_scores, textrank_keywords(words, vocabulary))
    return compute_keyword_weights(
        merged_keywords, tfidf_scores, vocabulary, load_word_model(ws)
    )
