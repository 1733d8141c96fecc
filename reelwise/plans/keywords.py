"""Jobs that tokenise catalogue text, extract keywords and build item profiles."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import keywords, textrank
from reelwise.operators.segmentation import get_dictionary_terms, segment_items
from reelwise.plans.ingest import find_new_items
from reelwise.sources.scratch import materialize
from reelwise.sources.stages import stage
from reelwise.sources.workspace import Workspace, once_per_run

__all__ = [
    "item_words",
    "lexicon_usage",
    "keyword_idf",
    "item_term_weights",
    "keyword_tfidf",
    "new_item_keywords",
    "word_cooccurrence",
    "textrank_scores",
    "keyword_textrank",
    "item_keywords",
    "item_profile",
]


def item_words(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Segment each item's unspaced text into words using the dictionary and remove stop words."""
    ws = Workspace(spark, data_dir, out_dir)
    return segment_items(ws.items(), ws.read("lexicon"))


def lexicon_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the matches of each dictionary term in the catalogue, including unused terms."""
    ws = Workspace(spark, data_dir, out_dir)
    lexicon = ws.read("lexicon")
    return keywords.term_usage(
        segment_items(ws.items(), lexicon), get_dictionary_terms(lexicon)
    )


def keyword_idf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vocabulary_size: int = keywords.VOCABULARY_SIZE,
) -> DataFrame:
    """Fit and store the vocabulary, with each word's index and inverse document frequency."""
    return vocabulary_stage.store(
        Workspace(spark, data_dir, out_dir), size=vocabulary_size
    )


def item_term_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the full sparse matrix of term counts and TF-IDF weights."""
    ws = Workspace(spark, data_dir, out_dir)
    return keywords.term_weights(catalog_words(ws), vocabulary_stage.read(ws))


def keyword_tfidf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top: int = keywords.TFIDF_KEYWORDS,
    vocabulary_size: int = keywords.VOCABULARY_SIZE,
) -> DataFrame:
    """Refit and store the vocabulary, then store each item's top TF-IDF keywords."""
    ws = Workspace(spark, data_dir, out_dir)
    vocabulary_stage.store(ws, size=vocabulary_size)
    return tfidf_stage.store(ws, top=top)


def new_item_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract TF-IDF keywords for new feed items using the stored vocabulary."""
    ws = Workspace(spark, data_dir, out_dir)
    words = segment_items(find_new_items(ws), ws.read("lexicon"))
    return keywords.tfidf_keywords(words, vocabulary_stage.read(ws))


def word_cooccurrence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each item's word co-occurrence graph using a five-word sliding window."""
    return textrank.build_cooccurrence_edges(item_words(spark, data_dir, out_dir))


def textrank_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_iterations: int = textrank.MAX_ITERATIONS,
    self_weighted: bool = False,
) -> DataFrame:
    """Compute the TextRank score of every word in each item's co-occurrence graph."""
    words = item_words(spark, data_dir, out_dir)
    return textrank.rank_words(
        words, max_iterations=max_iterations, self_weighted=self_weighted
    )


def keyword_textrank(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top: int = keywords.TEXTRANK_KEYWORDS,
) -> DataFrame:
    """Store each item's top keywords, ranked by TextRank score multiplied by the stored IDF."""
    return textrank_stage.store(Workspace(spark, data_dir, out_dir), top=top)


def item_keywords(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    require_both: bool = True,
) -> DataFrame:
    """Merge the stored TF-IDF and TextRank keywords into one set per item."""
    ws = Workspace(spark, data_dir, out_dir)
    return merged_keywords_stage.store(ws, require_both=require_both)


def item_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each item's merged keywords together with its catalogue attributes."""
    return item_profile_stage.store(Workspace(spark, data_dir, out_dir))


@once_per_run
def catalog_words(ws: Workspace) -> DataFrame:
    return materialize(segment_items(ws.items(), ws.read("lexicon")))


@stage("keyword_idf", "item_info", "lexicon")
def vocabulary_stage(ws: Workspace, size: int = keywords.VOCABULARY_SIZE) -> DataFrame:
    return keywords.fit_vocabulary(catalog_words(ws), size)


@stage("keyword_tfidf", vocabulary_stage)
def tfidf_stage(ws: Workspace, top: int = keywords.TFIDF_KEYWORDS) -> DataFrame:
    return keywords.tfidf_keywords(catalog_words(ws), vocabulary_stage.read(ws), top)


@stage("keyword_textrank", vocabulary_stage)
def textrank_stage(ws: Workspace, top: int = keywords.TEXTRANK_KEYWORDS) -> DataFrame:
    return keywords.textrank_keywords(catalog_words(ws), vocabulary_stage.read(ws), top)


@stage("item_keywords", textrank_stage, tfidf_stage)
def merged_keywords_stage(ws: Workspace, require_both: bool = True) -> DataFrame:
    return keywords.merge_keywords(
        tfidf_stage.read(ws), textrank_stage.read(ws), require_both
    )


@stage("item_profile", merged_keywords_stage)
def item_profile_stage(ws: Workspace) -> DataFrame:
    return keywords.join_item_attributes(merged_keywords_stage.read(ws), ws.items())


# Listed in dependency order.
STAGES = (
    vocabulary_stage,
    tfidf_stage,
    textrank_stage,
    merged_keywords_stage,
    item_profile_stage,
)
