import random
from collections import Counter

import pytest

from reelwise.operators import keywords, textrank
from reelwise.operators.segmentation import segment_items
from reelwise.sources.inputs import INPUT_SCHEMAS
from tests.odd_tables import ITEMS, LEXICON, make_item
from tests.support import to_sorted_tuples

WORDS_SCHEMA = "item_id bigint, words array<string>"


def reference_segment(text, lexicon):
    """Segment text by brute-force forward maximum matching and drop stop words."""
    entries = {entry.strip(" ").lower() for entry, _ in lexicon}
    stop_words = {entry.strip(" ").lower() for entry, kind in lexicon if kind == "stop"}

    def is_word(candidate):
        han_flags = ["一" <= char <= "鿿" for char in candidate]
        is_alphanumeric = all(char.isalpha() or char.isdecimal() for char in candidate)
        return (
            candidate in entries
            or han_flags == [True]
            or (is_alphanumeric and not any(han_flags))
        )

    remaining, words = text.lower(), []
    while remaining:
        word = next(
            (remaining[:n] for n in range(40, 0, -1) if is_word(remaining[:n])), ""
        )
        words.append(word)
        remaining = remaining[max(len(word), 1) :]
    return [word for word in words if word and word not in stop_words]


def reference_neighbours(words):
    neighbours = {word: set() for word in words}
    for i, word in enumerate(words):
        neighbours[word] |= set(words[max(i - 4, 0) : i + 5]) - {word}
    return neighbours


def reference_textrank(words):
    neighbours = reference_neighbours(words)
    scores = dict.fromkeys(neighbours, 0.0)
    for iteration in range(1, 201):
        prev_scores = scores
        scores = {
            word: 0.15
            + 0.85
            * sum(
                prev_scores[other] / len(neighbours[other]) for other in adjacent_words
            )
            for word, adjacent_words in neighbours.items()
        }
        if all(abs(scores[word] - prev_scores[word]) <= 0.001 for word in scores):
            break
    return [(word, pytest.approx(scores[word]), iteration) for word in sorted(scores)]


def generate_ambiguous_catalog():
    """Generate items and a lexicon skewed toward a few edge-case characters so matches often overlap."""
    rng = random.Random(3)
    characters = "山水画aAb1é .\\]-^$|(*𠮷🎬\n" + "".join(
        map(chr, range(0x6000, 0x6120))
    )
    weights = [40] * 21 + [1] * (len(characters) - 21)

    def generate_text(length):
        return "".join(rng.choices(characters, weights, k=length))

    kinds = ["term"] * 19 + ["stop"]
    lexicon = [
        (generate_text(rng.randint(2, 4)), rng.choice(kinds)) for _ in range(2_000)
    ]
    return [make_item(i, generate_text(200)) for i in range(30)], lexicon


@pytest.mark.parametrize("max_compiled", [100_000, 0], ids=["compiled", "joined"])
@pytest.mark.parametrize(
    "items, lexicon",
    [(ITEMS, LEXICON), (ITEMS, []), generate_ambiguous_catalog()],
    ids=["odd", "no lexicon", "scrambled"],
)
def test_segmentation_uses_longest_match(spark, items, lexicon, max_compiled):
    items_df = spark.createDataFrame(items, INPUT_SCHEMAS["item_info"])
    lexicon_df = spark.createDataFrame(lexicon, INPUT_SCHEMAS["lexicon"])
    expected = [
        (
            item_id,
            reference_segment(
                " ".join(field for field in fields if field is not None), lexicon
            ),
        )
        for item_id, *fields in to_sorted_tuples(
            items_df.select("item_id", "description", "title", "item_name")
        )
    ]
    assert (
        to_sorted_tuples(segment_items(items_df, lexicon_df, max_compiled)) == expected
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    lengths = [*(rng.randint(1, 300) for _ in range(80)), 10_000]
    texts = [
        [f"w{int(rng.paretovariate(0.5)) % 500}" for _ in range(n)] for n in lengths
    ]
    return list(enumerate([[], ["a"], ["a", "a"], *texts, ["a", "b"], [], texts[0]]))


def test_term_counts(spark, documents):
    expected = [
        (i, word, n) for i, words in documents for word, n in Counter(words).items()
    ]
    counts_df = keywords.term_counts(spark.createDataFrame(documents, WORDS_SCHEMA))
    assert to_sorted_tuples(counts_df) == sorted(expected)


def test_cooccurrence_window_links_words_up_to_four_positions_apart(spark):
    words_df = spark.createDataFrame([(1, list("fedcba"))], WORDS_SCHEMA)
    edges = {
        a + b
        for _, a, b in to_sorted_tuples(textrank.build_cooccurrence_edges(words_df))
    }
    assert edges == set("ab ac ad ae bc bd be bf cd ce cf de df ef".split())


def test_textrank_matches_per_item_reference(spark, documents):
    words_df = spark.createDataFrame(documents, WORDS_SCHEMA)
    single_partition_rows = to_sorted_tuples(textrank.rank_words(words_df.coalesce(1)))
    assert single_partition_rows == [
        (i, *row) for i, text in documents for row in reference_textrank(text)
    ]
    assert single_partition_rows == to_sorted_tuples(
        textrank.rank_words(words_df.repartition(7))
    )


def test_self_weighted_textrank_is_a_geometric_series(spark, documents):
    expected = []
    for item_id, words in documents[:10]:
        neighbours = reference_neighbours(words)
        for word in sorted(neighbours):
            ratio = 0.85 * sum(1 / len(neighbours[other]) for other in neighbours[word])
            expected.append(
                (item_id, word, pytest.approx(0.15 * sum(ratio**k for k in range(4))))
            )
    words = spark.createDataFrame(documents[:10], WORDS_SCHEMA)
    scores_df = textrank.rank_words(words, max_iterations=4, self_weighted=True)
    assert to_sorted_tuples(scores_df.drop("rounds")) == expected


def test_vocabulary_size_limit_breaks_ties_by_code_point(spark):
    words_df = spark.createDataFrame(
        [(1, ["𠮷", "～", "z", "z", "b"]), (2, [])], WORDS_SCHEMA
    )
    vocabulary_df = keywords.fit_vocabulary(words_df, size=3).select(
        "word_index", "word"
    )
    assert to_sorted_tuples(vocabulary_df) == [(0, "z"), (1, "b"), (2, "～")]
    with pytest.raises(ValueError):
        keywords.fit_vocabulary(words_df, size=0)


def test_merge_keywords_optionally_keeps_items_found_by_one_method(spark):
    schema = "item_id bigint, word string"
    keyword_dfs = (
        spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], schema),
        spark.createDataFrame([(1, "b"), (3, "d")], schema),
    )
    assert to_sorted_tuples(keywords.merge_keywords(*keyword_dfs)) == [(1, ["a", "b"])]
    merged_df = keywords.merge_keywords(*keyword_dfs, require_both=False)
    assert to_sorted_tuples(merged_df) == [(1, ["a", "b"]), (2, ["c"]), (3, ["d"])]
