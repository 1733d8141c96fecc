"""Dictionary-based Chinese word segmentation using forward maximum matching.

At each position, take the longest of three candidates: a lexicon entry, a run of non-Han letters
and digits, or a single Han character. A non-Han alphanumeric entry is never longer than the run
containing it, and any other matching entry is at least as long as the other two candidates. A single
ordered regex alternation, ``entries | run | character``, can therefore segment entirely in the JVM.
"""

import math
import os
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
)

from reelwise.functions.parsing import matches_fully
from reelwise.operators.groups import ensure_parallelism
from reelwise.sources.scratch import materialize

# Maximum number of lexicon entries to compile into the query. Larger lexicons use a join.
MAX_COMPILED_ENTRIES = 300_000

_HAN_PATTERN = r"[\x{4e00}-\x{9fff}]"
_ALNUM_RUN_PATTERN = r"[[\p{L}\p{Nd}]&&[^\x{4e00}-\x{9fff}]]+"
_MAX_BRANCHES = 16


def segment_items(
    items: DataFrame,
    lexicon: DataFrame,
    max_compiled_entries: int = MAX_COMPILED_ENTRIES,
) -> DataFrame:
    """Tokenize each item's text into lowercase ``words``, preserving order and removing stop words."""
    text = lower(concat_ws(" ", "description", "title", "item_name"))
    text_fields = items.select("item_id", "description", "title", "item_name")
    texts = ensure_parallelism(text_fields, "item_id").select(
        "item_id", text.alias("text")
    )
    entries = _normalize_lexicon(lexicon)
    collected_entries = entries.limit(max_compiled_entries + 1).toArrow()
    if len(collected_entries) > max_compiled_entries:
        return _segment_by_join(texts, entries)
    return _segment_by_pattern(texts, collected_entries)


def get_dictionary_terms(lexicon: DataFrame) -> DataFrame:
    """Return the distinct dictionary terms that can be emitted as tokens, excluding stop words."""
    return (
        _normalize_lexicon(lexicon)
        .groupBy(col("entry").alias("term"))
        .agg(
            bool_or(col("kind") == "term").alias("is_term"),
            bool_or("stop").alias("stop"),
        )
        .filter(col("is_term") & ~col("stop"))
        .select("term")
    )


def _normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    entry = lower(trim("entry"))
    return lexicon.filter(trim("entry") != "").select(
        entry.alias("entry"),
        "kind",
        (col("kind") == "stop").alias("stop"),
        matches_fully(entry, _ALNUM_RUN_PATTERN).alias("is_run"),
    )


def _segment_by_pattern(texts: DataFrame, entries: pa.Table) -> DataFrame:
    def get_distinct_entries(mask: pa.ChunkedArray) -> list[str]:
        return sorted(set(entries["entry"].filter(mask).to_pylist()))

    trie_entries = get_distinct_entries(pc.invert(entries["is_run"]))
    stop_words = get_distinct_entries(entries["stop"])
    lexicon_patterns = [_build_trie_pattern(trie_entries)] if trie_entries else []
    words = regexp_extract_all(
        "text", lit("|".join([*lexicon_patterns, _ALNUM_RUN_PATTERN, _HAN_PATTERN])), 0
    )
    tokenized = texts.select("item_id", words.alias("words"))
    if not stop_words:
        return tokenized
    # A SQL string sends the whole list to the JVM in one call; hex literals avoid escaping.
    stop_words_sql = ", ".join(
        f"string(X'{word.encode().hex()}')" for word in stop_words
    )
    return tokenized.withColumn(
        "words", expr(f"filter(words, word -> word NOT IN ({stop_words_sql}))")
    )


def _build_trie_pattern(entries: list[str]) -> str:
    """Build a trie-based regex that matches the longest entry. ``entries`` must be sorted."""
    prefix = os.path.commonprefix([entries[0], entries[-1]])
    suffixes = [entry[len(prefix) :] for entry in entries if entry != prefix]
    if not suffixes:
        return _escape(prefix)
    branches = [
        (first_char, _build_trie_pattern(list(group)))
        for first_char, group in groupby(suffixes, key=lambda suffix: suffix[0])
    ]
    empty_alternative = "|" if entries[0] == prefix else ""
    return f"{_escape(prefix)}(?:{_build_alternation(branches)}{empty_alternative})"


def _build_alternation(branches: list[tuple[str, str]]) -> str:
    """Build a regex alternation, using character-range lookaheads to limit the branches tried."""
    if len(branches) <= _MAX_BRANCHES:
        return "|".join(pattern for _, pattern in branches)
    group_size = math.ceil(len(branches) / _MAX_BRANCHES)
    groups = [
        branches[start : start + group_size]
        for start in range(0, len(branches), group_size)
    ]
    return "|".join(
        f"(?=[{_escape(group[0][0])}-{_escape(group[-1][0])}])(?:{_build_alternation(group)})"
        for group in groups
    )


def _escape(text: str) -> str:
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


def _segment_by_join(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each text's n-grams to the lexicon, then tokenize with a per-row regex of the matches."""
    entries = materialize(
        entries.groupBy("entry", "is_run").agg(bool_or("stop").alias("stop"))
    )
    entry_lengths = entries.agg(collect_set(F.length("entry"))).first()[0] or [1]
    text_windows = regexp_extract_all(
        "text", lit(f"(?s)(?=(.{{1,{max(entry_lengths)}}}))")
    )

    def extract_prefixes(text_window: Column) -> Column:
        return array(*(substring(text_window, 1, length) for length in entry_lengths))

    ngrams = array_distinct(flatten(transform(text_windows, extract_prefixes)))
    escaped_entry = regexp_replace("entry", r"(\p{Punct})", r"\\$1")
    candidate = struct(
        F.length("entry").alias("length"), escaped_entry.alias("pattern")
    )
    sorted_candidates = sort_array(
        collect_list(when(~col("is_run"), candidate)), asc=False
    )
    matched_entries = (
        texts.select("item_id", explode(ngrams).alias("entry"))
        .join(entries, "entry")
        .groupBy("item_id")
        .agg(
            sorted_candidates["pattern"].alias("readings"),
            collect_list(when(col("stop"), col("entry"))).alias("stop_words"),
        )
    )
    pattern = concat_ws("|", "readings", lit(_ALNUM_RUN_PATTERN), lit(_HAN_PATTERN))
    filtered_words = F.filter(
        regexp_extract_all("text", pattern, 0),
        lambda word: ~array_contains("stop_words", word).eqNullSafe(True),
    )
    return texts.join(matched_entries, "item_id", "left").select(
        "item_id", filtered_words.alias("words")
    )
