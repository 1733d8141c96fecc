"""Parsers for raw text feeds. Each takes a DataFrame with ``line_no`` and ``line_text``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_insert,
    array_join,
    array_min,
    col,
    concat,
    exists,
    get,
    greatest,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from reelwise.functions.parsing import (
    evaluate_all_once,
    evaluate_once,
    first_failure_reason,
    matches_fully,
    parse_id,
    parse_integer,
    parse_number,
)
from reelwise.functions.times import parse_time
from reelwise.operators.groups import number_rows

# Catalog fields that come before and after the free-text description.
CATALOG_LEADING_FIELDS = ("item_id", "create_date", "air_date", "title", "item_name")
CATALOG_TRAILING_FIELDS = (
    "keywords",
    "focus",
    "length_s",
    "content_model",
    "area",
    "lang",
    "quality",
    "is_3d",
)
# Replacement for double quotes in each catalog field. Unlisted fields keep their quotes.
CATALOG_QUOTES = {
    "title": "'",
    "item_name": "",
    "description": "",
    "keywords": "'",
    "focus": "'",
    "content_model": "'",
}

PLAY_LOG_FIELDS = (
    "sn",
    "item_id",
    "item_name",
    "duration",
    "time",
    "entry_page",
    "session",
)
SENSITIVE_FIELDS = ("item_id", "item_name", "session")


class ParseResult(NamedTuple):
    """Successfully parsed rows, plus the rejected raw rows with their failure ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def split_valid_invalid(
    df: DataFrame,
    failure_reason: Column,
    parsed_cols: Sequence[Column | str],
    raw_cols: Sequence[str],
) -> ParseResult:
    """Select ``parsed_cols`` from valid rows, and ``raw_cols`` plus ``reason`` from invalid ones."""
    return ParseResult(
        df.filter(failure_reason.isNull()).select(*parsed_cols),
        df.filter(failure_reason.isNotNull()).select(
            *raw_cols, failure_reason.alias("reason")
        ),
    )


def parse_catalog(lines: DataFrame) -> ParseResult:
    """Parse items from comma-separated lines whose description may contain unescaped commas."""
    num_description_fields = (
        size("fields") - len(CATALOG_LEADING_FIELDS) - len(CATALOG_TRAILING_FIELDS)
    )
    columns = {name: get("fields", i) for i, name in enumerate(CATALOG_LEADING_FIELDS)}
    columns["description"] = array_join(
        F.slice(
            "fields",
            len(CATALOG_LEADING_FIELDS) + 1,
            greatest(num_description_fields, lit(0)),
        ),
        ",",
    )
    for negative_index, name in enumerate(
        CATALOG_TRAILING_FIELDS, -len(CATALOG_TRAILING_FIELDS)
    ):
        columns[name] = try_element_at("fields", lit(negative_index))
    for name, replacement in CATALOG_QUOTES.items():
        columns[name] = replace(columns[name], lit('"'), lit(replacement))
    columns["item_id"] = parse_id(columns["item_id"])
    columns["length_s"] = parse_integer(columns["length_s"])

    failure_reason = first_failure_reason(
        too_few_fields=num_description_fields < 1,
        bad_item_id=columns["item_id"].isNull(),
    )
    parsed_cols = ["line_no", *(column.alias(name) for name, column in columns.items())]
    return split_valid_invalid(
        _split_fields(lines, ","), failure_reason, parsed_cols, lines.columns
    )


def get_latest_catalog_records(df: DataFrame) -> DataFrame:
    """Deduplicate by ``item_id``, keeping the catalog columns of the highest ``line_no``."""
    value_cols = [name for name in df.columns if name not in ("line_no", "item_id")]
    latest = max_by(struct(*value_cols), "line_no").alias("latest")
    return df.groupBy("item_id").agg(latest).select("item_id", "latest.*")


def parse_play_log(lines: DataFrame) -> ParseResult:
    """Parse play events and derive the UTC date of each."""
    raw_fields = {name: get("fields", i) for i, name in enumerate(PLAY_LOG_FIELDS)}
    parsed_cols = {
        "sn": raw_fields["sn"],
        "item_id": parse_id(raw_fields["item_id"]),
        "duration": parse_integer(raw_fields["duration"]),
        "acted_at": parse_time(raw_fields["time"]),
        "action_day": substring_index(raw_fields["time"], " ", 1).try_cast("date"),
    }
    failure_reason = first_failure_reason(
        too_few_fields=size("fields") < len(PLAY_LOG_FIELDS),
        empty_sn=col("sn") == "",
        bad_item_id=col("item_id").isNull(),
        bad_duration=col("duration").isNull(),
        bad_time=col("acted_at").isNull(),
    )
    parsed_df = _split_fields(lines, ",").select("*", evaluate_all_once(**parsed_cols))
    return split_valid_invalid(
        parsed_df, failure_reason, ["line_no", *parsed_cols], lines.columns
    )


def mask_play_log(lines: DataFrame, items: DataFrame, seed: int) -> DataFrame:
    """Drop the sensitive fields from each line and assign a uniformly sampled catalog item."""
    indexed_items = number_rows(items.select("item_id"), ["item_id"], "draw")
    sampled_index = pmod(
        xxhash64("line_no", lit(seed)), lit(max(indexed_items.count(), 1))
    )
    sensitive_positions = [PLAY_LOG_FIELDS.index(name) for name in SENSITIVE_FIELDS]
    retained_fields = F.filter(
        "fields", lambda _, position: ~position.isin(sensitive_positions)
    )
    masked_fields = array_insert(
        "kept", PLAY_LOG_FIELDS.index("item_id") + 1, col("item_id").cast("string")
    )
    return (
        _split_fields(lines, ",")
        .filter(size("fields") >= 2)
        .select("line_no", sampled_index.alias("draw"), retained_fields.alias("kept"))
        .join(indexed_items, "draw")
        .select(
            "line_no",
            "item_id",
            array_join("kept", ",").alias("other_fields"),
            array_join(masked_fields, ",").alias("rewritten_line"),
        )
    )


def parse_labelled_points(lines: DataFrame) -> ParseResult:
    """Parse LIBSVM lines into zero-indexed sparse vectors, skipping comments and blank lines."""
    text = trim("line_text")
    data_lines = lines.filter((text != "") & ~text.startswith("#"))

    def parse_entry(pair: Column) -> Column:
        is_well_formed = matches_fully(pair, "[0-9]{1,9}:[^:]*")
        index = when(is_well_formed, substring_index(pair, ":", 1).try_cast("int") - 1)
        value = parse_number(substring_index(pair, ":", -1))
        return struct(index.alias("index"), value.alias("value"))

    pairs = regexp_extract_all(text, lit(" ([^ ]+)"))
    label = parse_number(substring_index(text, " ", 1))
    indices = col("entries.index")
    values = col("entries.value")
    previous_indices = concat(array(lit(-1)), indices)
    failure_reason = first_failure_reason(
        bad_label=label.isNull(),
        bad_index=exists(indices, lambda index: index.isNull() | (index < 0)),
        bad_value=exists(values, lambda value: value.isNull()),
        unordered_indices=array_min(
            zip_with(indices, previous_indices, lambda a, b: a - b)
        )
        <= 0,
    )
    parsed_cols = [
        "line_no",
        label.alias("label"),
        indices.alias("indices"),
        values.alias("feature_values"),
    ]
    parsed_df = data_lines.withColumn(
        "entries", evaluate_once(transform(pairs, parse_entry))
    )
    return split_valid_invalid(parsed_df, failure_reason, parsed_cols, lines.columns)


def parse_samples(lines: DataFrame) -> ParseResult:
    """Parse ``label<TAB>name:value;...`` lines into a 0/1 label and sorted unique feature names."""
    label = when(get("fields", 0) == "1", 1).when(get("fields", 0) == "-1", 0)
    feature_list = get("fields", 1)
    name_pattern = "(?:\\A|;)([^:;]+)"
    failure_reason = first_failure_reason(
        no_tab=size("fields") < 2,
        bad_label=label.isNull(),
        no_features=~feature_list.rlike(name_pattern),
    )
    feature_names = regexp_extract_all(feature_list, lit(name_pattern))
    features = sort_array(array_distinct(feature_names))
    parsed_cols = ["line_no", label.alias("label"), features.alias("features")]
    return split_valid_invalid(
        _split_fields(lines, "\t"), failure_reason, parsed_cols, lines.columns
    )


def _split_fields(lines: DataFrame, separator: str) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(split("line_text", separator)))
