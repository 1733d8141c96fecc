"""Build user profiles from plays and convert them to and from profile store cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from reelwise.functions.parsing import (
    evaluate_once,
    first_failure_reason,
    parse_id,
    parse_number,
)
from reelwise.operators.groups import (
    skew_join,
    colocate_by_key,
    collect_sorted_lists,
    top_per_key,
)
from reelwise.operators.keywords import RANKING_DECIMALS
from reelwise.sources.cells import make_cell_columns, latest_version, unpivot_to_cells

# Entry cell format: label / itemID:<id> = keyWord:<word><TAB><word>...|score:<number>.
ENTRY_FAMILY = "label"
ITEM_PREFIX = "itemID:"
KEYWORD_PREFIX = "keyWord:"
KEYWORD_SEPARATOR = "\t"
SCORE_DELIMITER = "|score:"

ADDRESS_FAMILY = "info"
ADDRESS_PARTS = ("province", "city")

TOP_INTERESTS = 10


def deduplicate_addresses(users: DataFrame) -> DataFrame:
    """Keep each user's lexicographically greatest address, replacing nulls with empty strings."""
    address = struct(
        *(coalesce(field, lit("")).alias(field) for field in ADDRESS_PARTS)
    )
    return (
        users.filter(col("sn").isNotNull())
        .groupBy("sn")
        .agg(F.max(address).alias("address"))
        .select("sn", "address.*")
    )


def build_profiles(
    scores: DataFrame,
    keywords: DataFrame,
    addresses: DataFrame,
    skewed_items: Sequence[int] = (),
) -> DataFrame:
    """Enrich each known user's item scores with the item's keywords and the user's address.

    Rows for ``skewed_items`` are spread across tasks.
    """
    # Join the wide keyword arrays last to avoid carrying them through another shuffle.
    profiles = skew_join(
        scores.join(addresses, "sn"), keywords, "item_id", skewed_items
    )
    return profiles.select(
        "sn", "item_id", "keywords", "score", "last_time", *ADDRESS_PARTS
    )


def build_address_cells(addresses: DataFrame) -> DataFrame:
    return unpivot_to_cells(addresses, "sn", ADDRESS_FAMILY, ADDRESS_PARTS)


def profile_cells(profiles: DataFrame) -> DataFrame:
    """Serialize profiles as one cell per user and item, plus each user's address cells."""
    value = concat(
        lit(KEYWORD_PREFIX),
        array_join("keywords", KEYWORD_SEPARATOR),
        lit(SCORE_DELIMITER),
        col("score").cast("string"),
    )
    qualifier = concat(lit(ITEM_PREFIX), col("item_id").cast("string"))
    entries = profiles.select(
        make_cell_columns(col("sn"), lit(ENTRY_FAMILY), qualifier, value)
    )
    return entries.union(
        build_address_cells(profiles.select("sn", *ADDRESS_PARTS).distinct())
    )


def entry_key_columns() -> list[Column]:
    """Return the key columns shared by all versions of an entry, ignoring leading zeros in item ids."""
    qualifier = regexp_replace("qualifier", f"^{ITEM_PREFIX}0+", ITEM_PREFIX).alias(
        "qualifier"
    )
    return [col("row_key"), col("col_family"), qualifier]


def read_entries(cells: DataFrame) -> DataFrame:
    """Parse the latest keywords and score for each user and item.

    If the latest version is malformed, the entry is dropped with no fallback to older versions.
    """
    value = col("cell_value")
    score_length = len(SCORE_DELIMITER) + length(
        substring_index(value, SCORE_DELIMITER, -1)
    )
    keyword_text = substring(
        value,
        len(KEYWORD_PREFIX) + 1,
        length(value) - len(KEYWORD_PREFIX) - score_length,
    )
    keywords = array_except(split(keyword_text, KEYWORD_SEPARATOR), array(lit("")))
    versions = (
        cells.filter(col("col_family") == ENTRY_FAMILY)
        .select(
            "row_key",
            evaluate_once(_parse_entry_item_id()).alias("item_id"),
            "written_at",
            value,
        )
        .filter(col("item_id").isNotNull())
        .sortWithinPartitions("item_id")
    )
    entry_window = Window.partitionBy("part", "item_id", "row_key")
    version_rank = row_number().over(
        entry_window.orderBy(desc("written_at"), value.desc())
    )
    return (
        colocate_by_key(versions, "item_id", "row_key")
        .withColumn("age", version_rank)
        .filter(col("age") == 1)
        .withColumn("score", evaluate_once(_parse_entry_score(value)))
        .filter(col("score").isNotNull())
        .select("row_key", "item_id", sort_array(keywords).alias("keywords"), "score")
        .withColumnRenamed("row_key", "sn")
    )


def find_malformed_entries(cells: DataFrame) -> DataFrame:
    """Return every entry cell version that fails to parse, with the failure ``reason``."""
    reason = first_failure_reason(
        bad_qualifier=_parse_entry_item_id().isNull(),
        bad_value=_parse_entry_score(col("cell_value")).isNull(),
    )
    entries = cells.filter(col("col_family") == ENTRY_FAMILY)
    return entries.withColumn("reason", reason).filter(col("reason").isNotNull())


def read_addresses(cells: DataFrame) -> DataFrame:
    """Return the latest address of every user in the store, with empty strings for missing fields."""

    def get_latest_value(field: str) -> Column:
        matches_field = (col("col_family") == ADDRESS_FAMILY) & (
            col("qualifier") == field
        )
        return coalesce(latest_version(matches_field)["cell_value"], lit("")).alias(
            field
        )

    return cells.groupBy(col("row_key").alias("sn")).agg(
        *map(get_latest_value, ADDRESS_PARTS)
    )


def nest_profiles(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per user, with parallel arrays of ascending item ids and their scores."""
    item_scores = entries.select("sn", struct("item_id", "score").alias("entry"))
    return addresses.join(
        collect_sorted_lists(item_scores, "sn", "entry"), "sn", "left"
    ).select(
        *addresses.columns,
        coalesce("members.item_id", array()).alias("item_ids"),
        coalesce("members.score", array()).alias("scores"),
    )


def get_top_interests(entries: DataFrame, top: int = TOP_INTERESTS) -> DataFrame:
    """Return each user's ``top`` keywords by total score, keeping only positive totals."""
    interests = (
        entries.select("sn", explode("keywords").alias("keyword"), "score")
        .groupBy("sn", "keyword")
        .agg(F.sum("score").alias("interest"), count("*").alias("item_count"))
        .filter(col("interest") > 0)
    )
    order_by = [F.round("interest", RANKING_DECIMALS).desc(), "keyword"]
    return top_per_key(interests, "sn", order_by, top)


def _parse_entry_item_id() -> Column:
    qualifier = col("qualifier")
    id_text = substr(qualifier, lit(len(ITEM_PREFIX) + 1))
    return when(qualifier.startswith(ITEM_PREFIX), parse_id(id_text))


def _parse_entry_score(value: Column) -> Column:
    is_well_formed = value.startswith(KEYWORD_PREFIX) & value.contains(SCORE_DELIMITER)
    # Adding zero normalizes -0.0 to 0.0.
    return when(
        is_well_formed, parse_number(substring_index(value, SCORE_DELIMITER, -1)) + 0.0
    )
