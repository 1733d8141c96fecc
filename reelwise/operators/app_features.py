"""Extract features from app page views for the download prediction model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

from reelwise.functions.parsing import first_failure_reason, is_finite
from reelwise.operators.feeds import ParseResult, split_valid_invalid
from reelwise.operators.groups import (
    FanOutJoin,
    collect_sorted_lists,
    ensure_parallelism,
)
from reelwise.sources.scratch import materialize

DOWNLOADED, NOT_DOWNLOADED = "1", "-1"

# Feature names are "<prefix>,<value>"; a cross feature combines a device value and an app value.
BIAS_FEATURE = "All,0"
OWNED_APP_CROSS = "User.Item*Item"
PHONE_CROSS = "User.phone*Item"
SPENDING_CROSS = "User.pay*Item.price"
# Maps each page view column to its feature name prefix.
VIEW_FEATURES = {
    "app_id": "Item.id",
    "screen": "Item.screen",
    "ch_name": "Item.name",
    "author": "Item.author",
    "sversion": "Item.sversion",
    "mnc": "Item.network",
    "designer": "Item.dgner",
    "icon_count": "Item.icount",
    "stars": "Item.stars",
    "comment_num": "Item.comNum",
    "font": "Item.font",
    "price": "Item.price",
    "file_size": "Item.fsize",
    "ischarge": "Item.ischarge",
    "dlnum": "Item.downNum",
}
# These are delimiters in a sample line, so they are replaced with "_" in feature names.
RESERVED_CHARACTERS = ":;\t\r\n"


def validate_views(views: DataFrame) -> ParseResult:
    failure_reason = first_failure_reason(
        bad_label=col("label").isNull()
        | ~col("label").isin(DOWNLOADED, NOT_DOWNLOADED),
        no_app=col("app_id").isNull(),
    )
    return split_valid_invalid(views, failure_reason, views.columns, views.columns)


def count_cross_features(views: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count views and downloads per cross feature."""
    totals = [F.sum(name).alias(name) for name in ("view_count", "download_count")]
    view_counts = materialize(
        views.groupBy("device_id", "app_id", "price").agg(
            count("*").alias("view_count"),
            count_if(col("label") == DOWNLOADED).alias("download_count"),
        )
    )
    owned_apps = FanOutJoin(
        materialize(_owned_apps(downloads)), "device_id", "owned_app"
    )
    by_owned_app = owned_apps.join(view_counts).withColumn(
        "feature", _cross_feature(OWNED_APP_CROSS, col("owned_app"), "app_id")
    )
    by_device = view_counts.join(
        materialize(_device_attributes(downloads)), "device_id"
    ).withColumn("feature", explode(array_compact(_device_crosses())))
    cross_features = by_owned_app.unionByName(by_device, allowMissingColumns=True)
    return cross_features.groupBy("feature").agg(*totals)


def with_feature_names(views: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add a ``features`` column with each view's sorted, distinct feature names."""
    owned_apps = collect_sorted_lists(_owned_apps(downloads), "device_id", "owned_app")
    devices = materialize(
        _device_attributes(downloads).join(owned_apps, "device_id", "left")
    )
    owned_crosses = transform(
        coalesce("members", array()),
        lambda app: _cross_feature(OWNED_APP_CROSS, app, "app_id"),
    )
    names = array_compact(
        concat(_view_feature_names(), _device_crosses(), owned_crosses)
    )
    features = sort_array(array_distinct(transform(names, _sanitize_name))).alias(
        "features"
    )
    return (
        ensure_parallelism(views)
        .join(devices, "device_id", "left")
        .select(*views.columns, features)
    )


def explode_features(
    views: DataFrame, downloads: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return the features of ``with_feature_names``, one ``feature`` per row with ``keep_cols``.

    Owned apps are never collected into an array, so a device may own any number of them. ``views``
    is scanned multiple times.
    """
    names = explode(
        array_compact(concat(_view_feature_names(), _device_crosses()))
    ).alias("feature")
    devices = materialize(_device_attributes(downloads))
    base_features = views.join(devices, "device_id", "left").select(*keep_cols, names)
    # Sanitize before deduplicating: apps that differ only in reserved characters share a name.
    owned_apps = materialize(
        _owned_apps(downloads.withColumn("app_list", _sanitize_name(col("app_list"))))
    )
    viewed_apps = views.select(*dict.fromkeys([*keep_cols, "device_id", "app_id"]))
    app_pairs = FanOutJoin(owned_apps, "device_id", "owned_app").join(viewed_apps)
    owned_crosses = app_pairs.select(
        *keep_cols, _cross_feature(OWNED_APP_CROSS, col("owned_app"), "app_id")
    )
    return base_features.union(owned_crosses).withColumn(
        "feature", _sanitize_name(col("feature"))
    )


def format_sample_line() -> Column:
    """Format a view as its label, a tab, and semicolon-separated ``name:1`` features."""
    return concat("label", lit("\t"), array_join("features", ":1;"), lit(":1"))


def _owned_apps(downloads: DataFrame) -> DataFrame:
    return (
        downloads.filter(col("device_id").isNotNull())
        .select("device_id", explode(split("app_list", ",")).alias("owned_app"))
        .filter(col("owned_app") != "")
        .distinct()
    )


def _device_attributes(downloads: DataFrame) -> DataFrame:
    return downloads.groupBy("device_id").agg(
        F.max("device_name").alias("device_name"),
        F.max("pay_ability").alias("pay_ability"),
    )


def _view_feature_names() -> Column:
    features = [
        concat(lit(f"{prefix},"), _as_text(name))
        for name, prefix in VIEW_FEATURES.items()
    ]
    return array(lit(BIAS_FEATURE), *features)


def _sanitize_name(name: Column) -> Column:
    return regexp_replace(name, f"[{RESERVED_CHARACTERS}]", "_")


def _device_crosses() -> Column:
    return array(
        _cross_feature(PHONE_CROSS, col("device_name"), "app_id"),
        _cross_feature(SPENDING_CROSS, col("pay_ability"), "price"),
    )


def _cross_feature(prefix: str, device_value: Column, view_column: str) -> Column:
    """Build a cross feature name, or null if either value is null."""
    return concat(lit(f"{prefix},"), device_value, lit("*"), _as_text(view_column))


def _as_text(view_column: str) -> Column:
    value = col(view_column)
    if view_column == "stars":
        return when(is_finite(value), format_string("%.2f", F.round(value, 2)))
    return value.cast("string")
