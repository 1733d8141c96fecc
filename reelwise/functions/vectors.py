"""Vector expressions. Sparse vectors consist of ascending ``indices`` and ``feature_values``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bitwise_not,
    call_function,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    exp,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    repeat,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l2_norm(values: Column) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def hashed_vector(key: str, size: int, seed: int) -> Column:
    """Generate pseudorandom floats between -0.5 and 0.5, deterministic per key across retries."""

    def hash_component(index: Column) -> Column:
        return (F.hash(key, index, lit(seed)) / 2**32).cast("float")

    return transform(sequence(lit(1), lit(size)), hash_component)


def deterministic_sum(value: Column) -> Column:
    """Sum a small group in sorted order so that equal groups produce bit-identical results."""
    return array_sum(sort_array(collect_list(value)))


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two structs of ``indices`` and ``feature_values``."""

    def squared_diff(_: Column, a: Column, b: Column) -> Column:
        return F.pow(coalesce(a, lit(0.0)) - coalesce(b, lit(0.0)), 2)

    squared_diffs = map_zip_with(
        map_from_arrays(left["indices"], left["feature_values"]),
        map_from_arrays(right["indices"], right["feature_values"]),
        squared_diff,
    )
    return sqrt(array_sum(map_values(squared_diffs)))


def index_bitmasks(vector: Column, radius: float) -> Column:
    """Return 64-bit masks of all indices (``held``) and required indices (``needed``), modulo 64.

    An index is required if the magnitude of its value exceeds ``radius``: a vector without that
    index cannot be within the radius.
    """

    def set_bit(mask: Column, index: Column) -> Column:
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), index % 64)
        )

    def exceeds_radius(_: Column, position: Column) -> Column:
        return F.abs(get(vector["feature_values"], position)) > radius * (1 + 1e-9)

    index_sets = {
        "held": vector["indices"],
        "needed": F.filter(vector["indices"], exceeds_radius),
    }
    zero = lit(0).cast("bigint")
    return struct(
        *(
            aggregate(indices, zero, set_bit).alias(name)
            for name, indices in index_sets.items()
        )
    )


def may_be_within_radius(left: Column, right: Column) -> Column:
    """Return false only if two vectors' :func:`index_bitmasks` rule out being within the radius."""
    shared = left["held"].bitwiseAND(right["held"])
    return (
        left["needed"].bitwiseOR(right["needed"]).bitwiseAND(bitwise_not(shared)) == 0
    )


def sparse_vector_struct(size: Column, indices: Column, values: Column) -> Column:
    """Build a vector struct in MLlib's Parquet and JSON schema, where type 0 means sparse."""
    return struct(
        lit(0).cast("tinyint").alias("type"),
        size.cast("int").alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def format_dense_vector(size: Column, indices: Column, values: Column) -> Column:
    """Format a sparse vector as dense text, with a tab after every element, including zeros."""
    zero = lit("0.0\t")
    starts = concat(array(lit(0)), transform(indices, lambda index: index + 1))
    ends = concat(indices, array(size))
    zero_runs = zip_with(starts, ends, lambda start, end: repeat(zero, end - start))
    formatted = transform(values, lambda value: concat(value.cast("string"), lit("\t")))
    segments = zip_with(
        zero_runs, formatted, lambda zeros, value: concat_ws("", zeros, value)
    )
    return array_join(segments, "")
