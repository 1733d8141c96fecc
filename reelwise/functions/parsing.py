"""Strict parsers for text fields. Each returns null unless the input matches its format exactly."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, inline, lit, struct, when

# Eighteen digits always fit in a bigint.
ID_PATTERN = "[0-9]{1,18}"
INTEGER_PATTERN = "-?[0-9]{1,18}"
NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def parse_id(text: Column) -> Column:
    return when(matches_fully(text, ID_PATTERN), text.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    return when(matches_fully(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    number = text.try_cast("double")
    return when(matches_fully(text, NUMBER_PATTERN) & is_finite(number), number)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a projected expression everywhere the filter references it. Spark
    never does this with the output of a generator.
    """
    return explode(array(expr))


def evaluate_all_once(**exprs: Column) -> Column:
    """Like :func:`evaluate_once`, but for multiple named expressions."""
    return inline(array(struct(*(expr.alias(name) for name, expr in exprs.items()))))


def first_failure_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(failed, lit(name)) for name, failed in conditions.items()))
