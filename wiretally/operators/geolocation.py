"""IP geolocation, with the address range lookup implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from wiretally.functions.addresses import ipv4_number
from wiretally.operators.joins import lookup_join

_MAX_IPV4_ADDRESS = 2**32 - 1
_BITS_PER_DIGIT = 4


def with_location(df: DataFrame, ip_col: str, geo_ranges: DataFrame) -> DataFrame:
    """Add the `country_code` and `city` of each row's IP address, or null if no range contains it.

    Rows in `df` must be distinct, as they are after grouping. If several ranges match, the
    narrowest is used, with ties broken by the lowest id.

    Each range is indexed by the aligned blocks of 16^k addresses it overlaps, with k chosen to give
    at most 17 blocks. An address probes one block of each size, so it is compared only with nearby
    ranges of about that size, regardless of the number or width of the ranges.
    """
    probes = (
        df.withColumn("_number", ipv4_number(ip_col))
        .withColumn("_bits", explode(expr(f"sequence(0, 32, {_BITS_PER_DIGIT})")))
        .withColumn("_block", _block_id(coalesce("_number", lit(-1))))
    )
    in_range = col("_number").between(col("_first"), col("_last"))
    return (
        lookup_join(probes, _ranges_by_block(geo_ranges), ["_bits", "_block"], "left")
        .filter(in_range | (col("_bits") == 0))
        .groupBy(*df.columns)
        .agg(F.min(when(in_range, col("_place"))).alias("_place"))
        .select(*df.columns, "_place.country_code", "_place.city")
    )


def _ranges_by_block(geo_ranges: DataFrame) -> DataFrame:
    first, last = col("_first"), col("_last")
    width = col("last_ip").cast("decimal(20,0)") - col("first_ip")
    location = struct(width.alias("width"), "range_id", "country_code", "city")
    return (
        geo_ranges.withColumn("_first", greatest("first_ip", lit(0)))
        .withColumn("_last", least("last_ip", lit(_MAX_IPV4_ADDRESS)))
        .filter(first <= last)
        .groupBy(first, last)
        .agg(F.min(location).alias("_place"))
        .withColumn("_bits", (length(F.hex(last - first + 1)) - 1) * _BITS_PER_DIGIT)
        .withColumn("_block", explode(sequence(_block_id(first), _block_id(last))))
    )


def _block_id(ip_number: Column) -> Column:
    return call_function("shiftright", ip_number, col("_bits"))
