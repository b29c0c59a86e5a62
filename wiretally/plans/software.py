"""Software inventory of local hosts. Versions have three numeric parts, compared in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
)

from wiretally.defaults import LOCAL_NETWORKS
from wiretally.functions.addresses import in_networks
from wiretally.functions.text import ascii_lower
from wiretally.functions.times import first_and_last_seen, with_valid_timestamp
from wiretally.functions.values import as_count, count_or_zero, is_set
from wiretally.operators.joins import lookup_join
from wiretally.operators.ordered import with_previous
from wiretally.sources.tables import Source, read_table

# Matches non-product banner text: the protocol prefix of 'SSH-2.0-Shell_9.6p1', and bracketed text.
BANNER_NOISE_PATTERN = r"\ASSH-[0-9.]+-|\((?:[^()]++|\([^()]*+\)?)*+\)?|\[[^\]]*+\]?"

# Captures a product name and its full version, like 'Shell_9.6p1' or 'Some Agent/2.1.0.7'.
PRODUCT_PATTERN = r"(?:\A|[ ;,])([A-Za-z][^/;,]{0,99}?)[/_ -]v?([0-9][^ /;,]*)"

_VERSION_PATTERN = r"\A([0-9]+)(?:\.([0-9]+))?(?:\.([0-9]+))?[._-]?(.*)"
_VERSION_PARTS = ("major", "minor", "minor2")
_SOFTWARE_KEY = ("host", "software_type", "name")
_NO_LIMIT = 2**63 - 1


def software_version_changes(
    spark: SparkSession, source: Source, with_banners: bool = False
) -> DataFrame:
    """Detect version changes between consecutive sightings of a host's software.

    An unexpected change, especially a downgrade, can mean that an attacker replaced a program.
    Timestamp ties are ordered by ascending version. `with_banners` includes `banner_sightings`
    in addition to the software log.
    """
    return (
        _histories(spark, source, with_banners)
        .filter(col("version") != col("before"))
        .select(
            *_SOFTWARE_KEY,
            col("ts").alias("changed_at"),
            _format_version("before").alias("old_version"),
            _format_version("version").alias("new_version"),
            (col("version") < col("before")).alias("downgrade"),
        )
    )


def vulnerable_software(
    spark: SparkSession, source: Source, with_banners: bool = False
) -> DataFrame:
    """Find hosts seen running a version that matches a rule in `vulnerable_versions`.

    Version ranges are inclusive. A null bound, or a null part of one, is treated as unbounded.
    `with_banners` includes `banner_sightings` in addition to the software log.
    """
    installed = _read_software_sightings(spark, source, with_banners).groupBy(
        "host", "name", "version"
    )
    return (
        lookup_join(
            installed.agg(*first_and_last_seen()), _rules(spark, source), "name"
        )
        .filter(col("version").between(col("lowest"), col("highest")))
        .withColumn("version", _format_version("version"))
        .select("host", "rule_id", "version", "advisory", "first_seen", "last_seen")
    )


def software_patch_status(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each host's current software and patch history from the software log and banners.

    `changes` and `downgrades` count the transitions leading to `current_version`. `open_flaws`
    lists the vulnerability rules matching it, and `past_flaws` those matching only earlier versions.
    """
    version = col("version")
    previous_version = col("before")
    versions = (
        _histories(spark, source, with_banners=True)
        .groupBy(*_SOFTWARE_KEY, "version")
        .agg(
            F.max("ts").alias("ts"),
            count_if(version != previous_version).alias("changes"),
            count_if(version < previous_version).alias("downgrades"),
            bool_or("in_banners").alias("in_banners"),
        )
    )
    version_ranges = collect_list(struct("rule_id", "lowest", "highest")).alias("rules")
    matching_rules = F.filter(
        "rules", lambda rule: version.between(rule["lowest"], rule["highest"])
    )
    return (
        lookup_join(
            versions,
            _rules(spark, source).groupBy("name").agg(version_ranges),
            "name",
            "left",
        )
        .withColumn("flaws", coalesce(matching_rules["rule_id"], array()))
        .groupBy(*_SOFTWARE_KEY)
        .agg(
            F.max(struct("ts", "version", "flaws")).alias("last"),
            F.sum("changes").alias("changes"),
            F.sum("downgrades").alias("downgrades"),
            flatten(collect_set("flaws")).alias("flaws"),
            bool_or("in_banners").alias("in_banners"),
        )
        .select(
            *_SOFTWARE_KEY,
            _format_version("last.version").alias("current_version"),
            col("last.ts").alias("last_seen"),
            "changes",
            "downgrades",
            sort_array(array_distinct("last.flaws")).alias("open_flaws"),
            sort_array(array_except("flaws", "last.flaws")).alias("past_flaws"),
            "in_banners",
        )
    )


def software_from_banners(
    spark: SparkSession, source: Source, local_networks: Sequence[str] = LOCAL_NETWORKS
) -> DataFrame:
    """Build a software inventory from the SSH banners and HTTP user agents of local hosts.

    This covers sensors or time ranges with no software log. Every product outside brackets is
    extracted with its full version. Products without a version are skipped.
    """
    logs = (read_table(spark, source, name) for name in ("ssh_log", "http_log"))
    banners = with_valid_timestamp(_extract_banners(*logs, local_networks)).groupBy(
        "host", "software_type", "banner"
    )
    return (
        _with_products(banners.agg(*first_and_last_seen()))
        .groupBy(*_SOFTWARE_KEY, "version")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def banner_sightings(
    logins: DataFrame,
    requests: DataFrame,
    local_networks: Sequence[str] = LOCAL_NETWORKS,
) -> DataFrame:
    """Return one row per product in each local host banner, using the software log's raw schema."""
    parts = enumerate([*_VERSION_PARTS, "addl"], start=1)
    return _with_products(_extract_banners(logins, requests, local_networks)).select(
        "ts",
        *_SOFTWARE_KEY,
        *(
            regexp_extract("version", _VERSION_PATTERN, group).alias(f"version_{part}")
            for group, part in parts
        ),
        col("banner").alias("unparsed_version"),
    )


def _extract_banners(
    logins: DataFrame, requests: DataFrame, local_networks: Sequence[str]
) -> DataFrame:
    def select_banners(
        df: DataFrame, host_column: str, banner_column: str, software_type: str
    ) -> DataFrame:
        banners = df.filter(is_set(banner_column)).select(
            "ts", host_column, lit(software_type), banner_column
        )
        return banners.toDF("ts", "host", "software_type", "banner")

    return (
        select_banners(logins, "id_orig_h", "client", "SSH::CLIENT")
        .union(select_banners(logins, "id_resp_h", "server", "SSH::SERVER"))
        .union(select_banners(requests, "id_orig_h", "user_agent", "HTTP::BROWSER"))
        .filter(in_networks("host", local_networks))
    )


def _with_products(banners: DataFrame) -> DataFrame:
    cleaned_banner = regexp_replace("banner", BANNER_NOISE_PATTERN, ";")
    products = explode(regexp_extract_all(cleaned_banner, lit(PRODUCT_PATTERN), 0))
    name, version = (
        regexp_extract("product", PRODUCT_PATTERN, group) for group in (1, 2)
    )
    return banners.withColumn("product", products).withColumns(
        {"name": name, "version": version}
    )


def _read_software_sightings(
    spark: SparkSession, source: Source, with_banners: bool
) -> DataFrame:
    sightings = read_table(spark, source, "software_log").withColumn(
        "in_banners", lit(False)
    )
    if with_banners:
        banner_products = banner_sightings(
            *(read_table(spark, source, n) for n in ("ssh_log", "http_log"))
        )
        sightings = sightings.unionByName(
            banner_products.withColumn("in_banners", lit(True)), True
        )
    version = struct(
        *(count_or_zero(f"version_{part}").alias(part) for part in _VERSION_PARTS)
    )
    name = ascii_lower("name").alias("name")
    return (
        with_valid_timestamp(sightings)
        .filter(is_set("host", "name") & as_count("version_major").isNotNull())
        .select(
            "ts", "host", "software_type", name, version.alias("version"), "in_banners"
        )
    )


def _histories(spark: SparkSession, source: Source, with_banners: bool) -> DataFrame:
    """Return deduplicated sightings with the previous version in the `before` column."""
    sightings = (
        _read_software_sightings(spark, source, with_banners)
        .filter(is_set("software_type"))
        .distinct()
    )
    return with_previous(
        sightings, "before", "version", by=_SOFTWARE_KEY, order=["ts", "version"]
    )


def _rules(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "vulnerable_versions").select(
        "rule_id",
        "advisory",
        ascii_lower("name").alias("name"),
        _version_bound("min_version", 0).alias("lowest"),
        _version_bound("max_version", _NO_LIMIT).alias("highest"),
    )


def _version_bound(column: str, fill_value: int) -> Column:
    default = lit(fill_value).cast("bigint")
    return struct(
        *(coalesce(f"{column}.{part}", default).alias(part) for part in _VERSION_PARTS)
    )


def _format_version(column: str) -> Column:
    return concat_ws(".", *(f"{column}.{part}" for part in _VERSION_PARTS))
