"""Detection of scanning, beaconing and data exfiltration from connection patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lag,
    row_number,
    shiftright,
    size,
    sort_array,
    unix_date,
    unix_micros,
    when,
)

from wiretally.functions.events import is_from_local_host, is_outbound
from wiretally.functions.times import (
    MICROS_PER_SECOND,
    integer_divide,
    period_start,
    utc_day,
)
from wiretally.functions.values import as_port, count_or_zero, is_set
from wiretally.sources.tables import Source, read_timestamped_log

# Connection states for unanswered (S0) and rejected (REJ) attempts.
FAILED_STATES = ("S0", "REJ")

_CHANNEL_KEY = ("id_orig_h", "id_resp_h", "id_resp_p")


def tcp_scan_detection(
    spark: SparkSession,
    source: Source,
    min_targets: int = 20,
    period_seconds: int = 900,
) -> DataFrame:
    """Find originators with failed TCP attempts to many targets within one tumbling window.

    A target is an (address, port) pair. A scan is an 'address_scan' if it covers more hosts than
    ports, and a 'port_scan' otherwise.
    """
    scan_type = when(col("hosts") > col("ports"), "address_scan").otherwise("port_scan")
    return (
        read_timestamped_log(spark, source, "conn_log")
        .filter((col("proto") == "tcp") & col("conn_state").isin(*FAILED_STATES))
        .select(
            "id_orig_h",
            period_start("ts", period_seconds).alias("period_start"),
            "id_resp_h",
            as_port("id_resp_p").alias("port"),
        )
        .filter(is_set("id_orig_h", "id_resp_h") & col("port").isNotNull())
        .distinct()
        .groupBy("id_orig_h", "period_start")
        .agg(
            count("*").alias("targets"),
            count_distinct("id_resp_h").alias("hosts"),
            count_distinct("port").alias("ports"),
        )
        .filter(col("targets") >= min_targets)
        .withColumn("kind", scan_type)
    )


def beacon_candidates(
    spark: SparkSession,
    source: Source,
    min_contacts: int = 10,
    min_gap_seconds: int = 10,
    min_regular_percent: int = 80,
) -> DataFrame:
    """Find local hosts that contact a remote address and port at nearly regular intervals.

    A gap between consecutive contacts is regular if it is within 10% of the median gap. The lower
    median is used when the number of gaps is even.

    Gaps below 90% of `min_gap_seconds` can be neither a reported median nor regular, so only their
    count is needed. Contacts are therefore pre-aggregated into time buckets of that length. The
    result is exact, and the windows process at most one row per bucket, even for busy channels.
    """
    bucket_micros = min_gap_seconds * MICROS_PER_SECOND * 9 // 10
    buckets = (
        read_timestamped_log(spark, source, "conn_log")
        .filter(is_outbound() & is_set(*_CHANNEL_KEY))
        .select(*_CHANNEL_KEY, unix_micros("ts").alias("micros"))
        .groupBy(*_CHANNEL_KEY, integer_divide("micros", bucket_micros).alias("slot"))
        .agg(
            count_distinct("micros").alias("times"),
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
        )
    )
    window = Window.partitionBy(*_CHANNEL_KEY)
    n_gaps = col("contacts") - 1
    # Rank descending so that the omitted intra-bucket gaps would sort last and not shift the ranks.
    is_median = (
        row_number().over(window.orderBy(desc("gap"))) == integer_divide(n_gaps, 2) + 1
    )
    is_regular = F.abs(col("gap") - col("median")) * 10 <= col("median")
    return (
        buckets.withColumn(
            "gap", col("first") - lag("last").over(window.orderBy("slot"))
        )
        .withColumn("contacts", F.sum("times").over(window))
        .filter(col("contacts") >= min_contacts)
        .withColumn("is_median", is_median)
        .withColumn("median", F.max(when(col("is_median"), col("gap"))).over(window))
        .withColumn("regular", count_if(is_regular).over(window))
        .filter(
            col("is_median") & (col("median") >= min_gap_seconds * MICROS_PER_SECOND)
        )
        .filter(col("regular") * 100 >= n_gaps * min_regular_percent)
        .select(
            *_CHANNEL_KEY,
            "contacts",
            (col("median") / MICROS_PER_SECOND).alias("median_gap_seconds"),
            (col("regular") / n_gaps).alias("regular_share"),
        )
    )


def upload_spikes(
    spark: SparkSession,
    source: Source,
    factor: int = 5,
    lookback_days: int = 7,
    min_baseline_days: int = 3,
) -> DataFrame:
    """Find days on which a local host sent more than `factor` times its baseline bytes.

    The baseline is the median over the host's active days in the preceding `lookback_days`.
    """
    window = Window.partitionBy("host").orderBy(unix_date("day"))
    window = window.rangeBetween(-lookback_days, -1)
    n_days = col("baseline_days")
    lower, upper = (get("earlier", shiftright(n, 1)) for n in (n_days - 1, n_days))
    median = (lower.cast("decimal(20,0)") + upper) / 2
    return (
        read_timestamped_log(spark, source, "conn_log")
        .filter(is_from_local_host())
        .groupBy(col("id_orig_h").alias("host"), utc_day("ts").alias("day"))
        .agg(F.sum(count_or_zero("orig_bytes")).alias("sent_bytes"))
        .withColumn("earlier", sort_array(collect_list("sent_bytes").over(window)))
        .withColumn("baseline_days", size("earlier"))
        .filter((n_days >= min_baseline_days) & (col("sent_bytes") > median * factor))
        .select(
            "host",
            "day",
            "sent_bytes",
            median.cast("double").alias("baseline_bytes"),
            n_days,
        )
    )
