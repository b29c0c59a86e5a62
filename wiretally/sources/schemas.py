"""Expected schemas of the input tables. Imported logs store every field as a string."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_CONN_ID_COLUMNS = "uid id_orig_h id_orig_p id_resp_h id_resp_p"


def build_string_schema(columns: str | list[str]) -> StructType:
    names = columns.split() if isinstance(columns, str) else columns
    return StructType([StructField(name, StringType()) for name in names])


_VERSION_SCHEMA = StructType(
    [StructField(part, IntegerType()) for part in ("major", "minor", "minor2")]
)

_COLUMNS_BY_KIND = {
    "time": "ts certificate_not_valid_before certificate_not_valid_after",
    "duration": "duration rtt",
    "count": (
        "orig_bytes resp_bytes missed_bytes orig_pkts orig_ip_bytes resp_pkts resp_ip_bytes "
        "request_body_len response_body_len status_code certificate_key_length auth_attempts "
        "seen_bytes version_major version_minor version_minor2"
    ),
    "port": "id_orig_p id_resp_p host_p",
    "flag": "local_orig local_resp resumed established auth_success",
}

# Logical type of each of these string columns, shared across all log types.
COLUMN_KINDS = {
    name: kind for kind, names in _COLUMNS_BY_KIND.items() for name in names.split()
}

SCHEMAS: dict[str, StructType] = {
    "conn_log": build_string_schema(
        f"ts {_CONN_ID_COLUMNS} proto service duration orig_bytes resp_bytes conn_state local_orig local_resp "
        "missed_bytes history orig_pkts orig_ip_bytes resp_pkts resp_ip_bytes tunnel_parents"
    ),
    "dns_log": build_string_schema(
        f"ts {_CONN_ID_COLUMNS} proto trans_id rtt query qtype_name rcode_name answers ttls"
    ),
    "http_log": build_string_schema(
        f"ts {_CONN_ID_COLUMNS} trans_depth method host uri referrer user_agent request_body_len "
        "response_body_len status_code"
    ),
    "ssl_log": build_string_schema(
        f"ts {_CONN_ID_COLUMNS} version cipher server_name resumed established cert_chain_fps"
    ),
    "x509_log": build_string_schema(
        "ts fingerprint certificate_serial certificate_subject certificate_issuer "
        "certificate_not_valid_before certificate_not_valid_after certificate_key_length san_dns"
    ),
    "ssh_log": build_string_schema(
        f"ts {_CONN_ID_COLUMNS} version auth_success auth_attempts direction client server"
    ),
    "files_log": build_string_schema(
        f"ts fuid {_CONN_ID_COLUMNS} source mime_type filename seen_bytes md5 sha1"
    ),
    "software_log": build_string_schema(
        "ts host host_p software_type name version_major version_minor version_minor2 "
        "version_addl unparsed_version"
    ),
    "capture_loss_log": build_string_schema("ts ts_delta peer gaps acks percent_lost"),
    "log_archive": StructType()
    .add("path", StringType())
    .add("modified_at", TimestampType())
    .add("size_bytes", LongType())
    .add("content", BinaryType()),
    "geo_ranges": StructType()
    .add("range_id", LongType())
    .add("first_ip", LongType())
    .add("last_ip", LongType())
    .add("country_code", StringType())
    .add("city", StringType()),
    "malware_hashes": StructType()
    .add("sha1", StringType())
    .add("detection_rate", IntegerType())
    .add("reported_at", TimestampType()),
    "vulnerable_versions": StructType()
    .add("rule_id", LongType())
    .add("name", StringType())
    .add("min_version", _VERSION_SCHEMA)
    .add("max_version", _VERSION_SCHEMA)
    .add("advisory", StringType()),
}
