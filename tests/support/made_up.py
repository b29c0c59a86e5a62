"""Synthetic log rows for tests. All hosts, names, hashes and attacks in this module are fictional.

Values are sampled from small pools, so that ties, duplicate keys and boundary values occur
frequently. The data is skewed: a third of all rows come from one host.
"""

from __future__ import annotations

from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.raw_files import build_edge_case_archive
from wiretally.functions.times import DAY, HOUR, MICROS_PER_SECOND, midnight
from wiretally.session import create_small_df
from wiretally.sources.schemas import SCHEMAS

Row = dict[str, Any]

START = midnight("2025-03-02")

MISSING_MARKERS = ["", "-", "(empty)"]
MISSING_VALUES = [None, *MISSING_MARKERS]
INVALID_TIMESTAMPS = [
    *MISSING_MARKERS,
    "1741000000.",
    ".5",
    "1741000000.1234567",
    "17410000000",
    "1741000000\n",
]
INVALID_TIMESTAMPS += [
    "1.741e9",
    " 1741000000",
    "+1741000000",
    "١٧٤١٠٠٠٠٠٠",
    "2025-03-04T10:00:00Z",
]
INVALID_COUNTS = [
    *MISSING_VALUES,
    "12abc",
    "-5",
    "+5",
    " 7",
    "7 ",
    "1e3",
    "1.0",
    "٣",
    "1" * 16,
    "9" * 25,
]

LOCAL_ADDRESSES = [
    "10.0.0.3",
    "10.0.0.10",
    "192.168.1.5",
    "172.16.0.1",
    "172.31.255.255",
    "FD00::1",
]
REMOTE_ADDRESSES = [
    "203.0.113.7",
    "203.0.113.255",
    "203.0.114.0",
    "172.32.0.1",
    "010.0.0.1",
    "10.0.0.256",
]
REMOTE_ADDRESSES += ["2001:db8::1", "0.0.0.0", "255.255.255.255"]
DNS_NAMES = [
    "www.example.test",
    "WWW.Example.Test.",
    "mail2.example.test",
    "mailx.example.test",
    "ftp",
]
DNS_NAMES += [
    "lan.test",
    "nas.LAN.test.",
    "x.plan.test",
    "lan.test..",
    "É.test",
    "é.test",
    "a b.test",
]
DNS_NAMES += ["\U0001d4b3.test", "Ａ.test", "."]
HASHES = ["ab" * 20, "AB" * 20, "cd" * 20, "ef" * 20, "01" * 20]

_BASE_TIMESTAMPS = [
    1740808800,
    1741975200,
    START,
    START + 4 * DAY,
    START + 10 * DAY + 6 * HOUR,
]
_OUTLIER_TIMESTAMPS = ["0", "12.5", "0000000012", "174100000.5", "9999999999.999999"]
_OFFSETS = [0, 0, 2.5, 30, 150, 450, 900, 1800, HOUR, DAY]
_COUNTS = [
    "0",
    "1",
    "007",
    "100",
    "1500",
    "4294967297",
    "999999999999999",
] * 5 + INVALID_COUNTS
_PORTS = ["80"] * 6 + [
    "22",
    "445",
    "443",
    "8080",
    "080",
    "65535",
    "65536",
    *MISSING_MARKERS,
]
_FLAGS = ["T"] * 6 + ["F"] * 4 + ["t", *MISSING_VALUES]
_SMALL_COUNTS = ["0", "1", "2", "9", "10", "01"] * 3 + INVALID_COUNTS[:6]
_URIS = [
    "/",
    "/a?q=1+UNION+all%20Select+2",
    "/?u=%27+or+1%3D1",
    "/;%20drop+table+t;sleep(1)",
]
_URIS += [
    "/SLEEP(5)",
    "/sleep()",
    "/%2527+or+1=1",
    "/%zz%",
    "/unİon select",
    "/" + "x" * 9000,
]
_BANNERS = [
    "SSH-2.0-Shell_9.6p1 Some-3",
    "SSH-1.99-tiny-v2",
    "SSH-2.0-Bare",
    "Fetcher/1.2.3.4",
]
_BANNERS += ["Plug Agent/2.1 (unit 5)", "Odd (thing/1)", "7up/1", *MISSING_VALUES]

_VALUE_POOLS: dict[str, list[Any]] = {
    "uid": [f"C{i}" for i in range(150)] + ["Chot"] * 40 + MISSING_MARKERS * 2,
    "fuid": [f"F{i}" for i in range(30)] + MISSING_MARKERS,
    "id_orig_h": ["10.0.0.2"] * 6
    + LOCAL_ADDRESSES
    + REMOTE_ADDRESSES[:3]
    + MISSING_MARKERS,
    "id_resp_h": LOCAL_ADDRESSES + REMOTE_ADDRESSES + MISSING_MARKERS,
    "id_orig_p": ["51234", "51235", "0", "70000", *MISSING_MARKERS],
    "id_resp_p": _PORTS,
    "proto": ["tcp"] * 8 + ["udp", "icmp", *MISSING_VALUES],
    "service": [
        "dns",
        "http",
        "ssl",
        "quic,ssl",
        "ssl,ssl",
        "-,ssh,",
        "HTTP",
        *MISSING_VALUES,
    ],
    "duration": [
        "0",
        "0.000001",
        "2.5",
        "900",
        "1800",
        "1800.000001",
        "108000",
        "-1",
        *MISSING_VALUES,
    ],
    "orig_bytes": _COUNTS,
    "resp_bytes": _COUNTS,
    "conn_state": ["SF"] * 8 + ["S0", "REJ", "sf", *MISSING_VALUES],
    "local_orig": _FLAGS,
    "local_resp": _FLAGS,
    "query": DNS_NAMES[:1] * 9
    + DNS_NAMES
    + MISSING_VALUES
    + [f"n{i}.test" for i in range(25)],
    "rcode_name": ["NOERROR", "NOERROR", "NXDOMAIN", *MISSING_VALUES],
    "answers": [
        *LOCAL_ADDRESSES,
        *REMOTE_ADDRESSES,
        *MISSING_VALUES,
        "10.0.0.3,10.0.0.3,-",
        "Cdn.Test.,cdn.test,203.0.113.7",
    ],
    "method": ["GET", "POST", *MISSING_VALUES],
    "host": [
        *DNS_NAMES[:4],
        "www.example.test.:80",
        "a:80.",
        ":80",
        "10.0.0.3",
        *MISSING_MARKERS,
    ],
    "uri": _URIS + MISSING_VALUES,
    "user_agent": _BANNERS,
    "client": _BANNERS,
    "server": _BANNERS,
    "server_name": DNS_NAMES[:3] + MISSING_VALUES,
    "cert_chain_fps": [
        "f1",
        "f1,f2",
        "-,f2,f1",
        "F1",
        "f3",
        "f9",
        ",",
        *MISSING_VALUES,
    ],
    "fingerprint": ["f1", "f2", "f3", *MISSING_VALUES],
    "certificate_serial": ["01", "02", *MISSING_VALUES],
    "certificate_subject": ["CN=a", "CN=b", "CN=c", *MISSING_VALUES],
    "certificate_issuer": ["CN=a", "CN=root", "-", None],
    "certificate_not_valid_before": [str(START), "0", *INVALID_TIMESTAMPS[:5], None],
    "certificate_not_valid_after": [
        str(START + 4 * DAY),
        "9999999999",
        *INVALID_TIMESTAMPS[:5],
        None,
    ],
    "auth_success": ["T", "T", "F", "F", *MISSING_VALUES],
    "direction": ["INBOUND", "OUTBOUND"] * 3 + ["inbound", *MISSING_VALUES],
    "sha1": HASHES + MISSING_VALUES,
    "software_type": ["HTTP::BROWSER", "SSH::SERVER"] * 4 + MISSING_VALUES,
    "name": ["Fetcher", "FETCHER", "Shell", "Éditeur", "éditeur"] * 2 + MISSING_VALUES,
    "version_major": _SMALL_COUNTS,
    "version_minor": _SMALL_COUNTS,
    "version_minor2": _SMALL_COUNTS,
}
_TABLE_ROW_COUNTS = {
    "conn_log": 1200,
    "dns_log": 900,
    "http_log": 400,
    "ssl_log": 300,
    "x509_log": 40,
}
_TABLE_ROW_COUNTS |= {"ssh_log": 300, "files_log": 40, "software_log": 400}


def rows(columns: str, *lines: str, **defaults: str) -> list[Row]:
    """Parse each whitespace-delimited line into a row, filling other columns from `defaults`."""
    return [
        defaults | dict(zip(columns.split(), line.split(), strict=True))
        for line in lines
    ]


def create_log_df(
    spark: SparkSession, name: str, rows: list[Row], **defaults: str
) -> DataFrame:
    """Create a DataFrame for table `name`, filling missing columns from `defaults` or with null."""
    schema = SCHEMAS[name]
    return create_small_df(
        spark, ([(defaults | r).get(c) for c in schema.names] for r in rows), schema
    )


def write_tables(output_dir: Path, rows: dict[str, list[Row]]) -> str:
    """Write each table as two Parquet files, so that every job is tested on multi-file input."""
    for name in SCHEMAS:
        for part in range(2):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_rows(path, name, rows.get(name, [])[part::2])
    return str(output_dir)


def write_rows(path: Path, name: str, rows: list[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def generate_edge_case_rows(seed: int) -> dict[str, list[Row]]:
    rng = Random(seed)
    tables = {
        name: [_generate_row(rng, name) for _ in range(count)]
        for name, count in _TABLE_ROW_COUNTS.items()
    }
    tables["conn_log"] += (
        _generate_scan_rows()
        + _generate_beacon_rows(rng)
        + _generate_upload_rows(rng)
        + _generate_lateral_movement_rows()
    )
    tables["ssh_log"] += _generate_password_guessing_rows()
    tables["files_log"] += [
        _build_connection_row(str(START), "h0", "-", fuid="F", sha1=HASHES[0])
    ]
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return tables | _build_lookup_tables() | {"log_archive": build_edge_case_archive()}


def format_epoch_seconds(seconds: float, offset_micros: int = 0) -> str:
    whole_seconds, micros = divmod(
        round(seconds * MICROS_PER_SECOND) + offset_micros, MICROS_PER_SECOND
    )
    return f"{whole_seconds}.{micros:06d}"


def _generate_row(rng: Random, table_name: str) -> Row:
    row = {
        column: rng.choice(_VALUE_POOLS.get(column, ["1", "", None]))
        for column in SCHEMAS[table_name].names
    }
    seconds = rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS) * rng.choice([1, -1])
    valid_ts = format_epoch_seconds(seconds, rng.choice([0, 0, 1, -1]))
    edge_case_ts = rng.choice(INVALID_TIMESTAMPS + _OUTLIER_TIMESTAMPS)
    return row | {
        "ts": rng.choice(
            [valid_ts] * 7 + [valid_ts.rstrip("0").rstrip("."), edge_case_ts]
        )
    }


def _build_connection_row(
    ts: str, originator: str, responder: str, port: int = 443, **overrides: str
) -> Row:
    endpoints = {
        "id_orig_h": originator,
        "id_orig_p": "1",
        "id_resp_h": responder,
        "id_resp_p": str(port),
    }
    defaults = {
        "proto": "tcp",
        "conn_state": "SF",
        "local_orig": "T",
        "local_resp": "F",
    }
    return {"ts": ts, "uid": f"{originator}@{ts}"} | endpoints | defaults | overrides


def _generate_scan_rows() -> list[Row]:
    """Generate scans just below and at the target threshold, and one with equal host and port counts."""
    scan_sizes = {"few": (19, 1), "hosts": (20, 1), "ports": (1, 20), "square": (5, 5)}
    return [
        _build_connection_row(
            format_epoch_seconds(START + 899),
            scanner,
            f"10.9.0.{host}",
            port,
            conn_state="S0",
        )
        for scanner, (host_count, port_count) in scan_sizes.items()
        for host in range(host_count)
        for port in range(port_count)
    ]


def _generate_beacon_rows(rng: Random) -> list[Row]:
    """Generate channels near the beaconing thresholds for connection count, interval and regularity."""
    rows = []
    for channel in range(40):
        interval = rng.choice([9.5, 10, 10, 60])
        timestamp = START
        for _ in range(rng.randint(9, 13)):
            timestamp += interval * rng.choice(
                [1] * 14 + [0.9, 1.1, 0.89, 1.11, 0.01, 7]
            )
            rows.append(
                _build_connection_row(
                    format_epoch_seconds(timestamp), "10.0.0.2", "203.0.113.9", channel
                )
            )
    return rows


def _generate_upload_rows(rng: Random) -> list[Row]:
    byte_counts = ["0", "10", "10", "11", "11", "50", "51", "53", "56", "-"]
    return [
        _build_connection_row(
            str(START + day * DAY), f"u{host}", "-", orig_bytes=rng.choice(byte_counts)
        )
        for host in range(12)
        for day in rng.sample(range(12), 8)
    ]


def _generate_lateral_movement_rows() -> list[Row]:
    """Generate a chain of logins with one shortcut. Timestamps increase on every hop but the last."""
    hops = [(n, n + 1, 10 * (n + 1)) for n in range(5)] + [
        (5, 6, 50),
        (0, 3, 45),
        (4, 0, 99),
    ]
    return [
        _build_connection_row(
            str(START + delay), f"h{originator}", f"h{responder}", 22, local_resp="T"
        )
        for originator, responder, delay in hops
    ]


def _generate_password_guessing_rows() -> list[Row]:
    """Generate 29 simultaneous failed logins and a 30th just inside or outside the 30-minute window."""
    rows = []
    for attacker, (last_failure_offset, success_offset) in enumerate(
        [(-1, -1), (-1, -2), (0, 0)]
    ):
        attempts = [(format_epoch_seconds(START), "F")] * 29
        attempts += [(format_epoch_seconds(START + 1800, last_failure_offset), "F")]
        attempts += [(format_epoch_seconds(START + 1800, success_offset), "T")]
        rows += [
            _build_connection_row(
                ts,
                f"198.51.100.{attacker}",
                "10.0.0.3",
                uid=f"G{n}",
                auth_success=outcome,
            )
            for n, (ts, outcome) in enumerate(attempts)
        ]
    return rows


def _build_lookup_tables() -> dict[str, list[Row]]:
    subnet_start = (203 << 24) + (113 << 8)
    rows_by_table = {
        "geo_ranges": [
            (9, subnet_start, subnet_start + 255, "AA", "Inner"),
            (3, subnet_start, subnet_start + 255, "BB", None),
            (1, subnet_start - 999, subnet_start + 256, "CC", "Outer"),
            (4, subnet_start + 7, subnet_start + 7, None, "Point"),
            (5, 1 << 31, (1 << 32) + 5, "DD", "Half"),
            (6, subnet_start + 300, subnet_start, "EE", "Backwards"),
            (7, -5, 0, "FF", "Zero"),
        ],
        "malware_hashes": [
            *(
                (HASHES[index], rate, None)
                for index, rate in [(0, 5), (1, 60), (1, 60), (2, 10)]
            ),
            *(
                (HASHES[index], rate, None)
                for index, rate in [(2, None), (3, 9), (4, None)]
            ),
            ("-", 99, None),
        ],
        "vulnerable_versions": [
            (1, "fetcher", (1, 2, 0), (2, None, 0), "A-1"),
            (2, "FETCHER", None, (1, 10, 1), None),
            (3, "shell", (None, 9, None), None, "A-3"),
            (4, "Éditeur", None, None, "A-4"),
            (5, "shell", (9, 0, 0), (1, 0, 0), "A-5"),
        ],
    }
    return {
        name: [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in rows_by_table.items()
    }
