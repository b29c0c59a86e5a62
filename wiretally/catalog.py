"""Registry of the batch and streaming jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wiretally.incremental import panels as summarised
from wiretally.models import anomalies, clusters, dns_names, forecast, services
from wiretally.plans import (
    archive,
    behaviour,
    certificates,
    connections,
    custom,
    dashboard,
    devices,
    estimates,
    inventory,
    malware,
    names,
    notices,
    policies,
    salvage,
    sensor,
    software,
    ssh,
    topology,
    traffic,
    web,
)
from wiretally.streaming import LiveTable, panels, tables
from wiretally.streaming import notices as live_notices

_MODULES = (
    *(
        dashboard,
        custom,
        notices,
        archive,
        connections,
        sensor,
        inventory,
        certificates,
        software,
    ),
    *(ssh, web, names, malware, behaviour, devices, traffic, estimates, topology),
    *(
        policies,
        salvage,
        summarised,
        services,
        clusters,
        forecast,
        anomalies,
        dns_names,
    ),
)


def _is_job(func: Callable) -> bool:
    parameters = list(inspect.signature(func).parameters)
    return parameters[:2] == ["spark", "source"] and not func.__name__.startswith("_")


# A batch job is any public function whose first two parameters are `spark` and `source`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and _is_job(member)
}

# Streaming jobs that consume log rows, each paired with its input log tables.
LIVE_JOBS: dict[str, tuple[Callable[..., LiveTable], list[str]]] = {
    job.__name__: (job, logs)
    for job, *logs in (
        (tables.connection_sink, "conn_log"),
        (live_notices.new_devices, "conn_log"),
        (live_notices.returning_devices, "conn_log"),
        (live_notices.plaintext_requests, "http_log"),
        (live_notices.notice_log, "conn_log", "http_log"),
        (live_notices.plaintext_with_connection, "http_log", "conn_log"),
        (live_notices.password_guessing, "ssh_log"),
        (panels.outgoing_bytes_per_host, "conn_log"),
        (panels.connection_counts, "conn_log"),
        (panels.top_dns_queries, "dns_log"),
        (panels.dns_volume, "dns_log"),
    )
}
