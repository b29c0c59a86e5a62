"""Site-specific defaults for job parameters."""

# The reporting period, in epoch milliseconds: 2025-03-01 06:00 to 2025-03-14 18:00 UTC.
FROM_MS = 1740808800250
TO_MS = 1741975200750

# UTC start dates of the log history, the scoring period (models train on earlier days) and the
# forecast horizon.
FIRST_DAY = "2025-03-01"
SCORE_FROM = "2025-03-12"
FORECAST_FROM = "2025-03-13"

# The service model is retrained at the start of each of these UTC days.
TRAINING_DAYS = ("2025-03-06", SCORE_FROM)

# Private address blocks and their internal DNS zones.
LOCAL_NETWORKS = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fd00:")
LOCAL_ZONES = ("lan.test",)
