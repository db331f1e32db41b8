"""Default job parameters.

Dates are fixed rather than read from the system clock so that runs are reproducible. Scheduled
runs pass their own dates.
"""

REPORT_NAME = "fleet"

START = "2024-01-01"
END = "2024-01-31"
RUN_DATE = "2024-01-31"
RUN_TIME = "2024-01-31 12:00"
SNAPSHOT_CUTOFF = "2023-11-01"
FORECAST_FROM = "2024-01-24"
WEEKLY_RUNS = ("2024-01-03", "2024-01-10", "2024-01-17", "2024-01-24", "2024-01-31")

LOOKBACK_DAYS = 14
PERIOD_DAYS = 14
