"""Column expressions used across the jobs."""

from stationlake.functions.time import (
    AMSTERDAM,
    EPOCH_NTZ,
    epoch_micros,
    local_date,
    local_hour,
    local_minute,
    local_time,
    micros_between,
    nanos_to_timestamp,
    obs_time,
)

__all__ = [
    "AMSTERDAM", "EPOCH_NTZ", "epoch_micros", "local_date", "local_hour", "local_minute", "local_time",
    "micros_between", "nanos_to_timestamp", "obs_time",
]
