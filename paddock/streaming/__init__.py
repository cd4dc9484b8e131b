from paddock.streaming.loads import (
    driver_updates_stream,
    lap_times_stream_dedup,
    live_driver_standings,
    results_stream_upsert,
)

__all__ = ["driver_updates_stream", "lap_times_stream_dedup", "live_driver_standings", "results_stream_upsert"]
