"""heatwatch: heat analytics on hourly weather-station readings, built on Spark DataFrames.

Raw semicolon exports become typed clean readings; composable DataFrame functions then list hot
readings, count them per decade, rank hot days and find heatwave episodes under per-department
day and night thresholds. Every function takes and returns DataFrames, so the work is planned by
Catalyst and runs wherever the session runs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
