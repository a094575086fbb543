"""DataFrame-to-DataFrame operators over raw lines, clean readings, station-days and episodes."""
