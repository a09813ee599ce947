"""Writers for results tables and quarantines."""

from daytally.sinks.results import ResultsTable, StoredRuns, scratch_folder

__all__ = ["ResultsTable", "StoredRuns", "scratch_folder"]
