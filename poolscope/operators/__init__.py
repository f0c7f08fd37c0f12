"""DataFrame -> DataFrame operators: analysis, snapshot, dimensions, checks, reports."""
