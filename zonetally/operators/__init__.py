"""DataFrame operators for checks, reports and loads, and their shared helpers."""
