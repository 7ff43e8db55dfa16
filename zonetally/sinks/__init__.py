"""Output sinks: append-only tables, versioned tables and folders of CSV files.

Sinks never overwrite or delete existing data.
"""
