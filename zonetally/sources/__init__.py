"""Data sources: zone folders, lake snapshots, warehouse tables and databases."""
