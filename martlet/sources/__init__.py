"""Data sources and sinks: input folders, warehouse tables, CSV files and databases."""
