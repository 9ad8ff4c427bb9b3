"""Report tables for the executive overview and delivery operations dashboards."""
