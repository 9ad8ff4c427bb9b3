"""The star schema: four dimension and four fact tables, defined as DataFrame transformations."""
