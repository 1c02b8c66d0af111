"""Reading the results tables, ingesting export archives and writing outputs."""
