"""Data quality audits of the raw tables: missing values, duplicates, orphans and rows dropped from the report."""
