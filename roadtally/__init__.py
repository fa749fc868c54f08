"""Road-accident statistics, maps and audits as PySpark jobs."""
