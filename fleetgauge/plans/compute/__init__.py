"""Instance utilization and rightsizing reports."""
