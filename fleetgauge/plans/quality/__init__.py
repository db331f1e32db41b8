"""Data quality checks that explain report gaps: skipped scopes, broken links and missing metrics."""
