"""Data quality checks for catalog issues that cause findings or hide them from the reports."""
