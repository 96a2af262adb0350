"""Data quality checks for the bars and delivered files used to build reports."""
