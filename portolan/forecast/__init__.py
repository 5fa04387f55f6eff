"""The published forecast: output file, dashboard tables and evaluation against actuals."""
