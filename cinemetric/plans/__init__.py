"""Composed jobs: the catalog load, the reports, the warehouse and the report suite."""
