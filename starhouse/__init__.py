"""A Spark sales warehouse that builds a validated star schema and reports from CRM and ERP data."""

__version__ = "0.1.0"
