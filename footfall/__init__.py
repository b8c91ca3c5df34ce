"""Spark analytics for website data: requests, forms, logins, accounts and pages."""

__version__ = "0.1.0"
