"""Predicates for HTTP status classes. A null status (aborted request) matches none of them."""

from pyspark.sql import Column


def is_success(status: Column) -> Column:
    """Check whether ``status`` is 2xx."""
    return status.between(200, 299)


def is_redirect(status: Column) -> Column:
    """Check whether ``status`` is 3xx."""
    return status.between(300, 399)


def is_client_error(status: Column) -> Column:
    """Check whether ``status`` is 4xx."""
    return status.between(400, 499)


def is_server_error(status: Column) -> Column:
    """Check whether ``status`` is 5xx."""
    return status.between(500, 599)
