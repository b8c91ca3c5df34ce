"""Export a pseudonymized request log for users who must not see client identities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.defaults import REQUIRED_FIELDS
from footfall.functions.privacy import (
    network_of,
    pseudonym,
    remove_query_params,
    strip_query_and_fragment,
)
from footfall.functions.times import day_of
from footfall.operators.copies import deduplicate_requests
from footfall.sources import VersionedTable

EXPORT_TABLE = "request_export"


def export_requests(requests: DataFrame, key: bytes, output_folder: str) -> DataFrame:
    """Write deduplicated requests to ``request_export``, partitioned by ``day``, and return it.

    Client ids are replaced with a ``pseudonym`` derived from ``key``, so analysts can track clients
    within an export, but across exports only if they share the key. IP addresses are truncated to
    their ``network``, login fields are removed from query strings, and referrers are stripped of
    their query string and fragment.
    """
    sanitized = deduplicate_requests(
        requests,
        "ts",
        "client_id",
        network_of(F.col("ip")).alias("network"),
        "path",
        remove_query_params(F.col("query_string"), REQUIRED_FIELDS).alias(
            "query_string"
        ),
        "status",
        strip_query_and_fragment(F.col("referrer")).alias("referrer"),
    )
    export_table = VersionedTable(
        requests.sparkSession, f"{output_folder}/{EXPORT_TABLE}", "day"
    )
    export_table.replace(
        sanitized.withColumn("client_id", pseudonym(F.col("client_id"), key))
        .withColumnRenamed("client_id", "pseudonym")
        .withColumn("day", day_of(F.col("ts")))
    )
    return export_table.read()
