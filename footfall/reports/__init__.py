"""Read-only reports. Each takes the site's tables as DataFrames and returns a DataFrame.

Requests and form posts are deduplicated unless a report states otherwise.
"""
