"""DataFrame transformations that can be chained with ``DataFrame.transform``."""

from footfall.operators.asof import asof_join, attach_login
from footfall.operators.forms import decode_forms, validate_email, validate_required
from footfall.operators.hosts import filter_hosts, flag_allowed
from footfall.operators.keys import assign_ids
from footfall.operators.links import resolve_links
from footfall.operators.policy import (
    flag_all_digits,
    flag_common,
    flag_similar,
    flag_too_short,
)
from footfall.operators.routing import resolve_routes
from footfall.operators.sessions import sessionize
from footfall.operators.zones import to_local, to_utc

__all__ = [
    "asof_join",
    "assign_ids",
    "attach_login",
    "decode_forms",
    "filter_hosts",
    "flag_all_digits",
    "flag_allowed",
    "flag_common",
    "flag_similar",
    "flag_too_short",
    "resolve_links",
    "resolve_routes",
    "sessionize",
    "to_local",
    "to_utc",
    "validate_email",
    "validate_required",
]
