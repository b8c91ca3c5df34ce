"""Extract links, forms and attributes from HTML.

These functions use regexes rather than a DOM parser, so they tolerate truncated pages but also
match inside HTML comments. Every pattern runs in linear time in the page size.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ASCII_SPACE

_SPACE = f"[{ASCII_SPACE}]"
_NAME_END = f"(?=[{ASCII_SPACE}=/>])"


def extract_link_attributes(html: Column) -> Column:
    """Extract every ``href="..."`` and ``src="..."`` in order, including the name and quotes."""
    return F.regexp_extract_all(html, F.lit(f'(?i){_SPACE}((?:href|src)="[^"]*+")'), 1)


def strip_html_comments(html: Column) -> Column:
    """Remove comments from ``html``. An unclosed comment extends to the end of the page."""
    return F.regexp_replace(html, r"(?s)<!--.*?(?:-->|\z)", "")


def extract_asset_markup(html: Column) -> Column:
    """Extract the markup that loads assets: ``<link>`` tags and ``src`` attributes."""
    pattern = f'(?i)<link{_SPACE}(?:"[^"]*+"|[^>])*+|{_SPACE}src="[^"]*+"'
    return F.array_join(
        F.regexp_extract_all(strip_html_comments(html), F.lit(pattern), 0), " "
    )


def extract_forms(html: Column) -> Column:
    """Extract every closed form, from its opening tag up to but excluding ``</form>``."""
    up_to_last_close = F.regexp_extract(html, r"(?is)\A.*</form>", 0)
    # An unclosed opening tag consumes the remaining input so that later tags don't rescan it.
    form_pattern = f"(?is)(<form{_NAME_END}[^>]*+>.*?)</form>|<form{_NAME_END}.*+"
    return F.array_remove(
        F.regexp_extract_all(up_to_last_close, F.lit(form_pattern), 1), ""
    )


def extract_opening_tag(element: Column) -> Column:
    """Return ``element`` up to and including its first ``>``."""
    return F.left(element, F.instr(element, ">"))


def extract_input_tags(form: Column) -> Column:
    """Extract the ``<input>`` tags after the opening tag of a form from :func:`extract_forms`."""
    content = F.substr(form, F.instr(form, ">") + 1)
    input_pattern = f"(?is)(<input{_NAME_END}[^>]*+>)|<input{_NAME_END}.*+"
    return F.array_remove(F.regexp_extract_all(content, F.lit(input_pattern), 1), "")


def attribute(tag: Column, name: str) -> Column:
    """Extract the first attribute called ``name``, including its double-quoted value if present.

    Returns null if there is no match. Text inside double quotes is skipped.
    """
    pattern = f'(?i)"[^"]*+"?|{_SPACE}({re.escape(name)}{_NAME_END}(?:="[^"]*+")?)'
    return F.get(F.array_remove(F.regexp_extract_all(tag, F.lit(pattern), 1), ""), 0)


def extract_quoted_value(attribute_text: Column) -> Column:
    """Extract an attribute's double-quoted value; null if it has none."""
    return F.get(F.split(attribute_text, '"'), 1)
