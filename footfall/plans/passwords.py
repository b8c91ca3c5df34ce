"""Plans that apply the password policy and deny list to form posts."""

from pyspark.sql import DataFrame, SparkSession

from footfall import operators
from footfall.jobs import passwords
from footfall.plans import forms
from footfall.plans import sql_parts as sql
from footfall.sources import load_table, load_tables
from footfall.sources.scratch import new_scratch_path


def flag_too_short(spark: SparkSession, root: str) -> DataFrame:
    """Flag submitted passwords that are shorter than eight characters."""
    flagged = operators.flag_too_short(forms.decode_forms(spark, root), "password")
    return flagged.select("post_id", "too_short")


FLAG_TOO_SHORT_SQL = f"""
SELECT post_id, length(password) < 8 AS too_short FROM ({forms.DECODE_FORMS_SQL})
"""


def flag_all_digits(spark: SparkSession, root: str) -> DataFrame:
    """Flag submitted passwords that contain only digits."""
    flagged = operators.flag_all_digits(forms.decode_forms(spark, root), "password")
    return flagged.select("post_id", "all_digits")


FLAG_ALL_DIGITS_SQL = f"""
SELECT post_id, regexp_full_match(password, '[0-9]+') AS all_digits FROM ({forms.DECODE_FORMS_SQL})
"""


def flag_similar(spark: SparkSession, root: str) -> DataFrame:
    """Flag submitted passwords that are too similar to the email address in the same post."""
    flagged = operators.flag_similar(
        forms.decode_forms(spark, root), "password", ["email"]
    )
    return flagged.select("post_id", "too_similar")


FLAG_SIMILAR_SQL = f"""
SELECT post_id, {sql.is_similar_to_any("password", "[email]")} AS too_similar
FROM ({forms.DECODE_FORMS_SQL})
"""


def flag_common(spark: SparkSession, root: str) -> DataFrame:
    """Flag submitted passwords that are on the deny list."""
    deny_list = load_table(spark, root, "common_values")
    flagged = operators.flag_common(
        forms.decode_forms(spark, root), "password", deny_list
    )
    return flagged.select("post_id", "is_common")


FLAG_COMMON_SQL = f"""
SELECT post_id, {sql.is_common("password")} AS is_common FROM ({forms.DECODE_FORMS_SQL})
"""


def password_policy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check each submitted password against all four password policy rules."""
    tables = load_tables(spark, root, "form_posts", "accounts", "common_values")
    return passwords.audit_passwords(*tables, new_scratch_path(spark, "password-audit"))


PASSWORD_POLICY_AUDIT_SQL = f"""
WITH owners AS (
    SELECT {sql.address("email")} AS address,
        flatten(list([username, first_name, last_name])) AS names
    FROM accounts GROUP BY ALL)
SELECT *, NOT (too_short OR all_digits OR is_common OR too_similar) AS passes
FROM (
    SELECT post_id, length(password) < 8 AS too_short,
        regexp_full_match(password, '[0-9]+') AS all_digits,
        {sql.is_common("password")} AS is_common,
        {sql.is_similar_to_any("password", "list_append(names, email)")} AS too_similar
    FROM {sql.DECODED_POSTS} LEFT JOIN owners USING (address))
"""


def deny_list_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Add passwords used by many distinct users to a stored deny list and return the additions."""
    tables = load_tables(spark, root, "form_posts", "common_values")
    return passwords.extend_deny_list(*tables, new_scratch_path(spark, "deny-list"))


DENY_LIST_CANDIDATES_SQL = f"""
SELECT typed AS word, count(DISTINCT address) AS n_addresses, count(*) AS n_posts
FROM (SELECT address, lower(trim(password, ' ')) AS typed FROM {sql.DECODED_POSTS})
WHERE address IS NOT NULL AND typed <> '' AND NOT {sql.is_common("typed")}
GROUP BY typed HAVING n_addresses >= 3
"""


def approx_deny_list_screen(spark: SparkSession, root: str) -> DataFrame:
    """Screen each submitted password against a stored Bloom filter of the deny list."""
    filter_dir = new_scratch_path(spark, "deny-list-filter")
    passwords.write_deny_list_filter(
        load_table(spark, root, "common_values"), filter_dir
    )
    return passwords.screen_passwords(load_table(spark, root, "form_posts"), filter_dir)
