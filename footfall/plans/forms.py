"""Plans for decoding, validating and reconciling login form posts."""

from pyspark.sql import DataFrame, SparkSession

from footfall import operators
from footfall.defaults import LOGIN_FORM, REQUIRED_FIELDS
from footfall.jobs import form_intake
from footfall.plans import sql_parts as sql
from footfall.reports import posts
from footfall.sources import load_table, load_tables
from footfall.sources.scratch import new_scratch_path


def decode_forms(spark: SparkSession, root: str) -> DataFrame:
    """Decode each post body into typed columns."""
    decoded = operators.decode_forms(
        load_table(spark, root, "form_posts"), "body", LOGIN_FORM
    )
    return decoded.select("post_id", *LOGIN_FORM)


DECODE_FORMS_SQL = f"""
SELECT post_id, email, password, remember FROM {sql.decode_posts("form_posts")}
"""


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    """List the required fields missing from each post body."""
    validated = operators.validate_required(decode_forms(spark, root), REQUIRED_FIELDS)
    return validated.select("post_id", "missing")


VALIDATE_REQUIRED_SQL = f"""
SELECT post_id, if(email <> '', [], ['email']) || if(password <> '', [], ['password']) AS missing
FROM ({DECODE_FORMS_SQL})
"""


def validate_email(spark: SparkSession, root: str) -> DataFrame:
    """Check whether each submitted email address is well formed."""
    validated = operators.validate_email(decode_forms(spark, root), "email")
    return validated.select("post_id", "email", "email_valid")


VALIDATE_EMAIL_SQL = f"""
SELECT post_id, email,
    regexp_full_match(nullif(trim(email, {sql.WHITESPACE}), ''), '{sql.EMAIL_PATTERN}') AS email_valid
FROM ({DECODE_FORMS_SQL})
"""


def login_form_intake(spark: SparkSession, root: str) -> DataFrame:
    """Ingest form posts and read back both the accepted and the quarantined rows."""
    output_dir = new_scratch_path(spark, "form-intake")
    form_intake.ingest_posts(load_table(spark, root, "form_posts"), output_dir)
    stored_posts = form_intake.read_stored_posts(spark, output_dir)
    return stored_posts.select(
        "post_id", "email", "remember", "missing", "email_valid", "accepted"
    )


LOGIN_FORM_INTAKE_SQL = f"""
SELECT post_id, trim(p.email, {sql.WHITESPACE}) AS email, remember, missing, email_valid,
    missing = [] AND email_valid IS TRUE AS accepted
FROM {sql.DECODED_POSTS} p
JOIN (SELECT DISTINCT * FROM ({VALIDATE_REQUIRED_SQL})) USING (post_id)
JOIN (SELECT DISTINCT * FROM ({VALIDATE_EMAIL_SQL})) USING (post_id)
"""


def post_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Find mismatches between logged form submissions and captured post bodies."""
    return posts.post_reconciliation(
        *load_tables(spark, root, "requests", "form_posts")
    )


POST_RECONCILIATION_SQL = f"""
WITH submissions AS (FROM {sql.DISTINCT_REQUESTS} WHERE http_method = 'POST' AND path = '/login'),
posts AS (SELECT DISTINCT * FROM form_posts)
SELECT 'no_post' AS issue, request_id, NULL::BIGINT AS post_id, ts
FROM submissions ANTI JOIN posts USING (request_id)
UNION ALL
SELECT 'no_request', request_id, post_id, ts FROM posts ANTI JOIN submissions USING (request_id)
UNION ALL
SELECT 'shared_request', request_id, post_id, ts FROM posts SEMI JOIN submissions USING (request_id)
QUALIFY count(*) OVER (PARTITION BY request_id) > 1
"""


def email_domain_typos(spark: SparkSession, root: str) -> DataFrame:
    """Find mistyped email domains in form posts and suggest the most likely known domain."""
    return posts.email_domain_typos(*load_tables(spark, root, "form_posts", "accounts"))


EMAIL_DOMAIN_TYPOS_SQL = f"""
WITH known AS (
    SELECT split_part(address, '@', 2) AS suggestion, count(*) AS n_accounts
    FROM (SELECT {sql.address("email")} AS address FROM accounts)
    WHERE regexp_full_match(address, '[^@]*@[^@]+') GROUP BY ALL),
posted AS (
    SELECT split_part(address, '@', 2) AS domain, count(*) AS n_posts
    FROM {sql.DECODED_POSTS} WHERE regexp_full_match(address, '[^@]*@[^@]+') GROUP BY ALL)
SELECT DISTINCT ON (domain) domain, suggestion, n_posts, n_accounts
FROM posted JOIN known ON abs(length(domain) - length(suggestion)) <= 1
WHERE domain NOT IN (SELECT suggestion FROM known)
  AND true IN [left(domain, i) = left(suggestion, i) AND (domain[i + 2:] = suggestion[i + 2:]
        OR domain[i + 1:] = suggestion[i + 2:] OR domain[i + 2:] = suggestion[i + 1:])
    FOR i IN range(length(domain) + 1)]
ORDER BY n_accounts DESC, suggestion
"""
