"""Declared schemas of the site's tables. All timestamps are in UTC, except ``local_ts``."""

SCHEMAS = {
    "requests": """
        request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, client_id bigint, ip string,
        http_method string, host string, path string, query_string string, status int,
        bytes_sent bigint, duration_ms int, referrer string, user_agent string,
        local_ts timestamp_ntz, tz string""",
    "access_lines": "line_id bigint, node string, raw_line string",
    "form_posts": """
        post_id bigint, request_id bigint, ts timestamp_ntz, client_id bigint, body string""",
    "logins": """
        login_id bigint, ts timestamp_ntz, client_id bigint, account_id bigint, succeeded boolean,
        post_id bigint""",
    "accounts": """
        account_id bigint, username string, first_name string, last_name string, email string,
        is_staff boolean, is_active boolean, date_joined timestamp_ntz, last_login timestamp_ntz""",
    "account_edits": """
        edit_id bigint, account_id bigint, edited_at timestamp_ntz, op string, username string,
        email string, is_staff boolean, is_active boolean""",
    "site_pages": """
        page_id bigint, url string, fetched_at timestamp_ntz, status int, redirect_to string,
        html string""",
    "bot_labels": "client_id bigint, is_bot boolean, holdout boolean",
    "takeover_labels": "login_id bigint, is_takeover boolean",
    "routes": "priority bigint, kind string, pattern string, handler string, template string",
    "allowed_hosts": "pattern string",
    "common_values": "word string",
    "static_files": "file_path string, app string, size_bytes bigint",
}

# The primary key of each table that records user activity.
LINKED_TABLE_KEYS = {
    "accounts": "account_id",
    "account_edits": "edit_id",
    "logins": "login_id",
    "form_posts": "post_id",
    "requests": "request_id",
}

# Maps each (table, foreign key column) pair to the table it references.
FOREIGN_KEYS = {
    ("form_posts", "request_id"): "requests",
    ("logins", "post_id"): "form_posts",
    ("logins", "account_id"): "accounts",
}
