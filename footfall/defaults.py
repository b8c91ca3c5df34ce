"""Site-specific settings, used as default arguments by the operators."""

from datetime import timedelta

STATIC_URL = "/static/"
ADMIN_URL = "/admin/"
LOGIN_URL = "/login"

# Login form schema: field types and required fields.
LOGIN_FORM = {"email": "text", "password": "text", "remember": "checkbox"}
REQUIRED_FIELDS = ("email", "password")

# Password policy: minimum length, and the rejection threshold for similarity to user attributes.
MIN_PASSWORD_LENGTH = 8
MAX_SIMILARITY_PERCENT = 70

# Inactivity longer than SESSION_GAP ends a session. A login expires after LOGIN_LIFETIME.
SESSION_GAP = timedelta(minutes=30)
LOGIN_LIFETIME = timedelta(days=14)
