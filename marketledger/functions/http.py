"""Column expressions for the HTTP status codes and error bodies of API responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketledger.functions.json_values import field, is_object_text, json_type
from marketledger.functions.numbers import or_zero
from marketledger.functions.text import preview, strip

# Status codes for retryable failures and for authorisation failures.
RETRYABLE_STATUSES = (429, 503, 504)
DENIED_STATUSES = (401, 403)

# Maximum length of the body excerpt used when a response has no recognised error field.
MAX_BODY_EXCERPT_LENGTH = 500


def is_success(status: Column | str) -> Column:
    """Check whether the status is 2xx. A null status counts as a failure."""
    return or_zero(status).between(200, 299)


def is_retryable(status: Column | str) -> Column:
    """Check whether the status indicates throttling or a transient outage."""
    return or_zero(status).isin(*RETRYABLE_STATUSES)


def is_denied(status: Column | str) -> Column:
    """Check whether the status indicates an authorisation failure."""
    return or_zero(status).isin(*DENIED_STATUSES)


def error_message(status: Column | str, body: Column | str) -> Column:
    """Format a failed response as ``HTTP <status>: <detail>``.

    The detail is the first entry of ``errors``, falling back to ``message``, ``error`` and then
    the start of the body. ``get_json_object`` preserves the key order of nested values.
    """

    def get_value(path: str) -> Column:
        return F.get_json_object(body, f"$.{path}")

    def get_non_empty(path: str) -> Column:
        return F.nullif(get_value(path), F.lit(""))

    entry = field(F.try_parse_json(body), "$.errors[0]")
    entry_json = F.when(json_type(entry) == "string", F.to_json(entry)).otherwise(
        get_value("errors[0]")
    )
    first_error = F.concat(
        F.coalesce(F.concat(get_non_empty("errors[0].code"), F.lit(" - ")), F.lit("")),
        F.coalesce(
            get_non_empty("errors[0].message"),
            get_non_empty("errors[0].details"),
            entry_json,
        ),
    )
    parsed_error = F.coalesce(first_error, get_value("message"), get_value("error"))
    detail = F.coalesce(
        F.when(is_object_text(body), parsed_error),
        F.when(strip(body) != "", preview(body, MAX_BODY_EXCERPT_LENGTH)),
        F.lit("(empty response)"),
    )
    return F.concat(F.lit("HTTP "), or_zero(status).cast("string"), F.lit(": "), detail)
