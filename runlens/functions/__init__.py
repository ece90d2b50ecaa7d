"""Column expressions. Every function takes and returns ``pyspark.sql.Column``."""

from runlens.functions.text import (
    EMPTY_CLIENT_TOKENS,
    WHITESPACE_CLASS,
    classify_client,
    clean_tax_id,
    clean_text,
    email_username,
    fold_accents,
    is_placeholder_id,
    match_key,
    parse_yes_no,
    strip_text,
)
