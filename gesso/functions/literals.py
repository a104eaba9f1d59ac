"""Format Python values as Spark SQL literals."""


def sql_string(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    escaped = "".join(f"\\u{ord(c):04x}" if c in "\\'$" else c for c in text)
    return f"'{escaped}'"
