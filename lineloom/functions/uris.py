"""Parse URIs and strip credentials from them.

Paths in execution logs contain spaces and other characters that strict URI parsers reject, so
components are extracted by regex. Nothing is decoded, and a missing component is an empty string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    ColumnOrName,
    as_column,
    concat_ws_strict,
    null_if_empty,
)

SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"

# (pattern, replacement) pairs for credentials in JDBC URLs, applied in order:
# user/password@, user:password@, and user or password properties.
JDBC_CREDENTIALS = (
    (r"[A-Za-z0-9_%]+//?[A-Za-z0-9_%]*@", "@"),
    (r"([/|,])[A-Za-z0-9_%]+:?[A-Za-z0-9_%]*@", "$1"),
    (r"(?i)(?<=[?,;&:)=])\(?(?:user|username|password)=[^;&,)]+(?:[;&)]|$)", ""),
)

# A connection parameter is secret if its key contains one of these and is not in NON_SECRET_KEYS.
SECRET_KEY_PARTS = ("aws_access_key_id", "aws_secret_access_key", "extra__snowflake__")
NON_SECRET_KEYS = (
    "extra__snowflake__warehouse",
    "extra__snowflake__account",
    "extra__snowflake__database",
)

_URI_COMPONENTS = ("scheme", "host", "port", "path", "query", "fragment")
_URI = (
    rf"(?s)\A(?:({SCHEME}):)?(?://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)([^/?#]*))?"
    r"([^?#]*)(?:\?([^#]*))?(.*)"
)


def uri_component(uri: ColumnOrName, name: str) -> Column:
    """Extract the scheme, host, port (including `:`), path, query or fragment (including `#`)."""
    component = F.regexp_extract(uri, _URI, _URI_COMPONENTS.index(name) + 1)
    return F.lower(component) if name in ("scheme", "host") else component


def has_scheme_prefix(text: ColumnOrName) -> Column:
    """Check whether a string starts with `scheme://`."""
    return as_column(text).rlike(rf"\A{SCHEME}://")


def host_and_port(uri: ColumnOrName) -> Column:
    """Return the URI authority without user info."""
    return F.concat(uri_component(uri, "host"), uri_component(uri, "port"))


def extract_database(uri: ColumnOrName) -> Column:
    """Return the path of a connection URI without its leading slash."""
    return F.regexp_replace(uri_component(uri, "path"), r"\A/", "")


def strip_trailing_slashes(path: ColumnOrName) -> Column:
    """Strip trailing slashes from a path; the root path becomes an empty string."""
    return F.rtrim(as_column(path), F.lit("/"))


def base_url(uri: ColumnOrName) -> Column:
    """Return only the scheme, host and path of a URL."""
    return F.concat(
        uri_component(uri, "scheme"),
        F.lit("://"),
        uri_component(uri, "host"),
        uri_component(uri, "path"),
    )


def clean_jdbc_url(url: ColumnOrName) -> Column:
    """Strip the `jdbc:` prefix and credentials from a JDBC URL; return null for non-JDBC URLs."""
    url = as_column(url)
    cleaned_url = F.when(
        url.startswith("jdbc:"), F.substr(url, F.lit(len("jdbc:") + 1))
    )
    for pattern, replacement in JDBC_CREDENTIALS:
        cleaned_url = F.regexp_replace(cleaned_url, pattern, replacement)
    return cleaned_url


def clean_connection_uri(uri: ColumnOrName) -> Column:
    """Strip user info and secret or empty parameters from a connection URI; return null if it is not a URI."""

    def should_keep(parameter: Column) -> Column:
        key = F.substring_index(parameter, "=", 1)
        is_secret = key.rlike("|".join(SECRET_KEY_PARTS)) & ~key.isin(*NON_SECRET_KEYS)
        return (F.length(parameter) > F.length(key) + 1) & ~is_secret

    query = F.array_join(
        F.filter(F.split(uri_component(uri, "query"), "&"), should_keep), "&"
    )
    base_uri = F.concat(
        F.regexp_replace(uri_component(uri, "scheme"), r"\Apostgresql\z", "postgres"),
        F.lit("://"),
        host_and_port(uri),
        uri_component(uri, "path"),
    )
    cleaned_uri = F.concat(
        F.concat_ws("?", base_uri, null_if_empty(query)), uri_component(uri, "fragment")
    )
    return F.when(has_scheme_prefix(uri), cleaned_uri)


def https_repository(repo_url: ColumnOrName) -> Column:
    """Convert a `git@host:path` or `https://` git remote to its web URL; return null for other formats."""
    url = F.regexp_replace(repo_url, r"\Agit@([^:]*):", "git@$1/")
    url = F.regexp_replace(url, r"\Agit@", "https://")
    return F.when(url.startswith("https://"), F.regexp_replace(url, r"\.git\z", ""))


def source_file_url(
    repo_url: ColumnOrName, commit: ColumnOrName, path: ColumnOrName
) -> Column:
    """Build the web URL of a file at a given commit; return null if any component is missing."""
    return concat_ws_strict(
        "/",
        https_repository(repo_url),
        F.lit("blob"),
        null_if_empty(commit),
        null_if_empty(path),
    )
