"""Column expressions that parse combined-format access-log lines.

Everything here returns a Column built from Spark's own functions, so a
parse runs inside whole-stage code generation with no Python on executors.
Java regexes use (?U) where a pattern must treat Unicode digits and white
space the way the log format's definition does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One combined-format line: address, ident, user, [time], "request", status,
# bytes, "referer", "agent", optional "extra".  Leading and trailing white
# space is allowed around the fields; quoted fields hold no double quote.
LINE_PATTERN = (
    r'(?U)^\s*(\S+)\s+(\S+)\s+(\S+)\s+\[([^\]]+)\]\s+"([^"]*)"\s+([0-9]{3})\s+(\S+)\s+'
    r'"([^"]*)"\s+"([^"]*)"(?:\s+"([^"]*)")?\s*$'
)
LINE_GROUPS = {
    "src_ip": 1,
    "time_token": 4,
    "request": 5,
    "status": 6,
    "bytes": 7,
    "referer": 8,
    "user_agent": 9,
}

# The text inside the first [...] pair of a line, as used for routing.
TIME_TOKEN_PATTERN = r"\[([^\]]+)\]"

# A readable time token: dd/Mon/yyyy:HH:mm:ss +hhmm.  The calendar check is
# left to try_to_timestamp, which rejects impossible dates and times.
TIME_SHAPE_PATTERN = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# A request line: upper-case method, a target without spaces, and an
# optional protocol of the form HTTP/<digit><any char><digit>.
REQUEST_PATTERN = r"(?U)^\s*([A-Z]+)\s+(\S+)(?:\s+(HTTP/\d.\d))?\s*$"

BYTES_PATTERN = r"^[0-9]+$"

# Messages written for the two authored parse failures.
BAD_LINE_MESSAGE = "Log line does not match expected combined-log pattern."
BAD_REQUEST_PREFIX = "Invalid request line: "

# Lower-cased paths that are robots or sitemap fetches.
ROBOTS_PATHS = ("/robots.txt", "/sitemap.xml")

# Asset classification, first match wins, on the lower-cased path.
API_PREFIXES = ("/api/",)
IMAGE_PREFIXES = ("/image/", "/images/", "/img/")
ASSET_PREFIXES = ("/static/", "/assets/", "/fonts/")
IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png", ".gif", ".webp", ".svg", ".bmp", ".ico")
SCRIPT_SUFFIXES = (".js",)
STYLE_SUFFIXES = (".css",)
FONT_SUFFIXES = (".woff", ".woff2", ".ttf", ".otf", ".eot")
ASSET_TYPES = ("image", "asset", "js", "css", "font")

# A path segment that is an identifier: all decimal digits (any script) or
# at least eight hex characters, bounded by '/' or the ends of the string.
ID_SEGMENT_PATTERN = r"(?U)(?<![^/])(?:\d+|[0-9a-fA-F]{8,})(?![^/])"


# Joins the captured groups of one match; lines that contain it take the
# slower per-group path, so the result never depends on the text.
GROUP_SEPARATOR = "\u0001"


def with_groups(
    df: DataFrame, text: str, pattern: str, groups: dict[str, int], matched: str
) -> DataFrame:
    """Match `pattern` once per row and add one column per named group.

    regexp_extract runs the whole match again for every group; rewriting the
    matched text into its groups joined by a separator and splitting that
    costs one match for all of them.  The split array is its own column so
    that it is computed once, not once per group.  `pattern` must match the
    whole text.  Text that contains the separator falls back to one
    regexp_extract per group.  A group that did not take part gives ''.
    `matched` names the boolean column that says whether the text matched.
    """
    names = list(groups)
    template = GROUP_SEPARATOR.join(f"${groups[n]}" for n in names)
    col = F.col(text)
    staged = df.select(
        "*",
        F.split(F.regexp_replace(col, pattern, template), GROUP_SEPARATOR, -1).alias("_parts"),
        (~col.contains(GROUP_SEPARATOR)).alias("_plain"),
    )
    parts, plain = F.col("_parts"), F.col("_plain")
    return staged.select(
        *df.columns,
        F.when(plain, F.size(parts) == len(names)).otherwise(col.rlike(pattern)).alias(matched),
        *[
            F.when(plain, F.coalesce(F.get(parts, i), F.lit("")))
            .otherwise(F.regexp_extract(col, pattern, groups[n]))
            .alias(n)
            for i, n in enumerate(names)
        ],
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def line_fingerprint(raw_line: Column) -> Column:
    """SHA-256 hex of the untrimmed UTF-8 line."""
    return F.sha2(raw_line, 256)


def packed(digest: Column) -> Column:
    """A SHA-256 hex text in half its size, for shuffles; any other text is kept as it is."""
    raw = F.unhex(digest)
    fits = (F.length(digest) == 64) & F.lower(F.hex(raw)).eqNullSafe(digest)
    return F.struct(F.when(fits, raw).alias("raw"), F.when(~fits, digest).alias("text"))


def unpacked(value: Column) -> Column:
    """The text that `packed` was given."""
    return F.coalesce(F.lower(F.hex(value["raw"])), value["text"])


def time_token(raw_line: Column) -> Column:
    """Text inside the first [...] pair, '' when there is none."""
    return F.regexp_extract(raw_line, TIME_TOKEN_PATTERN, 1)


def parse_log_time(token: Column) -> Column:
    """The instant named by a dd/MMM/yyyy:HH:mm:ss +hhmm token, NULL if unreadable."""
    return F.when(
        token.rlike(TIME_SHAPE_PATTERN),
        F.try_to_timestamp(token, F.lit(TIME_FORMAT)),
    )


def parse_bytes(raw: Column) -> Column:
    """Byte count: NULL for '-', the number for digits; unreadable gives NULL too."""
    return F.when(raw == "-", F.lit(None).cast("bigint")).otherwise(
        F.when(raw.rlike(BYTES_PATTERN), raw.try_cast("bigint"))
    )


def bytes_ok(raw: Column) -> Column:
    return (raw == "-") | (raw.rlike(BYTES_PATTERN) & raw.try_cast("bigint").isNotNull())


def dash_to_null(value: Column) -> Column:
    """Only an exact '-' means absent; an empty string stays."""
    return F.when(value != "-", value)


# Schemes whose last path segment may carry ';' parameters.
PARAMETER_SCHEMES = (
    "ftp", "hdl", "prospero", "http", "imap", "https", "shttp", "rtsp", "rtsps", "rtspu", "sip", "sips", "mms", "sftp", "tel",
)


def with_split_target(df: DataFrame, target: str, prefix: str = "") -> DataFrame:
    """Add path, query_string and target_ok columns for a request target.

    Follows a standard URL parser: the fragment goes from the first '#', the
    query is the text after the first remaining '?', a leading scheme and
    then a leading //authority are removed, and ';' parameters of the last
    path segment are dropped unless the scheme has none; an empty path is '/'.  An unbalanced '[' or
    ']' in the authority makes the target unusable (NULL path and query).
    Intermediate values get their own projection so each is computed once.
    """
    t = F.col(target)
    no_fragment = F.substring_index(t, "#", 1)
    step = df.select(
        "*",
        no_fragment.alias("_nf"),
        F.instr(no_fragment, "?").alias("_qpos"),
    )
    step = step.select(
        "*",
        F.regexp_replace(
            F.substring_index(F.col("_nf"), "?", 1), r"^[A-Za-z][A-Za-z0-9+.\-]*:", ""
        ).alias("_ns"),
    )
    ns = F.col("_ns")
    has_authority = ns.startswith("//")
    authority = F.regexp_extract(ns, r"^//([^/]*)", 1)
    rest = F.when(has_authority, F.regexp_replace(ns, r"^//[^/]*", "")).otherwise(ns)
    has_parameters = (F.col("_ns") == F.substring_index("_nf", "?", 1)) | F.col("_nf").rlike(
        "(?i)^(" + "|".join(PARAMETER_SCHEMES) + "):"
    )
    step = step.select(
        "*",
        (~has_authority | (authority.contains("[") == authority.contains("]"))).alias("_ok"),
        F.when(rest.contains(";") & has_parameters, F.regexp_replace(rest, r";[^/]*$", ""))
        .otherwise(rest).alias("_np"),
    )
    ok, np_, qpos = F.col("_ok"), F.col("_np"), F.col("_qpos")
    query = F.when(qpos > 0, F.substring(F.col("_nf"), qpos + 1, F.length(F.col("_nf"))))
    return step.select(
        *df.columns,
        F.when(ok, F.when(np_ == "", F.lit("/")).otherwise(np_)).alias(prefix + "path"),
        F.when(ok & (query != ""), query).alias(prefix + "query_string"),
        ok.alias(prefix + "target_ok"),
    )


def target_ok(target: Column) -> Column:
    """False when the target's //authority has an unbalanced '[' or ']'."""
    no_fragment = F.substring_index(target, "#", 1)
    before_query = F.substring_index(no_fragment, "?", 1)
    authority = F.regexp_extract(
        before_query, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/]*)", 1
    )
    return authority.contains("[") == authority.contains("]")


def with_path_template(
    df: DataFrame, path: str, families: tuple[tuple[str, str], ...], out: str = "path_template"
) -> DataFrame:
    """Add the template of a path: identifier segments become {id}, families collapse.

    Leading and trailing slashes are stripped ('/' when nothing is left),
    empty inner segments are kept, and matching is case-sensitive.
    """
    stripped = F.regexp_replace(F.col(path), r"^/+|/+$", "")
    generic = F.when(stripped == "", F.lit("/")).otherwise(
        F.concat(F.lit("/"), F.regexp_replace(stripped, ID_SEGMENT_PATTERN, "{id}"))
    )
    step = df.select("*", generic.alias("_generic"))
    g = F.col("_generic")
    result = g
    for prefix, placeholder in reversed(families):
        result = F.when(g.startswith(prefix), F.lit(prefix + placeholder)).otherwise(result)
    return step.select(*df.columns, result.alias(out))


def _any(col: Column, values: tuple[str, ...], how: str) -> Column:
    cond = F.lit(False)
    for v in values:
        if how == "prefix":
            cond = cond | col.startswith(v)
        else:
            cond = cond | col.endswith(v)
    return cond


def asset_type(path: Column) -> Column:
    """One of special, api, image, asset, js, css, font or html.

    Expects the path already lower-cased, so the case of a path never
    changes its class.
    """
    low = path
    return (
        F.when(low.isin(*ROBOTS_PATHS), F.lit("special"))
        .when(_any(low, API_PREFIXES, "prefix"), F.lit("api"))
        .when(_any(low, IMAGE_PREFIXES, "prefix"), F.lit("image"))
        .when(_any(low, ASSET_PREFIXES, "prefix"), F.lit("asset"))
        .when(_any(low, IMAGE_SUFFIXES, "suffix"), F.lit("image"))
        .when(_any(low, SCRIPT_SUFFIXES, "suffix"), F.lit("js"))
        .when(_any(low, STYLE_SUFFIXES, "suffix"), F.lit("css"))
        .when(_any(low, FONT_SUFFIXES, "suffix"), F.lit("font"))
        .otherwise(F.lit("html"))
    )


def with_asset_class(df: DataFrame, path: str) -> DataFrame:
    """Add asset_type, is_asset and is_robots_request for a path column."""
    step = df.select("*", F.lower(F.col(path)).alias("_low"))
    kind = step.select("*", asset_type(F.col("_low")).alias("asset_type"))
    return kind.select(
        *df.columns,
        is_asset_type(F.col("asset_type")).alias("is_asset"),
        "asset_type",
        (F.col("asset_type") == "special").alias("is_robots_request"),
    )


def is_asset_type(kind: Column) -> Column:
    return kind.isin(*ASSET_TYPES)
