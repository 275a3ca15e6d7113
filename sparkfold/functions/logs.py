"""Web-server log line parsing as column expressions.

Two parsers exist because log feeds are dirty in two different ways:

* the lenient parser matches every field on its own, so a damaged line still
  yields whatever fields it has and no line is ever dropped;
* the strict parser accepts only complete combined-format lines and marks
  everything else, which is what a URL report wants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient field patterns; each field is the first match of its own pattern.
HOST_PATTERN = r"^(\S+\.[\S+\.]+\S+)\s"
TIME_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]"
REQUEST_PATTERN = r'"(\S+)\s(\S+)\s*(\S*)"'
# Three digits between spaces, and the token right after them, which may be missing.
STATUS_SIZE_PATTERN = r"\s(\d{3})\s(\S*)"

# Time layout of the bracketed log time, offset included.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Strict combined-format line: optional IPv4, client, user, [time],
# "request", status, bytes, "referer", "agent".
COMBINED_PATTERN = (r'^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) '
                    r'"(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z')
COMBINED_FIELDS = ["ip", "client", "user", "time", "request", "status", "bytes",
                   "referer", "agent"]
UNPARSED_URL = "[error]"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_fields(line: Column | str) -> dict[str, Column]:
    """Named columns of the lenient parse: a miss is '' for text, NULL for numbers."""
    v = _as_col(line)
    status_text = F.regexp_extract(v, STATUS_SIZE_PATTERN, 1)
    size_text = F.regexp_extract(v, STATUS_SIZE_PATTERN, 2)
    return {
        "host": F.regexp_extract(v, HOST_PATTERN, 1),
        "time": F.regexp_extract(v, TIME_PATTERN, 1),
        "method": F.regexp_extract(v, REQUEST_PATTERN, 1),
        "endpoint": F.regexp_extract(v, REQUEST_PATTERN, 2),
        "protocol": F.regexp_extract(v, REQUEST_PATTERN, 3),
        "status": F.nullif(status_text, F.lit("")).try_cast("int"),
        "content_size": F.when(size_text.rlike(r"^\d+$"),
                               size_text.try_cast("bigint")),
    }


def log_time_to_timestamp(time_text: Column | str) -> Column:
    """The bracketed log time (with its UTC offset) as an instant; NULL if unusable."""
    return F.try_to_timestamp(_as_col(time_text), F.lit(LOG_TIME_FORMAT))


# Separator for packing the nine groups of one strict match into one string.
_PACK_SEP = "\u0001"


def combined_match(line: Column | str) -> Column:
    """The nine groups of a strict match packed into one string; NULL if the line misses.

    One regular-expression test and one replacement per line, instead of one
    evaluation per field.
    """
    v = _as_col(line)
    packed = F.regexp_replace(v, COMBINED_PATTERN,
                              _PACK_SEP.join(f"${i}" for i in range(1, len(COMBINED_FIELDS) + 1)))
    return F.when(v.rlike(COMBINED_PATTERN), packed)


def combined_fields_from_match(line: Column | str, match: Column | str) -> dict[str, Column]:
    """Named columns from :func:`combined_match`; all NULL unless the whole line matched.

    Should a field itself hold the packing separator, that field is taken
    with its own extraction instead, so the result is always exact.
    """
    v = _as_col(line)
    m = _as_col(match)
    parts = F.split(m, _PACK_SEP, -1)
    exact = F.size(parts) == len(COMBINED_FIELDS)
    out: dict[str, Column] = {}
    for i, name in enumerate(COMBINED_FIELDS, start=1):
        group = F.when(exact, F.get(parts, i - 1)).otherwise(F.regexp_extract(v, COMBINED_PATTERN, i))
        if name == "ip":
            group = F.nullif(group, F.lit(""))
        if name == "status":
            group = group.cast("int")
        out[name] = F.when(m.isNotNull(), group)
    out["url"] = request_url(out["request"])
    return out


def request_url(request: Column | str) -> Column:
    """The middle token of a three-token request, else '[error]'."""
    parts = F.split(_as_col(request), " ", -1)
    return F.when(F.size(parts) == 3, F.get(parts, 1)).otherwise(F.lit(UNPARSED_URL))
