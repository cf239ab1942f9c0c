"""Raw log lines to typed event tables, with column expressions only.

Each feed has a fixed layout. A line becomes one typed row or, when
malformed, either no row (`on_malformed="drop"`) or a job failure naming the
line (`on_malformed="fail"`). The same functions work on batch and streaming
DataFrames because they are plain projections and filters. Lines come with a
line_id, or without one when they are read from text files or a topic; the
column source is needed only where several feeds are mixed.

Comma feeds: the value is split at every ',' (trailing empty fields kept) and
each field is stripped of spaces, tabs, CR and LF. Integers must be an
optional sign and digits that fit the column type; times are whole Unix
seconds read as UTC. Fields past the last named one are ignored.

Access log: the trimmed line is split at every single space; token 3 must be
a real date-time written exactly dd/MM/yyyy:HH:mm:ss (read as UTC).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import epoch_seconds_to_ts, strict_integer, trim_edges


@dataclass(frozen=True)
class Field:
    name: str
    position: int  # counted from 1
    kind: str  # "bigint", "int", "string" or "seconds"


# Layout of each comma-separated feed: output columns by field position.
BEHAVIOR_FIELDS = (
    Field("user_id", 1, "bigint"), Field("item_id", 2, "bigint"),
    Field("category_id", 3, "int"), Field("behavior", 4, "string"), Field("ts", 5, "seconds"),
)
LOGIN_FIELDS = (
    Field("user_id", 1, "bigint"), Field("ip", 2, "string"),
    Field("event_type", 3, "string"), Field("ts", 4, "seconds"),
)
ORDER_FIELDS = (
    Field("order_id", 1, "bigint"), Field("event_type", 2, "string"),
    Field("tx_id", 3, "string"), Field("ts", 4, "seconds"),
)
RECEIPT_FIELDS = (
    Field("tx_id", 1, "string"), Field("pay_channel", 2, "string"), Field("ts", 3, "seconds"),
)

FEEDS = {
    "behavior": BEHAVIOR_FIELDS,
    "login": LOGIN_FIELDS,
    "order": ORDER_FIELDS,
    "receipt": RECEIPT_FIELDS,
}

# Layout of the access log: token index (from 0) of each output column.
ACCESS_LOG_TOKENS = {"ip": 0, "user_id": 1, "ts": 3, "method": 5, "url": 6}
ACCESS_LOG_MIN_TOKENS = 7
ACCESS_LOG_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _guard(df: DataFrame, malformed: Column, on_malformed: str, what: str) -> DataFrame:
    if on_malformed == "drop":
        return df.where(~malformed)
    if on_malformed == "fail":
        where = F.concat(F.lit(", line_id="), F.col("line_id").cast("string")) if "line_id" in df.columns else F.lit("")
        message = F.concat(F.lit(f"malformed {what} line"), where)
        return df.where(F.when(malformed, F.raise_error(message)).otherwise(F.lit(True)))
    raise ValueError("on_malformed must be 'drop' or 'fail'")


def _typed(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "seconds":
        return epoch_seconds_to_ts(strict_integer(raw, "bigint"))
    return strict_integer(raw, kind)


def parse_comma_feed(lines: DataFrame, fields: tuple[Field, ...], on_malformed: str = "drop",
                     what: str = "feed") -> DataFrame:
    """Parse `value` of (value, ...) rows by a comma layout; a column line_id is kept."""
    name = [c for c in lines.columns if c == "line_id"]
    parts = F.transform(F.split(F.col("value"), ",", -1), trim_edges)
    min_fields = max(f.position for f in fields)
    typed = [_typed(F.get(F.col("_f"), f.position - 1), f.kind).alias(f.name) for f in fields]
    parsed = lines.select(*name, parts.alias("_f")).select(
        *name, F.size("_f").alias("_n"), *typed)
    required = [F.col(f.name).isNull() for f in fields if f.kind != "string"]
    malformed = F.col("_n") < min_fields
    for missing in required:
        malformed = malformed | missing
    return _guard(parsed, malformed, on_malformed, what).select(
        *name, *[f.name for f in fields])


def _fault() -> Column:
    """Why no parser below returns a line with fields `_f`; null for good lines."""
    reason = F.lit("unknown source")
    for source, fields in FEEDS.items():
        numbers = [_typed(F.get(F.col("_f"), f.position - 1), f.kind).isNull() for f in fields if f.kind != "string"]
        fault = (F.when(F.size("_f") < max(f.position for f in fields), F.lit("too few fields"))
                 .when(F.greatest(*numbers) if len(numbers) > 1 else numbers[0], F.lit("bad number")))
        reason = F.when(F.col("source") == F.lit(source), fault).otherwise(reason)
    return reason


def feed_rejects(lines: DataFrame) -> DataFrame:
    """(line_id, source, value) lines that no parser below returns, unchanged, with the reason:
    'unknown source', 'too few fields' or 'bad number'."""
    parts = F.transform(F.split(F.col("value"), ",", -1), trim_edges)
    return (lines.withColumn("_f", parts).withColumn("reason", _fault()).where(F.col("reason").isNotNull())
            .select("line_id", "source", "value", "reason"))


def feed_times(lines: DataFrame) -> DataFrame:
    """line_id, source, ts of every line that a parser below returns, all feeds in one pass."""
    parts = F.transform(F.split(F.col("value"), ",", -1), trim_edges)
    position = F.coalesce(*[F.when(F.col("source") == F.lit(source), F.lit(f.position - 1))
                            for source, fields in FEEDS.items() for f in fields if f.name == "ts"])
    return (lines.withColumn("_f", parts).where(_fault().isNull())
            .select("line_id", "source", _typed(F.get(F.col("_f"), position), "seconds").alias("ts")))


def lines_of(lines: DataFrame, source: str) -> DataFrame:
    """Rows of one feed, by exact source name; all rows when there is no column source."""
    return lines.where(F.col("source") == F.lit(source)) if "source" in lines.columns else lines


def parse_behavior(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """(line_id, source, value) -> line_id, user_id, item_id, category_id, behavior, ts."""
    return parse_comma_feed(lines_of(lines, "behavior"), BEHAVIOR_FIELDS, on_malformed, "behavior")


def parse_logins(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """(line_id, source, value) -> line_id, user_id, ip, event_type, ts."""
    return parse_comma_feed(lines_of(lines, "login"), LOGIN_FIELDS, on_malformed, "login")


def parse_orders(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """(line_id, source, value) -> line_id, order_id, event_type, tx_id, ts.

    An empty transaction field stays the empty string (create and modify rows).
    """
    return parse_comma_feed(lines_of(lines, "order"), ORDER_FIELDS, on_malformed, "order")


def parse_receipts(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """(line_id, source, value) -> line_id, tx_id, pay_channel, ts."""
    return parse_comma_feed(lines_of(lines, "receipt"), RECEIPT_FIELDS, on_malformed, "receipt")


def parse_access_log(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """(line_id, value) web-server lines -> line_id, ip, user_id, ts, method, url."""
    name = [c for c in lines.columns if c == "line_id"]
    tokens = F.split(trim_edges(F.col("value")), " ", -1)
    stamp = F.get(F.col("_t"), ACCESS_LOG_TOKENS["ts"])
    part = [F.regexp_extract(stamp, ACCESS_LOG_TIME, i).try_cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = part
    ts = F.when(
        stamp.rlike(ACCESS_LOG_TIME) & (second < 60),  # a 60th second would roll over to the next minute
        F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC")),
    )
    parsed = lines.select(*name, tokens.alias("_t")).select(
        *name,
        F.size("_t").alias("_n"),
        F.get(F.col("_t"), ACCESS_LOG_TOKENS["ip"]).alias("ip"),
        F.get(F.col("_t"), ACCESS_LOG_TOKENS["user_id"]).alias("user_id"),
        ts.alias("ts"),
        F.get(F.col("_t"), ACCESS_LOG_TOKENS["method"]).alias("method"),
        F.get(F.col("_t"), ACCESS_LOG_TOKENS["url"]).alias("url"),
    )
    malformed = (F.col("_n") < ACCESS_LOG_MIN_TOKENS) | F.col("ts").isNull()
    return _guard(parsed, malformed, on_malformed, "access log").select(
        *name, "ip", "user_id", "ts", "method", "url")


def route_feed(lines: DataFrame, on_malformed: str = "drop") -> dict[str, DataFrame]:
    """Split a four-feed line table into its typed tables, keyed by source name."""
    return {
        "behavior": parse_behavior(lines, on_malformed),
        "login": parse_logins(lines, on_malformed),
        "order": parse_orders(lines, on_malformed),
        "receipt": parse_receipts(lines, on_malformed),
    }


# Reference SQL (DuckDB) for the tests: each comma feed parsed by the same
# rules, written independently of the column expressions above.
_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER"}


def _comma_feed_sql(source: str, fields: tuple[Field, ...]) -> str:
    trimmed = r"list_transform(string_split(value, ','), lambda x: regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))"
    cols, checks = [], [f"len(f) >= {max(x.position for x in fields)}"]
    for x in fields:
        raw = f"f[{x.position}]"
        if x.kind == "string":
            cols.append(f"{raw} AS {x.name}")
            continue
        duck = "BIGINT" if x.kind == "seconds" else _DUCK_TYPES[x.kind]
        value = f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS {duck}) END"
        checks.append(f"({value}) IS NOT NULL")
        cols.append(f"make_timestamp(({value}) * 1000000) AS {x.name}" if x.kind == "seconds"
                    else f"{value} AS {x.name}")
    return (f"SELECT line_id, {', '.join(cols)} FROM "
            f"(SELECT line_id, {trimmed} AS f FROM log_lines WHERE source = '{source}') "
            f"WHERE {' AND '.join(checks)}")


INGEST_BEHAVIOR_SQL = _comma_feed_sql("behavior", BEHAVIOR_FIELDS)
INGEST_LOGINS_SQL = _comma_feed_sql("login", LOGIN_FIELDS)
INGEST_ORDERS_SQL = _comma_feed_sql("order", ORDER_FIELDS)
INGEST_RECEIPTS_SQL = _comma_feed_sql("receipt", RECEIPT_FIELDS)

# Every line that none of the four returns; the reason follows from its fields.
FEED_REJECTS_SQL = f"""
WITH kept AS (SELECT line_id FROM ({INGEST_BEHAVIOR_SQL}) UNION ALL SELECT line_id FROM ({INGEST_LOGINS_SQL})
              UNION ALL SELECT line_id FROM ({INGEST_ORDERS_SQL}) UNION ALL SELECT line_id FROM ({INGEST_RECEIPTS_SQL})),
need AS (SELECT * FROM (VALUES ('behavior', 5), ('login', 4), ('order', 4), ('receipt', 3)) t(source, fields))
SELECT line_id, l.source, value, CASE WHEN fields IS NULL THEN 'unknown source'
       WHEN len(string_split(value, ',')) < fields THEN 'too few fields' ELSE 'bad number' END AS reason
FROM log_lines l LEFT JOIN need n ON l.source = n.source WHERE line_id NOT IN (SELECT line_id FROM kept)"""


def over_parsed(sql: str, **tables: str) -> str:
    """Run `sql` with each named table replaced by the given parsing query."""
    ctes = ", ".join(f"{name} AS ({body})" for name, body in tables.items())
    return f"WITH {ctes} SELECT * FROM ({sql})"
