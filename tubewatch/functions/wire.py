"""The snapshot wire format: one CSV line per video row.

Fields, in order: index, title, published_date, views, likes, comments,
timestamp (epoch milliseconds) and optionally video_id, channel_id.  A field
is enclosed in double quotes when it contains a comma, quote, CR or LF, with
inner quotes doubled; backslashes and edge spaces are literal.

Parsing is built from built-in expressions (``split``, Java regular
expressions, ``try_cast``) so it stays in the JVM, in batch and streaming
plans alike.  Lines without a double quote are split on commas; lines with
one must match the full-line grammar (an unterminated quote fails it) and
are split by the field grammar.  Typed fields and the reject reason are each
computed once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewatch.functions import timecols as tc

# One field: a quoted field with doubled inner quotes, or unquoted text.
_FIELD = r'"(?:[^"]|"")*+"|[^",]*+'
# A whole line made of fields separated by commas.
LINE_PATTERN = r"\A(?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+\z"
# Each field, anchored at the line start or just after a comma.
FIELD_PATTERN = r"(?<=\A|,)(" + _FIELD + r")"

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"
_ISO_DATE = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Largest |epoch ms| whose microseconds still fit a BIGINT.
_MAX_EPOCH_MS = 9_223_372_036_854_775

QUOTE_CHARS = r'[",\r\n]'


def split_fields(value: Column) -> Column:
    """The unquoted fields of a CSV line (only meaningful if the line is valid).

    Lines without a double quote, the common case, are split on commas
    directly; only quoted lines go through the field grammar.
    """
    raw = F.regexp_extract_all(value, F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(raw, lambda x: F.when(
        x.startswith('"'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
        .otherwise(x))
    return F.when(~value.contains('"'), F.split(value, ",", -1)).otherwise(unquoted)


def well_formed(value: Column) -> Column:
    """A line without quotes is always well formed; others must match the grammar."""
    return ~value.contains('"') | value.rlike(LINE_PATTERN)


def _field(fields: Column, i: int) -> Column:
    """Field i (zero-based), NULL when the line is shorter."""
    return F.get(fields, i)


def _int_or_null(s: Column) -> Column:
    return F.when(s.rlike(_SIGNED_DIGITS), s.try_cast("int"))


def _long_or_null(s: Column) -> Column:
    return F.when(s.rlike(_SIGNED_DIGITS), s.try_cast("long"))


def _epoch_ms_ok(ms: Column) -> Column:
    return ms.isNotNull() & ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)


def strict_date(s: Column) -> Column:
    """``yyyy-m(m)-d(d)`` naming a real calendar date, else NULL."""
    parts = F.split(s, "-")
    y, m, d = (F.get(parts, i).try_cast("int") for i in range(3))
    month = F.when(m.between(1, 12), m)
    # Days in the month, from a first-of-month that is always valid.
    month_len = F.dayofmonth(F.last_day(F.make_date(y, month, F.lit(1))))
    real = s.rlike(_ISO_DATE) & month.isNotNull() & (d >= 1) & (d <= month_len)
    return F.when(real, F.make_date(y, month, d))


def digits_to_long(s: Column) -> Column:
    """A string of digits as BIGINT; anything else (or overflow) gives NULL."""
    return F.when(s.rlike(_DIGITS), s.try_cast("long"))


def _parsed_once(df: DataFrame, fields: list[F.Column]) -> DataFrame:
    """Append the parse result columns, evaluated once per row.

    The struct is produced by a one-row generator: a later filter on its
    columns cannot be pushed below it, so Catalyst never inlines (and thus
    re-evaluates) the parsing expressions inside that filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def parse_strict(df: DataFrame, value: str = "value") -> DataFrame:
    """Parse wire lines strictly: adds the history columns and ``reason``.

    ``reason`` is NULL for an accepted line and names the first failed rule
    otherwise.  Empty counters give NULL; fields 8 and 9 are the ids (absent
    or empty gives NULL); crawl_date is the UTC date of the timestamp.
    """
    v = F.col(value)
    f = split_fields(v)
    # Typed candidates, each computed once from the split fields.
    typed = df.select("*", well_formed(v).alias("_wf"), f.alias("_f"))
    g = F.col("_f")
    raw_counters = [_field(g, i) for i in (3, 4, 5)]
    typed = typed.select(
        "*", _int_or_null(_field(g, 0)).alias("_idx"), strict_date(_field(g, 2)).alias("_pd"),
        *[F.when(c != "", _long_or_null(c)).alias(f"_c{i}") for i, c in enumerate(raw_counters)],
        *[(c != "").alias(f"_e{i}") for i, c in enumerate(raw_counters)],
        _long_or_null(_field(g, 6)).alias("_ms"))

    reason = (F.when(v.isNull() | (v == ""), F.lit("empty line"))
              .when(~F.col("_wf"), F.lit("unterminated quote"))
              .when(F.size("_f") < 7, F.lit("fewer than 7 fields"))
              .when(F.col("_idx").isNull(), F.lit("bad index"))
              .when(F.col("_pd").isNull(), F.lit("bad published_date")))
    for i, name in enumerate(("views", "likes", "comments")):
        reason = reason.when(F.col(f"_e{i}") & F.col(f"_c{i}").isNull(), F.lit(f"bad {name}"))
    reason = reason.when(~_epoch_ms_ok(F.col("_ms")), F.lit("bad timestamp"))

    def empty_to_null(c):
        return F.when(c != "", c)

    judged = typed.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    ts = F.timestamp_millis(F.col("_ms"))
    out = _parsed_once(judged, [
        F.col("_reason").alias("reason"),
        F.when(ok, F.col("_idx")).alias("index"),
        F.when(ok, _field(g, 1)).alias("title"),
        F.when(ok, F.col("_pd")).alias("published_date"),
        *[F.when(ok, F.col(f"_c{i}")).alias(n) for i, n in enumerate(("views", "likes", "comments"))],
        F.when(ok, ts).alias("timestamp"),
        F.when(ok, empty_to_null(_field(g, 7))).alias("video_id"),
        F.when(ok, empty_to_null(_field(g, 8))).alias("channel_id"),
        F.when(ok, tc.utc_date(ts)).alias("crawl_date"),
    ])
    return out.drop("_wf", "_f", "_idx", "_pd", "_c0", "_c1", "_c2", "_e0", "_e1", "_e2", "_ms", "_reason")


def accepted_strict(value: Column) -> Column:
    """Boolean column: the strict parser accepts this line."""
    f = split_fields(value)
    ok = (value.isNotNull() & (value != "") & well_formed(value) & (F.size(f) >= 7)
          & _int_or_null(_field(f, 0)).isNotNull() & strict_date(_field(f, 2)).isNotNull())
    for i in (3, 4, 5):
        c = _field(f, i)
        ok = ok & ((c == "") | _long_or_null(c).isNotNull())
    return ok & _epoch_ms_ok(_long_or_null(_field(f, 6)))


_COMPAT_SHAPE = r"\A([^-]{4})-([^-]{1,2})-([\s\S]{1,2})\z"


def parse_compat(df: DataFrame, value: str = "value") -> DataFrame:
    """Parse wire lines with the original error rule.

    Fields are read in order; the first number that fails to parse keeps
    that field and all later ones at their defaults (0 for index and
    counters, NULL otherwise) and the partial row is kept.  Numbers must be
    an optional sign plus digits within INT (timestamp: BIGINT).  A date of
    the right shape with a non-digit is such a failure; month 1-12 and day
    1-31 roll past month end.  Rejected (``reason`` set): empty or badly
    quoted lines and, when reached before any failure, a date of another
    shape or out of range, or a missing field.  Ids stay NULL.
    """
    v = F.col(value)
    f = F.col("_f")
    date_s = _field(f, 2)
    parts = F.split(date_s, "-", 3)
    # Typed candidates, each computed once.
    typed = df.select("*", well_formed(v).alias("_wf"), split_fields(v).alias("_f")).select(
        "*", F.size(f).alias("_n"), date_s.rlike(_COMPAT_SHAPE).alias("_shape"),
        *[_int_or_null(_field(f, i)).alias(f"_i{i}") for i in (0, 3, 4, 5)],
        _long_or_null(_field(f, 6)).alias("_ms"),
        *[F.when(F.get(parts, i).rlike(_DIGITS), F.get(parts, i).try_cast("int")).alias(n)
          for i, n in enumerate(("_y", "_m", "_d"))])
    n = F.col("_n")
    digits = F.col("_y").isNotNull() & F.col("_m").isNotNull() & F.col("_d").isNotNull()
    in_range = F.col("_m").between(1, 12) & F.col("_d").between(1, 31)

    def reject(reason):
        return F.struct(F.lit(reason).alias("r"), F.lit(0).alias("k"))

    def fail_at(k):
        return F.struct(F.lit(None).cast("string").alias("r"), F.lit(k).alias("k"))

    # (reject reason, first failing field) in wire order; 7 = no failure.
    stage = (F.when(v.isNull() | (v == ""), reject("empty line"))
             .when(~F.col("_wf"), reject("unterminated quote"))
             .when(F.col("_i0").isNull(), fail_at(0))
             .when(n < 2, reject("missing title"))
             .when(n < 3, reject("missing published_date"))
             .when(~F.col("_shape"), reject("bad published_date shape"))
             .when(~digits, fail_at(2))
             .when(~in_range, reject("month or day out of range")))
    for i, name in ((3, "views"), (4, "likes"), (5, "comments")):
        stage = stage.when(n < i + 1, reject(f"missing {name}")).when(F.col(f"_i{i}").isNull(), fail_at(i))
    stage = (stage.when(n < 7, reject("missing timestamp"))
             .when(~_epoch_ms_ok(F.col("_ms")), fail_at(6))
             .otherwise(fail_at(7)))
    staged = typed.withColumn("_stage", stage)

    k = F.col("_stage.k")
    ok = F.col("_stage.r").isNull()
    # Guarded inputs: make_date sees NULL rather than an invalid month.
    first_of_month = F.make_date(F.col("_y"), F.when(F.col("_m").between(1, 12), F.col("_m")), F.lit(1))
    rolled = F.date_add(first_of_month, F.col("_d") - 1)
    zero = F.lit(0)
    ts = F.when(k > 6, F.timestamp_millis(F.col("_ms")))

    def number(i):
        return F.when(ok, F.when(k > i, F.col(f"_i{i}")).otherwise(zero))

    out = _parsed_once(staged, [
        F.col("_stage.r").alias("reason"),
        number(0).alias("index"),
        F.when(ok & (k > 1), _field(f, 1)).alias("title"),
        F.when(ok & (k > 2), rolled).alias("published_date"),
        *[number(i).cast("long").alias(name) for i, name in ((3, "views"), (4, "likes"), (5, "comments"))],
        F.when(ok, ts).alias("timestamp"),
        F.lit(None).cast("string").alias("video_id"),
        F.lit(None).cast("string").alias("channel_id"),
        F.when(ok, tc.utc_date(ts)).alias("crawl_date"),
    ])
    return out.drop("_wf", "_f", "_n", "_shape", "_i0", "_i3", "_i4", "_i5", "_ms", "_y", "_m", "_d", "_stage")


def csv_field(c: Column) -> Column:
    """A value as one CSV field: quoted only when it must be, NULL as empty."""
    s = c.cast("string")
    return (F.when(s.isNull(), F.lit(""))
            .when(s.rlike(QUOTE_CHARS), F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"')))
            .otherwise(s))


def encode_line(index: Column, title: Column, published_date: Column, views: Column, likes: Column,
                comments: Column, crawl_ms: Column, video_id: Column | None = None,
                channel_id: Column | None = None) -> Column:
    """Join the fields of one row into a wire line (7 or 9 fields)."""
    fields = [index, title, published_date.cast("string"), views, likes, comments, crawl_ms]
    if video_id is not None or channel_id is not None:
        fields += [video_id if video_id is not None else F.lit(None),
                   channel_id if channel_id is not None else F.lit(None)]
    return F.concat_ws(",", *[csv_field(x) for x in fields])


def encode_history_line(timestamp: str = "timestamp") -> Column:
    """The nine-field wire line of a history row."""
    return encode_line(F.col("index"), F.col("title"), F.col("published_date"), F.col("views"),
                       F.col("likes"), F.col("comments"), tc.epoch_ms(timestamp),
                       F.col("video_id"), F.col("channel_id"))
