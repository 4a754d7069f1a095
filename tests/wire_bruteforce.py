"""A slow, independent pure-Python reading of the wire rules, for tests."""

from __future__ import annotations

import calendar
import datetime as dt
import re

INT_MIN, INT_MAX = -2**31, 2**31 - 1
LONG_MIN, LONG_MAX = -2**63, 2**63 - 1
SIGNED = re.compile(r"[+-]?[0-9]+")
HEADERS = ("Index,Title,Published_date,Views,Likes,Comments,Timestamp",
           "Index,Title,Published_date,Views,Likes,Comments,Timestamp,Video_id,Channel_id")


def split_csv(line: str):
    """Fields of a line, or None if quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the comma


def _int(s, lo, hi):
    if s is None or not SIGNED.fullmatch(s):
        return None
    v = int(s)
    return v if lo <= v <= hi else None


def _date(s):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def parse_strict(line: str):
    """A history tuple (timestamp as epoch ms) or None when rejected."""
    if line is None or line == "":
        return None
    f = split_csv(line)
    if f is None or len(f) < 7:
        return None
    idx = _int(f[0], INT_MIN, INT_MAX)
    d = _date(f[2])
    if idx is None or d is None:
        return None
    counters = []
    for s in f[3:6]:
        if s == "":
            counters.append(None)
            continue
        v = _int(s, LONG_MIN, LONG_MAX)
        if v is None:
            return None
        counters.append(v)
    ts = _int(f[6], LONG_MIN, LONG_MAX)
    if ts is None:
        return None
    vid = f[7] if len(f) > 7 and f[7] != "" else None
    cid = f[8] if len(f) > 8 and f[8] != "" else None
    return (idx, f[1], d, *counters, ts, vid, cid)


def parse_compat(line: str):
    """The original error rule: (idx, title, date, views, likes, comments, ts_ms) or None."""
    if line is None or line == "":
        return None
    f = split_csv(line)
    if f is None:
        return None
    out = [0, None, None, 0, 0, 0, None]

    def done():
        return tuple(out)

    v = _int(f[0], INT_MIN, INT_MAX)
    if v is None:
        return done()
    out[0] = v
    if len(f) < 2:
        return None
    out[1] = f[1]
    if len(f) < 3:
        return None
    m = re.fullmatch(r"([^-]{4})-([^-]{1,2})-([\s\S]{1,2})", f[2])
    if not m:
        return None
    if not all(p.isascii() and p.isdigit() for p in m.groups()):
        return done()
    y, mo, da = (int(p) for p in m.groups())
    if not (1 <= mo <= 12 and 1 <= da <= 31):
        return None
    out[2] = dt.date(y, mo, 1) + dt.timedelta(days=da - 1)
    for i in (3, 4, 5):
        if len(f) < i + 1:
            return None
        v = _int(f[i], INT_MIN, INT_MAX)
        if v is None:
            return done()
        out[i] = v
    if len(f) < 7:
        return None
    v = _int(f[6], LONG_MIN, LONG_MAX)
    if v is None:
        return done()
    out[6] = v
    return done()


def utc_date_of_ms(ms: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)


def month_days(y: int, m: int) -> int:
    return calendar.monthrange(y, m)[1]
