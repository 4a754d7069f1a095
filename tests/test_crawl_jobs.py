"""Crawl jobs against a brute-force reading of the landed responses."""

import collections
import datetime as dt
import json
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same_rows, spark_rows, _norm_value
from tubewatch.plans import crawl_jobs as cj

DIGITS = re.compile(r"[0-9]+")


def _num(s):
    if isinstance(s, str) and DIGITS.fullmatch(s):
        v = int(s)
        return v if v < 2**63 else None
    return None


def _load(base):
    rows = pq.read_table(os.path.join(base, "api_responses.parquet")).to_pylist()
    keys = ("crawl_id", "endpoint", "playlist_id", "request_no", "page_token", "fetched_at", "body")
    seen, distinct = set(), []
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            try:
                r["json"] = json.loads(r["body"])
            except (ValueError, TypeError):
                r["json"] = None
            distinct.append(r)
    return rows, distinct


@pytest.fixture(params=["sf001", "odd"], scope="module")
def data(request):
    base = request.getfixturevalue(request.param)
    raw, distinct = _load(base)
    wl = pq.read_table(os.path.join(base, "watchlist.parquet")).to_pylist()
    return base, raw, distinct, wl


def _items(distinct, endpoint):
    for r in distinct:
        if r["endpoint"] == endpoint and r["json"] is not None:
            for pos, it in enumerate(r["json"].get("items") or []):
                yield r, pos, it


def _first_channels(distinct):
    first = {}
    for r, pos, it in _items(distinct, "channels"):
        k = (r["crawl_id"], it.get("id"))
        order = (r["request_no"], pos)
        if k not in first or order < first[k][0]:
            first[k] = (order, r, it)
    return first


def _pages(distinct):
    pages = collections.defaultdict(list)
    for r in distinct:
        if r["endpoint"] == "playlistItems":
            pages[(r["crawl_id"], r["playlist_id"])].append(r)
    return pages


def _listed(distinct):
    out = collections.defaultdict(list)
    for key, ps in _pages(distinct).items():
        valid = sorted((p for p in ps if p["json"] is not None),
                       key=lambda p: (p["request_no"], p["fetched_at"], p["body"]))
        for p in valid:
            for it in p["json"].get("items") or []:
                out[key].append(((it.get("contentDetails") or {}).get("videoId")))
    return out


def _complete(ps):
    by_req = collections.defaultdict(list)
    for p in ps:
        by_req[p["request_no"]].append(p)
    ok = True
    reqs = sorted(by_req)
    prev_next = None
    for i, rq in enumerate(reqs):
        group = by_req[rq]
        if len({p["body"] for p in group}) > 1 or any(p["json"] is None for p in group):
            ok = False
        p = group[0]
        tok = min((g["page_token"] for g in group if g["page_token"] is not None), default=None)
        nxt = p["json"].get("nextPageToken") if p["json"] is not None else None
        if i == 0:
            ok &= tok is None
        else:
            ok &= tok is not None and tok == prev_next
        prev_next = nxt
    ok &= prev_next is None
    return len(reqs), ok


def _check(df, expected, label):
    assert_same_rows(spark_rows(df), [tuple(_norm_value(v) for v in e) for e in expected], label)


def test_channel_stats(spark, data):
    base, raw, distinct, wl = data
    expected = []
    for (crawl, cid), (_, r, it) in _first_channels(distinct).items():
        st = it.get("statistics") or {}
        expected.append((crawl, cid, (it.get("snippet") or {}).get("title"), _num(st.get("subscriberCount")),
                         _num(st.get("viewCount")), _num(st.get("videoCount")),
                         ((it.get("contentDetails") or {}).get("relatedPlaylists") or {}).get("uploads"),
                         r["fetched_at"]))
    _check(cj.channel_stats(spark, base), expected, "channel_stats")


def _resolved(distinct, wl):
    names = {w["channel_name"] for w in wl if w["active"]}
    best = {}
    for r, pos, it in _items(distinct, "channels"):
        title = (it.get("snippet") or {}).get("title")
        if title in names:
            k = (r["crawl_id"], title)
            if k not in best or (r["request_no"], pos) < best[k][0]:
                best[k] = ((r["request_no"], pos), it.get("id"),
                           ((it.get("contentDetails") or {}).get("relatedPlaylists") or {}).get("uploads"))
    return {k: v[1:] for k, v in best.items()}


def test_uploads_playlist(spark, data):
    base, raw, distinct, wl = data
    expected = [(c, n, cid, pl) for (c, n), (cid, pl) in _resolved(distinct, wl).items()]
    _check(cj.uploads_playlist(spark, base), expected, "uploads_playlist")


def test_playlist_video_ids_and_batches(spark, data):
    base, raw, distinct, wl = data
    listed = _listed(distinct)
    expected = [(c, p, i, v) for (c, p), ids in listed.items() for i, v in enumerate(ids)]
    _check(cj.playlist_video_ids(spark, base), expected, "playlist_video_ids")
    batches = []
    for (c, p), ids in listed.items():
        for b in range(0, len(ids), 50):
            chunk = ids[b:b + 50]
            batches.append((c, p, b // 50, ",".join(x or "" for x in chunk), len(chunk)))
    _check(cj.id_request_batches(spark, base), batches, "id_request_batches")


def test_video_stats(spark, data):
    base, raw, distinct, wl = data
    expected = []
    for r, pos, it in _items(distinct, "videos"):
        sn, st = it.get("snippet") or {}, it.get("statistics") or {}
        pa = sn.get("publishedAt")
        try:
            pd_ = dt.date.fromisoformat(pa[:10]) if pa and re.fullmatch(r"\d{4}-\d{2}-\d{2}", pa[:10]) else None
        except ValueError:
            pd_ = None
        expected.append((r["crawl_id"], r["request_no"], pos, it.get("id"), sn.get("title"), pa, pd_,
                         _num(st.get("viewCount")), _num(st.get("likeCount")), _num(st.get("commentCount"))))
    _check(cj.video_stats(spark, base), expected, "video_stats")


def test_playlist_completeness(spark, data):
    base, raw, distinct, wl = data
    expected = [(c, p, *_complete(ps)) for (c, p), ps in _pages(distinct).items()]
    _check(cj.playlist_completeness(spark, base), expected, "playlist_completeness")


def test_crawl_stamp(spark, data):
    base, raw, distinct, wl = data
    last = {}
    for r in raw:
        last[r["crawl_id"]] = max(last.get(r["crawl_id"], r["fetched_at"]), r["fetched_at"])
    expected = []
    for c, t in last.items():
        micros = _norm_value(t)
        ms = (micros // 1_000_000) * 1000
        expected.append((c, micros, ms, ms * 1000))
    rows = spark_rows(cj.crawl_stamp(spark, base))
    assert_same_rows(rows, expected, "crawl_stamp")


def _returned(distinct):
    return {(r["crawl_id"], it.get("id")) for r, _, it in _items(distinct, "videos")}


def test_missing_details(spark, data):
    base, raw, distinct, wl = data
    ret = _returned(distinct)
    expected = {}
    for (c, p), ids in _listed(distinct).items():
        for i, v in enumerate(ids):
            if (c, v) not in ret and (c, p, v) not in expected:
                expected[(c, p, v)] = i
    _check(cj.missing_details(spark, base), [(*k, i) for k, i in expected.items()], "missing_details")


def test_crawl_coverage(spark, data):
    base, raw, distinct, wl = data
    ret = _returned(distinct)
    crawls = {r["crawl_id"] for r in raw}
    listed = _listed(distinct)
    pages = _pages(distinct)
    expected = []
    for c in crawls:
        n_raw = sum(r["crawl_id"] == c for r in raw)
        n_dis = sum(r["crawl_id"] == c for r in distinct)
        bad = sum(r["crawl_id"] == c and r["json"] is None for r in distinct)
        ids = [v for (cc, _), vs in listed.items() if cc == c for v in vs]
        dl = {v for v in ids if v is not None}
        returned = len({v for (cc, v) in ret if cc == c and v in set(ids)})
        comp = [_complete(ps)[1] for (cc, _), ps in pages.items() if cc == c]
        expected.append((c, n_raw, n_raw - n_dis, bad, len(ids), len(dl), returned,
                         all(comp) if comp else None))
    _check(cj.crawl_coverage(spark, base), expected, "crawl_coverage")


def test_video_count_mismatch(spark, data):
    base, raw, distinct, wl = data
    pages = _pages(distinct)
    listed = _listed(distinct)
    expected = []
    for (c, cid), (_, r, it) in _first_channels(distinct).items():
        pl = ((it.get("contentDetails") or {}).get("relatedPlaylists") or {}).get("uploads")
        valid_pages = [p for p in pages.get((c, pl), []) if p["json"] is not None]
        if not valid_pages:
            continue
        n = len({v for v in listed.get((c, pl), []) if v is not None})
        rep = _num((it.get("statistics") or {}).get("videoCount"))
        if rep is None or rep != n:
            expected.append((c, cid, rep, n))
    _check(cj.video_count_mismatch(spark, base), expected, "video_count_mismatch")


def test_subscriber_history(spark, data):
    base, raw, distinct, wl = data
    obs = collections.defaultdict(list)
    for (c, cid), (_, r, it) in _first_channels(distinct).items():
        s = _num((it.get("statistics") or {}).get("subscriberCount"))
        if s is not None:
            obs[cid].append((r["fetched_at"], c, s))
    expected = []
    for cid, rows in obs.items():
        prev = None
        for f, c, s in sorted(rows):
            expected.append((cid, c, f, s, None if prev is None else s - prev))
            prev = s
    _check(cj.channel_subscriber_history(spark, base), expected, "subscriber_history")


def test_watchlist_matches(spark, data):
    base, raw, distinct, wl = data

    def loose(s):
        return unicodedata.normalize("NFC", s.strip()).lower()

    chans = {(it.get("id"), (it.get("snippet") or {}).get("title")) for _, _, it in _items(distinct, "channels")}
    names = collections.defaultdict(bool)
    for w in wl:
        names[w["channel_name"]] |= bool(w["active"])
    expected = []
    for n, a in names.items():
        exact = len({i for i, t in chans if t == n})
        lo = len({i for i, t in chans if t is not None and loose(t) == loose(n)})
        expected.append((n, a, exact, lo))
    _check(cj.watchlist_matches(spark, base), expected, "watchlist_matches")


def test_page_chain(spark, data):
    base, raw, distinct, wl = data
    expected = []
    for (c, p), ps in _pages(distinct).items():
        uniq = {}
        for q in ps:
            k = (q["request_no"], q["body"])
            tok = q["page_token"]
            if k not in uniq or (tok is not None and (uniq[k][0] is None or tok < uniq[k][0])):
                uniq[k] = (tok if k not in uniq or uniq[k][0] is None else min(tok, uniq[k][0]) if tok else uniq[k][0], q)
        pages = sorted(uniq.items())
        steps = {}
        start = next((k for k, (tok, _) in pages if tok is None), None)
        cur, step = start, 0
        while cur is not None:
            steps[cur] = step
            q = uniq[cur][1]
            nxt = q["json"].get("nextPageToken") if q["json"] is not None else None
            if q["json"] is None or nxt is None:
                break
            cur = next((k for k, (tok, _) in pages if tok == nxt and k not in steps), None)
            step += 1
        expected += [(c, p, k[0], steps.get(k)) for k, _ in pages]
    _check(cj.playlist_page_chain(spark, base), expected, "page_chain")


def test_crawl_to_snapshots(spark, data):
    base, raw, distinct, wl = data
    resolved = _resolved(distinct, wl)
    pages = _pages(distinct)
    listed = _listed(distinct)
    stamp = {}
    for r in raw:
        stamp[r["crawl_id"]] = max(stamp.get(r["crawl_id"], r["fetched_at"]), r["fetched_at"])
    details = {}
    for r, pos, it in _items(distinct, "videos"):
        k = (r["crawl_id"], it.get("id"))
        if k not in details or (r["request_no"], pos) < details[k][0]:
            details[k] = ((r["request_no"], pos), it)
    expected = set()
    for (c, name), (cid, pl) in resolved.items():
        if (c, pl) not in pages or not _complete(pages[(c, pl)])[1]:
            continue
        ids = {v for v in listed.get((c, pl), [])}
        got = sorted((details[(c, v)][0], v, details[(c, v)][1]) for v in ids if (c, v) in details)
        ms = (_norm_value(stamp[c]) // 1_000_000) * 1000
        for i, (_, v, it) in enumerate(got):
            sn, st = it.get("snippet") or {}, it.get("statistics") or {}
            pa = sn.get("publishedAt") or ""
            try:
                pd_ = dt.date.fromisoformat(pa[:10]) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", pa[:10]) else None
            except ValueError:
                pd_ = None
            expected.add((c, cid, v, i, sn.get("title"), pd_, _num(st.get("viewCount")),
                          _num(st.get("likeCount")), _num(st.get("commentCount")), ms))
    _check(cj.crawl_to_snapshots(spark, base), sorted(expected, key=str), "crawl_to_snapshots")


def test_reported_vs_tracked_views(spark, data):
    import pandas as pd
    from tests.oracle import duck
    base, raw, distinct, wl = data
    obs = []
    for (c, cid), (_, r, it) in _first_channels(distinct).items():
        v = _num((it.get("statistics") or {}).get("viewCount"))
        if v is not None:
            obs.append((cid, c, _norm_value(r["fetched_at"]), v))
    snaps = duck(base).sql(
        "SELECT channel_id, epoch_us(timestamp) AS t, sum(views) AS v FROM "
        "(SELECT DISTINCT * FROM video_history WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL) "
        "GROUP BY 1, 2").df()
    left = pd.DataFrame(obs, columns=["channel_id", "crawl_id", "t", "reported"]).sort_values("t")
    right = snaps.sort_values("t").rename(columns={"t": "snap_t"})
    right["t"] = right["snap_t"]
    merged = pd.merge_asof(left, right, on="t", by="channel_id", direction="backward")
    expected = []
    for row in merged.itertuples():
        has = not pd.isna(row.snap_t)
        tracked = None if (not has or pd.isna(row.v)) else int(row.v)
        share = tracked / row.reported if (tracked is not None and row.reported > 0) else None
        expected.append((row.channel_id, row.crawl_id, row.t, row.reported,
                         int(row.snap_t) if has else None, tracked, share))
    _check(cj.reported_vs_tracked_views(spark, base), expected, "reported_vs_tracked")
