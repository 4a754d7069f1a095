"""Find secrets in texts, and tell copied examples from live credentials.

Three patterns find candidates everywhere.  Every candidate's hash is then
counted over the whole corpus by distinct repositories and owners: a value that
many owners have is an example that gets copied around, while one that a single
owner has, and that looks random, may well be live.  The same count judges
random-looking values that the three patterns miss, which add spans of their
own only where a single owner has them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.stored import stored

KINDS = ("assign", "access", "hex", "value")
#: A value of more owners than this is a copied example.
MOST_OWNERS = 1
LIVE_BITS = 3.0

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_KEYWORD = re.compile(r"passw|secret|token|api_?key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Long runs of letters of both cases and digits; whether they look random is seen by their entropy.
_VALUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")


def entropy(value: str) -> float:
    """Bits per character of a value's own letter frequencies."""
    return sum(-n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and secret value of every candidate, by start, then kind as listed."""
    found = []
    if _KEYWORD.search(text.lower()):
        found += [(0, m.start(), m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    covered = sorted((start, end) for _, start, end, _ in found)
    for m in _VALUE.finditer(text):
        if not any(a < m.end() and m.start() < b for a, b in covered) and entropy(m[0]) >= LIVE_BITS + 0.5:
            found.append((3, m.start(), m.end(), m[0]))
    return [(KINDS[k], a, b, v) for k, a, b, v in sorted(found, key=lambda f: (f[1], f[0]))]


_SPAN = "struct<kind:string, start:int, end:int, hash:long, random:boolean>"


def find_secrets(documents: DataFrame, owner_column: str = "source", repository_columns: tuple[str, ...] = ("source", "lang")
                 ) -> DataFrame:
    """Spans of each document's secrets, each judged by its owners in the corpus.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end``
    (code points, end exclusive), ``owners``, ``repositories`` and ``live``.
    Spans of the three base kinds are all there; ``value`` spans only if live.
    A null text counts as empty and has no spans.  A null owner counts as one
    owner of its own; repeated rows as one owner's.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": kind, "start": a, "end": b, "random": entropy(value) >= LIVE_BITS,
                       "hash": int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)}
                      for kind, a, b, value in candidates(text or "")] for text in batch.column(3).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                       ("hash", pa.int64()), ("random", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, kind)],
                                             names=["doc_id", "owner", "repository", "found"])

    text = F.col("text").cast("string")
    found = stored(
        documents.select("doc_id", F.xxhash64(F.struct(owner_column)).alias("owner"),
                         F.xxhash64(F.struct(*repository_columns)).alias("repository"), text)
        .mapInArrow(search, f"doc_id {id_type}, owner long, repository long, found array<{_SPAN}>")
        .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = found.where("size(found) > 0").select("row", "owner", "repository", F.explode("found").alias("span"))
    # Distinct pairs first, so a value copied into a third of all documents shrinks to its repositories.
    spread = (each.select("span.hash", "owner", "repository").distinct()
              .groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories")))
    judged = (each.join(spread, each["span.hash"] == spread["hash"])
              .withColumn("live", (F.col("owners") <= MOST_OWNERS) & F.col("span.random"))
              .where("live OR span.kind != 'value'")
              .withColumn("rank", F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "rank", "span.end", "span.kind", "owners", "repositories", "live"))).alias("spans")))
    ordered = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                      s["owners"].alias("owners"), s["repositories"].alias("repositories"),
                                                      s["live"].alias("live")))
    return found.select("row", "doc_id").join(judged.select("row", ordered.alias("spans")), "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(judged.select(ordered.alias("s")).schema["s"].dataType)).alias("spans"))
