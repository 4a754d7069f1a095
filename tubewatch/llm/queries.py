"""Each operator applied to whole tables, ``(spark, base) -> DataFrame``.

``base`` is a folder with ``documents.parquet``, ``labels.parquet`` and
``pages.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewatch.llm.collocations import collocations
from tubewatch.llm.divergence import source_divergence
from tubewatch.llm.exact_dedup import exact_duplicates
from tubewatch.llm.jaccard_join import jaccard_components
from tubewatch.llm.line_dedup import repeated_chunks
from tubewatch.llm.line_quality import quality_scores
from tubewatch.llm.mixing import mix_report
from tubewatch.llm.packing import packed_documents
from tubewatch.llm.quality_rules import apply_rules
from tubewatch.llm.secrets import find_secrets
from tubewatch.llm.substring_dedup import without_repeated_passages
from tubewatch.llm.toxicity import toxicity_scores
from tubewatch.llm.url_filter import Rule, judge_urls

URL_RULES = [
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"),
]

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
found AS (
    SELECT lang, source, doc, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
kept AS (
    SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
groups AS (SELECT DISTINCT lang, source FROM texts),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
counted AS (
    SELECT lang, source, term, count(f.doc) AS n, any_value(k.n) AS lang_n
    FROM groups JOIN kept k USING (lang) LEFT JOIN found f USING (lang, source, term) GROUP BY ALL),
shares AS (
    SELECT lang, source, term, c.n,
           1 + 1000000000 * (c.n + 5)::HUGEINT // (sum(c.n) OVER (PARTITION BY lang, source) + 5 * v)::HUGEINT AS p,
           1 + 1000000000 * (lang_n + 5)::HUGEINT // (total + 5 * v)::HUGEINT AS q
    FROM counted c JOIN langs USING (lang)),
between AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
both_parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN between ON between.lang = a.lang AND between.source = a.source AND item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM both_parts QUALIFY part = 'pair' OR rank <= 50
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
spots AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words),
phrases AS MATERIALIZED (
    SELECT lang, k + 1 AS size, array_to_string(w[i:i + k], ' ') AS phrase, count(*) AS a
    FROM (SELECT lang, w, i, unnest([0, 1, 2]) AS k FROM spots) WHERE i + k <= len(w) GROUP BY ALL),
totals AS (SELECT lang, sum(a) AS n FROM phrases WHERE size = 1 GROUP BY lang),
found AS (SELECT *, string_split(phrase, ' ') AS w FROM phrases WHERE size > 1 AND a >= 10),
parts AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(w[1:k], ' ') AS first, array_to_string(w[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, size)) AS k FROM found)),
cuts AS (
    SELECT p.lang, p.phrase, p.a, k, l.a AS l, r.a AS r, 1000000 * p.a::HUGEINT * p.a // (l.a::HUGEINT * r.a) AS score
    FROM parts p JOIN phrases l ON l.lang = p.lang AND l.phrase = first JOIN phrases r ON r.lang = p.lang AND r.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY p.lang, p.phrase ORDER BY score, k) = 1),
held AS (
    SELECT lang, phrase, max(a) AS longer
    FROM (SELECT lang, a, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase FROM found WHERE size = 3)
    GROUP BY ALL)
SELECT c.lang, row_number() OVER (PARTITION BY c.lang ORDER BY score DESC, a DESC, c.phrase) AS rank,
       c.phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM cuts c JOIN totals ON totals.lang = c.lang LEFT JOIN held h ON h.lang = c.lang AND h.phrase = c.phrase
WHERE coalesce(100 * longer < 50 * a, true)
QUALIFY rank <= 2000
"""


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts, base rules and the n-gram model's verdict for every document."""
    return apply_rules(_table(spark, base, "documents"), _table(spark, base, "labels"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document, as counts by kind and as lists of spans.

    A source is taken as an owner, and its texts in one language as a repository.
    """
    found = find_secrets(_table(spark, base, "documents"))
    base_kinds = F.filter("spans", lambda s: s["kind"] != "value")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base_kinds), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document from its lines."""
    return quality_scores(_table(spark, base, "documents"), _table(spark, base, "labels"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix to target weights takes of every document."""
    return mix_report(_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packed_documents(_table(spark, base, "documents"), os.environ["TOKENIZER_DIR"])


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_components(_table(spark, base, "documents"))


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_scores(_table(spark, base, "documents"), _table(spark, base, "labels"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page's URL.

    A page's URL ends in the number of the document it shows; URLs of documents
    labelled toxic or of low quality serve as examples to block.
    """
    pages = _table(spark, base, "pages")
    labels = _table(spark, base, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("blocked"))
    shown = pages.select("url", F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*[^/]*$', 1) AS BIGINT)").alias("doc_id"))
    return judge_urls(pages, shown.join(labels, "doc_id").select("url", "blocked"), URL_RULES)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which row of every group of equal texts stays."""
    return exact_duplicates(_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of lines in every document that stand earlier in the corpus too."""
    return repeated_chunks(_table(spark, base, "documents"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of every language that hold together best."""
    return collocations(_table(spark, base, "documents"))


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """How every source's use of words differs from the other sources of its language."""
    return source_divergence(_table(spark, base, "documents"))


def first_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's words without passages that stand earlier in the corpus."""
    return without_repeated_passages(_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
