"""Allow or block URLs by listed rules, and by boosted trees where no rule fits.

The trees see only the URL's own text: its lengths, depth, shares of digits and
signs, entropy, parameters, and how often its host's last label and its file
ending were blocked among labelled URLs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.stored import stored

#: The trees are fitted on at most so many labelled URLs, drawn by hash.
MOST_URLS = 20_000
BLOCK_AT = 0.5


class Rule(NamedTuple):
    host: str       # and all its subdomains
    path: str       # and all paths that begin with it
    verdict: str    # allow or block


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty where the URL is null or has no scheme."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = [F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fitting))


def _measures(url: Column, host: Column, path: Column) -> dict[str, Column]:
    text = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    share = lambda signs: F.regexp_count(text, F.lit(signs)) / length
    frequency = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c != "", frequency(c) * F.log2(frequency(c))).otherwise(0.0))
    return {
        "length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
        "labels": F.regexp_count(host, F.lit(r"\.")), "depth": F.regexp_count(path, F.lit("/")),
        "digits": share("[0-9]"), "signs": share(r"[^A-Za-z0-9/.:]"), "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": entropy, "parameters": F.regexp_count(text, F.lit("[?&][^&#=]+=")),
        "fragment": F.contains(text, F.lit("#")).cast("int"), "secure": F.startswith(text, F.lit("https:")).cast("int"),
    }


def _described(urls: DataFrame) -> DataFrame:
    """Add host, path, measures, and the two endings whose block rates are looked up."""
    host, path = host_and_path(F.col("url"))
    parted = urls.withColumns({"host": host, "path": path})
    return parted.withColumns({
        **_measures(F.col("url"), F.col("host"), F.col("path")),
        "domain_end": F.regexp_extract("host", r"[^.]*$", 0), "file_end": F.regexp_extract("path", r"\.[A-Za-z0-9]+$", 0)})


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge each page's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``probability``.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1).  Null URLs count as
    empty; repeated rows get a row each.  Labels of one kind alone, or none,
    leave every URL without a rule allowed, at a probability of 0.
    """
    sample = stored(_described(
        labelled.where("url IS NOT NULL AND blocked IN (0, 1)").select("url", F.col("blocked").cast("double"))
        .orderBy(F.xxhash64("url"), "url", "blocked").limit(MOST_URLS)), "labelled-urls")
    described = _described(pages.select("page_id", "url"))
    sides = sample.agg(F.min("blocked"), F.max("blocked"), F.avg("blocked")).first()
    names = [*_measures(F.lit(""), F.lit(""), F.lit("")), "domain_end_rate", "file_end_rate"]

    def rated(urls: DataFrame) -> DataFrame:
        for end in ("domain_end", "file_end"):
            rates = sample.groupBy(end).agg(((F.sum("blocked") + 10 * sides[2]) / (F.count("*") + 10)).alias(f"{end}_rate"))
            # A row for each ending in the sample: no more than MOST_URLS.
            urls = urls.join(F.broadcast(rates), end, "left").fillna(sides[2], [f"{end}_rate"])
        return VectorAssembler(inputCols=names, outputCol="features").transform(urls)

    if sides[0] is None or sides[0] == sides[1]:
        scored = described.withColumn("probability", F.lit(0.0))
    else:
        trees = GBTClassifier(labelCol="blocked", maxDepth=3, maxIter=15, maxBins=32, seed=7)
        model = trees.fit(rated(sample).select("features", "blocked").coalesce(4))
        model.setProbabilityCol("chances").setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(rated(described)).withColumn("probability", vector_to_array("chances")[1])
    found = scored.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    return found.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("probability") >= BLOCK_AT, "block").otherwise("allow")).alias("verdict"),
        "probability")
