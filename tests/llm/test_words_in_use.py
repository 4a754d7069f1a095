"""Phrases and terms in use, against SQL over the same rows."""

import pytest

from tests.oracle import check_against_sql
from tubewatch.llm import collocations, divergence, queries


def over(base, sql):
    return sql.replace("FROM documents", f"FROM read_parquet('{base}/documents.parquet')")


@pytest.mark.parametrize("sizes", [(8_000_000, 1024), (100_000, 3)])
def test_collocations_match_sql(spark, sf001, odd, monkeypatch, sizes):
    monkeypatch.setattr(collocations, "BUCKET_BYTES", sizes[0])
    monkeypatch.setattr(collocations, "FAN_OUT", sizes[1])
    for base in (sf001, odd):
        check_against_sql(queries.phrase_collocations(spark, base), base, over(base, queries.COLLOCATIONS_SQL), "collocations")


@pytest.mark.parametrize("sizes", [(64, 8192), (3, 50)])
def test_source_divergence_matches_sql(spark, sf001, odd, monkeypatch, sizes):
    monkeypatch.setattr(divergence, "GROUPS_PER_BLOCK", sizes[0])
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", sizes[1])
    for base in (sf001, odd):
        check_against_sql(queries.source_audit(spark, base), base, over(base, queries.SOURCE_DIVERGENCE_SQL), "divergence")


SCHEMA = "text STRING, lang STRING, source STRING, count INT, phrase STRING, term STRING, bucket INT"


def test_odd_tables_of_words(spark):
    """Made-up rows: nothing, nothing but nulls, and phrases at the edge of a piece or a text."""
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(empty).count() == divergence.source_divergence(empty).count() == 0
    nulls = spark.createDataFrame([(None, None, None, 1, "p", "t", 2), ("", None, "b", 1, "p", "t", 2)], SCHEMA)
    assert collocations.collocations(nulls).count() == 0
    assert [tuple(r) for r in divergence.source_divergence(nulls).orderBy("source").collect()] == [
        ("", "", "pair", "b", 0, 1), ("", "b", "pair", "", 0, 1)]

    texts = ["New York. New\tYORK, new", "york new  york"] * 5 + [None]
    found = collocations.collocations(spark.createDataFrame([(t, None, None, 1, "p", "t", 2) for t in texts], SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("und", 1, "new york", 15, 20, 20, 40, 562500)]
