"""Removal of repeated passages, against a plain reading of small tables made up here."""

import random
import re

import pytest

from tubewatch.llm import substring_dedup
from tubewatch.llm.substring_dedup import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id BIGINT, text STRING, doc INT, words INT, gram INT, first INT, windows INT"


def expected(rows):
    """(doc_id, words, removed, kept text) of every row, from a set of all windows seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out[doc_id, text] = (doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return [out[r] for r in rows]


def made_up_texts():
    """Passages of 15 to 70 words between other words, copies, periodic texts, short and blank ones."""
    rng = random.Random(11)
    vocabulary = [f"w{i}é" if i % 5 == 0 else f"W{i}" for i in range(300)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [some(n) for n in (15, 19, 20, 21, 25, 40, 70)]
    texts = [None, "", " \n", "one", "same " * 19, "same " * 20, "same " * 45, "same\t" * 70, "a b " * 30, "b a " * 30]
    for i in range(60):
        words = some(rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages) + some(rng.randint(0, 30))
        texts.append(rng.choice(["  ", " ", "\n"]).join(words))
    return texts + texts[10:20] + [" ".join(some(30_000) + passages[6])]


@pytest.mark.parametrize("heavy,size", [(20_000, 200_000), (3, 1000), (0, 100)])
def test_passages_match_a_plain_reading(spark, monkeypatch, heavy, size):
    monkeypatch.setattr(substring_dedup, "HEAVY", heavy)
    monkeypatch.setattr(substring_dedup, "GROUP_WINDOWS", size)
    texts = made_up_texts()
    ids = random.Random(3).sample(range(1000), len(texts))
    rows = list(zip(ids, texts)) + [(ids[30], texts[30]), (None, texts[31])]
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], SCHEMA).repartition(5)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, without_repeated_passages(docs).collect()), key=key) == sorted(expected(rows), key=key)


def test_no_documents_and_null_rows(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    nulls = spark.createDataFrame([(None,) * 7] * 2, SCHEMA)
    assert [tuple(r) for r in without_repeated_passages(nulls).collect()] == [(None, 0, 0, "")] * 2
