"""Scorers: exact counts and spans by brute force, models by accuracy on held-out labels."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tubewatch.llm import queries
from tubewatch.llm.line_quality import quality_scores
from tubewatch.llm.quality_rules import Model, apply_rules, measure
from tubewatch.llm.secrets import candidates, find_secrets
from tubewatch.llm.toxicity import Restorer, known_words, language_model, letter_counts, restore, toxicity_scores
from tubewatch.llm.url_filter import judge_urls
from tubewatch.llm.words import chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "a b", "a\na\n\na b\na", " x", "a b c d e a b c d e f", "\n\n \n \n", "# é | b", "x" * 5000]


def counts(text):
    text = text or ""
    words, earlier, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in earlier
            earlier.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)]


def test_counts_match_brute_force(spark, sf001):
    texts = ODD + [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    parts = list(measure(pa.array(texts), Model(np.zeros(2**18, np.float32), 1.0, 0.0)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = np.column_stack([np.concatenate([p[n] for p in parts]) for n in names])
    assert got.tolist() == [counts(t) for t in texts]


@pytest.mark.parametrize("job, label", [(queries.line_quality, "quality"), (queries.toxicity, "toxic")])
def test_held_out_accuracy(spark, data_dir, job, label):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").where(f"{label} IS NOT NULL").select("doc_id", label)
    rows = job(spark, base).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r[label] for r in rows]) > 0.95


def test_scorers_take_odd_rows_and_no_labels(spark):
    documents = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(ODD)] + [(None, "a", 0.1)], "doc_id BIGINT, text STRING, score DOUBLE")
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    for job in (apply_rules, quality_scores, toxicity_scores):
        assert job(documents, labels).count() == len(ODD) + 1
        assert job(documents.limit(0), labels).count() == 0


@pytest.mark.parametrize("job, label, score", [(apply_rules, "quality", "probability"), (quality_scores, "quality", "score")])
def test_scores_do_not_depend_on_neighbours(spark, sf001, job, label, score):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    real = spark.read.parquet(f"{sf001}/documents.parquet")
    some = [(r["doc_id"], r["text"]) for r in real.limit(300).collect()] + [(-1, "other word"), (-2, "word"), (-3, "word")]
    training = real.join(labels, "doc_id").select("doc_id", "text").collect()
    results = []
    for order in (some, some[::-1], some[::7]):
        # Labelled texts come first in each table, so that every run learns the same model.
        rows = [(r["doc_id"], r["text"]) for r in training] + [(10**9 + i, t) for i, t in order]
        table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(1)
        found = job(table, labels).where(f"doc_id > {9 * 10**8}").collect()
        results.append({r["doc_id"]: r[score] for r in found})
    for other in results[1:]:
        assert all(value == pytest.approx(results[0][doc], abs=1e-6) for doc, value in other.items())


def test_toxicity_is_learned_from_all_labelled_texts(spark):
    # Made-up texts; one insult is found in the last tenth of them alone, by the hash of their number.
    words = [a + b + "n" for a in "bdfgklmp" for b in ("ala", "ebe", "imi", "oro", "udu")]
    insults = {0: "calm", 1: "vorpish", 2: "grimbly"}
    ids = [r[0] for r in spark.range(8000).orderBy(F.xxhash64("id")).collect()]
    kind = {i: (1 + (at >= 7200)) * (i % 2) for at, i in enumerate(ids)}
    rows = [(i, " ".join([words[i % 40], insults[k], words[i // 40 % 40], words[i // 1600]])) for i, k in kind.items()]
    new = [(9000 + k, f"one {word} day") for k, word in insults.items()]
    scores = toxicity_scores(spark.createDataFrame(rows + new, "doc_id BIGINT, text STRING"),
                             spark.createDataFrame([(i, int(k > 0)) for i, k in kind.items()], "doc_id BIGINT, toxic INT"))
    assert {r["doc_id"]: r["predicted"] for r in scores.where("doc_id >= 9000").collect()} == {9000: 0, 9001: 1, 9002: 1}


def test_disguised_words_are_restored(spark, sf001):
    model = language_model(letter_counts(spark.read.parquet(f"{sf001}/documents.parquet")))
    # Made-up disguises.
    for disguised, plain in {"m0r0n": "moron", "tr@sh": "trash", "stuuuupid": "stupid", "sc*um": "scum"}.items():
        assert restore(disguised, model) == plain


def test_letters_set_apart_and_signs_at_the_end(spark, sf001):
    model = language_model(letter_counts(spark.read.parquet(f"{sf001}/documents.parquet")))
    # Made-up disguises, and the plain texts that the words are known from.
    words = known_words(pa.array(["what a loser you are", "an idiot and an ass", "nazi or not", "a"] * 5))
    disguises = {
        "what a l o s e r": "a loser", "i d 1 o t": "idiot", "an i  d  i  o  t, he": "idiot", "y o u l o s e r!!": "you loser",
        "l.o.s.3.r": "loser", "(l-o-s-e-r)": "loser", "an a$$": "ass", "a $ $": "ass", "l0ser!": "loser", "naz!": "nazi", "!diot": "idiot",
        "What a loser!": "", "in 1 2 3 4": "", "you l": "", "o s e r": "oser",
    }
    restorer = Restorer(model, words)
    restored = [found for part in chunks(pa.array(disguises)) for found in restorer(part)]
    read = {text: " ".join(dict.fromkeys(found.split())) for text, found in zip(disguises, restored)}
    assert read == disguises


def test_secrets_and_their_owners(spark):
    # Made-up credentials; none was ever valid.
    key, copied = "AKIA" + "Q7RZ2MX9LT4WB8NC", "0123456789abcdef01234567"
    rows = [(1, f'é password = "{key}"', "a", "en"), (2, f"see {copied}", "a", "en"), (3, f"see {copied}", "b", "en"), (4, None, None, None),
            (5, "secret: token", "c", "en")]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["live"]) for s in r["spans"]]
             for r in find_secrets(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, lang STRING")).collect()}
    assert found == {1: [("assign", 2, 34, True), ("access", 14, 34, True)], 2: [("hex", 4, 28, False)], 3: [("hex", 4, 28, False)], 4: [], 5: []}
    assert candidates("token=abc token=abcdef")[0][1:3] == (10, 22)


def test_secret_digests(spark, odd):
    row = queries.secret_spans(spark, odd).where("n_assign + n_access + n_hex = 0").first()
    assert row["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_longest_rule_wins(spark):
    urls = {"http://a.EXAMPLE.org/es/x?q": "block", "https://example.org/en/2": "allow", "http://notexample.org/es/": "allow",
            "http://example.org": None, "x.com/de/": None, None: None, "http://b.com/de/1#a": "block", "http://h?/de/": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    labelled = spark.createDataFrame([], "url STRING, blocked INT")
    got = {r["page_id"]: r for r in judge_urls(pages, labelled, queries.URL_RULES).collect()}
    for i, verdict in enumerate(urls.values()):
        assert got[i]["verdict"] == (verdict or "allow") and (got[i]["rule"] is None) == (verdict is None)
    assert (got[0]["host"], got[0]["path"], got[4]["host"], got[7]["path"]) == ("a.example.org", "/es/x", "", "")
