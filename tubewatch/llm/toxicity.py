"""Toxicity of texts whose writers disguise words.

A disguised word is read as the output of a noisy channel: letters replaced by
look-alike signs, drawn out, or set apart by spaces or dots.  Every sign of such
a word opens a few readings, and a gap between single letters may end a word or
mean nothing.  The Viterbi path through that lattice, under a character language
model of the corpus and the words of labelled texts, is the restored word or
words.  Plain words pass as they are.  A text is scored by how strongly its restored words, or their
beginnings, speak for toxicity in labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.learning import held_out, known_labels, logistic, sigmoid
from tubewatch.llm.stored import stored
from tubewatch.llm.words import LOWER_ASCII, Texts, chunks

TOXIC_AT = 0.5
#: Words speak for a label only if they are found before so many different words.
LEAST_CONTEXTS = 5
#: A word or beginning is known from this share of all words on, so at most 500,000 words are.
LEAST_SHARE = 2e-6
BEGINNINGS = (6, 5, 4)
#: Toxic texts weigh as much as all others in training; a corpus has about one in five at most.
PRIOR_ODDS = 0.2
#: A text's evidence counts words this many times likelier in toxic texts.
STRONG = math.log(8)
#: Evidence up to this isn't looked at.
SPEAKS = 1.0

#: What a sign may stand for, and the cost of each such reading.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SIGN_COST = 1.0
#: Signs that resemble a letter are seldom mere decoration.
DROP_COST = 8.0
#: Disguised words are mostly known ones; about one in a thousand is not.
UNKNOWN_COST = 7.0

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Classes of characters in the language model: 0 ends a word, 27 is any other letter.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[list(_LETTERS.encode())] = np.arange(1, 27)
_CLASS[0x80:] = 27
_CLASSES = 28

_LETTER_BYTE = np.zeros(256, dtype=bool)
_LETTER_BYTE[list((_LETTERS + _LETTERS.upper()).encode())] = True
_LETTER_BYTE[0x80:] = True
_LOOKALIKE_BYTE = np.zeros(256, dtype=bool)
_LOOKALIKE_BYTE[list("".join(LOOKALIKES).encode("ascii", "ignore"))] = True
_SIGN_BYTE = _LOOKALIKE_BYTE.copy()
_SIGN_BYTE[list(b"*._-")] = True
#: Punctuation around a word; the second kind may also stand for a letter of it.
_AROUND, _AROUND_OR_LETTER = ".,;:?*_-)[]\"'", "!("
_DRAWN_OUT = re.compile(r"(.)\1\1")


class Evidence(NamedTuple):
    """Trained scorer: log odds by hash of a word or beginning, and the last regression."""

    keys: np.ndarray
    odds: np.ndarray
    weights: np.ndarray


def letter_counts(documents: DataFrame) -> np.ndarray:
    """How often each class of character follows each two, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for part in chunks(batch.column(0)):
                of = np.concatenate([[0, 0], _CLASS[LOWER_ASCII[part.data]], [0, 0]])
                total += np.bincount((of[:-2] * _CLASSES + of[1:-1]) * _CLASSES + of[2:], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["code", "n"])

    found = (documents.select(F.col("text").cast("string")).mapInArrow(count, "code long, n long")
             .groupBy("code").agg(F.sum("n").alias("n")).toArrow())  # at most one row for each three classes
    total = np.zeros(_CLASSES ** 3)
    total[found["code"].to_numpy()] = found["n"].to_numpy()
    return total.reshape(_CLASSES, _CLASSES, _CLASSES)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a class after two others, smoothed by the last one alone."""
    pair = counts.sum(axis=0) + 0.1
    pair /= pair.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * pair[None]) / (counts.sum(axis=2, keepdims=True) + 5))


def known_words(texts: pa.Array, times: np.ndarray | None = None) -> dict[str, float]:
    """Log probability of every word that some texts repeat, in lower case.

    A text counts as often as ``times`` says, or once.
    """
    count: Counter[str] = Counter()
    times = np.ones(len(texts)) if times is None else times
    for part in chunks(texts):
        begin, end, of_text = part.runs(_LETTER_BYTE[part.data])
        _, first, word = np.unique(part.hashes(begin, end, LOWER_ASCII), return_index=True, return_inverse=True)
        n = np.bincount(word, np.repeat(times[part.first:part.first + part.size], np.diff(of_text)), len(first))
        for a, b, some in zip(begin[first].tolist(), end[first].tolist(), n.tolist()):
            count[part.data[a:b].tobytes().decode("utf-8").lower()] += some
    total = max(1, count.total())
    return {word: math.log(n / total) for word, n in count.items() if n >= LEAST_CONTEXTS}


def with_beginnings(words: dict[str, float]) -> dict[str, float | None]:
    """The words and all their beginnings; those that are no words themselves have no value."""
    return {word[:n]: None for word in words for n in range(1, len(word))} | words


def restore(word: str, model: np.ndarray, lexicon: dict[str, float | None] | None = None) -> str:
    """The likeliest plain word or words behind a disguised one, in lower case.

    A state is the last two letters read.  A sign may be read as a letter it
    resembles or dropped; a letter that repeats the one before may be dropped.
    A space ends a word or means nothing.  From the start of a word, a word of
    the lexicon (see with_beginnings) may be read at once.
    """
    signs = word.lower()
    # Texts are chains of (text before, letters), as a run of letters may be long.
    states: list[dict[tuple[str, str], tuple[float, tuple | None]]] = [{} for _ in range(len(signs) + 2)]
    states[0]["", ""] = (0.0, None)
    number = lambda c: (ord(c) - 96 if "a" <= c <= "z" else 27) if c else 0
    drawn_out = _DRAWN_OUT.search(signs.replace(" ", "")) is not None
    readings = [sign if sign.isalpha() else LOOKALIKES.get(sign, "") for sign in signs]

    def offer(at: int, state: tuple[str, str], value: float, text: tuple | None) -> None:
        if state not in states[at] or value > states[at][state][0]:
            states[at][state] = (value, text)

    def read_known(start: int, value: float, text: tuple | None) -> None:
        begun = [("", value)]
        for at in range(start, len(signs)):
            if not readings[at]:
                continue
            begun = [(some + letter, v - SIGN_COST * (letter != signs[at]))
                     for some, v in begun for letter in readings[at] if some + letter in lexicon]
            if not begun:
                return
            if at + 1 == len(signs) or signs[at + 1] == " ":
                for known, v in begun:
                    if lexicon[known] is not None:
                        offer(min(at + 2, len(signs)), (known[-1], ""), v + lexicon[known], (text, known + " "))

    for at, sign in enumerate(signs):
        starts = [best for (_, second), best in states[at].items() if not second]
        if lexicon and starts and sign != " ":
            read_known(at, *max(starts, key=lambda best: best[0]))
        for (first, second), (value, text) in states[at].items():
            for letter in readings[at]:
                step = model[number(first), number(second), number(letter)] - SIGN_COST * (letter != sign)
                offer(at + 1, (second, letter), value + step - UNKNOWN_COST * (not second), (text, letter))
            if not sign.isalpha():
                offer(at + 1, (first, second), value - DROP_COST * bool(readings[at]), text)
            elif drawn_out and second == sign:
                offer(at + 1, (first, second), value, text)
            if sign == " " and second:
                offer(at + 1, (second, ""), value + model[number(first), number(second), 0], (text, " "))
        states[at] = {}
    ends = [(value + (model[number(a), number(b), 0] if b else 0), text) for (a, b), (value, text) in states[len(signs)].items()]
    text, letters = max(ends, key=lambda end: end[0])[1] if ends else None, []
    while text:
        text, last = text
        letters.append(last)
    return "".join(reversed(letters)).strip()


def _disguised(texts: Texts) -> Iterator[tuple[int, str]]:
    """Words with signs among their letters, drawn-out letters, or letters set apart.

    Each comes with the byte where it begins.  Letters set apart come as one
    string with a space for every gap.
    """
    data = texts.data
    if len(data) < 2:
        return
    letter = np.concatenate([_LETTER_BYTE[data], np.zeros(4, bool)])
    sign = np.concatenate([_SIGN_BYTE[data], np.zeros(4, bool)])
    n = len(data)
    before_letter = letter[1:n + 1] | sign[1:n + 1] & (letter[2:n + 2] | sign[2:n + 2] & letter[3:n + 3])
    odd = sign[:n] & before_letter
    odd[2:] |= letter[2:n] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (data[2:] < 0x80)
    starts, ends, _ = texts.words()
    letters = np.append(0, np.cumsum(letter[:n]))
    # A sign that resembles a letter makes any word with letters odd, also at its end.
    words = np.unique(np.searchsorted(starts, np.flatnonzero(odd | _LOOKALIKE_BYTE[data]), side="right") - 1)
    for i in words[letters[ends[words]] > letters[starts[words]]].tolist():
        yield int(starts[i]), data[starts[i]:ends[i]].tobytes().decode("utf-8")

    begin, end, of_text = texts.runs(letter[:n] | _LOOKALIKE_BYTE[data])
    if len(begin) < 3:
        return
    # A bracket before a letter opens a remark, exclamation marks after it end a sentence.
    begin = begin + ((data[begin] == ord("(")) & (end - begin > 1))
    bare = np.maximum.accumulate(np.where(data != ord("!"), np.arange(n), -1))[end - 1] + 1
    end = np.where(bare > begin, bare, end)
    characters = texts.characters()
    single = characters[end] - characters[begin] == 1
    together = single[1:] & single[:-1]
    inner = of_text[(of_text > 0) & (of_text < len(begin))]
    together[inner - 1] = False
    edge = np.diff(np.concatenate([[False], together, [False]]).astype(np.int8))
    for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
        if b - a >= 2 and letters[end[b]] > letters[begin[a]]:
            yield int(begin[a]), " ".join(data[x:y].tobytes().decode("utf-8") for x, y in zip(begin[a:b + 1].tolist(), end[a:b + 1].tolist()))


class Restorer:
    """Finds the disguised words of texts and restores them."""

    def __init__(self, model: np.ndarray, words: dict[str, float]):
        self.model = model
        self.lexicon = with_beginnings(words)
        self.known: dict[str, str] = {}

    def _read(self, word: str) -> str:
        whole = word.strip(_AROUND)
        inner = whole.strip(_AROUND + _AROUND_OR_LETTER)
        if whole != inner:
            plain = restore(whole, self.model, self.lexicon)
            if plain != inner.lower() and self.lexicon.get(plain) is not None:
                return plain
        if inner.isalpha() and not _DRAWN_OUT.search(inner.lower()):
            return ""  # a plain word after all
        return restore(inner, self.model, self.lexicon)

    def _plain(self, word: str) -> str:
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[word] = self._read(word)
        return self.known[word]

    def __call__(self, texts: Texts) -> list[str]:
        """The restored words of each text, a line each; plain words aren't repeated."""
        found: list[list[str]] = [[] for _ in range(texts.size)]
        for at, word in _disguised(texts):
            found[int(np.searchsorted(texts.bounds, at, side="right")) - 1].append(self._plain(word))
        return ["\n".join(words) for words in found]


def _word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of letters and of its beginnings, a row per word, and the words of each text."""
    begin, end, of_text = texts.runs(_LETTER_BYTE[texts.data])
    tops = [texts.hashes(begin, np.minimum(end, begin + n), LOWER_ASCII) ^ np.uint64(n) for n in BEGINNINGS]
    return np.column_stack([texts.hashes(begin, end, LOWER_ASCII), *tops]), of_text


def _measures(texts: pa.Array, restorer: Restorer, keys: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Per text: its strongest evidence, and how many words speak strongly for toxicity (a logarithm), to two places."""
    bits = np.uint64(64 - 20)
    slot = np.zeros(2**20, dtype=bool)
    slot[(keys[odds > SPEAKS] >> bits).astype(np.int64)] = True
    out = []
    for column in (texts, pa.array([words for part in chunks(texts) for words in restorer(part)], pa.string())):
        rows = []
        for part in chunks(column):
            found, of_text = _word_keys(part)
            strength = np.zeros(len(found))
            maybe = np.flatnonzero(slot[(found >> bits).astype(np.int64)].any(axis=1)) if len(keys) else []
            if len(maybe):
                some = found[maybe]
                at = np.minimum(np.searchsorted(keys, some), len(keys) - 1)
                known = keys[at] == some
                # The whole word decides if it is known, else its longest known beginning.
                strength[maybe] = np.where(known.any(axis=1), odds[at[np.arange(len(at)), known.argmax(axis=1)]], 0)
            owner = np.repeat(np.arange(part.size), np.diff(of_text))
            most = np.zeros(part.size)
            np.maximum.at(most, owner, strength)
            rows.append(np.column_stack([most, np.bincount(owner, strength > STRONG, minlength=part.size)]))
        out.append(np.concatenate(rows) if rows else np.zeros((0, 2)))
    return np.column_stack([np.maximum(out[0][:, 0], out[1][:, 0]), np.log1p(out[0][:, 1] + out[1][:, 1])]).round(2)


def labelled_once(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text outside the held-out fold: ``text``, ``toxic``, and which ``half`` it is in.

    Copies of a text count as one, which is toxic if most of them are.
    """
    texts = documents.where(F.col("text").isNotNull() & ~held_out()).select("doc_id", F.col("text").cast("string"))
    same = F.xxhash64("text").alias("same")
    one = texts.select("doc_id", same).join(known_labels(labels, "toxic"), "doc_id").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("label") > 0.5).cast("long").alias("toxic"))
    # There are as many labels as texts, so they are never broadcast.
    return stored(texts.select("*", same).join(one.hint("merge"), ["doc_id", "same"]).select(
        "text", "toxic", F.pmod("same", F.lit(2)).alias("half")), "labelled-texts")


def word_counts(texts: DataFrame) -> DataFrame:
    """How often clean and toxic texts hold each run of letters: ``word``, ``clean`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for part in chunks(batch.column(0)):
                begin, end, of_text = part.runs(_LETTER_BYTE[part.data])
                _, first, word = np.unique(part.hashes(begin, end, LOWER_ASCII), return_index=True, return_inverse=True)
                bad = np.bincount(word, np.repeat(toxic[part.first:part.first + part.size], np.diff(of_text)), len(first))
                begin, size = begin[first], end[first] - begin[first]
                bounds = np.append(0, np.cumsum(size))
                letters = LOWER_ASCII[part.data[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], size)]]
                words = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters))
                n = np.bincount(word, minlength=len(first))
                yield pa.RecordBatch.from_arrays([words, pa.array(n - bad.astype(np.int64)), pa.array(bad.astype(np.int64))],
                                                 names=["word", "clean", "toxic"])

    return (texts.select("text", "toxic").mapInArrow(count, "word string, clean long, toxic long")
            .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def key_counts(words: DataFrame) -> DataFrame:
    """The counts of word_counts by hash of a word or beginning, ``key``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0)):
                for column in _word_keys(part)[0].T:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column.copy().view(np.int64)),
                         batch.column(1).slice(part.first, part.size), batch.column(2).slice(part.first, part.size)],
                        names=["key", "clean", "toxic"])

    return (words.mapInArrow(keys, "key long, clean long, toxic long")
            .groupBy("key").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def context_counts(texts: DataFrame, some: np.ndarray) -> DataFrame:
    """In how many contexts ``some`` keys stand, and how many of these are toxic, in thousandths.

    A context is the word after, so near copies of a text add little.  One that
    both kinds of texts hold counts in part.  ``half_n`` and ``half_toxic`` are
    from the first half of the texts alone.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0)):
                found, of_text = _word_keys(part)
                after = np.append(found[1:, 0], np.uint64(0))[:len(found)]
                after[of_text[1:][np.diff(of_text) > 0] - 1] = 0
                owner = np.repeat(np.arange(part.size) + part.first, np.diff(of_text))
                row, column = np.nonzero(some[np.minimum(np.searchsorted(some, found), len(some) - 1)] == found)
                of = pa.array(owner[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[row, column].view(np.int64)), pa.array(after[row].view(np.int64)),
                     batch.column(1).take(of), batch.column(2).take(of)], names=["key", "after", "toxic", "half"])

    pairs = texts.select("text", "toxic", "half").mapInArrow(find, "key long, after long, toxic long, half long")
    part = lambda toxic: F.round(1000 * F.avg(toxic)).cast("long")
    contexts = pairs.groupBy("key", "after").agg(
        part(F.col("toxic")).alias("all"), part(F.when(F.col("half") == 0, F.col("toxic"))).alias("first"))
    return contexts.groupBy("key").agg(F.count("all").alias("n"), F.sum("all").alias("toxic"), F.count("first").alias("half_n"),
                                       F.coalesce(F.sum("first"), F.lit(0)).alias("half_toxic"))


def train(texts: DataFrame, model: np.ndarray) -> tuple[dict[str, float], Evidence]:
    """The known words, and the scorer, from all texts of labelled_once.

    Only counts of words that are frequent enough to be known leave the
    executors.  The odds of words from one half of the texts are weighed by the
    labels of the other half; the scorer then takes the odds from all texts.
    """
    words = stored(word_counts(texts), "word-counts")
    clean, toxic = (n or 0 for n in words.agg(F.sum("clean"), F.sum("toxic")).first())
    if not clean or not toxic:
        return {}, Evidence(np.zeros(0, np.uint64), np.zeros(0), np.zeros(3))
    # The side with more words counts less, so that both weigh the same.
    of_clean, of_toxic = min(1.0, toxic / clean), min(1.0, clean / toxic)
    weighed = F.col("clean") / of_toxic + F.col("toxic") / of_clean
    known = (F.col("clean") + F.col("toxic") >= LEAST_CONTEXTS) & (weighed >= LEAST_SHARE * 2 * max(clean, toxic))
    frequent = words.where(known).select("word", weighed.alias("n")).toArrow().sort_by("word")
    lexicon = known_words(frequent["word"], frequent["n"].to_numpy())

    def odds(n: np.ndarray, bad: np.ndarray) -> np.ndarray:
        return np.log((bad * of_toxic + 0.1) / ((n - bad) * of_clean + 1)).round(2)

    counts = key_counts(words).where(known).toArrow()
    keys, good, bad = (counts[c].to_numpy() for c in ("key", "clean", "toxic"))
    keys = keys.view(np.uint64)
    speaks = odds(good + bad, bad) > SPEAKS
    some = np.sort(keys[speaks])
    if not len(some):
        return lexicon, Evidence(np.zeros(0, np.uint64), np.zeros(0), np.zeros(3))
    contexts = context_counts(texts, some).toArrow()

    def evidence(n: str, bad: str) -> tuple[np.ndarray, np.ndarray]:
        # Words that speak for nothing are known too: their beginnings aren't looked at.
        of, bad_of = contexts[n].to_numpy(), contexts[bad].to_numpy() / 1000
        useful = of >= LEAST_CONTEXTS
        found = np.concatenate([keys[~speaks], contexts["key"].to_numpy().view(np.uint64)[useful]])
        value = np.concatenate([np.zeros((~speaks).sum()), odds(of, bad_of)[useful]])
        order = np.argsort(found)
        return found[order], value[order]

    half = evidence("half_n", "half_toxic")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model, lexicon)
        for batch in batches:
            strongest, many = _measures(batch.column(0), restorer, *half).T
            yield pa.RecordBatch.from_arrays([pa.array(strongest), pa.array(many), batch.column(1)], names=["strongest", "many", "toxic"])

    measured = (texts.where("half = 1").select("text", "toxic").mapInArrow(measure, "strongest double, many double, toxic long")
                .groupBy("strongest", "many", "toxic").agg(F.count("*").alias("n")).toArrow()  # few, as measures are rounded
                .sort_by([(c, "ascending") for c in ("strongest", "many", "toxic")]))
    strongest, many, label, n = (measured[c].to_numpy() for c in measured.column_names)
    weights = logistic(np.column_stack([strongest, many]), label, times=n)
    weights[-1] += math.log(PRIOR_ODDS)
    return lexicon, Evidence(*evidence("n", "toxic"), weights)


def score(texts: pa.Array, restorer: Restorer, evidence: Evidence) -> np.ndarray:
    """Toxicity of each text from 0 to 1."""
    return sigmoid(_measures(texts, restorer, evidence.keys, evidence.odds) @ evidence.weights[:-1] + evidence.weights[-1])


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The language model counts all documents; the scorer comes from all labelled
    texts outside the held-out fold.  Null and empty texts
    get the score of a text without evidence, repeated rows each their own row.
    Without labels of both kinds every score is 0.5.
    """
    model = language_model(letter_counts(documents))
    words, evidence = train(labelled_once(documents, labels), model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model, words)
        for batch in batches:
            scores = score(batch.column(2), restorer, evidence)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= TOXIC_AT).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", held_out().alias("held_out"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {id_type}, held_out boolean, score double, predicted int")
