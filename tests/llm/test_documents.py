"""Corpus operators against brute-force readings of small, odd tables made up here."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.oracle import check_against_sql
from tubewatch.llm import components as components_module
from tubewatch.llm import jaccard_join, mixing, packing, queries
from tubewatch.llm.components import components
from tubewatch.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from tubewatch.llm.line_dedup import repeated_chunks, without_lines
from tubewatch.llm.stored import stored
from tubewatch.llm.tokens import encoder

SCHEMA = "doc_id BIGINT, text STRING, source STRING, row INT, size INT"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_documents():
    """Made-up documents: copies, near copies, nulls, blanks, and one very long text."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t ", "one", "one two", "One TWO", "a b c d e", "a b c d e"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            near = base.copy()
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join([" ".join(near[:40]), " ".join(near[40:])]))
    texts.append(" ".join(rng.choice(words) for _ in range(60_000)))
    rows = [(i * 3, t, [None, "a", "b", "é"][i % 4], 1, 2) for i, t in enumerate(texts)]
    return rows + [rows[8], (None, "one", "a", 1, 2)]


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        got = queries.exact_copies(spark, base)
        con_sql = queries.EXACT_DEDUP_SQL.replace("FROM documents", f"FROM read_parquet('{base}/documents.parquet')")
        check_against_sql(got, base, con_sql, "exact copies")


def test_one_row_of_each_text_stays(docs, empty, rows):
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter({r[1] or "" for r in rows})
    assert sum(r["kept"] for r in exact_duplicates(docs).collect()) == len({r[1] or "" for r in rows})
    smallest = {r["text_sha256"]: r["keep_id"] for r in exact_duplicates(docs, keep="smallest").collect()}
    assert min(smallest.values()) == 0
    assert exact_duplicates(empty).count() == 0


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [4096, 2])
def test_similar_groups_match_all_pairs(docs, rows, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    sets = [shingles(r[1]) for r in rows]
    link = [[i != j and bool(a) and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if j == i or link[i][j]) for i in range(len(rows))]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g], sum(row)) for r, s, g, row in zip(rows, sets, group, link))
    assert Counter(map(tuple, jaccard_join.jaccard_components(docs).collect())) == expected


def test_one_row_of_each_group_stays(spark, docs, empty):
    text = lambda name, last="": " ".join(f"{name}{i}" for i in range(60)) + last
    rows = [(1, text("a")), (None, text("a", " more")), (None, text("b")), (None, None), (None, text("c")), (None, text("c", " more")),
            (2, text("d")), (3, text("d", " more")), (3, text("e")), (3, text("f")), (3, text("f"))]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert Counter((r["doc_id"], (r["text"] or "-")[0]) for r in kept) == Counter(
        [(1, "a"), (None, "b"), (None, "-"), (None, "c"), (2, "d"), (3, "e"), (3, "f")])
    assert jaccard_join.one_of_each_group(docs).columns == docs.columns
    assert jaccard_join.one_of_each_group(empty).count() == 0


def test_similar_groups_of_an_empty_table(empty):
    assert jaccard_join.jaccard_components(empty).count() == 0


@pytest.mark.parametrize("few", [0, components_module.FEW_EDGES])
def test_components_of_chains_and_stars(spark, monkeypatch, few):
    tables = []
    monkeypatch.setattr(components_module, "stored", lambda frame, purpose: tables.append(purpose) or stored(frame, purpose))
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (5, 4)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"), few).collect()}
    assert len({got[i] for i in range(61)}) == 1 and len({got[i] for i in range(100, 140)}) == 1 and got[0] != got[100]
    assert few == 0 or tables == ["edges", "merges"]  # a few edges take no rounds


def test_ids_equal_the_tokenizer(rows):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    texts = [r[1] for r in rows] + ["  a  b ", "x  y", "x\u0085 y", "it's  we'll\n\n go", "日本 語", "<|endoftext|> a ", "a\x1c b"]
    for text, ids in zip(texts, encoder(folder).encode(pa.array(texts))):
        assert ids.tolist() == reference.encode(text or "", add_special_tokens=False).ids


def test_packing_is_gapless_whole_and_tight(docs, empty):
    pieces = packing.token_pieces(docs, os.environ["TOKENIZER_DIR"], with_ids=True)
    got = packing.pack(pieces, group_pieces=20).toPandas()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= packing.CAPACITY
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got.itertuples())
    assert got["sequence_id"].nunique() <= got["length"].sum() / packing.CAPACITY + 2
    assert packing.packed_documents(empty, os.environ["TOKENIZER_DIR"]).count() == 0


def test_no_packing_beats_the_bound():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 101, 40)
        bins, offsets, left = packing.best_fit(lengths, 100)
        assert packing.fewest_bins(lengths, 100) <= len(left)
        assert (np.bincount(bins, lengths) + left == 100).all()
    assert packing.fewest_bins(np.array([51] * 5), 100) == 5


def test_mix_reaches_its_targets(spark, sf001, docs, empty):
    got = queries.source_mix(spark, sf001).toPandas()
    by_target = got.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert ((by_target["taken"] - by_target["target"]).abs() <= 2 * mixing.BLOCK_WORDS + 0.01 * by_target["target"]).all()
    assert (got["taken"] <= 2 * got["size"]).all()
    assert abs(got["taken"].sum() / got["size"].sum() - mixing.SHARE) < 0.02
    report = mixing.mix_report(docs)
    assert Counter(map(tuple, report.collect())) == Counter(map(tuple, mixing.mix_report(docs).collect()))
    words = sum(len(WORD.findall(r["text"])) for r in mixing.mixed_documents(docs).collect())
    assert words == sum(r["taken"] for r in report.collect())
    assert mixing.mix_report(empty).count() == 0


@pytest.mark.parametrize("direct", [mixing._DIRECT_DRAW, 0])
def test_halves_vary_by_chance_at_any_size(monkeypatch, direct):
    monkeypatch.setattr(mixing, "_DIRECT_DRAW", direct)
    totals = np.array([600, 0, 300, 100]) * (1 if direct else 1_000_000)
    size, first = int(totals.sum()), int(totals.sum()) // 4
    drawn = np.array([mixing._halves(totals, first, seed) for seed in range(2000 if direct else 200)])
    assert (drawn.sum(axis=1) == first).all() and (drawn >= 0).all() and (drawn <= totals).all()
    expected = totals * (first / size) * (1 - first / size) * (size - totals) / (size - 1)
    assert np.allclose(drawn.var(axis=0), expected, rtol=0.15 if direct else 0.45)
    assert np.allclose(drawn.mean(axis=0), totals * (first / size), atol=4 * np.sqrt(expected.max() / len(drawn)))


def test_permutations_hit_every_place():
    for size in (1, 2, 7, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 3).tolist()) == list(range(size))


def test_repeated_passages(spark, docs, empty):
    long = " ".join(f"x{i}" for i in range(60))
    rows = [(1, f"intro here\n{long}\nend"), (2, f"{long}"), (3, f"\n\nother\n{long}"), (4, "short\nline"), (5, "short\nline"), (6, None)]
    got = {r["doc_id"]: [(s["from_line"], s["to_line"]) for s in r["removed"]]
           for r in repeated_chunks(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert got == {1: [], 2: [(0, 1)], 3: [(3, 4)], 4: [], 5: [], 6: []}
    assert without_lines(rows[2][1], got[3]) == "\n\nother"
    assert repeated_chunks(docs).count() == docs.count()
    assert repeated_chunks(empty).count() == 0


def test_passages_of_short_lines_between_other_lines(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for n_lines in range(2, 11):
        passage = [" ".join(f"p{n_lines}x{i}y{k}" for k in range(-(-52 // n_lines))) for i in range(n_lines)]
        for copy in range(4):
            doc_id = n_lines * 10 + copy
            above, below = ([f"{side}{doc_id} {i} {rng.random()}" for i in range(rng.randint(1, 4))] for side in "ab")
            if copy == 3:
                above.append("Home")  # a line that many documents share
            rows.append((doc_id, "\n".join(above + passage + below)))
            expected[doc_id] = ([(len(above), len(above) + n_lines)], n_lines * -(-52 // n_lines)) if copy else ([], 0)
    song = "\n".join(["la la"] * 12)  # overlaps its own copies
    rows += [(1, song), (2, f"Home\n{song}\nHome")]
    expected |= {1: ([(5, 12)], 14), 2: ([(1, 13)], 24)}
    got = {r["doc_id"]: ([(s["from_line"], s["to_line"]) for s in r["removed"]], r["removed_words"])
           for r in repeated_chunks(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert got == expected
