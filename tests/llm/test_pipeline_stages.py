"""All stages of the corpus pipeline, from documents to training sequences."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tubewatch.llm.stored import stored


def test_sequences_decode_to_the_mixed_texts(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = f"{data_dir}/{folder}"
        docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("spans", F.lit(1))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stored(stage(spark, docs, base), "stage")
            assert result.columns == docs.columns, name
            docs = result
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, base).collect()

        sequences, texts = defaultdict(list), defaultdict(list)
        for r in packed:
            sequences[r["sequence_id"]].append((r["offset"], r["length"]))
            texts[r["doc_id"], r["row"]].append((r["piece"], r["ids"]))
        for places in sequences.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 2048
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        decoded = Counter()
        for (doc_id, _), pieces in texts.items():
            ids = [i for _, part in sorted(pieces) for i in part]
            assert ids.pop() == 0
            decoded[doc_id, tokenizer.decode(ids, skip_special_tokens=False)] += 1
        assert decoded == Counter((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect())


def test_pipeline_keeps_every_stage(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert {"doc_id", "row", "ids", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.where("size(ids) != length").count() == 0 < packed.count()
