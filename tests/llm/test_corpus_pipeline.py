"""The stages of the corpus pipeline on a small table made up for the test."""

import os

import numpy as np
import pytest

import corpus_pipeline
from wattlab.session import checkpoint_dir


def test_each_stage_drops_what_it_should(spark, tmp_path):
    draw = np.random.default_rng(9)
    words = ["".join(draw.choice(list("abcdefghijklmnop"), 5)) for _ in range(2000)]
    prose = [" ".join(draw.choice(words, 120)) for _ in range(30)]
    item = " ".join(draw.choice(words, 35))
    near = " ".join(["other", *prose[1].split()[1:]])
    texts = [*prose, prose[0].upper(), near, prose[2] + " " + item, None, "", "123"]
    rows = [(i if i != 5 else None, t, "en" if i % 2 else None, None, 1, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string").repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "token_ids"]
    left = sorted((r.text for r in out.collect()))
    assert len(left) == 30 and not {texts[32], "", "123", None} & set(left)
    assert (prose[0].upper() in left) != (prose[0] in left) and (prose[1] in left) != (near in left)


@pytest.mark.parametrize("stage", [corpus_pipeline.one_of_equal_texts, corpus_pipeline.one_of_near_copies])
def test_only_numbers_of_dropped_documents_stay_beside_the_corpus(spark, tmp_path, stage):
    text = "one two three four five six seven"
    spark.createDataFrame([(1, text), (2, text), (3, "other"), (4, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    left = stage(spark, spark.read.parquet(f"{tmp_path}/documents"), str(tmp_path))
    assert len({r.doc_id for r in left.collect()} & {1, 2}) == 1 and left.count() == 3
    tables = {f.rsplit("-", 1)[0] for f in set(os.listdir(folder)) - before}
    assert tables == {"numbered-documents", "dropped-rows"}
