"""Counts and rewrites in small chunks against the same work on whole texts."""

import glob
import os
import random
import re

import pytest

from wattlab.operators import sequences as Q
from wattlab.plans.sequence_jobs import write_sequences_job


def files(spark, texts):
    rows = [(k, n, line) for k, text in enumerate(texts) for n, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def random_texts(symbols, seed):
    """Made-up files: lines of random length, some headers, some lines that break off in a header."""
    draw = random.Random(seed)
    line = lambda: "".join(draw.choices(symbols, k=draw.randrange(0, 40)))
    return ["\n".join(draw.choices([line(), ">x " + line(), line() + ">y"], [20, 1, 1])[0] for _ in range(draw.randrange(1, 60))) for _ in range(12)] + ["", ">only a header"]


def stripped(text):
    return re.sub(">.*\n|\n", "", text + "\n")


@pytest.mark.parametrize("chunk_size", [5, 16])
def test_pattern_counts_equal_those_of_whole_texts(spark, chunk_size):
    patterns = ["aa", "aca|cac", "a[ac]|ca", "agggtaaa|tttaccct", "[ac][ac][ac][ac]"]
    texts = random_texts("aaaccg", chunk_size)
    got = {(r.file_id, r.pattern): r["count"] for r in Q.pattern_counts(files(spark, texts), patterns, chunk_size).collect()}
    assert got == {(k, p): len(re.findall(p, stripped(t))) for k, t in enumerate(texts) for p in patterns}


def test_pattern_of_unequal_alternatives_is_refused(spark):
    with pytest.raises(ValueError, match="same length"):
        Q.pattern_counts(files(spark, ["a"]), ["aa|a"])


@pytest.mark.parametrize("symbols", ["tHaNDScWBYg\r", "tHat", "ag<|", "ga|x|", "aNt<gggggggggggg|"])
@pytest.mark.parametrize("chunk_size", [7])
def test_rewritten_lengths_equal_those_of_whole_texts(spark, symbols, chunk_size):
    texts = random_texts(symbols, len(symbols) + chunk_size)
    got = {r.file_id: tuple(r)[1:] for r in Q.rewrite_sequences(files(spark, texts), chunk_size).collect()}
    for k, text in enumerate(texts):
        out = stripped(text)
        for pattern, replacement in Q.REWRITE_RULES:
            out = re.sub(pattern, replacement, out)
        assert got[k] == (len(text) + 1, len(stripped(text)), len(out)), text


def test_one_text_file_for_each_sequence_file(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "files")
    rows = write_sequences_job(spark, os.path.join(data_root, "sf0.001"), out).collect()
    for file_id in {r.file_id for r in rows}:
        (path,) = glob.glob(os.path.join(out, f"file_id={file_id}", "part-*"))
        with open(path) as f:
            assert f.read().splitlines() == [r.line for r in sorted(rows, key=lambda r: r.line_no) if r.file_id == file_id]


@pytest.mark.parametrize("job", [Q.pattern_counts, Q.rewrite_sequences, Q.kmer_frequencies, Q.motif_counts, Q.rewrap_fasta])
def test_later_steps_read_a_saved_table(spark, data_root, job):
    source = os.path.join(data_root, "sf0.001", "fasta_lines.parquet")
    assert not any(f.endswith("fasta_lines.parquet") for f in job(spark.read.parquet(source)).inputFiles())
