import os

import pytest

from oracle import assert_same
from wattlab.plans import sequence_jobs as J

CASES = [
    ("read_sequences", ["fasta_lines"]),
    ("write_sequences", ["fasta_lines"]),
    ("kmer_frequencies", ["fasta_lines"]),
    ("motif_counts", ["fasta_lines"]),
    ("pattern_counts", ["fasta_lines"]),
    ("rewrite_sequences", ["fasta_lines"]),
    ("gram_multiply", ["matrix_entries"]),
    ("spectral_norm", ["matrix_entries"]),
]


@pytest.mark.parametrize("name,tables", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sequence_job_matches_sql(spark, data_root, name, tables, sf):
    tables_dir = os.path.join(data_root, sf)
    job = getattr(J, f"{name}_job")
    sql = getattr(J, f"{name.upper()}_SQL")
    n = assert_same(job(spark, tables_dir), sql, tables_dir, tables)
    assert n > 0
