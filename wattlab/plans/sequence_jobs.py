"""Sequence and matrix jobs over `fasta_lines` and `matrix_entries`."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from wattlab.operators import matrix as M
from wattlab.operators import sequences as Q
from wattlab.session import new_folder, saved
from wattlab.sources.tables import read_table

WIDTH = 60


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "fasta_lines")


def read_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.read_sequences(_lines(spark, tables_dir))


_RECORDS_CTE = r"""
numbered AS (
  SELECT file_id, line_no, line, starts_with(line, '>') AS h,
         CAST(sum(CASE WHEN starts_with(line, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file_id ORDER BY line_no) AS BIGINT) AS record_no
  FROM fasta_lines),
rec AS (
  SELECT file_id, record_no, max(CASE WHEN h THEN line END) AS header,
         coalesce(string_agg(CASE WHEN NOT h THEN regexp_replace(line, '\s', '', 'g') END, '' ORDER BY line_no), '') AS sequence
  FROM numbered WHERE record_no > 0 GROUP BY file_id, record_no),
records AS (
  SELECT file_id, record_no, regexp_extract(substr(header, 2), '^(\S*)', 1) AS seq_id,
         regexp_replace(regexp_replace(substr(header, 2), '^\S*', ''), '^\s+|\s+$', '', 'g') AS description, sequence
  FROM rec)
"""

READ_SEQUENCES_SQL = f"WITH {_RECORDS_CTE.strip()}\nSELECT * FROM records"


def write_sequences_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite all FASTA files, one text file per file_id under `out_dir` (by
    default a new folder under the checkpoint folder), and return their lines."""
    lines = saved(Q.rewrap_fasta(_lines(spark, tables_dir), width=WIDTH), "fasta-lines")
    Q.write_fasta(lines, out_dir or new_folder(spark, "fasta-files"))
    return lines


WRITE_SEQUENCES_SQL = f"""
WITH {_RECORDS_CTE.strip()},
cnt AS (SELECT *, 1 + CAST(ceil(length(sequence) / {WIDTH}.0) AS BIGINT) AS n FROM records),
ends AS (SELECT *, sum(n) OVER (PARTITION BY file_id ORDER BY record_no) AS e FROM cnt),
ex AS (SELECT *, unnest(range(n)) AS i FROM ends)
SELECT file_id, CAST(e - n + i + 1 AS BIGINT) AS line_no,
       CASE WHEN i = 0 THEN '>' || seq_id || CASE WHEN description <> '' THEN ' ' || description ELSE '' END
            ELSE substr(sequence, CAST((i - 1) * {WIDTH} + 1 AS BIGINT), {WIDTH}) END AS line
FROM ex
"""

_THREE_CTE = _RECORDS_CTE.strip() + """,
three AS (
  SELECT file_id, upper(arg_min(sequence, record_no)) AS seq
  FROM (SELECT r.*, n.line AS header FROM records r JOIN numbered n
        ON n.file_id = r.file_id AND n.record_no = r.record_no AND n.h)
  WHERE starts_with(header, '>THREE') GROUP BY file_id)
"""


def kmer_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.kmer_frequencies(_lines(spark, tables_dir), ks=(1, 2))


_KMERS = ", ".join(f"('{''.join(p)}')" for k in (1, 2) for p in itertools.product("ACGT", repeat=k))

KMER_FREQUENCIES_SQL = f"""
WITH {_THREE_CTE},
kmers AS (SELECT kmer FROM (VALUES {_KMERS}) t(kmer)),
pos AS (SELECT file_id, seq, unnest(range(1, length(seq) + 1)) AS p FROM three),
seen AS (SELECT file_id, substr(seq, p, 1) AS kmer FROM pos
         UNION ALL SELECT file_id, substr(seq, p, 2) FROM pos WHERE p + 1 <= length(seq)),
counts AS (SELECT file_id, kmer, count(*) AS n FROM seen GROUP BY ALL)
SELECT t.file_id, CAST(length(k.kmer) AS INTEGER) AS k, k.kmer, coalesce(c.n, 0) AS count,
       CASE WHEN length(t.seq) - length(k.kmer) + 1 > 0
            THEN 100.0 * coalesce(c.n, 0) / (length(t.seq) - length(k.kmer) + 1) END AS percent
FROM three t CROSS JOIN kmers k LEFT JOIN counts c ON c.file_id = t.file_id AND c.kmer = k.kmer
"""


def motif_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.motif_counts(_lines(spark, tables_dir))


_MOTIFS = ", ".join(f"('{m}')" for m in Q.MOTIFS)

MOTIF_COUNTS_SQL = f"""
WITH {_THREE_CTE},
motifs AS (SELECT fragment FROM (VALUES {_MOTIFS}) t(fragment)),
pos AS (SELECT file_id, seq, unnest(range(1, length(seq) + 1)) AS p FROM three)
SELECT t.file_id, m.fragment,
       (SELECT count(*) FROM pos WHERE pos.file_id = t.file_id AND substr(pos.seq, pos.p, length(m.fragment)) = m.fragment) AS count
FROM three t CROSS JOIN motifs m
"""

_FILE_TEXT_CTE = """
texts AS (
  SELECT file_id, CAST(sum(length(line) + 1) AS BIGINT) AS raw_length,
         string_agg(regexp_replace(line, '>.*', ''), '' ORDER BY line_no) AS stripped
  FROM fasta_lines GROUP BY file_id)
"""


def pattern_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.pattern_counts(_lines(spark, tables_dir))


_PATTERNS = ", ".join(f"('{p}')" for p in Q.DNA_PATTERNS)

PATTERN_COUNTS_SQL = f"""
WITH {_FILE_TEXT_CTE.strip()},
patterns AS (SELECT pattern FROM (VALUES {_PATTERNS}) t(pattern))
SELECT t.file_id, p.pattern, CAST(len(regexp_extract_all(t.stripped, p.pattern)) AS BIGINT) AS count
FROM texts t CROSS JOIN patterns p
"""


def rewrite_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rewrite_sequences(_lines(spark, tables_dir))


def _rewritten(expr: str) -> str:
    for pattern, replacement in Q.REWRITE_RULES:
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return expr


REWRITE_SEQUENCES_SQL = f"""
WITH {_FILE_TEXT_CTE.strip()}
SELECT file_id, raw_length, CAST(length(stripped) AS BIGINT) AS stripped_length,
       CAST(length({_rewritten('stripped')}) AS BIGINT) AS final_length
FROM texts
"""


def gram_multiply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.gram_ones(read_table(spark, tables_dir, "matrix_entries"))


_A_CTE = "a AS (SELECT matrix_id, i, j, sum(v) AS v FROM matrix_entries WHERE v IS NOT NULL GROUP BY ALL)"

GRAM_MULTIPLY_SQL = f"""
WITH {_A_CTE},
y AS (SELECT matrix_id, i, sum(v * 1.0) AS y FROM a GROUP BY ALL),
z AS (SELECT a.matrix_id, a.j, sum(a.v * y.y) AS x FROM a JOIN y ON y.matrix_id = a.matrix_id AND y.i = a.i GROUP BY ALL),
shape AS (SELECT matrix_id, max(j) + 1 AS n FROM matrix_entries GROUP BY ALL),
cols AS (SELECT matrix_id, unnest(range(n)) AS j FROM shape)
SELECT c.matrix_id, c.j, coalesce(z.x, 0.0) AS value FROM cols c LEFT JOIN z ON z.matrix_id = c.matrix_id AND z.j = c.j
"""

ROUNDS = 10


def spectral_norm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.spectral_norm(spark, read_table(spark, tables_dir, "matrix_entries"), rounds=ROUNDS)


def _spectral_norm_sql(rounds: int) -> str:
    ctes = [_A_CTE, "x0 AS (SELECT DISTINCT matrix_id, j, 1.0 AS x FROM a)"]
    for step in range(1, 2 * rounds + 1):
        ctes.append(f"y{step} AS (SELECT a.matrix_id, a.i, sum(a.v * p.x) AS y FROM a JOIN x{step - 1} p "
                    f"ON p.matrix_id = a.matrix_id AND p.j = a.j GROUP BY ALL)")
        ctes.append(f"x{step} AS (SELECT a.matrix_id, a.j, sum(a.v * q.y) AS x FROM a JOIN y{step} q "
                    f"ON q.matrix_id = a.matrix_id AND q.i = a.i GROUP BY ALL)")
    v, u = f"x{2 * rounds - 1}", f"x{2 * rounds}"
    ctes.append(f"uv AS (SELECT u.matrix_id, sum(u.x * v.x) AS uv FROM {u} u JOIN {v} v ON v.matrix_id = u.matrix_id AND v.j = u.j GROUP BY ALL)")
    ctes.append(f"vv AS (SELECT matrix_id, sum(x * x) AS vv FROM {v} GROUP BY ALL)")
    ctes.append("m AS (SELECT DISTINCT matrix_id FROM matrix_entries)")
    body = ",\n".join(ctes)
    return (f"WITH {body}\nSELECT m.matrix_id, round_even(CASE WHEN vv.vv <> 0 THEN sqrt(uv.uv / vv.vv) END * 1e9, 0) / 1e9 AS norm\n"
            "FROM m LEFT JOIN uv ON uv.matrix_id = m.matrix_id LEFT JOIN vv ON vv.matrix_id = m.matrix_id")


SPECTRAL_NORM_SQL = _spectral_norm_sql(ROUNDS)
