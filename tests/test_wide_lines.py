from wattlab.operators.export import wide_line

# Made-up records of one run: no metrics, a NULL value, and first, middle and last keys of the header.
RECORDS = """
SELECT * FROM VALUES ('r,1', timestamp'2026-02-01 10:00:00.9', 'go', 'fasta', map('k0001', 5L, 'k0300', CAST(NULL AS BIGINT), 'k0500', -7L)),
                     ('r2', CAST(NULL AS TIMESTAMP), 'c', 'fasta', CAST(map() AS MAP<STRING, BIGINT>)),
                     ('r3', CAST(NULL AS TIMESTAMP), 'c', 'fasta', map('k0400', 1L, 'k0002', 3L, 'other', 4L))
       t(run_id, measured_at, language, benchmark, metrics)"""


def test_wide_line_has_a_field_for_every_key(spark):
    keys = [f"k{n:04}" for n in range(1, 501)]
    lines = [r.line.rsplit(",", 500) for r in spark.sql(RECORDS).select(wide_line(keys).alias("line")).collect()]
    assert [x[0] for x in lines] == ['"r,1",2026-02-01 10:00:00,go,fasta', "r2,,c,fasta", "r3,,c,fasta"]
    found = [{k: v for k, v in zip(keys, x[1:], strict=True) if v} for x in lines]
    assert found == [{"k0001": "5", "k0500": "-7"}, {}, {"k0002": "3", "k0400": "1"}]
    assert [r.line for r in spark.sql(RECORDS).select(wide_line([]).alias("line")).collect()][1] == "r2,,c,fasta"


def test_a_record_is_searched_for_its_own_metrics_only(spark):
    """One lookup in the expression, however many keys the header has."""
    size = lambda n: wide_line([f"k{i}" for i in range(n)])._jc.toString().count("metrics")
    assert size(500) == size(5)
