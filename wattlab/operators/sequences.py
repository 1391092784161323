"""Sequence jobs over FASTA files stored as lines `(file_id, line_no, line)`.

A line starting with '>' opens a record; the record's sequence is its other
lines with all white space removed. Counting jobs never assemble a record:
lines get their offset inside the record from a blocked running sum, and are
regrouped into overlapping chunks of bounded size (`chunk_size` symbols plus
the longest pattern minus one), so a record of any length spreads over many
tasks and counts combine map-side.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlab.operators.ordered import running_sum, running_sums
from wattlab.session import saved

# Chunk length, in symbols, of the counting jobs.
CHUNK = 1 << 20

# Fragments counted by the k-nucleotide workload.
MOTIFS = ("GGT", "GGTA", "GGTATT", "GGTATTTTAATT", "GGTATTTTAATTTATAGT")

# Patterns counted by the regex-redux workload, each an alternation.
DNA_PATTERNS = (
    "agggtaaa|tttaccct",
    "[cgt]gggtaaa|tttaccc[acg]",
    "a[act]ggtaaa|tttacc[agt]t",
    "ag[act]gtaaa|tttac[agt]ct",
    "agg[act]taaa|ttta[agt]cct",
    "aggg[acg]aaa|ttt[cgt]ccct",
    "agggt[cgt]aa|tt[acg]accct",
    "agggta[cgt]a|t[acg]taccct",
    "agggtaa[cgt]|[acg]ttaccct",
)

# Ordered replacements of the regex-redux workload: (pattern, replacement).
BRACKETS = ("<[^>]*>", "|")
PIPES = ("\\|[^|][^|]*\\|", "-")
REWRITE_RULES = (
    ("tHa[Nt]", "<4>"),
    ("aND|caN|Ha[DS]|WaS", "<3>"),
    ("a[NSt]|BY", "<2>"),
    BRACKETS,
    PIPES,
)


def numbered_lines(lines: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Add `is_header`, `record_no` (headers so far in the file; 0 before the
    first header), the whitespace-free `symbols` of body lines, and
    `offset`, the number of symbols before the line within its file. `line`
    is kept for headers only."""
    df = (lines.select("file_id", "line_no", "line")
               .withColumn("is_header", F.col("line").startswith(">"))
               .withColumn("symbols", F.when(F.col("is_header"), F.lit("")).otherwise(F.regexp_replace("line", r"\s", "")))
               .withColumn("_h", F.col("is_header").cast("bigint"))
               .withColumn("_len", F.length("symbols").cast("bigint"))
               .withColumn("line", F.when(F.col("is_header"), F.col("line"))))
    df = running_sums(df, ["file_id"], "line_no", {"record_no": "_h", "_end": "_len"}, block_size)
    return df.withColumn("offset", F.col("_end") - F.col("_len")).drop("_h", "_end")


def header_fields(header_line):
    """(seq_id, description) of a header line."""
    body = header_line.substr(F.lit(2), F.length(header_line))
    seq_id = F.regexp_extract(body, r"^(\S*)", 1)
    description = F.regexp_replace(F.regexp_replace(body, r"^\S*", ""), r"^\s+|\s+$", "")
    return seq_id, description


def record_starts(numbered: DataFrame) -> DataFrame:
    """One row per record: its header and the file offset where it starts."""
    heads = numbered.filter(F.col("is_header") & (F.col("record_no") > 0))
    seq_id, description = header_fields(F.col("line"))
    return heads.select("file_id", "record_no", F.col("line").alias("header"), seq_id.alias("seq_id"),
                        description.alias("description"), F.col("offset").alias("start"))


def read_sequences(lines: DataFrame) -> DataFrame:
    """One row per record: file_id, record_no, seq_id, description, sequence.

    The sequence is assembled per record (the output holds it whole); lines
    before the first header are ignored; a record without lines has ''.
    """
    numbered = numbered_lines(lines).filter(F.col("record_no") > 0)
    agg = numbered.groupBy("file_id", "record_no").agg(
        F.max(F.when(F.col("is_header"), F.col("line"))).alias("_header"),
        F.collect_list(F.when(~F.col("is_header"), F.struct("line_no", "symbols"))).alias("_parts"),
    )
    seq_id, description = header_fields(F.col("_header"))
    sequence = F.array_join(F.transform(F.array_sort("_parts"), lambda x: x["symbols"]), "")
    return agg.select("file_id", "record_no", seq_id.alias("seq_id"), description.alias("description"),
                      F.coalesce(sequence, F.lit("")).alias("sequence"))


def _width_chunks(text, width: int):
    """`text` cut into consecutive pieces of `width` symbols (the last one
    shorter); an empty text gives an empty array. One pass over the text."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{width}}}"), 0)


def _header_line(seq_id, description):
    return F.concat(F.lit(">"), seq_id,
                    F.when(F.coalesce(description, F.lit("")) != "", F.concat(F.lit(" "), description))
                     .otherwise(F.lit("")))


def fasta_lines(records: DataFrame, width: int = 60, block_size: int = 1 << 16) -> DataFrame:
    """Records back to FASTA lines (file_id, line_no, line): a header then
    the sequence cut into `width`-symbol lines; an empty sequence gives no
    sequence line. Line numbers come from a blocked running sum of each
    record's line count, in record order. Each output row holds only its own
    line, never the whole sequence."""
    n_seq = F.floor((F.length("sequence") + F.lit(width - 1)) / F.lit(width)).cast("bigint")
    counted = records.withColumn("_n", n_seq + F.lit(1))
    counted = running_sum(counted, ["file_id"], "record_no", "_n", "_end", block_size)
    header = _header_line(F.col("seq_id"), F.col("description"))
    all_lines = F.concat(F.array(header), _width_chunks(F.col("sequence"), width))
    exploded = counted.select("file_id", "_end", "_n", F.posexplode(all_lines).alias("_i", "line"))
    line_no = F.col("_end") - F.col("_n") + F.col("_i") + F.lit(1)
    return exploded.select("file_id", line_no.alias("line_no"), "line")


def rewrap_fasta(lines: DataFrame, width: int = 60, block_size: int = 1 << 16) -> DataFrame:
    """FASTA lines rewritten as a header then `width`-symbol sequence lines:
    the same rows as `fasta_lines(read_sequences(lines), width)`, without
    assembling any record.

    Each body line knows its symbol offset inside its record; it is cut at
    the multiples of `width` into at most two pieces plus whole output lines,
    and pieces are regrouped per output line (at most `width` pieces a
    group). Output line numbers come from a running sum of each record's line
    count. A record of any length thus spreads over many tasks.
    """
    numbered = saved(numbered_lines(lines, block_size).filter(F.col("record_no") > 0), "numbered-lines")
    lengths = numbered.groupBy("file_id", "record_no").agg(F.sum("_len").alias("_rec_len"))
    starts = record_starts(numbered)
    n = F.floor((F.col("_rec_len") + F.lit(width - 1)) / F.lit(width)).cast("bigint") + F.lit(1)
    records = starts.join(lengths, ["file_id", "record_no"], "inner").withColumn("_n", n)
    records = running_sum(records, ["file_id"], "record_no", "_n", "_end", block_size)
    records = records.withColumn("_first", F.col("_end") - F.col("_n") + F.lit(1))
    headers = records.select("file_id", F.col("_first").alias("line_no"),
                             _header_line(F.col("seq_id"), F.col("description")).alias("line"))

    body = (numbered.filter(~F.col("is_header") & (F.col("_len") > 0))
                    .join(records.select("file_id", "record_no", "start", "_first"), ["file_id", "record_no"], "inner")
                    .withColumn("_rel", F.col("offset") - F.col("start")))
    rel, length = F.col("_rel"), F.col("_len")
    head_len = F.least(F.pmod(F.lit(width) - F.pmod(rel, F.lit(width)), F.lit(width)), length)
    head = F.struct(F.floor(rel / F.lit(width)).cast("bigint").alias("k"), rel.alias("pos"),
                    F.col("symbols").substr(F.lit(1), head_len.cast("int")).alias("piece"))
    tail_start = rel + head_len
    tail_text = F.col("symbols").substr(F.col("_head_len") + F.lit(1), F.length("symbols"))
    tail_pieces = F.transform(_width_chunks(tail_text, width), lambda c, j: F.struct(
        (F.floor(F.col("_tail_start") / F.lit(width)).cast("bigint") + j).alias("k"),
        (F.col("_tail_start") + j * F.lit(width)).cast("bigint").alias("pos"),
        c.alias("piece")))
    pieces = (body.withColumn("_head_len", head_len.cast("int"))
                  .withColumn("_tail_start", tail_start)
                  .select("file_id", "_first", F.explode(F.concat(
                      F.filter(F.array(head), lambda x: F.length(x["piece"]) > 0), tail_pieces)).alias("_p")))
    grouped = pieces.groupBy("file_id", "_first", F.col("_p.k").alias("k")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_p.pos").alias("pos"), F.col("_p.piece").alias("piece")))).alias("_ps"))
    seq_lines = grouped.select("file_id", (F.col("_first") + F.lit(1) + F.col("k")).alias("line_no"),
                               F.array_join(F.transform("_ps", lambda x: x["piece"]), "").alias("line"))
    return headers.unionByName(seq_lines)


def write_fasta(lines: DataFrame, path: str) -> None:
    """Write each file's lines in order as one text file, in a folder per file_id.

    A file is one ordered stream: its lines meet in one task, which sorts them
    (on disk where memory is short) and writes them as they come.
    """
    (lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
          .select("file_id", "line").write.mode("overwrite").option("maxRecordsPerFile", 0).partitionBy("file_id").text(path))


# -- counting within a record ---------------------------------------------------

def _first_record(numbered: DataFrame, prefix: str) -> DataFrame:
    """Per file, the first record whose header line starts with `prefix`."""
    starts = record_starts(numbered).filter(F.col("header").startswith(prefix))
    return starts.groupBy("file_id").agg(F.min(F.struct("record_no", "start")).alias("_r")).select(
        "file_id", F.col("_r.record_no").alias("record_no"), F.col("_r.start").alias("start"))


def record_chunks(lines: DataFrame, header_prefix: str, overlap: int, chunk_size: int = CHUNK,
                  upper: bool = True) -> tuple[DataFrame, DataFrame]:
    """Chunks of each file's selected record: (chunks, lengths).

    chunks : file_id, chunk, text — `text` holds the record's symbols from
             chunk·size up to (chunk+1)·size + overlap (fewer at the end).
    lengths: file_id, length — the record's symbol count.
    """
    numbered = saved(numbered_lines(lines), "numbered-lines")
    chosen = _first_record(numbered, header_prefix)
    body = (numbered.filter(~F.col("is_header"))
                    .join(chosen, ["file_id", "record_no"], "inner")
                    .select("file_id", (F.col("offset") - F.col("start")).alias("s"), "symbols"))
    lengths = (chosen.select("file_id").join(
        body.groupBy("file_id").agg(F.sum(F.length("symbols")).alias("length")), "file_id", "left")
        .select("file_id", F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length")))
    chunks = text_chunks(body, overlap, chunk_size)
    return (chunks.withColumn("text", F.upper("text")) if upper else chunks), lengths


def text_chunks(body: DataFrame, overlap: int, chunk_size: int) -> DataFrame:
    """Pieces of text `file_id, s, symbols`, s being the symbols before a piece,
    regrouped into chunks `file_id, chunk, text` of `chunk_size` symbols and the
    `overlap` symbols after them (fewer at the end)."""
    n = F.length("symbols")
    c_lo = F.floor(F.greatest(F.col("s") - F.lit(overlap), F.lit(0)) / F.lit(chunk_size)).cast("bigint")
    c_hi = F.floor((F.col("s") + n - 1) / F.lit(chunk_size)).cast("bigint")
    pieces = body.filter(n > 0).withColumn("chunk", F.explode(F.sequence(c_lo, c_hi)))
    grouped = pieces.groupBy("file_id", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("s", "symbols"))).alias("_p"))
    joined = F.array_join(F.transform("_p", lambda x: x["symbols"]), "")
    start_in = (F.col("chunk") * F.lit(chunk_size) - F.col("_p")[0]["s"] + F.lit(1)).cast("int")
    return grouped.select("file_id", "chunk", F.substring(joined, start_in, chunk_size + overlap).alias("text"))


def _overlapping_count(text, fragment: str, chunk_size: int):
    """Occurrences of `fragment` starting in the first chunk_size positions,
    overlaps counted (a zero-width look-ahead match per start)."""
    head = F.substring(text, 1, chunk_size + len(fragment) - 1)
    return F.regexp_count(head, F.lit(f"(?={fragment})"))


def count_fragments(lines: DataFrame, fragments: Sequence[str], header_prefix: str = ">THREE",
                    chunk_size: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """Overlapping counts of each fragment in each file's selected record,
    case-insensitively: (counts (file_id, fragment, count), lengths).
    Files without such a record give no rows; absent fragments count 0."""
    fragments = [f.upper() for f in fragments]
    overlap = max(len(f) for f in fragments) - 1
    chunks, lengths = record_chunks(lines, header_prefix, overlap, chunk_size)
    per_chunk = chunks.select("file_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("fragment"), _overlapping_count(F.col("text"), f, chunk_size).alias("n"))
        for f in fragments])).alias("_x"))
    sums = per_chunk.groupBy("file_id", F.col("_x.fragment").alias("fragment")).agg(F.sum("_x.n").alias("count"))
    every = lengths.select("file_id", F.explode(F.array(*[F.lit(f) for f in fragments])).alias("fragment"))
    counts = every.join(sums, ["file_id", "fragment"], "left").select(
        "file_id", "fragment", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    return counts, lengths


def motif_counts(lines: DataFrame, motifs: Sequence[str] = MOTIFS, header_prefix: str = ">THREE",
                 chunk_size: int = CHUNK) -> DataFrame:
    counts, _ = count_fragments(lines, motifs, header_prefix, chunk_size)
    return counts


def kmer_frequencies(lines: DataFrame, ks: Sequence[int] = (1, 2), alphabet: str = "ACGT",
                     header_prefix: str = ">THREE", chunk_size: int = CHUNK) -> DataFrame:
    """Every k-mer over `alphabet` for each k, with its overlapping count and
    percent = 100 · count / (L − k + 1), L the record length. Windows with
    other symbols count for no k-mer."""
    kmers = ["".join(p) for k in ks for p in itertools.product(alphabet, repeat=k)]
    counts, lengths = count_fragments(lines, kmers, header_prefix, chunk_size)
    k = F.length("fragment")
    denom = F.col("length") - k + F.lit(1)
    out = counts.join(lengths, "file_id", "inner").select(
        "file_id", k.cast("int").alias("k"), F.col("fragment").alias("kmer"), "count",
        F.when(denom > 0, F.lit(100.0) * F.col("count") / denom).alias("percent"))
    return out


# -- whole-file text jobs -----------------------------------------------------------

def file_text(lines: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Each line's part of its file's text: `symbols` is the line without a header
    (from '>' to the end), carriage returns stay, and `s` counts the symbols of the
    lines before. `raw` is the line's length with its line break."""
    df = lines.select("file_id", "line_no", F.regexp_replace("line", "(?s)>.*", "").alias("symbols"), (F.length("line") + 1).cast("bigint").alias("raw"))
    df = df.withColumn("_len", F.length("symbols").cast("bigint"))
    df = running_sums(df, ["file_id"], "line_no", {"_end": "_len"}, block_size)
    return df.withColumn("s", F.col("_end") - F.col("_len")).drop("_end", "_len")


def symbol_sets(pattern: str) -> list[list[str]]:
    """The alternatives of a pattern made of symbols and `[sets]`, each as the symbols allowed at every place."""
    return [[one or many for many, one in re.findall(r"\[([^\]]+)\]|(.)", alternative)] for alternative in pattern.split("|")]


def _greedy_counts(text, own, pattern: str, width: int):
    """For each number of symbols at the start of a chunk that an earlier match may have
    used up (0 to width - 1): matches found from there on, and symbols of the next
    chunk that the last one uses up. `own` is the chunk's length without overlap."""
    # Cutting the text before every possible match visits their places in order.
    pieces = F.split(text, f"(?=(?:{pattern}))")
    first = text.rlike(f"^(?:{pattern})")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array(*[
        F.struct(F.lit(k).cast("bigint").alias("free"), F.lit(0).cast("bigint").alias("n")) for k in range(width)]).alias("ways"))

    def step(seen, piece):
        taken = F.transform(seen["ways"], lambda w: F.when(
            seen["at"] >= w["free"], F.struct((seen["at"] + width).alias("free"), (w["n"] + 1).alias("n"))).otherwise(w))
        return F.struct((seen["at"] + F.length(piece)).alias("at"), F.when((seen["at"] > 0) | first, taken).otherwise(seen["ways"]).alias("ways"))

    return F.aggregate(pieces, start, step, lambda seen: F.transform(
        seen["ways"], lambda w: F.struct(F.greatest(w["free"] - own, F.lit(0)).cast("int").alias("used"), w["n"].alias("n"))))


def pattern_counts(lines: DataFrame, patterns: Sequence[str] = DNA_PATTERNS, chunk_size: int = CHUNK) -> DataFrame:
    """Non-overlapping, case-sensitive match counts of each pattern in each
    file's stripped text, scanned from the left.

    Patterns are alternatives of symbols and sets, all of one length. A match
    may cross from one chunk of text to the next, so each chunk is counted for
    every number of symbols that a match before it may have used up; following
    these through the chunks of a file gives the counts of the whole text.
    """
    if any(len({len(a) for a in symbol_sets(p)}) != 1 for p in patterns):
        raise ValueError("all alternatives of a pattern must have the same length")
    text = saved(file_text(lines), "file-text")
    found = None
    for width in sorted({len(a) for p in patterns for a in symbol_sets(p)}):
        same = [p for p in patterns if len(symbol_sets(p)[0]) == width]
        chunks = text_chunks(text, width - 1, chunk_size)
        own = F.least(F.length("text"), F.lit(chunk_size))
        per_chunk = chunks.select("file_id", "chunk", F.explode(F.array(*[
            F.struct(F.lit(p).alias("pattern"), _greedy_counts(F.col("text"), own, p, width).alias("ways")) for p in same])).alias("_x"))
        ordered = F.array_sort(F.collect_list(F.struct("chunk", F.col("_x.ways").alias("ways"))))
        start = F.struct(F.lit(0).alias("used"), F.lit(0).cast("bigint").alias("n"))
        counted = per_chunk.groupBy("file_id", F.col("_x.pattern").alias("pattern")).agg(F.aggregate(
            ordered, start, lambda seen, c: F.struct(c["ways"][seen["used"]]["used"].alias("used"), (seen["n"] + c["ways"][seen["used"]]["n"]).alias("n")),
            lambda seen: seen["n"]).alias("count"))
        found = counted if found is None else found.unionByName(counted)
    every = text.select("file_id").distinct().select("file_id", F.explode(F.array(*[F.lit(p) for p in patterns])).alias("pattern"))
    return every.join(found, ["file_id", "pattern"], "left").select("file_id", "pattern", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def separable_chunks(text: DataFrame, rules: Sequence[tuple[str, str]], chunk_size: int) -> DataFrame:
    """The text of `file_text` in chunks `file_id, chunk, text` that no match of `rules` crosses.

    A chunk ends between two symbols that stand side by side in no match, at the
    first such place after a multiple of `chunk_size`; where there is none, it
    goes on. Rules are alternatives of symbols and sets.
    """
    joined = sorted({x + y for pattern, _ in rules for places in symbol_sets(pattern) for left, right in itertools.pairwise(places) for x in left for y in right})
    placed = text.withColumn("block", F.floor(F.col("s") / F.lit(chunk_size))).withColumn(
        "cut", F.regexp_instr("symbols", F.lit(f"(?s)(?!{'|'.join(joined)})..")))
    first = placed.groupBy("file_id", "block").agg(F.min(F.when(F.col("cut") > 0, F.struct("line_no", "cut"))).alias("first"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = first.withColumn("earlier", F.coalesce(F.max(F.when(F.col("first").isNotNull(), F.col("block"))).over(before), F.lit(-1)))
    rows = placed.drop("cut").join(first, ["file_id", "block"])
    here, cut = F.col("line_no") - F.col("first.line_no"), F.col("first.cut")
    whole = lambda chunk: F.array(F.struct(chunk.alias("chunk"), F.col("symbols").alias("part")))
    halves = F.array(F.struct(F.col("earlier").alias("chunk"), F.left("symbols", cut).alias("part")),
                     F.struct(F.col("block").alias("chunk"), F.substring("symbols", cut + 1, F.length("symbols")).alias("part")))
    parts = rows.select("file_id", "line_no", F.explode(F.when(here == 0, halves).when(here > 0, whole(F.col("block"))).otherwise(whole(F.col("earlier")))).alias("_x"))
    grouped = parts.groupBy("file_id", F.col("_x.chunk").alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("line_no", F.col("_x.part").alias("part")))).alias("_p"))
    return grouped.select("file_id", "chunk", F.array_join(F.transform("_p", lambda x: x["part"]), "").alias("text"))


def without_brackets(chunks: DataFrame) -> DataFrame:
    """Replace every '<' up to the next '>' by '|', also across chunks; a '<' that nothing closes stays."""
    closes = F.col("text").contains(">")
    opens = F.when(F.substring_index("text", ">", -1).contains("<"), True).when(closes, False)
    order = Window.partitionBy("file_id").orderBy("chunk")
    marks = chunks.select("file_id", "chunk", opens.alias("_opens"), closes.alias("_closes")).select(
        "file_id", "chunk", F.coalesce(F.last("_opens", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("_open"),
        F.coalesce(F.max("_closes").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(False)).alias("_later"))
    text = F.concat(F.when(F.col("_open") & (closes | F.col("_later")), "<").otherwise(""), F.col("text"))
    replaced = F.regexp_replace(text, "<[^>]*>", "|")
    return chunks.join(marks, ["file_id", "chunk"]).select(
        "file_id", "chunk", F.when(F.col("_later"), F.substring_index(replaced, "<", 1)).otherwise(replaced).alias("text"))


def length_without_pipes(chunks: DataFrame) -> DataFrame:
    """Length of each file's text once every pair of pipes with something, but no pipe, between them has become one symbol.

    A chunk is measured for each way it may begin: no pipe waits for its partner,
    one does and nothing follows it yet, or something does.
    """
    mark = "\uffff"
    text = F.col("text")

    def way(waiting: str):
        done = F.regexp_replace(F.concat(F.lit(waiting), text), r"\|[^|][^|]*\|", mark)
        open_ = F.length(F.regexp_extract(done, rf"\|[^|{mark}]*\z", 0))
        return F.struct((F.length(done) - open_).cast("bigint").alias("done"), open_.cast("bigint").alias("open"))

    measured = chunks.select("file_id", F.struct("chunk", text.contains("|").alias("pipes"), F.length("text").cast("bigint").alias("length"),
                                                 F.array(way(""), way("|"), way("|x")).alias("ways")).alias("_c"))
    zero = F.lit(0).cast("bigint")

    def step(seen, c):
        way_in = c["ways"][F.least(seen["open"], F.lit(2)).cast("int")]
        waits = seen["open"] > 0
        return F.struct((seen["done"] + F.when(c["pipes"], way_in["done"]).when(waits, zero).otherwise(c["length"])).alias("done"),
                        F.when(c["pipes"], way_in["open"]).when(waits, seen["open"] + c["length"]).otherwise(zero).alias("open"))

    return measured.groupBy("file_id").agg(F.aggregate(
        F.array_sort(F.collect_list("_c")), F.struct(zero.alias("done"), zero.alias("open")), step, lambda seen: seen["done"] + seen["open"]).alias("final_length"))


def rewrite_sequences(lines: DataFrame, chunk_size: int = CHUNK) -> DataFrame:
    """Apply the ordered replacements to each file's stripped text and report
    raw, stripped and final lengths.

    Texts are rewritten in chunks. The first rules replace a few symbols, so
    chunks end where no match can cross; brackets and pipes may lie any distance
    apart, so what is open at the end of a chunk is carried to the next ones.
    """
    short = [rule for rule in REWRITE_RULES if rule not in (BRACKETS, PIPES)]
    text = saved(file_text(lines), "file-text")
    chunks = separable_chunks(text, short, chunk_size)
    for pattern, replacement in short:
        chunks = chunks.withColumn("text", F.regexp_replace("text", pattern, replacement))
    final = length_without_pipes(without_brackets(saved(chunks, "rewritten-text")))
    lengths = text.groupBy("file_id").agg(F.sum("raw").alias("raw_length"), F.sum(F.length("symbols")).cast("bigint").alias("stripped_length"))
    return lengths.join(final, "file_id")
