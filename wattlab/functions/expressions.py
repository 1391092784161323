"""Column expressions shared by the operators.

Everything here builds a `Column` from built-in Spark functions, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlab import catalog


def trim_ws(c: Column) -> Column:
    """Strip outer white space of every kind (spaces, tabs, line breaks).

    Spark's `trim` removes only spaces, so a regular expression is used.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def key_part(c: Column) -> Column:
    """One part of a metric key: lower-case, runs of other characters as '_',
    outer '_' removed; empty becomes NULL so `concat_ws` drops it."""
    s = F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_")
    return F.nullif(F.btrim(s, F.lit("_")), F.lit(""))


def metric_key(metric: Column, detail: Column, unit: Column) -> Column:
    """Normalised key `metric-detail-unit`; NULL and empty parts vanish with
    their separator and three empty parts give the empty string."""
    return F.concat_ws("-", key_part(metric), key_part(detail), key_part(unit))


def workload_condition(type_col: Column, phase_col: Column,
                       markers: Iterable[str] = catalog.SYSTEM_PHASE_MARKERS) -> Column:
    """Filter condition for readings of type exactly TOTAL outside bracketed
    system phases; NULL (dropped by a filter) for NULL type or phase. Kept a
    plain conjunction so `type = 'TOTAL'` is pushed to the Parquet scan."""
    pattern = "(?i)\\[(" + "|".join(markers) + ")\\]"
    # Few labels have a bracket; only those are held against the pattern.
    return (type_col == F.lit("TOTAL")) & ~(phase_col.contains("[") & phase_col.rlike(pattern))


def is_workload_reading(type_col: Column, phase_col: Column,
                        markers: Iterable[str] = catalog.SYSTEM_PHASE_MARKERS) -> Column:
    """The workload condition as a flag: false, never NULL, for NULL type or phase."""
    return F.coalesce(workload_condition(type_col, phase_col, markers), F.lit(False))


def normalise_token(c: Column) -> Column:
    """Token form used to match catalog names: trimmed, lower-cased, and with
    '-', '_' and spaces deleted."""
    return F.translate(F.lower(trim_ws(c)), "-_ ", "")


def _plain_token(name: str) -> str:
    return name.strip().lower().replace("-", "").replace("_", "").replace(" ", "")


def catalog_lookup(token: Column, names: Iterable[str]) -> Column:
    """Canonical name for a raw token, or NULL when it names nothing.

    The catalog is a literal map inside the expression, so the lookup needs
    neither a join nor a broadcast.
    """
    pairs = []
    for name in names:
        pairs += [F.lit(_plain_token(name)), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), normalise_token(token))


# A phase label: outer white space, anything up to and including the first
# '_', white space, a language token that starts with neither white space nor
# '-' and runs to the next '-', then a benchmark token that ends in a
# non-space character, then outer white space.
LABEL_PATTERN = r"(?s)^\s*[^_]*_\s*([^\s-][^-]*)-(.*\S)\s*$"


def label_parts(phase: Column) -> tuple[Column, Column]:
    """Language and benchmark tokens of a phase label such as
    `005_Go-Binary-Trees`; both NULL when the label is malformed.

    The label is trimmed, everything through the first '_' is dropped, the
    rest is trimmed again and split at its first '-'. A missing separator or
    an empty side makes the label malformed. One anchored pattern states all
    of it, so each token costs a single regular expression match.
    """
    lang = F.nullif(F.regexp_extract(phase, LABEL_PATTERN, 1), F.lit(""))
    bench = F.when(lang.isNotNull(), F.regexp_extract(phase, LABEL_PATTERN, 2))
    return lang, bench


def resolution_status(language: Column, benchmark: Column, lang_token: Column) -> Column:
    """'ok', 'malformed', 'unknown language' (also when both are unknown) or
    'unknown benchmark'."""
    return (
        F.when(lang_token.isNull(), F.lit("malformed"))
        .when(language.isNull(), F.lit("unknown language"))
        .when(benchmark.isNull(), F.lit("unknown benchmark"))
        .otherwise(F.lit("ok"))
    )


def round_half_even(c: Column, decimals: int) -> Column:
    """Scale, round half to even, scale back: the rounding of the reports.

    Spark's `round` and `bround` on doubles differ from it on some inputs.
    """
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the divisor is zero or NULL."""
    return F.when(den != F.lit(0), num / den)


def literal_map(mapping: Mapping[str, str]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def display_name(language: Column,
                 exceptions: Mapping[str, str] = catalog.DISPLAY_NAME_EXCEPTIONS,
                 names: Iterable[str] = catalog.LANGUAGES) -> Column:
    """Report name of a language: capitalised, with the listed exceptions;
    names outside the catalog stay as they are."""
    names = tuple(names)
    capitalised = F.concat(F.upper(language.substr(1, 1)), language.substr(F.lit(2), F.length(language)))
    return (
        F.when(language.isin(*exceptions.keys()), F.try_element_at(literal_map(exceptions), language))
        .when(language.isin(*names), capitalised)
        .otherwise(language)
    )


def execution_model(language: Column,
                    interpreted: Iterable[str] = catalog.INTERPRETED,
                    jit_or_vm: Iterable[str] = catalog.JIT_OR_VM,
                    ahead_of_time: Iterable[str] = catalog.AHEAD_OF_TIME) -> Column:
    return (
        F.when(language.isin(*interpreted), F.lit("interpreted"))
        .when(language.isin(*jit_or_vm), F.lit("jit_or_vm"))
        .when(language.isin(*ahead_of_time), F.lit("ahead_of_time"))
    )
