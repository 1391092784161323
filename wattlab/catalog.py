"""Fixed vocabularies of the measurement study.

These lists are the study's own definitions: the languages and workloads it
measures, the phase markers its meter writes, the display names and execution
classes used in reports, and the marker strings of a fatal measuring log.
They are plain constants so every operator can take them as defaults and a
caller can pass other values.
"""

from __future__ import annotations

# Canonical language names, in catalog order.
LANGUAGES = (
    "c", "cpp", "csharp", "dart", "erlang", "fsharp", "go", "haskell", "java",
    "lua", "nodejs", "ocaml", "perl", "php", "python", "ruby", "rust", "swift",
)

# Canonical workload names, in catalog order; fibonacci can be exported but
# is never measured.
MEASURED_BENCHMARKS = (
    "binary-trees", "fannkuch-redux", "k-nucleotide", "n-body", "regex-redux",
    "spectral-norm", "fasta", "mandelbrot",
)
BENCHMARKS = MEASURED_BENCHMARKS + ("fibonacci",)

# Bracketed phase names the meter uses for system phases (matched in any case).
SYSTEM_PHASE_MARKERS = ("baseline", "installation", "boot", "idle", "runtime", "remove")

# Display names that are not simply the capitalised language name.
DISPLAY_NAME_EXCEPTIONS = {
    "cpp": "C++",
    "csharp": "C#",
    "fsharp": "F#",
    "nodejs": "JavaScript",
    "ocaml": "OCaml",
    "php": "PHP",
}

# Execution model of each language.
INTERPRETED = ("python", "perl")
JIT_OR_VM = ("erlang", "nodejs", "ruby", "php", "lua")
AHEAD_OF_TIME = tuple(l for l in LANGUAGES if l not in INTERPRETED + JIT_OR_VM)

# Container id of each language in per-container metric names; only nodejs
# differs from its language name.
CONTAINER_IDS = {lang: ("node" if lang == "nodejs" else lang) for lang in LANGUAGES}

# Workloads that read an input file, and the ones that read none.
IO_HEAVY_BENCHMARKS = ("k-nucleotide", "regex-redux")
NO_INPUT_BENCHMARKS = ("binary-trees", "fannkuch-redux", "n-body", "spectral-norm", "fasta", "mandelbrot")

# Case-sensitive markers of a fatal line in a measuring session's log.
FATAL_MARKERS = (
    "Final_exception (",
    "Final_exception:",
    "ConfigurationCheckError",
    "Error: Base exception occured in runner.py",
)

# Unit conversion by column-name suffix: suffix -> (new suffix, divisor).
UNIT_RULES = {
    "ug": ("g", 1e6),
    "uj": ("j", 1e6),
    "us": ("s", 1e6),
    "bytes": ("mb", 1e6),
    "mw": ("w", 1e3),
}

# Column names of the merged (one row per run and phase) measurement table.
ID_COLUMNS = ("run_id", "measured_at", "language", "benchmark")
CPU_ENERGY = "cpu_energy_rapl_msr_component__package_0__uj"
RUN_TIME = "phase_time_syscall_system__system__us"
# The same two metrics as keys of raw readings.
CPU_KEY = "cpu_energy_rapl_msr_component-package_0-uj"
TIME_KEY = "phase_time_syscall_system-system-us"
CONTAINER_FAMILIES = (
    "disk_total_read_cgroup_container",
    "disk_total_write_cgroup_container",
    "network_total_cgroup_container",
)
PLAIN_METRICS = (
    "cpu_carbon_rapl_msr_component__package_0__ug",
    "cpu_energy_rapl_msr_component__package_0__uj",
    "embodied_carbon_share_machine__system__ug",
    "memory_carbon_rapl_msr_component__dram_0__ug",
    "memory_energy_rapl_msr_component__dram_0__uj",
    "network_carbon_formula_global__formula__ug",
    "network_energy_formula_global__formula__uj",
    "network_power_formula_global__formula__mw",
    "phase_time_syscall_system__system__us",
)


def collapsed_container_column(family: str) -> str:
    """Neutral name of a per-container family once only the run's own is kept."""
    return f"{family}__container__bytes"


def container_column(family: str, container_id: str) -> str:
    """Column of one container in the wide export files."""
    return f"{family}__{container_id}_container__bytes"


MERGED_METRICS = tuple(sorted(PLAIN_METRICS + tuple(collapsed_container_column(f) for f in CONTAINER_FAMILIES)))

# Converted metric names used by the reports (cell means are in these units).
CPU_ENERGY_J = "cpu_energy_rapl_msr_component__package_0__j"
TIME_S = "phase_time_syscall_system__system__s"
MEMORY_ENERGY_J = "memory_energy_rapl_msr_component__dram_0__j"
CPU_CARBON_G = "cpu_carbon_rapl_msr_component__package_0__g"
DISK_READ_MB = "disk_total_read_cgroup_container__container__mb"
DISK_WRITE_MB = "disk_total_write_cgroup_container__container__mb"
