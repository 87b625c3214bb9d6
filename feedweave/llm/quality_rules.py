"""Quality rules as a ledger: every rule is evaluated once and leaves one failure bit per document.

The ledger keeps the measurements and a bitmask of failed rules. A policy is a versioned set of
rules, so a new policy, or the question what a rule alone removes, reads the ledger's bits and
never the texts. Null and empty texts measure 0 everywhere and fail ``few_words``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm import arrays
from feedweave.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 8

#: Each rule's failure condition over the measurements; its position is its bit in the ledger.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "2 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 5 AND 2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
}
#: Policies by version: the rules a document must pass.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _measure(part: pa.RecordBatch) -> list[np.ndarray]:
    data, offsets = arrays.flat(part.column("text"))
    begins, ends, firsts = arrays.words(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(firsts))
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    char_starts = ((data & 0xC0) != 0x80) & ~arrays.SPACE[data]

    breaks = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    line_begins, line_ends = breaks[:-1], breaks[1:]
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(data) else line_ends
    lines = np.flatnonzero(np.searchsorted(begins, line_begins) < np.searchsorted(begins, line_ends))
    line_owner = (np.searchsorted(offsets, line_begins[lines], "right") - 1).astype(np.uint64)
    line_keys = arrays.mix(arrays.span_hashes(data, line_begins[lines], line_ends[lines]) + arrays.mix(line_owner + np.uint64(1)))
    _, first = np.unique(line_keys, return_index=True)
    rows = len(offsets) - 1
    n_lines = np.bincount(line_owner.astype(np.int64), minlength=rows)
    distinct = np.bincount(line_owner[first].astype(np.int64), minlength=rows)

    windows, at = arrays.ngrams(arrays.span_hashes(data, begins, ends), firsts, WINDOW)
    at = at[_repeated(arrays.mix(windows + arrays.mix(owner[at] + np.uint64(1))))]
    repeat = arrays.covered(at, at + WINDOW, len(begins))
    return [
        np.diff(firsts),
        arrays.per_text(char_starts, offsets),
        arrays.per_text(symbol[data], offsets),
        n_lines,
        n_lines - distinct,
        arrays.per_text(repeat, firsts),
    ]


def ledger(docs: DataFrame) -> DataFrame:
    """Per document the measurements and ``failures``, the bitmask of failed rules."""

    def measure(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                columns = [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in _measure(part))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_MEASURES])

    measured = docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{m} long" for m in _MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("int"))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(mask(policy)) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy, how many documents fail it and how many fail nothing else.

    The second number is what dropping the rule would give back. Documents are first counted per
    distinct bitmask, of which there are at most 2 to the power of the number of rules.
    """
    failed = rows.select(F.col("failures").bitwiseAND(mask(policy)).alias("failed")).groupBy("failed").count()
    rules = [F.struct(F.lit(r).alias("rule"), F.lit(1 << k).alias("bit")) for k, r in enumerate(RULES) if r in POLICIES[policy]]
    return (
        failed.select("failed", "count", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, whether it fails the base rules, and whether policy v1 keeps it."""
    return ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures",
    )
