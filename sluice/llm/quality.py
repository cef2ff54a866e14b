"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger holds the measurements and one
bit per failed rule, so a new policy, or the question what a rule costs, needs a pass
over two small columns and not over the texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Characters of scripts without spaces between words: Thai to Burmese, Khmer, Tai, Chinese and Japanese.
UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3000-\u312f\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\uff00-\uff9f\U00020000-\U0003ffff]+"
)


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails``, a SQL condition on the measurements, holds.

    ``n_unspaced`` counts the characters of scripts without spaces between words.
    """

    name: str
    fails: str


#: Rule number i owns bit i of the ledger.  Append new rules; never reuse a number.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_words"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR (word_chars > 20 * n_words AND 2 * n_unspaced <= word_chars)"),
)

#: Rules that each version of the policy enforces.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length"),
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of WINDOW words that occurs at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    word = np.fromiter(map(hash, words), np.int64, len(words))
    window = np.zeros(n, np.int64)
    for i in range(WINDOW):
        window = window * 0x5851F42D4C957F2D + word[i : i + n]
    ranked = np.sort(window)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(window, twice)
    inside = np.zeros(len(words), bool)
    for i in range(WINDOW):
        inside[i : i + n] |= starts
    return int(inside.sum())


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """The MEASURES of one UTF-8 text; ``word_chars`` counts bytes that start a character."""
    words = text.split()
    letters = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(letters.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def unspaced_chars(text: bytes) -> int:
    """How many characters of one UTF-8 text are UNSPACED."""
    return 0 if text.isascii() else sum(map(len, UNSPACED.findall(text.decode("utf-8", "replace"))))


@F.arrow_udf(StructType([StructField(m, LongType()) for m in (*MEASURES, "n_unspaced")]))
def measured(texts: pa.Array) -> pa.Array:
    names = [*MEASURES, "n_unspaced"]
    rows = [(*measure_text(t or b""), unspaced_chars(t or b"")) for t in pc.cast(texts, pa.binary()).to_pylist()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def failure_bits(rules: tuple[Rule, ...] = RULES) -> Column:
    """Bit i is set where rule i fails; reads the MEASURES and ``n_unspaced``."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def quality_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc, MEASURES, n_unspaced, failures)`` for every row of ``docs``.

    Words are separated by ASCII white space.  A null or empty text has no words and
    fails ``few_words``.  Repeated rows give repeated ledger rows.
    """
    return (
        docs.select(F.struct("*").alias("doc"), measured("text").alias("m"))
        .select("doc", "m.*")
        .withColumn("failures", failure_bits(rules))
    )


def policy_mask(policy: int, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy version enforces."""
    numbers = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << numbers[name] for name in POLICIES[policy])


def passes(policy: int, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: int, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy does: ``(rule, n_failed, n_only)``.

    ``n_failed`` counts the documents that fail the rule, ``n_only`` those that would
    be kept without it.  The ledger is first counted by distinct bit pattern.
    """
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(
        F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failed")
    ).count()
    numbered = [(i, rule.name) for i, rule in enumerate(rules) if mask >> i & 1]
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, name in numbered
    ]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("failed", "count", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only"),
        )
    )
