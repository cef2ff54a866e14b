"""Secrets in texts: fixed patterns, and values in credential contexts that are hard to guess.

Words like ``password`` in front of a value make a credential context.  Whether the value
is a secret, and not ordinary text, is judged by its guess cost: the cheapest way to
put it together from common words, dates, repeats, keyboard walks and brute force.  The
common words are those of the scanned documents themselves, by frequency, after a few that
people like in passwords.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sluice.llm.text import lower_ascii
from sluice.session import ensure_checkpoint_dir

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Further contexts: other names for a password, also as the end of a longer name, with other signs or as an XML
#: element, and passwords in urls.  A quoted value ends at its quote, any other at a space, quote, comma or bracket.
CONTEXT = re.compile(
    r"""(?:(?<![^\W_])|(?-i:(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=PASS|PWD|SECRET|TOKEN)))"""
    r"""(?:password|passwd|passphrase|pwd|pass|secret(?:[_-]?key)?|token|api[_-]?key|credentials?)\b"""
    r"""(?:["']?[\x20\t]*+(?:=>|:=|[:=]|\bis\b)[\x20\t]*+(?:"([^"\n]{6,200})"|'([^'\n]{6,200})'|["']?([^\s"'<>,;]{6,}))|>([^\s<>]{6,})</)"""
    r"""|://[^\s:/@]+:(?=[^\s/@]{6,}@)([^\s"'<>,;@]{6,})""",
    re.ASCII | re.IGNORECASE,
)
#: Code that looks a value up, such as ``config.password()``.
CALL = re.compile(r"[A-Za-z_][\w.]*\(.*", re.ASCII)

#: Lower-case strings of which a text has at least one if ASSIGN or CONTEXT matches in it.
HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "://")

#: Guesses, as a power of ten, from which a value counts as a secret.
MIN_COST = 10.0
#: Words that people put in passwords, the most common first.
COMMON_WORDS = (
    "password qwerty admin welcome letmein monkey dragon master login princess sunshine football baseball iloveyou "
    "shadow superman batman trustno hello freedom whatever computer internet service test guest root user secret "
    "changeme default example sample please summer winter spring autumn monday friday january december love money "
    "house family happy flower orange banana cookie coffee pepper ginger summer tiger eagle falcon soccer hockey "
    "hunter ranger killer jordan michael jennifer thomas robert daniel charlie andrew joshua matthew george william "
    "the and for you not with this that from have your value none null true false string text name key token"
).split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: What can be said aloud may be a word of some language, found in a list of 100,000.
WORDLIKE = re.compile(r"(?:[bcdfghj-np-tv-xz]{0,3}[aeiouy]{1,3})+[bcdfghj-np-tv-xz]{0,3}")
WORDLIKE_COST, WORDLIKE_LENGTHS = 5.0, range(4, 15)


def _walks(rows: tuple[str, ...]) -> set[str]:
    """Neighbouring pairs of keys, in both directions."""
    return {pair for row in rows for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}


WALKS = _walks(KEYBOARD)
#: Lengths of the words that are learned, and how many there are at most.
WORD_LENGTHS, VOCABULARY = (3, 15), 20_000


def word_ranks(words: Iterable[str]) -> dict[str, int]:
    """The place of each word among COMMON_WORDS and then ``words``, the most common first."""
    return {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), 1)}


RANKS = word_ranks(())


def learn_words(docs: DataFrame, size: int = VOCABULARY) -> list[str]:
    """The words a-z that make up ``1 / size`` of all texts or more, so ``size`` at most; the most frequent first."""
    ensure_checkpoint_dir(docs.sparkSession)
    words = docs.select(F.explode(F.split(lower_ascii(F.col("text")), "[^a-z]+", -1)).alias("word"))
    counts = words.where(F.length("word").between(*WORD_LENGTHS)).groupBy("word").count().where("count > 1").checkpoint()
    least = (counts.agg(F.sum("count").alias("n")).first().n or 0) / size
    return [row.word for row in sorted(counts.where(F.col("count") >= least).collect(), key=lambda row: (-row[1], row.word))]


def brute_force(char: str) -> float:
    """The cost, as a power of ten, of guessing one character."""
    if char.isdigit() or char in "-_. ":
        return 1.0
    return math.log10(26) if char.isalpha() and char.islower() else math.log10(52) if char.isalpha() else math.log10(95)


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """Guesses needed for ``value``, as a power of ten, by the cheapest segmentation.

    ``ranks`` has the words that are tried, each with its place by frequency.

    Dynamic programming over the end of the last segment.  Every segment adds a small
    cost for its kind and place, so many small segments aren't cheaper than brute force.
    """
    low = value.lower()
    best = [0.0] + [math.inf] * len(value)
    run = walk = 0  # where the current repeat and keyboard walk begin
    for end in range(1, len(value) + 1):
        last = end - 1
        if last and value[last] != value[last - 1]:
            run = last
        if last and low[last - 1 : end] not in WALKS:
            walk = last
        options = [best[last] + brute_force(value[last])]
        if end - run >= 3:
            options.append(best[run] + 1 + brute_force(value[last]) + math.log10(end - run))
        if end - walk >= 3:
            options.append(best[walk] + 2 + math.log10(end - walk))
        for start in range(max(0, end - WORD_LENGTHS[1]), end - 2):
            if rank := ranks.get(low[start:end]):
                capitals = 0 if value[start:end].islower() else 1
                options.append(best[start] + 0.5 + math.log10(rank + 1) + capitals)
        for length in WORDLIKE_LENGTHS:
            if length <= end and WORDLIKE.fullmatch(low, end - length, end):
                options.append(best[end - length] + WORDLIKE_COST)
        for start in range(max(0, end - 10), end - 3):
            if DATE.fullmatch(low, start, end):
                options.append(best[start] + math.log10(366 * 60) * (end - start) / 8 + 0.5)
        best[end] = min(options)
    return best[-1]


def is_secret(value: str, min_cost: float, ranks: dict[str, int]) -> bool:
    """Whether ``value`` takes ``10 ** min_cost`` guesses or more.

    Of a value with spaces the words don't count, as a quoted sentence is no secret however long.
    """
    parts = value.split()
    if len(parts) > 1:
        parts = [part for part in parts if not part.strip(".,:;!?()").isalpha()]
    return not CALL.fullmatch(value) and sum(guess_cost(part, ranks) for part in parts) >= min_cost


def find_secrets(text: str, min_cost: float = MIN_COST, ranks: dict[str, int] = RANKS) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret in ``text``, by start and then kind.

    The fixed patterns give ``assign`` (the assignment with its value of six characters
    or more), ``access`` and ``hex``.  A value in a credential context with a guess cost
    of ``min_cost`` or more gives ``guess``, unless one of the others covers it.
    """
    low = text.lower()
    hinted = any(hint in low for hint in HINTS)
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if hinted else []
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CONTEXT.finditer(text) if hinted else ():
        start, end = m.span(m.lastindex)
        if not any(s <= start and end <= e for _, s, e in spans) and is_secret(m[m.lastindex], min_cost, ranks):
            spans.append(("guess", start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame, min_cost: float = MIN_COST) -> DataFrame:
    """``(doc, spans)``: all secrets of each whole text, as an array of ``(kind, start, end)``.

    Positions count code points, the end is exclusive.  A null or empty text has none;
    repeated rows get equal spans.  The texts are read twice, first to learn their words.
    """
    ranks = word_ranks(learn_words(docs))
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(ArrayType(span))
    def spans_of(texts: pa.Array) -> pa.Array:
        found = [find_secrets(t.as_py() or "", min_cost, ranks) for t in texts]
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in found], kind)

    return docs.select(F.struct("*").alias("doc"), spans_of("text").alias("spans"))
