import re
from collections import Counter

from sluice.llm.quality import MEASURES, RULES, ablations, passes, quality_ledger

from .conftest import rows_of


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_matches_brute_force(spark, made_up):
    rows = rows_of(made_up) + [
        (1, "a b c d e f a b c d e"), (2, "a a a a a a"), (3, "a a a a a"), (4, "# x | y\nx\nx\n \n \nx <b>"), (5, "é ü\x1ca b\x0bc"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc.doc_id, *(r[m] for m in MEASURES)) for r in quality_ledger(docs).collect())
    assert got == Counter((i, *measured(t)) for i, t in rows)


def test_policies_and_ablations_read_the_bits(spark):
    prose = " ".join(f"word{i}" for i in range(40))
    rows = [(1, prose), (2, "too short"), (3, "# | " * 6), (4, prose + " |" * 9), (5, "a b c d e f " * 5)]
    ledger = quality_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc.doc_id for r in ledger.where(passes(2)).collect()} == {1}
    assert {r.doc.doc_id for r in ledger.where(passes(1)).collect()} == {1, 4}
    table = {r.rule: (r.n_failed, r.n_only) for r in ablations(ledger, 2).collect()}
    assert table["few_words"] == (1, 1) and table["many_symbols"] == (2, 1)
    assert table["repeated_passages"][0] == 2 and set(table) == {r.name for r in RULES}


def test_long_words_count_only_in_scripts_with_spaces(spark):
    def text(letters):
        return " ".join(letters[i:] + letters[:i] for i in range(12))

    chinese, thai = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏", "กขคงจฉชซญดตถทธนบปผพฟมยรลวส"
    rows = [(1, text(chinese)), (2, text(thai)), (3, text("abcdefghijklmnopqrstuvwxyz")), (4, text("абвгдежзийклмнопрстуфхцчшщ"))]
    ledger = quality_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc.doc_id for r in ledger.where(passes(2)).collect()} == {1, 2}


def test_empty_table(made_up):
    assert quality_ledger(made_up.limit(0)).count() == 0
