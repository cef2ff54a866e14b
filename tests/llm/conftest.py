import random

import pytest

#: Rows made up for the tests: nulls, empty and repeated rows, a text without spaces, other scripts.
ODD_TEXTS = [
    None, "", " \n\t", "one", "one", "\n\n", "a b\nA B\n a b ", "Ünïcode ÄÖ straße 漢字 \U0001f600 end", "x" * 3000,
    "the quick brown fox jumps over the lazy dog and runs away from here today\nshared line of text\r\n tail",
    "SHARED line of text\nshared line of text\nsomething of its own",
]


@pytest.fixture(scope="session")
def made_up(spark):
    """A table of odd and random documents whose extra columns carry names the operators use."""
    draw = random.Random(5)
    common = ["shared line of text", "Another Shared Line", "short", "", "terms and conditions apply here"]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        lines = [draw.choice(common) if draw.random() < 0.3 else " ".join(draw.choice("ab cd ef gh ij kl mn op".split()) for _ in range(draw.randint(1, 30))) for _ in range(draw.randint(1, 6))]
        texts.append("\n".join(lines))
    texts += texts[20:40]
    rows = [(i * 7 % 1000, t, i, "p", i) for i, t in enumerate(texts)]
    rows += [(None, "a row without an id\nshared line of text", 1, None, 2), rows[25], rows[25]]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, copy string, size int").repartition(4)


def rows_of(frame):
    """``(doc_id, text)`` of a table, nulls as they are."""
    return [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
