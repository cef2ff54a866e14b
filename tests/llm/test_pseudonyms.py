"""All personal data in these tests are made up."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from sluice.llm.pseudonyms import permuted, pseudonymise


def luhn(digits):
    values = [int(c) for c in reversed(digits)]
    return sum(v if i % 2 == 0 else 2 * v - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def with_check_digit(payload):
    return next(payload + c for c in "0123456789" if luhn(payload + c))


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(pseudonymise(docs, key).collect(), key=lambda r: r.doc.doc_id)
    return [r.text for r in rows], [r.n_replaced for r in rows]


def test_every_small_domain_is_permuted(spark):
    def column(x):
        return F.lit(x).cast("long")

    for a, b in ((7, 11), (189, 3), (1, 5)):
        numbers = spark.range(a * b).select(permuted(F.col("id"), column(a), column(b), "k", "test").alias("n"))
        new = [r.n for r in numbers.collect()]
        assert sorted(new) == list(range(a * b))
    assert new != list(range(5)) or a == 1


def test_pseudonyms_are_valid_and_keep_the_format(spark):
    draw = random.Random(7)
    cards = [with_check_digit("4" + "".join(draw.choice("0123456789") for _ in range(n))) for n in (11, 14, 14, 17)]
    cards[2] = " ".join(re.findall("....", cards[2]))
    formats = {
        r"\d{3}-\d{2}-\d{4}": ["123-45-6789", "899-99-9999", "001-01-0001"],
        r"\d{1,3}(\.\d{1,3}){3}": ["10.0.0.1", "255.255.255.255"],
        r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}": ["+1 (229) 555-4838"],
        r"[2-9]\d\d-[2-9]\d\d-\d{4}": ["999-999-9999"],
        r"\d{4}-\d\d-\d\d": ["1800-01-01", "2199-12-31", "2024-02-29"],
        r"user\d+@example\.invalid": ["jo.doe@mail1.example.com"],
    }
    values = [v for own in formats.values() for v in own]
    new, count = replaced(spark, values + cards)
    assert count == [1] * len(new)
    assert not set(new) & set(values + cards) and len(set(new)) == len(new)
    for (pattern, _), text in zip([(p, v) for p, own in formats.items() for v in own], new, strict=False):
        assert re.fullmatch(pattern, text), text
    assert all(max(map(int, t.split("."))) < 256 for t in new[3:5])
    assert [dt.date.fromisoformat(t) for t in new if re.fullmatch(r"\d{4}-\d\d-\d\d", t)]
    for old, text in zip(cards, new[len(values):], strict=True):
        assert re.sub(r"\d", "9", text) == re.sub(r"\d", "9", old) and luhn(text.replace(" ", "")) and text[0] == "4"


def test_equal_values_stay_linked_and_the_key_matters(spark):
    texts = ["call 229-555-4838 now", "229-555-4838", "a@b.example x 229-555-4838,A@b.example."]
    (one, two, three), count = replaced(spark, texts)
    assert count == [1, 1, 3]
    assert one == f"call {two} now" and three.count(two) == 1
    first, second = re.findall(r"user\d+@example\.invalid", three)
    assert first == second and three == f"{first} x {two},{first}."
    assert replaced(spark, texts, "other")[0][1] != two


def test_what_is_no_valid_value_stays(spark):
    texts = [
        None, "", "clean text", "version 2.0 of 1999", "4046195599780837", "300.1.1.1 and 1.02.3.4 and 1.2.3.4.5", "2023-02-29 2024-13-01",
        "666-12-3456 000-12-3456", "x" * 100_000 + "@", "12345678901234567890123",
    ]
    assert replaced(spark, texts) == (texts, [0] * len(texts))


def test_phone_numbers_of_any_area_and_country(spark):
    texts = ["+1 (017) 555-7713", "129-555-4838", "+49 30 1234567", "+33 6 12 34 56 78", "0044 20 7946 0958", "+351912345678"]
    new, count = replaced(spark, texts)
    assert count == [1] * len(texts) and not set(new) & set(texts)
    assert [re.sub(r"\d", "9", t) for t in new] == [re.sub(r"\d", "9", t) for t in texts]
    assert [t[:n] for t, n in zip(new[2:], (3, 3, 4, 4), strict=True)] == ["+49", "+33", "0044", "+351"]
    (same, apart), count = replaced(spark, ["+12295554838 229-555-4838", "+49 30 1234567 2024-05-01 +49 30 1234567 10.0.0.1"])
    assert count == [2, 4] and re.sub(r"\D", "", same[2:12]) == re.sub(r"\D", "", same[13:])
    assert apart.count(new[2]) == 2


def test_cards_are_found_among_other_numbers(spark):
    card = "4111 1111 1111 1111"
    solid = card.replace(" ", "")
    texts = [
        card, solid, f"{card} 123", f"{solid} 12/27", f"2024 {card}", f"{card} {card} 7", f"{solid} 10.0.0.1", f"{card} 229-555-4838",
        f"{card} 2024-05-01", f"{solid} 12a", f"+49 30 1234567 {card}", "1 " * 50_000 + card,
    ]
    new, count = replaced(spark, texts)
    assert count == [1, 1, 1, 1, 1, 2, 2, 2, 2, 1, 2, 1]
    spaced, joined = new[:2]
    assert spaced.replace(" ", "") == joined != solid
    assert new[2:6] == [f"{spaced} 123", f"{joined} 12/27", f"2024 {spaced}", f"{spaced} {spaced} 7"]
    assert all(t.startswith((spaced, joined)) for t in new[6:10]) and new[10].endswith(spaced)
    assert new[11] == "1 " * 50_000 + spaced


def test_dates_keep_their_form_and_stay_linked(spark):
    texts = ["1984-03-12", "12/03/1984", "12.03.1984", "12-3-1984", "12. 3. 1984", "1984/03/12", "12/03/84", "12.03.84"]
    new, count = replaced(spark, texts)
    assert count == [1] * len(texts)
    year, month, day = new[0].split("-")
    assert new[1:3] == [f"{day}/{month}/{year}", f"{day}.{month}.{year}"] and new[5] == f"{year}/{month}/{day}"
    assert new[3:5] == [f"{int(day)}-{int(month)}-{year}", f"{int(day)}. {int(month)}. {year}"]
    assert new[6].replace("/", ".") == new[7] != texts[7]
    every = [dt.date(2000, 1, 1) + dt.timedelta(i) for i in range(36_525)]
    american = [d.strftime("%m/%d/%y") for d in every if d.day > 12]
    (text,), count = replaced(spark, [" ".join(american)])
    assert count == [len(american)] and sorted(text.split()) == sorted(american)
    assert replaced(spark, ["03/13/1984"])[0][0] != "03/13/1984"
    same = ["13/13/2000", "version 3.5.10", "31.02.2001", "1/2/3/2000"]
    assert replaced(spark, same) == (same, [0] * len(same))


def test_a_day_has_one_pseudonym_in_every_form(spark):
    for day in (dt.date(2020, 3, 25), dt.date(2020, 3, 5)):
        forms = ["%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%d.%m.%Y", "%d/%m/%y"] + ["%m/%d/%Y", "%m/%d/%y"] * (day.day > 12)
        new, _ = replaced(spark, [day.strftime(form) for form in forms])
        days = [dt.datetime.strptime(text, form) for text, form in zip(new, forms, strict=True)]
        assert len({d.replace(year=2000 + d.year % 100) for d in days}) == 1 and days[0].year // 100 == 20


def test_days_are_permuted(spark):
    every = [dt.date(1800, 1, 1) + dt.timedelta(i) for i in range(146_097)]
    texts = [" ".join(map(str, every[i : i + 1000])) for i in range(0, len(every), 1000)]
    new, count = replaced(spark, texts)
    assert sum(count) == len(every)
    assert sorted(" ".join(new).split()) == list(map(str, every))


def test_addresses_in_any_script(spark):
    texts = ["an jörg@bücher.example, ja", "请联系jo@mail.example谢谢", "用户@例子.广告", "иван@почта.рф", "jo@mail.例子.公司"]
    new, count = replaced(spark, texts)
    assert count == [1] * len(texts)
    assert [re.sub(r"user\d+@example\.invalid", "@", t) for t in new] == ["an @, ja", "请联系@谢谢", "@", "@", "@"]


def test_a_very_long_address_is_one_value(spark):
    (text,), count = replaced(spark, ["to a@b" + ".c" * 100_000 + " now"])
    assert count == [1] and re.fullmatch(r"to user\d+@example\.invalid now", text)


def test_empty_table(made_up):
    assert pseudonymise(made_up.limit(0), "k").count() == 0
