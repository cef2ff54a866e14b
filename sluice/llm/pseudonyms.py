"""Format-preserving pseudonyms for personal data.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are
validated and then permuted, under a key, within the set of valid values of their kind.
Equal values get equal pseudonyms in every document, different values different ones,
and whoever has the key can undo it.  E-mail addresses, which are no numbers, get the
number of a keyed hash.

Each kind counts its valid values from 0 to a*b-1 and a Feistel network permutes the
pairs (number div b, number mod b).  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Scripts without spaces between words, where an address may touch the words around it.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
LETTER = rf"\w[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]"
DOMAIN = (
    rf"(?:[{LETTER}\-]++(?:\.[{LETTER}\-]++)++(?!\.[{UNSPACED}])"
    rf"|[{LETTER}{UNSPACED}\-]++(?:\.[{LETTER}{UNSPACED}\-]++)++)"
)
EMAIL = (
    rf"(?:(?<![{LETTER}.%+\-])[{LETTER}.%+\-]++"
    rf"|(?<![{UNSPACED}])[{UNSPACED}][{LETTER}{UNSPACED}.%+\-]*+(?<=[{UNSPACED}]))@{DOMAIN}"
)
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = r"(?<![\w(])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)"
SSN = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
YEAR = r"(?:1[89]|2[01])\d\d"
#: Year first, or last with the day or the month first; two-digit years only where version numbers are unlikely.
DATE = (
    rf"(?:(?<![\w-]){YEAR}-[01]\d-[0-3]\d(?![\w-])"
    rf"|(?<![\w/-])(?<!\d\.)(?:{YEAR}(?:/\d\d?/|\.\d\d?\.)\d\d?|\d\d?(?:/\d\d?/|\. ?\d\d?\. ?|-\d\d?-){YEAR}"
    r"|\d\d?/\d\d?/\d\d|\d\d(?:\.\d\d\.|-\d\d-)\d\d)(?![\w/-]|\.\d))"
)
CARD = r"(?<![\w-])[2-6]\d{3}(?:[ -]?\d){9,15}(?![\w-])"
#: With + or 00 and the country code; ends before a value of another kind.
INTERNATIONAL = (
    r"(?<![\w+])(?:\+|(?<!\d[ -])00(?=[1-9]\d{0,2}[ ./-]))[1-9]"
    rf"(?:(?:[ ./()-]{{1,3}}(?!{IPV4}|{SSN}|{DATE}|{CARD}))?\d){{6}}"
    rf"(?:(?:[ ./()-]{{1,3}}(?!{IPV4}|{SSN}|{DATE}|{CARD}|{PHONE}))?\d){{0,8}}(?!\d)"
)
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:00)?([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Groups of digits, 13 digits or more in all, up to a value of another kind; cards are among them.
GROUPS = (
    r"(?<![\w-])(?=\d(?:[ -]?\d){12})\d++(?!\w|-(?!\d))"
    rf"(?:[ -](?!{IPV4}|{PHONE}|{SSN}|{DATE})\d++(?!\w|-(?!\d)))*+"
)
#: Groups in one block of the text that ``cards`` puts together, which keeps its time linear.
BLOCK = 256
ANY = "|".join((EMAIL, IPV4, PHONE, INTERNATIONAL, SSN, DATE, GROUPS))


def luhn_sum(digits: Column) -> Column:
    """The checksum of card numbers; 0 modulo 10 for a valid one."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add)


def permuted(number: Column, a: Column, b: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to a*b-1 by an alternating Feistel network."""

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        other = F.when(even, state["right"]).otherwise(state["left"])
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), a, b, i, other), 256)
        noise = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(even, (state["left"] + noise % a) % a).otherwise(state["left"]).alias("left"),
            F.when(even, state["right"]).otherwise((state["right"] + noise % b) % b).alias("right"),
        )

    halves = F.struct(F.floor(number / b).cast("long").alias("left"), (number % b).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda s: s["left"] * b + s["right"])


def filled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""

    def step(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.substring(digits, state["at"], F.lit(1))).otherwise(char)).alias("out"),
            (state["at"] + is_digit.cast("int")).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(F.split(value, ""), start, step, lambda s: s["out"])


def _part(digits: Column, start: int, length: int) -> Column:
    return F.substring(digits, start, length).cast("long")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _halves(size: Column) -> tuple[Column, Column]:
    """Two powers of ten whose product counts the numbers of ``size`` digits."""
    ten = F.lit(10).cast("double")
    return tuple(F.round(F.pow(ten, n)).cast("long") for n in (F.ceil(size / 2), F.floor(size / 2)))


def card(value: Column, key: str) -> Column:
    """13 to 19 digits with a valid checksum; the first digit stays and the checksum is renewed."""
    digits = F.regexp_replace(value, r"\D", "")
    inner = F.char_length(digits) - 2
    a, b = _halves(inner)
    number = F.substring(digits, F.lit(2), inner).cast("long")
    payload = F.concat(F.substring(digits, 1, 1), _padded(permuted(number, a, b, key, "card"), inner.cast("int")))
    check = (10 - luhn_sum(F.concat(payload, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, filled(value, F.concat(payload, check.cast("string"))))


def cards(value: Column, key: str) -> Column:
    """``(new, n)``: GROUPS with pseudonyms for the ``n`` cards among them.

    A card is a run of whole groups.  From left to right, the longest valid run is taken.  A
    year does not begin a card that has further groups.
    """

    def replace(groups: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            def run(size: Column) -> Column:
                text = F.array_join(F.slice(groups, i, size), "")
                digits = F.regexp_replace(text, r"\D", "")
                fits = digits.rlike(r"^[2-6]\d{12,18}$") & ~text.rlike(r"^2[01]\d\d[ -]\d")
                return F.struct(F.when(fits, card(text, key)).alias("new"), size.alias("size"))

            sizes = F.sequence(F.least(F.size(groups) - i + 1, F.lit(19)), F.lit(1), F.lit(-1))
            runs = F.when(
                (i >= state["next"]) & groups[i - 1].rlike("^[2-6]"),
                F.filter(F.transform(sizes, run), lambda r: r["new"].isNotNull()),
            )

            def add(best: Column) -> Column:
                free = F.when(i >= state["next"], groups[i - 1]).otherwise("")
                line, full = F.concat(state["line"], F.coalesce(best["new"], free)), i % BLOCK == 0
                return F.struct(
                    F.when(full, F.concat(state["lines"], F.array(line))).otherwise(state["lines"]).alias("lines"),
                    F.when(full, "").otherwise(line).alias("line"),
                    F.coalesce(i + best["size"], state["next"]).alias("next"),
                    (state["n"] + best["new"].isNotNull().cast("int")).alias("n"),
                )

            return _let(F.get(runs, F.lit(0)), add)

        start = F.struct(
            F.array().cast("array<string>").alias("lines"), F.lit("").alias("line"), F.lit(1).alias("next"), F.lit(0).alias("n")
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.size(groups)), start, step,
            lambda s: F.struct(F.concat(F.array_join(s["lines"], ""), s["line"]).alias("new"), s["n"].alias("n")),
        )

    return _let(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), replace)


def phone(value: Column, key: str) -> Column:
    """A North American number: area, exchange and line; a country code stays.

    Areas and exchanges from 200 to 999, which are the assigned ones, stay in that range
    and those below 200 in theirs.
    """
    digits = F.regexp_replace(value, r"\D", "")
    own = F.right(digits, F.lit(10))

    def span(part: Column) -> tuple[Column, Column]:
        low = part < 200
        return F.when(low, 0).otherwise(200).cast("long"), F.when(low, 200).otherwise(800).cast("long")

    area, exchange = _part(own, 1, 3), _part(own, 4, 3)
    (first_area, areas), (first_exchange, exchanges) = span(area), span(exchange)
    number = ((area - first_area) * exchanges + exchange - first_exchange) * 10_000 + _part(own, 7, 4)
    new = permuted(number, areas * 100, exchanges * 100, key, "phone")

    def render(n: Column) -> Column:
        line = F.floor(n / 10_000)
        parts = F.floor(line / exchanges) + first_area, line % exchanges + first_exchange
        return F.concat(*(_padded(p, 3) for p in parts), _padded(n % 10_000, 4))

    code = F.substring(digits, F.lit(1), F.char_length(digits) - 10)
    return filled(value, F.concat(code, _let(new, render)))


def international(value: Column, key: str) -> Column:
    """A number with its country code, which stays; the others are permuted among those of equal length."""
    digits = F.regexp_replace(value, r"\D", "")
    code = F.regexp_extract(digits, COUNTRY, 0)
    size = F.char_length(digits) - F.char_length(code)
    a, b = _halves(size)
    number = F.substring(digits, F.char_length(code) + 1, size).cast("long")
    new = F.concat(code, _padded(permuted(number, a, b, key, "international"), size))
    return F.when(digits.rlike(r"^(?:00)?1\d{10}$"), phone(value, key)).otherwise(filled(value, new))


def ssn(value: Column, key: str) -> Column:
    """A social security number: area 001 to 899 but not 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = _part(value, 1, 3), _part(value, 5, 2), _part(value, 8, 4)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9_999 + serial - 1

    def render(n: Column) -> Column:
        index = F.floor(n / (99 * 9_999))
        parts = index + F.when(index >= 665, 2).otherwise(1), F.floor(n / 9_999) % 99 + 1, n % 9_999 + 1
        return F.concat_ws("-", *(_padded(p, w) for p, w in zip(parts, (3, 2, 4), strict=True)))

    new = permuted(number, F.lit(898 * 99).cast("long"), F.lit(9_999).cast("long"), key, "ssn")
    return F.when(valid, _let(new, render))


def ipv4(value: Column, key: str) -> Column:
    """Four numbers from 0 to 255 without leading zeros."""
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o)
    new = permuted(number, F.lit(65_536).cast("long"), F.lit(65_536).cast("long"), key, "ipv4")

    def render(n: Column) -> Column:
        return F.concat_ws(".", *((F.floor(n / 256**i) % 256).cast("string") for i in (3, 2, 1, 0)))

    valid = (F.array_max(octets) < 256) & (F.array_join(octets, ".") == value)
    return F.when(valid, _let(new, render))


def date(value: Column, key: str) -> Column:
    """A day from 1800 to 2199 in the order it was written; a day gets the same new day however it is written.

    The day comes before the month unless only the other order is valid.  Days after the
    12th are permuted among themselves, so that their pseudonyms too are valid in one order
    only, and the days of 2000 to 2099 among themselves, so that two digits still tell the year.
    """
    parts, marks = F.split(value, r"\D+"), F.regexp_extract_all(value, F.lit(r"\D+"), F.lit(0))
    one, two, three = (parts[i].cast("int") for i in range(3))
    year_first = F.char_length(parts[0]) == 4
    short = ~year_first & (F.char_length(parts[2]) == 2)
    month_first = ~year_first & (two > 12)
    year = F.when(year_first, one).when(short, three + 2000).otherwise(three)
    month = F.when(month_first, one).otherwise(two)
    day = F.try_to_date(
        F.concat_ws("-", year, month, F.when(year_first, three).when(month_first, two).otherwise(one)), "yyyy-M-d"
    )
    first, late = F.lit("1800-01-01").cast("date"), F.dayofmonth(day) > 12
    months = 12 * (year - 1800) + month - 1
    # The place of the day among all days up to the 12th of their month, or among all later ones.
    place = F.when(late, F.datediff(day, first) - 12 * (months + 1)).otherwise(12 * months + F.dayofmonth(day) - 1).cast("long")
    # The days of 2000 to 2099 lie between the others of either kind, from ``start`` on.
    recent, start, days = year.between(2000, 2099), F.when(late, 44_248).otherwise(28_800), F.when(late, 22_125).otherwise(14_400)

    def of_kind(late_recent: int, late_other: int, early_recent: int, early_other: int) -> Column:
        return F.when(late & recent, late_recent).when(late, late_other).when(recent, early_recent).otherwise(early_other).cast("long")

    number = F.when(recent, place - start).when(place >= start + days, place - days).otherwise(place)
    moved = permuted(number, of_kind(125, 12, 120, 200), of_kind(177, 5_531, 120, 216), key, "date")

    def before(months: Column) -> Column:
        """How many days after the 12th the first ``months`` months have."""
        return F.datediff(F.add_months(first, months), first) - 12 * months

    def late_day(n: Column) -> Column:
        guess = F.floor(n / 18.4375).cast("int")
        months = F.greatest(*(F.when(before(guess + i) <= n, guess + i) for i in (-1, 0, 1)))
        return _let(months, lambda m: F.date_add(F.add_months(first, m), (n - before(m) + 12).cast("int")))

    def early_day(n: Column) -> Column:
        return F.date_add(F.add_months(first, F.floor(n / 12).cast("int")), (n % 12).cast("int"))

    at = _let(moved, lambda n: F.when(recent, n + start).when(n >= start, n + days).otherwise(n))
    new = _let(at, lambda n: F.when(late, late_day(n)).otherwise(early_day(n)))
    bare = F.exists(parts, lambda p: F.char_length(p) == 1)

    def render(d: Column) -> Column:
        y = F.when(short, _padded(F.year(d) % 100, 2)).otherwise(F.year(d).cast("string"))
        m, n = (F.when(bare, x.cast("string")).otherwise(_padded(x, 2)) for x in (F.month(d), F.day(d)))
        order = F.when(year_first, F.array(y, m, n)).when(month_first, F.array(m, n, y)).otherwise(F.array(n, m, y))
        return _let(order, lambda o: F.concat(o[0], marks[0], o[1], marks[1], o[2]))

    return F.when(day.isNotNull(), _let(new, render))


def email(value: Column, key: str) -> Column:
    """An address with a number from a keyed hash of the whole address."""
    digest = F.hex(F.unhex(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256)))
    return F.concat(F.lit("user"), F.conv(F.substring(digest, 1, 15), 16, 10), F.lit("@example.invalid"))


def _let(value: Column, use) -> Column:
    """``use`` of ``value``, which is evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pseudonym(value: Column, key: str) -> Column:
    """``(new, n)``: one match of ANY with pseudonyms for the ``n`` valid values in it."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    def one(new: Column) -> Column:
        return _let(new, lambda v: F.struct(F.coalesce(v, value).alias("new"), v.isNotNull().cast("int").alias("n")))

    single = (
        F.when(F.contains(value, F.lit("@")), email(value, key))
        .when(whole(IPV4), ipv4(value, key))
        .when(whole(SSN), ssn(value, key))
        .when(whole(DATE), date(value, key))
        .when(whole(PHONE), phone(value, key))
        .otherwise(international(value, key))
    )
    grouped = value.rlike(r"^\d[\d -]*$") & ~value.rlike(f"^(?:{SSN}|{DATE}|{PHONE}|{INTERNATIONAL})$")
    return F.when(grouped, cards(value, key)).otherwise(one(single))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in whole texts by pseudonyms under ``key``.

    Returns ``(doc, text, n_replaced)``.  A null text stays null with 0 replaced.  Values
    that fail validation stay as they are.  Repeated rows get equal texts.
    """
    text = F.col("text")
    marked = docs.select(F.struct("*").alias("doc"), text, F.coalesce(text.rlike("[0-9@]"), F.lit(False)).alias("some"))
    found = F.transform(
        F.regexp_extract_all("text", F.lit(ANY), F.lit(0)),
        lambda m: pseudonym(m, key),
    )
    split = marked.select(
        "doc", "text",
        F.when(F.col("some"), F.split("text", ANY, -1)).alias("between"), F.when(F.col("some"), found).alias("found"),
    )
    joined = F.zip_with(
        "between", "found", lambda before, m: F.concat(before, F.coalesce(m["new"], F.lit("")))
    )
    return split.select(
        "doc",
        F.coalesce(F.array_join(joined, ""), F.col("text")).alias("text"),
        F.coalesce(F.aggregate("found", F.lit(0), lambda n, m: n + m["n"]), F.lit(0)).cast("long").alias("n_replaced"),
    )
