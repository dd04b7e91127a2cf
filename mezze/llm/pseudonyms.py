"""Format-preserving pseudonyms for personal data in texts.

Payment cards, telephone numbers, social security numbers, network addresses, dates and e-mail addresses are
found by their form and then validated. A Feistel network permutes each within its format: a card number
stays a valid card number of its scheme, a date stays a date. The permutation depends on a secret key and
the value alone, so equal values stay linked across documents, however they are written, while different
ones stay apart.

What is permuted: the digits of a card but its first two, with a new check digit; the ten digits of a North American
telephone number, and the last seven of any other, which leaves its country and area; the last three parts of a network address; the day within 1902 to 2097; the digits of a
social security number but its first; letters and digits before the @ of an address. What fails its
validation, such as a number with a wrong check digit, is no personal data and stays.

A card number may stand among other numbers, such as its expiry date or security code. Where a row of numbers fails
the check as a whole, its parts that begin and end with a number are tested too. In such a part every number has
three digits or more, as on a card.

Telephone numbers are those with a plus sign, those with an area code that begins with zero, and ten digits in the North American
form. Their digits may be parted by single spaces, dots or hyphens. Bare digits within a word, such as a hexadecimal one, are none.

The key comes from the caller, or from the session setting ``KEY_SETTING``. Without either a random one is drawn: values are then
linked within the run only, and nobody can undo the pseudonyms.

A null text stays null. Everything is computed in SQL expressions, row by row, without a shuffle.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.sources.tables import table_path

KEY_SETTING = "spark.mezze.pseudonymKey"
ROUNDS = 8
FIRST_DAY = "1902-01-01"
#: The days from 1902 to 2097 are 147 * 487.
DAY_RADICES = (147, 487)

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\d/-])"
#: Three, three and four digits, as in North America.
GROUPED = r"(?:(?<![\d+])\+\d{1,3}[ .-]?)?(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)"
#: With a plus sign; a network address or date behind the number is no part of it.
INTERNATIONAL = r"(?<![\w+])\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:(?: (?!\d+[./]\d)|[.-])?\d){5,12}(?!\d)"
#: Not within a longer word, nor within a row of number groups such as that of a card.
NATIONAL = (
    r"(?<![\w.+/=-])(?<!\d{3}[ -])(?:\(0[1-9]\d{0,3}\) ?\d{3,4}[ -]?\d{3,4}|0[1-9]\d{0,3}[ /-]\d{3,4}[ -]?\d{3,4}|0[1-9]\d{8,9}"
    r"|[2-9]\d{2}[2-9]\d{6}|[2-9]\d{2} [2-9]\d{2} \d{4})(?![\w/=+-]|\.\d| \d{3})"
)
PHONE = f"{GROUPED}|{INTERNATIONAL}|{NATIONAL}"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?!-?\d)"
NO_CARD = "|".join((EMAIL, ADDRESS, DATE, PHONE, SOCIAL))
PERSONAL = f"{NO_CARD}|{CARD}"
#: From the start of each number on, as many whole numbers as a card may have digits.
NUMBERS = r"(?<![\d-])(?=(\d(?:[ -]?\d){12,18}(?!\d)))"
CARD_PART = r"^\d{3,}(?:[ -]\d{3,})*$"
_INT = "int"


def _feistel(values: Column, radices: Column, key: str, kind: str) -> Column:
    """Permute an array of numbers, each below its radix. In every round one half is shifted by a keyed hash of the other."""
    n = F.size(values)
    half = F.floor(n / 2).cast(_INT)

    def side(array: Column, first: bool) -> Column:
        return F.slice(array, F.lit(1), half) if first else F.slice(array, half + 1, n - half)

    def shift(state: Column, turn: Column) -> Column:
        def moved(pair: Column, place: Column) -> Column:
            text = F.concat_ws("|", F.lit(key), F.lit(kind), turn, place, F.array_join(state["other"]["values"].cast("array<string>"), ","))
            number = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 12), 16, 10).cast("long")
            return F.pmod(pair["values"] + number, pair["radices"].cast("long")).cast(_INT)

        turned = F.struct(F.transform(F.arrays_zip(state["one"]["values"].alias("values"), state["one"]["radices"].alias("radices")), moved).alias("values"), state["one"]["radices"].alias("radices"))
        return F.struct(state["other"].alias("one"), turned.alias("other"))

    def half_of(first: bool) -> Column:
        return F.struct(side(values, first).alias("values"), side(radices, first).alias("radices"))

    start = F.struct(half_of(True).alias("one"), half_of(False).alias("other"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, shift, lambda s: F.concat(s["one"]["values"], s["other"]["values"]))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _refill(written: Column, signs: Column, kind: str) -> Column:
    """``written`` with its characters of ``kind`` (a regular expression) replaced one by one by ``signs``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def put(done: Column, c: Column) -> Column:
        fits = c.rlike(kind)
        text = F.concat(done["text"], F.when(fits, F.get(signs, done["used"])).otherwise(c))
        return F.struct(text.alias("text"), (done["used"] + fits.cast(_INT)).alias("used"))

    return F.aggregate(_characters(written), start, put, lambda s: s["text"])


def _digits(written: Column) -> Column:
    return F.transform(_characters(F.regexp_replace(written, r"\D", "")), lambda c: c.cast(_INT))


def _luhn(digits: Column) -> Column:
    """The check sum modulo ten; zero for a valid number."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 0, d).otherwise(F.floor(d * 2 / 10).cast(_INT) + d * 2 % 10))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10


def _as_signs(digits: Column) -> Column:
    return digits.cast("array<string>")


def _new_card(written: Column, key: str) -> Column:
    digits = _digits(written)
    free = F.slice(digits, F.lit(3), F.size(digits) - 3)
    payload = F.concat(F.slice(digits, 1, 2), _feistel(free, F.transform(free, lambda _: F.lit(10)), key, "card"))
    check = (10 - _luhn(F.concat(payload, F.array(F.lit(0))))) % 10
    return _refill(written, _as_signs(F.concat(payload, F.array(check))), r"\d")


def _new_phone(written: Column, key: str) -> Column:
    digits = _digits(written)

    def renewed(n: int, new: Column) -> Column:
        return _refill(written, _as_signs(F.concat(F.slice(digits, F.lit(1), F.size(digits) - n), new)), r"\d")

    local = F.slice(digits, F.size(digits) - 9, F.lit(10))
    # Area and exchange codes start with 2 to 9, and stay among these; 0 and 1 stay among themselves.
    leads = lambda i: (i == 0) | (i == 3)
    low = F.transform(local, lambda d, i: F.when(leads(i) & (d >= 2), F.lit(2)).otherwise(F.lit(0)))
    radices = F.transform(local, lambda d, i: F.when(leads(i), F.when(d >= 2, F.lit(8)).otherwise(F.lit(2))).otherwise(F.lit(10)))
    moved = _feistel(F.zip_with(local, low, lambda d, b: d - b), radices, key, "phone")
    alone = ~written.startswith("+") & (F.size(digits) == 10) & ((F.get(digits, F.lit(0)) != 0) | _whole(GROUPED, written))
    american = alone | written.startswith("+1") & (F.size(digits) == 11)
    # The same number has a country code in one text and a zero in another; its last seven digits are the same.
    last = F.slice(digits, F.size(digits) - 6, F.lit(7))
    other = _feistel(last, F.transform(last, lambda _: F.lit(10)), key, "subscriber")
    return F.when(american, renewed(10, F.zip_with(moved, low, lambda d, b: d + b))).otherwise(renewed(7, other))


def _new_social(written: Column, key: str) -> Column:
    digits = _digits(written)
    free = F.slice(digits, 2, 8)
    return _refill(written, _as_signs(F.concat(F.slice(digits, 1, 1), _feistel(free, F.transform(free, lambda _: F.lit(10)), key, "social"))), r"\d")


def _parts(written: Column) -> Column:
    return F.split(written, r"\.").cast("array<int>")


def _new_address(written: Column, key: str) -> Column:
    parts = _parts(written)
    free = F.slice(parts, 2, 3)
    return F.array_join(_as_signs(F.concat(F.slice(parts, 1, 1), _feistel(free, F.transform(free, lambda _: F.lit(256)), key, "address"))), ".")


def _new_email(written: Column, key: str) -> Column:
    name, host = F.lower(F.substring_index(written, "@", 1)), F.substring_index(written, "@", -1)
    signs = _characters(F.regexp_replace(name, "[^a-z0-9]", ""))
    low = F.transform(signs, lambda c: F.when(c.rlike("[0-9]"), F.lit(48)).otherwise(F.lit(97)))
    radices = F.transform(low, lambda b: F.when(b == 48, F.lit(10)).otherwise(F.lit(26)))
    moved = _feistel(F.zip_with(signs, low, lambda c, b: F.ascii(c) - b), radices, key, "email")
    return F.concat(_refill(name, F.zip_with(moved, low, lambda d, b: F.char(d + b)), "[a-z0-9]"), F.lit("@"), host)


def _day(written: Column) -> Column:
    """The date written as year-month-day, day/month/year, month/day/year where that alone is a date, or day.month.year."""
    forms = [F.try_to_timestamp(written, F.lit(f)) for f in ("yyyy-MM-dd", "d/M/yyyy", "M/d/yyyy", "d.M.yyyy")]
    return F.coalesce(*forms).cast("date")


def _new_date(written: Column, key: str) -> Column:
    day = F.datediff(_day(written), F.lit(FIRST_DAY).cast("date"))
    first, second = DAY_RADICES
    moved = _feistel(F.array(F.floor(day / second).cast(_INT), day % second), F.array(F.lit(first), F.lit(second)), key, "date")
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), F.get(moved, F.lit(0)) * second + F.get(moved, F.lit(1)))
    day_first = F.try_to_timestamp(written, F.lit("d/M/yyyy")).isNotNull()
    return (
        F.when(written.contains("-"), F.date_format(new, "yyyy-MM-dd"))
        .when(written.contains("."), F.date_format(new, "dd.MM.yyyy"))
        .when(day_first, F.date_format(new, "dd/MM/yyyy"))
        .otherwise(F.date_format(new, "MM/dd/yyyy"))
    )


def _whole(pattern: str, written: Column) -> Column:
    return written.rlike(f"^(?:{pattern})$")


def pseudonym(written: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``PERSONAL``, or null if it fails its validation."""
    in_range = F.datediff(_day(written), F.lit(FIRST_DAY).cast("date")).between(0, DAY_RADICES[0] * DAY_RADICES[1] - 1)
    return (
        F.when(written.contains("@"), _new_email(written, key))
        .when(_whole(ADDRESS, written), F.when(F.forall(_parts(written), lambda p: p < 256), _new_address(written, key)))
        .when(_whole(DATE, written), F.when(in_range, _new_date(written, key)))
        .when(_whole(PHONE, written), _new_phone(written, key))
        .when(_whole(SOCIAL, written), F.when(~written.rlike("^(?:000|666|9)|-00-|0000$"), _new_social(written, key)))
        .when(_luhn(_digits(written)) == 0, _new_card(written, key))
    )


def _card_within(numbers: Column) -> Column:
    """The longest valid card number that ``numbers`` begins with, or null."""
    ends = F.filter(F.sequence(F.length(numbers), F.lit(13), F.lit(-1)), lambda n: F.substring(numbers, n + 1, F.lit(1)).isin("", " ", "-"))
    parts = F.transform(ends, lambda n: F.substring(numbers, F.lit(1), n))
    return F.get(F.filter(parts, lambda p: p.rlike(CARD_PART) & (F.size(_digits(p)) >= 13) & (_luhn(_digits(p)) == 0)), F.lit(0))


def _personal(text: Column, found: Column) -> Column:
    """The pattern of the personal data in ``text``, where ``PERSONAL`` has ``found`` some. If that took numbers for a card
    that are none, the valid card numbers of the text stand in the pattern themselves."""
    like_cards = F.filter(found, lambda v: _whole(CARD, v) & ~_whole(NO_CARD, v))
    valid = F.filter(like_cards, lambda v: _luhn(_digits(v)) == 0)
    within = F.filter(F.transform(F.regexp_extract_all(text, F.lit(NUMBERS), F.lit(1)), _card_within), lambda c: c.isNotNull())
    # In falling order a number comes before those that it begins with.
    cards = F.array_join(F.reverse(F.array_sort(F.array_union(valid, within))), "|")
    named = F.when(cards == "", F.lit(NO_CARD)).otherwise(F.concat(F.lit(NO_CARD + r"|(?<![\d-])(?:"), cards, F.lit(r")(?!\d)")))
    return F.when(F.size(like_cards) > F.size(valid), named).otherwise(F.lit(PERSONAL))


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and how many values were. Returns doc_id, text and n_replaced."""
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    # All personal data has a digit or an @; looking for one first spares most texts the long pattern.
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
    found = docs.select("doc_id", "text", found.alias("found"))
    found = found.select("doc_id", "text", "found", F.when(F.size("found") > 0, _personal(F.col("text"), F.col("found"))).alias("pattern"))
    again = F.when(F.col("pattern") != PERSONAL, F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).otherwise(F.col("found"))
    found = found.select("doc_id", "text", "pattern", again.alias("found"))
    new = F.transform("found", lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    named = found.select("doc_id", "text", "pattern", F.when(F.size("found") > 0, new).alias("values"))
    between = F.split("text", F.col("pattern"), -1)
    written = F.transform("values", lambda v: F.coalesce(v["new"], v["old"]))
    joined = F.array_join(F.zip_with(between, written, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = F.size(F.filter("values", lambda v: v["new"].isNotNull()))
    return named.select(
        "doc_id",
        F.when(F.col("values").isNull(), F.col("text")).otherwise(joined).alias("text"),
        F.when(F.col("values").isNull(), F.lit(0)).otherwise(replaced).cast("long").alias("n_replaced"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonymise(spark.read.parquet(table_path(tables_dir, "documents")))
