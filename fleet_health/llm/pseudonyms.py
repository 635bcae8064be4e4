"""Pseudonyms for personal numbers, dates and mail names that keep their format.

A value is taken apart into digits, letters or fields of known range, and a
keyed Feistel network permutes them within those ranges: a card number becomes
another valid card number, a date another date.  The same value becomes the
same pseudonym in every document, so records stay linked, and nobody without
the key can undo or repeat the mapping.  Everything runs as DataFrame
functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.texts import load_documents

#: What may be personal, tried in this order at each place of a text.
PATTERNS = {
    # bounded like real addresses, so that no text makes the search slow or deep
    "mail": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,100}[A-Za-z]{2,}+",
    "date": r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?:/[0-9]{2}/|\.[0-9]{2}\.)[0-9]{4})(?![0-9])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}"
               r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])",
    "social": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "phone": r"(?:(?<![0-9])\+?1[ .-]?)?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: Usual ways to write a card number: four groups of four, 4-6-5 or 4-6-4, and one unbroken run.
FOURS = r"[1-9][0-9]{3}(?:[ -][0-9]{4}){3}(?![0-9])"
USUAL = rf"{FOURS}|[1-9][0-9]{{3}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}(?![0-9])|[1-9][0-9]{{12,18}}(?![0-9])"
#: A space or hyphen after which no other value begins, so that numbers beside each other stay apart.
GAP = rf"[ -](?!{USUAL}|{PATTERNS['date']}|{PATTERNS['address']}|{PATTERNS['social']}|{PATTERNS['phone']})"
#: Four groups of four with one more short group: part of the card or not, which the checksum tells.
FIVE = rf"{FOURS}{GAP}[0-9]{{3,4}}(?![0-9])"
PATTERNS["card"] = rf"(?<![0-9])(?:{FIVE}|{USUAL}|[1-9](?:(?:{GAP})?[0-9]){{12,18}}(?![0-9]))"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
ROUNDS = 10
#: Dates of these 196 years, seven calendar cycles of 28, are permuted among themselves.
FIRST_DAY, WEEKS, DAYS = "1904-01-01", 147, 487
#: Session setting that holds the secret key.
KEY_SETTING = "spark.fleet_health.pseudonym.key"


def _cell(value: Column, low: Column | int, size: Column | int) -> Column:
    """A part of a value: it stays between ``low`` and ``low + size - 1``."""
    low, size = (F.lit(c) if isinstance(c, int) else c for c in (low, size))
    return F.struct(value.cast("int").alias("v"), low.cast("int").alias("low"), size.cast("int").alias("size"))


def permute(cells: Column, key: str | Column) -> Column:
    """Feistel network over an array of cells; returns their new values.

    Each half in turn is shifted, cell by cell and within its range, by
    digits of a keyed hash of the other half.
    """
    half = F.size(cells) / 2

    def shifted(part: Column, other: Column, turn: Column) -> Column:
        seen = F.array_join(F.transform(other, lambda c: c["v"].cast("string")), ",")
        digest = F.sha2(F.concat_ws("|", key if isinstance(key, Column) else F.lit(key), turn.cast("string"), F.size(cells).cast("string"), seen), 256)

        def shift(c: Column, i: Column) -> Column:
            by = F.conv(F.substr(digest, F.pmod(i * 6, F.lit(58)) + 1, F.lit(6)), 16, 10).cast("long") + i
            return _cell(c["low"] + F.pmod(c["v"] - c["low"] + by, c["size"]), c["low"], c["size"])

        return F.transform(part, shift)

    start = F.struct(
        F.slice(cells, F.lit(1), F.floor(half).cast("int")).alias("a"),
        F.slice(cells, F.floor(half).cast("int") + 1, F.ceil(half).cast("int")).alias("b"),
    )
    mixed = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, turn: F.struct(
            F.when(turn % 2 == 1, shifted(s["a"], s["b"], turn)).otherwise(s["a"]).alias("a"),
            F.when(turn % 2 == 0, shifted(s["b"], s["a"], turn)).otherwise(s["b"]).alias("b"),
        ),
    )
    return F.transform(F.concat(mixed["a"], mixed["b"]), lambda c: c["v"])


def _splice(gaps: Column, fill: Column) -> Column:
    """The gaps' texts with the fill's between them; gaps has one more."""
    return F.array_join(F.flatten(F.zip_with(gaps, fill, lambda g, f: F.array(g, F.coalesce(f, F.lit(""))))), "")


def _characters(text: Column, cell_of, key: str) -> Column:
    """Permute a text's ASCII letters and digits in place; ``cell_of`` gives the range of each."""
    units = F.regexp_extract_all(text, F.lit("[A-Za-z0-9]"), F.lit(0))
    codes = permute(F.transform(units, lambda c, i: cell_of(F.ascii(c), i)), key)
    return _splice(F.split(text, "[A-Za-z0-9]", -1), F.transform(codes, lambda v: F.char(v)))


def _luhn(digits: Column) -> Column:
    """Checksum over an array of digits that ends before the check digit."""
    size = F.size(digits)

    def worth(d: Column, i: Column) -> Column:
        twice = d * 2
        return F.when((size - i) % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d)

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda s, d: s + d)


def _digits(value: Column) -> Column:
    return F.transform(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))


def _is_valid(value: Column) -> Column:
    """Whether a number's last digit is its check digit."""
    digits = _digits(value)
    return (_luhn(F.slice(digits, F.lit(1), F.size(digits) - 1)) + F.element_at(digits, -1)) % 10 == 0


def _card(value: Column, key: str) -> Column:
    """Keep the first digit, permute the rest and set the check digit anew; other numbers stay."""
    digits = _digits(value)
    body = F.slice(digits, F.lit(1), F.size(digits) - 1)
    new = permute(F.transform(body, lambda d, i: F.when(i == 0, _cell(d, d, 1)).otherwise(_cell(d, 0, 10))), key)
    # the check digit goes with its own array of one, so the permuted digits are worked out once
    whole = F.flatten(F.transform(F.array(new), lambda n: F.concat(n, F.array(F.pmod(-_luhn(n), F.lit(10))))))
    text = _splice(F.split(value, "[0-9]", -1), F.transform(whole, lambda d: d.cast("string")))
    return F.when(_is_valid(value), text).otherwise(value)


def _card_beside(value: Column, key: str) -> Column:
    """The same for a card that may have a short number before or after it, which stays."""
    first, last = F.substr(value, F.lit(1), F.lit(19)), F.substr(value, F.lit(6), F.lit(19))
    parts = F.when(F.length(value) == 24, F.array(first, last)).otherwise(F.array(first, value))
    card = F.slice(F.when(value.rlike(f"^{FIVE}$"), F.filter(parts, _is_valid)).otherwise(F.array(value)), 1, 1)
    return F.coalesce(F.get(F.transform(card, lambda c: F.replace(value, c, _card(c, key))), F.lit(0)), value)


def _month_first(value: Column, key: str) -> Column:
    """Another date with the month first whose day, over 12, shows that it is not day first.

    Days from 29 on keep day and month, so that the new date exists.
    """
    month, day, year = (F.try_element_at(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.lit(i)).cast("int") for i in (1, 2, 3))
    late, leap = day > 28, (month == 2) & (day == 29)
    cells = F.array(
        F.when(leap, _cell((year - 1904) / 4, 0, 49)).otherwise(_cell(year - 1904, 0, 196)),
        F.when(late, _cell(month, month, 1)).otherwise(_cell(month, 1, 12)),
        F.when(late, _cell(day, day, 1)).otherwise(_cell(day, 13, 16)),
    )
    kind = F.when(leap, "leap").when(late, "late").otherwise("")
    new = permute(cells, F.concat(F.lit(f"{key}|month|"), kind))
    sign = F.substr(value, F.lit(3), F.lit(1))
    text = F.transform(F.array(new), lambda n: F.concat(
        F.lpad(n[1].cast("string"), 2, "0"), sign, F.lpad(n[2].cast("string"), 2, "0"), sign,
        (F.when(leap, n[0] * 4).otherwise(n[0]) + 1904).cast("string"),
    ))[0]
    is_date = F.try_to_timestamp(F.replace(value, F.lit("."), F.lit("/")), F.lit("MM/dd/yyyy")).isNotNull()
    return F.when(value.rlike("^..[/.]") & (day > 12) & is_date & year.between(1904, 2099), text)


def _date(value: Column, key: str) -> Column:
    """Another date in the same notation; dates outside the permuted years and impossible ones stay.

    With points or slashes the day comes first, unless the second number is
    over 12.  Each notation is permuted within itself, so different dates
    stay different.
    """
    out = F.coalesce(_month_first(value, key), value)
    for form, notation in (("dd.MM.yyyy", r"..\..*"), ("dd/MM/yyyy", "../.*"), ("yyyy-MM-dd", "....-.*")):
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        since = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        new = permute(F.array(_cell(F.floor(since / DAYS), 0, WEEKS), _cell(since % DAYS, 0, DAYS)), key)
        moved = F.transform(F.array(new), lambda n: F.date_add(F.lit(FIRST_DAY).cast("date"), n[0] * DAYS + n[1]))[0]
        fits = value.rlike(f"^{notation}$") & since.between(0, WEEKS * DAYS - 1)
        out = F.when(fits, F.date_format(moved, form)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one found value; values that fail their kind's check stay as they are."""
    digit, letters = (48, 10), 26

    def of_class(code: Column, i: Column) -> Column:
        low = F.when(code < 58, digit[0]).when(code < 91, 65).otherwise(97)
        return _cell(code, low, F.when(code < 58, digit[1]).otherwise(letters))

    def plain(code: Column, i: Column) -> Column:
        return _cell(code, *digit)

    def of_phone(code: Column, i: Column) -> Column:  # area and exchange that begin with 2 to 9 stay so, as do others
        first = F.when(code < 50, _cell(code, 48, 2)).otherwise(_cell(code, 50, 8))
        return F.when(i.isin(0, 3), first).otherwise(_cell(code, *digit))

    def of_social(code: Column, i: Column) -> Column:  # no group becomes all zeros, no area 666 or 9xx
        return F.when(i == 0, _cell(code, code, 1)).when(i.isin(2, 4, 8) & (code > 48), _cell(code, 49, 9)).when(
            i.isin(1, 2, 4, 8), _cell(code, code, 1)
        ).otherwise(_cell(code, *digit))

    fields = F.transform(F.split(value, r"\."), lambda v: _cell(v.cast("int"), 0, 256))
    last_ten = r"[0-9(](?:[^0-9]*[0-9]){9}$|[(](?:[^0-9]*[0-9]){10}$"
    number = F.regexp_extract(value, last_ten, 0)

    def whole(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    at = F.instr(value, "@")
    name = F.substr(value, F.lit(1), at - 1)
    return (
        F.when(at > 0, F.concat(_characters(name, of_class, f"{key}|mail"), F.substr(value, at)))
        .when(whole("date"), _date(value, f"{key}|date"))
        .when(whole("address"), F.array_join(F.transform(permute(fields, f"{key}|address"), lambda v: v.cast("string")), "."))
        .when(whole("social"), _characters(value, of_social, f"{key}|social"))
        .when(
            whole("phone"),
            F.concat(
                F.substr(value, F.lit(1), F.length(value) - F.length(number)), _characters(number, of_phone, f"{key}|phone")
            ),
        )
        .otherwise(_card_beside(value, f"{key}|card"))
    )


def pseudonymise(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in ``text`` and add ``n_replaced``, the number of changed values.

    Mail names, dates, network addresses, social security and telephone
    numbers and valid card numbers count as personal.  The rest of the text,
    and so all its line breaks and spaces, stays.  A null text stays null with
    0 replaced.  An input column named ``n_replaced`` is replaced.
    """
    rows = df.select(F.struct(*df.columns).alias("row"), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)).alias("found"))
    rows = rows.withColumn("new", F.transform("found", lambda v: pseudonym(v, key)))
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda c: c))
    given = F.col("row").getField(text)
    spliced = F.when(F.size("found") > 0, _splice(F.split(given, ANY, -1), F.col("new"))).otherwise(given)
    kept = [(spliced if c == text else F.col("row").getField(c)).alias(c) for c in df.columns if c.lower() != "n_replaced"]
    return rows.select(*kept, F.when(F.size("found") > 0, changed).otherwise(0).cast("long").alias("n_replaced"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced.

    The key comes from the session setting ``spark.fleet_health.pseudonym.key``.
    Without it each run draws its own, so pseudonyms link within one run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    return pseudonymise(load_documents(spark, folder), key)
