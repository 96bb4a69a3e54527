"""Format-preserving pseudonyms for personal data and secrets in texts.

Values that pass their format's check are replaced by others of the same format: a
keyed Feistel network permutes each format's values among themselves. Equal values get
equal pseudonyms in every document, so they stay linked, and nobody without the key can
tell which value a pseudonym stands for. Everything is built-in column functions.

| Format | Check | Permuted among |
| --- | --- | --- |
| payment card | 13 to 19 digits that pass the Luhn check | valid numbers of that length |
| date in digits or with an English month | a day of the calendar from ``FIRST_DAY`` on | those ``DAYS[0] * DAYS[1]`` days |
| IPv4 address | four numbers up to 255 | all addresses |
| phone, US social security number | its punctuation | the same, country code kept |
| e-mail address | a local part and a domain | the same letter and digit pattern and top domain |
| access key id, hexadecimal secret | prefix or length, letters and digits mixed | the same pattern |
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (250, 292)  # two factors near the root of the number of days
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
PHONE = r"(?:(?<!\d)\+?\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PLAIN_PHONE = (r"(?<!\d)(?<!\d[.-])(?:1[ .-])?(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|(?<!\d\d )\d{3} \d{3} \d{4}(?! \d))"
               r"(?!\d|[.-]\d)")
WORLD_PHONE = r"(?<![\d+])\+[1-9](?:[ .()-]{0,3}\d){7,14}(?!\d)"
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"  # calling codes of one, two and three digits
MONTH = (r"(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?"
         r"|Nov(?:ember)?|Dec(?:ember)?)")
DATE = (r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/])(?:\d{1,2}/\d{1,2}/\d{4}|\d{4}/\d{2}/\d{2})(?![\d/])"
        r"|(?<!\d)(?<!\d\.)\d{1,2}\.\d{1,2}\.\d{4}(?!\.?\d)"
        rf"|(?<![A-Za-z]){MONTH} \d{{1,2}},? \d{{4}}(?!\d)|(?<!\d)\d{{1,2}} {MONTH},? \d{{4}}(?!\d)")
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\dA-Fa-f])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?![\dA-Fa-f])"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
HEX = r"(?<![A-Za-z0-9])(?:[0-9a-f]{16,128}|[0-9A-F]{16,128})(?![A-Za-z0-9])"
ANY = "|".join([EMAIL, PHONE, WORLD_PHONE, PLAIN_PHONE, ADDRESS, DATE, SOCIAL, CARD, ACCESS_KEY, HEX])


def _random(key: Column, number: Column, value: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the round and ``value``."""
    return F.sha2(F.concat_ws("|", key, number.cast("string"), value.cast("string")), 512)


def _number(digits: Column, size: int) -> Column:
    return F.conv(F.substring(digits, 1, 12), 16, 10).cast("long") % size


def feistel(value: Column, key: Column, sizes: tuple[int, int]) -> Column:
    """A keyed permutation of the numbers from 0 up to ``sizes[0] * sizes[1]``."""
    a, b = sizes
    pair = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).cast("long").alias("r"))

    def step(now: Column, number: Column) -> Column:
        left = (now["l"] + _number(_random(key, number, now["r"]), a)) % a
        return F.struct(left.alias("l"), ((now["r"] + _number(_random(key, -number, left), b)) % b).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), pair, step, lambda now: now["l"] * b + now["r"])


def _shifted(text: Column, stream: Column, letters: int) -> Column:
    """``text`` with each ASCII digit and letter moved on within its kind."""
    def move(i: Column) -> Column:
        char = F.substr(text, i, F.lit(1))
        code = F.ascii(char)
        by = F.conv(F.substr(stream, (i - 1) % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        kind = lambda first, n: F.char(first + (code - first + by) % n)
        return (F.when(char.rlike("[0-9]"), kind(48, 10)).when(char.rlike("[a-z]"), kind(97, letters))
                .when(char.rlike("[A-Z]"), kind(65, letters)).otherwise(char))

    return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), move), "")).otherwise("")


def feistel_text(value: Column, key: Column, letters: int = 26) -> Column:
    """A keyed permutation of the texts with the same pattern of digits, lower-case and
    upper-case letters; ``letters`` is how many letters of the alphabet take part."""
    half = F.floor(F.length(value) / 2).cast("int")
    pair = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1, F.length(value)).alias("r"))

    def step(now: Column, number: Column) -> Column:
        left = _shifted(now["l"], _random(key, number, now["r"]), letters)
        return F.struct(left.alias("l"), _shifted(now["r"], _random(key, -number, left), letters).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), pair, step, lambda now: F.concat(now["l"], now["r"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _written_as(form: Column, digits: Column) -> Column:
    """``digits`` in the places that ``form`` has for digits, so one number gets one
    pseudonym however it is punctuated."""
    def fill(char: Column, i: Column) -> Column:
        place = F.length(_digits(F.substr(form, F.lit(1), i + 1)))
        return F.when(char.rlike("[0-9]"), F.substr(digits, place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(form, "(?!$)"), fill), "")


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a number whose last digit is the check digit."""
    def part(char: Column, i: Column) -> Column:
        n = char.cast("int")
        return F.when(i % 2 == 1, n * 2 - F.when(n > 4, 9).otherwise(0)).otherwise(n)

    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?!$)"), part), F.lit(0), lambda a, n: a + n)


def _card(value: Column, key: Column) -> Column:
    digits = _digits(value)
    body = feistel_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return _written_as(value, F.concat(body, check.cast("string")))


def _phone(value: Column, key: Column) -> Column:
    """The country code stays; the digits after it are permuted."""
    country = F.when(value.rlike(rf"^(?:{PHONE})$"), F.regexp_extract(value, r"^[^(]*", 0)).otherwise(
        F.regexp_extract(value, rf"^(?:\+{COUNTRY}|1[ .-])?", 0))
    rest = F.substr(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _written_as(rest, feistel_text(_digits(rest), key)))


def _address(value: Column, key: Column) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda a, n: a * 256 + n.cast("long"))
    new = feistel(number, key, (1 << 16, 1 << 16))
    return F.concat_ws(".", *[(F.shiftright(new, s) % 256).cast("string") for s in (24, 16, 8, 0)])


def _date_format(value: Column) -> Column:
    """The pattern that a date is written in. Of two numbers that could both be the month,
    it is the first before a slash and the second before a dot."""
    form = value
    for pattern, letters in ((r"[A-Za-z]{4,}", "MMMM"), (r"\b[A-Za-z]{3}\b", "MMM"), (r"\d{4}", "yyyy"), (r"\d\d", "dd"), (r"\d", "d")):
        form = F.regexp_replace(form, pattern, letters)
    first, second = (F.regexp_extract(value, r"^(\d+)[/.](\d+)", i).try_cast("int") for i in (1, 2))
    month_first = F.when(F.contains(value, F.lit("/")), first <= 12).otherwise(second > 12)
    return (F.when(value.rlike("[A-Za-z]"), F.regexp_replace(form, "dd", "d"))
            .when(value.rlike(r"^\d{4}"), F.regexp_replace(form, "dd(.)dd", "MM$1dd"))
            .when(month_first, F.regexp_replace(F.regexp_replace(form, "^dd", "MM"), "^d", "M"))
            .otherwise(F.regexp_replace(F.regexp_replace(form, r"(?<=[/.])dd", "MM"), r"(?<=[/.])d", "M")))


def _date(value: Column, key: Column) -> Column:
    form = _date_format(value)
    day = F.date_diff(F.call_function("try_to_timestamp", value, form).cast("date"), F.lit(FIRST_DAY).cast("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(day.cast("long"), key, DAYS).cast("int"))
    return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), F.call_function("date_format", new, form)).otherwise(value)


def pseudonym(value: Column, key: Column) -> Column:
    """What stands for a ``value`` that ``ANY`` found; unchanged if it fails its check."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    top = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return (F.when(F.contains(value, F.lit("@")), F.concat(
                feistel_text(F.substr(value, F.lit(1), F.length(value) - F.length(top)), key), top))
            .when(whole("|".join([PHONE, WORLD_PHONE, PLAIN_PHONE])), _phone(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(whole(SOCIAL), feistel_text(value, key))
            .when(whole(r"[\d -]+"), F.when(
                (F.length(F.regexp_replace(value, "[ -]", "")) <= 19) & (luhn_sum(F.regexp_replace(value, "[ -]", "")) % 10 == 0),
                _card(value, key)).otherwise(value))
            .when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), feistel_text(F.substr(value, F.lit(5), F.lit(16)), key)))
            .when(mixed, feistel_text(value, key, letters=6))
            .otherwise(value))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced, and ``replaced``, how
    many values were. ``key`` is the secret that links pseudonyms between runs. A null or
    empty text stays as it is; other columns pass through, but for one named ``replaced``.
    """
    secret, found = F.lit(key), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    # Only a text with a digit or an @ can hold any of the formats.
    marked = docs.withColumn("_found", F.when(F.col(text).rlike("[0-9@]"), found).otherwise(F.array().cast("array<string>")))
    marked = marked.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, secret)))
    pieces = F.zip_with(F.split(F.col(text), ANY, -1), F.col("_new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return marked.withColumn(text, F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col(text))).withColumn(
        "replaced", F.when(F.col("_found").isNull(), 0).otherwise(changed)).drop("_found", "_new")


def pseudonymous_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms in place of personal data and secrets. Without a
    ``key``, a new one is drawn, and values are linked within this run only."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonymize(docs, key or secrets.token_hex(32))
