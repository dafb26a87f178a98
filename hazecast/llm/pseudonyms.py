"""Replace personal data in texts by pseudonyms of the same format.

Card numbers, bank accounts, social security numbers, phone numbers, IP addresses
and dates are permuted by a keyed Feistel network over exactly the values of their format: equal values get equal
pseudonyms in all documents, different values different ones, and whoever has
the key can undo it. Mail addresses and secrets have no fixed domain; their
characters are replaced by ones of the same class, drawn from a keyed digest.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Environment variable that holds the key where the caller gives none.
KEY_VARIABLE = "PSEUDONYM_KEY"
#: 1900-01-01 to 2099-12-31 are 229 * 319 days.
FIRST_DAY, DAYS = "1900-01-01", (229, 319)

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9](?:[A-Za-z0-9-]{0,62}\.)+[A-Za-z]{2,24}"
SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_.-]{8,}+"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])|(?<![\w./])\d{2}([./])\d{2}\1\d{4}(?!\w)"
CARD = r"(?<![A-Za-z0-9])(?:\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{1,7}|\d{4}([ -])\d{6}\3\d{5})(?![A-Za-z0-9])"
SOCIAL_SECURITY = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
#: Global, local and link-local IPv6 addresses, whole or with one "::".
ADDRESS_6 = r"(?<![\w:.])[23Ff][0-9A-Fa-f]{3}(?:(?::[0-9A-Fa-f]{1,4}){7}|(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])"
#: Countries by the length of their international bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    fours, rest = divmod(length - 4, 4)
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + f" ?[A-Z0-9]{{{rest}}}" * bool(rest)


ACCOUNT = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(_account(*x) for x in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])"
ANY = "|".join((EMAIL, SECRET, ACCESS_KEY, ADDRESS, ADDRESS_6, ACCOUNT, SOCIAL_SECURITY, PHONE, DATE, CARD))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below ``sizes`` (up to 2**60 each), as struct ``left, right``.

    Each round adds a keyed digest of one half to the other, modulo its size,
    which needs no power of two and never leaves the domain.
    """
    def noise(number: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), half.cast("string"), *(x.cast("string") for x in sizes)), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(state: Column, number: Column) -> Column:
        first = F.struct(((state["left"] + noise(number, state["right"])) % sizes[0]).alias("left"), state["right"].alias("right"))
        second = F.struct(state["left"].alias("left"), ((state["right"] + noise(number, state["left"])) % sizes[1]).alias("right"))
        return F.when(number % 2 == 0, first).otherwise(second)

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*(F.lit(i) for i in range(ROUNDS))), start, turn)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(template: Column, digits: Column, slot: str = "[0-9]") -> Column:
    """``template`` with its digits, or other characters that match ``slot``, replaced by ``digits`` in turn."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(state: Column, char: Column) -> Column:
        number = char.rlike(slot)
        new = F.when(number, digits.substr(state["next"], F.lit(1))).otherwise(char)
        return F.struct(F.concat(state["out"], new).alias("out"), (state["next"] + number.cast("int")).alias("next"))

    return F.aggregate(F.split(template, ""), start, put)["out"]


def _permuted_digits(digits: Column, key: str, kind: str, base: int = 10) -> Column:
    """A permutation of all digit strings of the same length (2 to 30); ``base`` is 10 or 16, with lower-case results."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")

    def whole(n: Column) -> Column:
        return F.pow(F.lit(float(base)), n).cast("long")

    def number(text: Column) -> Column:
        return F.conv(text, base, 10).cast("long")

    def written(value: Column, n: Column) -> Column:
        return F.lpad(F.lower(F.conv(value.cast("string"), 10, base)), n, "0")

    mixed = feistel(number(digits.substr(F.lit(1), half)), number(digits.substr(half + 1, size - half)), (whole(half), whole(size - half)), key, kind)
    return _let(mixed, lambda x: F.concat(written(x["left"], half), written(x["right"], size - half)))


def check_digit(payload: Column) -> Column:
    """The digit that makes a card number valid when it follows ``payload``."""
    def weighed(char: Column, at: Column) -> Column:
        value = char.cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value)

    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), weighed), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _card(text: Column, key: str) -> Column:
    def change(digits: Column) -> Column:
        payload = digits.substr(F.lit(1), F.length(digits) - 1)
        new = _let(_permuted_digits(payload, key, "card"), lambda x: F.concat(x, check_digit(x)))
        return F.when(check_digit(payload) == F.substring(digits, -1, 1), _let(new, lambda x: _refill(text, x))).otherwise(text)
    return _let(_digits(text), change)


def _phone(text: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(text, r"^(?:\+\d{1,3}(?=[ .(-]))?", 0)

    def change(code: Column) -> Column:
        rest = text.substr(F.length(code) + 1, F.length(text))
        return F.concat(code, _let(_permuted_digits(_digits(rest), key, "phone"), lambda x: _refill(rest, x)))
    return _let(code, change)


def _address(text: Column, key: str) -> Column:
    def change(part: Column) -> Column:
        size = F.lit(1 << 16).cast("long")
        mixed = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (size, size), key, "address")
        new = _let(mixed, lambda x: F.concat_ws(".", *(F.floor(x[h] / 256).cast("string") if high else (x[h] % 256).cast("string") for h in ("left", "right") for high in (True, False))))
        return F.when(F.array_max(part) < 256, new).otherwise(text)
    return _let(F.transform(F.split(text, r"\."), lambda x: x.cast("int")), change)


def _address_6(text: Column, key: str) -> Column:
    """The first two digits, which tell the kind of address, stay, and so does a "::"; addresses written alike stay linked."""
    rest = text.substr(F.lit(3), F.length(text))
    new = _let(F.regexp_replace(F.lower(rest), ":", ""), lambda x: _let(_permuted_digits(x, key, "address 6", 16), lambda y: _refill(rest, y, "[0-9A-Fa-f]")))
    changed = F.concat(text.substr(1, 2), F.when(text == F.lower(text), new).otherwise(F.upper(new)))
    return F.when(F.size(F.split(text, ":+")) <= 8, changed).otherwise(text)


def _remainder(account: Column) -> Column:
    """An account number with its first four characters last, letters as numbers from 10, modulo 97."""
    def add(total: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), total * 10 + char.try_cast("int")).otherwise(total * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(F.concat(account.substr(F.lit(5), F.length(account)), account.substr(1, 4)), ""), F.lit(0), add)


def _bank_account(text: Column, key: str) -> Column:
    """The country and letters, which mostly name the bank, stay; the check digits fit the new number."""
    def change(account: Column) -> Column:
        country, rest = account.substr(1, 2), account.substr(F.lit(5), F.length(account))
        new = _let(_permuted_digits(_digits(rest), key, "account"), lambda x: _refill(rest, x))

        def checked(new: Column) -> Column:
            check = F.lpad((98 - _remainder(F.concat(country, F.lit("00"), new))).cast("string"), 2, "0")
            return _refill(text, F.concat(country, check, new), "[A-Z0-9]")
        return F.when((_remainder(account) == 1) & (F.length(_digits(rest)) > 1), _let(new, checked)).otherwise(text)
    return _let(F.replace(text, F.lit(" ")), change)


def _social_security(text: Column, key: str) -> Column:
    """Permuted among the numbers that can be issued: no part is zero, and the first is neither 666 nor above 899."""
    def change(part: Column) -> Column:
        area = part[0] - 1 - (part[0] > 666).cast("int")
        mixed = feistel(area, (part[1] - 1) * 9999 + part[2] - 1, (F.lit(898).cast("long"), F.lit(99 * 9999).cast("long")), key, "social security")
        new = _let(mixed, lambda x: F.format_string("%03d-%02d-%04d", x["left"] + 1 + (x["left"] >= 665).cast("int"), F.floor(x["right"] / 9999) + 1, x["right"] % 9999 + 1))
        return F.when((F.array_min(part) > 0) & (part[0] != 666) & (part[0] < 900), new).otherwise(text)
    return _let(F.transform(F.split(text, "-"), lambda x: x.cast("int")), change)


def _date(text: Column, key: str) -> Column:
    """Year first, or day first with dots, or month first with slashes, or day first where no month has that number.

    The pseudonym keeps the layout, so that one of a day-first date with slashes
    can read like a month-first date.
    """
    parts = F.split(text, "[./-]")
    day_first = text.contains(".") | (parts[0] > "12")
    year_first = F.concat_ws("-", parts[0], parts[1], parts[2])
    other = F.when(day_first, F.concat_ws("-", parts[2], parts[1], parts[0])).otherwise(F.concat_ws("-", parts[2], parts[0], parts[1]))
    day = F.datediff(F.when(text.contains("-"), year_first).otherwise(other).try_cast("date"), F.lit(FIRST_DAY).cast("date"))

    def change(day: Column) -> Column:
        a, b = (F.lit(x).cast("long") for x in DAYS)
        mixed = feistel(F.floor(day / b), day % b, (a, b), key, "date")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), _let(mixed, lambda x: (x["left"] * b + x["right"]).cast("int")))
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(new, "yyyy-MM-dd"))

    def laid_out(new: Column) -> Column:
        year, month, date = (F.split(new, "-")[i] for i in range(3))
        slashed = F.when(day_first, F.concat_ws("/", date, month, year)).otherwise(F.concat_ws("/", month, date, year))
        return F.when(new.isNull(), text).when(text.contains("-"), new).when(text.contains("."), F.concat_ws(".", date, month, year)).otherwise(slashed)
    return _let(_let(day, change), laid_out)


def _disguised(text: Column, key: str) -> Column:
    """Each letter and digit replaced by one of its class; hexadecimal texts stay hexadecimal."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), text), 512)

    def change(digest: Column) -> Column:
        hexadecimal = text.rlike("^[0-9a-f]+$")

        def char(old: Column, at: Column) -> Column:
            number = F.conv(digest.substr(at * 3 % 125 + 1, F.lit(3)), 16, 10).cast("int")

            def pick(letters: str) -> Column:
                return F.lit(letters).substr(number % len(letters) + 1, F.lit(1))

            return F.when(hexadecimal, pick("0123456789abcdef")).when(old.rlike("[0-9]"), pick("0123456789")).when(old.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz")).when(old.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(old)
        return F.array_join(F.transform(F.split(text, ""), char), "")
    return _let(digest, change)


def _pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ANY; invalid numbers and dates stay as they are."""
    def after(pattern: str) -> Column:
        return _let(F.regexp_extract(found, pattern, 0), lambda head: F.concat(head, _disguised(found.substr(F.length(head) + 1, F.length(found)), key)))

    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    return (
        F.when(found.contains("@") & whole(EMAIL), _disguised(found, key))
        .when(whole(ADDRESS_6), _address_6(found, key))
        .when(found.rlike("^[A-Z]{2}[0-9]{2}"), _bank_account(found, key))
        .when(whole(SOCIAL_SECURITY), _social_security(found, key))
        .when(found.rlike(r"^[A-Za-z]+[_-]?[A-Za-z]*\s*[=:]"), after(r"^[A-Za-z_-]+\s*[=:]\s*[\"']?"))
        .when(found.startswith("AKIA"), after("^AKIA"))
        .when(whole(r"(?:\d{1,3}\.){3}\d{1,3}"), _address(found, key))
        .when(whole(r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}"), _date(found, key))
        .when(found.rlike(r"^[+(]|^\d{3}-\d{3}-\d{4}$"), _phone(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymised(docs: DataFrame, key: str | None = None, counted: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by pseudonyms; all columns and rows stay.

    Texts keep their length. Null texts stay null, and texts without personal
    data stay as they are. Card and account numbers with wrong check digits,
    impossible IP addresses, dates and social security numbers, and dates outside
    1900 to 2099 are no personal data. ``counted`` adds ``n_replaced``, the number
    of replaced places.

    Pseudonyms are equal across tables and runs with the same secret ``key``, by
    default the one in the environment variable PSEUDONYM_KEY. Without either, a
    random key links values within this result only, and nobody can undo them.
    """
    key = key or os.environ.get(KEY_VARIABLE) or secrets.token_hex(32)
    places = docs.select(F.struct("*").alias("doc"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"))
    changed = places.select("doc", "found", F.when(F.size("found") > 0, F.transform("found", lambda x: _pseudonym(x, key))).alias("names"))
    joined = F.array_join(F.zip_with(F.split(F.col("doc.text"), ANY, -1), "names", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    text = F.when(F.size("found") > 0, joined).otherwise(F.col("doc.text"))
    columns = [(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns]
    replaced = F.size(F.filter(F.zip_with("found", "names", lambda a, b: a != b), lambda x: x))
    return changed.select(*columns, *([F.coalesce(F.when(F.size("found") > 0, replaced), F.lit(0)).alias("n_replaced")] if counted else []))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, and the number of replaced places."""
    return pseudonymised(spark.read.parquet(f"{folder}/documents.parquet"), counted=True).select("doc_id", "text", "n_replaced")
