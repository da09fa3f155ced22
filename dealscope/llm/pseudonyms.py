"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each validated value is permuted within its own format by a keyed Feistel network:
a card number becomes another valid card number, a date another date.  Under one key
equal values have equal pseudonyms and different values different ones, so records
stay linked across documents without showing whom they are about.  Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
DATE = (
    r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}([-/.])[01][0-9]\1[0-3][0-9]|[0-3][0-9]([./-])[0-3][0-9]\2(?:19|20)[0-9]{2})"
    r"(?![0-9/-]|\.[0-9])"
)
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = (
    r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
    r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\3[0-9]{4})(?![0-9])"
)
#: A card number as usually written: unbroken, 4-4-4-4 or 4-6-5.
GROUPED = r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])"
#: Numbers before a card, of which so many can run into it.
BEFORE, MOST_BEFORE = r"[0-9]{1,12}[ -]", 6
#: A short number after a card, unless another value or card begins with it.
AFTER = r"[ -](?:[0-9]{1,3}|[0-9]{4}(?! [0-9]))(?![./-]?[0-9]|[._%+-]*[A-Za-z@])"
CARD = (
    rf"(?<![0-9A-Za-z])(?:(?:{BEFORE}){{0,{MOST_BEFORE}}}?{GROUPED}(?:{AFTER})?"
    r"|[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z]))"
)
ANY = "|".join((EMAIL, DATE, ADDRESS, SOCIAL, PHONE, CARD))

#: Date formats by the places of their signs; a day above 12 settles which of two comes first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyy.MM.dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy", "dd-MM-yyyy", "MM-dd-yyyy")
#: Any hundred years from 1950 on or back have 36,525 days, which is 75 times 487.
CENTURY = (75, 487)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _noise(key: str, use: str, round_: Column, half: Column) -> Column:
    """Sixty-four hexadecimal digits that follow from the key, the format, the round and half of a value."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(use), round_.cast("string"), half.cast("string")), 256)


def permuted(value: Column, sizes: tuple[int, int], key: str, use: str) -> Column:
    """A keyed permutation of the whole numbers below ``sizes[0] * sizes[1]``.

    The value is split into two digits of those sizes, and in turn each has a number
    added that depends on the other.
    """
    a, b = sizes
    start = F.struct(F.floor(value / b).cast("long").alias("x"), F.pmod(value, F.lit(b)).cast("long").alias("y"))

    def step(s: Column, r: Column) -> Column:
        add = F.conv(F.substring(_noise(key, use, r, s["y"]), 1, 15), 16, 10).cast("long")
        size = F.when(r % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
        return F.struct(s["y"].alias("x"), F.pmod(s["x"] + add, size).alias("y"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["x"] * b + s["y"])


def permuted_letters(value: Column, key: str, use: str) -> Column:
    """A keyed permutation of texts that keeps each character's kind: digit, small or capital letter, or other."""

    def shifted(half: Column, noise: Column) -> Column:
        def letter(i: Column) -> Column:
            c = F.substring(half, i, F.lit(1))
            by = F.conv(F.substring(noise, i % 31 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            turned = lambda first, n: F.char(F.lit(first) + (F.ascii(c) - first + by) % n)
            return (
                F.when(c.between("0", "9"), turned(48, 10))
                .when(c.between("a", "z"), turned(97, 26))
                .when(c.between("A", "Z"), turned(65, 26))
                .otherwise(c)
            )

        return F.when(half == "", "").otherwise(
            F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(half), F.lit(1))), letter), "")
        )

    cut = F.floor(F.char_length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), cut).alias("x"), F.substring(value, cut + 1, F.char_length(value)).alias("y"))
    step = lambda s, r: F.struct(s["y"].alias("x"), shifted(s["x"], _noise(key, use, r, s["y"])).alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: F.concat(s["x"], s["y"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits`` in order."""
    def place(i: Column) -> Column:
        before = F.char_length(_digits(F.substring(shape, F.lit(1), i)))
        c = F.substring(shape, i, F.lit(1))
        return F.when(c.between("0", "9"), F.substring(digits, before, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(shape)), place), "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of ``digits``, of which the last is not doubled."""
    places = F.sequence(F.lit(1), F.char_length(digits))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        twice = (F.char_length(digits) - i) % 2 == 1
        return total + F.when(twice, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(places, F.lit(0), add)


def card_pseudonym(value: Column, key: str) -> Column:
    """Another card number with a right check digit; numbers that fail the check stay.

    Short numbers can stand before and after the card.  The check digit tells which
    digits are the card: the first usual grouping that passes, or else all.
    """

    def other(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.char_length(digits) - 1)
        return _let(permuted_letters(body, key, "card"), lambda b: F.concat(
            b, F.pmod(-_check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")
        ))

    def valid(part: Column) -> Column:
        return _let(_digits(part["card"]), lambda d: F.char_length(d).between(13, 19) & (_check_sum(d) % 10 == 0))

    def after(numbers: int) -> Column:
        found = lambda group: F.regexp_extract(value, f"^((?:{BEFORE}){{{numbers}}})({GROUPED})", group)
        return F.struct(found(1).alias("before"), found(2).alias("card"))

    whole = F.struct(F.lit("").alias("before"), value.alias("card"))
    cards = F.filter(F.array(*map(after, range(MOST_BEFORE + 1)), whole), valid)

    def replaced(part: Column) -> Column:
        rest = F.substring(value, F.char_length(part["before"]) + F.char_length(part["card"]) + 1, F.char_length(value))
        return F.concat(part["before"], _refilled(part["card"], other(_digits(part["card"]))), rest)

    return F.coalesce(F.get(F.transform(F.slice(cards, 1, 1), replaced), F.lit(0)), value)


def phone_pseudonym(value: Column, key: str) -> Column:
    """Another phone number with the same country code."""

    def other(digits: Column) -> Column:
        code = F.char_length(digits) - 10
        national = permuted(F.substring(digits, code + 1, F.lit(10)).cast("long"), (100_000, 100_000), key, "phone")
        return F.concat(F.substring(digits, F.lit(1), code), F.lpad(national.cast("string"), 10, "0"))

    return _refilled(value, _let(_digits(value), other))


def social_pseudonym(value: Column, key: str) -> Column:
    """Another social security number; numbers that are never issued stay.

    Areas are 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999.
    """
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        place = F.floor(n / (99 * 9999)).cast("int") + 1
        return F.format_string(
            "%03d-%02d-%04d", place + (place >= 666).cast("int"), F.floor(n / 9999) % 99 + 1, n % 9999 + 1
        )

    return F.when(valid, _let(permuted(number, (898 * 99, 9999), key, "social"), written)).otherwise(value)


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IPv4 address; numbers above 255 are not an address and stay."""
    parts = [F.split(value, r"\.")[i].cast("long") for i in range(4)]
    number = ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
    written = lambda n: F.concat_ws(".", *(F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)))
    return F.when(F.greatest(*parts) < 256, _let(permuted(number, (1 << 16, 1 << 16), key, "address"), written)).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day of the same hundred years, written alike; impossible dates stay."""
    out = value
    for form in reversed(DATE_FORMATS):
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        days = F.date_diff(day, F.lit("1950-01-01").cast("date"))
        size = CENTURY[0] * CENTURY[1]
        moved = permuted(F.pmod(days, F.lit(size)), CENTURY, key, "date") + F.floor(days / size) * size
        other = F.date_format(F.date_add(F.lit("1950-01-01").cast("date"), moved.cast("int")), form)
        shape = "^" + "".join({"y": "[0-9]", "M": "[0-9]", "d": "[0-9]"}.get(c, "[" + c + "]") for c in form) + "$"
        out = F.when(value.rlike(shape) & day.isNotNull(), other).otherwise(out)
    return out


def email_pseudonym(value: Column, key: str) -> Column:
    """Another mailbox at the same host."""
    name = F.substring_index(value, "@", 1)
    return F.concat(permuted_letters(name, key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` matched."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), email_pseudonym(value, key))
        .when(whole(DATE), date_pseudonym(value, key))
        .when(whole(ADDRESS), address_pseudonym(value, key))
        .when(whole(SOCIAL), social_pseudonym(value, key))
        .when(whole(PHONE.replace(r"\3", r"\1")), phone_pseudonym(value, key))
        .otherwise(card_pseudonym(value, key))
    )


def pseudonymized(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced; NULL stays NULL."""
    between = F.split(text, ANY, -1)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    put = lambda gap, value: F.concat(gap, F.coalesce(pseudonym(value, key), F.lit("")))
    return F.when(text.rlike(ANY), F.array_join(F.zip_with(between, found, put), "")).otherwise(text)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``column`` replaced; every row and other column stays as it is."""
    return docs.withColumn(column, pseudonymized(F.col(column), key))


def secret_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.dealscope.pseudonymKey``; without it a well-known one, for trials alone."""
    return spark.conf.get("spark.dealscope.pseudonymKey", "trial")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for the personal values in their texts."""
    return pseudonymize(read_table(spark, folder, "documents"), secret_key(spark))
