"""Personal data in texts replaced by format-preserving pseudonyms.

Card numbers, phone numbers, IPv4 addresses and dates are found by pattern, validated,
and permuted within their own format by a keyed Feistel network: a card number becomes
another valid card number, a date another date. The permutation is a bijection, so equal
values stay equal across documents and different ones stay different. Phone numbers and
dates stay equal across notations, too. E-mail addresses
and access tokens have no numeric domain; they get keyed hashes in their format.

The whole replacement is one column expression, so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
TOKEN = r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])"
# With country code, or ten digits in the North American notations.
PHONE = (
    r"(?<![A-Za-z0-9])\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}(?![0-9])"
    r"|(?<![A-Za-z0-9+]|[0-9][.-])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])"
    r"|(?<![A-Za-z0-9+])\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
)
COUNTRY = (
    r"^(?:\+[0-9]{1,3}(?=[^0-9])|\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|1[ .-]?(?=\(|[0-9]{3}[ .-]))"
)
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
# Day or month first, or the year first with other separators than hyphens.
OTHER_DATE = "|".join(
    rf"(?<![0-9]|[0-9][./-])(?:[0-9]{{1,2}}{s}[0-9]{{1,2}}{s}[0-9]{{4}}|[0-9]{{4}}{s}[0-9]{{1,2}}{s}[0-9]{{1,2}})(?![0-9]|[./-][0-9])"
    for s in ("/", r"\.", "-")
)
FOURS = r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"
# 13 to 19 digits with the leading digits that issuers use for such lengths.
OTHER_CARD = (
    r"(?<![0-9])(?:4[0-9]{12}|3[0689][0-9]{12}|3[47][0-9]{13}|[56][0-9]{16,17}|[456][0-9]{18}"
    r"|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}|3[0689][0-9]{2}[ -][0-9]{6}[ -][0-9]{4})(?![0-9])"
)
CARD = f"{FOURS}|{OTHER_CARD}"
PERSONAL = "|".join([EMAIL, TOKEN, ADDRESS, DATE, CARD, PHONE, OTHER_DATE])
FIRST_YEAR, YEARS = 1900, 200
FIRST_LEAP_YEAR = 1904  # 1904 to 2096 are 7 * 7 leap years


def _number(digest: Column) -> Column:
    """A digest's first 60 bits."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, sizes: tuple[int | Column, int | Column], secret: str, kind: str) -> tuple[Column, Column]:
    """Permute the pairs ``(left, right)`` with left below ``sizes[0]`` and right below ``sizes[1]``."""

    def mixed(half: Column, turn: int) -> Column:
        return _number(F.sha2(F.concat(F.lit(f"{secret}|{kind}|{turn}|"), half.cast("string")), 256))

    # Each round is bound as a lambda variable: written out in full, the expression would double every round.
    pair = F.array(F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")))
    # The functions take the pair alone: Spark would pass an index for a second parameter.
    def turn_left(turn: int):
        return lambda p: F.struct(((p["l"] + mixed(p["r"], turn)) % sizes[0]).alias("l"), p["r"].alias("r"))

    def turn_right(turn: int):
        return lambda p: F.struct(p["l"].alias("l"), ((p["r"] + mixed(p["l"], turn)) % sizes[1]).alias("r"))

    for turn in range(0, ROUNDS, 2):
        pair = F.transform(F.transform(pair, turn_left(turn)), turn_right(turn + 1))
    return F.get(pair, F.lit(0))["l"], F.get(pair, F.lit(0))["r"]


def _in_layout(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    gaps = F.split(value, "[0-9]", -1)
    return F.array_join(F.zip_with(gaps, F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0)), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _permuted(digits: Column, secret: str, kind: str) -> Column:
    """Another number of as many digits, 20 at most."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    left, right = feistel(
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size - half), (power(half), power(size - half)), secret, kind
    )
    return F.concat(F.lpad(left.cast("string"), half, "0"), F.lpad(right.cast("string"), size - half, "0"))


def _check_digit(body: Column) -> Column:
    """The last digit that makes a card number pass the Luhn test."""
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    digits = F.transform(F.regexp_extract_all(F.reverse(body), F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.when(i % 2 == 0, F.get(doubled, d)).otherwise(d)), F.lit(0), lambda a, b: a + b
    )
    return F.pmod(-total, F.lit(10))


def _pseudonym_card(value: Column, secret: str) -> Column:
    """Another valid card number with the same separators; numbers that fail the Luhn test stay.

    Lengths other than 16 keep their first two digits, which name the issuer.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    issuer = F.when(size == 16, 0).otherwise(2)
    body = F.concat(
        F.substring(digits, F.lit(1), issuer), _permuted(F.substring(digits, issuer + 1, size - issuer - 1), secret, "card")
    )
    moved = F.get(F.transform(F.array(body), lambda b: F.concat(b, _check_digit(b))), F.lit(0))
    valid = _check_digit(F.substring(digits, F.lit(1), size - 1)) == F.substring(digits, size, F.lit(1)).cast("int")
    return F.when(valid, _in_layout(value, moved)).otherwise(value)


def _pseudonym_phone(value: Column, secret: str) -> Column:
    """The digits after the country code are permuted."""
    country = F.regexp_extract(value, COUNTRY, 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _in_layout(rest, _permuted(F.regexp_replace(rest, "[^0-9]", ""), secret, "phone")))


def _pseudonym_address(value: Column, secret: str) -> Column:
    parts = F.split(value, r"\.")
    octet = lambda i: F.get(parts, F.lit(i)).cast("int")
    left, right = feistel(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), (65536, 65536), secret, "address")
    moved = F.concat_ws(".", F.floor(left / 256), left % 256, F.floor(right / 256), right % 256)
    return F.when(F.forall(parts, lambda p: p.cast("int") < 256), moved).otherwise(value)


def _pseudonym_date(value: Column, secret: str) -> Column:
    """Another day of the years 1900 to 2099; 29 February moves to another leap year. Invalid dates stay."""
    day = F.try_to_date(value, "yyyy-MM-dd")
    year = F.year(day)
    # The day's index in a year without 29 February.
    common = F.datediff(F.to_date(F.concat(F.lit("1901"), F.substring(value, 5, 6))), F.lit("1901-01-01").cast("date"))
    to_year, to_day = feistel(year - FIRST_YEAR, common, (YEARS, 365), secret, "date")
    moved = F.concat(
        (to_year + FIRST_YEAR).cast("string"),
        F.substring(F.date_add(F.lit("1901-01-01").cast("date"), to_day.cast("int")).cast("string"), 5, 6),
    )
    leap = (year - FIRST_LEAP_YEAR) / 4
    seven, other = feistel(F.floor(leap / 7), leap.cast("int") % 7, (7, 7), secret, "leap day")
    leaped = F.concat((FIRST_LEAP_YEAR + 4 * (7 * seven + other)).cast("string"), F.lit("-02-29"))
    inside = day.isNotNull() & year.between(FIRST_YEAR, FIRST_YEAR + YEARS - 1)
    return F.when(~inside | day.isNull(), value).when(F.substring(value, 6, 5) == "02-29", leaped).otherwise(moved)


def _pseudonym_other_date(value: Column, secret: str) -> Column:
    """The pseudonym of the same day in ISO notation, in this one. The day counts as first unless only the month can be."""
    parts = F.split(value, "[./-]")
    part = lambda i: F.get(parts, F.lit(i))
    year_first = F.length(part(0)) == 4
    month_first = ~year_first & (part(1).cast("int") > 12)
    order = F.when(year_first, F.array(*map(F.lit, (0, 1, 2)))).when(month_first, F.array(*map(F.lit, (2, 0, 1)))).otherwise(F.array(*map(F.lit, (2, 1, 0))))
    iso = F.array_join(F.transform(order, lambda i: F.lpad(F.get(parts, i), F.greatest(F.length(F.get(parts, i)), F.lit(2)), "0")), "-")
    short = F.exists(parts, lambda p: F.length(p) == 1)

    def written(day: Column) -> Column:
        new = F.transform(F.split(day, "-"), lambda p: F.when(short, F.regexp_replace(p, "^0", "")).otherwise(p))
        y, m, d = (F.get(new, F.lit(i)) for i in range(3))
        placed = F.when(year_first, F.array(y, m, d)).when(month_first, F.array(m, d, y)).otherwise(F.array(d, m, y))
        return F.array_join(F.zip_with(placed, F.regexp_extract_all(value, F.lit("[./-]"), F.lit(0)), lambda p, gap: F.concat(p, F.coalesce(gap, F.lit("")))), "")

    moved = F.transform(F.array(iso), lambda day: F.struct(day.alias("old"), _pseudonym_date(day, secret).alias("new")))
    return F.get(F.transform(moved, lambda m: F.when(m["old"] == m["new"], value).otherwise(written(m["new"]))), F.lit(0))


def _keyed_hash(value: Column, secret: str, kind: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{secret}|{kind}|"), F.lower(value)), 256)


def pseudonym(value: Column, secret: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; values that fail validation are returned as they are."""
    token = F.substring(_keyed_hash(value, secret, "token"), F.lit(1), F.length(value))
    return (
        F.when(value.contains("@"), F.concat(F.lit("user-"), F.substring(_keyed_hash(value, secret, "email"), 1, 16), F.lit("@example.com")))
        .when(value.rlike(f"^(?:{TOKEN})$"), F.when(value == F.upper(value), F.upper(token)).otherwise(token))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _pseudonym_address(value, secret))
        .when(value.rlike(f"^(?:{DATE})$"), _pseudonym_date(value, secret))
        .when(value.rlike(f"^(?:{CARD})$"), _pseudonym_card(value, secret))
        .when(value.rlike(f"^(?:{PHONE})$"), _pseudonym_phone(value, secret))
        .otherwise(_pseudonym_other_date(value, secret))
    )


def pseudonymise(docs: DataFrame, secret: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and ``count_col``: how many values changed.

    Null texts stay null with a count of 0; everything outside the matches, look-alikes
    that fail validation included, stays as it is. An existing ``count_col`` is replaced.
    The same ``secret`` gives the same pseudonyms in every run.
    """
    text = F.col(text_col)
    found = F.when(text.rlike(PERSONAL), F.regexp_extract_all(text, F.lit(f"({PERSONAL})"), F.lit(0)))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), found.alias("found")).select(
        "row", "text", "found", F.transform("found", lambda value: pseudonym(value, secret)).alias("replaced")
    )
    rebuilt = F.array_join(
        F.zip_with(F.split("text", PERSONAL, -1), "replaced", lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), ""
    )
    changed = F.size(F.filter(F.zip_with("found", "replaced", lambda old, new: old != new), lambda x: x))
    return rows.select(
        F.col("row").withField(f"`{text_col}`", F.when(F.col("found").isNull(), F.col("text")).otherwise(rebuilt))
        .withField(f"`{count_col}`", F.when(F.col("found").isNull(), 0).otherwise(changed)).alias("row")
    ).select("row.*")
