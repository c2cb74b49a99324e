"""Replace personal numbers, dates and addresses in texts by keyed pseudonyms.

Each value is permuted within its own format by a Feistel network: a card number
becomes another valid card number with the same spacing, a date another date, an IP
address another IP address. One key maps a value to the same pseudonym everywhere, so
equal values stay linked across documents, and no two values of a format share one.
All of it is built from Spark's own SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What counts as personal, first match wins. Numbers are checked further before they change.
#: The parts of an e-mail address have at most 64 and 63 characters. Its domain is taken whole or not at all, so that a
#: long row of parts needs no way back.
EMAIL = r"[A-Za-z0-9][\w.+%-]{0,63}@[A-Za-z0-9][A-Za-z0-9-]{0,62}(?:\.[A-Za-z0-9-]++)++"
ACCESS_KEY = r"(?:AKIA|ASIA)[0-9A-Z]{16}"
SECRET = r"[0-9A-Fa-f]{32,64}|(?i:password|passwd|secret|token)=[^\s\"',;]{6,}"
IBAN = r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
#: A number in a card's usual groups is taken by itself, whatever number follows it.
CARD = r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
ODD_CARD = r"\d(?:[ -]?\d){12,18}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|\+\d{8,15}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP = rf"{OCTET}(?:\.{OCTET}){{3}}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
BEFORE_CARDS = rf"(?<![\w.+])(?:{'|'.join((EMAIL, ACCESS_KEY, SECRET, IBAN, SOCIAL, DATE))}|"
FROM_CARDS = rf"{'|'.join((CARD, IP, PHONE))})(?!\w)"
#: Whether a text can hold any of them.
PERSONAL = rf"{BEFORE_CARDS}{ODD_CARD}|{FROM_CARDS}"

#: Dates that take part: this many squared, from the first day on (to August 2099).
FIRST_DAY, DAY_RADIX = "1900-01-01", 270


def _draw(key: Column, turn: Column, other: Column, place: Column) -> Column:
    """A number from 0 to 65,535 that depends on the key, the round and the other half."""
    digest = F.sha2(F.concat_ws("|", key, turn.cast("string"), other), 256)
    return F.conv(F.substring(digest, F.pmod(place, F.lit(16)) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _rounds(left: Column, right: Column, step) -> Column:
    """The Feistel network: each round moves one half by what the other half draws."""
    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    start = F.struct(left.alias("a"), right.alias("b"))
    return F.aggregate(turns, start, lambda s, turn: F.struct(s.b.alias("a"), step(s.a, s.b, turn).alias("b")))


def _moved(char: Column, by: Column) -> Column:
    """A digit, small or capital letter moved on within its own kind; others stay."""
    def within(first: int, size: int) -> Column:
        return F.char(F.pmod(F.ascii(char) - first + by, F.lit(size)) + first)

    return (
        F.when(char.between("0", "9"), within(48, 10))
        .when(char.between("a", "z"), within(97, 26))
        .when(char.between("A", "Z"), within(65, 26))
        .otherwise(char)
    )


def _permuted(chars: Column, key: Column) -> Column:
    """A string of ASCII letters and digits, permuted kind by kind; case doesn't matter to the draw."""
    half = F.floor(F.length(chars) / 2).cast("int")

    def step(moving: Column, other: Column, turn: Column) -> Column:
        return F.array_join(
            F.transform(F.split(moving, ""), lambda c, i: _moved(c, _draw(key, turn, F.lower(other), i))), ""
        )

    done = _rounds(F.substring(chars, F.lit(1), half), F.substring(chars, half + 1, F.length(chars)), step)
    return F.concat(done.a, done.b)


def _permuted_number(high: Column, low: Column, radix: int, key: Column) -> Column:
    """``high * radix + low`` permuted within 0 to ``radix ** 2 - 1``, as a struct of both digits."""
    return _rounds(
        high, low, lambda moving, other, turn: F.pmod(moving + _draw(key, turn, other.cast("string"), F.lit(0)), F.lit(radix))
    )


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _refilled(value: Column, chars: Column) -> Column:
    """``value`` with its letters and digits replaced, in order, by ``chars``."""
    return F.array_join(
        F.transform(
            F.split(value, ""),
            lambda c, i: F.when(
                c.rlike("[0-9A-Za-z]"),
                F.substring(chars, F.length(_bare(F.substring(value, F.lit(1), i + 1))), F.lit(1)),
            ).otherwise(c),
        ),
        "",
    )


def _luhn(digits: Column) -> Column:
    """The Luhn sum modulo 10 of a digit string; 0 for a valid number."""
    def weighed(c: Column, i: Column) -> Column:
        n = c.cast("int") * (i % 2 + 1)
        return n - F.when(n > 9, 9).otherwise(0)

    each = F.transform(F.split(F.reverse(digits), ""), weighed)
    return F.aggregate(each, F.lit(0), lambda a, n: a + n) % 10


def _remainder97(account: Column) -> Column:
    """An IBAN's remainder modulo 97, letters read as 10 to 35; 1 for a valid one."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def take(rest: Column, c: Column) -> Column:
        n = F.ascii(c) - F.when(c.between("0", "9"), 48).otherwise(55)
        return (rest * F.when(n > 9, 100).otherwise(10) + n) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), take)


def _card(value: Column, key: Column) -> Column:
    digits = _bare(value)
    body = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _luhn(F.concat(b, F.lit("0")))) % 10).cast("string")))
    return F.when(_luhn(digits) == 0, _refilled(value, check[0])).otherwise(value)


def _iban(value: Column, key: Column) -> Column:
    account = _bare(value)
    body = _permuted(F.substring(account, F.lit(5), F.length(account)), key)
    land = F.substring(account, 1, 2)
    whole = F.transform(
        F.array(body),
        lambda b: F.concat(land, F.lpad((98 - _remainder97(F.concat(land, F.lit("00"), b))).cast("string"), 2, "0"), b),
    )
    return F.when(_remainder97(account) == 1, _refilled(value, whole[0])).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    land = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(land) + 1, F.length(value))
    return F.concat(land, _refilled(rest, _permuted(_bare(rest), key)))


def _ip(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    done = F.array(_permuted_number(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 65536, key))
    parts = F.transform(done, lambda n: F.concat_ws(
        ".", *[x.cast("string") for half in (n.a, n.b) for x in (F.floor(half / 256), half % 256)]
    ))
    return parts[0]


def _date(value: Column, key: Column, pattern: str) -> Column:
    """Another date in the same notation; what is no date, or out of range, stays."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved = F.transform(
        F.array(_permuted_number(F.floor(day / DAY_RADIX).cast("int"), day % DAY_RADIX, DAY_RADIX, key)),
        lambda n: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), n.a * DAY_RADIX + n.b), pattern),
    )
    return F.when(day.between(0, DAY_RADIX**2 - 1), moved[0]).otherwise(value)


def _pseudonym(value: Column, key: Column) -> Column:
    def whole(pattern: str) -> Column:
        return value.rlike(rf"^(?:{pattern})$")

    name = F.substring_index(value, "@", 1)
    label = F.regexp_extract(value, "^[A-Za-z]+=", 0)
    hidden = F.substring(value, F.length(label) + 1, F.length(value))
    return (
        F.when(whole(EMAIL), F.concat(_refilled(name, _permuted(_bare(name), key)), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(whole(ACCESS_KEY), F.concat(F.substring(value, 1, 4), _permuted(F.substring(value, 5, 16), key)))
        .when(whole(SECRET), F.concat(label, _refilled(hidden, _permuted(_bare(hidden), key))))
        .when(whole(IBAN), _iban(value, key))
        .when(whole(ODD_CARD), _card(value, key))
        .when(whole(SOCIAL), _refilled(value, _permuted(_bare(value), key)))
        .when(whole(r"\d{4}-\d{2}-\d{2}"), _date(value, key, "yyyy-MM-dd"))
        .when(whole(r"\d{2}\.\d{2}\.\d{4}"), _date(value, key, "dd.MM.yyyy"))
        .when(whole(r"\d{2}/\d{2}/\d{4}"), _date(value, key, "MM/dd/yyyy"))
        .when(whole(IP), _ip(value, key))
        .otherwise(_phone(value, key))
    )


def _personal(body: Column) -> Column:
    """The pattern for one text, which names the text's own valid cards in unusual groups.

    Only the check digit tells such a card from numbers that happen to stand in a row, and
    a number that begins with a valid card in the usual groups is that card and something else.
    """
    def odd(value: Column) -> Column:
        usual = F.regexp_extract(value, rf"^(?:{CARD})(?!\w)", 0)
        return (_luhn(_bare(value)) == 0) & F.when(usual == "", True).otherwise(_luhn(_bare(usual)) != 0)

    loose = rf"(?<![\w.+])(?:{ODD_CARD})(?!\w)"
    cards = F.filter(F.regexp_extract_all(body, F.lit(loose), F.lit(0)), odd)
    return F.concat(F.lit(BEFORE_CARDS), F.array_join(F.transform(cards, lambda c: F.concat(c, F.lit("|"))), ""), F.lit(FROM_CARDS))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced by its pseudonym under ``key``.

    Covered: e-mail addresses (the name before ``@``), payment cards (Luhn-valid),
    IBANs (valid check digits), social security and phone numbers, IP addresses, dates
    from 1900 to August 2099, cloud access keys, long hexadecimal keys and ``password=`` values. Country codes, mail domains and
    separators stay, as do numbers that fail their check. All other text, nulls and
    other columns are unchanged.
    """
    secret = F.lit(key)
    body = F.col(text)
    pattern = _personal(body)
    found = F.regexp_extract_all(body, pattern, F.lit(0))
    between = F.split(body, pattern, -1)
    replaced = F.array_join(
        F.zip_with(between, found, lambda gap, value: F.concat(gap, F.coalesce(_pseudonym(value, secret), value, F.lit("")))),
        "",
    )
    return docs.withColumn(text, F.when(body.rlike(PERSONAL), replaced).otherwise(body))
