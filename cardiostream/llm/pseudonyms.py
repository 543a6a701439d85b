"""Personal numbers and dates replaced by keyed pseudonyms of the same format.

A Feistel network permutes the values of each format: payment cards keep their
length and a right check digit, addresses stay addresses, dates stay dates.  Equal
values get equal pseudonyms in every document, so links survive, and only the key
leads back.  Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6

CARD = r"\d(?:[ -]?\d){12,18}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}"
NUMBER = rf"(?<![\w.+-])(?:{PHONE}|{SOCIAL}|{DATE}|{ADDRESS})(?![\w-]|\.\d)"
#: What may stand before and after a card; other digits may follow a space or hyphen.
CARD_START, CARD_END = r"(?<![\w.+])(?<!(?<!\d)-)", r"(?!\w|\.\d|-(?!\d))"
CARD_DIGITS = range(13, 20)
#: How cards are usually written.
CARD_LAYOUT = r"^(?:\d+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})$"
MAIL = r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"

#: Dates run over 65,536 days from here.
FIRST_DAY = "1900-01-01"


def _round_value(key: str, kind: str, step: Column, half: Column) -> Column:
    """A keyed number below 2**60 for one round."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Struct (left, right): a keyed permutation of the pairs below (left_size, right_size)."""

    def step(state: Column, n: Column) -> Column:
        a, b = state["left"], state["right"]
        return F.when(
            n % 2 == 0, F.struct(((a + _round_value(key, kind, n, b)) % left_size).alias("left"), b.alias("right"))
        ).otherwise(F.struct(a.alias("left"), ((b + _round_value(key, kind, n, a)) % right_size).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A digit string of up to 36 digits permuted among those of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    left, right = digits.substr(F.lit(1), half), digits.substr(half + 1, size)
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    return _let(
        permute(left, right, power(half), power(size - half), key, kind),
        lambda pair: F.concat(F.lpad(pair["left"].cast("string"), half, "0"), F.lpad(pair["right"].cast("string"), size - half, "0")),
    )


def _refill(pattern: Column, digits: Column) -> Column:
    """`pattern` with its digits replaced, in order, by `digits`."""
    spots = F.sequence(F.lit(1), F.length(pattern))
    fill = lambda n: F.when(
        pattern.substr(n, F.lit(1)).between("0", "9"), digits.substr(F.length(_digits(pattern.substr(F.lit(1), n))), F.lit(1))
    ).otherwise(pattern.substr(n, F.lit(1)))
    return F.array_join(F.transform(spots, fill), "")


def _luhn(digits: Column) -> Column:
    """Check sum of a digit string whose last digit counts once: 0 modulo 10 if valid."""
    value = lambda n: digits.substr(F.length(digits) - n, F.lit(1)).cast("int")
    doubled = lambda n: F.when(n % 2 == 0, value(n)).otherwise(value(n) * 2 - F.when(value(n) > 4, 9).otherwise(0))
    spots = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(spots, F.lit(0), lambda total, n: total + doubled(n)) % 10


def _cards(text: Column) -> Column:
    """Distinct strings in `text` that are cards with a right check digit, longer ones before their heads.

    Digits before or after a card can look like a part of it.  So besides the longest
    runs of digits, their parts of every length are tested, from separator to
    separator; parts with groups of one or two digits are left out, since lists of
    small numbers would pass the test by chance.  A card in a usual layout goes before
    any longer string around it that passes too.
    """
    longest = F.regexp_extract_all(text, F.lit(f"{CARD_START}({CARD}){CARD_END}"), F.lit(1))
    parts = [
        F.regexp_extract_all(text, F.lit(rf"{CARD_START}(?=(\d(?:[ -]?\d){{{size - 1}}}){CARD_END})"), F.lit(1))
        for size in CARD_DIGITS
    ]
    grouped = F.filter(F.concat(*parts), lambda part: ~part.rlike(r"(?<!\d)\d{1,2}(?!\d)"))
    right = F.filter(F.array_distinct(F.concat(longest, grouped)), lambda part: _luhn(_digits(part)) == 0)

    def without_wider(found: Column) -> Column:
        usual = F.filter(found, lambda part: part.rlike(CARD_LAYOUT))
        wider = lambda part: F.exists(usual, lambda card: (card != part) & F.contains(part, card))
        return F.filter(found, lambda part: ~wider(part))

    return F.sort_array(_let(right, without_wider), asc=False)


def _card(match: Column, key: str) -> Column:
    def swap(digits: Column) -> Column:
        body = _permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
        full = _let(body, lambda b: F.concat(b, ((10 - _luhn(F.concat(b, F.lit("0")))) % 10).cast("string")))
        return _let(full, lambda new: _refill(match, new))

    return _let(_digits(match), swap)


def _national(match: Column, key: str) -> Column:
    """Phone number: country code and the first digit of the area stay."""
    start = F.length(match) - F.length(F.regexp_extract(match, r"\(?\d{3}\)?[ .-]{0,2}\d{3}[ .-]\d{4}$", 0))
    country, rest = match.substr(F.lit(1), start), match.substr(start + 1, F.length(match))
    new = F.concat(_digits(rest).substr(1, 1), _permute_digits(_digits(rest).substr(2, 9), key, "phone"))
    return _let(new, lambda digits: F.concat(country, _refill(rest, digits)))


def _address(match: Column, key: str) -> Column:
    def swap(parts: Column) -> Column:
        pair = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address")
        octets = lambda p: [F.floor(p[h] / 256) if first else p[h] % 256 for h in ("left", "right") for first in (True, False)]
        text = _let(pair, lambda p: F.concat_ws(".", *[octet.cast("int").cast("string") for octet in octets(p)]))
        return F.when(F.array_max(parts) < 256, text).otherwise(match)

    return _let(F.split(match, r"\.").cast("array<int>"), swap)


def _date(match: Column, key: str) -> Column:
    """A valid day permuted among the 65,536 days from FIRST_DAY.

    A date with slashes that is none with the day first has the month first.  Such
    dates are permuted among themselves, so that no two dates get the same text.
    """
    iso = match.substr(5, 1) == "-"
    mark = match.substr(3, 1)
    day_first = F.try_to_date(F.regexp_replace(match, "[./]", "-"), "dd-MM-yyyy")
    month_first = F.when(mark == "/", F.try_to_date(match, "MM/dd/yyyy"))
    american = ~iso & day_first.isNull() & month_first.isNotNull()
    parsed = F.when(iso, F.try_to_date(match, "yyyy-MM-dd")).otherwise(F.coalesce(day_first, month_first))
    as_day = lambda number: F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))

    def permuted(number: Column) -> Column:
        pair = permute(F.floor(number / 256), number % 256, F.lit(256), F.lit(256), key, "date")
        return _let(pair, lambda p: p["left"] * 256 + p["right"])

    def past_twelfth(number: Column) -> Column:
        """Permuted until the day of the month is above 12, as it was; 0.4 ** 64 is the chance that this takes longer."""
        step = lambda now, n: F.when((n > 0) & (F.dayofmonth(as_day(now)) > 12), now).otherwise(permuted(now))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), number.cast("long"), step)

    def swap(number: Column) -> Column:
        text = _let(
            as_day(F.when(american, past_twelfth(number)).otherwise(permuted(number))),
            lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd"))
            .when(american, F.date_format(d, "MM/dd/yyyy"))
            .otherwise(F.concat(F.date_format(d, "dd"), mark, F.date_format(d, "MM"), mark, F.date_format(d, "yyyy"))),
        )
        return F.when(number.between(0, 65535), text).otherwise(match)

    return _let(F.date_diff(parsed, F.lit(FIRST_DAY).cast("date")), swap)


def _mail(match: Column, key: str) -> Column:
    """Address of a mailbox: letters and digits of the name are shifted, half by half."""
    name = F.substring_index(match, "@", 1)
    half = F.ceil(F.length(name) / 2).cast("int")

    def shifted(text: Column, seed: Column) -> Column:
        def one(letter: Column, n: Column) -> Column:
            turn = F.pmod(F.xxhash64(seed, n), F.lit(1 << 40))
            code = F.ascii(letter)
            within = lambda first, size: F.char(first + (code - first + turn) % size)
            return (
                F.when(letter.between("a", "z"), within(97, 26))
                .when(letter.between("A", "Z"), within(65, 26))
                .when(letter.between("0", "9"), within(48, 10))
                .otherwise(letter)
            )

        return F.when(F.length(text) > 0, F.array_join(F.transform(F.split(text, ""), one), "")).otherwise(text)

    def step(state: Column, n: Column) -> Column:
        a, b = state["left"], state["right"]
        return F.when(
            n % 2 == 0, F.struct(shifted(a, _round_value(key, "mail", n, b)).alias("left"), b.alias("right"))
        ).otherwise(F.struct(a.alias("left"), shifted(b, _round_value(key, "mail", n, a)).alias("right")))

    halves = F.struct(
        name.substr(F.lit(1), half).alias("left"), name.substr(half + 1, F.length(name)).alias("right")
    )
    new = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, step, lambda s: F.concat(s["left"], s["right"]))
    return F.concat(new, match.substr(F.length(name) + 1, F.length(match)))


def _number(match: Column, key: str) -> Column:
    whole = lambda pattern: match.rlike(f"^(?:{pattern})$")
    return (
        F.when(whole(PHONE), _national(match, key))
        .when(whole(SOCIAL), _let(_permute_digits(_digits(match), key, "social"), lambda new: _refill(match, new)))
        .when(whole(DATE), _date(match, key))
        .when(whole(ADDRESS), _address(match, key))
        .otherwise(_card(match, key))
    )


def _replace(text: Column, pattern: Column, change: Callable[[Column], Column]) -> Column:
    """`text` with every match of `pattern` changed."""
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), change)
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    return F.when(F.rlike(text, pattern), F.array_join(parts, "")).otherwise(text)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """`docs` with the personal numbers, dates and mailboxes in `column` replaced.

    Phone and social-security numbers, IPv4 addresses, payment cards with a right
    check digit, and real dates are replaced; digits that fail validation stay.  The
    length of a text may change only with that of an address.  Null stays null,
    texts without such values stay as they are, and so do all other columns.
    """
    text = F.col(column)
    change = lambda pattern: _replace(text, pattern, lambda m: _number(m, key))
    with_cards = lambda cards: F.when(F.size(cards) == 0, F.lit(NUMBER)).otherwise(
        F.concat(F.lit(f"{NUMBER}|{CARD_START}(?:"), F.array_join(cards, "|"), F.lit(f"){CARD_END}"))
    )
    numbers = (
        F.when(text.rlike(CARD), _let(_cards(text), lambda cards: _let(with_cards(cards), change)))
        .when(text.rlike("[0-9]{2}"), change(F.lit(NUMBER)))
        .otherwise(text)
    )
    step = docs.withColumn(column, numbers)
    mails = F.when(F.contains(text, F.lit("@")), _replace(text, F.lit(MAIL), lambda m: _mail(m, key))).otherwise(text)
    return step.withColumn(column, mails)
