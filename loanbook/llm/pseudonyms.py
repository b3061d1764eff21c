"""Replacing personal data by pseudonyms that keep its format.

Numbers and dates are permuted within their own format by a keyed Feistel network: a card number
stays a valid card number of the same length, a date a date, an address an address. Equal values
get equal pseudonyms everywhere, so documents stay linked, and different values never collide.
Everything runs as Spark expressions.
"""

from pyspark.sql import Column, DataFrame, functions as F

from loanbook.llm.storage import shielded

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What stands before a secret: ``password=``, ``TOKEN = "``, ``"token": "`` and the like.
_NAMED = r"(?i:password|token)[\"']?\s{0,4}[=:]\s{0,4}[\"']?"
#: What is looked for; an earlier kind wins where two match at the same place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": rf"(?<!\w)AKIA[0-9A-Z]{{16}}(?!\w)|(?<!\w)(?=\w)(?<={_NAMED})\w+",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "date": r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])|(?<![\d./])\d\d([./])\d\d\1\d{4}(?!\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){1,4}(?!\d)"
             r"|(?<![\w+])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.+-])\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![\w-])",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
_ANY = "|".join(PATTERNS.values())


@shielded("text")
def pseudonymize(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; adds ``replaced``, how many values.

    Replaced are e-mail addresses, access keys and passwords, IPv4 addresses, dates (ISO, and day
    and month with dots or slashes), phone numbers (international, and national ones of ten digits),
    social security numbers and card numbers. A number that fails its check (a card's check digit, a date not in the calendar) is not
    personal data and stays. A null text stays null with ``replaced`` 0. Keep ``key`` secret: with
    it the pseudonyms of numbers can be turned back.
    """
    # every kind has one of these; most texts have none, and need no closer look
    found = F.when(F.col(text).rlike("[0-9@=]|AKIA|(?i:password|token)"), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)))
    # a value that fails its check is its own pseudonym
    swap = F.transform("_found", lambda value: _pseudonym(value, key))
    pieces = F.split(text, _ANY, -1)
    joined = F.array_join(F.zip_with(pieces, "_swapped", lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("_found", "_swapped"), lambda x: x["_found"] != x["_swapped"]))
    some = F.coalesce(F.size("_found") > 0, F.lit(False))
    return (docs.drop("replaced").withColumn("_found", found).withColumn("_swapped", F.when(some, swap))
            .withColumn(text, F.when(some, joined).otherwise(F.col(text)))
            .withColumn("replaced", F.when(some, changed).otherwise(0)).drop("_found", "_swapped"))


def _pseudonym(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    kinds = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items() if kind != "secret"}
    prefix = F.regexp_extract(value, r"^\+\d{1,3}?(?=[ .(-])|^\+\d", 0)  # a phone's country code stays
    country = F.greatest(F.length(prefix) - 1, F.lit(0))  # a national number has none
    return (F.when(kinds["email"], _email(value, key))
            .when(kinds["address"], _address(value, key))
            .when(kinds["date"], _date(value, key))
            .when(kinds["phone"], _refill(value, F.concat(
                F.substring(digits, F.lit(1), country), _permute_digits(F.substring(digits, country + 1, F.lit(99)), key))))
            .when(kinds["social"], _refill(value, _permute_digits(digits, key)))
            .when(kinds["card"], F.when(_check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1))
                                        == F.substring(digits, -1, 1).cast("int"), _card(value, digits, key))
                  .otherwise(value))
            .otherwise(_secret(value, key)))


def _once(value, function):
    """``function(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), function), 1)


def _keyed(key: str, *parts: Column) -> Column:
    """A 60-bit number from the key and the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """Struct ``left``, ``right``: a keyed permutation of all pairs below the two sizes. Each half in
    turn is shifted by a keyed function of the other, which can be undone, whatever the sizes."""
    def turn(halves, i):
        moved = F.pmod(halves["left"] + _keyed(key, i, F.lit("l"), left_size, halves["right"]) % left_size, left_size)
        return _once(moved, lambda new: F.struct(new.alias("left"), F.pmod(
            halves["right"] + _keyed(key, i, F.lit("r"), right_size, new) % right_size, right_size).alias("right")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)),
                       F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), turn)


def _permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 36 digits as another of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    moved = _feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest),
                     F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"), key)
    return _once(moved, lambda x: F.concat(F.lpad(x["left"].cast("string"), half, F.lit("0")),
                                           F.lpad(x["right"].cast("string"), rest, F.lit("0"))))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    return _once(digits, lambda new: F.aggregate(
        F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda done, char: F.when(char.rlike(r"\d"), F.struct(
            F.concat(done["text"], F.substring(new, done["at"], F.lit(1))).alias("text"), (done["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["at"].alias("at"))),
        lambda done: done["text"]))


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit for a card number without it."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)).otherwise(d.cast("int")))
    return F.pmod(-F.aggregate(places, F.lit(0), lambda total, d: total + d), F.lit(10))


def _card(value: Column, digits: Column, key: str) -> Column:
    """The first digit, which names the kind of card, stays; the check digit is made anew."""
    body = F.concat(F.substring(digits, 1, 1), _permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
    return _once(body, lambda new: _refill(value, F.concat(new, _check_digit(new).cast("string"))))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    moved = _feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key)
    return _once(moved, lambda x: F.concat_ws(".", *[
        F.floor(half / 256).cast("string") if high else (half % 256).cast("string")
        for half in (x["left"], x["right"]) for high in (True, False)]))


def _date(value: Column, key: str) -> Column:
    """Another day of the same century (spans of 92 * 397 days from 1900 on)."""
    origin, result = F.lit("1900-01-01").cast("date"), value

    def moved(day, layout):
        place = F.pmod(day, F.lit(92 * 397))
        halves = _feistel(F.floor(place / 397), place % 397, F.lit(92), F.lit(397), key)
        return _once(halves, lambda x: F.date_format(
            F.date_add(origin, (day - place + x["left"] * 397 + x["right"]).cast("int")), layout))

    for shape, layout in ((r"^\d+/", "dd/MM/yyyy"), (r"^\d+/", "MM/dd/yyyy"), (r"^\d+\.", "dd.MM.yyyy"),
                          (r"^\d+-", "yyyy-MM-dd")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), origin)
        result = F.when(value.rlike(shape) & day.isNotNull(), moved(day, layout)).otherwise(result)
    return result


def _email(value: Column, key: str) -> Column:
    """Names have no numeric format: a keyed hash, at a domain that can't exist."""
    return F.concat(F.lit("p"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16),
                    F.lit("@example.invalid"))


def _secret(value: Column, key: str) -> Column:
    """A hash of the same length; an access key keeps its first letters."""
    digest = F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), F.lit(i), value), 256) for i in ("1", "2")])
    return F.when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 1, 16)))) \
        .otherwise(F.substring(digest, F.lit(1), F.length(value)))
