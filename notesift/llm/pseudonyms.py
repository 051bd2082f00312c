"""Replaces personal data by pseudonyms of the same format.

Numbers and dates that pass the checks of their format are permuted within it
by a keyed Feistel network, so a value has the same pseudonym in every document
and two values never share one.  Everything is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Dates are permuted within spans of this many days, as a product, the first
#: of which begins on FIRST_DAY.  The spans are numbered; these are all that
#: have years from 1 to 9999 only.
DAYS = (271, 270)
SPANS = (-9, 39)
#: Permuting again until a date fits its format takes fewer steps than this.
MOST_STEPS = 100

_NOT_IN_ADDRESS = r"""[^\s@"'<>(),;:|]"""
_SECRET = r"(?i:token|secret|password|api_key|apikey)\s{0,2}[=:]\s{0,2}"
#: In quotes; without them with a digit at least; or an access key's id.
CREDENTIAL = (rf"""(?<={_SECRET}["'])[^\s"']{{6,}}+(?=["'])|(?<={_SECRET})(?=[^\s"'\d]{{0,99}}\d)[^\s"',;<>]{{8,}}+"""
              r"|(?<![0-9A-Za-z])A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])")
IBAN = r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
EMAIL = rf"(?<!{_NOT_IN_ADDRESS}){_NOT_IN_ADDRESS}++@[\w-]++(?:\.[\w-]++)+"
IP = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4}"
SSN = r"\d{3}-\d{2}-\d{4}|\d{3} \d{2} \d{4}"
CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
ANY = (rf"{CREDENTIAL}|{EMAIL}|(?<![0-9A-Za-z])(?<!\d[.-])(?:{IBAN}|{IP}|{DATE}|{SSN}|{CARD}|{PHONE})(?![0-9A-Za-z])(?!\.\d)")
#: Texts without any of these characters hold nothing to replace.
HINT = "[0-9@=:]"


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def feistel(key: str, kind: Column, left: Column, right: Column, a: Column, b: Column) -> Column:
    """Permute the pairs (left below a, right below b): struct(l, r)."""
    def step(state: Column, i: Column) -> Column:
        odd = i % 2 == 1
        mix = F.conv(F.substring(_keyed(key, kind, i.cast("string"), F.when(odd, state["r"]).otherwise(state["l"])
                                        .cast("string")), 1, 15), 16, 10).cast("long")
        return F.struct(F.when(odd, (state["l"] + mix % a) % a).otherwise(state["l"]).alias("l"),
                        F.when(odd, state["r"]).otherwise((state["r"] + mix % b) % b).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")), step)


def _number(text: Column, start: Column | int, length: Column | int) -> Column:
    start = start if isinstance(start, Column) else F.lit(start)
    length = length if isinstance(length, Column) else F.lit(length)
    return F.coalesce(F.substring(text, start, length).try_cast("long"), F.lit(0).cast("long"))


def _date(text: Column) -> Column:
    """The date of a match; with slashes, month first unless only day first is valid."""
    formats = [(r"^\d{4}-", "yyyy-MM-dd"), ("/", "M/d/yyyy"), ("/", "d/M/yyyy"), (r"\.", "d.M.yyyy")]
    return F.coalesce(*(F.when(text.rlike(mark), F.try_to_timestamp(text, F.lit(form)).cast("date")) for mark, form in formats))


def _mod_97(text: Column) -> Column:
    """The remainder of a number in which the letters A to Z stand for 10 to 35."""
    def add(left: Column, c: Column) -> Column:
        value = F.coalesce(c.try_cast("int"), F.ascii(c) - 55)
        return (left * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(F.split(text, ""), lambda c: c.rlike("[0-9A-Z]")), F.lit(0), add)


def _described(m: Column) -> Column:
    """What a match is (null: fails the checks of its format), its digits (of an
    IBAN, those after the check digits), and the day in its span of days."""
    iban = m.rlike(f"^({IBAN})$") & ~m.rlike("^A[KS]IA")
    digits = F.regexp_replace(F.when(iban, F.substring(m, 5, 40)).otherwise(m), r"\D", "")
    octets = F.split(m, r"\.")
    day = F.datediff(_date(m), F.lit(FIRST_DAY).cast("date"))
    span = F.floor(day / (DAYS[0] * DAYS[1]))
    ssn_ok = ~digits.rlike(r"^(000|666|9)|^...00|0000$")
    kind = (F.when(m.contains("@"), "email")
            .when(m.rlike(f"^({IP})$"), F.when(F.forall(octets, lambda o: o.try_cast("int") <= 255), "ip"))
            .when(m.rlike(f"^({DATE})$"), F.when(span.between(*SPANS), "date"))
            .when(m.rlike(f"^({SSN})$"), F.when(ssn_ok, "ssn"))
            .when(iban, F.when((_mod_97(F.concat(F.substring(m, 5, 40), F.substring(m, 1, 4))) == 1) & (F.length(digits) > 1), "iban"))
            .when(m.rlike(f"^({CARD})$"), F.when(F.call_function("luhn_check", digits), "card"))
            .when(m.rlike(f"^({PHONE})$"), "phone")
            .otherwise("credential"))
    return F.struct(m.alias("m"), kind.alias("kind"), digits.alias("digits"), span.cast("int").alias("span"),
                    (day - span * (DAYS[0] * DAYS[1])).cast("long").alias("day"))


def _split(x: Column) -> Column:
    """The two halves to permute and their sizes.  A card keeps its first digit
    and gets a new check digit; a phone number keeps all but its last ten digits,
    an IBAN all but its last sixteen."""
    n = F.length(x["digits"])
    kept = F.when(x["kind"] == "card", 1).otherwise(F.greatest(n - F.when(x["kind"] == "iban", 16).otherwise(10), F.lit(0)))
    width = F.when(x["kind"] == "card", n - 2).otherwise(n - kept)
    low = F.floor(width / 2).cast("int")
    octet = [F.coalesce(F.try_element_at(F.split(x["m"], r"\."), F.lit(i)).try_cast("long"), F.lit(0).cast("long"))
             for i in range(1, 5)]
    area = _number(x["digits"], 1, 3)
    kind = x["kind"]

    def of(ip, date, ssn, other):
        return (F.when(kind == "ip", ip).when(kind == "date", date).when(kind == "ssn", ssn).otherwise(other)).cast("long")

    def power(e):
        return F.pow(F.lit(10.0), e).cast("long")

    return F.struct(
        x["m"].alias("m"), kind.alias("kind"), x["digits"].alias("digits"), x["span"].alias("span"), kept.alias("kept"), width.alias("width"),
        low.alias("low"),
        of(octet[0] * 256 + octet[1], F.floor(x["day"] / DAYS[1]), area - 1 - (area > 666).cast("int"),
           _number(x["digits"], kept + 1, low)).alias("l"),
        of(octet[2] * 256 + octet[3], x["day"] % DAYS[1],
           (_number(x["digits"], 4, 2) - 1) * 9999 + _number(x["digits"], 6, 4) - 1,
           _number(x["digits"], kept + low + 1, width - low)).alias("r"),
        of(F.lit(65536), F.lit(DAYS[0]), F.lit(898), power(low)).alias("a"),
        of(F.lit(65536), F.lit(DAYS[1]), F.lit(99 * 9999), power(width - low)).alias("b"))


def _with_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""
    def put(state: Column, c: Column) -> Column:
        is_digit = c.rlike(r"\d")
        return F.struct((state["i"] + is_digit.cast("int")).alias("i"),
                        F.concat(state["out"], F.when(is_digit, F.substring(digits, state["i"], F.lit(1))).otherwise(c)).alias("out"))

    return F.aggregate(F.split(form, ""), F.struct(F.lit(1).alias("i"), F.lit("").alias("out")), put, lambda s: s["out"])


def _day(x: Column, p: Column) -> Column:
    """The date that the halves ``p`` stand for, in the span of the match ``x``."""
    days = x["span"] * (DAYS[0] * DAYS[1]) + p["l"] * DAYS[1] + p["r"]
    return F.date_add(F.lit(FIRST_DAY).cast("date"), days.cast("int"))


def _permuted(key: str, x: Column) -> Column:
    """The halves of a match, permuted.

    A date written day first is known by a day above 12, so it is permuted until
    it has such a day again: it is then read as it was written, and no date
    written month first has the same pseudonym."""
    def again(p: Column) -> Column:
        return feistel(key, x["kind"], p["l"], p["r"], x["a"], x["b"])

    once = again(x)
    day_first = (x["kind"] == "date") & x["m"].contains("/") & F.try_to_timestamp(x["m"], F.lit("M/d/yyyy")).isNull()
    return F.when(day_first, F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), once,
                                         lambda p, _: F.when(F.dayofmonth(_day(x, p)) > 12, p).otherwise(again(p)))).otherwise(once)


def _rendered(key: str, x: Column, p: Column) -> Column:
    m, kind, left, right = x["m"], x["kind"], p["l"], p["r"]
    day = _day(x, p)
    padded = F.length(m) == 10
    date = (F.when(m.rlike(r"^\d{4}-"), F.date_format(day, "yyyy-MM-dd"))
            .when(m.contains("."), F.when(padded, F.date_format(day, "dd.MM.yyyy")).otherwise(F.date_format(day, "d.M.yyyy")))
            .when(F.try_to_timestamp(m, F.lit("M/d/yyyy")).isNotNull(),
                  F.when(padded, F.date_format(day, "MM/dd/yyyy")).otherwise(F.date_format(day, "M/d/yyyy")))
            .otherwise(F.when(padded, F.date_format(day, "dd/MM/yyyy")).otherwise(F.date_format(day, "d/M/yyyy"))))
    area = left + 1 + (left >= 665).cast("int")
    ssn = _with_digits(m, F.format_string("%03d%02d%04d", area, F.floor(right / 9999) + 1, right % 9999 + 1))
    ip = F.concat_ws(".", *(F.floor(v).cast("string") for v in (left / 256, left % 256, right / 256, right % 256)))
    filled = F.concat(F.substring(x["digits"], F.lit(1), x["kept"]),
                      F.when(x["low"] > 0, F.lpad(left.cast("string"), x["low"], F.lit("0"))).otherwise(""),
                      F.lpad(right.cast("string"), x["width"] - x["low"], F.lit("0")))
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", F.concat(filled, c.cast("string"))))[0]
    account = _with_digits(F.substring(m, 5, 40), filled)
    iban = F.concat(F.substring(m, 1, 2), F.lpad((98 - _mod_97(F.concat(account, F.substring(m, 1, 2), F.lit("00")))).cast("string"), 2, "0"), account)
    secret = _keyed(key, kind, F.when(kind == "email", F.lower(m)).otherwise(m))
    return (F.when(kind.isNull(), m)
            .when(kind == "email", F.concat(F.lit("u"), F.substring(secret, 1, 16), F.lit("@mail.invalid")))
            .when(kind == "credential", F.rpad(secret, F.length(m), secret))
            .when(kind == "ip", ip).when(kind == "date", date).when(kind == "ssn", ssn).when(kind == "iban", iban)
            .when(kind == "card", _with_digits(m, F.concat(filled, check.cast("string"))))
            .otherwise(_with_digits(m, filled)))


def pseudonymize(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns
    stay, but ``n_chars`` follows the new text.

    Replaced are e-mail addresses, phone numbers, IP addresses, dates, card and
    account numbers (IBAN) with valid check digits, social security numbers,
    access keys, and what follows "password" and the like.  Numbers that fail the
    checks of their format stay.  Whoever knows ``key`` can reverse the
    pseudonyms.  ``count`` names a column for the number of replacements, which
    replaces one of that name.  A null text stays null and counts 0.
    """
    if count:
        docs = docs.drop(count)
    text = F.col("text").cast("string")
    hit = F.coalesce(text.rlike(HINT), F.lit(False))
    out = docs.withColumn("_found", F.when(hit, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))))
    out = out.withColumn("_found", F.when(F.size("_found") > 0, F.transform("_found", _described)))
    out = out.withColumn("_found", F.transform(F.transform("_found", _split), lambda x: F.struct(
        x.alias("x"), _permuted(key, x).alias("p"))))
    new = F.transform("_found", lambda y: _rendered(key, y["x"], y["p"]))
    joined = F.array_join(F.flatten(F.zip_with(F.split(text, ANY, -1), F.concat(new, F.array(F.lit(""))),
                                               lambda between, value: F.array(between, value))), "")
    replaced = F.coalesce(F.size(F.filter("_found", lambda y: y["x"]["kind"].isNotNull())), F.lit(0))
    if count:
        out = out.withColumn(count, F.greatest(replaced, F.lit(0)))
    out = out.withColumn("text", F.when(F.col("_found").isNotNull(), joined).otherwise(text)).drop("_found")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns, *([count] if count else []))
