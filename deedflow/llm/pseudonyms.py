"""Keyed, format-preserving pseudonyms for personal numbers, dates and addresses in text.

A value that passes its format's own check is replaced by another value of that format:
a card number by a card number with a right check digit, a date by a date of the same
century, written alike. The replacement is a Feistel permutation of the format's values
under a secret key, so equal values stay equal in all documents, different ones stay
different, and without the key none can be turned back.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.expressions import bind

ROUNDS = 8

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IP_ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
DATE = (r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?:19|20)[0-9]{2}"
        r"|[0-9]{1,2}\.[0-9]{1,2}\.(?:19|20)[0-9]{2})(?![./-]?[0-9])")
#: Card numbers as usually written: in one piece, or in groups of 4-4-4-4, 4-6-4, 4-6-5 or 4-4-4-4-3 digits.
CARD_FORMS = ("[0-9]{13,19}", "[0-9]{4}(?:[ -][0-9]{4}){3}", "[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
              "[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}")
ANY_CARD = r"(?<![0-9+.-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
#: A stretch of digit groups that may hold cards among other numbers.
NUMBERS = r"(?<![0-9+.-])[0-9][0-9 -]{11,}[0-9]"
#: A bank account number (IBAN) in one piece or in groups of four, with any numbers behind it.
IBAN = (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
        r"(?:[ -][0-9]+(?![A-Za-z0-9]))*")
#: Country codes of phone numbers: none is the beginning of another.
COUNTRY_CODE = "^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: What follows a phone number without being part of it.
_NEXT_VALUE = "|".join((EMAIL, IP_ADDRESS, DATE, "[0-9]+[/:][0-9]", *(f"{form}(?![0-9])" for form in CARD_FORMS[:3])))
#: Ten digits behind +1; elsewhere three or four groups.
PHONE = (r"\+(?:1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
         r"|[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
         rf"(?:(?:[.-]?|[ ](?!{_NEXT_VALUE}))[0-9]{{2,4}}){{2,3}}(?![0-9]))")


def permute(value: Column, high: int | Column, low: int | Column, kind: str, key: str) -> Column:
    """A keyed permutation of the whole numbers below ``high * low`` (a balanced Feistel network).

    The number's two digits in the mixed base (high, low) take turns at being shifted by
    a keyed hash of the other; an even number of rounds ends in the base it began with.
    """
    high, low = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long")
                 for x in (high, low))

    def turn(state: Column, i: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), high, low, i, state["right"])
        shift = F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("long")
        base = F.when(i % 2 == 0, high).otherwise(low)
        return F.struct(state["right"].alias("left"),
                        F.pmod(state["left"] + F.pmod(shift, base), base).alias("right"))

    value = value.cast("long")
    start = F.struct(F.call_function("div", value, low).alias("left"),
                     F.pmod(value, low).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn,
                       lambda s: s["left"] * low + s["right"])


def permute_digits(digits: Column, kind: str, key: str) -> Column:
    """Another digit string of the same length, up to 18 digits."""
    n = F.length(digits)
    half = F.call_function("div", n, F.lit(2))
    power = [F.pow(F.lit(10), x).cast("long") for x in (half, n - half)]
    return F.lpad(permute(digits, *power, kind, key).cast("string"), n, "0")


def permute_characters(text: Column, tweak: Column, kind: str, key: str) -> Column:
    """Another text with letters for letters and digits for digits, one for one under each ``tweak``.

    The two halves take turns at being shifted, character by character, by a keyed hash of
    the other half, so every character depends on the whole text.
    """
    def shifted(char: Column, by: Column) -> Column:
        first, size = F.when(char.between("0", "9"), 48).when(char.between("A", "Z"), 65).otherwise(97), \
            F.when(char.between("0", "9"), 10).otherwise(26)
        return F.when(char.rlike("^[A-Za-z0-9]$"), F.char(first + F.pmod(F.ascii(char) - first + by, size))).otherwise(char)

    def turn(state: Column, i: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), tweak, i, F.array_join(state["right"], ""))
        moved = bind(F.sha2(seed, 512), lambda h: F.transform(
            state["left"], lambda c, at: shifted(c, F.conv(F.substring(h, at % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int"))))
        return F.struct(state["right"].alias("left"), moved.alias("right"))

    def start(chars: Column) -> Column:
        half = F.call_function("div", F.size(chars), F.lit(2)).cast("int")
        return F.struct(F.slice(chars, 1, half).alias("left"), F.slice(chars, half + 1, F.size(chars)).alias("right"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), bind(F.split(text, ""), start), turn,
                       lambda s: F.array_join(F.concat(s["left"], s["right"]), ""))


def refill(written: Column, new: Column, places: str = "[0-9]") -> Column:
    """``written`` with its digits (or other ``places``) replaced in turn by ``new``, everything else kept."""
    def step(state: Column, char: Column) -> Column:
        is_place = char.rlike(places)
        put = F.when(is_place, F.substring(new, state["next"], 1)).otherwise(char)
        return F.struct(F.concat(state["out"], put).alias("out"),
                        (state["next"] + is_place.cast("int")).alias("next"))

    return F.aggregate(F.split(written, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
                       step, lambda s: s["out"])


def only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def check_digit(payload: Column) -> Column:
    """The Luhn check digit that completes a card number."""
    doubled = F.transform(F.split(F.reverse(payload), ""),
                          lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.pmod(-total, F.lit(10)).cast("string")


def is_card(found: Column) -> Column:
    digits = only_digits(found)
    return check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1)


def pseudonym_of_card(found: Column, key: str) -> Column:
    """A card number with another right check digit; numbers that fail the check stay."""
    digits = only_digits(found)
    new = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), "card", key)
    return F.when(is_card(found), refill(found, F.concat(new, check_digit(new)))).otherwise(found)


def replace_matches(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` (a struct of text and count) for each match, and the sum of the counts."""
    between = F.split(text, pattern, -1)
    start = F.struct(F.get(between, F.lit(0)).alias("text"), F.lit(0).alias("count"), F.lit(1).alias("next"))

    def step(state: Column, put: Column) -> Column:
        return F.struct(F.concat(state["text"], put["text"], F.get(between, state["next"])).alias("text"),
                        (state["count"] + put["count"]).alias("count"), (state["next"] + 1).alias("next"))

    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new)
    return F.aggregate(found, start, step, lambda s: F.struct(s["text"], s["count"]))


def replace_cards(numbers: Column, key: str) -> Column:
    """A stretch of digit groups with its cards replaced, and their count.

    From each group on, the first usual form with a right check digit is a card, so an
    expiry date, a security code or a number in front does not hide it. Only where there
    is none, digits in any other grouping are tried.
    """
    def step(state: Column, group: Column) -> Column:
        rest = F.substring(numbers, state["at"] + 1, F.length(numbers))
        forms = F.array(*[F.regexp_extract(rest, f"^{form}(?![0-9])", 0) for form in CARD_FORMS])
        free = F.when(state["at"] >= state["done"], forms)
        card = F.get(F.filter(free, lambda x: (x != "") & is_card(x)), F.lit(0))
        return F.struct(state["text"].alias("text"), state["count"].alias("count"), state["at"].alias("at"),
                        state["done"].alias("done"), card.alias("card"), group.alias("group"))

    def write(state: Column) -> Column:
        done = F.coalesce(state["at"] + F.length(state["card"]), state["done"])
        left = F.substring(state["group"], F.greatest(done - state["at"], F.lit(0)) + 1, F.length(state["group"]))
        new = F.coalesce(pseudonym_of_card(state["card"], key), F.lit(""))
        return F.struct(F.concat(state["text"], new, left).alias("text"),
                        (state["count"] + state["card"].isNotNull().cast("int")).alias("count"),
                        (state["at"] + F.length(state["group"])).alias("at"), done.alias("done"))

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def other(found: Column) -> Column:
        return F.struct(pseudonym_of_card(found, key).alias("text"), is_card(found).cast("int").alias("count"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("count"), F.lit(0).alias("at"), F.lit(0).alias("done"))
    groups = F.regexp_extract_all(numbers, F.lit("[0-9]+[ -]*"), F.lit(0))
    usual = F.aggregate(groups, start, lambda s, g: once(step(s, g), write),
                        lambda s: F.struct(s["text"], s["count"]))
    return once(usual, lambda u: F.when(u["count"] > 0, u).otherwise(replace_matches(numbers, ANY_CARD, other)))


def iban_remainder(compact: Column) -> Column:
    """The remainder by 97 that is 1 for a right IBAN, written without blanks."""
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def step(total: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        value = F.ascii(char) - F.when(is_digit, 48).otherwise(55)
        return F.pmod(total * F.when(is_digit, 10).otherwise(100) + value, F.lit(97))

    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def pseudonym_of_iban(found: Column, key: str) -> Column:
    """An account of the same country with right check digits, in the same grouping."""
    def new(compact: Column) -> Column:
        country = F.substring(compact, 1, 2)
        account = permute_characters(F.substring(compact, F.lit(5), F.length(compact)), country, "iban", key)
        return bind(account, lambda a: F.concat(
            country, F.lpad((98 - iban_remainder(F.concat(country, F.lit("00"), a))).cast("string"), 2, "0"), a))

    return bind(bind(F.replace(found, F.lit(" "), F.lit("")), new), lambda n: refill(found, n, "[^ ]"))


def replace_numbers(found: Column, key: str) -> Column:
    """A match of ``IBAN`` or ``NUMBERS`` with its account and card numbers replaced, and their count.

    The account number is the longest run of groups from the start with right check digits;
    what follows it may hold cards.
    """
    groups = F.split(found, " ")
    heads = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), " "))

    def is_iban(head: Column) -> Column:
        compact = F.replace(head, F.lit(" "), F.lit(""))
        return compact.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$") & (iban_remainder(compact) == 1)

    def write(iban: Column) -> Column:
        rest = F.substring(found, F.length(iban) + 1, F.length(found))
        cards = replace_matches(rest, NUMBERS, lambda n: replace_cards(n, key))
        account = F.when(iban != "", pseudonym_of_iban(iban, key)).otherwise("")
        return bind(cards, lambda c: F.struct(F.concat(account, c["text"]).alias("text"),
                                              (c["count"] + (iban != "").cast("int")).alias("count")))

    return bind(F.when(found.rlike("^[A-Z]"), F.coalesce(F.get(F.filter(heads, is_iban), F.lit(0)), F.lit(""))).otherwise(""), write)


def pseudonym_of_phone(found: Column, key: str) -> Column:
    """A number of the same country in the same notation; the notation does not change the digits."""
    def new(digits: Column) -> Column:
        country = F.regexp_extract(digits, COUNTRY_CODE, 0)
        own = F.substring(digits, F.length(country) + 1, F.length(digits))
        return F.concat(country, permute_digits(own, "phone", key))

    return bind(bind(only_digits(found), new), lambda n: refill(found, n))


def pseudonym_of_ip(found: Column, key: str) -> Column:
    """Another IPv4 address; with a part above 255 it is none, and stays."""
    parts = F.split(found, "\\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p.cast("int"))
    new = permute(number, 65536, 65536, "ip", key)
    octets = [F.shiftright(new, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda p: p.cast("int") < 256),
                  F.concat_ws(".", *octets)).otherwise(found)


def pseudonym_of_date(found: Column, key: str) -> Column:
    """Another day of the same century in the same notation; impossible dates stay.

    With a dot or slash the day comes first, or the month where only that makes a date.
    """
    iso = found.rlike("^[0-9]{4}-")
    day_first = F.regexp_replace(found, r"^([0-9]+)[./]([0-9]+)[./]([0-9]+)$", "$3-$2-$1")
    month_first = F.regexp_replace(found, r"^([0-9]+)[./]([0-9]+)[./]([0-9]+)$", "$3-$1-$2")
    as_day_first = F.when(iso, F.try_to_date(found, "yyyy-M-d")) \
        .otherwise(F.try_to_date(day_first, "yyyy-M-d"))
    date = F.coalesce(as_day_first, F.try_to_date(month_first, "yyyy-M-d"))
    choices = []
    for first, following in (("1900-01-01", 36524), ("2000-01-01", 36525)):
        low = max(d for d in range(1, math.isqrt(following) + 1) if following % d == 0)
        offset = F.datediff(date, F.lit(first).cast("date"))
        new = F.date_add(F.lit(first).cast("date"),
                         permute(offset, following // low, low, "date", key).cast("int"))
        choices.append((offset.between(0, following - 1), new))
    new = F.when(*choices[0]).when(*choices[1])
    mark = F.regexp_extract(found, "[./]", 0)
    pad = F.length(F.regexp_extract(found, "^[0-9]+", 0)) == 2
    day = F.when(pad, F.date_format(new, "dd")).otherwise(F.date_format(new, "d"))
    month_wide = F.regexp_extract(found, "[./]([0-9]+)[./]", 1)
    month = F.when(F.length(month_wide) == 2, F.date_format(new, "MM")).otherwise(F.date_format(new, "M"))
    year = F.date_format(new, "yyyy")
    written = F.when(iso, F.date_format(new, "yyyy-MM-dd")) \
        .when(as_day_first.isNotNull(), F.concat(day, mark, month, mark, year)) \
        .otherwise(F.concat(month, mark, day, mark, year))
    return F.coalesce(written, found)


def pseudonym_of_email(found: Column, key: str) -> Column:
    """Another mailbox of the same domain, alike for small and capital letters, which stay where they are."""
    mailbox, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    new = permute_characters(F.lower(mailbox), F.lower(domain), "mailbox", key)
    cased = F.zip_with(F.split(new, ""), F.split(mailbox, ""), lambda n, o: F.when(o.rlike("[A-Z]"), F.upper(n)).otherwise(n))
    return F.concat(F.array_join(cased, ""), F.lit("@"), domain)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal values in ``text`` and add ``replaced``, how many there were.

    Handled are e-mail addresses, international phone numbers, IPv4 addresses, card and
    bank account numbers (IBAN) with right check digits, and dates of 1900 to 2099. A value
    gets one pseudonym in all its notations. Text without them, numbers that fail their
    check included, stays as it is; a null text stays null with none replaced. Repeated rows
    are each handled, alike. Each document is handled where it lies, without a shuffle.
    """
    def replace(found: Column) -> Column:
        return F.when(F.contains(found, F.lit("@")), pseudonym_of_email(found, key)) \
            .when(found.startswith("+"), pseudonym_of_phone(found, key)) \
            .when(found.rlike(f"^(?:{IP_ADDRESS})$"), pseudonym_of_ip(found, key)) \
            .otherwise(pseudonym_of_date(found, key))

    def without_cards(piece: Column) -> Column:
        return F.when(piece.rlike(numbers), replace_matches(piece, numbers, lambda n: replace_numbers(n, key))) \
            .otherwise(F.struct(piece.alias("text"), F.lit(0).alias("count")))

    numbers = f"{IBAN}|{NUMBERS}"
    values = "|".join((EMAIL, IP_ADDRESS, PHONE, DATE))
    old, new, between = F.col("_values_found"), F.col("_values_new"), F.col("_values_between")
    written = F.array_join(F.transform(between["text"], lambda b, i: F.concat(b, F.coalesce(F.get(new, i), F.lit("")))), "")
    changed = F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda different: different)
    return (
        docs.withColumn("_values_found", F.regexp_extract_all("text", F.lit(values), F.lit(0)))
        .withColumn("_values_new", F.transform(old, replace))
        .withColumn("_values_between", F.transform(F.split("text", values, -1), without_cards))
        .withColumn("replaced", F.coalesce(F.size(changed) + F.aggregate(between["count"], F.lit(0), lambda s, n: s + n), F.lit(0)))
        .withColumn("text", F.when(F.col("replaced") > 0, written).otherwise(F.col("text")))
        .drop("_values_found", "_values_new", "_values_between")
    )
