"""Column expressions that generate surrogate values with the same type, script, gender and format as the originals.

Everything is derived from a ``seed``, the keyed hash of an entity and the attempt number. Without the key, a
surrogate reveals nothing about its entity except the format.
"""

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.entities import GIVEN_NAMES, STREET_WORDS

# Replacement alphabets by character class: digits, and the vowels and consonants of each script.
_ALPHABETS = {
    "[0-9]": string.digits,
    "[аеёиоуыэюяіїє]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    "[աեէըիոօ]": "աեիո",
    r"\p{IsArmenian}": "բգդզլկմնպսվտր",
    "[აეიოუ]": "აეიოუ",
    r"\p{IsGeorgian}": "ბგდვზკლმნპრსტ",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{L}": "bcdfghjklmnprstvz",
}
# Suffixes that indicate gender in Slavic, Greek and Nordic surnames, and in Romance, Slavic and Greek given names.
_SURNAME_ENDINGS = "ова?|ева?|ина?|ский|ская|ova?|ová|ski|ska|ος|ου|ης|ας|η|son|dóttir"
_GIVEN_NAME_ENDINGS = "a|o|us|ette|elle|ine|а|я|ий|ей|α"
_GENDERED_ENDING = f"(?<=..)(?:{_SURNAME_ENDINGS}|{_GIVEN_NAME_ENDINGS})$"
_STREET_WORD = (
    "(?i)(?<= )(?:{en})$|(?:{de})(?= [0-9])|(?<=[0-9a-d,] ){fr}(?= )|{es}(?= )".format(
        **STREET_WORDS
    )
)
# Digits allowed at each position to keep a number in a valid range: no area code starts with 0 or 1, for example.
_DIGITS_IN_USE = {
    "phone": {1: "23456789", 4: "23456789"},
    "national_id": {1: "1234578", 5: "123456789", 9: "123456789"},
}
_LETTER_OR_DIGIT = r"[\p{L}0-9]"
# After this many collisions, assume the format has few unused values and allow a surrogate longer than the original.
ATTEMPTS_PER_LENGTH = 4


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_randint(seed: Column, index: Column, upper_bound: Column) -> Column:
    digest = F.sha2(F.concat_ws(":", seed, index), 256)
    return (F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % upper_bound).cast(
        "int"
    )


def _seeded_choice(pool: str, seed: Column, index: Column) -> Column:
    return F.substring(F.lit(pool), _seeded_randint(seed, index, len(pool)) + 1, 1)


def _match_case(original: Column, character: Column) -> Column:
    return F.when(original != F.lower(original), F.upper(character)).otherwise(
        character
    )


def _scramble(text: Column, seed: Column, hexadecimal: bool = False) -> Column:
    """Replace each letter and digit with a pseudorandom one from the same alphabet, preserving case and punctuation."""
    alphabets = (
        {"[0-9]": string.digits, "[a-f]": "abcdef"} if hexadecimal else _ALPHABETS
    )

    def replace_character(character: Column, index: Column) -> Column:
        lowered = F.lower(character)
        replacements = (
            F.when(lowered.rlike(pattern), _seeded_choice(pool, seed, index))
            for pattern, pool in alphabets.items()
        )
        return F.coalesce(*replacements, character)

    characters = _characters(text)
    return F.array_join(
        F.zip_with(characters, F.transform(characters, replace_character), _match_case),
        "",
    )


def _luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(_characters(F.reverse(digits)), weight_digit)
    return F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), F.lit(10))


def _iban_surrogate(entity: Column, scrambled: Column) -> Column:
    """Build an IBAN without its country code, preserving the mod-97 remainder so that a valid IBAN stays valid."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    old_bban, new_bban = (F.substr(number, F.lit(3)) for number in (entity, scrambled))
    difference = F.aggregate(
        _characters(old_bban), F.lit(0), update_remainder
    ) - F.aggregate(_characters(new_bban), F.lit(0), update_remainder)
    # The checksum shifts the account number (BBAN) left by six digits. Check digits range from 02 to 98.
    check_digits = (
        F.pmod(
            F.left(entity, F.lit(2)).try_cast("int") + difference * 10**6 - 2, F.lit(97)
        )
        + 2
    )
    return F.concat(F.lpad(check_digits.cast("string"), 2, "0"), new_bban)


def _enforce_valid_digits(kind: str, number: Column, seed: Column) -> Column:
    for position, pool in _DIGITS_IN_USE[kind].items():
        number = F.overlay(
            number, _seeded_choice(pool, seed, F.lit(-position)), position
        )
    return number


def _street_surrogate(original: Column, scrambled: Column) -> Column:
    """Restore the original street type in a scrambled address, and ensure the house number has no leading zero."""
    street_type = F.regexp_extract(original, _STREET_WORD, 0)
    position = F.regexp_instr(original, F.lit(_STREET_WORD))
    return F.regexp_replace(
        F.overlay(scrambled, street_type, position), "(?<![0-9])0", "1"
    )


def _ipv4_surrogate(entity: Column, seed: Column, any_width: Column) -> Column:
    """Generate an IPv4 address that preserves the number of digits in each octet, unless ``any_width`` is true."""

    def generate_octet(original: Column, index: Column) -> Column:
        width = F.when(any_width, 4).otherwise(F.length(original))
        min_value, n_values = (
            F.element_at(F.lit(values), width)
            for values in ([0, 10, 100, 0], [10, 90, 156, 256])
        )
        return (min_value + _seeded_randint(seed, index, n_values)).cast("string")

    return F.array_join(F.transform(F.split(entity, r"\."), generate_octet), ".")


def given_name_surrogate(entity: Column, key: str) -> Column:
    """Map a given name to the next one of the same script and gender in a keyed cycle, or to null if it is unknown.

    A large corpus contains every common given name, so collisions with real values are unavoidable. A cyclic
    permutation keeps the mapping one-to-one.
    """
    originals, replacements = [], []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(),
            key=lambda name: hashlib.sha256(f"{key}:{name}".encode()).digest(),
        )
        originals, replacements = (
            originals + cycle,
            replacements + cycle[1:] + cycle[:1],
        )
    successors = F.map_from_arrays(
        *(F.split(F.lit(" ".join(names)), " ") for names in (originals, replacements))
    )
    return F.try_element_at(successors, entity)


def surrogate_generation_steps(key: str) -> list[dict[str, Column]]:
    """Return the ordered projections that derive a canonical ``surrogate`` from ``kind``, ``entity`` and ``attempt``."""
    kind, entity, seed, body, scrambled = map(
        F.col, ("kind", "entity", "seed", "body", "drawn")
    )
    n_extensions = F.floor(F.col("attempt") / ATTEMPTS_PER_LENGTH).cast("int")
    suffix = (
        F.when(kind == "email", F.regexp_extract(entity, r"\.[^.]+$", 0))
        .when(kind == "name", F.regexp_extract(entity, _GENDERED_ENDING, 0))
        .otherwise("")
    )
    stem = F.left(entity, F.length(entity) - F.length("ending"))
    is_hex = kind.isin("secret", "ipv6", "mac") & entity.rlike("^[0-9a-fA-F:]+$")
    card_payload = F.concat(F.left(entity, F.lit(1)), F.substr(scrambled, F.lit(3)))
    return [
        {
            "seed": F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, "attempt"), 256),
            "ending": suffix,
        },
        {"body": F.concat(F.repeat(F.left(stem, F.lit(2)), n_extensions), stem)},
        {
            "drawn": F.when(is_hex, _scramble(body, seed, hexadecimal=True)).otherwise(
                _scramble(body, seed)
            )
        },
        {
            "surrogate": F.when(
                kind == "ipv4", _ipv4_surrogate(entity, seed, n_extensions > 0)
            )
            .when(kind == "card", F.concat(card_payload, _luhn_digit(card_payload)))
            .when(kind == "iban", _iban_surrogate(entity, scrambled))
            .when(kind == "phone", _enforce_valid_digits("phone", scrambled, seed))
            .when(
                kind == "national_id",
                _enforce_valid_digits("national_id", scrambled, seed),
            )
            .when(kind == "street", _street_surrogate(body, scrambled))
            .otherwise(F.concat(scrambled, "ending"))
        },
    ]


def match_format(value: Column, surrogate: Column) -> Column:
    """Format a canonical surrogate with the separators and capitalization of a mention's value.

    A surrogate that had to be lengthened no longer fits that format, so only the case of the first letter is copied.
    """
    value_chars, surrogate_chars = (
        F.regexp_extract_all(text, F.lit(_LETTER_OR_DIGIT), 0)
        for text in (value, surrogate)
    )
    cased = F.zip_with(value_chars, surrogate_chars, _match_case)
    formatted = F.zip_with(
        F.split(value, _LETTER_OR_DIGIT),
        cased,
        lambda sep, char: F.concat_ws("", sep, char),
    )
    initial = _match_case(F.left(value, F.lit(1)), F.left(surrogate, F.lit(1)))
    return F.when(
        F.size(value_chars) == F.size(surrogate_chars), F.array_join(formatted, "")
    ).otherwise(F.concat(initial, F.substr(surrogate, F.lit(2))))
