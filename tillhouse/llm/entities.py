"""Detect personally identifiable information (PII) in text with built-in Spark functions.

A *mention* is a match of an entity pattern. It consists of a prefix (the cue) that stays in the text, such as
``token = "`` or a country code, and the value. Mentions with the same *canonical* value refer to the same entity.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that aren't also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Barbara Camille Carmen Claire Elizabeth Emily Emma Giulia Ingrid Isabel Jane Jennifer Jessica Julia Karen
        Laura Linda Lucía Margaret Maria María Marie Mary Monika Olivia Patricia Priya Sarah Sophie Susan Ursula""",
    ("latin", "male"): """
        Ahmed Andrew Antonio Carlos Charles Daniel David François Giovanni Hans Jacques James Javier John José Joseph
        Juan Jürgen Klaus Luis Manuel Matthew Michael Paul Peter Pierre Richard Robert Stefan Thomas William
        Wolfgang""",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία",
    ("greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης",
}
# Titles that precede a name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
# Self-introduction phrases that precede a name.
INTRODUCTIONS = ["my name is", "mein Name ist", "ich heiße", "je m'appelle", "me llamo"]
# Street types: after the street name in English, suffixed to it in German, before it in French and Spanish.
STREET_WORDS = {
    "en": "Street|Avenue|Road|Lane|Boulevard",
    "de": "straße|strasse|gasse|allee",
    "fr": "(?:rue|avenue|boulevard)(?: de la| des| de| du)?",
    "es": "(?:Calle|Avenida)(?: de la| del| de)?",
}

# Caseless scripts don't put spaces around a value, so word boundaries consider only cased letters and digits.
_CASED_OR_DIGIT = r"\p{LC}0-9"
_WORD_START = f"(?<![{_CASED_OR_DIGIT}])"
_WORD_END = f"(?![{_CASED_OR_DIGIT}])"
_NUMBER_START = r"(?<![0-9][.,-])"
_NUMBER_END = rf"{_WORD_END}(?![.-][0-9])"
_MAILBOX = f"[{_CASED_OR_DIGIT}][{_CASED_OR_DIGIT}._%+-]{{0,127}}+"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = "[0-9a-fA-F]{1,4}"
_CAPITALIZED = rf"(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}{{1,30}}+(?:-?\p{{Lu}}\p{{Ll}}{{1,30}}+)?{_WORD_END}(?![.\w]{{0,64}}@)"
_NEXT_NAME_PART = rf" (?:\p{{Lu}}\. )?{_CAPITALIZED}"
_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_AFTER_INTRODUCTION = rf"(?<=\p{{L}} )(?<=(?i:{'|'.join(INTRODUCTIONS)}) )"
_PHONE_LABEL = (
    r"t[eé]l\.:?|(?:t[eé]l|telefon|tel[eé]fono|t[eé]l[eé]phone|phone|mobile|fax) ?:"
)
_HOUSE_NUMBER = "[1-9][0-9]{0,4}+[A-Da-d]?"
_STREET_NAME = r"(?: \p{Lu}\p{Ll}{1,30}+){1,3}"
# Match all dot-separated segments of a signed token, since the later ones are the secret part.
_TOKEN = r"(?=[\w+/=-]{0,255}[0-9])[\w+/=-]{8,4096}+(?:\.[\w+/=-]{16,4096}+){0,4}"


class EntityPattern(NamedTuple):
    """The cue and value regexes for one format of an entity type."""

    name: str
    cue: str
    value: str


ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        rf"{_MAILBOX}@(?:[{_CASED_OR_DIGIT}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}+",
    ),
    EntityPattern(
        "secret",
        r"""(?=[tspaTSPA])(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']? ?[=:] ?["']?""",
        _TOKEN,
    ),
    EntityPattern("secret", r"Bearer |(?=eyJ[\w-]{8,4096}+\.eyJ)", _TOKEN),
    EntityPattern(
        "secret",
        r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\s{1,16}+",
        r"[A-Za-z0-9+/\s]{16,16384}[A-Za-z0-9+/]",
    ),
    EntityPattern(
        "secret",
        "AKIA|gh[pousr]_|sk[-_](?:live_|test_)?|xox[abp]-",
        r"(?=[\w-]{0,255}[0-9A-Z])[\w-]{16,255}+",
    ),
    EntityPattern(
        "ipv4", r"(?<![0-9]\.)", rf"(?:{_OCTET}\.){{3}}{_OCTET}{_WORD_END}(?!\.[0-9])"
    ),
    EntityPattern(
        "ipv6",
        f"(?={_HEXTET}:)(?<!:)",
        f"(?:(?:{_HEXTET}:){{7}}|(?=[a-fA-F]{{0,3}}[0-9])(?:{_HEXTET}:){{2,6}}:(?:{_HEXTET}:){{0,4}})"
        f"{_HEXTET}{_WORD_END}",
    ),
    EntityPattern(
        "mac",
        "(?=[0-9a-fA-F]{2}[:-])(?<![0-9a-fA-F]{2}-)(?=[0-9:-]{0,16}[a-fA-F])",
        f"(?:[0-9a-fA-F]{{2}}[:-]){{5}}[0-9a-fA-F]{{2}}{_WORD_END}(?![:-][0-9a-fA-F])",
    ),
    EntityPattern(
        "iban",
        "[A-Z]{2}",
        f"[0-9]{{2}} ?[A-Z0-9]{{4}}(?: ?[0-9]{{4}}){{2,6}}(?: ?[0-9]{{1,3}})?{_WORD_END}",
    ),
    EntityPattern(
        "card",
        _NUMBER_START,
        "(?:[0-9]{16}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})"
        + _NUMBER_END,
    ),
    EntityPattern(
        "national_id", _NUMBER_START, f"[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}"
    ),
    EntityPattern(
        "phone",
        rf"{_NUMBER_START}(?:\+?1[ .-]?)?",
        rf"(?:\([0-9]{{3}}\) ?[0-9]{{3}}[ .-]|[0-9]{{3}}[ .-][0-9]{{3}}[.-])[0-9]{{4}}{_NUMBER_END}",
    ),
    EntityPattern(
        "phone",
        r"\+(?:[17]|[0-9]{3}(?=[ .-])|[0-9]{2})[ .-]?",
        rf"\(?[0-9](?:\)?[ .-]?[0-9]){{6,11}}{_WORD_END}",
    ),
    EntityPattern(
        "phone",
        f"(?=[tpmfTPMF])(?i:{_PHONE_LABEL}) ?(?:1[ .-])?",
        rf"\(?[0-9](?:\)?[ ./-]?[0-9]){{6,11}}{_WORD_END}",
    ),
    EntityPattern(
        "street",
        f"(?=[1-9]){_NUMBER_START}",
        f"{_HOUSE_NUMBER}(?:{_STREET_NAME} (?:{STREET_WORDS['en']})|,? {STREET_WORDS['fr']}{_STREET_NAME}){_WORD_END}",
    ),
    EntityPattern(
        "street",
        r"(?=\p{Lu})",
        rf"(?:\p{{Lu}}\p{{Ll}}{{6,40}}+(?<={STREET_WORDS['de']})|{STREET_WORDS['es']}{_STREET_NAME},?)"
        f" {_HOUSE_NUMBER}{_NUMBER_END}",
    ),
)
# A name follows a title or introduction, is a known given name before a capitalized word, or extends the last match.
_NAME_PREFIX = f"(?:(?:{_TITLE}){{1,3}}+|{_AFTER_INTRODUCTION})"
_NAME = rf"(?=\p{{Lu}})(?:{_NAME_PREFIX}{_CAPITALIZED}|(?=\p{{L}}++{_NEXT_NAME_PART})(?:{_GIVEN_NAME})(?= ))"
_REST_OF_NAME = rf"\G(?<={_WORD_START}\p{{Lu}}\p{{Ll}}{{1,30}}){_NEXT_NAME_PART}"
_ANY_ENTITY = "|".join(
    f"(?:{pattern.cue}){pattern.value}" for pattern in ENTITY_PATTERNS
)
# No mention starts this way. Rejecting these positions early avoids trying every entity pattern on most of the text.
_PLAIN_PROSE = r"\p{Ll}++(?:,| [^=:])|\s"
MENTION = f"{_WORD_START}(?!{_PLAIN_PROSE})(?:{_ANY_ENTITY}|{_NAME})|{_REST_OF_NAME}"


def describe(mention: Column) -> Column:
    """Parse a mention into a struct of its entity type (``kind``) and trailing ``value``."""

    def build_entity(entity_type: str, value: Column) -> Column:
        return F.struct(F.lit(entity_type).alias("kind"), value.alias("value"))

    patterns = [
        (pattern.name, rf"\A(?:{pattern.cue})({pattern.value})\z")
        for pattern in ENTITY_PATTERNS
    ]
    candidates = [
        F.when(
            mention.rlike(regex),
            build_entity(name, F.regexp_extract(mention, regex, 1)),
        )
        for name, regex in patterns
    ]
    return F.coalesce(
        *candidates, build_entity("name", F.substring_index(mention, " ", -1))
    )


def canonicalize(entity_type: Column, value: Column) -> Column:
    """Normalize an entity value: strip separators from numbers, and lowercase addresses and names."""
    return (
        F.when(
            entity_type.isin("card", "iban", "national_id", "phone"),
            F.regexp_replace(value, "[^A-Z0-9]", ""),
        )
        .when(entity_type == "mac", F.lower(F.translate(value, ":-", "")))
        .when(
            entity_type.isin("email", "ipv6", "name", "street"),
            F.lower(F.translate(value, "İ", "I")),
        )
        .otherwise(value)
    )


def extract_names(mentions: Column) -> Column:
    """Return the distinct person names among a text's mentions."""
    names = F.filter(
        F.transform(mentions, describe), lambda mention: mention["kind"] == "name"
    )
    return F.sort_array(F.array_distinct(names["value"]), asc=False)


def mention_pattern(names: Column) -> Column:
    """Build a regex for all mentions in a text, including standalone occurrences of the ``names`` detected in it."""
    any_name = F.concat_ws("|", names, F.lit("(?!)"))
    return F.concat(
        F.lit(f"{MENTION}|{_WORD_START}(?:"), any_name, F.lit(f"){_WORD_END}")
    )
