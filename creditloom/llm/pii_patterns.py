"""PII patterns and the column expressions that detect them. Patterns are Java regular expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emma Hannah Isabel Jennifer Julia
        Laura Linda Lucía Maria Marie Mary Monika Olivia Sarah Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Andreas Antonio Carlos Daniel David François Hans Jacques James Javier John José Joseph Juan
        Klaus Luis Michael Paul Peter Pierre Richard Robert Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()


class PiiFormat(NamedTuple):
    """One format of a PII kind: patterns for a preserved prefix (``lead``) and the sensitive ``value`` after it."""

    kind: str
    lead: str
    value: str


OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
HEXTET = r"[0-9a-fA-F]{1,4}+"
LOCAL_PHONE = r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4}"
SECRET_NAME = (
    r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
)
PII_FORMATS = (
    PiiFormat(
        "email",
        "",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    PiiFormat(
        "secret",
        SECRET_NAME + r"""(?:= {0,3}["']?|: {0,3}(?:["']|(?=[^\s"',;]{0,64}\d)))""",
        r"""(?=[^\s"',;]{0,64}\p{Alnum})[^\s"',;]{5,}[^\s"',;.)]""",
    ),
    PiiFormat("access_key", "AKIA|ASIA", r"[A-Z\d]{16}"),
    PiiFormat(
        "access_key", "gh[pousr]_|sk-|xox[abp]-", r"\p{Alnum}[\p{Alnum}-]{18,}\p{Alnum}"
    ),
    PiiFormat("iban", "", r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    PiiFormat(
        "card",
        "",
        r"\d{16}|[3-6]\d{3}(?:[ -]\d{4}){3}|\d{4}(?:-\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    ),
    PiiFormat("national_id", "", r"\d{3}-\d\d-\d{4}"),
    PiiFormat("ipv4", "", rf"(?=\d)(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)"),
    PiiFormat(
        "ipv6",
        "",
        rf"{HEXTET}:{HEXTET}(?:(?::{HEXTET}){{6}}|(?::{HEXTET}){{0,4}}:(?::{HEXTET}){{1,5}})",
    ),
    PiiFormat("phone", r"\+\d{1,3}[ .-]", rf"{LOCAL_PHONE}|\d(?:[ .-]?\d){{6,11}}"),
    PiiFormat("phone", r"\+\d", r"\d{8,14}"),
    PiiFormat("phone", "", LOCAL_PHONE),
)

# Word boundaries: a match cannot start or end mid-word in scripts that delimit their words.
START, END = r"(?<![\p{LC}\d])", r"(?![\p{LC}\d])"
ANY_FORMAT = "|".join(
    f"(?:{fmt.lead})(?:{fmt.value})" if fmt.lead else fmt.value for fmt in PII_FORMATS
)
GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
TITLE = rf"(?:{'|'.join(TITLES)})\.? "
NAME_WORD = f"(?!{TITLE})" + r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
INITIAL = r"\p{Lu}\. "
# A cheap prefilter that avoids comparing most words against every title and given name.
CAPITALIZED_PAIR_LOOKAHEAD = r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})"
# Names that follow a title or a known given name do not need to be in GIVEN_NAMES.
PERSON = rf"{CAPITALIZED_PAIR_LOOKAHEAD}(?:(?:{TITLE}){{1,3}}|{GIVEN_NAME} )(?:{INITIAL}|{NAME_WORD} ){{0,2}}{NAME_WORD}"


def has_mentions(text: Column) -> Column:
    return text.rlike(f"{START}(?:{ANY_FORMAT}|{PERSON}){END}")


def extract_name_words(text: Column) -> Column:
    """Extract the words of names that start with a title or known given name, as alternatives to append to a regex."""
    full_names = array_join(
        regexp_extract_all(text, lit(f"{START}{PERSON}{END}"), 0), " "
    )
    words = array_remove(
        split(regexp_replace(full_names, f"{START}(?:{TITLE}|{INITIAL})", ""), " "), ""
    )
    return array_join(
        array_prepend(sort_array(array_distinct(words), asc=False), ""), "|"
    )


def mention_pattern(name_alternatives: Column) -> Column:
    """Build a regex for all mentions in a text, using its ``extract_name_words`` to also match standalone names."""
    return concat(lit(f"{START}(?:{ANY_FORMAT}"), name_alternatives, lit(f"){END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of its ``kind`` and the prefix (``lead``) before the sensitive value."""
    name_kind = when(mention.isin(ALL_GIVEN_NAMES), "given_name").otherwise("surname")
    parsed = struct(name_kind.alias("kind"), lit("").alias("lead"))
    for fmt in reversed(PII_FORMATS):
        pattern = rf"^({fmt.lead})(?:{fmt.value})\z"
        format_match = struct(
            lit(fmt.kind).alias("kind"),
            regexp_extract(mention, pattern, 1).alias("lead"),
        )
        parsed = when(mention.rlike(pattern), format_match).otherwise(parsed)
    return parsed
