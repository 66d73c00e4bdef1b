"""Keyed, format-preserving pseudonymization of PII using only built-in Spark functions."""

from __future__ import annotations

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    lit,
    lower,
    lpad,
    map_from_arrays,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    repeat,
    reverse,
    sequence,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from creditloom.llm.documents import StagedTable
from creditloom.llm.pii_patterns import GIVEN_NAMES

KINDS_WITH_SEPARATORS = ("card", "iban", "national_id", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "surname")
ATTEMPTS_PER_PASS = 8
# Maps a pattern for lowercase characters to its replacement alphabet. The first matching pattern is used.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouàáâãäåèéêëìíîïòóôõöøùúûü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδκλμνπρστφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעקרשת",
    r"\p{IsHan}": "山川木林田石金水天大明文",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Gendered surname suffixes in Slavic, Icelandic and Greek names.
GENDERED_ENDING = (
    r"(?<=..)(?:ov[aá]?|sk[ia]|dóttir|[ое]ва?|ина?|ск(?:ий|ая)|[οηα]ς|ου)$"
)


def normalize_entity(kind: Column, value: Column) -> Column:
    """Return an entity's canonical form, stripping separators or lowercasing depending on its kind."""
    normalized = when(kind.isin(*KINDS_WITH_SEPARATORS), _strip_separators(value))
    return normalized.when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(value)).otherwise(
        value
    )


def match_mention_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the original mention's separators or capitalization to its surrogate."""

    def fill_template(character: Column, index: Column) -> Column:
        position = F.length(_strip_separators(left(value, index + 1)))
        return when(
            character.rlike(r"\p{Alnum}"), substring(surrogate, position, 1)
        ).otherwise(character)

    def match_case(character: Column, index: Column) -> Column:
        return when(
            substring(value, index + 1, 1).rlike(r"\p{Lu}"), upper(character)
        ).otherwise(character)

    overflow = substr(surrogate, F.length(_strip_separators(value)) + 1)
    formatted = when(
        kind.isin(*KINDS_WITH_SEPARATORS),
        concat(_map_characters(value, fill_template), overflow),
    )
    return formatted.when(
        kind.isin(*CASE_INSENSITIVE_KINDS), _map_characters(surrogate, match_case)
    ).otherwise(surrogate)


def assign_surrogates(entities: DataFrame, secret: str) -> StagedTable:
    """Assign each distinct ``kind, entity`` a ``surrogate`` that is unique within its kind.

    Candidates are generated in passes and rejected if they collide with a real value or an assigned surrogate. When
    entities generate the same candidate, ties are broken by lowest attempt, then lowest entity. From the third pass
    on, the format's value space is assumed exhausted and candidates get longer. Given names are instead permuted
    within their script and gender, with no name mapped to itself.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    is_given_name = col("kind") == "given_name"
    originals = StagedTable.stage(entities.distinct(), 2 * octet_length("entity"))
    assigned = originals.table.where(is_given_name).withColumn(
        "surrogate", _build_given_name_map(key)[col("entity")]
    )
    pending = originals.table.where(~is_given_name)
    for pass_index in count():
        attempts = sequence(lit(0), lit(ATTEMPTS_PER_PASS - 1 if pass_index else 0))
        message = concat_ws(":", lit(key), lit(pass_index), "attempt", "kind", "entity")
        candidates = pending.withColumn("attempt", explode(attempts))
        candidates = candidates.withColumn(
            "seed", sha2(concat(lit(key), sha2(message, 256)), 256)
        )
        candidates = candidates.withColumn(
            "surrogate",
            _generate_candidate(col("kind"), col("entity"), max(pass_index - 1, 0)),
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min(struct("attempt", "entity")).alias("best")
        )
        reserved = originals.table.withColumnRenamed("entity", "surrogate").union(
            assigned.select("kind", "surrogate")
        )
        available = deduplicated.join(
            reserved, ["kind", "surrogate"], "left_anti"
        ).groupBy("kind", "best.entity")
        accepted = StagedTable.stage(
            available.agg(min_by("surrogate", "best.attempt").alias("surrogate"))
        )
        assigned = assigned.unionByName(accepted.table)
        unassigned = StagedTable.stage(
            pending.join(accepted.table, ["kind", "entity"], "left_anti")
        )
        if not unassigned.rows:
            return StagedTable(assigned, originals.rows, originals.size_bytes)
        pending = unassigned.table


def _build_given_name_map(key: str) -> Column:
    replacements = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        replacements |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    return map_from_arrays(lit(list(replacements)), lit(list(replacements.values())))


def _generate_candidate(kind: Column, entity: Column, extra_length: int) -> Column:
    """Generate a candidate with the entity's type and format from the row's ``seed``."""
    template = concat(repeat(left(entity, lit(1)), extra_length), entity)
    # Preserve the first digit, which identifies the card network, trunk prefix or issuing area.
    prefix_length = (
        when(kind.isin("card", "phone", "national_id"), 1)
        .when(kind == "iban", 4)
        .otherwise(0)
    )
    suffix = when(kind == "email", regexp_extract(template, r"\.[^.]+$", 0))
    suffix = suffix.when(
        kind == "surname", regexp_extract(template, GENDERED_ENDING, 0)
    ).otherwise("")
    is_hex = (kind == "ipv6") | (
        kind.isin("secret", "access_key") & template.rlike(r"^\p{XDigit}+$")
    )
    rules = struct(
        prefix_length.alias("head"),
        (F.length(template) - F.length(suffix)).alias("tail"),
        is_hex.alias("is_hex"),
    )

    def with_check_digits(candidate: Column) -> Column:
        checksummed = when(kind == "card", _with_luhn_digit(candidate)).when(
            kind == "iban", _with_iban_check_digits(candidate)
        )
        return checksummed.otherwise(candidate)

    randomized = _let(
        _let(rules, lambda bound_rules: _randomize_characters(template, bound_rules)),
        with_check_digits,
    )
    return when(
        (kind == "ipv4") & lit(extra_length < 3),
        _generate_ipv4(entity, any_length=extra_length > 0),
    ).otherwise(randomized)


def _randomize_characters(template: Column, rules: Column) -> Column:
    """Randomize the letters and digits between ``head`` and ``tail``, preserving character class, script and case."""

    def replace_character(character: Column, index: Column) -> Column:
        lowercase = lower(character)
        alphabet = when((index < rules["head"]) | (index >= rules["tail"]), lowercase)
        alphabet = alphabet.when(rules["is_hex"] & lowercase.rlike("[a-f]"), "abcdef")
        for pattern, letters in ALPHABETS.items():
            alphabet = alphabet.when(lowercase.rlike(pattern), letters)
        replacement = _let(
            alphabet.otherwise(character),
            lambda chars: substring(
                chars, _random_index(index, F.length(chars)) + 1, 1
            ),
        )
        return _let(
            replacement,
            lambda char: when(lowercase != character, upper(char)).otherwise(char),
        )

    return _map_characters(template, replace_character)


def _generate_ipv4(entity: Column, any_length: bool) -> Column:
    def generate_octet(digits: Column, index: Column) -> Column:
        length = lit(0) if any_length else F.length(digits)
        low = lit([1, 1, 10, 100])[length]
        high = lit([254, 9, 99, 254])[length]
        return (low + _random_index(index, high - low + 1)).cast("string")

    return array_join(transform(split(entity, r"\."), generate_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    payload = left(number, F.length(number) - 1)
    total = aggregate(
        transform(split(reverse(payload), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    country = substring(iban, 1, 2)
    bban = substr(iban, lit(5))
    check_digits = 98 - aggregate(
        split(concat(bban, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)


def _random_index(position: Column, num_choices: Column) -> Column:
    bits = conv(
        substring(sha2(concat_ws(":", "seed", position), 256), 1, 12), 16, 10
    ).cast("long")
    return (bits % num_choices).cast("int")


def _let(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _map_characters(text: Column, func) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _strip_separators(value: Column) -> Column:
    return translate(value, " ().-", "")
