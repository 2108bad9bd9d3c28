"""Pseudonymize personal data and secrets with keyed, format-preserving surrogates.

Each mention is normalized to a canonical value, so '4111 1111 1111 1111' and '4111111111111111' are the
same entity. A keyed hash of that value seeds the surrogate, which is then formatted to match each mention.
An entity therefore has the same surrogate throughout the corpus, in every run with the same key.

Before any text is rewritten, the surrogates of all distinct entities are checked against each other and
against all real values, and regenerated on collision. Only those few overrides are joined back to the
texts; all other surrogates are recomputed on demand.
"""

import hmac
import ipaddress
import logging
import string
import unicodedata
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.llm.arrays import limit_batch_bytes
from siftwell.llm.graphs import checkpoint_and_measure, skew_join
from siftwell.llm.names import (
    GIVEN_NAMES,
    NAME_GROUP,
    NAME_PREFILTER_PATTERN,
    find_name_mentions,
    stem_name,
)
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    ensure_checkpoint_dir,
)

SECRET_CONFIG_KEY = "spark.siftwell.surrogateSecret"
_DEMO_KEY = "siftwell-trial-key"
# Collision retry thresholds. After the first, an IP address may change the widths of its groups. After the
# second, the format's value space is nearly exhausted, so surrogates get longer to stay unique.
_DRAWS_IN_WIDTHS, _DRAWS_IN_FORMAT = 12, 64

# Components of synthetic names, by script: consonants, vowels, and female and male suffixes.
NAME_PHONEMES = {
    "LATIN": ("bdfgklmnprstvz", "aeiou", {"female": "na", "male": "nd"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {"female": "на", "male": "н"}),
    "GREEK": ("βγδζκλμνπρστ", "αεηιο", {"female": "να", "male": "νος"}),
}
# Surname suffixes that indicate gender.
SURNAME_ENDINGS = "ová ska ski ова ева ина ская ов ев ин ский ου ος ης ας".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
_REFERENCE_NUMBER_LOOKBEHIND = r"(?i)(?<=\b(?:order|invoice|reference|serial|ticket|tracking)(?: id| no| number)?[ .:#]{1,3})"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk[-_]|Bearer )"

# Each detector has a kind, a cheap vectorized prefilter, and a pattern whose match (from \K) is replaced.
# Earlier detectors take precedence when matches overlap.
DETECTORS = [
    ("email", "@", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]{1,63}\.){1,8}\p{L}{2,63}"),
    (
        "secret",
        _KEY_PREFIX,
        rf"(?a)\b{_KEY_PREFIX}\K(?=[\w.-]{{0,64}}[A-Z\d])[\w.-]{{15,}}\w",
    ),
    (
        "secret",
        _SECRET_NAME,
        rf"""{_SECRET_NAME}["']? {{0,3}}(?:=|:(?= {{0,3}}(?:["']|\S{{0,64}}\d))) {{0,3}}["']?\K[^\s"',;&]{{5,}}\w""",
    ),
    (
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?a)\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    ),
    (
        "card",
        r"\d{4}",
        r"(?a)(?<!\d\.?)(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))(?!\d)",
    ),
    ("ssn", r"\d-\d", r"(?a)(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)"),
    ("ipv4", r"\d\.\d+\.\d", rf"(?a)(?<!\d\.?){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    (
        "ipv6",
        r"(?i):[\da-f]{0,4}:",
        r"(?ai)(?<![\w:])[\da-f]{4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4}(?![\w:])",
    ),
    ("phone", r"\d{4}", r"(?a)(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}(?!\d)"),
    (
        "phone",
        r"\d \d{4}",
        r"(?a)(?<!\d ?)(?:\([2-9]\d\d\)|[2-9]\d\d) \d{3} \d{4}(?! ?\d)",
    ),
    (
        "phone",
        r"\+\d",
        r"(?a)(?<![\d+])\+(?:\d{1,3}[ .-]|[17]|\d\d)\K\(?\d(?:\)?[ .-]?\d){6,12}(?!\d)",
    ),
]
_NUMBER_KINDS = ("phone", "card", "ssn", "iban")
_NAME_KINDS = ("given_name", "female_name", "male_name", "unknown_name", "surname")


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit that completes a card number."""
    doubled = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(value // 10 + value % 10 for value in doubled) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Return the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02d}"


def _canonicalize(kind: str, text: str, start: int, end: int) -> str | None:
    """Return a mention's canonical value, or None if it fails validation for its kind."""
    original = text[start:end]
    if kind in _NUMBER_KINDS:
        value = "".join(filter(str.isalnum, original))
        # A mistyped card number still leaks most of a real one, so standard 16-digit numbers skip the Luhn check.
        may_be_mistyped = len(value) == 16 and not regex.match(
            _REFERENCE_NUMBER_LOOKBEHIND, text, pos=start
        )
        if (
            kind == "card"
            and not may_be_mistyped
            and (value[0] not in "23456" or luhn_check_digit(value[:-1]) != value[-1])
        ):
            return None
        return (
            None
            if kind == "iban" and iban_check_digits(value[:2], value[4:]) != value[2:4]
            else value
        )
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(original).compressed
        except ValueError:
            return None
    return original if kind == "secret" else original.lower()


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row, text, sorted mentions) for texts with mentions. Prefiltering avoids converting most to Python."""
    prefilters = {NAME_PREFILTER_PATTERN, *(prefilter for _, prefilter, _ in DETECTORS)}
    masks = {
        prefilter: np.asarray(
            pc.match_substring_regex(texts, prefilter).fill_null(False)
        )
        for prefilter in prefilters
    }
    for row in np.flatnonzero(np.any(list(masks.values()), axis=0)):
        text, candidates = texts[row].as_py(), []
        for kind, prefilter, pattern in DETECTORS:
            if masks[prefilter][row]:
                spans = (match.span() for match in regex.finditer(pattern, text))
                candidates += [
                    Mention(*span, kind, _canonicalize(kind, text, *span))
                    for span in spans
                ]
        if masks[NAME_PREFILTER_PATTERN][row]:
            candidates += [
                Mention(*name_mention) for name_mention in find_name_mentions(text)
            ]
        covered, mentions = np.zeros(len(text), bool), []
        for mention in candidates:
            if mention.value and not covered[mention.start : mention.end].any():
                covered[mention.start : mention.end] = True
                mentions.append(mention)
        if mentions:
            yield row, text, sorted(mentions)


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _randomize_characters(value: str, rng: Random) -> str:
    """Randomize each letter and digit, preserving script and case. Hexadecimal values stay hexadecimal."""
    alphabets = [string.digits, string.ascii_lowercase, string.ascii_uppercase]
    if set(value) <= set(string.hexdigits + ":-") and not value.isalpha():
        alphabets = [string.digits, "abcdef", "ABCDEF"]

    def get_alphabet(char: str) -> str:
        if char.isascii() or not char.isalnum():
            return next((alphabet for alphabet in alphabets if char in alphabet), char)
        block = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
        char_class = (unicodedata.category(char), _get_script(char))
        return "".join(
            other
            for other in block
            if (unicodedata.category(other), _get_script(other)) == char_class
        )

    return "".join(rng.choice(get_alphabet(char)) for char in value)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's canonical surrogate. Increment `attempt` to get a new candidate."""

    def make_keyed_rng(*parts: object) -> Random:
        return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))

    if kind == "given_name":
        # Use a keyed cyclic permutation within the gender and script, so no name maps to itself or collides.
        names = GIVEN_NAMES[NAME_GROUP[value]].lower().split()
        make_keyed_rng(*NAME_GROUP[value]).shuffle(names)
        return names[names.index(value) - 1]

    rng = make_keyed_rng(kind, value, attempt)
    n_extra_digits = max(attempt - _DRAWS_IN_FORMAT + 1, 0)
    extra_digits = _randomize_characters("0" * n_extra_digits, rng)
    if kind in _NAME_KINDS and _get_script(value[0]) in NAME_PHONEMES:
        consonants, vowels, endings = NAME_PHONEMES[_get_script(value[0])]
        stem = "".join(
            rng.choice(consonants) + rng.choice(vowels) for _ in range(3 + attempt // 3)
        )
        if kind in ("female_name", "male_name"):
            return stem + endings[kind.removesuffix("_name")]
        return (
            stem
            + rng.choice(consonants)
            + next(filter(value.endswith, SURNAME_ENDINGS), "")
        )
    if kind == "email":
        # Seed the domain separately so that addresses on the same domain share a surrogate domain.
        mailbox, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        return f"{_randomize_characters(mailbox, rng)}{extra_digits}@{_randomize_characters(host, make_keyed_rng('host', domain))}.{tld}"
    if kind == "card":
        digits = value[0] + _randomize_characters(value[1:-1], rng) + extra_digits
        return digits + luhn_check_digit(digits)
    if kind == "iban":
        account = _randomize_characters(value[4:], rng) + extra_digits
        return value[:2] + iban_check_digits(value[:2], account) + account
    if kind == "ipv4":
        ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        octets = (
            ranges[len(octet)] if attempt < _DRAWS_IN_WIDTHS else range(1, 255)
            for octet in value.split(".")
        )
        return ".".join(str(rng.choice(choices)) for choices in octets) + extra_digits
    if kind == "ipv6":
        widths = [
            len(group) if attempt < _DRAWS_IN_WIDTHS or not group else 4
            for group in value.split(":")
        ]
        groups = (
            f"{rng.randrange(16 ** (width - 1), 16**width):x}" if width else ""
            for width in widths
        )
        return ":".join(groups) + extra_digits
    if kind in _NUMBER_KINDS:
        return (
            rng.choice("2345678") + _randomize_characters(value[1:], rng) + extra_digits
        )
    return _randomize_characters(value, rng) + extra_digits


def _apply_mention_format(original: str, kind: str, value: str, surrogate: str) -> str:
    """Apply the original mention's separators, capitalization and inflection to a canonical surrogate."""
    if kind in _NAME_KINDS and original.lower() != value:
        surrogate = stem_name(surrogate) + original[len(stem_name(value)) :].lower()
    if kind in _NUMBER_KINDS:
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind in _NAME_KINDS:
        return surrogate.capitalize()
    return "".join(
        char.upper() if original[i : i + 1].isupper() else char
        for i, char in enumerate(surrogate)
    )


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    key: bytes,
    overrides: Mapping[tuple, tuple[str, int]],
) -> dict:
    parts = []
    entities = []
    prev_end = 0
    output_length = 0
    for start, end, kind, value in mentions:
        kind, attempt = overrides.get((kind, value), (kind, 0))
        surrogate = _apply_mention_format(
            text[start:end], kind, value, generate_surrogate(key, kind, value, attempt)
        )
        parts += [text[prev_end:start], surrogate]
        output_length += start - prev_end + len(surrogate)
        entities.append(
            {
                "kind": kind,
                "start": output_length - len(surrogate),
                "end": output_length,
            }
        )
        prev_end = end
    return {"text": "".join(parts) + text[prev_end:], "entities": entities}


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `value`) row a `surrogate` and record the `attempt` that generated it.

    Surrogates are unique and never equal a real value. When several entities collide, the one that sorts
    first keeps the surrogate and the others retry. Known given names are excluded: they are permuted
    among themselves, so they cannot collide.
    """

    @F.udf("string", useArrow=True)
    def generate_candidate(kind: str, value: str, attempt: int) -> str:
        return generate_surrogate(key, kind, value, attempt)

    ensure_checkpoint_dir(entities.sparkSession)
    reserved = entities.select(F.col("value").alias("surrogate"))
    pending = entities.where(F.col("kind") != "given_name")
    assigned_dfs = []
    # Reserved values have a null kind, so they sort first and take precedence.
    collision_window = Window.partitionBy("surrogate").orderBy(
        F.asc_nulls_first("kind"), "value"
    )
    for attempt in count():
        candidates = pending.select(*entities.columns, F.lit(attempt).alias("attempt"))
        candidates = candidates.withColumn(
            "surrogate", generate_candidate("kind", "value", "attempt")
        )
        reserved_to_check = reserved
        if attempt:
            # Few entities need a retry, so shuffle only the reserved values they collide with.
            candidates = candidates.checkpoint()
            reserved_to_check = reserved.join(
                broadcast_if_small(candidates.select("surrogate")),
                "surrogate",
                "left_semi",
            )
        checked = (
            candidates.unionByName(reserved_to_check, allowMissingColumns=True)
            .withColumn(
                "won",
                (F.row_number().over(collision_window) == 1)
                & ~F.col("surrogate").isin(*NAME_GROUP),
            )
            .dropna(subset=["kind"])
            .checkpoint()
        )
        assigned_dfs.append(checked.where(F.col("won")).drop("won"))
        pending = checked.where(~F.col("won"))
        if not pending.count():
            return reduce(DataFrame.unionByName, assigned_dfs)
        reserved = reserved.unionByName(assigned_dfs[-1].select("surrogate"))


def replace_personal_data(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace personal data in `text` and add `entities`, with the `kind`, `start` and `end` of each surrogate.

    Detects email and IP addresses; phone, card, account and social security numbers; passwords and
    access keys; and the names of people introduced in a text (see `names`). Surrogates preserve separators,
    case, script and check digit validity. Latin, Cyrillic and Greek names also preserve gender when it is
    known from a title or the given name list.

    The key defaults to the session config value for `SECRET_CONFIG_KEY`. If that is unset, a public demo key
    is used, which lets anyone verify guesses of the original values. Detected values are written to
    `spark.checkpoint.dir`, so secure that directory like the input data.

    Texts that are null, empty or free of personal data are returned unchanged, with no entities. Long texts
    are not truncated. All rows are preserved, including duplicates and rows with a null id. So are all other
    columns, except that an existing `entities` column is overwritten. Empty input returns no rows.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    limit_batch_bytes(spark)
    key = key or spark.conf.get(SECRET_CONFIG_KEY, _DEMO_KEY).encode()
    if key == _DEMO_KEY.encode():
        logging.getLogger(__name__).warning(
            "%s is not set, so surrogates use the public trial key.", SECRET_CONFIG_KEY
        )

    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def extract_entities(texts: pa.Array) -> pa.Array:
        entities_by_row = [[]] * len(texts)
        for row, _, mentions in find_mentions(texts):
            entities_by_row[row] = sorted(
                {(mention.kind, mention.value) for mention in mentions}
            )
        return pa.array(
            entities_by_row,
            pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()})),
        )

    @F.arrow_udf("text string, entities array<struct<kind:string,start:long,end:long>>")
    def rewrite_texts(texts: pa.Array, overrides: pa.Array) -> pa.Array:
        results = [{"text": None, "entities": []}] * len(texts)
        for row, text, mentions in find_mentions(texts):
            row_overrides = {
                (e["kind"], e["value"]): (e["settled_kind"], e["attempt"])
                for e in overrides[row].as_py() or []
            }
            results[row] = _replace_mentions(text, mentions, key, row_overrides)
        entity_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "entities": pa.list_(entity_type)})
        )

    keyed_documents = documents.select(
        F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row_key")
    )
    text = F.make_valid_utf8("document.text")
    detections = (
        keyed_documents.select("row_key", F.inline_outer(extract_entities(text)))
        .dropna(subset=["kind"])
        .checkpoint()
    )

    # Infer a given name's unknown gender from a title used with it anywhere in the corpus.
    kind = F.col("kind")
    entity = F.struct("kind", "value").alias("entity")
    gendered_kind = F.array_min(
        F.array_intersect("kinds", F.lit(["female_name", "male_name"]))
    )
    entities = (
        detections.groupBy("value")
        .agg(F.collect_set(kind).alias("kinds"))
        .withColumn("kind", F.explode("kinds"))
        .groupBy(
            "value",
            F.coalesce(F.when(kind == "unknown_name", gendered_kind), kind).alias(
                "kind"
            ),
        )
        .agg(F.collect_list(kind).alias("found_as"))
    )
    overrides, overrides_size = checkpoint_and_measure(
        assign_surrogates(entities, key)
        .select(
            kind.alias("settled_kind"),
            "value",
            "attempt",
            F.explode("found_as").alias("found_as"),
        )
        .withColumnRenamed("found_as", "kind")
        .where((F.col("attempt") > 0) | (kind != F.col("settled_kind")))
        .select(entity, "settled_kind", "attempt")
    )
    overrides_by_row = checkpoint_for_join(
        skew_join(
            detections.select("row_key", entity),
            overrides,
            overrides_size,
            "entity",
            spread_by="row_key",
            how="inner",
        )
        .groupBy("row_key")
        .agg(
            F.collect_set(
                F.struct("entity.kind", "entity.value", "settled_kind", "attempt")
            ).alias("redrawn")
        )
    )

    rewritten = keyed_documents.join(overrides_by_row, "row_key", "left").select(
        "document", rewrite_texts(text, "redrawn").alias("new")
    )
    document = F.col("document").withField(
        "text", F.coalesce("new.text", "document.text")
    )
    document = document.withField("entities", F.col("new.entities"))
    return rewritten.select(document.alias("document")).select("document.*")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize every document and return `doc_id`, `text`, `n_entities` and `entities`."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pseudonymized = replace_personal_data(documents.select("doc_id", "text"))
    return pseudonymized.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )
