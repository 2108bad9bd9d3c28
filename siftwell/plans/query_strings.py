"""Jobs for searches written in the full query string syntax.

This is the classic full-text query syntax: `word`, `field:word`, `"a phrase"~slop`, `wo?d*`,
`word~edits`, `/regex/`, `[low TO high}`, parentheses, `+`, `-`, `AND`, `OR` and `NOT`. Boosts such
as `^2` are accepted but ignored, because results are never sorted by relevance.

Python only parses each query into a list of leaves and a list of groups. `operators.conditions` then
matches documents for all queries in one batch. There is no limit on query length or nesting depth.
"""

import re
import sys
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from siftwell.functions.text import is_filled, prefix_or_wildcard, trim_text, words
from siftwell.operators.calls import with_scope_and_pagination
from siftwell.operators.matching import PAGE_COLUMNS, SEARCH_COLUMNS, rank_hits
from siftwell.operators.scaling import ensure_checkpoint_dir, spread
from siftwell.schema import INDEXED_OBJECTS_SCHEMA, KEYWORD_NAMES, SAVED_SEARCHES_SCHEMA
from siftwell.sources.index import SearchIndex

# Pickle the parser by value so this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TERM_CHAR = r"""(?:\\.|[^ \t\r\n\u3000+\-!():^\[\]"{}~/\\])"""
_WORD_END = rf"(?!{_TERM_CHAR}|[+-])"
_TERM = rf"(?!(?:AND|OR|NOT|&&|\|\|){_WORD_END}){_TERM_CHAR}(?:{_TERM_CHAR}|[+-])*+"
_BOUND = r"""(?:"(?:\\.|[^"\\])*+"|[^\s\]}]++)"""
_CLAUSE = re.compile(
    rf"""\s*+ (?: (?P<close>\)) (?:\s*\^[0-9]+(?:\.[0-9]+)?)?
      | (?:(?P<joiner>AND|OR|&&|\|\|){_WORD_END}\s*+)?  (?:(?P<sign>[+\-!](?!\s)|NOT{_WORD_END})\s*+)?
        (?:(?P<field>{_TERM})\s*:\s*+)?+
        (?: (?P<open>\()
          | (?: "(?P<phrase>(?:\\.|[^"\\])*+)"
              | /(?P<regex>(?:\\.|[^/\\])*+)/
              | (?P<left>[\[{{])\s*(?P<low>{_BOUND})\s+TO\s+(?P<high>{_BOUND})\s*(?P<right>[\]}}])
              | (?P<term>{_TERM}|[+\-!](?=\s))
            ) (?P<suffix>\s*\^[0-9]+(?:\.[0-9]+)? | \s*~(?P<distance>[0-9]+(?:\.[0-9]+)?|)){{0,2}}
        ))""",
    re.VERBOSE | re.DOTALL,
)

_OCCURRENCE = {
    None: "optional",
    "+": "required",
    "-": "forbidden",
    "!": "forbidden",
    "NOT": "forbidden",
}


def _unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _parse_bound(text: str) -> str | None:
    return (
        None
        if text == "*"
        else _unescape(text[1:-1] if re.fullmatch(r'(?s)".*"', text) else text)
    )


def _parse_max_edits(distance: str, term: str) -> int:
    """Return the maximum edit distance, capped at 2: `~` is 2, `~1` is 1, and `~0.8` is a minimum similarity."""
    fuzziness = min(float(distance or 2), 2.0)
    if fuzziness >= 1 and not fuzziness.is_integer():
        raise ValueError("an edit distance must be a whole number")
    return min(int((1 - fuzziness) * len(term) if 0 < fuzziness < 1 else fuzziness), 2)


def _add_occurrence(occurrences: list[str], clause: re.Match) -> None:
    """Append the clause's occurrence type. AND makes both operands required unless forbidden; OR has no effect."""
    if clause["joiner"] and not occurrences:
        raise ValueError(f"{clause['joiner']} has nothing before it")
    occurrences.append(_OCCURRENCE[clause["sign"]])
    if clause["joiner"] in ("AND", "&&"):
        occurrences[-2:] = [
            "required" if kind == "optional" else kind for kind in occurrences[-2:]
        ]


def _split_clauses(query: str) -> list[re.Match]:
    clauses, pos, end = [], 0, len(query.rstrip())
    while pos < end:
        clause = _CLAUSE.match(query, pos)
        if clause is None:
            raise ValueError(f"broken syntax from character {pos + 1}")
        clauses.append(clause)
        pos = clause.end()
    return clauses


@dataclass
class _OpenGroup:
    field: str | None
    occurrences: list[str]
    members: list[int]


def build_leaf_clauses(
    queries: DataFrame, index: SearchIndex | None = None
) -> DataFrame:
    """Build the match clauses for each leaf, with its `node`, `distance` and, for multi-term phrases, `phrase`.

    If `index` is given, text is tokenized with its word rule.
    """
    kind = F.col("kind")
    text = F.col("text")
    is_text_field = F.col("in_text")

    # Match-all relies on every document having an id or a parent id. Leaves with no field search text and keyword fields.
    fields = F.when(kind == "all", F.lit(["id", "nstdparentid"])).otherwise(
        F.array("field")
    )
    leaves = (
        queries.select(*SEARCH_COLUMNS, F.inline("leaves"))
        .withColumn("field", F.explode(fields))
        .withColumn(
            "field_class",
            F.explode_outer(
                F.when(F.col("field").isNull(), F.lit(["text", "keyword"]))
            ),
        )
        .withColumn(
            "in_text",
            F.coalesce(
                F.col("field_class") == "text", ~F.col("field").isin(*KEYWORD_NAMES)
            ),
        )
    )

    has_terms = kind.isin("words", "phrase")
    terms = F.when(is_text_field, (index.words if index else words)(text)).otherwise(
        F.array(text)
    )
    exploded_terms = leaves.withColumn(
        "equals", F.explode_outer(F.when(has_terms, F.array_distinct(terms)))
    )

    normalized_text, low, high = (
        F.when(is_text_field, F.lower(name)).otherwise(F.col(name))
        for name in ("text", "low", "high")
    )
    inclusive_low = F.when(F.col("with_low"), low).otherwise(F.concat(low, F.lit("\0")))
    return exploded_terms.where(~has_terms | F.col("equals").isNotNull()).select(
        *SEARCH_COLUMNS,
        "node",
        "distance",
        F.when((kind == "phrase") & (F.size(terms) > 1), terms).alias("phrase"),
        "field",
        "field_class",
        "equals",
        *prefix_or_wildcard(F.when(kind == "wildcard", normalized_text)),
        F.when(kind == "regex", normalized_text).alias("expression"),
        F.when(kind == "fuzzy", normalized_text).alias("resembles"),
        F.when(kind == "fuzzy", F.col("distance")).alias("edits"),
        F.coalesce(inclusive_low, F.when(kind == "range", "")).alias("at_least"),
        F.when(F.col("with_high"), F.concat(high, F.lit("\0")))
        .otherwise(high)
        .alias("below"),
    )
