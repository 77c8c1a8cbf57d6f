"""Detect passwords, keys and tokens in text using only Spark built-ins, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.columns import nest_row, text_or_empty, unnest_row
from reeltally.llm.markov import TOKEN_CHARACTER, RandomnessModel

RANDOM = "random"
_END_BITS = 32


class SecretPattern(NamedTuple):
    """A regex rule for a known secret format.

    The secret is capture group ``group``, which must end the match and have at least
    ``min_length`` characters. The reported span covers that group or, with ``whole_match``, the
    entire match, including any prefix such as a variable name.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    min_length: int = 12,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    Each of the ``patterns`` contributes its leftmost non-overlapping matches. In addition, a token
    of at least ``min_length`` characters is reported as ``random`` if ``model`` gives any of its
    substrings a log-likelihood ratio of at least ``min_log_ratio`` nats in favour of being random,
    unless a pattern already matched the identical span. Keys may contain slashes and dashes, so
    the span of a key inside a path covers the whole token. Offsets are zero-based, end-exclusive
    and measured in code points. Spans are sorted by start offset, then by pattern order.

    Null or empty text has no spans. Each row is scanned independently of its id and keeps its
    columns, except that an existing ``spans`` column is replaced. There is no limit on the length
    or number of texts or spans. Empty input returns no rows.
    """
    text = F.col("text")
    token_pattern = SecretPattern(
        RANDOM, f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{{min_length},}}"
    )

    def append_random_spans(known_spans: Column) -> Column:
        random_matches = F.filter(
            _find_matches(text, token_pattern),
            lambda match: model.best_log_ratio(match["value"]) >= min_log_ratio,
        )
        return F.array_append(
            known_spans, F.array_except(random_matches["place"], F.flatten(known_spans))
        )

    known_spans = F.array(
        *(_find_matches(text, pattern)["place"] for pattern in patterns)
    )
    packed_spans = _let(known_spans.cast("array<array<long>>"), append_random_spans)
    spans = _sorted_spans(
        packed_spans, [pattern.kind for pattern in (*patterns, token_pattern)]
    )
    return unnest_row(nest_row(docs, text_or_empty().alias("text")), spans=spans)


def _sorted_spans(packed_spans: Column, kinds: list[str]) -> Column:
    """Decode one array of packed spans per kind into a single sorted array of span structs."""

    def to_sort_key(packed: Column, rank: Column) -> Column:
        start = F.shiftright(packed, _END_BITS)
        end = packed % (1 << _END_BITS)
        return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))

    def label_span(span: Column) -> Column:
        kind = F.lit(kinds)[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.transform(
        packed_spans,
        lambda group, rank: F.transform(group, lambda x: to_sort_key(x, rank)),
    )
    return F.transform(F.sort_array(F.flatten(spans)), label_span)


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return each match's ``value`` and ``place`` (start and end offsets packed into a long).

    Spark does not expose match offsets, so they are derived from the lengths of the matches and
    the gaps between them.
    """

    def build_match_struct(match: Column, end: Column) -> Column:
        value = (
            F.regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        start = end - F.length(match if pattern.whole_match else value)
        packed_span = F.shiftleft(start, _END_BITS) + end
        return F.struct(value.alias("value"), packed_span.alias("place"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        end_offsets = F.when(
            F.size(matches) > 0, _let(lengths, _prefix_sums)
        ).otherwise(F.array())
        return F.zip_with(matches, end_offsets, build_match_struct)

    matches = _let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), locate_matches)
    return F.filter(
        matches, lambda match: F.length(match["value"]) >= pattern.min_length
    )


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums in blocks of about sqrt(n), because appending to an array copies it."""
    block_size = F.ceil(F.sqrt(F.size(steps))).cast("int")

    def append_sum(acc: Column, step: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + step))

    def append_block(acc: Column, start: Column) -> Column:
        block_sums = F.aggregate(
            F.slice(steps, start, block_size), F.slice(acc, -1, 1), append_sum
        )
        return F.concat(acc, F.slice(block_sums, 2, block_size))

    block_starts = F.sequence(F.lit(1), F.size(steps), block_size)
    sums = F.aggregate(block_starts, F.array(F.lit(0).cast("long")), append_block)
    return F.slice(sums, 2, F.size(steps))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
