"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and context words raise
or lower each span's score. All operations are row-level, so no shuffle is needed. The patterns are written to run in
linear time and constant stack space.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from riskloom.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a number is a non-personal identifier.
_NON_PII_WORDS = (
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "ticket",
    "tracking",
    "version",
)
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Validated spans of a ``base`` recognizer are reported regardless of score."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    base: bool = False


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(match)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_iban(match: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_mod97) == 1
    )


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.8,
        ("contact", "correo", "courriel", "email", "kontakt", "mail"),
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        0.6,
        ("address", "client", "host", "ip", "login", "server"),
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _is_card_number,
        0.7,
        _CARD_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        0.6,
        _PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
        _is_iban,
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.4,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9.-])[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}(?![0-9-])",
        _is_phone_number,
        0.3,
        _PHONE_WORDS,
    ),
    # The base patterns match a whole run of numbers as one span. These two find well-formed numbers inside such a run.
    Recognizer(
        "listed_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9-])",
        _is_phone_number,
        0.6,
        _PHONE_WORDS,
    ),
    Recognizer(
        "listed_card",
        r"(?<![A-Za-z0-9.-])[3-6][0-9]{3}(?:[0-9]{11,12}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![A-Za-z0-9-])",
        _is_card_number,
        0.6,
        _CARD_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def pii_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Return PII spans as structs of ``kind``, ``start``, ``end`` and ``score``, by start and then recognizer order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Base spans of different kinds may overlap.
    Any other span must reach ``min_score`` and extend past all earlier spans. Null and empty texts have no spans.
    """

    def keep_if_reportable(span: Column, prev_max_end: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end", "score"))
        return when(
            span["kind"].isin(*BASE_KINDS) | (span["end"] > prev_max_end),
            struct(*fields),
        )

    candidates = array_sort(
        concat(
            *(_validated_spans(text, idx, min_score) for idx in range(len(RECOGNIZERS)))
        )
    )
    spans = let(
        candidates,
        lambda all_spans: array_compact(
            zip_with(all_spans, _running_max_end(all_spans), keep_if_reportable)
        ),
    )
    # Every PII type contains a digit or "@", and prefiltering on those is cheaper than running all the patterns.
    return when(text.rlike("[0-9@]"), spans).otherwise(array())


def detect_pii(docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or overwrite a ``spans`` column with the PII spans found in each full ``text``.

    Rows are processed independently, so other columns and duplicate rows are preserved, and empty input stays empty.
    """
    return docs_df.withColumn("spans", pii_spans(col("text"), min_score))


def mask_pii(docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlapping spans into one.

    Texts without PII, null texts and all other columns are unchanged.
    """
    text = col("text")

    def mask_text(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            let(split(text, ""), lambda chars: _mask_spans(chars, spans)),
        ).otherwise(text)

    return docs_df.withColumn("text", let(pii_spans(text, min_score), mask_text))


def _validated_spans(text: Column, recognizer_idx: int, min_score: float) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark returns regex matches without offsets, so these are derived from the cumulative lengths of the matches and
    the gaps between them.
    """
    recognizer = RECOGNIZERS[recognizer_idx]

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[i], lit(CONTEXT_CHARS)),
                left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )
            context_score = _contains_any_word(
                context, recognizer.context
            ) - _contains_any_word(context, _NON_PII_WORDS)
            fields = {
                "start": end - length(matches[i]),
                "order": lit(recognizer_idx),
                "kind": lit(recognizer.kind),
                "end": end,
                "score": F.round(
                    least(recognizer.score + CONTEXT_WEIGHT * context_score, lit(1.0)),
                    2,
                ),
            }
            aliased_fields = (value.alias(name) for name, value in fields.items())
            return when(recognizer.confirms(matches[i]), struct(*aliased_fields))

        end_offsets = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)),
            operator.add,
        )
        return F.filter(
            transform(end_offsets, build_span),
            lambda span: span["score"] >= (0 if recognizer.base else min_score),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return text.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _mask_spans(chars: Column, spans: Column) -> Column:
    """Rebuild the text with its spans replaced by placeholders.

    Slices a character array because each substring call would rescan the text from the start.
    """

    def mask_segment(span: Column, prev_max_end: Column) -> Column:
        start = coalesce(span["start"], size(chars))
        placeholder = concat(
            lit("["), upper(substring_index(span["kind"], "_", -1)), lit("]")
        )
        return when(
            start >= prev_max_end,
            concat_ws(
                "", F.slice(chars, prev_max_end + 1, start - prev_max_end), placeholder
            ),
        )

    return array_join(zip_with(spans, _running_max_end(spans), mask_segment), "")
