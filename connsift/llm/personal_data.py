"""Personal data (PII) detection and redaction using only Spark SQL functions, with no shuffle.

For each PII type, a regular expression finds non-overlapping candidate spans from left to right. A validator
such as Luhn or mod-97 accepts or rejects each candidate, and nearby context words raise or lower its score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array

from connsift.functions.expressions import quoted, unique_column_name
from connsift.functions.expressions import text as literal
from connsift.llm.spans import let, replace_spans, prefix_scan

MIN_SCORE = 0.5
# Context window before and after a span, in code points, and the score adjustments for context words.
CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = -0.2
# Words suggesting that a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "isbn",
    "serial",
    "sku",
    "order",
    "invoice",
    "sample",
)


def _digits(match: str) -> str:
    return f"regexp_replace({match}, '[^0-9]', '')"


def _passes_luhn(match: str) -> str:
    digit = "int(substr(_digits, -_place, 1))"
    weighted_digit = (
        f"IF(_place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    )
    checksum = f"aggregate(sequence(1, length(_digits)), 0, (_check, _place) -> _check + {weighted_digit})"
    has_card_length = "length(_digits) >= 13 AND length(_digits) <= 19"
    return let(
        "_digits", _digits(match), f"IF({has_card_length}, {checksum} % 10 = 0, false)"
    )


def _passes_mod_97(match: str) -> str:
    rotated = f"replace(concat(substr({match}, 5), left({match}, 4)), ' ')"
    step = "(_check * IF(_sign < 'A', 10, 100) + int(conv(_sign, 36, 10))) % 97"
    return f"length({rotated}) >= 15 AND aggregate(split({rotated}, ''), 0, (_check, _sign) -> {step}) = 1"


def _has_valid_octets(match: str) -> str:
    return f"forall(split({match}, '[.]'), _part -> double(_part) <= 255)"


def _has_valid_phone_length(match: str) -> str:
    return let("_count", f"length({_digits(match)})", "_count >= 9 AND _count <= 15")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``confirm`` builds a SQL predicate that validates a match, and ``cues`` are context words that boost its
    score. ``needs`` is a cheaper prefilter pattern; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    confirm: Callable[[str], str] | None = None
    needs: str = "[0-9]"


_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# These score high enough to be reported in any context. The lookbehinds and possessive quantifiers do not
# affect what matches; they prevent quadratic runtime and stack overflows on long runs of letters or digits.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "write", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "client"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "visa", "mastercard", "amex", "credit"),
        _passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        _has_valid_phone_length,
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        _passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "credential",
        r"(?i)\b(?:password|passwd|secret|api[_-]?key|token) ?[=:] ?(?=\S{0,63}[0-9])\S{8,}+",
        0.6,
        ("login", "user", "username", "account", "auth"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans``: the ``start``, ``end``, ``kind`` and ``score`` of each validated span.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are ordered by recognizer,
    then by start; spans of different kinds may overlap. Null and empty texts have no spans.

    Texts are never truncated, and ``min_score`` is inclusive. Duplicate rows are preserved, empty input
    yields empty output, and an existing ``pii_spans`` column is overwritten.
    """
    return docs.withColumn(
        "pii_spans", expr(_detect_spans(quoted(text), recognizers, min_score))
    )


def redact(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    length: str | None = None,
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first span, ordered by start and then end. No
    columns are added or removed, and texts without spans, including nulls, are unchanged. If ``docs`` has
    the column named by ``length``, it is updated to the code point count of each redacted text.
    """
    spans_col = unique_column_name("spans", docs.columns)
    spans_df = docs.withColumn(
        spans_col, sort_array(expr(_detect_spans(quoted(text), recognizers, min_score)))
    )
    redacted_sql = replace_spans(
        quoted(text), spans_col, lambda span: f"concat('[', upper({span}.kind), ']')"
    )
    redacted_df = spans_df.withColumn(text, expr(redacted_sql))
    if length in docs.columns:
        length_sql = (
            f"IF(size({spans_col}) = 0, {quoted(length)}, length({quoted(text)}))"
        )
        redacted_df = redacted_df.withColumn(length, expr(length_sql))
    return redacted_df.drop(spans_col)


def _detect_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> str:
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))
    prefilter_checks = ", ".join(
        f"_text RLIKE {literal(pattern)}" for pattern in prefilters
    )
    span_arrays = ", ".join(
        f"IF(_present[{prefilters.index(recognizer.needs)}], {_spans(recognizer)}, array())"
        for recognizer in recognizers
    )
    filtered_spans = (
        f"filter(concat({span_arrays}), _found -> _found.score >= {min_score}D)"
    )
    return let(
        "_text",
        f"coalesce(string({text}), '')",
        let("_present", f"array({prefilter_checks})", filtered_spans),
    )


def _spans(recognizer: Recognizer) -> str:
    """Build SQL that returns one span per match in ``_text``, with null for matches that fail validation.

    Spark returns the matched strings but not their offsets. Splitting on the same pattern gives the gaps
    between matches: cumulative gap and match lengths give the offsets, and the gap edges give the context.
    """
    pattern = literal(recognizer.pattern)
    offset_deltas = (
        "transform(_matches, (_match, _no) -> length(_gaps[_no]) + length(_match))"
    )
    context = f"concat(right(_gaps[_no], {CONTEXT_BEFORE}), ' ', left(_gaps[_no + 1], {CONTEXT_AFTER}))"
    boost = _context_adjustment(context, recognizer.cues, CONTEXT_BOOST)
    penalty = _context_adjustment(context, NEGATIVE_CONTEXT_WORDS, CONTEXT_PENALTY)
    span = f"""named_struct(
        'start', _ends[_no + 1] - length(_match), 'end', _ends[_no + 1], 'kind', {literal(recognizer.kind)},
        'score', round(least(1D, {recognizer.score}D + {boost} + {penalty}), 6))"""
    is_valid = recognizer.confirm("_match") if recognizer.confirm else "true"
    spans = f"transform(_matches, (_match, _no) -> IF({is_valid}, {span}, NULL))"
    spans_with_offsets = let(
        "_gaps",
        f"split(_text, {pattern})",
        let("_ends", prefix_scan(offset_deltas, "{} + {}".format), spans),
    )
    matches = f"regexp_extract_all(_text, {pattern}, 0)"
    return let(
        "_matches", matches, f"IF(size(_matches) = 0, array(), {spans_with_offsets})"
    )


def _context_adjustment(context: str, words: Sequence[str], delta: float) -> str:
    words_pattern = literal(rf"(?iU)\b(?:{'|'.join(words)})\b")
    return f"IF({context} RLIKE {words_pattern}, {delta}D, 0D)" if words else "0D"
