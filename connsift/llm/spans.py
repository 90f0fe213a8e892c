"""SQL expression builders for text spans that scale to texts with very many spans."""

from collections.abc import Callable

_BLOCK_SIZE = 64


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: Callable[[str, str], str]) -> str:
    """Build a prefix scan of an int array: element i aggregates the first i values, and element 0 is 0.

    Appending to an array copies it, so only one subtotal is appended per block of values.
    """

    def fold_block(initial: str, block: str, count: str) -> str:
        block_slice = f"slice(_all, int({block}) * {_BLOCK_SIZE} + 1, {count})"
        return f"aggregate({block_slice}, {initial}, (_sum, _next) -> {combine('_sum', '_next')})"

    subtotals = f"""aggregate(sequence(0, int(size(_all) div {_BLOCK_SIZE})), array(0),
        (_done, _block) -> array_append(_done, {fold_block("_done[_block]", "_block", str(_BLOCK_SIZE))}))"""
    element = fold_block(
        f"_subtotals[_at div {_BLOCK_SIZE}]",
        f"_at div {_BLOCK_SIZE}",
        f"_at % {_BLOCK_SIZE}",
    )
    elements = f"transform(sequence(0, size(_all)), _at -> {element})"
    return let("_all", values, let("_subtotals", subtotals, elements))


def covered_length(spans: str, start_field: str, end_field: str) -> str:
    """Return SQL for the length of the union of the spans, which must be sorted by ``start_field``."""
    increments = f"transform({spans}, (_span, _no) -> _reach[_no + 1] - greatest(_span.{start_field}, _reach[_no]))"
    return let(
        "_reach",
        _reach(spans, end_field),
        f"aggregate({increments}, 0L, (_total, _more) -> _total + _more)",
    )


def replace_spans(text: str, spans: str, replacement: Callable[[str], str]) -> str:
    """Return SQL that replaces each span with ``replacement(span)``, merging overlapping spans into the first.

    Spans must be sorted by ``start`` and use 0-based code point offsets with an exclusive ``end``.
    """

    def substring(start: str, end: str) -> str:
        return f"array_join(slice(_characters, {start} + 1, {end} - {start}), '')"

    segment = (
        f"concat({substring('_reach[_no]', '_span.start')}, {replacement('_span')})"
    )
    segments = f"transform({spans}, (_span, _no) -> IF(_span.start < _reach[_no], '', {segment}))"
    joined = f"concat(array_join({segments}, ''), {substring('element_at(_reach, -1)', 'size(_characters)')})"
    replaced = let(
        "_characters", f"split({text}, '')", let("_reach", _reach(spans, "end"), joined)
    )
    return f"IF(size({spans}) = 0, {text}, {replaced})"


def _reach(spans: str, end_field: str) -> str:
    return prefix_scan(f"{spans}.{end_field}", "greatest({}, {})".format)
