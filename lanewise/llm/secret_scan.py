"""Finding and redacting secrets, with built-in functions alone.

Three patterns find the secrets that announce themselves. Keys of no known form are found by testing
every long token for randomness. A large corpus has billions of those, so a fixed cut-off would flag
many ordinary ones. The cut-offs are set instead by the Benjamini-Hochberg procedure over the whole
corpus, for each encoding and range of lengths apart: a short token needs to stand out from all the
words of its length, without making long keys harder to find.
"""

import codecs
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lanewise.llm.columns import (
    bind_once,
    null_to_empty,
    prefix_sums,
    with_struct_fields,
)
from lanewise.llm.randomness import run_randomness_tests

# Spans that start together are listed in this order. All but the last are found by pattern.
SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
ASSIGNMENT_PATTERN = ASSIGNMENT_PREFIX_PATTERN + r"([A-Za-z0-9+/_.=-]+)"
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = r"[0-9a-f]{32,}"

# Evidence is counted in steps of a twentieth, up to a score that no corpus reaches by chance.
BINS_PER_Z_UNIT = 20
MAX_Z_SCORE = 8


@dataclass(frozen=True)
class ScanParams:
    """How readily a token counts as a random key.

    Attributes:
        min_chars: The shortest token that is tested.
        significance: The chance with which each test of the battery rejects a random token.
        false_discovery_rate: The expected share of written tokens among those reported as random.
    """

    min_chars: int = 20
    significance: float = 0.001
    false_discovery_rate: float = 0.01


def with_secrets(docs: DataFrame, params: ScanParams = ScanParams()) -> DataFrame:
    """Add ``secrets``, the spans ``(kind, start, end, value_start)`` found in each whole ``text``.

    Positions are code points from 0, the end excluded, and spans are sorted by start and kind. An
    ``assign`` span includes the name assigned to; the secret itself begins at ``value_start``.
    Spans of different kinds may overlap, but a ``random`` span never just repeats another's value.

    A null or empty text has no spans, repeated rows stay repeated, and a column named ``secrets``
    is replaced. The corpus is read twice, and only each task's distinct long tokens are shuffled.
    """
    spans = _find_secret_spans(
        null_to_empty("text"), compute_fdr_cutoffs(docs, params), params
    )
    return with_struct_fields(docs, struct(spans.alias("secrets")))


def redact_secrets(
    docs: DataFrame, params: ScanParams = ScanParams(), placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace the value of every secret in ``text``. Nulls and other columns stay as they are."""
    spans = _find_secret_spans(
        null_to_empty("text"), compute_fdr_cutoffs(docs, params), params
    )

    def redact(found: Column) -> Column:
        return when(size(found) > 0, _redact_spans(col("text"), found, placeholder))

    return docs.withColumn("text", coalesce(bind_once(spans, redact), "text"))


def compute_fdr_cutoffs(
    docs: DataFrame, params: ScanParams = ScanParams()
) -> dict[str, int]:
    """The least step of evidence that is a discovery, for each stratum that has one.

    Each distinct token is one test, so copies of a text do not move the cut-offs for the others.
    """
    tokens = regexp_extract_all("text", lit(_token_pattern(params)), 0)
    tests = (
        docs.select(explode(tokens).alias("value"), lit(0).alias("start"))
        .select(inline(_token_candidates(struct("start", "value"), params)))
        .select("value")
        .distinct()
        .select(inline(array(_score_token(col("value"), params))))
    )
    histograms = defaultdict(dict)
    for stratum, step, count in tests.groupBy("stratum", "step").count().collect():
        histograms[stratum][step] = count
    rate = params.false_discovery_rate
    cutoffs = {
        name: benjamini_hochberg(counts, rate) for name, counts in histograms.items()
    }
    return {stratum: step for stratum, step in cutoffs.items() if step is not None}


def benjamini_hochberg(counts: Mapping[int, int], rate: float) -> int | None:
    """The least step whose p-value is at most ``rate`` times the share of tokens that reach it."""
    total = sum(counts.values())
    reached = 0
    cutoff = None
    for step in sorted(counts, reverse=True):
        reached += counts[step]
        if (
            step > 0
            and NormalDist().cdf(-step / BINS_PER_Z_UNIT) <= rate * reached / total
        ):
            cutoff = step
    return cutoff


def _find_secret_spans(
    text: Column, cutoffs: Mapping[str, int], params: ScanParams
) -> Column:
    def assignment(match: Column) -> Column:
        return _span_struct(
            "assign", match, regexp_extract(match["value"], ASSIGNMENT_PATTERN, 1)
        )

    def is_long(span: Column) -> Column:
        return span["end"] - span["value_start"] >= MIN_ASSIGNED_CHARS

    by_pattern = concat(
        F.filter(
            transform(_find_matches(text, ASSIGNMENT_PATTERN), assignment), is_long
        ),
        transform(
            _find_matches(text, ACCESS_KEY_PATTERN),
            lambda match: _span_struct("access", match),
        ),
        transform(
            _find_matches(text, HEX_KEY_PATTERN),
            lambda match: _span_struct("hex", match),
        ),
    )
    random = transform(
        _find_random_tokens(text, cutoffs, params),
        lambda match: _span_struct("random", match),
    )
    spans = sort_array(_deduplicate_spans(concat(by_pattern, random)))
    return transform(
        spans,
        lambda span: struct(
            lit(list(SECRET_KINDS))[span["kind"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "value_start")),
        ),
    )


def _span_struct(kind: str, match: Column, secret: Column | None = None) -> Column:
    """A match that ends with the secret, in the field order by which spans are sorted."""
    end = match["start"] + length(match["value"])
    return struct(
        match["start"].alias("start"),
        lit(SECRET_KINDS.index(kind)).alias("kind"),
        end.alias("end"),
        (match["start"] if secret is None else end - length(secret)).alias(
            "value_start"
        ),
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Drop the random spans whose value a pattern found too. Sorted by value, they follow it."""

    def keyed(span: Column) -> Column:
        value = array(span["value_start"], span["end"])
        return struct(
            value.alias("value"), span["kind"].alias("kind"), span.alias("span")
        )

    def sift(ordered: Column) -> Column:
        def is_new(entry: Column, at: Column) -> Column:
            is_echo = entry["value"].eqNullSafe(get(ordered, at - 1)["value"])
            return (entry["kind"] != SECRET_KINDS.index("random")) | ~is_echo

        return F.filter(ordered, is_new)["span"]

    return bind_once(sort_array(transform(spans, keyed)), sift)


def _find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as ``(start, value)``, placed by their gaps."""

    def place(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, prefix_sums(strides)).otherwise(array())
        return zip_with(
            values, ends, lambda value, end: _match_struct(end - length(value), value)
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), place)


def _match_struct(start: Column, value: Column) -> Column:
    return struct(start.alias("start"), value.alias("value"))


def _token_pattern(params: ScanParams, punctuation: str = "+/_-") -> str:
    return f"[A-Za-z0-9{punctuation}]{{{params.min_chars},}}"


def _token_candidates(token: Column, params: ScanParams) -> Column:
    """The token, then the long runs between its punctuation: a key may sit in a path or a name."""
    runs = _find_matches(token["value"], _token_pattern(params, punctuation=""))
    inner = F.filter(runs, lambda run: run["value"] != token["value"])
    placed = transform(
        inner, lambda run: _match_struct(token["start"] + run["start"], run["value"])
    )
    return concat(array(token), placed)


def _score_token(token: Column, params: ScanParams) -> Column:
    """The token's ``stratum`` and its ``step`` of evidence, which is 0 if it fails the battery."""
    limit = NormalDist().inv_cdf(1 - params.significance / 2)

    def grade(tests: Column) -> Column:
        worst = greatest(
            *(F.abs(tests[z]) for z in ("uniformity_z", "runs_z", "serial_z"))
        )
        evidence = least(greatest(tests["evidence"], lit(0)), lit(MAX_Z_SCORE))
        half_octave = floor(2 * log2(tests["length"])).cast("string")
        return struct(
            concat_ws("/", tests["encoding"], half_octave).alias("stratum"),
            when(worst <= limit, floor(evidence * BINS_PER_Z_UNIT))
            .otherwise(0)
            .alias("step"),
        )

    return bind_once(run_randomness_tests(token), grade)


def _find_random_tokens(
    text: Column, cutoffs: Mapping[str, int], params: ScanParams
) -> Column:
    """The tokens that are discoveries, or else the runs in them that are."""
    least_steps = map_from_arrays(
        lit(list(cutoffs)).cast("array<string>"),
        lit(list(cutoffs.values())).cast("array<int>"),
    )

    def is_discovery(reading: Column) -> Column:
        return bind_once(
            _score_token(reading["value"], params),
            lambda grade: grade["step"]
            >= try_element_at(least_steps, grade["stratum"]),
        )

    def discoveries(token: Column) -> Column:
        return bind_once(
            F.filter(_token_candidates(token, params), is_discovery),
            lambda found: when(get(found, 0) == token, array(token)).otherwise(found),
        )

    return flatten(transform(_find_matches(text, _token_pattern(params)), discoveries))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """The text with one placeholder for each run of values that overlap or touch.

    With starts and ends sorted apart, the text from one end to the next start is kept if that is a
    step forward. It is cut from UTF-32, where a position is found without scanning.
    """
    kept_from = concat(array(lit(0)), sort_array(spans["end"]))
    kept_to = concat(sort_array(spans["value_start"]), array(length(text)))
    gaps = F.filter(
        zip_with(kept_from, kept_to, lambda start, end: array(start, end - start)),
        lambda gap, at: (gap[1] > 0) | (at == 0) | (at == size(spans)),
    )
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def cut(wide: Column, gap: Column) -> Column:
        piece = substr(wide, 4 * gap[0] + 1, 4 * gap[1])
        return decode(concat(byte_order_mark, piece), "UTF-32")

    kept = bind_once(
        encode(text, "UTF-32"), lambda wide: transform(gaps, lambda gap: cut(wide, gap))
    )
    return array_join(kept, placeholder)
