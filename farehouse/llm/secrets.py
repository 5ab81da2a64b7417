"""Credential detection and redaction, using only Spark SQL functions.

A usable credential has several components: an identifier, a secret and an endpoint. Strong patterns identify a
component on their own. Weak patterns, such as a user name or forty Base64 characters, are common in harmless text, so
they are reported only when a complementary component appears nearby in the same scope.

Text is scanned within its input partition, and only match offsets are shuffled. Null or empty text has no spans.
Duplicate rows and duplicate or null ids are allowed: each row gets the spans of its own text. Empty input produces
empty output.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import zero_if_null
from farehouse.llm.frames import broadcast_if_small, let, unique_column_name
from farehouse.llm.words import text_or_empty
from farehouse.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SPAN_SCHEMA = "struct<kind: string, start: bigint, end: bigint>"


@dataclass(frozen=True)
class Detector:
    """Detects leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    A span covers the full match, which must not be empty. A ``weak`` match is reported only with a complementary match.
    ``clues`` is a cheap substring prefilter: if given, the regex runs only on text that contains at least one of them.
    """

    kind: str
    role: str | None
    pattern: str
    weak: bool = False
    group: int = 0
    min_length: int = 1
    clues: Sequence[str] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_BASE64 = "[A-Za-z0-9+/]"

# Credential components that can be detected without surrounding context.
BASE_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    Detector("hex", SECRET, r"[0-9a-f]{32,}"),
)

DETECTORS = (
    *BASE_DETECTORS,
    # The user and password in a connection URL. The URL itself supplies the endpoint.
    Detector(
        "login",
        SECRET,
        r"""(?<=://)[\w.%+~-]*+:[^\s/?#@"<>,]++(?=@[\w\[])""",
        clues=("://",),
    ),
    Detector(
        "key",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{40}})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z]*+[0-9+/])"
        rf"{_BASE64}++={{0,2}}",
        weak=True,
    ),
    Detector(
        "password",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        weak=True,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
        weak=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}+://(?:[^\s/@]++@)?|(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}(?!\w++://))"
        r"[a-z0-9][a-z0-9.-]*(?<![.-])(?::[0-9]{1,5})?",
        weak=True,
    ),
)

# A scope ends at a blank line or a config file section header.
SCOPE_BREAK = Detector(
    "scope", None, r"\n[\x20\t\r]*+(?=\n|\[[\w .-]++\][\x20\t\r]*+\n)"
)


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add an array of spans with ``kind``, ``start`` and exclusive ``end``, using zero-based code point offsets.

    A weak match is reported only if a non-overlapping complementary match is in the same scope and within ``reach``
    characters. Secrets complement identifiers and endpoints, and vice versa. Spans are sorted by start offset, then by
    detector order.
    """
    matches = _find_reportable_matches(docs, detectors, reach, id_col, text_col)
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "place", "kind", "end"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(span["kind"], span["start"], span["end"]).cast(
            SPAN_SCHEMA
        ),
    )
    joined_df, findings_col = _join_findings(
        docs, matches.groupBy("document").agg(spans.alias("found")), id_col, text_col
    )
    return joined_df.withColumn(spans_col, F.coalesce(findings_col, F.array())).drop(
        findings_col
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each span reported by :func:`scan_secrets` with ``placeholder``, merging overlapping or adjacent spans.

    Text without spans, including null text, is unchanged.
    """
    matches = _find_reportable_matches(docs, detectors, reach, id_col, text_col)
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = matches.withColumn(
        "covered_to", F.max("byte_end").over(preceding_window)
    )
    has_gap_before = F.isnull("covered_to") | (
        F.col("byte_start") > F.col("covered_to")
    )
    gap = F.struct(
        zero_if_null("covered_to").alias("first"), F.col("byte_start").alias("last")
    )
    retained_ranges = F.struct(
        F.sort_array(F.collect_list(F.when(has_gap_before, gap))).alias("gaps"),
        F.max("byte_end").alias("rest"),
    )
    joined_df, findings_col = _join_findings(
        docs,
        coverage_df.groupBy("document").agg(retained_ranges.alias("found")),
        id_col,
        text_col,
    )

    # Slice by byte offset: seeking takes constant time per span, whereas slicing a string scans from its start.
    def redact(text_bytes: Column) -> Column:
        last_gap = F.struct(
            F.col(findings_col)["rest"].alias("first"),
            F.length(text_bytes).cast("long").alias("last"),
        )

        def extract_gap_text(gap: Column) -> Column:
            return text_bytes.substr(
                (gap["first"] + 1).cast("int"), (gap["last"] - gap["first"]).cast("int")
            ).cast("string")

        return F.array_join(
            F.transform(
                F.array_append(F.col(findings_col)["gaps"], last_gap), extract_gap_text
            ),
            placeholder,
        )

    redacted_text = F.when(F.isnull(findings_col), F.col(text_col)).otherwise(
        let(text_or_empty(text_col).cast("binary"), redact)
    )
    return joined_df.withColumn(text_col, redacted_text).drop(findings_col)


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite join key that distinguishes documents by both id and text."""
    return F.struct(F.xxhash64(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def _join_findings(
    docs: DataFrame, findings: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Left-join findings to documents (null if there are none). Return the result and the findings column name."""
    key_col = unique_column_name(docs, "document")
    findings_col = unique_column_name(docs, "found")
    lookup_df = broadcast_if_small(materialize(findings).toDF(key_col, findings_col))
    return (
        docs.withColumn(key_col, _document_key(id_col, text_col))
        .join(lookup_df, key_col, "left")
        .drop(key_col),
        findings_col,
    )


def _extract_matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return the lengths of each match and its preceding gap, and whether its capture group meets ``min_length``."""

    def measure_matches(matches: Column) -> Column:
        groups = (
            F.regexp_extract_all(text, F.lit(detector.pattern), detector.group)
            if detector.group
            else matches
        )
        gaps = F.split(text, detector.pattern)
        segments = F.arrays_zip(
            matches.alias("match"), gaps.alias("gap"), groups.alias("group")
        )

        def measure_segment(segment: Column, match_index: Column) -> Column:
            return F.struct(
                F.lit(detector_index).alias("place"),
                match_index.alias("number"),
                (F.length(segment["group"]) >= detector.min_length).alias("passes"),
                *(
                    F.length(segment[name]).alias(f"{name}_chars")
                    for name in ("match", "gap")
                ),
                *(
                    F.octet_length(segment[name]).alias(f"{name}_bytes")
                    for name in ("match", "gap")
                ),
            )

        return F.when(
            F.size(matches) > 0,
            F.transform(F.slice(segments, 1, F.size(matches)), measure_segment),
        )

    may_match = reduce(
        or_, map(text.contains, detector.clues), F.lit(not detector.clues)
    )
    return F.coalesce(
        F.when(
            may_match,
            let(
                F.regexp_extract_all(text, F.lit(detector.pattern), 0), measure_matches
            ),
        ),
        F.array(),
    )


def _locate_matches(
    docs: DataFrame, detectors: Sequence[Detector], id_col: str, text_col: str
) -> DataFrame:
    """Return each valid match with its detector, scope and offsets (running sums of gap and match lengths)."""
    # Run secret and strong detectors first. Most texts match none of them and can skip the remaining detectors.
    all_detectors = [*detectors, SCOPE_BREAK]
    primary_indices = [
        i
        for i, detector in enumerate(detectors)
        if detector.role == SECRET or not detector.weak
    ]

    def extract_all_matches(text: Column) -> Column:
        def run_detectors(indices: Iterable[int]) -> list[Column]:
            return [_extract_matches(text, all_detectors[i], i) for i in indices]

        def add_secondary_matches(primary_matches: Column) -> Column:
            secondary_matches = run_detectors(
                i for i in range(len(all_detectors)) if i not in primary_indices
            )
            return F.when(
                F.size(primary_matches) > 0,
                F.concat(primary_matches, *secondary_matches),
            )

        return let(F.concat(*run_detectors(primary_indices)), add_secondary_matches)

    # Use inline_outer so Spark does not infer a non-empty filter, which would run the regexes twice per text.
    matches = F.inline_outer(let(text_or_empty(text_col), extract_all_matches))
    lengths_df = (
        docs.select(_document_key(id_col, text_col).alias("document"), matches)
        .filter(F.isnotnull("place"))
        .distinct()
    )

    running_window = (
        Window.partitionBy("document", "place")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end, byte_end = (
        F.sum(F.col(f"gap_{unit}") + F.col(f"match_{unit}")).over(running_window)
        for unit in ("chars", "bytes")
    )
    end_offsets_df = (
        lengths_df.repartition("document")
        .withColumns({"end": end, "byte_end": byte_end})
        .filter("passes")
    )
    spans_df = end_offsets_df.selectExpr(
        "document",
        "place",
        "end - match_chars AS start",
        "end",
        "byte_end - match_bytes AS byte_start",
        "byte_end",
    )

    is_scope_break = F.col("place") == len(detectors)
    scoped_df = spans_df.withColumn(
        "scope",
        F.count_if(is_scope_break).over(
            Window.partitionBy("document").orderBy("start")
        ),
    )
    detector_columns = (
        F.get(
            F.array(*(F.lit(getattr(detector, name)) for detector in detectors)),
            "place",
        ).alias(name)
        for name in ("kind", "role", "weak")
    )
    return scoped_df.filter(~is_scope_break).select("*", *detector_columns)


def _find_reportable_matches(
    docs: DataFrame,
    detectors: Sequence[Detector],
    reach: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return all strong matches, plus the weak matches for which an interval join finds a complementary match.

    The join key includes an offset bin slightly wider than ``reach``, so each match is compared only with nearby
    matches, regardless of how many the text contains.
    """
    matches = materialize(_locate_matches(docs, detectors, id_col, text_col))

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            F.floor(offset / (reach + 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        return F.explode(F.sequence(first_bin, last_bin)).alias("cell")

    weak_matches = matches.filter("weak").select("*", explode_bins(reach))
    candidates = matches.select(
        "document",
        "scope",
        explode_bins(0),
        F.struct("role", "start", "end").alias("other"),
    )
    distance = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    confirmed_matches = weak_matches.join(
        candidates, ["document", "scope", "cell"]
    ).filter(is_complementary & distance.between(0, reach))
    return matches.filter(~F.col("weak")).union(
        confirmed_matches.select(*matches.columns).distinct()
    )
