"""Detect and redact credentials, using only Spark SQL.

High-confidence patterns are reported on their own. Others, such as a username, a host or a random-looking
string, are too common for that. These low-confidence matches are reported only when a secret co-occurs
with an identifier or an endpoint anywhere in the same paragraph or section.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from adgauge.sources.files import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"
REDACTED = "[REDACTED]"
# Decoding strips one leading BOM, so this is prepended to preserve any BOM in the text itself.
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

# Regex fragments for a key-value separator and for a host with an optional port.
ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
HOST_PATTERN = r"[A-Za-z0-9.-]++(?::[0-9]+)?+"
ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"


class DetectionRule(NamedTuple):
    """A rule that assigns ``role`` to the leftmost non-overlapping matches of ``pattern`` that pass ``accepts``."""

    kind: str
    role: str
    pattern: str
    certain: bool = False
    accepts: Callable[[Column], Column] = isnotnull


DETECTION_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        ASSIGNMENT_PATTERN,
        True,
        lambda match: length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    DetectionRule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", True),
    DetectionRule("hex", SECRET, "[0-9a-f]{24,}", True),
    DetectionRule(
        "password",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret){ASSIGNMENT_OPERATOR_PATTERN}[^\s"';,]{{3,}}""",
    ),
    DetectionRule(
        "url_password", SECRET, r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]++(?=@)"
    ),
    DetectionRule(
        "key",
        SECRET,
        "[A-Za-z0-9+/_-]{32,}={0,2}",
        accepts=lambda match: match.rlike("[a-z]")
        & match.rlike("[A-Z]")
        & match.rlike("[0-9]"),
    ),
    DetectionRule(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:user|client|account|key)_?id){ASSIGNMENT_OPERATOR_PATTERN}[\w.@+-]+",
    ),
    DetectionRule("url_user", IDENTIFIER, r"(?<=://)[^\s/:@]++(?=:[^\s/@]++@)"),
    DetectionRule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){ASSIGNMENT_OPERATOR_PATTERN}{HOST_PATTERN}(?!://)",
    ),
    DetectionRule(
        "url_host",
        ENDPOINT,
        rf"(?<=[/@])(?<=://|://[^\s/@]{{1,256}}@){HOST_PATTERN}(?![^\s/@]*+@)",
    ),
    DetectionRule("scope_end", SCOPE_END, r"\n[ \t\r]*+\n|\n\[[^\]\n]*+\]"),
)
# Every secret and high-confidence match satisfies this, but few texts do. The lookbehind checks each word only once.
PREFILTER_PATTERN = "[:=]|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20}"
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in DETECTION_RULES if rule.certain)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (``kind``, ``start``, ``end``) for every row.

    Spans are sorted by start, then in ``DETECTION_RULES`` order. Offsets are zero-based code points, and
    the end is exclusive. Spans of different kinds may overlap or coincide. Matches in the same paragraph
    or section are paired regardless of distance. Null or empty texts have no spans, and long texts are
    scanned in full. Duplicate rows and null ids each get their own result, empty input returns no rows,
    and other columns are ignored.
    """
    return _scan_documents(docs.select(col("doc_id").cast("bigint"), "text")).select(
        "document.doc_id", "spans"
    )


def redact_secrets(docs: DataFrame, marker: str = REDACTED) -> DataFrame:
    """Replace each contiguous detected range of ``text`` with one ``marker``, preserving rows, columns and nulls."""
    text = col("document.text")
    spans = col("spans")
    redacted = when(
        size(spans) > 0, array_join(_text_outside_spans(text, spans), marker)
    ).otherwise(text)
    return (
        _scan_documents(docs)
        .select(col("document").withField("text", redacted).alias("clean"))
        .select("clean.*")
    )


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after ``spans``, in time linear in text length and span count.

    With starts and ends sorted independently, the text from the nth end to the next start is outside every
    span. Substrings are sliced from UTF-32, because seeking to an offset in UTF-8 needs a scan from the start.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0).alias("start")
    gap_ends = array_append(spans["start"], length(text)).alias("end")
    gaps = F.filter(
        arrays_zip(gap_starts, gap_ends), lambda gap: gap["start"] <= gap["end"]
    )

    def slice_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = utf32.substr(4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"]))
        return decode(concat(lit(BYTE_ORDER_MARK), gap_bytes), "UTF-32")

    # Bind the text to a lambda argument so it is encoded once rather than once per gap.
    return transform(
        array(encode(text, "UTF-32")),
        lambda utf32: transform(gaps, lambda gap: slice_gap(utf32, gap)),
    )[0]


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct with its ``spans``. Only candidate rows are materialized or shuffled."""
    rows = docs.select(struct("*").alias("document"))
    text = coalesce("document.text", lit(""))
    rule_checks = (
        text.rlike(rule.pattern)
        for rule in DETECTION_RULES
        if rule.certain or rule.role == SECRET
    )
    is_candidate = text.rlike(PREFILTER_PATTERN) & reduce(or_, rule_checks)
    candidates = materialize(
        rows.filter(is_candidate).withColumn("row", monotonically_increasing_id()),
        "suspects",
    )
    matches = materialize(_extract_matches(candidates, text), "parts")

    findings = matches.filter("certain").unionByName(_filter_paired_matches(matches))
    sorted_spans = sort_array(collect_list(struct("start", "rule", "kind", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    annotated = candidates.join(
        findings.groupBy("row").agg(spans.alias("spans")), "row", "left"
    ).drop("row")
    scanned = annotated.unionByName(
        rows.filter(~is_candidate), allowMissingColumns=True
    )
    return scanned.withColumn("spans", coalesce("spans", array()))


def _extract_matches(candidates: DataFrame, text: Column) -> DataFrame:
    """Return accepted matches with offsets and scopes. End offsets are a running sum of gap and match lengths."""

    def match_rule(rule_index: int, rule: DetectionRule) -> Column:
        def build_match(gap: Column, match: Column) -> Column:
            return struct(
                lit(rule_index).alias("rule"),
                *(
                    lit(getattr(rule, name)).alias(name)
                    for name in ("kind", "role", "certain")
                ),
                length(gap).alias("gap"),
                length(match).alias("size"),
                rule.accepts(match).alias("accepted"),
            )

        return zip_with(
            split(text, rule.pattern),
            regexp_extract_all(text, lit(rule.pattern), 0),
            build_match,
        )

    all_matches = concat(
        *(
            match_rule(rule_index, rule)
            for rule_index, rule in enumerate(DETECTION_RULES)
        )
    )
    end = (
        F.sum(col("gap") + col("size"))
        .over(Window.partitionBy("row", "rule").orderBy("number"))
        .cast("int")
    )
    scope = count_if(col("role") == SCOPE_END).over(
        Window.partitionBy("row").orderBy("start")
    )
    return (
        candidates.select("row", posexplode(all_matches).alias("number", "match"))
        .select("row", "number", "match.*")
        .filter(isnotnull("size"))
        .repartition("row")
        .withColumns({"end": end, "start": end - col("size")})
        .filter("accepted")
        .select(
            "row",
            scope.alias("scope"),
            "rule",
            "kind",
            "role",
            "certain",
            "start",
            "end",
        )
        .filter(col("role") != SCOPE_END)
    )


def _filter_paired_matches(matches: DataFrame) -> DataFrame:
    """Keep low-confidence matches that have a non-overlapping counterpart in the same scope.

    Matches contained in a high-confidence span are dropped. Comparing against the counterparts' earliest
    end and latest start avoids a self-join.
    """
    scope_window = Window.partitionBy("row", "scope")
    start = col("start")
    end = col("end")
    is_secret = col("role") == SECRET

    def has_disjoint_match(is_counterpart: Column) -> Column:
        first_end = F.min(when(is_counterpart, end))
        last_start = F.max(when(is_counterpart, start))
        return (first_end.over(scope_window) <= start) | (
            last_start.over(scope_window) >= end
        )

    is_paired = when(is_secret, has_disjoint_match(~is_secret)).otherwise(
        has_disjoint_match(is_secret)
    )
    covered_end = F.max(when(col("certain"), end).otherwise(0)).over(
        scope_window.orderBy("start")
    )
    return (
        matches.withColumn("linked", is_paired & (covered_end < end))
        .filter("linked")
        .drop("linked")
    )
