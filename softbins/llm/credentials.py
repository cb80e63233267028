"""Secret detection and redaction, including multi-part credentials.

Strong patterns are reported on their own. Weak patterns, such as short passwords, usernames and
hosts, are common in harmless text, so they are reported only if a complementary part occurs in the
same scope: a secret requires an identifier or endpoint, and vice versa. A scope ends at a blank
line or a ``[section]`` heading.

Only built-in Spark functions are used. Texts with no candidate secret or strong finding are never
shuffled, regardless of corpus size. For the rest, linking shuffles only offsets, once per distinct
text, and scales linearly with the number of matches, even when a single text contains many.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from softbins.llm.rows import ROW_COLUMN, pack_columns, text_or_empty, unpack
from softbins.operators.pinned import MaterializedTable, materialize, stage_as_parquet


class SecretPattern(NamedTuple):
    """A detection rule for one kind of credential part.

    Matches the prefix ``lead`` followed by ``value``. Values shorter than ``min_length`` are ignored.

    ``hint`` is a cheap prefilter regex that must match every text the full pattern matches. Only
    patterns with a hint select texts for scanning, so patterns that are only reported alongside
    another kind don't need one.
    """

    name: str
    role: Literal["secret", "identifier", "endpoint", "boundary", "extent"]
    is_strong: bool
    lead: str
    value: str
    min_length: int = 1
    hint: str | None = None

    @property
    def pattern(self) -> str:
        """The full regex, with the value as its only capture group."""
        return f"{self.lead}({self.value})"


def _run_prefilter_regex(char_class: str, length: int) -> str:
    """Build a prefilter regex for a run of ``length`` characters from ``char_class``.

    Any such run contains an aligned block of half its length, so only block starts need to be checked.
    """
    return rf"(?s)\A(?:.{{{length // 2}}})*?{char_class}{{{length // 2}}}"


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_BARE_KEY = (
    f"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))(?!.[a-z]{{39}}|[A-Z]{{40}}).{{40}}"
)
_NO_PLACEHOLDER = r"(?![\[<{$*%])"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_IP_ADDRESS = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{1,5})?(?!\.?[0-9])"
_SECRET_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_PASSWORD_NAMES = (
    "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|account|secret)_?key)"
)
_ACCOUNT_NAMES = "(?i:user(?:name|[ _]?id)?|uid|login|account(?:_?name|_?sid)?|(?:client|key|app)_?id)"
_QUOTED = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.)++(?={quote})" for quote in "\"'"
)
_PASSWORD = rf"""{_NO_PLACEHOLDER}(?:{_QUOTED}|[^\s"',;&]+)"""

# This order breaks ties between findings with the same start offset.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        True,
        _SECRET_NAMES + _ASSIGNMENT,
        "[A-Za-z0-9+/_.=-]+",
        12,
        "[:=]",
    ),
    SecretPattern("access", "identifier", True, "", "AKIA[A-Z0-9]{14,}", hint="AKIA"),
    SecretPattern(
        "hex",
        "secret",
        True,
        "",
        "[0-9a-f]{16,}",
        hint=_run_prefilter_regex("[0-9a-f]", 16),
    ),
    SecretPattern(
        "password", "secret", False, _PASSWORD_NAMES + _ASSIGNMENT, _PASSWORD, 4, "[:=]"
    ),
    SecretPattern(
        "url_password",
        "secret",
        False,
        r"(?<=://)[^\s:/@]*:",
        _NO_PLACEHOLDER + r"[^\s/@]++(?=@)",
        hint="[:=]",
    ),
    SecretPattern(
        "bare_key",
        "secret",
        False,
        "",
        _BARE_KEY,
        hint=_run_prefilter_regex(_BASE64, 40),
    ),
    SecretPattern(
        "account",
        "identifier",
        False,
        _ACCOUNT_NAMES + _ASSIGNMENT,
        "[A-Za-z0-9_.@-]+",
        2,
    ),
    SecretPattern(
        "url", "endpoint", False, r"\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]++@)?", _HOST
    ),
    SecretPattern(
        "host",
        "endpoint",
        False,
        f"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z]+://)",
        _HOST,
    ),
    SecretPattern("ip_address", "endpoint", False, "(?<![0-9.])", _IP_ADDRESS),
    SecretPattern(
        "boundary", "boundary", False, "", r"\n[\t\r\x20]*(?:\n|\[[\w .-]+\])"
    ),
)
# Matches the full value assigned to a secret key. Never reported, but redacted if it contains a finding.
# An unquoted value ends before the next assignment, which may have its own quotes.
_EXTENT_PATTERN = SecretPattern(
    "extent",
    "extent",
    False,
    _PASSWORD_NAMES + _ASSIGNMENT,
    rf"{_QUOTED}|(?:(?!{_PASSWORD_NAMES}{_ASSIGNMENT})\S)++",
)
_REDACTION_PATTERNS = (*SECRET_PATTERNS, _EXTENT_PATTERN)


def find_secrets(
    docs: DataFrame, text: str = "text", reach: int | None = None
) -> DataFrame:
    """Add a ``secrets`` array of ``start, end, kind, role, linked_to, match_start``, sorted by start.

    Each span covers the value, not its key. Offsets are in code points and end-exclusive. Matches of
    the same kind are leftmost and non-overlapping; different kinds may overlap. ``linked_to`` is the
    start of the nearest complementary part in the scope, or null for a strong finding. ``reach`` is
    the maximum linking distance in code points, unlimited by default. ``match_start`` is the start
    of the full match, which includes the key for an assignment.

    All rows are preserved, including duplicates. Null or empty text produces an empty array. Only
    the text column is read, and an existing ``secrets`` column is replaced.
    """
    span = struct(
        "start",
        "end",
        _pattern_attribute("name").alias("kind"),
        "role",
        "linked_to",
        "match_start",
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "kind", span.alias("span")))
    )["span"]
    candidate_docs = _prefilter_documents(docs, text)
    findings = materialize(
        _detect_findings(candidate_docs, text, reach, SECRET_PATTERNS)
        .groupBy("digest")
        .agg(sorted_spans.alias("secrets"))
    )
    return unpack(
        _join_findings(findings, docs, candidate_docs, text),
        secrets=coalesce("secrets", array()),
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    reach: int | None = None,
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each detected secret and identifier with ``mask``, merging overlapping spans.

    Assigned secrets are redacted in full: up to the closing quote, or otherwise the next whitespace.

    All rows are preserved. Endpoints and rows without findings, including null texts, are unchanged.
    If ``length`` names a column, it is updated to the new length in code points for redacted rows.
    Other columns are unchanged.
    """
    span_window = Window.partitionBy("digest").orderBy("start_byte", "end_byte")
    prev_max_end = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_docs = _prefilter_documents(docs, text)
    # Slice the retained segments by byte offset, since seeking to a code point requires a linear scan.
    retained_ranges = materialize(
        _detect_findings(candidate_docs, text, reach, _REDACTION_PATTERNS)
        .filter("role != 'endpoint'")
        .withColumn("follows_gap", prev_max_end < col("start_byte"))
        .withColumn("island", count_if("follows_gap").over(span_window))
        .groupBy("digest", "island")
        .agg(
            *map(
                expr,
                (
                    "min(start_byte) AS stop",
                    "max(end_byte) AS resume",
                    "any(role != 'extent') AS is_found",
                ),
            )
        )
        .filter("is_found")
        .withColumn(
            "begin",
            expr("lag(resume, 1, 0) OVER (PARTITION BY digest ORDER BY island)"),
        )
        .groupBy("digest")
        .agg(
            expr("sort_array(collect_list(struct(begin, stop))) AS kept"),
            F.max("resume").alias("tail"),
        )
    )

    def apply_mask(content: Column) -> Column:
        segments = transform(
            "kept",
            lambda span: substr(
                content, span["begin"] + 1, span["stop"] - span["begin"]
            ),
        )
        return array_join(
            array_append(segments, substr(content, col("tail") + 1)).cast(
                "array<string>"
            ),
            mask,
        )

    redacted = when(
        isnotnull("kept"),
        transform(array(col(ROW_COLUMN)[text].cast("binary")), apply_mask)[0],
    )
    redacted_docs = _join_findings(
        retained_ranges, docs, candidate_docs, text
    ).withColumn("redacted", redacted)
    updates = {text: col("redacted")} | (
        {length: F.length("redacted")} if length else {}
    )
    return unpack(
        redacted_docs,
        **{
            name: coalesce(value, col(ROW_COLUMN)[name])
            for name, value in updates.items()
        },
    )


def _digest(text: str) -> Column:
    return unhex(sha2(text_or_empty(text), 256))


def _may_contain_secret(text: str) -> Column:
    body = text_or_empty(text)

    def matches_hint_and_pattern(hint: str) -> Column:
        return body.rlike(hint) & reduce(
            or_,
            (body.rlike(rule.pattern) for rule in SECRET_PATTERNS if rule.hint == hint),
        )

    return reduce(
        or_,
        map(
            matches_hint_and_pattern,
            dict.fromkeys(rule.hint for rule in SECRET_PATTERNS if rule.hint),
        ),
    )


def _prefilter_documents(docs: DataFrame, text: str) -> DataFrame:
    """Stage the documents that may contain a secret as packed rows with their text's ``digest``."""
    return stage_as_parquet(
        pack_columns(docs.filter(_may_contain_secret(text)), digest=_digest(text))
    )


def _join_findings(
    findings: MaterializedTable, docs: DataFrame, candidate_docs: DataFrame, text: str
) -> DataFrame:
    """Left join findings onto all packed rows by digest. If a shuffle is needed, only candidates are shuffled."""
    if findings.is_small:
        return findings.attach(
            pack_columns(docs, digest=_digest(text)), ["digest"], "left"
        )
    clean_docs = pack_columns(docs.filter(~_may_contain_secret(text)))
    return findings.attach(candidate_docs, ["digest"], "left").unionByName(
        clean_docs, allowMissingColumns=True
    )


def _pattern_attribute(field: str) -> Column:
    return array(*(lit(getattr(rule, field)) for rule in _REDACTION_PATTERNS))[
        col("kind")
    ]


def _extract_candidates(
    candidate_docs: DataFrame, text: str, rules: Sequence[SecretPattern]
) -> DataFrame:
    """Extract the candidate matches in each distinct text, with their offsets and scope number.

    Spark's regex extraction returns no offsets, so they are computed as a running sum of match
    lengths and the gaps between matches.
    """
    body = col("body")

    def extract_matches(rule: SecretPattern) -> Column:
        matches = (
            regexp_extract_all(body, lit(rule.pattern), group) for group in (0, 1)
        )
        return when(
            body.rlike(rule.pattern), arrays_zip(split(body, rule.pattern), *matches)
        )

    match_lengths = (
        candidate_docs.select("digest", col(ROW_COLUMN)[text].alias("body"))
        .select(
            "digest",
            posexplode_outer(array(*map(extract_matches, rules))).alias("kind", "hits"),
        )
        .selectExpr("digest", "kind", "posexplode(hits) AS (nth, hit)")
        .selectExpr(
            "digest",
            "kind",
            "nth",
            "hit.`0` AS gap",
            "hit.`1` AS whole",
            "hit.`2` AS value",
        )
        .filter("whole IS NOT NULL")
        .selectExpr(
            "digest",
            "kind",
            "nth",
            "length(gap) + length(whole) AS step",
            "length(whole) AS match_length",
            "length(value) AS value_length",
            "octet_length(gap) + octet_length(whole) AS byte_step",
            "octet_length(value) AS value_bytes",
        )
        .distinct()
        .repartition("digest")
    )
    running_window = Window.partitionBy("digest", "kind").orderBy("nth")
    return (
        match_lengths.withColumns(
            {
                "end": F.sum("step").over(running_window),
                "end_byte": F.sum("byte_step").over(running_window),
            }
        )
        .filter(col("value_length") >= _pattern_attribute("min_length"))
        .withColumns(
            {
                "role": _pattern_attribute("role"),
                "is_strong": _pattern_attribute("is_strong"),
            }
        )
        .selectExpr(
            "digest",
            "kind",
            "role",
            "is_strong",
            "int(end - match_length) AS match_start",
            "int(end - value_length) AS start",
            "int(end) AS end",
            "int(end_byte - value_bytes) AS start_byte",
            "int(end_byte) AS end_byte",
        )
        .withColumn(
            "scope",
            expr(
                "count_if(role = 'boundary') OVER (PARTITION BY digest ORDER BY start)"
            ),
        )
        .filter("role != 'boundary'")
    )


def _detect_findings(
    candidate_docs: DataFrame,
    text: str,
    reach: int | None,
    rules: Sequence[SecretPattern],
) -> DataFrame:
    """Return strong matches, linked weak matches not contained in a strong match, and any extents.

    Avoids a self-join by sweeping each scope's start and end offsets in order. A match's start event
    finds the nearest preceding complementary part, and its end event finds the nearest following one.
    """
    if reach is not None and reach < 1:
        raise ValueError(f"reach must be positive, not {reach}")
    matches = _extract_candidates(candidate_docs, text, rules)
    # These range frames include all rows at the same offset, so adjacent matches can be linked.
    scope_window = Window.partitionBy("digest", "scope")
    preceding_window = scope_window.orderBy("offset")
    following_window = scope_window.orderBy(desc("offset"))
    role, is_start = col("role"), col("opens")
    is_secret = role == "secret"
    is_context = role.isin("identifier", "endpoint")

    def find_previous_span(is_partner: Column) -> Column:
        return F.max(
            when(is_partner & ~is_start, expr("struct(end, end - start AS length)"))
        ).over(preceding_window)

    def find_next_start(is_partner: Column) -> Column:
        return F.min(when(is_partner & is_start, col("start"))).over(following_window)

    partner_sql = """CASE WHEN opens AND earlier IS NOT NULL
                      THEN struct(start - earlier.end AS distance, earlier.end - earlier.length AS start)
                      WHEN NOT opens AND later IS NOT NULL THEN struct(later - end AS distance, later AS start) END"""
    is_linked = (
        isnotnull("partner") if reach is None else col("partner.distance") <= reach
    )
    return (
        matches.selectExpr("*", "stack(2, start, true, end, false) AS (offset, opens)")
        .withColumns(
            {
                "earlier": when(is_secret, find_previous_span(is_context)).otherwise(
                    find_previous_span(is_secret)
                ),
                "strong_end": F.max(expr("if(opens AND is_strong, end, 0)")).over(
                    preceding_window
                ),
                "later": when(is_secret, find_next_start(is_context)).otherwise(
                    find_next_start(is_secret)
                ),
            }
        )
        .groupBy(*matches.columns)
        .agg(
            expr(f"min({partner_sql}) AS partner"),
            expr("bool_or(opens AND end <= strong_end) AS is_known"),
        )
        .filter(col("is_strong") | (is_linked & ~col("is_known")) | (role == "extent"))
        .select(
            *matches.columns, expr("if(is_strong, NULL, partner.start) AS linked_to")
        )
    )
