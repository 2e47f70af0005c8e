"""Find and redact secrets by correlating the parts of a credential, using only DataFrame functions.

Strong matches are conclusive and always reported. Weak matches are ambiguous on their own: a short
password, a bare key, a user name or a host. A weak match is reported only if an interval join finds
a corroborating match nearby in the same scope, meaning a paragraph or a section of a config file.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.corpus import (
    let,
    pack_rows,
    repartition_if_small,
    unpack_rows,
    whole_text,
)
from termwise.sources.storage import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
DIGEST = "digest"
ENDPOINT = "endpoint"
BORDER = "border"

# Maps each role to the weak-match roles it corroborates. Digests are common near URLs, so they do not corroborate endpoints.
_CORROBORATED_ROLES = {
    IDENTIFIER: [SECRET],
    SECRET: [IDENTIFIER, ENDPOINT],
    DIGEST: [IDENTIFIER],
    ENDPOINT: [SECRET],
}

# Maximum distance, in code points, between two parts of one credential.
DEFAULT_MAX_DISTANCE = 200

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule: the leftmost, non-overlapping matches of ``pattern``, filtered by the optional ``check`` regex.

    Every valid match contains one of the ``hints``, which are much cheaper to search for than a regex.
    """

    name: str
    role: str
    hints: tuple[str, ...]
    pattern: str
    check: str | None = None
    strong: bool = False

    def occurs_in(self, text: Column) -> Column:
        return reduce(or_, map(text.contains, self.hints)) & text.rlike(self.pattern)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_CLASS = "[A-Za-z0-9+/_.=-]"
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAME_PATTERN = "user(?:_?name)?|login|uid|account|client_?id|key_?id"
_BASE64_CHAR_CLASS = "[A-Za-z0-9+/]"
_MIXED_KEY_PATTERN = "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{32,88}$"
_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SIGNS, _DIGITS = (":", "="), tuple(digits)

# Spans with the same start offset are listed in this order.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        _SIGNS,
        f"(?i:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_CLASS}+",
        rf"^\w+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_CLASS}{{12}}",
        strong=True,
    ),
    CredentialRule("access", IDENTIFIER, ("AKIA",), "AKIA[A-Z0-9]{14,}", strong=True),
    CredentialRule("hex", DIGEST, (*"abcdef", *_DIGITS), "[0-9a-f]{16,}", strong=True),
    CredentialRule(
        "password",
        SECRET,
        _SIGNS,
        rf"""(?i:{_SECRET_NAME_PATTERN}|pwd|pass){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        f"^(?!(?i:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_CLASS}{{12,}}$)",
    ),
    CredentialRule(
        "key",
        SECRET,
        _DIGITS,
        f"(?<!{_BASE64_CHAR_CLASS}){_BASE64_CHAR_CLASS}{{32,}}={{0,2}}",
        _MIXED_KEY_PATTERN,
    ),
    CredentialRule("userinfo", SECRET, ("://",), r"//(?<=://)[^\s/:@]+:[^\s/@]+@"),
    CredentialRule(
        "account",
        IDENTIFIER,
        _SIGNS,
        rf"(?i:{_ACCOUNT_NAME_PATTERN}){_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
    ),
    CredentialRule(
        "url", ENDPOINT, ("://",), r"""\b[A-Za-z][A-Za-z0-9+]{1,15}://[^\s"'<>]+"""
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        _SIGNS,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]{{3,}}(?::[0-9]+)?",
    ),
    CredentialRule(
        "address",
        ENDPOINT,
        _DIGITS,
        rf"(?<![\w.]){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?::[0-9]+)?\b",
    ),
    CredentialRule(
        "border", BORDER, ("\n",), r"\n(?:[\t\r ]*|---\r?|\[[^\]\n]*\]\r?)(?=\n)"
    ),
)


def find_secrets(
    docs: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (kind, start, end) found in each row's full ``text``, ordered by start.

    Offsets are zero-based code point positions, and ends are exclusive. Spans of different kinds may overlap.
    A null or empty text has no spans. Each row is scanned independently, regardless of its id, and other
    columns are ignored.
    """
    return _with_spans(
        repartition_if_small(docs).select("doc_id", "text"), max_distance
    ).select("doc.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_distance: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Replace each run of overlapping spans with one ``mask``. Everything else, including null texts, is preserved."""
    with_spans = _with_spans(repartition_if_small(docs), max_distance)

    def apply_mask(characters: Column) -> Column:
        def get_preceding_segment(span: Column, index: Column) -> Column:
            start = F.coalesce(F.get("covered", index - 1), F.lit(0))
            segment = F.array_join(
                F.slice(characters, start + 1, span["start"] - start), ""
            )
            return F.when((span["start"] > start) | (index == 0), segment)

        tail = F.substr(whole_text("doc.text"), F.element_at("covered", -1) + 1)
        return F.array_join(
            F.array_append(F.transform("spans", get_preceding_segment), tail), mask
        )

    # A character array is sliced in constant time per span, whereas a string is rescanned from the start each time.
    redacted = let(F.split(whole_text("doc.text"), ""), apply_mask)
    return unpack_rows(
        with_spans, F.when(F.size("spans") > 0, redacted).otherwise(F.col("doc.text"))
    )


def _with_spans(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return each row packed as ``doc``, with its ``spans`` and their running maximum end offsets as ``covered``.

    A text with no strong match and no secret match cannot have spans, so it is neither materialized nor shuffled.
    """
    packed = pack_rows(docs)
    prefilter_rules = (
        rule for rule in CREDENTIAL_RULES if rule.strong or rule.role == SECRET
    )
    is_candidate = reduce(
        or_, (rule.occurs_in(F.col("doc.text")) for rule in prefilter_rules)
    )
    candidates = materialize(
        packed.filter(is_candidate).withColumn("row", F.monotonically_increasing_id()),
        "suspects",
    )
    matches = materialize(
        _find_rule_matches(
            repartition_if_small(candidates).select(
                "row", whole_text("doc.text").alias("text")
            )
        ),
        "parts",
    )
    confirmed = matches.filter("strong").unionByName(
        _find_corroborated_matches(matches, max_distance)
    )

    running_window = (
        Window.partitionBy("row")
        .orderBy("start", "kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    confirmed = confirmed.withColumn("covered", F.max("end").over(running_window))
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("start", "kind", "end", "covered"))
    )
    matches_by_row = confirmed.groupBy("row").agg(sorted_matches.alias("found"))
    rule_names = F.lit([rule.name for rule in CREDENTIAL_RULES])
    spans = F.transform(
        "found",
        lambda span: F.struct(rule_names[span["kind"]], span["start"], span["end"]),
    )
    scanned = candidates.join(matches_by_row, "row", "left").select(
        "doc", spans.cast(_SPANS_SCHEMA).alias("spans"), "found.covered"
    )
    non_candidates = packed.filter(~F.coalesce(is_candidate, F.lit(False)))
    combined = scanned.unionByName(non_candidates, allowMissingColumns=True)
    return combined.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )


def _find_rule_matches(texts: DataFrame) -> DataFrame:
    """Return ``row``, ``scope``, ``kind`` (rule index), ``role``, ``strong`` and offsets for each match that passes its check.

    Spark does not report match positions, so offsets are computed as a running sum of match and gap lengths.
    """

    def extract_matches(index: int, rule: CredentialRule) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            passes_check = match.rlike(rule.check) if rule.check else match.isNotNull()
            fields = {
                "kind": F.lit(index),
                "gap": F.length(gap),
                "length": F.length(match),
                "passes": passes_check,
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        gaps = F.split("text", rule.pattern)
        return F.when(
            rule.occurs_in(F.col("text")), F.zip_with(matches, gaps, build_match_struct)
        ).otherwise(F.array())

    exploded = texts.select(
        "row",
        F.posexplode_outer(
            F.concat(
                *map(extract_matches, range(len(CREDENTIAL_RULES)), CREDENTIAL_RULES)
            )
        ),
    )
    exploded = (
        exploded.select("row", "pos", "col.*")
        .filter("length IS NOT NULL")
        .repartition("row")
    )
    running_window = (
        Window.partitionBy("row", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = exploded.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window).cast("int")
    ).filter("passes")
    with_offsets = with_offsets.select(
        "row",
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        F.lit([rule.role for rule in CREDENTIAL_RULES])[F.col("kind")].alias("role"),
        F.lit([rule.strong for rule in CREDENTIAL_RULES])[F.col("kind")].alias(
            "strong"
        ),
    )
    is_border = F.col("role") == BORDER
    scope = F.count_if(is_border).over(Window.partitionBy("row").orderBy("start"))
    return with_offsets.withColumn("scope", scope).filter(~is_border)


def _find_corroborated_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak matches within ``max_distance`` of a corroborating match in the same scope.

    The interval join is implemented as an equi-join on bins. An expanded match is longer than a bin, so it
    covers the head or tail of every bin it overlaps and can be aggregated into one row per bin. This avoids
    generating pairs of matches, however densely they cluster.
    """
    bin_width = max_distance + 1

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / bin_width), F.floor(end / bin_width))
        )

    corroborated_roles = F.create_map(
        *(F.lit(item) for entry in _CORROBORATED_ROLES.items() for item in entry)
    )
    lower_bound = F.col("start") - max_distance
    upper_bound = F.col("end") + max_distance
    expanded = matches.withColumn(
        "role", F.explode(corroborated_roles[F.col("role")])
    ).withColumn("bin", explode_bins(lower_bound, upper_bound))
    covers_head = lower_bound <= F.col("bin") * bin_width
    bin_coverage = expanded.groupBy("row", "scope", "role", "bin").agg(
        F.max(F.when(covers_head, upper_bound)).alias("head_until"),
        F.min(F.when(~covers_head, lower_bound)).alias("tail_from"),
    )
    weak_matches = matches.filter("NOT strong").withColumn(
        "bin", explode_bins(F.col("start"), F.col("end"))
    )
    corroborated = weak_matches.join(
        bin_coverage, ["row", "scope", "role", "bin"]
    ).filter("start <= head_until OR `end` >= tail_from")
    return corroborated.select(matches.columns).distinct()
