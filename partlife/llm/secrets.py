"""Incremental secret scanning over every version of every file, using only DataFrame operations.

Texts are content-addressed by SHA-256. A ledger records which rule versions each blob has been
scanned with and the resulting findings. A run scans only the (blob, rule version) pairs missing
from the ledger, then joins the findings back to every path that references the blob. The ledger
stores only digests and offsets, never secret values.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions import with_value
from partlife.operators.keyed import lookup
from partlife.session import empty_table
from partlife.storage.location import Location
from partlife.storage.scratch import materialize, materialize_with_metric

_FINDINGS_TYPE = "array<struct<rule: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"
_MAX_BROADCAST_DIGESTS = 30_000
_REDACTION_PLACEHOLDER = "<SECRET>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule based on a Java regex.

    Reports the leftmost non-overlapping matches whose capture `group` has at least `least_length`
    characters. A finding spans the whole match. The pattern must not match the empty string, and
    if `group` is set, it must not use lookarounds that extend outside the match.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """Return the rule's fingerprint. Any edit changes it, forcing a rescan of every blob."""
        return f"{self.kind}@{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"


# Assignments to credential-like names, access key IDs, and long hexadecimal strings.
CORE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Well-known credential formats, of any length. A string with a token prefix is consumed even if it
# is not a valid token, so the regex engine does not restart the search inside it.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("jwt", r"eyJh[\w-]{8,}+(\.eyJ[\w-]{8,}+\.[\w-]*+)?", group=1),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = CORE_RULES + FORMAT_RULES


def scan_history(
    versions_df: DataFrame,
    ledger_dir: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Return each input row's `keys` (e.g. path and commit) and the `findings` in its `text`.

    A finding has a `kind` and `start`/`end` offsets in code points (end exclusive). Findings are
    sorted by start offset, then by rule order. Null or empty text has no findings. Rows with null
    or duplicate keys are preserved, and other columns are ignored.

    The ledger in `ledger_dir` is append-only and each row is valid independently. Interrupted or
    concurrent runs may repeat work but cannot corrupt it.
    """
    text = F.coalesce("text", F.lit(""))
    blobs_df = versions_df.select(
        F.struct(*keys).alias("path"),
        F.unhex(F.sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    paths_df = materialize(blobs_df.drop("text"))
    _scan_pending_blobs(blobs_df, paths_df, ledger_dir, rules)

    rule_versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    findings_df = (
        read_ledger(versions_df.sparkSession, ledger_dir)
        .select("blob", F.inline("findings"))
        .withColumn("order", F.array_position(rule_versions, F.col("rule")).cast("int"))
        .filter("order > 0")
        .groupBy("blob")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "order", "end"))).alias(
                "found"
            )
        )
    )

    def format_finding(match: Column) -> Column:
        kind = F.get(kinds, match.order - 1)
        return F.struct(
            kind.alias("kind"), match.start.alias("start"), match.end.alias("end")
        )

    findings = F.coalesce(F.transform("found", format_finding), F.array())
    return lookup(paths_df, findings_df, ["blob"]).select(
        "path.*", findings.alias("findings")
    )


def redact_secrets(text: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Replace detected secrets with a placeholder, applying the rules in order.

    Null text and text without findings are returned unchanged.
    """
    for rule in rules:
        text = with_value(text, partial(_redact_matches, rule))
    return text


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per `blob` scan, with its rule versions (`rules`) and `findings`."""
    if not Location(spark, ledger_dir).exists():
        return empty_table(spark, _LEDGER_SCHEMA)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)


def _scan_pending_blobs(
    blobs_df: DataFrame, paths_df: DataFrame, ledger_dir: str, rules: Sequence[Rule]
) -> None:
    """Scan each pending blob once and append the results to the ledger.

    Map-side deduplication keeps heavily duplicated blobs from becoming hot keys.
    """
    ledger_df = read_ledger(blobs_df.sparkSession, ledger_dir)
    seen_df = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    unseen = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    pending_df, pending_count = materialize_with_metric(
        paths_df.select("blob")
        .distinct()
        .join(seen_df, "blob", "left")
        .select("blob", unseen.alias("rules"))
        .filter("size(rules) > 0"),
        F.count("*"),
    )

    def scan_if_pending(rule: Rule) -> Column:
        is_pending = F.array_contains("rules", rule.version)
        return F.when(is_pending, _find_matches(F.col("text"), rule)).otherwise(
            F.array()
        )

    if pending_count:
        if pending_count <= _MAX_BROADCAST_DIGESTS:
            blobs_df = blobs_df.join(
                F.broadcast(pending_df.select("blob")), "blob", "semi"
            )
        texts_df = blobs_df.select("blob", "text").dropDuplicates(["blob"])
        findings = F.concat(*map(scan_if_pending, rules)).alias("findings")
        scanned_df = texts_df.join(pending_df, "blob").select("blob", "rules", findings)
        scanned_df.write.mode("append").parquet(ledger_dir)


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return the findings for one rule.

    Spark does not return match offsets, so they are derived from cumulative gap and match lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        findings = F.zip_with(
            matches, _prefix_sums(lengths, F.size(matches)), build_finding
        )
        return F.when(F.size(matches) > 0, F.array_compact(findings)).otherwise(
            F.array()
        )

    def build_finding(match: Column, end: Column) -> Column:
        fields = {
            "rule": F.lit(rule.version),
            "start": end - F.length(match),
            "end": end,
        }
        finding = F.struct(*(field.alias(name) for name, field in fields.items()))
        return F.when(_meets_min_length(match, rule), finding)

    return with_value(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches
    )


def _meets_min_length(match: Column, rule: Rule) -> Column:
    value = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
    return F.length(value) >= rule.least_length


def _redact_matches(rule: Rule, text: Column) -> Column:
    def redact_match(gap: Column, match: Column) -> Column:
        return F.concat_ws(
            "",
            gap,
            F.when(_meets_min_length(match, rule), _REDACTION_PLACEHOLDER).otherwise(
                match
            ),
        )

    def rebuild_text(matches: Column) -> Column:
        parts = F.zip_with(F.split(text, rule.pattern), matches, redact_match)
        return F.when(F.size(matches) > 0, F.array_join(parts, "")).otherwise(text)

    return with_value(F.regexp_extract_all(text, F.lit(rule.pattern), 0), rebuild_text)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by recursive doubling (Hillis-Steele scan).

    Appending one sum at a time would be quadratic in the number of matches per text.
    """

    def add_shifted(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - offset)))

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(count).cast("int")), values, add_shifted
    )
