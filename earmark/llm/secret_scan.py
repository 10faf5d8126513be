"""Incrementally scan every version of every file for secrets.

A text is identified by its SHA-256 content hash (*blob*), and a rule by a digest of its
definition (*rule version*). The ledger records which rule versions each blob has been scanned
with and their findings. A run scans only the pairs missing from the ledger, so unchanged files,
copies, renames and reverts are only hashed, and editing a rule triggers a rescan with that rule
alone. Pending scans are determined from the hashes, and already scanned texts are filtered out
before any text is shuffled. The ledger stores offsets, never the secrets themselves. No Python
runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.llm.documents import let, text_or_empty, unpack_rows
from earmark.operators.joins import lookup, prefilter_by_keys
from earmark.sources.scratch import Scratch, stage
from earmark.sources.table import Table

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost, non-overlapping matches of a Java regex ``pattern``.

    The secret is the capture ``group``, which must end the match. Matches whose secret has
    fewer than ``min_length`` characters are dropped. The pattern must not match an empty string.
    A finding spans the secret or, with ``whole_match``, the full match including its prefix.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A digest that changes whenever the rule definition changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=3
    ),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9+/_.~=-]{20,})", group=1),
)


def secret_ledger(spark: SparkSession, location: str) -> Table:
    """Return the ledger table at ``location``, with one row per blob and run that scanned it.

    Each row stores both the scanned rule versions and their findings, so a failed run leaves
    no partial records and the next run completes the remaining scans.
    """
    return Table(spark, location, _LEDGER_SCHEMA)


def scan_history(
    file_versions: DataFrame, ledger: Table, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger from ``file_versions`` and return the findings for each input row.

    ``file_versions`` must have a ``text`` column. Other columns, such as path and revision, pass
    through unchanged, including nulls and duplicates, unless they share a result column's name.
    The text is replaced by ``blob`` and ``findings``: an array of ``(kind, start, end)`` in code
    points, end exclusive, sorted by start and then by the order of ``rules``. Texts are scanned
    in full; a null text is treated as empty and has no findings. Empty input produces empty output.
    """
    metadata = file_versions.withColumn("blob", _content_hash()).drop("text")
    metadata = stage(metadata.select("blob", F.struct("*").alias("row"), _row_id()))
    _scan_pending_blobs(file_versions, metadata.select("blob"), ledger, rules)
    joined = lookup(
        metadata, stage(_read_findings(ledger, rules)), "blob", "number", "left"
    )
    return unpack_rows(joined, findings=F.coalesce("findings", F.array()))


def update_ledger(
    file_versions: DataFrame, ledger: Table, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the ledger and return the appended rows."""
    return _scan_pending_blobs(
        file_versions,
        file_versions.select(_content_hash().alias("blob")),
        ledger,
        rules,
    )


def _scan_pending_blobs(
    file_versions: DataFrame,
    blob_hashes: DataFrame,
    ledger: Table,
    rules: Sequence[SecretRule],
) -> DataFrame:
    texts = file_versions.select(
        _content_hash().alias("blob"), text_or_empty().alias("text")
    )
    with Scratch(file_versions.sparkSession) as scratch:
        pending = scratch.stage(_find_pending_scans(blob_hashes, ledger, rules))
        blobs = (
            prefilter_by_keys(texts, pending, "blob")
            .groupBy("blob")
            .agg(F.first("text").alias("text"))
        )
        return ledger.append(_scan(blobs.join(pending, "blob"), rules))


def _find_pending_scans(
    blob_hashes: DataFrame, ledger: Table, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return ``(blob, rule_versions)`` for each blob with rule versions still to be scanned."""
    scanned = (
        ledger.read().groupBy("blob").agg(F.collect_list("rule_versions").alias("seen"))
    )
    current_versions = F.lit([rule.version for rule in rules])
    pending = F.array_except(current_versions, F.coalesce(F.flatten("seen"), F.array()))
    blobs = blob_hashes.distinct().join(scanned, "blob", "left")
    return blobs.select("blob", pending.alias("rule_versions")).filter(
        "size(rule_versions) > 0"
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows from ``(blob, text, rule_versions)``, using a running sum for offsets."""
    matches = F.concat(*(_matches(rule) for rule in dict.fromkeys(rules)))
    end = F.sum("step").over(
        Window.partitionBy("blob", "rule_version").orderBy("place")
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        blobs.select("blob", "rule_versions", F.inline_outer(matches))
        .withColumn("end", end)
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
    )


def _matches(rule: SecretRule) -> Column:
    """Return the rule's matches if it is pending; ``step`` is the distance between match ends."""
    pattern = F.lit(rule.pattern)

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("place"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("step"),
            F.length(part["match" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    def build_match_structs(full_matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(full_matches))
        secrets = (
            F.regexp_extract_all("text", pattern, rule.group)
            if rule.group
            else full_matches
        )
        parts = F.arrays_zip(gaps, full_matches, secrets)
        parts = parts.cast("array<struct<gap: string, match: string, secret: string>>")
        return F.when(F.size(full_matches) > 0, F.transform(parts, to_match_struct))

    is_pending = F.array_contains("rule_versions", rule.version)
    matches = let(F.regexp_extract_all("text", pattern, 0), build_match_structs)
    return F.coalesce(F.when(is_pending, matches), F.array())


def _read_findings(ledger: Table, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``(blob, findings)`` for each blob with findings under the current rules."""
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        kind = F.get(kinds, finding["place"] - 1).alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "place", "end")))
    return (
        ledger.read()
        .select("blob", F.inline("findings"))
        .withColumn("place", rule_position.cast("int"))
        .filter("place > 0")
        .groupBy("blob")
        .agg(F.transform(sorted_findings, resolve_kind).alias("findings"))
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _row_id() -> Column:
    return F.monotonically_increasing_id().alias("number")
