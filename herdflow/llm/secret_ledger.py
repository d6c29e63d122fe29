"""Incremental secret scanning over the full history of a collection of files.

Each file version's content is a *blob*, addressed by its SHA-256. A ledger records which rule
versions have run on which blobs, along with their findings. A scan only processes the (blob, rule)
pairs missing from the ledger, so copies, renames, reverts and unchanged files cost one hash.
The ledger stores offsets, never the secrets themselves. Only built-in Spark SQL is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from herdflow.llm import secret_rules
from herdflow.llm.frames import look_up
from herdflow.llm.secret_rules import FINDINGS_SCHEMA, RULES, Rule
from herdflow.llm.sparse_joins import BlockedBloomFilter, look_up_sparse
from herdflow.llm.tasks import valid_text
from herdflow.operators.layout import broadcast_if_small
from herdflow.sources import storage
from herdflow.sources.tables import AppendTable, materialize

MASK = "[REDACTED]"
# A batch this small may come from one new file, so it is repartitioned across all tasks to scan.
FEW_BLOBS = 50_000
_ENTRY = f"blob binary, rules array<string>, findings {FINDINGS_SCHEMA}"


def _content_hash(text_col: str) -> Column:
    return unhex(sha2(valid_text(text_col), 256))


def _fetch(hashed_versions: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return one file version per blob with pending rules. A null ``seen`` means no rule has run.

    Blobs that are new and have no duplicates, like most in a first scan, are not shuffled.
    """
    pending = blobs.filter(array_contains("seen", False)).drop("copied")
    if pending.count() <= FEW_BLOBS:
        n_partitions = pending.sparkSession.sparkContext.defaultParallelism
        return hashed_versions.join(broadcast(pending), ["blob", "holder"]).repartition(
            n_partitions
        )
    bloom_filter = BlockedBloomFilter(
        blobs.filter("copied OR array_contains(seen, true)").select("blob")
    )
    lookup_blobs, _ = bloom_filter.split(pending, "blob")
    _, new_versions = bloom_filter.split(hashed_versions, "blob")
    # For size estimation, the flags for 32 rules count as one narrow row.
    (estimated_rows,) = lookup_blobs.agg(
        zeroifnull(F.sum(ceil(size("seen") / 32)))
    ).first()
    matched = look_up_sparse(
        hashed_versions,
        lookup_blobs,
        "inner",
        estimated_rows,
        blob="blob",
        holder="holder",
    )
    return matched.unionByName(new_versions, allowMissingColumns=True)


def _count_findings(blob_findings: DataFrame) -> int:
    return blob_findings.select(explode("findings")).count()


class SecretLedger:
    """A ledger of scan results stored in the directory ``path``, used with one set of rules.

    The ledger is append-only and each entry is self-contained. Scans can therefore be interrupted
    or rerun safely, and reverting to an earlier rule version does not require a rescan.

    Null text is treated as the empty blob and has no findings. Null paths and duplicate rows are
    treated as ordinary versions. Empty input adds no entries and returns no rows.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._entries = AppendTable(spark, path, StructType.fromDDL(_ENTRY))
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one row per blob scan, with the rule versions that ran and their findings."""
        return self._entries.read().select(*self._entries.schema.names)

    def scan(
        self,
        versions: DataFrame,
        *,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> None:
        """Run each rule on the blobs it has not yet scanned and record the results.

        ``path_cols`` identify a version, such as a path and a revision. One version of each pending
        blob is fetched by that key, so heavily duplicated blobs do not cause data skew.
        """
        hashed_versions = versions.select(
            _content_hash(text_col).alias("blob"),
            xxhash64(*path_cols).alias("holder"),
            valid_text(text_col).alias("text"),
        )
        blob_refs = hashed_versions.drop("text").unionByName(
            self.entries().drop("findings"), allowMissingColumns=True
        )
        seen_flags = (
            count_if(array_contains("rules", rule.version)) > 0 for rule in self._rules
        )
        blobs = blob_refs.groupBy("blob").agg(
            F.min("holder").alias("holder"),
            (count("holder") > 1).alias("copied"),
            array(*seen_flags).alias("seen"),
        )
        input_blobs = materialize(blobs.filter(col("holder").isNotNull()), "blobs")
        pending_rules = F.filter(
            self._versions, lambda _, i: ~get("seen", i).eqNullSafe(True)
        )
        pending_blobs = _fetch(hashed_versions, input_blobs).withColumn(
            "rules", pending_rules
        )

        def apply_if_pending(rule: Rule) -> Column:
            rule_findings = secret_rules.findings(col("text"), rule)
            return when(array_contains("rules", rule.version), rule_findings)

        findings = flatten(array_compact(array(*map(apply_if_pending, self._rules))))
        self._entries.write_load(
            storage.unique_name("scan"), pending_blobs.withColumn("findings", findings)
        )

    def _current_findings(self) -> DataFrame:
        """Return the current rules' findings grouped by blob, sorted by start, then rule order."""
        rule_position = array_position(self._versions, col("finding.rule"))
        sorted_findings = sort_array(
            collect_set(struct("finding.start", rule_position, "finding"))
        )
        blob_findings = (
            self.entries()
            .select("blob", explode("findings").alias("finding"))
            .filter(rule_position > 0)
            .groupBy("blob")
            .agg(sorted_findings["finding"].alias("findings"))
        )
        return materialize(blob_findings, "findings")

    def with_findings(
        self, versions: DataFrame, *, text_col: str = "text"
    ) -> DataFrame:
        """Add or overwrite a ``findings`` column with the results recorded for each version's blob.

        Each finding has a ``kind``, a ``rule`` version, and the offsets ``start``,
        ``secret_start`` and ``end``. Findings are sorted by start, with ties broken by rule order.
        """
        blob_findings = self._current_findings()
        blob_findings = broadcast_if_small(
            blob_findings, _count_findings(blob_findings)
        )
        joined = look_up(versions, blob_findings, "left", blob=_content_hash(text_col))
        return joined.withColumn(
            "findings", coalesce("findings", array().cast(FINDINGS_SCHEMA))
        )

    def redact(
        self, versions: DataFrame, *, mask: str = MASK, text_col: str = "text"
    ) -> DataFrame:
        """Replace each recorded secret with ``mask``, preserving all rows, columns and other text."""
        packed = versions.select(struct("*").alias("row"))
        nested_text_col = f"row.{text_col}"
        blob_findings = self._current_findings()
        n_findings = _count_findings(blob_findings)
        joined = look_up_sparse(
            packed,
            blob_findings,
            "left",
            n_findings,
            blob=_content_hash(nested_text_col),
        )
        masked = secret_rules.mask_secrets(
            valid_text(nested_text_col), col("findings"), mask
        )
        redacted = when(size("findings") > 0, masked).otherwise(col(nested_text_col))
        return joined.select(
            col("row").withField(text_col, redacted).alias("row")
        ).select("row.*")
