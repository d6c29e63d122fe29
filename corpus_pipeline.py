"""Pipeline that converts raw documents into token ids for training.

Each stage takes the session, the output of the previous stage, and the input table directory. All
but the last return the ``documents`` schema. Every result is materialized as Parquet in the shared
work directory, so losing an executor never recomputes an earlier stage.

In every stage, null ids, languages and sources are treated as ordinary values, texts are never
truncated, extra columns are dropped, and empty input produces empty output.

Stages that run Python set a limit on the session's Arrow batch size if none is configured.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from herdflow.llm import decontamination, language, near_duplicates
from herdflow.llm.queries import read_table, token_report
from herdflow.llm.secret_ledger import SecretLedger
from herdflow.llm.tasks import limit_arrow_batch_size
from herdflow.operators.layout import spread
from herdflow.sources import storage
from herdflow.sources.tables import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop low-confidence documents.

    The model is trained on the documents' non-null ``lang`` labels; if there are none, all rows are
    dropped. Null texts and texts with no letters are also dropped. The score threshold is
    inclusive, and duplicate rows are preserved.
    """
    limit_arrow_batch_size(spark)
    identified = language.identify(spread(docs, "doc_id"), language.fit(docs))
    accepted = identified.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps one row, with its smallest id. Null and wordless texts are never duplicates.
    """
    limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ten-word span of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.remove_contaminated(docs.select(*COLUMNS), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars``. All rows are kept; null texts stay null."""
    ledger = SecretLedger(spark, storage.new_work_folder(spark, "secret-ledger"))
    ledger.scan(docs)
    return ledger.redact(docs.select(*COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` per row. Null text has no ids."""
    limit_arrow_batch_size(spark)
    return token_report(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token ids of the documents in ``sf_dir`` that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
