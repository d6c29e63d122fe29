"""Reports that run each corpus operator on a directory of tables, with one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from herdflow.llm import (
    compression_classifier,
    decontamination,
    language,
    licenses,
    line_frequency,
    near_duplicates,
    site_templates,
    text_rules,
    tokenizer,
    url_filter,
    urls,
)
from herdflow.llm.host_reputation import Reputation
from herdflow.llm.license_texts import CORE_PHRASES
from herdflow.llm.secret_ledger import SecretLedger
from herdflow.llm.secret_rules import GENERIC_RULES
from herdflow.llm.shingles import SimilarityConfig
from herdflow.llm.url_filter import ALLOW, BLOCK, UrlRule
from herdflow.operators.layout import spread
from herdflow.sources import storage

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    assigned_fold = crc32(col("doc_id").cast("string")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def _join_sorted_distinct(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, 4)
    model = language.fit(read_table(spark, data_dir, "documents").filter(~held_out))
    return language.identify(_read_documents(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = array_distinct(array_compact("matches.item_id"))
    return decontamination.find_matches(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        decontamination.count_covered_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(item_ids), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the documents using a new ledger and report the spans of the secrets in each."""
    docs = read_table(spark, data_dir, "documents")
    ledger = SecretLedger(spark, storage.new_work_folder(spark, "secret-ledger"))
    ledger.scan(docs)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        formatted = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return ledger.with_findings(docs).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or mostly their source's boilerplate."""
    docs_with_signals = text_rules.with_signals(_read_documents(spark, data_dir))
    fails_rules = text_rules.is_short_or_repetitive()
    return line_frequency.remove_frequent_lines(docs_with_signals).select(
        "doc_id",
        *text_rules.SIGNALS,
        fails_rules.alias("base_failed"),
        (~fails_rules & ~col("depleted")).alias("kept"),
        size("removed_lines").alias("n_removed_lines"),
        "removed_words",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site template."""
    pages = spread(read_table(spark, data_dir, "pages"), "page_id")
    return site_templates.extract_text(pages).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_subtrees",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document mentions or quotes."""
    core_labels = [label for label, _ in CORE_PHRASES]
    core_matches = F.filter("phrases", lambda phrase: phrase["label"].isin(core_labels))
    return licenses.scan(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches["start"]).alias("first_word"),
        array_max(core_matches["start"]).alias("last_word"),
        _join_sorted_distinct(core_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(concat("phrases.label", "spans.label")).alias("labels"),
        licenses.confidence().alias("score"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of labels."""
    held_out = _in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = compression_classifier.fit(read_table(spark, data_dir, "documents"), labels)
    return compression_classifier.score(_read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "advantage",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the lowest id in each group."""
    return near_duplicates.find_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def token_report(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the default SentencePiece model and check the decoding round trip."""
    encoded = tokenizer.encode(docs, tokenizer.load(docs.sparkSession))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text."""
    return token_report(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed.

    Host reputation is fitted on pages whose URL path ends in the id of a labelled document. Such
    a page counts as bad if the document is labelled low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(urls.path(col("url")), r"/(\d+)(/|\.html?)?\z", 1)
    url_labels = (
        pages.withColumn("doc_id", doc_id.try_cast("long"))
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .select("url", ((col("quality") == 0) | (col("toxic") == 1)).alias("bad"))
    )
    return url_filter.classify_urls(
        pages, URL_RULES, Reputation.fit(url_labels)
    ).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )
